"""Operators on whole texts, against plain versions that loop over words and characters."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from tillroll.llm import byte_bpe, decontamination, jaccard_join, license_scan, quality_rules, suffix_dedup, substring_dedup

WORD = re.compile("[^\x20\x09-\x0d]+")
LETTERS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, n_words string, marks int"  # the last two clash with names used inside


def made_texts():
    """Invented texts: shared passages, near copies, odd white space, long runs, empty and null."""
    rng = np.random.default_rng(5)
    vocabulary = ["mug", "Red", "LAMP", "clock", "naïve", "straße", "tea", "box", "##", "été", "a", "of"]
    draw = lambda n: " ".join(rng.choice(vocabulary, n))
    passage, base = draw(60), draw(150)
    texts = [draw(80) + " " + passage + "\n" + draw(30) for _ in range(6)]
    texts += [base, base, base + " end", "start " + base, base[:400], " ".join(base.split()[:-9] + ["new"] * 9)]
    texts += ["", None, " \t\n", "one", "two words", "x" * 900, "é" * 450, "ab " * 300, passage.upper(), f"\x0b{passage}\x1c{passage}"]
    texts += ["line\n" * 70, "Under the MIT License, MIT license under the mit license", "\n".join([draw(8)] * 12)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], "x", 1)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def listed(texts):
    return [*enumerate(texts), (0, texts[0]), (None, texts[0])]


def collected(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def digest(data):
    return hashlib.sha256(data).hexdigest()


def test_byte_strings_that_occur_elsewhere_are_removed(documents, listed):
    seen = Counter()
    for _, text in listed:
        data = (text or "").encode()
        seen.update(data[i : i + 200] for i in range(len(data) - 199))
    expected = []
    for doc_id, text in listed:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - 199):
            if seen[data[i : i + 200]] > 1:
                gone[i + 1 : i + 201] = True
        kept = bytes(b for b, out in zip(data, gone[1:], strict=False) if not out)
        expected.append((doc_id, len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), digest(kept)))
    assert collected(suffix_dedup.removal_report(documents)) == sorted(expected, key=str)


def test_passages_of_earlier_documents_are_removed(documents, listed):
    rank = lambda doc_id: float("inf") if doc_id is None else doc_id
    first = {}
    for doc_id, text in listed:
        words = WORD.findall(text or "")
        for i in range(len(words) - 12):
            key = tuple(words[i : i + 13])
            first[key] = min(first.get(key, float("inf")), rank(doc_id))
    expected = []
    for doc_id, text in listed:
        words = WORD.findall(text or "")
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < rank(doc_id) for j in range(i, i + 13)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), digest(kept.encode())))
    assert collected(substring_dedup.removal_report(documents)) == sorted(expected, key=str)


@pytest.mark.parametrize(("shingle", "similarity"), [(4, 85), (5, 80)])
def test_documents_with_similar_shingles_share_a_component(documents, listed, shingle, similarity):
    sets = []
    for _, text in listed:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    part = list(range(len(listed)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                part = [part[j] if p == part[i] else p for p in part]
    names = defaultdict(list)
    for p, (doc_id, _) in zip(part, listed, strict=True):
        names[p] += [doc_id] if doc_id is not None else []
    expected = [(doc_id, len(s), min(names[p], default=None)) for (doc_id, _), s, p in zip(listed, sets, part, strict=True)]
    expected = [(d, n, c if n else d) for d, n, c in expected]
    assert collected(jaccard_join.similar_groups(documents, shingle, similarity)) == sorted(expected, key=str)


def test_corpus_keeps_one_of_two_texts_that_are_82_percent_alike(spark):
    words = [f"word{i}" for i in range(104)]  # 100 shingles of five words; ten new words at the end change ten
    rows = [(1, " ".join(words)), (2, " ".join(words[:-10] + [f"new{i}" for i in range(10)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()] == [1]


def test_different_texts_may_share_an_id_or_have_none(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(100))
    rows = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (7, text("a") + " end"), (3, text("b") + " end"), (4, text("c") + " end"), (9, text("d") + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = collected(jaccard_join.similar_groups(docs).select("doc_id", "component_id"))
    assert found == sorted([(None, 7), (7, 7), (None, 3), (3, 3), (7, 4), (4, 4), (7, 7), (9, 7)], key=str)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert collected(kept) == sorted([rows[3], rows[4], rows[5], rows[6]], key=str)


def test_near_copies_are_compared_in_bounded_parts(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 3, 256)
    points = np.array([base + (rng.random(256) < 0.02) for _ in range(600)]).astype(np.uint8)
    sizes = points.sum(axis=1, dtype=np.int64)
    common = np.minimum(points[:, None], points[None]).sum(axis=2, dtype=np.int64)
    expected = {(a, b) for a, b in zip(*np.nonzero(185 * common >= 85 * (sizes[:, None] + sizes)), strict=True) if a < b}
    found = [tuple(sorted(p)) for a, b, _ in jaccard_join.tree_join(points, sizes, np.arange(600), 85) for p in zip(a.tolist(), b.tolist(), strict=True)]
    assert len(found) == len(expected) and set(found) == expected
    monkeypatch.setattr(jaccard_join, "HELD", 2000)
    [(best, cut)] = jaccard_join.thinned(jaccard_join.tree_join(points, sizes, np.arange(600), 85, near=2), 1)
    assert cut and best.shape[1] < 1200 and len(set(best[:2].ravel().tolist())) == 600
    assert sum(p.shape[1] for p, _ in jaccard_join.thinned(jaccard_join.tree_join(points, sizes, np.arange(600), 85), None)) == len(expected)


def test_a_crowded_shingle_is_split_without_losing_links(spark):
    start = " ".join(f"start{i}" for i in range(60))
    # Three families of near copies share their start, which alone doesn't link them.
    texts = [f"{start} {' '.join(f'f{i % 3}x{j}' for j in range(60))} end{i}" for i in range(90)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    grouped = jaccard_join.group_rows(docs, 4, 85, block=10).collect()
    families = defaultdict(set)
    for row in grouped:
        families[row.group].add(row.doc_id % 3)
    assert sorted(map(sorted, families.values())) == [[0], [1], [2]]


def test_benchmark_windows_are_found(spark, documents, listed, texts):
    items = [(1, " ".join(LETTERS.findall(texts[0])[20:45])), (10, "Two, words!"), (2, texts[0][:200]), (3, None), (4, "--"), (None, "one")]
    windows = defaultdict(set)
    for item, text in items:
        words = tuple(LETTERS.findall((text or "").translate(LOWER)))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[words[i : i + 10]].update([] if item is None else [str(item)])
    expected = []
    for doc_id, text in listed:
        words = LETTERS.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for window, named in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= named
        expected.append((doc_id, len(words), len(hit), len(found), digest(",".join(sorted(found)).encode()), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert collected(decontamination.overlap_report(documents, benchmark)) == sorted(expected, key=str)
    assert decontamination.overlap_report(documents, benchmark.limit(0)).filter("contaminated").count() == 0


def test_search_finds_every_occurrence_in_blocks_and_lanes(monkeypatch):
    monkeypatch.setattr(decontamination, "LANE", 5)
    text = b" a b a b a \n a  b a " * 3
    strings = [b" a ", b" b a ", b" a b a "]
    expected = {(i, j) for j, s in enumerate(strings) for i in range(len(text)) if text.startswith(s, i)}
    assert set(decontamination.WuManber(strings).find(text)) == expected


def test_quality_measures(documents, listed):
    expected = []
    for doc_id, text in listed:
        words = WORD.findall(text or "")
        grams = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), sum(map((text or "").count, "#*$%&|<>")), len(lines) - len(set(lines)), len(again), failed))
    judged = quality_rules.judge(documents)
    assert collected(judged.select(judged.columns[:7])) == sorted(expected, key=str)
    assert judged.filter("base_failed and kept").count() == 0


def test_rules_bound_ratios(spark):
    prose = "the mug and the lamp of a clock in the box " * 2 + " ".join(f"word{i}" for i in range(60))
    rows = spark.createDataFrame([(1, prose), (2, prose.replace(" word", " ### word")), (3, " ".join(f"w{i}" for i in range(80)))], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules.judge(rows).collect()} == {1: True, 2: False, 3: False}


def test_licence_places_and_expressions(documents, texts):
    found = {r.doc_id: r for r in license_scan.scan(documents).collect()}
    row = found[texts.index("Under the MIT License, MIT license under the mit license")]
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (10, 2, 0, 6, "mit")
    assert (found[texts.index("one")].labels, found[texts.index(None)].n_words) == ("", 0)
    assert license_scan.to_postfix("MIT OR Apache-2.0 AND (ISC OR GPL-3.0-only WITH X) */") == ["MIT", "Apache-2.0", "ISC", "GPL-3.0-only", "X", "WITH", "OR", "AND", "OR"]
    assert license_scan.evaluate("GPL-3.0-only AND MIT") == ({"gpl-3", "mit"}, 0.4)
    with pytest.raises(ValueError):
        license_scan.evaluate("MIT OR")


def test_tokens_equal_the_tokenizer_library(documents, listed, monkeypatch):
    ranks = byte_bpe.read_ranks(byte_bpe.default_vocabulary())
    library = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 5)
    monkeypatch.setattr(byte_bpe, "LEAF_TOKENS", 3)
    codec = byte_bpe.Codec(ranks)
    for text in [t or "" for _, t in listed] + ["a  b\n\n c", "it's  'll", " " * 40 + "x", "日本語" * 9, "=" * 70]:
        assert codec.encode(text).tolist() == library.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()
    expected = []
    for doc_id, text in listed:
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        expected.append((doc_id, len(ids), digest(ids.tobytes()), digest((text or "").encode())))
    assert collected(byte_bpe.token_digests(documents, ranks)) == sorted(expected, key=str)


def test_operators_take_an_empty_table(documents):
    none = documents.limit(0)
    ranks = {bytes([i]): i for i in range(256)}
    for frame in (
        suffix_dedup.removal_report(none), substring_dedup.removal_report(none), jaccard_join.similar_groups(none),
        quality_rules.judge(none), license_scan.scan(none), byte_bpe.token_digests(none, ranks),
    ):
        assert frame.count() == 0


def test_components_need_the_whole_chain(spark):
    from tillroll.llm.components import connected_components

    links = [(i, i + 1) for i in range(1, 40)] + [(100, 99), (100, 101), (99, 100)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 1) for i in range(1, 41)} | {(99, 99), (100, 99), (101, 99)}




def test_documents_meet_only_where_their_first_shared_shingle_lets_them_link():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 4000, rng.integers(20, 200))) for _ in range(60)]
    sets += [np.unique(np.append(s[rng.random(len(s)) > 0.05], rng.integers(0, 4000, 2))) for s in sets]
    rows = [(token, len(s), len(s) - place, i) for i, s in enumerate(sets) for place, token in enumerate(s[: len(s) - -(-80 * len(s) // 100) + 1])]
    token, size, rest, owner = np.array(sorted(rows)).T
    possible = jaccard_join.may_link(token, size, rest, 80)
    links = {(a, b) for a in range(120) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}
    met = {(a, b) for t in np.unique(token) for a in owner[possible & (token == t)] for b in owner[possible & (token == t)]}
    shared = np.isin(token, [t for t, n in zip(*np.unique(token, return_counts=True)) if n > 1])
    assert len(links) > 30 and links <= met
    assert possible.sum() < 0.8 * shared.sum()
    assert jaccard_join.may_link(np.zeros(100), np.arange(1, 101) ** 4, np.ones(100), 80).all()
