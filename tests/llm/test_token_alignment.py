"""Token alignment against a plain version that compares byte ranges of all tokens."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm import token_alignment

SCHEMA = "doc_id long, text string, links string, n int"  # the last two clash with names used inside
NOTHING = (0, 0, 0, 0, 0, 0, "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: several scripts, odd white space, tokens' own spellings, long and empty ones."""
    plain = ["The mug is red, isn't it?", "Straße, été und 1234567 Tassen\n\n\tNaïve  tea ", "日本語のテキスト🙂", "<|endoftext|> <s> </s> <unk> <0x41>", " \x00\x1c\x85　x", "a", " ", "\n"]
    return [*plain, *plain, "▁ is not given back", None, "", "lamp clock " * 3000, "x" * 5000, " " * 5000, "mug. " * 50]


def bytes_of_first(tokenizer):
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    return lambda i: bytes(letters[c] for c in tokenizer.id_to_token(i))


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    first_bytes = bytes_of_first(first)
    second_bytes = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        if not text or b"".join(map(second_bytes, b)) != b" " + text.encode():
            found.append(None)
            continue
        ends, groups, links, at = {}, [], [], 0
        for i in b:
            at += len(second_bytes(i))
            ends[at] = i
        own, other, at, stop, taken = [], [], 0, 0, iter(b)
        for i in a:
            at += len(first_bytes(i))
            own.append(str(i))
            if at in ends:
                while stop < at:
                    other.append(next(taken))
                    stop += len(second_bytes(other[-1]))
                groups.append(f"{','.join(own)}|{','.join(map(str, other))}")
                links.append((i, ends[at]))
                own, other = [], []
        found.append((len(a), len(b), groups, links))
    counts = Counter(link for f in found if f for link in f[3])
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    for i, f in enumerate(found):
        if f:
            n_a, n_b, groups, links = f
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
            found[i] = (n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
    return [f or NOTHING for f in found]


def report(frame):
    return sorted((tuple(r) for r in token_alignment.alignment_report(frame, *token_alignment.default_vocabularies()).collect()), key=str)


def test_links_are_those_of_a_plain_comparison(spark, texts):
    listed = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    frame = spark.createDataFrame([(*row, "x", 1) for row in listed], SCHEMA).repartition(4)
    assert report(frame) == sorted(((i, *e) for (i, _), e in zip(listed, expected([t for _, t in listed]), strict=True)), key=str)


def test_nothing_to_align(spark):
    assert report(spark.createDataFrame([], SCHEMA)) == []
    assert report(spark.createDataFrame([(1, None, "x", 1)], SCHEMA)) == [(1, *NOTHING)]


def test_parts_are_encoded_as_the_whole(monkeypatch):
    aligner = token_alignment.Aligner(*token_alignment.default_vocabularies())
    text = "The lamp  is\n red , isn't it?\t 12 34 <s> é " * 40
    whole = aligner.encode(text)
    monkeypatch.setattr(token_alignment, "PART_CHARS", 10)
    assert len(list(token_alignment.parts(text))) > 50
    assert all((a == b).all() for a, b in zip(whole, aligner.encode(text), strict=True))


def test_runs_merge_to_the_same_counts_however_often_a_task_spills(spark, texts):
    ranks, model = token_alignment.default_vocabularies()
    aligner = token_alignment.Aligner(ranks, model)
    aligned = token_alignment.align_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks, model)
    pairs = Counter()
    for row in aligned.collect():
        links = token_alignment.np.frombuffer(row.links, aligner.pair_type).tolist()
        pairs.update((link % aligner.first_size, link // aligner.first_size) for link in links)
    for held in (100, 10**6):
        counted = token_alignment.count_pairs(aligned.repartition(2), aligner.first_size, aligner.pair_type, held).collect()
        assert {(r.a, r.b): r.n for r in counted} == pairs and len(counted) == len(pairs)
