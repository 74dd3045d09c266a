"""What the stages of the corpus pipeline drop and what they must leave alone."""

import tracemalloc

import pyarrow as pa
import pytest

import corpus_pipeline
from tillroll.llm import decontamination, fingerprints, license_scan, repeats, suffix_dedup
from tillroll.llm.text_features import bounded_sample, within_bytes

DOCS = "doc_id long, text string, source string"


@pytest.fixture
def benchmark_dir(spark, tmp_path):
    """Made-up benchmark items: one of a single word, one of twelve."""
    items = [("short", "Yes"), ("long", "How many red mugs fit on the shelf above the old lamp")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_only_whole_benchmark_windows_drop_a_document(spark, benchmark_dir):
    docs = spark.createDataFrame([
        (1, "Yes, a mug.", "a"), (2, "He asked: how many red MUGS fit on the shelf above the sink?", "a"),
        (3, "how many red mugs fit on the shelf", "a"), (4, None, None), (5, "", "a")], DOCS)
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, benchmark_dir)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4, 5}


def test_repeated_strings_stay_in_the_first_document_and_other_text_is_untouched(spark):
    passage = "".join(f"é{i}-" for i in range(80))  # more than 200 bytes, with characters of two
    odd = "already broken � text"
    docs = spark.createDataFrame([(3, f"later Ä{passage}ö end", "a"), (1, f"first {passage} end", "a"), (2, odd, "a"), (4, passage, "a"), (5, f"�{passage}�", None), (6, None, "a")], DOCS)
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_strings(spark, docs, "").collect()}
    assert kept == {1: f"first {passage} end", 2: odd, 3: "later Äö end", 5: "��", 6: ""}


@pytest.mark.parametrize("texts", [[f"text {i}" for i in range(500)], ["the same"] * 500, ["the same"] * 250 + [f"text {i}" for i in range(250)]])
def test_samples_have_exactly_their_bound(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    assert [bounded_sample(rows, rows.text, n).count() for n in (1, 100, 499, 500, 1000)] == [1, 100, 499, 500, 500]
    assert bounded_sample(rows.limit(0), rows.text, 5).count() == 0
    held = within_bytes(rows, 100).selectExpr("sum(length(text)) n").first().n
    assert 80 < held <= 100


def test_copies_share_one_set_of_marks(spark):
    passage = " ".join(f"word{i}" for i in range(100))
    copies = spark.createDataFrame([(1, passage)] * 200, "doc_id long, text string")
    search = repeats.Search(repeats.as_bytes, suffix_dedup.LENGTH, suffix_dedup.ANCHOR)
    sizes = [len(r.marks) for r in repeats.with_repeats(copies, search).collect()]
    assert len(sizes) == 200 and max(sizes) < 50


def test_long_texts_full_of_matches_take_time_in_proportion():
    """Twice the text takes about twice the work: every match looks its word number up once."""
    text = b"under the mit license a mug " * 40_000  # over a megabyte
    found = license_scan.scan_text(text, license_scan._automaton())
    assert found[:4] == (240_000, 40_000, 0, 239_994)
    item = b" how many red mugs fit on the shelf above the "
    (n, words, items), = decontamination._hits([item * 20_000], [decontamination.WuManber([item])], {item: ["x"]})
    assert (n, len(words), items) == (200_000, 200_000, {"x"})


def test_a_batch_of_many_texts_is_unpacked_slice_by_slice():
    size = fingerprints.BATCH_BYTES
    batch = pa.RecordBatch.from_pydict({"doc_id": range(201), "text": ["x" * (size // 10)] * 200 + [None]})
    tracemalloc.start()
    rows = [(slice_.num_rows, len(texts)) for slice_, texts in fingerprints.text_batches([batch])]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(n for n, _ in rows) == 201 and all(n == m for n, m in rows)
    assert most < 4 * size


def test_tokenizing_needs_one_python_worker_a_task(spark, capsys):
    docs = spark.createDataFrame([(1, "a red mug", "a"), (2, None, "a")], DOCS)
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    tokens.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert {r.doc_id: r.n_tokens > 0 for r in tokens.collect()} == {1: True, 2: False}
