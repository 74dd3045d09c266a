"""Line dedup against a plain version that counts lines in a dictionary."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm import line_dedup

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, row_key string, page int"  # the last two clash with names used inside


def key_of(line):
    return line.strip(SPACE).translate(LOWER)


def expected(rows, least=3):
    holders = defaultdict(list)
    rank = lambda doc_id: -1 if doc_id is None else doc_id
    for doc_id, text in rows:
        for key in {key_of(line) for line in (text or "").split("\n")}:
            holders[key].append(rank(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = lambda key: len(key) >= 20 and len(holders[key]) >= least and max(holders[key]) != rank(doc_id)
        kept = [line for line in lines if not gone(key_of(line))]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def found(frame, **settings):
    return sorted((tuple(r) for r in line_dedup.remove_shared_lines(frame, **settings).collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    """Invented lines: shared by many, few and no documents, in other case and with other white space."""
    rng = np.random.default_rng(11)
    pool = [f"This invented line number {i} is shared ÄÖ" for i in range(30)]
    rows = []
    for i in range(120):
        lines = [pool[int(j)] for j in rng.zipf(1.5, 6) % 30] + [f"only document {i} has this invented line", "short", ""]
        rng.shuffle(lines)
        rows.append((i, "\n".join(line.upper() + " \t" if rng.random() < 0.2 else line for line in lines)))
    rows += [(200, "é" * 19), (201, "é" * 19), (202, "é" * 19), (203, "é" * 20), (204, " " + "é" * 20), (205, "é" * 20 + "\x0b")]
    rows += [(300, None), (301, ""), (302, "\n"), (303, "\r\n \n"), rows[5], rows[5], (None, rows[6][1]), (None, "x"), (304, "a line of an unusual text \x1c" * 40_000)]
    return rows


@pytest.mark.parametrize("filter_bits", [28, 16])  # the small filter is full: all lines look repeated
def test_shared_lines_stay_in_the_last_document_only(spark, rows, filter_bits):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    assert found(frame, filter_bits=filter_bits) == expected(rows)


def test_no_documents_and_no_long_lines(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []
    assert found(spark.createDataFrame([(1, "short", "x", 1), (2, None, "x", 1)], SCHEMA)) == [(1, 1, 0, "short"), (2, 1, 0, "")]


def test_every_document_of_a_table(spark, data_root):
    data_dir = f"{data_root}/odd"
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    digests = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in expected(texts)]
    got = sorted((tuple(r) for r in line_dedup.line_dedup(spark, data_dir).collect()), key=str)
    assert got == sorted(digests, key=str)
    assert sum(r[2] for r in got) > 0


def test_only_lines_that_look_repeated_are_sent_on(spark):
    frame = spark.createDataFrame([(i, f"an invented line that only {i} has\nan invented line of all") for i in range(2000)], "doc_id long, text string")
    keyed = frame.selectExpr("doc_id", "text", "xxhash64(doc_id, text) as row_key")
    assert 2000 <= line_dedup._suspected(keyed, 20, line_dedup.FILTER_BITS).count() < 2010
