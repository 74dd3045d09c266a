"""Line dedup with two Bloom filters: removes lines that many documents share.

A first pass over the texts marks the fingerprint of every long line in a filter of
lines seen once and, where it is marked already, in a filter of lines seen twice. Only
lines that the second filter holds can repeat. A second pass sends nothing but those on,
to be counted exactly and to choose the document that keeps the line.

Both filters have a fixed size, so the second can be sent to every task. A collection
with far more lines than it has room for makes more lines look repeated: they cost a
shuffle of fingerprints, counted before they are sent, and never change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import text_batches
from tillroll.llm.tables import read_table
from tillroll.workspace import materialize

#: Code points that a line must have, and documents that must hold it.
LEAST_CHARS, LEAST_DOCUMENTS = 20, 3
#: Positions of a filter as a power of two: 32 MB, for some 30 million lines.
FILTER_BITS = 28
#: Positions of a page. A filter is built page by page, and a place in one takes two bytes.
PAGE_BITS = 16
#: Fingerprints that a task gathers before it passes their marks on.
HELD_LINES = 1_000_000
SPACE = b" \t\n\v\f\r"


def line_key(line: bytes, least_chars: int = LEAST_CHARS) -> bytes | None:
    """A line without white space at its ends and with A-Z in lower case; None for a shorter one."""
    key = line.strip(SPACE)
    if len(key) < least_chars or (not key.isascii() and len(key.decode("utf-8", "replace")) < least_chars):
        return None
    return key.lower()


def line_prints(text: bytes, least_chars: int) -> set[bytes]:
    """128-bit fingerprints of the different long lines of a text."""
    keys = {line_key(line, least_chars) for line in text.split(b"\n")} - {None}
    return {xxhash.xxh3_128_digest(key) for key in keys}


def _positions(prints: np.ndarray, filter_bits: int) -> np.ndarray:
    """Where a filter marks each fingerprint: two positions, one from each of its halves."""
    return (prints & np.uint64((1 << filter_bits) - 1)).astype(np.int64)


def _as_numbers(prints: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(prints), "<u8").reshape(len(prints), 2)


def _pages(prints: list[bytes], filter_bits: int) -> pa.RecordBatch:
    """Marks of many fingerprints by page, those that are seen twice already apart."""
    found, counts = np.unique(_positions(_as_numbers(prints), filter_bits), return_counts=True)
    pages = found >> PAGE_BITS
    begins = np.flatnonzero(np.diff(pages, prepend=-1))
    places = (found & ((1 << PAGE_BITS) - 1)).astype("<u2")
    twice = counts > 1
    firsts = np.concatenate([[0], np.cumsum(twice)])[np.append(begins, len(found))]
    binary = lambda values, offsets: pa.Array.from_buffers(
        pa.binary(), len(begins), [None, pa.py_buffer((offsets * 2).astype(np.int32)), pa.py_buffer(values.tobytes())])
    return pa.RecordBatch.from_arrays(
        [pa.array(pages[begins], pa.int32()), binary(places, np.append(begins, len(found))), binary(places[twice], firsts)], ["page", "once", "twice"])


def seen_twice(documents: DataFrame, least_chars: int = LEAST_CHARS, filter_bits: int = FILTER_BITS) -> bytes:
    """The filter of lines that are in at least two documents, as a bitmap of 2**filter_bits positions."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for _, texts in text_batches(batches):
            for text in texts:
                held.extend(line_prints(text, least_chars))
            if len(held) >= HELD_LINES:
                yield _pages(held, filter_bits)
                held = []
        if held:
            yield _pages(held, filter_bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What one part has seen once and another too, has been seen twice."""
        page, filters = None, np.zeros((2, 1 << PAGE_BITS), bool)

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"page": pa.array([page], pa.int32()), "marks": pa.array([np.packbits(filters[1]).tobytes()], pa.binary())})

        for batch in batches:
            for number, once, twice in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if number != page:
                    if page is not None and filters[1].any():
                        yield finished()
                    page = number
                    filters[:] = False
                places = np.frombuffer(once, "<u2")
                filters[1, places[filters[0, places]]] = True
                filters[1, np.frombuffer(twice, "<u2")] = True
                filters[0, places] = True
        if page is not None and filters[1].any():
            yield finished()

    parts = documents.select("text").mapInArrow(mark, "page int, once binary, twice binary")
    merged = parts.repartition("page").sortWithinPartitions("page").mapInArrow(merge, "page int, marks binary")
    size = 1 << (PAGE_BITS - 3)
    bitmap = bytearray(1 << (filter_bits - 3))
    for row in merged.collect():  # one row a page: no more than the filter's fixed size
        bitmap[row.page * size : (row.page + 1) * size] = row.marks
    return bytes(bitmap)


def _suspected(documents: DataFrame, least_chars: int, filter_bits: int) -> DataFrame:
    """(first, second, doc_id, row_key): fingerprints of lines that look repeated, once for each row of documents."""
    shared = documents.sparkSession.sparkContext.broadcast(seen_twice(documents, least_chars, filter_bits))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(shared.value, np.uint8)
        for rows, texts in text_batches(batches):
            prints = [sorted(line_prints(text, least_chars)) for text in texts]
            owner = np.repeat(np.arange(len(texts)), [len(own) for own in prints])
            numbers = _as_numbers([one for own in prints for one in own])
            at = _positions(numbers, filter_bits)
            found = ((bitmap[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1)
            halves = numbers[found].view("<i8")
            chosen = rows.select(["doc_id", "row_key"]).take(pa.array(owner[found]))
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), *chosen.columns], ["first", "second", "doc_id", "row_key"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(suspect, f"first long, second long, doc_id {kind}, row_key long")


def remove_shared_lines(documents: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and kept, the text without shared lines.

    Lines are compared without white space at their ends and with A-Z in lower case. One of
    at least ``least_chars`` code points that ``least_documents`` rows hold goes from all of them
    but those with the largest doc_id among them; a null id counts as smaller than all others.
    Repeated rows are documents of their own. A null or empty text is one empty line.
    Lines count as equal by 128-bit fingerprints. Further columns are ignored.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    suspects = materialize(_suspected(keyed, least_chars, filter_bits), "suspected-lines")
    # Summed up before the shuffle, so a line that a third of all documents share is a few rows.
    shared = suspects.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper")).filter(F.col("n") >= least_documents)
    # As a table of its own it gets a shuffle of its own, so Spark can split the join of such a line.
    gone = suspects.join(materialize(shared, "shared-lines"), ["first", "second"]).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    by_text = gone.groupBy("row_key").agg(F.collect_set("first").alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_batches(batches):
            lines, dropped, kept = [], [], []
            for text, gone in zip(texts, rows.column("gone").to_pylist(), strict=True):
                n = text.count(b"\n") + 1
                if gone:
                    gone = set(gone)
                    left = [line for line in text.split(b"\n") if (key := line_key(line, least_chars)) is None or _first(key) not in gone]
                    text = b"\n".join(left)
                    dropped.append(n - len(left))
                else:
                    dropped.append(0)
                lines.append(n)
                kept.append(text)
            arrays = [rows.column("doc_id"), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_lines", "n_dropped", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    marked = keyed.join(by_text, "row_key", "left").select("doc_id", "text", "gone")
    return marked.mapInArrow(cut, f"doc_id {kind}, n_lines long, n_dropped long, kept string")


def _first(key: bytes) -> int:
    return int.from_bytes(xxhash.xxh3_128_digest(key)[:8], "little", signed=True)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What lines that many documents share take from every document, with a digest of what is left."""
    return remove_shared_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
