"""Removes every byte string of a given length that occurs anywhere else.

This finds what neighbours in a suffix array would share, without sorting suffixes: their
bytes would be shuffled many times over. Places chosen in each text are parted into ranges
by their leading bytes at sampled splitters, and each range is sorted by fingerprints of
what follows, one after the other, which brings equal strings next to each other. A
splitter never falls between equal strings. `repeats` tells how places are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import Rolling, text_batches
from tillroll.llm.repeats import Search, as_bytes, covered, range_key, with_repeats
from tillroll.llm.tables import read_table
from tillroll.llm.text_features import bounded_sample

#: Bytes that a repeated string must have.
LENGTH = 200
ANCHOR = 100
#: Most texts, and suffixes of each, that the splitters are taken from.
SAMPLED_TEXTS, SAMPLED_SUFFIXES = 2000, 20


def sample_splitters(documents: DataFrame, search: Search, n: int) -> np.ndarray:
    """Borders between n ranges that hold about as many suffixes each."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches):
            units = search.units(texts)
            places = search.anchors(units)
            places = places[:: max(1, len(places) // (SAMPLED_SUFFIXES * len(texts)))]
            keys = range_key(units.leads[places], Rolling(units.codes).runs(places, places + search.gram))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["range_key"])

    texts = bounded_sample(documents.select("text"), F.col("text"), SAMPLED_TEXTS)
    keys = np.sort(texts.mapInArrow(sample, "range_key long").toPandas().range_key.to_numpy(np.int64).view(np.uint64))
    return keys[np.arange(1, n) * len(keys) // n] if len(keys) else np.zeros(0, np.uint64)


def whole_characters(text: bytes, gone: np.ndarray) -> np.ndarray:
    """Marks of bytes, widened to all bytes of every character that they touch."""
    character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return np.bincount(character, gone)[character] > 0


def remove_repeats(
    documents: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, carry: str = "doc_id", keep_first: bool = False, characters: bool = False
) -> DataFrame:
    """One row per document: doc_id (or another column to carry), n_bytes, removed (runs of bytes, each from start up to stop) and kept, the bytes left.

    A byte goes if a string of ``length`` bytes around it also starts anywhere else, in
    the same text or another; all copies go. With ``keep_first``, only strings that a document
    with a smaller doc_id has go; a null id counts as larger than all others. With ``characters``,
    characters go whole. Null text is empty, a shorter text stays whole, and repeated rows are
    copies of each other. Strings count as equal by 64-bit fingerprints.
    """
    spark = documents.sparkSession
    search = Search(as_bytes, length, anchor, earlier_only=keep_first)
    search = search._replace(splitters=sample_splitters(documents, search, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    kind = documents.schema[carry].dataType.simpleString()
    runs = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_batches(batches):
            removed, kept = [], []
            for text, marks in zip(texts, rows.column("marks"), strict=True):
                removed.append([])
                if marks.is_valid:
                    gone = covered(marks.values.to_numpy(), len(text), search)
                    gone = whole_characters(text, gone) if characters else gone
                    borders = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                    removed[-1] = [{"start": a, "stop": b} for a, b in zip(borders[::2], borders[1::2], strict=True)]
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                kept.append(text)
            arrays = [rows.column(carry), pa.array(map(len, texts), pa.int64()), pa.array(removed, runs), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, [carry, "n_bytes", "removed", "kept"])

    return with_repeats(documents, search, carry).mapInArrow(cut, f"{carry} {kind}, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")


def removal_report(documents: DataFrame) -> DataFrame:
    """remove_repeats() as counts and a digest of what is kept."""
    return remove_repeats(documents).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated strings take from every document."""
    return removal_report(read_table(spark, data_dir, "documents"))
