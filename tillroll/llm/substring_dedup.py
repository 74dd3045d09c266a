"""Removes passages that an earlier document has.

Documents are joined on winnowed seeds, short runs of words that any shared passage
must contain. Around a seed, fingerprints of all windows that hold it are compared at
once; only where they differ are the windows compared one by one. That marks the same words
as extending every match both ways, without bringing pairs of texts together. Passages
of at least the threshold are cut from every document but the first that has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import text_batches
from tillroll.llm.repeats import Search, as_words, covered, with_repeats
from tillroll.llm.tables import read_table

#: Words that a shared passage must have.
LENGTH = 13
SEED = 6


def remove_shared(documents: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, n_words, removed (runs of words, each from start up to stop) and kept, the words left.

    A word goes if ``length`` words in a row around it also stand in a document with a
    smaller doc_id. A null id counts as larger than all others; rows with the same id
    take nothing from each other. Null text has no words. Runs of words count as equal
    by 64-bit fingerprints.
    """
    search = Search(as_words, length, seed, earlier_only=True)
    kind = documents.schema["doc_id"].dataType.simpleString()
    runs = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_batches(batches):
            counts, removed, kept = [], [], []
            for text, marks in zip(texts, rows.column("marks"), strict=True):
                words = text.split()
                counts.append(len(words))
                removed.append([])
                if marks.is_valid:
                    gone = covered(marks.values.to_numpy(), len(words), search)
                    borders = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                    removed[-1] = [{"start": a, "stop": b} for a, b in zip(borders[::2], borders[1::2], strict=True)]
                    words = [word for word, out in zip(words, gone.tolist(), strict=True) if not out]
                kept.append(b" ".join(words))
            arrays = [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, runs), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "removed", "kept"])

    return with_repeats(documents, search).mapInArrow(cut, f"doc_id {kind}, n_words long, removed array<struct<start:long,stop:long>>, kept string")


def removal_report(documents: DataFrame) -> DataFrame:
    """remove_shared() as counts and a digest of the kept words, joined by spaces."""
    return remove_shared(documents).select(
        "doc_id",
        "n_words",
        F.expr("aggregate(removed, 0L, (n, run) -> n + run.stop - run.start)").alias("n_removed"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What earlier documents leave of every document."""
    return removal_report(read_table(spark, data_dir, "documents"))
