"""Hashed sparse text features and the online optimiser that fits weights to them."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import PUNCTUATION, Words


class Features(NamedTuple):
    """Counted features of a batch: entry i says that text row[i] has feature slot[i] value[i] times."""

    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray
    n_rows: int


def _count(rows: np.ndarray, slots: np.ndarray, bits: int, n_rows: int) -> Features:
    keys = np.sort((rows.astype(np.int64) << bits) | slots.astype(np.int64))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    return Features((keys[first] >> bits).astype(np.int32), (keys[first] & ((1 << bits) - 1)).astype(np.int32), counts.astype(np.float32), n_rows)


def in_parts(extract: Callable[[list[bytes]], Features], texts: list[bytes], part: int = 100) -> Features:
    """Features of many texts, taken from a few at a time to bound the memory in between."""
    begins = range(0, max(1, len(texts)), part)
    found = [extract(texts[i : i + part]) for i in begins]
    rows = np.concatenate([f.row + np.int32(i) for i, f in zip(begins, found, strict=True)])
    return Features(rows, np.concatenate([f.slot for f in found]), np.concatenate([f.value for f in found]), len(texts))


def char_ngrams(texts: list[bytes], orders: tuple[int, ...], bits: int) -> Features:
    """Runs of 1 to 3 characters, whole texts, hashed to 2**bits slots."""
    decoded = [text.decode() for text in texts]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in decoded])
    rows, slots = [], []
    for order in orders:
        n = max(0, len(codes) - order + 1)
        gram = codes[:n] + np.uint64(order << 21)
        for step in range(1, order):
            gram = gram * np.uint64(0x9E3779B97F4A7C15) + codes[step : step + n]
        inside = owner[:n] == owner[order - 1 :]
        slots.append((gram * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits))[inside])
        rows.append(owner[:n][inside])
    return _count(np.concatenate(rows), np.concatenate(slots), bits, len(texts))


def word_counts(texts: list[bytes], bits: int, stems: tuple[int, ...] = ()) -> Features:
    """Lower-cased words of letters and digits, and their first bytes, hashed to 2**bits slots.

    Stems let inflected and compound forms share what is learned about one of them.
    """
    words = Words(texts, PUNCTUATION, lower=True)
    codes = np.concatenate([words.codes, *map(words.stems, stems)])
    return _count(np.tile(words.text, 1 + len(stems)), codes >> np.uint64(64 - bits), bits, len(texts))


def bounded_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """``most`` rows, or all of fewer: those whose keys have the least hashes.

    The choice is the same in every run and doesn't depend on how rows are stored, but
    for rows with equal keys, of which any are taken.
    """
    hashed = F.xxhash64(key)
    # The hashes alone tell where to stop and how many rows with the last one belong to the
    # sample. The others stay where they are, so that no task gets the whole sample.
    least = rows.select(hashed.alias("hash")).orderBy("hash").limit(most)
    last = least.groupBy("hash").count().orderBy(F.desc("hash")).first()
    if last is None:
        return rows.limit(0)
    return rows.filter(hashed < last["hash"]).union(rows.filter(hashed == last["hash"]).limit(last["count"]))


def within_bytes(sample: DataFrame, most: int) -> DataFrame:
    """As many rows of a bounded sample as have ``most`` bytes of text together, in the order of a hash."""
    upto = Window.orderBy(F.xxhash64("text")).rowsBetween(Window.unboundedPreceding, 0)
    return sample.withColumn("_bytes", F.sum(F.octet_length("text")).over(upto)).filter(F.col("_bytes") <= most).drop("_bytes")


class Ftrl:
    """Follow-the-regularised-leader with elastic-net penalties, one column of weights a class."""

    def __init__(self, slots: int, classes: int, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1):
        self.z = np.zeros((slots, classes))
        self.n = np.zeros((slots, classes))
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Weights of these slots; exactly 0 while the L1 penalty holds them there."""
        z = self.z[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((1 + np.sqrt(self.n[at])) / self.rate + self.l2))

    def step(self, at: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        """Take in one example's gradient; weights are those it was computed with."""
        squared = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(squared) - np.sqrt(self.n[at])) / self.rate * weights
        self.n[at] = squared
