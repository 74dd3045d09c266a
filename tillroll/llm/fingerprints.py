"""Rolling fingerprints of bytes and words, computed for many texts at once with NumPy.

A batch of texts is laid end to end with one separator byte after each. A
polynomial prefix hash over the codes of the units (bytes or words) then gives
the fingerprint of any run of units by one subtraction and one product, so
every helper here works on whole arrays and never loops over characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes of text that one call of a batch function handles together.
BATCH_BYTES = 500_000
#: Space and the controls from tab to carriage return part words; every other byte belongs to one.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII character but letters and digits; characters beyond ASCII belong to words.
PUNCTUATION = np.isin(np.arange(256), [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash evenly over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.ones(size, np.uint64)
    filled = 1
    while filled < size:
        step = min(filled, size - filled)
        powers[filled : filled + step] = powers[:step] * np.uint64(pow(base, filled, 1 << 64))
        filled += step
    return powers


def _size(n: int) -> int:
    """A power of two of at least n, so that few tables of powers are built."""
    return 1 << max(16, int(n).bit_length())


class Rolling:
    """Fingerprints of runs of consecutive codes."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        size = _size(self.n + 1)
        self.prefix = np.zeros(self.n + 1, np.uint64)
        np.cumsum(codes * _powers(_BASE, size)[: self.n], out=self.prefix[1:])
        self._inverse = _powers(_INVERSE, size)

    def every(self, length: int) -> np.ndarray:
        """Of each run of this length, by its start."""
        if self.n < length:
            return np.zeros(0, np.uint64)
        return mix((self.prefix[length:] - self.prefix[:-length]) * self._inverse[: self.n - length + 1])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Of the runs from starts up to, not including, ends."""
        return mix((self.prefix[ends] - self.prefix[starts]) * self._inverse[starts])


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with a line feed after each; where each text starts; where it ends."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + 1) - 1
    return data, ends - lengths, ends


class Words:
    """The words of a batch of texts: where each starts and ends, its text's number and its code."""

    def __init__(self, texts: list[bytes], separators: np.ndarray = SPACES, lower: bool = False):
        data, _, text_ends = join_texts(texts)
        if lower:
            data = LOWER[data]
        apart = np.concatenate([[True], separators[data]])
        change = np.flatnonzero(apart[1:] != apart[:-1])
        self.starts, self.ends = change[::2], change[1::2]
        self._bytes = Rolling(BYTE_CODES[data])
        self.codes = self._bytes.runs(self.starts, self.ends) | np.uint64(1)
        #: firsts[i] to firsts[i + 1] are the words of text i.
        self.firsts = np.concatenate([[0], np.searchsorted(self.starts, text_ends)])
        self.counts = np.diff(self.firsts)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def stems(self, length: int) -> np.ndarray:
        """Codes of the first bytes of each word, or of all of a shorter one."""
        return self._bytes.runs(self.starts, np.minimum(self.ends, self.starts + length)) + np.uint64(length)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of this width, by doubling the width covered."""
    covered = 1
    while covered < width and len(values):
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def winnow(hashes: np.ndarray, width: int, inside: np.ndarray) -> np.ndarray:
    """Positions that hold the least hash of some run of ``width`` positions, leftmost if tied.

    Equal runs choose equal places, so two texts that share a run share an anchor in
    it. inside says, by its start, whether a run lies within one text.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    bits = np.uint64(int(len(hashes)).bit_length())
    least = window_minima((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64), width)
    places = (least[inside[: len(least)]] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return places[np.concatenate([[True], places[1:] != places[:-1]])] if len(places) else places


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the incoming batches with about BATCH_BYTES of text each, and their texts as UTF-8.

    A null text counts as empty. A single longer text makes a slice of its own. Only one
    slice's texts are held at a time, besides the batch itself.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())

        def part(begin: int, end: int) -> tuple[pa.RecordBatch, list[bytes]]:
            return batch.slice(begin, end - begin), [x or b"" for x in texts.slice(begin, end - begin).to_pylist()]

        begin = held = 0
        for i, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
            if held and held + length > BATCH_BYTES:
                yield part(begin, i)
                begin, held = i, 0
            held += length + 1
        if held:
            yield part(begin, len(texts))
