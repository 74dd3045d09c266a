"""Benchmark decontamination: Wu-Manber search for many test strings at once.

The strings are the 10-word windows of the benchmark items. A table says, for each
block of bytes, how far the search can move on when that block ends its window; only
where it says zero are the strings in the block's bucket compared. Texts are cut into
lanes that move in step, so each move is one NumPy operation over all lanes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import text_batches
from tillroll.llm.license_scan import TO_WORDS
from tillroll.llm.tables import read_table

WINDOW = 10
#: Benchmark text that one scan looks for; more is looked for in further scans.
BLOCK_CHARS = 8_000_000
BLOCK = 8
TABLE_BITS = 20
LANE = 4096
#: Strings are searched with others of like length, as the shortest bounds every move.
LENGTH_CLASSES = (0, 8, 24)


class WuManber:
    """Finds all occurrences of strings of at least two bytes in a long byte string."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.span = min(map(len, strings))
        self.block = min(BLOCK, self.span)
        self._mask = np.uint64((1 << (8 * self.block)) - 1)
        moves = self.span - self.block + 1
        heads = np.frombuffer(b"".join(s[: self.span] + bytes(8) for s in strings), np.uint8).reshape(len(strings), -1)
        self._shift = np.full(1 << TABLE_BITS, moves, np.int32)
        for place in range(moves):  # later places allow shorter moves
            slots = self._slots(np.ascontiguousarray(heads[:, place : place + 8]).view("<u8")[:, 0])
            np.minimum.at(self._shift, slots, moves - 1 - place)
        order = np.argsort(slots, kind="stable")
        self._members, self._suffixes = order, slots[order]
        self._heads = np.ascontiguousarray(heads[:, :8]).view("<u8")[:, 0] & self._mask

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks & self._mask) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Place and string number of each occurrence."""
        padded = text + bytes(8)
        blocks = np.ndarray((len(text) + 1,), "<u8", padded, strides=(1,))
        last = len(text) - self.span + 1
        at = np.arange(0, max(last, 0), LANE)
        stops = np.minimum(at + LANE, last)
        candidates = []
        while len(at):
            moves = self._shift[self._slots(blocks[at + self.span - self.block])]
            candidates.append(at[moves == 0])
            at = at + np.maximum(moves, 1)
            open_lanes = at < stops
            if not open_lanes.all():
                at, stops = at[open_lanes], stops[open_lanes]
        places = np.concatenate(candidates) if candidates else at
        slots = self._slots(blocks[places + self.span - self.block])
        begin, end = np.searchsorted(self._suffixes, slots), np.searchsorted(self._suffixes, slots, "right")
        sizes = end - begin
        places = np.repeat(places, sizes)
        members = self._members[np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(len(places))]
        alike = (blocks[places] & self._mask) == self._heads[members]
        for place, member in zip(places[alike].tolist(), members[alike].tolist(), strict=True):
            if text.startswith(self.strings[member], place):
                yield place, member


def windows_of(text: str | None, window: int = WINDOW) -> set[bytes]:
    """The item's windows as words with a space before and after each; a shorter item is one window."""
    words = (text or "").encode().translate(TO_WORDS).split()
    return {b" %b " % b" ".join(words[i : i + window]) for i in range(max(1, len(words) - window + 1))} if words else set()


def has_window(text: str, window: int = WINDOW) -> Column:
    """Whether the text in this column has enough words for a whole window."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")) >= window


def _hits(texts: list[bytes], searches: list[WuManber], items: dict[bytes, list]) -> Iterator[tuple[int, set[int], set]]:
    """For each text its number of words, the numbers of those inside an occurrence, and the items found."""
    lines = [b" %b " % b" ".join(text.translate(TO_WORDS).split()) for text in texts]
    begins = np.cumsum([0, *(len(line) + 1 for line in lines)])
    joined = b"\n".join([*lines, b""])
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    words: dict[int, set[int]] = defaultdict(set)
    found: dict[int, set] = defaultdict(set)
    for search in searches:
        for place, member in search.find(joined):
            text = int(np.searchsorted(begins, place, "right")) - 1
            string = search.strings[member]
            first = int(np.searchsorted(spaces, place) - np.searchsorted(spaces, begins[text]))
            words[text].update(range(first, first + string.count(b" ") - 1))
            found[text].update(items[string])
    for i, line in enumerate(lines):
        yield max(0, line.count(b" ") - 1) if len(line) > 2 else 0, words[i], found[i]


def _scan(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    items = shared.value
    by_length: dict[int, list[bytes]] = defaultdict(list)
    for string in items:
        by_length[max(least for least in LENGTH_CLASSES if least <= len(string))].append(string)
    searches = [WuManber(strings) for strings in by_length.values()]
    for rows, texts in text_batches(batches):
        counts, words, found = [], [], []
        earlier = zip(rows.column("hit_words").to_pylist(), rows.column("item_ids").to_pylist(), strict=True)
        for (n, hit, named), (old_words, old_items) in zip(_hits(texts, searches, items), earlier, strict=True):
            counts.append(n)
            words.append(sorted(hit.union(old_words)))
            found.append(sorted(named.union(old_items)))
        fresh = {"n_words": pa.array(counts, pa.int64()), "hit_words": pa.array(words, pa.list_(pa.int32())), "item_ids": pa.array(found, pa.list_(pa.string()))}
        yield pa.RecordBatch.from_arrays([fresh.get(name, rows.column(name)) for name in rows.schema.names], rows.schema.names)


def _blocks(benchmark: DataFrame) -> Iterator[dict[bytes, list]]:
    """Windows and the items that hold them, for a bounded part of the benchmark at a time."""
    items: dict[bytes, list] = defaultdict(list)
    held = 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct().toLocalIterator():
        for window in windows_of(row.text):
            items[window] += [row.item_id] if row.item_id is not None else []
        held += len(row.text or "")
        if held >= BLOCK_CHARS:
            yield dict(items)
            items, held = defaultdict(list), 0
    if items:
        yield dict(items)


def find_overlap(documents: DataFrame, benchmark: DataFrame, carry: str = "doc_id") -> DataFrame:
    """One row per document: doc_id (or another column to carry), n_words, hit_words (numbers of the words inside a benchmark window) and item_ids.

    Null texts have no words, on either side. An item without an id marks words but is
    not listed; ids are text, sorted as such. The benchmark is looked for in blocks of
    bounded size, each in a scan of its own over the rows that stream by, so it may be
    larger than a task's memory; an empty one marks nothing.
    """
    kind = documents.schema[carry].dataType.simpleString()
    empty = "cast(0 as bigint) n_words", "cast(array() as array<int>) hit_words", "cast(array() as array<string>) item_ids"
    found = documents.selectExpr(carry, "text", *empty)
    for items in [*_blocks(benchmark)] or [{}]:
        shared = documents.sparkSession.sparkContext.broadcast(items)
        found = found.mapInArrow(partial(_scan, shared=shared), f"{carry} {kind}, text string, n_words long, hit_words array<int>, item_ids array<string>")
    return found.select(carry, "n_words", "hit_words", "item_ids")


def overlap_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """find_overlap() as counts and a digest of the items."""
    return find_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every document overlaps with the benchmark."""
    return overlap_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
