"""Finds every window of units (bytes or words) that occurs more than once in a collection.

Listing all windows of a large collection costs many times its size, so this works
in two steps that together are exact:

1. Each text is winnowed to anchors. Every window holds at least one, and equal
   windows hold equal ones. Anchors meet by fingerprint. One whose whole
   surroundings occur elsewhere too is settled: all windows around it repeat. One
   that has no twin proves that no window around it repeats.
2. What is left are anchors near the ends of repeated passages, few in most
   collections. The windows around them are listed and meet by fingerprint.

Copies inside one batch of a task are settled there, and only one of them is sent to
meet the others, so a passage that a third of all texts share doesn't gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import BYTE_CODES, Rolling, Words, join_texts, mix, text_batches, winnow
from tillroll.workspace import materialize

ROWS = "bucket int, gram long, around long, doc long, key long, place int, state byte"
#: state of a row: it waits for an answer, it has one and informs others, or it only carries its answer.
OPEN, INFORMS, SETTLED = 0, 1, 2
#: kind of an anchor: its surroundings repeat, its windows have to be listed, or both.
REPEATS, LISTS = 1, 2
LAST = np.iinfo(np.int64).max


class Units(NamedTuple):
    """Codes of a batch's units; text i has those from begins[i] up to ends[i]."""

    codes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    leads: np.ndarray | None


def as_bytes(texts: list[bytes]) -> Units:
    """Every byte is a unit; leads are the four bytes from each on, as a number."""
    data, begins, ends = join_texts(texts)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint64)
    n = len(data)
    leads = padded[:n] << np.uint64(24) | padded[1 : n + 1] << np.uint64(16) | padded[2 : n + 2] << np.uint64(8) | padded[3 : n + 3]
    return Units(BYTE_CODES[data], begins, ends, leads)


def as_words(texts: list[bytes]) -> Units:
    """Every word is a unit."""
    words = Words(texts)
    return Units(words.codes, words.firsts[:-1], words.firsts[1:], None)


class Search(NamedTuple):
    """What repeats: windows of this many units, found by anchors of ``gram`` units.

    With earlier_only, a window counts as repeated only where its text isn't the
    first by doc_id to hold it. splitters part the fingerprints into ranges; without
    them they are dealt out by their own value.
    """

    units: Callable[[list[bytes]], Units]
    window: int
    gram: int
    earlier_only: bool = False
    splitters: np.ndarray | None = None

    def anchors(self, units: Units) -> np.ndarray:
        grams = Rolling(units.codes).every(self.gram)
        return winnow(grams, self.window - self.gram + 1, self.whole_windows(units))

    def whole_windows(self, units: Units) -> np.ndarray:
        """Whether the window that starts at a unit ends within the same text."""
        edges = np.zeros(len(units.codes) + 1, np.int32)
        long = units.ends - units.begins >= self.window
        np.add.at(edges, units.begins[long], 1)
        np.add.at(edges, units.ends[long] - self.window + 1, -1)
        return np.cumsum(edges[:-1]) > 0

    def bucket(self, units: Units, places: np.ndarray, grams: np.ndarray, n: int) -> np.ndarray:
        if self.splitters is None:
            return (grams >> np.uint64(33)).astype(np.int64) % n
        return np.searchsorted(self.splitters, range_key(units.leads[places], grams), "right")


def range_key(leads: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Orders by leading bytes; what shares them is parted further by its fingerprint."""
    return leads << np.uint64(32) | grams >> np.uint64(32)


class Order(NamedTuple):
    """Rows sorted by several keys, and where a new first key and a new pair of keys begins."""

    rows: np.ndarray
    new_first: np.ndarray
    new_pair: np.ndarray


def multikey_quicksort(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> Order:
    """Sort by quicksort on one key at a time; the next key is looked at only among rows that tie so far."""
    rows = np.argsort(first)
    starts = []
    new = np.ones(len(rows), bool)
    new[1:] = first[rows[1:]] != first[rows[:-1]]
    for key in (second, third):
        starts.append(new)
        alone = new & np.append(new[1:], True)
        tied = np.flatnonzero(~alone)
        group = np.cumsum(new)[tied]
        rows[tied] = rows[tied][np.lexsort((key[rows[tied]], group))]
        new = new.copy()
        new[1:] |= key[rows[1:]] != key[rows[:-1]]
    return Order(rows, *starts)


def _answered(order: Order, doc: np.ndarray, earlier_only: bool) -> np.ndarray:
    """By sorted row: whether another row with the same pair of keys makes it a repeat."""
    begin = np.flatnonzero(order.new_pair)
    sizes = np.diff(np.append(begin, len(order.rows)))
    if earlier_only:
        return doc[order.rows] > np.repeat(doc[order.rows[begin]], sizes)
    return np.repeat(sizes > 1, sizes)


class Found(NamedTuple):
    """Fingerprinted places of a batch, each with its text's number."""

    places: np.ndarray
    grams: np.ndarray
    around: np.ndarray
    owner: np.ndarray
    settled: np.ndarray


def _rows(search: Search, units: Units, found: Found, batch: pa.RecordBatch, n: int) -> pa.RecordBatch:
    """Rows for the meeting of fingerprints, after settling what repeats inside this batch.

    A place settled before only informs others; its own answer is known.
    """
    doc = batch.column("doc").to_numpy(zero_copy_only=False)[found.owner]
    key = batch.column("key").to_numpy(zero_copy_only=False)[found.owner]
    order = multikey_quicksort(found.grams, found.around, doc)
    repeats, settled = _answered(order, doc, search.earlier_only), found.settled[order.rows]
    needed = order.new_pair | ~settled
    state = np.where(order.new_pair & (repeats | settled), INFORMS, np.where(repeats, SETTLED, OPEN))[needed]
    # Back in the order of the texts: rows of one text share their last columns, which then compress well.
    by_text = np.argsort(order.rows[needed])
    rows, state = order.rows[needed][by_text], state[by_text]
    places, grams = found.places[rows], found.grams[rows]
    spread = key[rows].view(np.uint64) % np.uint64(n)
    columns = {
        "bucket": np.where(state == SETTLED, spread.astype(np.int64), search.bucket(units, places, grams, n)).astype(np.int32),
        "gram": grams.view(np.int64),
        "around": found.around[rows].view(np.int64),
        "doc": doc[rows],
        "key": key[rows],
        "place": (places - units.begins[found.owner[rows]]).astype(np.int32),
        "state": state.astype(np.int8),
    }
    return pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})


def _find_anchors(search: Search, n: int) -> Callable:
    """Step 1: anchors with fingerprints of themselves and of all windows around them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            units = search.units(texts)
            places = search.anchors(units)
            owner = np.searchsorted(units.ends, places, "right")
            low = np.maximum(units.begins[owner], places - (search.window - search.gram))
            high = np.minimum(units.ends[owner], places + search.window)
            rolling = Rolling(units.codes)
            clipped = mix((places - low).astype(np.uint64) << np.uint64(32) | (high - places).astype(np.uint64))
            grams, around = rolling.runs(places, places + search.gram), rolling.runs(low, high) ^ clipped
            yield _rows(search, units, Found(places, grams, around, owner, np.zeros(len(places), bool)), batch, n)

    return find


def _find_windows(search: Search, n: int) -> Callable:
    """Step 2: all windows around the anchors that asked for it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            units = search.units(texts)
            anchors = batch.column("anchors")
            codes = anchors.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(texts)), anchors.value_lengths().to_numpy(zero_copy_only=False))
            places = (codes >> 2) + units.begins[owner]
            marked = []
            for kind in (REPEATS, LISTS):
                edges = np.zeros(len(units.codes) + 1, np.int32)
                own = (codes & kind) > 0
                np.add.at(edges, np.maximum(places[own] - (search.window - search.gram), units.begins[owner[own]]), 1)
                np.add.at(edges, places[own] + 1, -1)
                marked.append(np.cumsum(edges[:-1]) > 0)
            starts = np.flatnonzero(marked[1] & search.whole_windows(units))
            grams = Rolling(units.codes).runs(starts, starts + search.window)
            found = Found(starts, grams, np.zeros(len(starts), np.uint64), np.searchsorted(units.ends, starts, "right"), marked[0][starts])
            yield _rows(search, units, found, batch, n)

    return find


def _meet(search: Search) -> Callable:
    """Give every open row of a bucket its answer; equal fingerprints are always in one bucket."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if table is None:
            return
        gram, around, doc, key, place, state = (table.column(c).to_numpy() for c in ("gram", "around", "doc", "key", "place", "state"))
        settled = state == SETTLED
        order = multikey_quicksort(*(x[~settled] for x in (gram, around, doc)))
        rows = np.flatnonzero(~settled)[order.rows]
        repeats = _answered(order, doc[~settled], search.earlier_only)
        gram_of = np.cumsum(order.new_first) - 1
        surroundings = np.bincount(gram_of, order.new_pair)[gram_of] if len(rows) else gram_of
        informs = state[rows] == INFORMS
        if not search.earlier_only:
            repeats = repeats | informs
        unsettled = np.bincount(gram_of, ~repeats)[gram_of] > 0 if len(rows) else repeats
        lists = (surroundings > 1) & unsettled & (order.new_pair | ~repeats)
        kind = np.concatenate([REPEATS * repeats + LISTS * lists, np.full(settled.sum(), REPEATS)]).astype(np.int8)
        rows = np.concatenate([rows, np.flatnonzero(settled)])
        rows, kind = rows[kind > 0], kind[kind > 0]
        yield pa.RecordBatch.from_pydict({"key": pa.array(key[rows]), "place": pa.array(place[rows]), "kind": pa.array(kind)})

    return meet


def _by_text(places: DataFrame, code: str, name: str) -> DataFrame:
    """All codes of a text in one row, once each however many rows share the text; bounded by its length."""
    return places.selectExpr("key", f"{code} as code").groupBy("key").agg(F.collect_set("code").alias(name))


def with_repeats(documents: DataFrame, search: Search, carry: str = "doc_id") -> DataFrame:
    """Rows of the carried column, text, doc (their rank) and marks, from which covered() tells the repeated units.

    A search for earlier documents ranks them by doc_id.

    Rows equal in doc_id and text are documents of their own that share their marks.
    """
    spark = documents.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)) if search.earlier_only else F.lit(0).cast("long")
    key = F.xxhash64("doc_id", "text").alias("key")
    # Both joins below ask for the same columns, so Spark shuffles the texts once.
    keyed = documents.select(carry, "text", key, rank.alias("doc"))
    answers = "key long, place int, kind byte"
    anchors = documents.select("text", rank.alias("doc"), key).mapInArrow(_find_anchors(search, n), ROWS)
    anchors = materialize(anchors.repartitionById(n, "bucket").mapInArrow(_meet(search), answers), "anchors")
    open_texts = _by_text(anchors, "cast(place as bigint) * 4 + kind", "anchors").filter(F.exists("anchors", lambda a: a.bitwiseAND(LISTS) > 0))
    windows = keyed.join(open_texts, "key").select(carry, "text", "doc", "key", "anchors").mapInArrow(_find_windows(search, n), ROWS)
    windows = windows.repartitionById(n, "bucket").mapInArrow(_meet(search), answers)
    repeated = F.col("kind").bitwiseAND(REPEATS) > 0
    marks = anchors.filter(repeated).selectExpr("key", "cast(place as bigint) * 2 as mark").union(windows.filter(repeated).selectExpr("key", "cast(place as bigint) * 2 + 1"))
    return keyed.join(_by_text(marks, "mark", "marks"), "key", "left").select(carry, "text", "doc", "marks")


def covered(marks: np.ndarray, size: int, search: Search) -> np.ndarray:
    """Whether each of a text's units lies in a repeated window."""
    places, single = marks >> 1, (marks & 1) == 1
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, np.where(single, places, np.maximum(places - (search.window - search.gram), 0)), 1)
    np.add.at(edges, np.minimum(places + search.window, size), -1)
    return np.cumsum(edges[:-1]) > 0
