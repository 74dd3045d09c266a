"""Cross-tokenizer alignment: which tokens of two vocabularies end at the same byte of a text.

Where tokens of both end, a text is cut into groups, and the two tokens that end there are
linked. How often the whole collection links a pair tells which tokens stand for each other.

The links are counted by external spill counting. A task gathers links up to a bound, sums
them up by pair and spills them as runs, sorted, parted by radix and packed with zstd. A
k-way heap merge of all runs of a radix then counts each pair. Runs are in order of the
second vocabulary's token, so the highest count of a token is known as soon as the merge
leaves it. Summed before they move, the links of a very frequent token are a few rows.

Of two tokens that end together one is the end of the other. There are thus no more pairs
than twice the bytes of both vocabularies, however large the collection: their counts go to
every task, which adds up what each text's links contribute.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.byte_bpe import SPLIT
from tillroll.llm.fingerprints import text_batches
from tillroll.llm.tables import read_table
from tillroll.workspace import materialize

#: Texts are encoded in parts of about this many characters, cut where no token of either vocabulary can cross.
PART_CHARS = 1_000_000
CUT = re.compile(r"(?<=[^\s]) (?=[^\s])")
#: Links that a task gathers before it spills them, and ranges that the runs are parted by.
HELD_LINKS = 4_000_000
RADIX = 256


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Tokens of a byte-level BPE vocabulary in JSON as bytes, with their ids; special tokens are left out."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary = content["model"]["vocab"]
    merged = [vocabulary["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("merges must be in the order of their tokens' ids")
    # Visible characters stand for their own byte, and those from 256 on for the other bytes in order.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items() if token not in special}


def parts(text: str) -> Iterator[str]:
    """A text in parts; between two of them one space is left out, which both encoders put before every part."""
    begin = 0
    while len(text) - begin > PART_CHARS:
        cut = CUT.search(text, begin + PART_CHARS)
        if not cut:
            break
        yield text[begin : cut.start()]
        begin = cut.end()
    yield text[begin:]


class Aligner:
    """Encodes texts with a byte-level BPE (first) and a piece vocabulary (second), a space before each, and links their tokens."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self._first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._second.id_to_piece(i) for i in range(self._second.vocab_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("a piece may hold spaces only at its start")
        self._pieces = [bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.first_size = max(ranks.values()) + 1
        self._first_lengths = np.zeros(self.first_size, np.int64)
        self._first_lengths[list(ranks.values())] = list(map(len, ranks))
        self._second_lengths = np.fromiter(map(len, self._pieces), np.int64)
        self.pair_type = np.min_scalar_type(self.first_size * len(pieces))
        ends = (",", "|"), (",", ";")
        self._names = [f"{i}{end}".encode() for n, two in zip((self.first_size, len(pieces)), ends, strict=True) for i in range(n) for end in two]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both, or None where the second's tokens don't give the text back."""
        pieces = list(parts(text))
        second = [i for ids in self._second.encode(pieces, num_threads=1) for i in ids]
        if not text or b"".join(map(self._pieces.__getitem__, second)) != b" " + text.encode():
            return None
        first = [self._first.encode_to_numpy(" " + piece, disallowed_special=()) for piece in pieces]
        return np.concatenate(first).astype(np.int64), np.array(second, np.int64)

    def align(self, first: np.ndarray, second: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Groups as text, first ids|second ids, parted by semicolons; and the linked pairs, the second id counting for more."""
        first_ends, second_ends = np.cumsum(self._first_lengths[first]), np.cumsum(self._second_lengths[second])
        beside = np.searchsorted(second_ends, first_ends)
        first_last = second_ends[beside] == first_ends
        first_at, second_at = np.flatnonzero(first_last), beside[first_last]
        second_last = np.zeros(len(second), bool)
        second_last[second_at] = True
        # Each group's first ids stand before its second ids.
        names = np.empty(len(first) + len(second), np.int64)
        first_group, second_group = np.cumsum(first_last) - first_last, np.cumsum(second_last) - second_last
        names[np.arange(len(first)) + np.append(0, second_at + 1)[first_group]] = first * 2 + first_last
        names[np.arange(len(second)) + (first_at + 1)[second_group]] = (self.first_size + second) * 2 + second_last
        groups = b"".join(map(self._names.__getitem__, names.tolist()))[:-1]
        return groups, (second[second_at] * self.first_size + first[first_at]).astype(self.pair_type)


def align_texts(documents: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, groups_sha256 and links, its linked pairs as packed numbers.

    A text that is null, empty or not given back by the second vocabulary has no tokens and
    an empty groups_sha256. Repeated rows are documents of their own; further columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast((ranks, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for rows, texts in text_batches(batches):
            found = []
            for text in texts:
                if ids := aligner.encode(text.decode()):
                    groups, links = aligner.align(*ids)
                    found.append((len(ids[0]), len(ids[1]), len(links), hashlib.sha256(groups).hexdigest(), links.tobytes()))
                else:
                    found.append((0, 0, 0, "", b""))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")


def _runs(pairs: np.ndarray, first_size: int) -> pa.RecordBatch:
    """Sorted pairs and how often each occurs, packed for each radix of the second id."""
    pairs, counts = np.unique(pairs, return_counts=True)
    pairs = pairs.astype(np.int64)
    radix = pairs // first_size % RADIX
    pack = zstandard.ZstdCompressor(level=1).compress
    runs = [(r, pack(np.concatenate([pairs[own], counts[own]]).tobytes())) for r in range(RADIX) if len(own := np.flatnonzero(radix == r))]
    return pa.RecordBatch.from_arrays([pa.array([r for r, _ in runs], pa.int32()), pa.array([run for _, run in runs], pa.binary())], ["radix", "run"])


def _read_run(run: bytes) -> Iterator[tuple[int, int]]:
    pairs, counts = np.frombuffer(zstandard.ZstdDecompressor().decompress(run), np.int64).reshape(2, -1)
    return zip(pairs.tolist(), counts.tolist(), strict=True)


def count_pairs(aligned: DataFrame, first_size: int, pair_type: np.dtype, held_links: int = HELD_LINKS) -> DataFrame:
    """(a, b, n, best): how many links hold each pair, and whether none of b's pairs has more."""

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for links in batch.column("links"):
                held.append(np.frombuffer(links.as_buffer(), pair_type))
                size += len(held[-1])
                if size >= held_links:
                    yield _runs(np.concatenate(held), first_size)
                    held, size = [], 0
        if size:
            yield _runs(np.concatenate(held), first_size)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = ((radix, run) for batch in batches for radix, run in zip(batch.column("radix").to_pylist(), batch.column("run").to_pylist(), strict=True))
        for _, runs in groupby(packed, itemgetter(0)):
            merged = heapq.merge(*(_read_run(run) for _, run in runs))
            counted = ((pair, sum(n for _, n in same)) for pair, same in groupby(merged, itemgetter(0)))
            rows = []
            for b, own in groupby(counted, lambda row: row[0] // first_size):
                own = list(own)
                most = max(n for _, n in own)
                rows += [(pair % first_size, b, n, n == most) for pair, n in own]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["a", "b", "n", "best"])

    runs = aligned.select("links").mapInArrow(spill, "radix int, run binary")
    return runs.repartition("radix").sortWithinPartitions("radix").mapInArrow(merge, "a long, b long, n long, best boolean")


def alignment_report(documents: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """align_texts() with what the collection's counts say of each document's links.

    n_best counts links whose pair is the most frequent of its second token, ties included;
    count_sum adds up how often the collection has each link's pair.
    """
    aligner = Aligner(ranks, model)
    first_size, pair_type = aligner.first_size, aligner.pair_type
    aligned = materialize(align_texts(documents, ranks, model), "aligned")
    counts = count_pairs(aligned, first_size, pair_type).toPandas()  # bounded by the vocabularies
    pairs = counts.b.to_numpy(np.int64) * first_size + counts.a.to_numpy(np.int64)
    order = np.argsort(pairs)
    shared = documents.sparkSession.sparkContext.broadcast((pairs[order].astype(pair_type), counts.n.to_numpy(np.int64)[order], counts.best.to_numpy(bool)[order]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            places = [np.searchsorted(pairs, np.frombuffer(links.as_buffer(), pair_type)) if len(links.as_buffer()) else [] for links in batch.column("links")]
            sums = [pa.array([int(values[at].sum()) if len(at) else 0 for at in places], pa.int64()) for values in (best, n)]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "links"} | dict(zip(("n_best", "count_sum"), sums, strict=True))
            columns["n_links"] = columns["n_groups"]
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return aligned.mapInArrow(add_up, f"doc_id {kind}, {', '.join(f'{name} long' for name in names[1:-1])}, groups_sha256 string")


def default_vocabularies() -> tuple[dict[bytes, int], bytes]:
    """The byte-level and the piece vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return byte_level_ranks(os.path.join(folder, "byte_bpe_50k.json")), model.read()


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of every document."""
    return alignment_report(read_table(spark, data_dir, "documents"), *default_vocabularies())
