"""Byte-level BPE encoding and decoding as a monoid over texts.

The encodings of two neighbouring texts can be joined: only tokens near the seam
can change. A window around the seam is encoded anew, grown on both sides until it
reaches a place where the split pattern always cuts: before white space that
follows a visible character. No match runs across such a place and none looks
behind it, so the tokens outside the window are final. A long text is encoded as a
balanced tree of such joins over short leaves; decoding concatenates up the same
tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import text_batches
from tillroll.llm.tables import read_table

#: The pattern that belongs to the vocabulary; each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters with the Unicode property White_Space, which is what \s means in that pattern.
WHITE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CUT = re.compile(rf"(?<=[^{WHITE}])[{WHITE}]")
LEAF_CHARS = 4096
LEAF_TOKENS = 4096


class Codec:
    """Encodes and decodes with one vocabulary of ranked byte strings; what only one of both needs is made on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks

    @cached_property
    def _leaf(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self._ranks, special_tokens={})

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self._ranks.items()}

    def _ids(self, text: str) -> np.ndarray:
        return self._leaf.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """The encoding of left + right, given the encoding of each."""
        begin = end = None
        reach = 64
        while begin is None or end is None:
            if begin is None:
                cuts = [m.start() for m in CUT.finditer(left, max(0, len(left) - reach))]
                begin = cuts[-1] if cuts else 0 if reach >= len(left) else None
            if end is None:
                cut = CUT.search(right, 0, reach)
                end = cut.start() if cut else len(right) if reach >= len(right) else None
            reach *= 2
        kept = len(left_ids) - len(self._ids(left[begin:]))
        return np.concatenate([left_ids[:kept], self._ids(left[begin:] + right[:end]), right_ids[len(self._ids(right[:end])) :]])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens are ordinary text."""
        if len(text) <= LEAF_CHARS:
            return self._ids(text)
        left, right = text[: len(text) // 2], text[len(text) // 2 :]
        return self.join(left, self.encode(left), right, self.encode(right))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for, whether or not they are whole characters."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self._tokens.__getitem__, ids.tolist()))
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per row: doc_id and token_ids, the text's ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens. Repeated rows are encoded each by itself;
    further input columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for rows, texts in text_batches(batches):
            ids = pa.array([codec.encode(text.decode()).tobytes() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids], ["doc_id", "token_ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids binary")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per row: doc_id, token_ids and decoded, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for rows, ids in text_batches(batches, "token_ids"):
            decoded = pa.array([codec.decode(np.frombuffer(x, "<u4")) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns, decoded], [*rows.schema.names, "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {kind}, token_ids binary, decoded binary")


def token_digests(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token counts and digests of the ids and of the text they decode to, one row per document."""
    return decode_tokens(encode_texts(documents, ranks), ranks).select(
        "doc_id",
        F.expr("cast(length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return token_digests(read_table(spark, data_dir, "documents"), read_ranks(default_vocabulary()))
