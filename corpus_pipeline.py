"""The way from raw documents to training tokens, one stage after the other.

Each stage takes the documents that the one before kept and returns those that it
keeps, with the same columns; the last returns their tokens. What a stage returns is
written and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import decode_tokens, default_vocabulary, encode_texts, read_ranks
from tillroll.llm.decontamination import find_overlap, has_window
from tillroll.llm.jaccard_join import row_key, surplus_of_groups
from tillroll.llm.quality_rules import judge
from tillroll.llm.suffix_dedup import remove_repeats
from tillroll.llm.tables import read_table
from tillroll.workspace import materialize


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Documents with all their columns also in one, `document`, which operators carry along."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    # A plain filter would be pushed below the measures and work them out anew for every word.
    return judge(_whole_rows(docs), carry="document").select(F.inline(F.when(F.col("kept"), F.array("document"))))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that links of similar shingle sets connect, keep the one with the least doc_id.

    Repeated rows become one. Documents are told apart by doc_id and text, so other texts
    under the same id, or without one, stay.
    """
    keyed = docs.select(row_key().alias("row_key"), F.struct("*").alias("document"))
    # Most documents stay as they are. The list of the others is short, so whole texts needn't be shuffled to meet it.
    surplus = materialize(surplus_of_groups(docs), "surplus")
    repeated = keyed.join(surplus.filter("stays").select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return keyed.join(surplus.select("row_key"), "row_key", "left_anti").union(repeated).select("document.*")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long strings that a document with a smaller doc_id has; a document of which no word is left goes.

    Characters are cut whole. Other texts stay as they are, but for null, which becomes empty.
    n_chars, where there is one, follows the text. Repeated rows keep their strings.
    """
    others = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    cut = remove_repeats(others, carry="document", keep_first=True, characters=True).withColumn("text", F.col("kept").cast("string")).filter(r"size(removed) = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    fresh = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        fresh["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[fresh.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item; shorter items are too common to tell."""
    benchmark = read_table(spark, data_dir, "benchmark").filter(has_window("text"))
    return find_overlap(_whole_rows(docs), benchmark, carry="document").filter(F.size("hit_words") == 0).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers, and a digest of what they decode to."""
    ranks = read_ranks(default_vocabulary())
    # Saved in between, so that no task keeps two Python workers and two lots of texts in memory.
    encoded = materialize(encode_texts(docs, ranks), "token-ids")
    return decode_tokens(encoded, ranks).select(
        "doc_id", F.expr("cast(length(token_ids) div 4 as bigint)").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", cut_repeated_strings),
    ("benchmark text", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
