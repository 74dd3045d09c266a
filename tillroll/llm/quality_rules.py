"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds one ratio of a document. The measures behind the ratios are
built-in Spark expressions, so a document is judged inside the scan's own stage,
without user functions and without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, words

SYMBOLS = r"[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "as", "at", "by", "for", "in", "is", "it", "of", "on", "or", "that", "the", "to", "was", "with",
    "das", "dem", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "und", "von", "zu",
    "avec", "de", "des", "en", "est", "et", "la", "le", "les", "pour", "que", "sur", "un", "une",
    "con", "del", "el", "las", "lo", "los", "no", "para", "por", "se", "su", "una", "y",
)


class Rule(NamedTuple):
    """Keep a document only if low <= ratio <= high; a bound of None is open."""

    ratio: str
    low: float | None
    high: float | None


#: The ratios that a rule may name, as SQL over the measures.
RATIOS = {
    "mean_word_chars": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "stop_word_share": "n_stop_words / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
}
RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.2),
    Rule("stop_word_share", 0.03, None),
    Rule("duplicate_line_share", None, 0.4),
)


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _repeated_places() -> Column:
    """Starts, in order, of the 3-word windows in ``grams`` whose hash occurs twice or more."""
    ranked = F.sort_array(F.transform("grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = F.transform(
        F.array(ranked),
        lambda r: F.transform(
            F.filter(r, lambda x, i: (x["h"] == F.get(r, i - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(r, i + 1)["h"]).eqNullSafe(True)),
            lambda x: x["i"],
        ),
    )
    return F.sort_array(twins[0])


def _covered(places: Column) -> Column:
    """Words inside the 3-word windows at these places, each counted once."""
    steps = F.transform(
        F.array(places),
        lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
            F.lit(0),
            lambda total, step: total + step,
        ),
    )
    return steps[0]


def measure(documents: DataFrame, carry: str = "doc_id") -> DataFrame:
    """Per row: the carried column and the measures that rules are made of.

    Null text has no words and all measures 0. Two different 3-word windows of one
    text count as equal only if their 64-bit hashes collide.
    """
    split = documents.select(carry, "text", words(F.col("text")).alias("words"), _lines(F.col("text")).alias("lines"))
    # Hashes are cheap to sort; only a text that repeats one has its places worked out.
    hashed = split.withColumn(
        "grams",
        F.expr("slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))), 1, greatest(size(words) - 2, 0))"),
    )
    repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    return hashed.select(
        carry,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, "")), F.lit(0)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _covered(_repeated_places())).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
    )


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One condition that holds if a document with words passes every rule."""
    passed = F.lit(True)
    for rule in rules:
        ratio = F.expr(RATIOS[rule.ratio])
        if rule.low is not None:
            passed = passed & (ratio >= rule.low)
        if rule.high is not None:
            passed = passed & (ratio <= rule.high)
    return passed


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES, carry: str = "doc_id") -> DataFrame:
    """One row per document with its doc_id, or another column to carry, its measures and verdict.

    A document fails outright with under 50 words or when over half of its words lie
    in repeated 3-word windows; otherwise the rules decide. Repeated rows are judged
    each by itself; further input columns are ignored.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = F.when(failed, False).otherwise(compile_rules(rules))
    return measure(documents, carry).select(carry, *measures, failed.alias("base_failed"), kept.alias("kept"), "n_lines", "n_stop_words")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and verdict of every document."""
    return judge(read_table(spark, data_dir, "documents"))
