"""Toxicity grades by cumulative-link ordinal regression.

One set of word weights gives a text its latent severity; ordered thresholds cut that
line into grades. All thresholds share the weights, so a mild example also teaches
where the severe ones lie. The result is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import text_batches
from tillroll.llm.tables import read_table
from tillroll.llm.text_features import Features, Ftrl, bounded_sample, in_parts, within_bytes, word_counts

BITS = 18
STEMS = (4, 5)
#: Most labelled texts that weights and thresholds are fitted on.
TRAINING_TEXTS = 10_000
#: Bytes of their text at most.
TRAINING_BYTES = 64_000_000
EPOCHS = 8
#: Words in fewer training texts than this get no weight: they would only tell those texts apart.
LEAST_TEXTS = 10
PENALTY = 3.0
SCALE = 6.0
LEAST_GAP = 0.2
#: A word is typical of toxic texts if this many times as frequent there, and in this share of them.
TYPICAL_RATIO, TYPICAL_SHARE = 20, 0.02


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _values(found: Features) -> np.ndarray:
    """Damped counts, each text's scaled to length SCALE so that long texts weigh no more than short ones."""
    values = np.log1p(found.value)
    lengths = np.sqrt(np.bincount(found.row, values**2, found.n_rows))
    return SCALE * values / np.maximum(lengths, 1e-12)[found.row]


def grade_toxic(found: Features, toxic: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from labels that only say toxic or not.

    Toxic texts are parted at the median share of words typical of them: those above it are severe.
    """
    slots = 1 << BITS
    in_toxic = np.bincount(found.slot[toxic[found.row]], minlength=slots) / max(1, toxic.sum())
    in_clean = np.bincount(found.slot[~toxic[found.row]], minlength=slots) / max(1, (~toxic).sum())
    typical = (in_toxic >= TYPICAL_SHARE) & (in_toxic > TYPICAL_RATIO * in_clean)
    words = np.bincount(found.row, found.value, len(toxic))
    share = np.bincount(found.row, found.value * typical[found.slot], len(toxic)) / np.maximum(words, 1)
    marked = share[toxic & (share > 0)]
    return np.where(toxic, 1 + (share > (np.median(marked) if len(marked) else 1)), 0)


def fit(found: Features, grades: np.ndarray) -> Model:
    """Fit weights and thresholds to counted words and grades 0 to K."""
    steps = max(1, int(grades.max(initial=0)))
    thresholds = np.arange(1.0, steps + 1)
    values = _values(found)
    common = np.bincount(found.slot, minlength=1 << BITS)[found.slot] >= LEAST_TEXTS
    found, values = Features(*(part[common] for part in found[:3]), found.n_rows), values[common]
    borders = np.searchsorted(found.row, np.arange(len(grades) + 1))
    model = Ftrl(1 << BITS, 1, rate=0.3, l1=PENALTY, l2=0.1)
    order = np.random.default_rng(1).permutation(len(grades))
    for epoch in range(EPOCHS):
        for i in order:
            own = slice(borders[i], borders[i + 1])
            at, x, k = found.slot[own], values[own], grades[i]
            weights = model.weights(at)
            below = np.concatenate([[0.0], _sigmoid(thresholds - x @ weights[:, 0]), [1.0]])
            slopes = below * (1 - below)
            chance = max(below[k + 1] - below[k], 1e-9)
            model.step(at, weights, (x * (slopes[k + 1] - slopes[k]) / chance)[:, None])
            rate = 0.05 / (1 + epoch)
            if k < steps:
                thresholds[k] += rate * slopes[k + 1] / chance
            if k > 0:
                thresholds[k - 1] -= rate * slopes[k] / chance
            thresholds[1:] = np.maximum(thresholds[1:], thresholds[:-1] + LEAST_GAP)
    return Model(model.weights()[:, 0], thresholds)


def train(labelled: DataFrame) -> Model | None:
    """Fit a model to a bounded sample of rows of text and toxic, a boolean; None without rows."""
    rows = within_bytes(labelled.select("text", "toxic"), TRAINING_BYTES).toPandas().sort_values(["text", "toxic"])
    if rows.empty:
        return None
    found = in_parts(lambda texts: word_counts(texts, BITS, STEMS), [text.encode() for text in rows.text])
    return fit(found, grade_toxic(found, rows.toxic.to_numpy(bool)))


def grade(documents: DataFrame, model: Model | None) -> DataFrame:
    """One row per document: doc_id, severity (the expected grade), grade (the likeliest) and toxic.

    toxic means that any grade above 0 is likelier than 0. Null and empty texts, and
    all texts without a model, have severity 0.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, texts in text_batches(batches):
            above = np.zeros((len(texts), 1))
            if model is not None:
                found = word_counts(texts, BITS, STEMS)
                latent = np.bincount(found.row, _values(found) * model.weights[found.slot], len(texts))
                above = _sigmoid(latent[:, None] - model.thresholds) * np.array([len(text) > 0 for text in texts])[:, None]
            reached = np.concatenate([np.ones((len(texts), 1)), above, np.zeros((len(texts), 1))], axis=1)
            likeliest = (reached[:, :-1] - reached[:, 1:]).argmax(axis=1)
            arrays = [rows.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(likeliest.astype(np.int32)), pa.array(above[:, 0] > 0.5)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "severity", "grade", "toxic"])

    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, severity double, grade int, toxic boolean")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The severity of every document, learned from the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter("doc_id is not null and toxic is not null")
    chosen = bounded_sample(labels, F.col("doc_id"), TRAINING_TEXTS).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    # The sample's bound, not the size of the table, keeps this broadcast small.
    labelled = documents.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
    return grade(documents, train(labelled))
