"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character n-grams. Weights are fitted by
follow-the-regularised-leader with elastic-net penalties on a bounded sample;
document frequencies come from all training texts. A temperature fitted on examples
that training left out makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import text_batches
from tillroll.llm.tables import read_table
from tillroll.llm.text_features import Features, Ftrl, bounded_sample, char_ngrams, in_parts, within_bytes

BITS = 15
ORDERS = (1, 2, 3)
#: Most labelled texts that weights and temperature are fitted on.
TRAINING_TEXTS = 4000
#: Bytes of their text at most.
TRAINING_BYTES = 64_000_000
EPOCHS = 2
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float


def document_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram slot occurs, and the number of texts; over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BITS) + 1, np.int64)
        for _, texts in text_batches(batches):
            total[: 1 << BITS] += np.bincount(char_ngrams(texts, ORDERS, BITS).slot, minlength=1 << BITS)
            total[-1] += len(texts)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["slot", "texts"])

    sums = documents.select("text").mapInArrow(count, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts")).toPandas()
    total = np.zeros((1 << BITS) + 1, np.int64)
    total[sums.slot] = sums.texts
    return total[:-1], int(total[-1])


def _weighted(found: Features, idf: np.ndarray) -> np.ndarray:
    """TF-IDF values, each text's scaled to length 1."""
    values = (1 + np.log(found.value)) * idf[found.slot]
    lengths = np.sqrt(np.bincount(found.row, values**2, found.n_rows))
    return values / np.maximum(lengths, 1e-12)[found.row]


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of the logits under which the true languages are likeliest."""
    if not len(truth):
        return 1.0
    tried = np.geomspace(0.05, 20, 200)
    return float(min(tried, key=lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()))


def train(labelled: DataFrame) -> Model:
    """Fit a model to rows of text and lang, both not null.

    Every fifth example calibrates the temperature only. Without rows the model knows no language.
    """
    frequencies, n = document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + frequencies)) + 1
    rows = within_bytes(bounded_sample(labelled.select("text", "lang"), F.col("text"), TRAINING_TEXTS), TRAINING_BYTES).toPandas().sort_values(["text", "lang"])
    rows = rows.sample(frac=1, random_state=1)
    languages = sorted(rows.lang.unique())
    truth = np.array([languages.index(x) for x in rows.lang], int)
    found = in_parts(lambda texts: char_ngrams(texts, ORDERS, BITS), [text.encode() for text in rows.text])
    values = _weighted(found, idf)
    borders = np.searchsorted(found.row, np.arange(len(rows) + 1))
    model = Ftrl(1 << BITS, len(languages))
    for _ in range(EPOCHS):
        for i in range(len(rows)):
            if i % 5:
                own = slice(borders[i], borders[i + 1])
                at, x = found.slot[own], values[own]
                weights = model.weights(at)
                error = _softmax(x @ weights)
                error[truth[i]] -= 1
                model.step(at, weights, np.outer(x, error))
    fitted = Model(languages, model.weights(), idf, 1.0)
    held = np.arange(len(rows)) % 5 == 0
    return fitted._replace(temperature=_temperature(_logits(found, fitted)[held], truth[held]))


def _logits(found: Features, model: Model) -> np.ndarray:
    if not model.languages:
        return np.zeros((found.n_rows, 0))
    values = _weighted(found, model.idf)
    return np.stack([np.bincount(found.row, values * column[found.slot], found.n_rows) for column in model.weights.T], axis=1)


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the calibrated probability of that language.

    A null text, one without a letter, or any text under a model that knows no language is `und` with score 0.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, texts in text_batches(batches):
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if model.languages:
                chances = _softmax(_logits(char_ngrams(texts, ORDERS, BITS), model) / model.temperature)
                known = np.array([bool(LETTER.search(text.decode())) for text in texts])
                names = np.where(known, np.array(model.languages, object)[chances.argmax(axis=1)], UNDETERMINED)
                scores = np.where(known, chances.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four of them.

    held_out marks the quarter, by a checksum of the id, that nothing was learned from.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(documents.filter(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
