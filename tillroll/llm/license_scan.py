"""Licence scans: notice phrases and identifier tags found in one pass over a text.

An Aho-Corasick automaton reports every place where a phrase's words stand
consecutively. Where it meets an identifier tag, the licence expression behind the
tag is put into postfix order by the shunting-yard method and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.fingerprints import text_batches
from tillroll.llm.tables import read_table

#: Notice phrases, as lower-case words, and the label that each gives.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further phrases, which add labels but do not count as notice places.
MORE_NOTICES = {
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "bsd 3 clause": "bsd-3-clause",
    "bsd 2 clause": "bsd-2-clause",
    "cc by sa": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: How freely each licence lets a text be reused, from 0 to 1; unlisted ones count as UNLISTED.
FREEDOM = {
    "mit": 1.0, "apache-2": 1.0, "bsd-3-clause": 1.0, "bsd-2-clause": 1.0, "isc": 1.0, "cc0-1": 1.0, "unlicense": 1.0,
    "mpl-2": 0.6, "lgpl": 0.6, "cc-by-sa": 0.6, "gpl-2": 0.4, "gpl-3": 0.4,
    "cc-by-nc": 0.2, "all-rights-reserved": 0.0,
}
UNLISTED = 0.3
#: An exception granted by WITH lifts a licence's value by this part of what it lacks.
EXCEPTION = 0.5

SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
UPPER = bytes(range(0x41, 0x5B))
#: Lower-cases A-Z and turns every other separator into a space; bytes from 0x80 belong to words.
TO_WORDS = bytes.maketrans(SEPARATORS, bytes(b + 0x20 if b in UPPER else 0x20 for b in SEPARATORS))
TAGGED = re.compile(r"SPDX-License-Identifier\W?[ \t]*([^\r\n]*)", re.IGNORECASE)
PART = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
STRENGTH = {"OR": 1, "AND": 2, "WITH": 3}


def label_of(identifier: str) -> str:
    """The label of a licence identifier: lower case, without a final .0 or a suffix on later versions."""
    return re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier.lower())


def to_postfix(expression: str) -> list[str]:
    """Identifiers and operators in postfix order, by the shunting-yard method.

    Reading stops at the first word that cannot continue the expression. Raises
    ValueError if what was read is not a whole expression.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for part in PART.findall(expression):
        word = part.upper()
        if part == "(" and operand_next:
            waiting.append(part)
        elif part == ")" and not operand_next and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif word in STRENGTH and not operand_next:
            while waiting and waiting[-1] != "(" and STRENGTH[waiting[-1]] >= STRENGTH[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif part not in "()" and word not in STRENGTH and operand_next:
            output.append(part)
            operand_next = False
        else:
            break
    if operand_next or "(" in waiting:
        raise ValueError(f"not a licence expression: {expression[:80]!r}")
    return output + waiting[::-1]


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels that an expression names, and how freely it allows reuse.

    AND binds to the stricter side, OR lets one choose the freer, and WITH adds an exception.
    """
    values: list[tuple[set[str], float]] = []
    for part in to_postfix(expression):
        if part not in STRENGTH:
            label = label_of(part)
            values.append(({label}, FREEDOM.get(label, UNLISTED)))
            continue
        (right, free), (left, freer) = values.pop(), values.pop()
        if part == "WITH":
            values.append((left, freer + EXCEPTION * (1 - freer)))
        else:
            values.append((left | right, min(free, freer) if part == "AND" else max(free, freer)))
    return values.pop()


def _automaton() -> ahocorasick.Automaton:
    """Matches whole words: each phrase has a space before it and one after."""
    phrases = ahocorasick.Automaton()
    for phrase, found in [(p, (label, True)) for p, label in NOTICES.items()] + [(p, (label, False)) for p, label in MORE_NOTICES.items()] + [(TAG, (None, False))]:
        phrases.add_word(f" {phrase} ", (len(phrase) + 1, *found))
    phrases.make_automaton()
    return phrases


def scan_text(raw: bytes, phrases: ahocorasick.Automaton) -> tuple:
    """Columns n_words to score of one text, see scan()."""
    words = raw.translate(TO_WORDS).split()
    line = f" {b' '.join(words).decode()} "
    starts, base, labels, values, tagged = [], set(), set(), [], False
    counted = place = 0  # spaces before a place; notices come in order, so each stretch is counted once
    for end, (length, label, is_base) in phrases.iter(line):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        values.append(FREEDOM[label])
        if is_base:
            base.add(label)
            counted += line.count(" ", place, end - length) if end - length >= place else -line.count(" ", end - length, place)
            place = end - length
            starts.append(counted)
    for expression in TAGGED.findall(raw.decode()) if tagged else ():
        try:
            named, value = evaluate(expression)
        except ValueError:
            continue
        labels |= named
        values.append(value)
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), min(values, default=0.0),
    )


def scan(documents: DataFrame) -> DataFrame:
    """One row per document with the licences that it names.

    n_base counts the places of NOTICES; first_word and last_word are the least and
    greatest number of a word, from 0, where one starts. labels adds those of further
    phrases and of tagged expressions; a malformed expression adds none. score is the
    least freedom to reuse among all that was found, 0 if nothing was. Null text is empty.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _automaton()
        for rows, texts in text_batches(batches):
            found = zip(*(scan_text(text, phrases) for text in texts), strict=True)
            arrays = [pa.array(values, kind) for values, kind in zip(found, columns.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *arrays], ["doc_id", *columns])

    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    return scan(read_table(spark, data_dir, "documents"))
