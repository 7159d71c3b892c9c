"""Document quality: counted rules, then boosted trees over text statistics.

One pass counts each text's statistics.  Documents that fail the fixed rules are
rejected; gradient-boosted trees, fitted on labelled documents, judge the rest.
More symbols, capitals or repetition can only lower a document's score.

A null text counts as empty.  Every row gives one row, repeated rows included,
and a column that has the name of the added one is replaced.  Without usable
labels the trees accept every document, so that only the fixed rules decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.boosting import Trees, fit_trees
from candela.llm.textbytes import CODES, SPACE, mix, slices, text_bytes, word_hashes, words

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Ratios that the trees see, each with the sign of its allowed effect on the score.
RATIOS = {"log_words": 0, "word_length": 0, "symbols": -1, "repeat_lines": -1, "repeat_words": -1,
          "capitals": -1, "digits": 0, "exclamations": -1, "bars": -1, "distinct_words": 0, "long_words": 0}
RESULT = "struct<" + ",".join([*(f"{c}:bigint" for c in COUNTS), "base_failed:boolean", "score:double", "kept:boolean"]) + ">"


def _bytes_in(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


SYMBOLS, CAPITALS, DIGITS, BANG, BAR = map(_bytes_in, (b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b"!", b"|"))


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(lines) < 2 or len(set(lines)) == len(lines):
        return 0
    lines = [x for x in lines if x.strip()]
    return len(lines) - len(set(lines))


def _repeats(hashes: np.ndarray) -> int:
    """Words in three-word windows that the text has twice or more."""
    if len(hashes) < 4:
        return 0
    step = np.uint64(0x9E3779B97F4A7C15)
    runs = mix((hashes[:-2] * step + hashes[1:-1]) * step + hashes[2:])
    order = np.sort(runs)
    same = order[1:] == order[:-1]
    if not same.any():
        return 0
    again = np.isin(runs, order[1:][same])
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[k:k + len(runs)] |= again
    return int(covered.sum())


def statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counts (one column for each of COUNTS) and ratios (RATIOS) of whole texts."""
    text, offsets = text_bytes(column)
    counts, ratios = np.zeros((len(column), len(COUNTS)), np.int64), np.zeros((len(column), len(RATIOS)))
    for a, z in slices(offsets):
        own, at = text[offsets[a]:offsets[z]], offsets[a:z + 1] - offsets[a]
        starts, ends, first = words(own, at)
        hashes = word_hashes(own, starts, ends, CODES)

        def per_row(marks: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[at])

        n = np.diff(first)
        chars = per_row((own & 0xC0) != 0x80) - per_row(SPACE[own])
        long = np.concatenate(([0], np.cumsum(ends - starts > 24)))[first]
        symbols = per_row(SYMBOLS[own])
        lines, again, distinct = np.zeros(z - a, np.int64), np.zeros(z - a, np.int64), np.zeros(z - a)
        raw = own.tobytes()
        for i, (s, e, u, v) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), first[:-1].tolist(), first[1:].tolist())):
            lines[i] = _repeated_lines(raw[s:e])
            again[i] = _repeats(hashes[u:v])
            if v > u:
                found = np.sort(hashes[u:v])
                distinct[i] = (1 + np.count_nonzero(found[1:] != found[:-1])) / (v - u)
        counts[a:z] = np.column_stack([n, chars, symbols, lines, again])
        w, c = np.maximum(n, 1), np.maximum(chars, 1)
        ratios[a:z] = np.column_stack([
            np.log1p(n), chars / w, symbols / w, lines / np.maximum(per_row(own == 10) + 1, 1), again / w,
            per_row(CAPITALS[own]) / c, per_row(DIGITS[own]) / c, per_row(BANG[own]) / w, per_row(BAR[own]) / w,
            distinct, np.diff(long) / w])
    return counts, ratios


def fit_quality_trees(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      label: str = "quality", most_rows: int = 20_000) -> Trees:
    """Fit the trees on at most ``most_rows`` labelled documents.

    The sample holds the labels whose hashed id comes first, so it is the same in
    every run.  Only it is broadcast, and only its ratios reach the driver.
    """
    sample = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label"))
              .where("id is not null and label in (0, 1)")
              .orderBy(F.xxhash64("id"), "id", "label").limit(most_rows))

    @F.arrow_udf("array<double>")
    def ratios_of(column: pa.Array) -> pa.Array:
        found = statistics(column)[1]
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
            .select("id", "label", ratios_of("text").alias("ratios")).toPandas().sort_values(["id", "label"]))
    values = np.array(rows.ratios.tolist()).reshape(len(rows), len(RATIOS))
    return fit_trees(values, rows.label.to_numpy(), list(RATIOS.values()))


def quality(text: Column, trees: Trees, fewest_words: int = 50, repeat_percent: int = 50) -> Column:
    """A struct with the counts of a text, ``base_failed``, ``score`` and ``kept``.

    The fixed rules reject texts of fewer than ``fewest_words`` words and those
    with more than ``repeat_percent`` percent of repeated words.
    """
    @F.arrow_udf(RESULT)
    def judge(column: pa.Array) -> pa.Array:
        counts, ratios = statistics(column)
        failed = (counts[:, 0] < fewest_words) | (100 * counts[:, 4] > repeat_percent * counts[:, 0])
        score = trees.score(ratios)
        return pa.StructArray.from_arrays(
            [*map(pa.array, counts.T.copy()), pa.array(failed), pa.array(score), pa.array(~failed & (score >= 0))],
            [*COUNTS, "base_failed", "score", "kept"])

    return judge(text)


def judge_documents(docs: DataFrame, trees: Trees, text: str = "text", into: str = "quality_result") -> DataFrame:
    """``docs`` with the result of :func:`quality` in the column ``into``."""
    return docs.withColumn(into, quality(F.col(text), trees))
