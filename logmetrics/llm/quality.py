"""Quality of documents by a sparse ensemble of readable rules.

Boosted trees over a text's statistics propose rules: each path from a root is a
conjunction of limits, such as "over 4 % symbols and under half of the words
different". A logistic model with a lasso penalty weighs them and drops most.
The rules left are compiled into Spark columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import (chosen_labels, coded, id_and_text, in_small_batches, remainder, split_words,
                                   text_slices)
from logmetrics.llm.trees import fit_trees, sigmoid
from logmetrics.sources.tables import read_table

# Labelled rows that the rules are fitted on, at most.
FIT_ROWS = 20_000
LASSO = 0.002

# Kinds of bytes whose shares are statistics.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:",
    "symbol": b"!\"#$%&'()*+-/<=>?@[\\]^_`{|}~",
    "space": b" \t\r",
    "line": b"\n",
    "high": bytes(range(128, 256)),
}
STATISTICS = [*BYTE_KINDS, "log_words", "word_bytes", "different_words", "commonest_word",
              "longest_word", "entropy"]
KIND_OF_BYTE = np.zeros(256, np.int64)
for number, members in enumerate(BYTE_KINDS.values(), 1):
    KIND_OF_BYTE[list(members)] = number


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; an empty text has zeros."""
    n = len(texts)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    values = np.bincount(np.repeat(np.arange(n), sizes) * 256 + data, minlength=256 * n).reshape(n, 256)
    length = np.maximum(sizes, 1)[:, None]
    kinds = np.stack([values[:, KIND_OF_BYTE == k].sum(axis=1)
                      for k in range(1, len(BYTE_KINDS) + 1)], axis=1) / length
    share = values / length
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1)
    offsets, words = split_words(texts)
    codes, different = coded(words)
    counts = np.diff(offsets)
    pairs, times = np.unique(np.repeat(np.arange(n), counts) * max(1, len(different)) + codes,
                             return_counts=True)
    owner = pairs // max(1, len(different))
    most, longest = np.zeros(n), np.zeros(n)
    np.maximum.at(most, owner, times)
    word_bytes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    np.maximum.at(longest, np.repeat(np.arange(n), counts), word_bytes)
    some = np.maximum(counts, 1)
    return np.column_stack([
        kinds, np.log1p(counts), np.bincount(np.repeat(np.arange(n), counts), word_bytes, n) / some,
        np.bincount(owner, minlength=n) / some, most / some, longest, entropy])


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` and the statistics of each text.

    ``text`` may name a field of a struct, as in ``row.text``. Null texts count as empty.
    """
    column, *field = text.split(".")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column(column)
            return batch.append_column("read", (texts.field(field[0]) if field else texts).fill_null(""))

        for part in text_slices(map(read, batches), "read", 1 << 20):
            found = text_statistics(part.column("read"))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], *(pa.array(np.ascontiguousarray(c)) for c in found.T)],
                [*part.schema.names[:-1], *STATISTICS])

    carried = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(measure, ", ".join([*carried, *(f"{name} double" for name in STATISTICS)]))


@dataclass
class Rules:
    """Weighted conjunctions of limits on statistics."""

    base: float
    rules: list[tuple[float, list[tuple[int, bool, float]]]]

    def score(self) -> Column:
        """The probability of label 1, from the columns of ``with_statistics``."""
        def holds(path: list[tuple[int, bool, float]]) -> Column:
            return reduce(Column.__and__, (
                F.col(STATISTICS[f]) > limit if greater else F.col(STATISTICS[f]) <= limit
                for f, greater, limit in path))

        total = reduce(Column.__add__, (F.when(holds(path), weight).otherwise(0.0)
                                        for weight, path in self.rules), F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, base: float,
                   rounds: int = 400) -> tuple[float, np.ndarray]:
    """Logistic weights with an absolute penalty, by accelerated proximal steps."""
    weights, ahead, t = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1), 1.0
    weights[0] = ahead[0] = base
    full = np.column_stack([np.ones(len(x)), x])
    step = 4 * len(x) / np.linalg.norm(full, 2) ** 2
    for _ in range(rounds):
        new = ahead - step * (full.T @ (sigmoid(full @ ahead) - y)) / len(x)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * penalty, 0)
        later = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, weights, t = new + (t - 1) / later * (new - weights), new, later
    return float(weights[0]), weights[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, penalty: float = LASSO) -> Rules:
    """Rules for label 1. Without rows of both labels, only a constant."""
    base, trees = fit_trees(x, y)
    paths = list({tuple(path): path for tree in trees for path in tree.paths()}.values())
    if not paths:
        return Rules(base, [])
    holds = np.stack([np.all([(x[:, f] > limit) == greater for f, greater, limit in path], axis=0)
                      for path in paths], axis=1)
    _, first = np.unique(holds, axis=1, return_index=True)
    base, weights = lasso_logistic(holds[:, first].astype(float), y, penalty, base)
    return Rules(base, [(float(w), paths[i]) for w, i in zip(weights, first) if abs(w) > 1e-6])


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Rules:
    """Fit rules on ``labels`` (doc_id, quality) of the documents."""
    chosen = F.broadcast(chosen_labels(labels, "quality", rows))
    found = with_statistics(id_and_text(docs).join(chosen, "doc_id")).drop("text")
    found = found.toPandas().sort_values("doc_id")
    return fit_rules(found[STATISTICS].to_numpy(float), found["y"].to_numpy(float))


def score_quality(docs: DataFrame, rules: Rules) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1: good) of each document.

    Null texts count as empty. Every row keeps its row; other columns are ignored.
    """
    scored = with_statistics(id_and_text(docs)).select("doc_id", rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, rules: Rules) -> DataFrame:
    """The rows of ``docs``, whole, whose text the rules predict to be good."""
    rows = in_small_batches(docs).select(F.struct("*").alias("row"))
    return with_statistics(rows, "row.text").where(rules.score() >= 0.5).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"])
    rules = learn_quality(docs, labels.where(remainder("doc_id", 3) != 1))
    return score_quality(docs, rules).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
