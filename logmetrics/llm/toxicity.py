"""Toxic documents by bags of subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelling that was never seen shares most of a known word's vector. A few
insults would vanish in the mean of a long text, so a text's bag is the few words
in it that speak most for toxicity: the mean of their vectors goes to the
softmax. Every word of a text is scored to find them. Embeddings and softmax are
trained together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import (chosen_labels, coded, id_and_text, remainder,
                                   split_words, text_slices)
from logmetrics.llm.quality import lasso_logistic
from logmetrics.llm.trees import sigmoid
from logmetrics.sources.tables import read_table

# Labelled rows to train on, at most; of those, texts of each label.
FIT_ROWS = 20_000
FIT_TEXTS = 1_000
NGRAMS = (4, 5, 6, 7, 8)
BUCKETS = 1 << 18
SIZE = 8
BAG = 2
ROUNDS = 60
STEP = 1000.0
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, bucket): the hashed n-grams of each word between < and >."""
    marked = pc.binary_join_element_wise("<", words, ">", "")
    sizes = pc.binary_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(marked.to_pylist()).encode(), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    left = np.cumsum(sizes)[owner] - np.arange(len(data))
    owners, buckets = [], []
    code = data
    for n in range(2, NGRAMS[-1] + 1):
        code = (code[:len(data) - n + 1] << np.uint64(8)) | data[n - 1:]
        if n in NGRAMS:
            whole = left[:len(code)] >= n
            mixed = (code[whole] + np.uint64(n << 56)) * FACTOR
            owners.append(owner[:len(code)][whole])
            buckets.append((mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(buckets)


def most_toxic(scores: np.ndarray, offsets: np.ndarray,
               most: int = BAG) -> tuple[np.ndarray, np.ndarray]:
    """The places of the ``most`` highest scores of each text, and whose they are."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((-scores, owner))
    kept = np.arange(len(scores)) - offsets[owner] < most
    return order[kept], owner[kept]


@dataclass
class Toxicity:
    """The trained model, folded to one number for each n-gram and two for the text."""

    ngram_scores: np.ndarray
    slope: float
    base: float
    empty: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(np.where(pc.equal(pc.binary_length(pc.ascii_trim_whitespace(texts)), 0)
                                .to_numpy(zero_copy_only=False), self.empty,
                                self.slope * self.bag_means(texts) + self.base))

    def bag_means(self, texts: pa.Array) -> np.ndarray:
        """The mean score of each text's bag; words that a short text lacks count as 0."""
        offsets, words = split_words(texts)
        codes, different = coded(words)
        if not len(different):
            return np.zeros(len(texts))
        owner, bucket = subwords(different)
        scores = (np.bincount(owner, self.ngram_scores[bucket], len(different))
                  / np.maximum(np.bincount(owner, minlength=len(different)), 1))
        at, text = most_toxic(scores[codes], offsets)
        return np.bincount(text, scores[codes[at]], len(texts)) / BAG


def log_odds(share: float) -> float:
    share = float(np.clip(share, 1e-3, 1 - 1e-3))
    return float(np.log(share / (1 - share)))


def fit_toxicity(texts: pa.Array, y: np.ndarray, share: float | None = None,
                 rounds: int = ROUNDS, seed: int = 1) -> Toxicity:
    """Train embeddings and softmax together on the logistic loss.

    Gradient steps are not rescaled for each n-gram, so those of many texts move
    far and those of one text, which could only be learnt by heart, hardly do. The
    bag is the whole text at first and shrinks to its size. ``share`` is that of toxic
    texts where the model will be used, if not that in ``y``. Without texts of
    both labels, the model is a constant.
    """
    own = log_odds(y.mean() if len(y) else 0.5)
    prior = own if share is None else log_odds(share)
    if not len(y) or y.min() == y.max():
        return Toxicity(np.zeros(BUCKETS), 0.0, prior, prior)
    offsets, words = split_words(texts)
    codes, different = coded(words)
    owner, bucket = subwords(different)
    grams = np.maximum(np.bincount(owner, minlength=len(different)), 1)
    draw = np.random.default_rng(seed)
    table = draw.normal(0, 0.01, (BUCKETS, SIZE))
    softmax = draw.normal(0, 1 / np.sqrt(SIZE), (SIZE, 2))
    bias = 0.0
    counts = np.diff(offsets)
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    for t in range(rounds):
        direction = softmax[:, 1] - softmax[:, 0]
        scores = np.bincount(owner, (table @ direction)[bucket], len(different)) / grams
        most = max(BAG, int(counts.max()) >> (t + 1) // 2)
        at, text = most_toxic(scores[codes], offsets, most)
        wide = np.clip(counts, BAG, most)
        means = np.bincount(text, scores[codes[at]], len(y)) / wide
        error = (sigmoid(means + bias) - y) * weight
        # A bag's gradient goes in equal parts to its words, and theirs to their n-grams.
        per_word = np.bincount(codes[at], (error / wide)[text], len(different)) / grams
        per_gram = np.bincount(bucket, per_word[owner], BUCKETS)
        pull = table.T @ per_gram
        table -= STEP * (1 - t / rounds) * np.outer(per_gram, direction)
        softmax -= np.column_stack([-pull, pull])
        bias -= error.sum()
    model = Toxicity(table @ (softmax[:, 1] - softmax[:, 0]), 1.0, 0.0, prior)
    # A last logistic fit puts the scores on the scale of probabilities.
    x = model.bag_means(texts)
    base, slope = lasso_logistic(x[:, None] / x.std(), y, 1e-3, own)
    return Toxicity(model.ngram_scores, float(slope[0] / x.std()), base + prior - own, prior)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS,
                   texts: int = FIT_TEXTS) -> Toxicity:
    """Train on ``labels`` (doc_id, toxic): up to ``texts`` documents of each label.

    They are the first by a hash of the id among at most ``rows`` labelled ones.
    """
    chosen = chosen_labels(labels, "toxic", rows).orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()
    share = float(chosen["y"].mean()) if len(chosen) else 0.5
    chosen = chosen.groupby("y").head(texts)
    spark = docs.sparkSession
    ids = spark.createDataFrame([(int(a), int(b)) for a, b in chosen.itertuples(index=False)],
                                "doc_id long, y int")
    found = id_and_text(docs).join(F.broadcast(ids), "doc_id").toPandas().sort_values("doc_id")
    return fit_toxicity(pa.array(found["text"], pa.string()), found["y"].to_numpy(float), share)


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1: toxic) of each document.

    A text without words, or a null one, gets the share of toxic texts in the
    training rows. Every row keeps its row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.probabilities(batch.column("text")))],
                ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"])
    model = learn_toxicity(docs, labels.where(remainder("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
