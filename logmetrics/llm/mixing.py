"""Document rates that bring a corpus to target shares of its domains.

A document can belong to several domains in part. A softmax over its byte
trigrams, fitted on labelled rows, gives the probability of each domain. Then
each document gets a rate, the number of times it is to be used on average, so
that the expected tokens of every domain match the targets: least squares over
the domains' totals, by gradient steps that keep rates within their bounds. Each
step is one sum over all documents; only the totals reach the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import hashed_sample, id_and_text, settled, split_words, text_slices
from logmetrics.sources.tables import read_table

# Labelled rows that the classifier is fitted on, at most.
FIT_ROWS = 2_000
BUCKETS = 1 << 12
# Largest error of a domain's tokens, as a part of its own target. For a domain that is to
# vanish, it is a part of all tokens.
TOLERANCE = 1e-4
MOST_STEPS = 60
# Shares of tokens by language that the mix is brought to.
LANGUAGE_SHARES = {"en": 0.58, "de": 0.16, "fr": 0.16, "es": 0.10}


def trigram_shares(texts: pa.Array) -> np.ndarray:
    """The square roots of each text's shares of hashed byte trigrams."""
    parts = texts.cast(pa.binary()).to_pylist()
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    code = ((data[:-2] << 16) | (data[1:-1] << 8) | data[2:]) * np.uint32(0x9E3779B1)
    owner = np.repeat(np.arange(len(parts)), sizes)
    same = owner[:len(code)] == owner[2:]
    at = owner[:len(code)][same] * BUCKETS + (code[same] >> np.uint32(20))
    counts = np.bincount(at, minlength=len(parts) * BUCKETS).reshape(len(parts), BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class DomainClassifier:
    """Softmax weights for each trigram bucket, and one constant for each domain."""

    domains: list[str]
    weights: np.ndarray
    base: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        return softmax(trigram_shares(texts) @ self.weights + self.base)


def fit_domains(labelled: DataFrame, rows: int = FIT_ROWS, rounds: int = 200) -> DomainClassifier:
    """Fit a classifier on about ``rows`` rows of ``labelled`` (text, domain).

    Rows are chosen by a hash of their text; those without a domain are left out.
    Copies of a text count once, so that none can exceed the number of rows.
    """
    known = labelled.where("domain IS NOT NULL").select(
        F.coalesce("text", F.lit("")).alias("text"), "domain")
    different = known.select(F.xxhash64("text"), "domain").distinct().count()
    sample = hashed_sample(known, rows, "text", total=different).distinct().toPandas().sort_values(["text", "domain"])
    domains = sorted(sample["domain"].unique()) or [""]
    texts = pa.array(sample["text"], pa.string())
    # Few texts at a time, as each has a number for every bucket.
    x = np.concatenate([np.zeros((0, BUCKETS), np.float32), *(
        trigram_shares(texts.slice(i, 250)).astype(np.float32) for i in range(0, len(texts), 250))])
    y = np.eye(len(domains))[np.searchsorted(domains, sample["domain"])] if len(sample) else np.zeros((0, 1))
    weights = np.zeros((BUCKETS, len(domains)), np.float32)
    base = np.zeros(len(domains), np.float32)
    for _ in range(rounds if len(domains) > 1 else 0):
        error = ((softmax(x @ weights + base) - y) / len(x)).astype(np.float32)
        weights -= 4 * (x.T @ error + np.float32(1e-5) * weights)
        base -= 4 * error.sum(axis=0)
    return DomainClassifier(domains, weights, base)


def with_posteriors(docs: DataFrame, model: DomainClassifier) -> DataFrame:
    """doc_id, n_tokens (words between white space) and posteriors of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=1 << 20):
            for first in range(0, batch.num_rows, 1_000):
                part = batch.slice(first, 1_000)
                found = shared.value.posteriors(part.column("text"))
                offsets, _ = split_words(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)),
                     pa.array(list(found), pa.list_(pa.float64()))],
                    ["doc_id", "n_tokens", "posteriors"])

    return id_and_text(docs).mapInArrow(classify, "doc_id long, n_tokens long, posteriors array<double>")


def rates(posteriors: np.ndarray, steps: np.ndarray, most: float) -> np.ndarray:
    """The rates after these gradient steps, from one use of each document."""
    rate = np.ones(len(posteriors))
    for step in steps:
        rate = np.clip(rate - posteriors @ step, 0, most)
    return rate


def fit_rates(docs: DataFrame, domains: list[str], shares: dict[str, float],
              most: float = float("inf"), total: float | None = None,
              keep_all: bool = False) -> DataFrame:
    """Add ``rate`` to documents with n_tokens and posteriors.

    ``shares`` are the wanted shares of tokens by domain; they are scaled to sum
    to one, and a domain without one is to vanish. ``total`` is the wanted number
    of tokens: by default as many as there are or, with ``most`` = 1, as many as
    there can be without using a document twice. With ``keep_all``, no domain is
    to lose tokens: the total follows from the domain furthest over its share, and
    domains without a share keep what they have.
    """
    docs = settled(docs)

    size = len(domains)

    def domain_totals(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each domain at these rates, and tokens that two domains share."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((size + 1, size))
            for batch in batches:
                if batch.num_rows:
                    p = batch.column("posteriors").flatten().to_numpy().reshape(batch.num_rows, -1)
                    used = batch.column("n_tokens").to_numpy() * rates(p, steps, most)
                    sums[0] += used @ p
                    if not len(steps):
                        sums[1:] += (p * used[:, None]).T @ p
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["k", "n"])

        found = docs.select("n_tokens", "posteriors").mapInArrow(add, "k long, n double")
        out = np.zeros((size + 1) * size)
        for k, n in found.groupBy("k").agg(F.sum("n")).collect():
            out[k] = n
        return out[:size], out[size:].reshape(size, size)

    wanted = np.array([max(0.0, shares.get(d, 0.0)) for d in domains], float)
    steps = np.zeros((0, len(domains)))
    there, common = domain_totals(steps)
    if there.sum() and wanted.sum():
        wanted /= wanted.sum()
        shared = wanted > 0
        if keep_all:
            total = (there[shared] / wanted[shared]).max()
        elif total is None:
            total = there.sum() if most > 1 else (there[shared] / wanted[shared]).min()
        target = np.where(shared | (not keep_all), wanted * total, there)
        now = there
        allowed = TOLERANCE * np.where(target > 0, target, there.sum())
        # No bound on rates makes totals answer more strongly to a step than they do at
        # first, so that a whole step is stable.
        answer = np.linalg.pinv(common, rcond=1e-9, hermitian=True)
        while len(steps) < MOST_STEPS and (np.abs(now - target) > allowed).any():
            steps = np.vstack([steps, answer @ (now - target)])
            now, _ = domain_totals(steps)
        missed = {d: f"{n:.0f} of {t:.0f}" for d, n, t, e in zip(domains, now, target, allowed) if abs(n - t) > e}
        if missed:
            warnings.warn(f"rates miss the wanted tokens after {MOST_STEPS} steps: {missed}", stacklevel=2)

    def add_rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                p = batch.column("posteriors").flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(rates(p, steps, most))], [*batch.schema.names, "rate"])

    return docs.select("doc_id", "n_tokens", "posteriors").mapInArrow(
        add_rate, "doc_id long, n_tokens long, posteriors array<double>, rate double")


def mixing_rates(docs: DataFrame, labelled: DataFrame, shares: dict[str, float],
                 most: float = float("inf"), keep_all: bool = False) -> DataFrame:
    """doc_id, n_tokens, domains (name to probability) and rate of each document.

    ``labelled`` has text and domain. Null texts count as empty; they hold no
    tokens, so that their rate changes nothing. Every row keeps its row.
    """
    model = fit_domains(labelled)
    found = fit_rates(with_posteriors(docs, model), model.domains, shares, most, keep_all=keep_all)
    names = F.array(*(F.lit(d) for d in model.domains))
    return found.select("doc_id", "n_tokens", F.map_from_arrays(names, "posteriors").alias("domains"), "rate")


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A rate for every document that brings the languages to fixed shares of tokens."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    return mixing_rates(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_SHARES)
