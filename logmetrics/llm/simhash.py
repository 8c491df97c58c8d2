"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole.

Two fingerprints that differ in at most t bits must be close on one of several
groups of bits: with thresholds t_1 .. t_m for m groups and t_1 + .. + t_m =
t - m + 1, some group i differs in at most t_i bits. Groups and thresholds follow
the data: correlated bits go to the same group, so that the groups tell more
apart, and dynamic programming allots the thresholds that are expected to give
the fewest candidates. Each candidate pair is then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import id_and_text, settled, split_words, text_slices
from logmetrics.llm.components import smallest_reachable
from logmetrics.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# For each byte value, its bits from the lowest.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in over half of these 64-bit hashes."""
    if not len(hashes):
        return 0
    values = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    counts = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the 64-bit fingerprint of each text, as a signed long.

    A text with fewer words than a shingle is one shingle; one without words has
    fingerprint zero.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in text_slices(batches, most=1 << 20):
            offsets, words = split_words(batch.column("text"))
            joined = b" ".join(words.cast(pa.binary()).to_pylist())
            ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(
                np.int64) + 1) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])
            found = []
            for first, last in zip(offsets[:-1], offsets[1:]):
                wide = min(shingle_words, last - first)
                spans = zip(starts[first:last - wide + 1].tolist(),
                            ends[first + wide - 1:last].tolist()) if wide else ()
                found.append(majority_bits(np.array(
                    [digest(joined[a:b], SEED) for a, b in spans], np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(hashed, "doc_id long, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have bits i and j both set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy()
            for first in range(0, len(values), 100_000):
                part = np.ascontiguousarray(values[first:first + 100_000])
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                                     bitorder="little").astype(np.float32)
                both, n = both + bits.T @ bits, n + len(part)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS + 1, dtype=np.int32)),
             pa.array(np.append(both.ravel(), n).astype(np.int64))], ["at", "n"])

    rows = (prints.select("fingerprint").mapInArrow(count, "at int, n long")
            .groupBy("at").agg(F.sum("n").alias("n")).collect())
    sums = np.zeros(BITS * BITS + 1)
    for at, n in rows:
        sums[at] = n
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def correlated_groups(both: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Cut the bits into groups of equal size, the most correlated together."""
    p = np.diag(both) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    alike = np.abs(both / n - np.outer(p, p)) / np.outer(spread, spread)
    left, found = set(range(BITS)), []
    for g in range(groups):
        size = len(left) // (groups - g)
        chosen = [max(left, key=lambda b: (spread[b], -b))]
        left -= set(chosen)
        while len(chosen) < size:
            best = max(left, key=lambda b: (alike[b, chosen].sum(), -b))
            chosen.append(best)
            left.remove(best)
        found.append(sorted(chosen))
    return found


def allotted(groups: list[list[int]], differs: np.ndarray, n: int,
             budget: int) -> tuple[float, list[int]]:
    """Thresholds (-1: group not probed) with the given sum and least expected work.

    Work counts the signatures written and the candidate pairs that share one.
    """
    plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for bits in groups:
        chance = np.array([1.0])
        for b in bits:
            chance = np.convolve(chance, [1 - differs[b], differs[b]])
        work = {-1: 0.0} | {t: n * (1 + sum(comb(len(bits), k) for k in range(t + 1)))
                            + n * n / 2 * chance[:t + 1].sum() for t in range(MAX_DISTANCE + 1)}
        new: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in plans.items():
            for t, more in work.items():
                if total + t not in new or cost + more < new[total + t][0]:
                    new[total + t] = (cost + more, [*chosen, t])
        plans = new
    return plans[budget]


def signatures(group: int, bits: list[int], threshold: int) -> Column:
    """A fingerprint's bits in a group, and all patterns within ``threshold`` of them."""
    own = F.col("fingerprint").bitwiseAND(F.lit(signed(sum(1 << b for b in bits))))
    flips = [signed(sum(1 << b for b in some)) for k in range(threshold + 1)
             for some in combinations(bits, k)]
    return F.transform(F.array(*map(F.lit, flips)), lambda x: F.struct(
        F.lit(group).alias("g"), own.bitwiseXOR(x).alias("s")))


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints at most ``distance`` bits apart."""
    n, both = bit_statistics(prints)
    p = np.diag(both) / max(n, 1)
    differs = 2 * p * (1 - p)
    choices = []
    for m in range(1, distance + 2):
        groups = correlated_groups(both, max(n, 1), m)
        choices.append((*allotted(groups, differs, n, distance - m + 1), groups))
    _, thresholds, groups = min(choices, key=lambda x: x[0])
    kept, probed = [], []
    for g, (bits, t) in enumerate(zip(groups, thresholds)):
        if t >= 0:
            kept.append(signatures(g, bits, 0))
            probed.append(signatures(g, bits, t))
    left = prints.select(F.col("fingerprint").alias("a"), F.explode(F.concat(*probed)).alias("key"))
    right = prints.select(F.col("fingerprint").alias("b"), F.explode(F.concat(*kept)).alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return (left.select("a", "key.g", "key.s").join(right.select("b", "key.g", "key.s"), ["g", "s"])
            .where((F.col("a") < F.col("b")) & near).select("a", "b"))


def signed(value: int) -> int:
    """A 64-bit pattern as a signed number."""
    return value - (1 << 64) if value >> 63 else value


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of each document.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; component_id is the smallest doc_id that can be reached by links.
    Null texts count as empty. Documents without an id keep their row and have a
    component only if they reach one that has an id. Rows of the same id and
    text give equal rows; other columns are ignored.
    """
    rows = settled(fingerprints(docs, shingle_words))
    # Copies share a fingerprint, which is compared once.
    prints = settled(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    roots = smallest_reachable(close_pairs(prints, distance))
    labels = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    smallest = labels.groupBy("root").agg(F.min("smallest").alias("component_id"))
    components = labels.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))
