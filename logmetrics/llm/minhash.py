"""Near-duplicate documents by the share of word shingles that they have in common.

1. A document's set of shingles is dealt to buckets by hash. Each bucket keeps the
   smallest hash it got, packed into 16 bits: its leading zeros and the bits after them.
   An empty bucket borrows from another, so that short texts have full sketches too.
2. Bands of packed buckets bring alike documents together. A pair that shares four in
   five shingles misses all bands with a chance of 3 in a million.
3. In each band's group, every document is compared with the first one only: the share
   of equal buckets, corrected for those that agree by chance, estimates how alike they
   are, and pairs that may be alike enough are verified on their full sets.
4. This joins most copies into components. Documents that still share a band with one
   of another component are compared in full, in blocks of bounded size.

Documents with equal sets are one member of a group, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import coded, id_and_text, mixed, ranges, settled, split_words, stored, text_slices
from logmetrics.llm.components import smallest_reachable
from logmetrics.sources.tables import read_table

SHINGLE_WORDS = 2
PERCENT = 80
BUCKETS = 256
BAND = 6
# Bits of a bucket's smallest hash: all that are looked at, and those kept after the first one.
HASH_BITS = 42
MANTISSA = 10
# Shingles of one side of a block in which documents are compared in full.
BLOCK_SHINGLES = 150_000
# The order in which each empty bucket tries the others.
BORROWS = mixed(np.arange(BUCKETS * BUCKETS)).reshape(BUCKETS, BUCKETS).argsort(axis=1).argsort(axis=1).astype(np.uint16)
SET = "struct<a: long, b: long>"


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of different shingles of each text, and their hashes text by text, ascending.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    offsets, words = split_words(texts)
    if not len(words):
        return np.zeros(len(texts), np.int64), np.zeros(0, np.uint64)
    codes, different = coded(words)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in different.cast(pa.binary()).to_pylist()], np.uint64)[codes]
    counts = np.diff(offsets)
    wide = np.minimum(counts, shingle_words)
    n = np.where(counts, counts - wide + 1, 0)
    at, owner = ranges(offsets[:-1], n), np.repeat(np.arange(len(n)), n)
    found = mixed(hashes[at])
    for k in range(1, shingle_words):
        there = k < wide[owner]
        found[there] = mixed(found[there] * np.uint64(31) + hashes[at[there] + k])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    first = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))
    return np.bincount(owner[first], minlength=len(n)), found[first]


def sketches(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The packed buckets of each set of hashes, a row for each set. Empty sets have zeros."""
    registers, filled = np.zeros((len(sizes), BUCKETS), np.uint16), np.zeros((len(sizes), BUCKETS), bool)
    if not len(hashes):
        return registers
    row = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    # The upper 8 bits choose the bucket, the next HASH_BITS are the value.
    keys = np.sort(row << np.uint64(8 + HASH_BITS) | hashes >> np.uint64(56 - HASH_BITS))
    spot = (keys >> np.uint64(HASH_BITS)).astype(np.int64)
    first = np.append(True, spot[1:] != spot[:-1])
    least = np.maximum(keys[first] & np.uint64((1 << HASH_BITS) - 1), np.uint64(1))
    length = np.frexp(least.astype(np.float64))[1]
    after = least << (HASH_BITS + 1 - length).astype(np.uint64) & np.uint64((1 << HASH_BITS) - 1)
    registers.flat[spot[first]] = ((HASH_BITS - length).astype(np.uint64) << np.uint64(MANTISSA)
                                   | after >> np.uint64(HASH_BITS - MANTISSA)).astype(np.uint16)
    filled.flat[spot[first]] = True
    for i in np.flatnonzero((sizes > 0) & ~filled.all(axis=1)):
        full, bare = np.flatnonzero(filled[i]), np.flatnonzero(~filled[i])
        registers[i, bare] = registers[i, full[BORROWS[np.ix_(bare, full)].argmin(axis=1)]]
    return registers


def equal_by_chance(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The chance that a bucket packs two unrelated hashes alike, for sets of these sizes."""
    edges = 0.5 ** np.arange(HASH_BITS + 1)
    zeros = [np.diff((1 - edges) ** np.maximum(1, size / BUCKETS)[:, None], axis=1) for size in (size_a, size_b)]
    return (zeros[0] * zeros[1]).sum(axis=1) / (1 << MANTISSA)


def estimated(sketch_a: np.ndarray, size_a: np.ndarray, sketch_b: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The estimated similarity of pairs of sets, from their sketches and sizes."""
    chance = equal_by_chance(size_a, size_b)
    return ((sketch_a == sketch_b).mean(axis=1) - chance) / (1 - chance)


def described(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set (a 128-bit digest of the shingles) and its bands."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=1 << 20):
            sizes, hashes = shingle_sets(batch.column("text"), shingle_words)
            ends = np.cumsum(sizes)
            digests = [pa.array((np.append(np.uint64(0), np.cumsum(h, dtype=np.uint64))[ends]
                                 - np.append(np.uint64(0), np.cumsum(h, dtype=np.uint64))[ends - sizes]).view(np.int64))
                       for h in (hashes, mixed(hashes))]
            packed, bands = sketches(sizes, hashes), BUCKETS // BAND
            keys = np.repeat(np.arange(bands, dtype=np.uint64)[None], len(sizes), axis=0)
            for k in range(BAND):
                keys = mixed(keys * np.uint64(31) + packed[:, k:bands * BAND:BAND])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes),
                 pa.StructArray.from_arrays(digests, ["a", "b"], mask=pa.array(sizes == 0)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands),
                                          pa.array(keys.view(np.int64).ravel()))],
                ["doc_id", "text_key", "n_shingles", "set", "bands"])

    return docs.mapInArrow(describe, f"doc_id long, text_key long, n_shingles long, set {SET}, bands array<long>")


def full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """set, size and hashes (all shingles, ascending) of each row of ``docs`` (set, text)."""
    def list_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=1 << 20):
            sizes, hashes = shingle_sets(batch.column("text"), shingle_words)
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("set"), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64)))],
                ["set", "size", "hashes"])

    return docs.select("set", "text").mapInArrow(list_all, f"set {SET}, size long, hashes array<long>")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose similarity is at least ``percent`` hundredths."""
    # Five standard errors below the limit: no link is lost to the estimate.
    share = percent / 100
    least = share - 5 * (share * (1 - share) / BUCKETS) ** 0.5

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for side in ("a", "b"):
                lists = batch.column(f"hashes_{side}")
                sizes = batch.column(f"size_{side}").to_numpy()
                sides.append((sizes, lists.flatten().to_numpy().view(np.uint64), np.append(0, np.cumsum(sizes))))
            alike = []
            for first in range(0, batch.num_rows, 1000):
                rows = slice(first, first + 1000)
                parts = [(n[rows], h[o[first]:o[min(first + 1000, len(n))]]) for n, h, o in sides]
                (n_a, h_a), (n_b, h_b) = parts
                near = estimated(sketches(n_a, h_a), n_a, sketches(n_b, h_b), n_b) >= least
                for i in (np.flatnonzero(near) + first).tolist():
                    (n_a, h_a, o_a), (n_b, h_b, o_b) = sides
                    both = len(np.intersect1d(h_a[o_a[i]:o_a[i + 1]], h_b[o_b[i]:o_b[i + 1]], assume_unique=True))
                    if 100 * both >= percent * (n_a[i] + n_b[i] - both):
                        alike.append(i)
            yield batch.select(["a", "b"]).take(pa.array(alike, pa.int64()))

    full = [sets.select(F.col("set").alias(s), F.col("size").alias(f"size_{s}"), F.col("hashes").alias(f"hashes_{s}"))
            for s in ("a", "b")]
    return pairs.join(full[0], "a").join(full[1], "b").mapInArrow(verify, f"a {SET}, b {SET}")


def verified_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between all alike sets of a cluster that are in different components.

    ``members`` has cluster, component, set, size and hashes. Clusters are cut into
    blocks of about ``BLOCK_SHINGLES``, and every two blocks meet in one task.
    """
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sizes = block["size"].to_numpy()
        owner = np.repeat(np.arange(len(block)), sizes)
        shingles, code, uses = np.unique(np.concatenate(block["hashes"].tolist()), return_inverse=True, return_counts=True)
        shared = np.flatnonzero(uses > 1)
        column = np.full(len(shingles), -1)
        column[shared] = np.arange(len(shared))
        column = column[code]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        both = np.zeros((len(block), len(block)), np.float32)
        for first in range(0, len(shared), 4096):
            low, high = np.searchsorted(column, [first, first + 4096])
            held = np.zeros((len(block), 4096), np.float32)
            held[owner[low:high], column[low:high] - first] = 1
            both += held @ held.T
        component, part = pd.factorize(block["component"].map(str))[0], block["part"].to_numpy()
        apart = component[:, None] < component[None]
        if block["i"].iat[0] != block["j"].iat[0]:
            apart = (component[:, None] != component[None]) & (part[:, None] < part[None])
        a, b = np.nonzero(apart & (100 * both >= percent * (sizes[:, None] + sizes[None] - both)))
        ids = [[row["a"] for row in block["set"]], [row["b"] for row in block["set"]]]
        return pd.DataFrame({f"{side}{x}": np.array(ids[k], np.int64)[at] for side, at in (("a", a), ("b", b))
                             for k, x in enumerate("ab")})

    parts = members.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"))
    dealt = (members.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("cluster", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                     "part", "component", "set", "size", "hashes"))
    links = dealt.groupBy("cluster", "i", "j").applyInPandas(compare, "aa long, ab long, ba long, bb long")
    return links.select(F.struct(F.col("aa").alias("a"), F.col("ab").alias("b")).alias("a"),
                        F.struct(F.col("ba").alias("a"), F.col("bb").alias("b")).alias("b"))


def to_first(groups: DataFrame) -> DataFrame:
    """Pairs of each member of a group with the group's first, from ``groups`` (key, set)."""
    first = groups.groupBy("key").agg(F.min("set").alias("a"))
    return groups.join(first, "key").select("a", F.col("set").alias("b")).where("a != b").distinct()


def shared_shingle_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of each document.

    Documents are linked if the shingles they share are at least ``percent`` hundredths
    of those that either has. component_id is the smallest doc_id that links reach; kept
    tells whether it is the document's own. Texts that are null or have no words are
    linked with nothing. Documents without an id can link others and are kept only if
    their component has no id at all. Repeated rows give equal rows; other columns are
    ignored.
    """
    texts = id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    rows = stored(described(texts, shingle_words), "shingle_sets")
    some = rows.where("set IS NOT NULL")
    banded = some.select("set", "bands").distinct().select("set", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1").select("key")
    groups = stored(banded.join(shared, "key"), "band_groups")

    one_of_each = (some.join(groups.select("set").distinct(), "set", "left_semi").groupBy("set")
                   .agg(F.min(F.struct("text_key", "doc_id")).alias("row")).select("set", "row.text_key", "row.doc_id"))
    text_rows = texts.alias("t").join(one_of_each.alias("o"), F.expr("t.text_key = o.text_key AND t.doc_id <=> o.doc_id"))
    sets = stored(full_sets(text_rows.select("set", "text"), shingle_words), "full_sets").dropDuplicates(["set"])

    links = settled(verified(to_first(groups), sets, percent))
    roots = smallest_reachable(links)
    placed = groups.join(roots, groups["set"] == roots["node"], "left").select(
        "key", "set", F.coalesce("root", "set").alias("component"))
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low != high").select("key")
    placed = settled(placed.join(apart, "key", "left_semi"))
    clusters = smallest_reachable(to_first(placed))
    members = placed.select("set", "component").distinct()
    members = members.join(clusters, members["set"] == clusters["node"], "left").select(
        "set", "component", F.coalesce("root", "set").alias("cluster"))
    more = verified_in_blocks(members.join(sets, "set"), percent)

    roots = smallest_reachable(links.union(more))
    smallest = some.groupBy("set").agg(F.min("doc_id").alias("smallest"))
    placed = smallest.join(roots, smallest["set"] == roots["node"], "left").select(
        "set", "smallest", F.coalesce("root", "set").alias("root"))
    components = placed.join(placed.groupBy("root").agg(F.min("smallest").alias("component_id")), "root")
    return (rows.join(components.select("set", "component_id"), "set", "left")
            .withColumn("component_id", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept")))


def document_shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, by its pairs of neighbouring words."""
    return shared_shingle_groups(read_table(spark, folder, "documents", ["doc_id", "text"]))
