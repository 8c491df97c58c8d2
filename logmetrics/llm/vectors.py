"""Searches over a table of vectors: exact inner products and nearest neighbours.

Both searches pair blocks of queries with blocks of vectors. A block has a
bounded number of rows, so no task's size depends on the table, and each pair of
blocks keeps only its best matches for the final ranking.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmetrics.llm.common import hashed_sample
from logmetrics.sources.tables import read_table

# Rows of one side of a block. The table is sent once for every block of queries, so
# these are as large as a task holds with ease: some 10 MB.
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 16_384
# Segments' lengths, coarse to fine, of the bounds in the exact search.
SEGMENTS = (16, 4)
# The multi-index: centroids for each half of a vector, rows they are fitted on,
# and the share of all vectors that a query's cells must hold together. Vectors
# without clusters need about half of them for a recall over 0.9.
CENTROIDS = 64
FIT_ROWS = 20_000
VISITED_SHARE = 0.5
# Rows that a query visits at least, so that small tables are searched whole.
LEAST_VISITED = 512


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """vec_id and vector of the rows that can be compared.

    Left out are null ids, null and empty vectors, vectors with a null or
    non-finite component, and those of another length than most have (the
    shorter length, if two are as frequent).
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite))
    usual = (rows.groupBy(F.size("vector").alias("size")).count()
             .orderBy(F.desc("count"), "size").first())
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def best_matches(found: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` of each query's partial results, with their rank."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order, "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def segment_sums(x: np.ndarray, width: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled by the root of their lengths.

    The product of two rows' figures bounds their inner product from above. It
    is the inner product at the least distance that segments with these means
    and deviations can have.
    """
    cuts = np.arange(0, x.shape[1], width)
    sizes = np.diff([*cuts, x.shape[1]])
    means = np.add.reduceat(x, cuts, axis=1) / sizes
    squares = np.add.reduceat(x * x, cuts, axis=1) / sizes
    spread = np.sqrt(np.maximum(squares - means * means, 0))
    return np.concatenate([means, spread], axis=1) * np.sqrt(np.tile(sizes, 2))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, as integers."""
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def block_top_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                       rows: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Each query's ``k`` largest inner products in a block, ties to smaller ids."""
    query_sums = [segment_sums(queries, w) for w in SEGMENTS]
    row_sums = [segment_sums(rows, w) for w in SEGMENTS]
    norms = np.linalg.norm(rows, axis=1)
    for first in range(0, len(queries), 128):
        part = slice(first, first + 128)
        own = query_ids[part, None] == ids
        bound = query_sums[0][part] @ row_sums[0].T
        slack = 1e-9 * np.linalg.norm(queries[part], axis=1)[:, None] * norms + 1e-9
        # Any k scores bound the k-th best from below; take those of high bounds.
        seeds = np.argsort(-np.where(own, -np.inf, bound).max(axis=0))[:8 * k]
        scores = np.where(own[:, seeds], np.iinfo(np.int64).min,
                          products(queries[part], rows[seeds]))
        least = (np.sort(scores, axis=1)[:, -k] if len(seeds) > k
                 else np.full(len(scores), np.iinfo(np.int64).min))[:, None]
        alive = (bound + slack >= least) & ~own
        left = np.flatnonzero(alive.any(axis=0))
        for query_sum, row_sum in zip(query_sums[1:], row_sums[1:]):
            alive = alive[:, left] if alive.shape[1] != len(left) else alive
            alive = alive & (query_sum[part] @ row_sum[left].T + slack[:, left] >= least)
            kept = alive.any(axis=0)
            left, alive = left[kept], alive[:, kept]
        if not len(left):
            continue
        scores = products(queries[part], rows[left])
        for i, query_id in enumerate(query_ids[part]):
            at = np.flatnonzero(alive[i])
            if len(at) > k:
                kth = np.partition(scores[i, at], len(at) - k)[len(at) - k]
                at = at[scores[i, at] >= kth]
            at = at[np.lexsort((ids[left[at]], -scores[i, at]))][:k]
            yield np.full(len(at), query_id), ids[left[at]], scores[i, at]


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Exact search: each query's ``k`` largest inner products with other rows.

    Both tables have vec_id and vector, an array of whole numbers. A row is no
    match for the query of its own id; ties go to the smaller id. Returns
    query_id, rank (from 1), vec_id and score. Fewer rows than ``k`` give fewer
    matches, and an empty table none. Bounds from segments' means and
    deviations, coarse to fine, rule rows out before exact scores are computed.
    """
    query_parts = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    vector_parts = max(1, math.ceil(vectors.count() / VECTOR_BLOCK))

    def blocks(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        found = list(block_top_products(
            left["vec_id"].to_numpy(), np.stack(left["vector"].to_numpy()),
            right["vec_id"].to_numpy(), np.stack(right["vector"].to_numpy()), k))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)), dtype="int64")

    found = (blocks(queries, "q", query_parts, "v", vector_parts).groupBy("q", "v")
             .cogroup(blocks(vectors, "v", vector_parts, "q", query_parts).groupBy("q", "v"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    return best_matches(found, k, F.desc("score"))


def nearest_centroid(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * x @ centroids.T).argmin(axis=1)


def fit_centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spaced rows. A centroid without rows stays where it is."""
    centroids = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = nearest_centroid(x, centroids)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def closest_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray,
                  wanted: float) -> list[tuple[int, int]]:
    """Centroid pairs by summed distance until their cells hold ``wanted`` rows.

    A heap holds the border of the pairs seen so far: with both lists of
    distances sorted, a pair can only come after its left and upper neighbours.
    """
    by_first, by_second = np.argsort(first), np.argsort(second)
    a, b = first[by_first].tolist(), second[by_second].tolist()
    size = counts[np.ix_(by_first, by_second)].tolist()
    border, cells, rows = [(a[0] + b[0], 0, 0)], [], 0
    while border and rows < wanted:
        _, i, j = heapq.heappop(border)
        if size[i][j]:
            cells.append((int(by_first[i]), int(by_second[j])))
            rows += size[i][j]
        if not j and i + 1 < len(a):
            heapq.heappush(border, (a[i + 1] + b[0], i + 1, 0))
        if j + 1 < len(b):
            heapq.heappush(border, (a[i] + b[j + 1], i, j + 1))
    return cells


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10,
                    share: float = VISITED_SHARE) -> DataFrame:
    """Approximate search by an inverted multi-index over Euclidean distance.

    Both tables have vec_id and vector. Each half of the vectors is quantised on
    its own, with centroids fitted on about ``FIT_ROWS`` rows; every row is indexed
    under its pair of centroids. A query visits pairs by summed distance until
    their cells hold ``share`` of all rows, and all rows in them are ranked by
    exact distance. Returns query_id, rank (from 1), vec_id and score. A row is
    no match for the query of its own id; ties go to the smaller id; an empty
    table gives no rows.
    """
    none = "query_id long, rank int, vec_id long, score double"
    sample = hashed_sample(vectors, FIT_ROWS, "vec_id").toPandas().sort_values("vec_id")
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], none)
    fit = np.stack(sample["vector"].to_numpy())
    half = fit.shape[1] // 2
    size = min(CENTROIDS, max(1, len(fit) // 8))
    first, second = fit_centroids(fit[:, :half], size), fit_centroids(fit[:, half:], size)

    def index(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                x = np.stack(part["vector"].to_numpy())
                yield part.assign(a=nearest_centroid(x[:, :half], first),
                                  b=nearest_centroid(x[:, half:], second))

    indexed = vectors.mapInPandas(index, "vec_id long, vector array<double>, a int, b int")
    counts = np.zeros((size, size), np.int64)
    for a, b, n in indexed.groupBy("a", "b").count().collect():
        counts[a, b] = n
    parts = np.maximum(1, -(-counts.sum(axis=1) // VECTOR_BLOCK))
    total = int(counts.sum())
    wanted = min(total, max(share * total, LEAST_VISITED))

    def visits(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            rows = []
            for query_id, vector in zip(table["vec_id"], table["vector"]):
                near = [((c - x) ** 2).sum(axis=1) for c, x in (
                    (first, vector[:half]), (second, vector[half:]))]
                cells: dict[int, list[int]] = {}
                for a, b in closest_cells(*near, counts, wanted):
                    cells.setdefault(a, []).append(b)
                rows += [(query_id, vector, a, p, b) for a, b in cells.items()
                         for p in range(parts[a])]
            yield pd.DataFrame(rows, columns=["query_id", "vector", "a", "part", "cells"])

    def rerank(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            ids, b = right["vec_id"].to_numpy(), right["b"].to_numpy()
            x = np.stack(right["vector"].to_numpy())
            for query_id, vector, cells in zip(left["query_id"], left["vector"], left["cells"]):
                visited = np.zeros(size, bool)
                visited[cells] = True
                at = np.flatnonzero(visited[b] & (ids != query_id))
                score = np.sqrt(((x[at] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], score))[:k]
                found.append((np.full(len(best), query_id), ids[at[best]], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"),
                                     (np.concatenate(x) for x in zip(*found)))))

    # Queries come in blocks too: nearly all of them visit some cell of each first centroid.
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    part = F.element_at(F.array(*[F.lit(int(n)) for n in parts]), F.col("a") + 1)
    entries = (indexed.withColumn("part", F.pmod(F.xxhash64("vec_id"), part).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = queries.mapInPandas(
        visits, "query_id long, vector array<double>, a int, part int, cells array<int>").withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    found = (asked.groupBy("a", "part", "block").cogroup(entries.groupBy("a", "part", "block"))
             .applyInPandas(rerank, "query_id long, vec_id long, score double"))
    return best_matches(found, k, "score")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows with the largest inner product, for every 20th embedding.

    Components are scaled by 64 and rounded down, so scores are whole numbers.
    """
    rows = usable_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]))
    rows = rows.withColumn("vector", F.transform(
        "vector", lambda x: F.floor(x * 64).cast("double")))
    return top_products(rows.where(F.col("vec_id") % 20 == 0), rows)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest rows found for every 100th embedding. Zero vectors take no part."""
    rows = usable_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]))
    rows = rows.where(F.exists("vector", lambda x: x != 0))
    return nearest_vectors(rows.where(F.col("vec_id") % 100 == 0), rows)
