"""Table sinks that stay correct when a batch is replayed or a task retried.

- ``write_batch``: a stream's batch goes to a folder of its own with overwrite,
  so a replayed batch replaces its earlier attempt and no other.
- ``first_deliveries``: the rows of a batch that no earlier batch has had.
- ``earlier_batches``: what a stream has written before the batch at hand.
- ``upsert``: copy-on-write merge by key into a table cut into parts. Each merge
  writes the parts it changes to a new ``version=<n>`` folder. Readers take each
  part from the newest version that finished (``_SUCCESS`` present), so a failed
  merge leaves the old table.
- ``latest_rows``: merge-on-read, for tables written as batches of updates.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# A part's rows are merged by up to this many tasks.
SLICES_PER_PART = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def batch_folder(spark: SparkSession, table: str, batch_id: int) -> str:
    """Where the running stream keeps a batch in ``table``.

    Spark numbers the batches of every new checkpoint from 0. So each stream has
    a folder of its own, ``stream=<place>-<id>``, and a later stream leaves the
    batches of earlier ones alone. Places count up, which keeps the order.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    fs, path = _fs(spark, table)
    known = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    known = sorted(name for name in known if name.startswith("stream="))
    own = next((name for name in known if name.endswith(f"-{stream}")), f"stream={len(known):05d}-{stream}")
    return os.path.join(table, own, f"batch_id={batch_id}")


def write_batch(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(batch_folder(df.sparkSession, table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All batches written so far; an empty frame of ``schema`` before the first."""
    fs, path = _fs(spark, table)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).load(table)


def earlier_batches(spark: SparkSession, table: str, schema: str, batch_id: int) -> DataFrame:
    """Rows of all batches but ``batch_id`` and later ones of the running stream.

    So a replay ignores its earlier attempt. ``schema`` names all columns,
    ``stream`` and ``batch_id`` included.
    """
    fs, path = _fs(spark, table)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    own = os.path.basename(os.path.dirname(batch_folder(spark, table, batch_id))).removeprefix("stream=")
    return spark.read.schema(schema).parquet(table).where(
        (F.col("stream") != own) | (F.col("batch_id") < batch_id))


def first_deliveries(batch: DataFrame, seen: str, batch_id: int, key: dict[str, str], number: str,
                     width: int = 100_000, rows_per_task: int = 50_000) -> DataFrame:
    """The rows of ``batch`` that no other batch has had, one for each ``key`` (name: type).

    The result is cached; the caller releases it. Keys are recorded in the table
    ``seen``, by ranges of ``width`` of the column ``number``. A batch only lists
    and reads the ranges it touches, so late rows are recognised however late they
    come, and the time this takes does not grow with the number of batches. A
    replayed batch ignores what its earlier attempt recorded.

    Rows are dealt out by key, at most about ``rows_per_task`` to a task, as a stream's
    batches have no adaptive execution that would fit the tasks to the batch.
    """
    spark = batch.sparkSession
    place = F.floor(F.col(number) / width).cast("bigint")
    own = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
    fs, _ = _fs(spark, seen)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    sizes = {r[0]: r[1] for r in batch.groupBy(place).agg(F.count(F.lit(1))).collect()}
    folders = [os.path.join(seen, f"key_range={name}") for name in sizes]
    folders = [folder for folder in folders if fs.exists(hadoop_path(folder))]
    tasks = max(1, -(-sum(sizes.values()) // rows_per_task))
    fresh = batch.repartition(tasks, *key).dropDuplicates(list(key))
    if folders:
        kinds = ", ".join([*(f"{name} {kind}" for name, kind in key.items()), "key_range BIGINT", "delivery STRING"])
        known = spark.read.schema(kinds).option("basePath", seen).parquet(*folders).where(F.col("delivery") != own)
        fresh = fresh.join(known.select(*key), list(key), "left_anti")
    fresh = fresh.persist()
    # Tenths of a range meet in a task, so a range gets few files.
    (fresh.select(*key, place.alias("key_range"), F.lit(own).alias("delivery"))
     .repartition(min(tasks, 10 * len(sizes)) or 1, F.floor(F.col(number) * 10 / width)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("key_range", "delivery").parquet(seen))
    return fresh


def latest_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the row of the last batch (merge on read)."""
    others = [c for c in df.columns if c not in key]
    newest = F.max_by(F.struct(*others), F.struct("stream", "batch_id"))
    return df.groupBy(*key).agg(newest.alias("_r")).select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])


def _versions(spark: SparkSession, table: str) -> list[int]:
    fs, path = _fs(spark, table)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        match = re.fullmatch(r"version=(\d+)", status.getPath().getName())
        if match and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            found.append(int(match.group(1)))
    return sorted(found)


def _newest_parts(spark: SparkSession, table: str) -> dict[int, str]:
    """Each part's folder in the newest finished version that holds it."""
    found = {}
    for version in _versions(spark, table):
        folder = os.path.join(table, f"version={version:08d}")
        fs, path = _fs(spark, folder)
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("part="):
                found[int(name.removeprefix("part="))] = os.path.join(folder, name)
    return found


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The table's rows; None if it has none yet."""
    parts = _newest_parts(spark, table)
    return spark.read.parquet(*parts.values()) if parts else None


def upsert(spark: SparkSession, updates: DataFrame, table: str, key: list[str], part: Column,
           newer: Column | None = None) -> DataFrame:
    """Merge ``updates`` into ``table`` by ``key`` and return the merged table.

    ``part`` is a whole number that follows from the key. Only the parts that
    have updates are read and written again. A key's row is replaced by the update's; with ``newer`` (a column present
    in both), only by an update whose value is not smaller, so an older row
    never replaces a newer one whatever order the runs come in. Rows are never
    deleted. ``updates`` may hold copies of a row. They are read twice, so cache
    them if they take long to compute.
    """
    place = F.coalesce(part.cast("bigint"), F.lit(-1))
    touched = {r[0] for r in updates.select(place).distinct().collect()}
    old = [path for number, path in _newest_parts(spark, table).items() if number in touched]
    version = (_versions(spark, table) or [0])[-1] + 1
    marked = updates.withColumn("_src", F.lit(1))
    if old:
        current = spark.read.parquet(*old).select(*updates.columns)
        marked = current.withColumn("_src", F.lit(0)).unionByName(marked)
    order = F.struct(newer, F.col("_src")) if newer is not None else F.col("_src")
    others = [c for c in updates.columns if c not in key]
    # The tasks that merge a slice of a part also write it, so rows are shuffled and sorted once.
    (marked.withColumn("part", place).withColumn("_slice", F.pmod(F.xxhash64(*key), F.lit(SLICES_PER_PART)))
     .repartition("part", "_slice")
     .groupBy("part", "_slice", *key).agg(F.max_by(F.struct(*others), order).alias("_r"))
     .select("part", *key, *[F.col(f"_r.{c}").alias(c) for c in others])
     .write.mode("overwrite").partitionBy("part")
     .parquet(os.path.join(table, f"version={version:08d}")))
    current = read_current(spark, table)
    return updates.limit(0) if current is None else current.select(*updates.columns)
