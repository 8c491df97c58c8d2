"""A 1-based position in a total order without funnelling rows into one task.

A window ``row_number()`` with no partition moves every row into a single
task. Instead the rows are range-partitioned and sorted by Spark, the sorted
result is checkpointed so its partitions are fixed, and each row's position is
its partition's starting offset plus its place inside the partition. Only one
row per partition (the partition sizes) is combined in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.session import checkpoint_root


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Sort ``df`` by ``order`` (which must be a total order) and add ``rank_col``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_part", "_first", before.alias("_start"))
    position = F.col("_start") + (F.col("_row") - F.col("_first")) + 1
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, position.cast("bigint"))
            .drop("_part", "_row", "_first", "_start"))
