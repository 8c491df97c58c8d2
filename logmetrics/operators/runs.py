"""Runs of equal values in time order, without gathering a key's whole history in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _joined(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows (first, value, n) of equal value."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    new = ~F.lag("value").over(in_order).eqNullSafe(F.col("value")) | (F.row_number().over(in_order) == 1)
    return (rows.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(in_order))
            .groupBy(*keys, "run").agg(F.first("value").alias("value"), F.min("first").alias("first"), F.sum("n").alias("n"))
            .drop("run"))


def value_runs(rows: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """The longest runs of equal ``value`` per ``keys``, by collected_at, then probe_id.

    Returns keys, value, first (collected_at and probe_id of the first row), next (those of
    the next run, null for the last) and n, the rows of the run. Rows are first joined
    within a UTC day, then these runs over the days, so a key that has very many rows is
    spread over as many tasks as it has days.
    """
    single = rows.select(*keys, F.to_date("collected_at").alias("day"), value.alias("value"),
                         F.struct("collected_at", "probe_id").alias("first"), F.lit(1).cast("bigint").alias("n"))
    runs = _joined(_joined(single, [*keys, "day"]), keys)
    return runs.withColumn("next", F.lead("first").over(Window.partitionBy(*keys).orderBy("first")))
