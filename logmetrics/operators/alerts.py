"""Alerts raised from probes and snapshots, and their queue messages.

An alert is eight strings: level, error_code, error_value, ip, appname, team,
instance and data_collect_time. A probe raises at most one: a failed or
timed-out probe has no snapshot, and only snapshots can raise heap alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.operators.telemetry import data_collect_time

ALERT_FIELDS = ["level", "error_code", "error_value", "ip", "appname", "team", "instance",
                "data_collect_time"]

# Alert levels, codes and texts for probe failures, timeouts and heap use.
SCAN_FAILED = ("high", "200000", "jmx scan failed")
SCAN_TIMEOUT = ("warning", "200001", "jmx scan timeout")
HEAP_LEVEL, HEAP_CODE, HEAP_TEXT = "high", "200002", "heap_memory_used_rate over "
POOL_LEVEL, POOL_CODE, POOL_TEXT = "high", "200003", "connection pool exhausted: "


def probe_failure_alerts(targets: DataFrame) -> DataFrame:
    """One alert per valid probe whose scan failed (1) or timed out (2).

    Keeps ``collected_at`` beside the alert fields for reports.
    """
    failed = F.col("scan_result") == 1

    def pick(i: int):
        return F.when(failed, F.lit(SCAN_FAILED[i])).otherwise(F.lit(SCAN_TIMEOUT[i]))

    return (targets.where(F.col("scan_result") != 0)
            .select("probe_id", pick(0).alias("level"), pick(1).alias("error_code"),
                    pick(2).alias("error_value"), "ip", "appname", "team", "instance",
                    data_collect_time(F.col("collected_at")).alias("data_collect_time"),
                    "collected_at"))


def heap_usage_alerts(snapshots: DataFrame, threshold: int = 80) -> DataFrame:
    """A high alert per snapshot whose heap use reaches ``threshold`` percent.

    Compared in exact integer arithmetic: ``used * 100 >= threshold * max``
    with ``max > 0``.
    """
    used, maximum = F.col("heap_used"), F.col("heap_max")
    hits = (used.isNotNull() & maximum.isNotNull() & (maximum > 0)
            & (used.cast("decimal(20,0)") * 100 >= maximum.cast("decimal(20,0)") * threshold))
    # Percent in hundredths, from quotient and remainder, as no product may overflow.
    whole = F.expr("cast(heap_used div heap_max as decimal(20,0)) * 100")
    part = F.expr("(cast(heap_used % heap_max as decimal(20,0)) * 10000) div heap_max")
    rate = F.concat((whole + F.floor(part / 100)).cast("decimal(23,0)").cast("string"), F.lit("."),
                    F.lpad(F.pmod(part, F.lit(100)).cast("string"), 2, "0"))
    return (snapshots.where(hits)
            .select("probe_id", F.lit(HEAP_LEVEL).alias("level"), F.lit(HEAP_CODE).alias("error_code"),
                    F.concat(F.lit(HEAP_TEXT), rate).alias("error_value"),
                    "ip", "appname", "team", "instance",
                    data_collect_time(F.col("collected_at")).alias("data_collect_time"),
                    "collected_at"))


def pool_exhaustion_alerts(targets: DataFrame, c3p0: DataFrame, jdbc: DataFrame) -> DataFrame:
    """A high alert per connection pool that has every connection it may open in use."""
    def full(pools: DataFrame, used: str, limit: str) -> DataFrame:
        return pools.where((F.col(limit) > 0) & (F.col(used) >= F.col(limit))).select(
            "probe_id", "object_name", F.col(used).alias("used"), F.col(limit).alias("most"))

    pools = full(c3p0, "num_busy_connections", "max_pool_size").unionByName(
        full(jdbc, "num_active", "max_active"))
    text = F.concat(F.lit(POOL_TEXT), F.col("used").cast("string"), F.lit(" of "),
                    F.col("most").cast("string"))
    return pools.join(targets, "probe_id").select(
        "probe_id", "object_name", F.lit(POOL_LEVEL).alias("level"), F.lit(POOL_CODE).alias("error_code"),
        text.alias("error_value"), "ip", "appname", "team", "instance",
        data_collect_time(F.col("collected_at")).alias("data_collect_time"))


def all_alerts(failures: DataFrame, heap: DataFrame) -> DataFrame:
    return failures.unionByName(heap)


def alert_queue_messages(alerts: DataFrame) -> DataFrame:
    """Each alert as one flat JSON object of its eight strings."""
    body = F.to_json(F.struct(*ALERT_FIELDS), {"ignoreNullFields": "false"})
    return alerts.select("probe_id", body.alias("message"))


def alert_counts_by_team(alerts: DataFrame) -> DataFrame:
    """Alerts per team, UTC day of the probe and alert code."""
    return (alerts.groupBy("team", F.to_date("collected_at").alias("day"), "error_code")
            .agg(F.count(F.lit(1)).alias("n")))
