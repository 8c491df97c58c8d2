"""Fleet reports over probes and snapshots: availability, heap, pools, versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.operators.runs import value_runs
from logmetrics.operators.telemetry import SNAPSHOT_COLUMNS


def instance_availability(targets: DataFrame) -> DataFrame:
    """Probes per instance and UTC day, split into ok, failed and timed out."""
    result = F.col("scan_result")
    return (targets.groupBy("ip", "instance", F.to_date("collected_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("probes"),
                 F.count(F.when(result == 0, 1)).alias("ok"),
                 F.count(F.when(result == 1, 1)).alias("failed"),
                 F.count(F.when(result == 2, 1)).alias("timed_out"))
            .withColumn("availability", F.col("ok") / F.col("probes")))


def instance_outages(targets: DataFrame) -> DataFrame:
    """Outages per instance: runs of failed or timed-out probes, up to the next good one.

    ``ended_at`` is null while the instance is still down.
    """
    return (value_runs(targets, ["ip", "instance"], F.col("scan_result") != 0).where("value")
            .select(F.col("first.probe_id").alias("first_probe_id"), "ip", "instance",
                    F.col("first.collected_at").alias("started_at"), F.col("next.collected_at").alias("ended_at"),
                    F.col("n").alias("failed_probes")))


SETTINGS = ["team", "appname", "tomcat_version", "heap_max", "max_threads"]


def setting_values(snapshots: DataFrame) -> DataFrame:
    """probe_id, ip, instance, collected_at and a snapshot's settings as text."""
    return snapshots.select("probe_id", "ip", "instance", "collected_at", *[F.col(c).cast("string").alias(c) for c in SETTINGS])


def setting_periods(settings: DataFrame) -> DataFrame:
    """Per instance and setting, the periods in which it kept a value, oldest first.

    ``settings`` are rows of ``setting_values``. A missing reading is no change.
    """
    pairs = ", ".join(f"'{c}', {c}" for c in SETTINGS)
    single = settings.select("probe_id", "ip", "instance", "collected_at", F.expr(
        f"stack({len(SETTINGS)}, {pairs})").alias("setting", "text")).where("text IS NOT NULL")
    keys = ["ip", "instance", "setting"]
    period = F.struct(F.col("first.collected_at").alias("valid_from"), F.col("first.probe_id").alias("first_probe_id"),
                      "value", F.col("next.collected_at").alias("valid_to"))
    return value_runs(single, keys, F.col("text")).groupBy(*keys).agg(F.sort_array(F.collect_list(period)).alias("periods"))


def service_health_daily(targets: DataFrame, snapshots: DataFrame, alerts: DataFrame,
                         exhausted: DataFrame) -> DataFrame:
    """Availability, alerts, exhausted pools and highest heap use per service and UTC day.

    ``alerts`` and ``exhausted`` have a row with ``probe_id`` for each alert. They are
    counted per probe first, so that all of it adds up over single probes.
    """
    heap = (snapshots.where("heap_used IS NOT NULL AND heap_max > 0")
            .select("probe_id", (F.col("heap_used") / F.col("heap_max")).alias("heap_ratio")))
    counted = [rows.groupBy("probe_id").agg(F.count(F.lit(1)).alias(name))
               for name, rows in (("alerts", alerts), ("exhausted", exhausted))]
    probes = targets.select("probe_id", "team", "appname", "ip", "instance", "collected_at", "scan_result")
    for rows in (heap, *counted):
        probes = probes.join(rows, "probe_id", "left")
    return probes.groupBy("team", "appname", F.to_date("collected_at").alias("day")).agg(
        F.count_distinct("ip", "instance").alias("instances"), F.count(F.lit(1)).alias("probes"),
        F.avg((F.col("scan_result") == 0).cast("double")).alias("availability"),
        F.coalesce(F.sum("alerts"), F.lit(0)).alias("alerts"),
        F.coalesce(F.sum("exhausted"), F.lit(0)).alias("exhausted_pools"), F.max("heap_ratio").alias("max_heap_ratio"))


def database_connection_load(latest: DataFrame, c3p0: DataFrame, jdbc: DataFrame) -> DataFrame:
    """Which services use each database, and how many connections they hold and may open.

    ``latest`` has the newest snapshot of every instance; only its pools count. A
    database is a pool's URL without parameters. Limits below 1 mean none.
    """
    pools = c3p0.select("probe_id", F.col("jdbc_url").alias("url"), F.col("num_busy_connections").alias("used"),
                        F.col("max_pool_size").alias("most")).unionByName(
        jdbc.select("probe_id", "url", F.col("num_active").alias("used"), F.col("max_active").alias("most")))
    return (pools.join(latest.select("probe_id", "ip", "instance", "appname"), "probe_id")
            .groupBy(F.substring_index("url", "?", 1).alias("database"))
            .agg(F.sort_array(F.collect_set("appname")).alias("services"),
                 F.count_distinct("ip", "instance").alias("instances"), F.count(F.lit(1)).alias("pools"),
                 F.sum("used").cast("bigint").alias("connections_in_use"),
                 F.sum(F.when(F.col("most") >= 1, F.col("most"))).cast("bigint").alias("connection_limit")))


def heap_usage_hourly(snapshots: DataFrame) -> DataFrame:
    """Highest and mean heap ratio per instance and UTC hour."""
    ratio = F.col("heap_used") / F.col("heap_max")
    return (snapshots.where(F.col("heap_used").isNotNull() & (F.col("heap_max") > 0))
            .groupBy("ip", "instance", F.date_trunc("hour", "collected_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("probes"), F.max(ratio).alias("max_ratio"),
                 F.avg(ratio).alias("avg_ratio")))


def pool_saturation(c3p0: DataFrame, targets: DataFrame) -> DataFrame:
    """Highest share of busy connections per c3p0 pool and UTC hour."""
    ratio = F.col("num_busy_connections") / F.col("max_pool_size")
    pools = c3p0.where(F.col("num_busy_connections").isNotNull() & (F.col("max_pool_size") > 0))
    return (pools.join(targets.select("probe_id", "ip", "instance", "collected_at"), "probe_id")
            .groupBy("ip", "instance", "object_name",
                     F.date_trunc("hour", "collected_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("samples"), F.max(ratio).alias("max_busy_ratio")))


def latest_instance_state(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot per instance (later time, then higher probe id).

    ``max_by`` is combined map-side, so an instance probed far more often than
    others still reaches the shuffle as one partial row per task.
    """
    others = [c for c in SNAPSHOT_COLUMNS if c not in ("ip", "instance")]
    newest = F.max_by(F.struct(*others), F.struct("collected_at", "probe_id"))
    return (snapshots.groupBy("ip", "instance").agg(newest.alias("s"))
            .select(*[F.col(f"s.{c}").alias(c) if c not in ("ip", "instance") else F.col(c)
                      for c in SNAPSHOT_COLUMNS]))


def version_inventory(latest: DataFrame) -> DataFrame:
    return latest.groupBy("tomcat_version").agg(F.count(F.lit(1)).alias("instances"))


def unnamed_pools(named: DataFrame) -> DataFrame:
    """c3p0 pools the catalog cannot name, per instance, URL and user.

    Needs ``name``, ``ip``, ``instance``, ``jdbc_url``, ``user``, ``probe_id``
    and ``collected_at``.
    """
    return (named.where(F.col("name") == "default")
            .groupBy("ip", "instance", "jdbc_url", "user")
            .agg(F.count_distinct("probe_id").alias("probes"),
                 F.max("collected_at").alias("last_seen")))


def heap_exhaustion_forecast(snapshots: DataFrame, lookback_hours: int = 24,
                             min_probes: int = 3) -> DataFrame:
    """When each instance's heap would reach its maximum on the recent trend.

    Per instance, a least-squares line of heap use over time is fitted to the
    probes of the last ``lookback_hours`` before the instance's newest probe
    (``regr_slope`` and ``regr_intercept`` are combined map-side). A rising
    line gives ``exhausted_at``, when it meets the newest heap maximum; a flat
    or falling one gives null.
    """
    usable = snapshots.where(F.col("heap_used").isNotNull() & (F.col("heap_max") > 0)) \
        .withColumn("t", F.unix_micros("collected_at") / 1e6)
    newest = usable.groupBy("ip", "instance").agg(
        F.max("t").alias("t_last"),
        F.max_by("heap_max", F.struct("collected_at", "probe_id")).alias("heap_max_last"),
        F.max_by("heap_used", F.struct("collected_at", "probe_id")).alias("heap_used_last"))
    recent = usable.join(newest, ["ip", "instance"]) \
        .where(F.col("t") >= F.col("t_last") - lookback_hours * 3600)
    fit = recent.groupBy("ip", "instance", "t_last", "heap_max_last", "heap_used_last").agg(
        F.count(F.lit(1)).alias("probes"),
        F.regr_slope("heap_used", "t").alias("bytes_per_second"),
        F.regr_intercept("heap_used", "t").alias("intercept"))
    rising = (F.col("probes") >= min_probes) & (F.col("bytes_per_second") > 0)
    t_full = (F.col("heap_max_last") - F.col("intercept")) / F.col("bytes_per_second")
    return fit.select(
        "ip", "instance", "probes", F.timestamp_micros((F.col("t_last") * 1e6).cast("bigint"))
        .alias("last_probe"), F.col("heap_used_last").alias("heap_used"),
        F.col("heap_max_last").alias("heap_max"), "bytes_per_second",
        # A rise so slow that the year would pass 9999 gives no time.
        F.when(rising & (t_full < 253402300800), F.timestamp_micros(
            (F.greatest(t_full, F.col("t_last")) * 1e6).try_cast("bigint")))
        .alias("exhausted_at"))
