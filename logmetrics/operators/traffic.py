"""Traffic reports over clean access-log rows.

Every report is a grouped aggregation, so Spark combines map-side before the
shuffle: a crawler address or a web host that sends a large share of all lines
shrinks to one partial row per task before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.functions.logtime import event_time
from logmetrics.session import checkpoint_root


def status_counts(clean: DataFrame) -> DataFrame:
    """Requests per HTTP status."""
    return clean.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def requests_per_minute(clean: DataFrame) -> DataFrame:
    """Requests per wall-clock minute (first 12 characters of the compact time)."""
    return (clean.groupBy(F.substring("time", 1, 12).alias("minute"))
            .agg(F.count(F.lit(1)).alias("n")))


def error_rate_by_host(clean: DataFrame) -> DataFrame:
    """Requests, 5xx responses and their ratio per web host and UTC hour.

    Needs ``kafka_key``, ``time_local``, ``utc_offset`` and ``status``.
    """
    hour = F.date_trunc("hour", event_time(F.col("time_local"), F.col("utc_offset")))
    server_error = F.col("status").between(500, 599)
    return (clean.groupBy("kafka_key", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(server_error, 1)).alias("server_errors"))
            .withColumn("error_ratio", F.col("server_errors") / F.col("requests")))


def top_by_count(clean: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``key``, ties by value, with 1-based rank.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of
    ``k`` rows per task, so no task ever sorts the full counts.
    """
    counts = clean.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc(key)))
    return top.select(rank.cast("int").alias("rank"), key, "n")


def bytes_by_client(clean: DataFrame) -> DataFrame:
    """Requests and bytes sent per client address."""
    return (clean.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("body_bytes").alias("total_bytes")))


def late_lines(clean: DataFrame, threshold_ms: int = 60000) -> DataFrame:
    """Lines whose message arrived more than ``threshold_ms`` after the logged time.

    Needs ``kafka_ts``, ``time_local`` and ``utc_offset``.
    """
    ts = event_time(F.col("time_local"), F.col("utc_offset"))
    lateness_us = F.unix_micros("kafka_ts") - F.unix_micros(ts)
    return (clean.where(lateness_us > threshold_ms * 1000)
            .select("topic", "kafka_partition", "kafka_offset", "line_no", ts.alias("ts"),
                    "kafka_ts", F.floor(lateness_us / 1000).cast("bigint").alias("lateness_ms")))


def client_sessions(clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per client: runs of requests with no gap over ``gap_minutes``.

    Uses Spark's session windows. A session window of one request spans
    ``[ts, ts + gap)``; widening the gap by one microsecond makes a gap of
    exactly ``gap_minutes`` continue the visit, as intended. Each hour of a
    client is done on its own first, so a busy crawler is spread over many
    tasks, and only its hourly runs are joined in one.
    """
    ts = event_time(F.col("time_local"), F.col("utc_offset"))
    gap = f"{gap_minutes * 60 * 1000000 + 1} microseconds"
    runs = (clean.select("ip", ts.alias("ts"), F.date_trunc("hour", ts).alias("hour"))
            .groupBy("ip", "hour", F.session_window("ts", gap).alias("visit"))
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("requests")))
    return joined_sessions(runs, gap_minutes)


def joined_sessions(runs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Join a client's runs of requests that lie no more than ``gap_minutes`` apart."""
    by_start = Window.partitionBy("ip").orderBy("session_start", "session_end")
    last_end = F.max(F.unix_micros("session_end")).over(
        by_start.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("session_start") - last_end
    opens = F.when(pause <= gap_minutes * 60 * 1000000, 0).otherwise(1)
    return (runs.withColumn("opens", opens)
            .withColumn("visit_no", F.sum("opens").over(
                by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("ip", "visit_no")
            .agg(F.min("session_start").alias("session_start"),
                 F.max("session_end").alias("session_end"), F.sum("requests").alias("requests"))
            .select("ip", "session_start", "session_end", "requests"))


def referer_hosts(clean: DataFrame) -> DataFrame:
    """Requests per referring site: the lower-cased host after ``://``."""
    host = F.lower(F.regexp_extract("referer", r"://([^/?#:]*)", 1))
    return (clean.where(F.col("referer").contains("://"))
            .groupBy(host.alias("host")).agg(F.count(F.lit(1)).alias("n")))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected lines per web host and reason."""
    return rejects.groupBy("kafka_key", "reason").agg(F.count(F.lit(1)).alias("n"))


UPSTREAM_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def upstream_time_quantiles(clean: DataFrame, accuracy: int = 10000,
                            by: list[str] | None = None) -> DataFrame:
    """Approximate median, 95th and 99th percentile of upstream time per UTC hour.

    ``by`` names further columns to group by, such as the web host.

    Only single numbers count (not ``-`` or a list of retries). The quantile
    sketch is merged map-side; ``accuracy`` bounds the rank error to
    ``n / accuracy``.
    """
    seconds = F.when(F.col("upstream_time").rlike(UPSTREAM_NUMBER),
                     F.col("upstream_time").cast("double"))
    hour = F.date_trunc("hour", event_time(F.col("time_local"), F.col("utc_offset")))
    q = F.percentile_approx("seconds", [0.5, 0.95, 0.99], accuracy)
    keys = [*(by or []), "hour"]
    return (clean.select(*(by or []), hour.alias("hour"), seconds.alias("seconds"))
            .where(F.col("seconds").isNotNull())
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(*keys, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def status_class_trend(clean: DataFrame) -> DataFrame:
    """Requests per UTC hour and the shares of 2xx, 3xx, 4xx and 5xx among them."""
    hour = F.date_trunc("hour", event_time(F.col("time_local"), F.col("utc_offset")))
    shares = [F.avg((F.floor(F.col("status") / 100) == c).cast("double")).alias(f"share_{c}xx")
              for c in (2, 3, 4, 5)]
    return clean.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("requests"), *shares)


def distinct_clients_per_hour(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per UTC hour."""
    hour = F.date_trunc("hour", event_time(F.col("time_local"), F.col("utc_offset")))
    return (clean.groupBy(hour.alias("hour"))
            .agg(F.approx_count_distinct("ip", rsd).cast("bigint").alias("clients")))


def heavy_hitter_clients(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Client addresses that send at least ``share`` of all requests.

    Per-address counts are combined map-side and the total is the sum of the
    counts, so the report is exact (which the estimate bounds allow). The
    counts are written once, as both the total and the report read them.
    """
    checkpoint_root(clean.sparkSession)
    counts = clean.groupBy("ip").agg(F.count(F.lit(1)).alias("n_est")).checkpoint()
    total = counts.agg(F.sum("n_est")).first()[0] or 0
    return counts.where(F.col("n_est") >= F.lit(share * total)).select("ip", "n_est")


BEHAVIOUR_FEATURES = ["requests_per_hour", "error_share", "avg_bytes", "hours_active"]


def client_features(clean: DataFrame) -> DataFrame:
    """Per client address: requests, active hours, rate, error share and mean size.

    Needs ``ip``, ``time_local``, ``utc_offset``, ``status`` and ``body_bytes``.
    """
    hour = F.date_trunc("hour", event_time(F.col("time_local"), F.col("utc_offset")))
    return (clean.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct(hour).alias("hours_active"),
                 F.avg(F.when(F.col("status") >= 400, 1.0).otherwise(0.0)).alias("error_share"),
                 F.avg(F.coalesce(F.col("body_bytes"), F.lit(0))).alias("avg_bytes"))
            .withColumn("requests_per_hour", F.col("requests") / F.col("hours_active")))


def client_behaviour_clusters(clean: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster client addresses by traffic behaviour with k-means.

    Features are log-scaled where they span orders of magnitude and then
    standardised, so no single feature dominates the distance. Training and
    assignment run on the executors (Spark ML); only the ``k`` centres reach
    the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    checkpoint_root(clean.sparkSession)
    features = client_features(clean).where(F.col("hours_active") > 0).checkpoint()
    if features.isEmpty():
        return features.select("ip", F.lit(0).alias("cluster"), "requests", *BEHAVIOUR_FEATURES)
    scaled_inputs = features.select(
        "*",
        F.log1p("requests_per_hour").alias("f_rate"),
        F.col("error_share").alias("f_errors"),
        F.log1p("avg_bytes").alias("f_bytes"),
        F.log1p("hours_active").alias("f_hours"))
    assembled = VectorAssembler(inputCols=["f_rate", "f_errors", "f_bytes", "f_hours"],
                                outputCol="raw").transform(scaled_inputs)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return (model.transform(scaled)
            .select("ip", F.col("cluster").cast("int").alias("cluster"), "requests",
                    "requests_per_hour", "error_share", "avg_bytes", "hours_active"))
