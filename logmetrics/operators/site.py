"""Reports on a site's pages and on its web hosts' traffic.

All take positionally clean lines with the fields of ``request_fields``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.functions.numbers import whole_number
from logmetrics.operators.traffic import UPSTREAM_NUMBER

REQUEST_COLUMNS = ["method", "path", "sent_bytes", "upstream_seconds"]


def request_fields(lines: DataFrame) -> DataFrame:
    """Add what a line says of its request: method, path without query, bytes and upstream time.

    ``sent_bytes`` is null unless it is a whole number, ``upstream_seconds`` unless
    a single number ends the line.
    """
    tokens = F.split("line", " ", 11)
    upstream = F.trim(F.substring_index("line", '"', -1))
    return lines.withColumns({
        "method": F.replace(F.get(tokens, 5), F.lit('"'), F.lit("")),
        "path": F.substring_index(F.get(tokens, 6), "?", 1),
        "sent_bytes": whole_number(F.get(tokens, 9), "bigint"),
        "upstream_seconds": F.when(upstream.rlike(UPSTREAM_NUMBER), upstream.cast("double"))})


def endpoint_performance(clean: DataFrame) -> DataFrame:
    """Requests, server errors, bytes and 95th percentile of upstream time per method and path.

    Counts and quantile sketches are combined map-side, so a page that gets most
    requests reaches the shuffle as one partial row per task.
    """
    return clean.groupBy("method", "path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors"),
        F.coalesce(F.sum("sent_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count("upstream_seconds").alias("timed"),
        F.percentile_approx("upstream_seconds", 0.95, 10_000).alias("p95_upstream"))


def broken_links(clean: DataFrame) -> DataFrame:
    """Missing pages by the page that links to them, with requests, clients and last request.

    Needs ``ts``. Visits without a web referrer follow no link and are left out.
    """
    linked_from = F.substring_index(F.substring_index("referer", "?", 1), "#", 1)
    return (clean.where((F.col("status") == 404) & F.col("referer").startswith("http"))
            .groupBy("path", linked_from.alias("linked_from"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"),
                 F.max("ts").alias("last_seen")))


def client_failure_bursts(clean: DataFrame, minutes: int = 10, statuses: tuple[int, ...] = (401, 403, 404)) -> DataFrame:
    """The most refused or missing requests of each client within any ``minutes``.

    Needs ``ts``. Failures are first counted per second. A span may start at any of a
    client's failures; spans are looked for in stretches of a day that overlap by one span,
    so a client that fails all the time is not one task's work.
    """
    span, day = minutes * 60, 86_400
    failed = clean.where(F.col("status").isin(*statuses))
    totals = failed.groupBy("ip").agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("path").alias("paths"))
    seconds = failed.groupBy("ip", F.unix_seconds("ts").alias("second")).agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("second") / day)
    before = F.floor((F.col("second") - span + 1) / day)
    dealt = seconds.withColumn("stretch", F.explode(F.array_distinct(F.array(own, before))))
    following = Window.partitionBy("ip", "stretch").orderBy("second").rangeBetween(0, span - 1)
    peaks = (dealt.withColumn("peak", F.sum("n").over(following)).where(own == F.col("stretch"))
             .groupBy("ip").agg(F.max(F.struct("peak", (-F.col("second")).alias("earliest"))).alias("best")))
    return totals.join(peaks, "ip").select("ip", "failures", "paths", F.col("best.peak").alias("peak_failures"),
                                           F.timestamp_seconds(-F.col("best.earliest")).alias("peak_start"))


def _median(values: Column | str) -> Column:
    return F.percentile(values, F.lit(0.5))


def traffic_anomalies(clean: DataFrame, least_days: int = 4) -> DataFrame:
    """Hours in which a web host's requests or server errors leave their usual daily pattern.

    Needs ``kafka_key`` (the host), ``kafka_ts`` and ``ts``. What is usual is the median
    of the host's counts at that hour of the day, and how far they usually stray is the
    median distance from it, or what chance alone would give if that is more. An hour is
    reported if chance would hardly stray as far in any hour of any host, so the limit
    follows from the number of hours and is not set by hand.

    Hours without requests count as zero, so an outage shows. The first and the last hour
    of the arrivals are left out, as they may be cut short; so are hours of the day seen on
    fewer than ``least_days`` days. ``score`` is the distance in usual distances, negative
    for too few.
    """
    hour = F.date_trunc("hour", "ts")
    counts = (clean.groupBy("kafka_key", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("status") >= 500, 1)).alias("server_errors"))
        .select("kafka_key", "hour", F.expr("stack(2, 'requests', requests, 'server_errors', server_errors)")
                .alias("measure", "value")))
    arrived = clean.groupBy("kafka_key").agg(F.min("kafka_ts").alias("first"), F.max("kafka_ts").alias("last"))
    span = arrived.agg(F.date_trunc("hour", F.min("first")).alias("first"), F.date_trunc("hour", F.max("last")).alias("last"))
    # One row of bounds, and one row per host and hour after it.
    hours = F.expr("filter(sequence(first, last, INTERVAL 1 HOUR), h -> h > first AND h < last)")
    every = (arrived.select("kafka_key").join(F.broadcast(span)).select("kafka_key", F.explode(hours).alias("hour"))
             .withColumn("measure", F.explode(F.array(F.lit("requests"), F.lit("server_errors")))))
    same = (every["kafka_key"].eqNullSafe(counts["kafka_key"]) & (every["hour"] == counts["hour"])
            & (every["measure"] == counts["measure"]))
    filled = every.join(counts, same, "left").select(
        every["kafka_key"], every["hour"], every["measure"], F.coalesce("value", F.lit(0)).alias("value"))

    # The doubled root of a count strays by one if chance alone is at work, whatever its size.
    filled = filled.withColumn("level", 2 * F.sqrt(F.col("value") + 0.375))
    at = ["kafka_key", "measure", F.hour("hour").alias("at")]
    # A group holds one value per day.
    days = filled.groupBy(*at).agg(F.collect_list(F.struct("hour", "value", "level")).alias("days"),
                                   _median("value").alias("usual"), _median("level").alias("middle"))
    strayed = days.where(F.size("days") >= least_days).select(
        "kafka_key", "measure", "at", "usual", "middle", F.inline("days")).withColumn("away", F.col("level") - F.col("middle"))
    spread = strayed.groupBy("kafka_key", "measure", "at", "usual").agg(
        F.collect_list(F.struct("hour", "value", "away")).alias("days"), _median(F.abs("away")).alias("stray"))
    # 1.4826 makes the median distance a standard deviation.
    scored = spread.select("kafka_key", "measure", "usual", F.inline("days"), F.greatest(
        1.4826 * F.col("stray"), F.lit(1.0)).alias("stray")).withColumn("score", F.col("away") / F.col("stray"))
    limit = filled.agg(F.sqrt(2 * F.log(F.greatest(F.count(F.lit(1)), F.lit(2)))).alias("limit"))
    return (scored.join(F.broadcast(limit)).where(F.abs("score") > F.col("limit"))
            .select("kafka_key", "hour", "measure", "value", "usual", "score"))
