"""Reports on pages and web hosts over the ``access_messages`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmetrics.operators import access_log as al
from logmetrics.operators import site
from logmetrics.operators.messages import LINE_KEY, distinct_lines, message_lines
from logmetrics.plans.access import ACCESS_LINES_SQL
from logmetrics.session import use_utc
from logmetrics.sources.tables import access_messages

REQUEST_COLUMNS = ["ip", "status", "referer", "time_local", "time", "utc_offset", *site.REQUEST_COLUMNS]


def clean_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Positionally clean lines with their request; redelivered copies are dropped after parsing."""
    use_utc(spark)
    keep = ["kafka_key", "kafka_ts"]
    parsed = site.request_fields(al.positional_fields(message_lines(access_messages(spark, folder), keep)))
    narrow = distinct_lines(parsed.select(*LINE_KEY, *keep, "accepted", *REQUEST_COLUMNS))
    return al.with_event_time(narrow.where("accepted"))


def endpoint_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, errors, bytes and response time per requested path."""
    return site.endpoint_performance(clean_requests(spark, folder))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Missing pages and the pages that link to them."""
    return site.broken_links(clean_requests(spark, folder))


def client_failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """The most refused or missing requests of each client within any ten minutes."""
    return site.client_failure_bursts(clean_requests(spark, folder))


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a web host's requests or errors leave their usual daily pattern."""
    return site.traffic_anomalies(clean_requests(spark, folder))


REQUESTS_SQL = "WITH " + ACCESS_LINES_SQL + r"""
, req AS (
  SELECT p.*, replace(o.t[6], '"', '') AS method, split_part(o.t[7], '?', 1) AS path,
         CASE WHEN regexp_full_match(o.t[10], '[+-]?[0-9]+') THEN TRY_CAST(o.t[10] AS BIGINT) END AS bytes,
         CASE WHEN regexp_full_match(trim(string_split(o.line, '"')[-1], ' '), '[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(string_split(o.line, '"')[-1], ' ') AS DOUBLE) END AS seconds
  FROM pos_clean p JOIN offs o USING (topic, kafka_partition, kafka_offset, line_no))
"""

ENDPOINT_PERFORMANCE_SQL = REQUESTS_SQL + """
SELECT method, path, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes, count(seconds) AS timed,
       list_sort(list(seconds) FILTER (WHERE seconds IS NOT NULL))[CAST(ceil(0.95 * count(seconds)) AS INTEGER)] AS p95_upstream
FROM req GROUP BY 1, 2"""

BROKEN_LINKS_SQL = REQUESTS_SQL + """
SELECT path, split_part(split_part(referer, '?', 1), '#', 1) AS linked_from, count(*) AS requests,
       count(DISTINCT ip) AS clients, max(ts) AS last_seen
FROM req WHERE status = 404 AND starts_with(referer, 'http') GROUP BY 1, 2"""

CLIENT_FAILURE_BURSTS_SQL = REQUESTS_SQL + """
, f AS (SELECT ip, path, ts, count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN CURRENT ROW AND
                                            INTERVAL 599999999 MICROSECONDS FOLLOWING) AS n
        FROM req WHERE status IN (401, 403, 404))
SELECT ip, count(*) AS failures, count(DISTINCT path) AS paths, max(n) AS peak_failures,
       arg_min(ts, (-n, ts)) AS peak_start
FROM f GROUP BY ip"""
