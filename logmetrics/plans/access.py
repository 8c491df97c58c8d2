"""Access-log jobs over the ``access_messages`` table of a folder.

Each job is ``job(spark, folder) -> DataFrame``. Messages are read once, split
into lines, parsed, and only then are redelivered copies dropped, on the
narrow parsed rows. The ``*_SQL`` constants state the same results in DuckDB
SQL over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.operators import access_log as al
from logmetrics.operators import traffic
from logmetrics.operators.messages import (LINE_KEY, dedup_messages as _dedup, distinct_lines,
                                           message_lines, split_messages as _split)
from logmetrics.session import use_utc
from logmetrics.sources.tables import access_messages


def _lines(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return message_lines(access_messages(spark, folder), keep)


def _positional(spark, folder, keep=None, with_offset=False) -> DataFrame:
    """Positionally clean lines; copies are dropped before filtering (see ``_regex``)."""
    extra = (keep or []) + (["utc_offset"] if with_offset else [])
    parsed = al.positional_fields(_lines(spark, folder, keep))
    narrow = distinct_lines(parsed.select(*LINE_KEY, "accepted", *al.POSITIONAL_COLUMNS, *extra))
    return narrow.where("accepted").select(*LINE_KEY, *al.POSITIONAL_COLUMNS, *extra)


def _tokens(spark, folder) -> DataFrame:
    """Token-clean lines; copies are dropped before filtering (see ``_regex``)."""
    parsed = al.token_fields(_lines(spark, folder))
    narrow = distinct_lines(parsed.select(*LINE_KEY, "accepted", *al.TOKEN_COLUMNS))
    return narrow.where("accepted").select(*LINE_KEY, *al.TOKEN_COLUMNS)


def _regex(spark, folder, keep=None) -> DataFrame:
    """Pattern-parsed lines with copies dropped, before splitting on the reason.

    Dropping copies first keeps the parse in one projection: a filter on the
    reason cannot be pushed below the de-duplicating aggregate, where it would
    repeat the pattern match. Only rejected lines keep their text.
    """
    parsed = al.regex_fields(_lines(spark, folder, keep))
    return distinct_lines(parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))))


def _regex_clean(spark, folder, keep=None) -> DataFrame:
    return (_regex(spark, folder, keep).where(F.col("reason").isNull())
            .select(*LINE_KEY, *al.REGEX_COLUMNS, *(keep or [])))


def _regex_rejects(spark, folder, keep=None) -> DataFrame:
    return (_regex(spark, folder, keep).where(F.col("reason").isNotNull())
            .select(*LINE_KEY, "line", "reason", *(keep or [])))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per HTTP status over all positionally clean lines."""
    return traffic.status_counts(_positional(spark, folder))


def dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return _dedup(access_messages(spark, folder))


def split_messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return _split(access_messages(spark, folder))


def clean_regex(spark: SparkSession, folder: str) -> DataFrame:
    return _regex_clean(spark, folder)


def line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _regex_rejects(spark, folder)


def clean_positional(spark: SparkSession, folder: str) -> DataFrame:
    return _positional(spark, folder)


def clean_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens(spark, folder)


def non_ok_requests(spark: SparkSession, folder: str) -> DataFrame:
    return al.non_ok_requests(_positional(spark, folder))


def log_times(spark: SparkSession, folder: str) -> DataFrame:
    return al.log_times(_positional(spark, folder, with_offset=True))


def point_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    stamped = al.point_timestamps(_tokens(spark, folder))
    return stamped.select(*LINE_KEY, "epoch_ms", "ts_ns")


def access_points(spark: SparkSession, folder: str) -> DataFrame:
    return al.access_points(_tokens(spark, folder))


def requests_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.requests_per_minute(_positional(spark, folder))


def error_rate_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.error_rate_by_host(_positional(spark, folder, ["kafka_key"], True))


def top_client_ips(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_by_count(_positional(spark, folder), "ip", 10)


def bytes_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.bytes_by_client(clean_regex(spark, folder))


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.late_lines(_positional(spark, folder, ["kafka_ts"], True))


def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.client_sessions(_positional(spark, folder, with_offset=True))


def referer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.referer_hosts(clean_regex(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.reject_summary(_regex_rejects(spark, folder, ["kafka_key"]))


def upstream_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.upstream_time_quantiles(clean_regex(spark, folder))


def upstream_time_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Upstream-time quantiles per web host and hour, to find a slow backend behind one host."""
    return traffic.upstream_time_quantiles(_regex_clean(spark, folder, ["kafka_key"]),
                                           by=["kafka_key"])


def status_class_trend(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.status_class_trend(_positional(spark, folder, with_offset=True))


def distinct_clients_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.distinct_clients_per_hour(_positional(spark, folder, with_offset=True))


def heavy_hitter_clients(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.heavy_hitter_clients(_positional(spark, folder))


def client_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.client_behaviour_clusters(clean_tokens(spark, folder))


# DuckDB statement of the same rules, shared by the oracles below: distinct
# messages, their lines, and the positional, pattern and token cleaners.
ACCESS_LINES_SQL = r"""
msg AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_key, kafka_ts, value
        FROM access_messages),
parts AS (SELECT topic, kafka_partition, kafka_offset, kafka_key, kafka_ts,
                 string_split(regexp_replace(value, '\n+$', ''), chr(10)) AS arr
          FROM msg WHERE value IS NOT NULL),
lines AS (SELECT topic, kafka_partition, kafka_offset, kafka_key, kafka_ts,
                 unnest(arr) AS line, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS line_no
          FROM parts),
tok AS (SELECT *, string_split(line, ' ') AS t, substr(string_split(line, ' ')[4], 2) AS tl
        FROM lines),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(tl, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND coalesce(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                                     upper(substr(tl, 4, 3))), 0) > 0
    THEN try_strptime(substr(tl, 8, 4) || '-' ||
           lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                                   upper(substr(tl, 4, 3))) AS VARCHAR), 2, '0')
           || '-' || substr(tl, 1, 2) || ' ' || substr(tl, 13, 8), '%Y-%m-%d %H:%M:%S')
    END AS wall,
    replace(t[5], ']', '') AS off
  FROM tok),
offs AS (
  SELECT *, CASE WHEN regexp_full_match(off, '[+-][0-9]{4}')
                 THEN (CASE WHEN substr(off, 1, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(off, 2, 2) AS INTEGER) * 60 + CAST(substr(off, 4, 2) AS INTEGER))
                 ELSE 0 END AS off_min
  FROM timed),
pos_clean AS (
  SELECT topic, kafka_partition, kafka_offset, line_no, kafka_key, kafka_ts,
         t[1] AS ip, tl AS time_local, strftime(wall, '%Y%m%d%H%M%S') AS time,
         CAST(t[9] AS INTEGER) AS status,
         regexp_replace(regexp_replace(t[11], '^"', ''), '"$', '') AS referer,
         off AS utc_offset,
         epoch_ms(wall) - off_min * 60000 AS epoch_ms,
         wall - to_minutes(off_min) AS ts
  FROM offs
  WHERE len(t) >= 11 AND starts_with(t[4], '[') AND wall IS NOT NULL
    AND regexp_full_match(t[9], '[+-]?[0-9]+') AND TRY_CAST(t[9] AS INTEGER) IS NOT NULL),
rx AS (
  SELECT topic, kafka_partition, kafka_offset, line_no, kafka_key, line,
    regexp_full_match(line, '^(\d{1,3}(?:\.\d{1,3}){3}) \S+ \S+ \[(\S+) ([+-]\d{4})\] "[^"]*" ([1-5]\d\d) (\d+) "([^"]*)"(?: "[^"]*")+ +(.*)$') AS m,
    regexp_extract(line, '^(\d{1,3}(?:\.\d{1,3}){3}) \S+ \S+ \[(\S+) ([+-]\d{4})\] "[^"]*" ([1-5]\d\d) (\d+) "([^"]*)"(?: "[^"]*")+ +(.*)$',
                   ['ip', 'time_local', 'utc_offset', 'status', 'body_bytes', 'referer', 'upstream_time']) AS g
  FROM lines),
rxt AS (
  SELECT *,
    CASE WHEN m AND coalesce(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                                           upper(substr(g.time_local, 4, 3))), 0) > 0
              AND regexp_full_match(g.time_local, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(substr(g.time_local, 8, 4) || '-' ||
           lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                                   upper(substr(g.time_local, 4, 3))) AS VARCHAR), 2, '0')
           || '-' || substr(g.time_local, 1, 2) || ' ' || substr(g.time_local, 13, 8), '%Y-%m-%d %H:%M:%S')
    END AS wall
  FROM rx),
regex_all AS (
  SELECT topic, kafka_partition, kafka_offset, line_no, kafka_key, line,
         g.ip AS ip, g.time_local AS time_local, g.utc_offset AS utc_offset,
         CAST(g.status AS INTEGER) AS status, TRY_CAST(g.body_bytes AS BIGINT) AS body_bytes,
         g.referer AS referer, g.upstream_time AS upstream_time,
         epoch_ms(wall) - (CASE WHEN substr(g.utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END)
           * (TRY_CAST(substr(g.utc_offset, 2, 2) AS INTEGER) * 60
              + TRY_CAST(substr(g.utc_offset, 4, 2) AS INTEGER)) * 60000 AS epoch_ms,
         CASE WHEN NOT m THEN 'malformed' WHEN wall IS NULL THEN 'bad_time'
              WHEN NOT starts_with(g.referer, 'http') THEN 'no_http_referer' END AS reason
  FROM rxt),
regex_clean AS (SELECT * FROM regex_all WHERE reason IS NULL),
tok_clean AS (
  SELECT topic, kafka_partition, kafka_offset, line_no, kafka_key,
         t[1] AS ip, tl AS time_local, off AS utc_offset,
         CAST(list_filter(t, lambda x: regexp_full_match(x, '[1-5][0-9][0-9]'))[1] AS INTEGER) AS status,
         CASE WHEN regexp_full_match(t[10], '[+-]?[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS body_bytes,
         replace(substr(list_filter(t, lambda x: contains(x, '"http'))[-1],
                        strpos(list_filter(t, lambda x: contains(x, '"http'))[-1], '"http')), '"', '') AS referer,
         t[-1] AS upstream_time,
         strftime(wall, '%Y%m%d%H%M%S') AS time,
         epoch_ms(wall) - off_min * 60000 AS epoch_ms
  FROM offs
  WHERE len(t) > 10 AND starts_with(t[4], '[') AND wall IS NOT NULL)
"""

STATUS_COUNTS_SQL = ("WITH " + ACCESS_LINES_SQL +
                     "SELECT status, count(*) AS n FROM pos_clean GROUP BY status")

DEDUP_MESSAGES_SQL = ("SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_key, kafka_ts, value "
                      "FROM access_messages")

SPLIT_MESSAGES_SQL = ("WITH " + ACCESS_LINES_SQL +
                      "SELECT topic, kafka_partition, kafka_offset, line_no, line FROM lines")

CLEAN_REGEX_SQL = ("WITH " + ACCESS_LINES_SQL +
                   "SELECT topic, kafka_partition, kafka_offset, line_no, ip, time_local, utc_offset, "
                   "status, body_bytes, referer, upstream_time FROM regex_clean")

LINE_REJECTS_SQL = ("WITH " + ACCESS_LINES_SQL +
                    "SELECT topic, kafka_partition, kafka_offset, line_no, line, reason "
                    "FROM regex_all WHERE reason IS NOT NULL")

CLEAN_POSITIONAL_SQL = ("WITH " + ACCESS_LINES_SQL +
                        "SELECT topic, kafka_partition, kafka_offset, line_no, ip, time_local, time, "
                        "status, referer FROM pos_clean")

CLEAN_TOKENS_SQL = ("WITH " + ACCESS_LINES_SQL +
                    "SELECT topic, kafka_partition, kafka_offset, line_no, ip, time_local, utc_offset, "
                    "status, body_bytes, referer, upstream_time FROM tok_clean")

NON_OK_REQUESTS_SQL = CLEAN_POSITIONAL_SQL + " WHERE status <> 200"

LOG_TIMES_SQL = ("WITH " + ACCESS_LINES_SQL +
                 "SELECT topic, kafka_partition, kafka_offset, line_no, ts, epoch_ms, time "
                 "FROM pos_clean")

POINT_TIMESTAMPS_SQL = ("WITH " + ACCESS_LINES_SQL +
                        "SELECT topic, kafka_partition, kafka_offset, line_no, epoch_ms, "
                        "epoch_ms * 1000000 + ((kafka_offset * 1000 + line_no) % 1000000) AS ts_ns "
                        "FROM tok_clean")

ACCESS_POINTS_SQL = ("WITH " + ACCESS_LINES_SQL + r"""
, esc AS (
  SELECT *, epoch_ms * 1000000 + ((kafka_offset * 1000 + line_no) % 1000000) AS ts_ns,
    regexp_replace(ip, '([,= ])', '\\\1', 'g') AS e_ip,
    regexp_replace(time, '([,= ])', '\\\1', 'g') AS e_time,
    regexp_replace(coalesce(CAST(status AS VARCHAR), 'none'), '([,= ])', '\\\1', 'g') AS e_status,
    regexp_replace(upstream_time, '([,= ])', '\\\1', 'g') AS e_up
  FROM tok_clean)
SELECT topic, kafka_partition, kafka_offset, line_no,
  'nginx_access'
  || CASE WHEN coalesce(e_ip, '') = '' THEN '' ELSE ',ip=' || e_ip END
  || CASE WHEN coalesce(e_time, '') = '' THEN '' ELSE ',acess_time=' || e_time END
  || CASE WHEN coalesce(e_status, '') = '' THEN '' ELSE ',status=' || e_status END
  || CASE WHEN coalesce(e_up, '') = '' THEN '' ELSE ',upstream_time=' || e_up END
  || ' send_bytes=' || coalesce(CAST(body_bytes AS VARCHAR), 'none')
  || ',url="' || regexp_replace(coalesce(referer, 'none'), '(["\\])', '\\\1', 'g') || '"'
  || ',count=1 ' || CAST(ts_ns AS VARCHAR) AS point
FROM esc""")

REQUESTS_PER_MINUTE_SQL = ("WITH " + ACCESS_LINES_SQL +
                           "SELECT substr(time, 1, 12) AS minute, count(*) AS n "
                           "FROM pos_clean GROUP BY 1")

ERROR_RATE_BY_HOST_SQL = ("WITH " + ACCESS_LINES_SQL + """
SELECT kafka_key, date_trunc('hour', ts) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(*) AS error_ratio
FROM pos_clean GROUP BY 1, 2""")

TOP_CLIENT_IPS_SQL = ("WITH " + ACCESS_LINES_SQL + """
, c AS (SELECT ip, count(*) AS n FROM pos_clean GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY n DESC, ip) AS INTEGER) AS rank, ip, n
FROM c ORDER BY n DESC, ip LIMIT 10""")

BYTES_BY_CLIENT_SQL = ("WITH " + ACCESS_LINES_SQL +
                       "SELECT ip, count(*) AS requests, CAST(sum(body_bytes) AS BIGINT) AS total_bytes "
                       "FROM regex_clean GROUP BY ip")

LATE_LINES_SQL = ("WITH " + ACCESS_LINES_SQL + """
SELECT topic, kafka_partition, kafka_offset, line_no, ts, kafka_ts,
       (epoch_us(kafka_ts) - epoch_ms * 1000) // 1000 AS lateness_ms
FROM pos_clean WHERE epoch_us(kafka_ts) - epoch_ms * 1000 > 60000000""")

CLIENT_SESSIONS_SQL = ("WITH " + ACCESS_LINES_SQL + """
, g AS (SELECT ip, ts, CASE WHEN lag(ts) OVER (PARTITION BY ip ORDER BY ts) IS NULL
                             OR ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) > INTERVAL 30 MINUTE
                            THEN 1 ELSE 0 END AS new_visit FROM pos_clean),
s AS (SELECT ip, ts, sum(new_visit) OVER (PARTITION BY ip ORDER BY ts
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM g)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests
FROM s GROUP BY ip, visit""")

REFERER_HOSTS_SQL = ("WITH " + ACCESS_LINES_SQL + """
SELECT lower(regexp_extract(referer, '://([^/?#:]*)', 1)) AS host, count(*) AS n
FROM regex_clean WHERE contains(referer, '://') GROUP BY 1""")

REJECT_SUMMARY_SQL = ("WITH " + ACCESS_LINES_SQL +
                      "SELECT kafka_key, reason, count(*) AS n FROM regex_all "
                      "WHERE reason IS NOT NULL GROUP BY 1, 2")

# Exact distinct counts; the job's estimate must stay within 5 percent.
STATUS_CLASS_TREND_SQL = ("WITH " + ACCESS_LINES_SQL + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS requests, avg(CAST(status // 100 = 2 AS INT)) AS share_2xx,
       avg(CAST(status // 100 = 3 AS INT)) AS share_3xx, avg(CAST(status // 100 = 4 AS INT)) AS share_4xx,
       avg(CAST(status // 100 = 5 AS INT)) AS share_5xx
FROM pos_clean GROUP BY 1""")

DISTINCT_CLIENTS_PER_HOUR_SQL = ("WITH " + ACCESS_LINES_SQL +
                                 "SELECT date_trunc('hour', ts) AS hour, count(DISTINCT ip) AS clients "
                                 "FROM pos_clean GROUP BY 1")

# Exact per-address counts; the job must report every address at or above 1 percent.
CLIENT_REQUEST_COUNTS_SQL = ("WITH " + ACCESS_LINES_SQL +
                             "SELECT ip, count(*) AS n FROM pos_clean GROUP BY ip")

# Upstream times that count towards the hourly quantiles, one row per line.
UPSTREAM_SECONDS_SQL = ("WITH " + ACCESS_LINES_SQL + r"""
SELECT date_trunc('hour', make_timestamp(epoch_ms * 1000)) AS hour, CAST(upstream_time AS DOUBLE) AS seconds
FROM regex_clean WHERE regexp_full_match(upstream_time, '[0-9]+(\.[0-9]+)?')""")
