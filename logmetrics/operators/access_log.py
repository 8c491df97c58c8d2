"""Cleaning access-log lines into typed rows.

Lines follow the combined log layout plus a trailing upstream time::

    ip - - [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD target HTTP/1.1" status bytes "referer" "agent" upstream

Three cleaners are offered, each a plain column projection that stays inside
whole-stage code generation:

- ``clean_positional``: tokens by place after splitting on single spaces.
- ``clean_regex``: one whole-line pattern; lines it does not accept go to
  ``line_rejects`` with a reason.
- ``clean_tokens``: tokens by shape, for the time-series feed.

All operators take line rows (``message_lines``) and keep every other column,
so callers drop redelivered copies after parsing, on narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmetrics.functions import lineprotocol as lp
from logmetrics.functions.logtime import (compact_time, epoch_millis, event_time,
                                          is_valid_log_time)
from logmetrics.functions.numbers import whole_number
from logmetrics.operators.messages import LINE_KEY

# The whole-line pattern of the regex cleaner: IPv4 address, time, offset,
# request, status 100-599, size, quoted referer, one or more quoted fields,
# then the upstream time after one or more spaces.
ACCESS_LINE_PATTERN = (r'^(\d{1,3}(?:\.\d{1,3}){3}) \S+ \S+ \[(\S+) ([+-]\d{4})\] "[^"]*" '
                       r'([1-5]\d\d) (\d+) "([^"]*)"(?: "[^"]*")+ +(.*)$')

REGEX_COLUMNS = ["ip", "time_local", "utc_offset", "status", "body_bytes", "referer",
                 "upstream_time"]
POSITIONAL_COLUMNS = ["ip", "time_local", "time", "status", "referer"]
TOKEN_COLUMNS = REGEX_COLUMNS


def _tokens(line: Column) -> Column:
    return F.split(line, " ", -1)


def _strip_quotes(text: Column) -> Column:
    return F.regexp_replace(text, r'^"|"$', "")


def positional_fields(lines: DataFrame) -> DataFrame:
    """Add the positional fields and ``accepted`` to every line.

    A line is accepted with at least 11 tokens, an integer token 8 and a token
    3 that is ``[`` plus a valid log time. ``utc_offset`` is token 4 without
    ``]``; it is kept for event times. The token array is built once in its
    own projection, so it is not split again for every field.
    """
    tokens = F.col("_tok")
    staged = lines.withColumn("_tok", _tokens(F.col("line"))) \
        .withColumn("_t3", F.get(tokens, 3)) \
        .withColumn("_status", whole_number(F.get(tokens, 8), "int")) \
        .withColumn("_time", F.substring(F.col("_t3"), 2, 1 << 30))
    accepted = ((F.size(tokens) >= 11) & F.col("_status").isNotNull()
                & F.col("_t3").startswith("[") & is_valid_log_time(F.col("_time")))
    return (staged
            .withColumn("accepted", F.coalesce(accepted, F.lit(False)))
            .withColumn("ip", F.get(tokens, 0))
            .withColumn("time_local", F.col("_time"))
            .withColumn("time", compact_time(F.col("_time")))
            .withColumn("status", F.col("_status"))
            .withColumn("referer", _strip_quotes(F.get(tokens, 10)))
            .withColumn("utc_offset", F.replace(F.get(tokens, 4), F.lit("]"), F.lit("")))
            .drop("_tok", "_t3", "_status", "_time"))


def clean_positional(lines: DataFrame, keep: list[str] | None = None,
                     with_offset: bool = False) -> DataFrame:
    """Accepted lines as ``(key, ip, time_local, time, status, referer)``."""
    extra = (keep or []) + (["utc_offset"] if with_offset else [])
    return (positional_fields(lines).where("accepted")
            .select(*LINE_KEY, *POSITIONAL_COLUMNS, *extra))


def non_ok_requests(clean: DataFrame) -> DataFrame:
    """Clean rows whose status is anything but 200 (201, 3xx, 4xx, 5xx kept)."""
    return clean.where(F.col("status") != 200)


def log_times(clean: DataFrame) -> DataFrame:
    """UTC instant, epoch milliseconds and compact wall clock of each clean row.

    Needs ``utc_offset`` (``clean_positional(..., with_offset=True)``); an
    offset that is not ``[+-]HHMM`` is read as UTC.
    """
    ms = epoch_millis(F.col("time_local"), F.col("utc_offset"))
    return clean.select(*LINE_KEY, F.timestamp_millis(ms).alias("ts"), ms.alias("epoch_ms"),
                        "time")


def with_event_time(clean: DataFrame, name: str = "ts") -> DataFrame:
    return clean.withColumn(name, event_time(F.col("time_local"), F.col("utc_offset")))


def regex_fields(lines: DataFrame) -> DataFrame:
    """Add the pattern groups and a reject ``reason`` (null when accepted).

    One match fills all groups: the groups are packed into one text in an
    order whose separators cannot occur inside the fields before them (the
    time holds no whitespace, the referer no ``"``), then cut apart with
    plain string functions. Each intermediate is its own column, so the
    match runs once per line.
    """
    line = F.col("line")
    staged = (lines
              .withColumn("_packed", F.regexp_replace(line, ACCESS_LINE_PATTERN, '$1 $3 $4 $5 $2 $6"$7'))
              # A line that matches has a bracket before its third number, so packing changes it.
              .withColumn("_m", F.coalesce(F.col("_packed") != line, F.lit(False)))
              .withColumn("_head", F.split(F.when(F.col("_m"), F.col("_packed")), " ", 6))
              .withColumn("time_local", F.get(F.col("_head"), 4))
              .withColumn("_rest", F.split(F.get(F.col("_head"), 5), '"', 2))
              .withColumn("referer", F.get(F.col("_rest"), 0)))
    reason = (F.when(~F.col("_m"), F.lit("malformed"))
              .when(~is_valid_log_time(F.col("time_local")), F.lit("bad_time"))
              .when(~F.col("referer").startswith("http"), F.lit("no_http_referer")))
    head = F.col("_head")
    return (staged
            .withColumn("ip", F.get(head, 0))
            .withColumn("utc_offset", F.get(head, 1))
            .withColumn("status", F.get(head, 2).cast("int"))
            .withColumn("body_bytes", F.get(head, 3).try_cast("bigint"))
            .withColumn("upstream_time", F.get(F.col("_rest"), 1))
            .withColumn("reason", reason)
            .drop("_packed", "_m", "_head", "_rest"))


def kept_or_rejected(lines: DataFrame) -> DataFrame:
    """``regex_fields`` for jobs that keep both kinds: ``line`` only stays where it is rejected."""
    line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return regex_fields(lines).select(*LINE_KEY, *REGEX_COLUMNS, line, "reason")


def clean_regex(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines the whole-line pattern accepts, as typed rows."""
    return (regex_fields(lines).where(F.col("reason").isNull())
            .select(*LINE_KEY, *REGEX_COLUMNS, *(keep or [])))


def line_rejects(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines the pattern cleaner refuses, with ``malformed``, ``bad_time`` or
    ``no_http_referer``."""
    return (regex_fields(lines).where(F.col("reason").isNotNull())
            .select(*LINE_KEY, "line", "reason", *(keep or [])))


def token_fields(lines: DataFrame) -> DataFrame:
    """Add the token-shape fields and ``accepted`` to every line.

    Accepts more than 10 tokens with token 3 a valid ``[`` time. The status is
    the first token of exactly three digits 100-599, the referer the last
    token holding ``"http`` from there on without quotes, the upstream time
    the last token; missing values are null.
    """
    tokens = F.col("_tok")
    staged = lines.withColumn("_tok", _tokens(F.col("line"))) \
        .withColumn("time_local", F.substring(F.get(tokens, 3), 2, 1 << 30)) \
        .withColumn("_ref", F.try_element_at(F.filter(tokens, lambda t: t.contains('"http')),
                                             F.lit(-1)))
    accepted = F.coalesce((F.size(tokens) > 10) & F.get(tokens, 3).startswith("[")
                          & is_valid_log_time(F.col("time_local")), F.lit(False))
    status = F.get(F.filter(tokens, lambda t: t.rlike(r"^[1-5][0-9][0-9]$")), 0)
    referer = F.col("_ref")
    return (staged
            .withColumn("accepted", accepted)
            .withColumn("ip", F.get(tokens, 0))
            .withColumn("utc_offset", F.replace(F.get(tokens, 4), F.lit("]"), F.lit("")))
            .withColumn("status", status.cast("int"))
            .withColumn("body_bytes", whole_number(F.get(tokens, 9)))
            .withColumn("referer", F.replace(F.substring(referer, F.instr(referer, '"http'), 1 << 30),
                                             F.lit('"'), F.lit("")))
            .withColumn("upstream_time", F.try_element_at(tokens, F.lit(-1)))
            .drop("_tok", "_ref"))


def clean_tokens(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines cleaned by token shape (see ``token_fields``)."""
    return (token_fields(lines).where("accepted")
            .select(*LINE_KEY, *TOKEN_COLUMNS, *(keep or [])))


def point_timestamps(tokens_clean: DataFrame) -> DataFrame:
    """A nanosecond point time per clean line that is the same on every replay.

    The sub-millisecond part comes from the line's place in the queue, so two
    lines logged in the same second stay distinct points. A time after the year
    2262 does not fit and gives null.
    """
    return tokens_clean.withColumn("epoch_ms", epoch_millis(F.col("time_local"), F.col("utc_offset"))) \
        .withColumn("ts_ns", F.try_add(F.try_multiply("epoch_ms", F.lit(1000000)),
                                      F.pmod(F.col("kafka_offset") * 1000 + F.col("line_no"),
                                             F.lit(1000000))))


def access_points(tokens_clean: DataFrame, measurement: str = "nginx_access") -> DataFrame:
    """One access point in line protocol per token-clean line that has a point time."""
    stamped = point_timestamps(tokens_clean).where(F.col("ts_ns").isNotNull())
    none = F.lit("none")
    text = lp.point(
        measurement,
        [lp.tag("ip", F.col("ip")),
         lp.tag("acess_time", compact_time(F.col("time_local"))),
         lp.tag("status", F.coalesce(F.col("status").cast("string"), none)),
         lp.tag("upstream_time", F.col("upstream_time"))],
        [lp.field("send_bytes", F.coalesce(F.col("body_bytes").cast("string"), none), first=True),
         lp.field("url", lp.quoted(F.coalesce(F.col("referer"), none))),
         lp.field("count", F.lit("1"))],
        F.col("ts_ns"))
    return stamped.select(*LINE_KEY, text.alias("point"))
