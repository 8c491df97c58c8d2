"""Application-server telemetry: probe targets, probe status and snapshots.

A collector probes each server instance and delivers one ``probes`` row with
the target as JSON, plus ``mbean_readings`` rows of management readings as
text. Readings are pivoted per management object with conditional
aggregates; a probe's copies and repeated readings are identical rows, so
the aggregates absorb them without a separate shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmetrics.functions.numbers import whole_number

TARGET_FIELDS = ["ip", "jmx", "http", "instance", "team", "appname"]
TARGET_SCHEMA = ", ".join(f"{name} STRING" for name in TARGET_FIELDS)
# By default, single quotes pass for double ones. Text that is no JSON goes to ``malformed``.
STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "malformed"}
TIMEOUT_MS = 3000

SERVER = "Catalina:type=Server"
MEMORY = "java.lang:type=Memory"
THREADING = "java.lang:type=Threading"
MANAGER_PREFIX = "Catalina:type=Manager"
THREAD_POOL_PREFIX = "Catalina:type=ThreadPool"
TOMCAT_POOL_PREFIX = "tomcat.jdbc:type=ConnectionPool"
C3P0_PREFIX = "com.mchange.v2.c3p0:type=PooledDataSource"

# Attributes read from each kind of management object.
SNAPSHOT_ATTRIBUTES = ["serverInfo", "HeapMemoryUsage.used", "HeapMemoryUsage.max",
                       "NonHeapMemoryUsage.used", "NonHeapMemoryUsage.max", "ThreadCount",
                       "PeakThreadCount", "activeSessions", "maxActiveSessions", "port",
                       "maxThreads", "currentThreadCount"]
TOMCAT_POOL_ATTRIBUTES = {"max_active": "MaxActive", "num_active": "NumActive",
                          "min_idle": "MinIdle", "max_idle": "MaxIdle"}
TOMCAT_POOL_TEXTS = {"url": "Url", "username": "Username"}
C3P0_ATTRIBUTES = {"min_pool_size": "minPoolSize", "max_pool_size": "maxPoolSize",
                   "max_idle_time": "maxIdleTime", "num_connections": "numConnections",
                   "num_busy_connections": "numBusyConnections",
                   "num_idle_connections": "numIdleConnections"}
C3P0_TEXTS = {"jdbc_url": "jdbcUrl", "user": "user"}
POOL_ATTRIBUTES = [name for group in (TOMCAT_POOL_ATTRIBUTES, TOMCAT_POOL_TEXTS, C3P0_ATTRIBUTES, C3P0_TEXTS)
                   for name in group.values()]

SNAPSHOT_COLUMNS = ["probe_id", "ip", "instance", "team", "appname", "collected_at",
                    "tomcat_version", "heap_used", "heap_max", "nonheap_used", "nonheap_max",
                    "thread_count", "peak_thread_count", "max_threads", "current_thread_count",
                    "active_sessions", "max_active_sessions"]


def distinct_probes(probes: DataFrame) -> DataFrame:
    """One row per probe; copies are identical rows, so ``distinct`` suffices."""
    return probes.distinct()


def parse_targets(probes: DataFrame) -> DataFrame:
    """Add the six target fields as text and a ``reason`` for unusable targets.

    ``null_target``, ``malformed_json`` (not a JSON object) or ``missing_key``
    (a required key absent or null); the reason is null for a valid target.
    JSON numbers are read as their digits.
    """
    parsed = F.from_json(F.col("target"), TARGET_SCHEMA + ", malformed STRING", STRICT_JSON)
    # Wrapped in an array, the target must be its only value: no text may follow the object.
    is_object = (parsed["malformed"].isNull() & F.json_object_keys(F.col("target")).isNotNull() & F.coalesce(
        F.json_array_length(F.concat(F.lit("["), "target", F.lit("]"))) == 1, F.lit(False)))
    any_missing = F.lit(False)
    for name in TARGET_FIELDS:
        any_missing = any_missing | parsed[name].isNull()
    reason = (F.when(F.col("target").isNull(), F.lit("null_target"))
              .when(~is_object, F.lit("malformed_json"))
              .when(any_missing, F.lit("missing_key")))
    return probes.select("*", *[parsed[name].alias(name) for name in TARGET_FIELDS],
                         reason.alias("reason"))


def scan_result(elapsed_ms: Column, error: Column) -> Column:
    """0 success, 1 error, 2 timeout; a timeout wins, exactly 3000 ms is none."""
    return (F.when(F.coalesce(elapsed_ms > TIMEOUT_MS, F.lit(False)), F.lit(2))
            .when(error.isNotNull(), F.lit(1)).otherwise(F.lit(0)))


def valid_targets(parsed: DataFrame) -> DataFrame:
    """Probes with a usable target, with ``scan_result``."""
    return (parsed.where(F.col("reason").isNull())
            .withColumn("scan_result", scan_result(F.col("elapsed_ms"), F.col("error"))))


def target_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("probe_id", "target", "reason")


def data_collect_time(ts: Column) -> Column:
    """``yyyy-MM-dd H:mm:ss`` in UTC, hour not padded (session zone UTC)."""
    return F.date_format(ts, "yyyy-MM-dd H:mm:ss")


def collection_ns(ts: Column) -> Column:
    return F.unix_millis(ts) * 1000000


def collection_times(targets: DataFrame) -> DataFrame:
    return targets.select("probe_id", collection_ns(F.col("collected_at")).alias("ts_ns"),
                          data_collect_time(F.col("collected_at")).alias("data_collect_time"))


def column_name(attribute: str) -> str:
    """The pivoted column of an attribute (dots would read as struct fields)."""
    return attribute.replace(".", "_")


def _attribute(name: str) -> Column:
    return F.max(F.when(F.col("attribute") == name, F.col("value"))).alias(column_name(name))


def object_readings(readings: DataFrame, names: list[str]) -> DataFrame:
    """One row per ``(probe_id, object_name)`` with the named attributes as text."""
    return readings.groupBy("probe_id", "object_name").agg(*[_attribute(n) for n in names])


def _is_snapshot_object(name: Column) -> Column:
    return (name.isin(SERVER, MEMORY, THREADING) | name.startswith(MANAGER_PREFIX)
            | name.startswith(THREAD_POOL_PREFIX))


def telemetry_snapshot(ok_targets: DataFrame, readings: DataFrame, with_pools: bool = False) -> DataFrame:
    """One typed snapshot per successful probe.

    With ``with_pools``, the column ``pools`` lists the probe's connection pools, each with
    its object name and readings, so that one pass over the readings serves all points.

    Readings of the server, memory, threading, session-manager and thread-pool
    objects are pivoted per object, joined to the successful probes, and
    folded per probe: the HTTP thread pool is the first pool (by object name)
    whose port equals the target's HTTP port, and the session manager the
    first with active sessions other than ``0``, else the last one.
    """
    on = F.col("object_name")
    wanted, attributes, pools = _is_snapshot_object(on), SNAPSHOT_ATTRIBUTES, []
    if with_pools:
        is_connection_pool = on.startswith(C3P0_PREFIX) | is_local_jdbc_pool(on)
        wanted, attributes = wanted | is_connection_pool, attributes + POOL_ATTRIBUTES
        pools = [F.collect_list(F.when(is_connection_pool, F.struct("object_name", *POOL_ATTRIBUTES))).alias("pools")]
    objects = object_readings(readings.where(wanted), attributes)

    def pick(obj: str, attr: str) -> Column:
        return F.max(F.when(on == obj, F.col(column_name(attr))))

    is_pool = on.startswith(THREAD_POOL_PREFIX) & (F.col("port") == F.col("http"))
    is_manager = on.startswith(MANAGER_PREFIX)
    pool = F.struct(F.col("maxThreads").alias("a"), F.col("currentThreadCount").alias("b"))
    manager = F.struct(F.col("activeSessions").alias("a"), F.col("maxActiveSessions").alias("b"))
    first_pool = F.min_by(F.when(is_pool, pool), F.when(is_pool, on))
    active = is_manager & (F.col("activeSessions") != "0")
    first_active = F.min_by(F.when(active, manager), F.when(active, on))
    last_manager = F.max_by(F.when(is_manager, manager), F.when(is_manager, on))
    keys = ["probe_id", "ip", "instance", "team", "appname", "collected_at"]
    folded = (ok_targets.select(*keys, "http").join(objects, "probe_id", "left")
              .groupBy(*keys)
              .agg(pick(SERVER, "serverInfo").alias("tomcat_version"),
                   pick(MEMORY, "HeapMemoryUsage.used").alias("heap_used"),
                   pick(MEMORY, "HeapMemoryUsage.max").alias("heap_max"),
                   pick(MEMORY, "NonHeapMemoryUsage.used").alias("nonheap_used"),
                   pick(MEMORY, "NonHeapMemoryUsage.max").alias("nonheap_max"),
                   pick(THREADING, "ThreadCount").alias("thread_count"),
                   pick(THREADING, "PeakThreadCount").alias("peak_thread_count"),
                   first_pool.alias("pool"),
                   F.coalesce(first_active, last_manager).alias("manager"), *pools))
    numbers = ["heap_used", "heap_max", "nonheap_used", "nonheap_max", "thread_count",
               "peak_thread_count"]
    return folded.select(
        *keys, "tomcat_version", *[whole_number(F.col(n)).alias(n) for n in numbers],
        whole_number(F.col("pool.a")).alias("max_threads"),
        whole_number(F.col("pool.b")).alias("current_thread_count"),
        whole_number(F.col("manager.a")).alias("active_sessions"),
        whole_number(F.col("manager.b")).alias("max_active_sessions"), *(["pools"] if with_pools else []))


def _properties(object_name: Column) -> Column:
    """The comma-separated ``key=value`` properties after the domain."""
    return F.split(F.regexp_replace(object_name, r"^[^:]*:", ""), ",", -1)


def is_local_jdbc_pool(object_name: Column) -> Column:
    """Whether this is a Tomcat JDBC pool of engine Catalina on host localhost."""
    props = _properties(object_name)
    return (object_name.startswith(TOMCAT_POOL_PREFIX) & F.array_contains(props, "engine=Catalina")
            & F.array_contains(props, "host=localhost"))


def jdbc_pool_columns() -> list[Column]:
    """The typed columns of Tomcat JDBC pools, from their object name and readings."""
    name = F.replace(F.regexp_extract(F.col("object_name"), r"[:,]name=([^,]*)", 1), F.lit('"'), F.lit(""))
    name = F.when(F.col("object_name").rlike(r"[:,]name="), name)
    return [name.alias("name"), *[whole_number(F.col(a)).alias(c) for c, a in TOMCAT_POOL_ATTRIBUTES.items()],
            *[F.col(a).alias(c) for c, a in TOMCAT_POOL_TEXTS.items()]]


def c3p0_pool_columns() -> list[Column]:
    """The typed columns of c3p0 pools, from their readings."""
    return [*[whole_number(F.col(a)).alias(c) for c, a in C3P0_ATTRIBUTES.items()],
            *[F.col(a).alias(c) for c, a in C3P0_TEXTS.items()]]


def jdbc_pool_metrics(ok_targets: DataFrame, readings: DataFrame) -> DataFrame:
    """Tomcat JDBC pools of engine Catalina on host localhost, one row per pool."""
    pools = readings.where(is_local_jdbc_pool(F.col("object_name")))
    attrs = list(TOMCAT_POOL_ATTRIBUTES.values()) + list(TOMCAT_POOL_TEXTS.values())
    pivoted = object_readings(pools, attrs).join(ok_targets.select("probe_id"), "probe_id", "left_semi")
    return pivoted.select("probe_id", "object_name", *jdbc_pool_columns())


def c3p0_pool_metrics(ok_targets: DataFrame, readings: DataFrame,
                      carry: list[str] | None = None) -> DataFrame:
    """c3p0 pooled data sources, one row per pool.

    ``carry`` names probe columns to bring along (one join instead of a
    membership test followed by a second join).
    """
    pools = readings.where(F.col("object_name").startswith(C3P0_PREFIX))
    attrs = list(C3P0_ATTRIBUTES.values()) + list(C3P0_TEXTS.values())
    pivoted = object_readings(pools, attrs)
    if carry:
        pivoted = pivoted.join(ok_targets.select("probe_id", *carry), "probe_id")
    else:
        pivoted = pivoted.join(ok_targets.select("probe_id"), "probe_id", "left_semi")
    return pivoted.select(
        "probe_id", "object_name", *c3p0_pool_columns(), *(carry or []))
