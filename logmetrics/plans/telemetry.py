"""Telemetry jobs over ``probes``, ``mbean_readings`` and ``catalog_updates``.

Each job is ``job(spark, folder) -> DataFrame``. Probe copies are dropped
once, targets parsed once, and every job starts from the successful probes
or from the per-probe snapshot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.operators import alerts as al
from logmetrics.operators import catalog as cat
from logmetrics.operators import fleet
from logmetrics.operators import points as pt
from logmetrics.operators import telemetry as tm
from logmetrics.session import job_folder, use_utc
from logmetrics.sinks.tables import upsert
from logmetrics.sinks.transports import queue_files
from logmetrics.sources import tables

# Parts of the table of instance states; it grows with the fleet, not with traffic.
INSTANCE_PARTS = 16


def _parsed(spark, folder) -> DataFrame:
    use_utc(spark)
    return tm.parse_targets(tm.distinct_probes(tables.probes(spark, folder)))


def _targets(spark, folder) -> DataFrame:
    return tm.valid_targets(_parsed(spark, folder))


def _ok(spark, folder) -> DataFrame:
    return _targets(spark, folder).where(F.col("scan_result") == 0)


def _readings(spark, folder) -> DataFrame:
    return tables.mbean_readings(spark, folder)


def probe_targets(spark: SparkSession, folder: str) -> DataFrame:
    return _targets(spark, folder).select("probe_id", *tm.TARGET_FIELDS, "collected_at")


def target_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return tm.target_rejects(_parsed(spark, folder))


def probe_status(spark: SparkSession, folder: str) -> DataFrame:
    return _targets(spark, folder).select("probe_id", "scan_result")


def collection_times(spark: SparkSession, folder: str) -> DataFrame:
    return tm.collection_times(_targets(spark, folder))


def _snapshots(spark, folder) -> DataFrame:
    return tm.telemetry_snapshot(_ok(spark, folder), _readings(spark, folder))


def telemetry_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per successful probe, written to a table of this run."""
    table = os.path.join(job_folder(spark, "telemetry"), "snapshots")
    _snapshots(spark, folder).write.parquet(table)
    return spark.read.parquet(table)


def jvm_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshots(spark, folder).select(
        "probe_id", "tomcat_version", "heap_used", "heap_max", "nonheap_used", "nonheap_max",
        "thread_count", "peak_thread_count")


def session_usage(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshots(spark, folder).select("probe_id", "active_sessions",
                                                    "max_active_sessions")


def http_thread_pool(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshots(spark, folder).select("probe_id", "max_threads",
                                                    "current_thread_count")


def jdbc_pool_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return tm.jdbc_pool_metrics(_ok(spark, folder), _readings(spark, folder))


def c3p0_pool_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return tm.c3p0_pool_metrics(_ok(spark, folder), _readings(spark, folder))


def _entries(spark, folder) -> DataFrame:
    use_utc(spark)
    return cat.catalog_entries(tables.catalog_updates(spark, folder))


def catalog_state(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_state(_entries(spark, folder))


def _c3p0_keyed(spark, folder) -> DataFrame:
    ok = _ok(spark, folder).withColumn("key", F.concat_ws("_", "ip", "instance"))
    return tm.c3p0_pool_metrics(ok, _readings(spark, folder), ["ip", "instance", "collected_at", "key"])


def _versions(spark, folder, as_of: bool) -> DataFrame:
    """The catalog's history if pools are named as of a time, else its last state."""
    return (cat.catalog_versions if as_of else cat.latest_versions)(_entries(spark, folder))


def _named_c3p0(spark, folder, as_of: bool = False) -> DataFrame:
    return cat.name_pools(_c3p0_keyed(spark, folder), _versions(spark, folder, as_of), "collected_at" if as_of else None)


def pool_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return _named_c3p0(spark, folder).select("probe_id", "object_name", "name")


def _alerts(spark, folder) -> DataFrame:
    failures = al.probe_failure_alerts(_targets(spark, folder))
    heap = al.heap_usage_alerts(_snapshots(spark, folder))
    return al.all_alerts(failures, heap)


def probe_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return al.probe_failure_alerts(_targets(spark, folder)).drop("collected_at")


def heap_usage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return al.heap_usage_alerts(_snapshots(spark, folder)).drop("collected_at")


def _exhausted_pools(spark, folder) -> DataFrame:
    return al.pool_exhaustion_alerts(_ok(spark, folder), c3p0_pool_metrics(spark, folder),
                                     jdbc_pool_metrics(spark, folder))


def pool_exhaustion_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for full connection pools, also appended to the alert queue as JSON messages."""
    alerts = _exhausted_pools(spark, folder)
    queue_files(job_folder(spark, "pool_alerts"))(al.alert_queue_messages(alerts), 0)
    return alerts


def alert_queue_messages(spark: SparkSession, folder: str) -> DataFrame:
    return al.alert_queue_messages(_alerts(spark, folder))


def alert_counts_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return al.alert_counts_by_team(_alerts(spark, folder))


def jvm_points(spark: SparkSession, folder: str) -> DataFrame:
    return pt.jvm_points(_snapshots(spark, folder))


def _points(spark, folder, as_of: bool = False) -> DataFrame:
    """All points of every successful probe, from one pass over each table."""
    snapshots = tm.telemetry_snapshot(_ok(spark, folder), _readings(spark, folder), with_pools=True)
    keyed = snapshots.withColumn("key", F.concat_ws("_", "ip", "instance"))
    return pt.probe_points(cat.with_versions(keyed, _versions(spark, folder, as_of)), "collected_at" if as_of else None)


def pool_points(spark: SparkSession, folder: str) -> DataFrame:
    return _points(spark, folder).where("object_name IS NOT NULL")


def telemetry_points(spark: SparkSession, folder: str, as_of: bool = False) -> DataFrame:
    """JVM and pool points together, one row per point with its probe."""
    return _points(spark, folder, as_of).select("probe_id", "point")


def point_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return pt.point_payloads(telemetry_points(spark, folder))


def instance_availability(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.instance_availability(_targets(spark, folder))


def instance_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every instance's outages, from the first failed probe to the next good one."""
    return fleet.instance_outages(_targets(spark, folder))


def service_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily health of every service over all its instances."""
    return fleet.service_health_daily(_targets(spark, folder), _snapshots(spark, folder), _alerts(spark, folder),
                                      _exhausted_pools(spark, folder))


def database_connection_load(spark: SparkSession, folder: str) -> DataFrame:
    """The services that use each database, and their connections, by the newest probes."""
    return fleet.database_connection_load(fleet.latest_instance_state(_snapshots(spark, folder)),
                                          c3p0_pool_metrics(spark, folder), jdbc_pool_metrics(spark, folder))


def heap_usage_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.heap_usage_hourly(_snapshots(spark, folder))


def pool_saturation(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.pool_saturation(c3p0_pool_metrics(spark, folder), _targets(spark, folder))


def merge_instance_states(spark: SparkSession, snapshots: DataFrame, table: str) -> DataFrame:
    """Bring the table of every instance's latest snapshot up to date.

    An older snapshot never replaces a newer one, so runs may come in any order.
    """
    latest = fleet.latest_instance_state(snapshots).persist()
    merged = upsert(spark, latest, table, ["ip", "instance"], F.pmod(F.xxhash64("ip", "instance"), F.lit(INSTANCE_PARTS)),
                    newer=F.struct("collected_at", "probe_id"))
    latest.unpersist()
    return merged


def merge_instance_history(spark: SparkSession, snapshots: DataFrame, folder: str) -> DataFrame:
    """Take new snapshots into the history of settings under ``folder`` and return it.

    A late probe can split a period or move its start. So the settings of all probes are
    kept beside the history, and the periods of the instances at hand are worked out anew
    from them. One row holds all periods of a setting, so periods that no longer hold go.
    """
    part = F.pmod(F.xxhash64("ip", "instance"), F.lit(INSTANCE_PARTS))
    new = fleet.setting_values(snapshots).persist()
    settings = upsert(spark, new, os.path.join(folder, "settings"), ["probe_id", "ip", "instance"], part)
    touched = settings.join(new.select("ip", "instance").distinct(), ["ip", "instance"], "left_semi")
    periods = fleet.setting_periods(touched).persist()
    history = upsert(spark, periods, os.path.join(folder, "history"), ["ip", "instance", "setting"], part)
    periods.unpersist()
    new.unpersist()
    return history.select("ip", "instance", "setting", F.inline("periods")).select(
        "first_probe_id", "ip", "instance", "setting", "value", "valid_from", "valid_to")


def instance_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each instance's version, owner and limits changed."""
    return merge_instance_history(spark, _snapshots(spark, folder), job_folder(spark, "instance_history"))


def latest_instance_state(spark: SparkSession, folder: str) -> DataFrame:
    table = os.path.join(job_folder(spark, "telemetry"), "instances")
    return merge_instance_states(spark, _snapshots(spark, folder), table)


def version_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.version_inventory(fleet.latest_instance_state(_snapshots(spark, folder)))


def unnamed_pools(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.unnamed_pools(_named_c3p0(spark, folder))


def heap_exhaustion_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.heap_exhaustion_forecast(_snapshots(spark, folder))


def catalog_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """c3p0 pools named from the catalog version in force when each probe was taken."""
    return _named_c3p0(spark, folder, as_of=True).select("probe_id", "object_name", "name")


# DuckDB statement of the telemetry rules, shared by the oracles below.
TELEMETRY_SQL = r"""
pr AS (SELECT DISTINCT probe_id, target, collected_at, elapsed_ms, error FROM probes),
pj AS (SELECT *, coalesce(json_valid(target), false) AS jv FROM pr),
pk AS (SELECT *, CASE WHEN jv THEN json_type(target) END AS jt FROM pj),
pf AS (SELECT *,
         CASE WHEN jt = 'OBJECT' THEN json_extract_string(target, '$.ip') END AS ip,
         CASE WHEN jt = 'OBJECT' THEN json_extract_string(target, '$.jmx') END AS jmx,
         CASE WHEN jt = 'OBJECT' THEN json_extract_string(target, '$.http') END AS http,
         CASE WHEN jt = 'OBJECT' THEN json_extract_string(target, '$.instance') END AS instance,
         CASE WHEN jt = 'OBJECT' THEN json_extract_string(target, '$.team') END AS team,
         CASE WHEN jt = 'OBJECT' THEN json_extract_string(target, '$.appname') END AS appname
       FROM pk),
parsed AS (SELECT *,
         CASE WHEN target IS NULL THEN 'null_target'
              WHEN jt IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
              WHEN ip IS NULL OR jmx IS NULL OR http IS NULL OR instance IS NULL OR team IS NULL
                   OR appname IS NULL THEN 'missing_key' END AS reason
       FROM pf),
valid AS (SELECT *, CASE WHEN elapsed_ms > 3000 THEN 2 WHEN error IS NOT NULL THEN 1 ELSE 0 END
                    AS scan_result,
                 strftime(collected_at, '%Y-%m-%d ') || CAST(hour(collected_at) AS VARCHAR)
                   || strftime(collected_at, ':%M:%S') AS dct
          FROM parsed WHERE reason IS NULL),
ok AS (SELECT * FROM valid WHERE scan_result = 0),
rd AS (SELECT DISTINCT probe_id, object_name, attribute, value FROM mbean_readings),
obj AS (SELECT probe_id, object_name,
          max(value) FILTER (WHERE attribute = 'serverInfo') AS server_info,
          max(value) FILTER (WHERE attribute = 'HeapMemoryUsage.used') AS heap_used,
          max(value) FILTER (WHERE attribute = 'HeapMemoryUsage.max') AS heap_max,
          max(value) FILTER (WHERE attribute = 'NonHeapMemoryUsage.used') AS nonheap_used,
          max(value) FILTER (WHERE attribute = 'NonHeapMemoryUsage.max') AS nonheap_max,
          max(value) FILTER (WHERE attribute = 'ThreadCount') AS thread_count,
          max(value) FILTER (WHERE attribute = 'PeakThreadCount') AS peak_thread_count,
          max(value) FILTER (WHERE attribute = 'activeSessions') AS active,
          max(value) FILTER (WHERE attribute = 'maxActiveSessions') AS max_active,
          max(value) FILTER (WHERE attribute = 'port') AS port,
          max(value) FILTER (WHERE attribute = 'maxThreads') AS max_threads,
          max(value) FILTER (WHERE attribute = 'currentThreadCount') AS current_threads,
          max(value) FILTER (WHERE attribute = 'MaxActive') AS t_max_active,
          max(value) FILTER (WHERE attribute = 'NumActive') AS t_num_active,
          max(value) FILTER (WHERE attribute = 'MinIdle') AS t_min_idle,
          max(value) FILTER (WHERE attribute = 'MaxIdle') AS t_max_idle,
          max(value) FILTER (WHERE attribute = 'Url') AS t_url,
          max(value) FILTER (WHERE attribute = 'Username') AS t_user,
          max(value) FILTER (WHERE attribute = 'minPoolSize') AS c_min,
          max(value) FILTER (WHERE attribute = 'maxPoolSize') AS c_max,
          max(value) FILTER (WHERE attribute = 'maxIdleTime') AS c_idle_time,
          max(value) FILTER (WHERE attribute = 'numConnections') AS c_conn,
          max(value) FILTER (WHERE attribute = 'numBusyConnections') AS c_busy,
          max(value) FILTER (WHERE attribute = 'numIdleConnections') AS c_idle,
          max(value) FILTER (WHERE attribute = 'jdbcUrl') AS c_url,
          max(value) FILTER (WHERE attribute = 'user') AS c_user
        FROM rd GROUP BY probe_id, object_name),
pools AS (SELECT o.probe_id, o.max_threads, o.current_threads,
                 row_number() OVER (PARTITION BY o.probe_id ORDER BY o.object_name) AS rn
          FROM obj o JOIN ok ON o.probe_id = ok.probe_id
          WHERE starts_with(o.object_name, 'Catalina:type=ThreadPool') AND o.port = ok.http),
mgr AS (SELECT probe_id, active, max_active,
               row_number() OVER (PARTITION BY probe_id ORDER BY (active IS NOT NULL AND active <> '0') DESC,
                                  CASE WHEN active IS NOT NULL AND active <> '0' THEN object_name END ASC,
                                  object_name DESC) AS rn
        FROM obj WHERE starts_with(object_name, 'Catalina:type=Manager')),
snap AS (
  SELECT ok.probe_id, ok.ip, ok.instance, ok.team, ok.appname, ok.collected_at, ok.dct,
    (SELECT server_info FROM obj WHERE obj.probe_id = ok.probe_id AND object_name = 'Catalina:type=Server') AS tomcat_version,
    (SELECT CASE WHEN regexp_full_match(heap_used, '[+-]?[0-9]+') THEN TRY_CAST(heap_used AS BIGINT) END FROM obj WHERE obj.probe_id = ok.probe_id AND object_name = 'java.lang:type=Memory') AS heap_used,
    (SELECT CASE WHEN regexp_full_match(heap_max, '[+-]?[0-9]+') THEN TRY_CAST(heap_max AS BIGINT) END FROM obj WHERE obj.probe_id = ok.probe_id AND object_name = 'java.lang:type=Memory') AS heap_max,
    (SELECT CASE WHEN regexp_full_match(nonheap_used, '[+-]?[0-9]+') THEN TRY_CAST(nonheap_used AS BIGINT) END FROM obj WHERE obj.probe_id = ok.probe_id AND object_name = 'java.lang:type=Memory') AS nonheap_used,
    (SELECT CASE WHEN regexp_full_match(nonheap_max, '[+-]?[0-9]+') THEN TRY_CAST(nonheap_max AS BIGINT) END FROM obj WHERE obj.probe_id = ok.probe_id AND object_name = 'java.lang:type=Memory') AS nonheap_max,
    (SELECT CASE WHEN regexp_full_match(thread_count, '[+-]?[0-9]+') THEN TRY_CAST(thread_count AS BIGINT) END FROM obj WHERE obj.probe_id = ok.probe_id AND object_name = 'java.lang:type=Threading') AS thread_count,
    (SELECT CASE WHEN regexp_full_match(peak_thread_count, '[+-]?[0-9]+') THEN TRY_CAST(peak_thread_count AS BIGINT) END FROM obj WHERE obj.probe_id = ok.probe_id AND object_name = 'java.lang:type=Threading') AS peak_thread_count,
    (SELECT CASE WHEN regexp_full_match(max_threads, '[+-]?[0-9]+') THEN TRY_CAST(max_threads AS BIGINT) END FROM pools WHERE pools.probe_id = ok.probe_id AND rn = 1) AS max_threads,
    (SELECT CASE WHEN regexp_full_match(current_threads, '[+-]?[0-9]+') THEN TRY_CAST(current_threads AS BIGINT) END FROM pools WHERE pools.probe_id = ok.probe_id AND rn = 1) AS current_thread_count,
    (SELECT CASE WHEN regexp_full_match(active, '[+-]?[0-9]+') THEN TRY_CAST(active AS BIGINT) END FROM mgr WHERE mgr.probe_id = ok.probe_id AND rn = 1) AS active_sessions,
    (SELECT CASE WHEN regexp_full_match(max_active, '[+-]?[0-9]+') THEN TRY_CAST(max_active AS BIGINT) END FROM mgr WHERE mgr.probe_id = ok.probe_id AND rn = 1) AS max_active_sessions
  FROM ok),
tjdbc AS (
  SELECT o.probe_id, o.object_name,
    CASE WHEN regexp_matches(o.object_name, '[:,]name=')
         THEN replace(regexp_extract(o.object_name, '[:,]name=([^,]*)', 1), '"', '') END AS name,
    CASE WHEN regexp_full_match(t_max_active, '[+-]?[0-9]+') THEN TRY_CAST(t_max_active AS BIGINT) END AS max_active,
    CASE WHEN regexp_full_match(t_num_active, '[+-]?[0-9]+') THEN TRY_CAST(t_num_active AS BIGINT) END AS num_active,
    CASE WHEN regexp_full_match(t_min_idle, '[+-]?[0-9]+') THEN TRY_CAST(t_min_idle AS BIGINT) END AS min_idle,
    CASE WHEN regexp_full_match(t_max_idle, '[+-]?[0-9]+') THEN TRY_CAST(t_max_idle AS BIGINT) END AS max_idle,
    t_url AS url, t_user AS username
  FROM obj o WHERE o.probe_id IN (SELECT probe_id FROM ok)
    AND starts_with(o.object_name, 'tomcat.jdbc:type=ConnectionPool')
    AND list_contains(string_split(regexp_replace(o.object_name, '^[^:]*:', ''), ','), 'engine=Catalina')
    AND list_contains(string_split(regexp_replace(o.object_name, '^[^:]*:', ''), ','), 'host=localhost')),
c3 AS (
  SELECT o.probe_id, o.object_name,
    CASE WHEN regexp_full_match(c_min, '[+-]?[0-9]+') THEN TRY_CAST(c_min AS BIGINT) END AS min_pool_size,
    CASE WHEN regexp_full_match(c_max, '[+-]?[0-9]+') THEN TRY_CAST(c_max AS BIGINT) END AS max_pool_size,
    CASE WHEN regexp_full_match(c_idle_time, '[+-]?[0-9]+') THEN TRY_CAST(c_idle_time AS BIGINT) END AS max_idle_time,
    CASE WHEN regexp_full_match(c_conn, '[+-]?[0-9]+') THEN TRY_CAST(c_conn AS BIGINT) END AS num_connections,
    CASE WHEN regexp_full_match(c_busy, '[+-]?[0-9]+') THEN TRY_CAST(c_busy AS BIGINT) END AS num_busy_connections,
    CASE WHEN regexp_full_match(c_idle, '[+-]?[0-9]+') THEN TRY_CAST(c_idle AS BIGINT) END AS num_idle_connections,
    c_url AS jdbc_url, c_user AS user,
    ok.ip, ok.instance, ok.collected_at
  FROM obj o JOIN ok ON o.probe_id = ok.probe_id
  WHERE starts_with(o.object_name, 'com.mchange.v2.c3p0:type=PooledDataSource')),
cu AS (SELECT update_id, loaded_at, payload,
              coalesce(json_valid(payload), false) AS pv FROM catalog_updates),
cel AS (SELECT update_id, loaded_at, CASE WHEN pv AND json_type(payload) = 'ARRAY'
                                           THEN json_extract(payload, '$[*]') END AS els FROM cu),
cgood AS (SELECT * FROM cel WHERE els IS NOT NULL AND len(list_filter(els, lambda e:
            NOT (json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.key') = 'VARCHAR', false)
                 AND coalesce(json_type(e, '$.dbinfo') = 'ARRAY', false)))) = 0),
centry AS (SELECT update_id, loaded_at, unnest(els) AS e,
                  generate_subscripts(els, 1) AS entry_pos FROM cgood),
ckeyed AS (SELECT update_id, loaded_at, entry_pos, json_extract_string(e, '$.key') AS key,
                  json_extract(e, '$.dbinfo[*]') AS infos FROM centry),
clatest AS (SELECT * FROM ckeyed QUALIFY row_number() OVER (PARTITION BY key
            ORDER BY update_id DESC, entry_pos DESC) = 1),
cstate AS (SELECT key, CAST(generate_subscripts(infos, 1) - 1 AS INTEGER) AS pos,
                  unnest(infos) AS info FROM clatest),
catalog AS (SELECT key, pos, json_extract_string(info, '$.name') AS name,
                   json_extract_string(info, '$.user') AS user,
                   json_extract_string(info, '$.url') AS url FROM cstate),
named AS (SELECT c3.*, coalesce((SELECT name FROM catalog k WHERE k.key = c3.ip || '_' || c3.instance
                                  AND k.user = c3.user AND k.url = c3.jdbc_url ORDER BY pos LIMIT 1),
                                 'default') AS name FROM c3),
failures AS (SELECT probe_id, CASE scan_result WHEN 1 THEN 'high' ELSE 'warning' END AS level,
                    CASE scan_result WHEN 1 THEN '200000' ELSE '200001' END AS error_code,
                    CASE scan_result WHEN 1 THEN 'jmx scan failed' ELSE 'jmx scan timeout' END AS error_value,
                    ip, appname, team, instance, dct AS data_collect_time, collected_at
             FROM valid WHERE scan_result <> 0),
heap AS (SELECT probe_id, 'high' AS level, '200002' AS error_code,
                'heap_memory_used_rate over ' || CAST((heap_used * 10000 // heap_max) // 100 AS VARCHAR)
                || '.' || lpad(CAST((heap_used * 10000 // heap_max) % 100 AS VARCHAR), 2, '0') AS error_value,
                ip, appname, team, instance, dct AS data_collect_time, collected_at
         FROM snap WHERE heap_used IS NOT NULL AND heap_max > 0 AND heap_used * 100 >= 80 * heap_max),
alerts AS (SELECT * FROM failures UNION ALL SELECT * FROM heap)
"""

PROBE_TARGETS_SQL = ("WITH " + TELEMETRY_SQL +
                     "SELECT probe_id, ip, jmx, http, instance, team, appname, collected_at FROM valid")

TARGET_REJECTS_SQL = ("WITH " + TELEMETRY_SQL +
                      "SELECT probe_id, target, reason FROM parsed WHERE reason IS NOT NULL")

PROBE_STATUS_SQL = "WITH " + TELEMETRY_SQL + "SELECT probe_id, scan_result FROM valid"

COLLECTION_TIMES_SQL = ("WITH " + TELEMETRY_SQL +
                        "SELECT probe_id, epoch_ms(collected_at) * 1000000 AS ts_ns, "
                        "dct AS data_collect_time FROM valid")

TELEMETRY_SNAPSHOT_SQL = ("WITH " + TELEMETRY_SQL + """
SELECT probe_id, ip, instance, team, appname, collected_at, tomcat_version, heap_used, heap_max,
       nonheap_used, nonheap_max, thread_count, peak_thread_count, max_threads,
       current_thread_count, active_sessions, max_active_sessions FROM snap""")

JVM_SNAPSHOT_SQL = ("WITH " + TELEMETRY_SQL +
                    "SELECT probe_id, tomcat_version, heap_used, heap_max, nonheap_used, nonheap_max, "
                    "thread_count, peak_thread_count FROM snap")

SESSION_USAGE_SQL = ("WITH " + TELEMETRY_SQL +
                     "SELECT probe_id, active_sessions, max_active_sessions FROM snap")

HTTP_THREAD_POOL_SQL = ("WITH " + TELEMETRY_SQL +
                        "SELECT probe_id, max_threads, current_thread_count FROM snap")

JDBC_POOL_METRICS_SQL = ("WITH " + TELEMETRY_SQL +
                         "SELECT probe_id, object_name, name, max_active, num_active, min_idle, "
                         "max_idle, url, username FROM tjdbc")

C3P0_POOL_METRICS_SQL = ("WITH " + TELEMETRY_SQL +
                         "SELECT probe_id, object_name, min_pool_size, max_pool_size, max_idle_time, "
                         "num_connections, num_busy_connections, num_idle_connections, jdbc_url, "
                         "user FROM c3")

CATALOG_STATE_SQL = "WITH " + TELEMETRY_SQL + "SELECT key, pos, name, user, url FROM catalog"

POOL_NAME_LOOKUP_SQL = "WITH " + TELEMETRY_SQL + "SELECT probe_id, object_name, name FROM named"

PROBE_FAILURE_ALERTS_SQL = ("WITH " + TELEMETRY_SQL +
                            "SELECT probe_id, level, error_code, error_value, ip, appname, team, "
                            "instance, data_collect_time FROM failures")

HEAP_USAGE_ALERTS_SQL = ("WITH " + TELEMETRY_SQL +
                         "SELECT probe_id, level, error_code, error_value, ip, appname, team, "
                         "instance, data_collect_time FROM heap")

ALERT_COUNTS_BY_TEAM_SQL = ("WITH " + TELEMETRY_SQL +
                            "SELECT team, CAST(collected_at AS DATE) AS day, error_code, count(*) AS n "
                            "FROM alerts GROUP BY 1, 2, 3")

INSTANCE_AVAILABILITY_SQL = ("WITH " + TELEMETRY_SQL + """
SELECT ip, instance, CAST(collected_at AS DATE) AS day, count(*) AS probes,
       count(*) FILTER (WHERE scan_result = 0) AS ok, count(*) FILTER (WHERE scan_result = 1) AS failed,
       count(*) FILTER (WHERE scan_result = 2) AS timed_out,
       (count(*) FILTER (WHERE scan_result = 0)) / count(*) AS availability
FROM valid GROUP BY 1, 2, 3""")

HEAP_USAGE_HOURLY_SQL = ("WITH " + TELEMETRY_SQL + """
SELECT ip, instance, date_trunc('hour', collected_at) AS hour, count(*) AS probes,
       max(heap_used / heap_max) AS max_ratio, avg(heap_used / heap_max) AS avg_ratio
FROM snap WHERE heap_used IS NOT NULL AND heap_max > 0 GROUP BY 1, 2, 3""")

POOL_SATURATION_SQL = ("WITH " + TELEMETRY_SQL + """
SELECT ip, instance, object_name, date_trunc('hour', collected_at) AS hour, count(*) AS samples,
       max(num_busy_connections / max_pool_size) AS max_busy_ratio
FROM c3 WHERE num_busy_connections IS NOT NULL AND max_pool_size > 0 GROUP BY 1, 2, 3, 4""")

LATEST_INSTANCE_STATE_SQL = ("WITH " + TELEMETRY_SQL + """
SELECT probe_id, ip, instance, team, appname, collected_at, tomcat_version, heap_used, heap_max,
       nonheap_used, nonheap_max, thread_count, peak_thread_count, max_threads,
       current_thread_count, active_sessions, max_active_sessions
FROM snap QUALIFY row_number() OVER (PARTITION BY ip, instance
                                     ORDER BY collected_at DESC, probe_id DESC) = 1""")

VERSION_INVENTORY_SQL = ("WITH " + TELEMETRY_SQL + """
, latest AS (SELECT * FROM snap QUALIFY row_number() OVER (PARTITION BY ip, instance
                                        ORDER BY collected_at DESC, probe_id DESC) = 1)
SELECT tomcat_version, count(*) AS instances FROM latest GROUP BY 1""")

UNNAMED_POOLS_SQL = ("WITH " + TELEMETRY_SQL + """
SELECT ip, instance, jdbc_url, user, count(DISTINCT probe_id) AS probes, max(collected_at) AS last_seen
FROM named WHERE name = 'default' GROUP BY 1, 2, 3, 4""")

INSTANCE_OUTAGES_SQL = "WITH " + TELEMETRY_SQL + """
, o AS (SELECT *, scan_result <> 0 AS down, row_number() OVER w AS place,
               row_number() OVER (PARTITION BY ip, instance, scan_result <> 0 ORDER BY collected_at, probe_id) AS own
        FROM valid WINDOW w AS (PARTITION BY ip, instance ORDER BY collected_at, probe_id)),
runs AS (SELECT ip, instance, min(place) AS a, max(place) AS b, count(*) AS n FROM o WHERE down GROUP BY ip, instance, place - own)
SELECT f.probe_id AS first_probe_id, ip, instance, f.collected_at AS started_at, e.collected_at AS ended_at, n AS failed_probes
FROM runs JOIN o f USING (ip, instance) LEFT JOIN o e ON e.ip = runs.ip AND e.instance = runs.instance AND e.place = b + 1
WHERE f.place = a"""

DATABASE_CONNECTION_LOAD_SQL = "WITH " + TELEMETRY_SQL + """
, latest AS (SELECT * FROM snap QUALIFY row_number() OVER (PARTITION BY ip, instance ORDER BY collected_at DESC, probe_id DESC) = 1),
p AS (SELECT probe_id, jdbc_url AS url, num_busy_connections AS used, max_pool_size AS most FROM c3
      UNION ALL SELECT probe_id, url, num_active, max_active FROM tjdbc)
SELECT split_part(p.url, '?', 1) AS database, list_sort(list(DISTINCT appname)) AS services,
       count(DISTINCT (ip, instance)) AS instances, count(*) AS pools, CAST(sum(used) AS BIGINT) AS connections_in_use,
       CAST(sum(most) FILTER (WHERE most >= 1) AS BIGINT) AS connection_limit
FROM p JOIN latest USING (probe_id) GROUP BY 1"""

INSTANCE_HISTORY_SQL = "WITH " + TELEMETRY_SQL + """
, long AS (UNPIVOT (SELECT probe_id, ip, instance, collected_at, team AS "1", appname AS "2", tomcat_version AS "3",
                           CAST(heap_max AS VARCHAR) AS "4", CAST(max_threads AS VARCHAR) AS "5" FROM snap)
           ON "1", "2", "3", "4", "5" INTO NAME s VALUE value),
firsts AS (SELECT * FROM long WINDOW w AS (PARTITION BY ip, instance, s ORDER BY collected_at, probe_id)
           QUALIFY lag(value) OVER w IS DISTINCT FROM value)
SELECT probe_id AS first_probe_id, ip, instance,
       ['team', 'appname', 'tomcat_version', 'heap_max', 'max_threads'][CAST(s AS INTEGER)] AS setting, value,
       collected_at AS valid_from, lead(collected_at) OVER (PARTITION BY ip, instance, s ORDER BY collected_at, probe_id) AS valid_to
FROM firsts"""
