"""Late and repeated deliveries, and single bad rows. All rows are made up for the tests."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from logmetrics.functions.logtime import wall_clock_utc
from logmetrics.operators import access_log as al
from logmetrics.operators import alerts, catalog, fleet, telemetry
from logmetrics.operators import messages as message_ops
from logmetrics.plans import access
from logmetrics.plans import telemetry as telemetry_jobs
from logmetrics.sinks.tables import first_deliveries, upsert
from logmetrics.sources.tables import (MESSAGE_SCHEMA, PROBE_SCHEMA,
                                       CATALOG_SCHEMA)
from logmetrics.streaming import jobs
from conftest import folder

NOON = datetime(2025, 3, 3, 12)


def message(offset: int, at: datetime) -> tuple:
    line = (f'10.0.0.{offset} - - [03/Mar/2025:12:00:00 +0000] "GET /a HTTP/1.1" 200 1234 '
            '"http://a.example/" "agent" 0.004')
    return ("nginx-access", 0, offset, "web1", at, line)


def files(spark, path: str, schema: str, parts: list[list[tuple]]) -> None:
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def cached(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_batch_reads_only_the_ranges_of_its_deliveries(spark, tmp_path):
    seen, key = str(tmp_path / "seen"), {"n": "BIGINT"}
    for batch_id, low in enumerate((0, 1000, 2000)):
        first_deliveries(spark.range(low, low + 5).toDF("n"), seen, batch_id, key, "n", width=100).unpersist()
    for other in (0, 20):  # made up: reading these ranges would fail
        (tmp_path / "seen" / f"key_range={other}" / "broken.parquet").write_text("not a table")
    again = first_deliveries(spark.range(1003, 1008).toDF("n"), seen, 3, key, "n", width=100)
    assert sorted(r[0] for r in again.collect()) == [1005, 1006, 1007]
    replayed = first_deliveries(spark.range(1003, 1008).toDF("n"), seen, 3, key, "n", width=100)
    assert replayed.count() == 3
    for rows in (again, replayed):
        rows.unpersist()


def test_deliveries_are_dealt_by_the_size_of_the_batch(spark, tmp_path):
    fresh = first_deliveries(spark.range(1000).toDF("n"), str(tmp_path / "big"), 0, {"n": "BIGINT"}, "n", rows_per_task=50)
    assert fresh.count() == 1000 and fresh.rdd.getNumPartitions() == 20
    fresh.unpersist()
    first_deliveries(spark.range(1000).toDF("n"), str(tmp_path / "small"), 0, {"n": "BIGINT"}, "n", width=100).unpersist()
    files_of_ranges = [len(list(found.rglob("*.parquet"))) for found in (tmp_path / "small").glob("key_range=*")]
    assert files_of_ranges == [1] * 10


def test_catalog_is_read_again_only_when_it_has_changed(spark, tmp_path):
    def payload(name: str) -> str:
        return json.dumps([{"key": "a", "dbinfo": [{"name": name, "user": "u", "url": "x"}]}])

    updates = [(1, NOON, payload("old"))]
    catalog_cache = jobs.CatalogCache(lambda: spark.createDataFrame(updates, CATALOG_SCHEMA), str(tmp_path / "catalog"))
    for _ in range(3):
        catalog_cache.refresh()
    assert len(list((tmp_path / "catalog").iterdir())) == 1
    updates.append((2, NOON, payload("new")))
    versions = catalog_cache.refresh().first()["versions"]
    assert [v["dbinfo"][0]["name"] for v in versions] == ["old", "new"]
    assert len(list((tmp_path / "catalog").iterdir())) == 2


def test_json_must_be_one_value_of_the_right_kind(spark):
    good = '[{"key": "a", "dbinfo": []}]'
    payloads = [good, good + " junk", good.replace('"', "'"), good.replace("a", "\t"), '{"key": "b", "dbinfo": []}', '[{"key": 7, "dbinfo": []}]', "", None]
    updates = spark.createDataFrame([(i, NOON, p) for i, p in enumerate(payloads)], CATALOG_SCHEMA)
    assert [r["update_id"] for r in catalog.catalog_entries(updates).collect()] == [0]
    target = '{"ip": "1", "jmx": 1, "http": 2, "instance": "i", "team": "t", "appname": "a"}'
    targets = [target, target + " x", target.replace('"', "'"), target.replace('"t"', '"\t"'), target.replace('"t"', "null"),
               "[" + target + "]", target.replace("}", ', "more": {"ip": [1]}}')]
    probes = spark.createDataFrame([(i + 1, t, NOON, 1, None) for i, t in enumerate(targets)], PROBE_SCHEMA)
    reasons = {r["probe_id"]: r["reason"] for r in telemetry.parse_targets(probes).collect()}
    assert reasons == {1: None, 2: "malformed_json", 3: "malformed_json", 4: "malformed_json", 5: "missing_key",
                       6: "malformed_json", 7: None}


def test_extreme_values_do_not_stop_a_query(spark):
    biggest = 2 ** 63 - 1
    snapshots = spark.createDataFrame(
        [(1, biggest, biggest, "i", "a", "t", "x", NOON), (2, 81, 100, "i", "a", "t", "x", NOON),
         (3, 79, 100, "i", "a", "t", "x", NOON)],
        "probe_id BIGINT, heap_used BIGINT, heap_max BIGINT, ip STRING, appname STRING, team STRING, "
        "instance STRING, collected_at TIMESTAMP")
    found = {r["probe_id"]: r["error_value"] for r in alerts.heap_usage_alerts(snapshots).collect()}
    assert found == {1: "heap_memory_used_rate over 100.00", 2: "heap_memory_used_rate over 81.00"}
    slow = spark.createDataFrame(
        [(i, 1000 + (i > 2), biggest, "i", "x", NOON + timedelta(minutes=30 * i)) for i in range(5)],
        "probe_id BIGINT, heap_used BIGINT, heap_max BIGINT, ip STRING, instance STRING, collected_at TIMESTAMP")
    assert fleet.heap_exhaustion_forecast(slow).first()["exhausted_at"] is None
    far = spark.createDataFrame([(0, 1, "03/Mar/2300:12:00:00", "+0000")],
                                "kafka_offset BIGINT, line_no INT, time_local STRING, utc_offset STRING")
    assert al.point_timestamps(far).first()["ts_ns"] is None


def test_log_times_are_existing_dates(spark):
    good = {"29/Feb/2024:23:59:59": "2024-02-29 23:59:59", "01/dEC/0001:00:00:00": "0001-12-01 00:00:00", "31/May/9999:12:00:00": "9999-05-31 12:00:00"}
    bad = ["29/Feb/2023:00:00:00", "00/Jan/2024:00:00:00", "31/Apr/2024:00:00:00", "01/Anf/2024:00:00:00", "1/Jan/2024:00:00:00",
           "01/Jan/2024:24:00:00", "01/Jan/2024:00:60:00", "01/Jan/2024:00:00:60", "01/Jan/02024:00:00:00", "", None]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t STRING")
    found = {r[0]: r[1] for r in rows.select("t", F.date_format(wall_clock_utc(F.col("t")), "yyyy-MM-dd HH:mm:ss")).collect()}
    assert found == good | dict.fromkeys(bad)


def test_full_pools_alert(spark):
    targets = spark.createDataFrame([(1, "i", "a", "t", "x", NOON)], "probe_id BIGINT, ip STRING, "
                                    "appname STRING, team STRING, instance STRING, collected_at TIMESTAMP")
    c3p0 = spark.createDataFrame([(1, "full", 5, 5), (1, "free", 4, 5), (1, "none", 0, 0), (1, "null", None, 5)],
                                 "probe_id BIGINT, object_name STRING, num_busy_connections BIGINT, max_pool_size BIGINT")
    jdbc = spark.createDataFrame([(1, "jdbc", 9, 8), (1, "endless", 9, -1)],
                                 "probe_id BIGINT, object_name STRING, num_active BIGINT, max_active BIGINT")
    found = alerts.pool_exhaustion_alerts(targets, c3p0, jdbc).collect()
    assert sorted(r["object_name"] for r in found) == ["full", "jdbc"]


def test_host_quantiles_add_up_to_hours(spark):
    by_host = access.upstream_time_by_host(spark, folder()).groupBy("hour").agg(F.sum("n").alias("n"))
    hours = access.upstream_time_quantiles(spark, folder()).select("hour", "n")
    assert by_host.exceptAll(hours).count() == 0 and by_host.count() == hours.count()


def test_instance_states_merge_in_any_order(spark, tmp_path):
    probes = spark.createDataFrame(
        [(i, f"10.0.0.{i % 3}", "a", NOON + timedelta(minutes=i)) for i in range(9)],
        "probe_id BIGINT, ip STRING, instance STRING, collected_at TIMESTAMP")
    snapshots = probes.select(*[F.col(c) if c in probes.columns else F.lit(None).cast("bigint").alias(c)
                                for c in telemetry.SNAPSHOT_COLUMNS])
    table = str(tmp_path / "instances")
    for low in (6, 0, 3):
        part = snapshots.where(F.col("probe_id").between(low, low + 2))
        merged = telemetry_jobs.merge_instance_states(spark, part, table)
    assert sorted(r["probe_id"] for r in merged.collect()) == [6, 7, 8]


def test_only_rejected_lines_keep_their_text(spark):
    rows = spark.createDataFrame([message(1, NOON), ("t", 0, 2, None, NOON, "junk")], MESSAGE_SCHEMA)
    found = al.kept_or_rejected(message_ops.message_lines(rows)).orderBy("kafka_offset").collect()
    assert [(r["ip"], r["line"], r["reason"]) for r in found] == [("10.0.0.1", None, None), (None, "junk", "malformed")]


def test_copies_within_a_merge_count_once(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b")], "id BIGINT, v STRING")
    for _ in range(2):
        merged = upsert(spark, rows, str(tmp_path / "t"), ["id"], F.col("id"))
    assert sorted(map(tuple, merged.collect()), key=str) == [(1, "a"), (None, "b")]


def test_merge_leaves_other_parts_alone(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (101, "b")], "id BIGINT, v STRING")
    table, part = str(tmp_path / "t"), F.floor(F.col("id") / 100)
    upsert(spark, rows, table, ["id"], part)
    merged = upsert(spark, spark.createDataFrame([(1, "c")], "id BIGINT, v STRING"), table, ["id"], part)
    assert sorted(map(tuple, merged.collect())) == [(1, "c"), (101, "b")]
    assert [p.name for p in (tmp_path / "t" / "version=00000002").glob("part=*")] == ["part=0"]


def test_more_messages_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(message_ops, "MESSAGES_PER_TASK", 10)
    rows = spark.createDataFrame([message(i % 90, NOON) for i in range(100)], MESSAGE_SCHEMA)
    found = message_ops.dedup_messages(rows)
    assert found.count() == 90 and found.rdd.getNumPartitions() == 10
