"""Page, traffic and outage reports. Requests in this file's small tables are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, folder
from logmetrics.operators.site import traffic_anomalies
from logmetrics.plans import access, ingest, site, telemetry


def test_history_is_the_same_in_any_order_of_runs(spark, tmp_path):
    snapshots = telemetry.telemetry_snapshot(spark, folder())
    parts = [snapshots.where(F.pmod(F.xxhash64("probe_id"), F.lit(3)) == i) for i in (2, 0, 1, 0)]
    for part in parts:
        merged = telemetry.merge_instance_history(spark, part, str(tmp_path / "history"))
    assert_same(merged, duck(folder()), telemetry.INSTANCE_HISTORY_SQL)


def test_old_addresses_are_shortened_everywhere(spark, tmp_path):
    from logmetrics.plans.ingest import shorten_old_addresses, write_daily_log
    now, week = datetime(2025, 3, 17, 12, tzinfo=timezone.utc), timedelta(days=7)
    old = {"10.1.2.3": "10.1.2.0", "2001:DB8:3f::40": "2001:db8:3f::", "::1": "::", "10.1.2.300": None, "host": None, "fe80::1%eth0": None}
    rows = [(i, ip, now - week - timedelta(seconds=1)) for i, ip in enumerate(old)]
    rows += [(10, "10.9.9.9", now - week), (11, "10.9.9.9", now), (12, "10.9.9.9", now - 3 * week)]
    table = str(tmp_path / "log")
    schema = write_daily_log(spark.createDataFrame(rows, "line_no INT, ip STRING, ts TIMESTAMP"), table)
    untouched = sorted(p.name for p in (tmp_path / "log" / "day=2025-03-17").iterdir())
    for _ in range(2):
        shorten_old_addresses(spark, table, schema, now)
        found = dict(spark.read.parquet(table).select("line_no", "ip").collect())
        assert found == dict(enumerate(old.values())) | {10: "10.9.9.9", 11: "10.9.9.9", 12: "10.9.9.0"}
    assert untouched == sorted(p.name for p in (tmp_path / "log" / "day=2025-03-17").iterdir())
    files = (tmp_path / "log").rglob("*.parquet")
    assert not any(b"10.1.2.3" in p.read_bytes() for p in files)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retention_keeps_every_line(spark, scale):
    rest = ["topic", "kafka_partition", "kafka_offset", "line_no", "time_local", "time", "status", "referer"]
    kept = ingest.log_retention(spark, folder(scale))
    assert_same(kept.select(*rest), duck(folder(scale)), f"SELECT {', '.join(rest)} FROM ({access.CLEAN_POSITIONAL_SQL})")
    assert kept.where("ip LIKE '%.0'").count() > 0


def test_burst_over_midnight(spark):
    from logmetrics.operators.site import client_failure_bursts
    midnight = datetime(2025, 3, 4)
    seconds = [-3000, -400, -1, 0, 0, 199, 200, 5000]
    rows = [("a", f"/{i}", 404, midnight + timedelta(seconds=s)) for i, s in enumerate(seconds)]
    found = client_failure_bursts(spark.createDataFrame(rows, "ip STRING, path STRING, status INT, ts TIMESTAMP"))
    assert [tuple(r) for r in found.collect()] == [("a", 8, 8, 5, midnight - timedelta(seconds=400))]


def test_reports_agree(spark):
    path = folder()
    requests = site.endpoint_performance(spark, path).agg(F.sum("requests")).first()[0]
    assert requests == access.status_counts(spark, path).agg(F.sum("n")).first()[0]
    by_day = telemetry.service_health_daily(spark, path).groupBy("team", "day").agg(F.sum("alerts").alias("n")).where("n > 0")
    by_code = telemetry.alert_counts_by_team(spark, path).groupBy("team", "day").agg(F.sum("n").alias("n"))
    assert by_day.count() > 0 and by_day.exceptAll(by_code.select("team", "day", "n")).count() == 0
    assert by_code.count() == by_day.count()
    down = telemetry.instance_outages(spark, path).agg(F.sum("failed_probes")).first()[0]
    assert down == telemetry.instance_availability(spark, path).agg(F.sum(F.col("failed") + F.col("timed_out"))).first()[0]


def test_spike_and_outage_are_found(spark):
    draw, start = random.Random(2), datetime(2025, 3, 3)
    rows = []
    for hour in range(24 * 10 + 1):
        at = start + timedelta(hours=hour)
        for host, usual in (("busy", 60 if 8 <= at.hour < 20 else 20), ("quiet", 15), (None, 5)):
            n = sum(draw.random() < 0.5 for _ in range(2 * usual))
            n = {("busy", 100): 200, ("quiet", 150): 0}.get((host, hour), n)
            rows += [(host, at, at, 500 if host == "busy" and hour == 201 and i < 30 else 200) for i in range(n)]
    requests = spark.createDataFrame(rows, "kafka_key STRING, kafka_ts TIMESTAMP, ts TIMESTAMP, status INT")
    found = {(r["kafka_key"], (r["hour"] - start) // timedelta(hours=1), r["measure"], r["score"] > 0)
             for r in traffic_anomalies(requests).collect()}
    assert found >= {("busy", 100, "requests", True), ("busy", 201, "server_errors", True)}
    assert found <= {("busy", 100, "requests", True), ("busy", 201, "server_errors", True), ("quiet", 150, "requests", False)}
    assert traffic_anomalies(requests.where("false")).collect() == []
