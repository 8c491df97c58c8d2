"""Telemetry jobs against their DuckDB statements at sf0.01 and on the odd tables."""

from __future__ import annotations

import json

import pytest

from conftest import assert_same, duck, folder
from logmetrics.plans import telemetry as jobs

CASES = [
    (jobs.probe_targets, jobs.PROBE_TARGETS_SQL),
    (jobs.target_rejects, jobs.TARGET_REJECTS_SQL),
    (jobs.probe_status, jobs.PROBE_STATUS_SQL),
    (jobs.collection_times, jobs.COLLECTION_TIMES_SQL),
    (jobs.telemetry_snapshot, jobs.TELEMETRY_SNAPSHOT_SQL),
    (jobs.jvm_snapshot, jobs.JVM_SNAPSHOT_SQL),
    (jobs.session_usage, jobs.SESSION_USAGE_SQL),
    (jobs.http_thread_pool, jobs.HTTP_THREAD_POOL_SQL),
    (jobs.jdbc_pool_metrics, jobs.JDBC_POOL_METRICS_SQL),
    (jobs.c3p0_pool_metrics, jobs.C3P0_POOL_METRICS_SQL),
    (jobs.catalog_state, jobs.CATALOG_STATE_SQL),
    (jobs.pool_name_lookup, jobs.POOL_NAME_LOOKUP_SQL),
    (jobs.probe_failure_alerts, jobs.PROBE_FAILURE_ALERTS_SQL),
    (jobs.heap_usage_alerts, jobs.HEAP_USAGE_ALERTS_SQL),
    (jobs.alert_counts_by_team, jobs.ALERT_COUNTS_BY_TEAM_SQL),
    (jobs.instance_availability, jobs.INSTANCE_AVAILABILITY_SQL),
    (jobs.heap_usage_hourly, jobs.HEAP_USAGE_HOURLY_SQL),
    (jobs.pool_saturation, jobs.POOL_SATURATION_SQL),
    (jobs.latest_instance_state, jobs.LATEST_INSTANCE_STATE_SQL),
    (jobs.version_inventory, jobs.VERSION_INVENTORY_SQL),
    (jobs.unnamed_pools, jobs.UNNAMED_POOLS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    path = folder(scale)
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alert_messages_parse_back_to_alerts(spark, scale):
    path = folder(scale)
    con = duck(path)
    want = {}
    for sql in (jobs.PROBE_FAILURE_ALERTS_SQL, jobs.HEAP_USAGE_ALERTS_SQL):
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        for row in cur.fetchall():
            record = dict(zip(names, row))
            want[record.pop("probe_id")] = record
    got = {r.probe_id: json.loads(r.message) for r in jobs.alert_queue_messages(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payloads_hold_every_point_once(spark, scale):
    from collections import Counter
    path = folder(scale)
    points = Counter(r.point for r in jobs.telemetry_points(spark, path).collect() if r.point)
    bodies = jobs.point_payloads(spark, path).collect()
    assert len({b.chunk_id for b in bodies}) == len(bodies)
    seen = Counter()
    for body in bodies:
        lines = body.payload.split("\n")
        assert 0 < len(lines) <= 5000 and "" not in lines
        seen.update(lines)
    assert seen == points
