"""Access-log jobs against their DuckDB statements at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck, folder
from logmetrics.plans import access as jobs

CASES = [
    (jobs.status_counts, jobs.STATUS_COUNTS_SQL),
    (jobs.dedup_messages, jobs.DEDUP_MESSAGES_SQL),
    (jobs.split_messages, jobs.SPLIT_MESSAGES_SQL),
    (jobs.clean_regex, jobs.CLEAN_REGEX_SQL),
    (jobs.line_rejects, jobs.LINE_REJECTS_SQL),
    (jobs.clean_positional, jobs.CLEAN_POSITIONAL_SQL),
    (jobs.clean_tokens, jobs.CLEAN_TOKENS_SQL),
    (jobs.non_ok_requests, jobs.NON_OK_REQUESTS_SQL),
    (jobs.log_times, jobs.LOG_TIMES_SQL),
    (jobs.point_timestamps, jobs.POINT_TIMESTAMPS_SQL),
    (jobs.access_points, jobs.ACCESS_POINTS_SQL),
    (jobs.requests_per_minute, jobs.REQUESTS_PER_MINUTE_SQL),
    (jobs.error_rate_by_host, jobs.ERROR_RATE_BY_HOST_SQL),
    (jobs.top_client_ips, jobs.TOP_CLIENT_IPS_SQL),
    (jobs.bytes_by_client, jobs.BYTES_BY_CLIENT_SQL),
    (jobs.late_lines, jobs.LATE_LINES_SQL),
    (jobs.client_sessions, jobs.CLIENT_SESSIONS_SQL),
    (jobs.referer_hosts, jobs.REFERER_HOSTS_SQL),
    (jobs.reject_summary, jobs.REJECT_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    path = folder(scale)
    assert_same(job(spark, path), duck(path), sql)


def test_split_law(spark):
    """Clean rows plus rejects are exactly the lines."""
    path = folder("sf0.01")
    lines = jobs.split_messages(spark, path).count()
    assert jobs.clean_regex(spark, path).count() + jobs.line_rejects(spark, path).count() == lines


def test_status_counts_sum_to_accepted_lines(spark):
    path = folder("sf0.01")
    total = jobs.status_counts(spark, path).groupBy().sum("n").first()[0]
    assert total == jobs.clean_positional(spark, path).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_clients_within_five_percent(spark, scale):
    path = folder(scale)
    exact = dict((r[0], r[1]) for r in duck(path).execute(jobs.DISTINCT_CLIENTS_PER_HOUR_SQL).fetchall())
    got = {r["hour"]: r["clients"] for r in jobs.distinct_clients_per_hour(spark, path).collect()}
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, scale):
    path = folder(scale)
    counts = dict(duck(path).execute(jobs.CLIENT_REQUEST_COUNTS_SQL).fetchall())
    total = sum(counts.values())
    got = {r["ip"]: r["n_est"] for r in jobs.heavy_hitter_clients(spark, path).collect()}
    for ip, n in counts.items():
        if n >= 0.01 * total:
            assert ip in got
    for ip, n_est in got.items():
        assert counts[ip] >= 0.005 * total
        assert abs(n_est - counts[ip]) <= 0.001 * total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upstream_quantile_ranks(spark, scale):
    import math
    from collections import defaultdict
    path = folder(scale)
    values = defaultdict(list)
    for hour, seconds in duck(path).execute(jobs.UPSTREAM_SECONDS_SQL).fetchall():
        values[hour].append(seconds)
    got = jobs.upstream_time_quantiles(spark, path).collect()
    assert len(got) == len(values)
    for row in got:
        xs = sorted(values[row["hour"]])
        n = len(xs)
        assert row["n"] == n
        for q, est in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
