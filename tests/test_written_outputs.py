"""The exact text of points, and what the jobs write. All rows are made up for the tests."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

from conftest import duck, folder
from logmetrics.operators import fleet, traffic
from logmetrics.plans import access
from logmetrics.sources.tables import (CATALOG_SCHEMA, PROBE_SCHEMA,
                                       READING_SCHEMA)
from logmetrics.streaming import jobs

NOON = datetime(2025, 3, 3, 12)
TARGET = {"ip": "10.0.0.1", "jmx": "1", "http": 8080, "instance": "a b", "team": "", "appname": "shop,eu"}
C3P0 = "com.mchange.v2.c3p0:type=PooledDataSource[x]"
JDBC = 'tomcat.jdbc:type=ConnectionPool,engine=Catalina,host=localhost,context=/,class=x,name="jdbc/main"'
READINGS = [("Catalina:type=Server", "serverInfo", "Apache Tomcat/8.5"), ("java.lang:type=Memory", "HeapMemoryUsage.used", "90"),
            ("java.lang:type=Memory", "HeapMemoryUsage.max", "100"), ("java.lang:type=Threading", "ThreadCount", "7"),
            ('Catalina:type=ThreadPool,name="http-8080"', "port", "8080"),
            ('Catalina:type=ThreadPool,name="http-8080"', "maxThreads", "-1"),
            (C3P0, "jdbcUrl", 'jdbc:x?a="1"'), (C3P0, "user", "u"), (C3P0, "maxPoolSize", "5"), (C3P0, "numBusyConnections", "N/A"),
            (JDBC, "Url", "jdbc:y"), (JDBC, "NumActive", "2"), (JDBC, "MaxActive", "9")]
TAGS = "ip=10.0.0.1,instance=a\\ b,tomcat_version=ApacheTomcat8.5,appname=shop\\,eu"
TIME = "1741003200000000000"
POINTS = {
    f"tomcat_jvm,{TAGS} ThreadCount=7,PeakThreadCount=-2,maxThreads=-1,currentThreadCount=-2,heap_memory_max=100,"
    f"heap_memory_used=90,noheap_memory_used=-2,noheap_memory_max=-2,maxActiveSessions=-2,activeSessions=-2 {TIME}",
    f'db_source,{TAGS},db_type=c3p0,name=orders minPoolSize=-2,url="jdbc:x?a=\\"1\\"",maxPoolSize=5,maxIdleTime=-2,'
    f'numConnections=-2,numBusyConnections=-2,numIdleConnections=-2,user="u" {TIME}',
    f'db_source,{TAGS},db_type=tomcatjdbc,name=jdbc/main url="jdbc:y",NumActive=2,MaxIdle=-2,MinIdle=-2,user="",MaxActive=9 {TIME}'}


def tables(spark):
    probes = spark.createDataFrame([(1, json.dumps(TARGET), NOON, 5, None), (2, json.dumps(TARGET), NOON, 5, "refused"),
                                    (3, "{", NOON, 5, None)], PROBE_SCHEMA)
    readings = spark.createDataFrame([(1, *r) for r in READINGS], READING_SCHEMA)
    entry = {"key": "10.0.0.1_a b", "dbinfo": [{"name": "orders", "user": "u", "url": 'jdbc:x?a="1"'}]}
    return probes, readings, spark.createDataFrame([(1, NOON, json.dumps([entry]))], CATALOG_SCHEMA)


def test_crawlers_and_visitors_get_different_clusters(spark):
    rows = []
    for i in range(40):
        crawler = i < 5
        for n in range(300 if crawler else 4):
            at = NOON + timedelta(minutes=n if crawler else 60 * n)
            rows.append((f"10.0.0.{i}", f"{at:%d/%b/%Y:%H:%M:%S}", "+0000", 404 if crawler else 200, 100 if crawler else 9000))
    clean = spark.createDataFrame(rows, "ip STRING, time_local STRING, utc_offset STRING, status INT, body_bytes BIGINT")
    found = {r["ip"]: r["cluster"] for r in traffic.client_behaviour_clusters(clean, k=2).collect()}
    assert len({found[f"10.0.0.{i}"] for i in range(5)}) == 1 and len(found) == 40
    assert {found[f"10.0.0.{i}"] for i in range(5)}.isdisjoint(found[f"10.0.0.{i}"] for i in range(5, 40))
    assert traffic.client_behaviour_clusters(clean.where("false")).collect() == []


def test_shares_of_status_classes(spark):
    found = {r["hour"]: r for r in access.status_class_trend(spark, folder()).collect()}
    want = duck(folder()).execute(access.STATUS_CLASS_TREND_SQL).fetchall()
    assert len(found) == len(want) > 0
    for hour, requests, *shares in want:
        row = found[hour]
        assert row["requests"] == requests
        assert all(abs(row[f"share_{c}xx"] - share) < 1e-9 for c, share in zip((2, 3, 4, 5), shares))


def test_growing_heap_is_forecast(spark):
    rows = [(i, 1000 + 100 * i, 3000, "i", "x", NOON + timedelta(hours=i)) for i in range(10)]
    snapshots = spark.createDataFrame(
        rows, "probe_id BIGINT, heap_used BIGINT, heap_max BIGINT, ip STRING, instance STRING, collected_at TIMESTAMP")
    at = fleet.heap_exhaustion_forecast(snapshots).first()["exhausted_at"]
    assert abs(at - (NOON + timedelta(hours=20))) < timedelta(minutes=1)
