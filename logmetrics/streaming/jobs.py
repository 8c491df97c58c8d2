"""Structured Streaming jobs built from the batch operators.

Every job runs its per-batch work in ``foreachBatch``, so a batch's outputs
are computed by the same DataFrame operators as the batch jobs, and the
source offsets are stored in the checkpoint only after ``foreachBatch``
returns: a failed write fails the batch, and a restart resumes from the
stored offsets (at-least-once delivery). Outputs are written per batch id
with overwrite, so a replayed batch replaces its earlier attempt.

Queue messages and probes can be delivered again, also in a much later batch.
Each job records the keys it has had in a table beside its checkpoint and drops
rows that it finds there. Nothing depends on arrival times, so late messages
count like any other, and no state is held in memory.

Per-batch counts are keyed by the arrival window (``batch_start``) rather than
by micro-batch, so results do not depend on how the input was cut into
micro-batches; a window that spans two micro-batches has two partial rows,
which readers add up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmetrics.functions.logtime import event_time
from logmetrics.operators import access_log as al
from logmetrics.operators import alerts as alert_ops
from logmetrics.operators import catalog as cat
from logmetrics.operators import points as pt
from logmetrics.operators import telemetry as tm
from logmetrics.operators.messages import LINE_KEY, message_lines
from logmetrics.operators.traffic import client_sessions, joined_sessions
from logmetrics.operators.transforms import explode_words
from logmetrics.sinks.tables import (earlier_batches, first_deliveries, latest_rows, read_batches,
                                     write_batch)
from logmetrics.sinks.transports import Transport
from logmetrics.sources.tables import MESSAGE_COLUMNS

PRODUCTION_TRIGGERS = {"access_clean": {"processingTime": "30 seconds"},
                       "status_counts": {"processingTime": "60 seconds"},
                       "top_words": {"processingTime": "20 seconds"},
                       "telemetry": {"processingTime": "10 seconds"}}


def _start(stream: DataFrame, each, checkpoint: str, trigger: dict, key: dict[str, str],
           number: str) -> StreamingQuery:
    """Run ``each`` on the rows of every batch that were not delivered before."""
    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, f"{checkpoint}-seen", batch_id, key, number)
        each(fresh, batch_id)
        fresh.unpersist()
    return (stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def _on_messages(messages: DataFrame, each, checkpoint: str, trigger: dict) -> StreamingQuery:
    kinds = {"topic": "STRING", "kafka_partition": "INT", "kafka_offset": "BIGINT"}
    return _start(messages, each, checkpoint, trigger, kinds, "kafka_offset")


def _on_probes(probes: DataFrame, each, checkpoint: str, trigger: dict) -> StreamingQuery:
    return _start(probes, each, checkpoint, trigger, {"probe_id": "BIGINT"}, "probe_id")


def access_clean_stream(messages: DataFrame, clean_table: str, quarantine_table: str,
                        counts_table: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Clean lines by pattern, quarantine rejects and count messages per batch."""
    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = al.kept_or_rejected(message_lines(batch)).persist()
        write_batch(parsed.where(F.col("reason").isNull()).select(*LINE_KEY, *al.REGEX_COLUMNS),
                    clean_table, batch_id)
        write_batch(parsed.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason"),
                    quarantine_table, batch_id)
        write_batch(batch.agg(F.count(F.lit(1)).alias("n_messages")), counts_table, batch_id)
        parsed.unpersist()
    return _on_messages(messages, each, checkpoint,
                  trigger or PRODUCTION_TRIGGERS["access_clean"])


def queue_archive_stream(messages: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Archive every message once, as it came, so that logs can be cleaned anew later.

    How many messages a batch may take is the source's limit (see ``kafka_messages``).
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*MESSAGE_COLUMNS), table, batch_id)
    return _on_messages(messages, each, checkpoint, trigger or PRODUCTION_TRIGGERS["access_clean"])


def log_folder_stream(lines: DataFrame, clean_table: str, quarantine_table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Clean the lines of text files that web hosts drop (see ``host_lines``).

    Accepted lines are written with their host, rejected ones go to quarantine.
    Equal lines stay separate. The checkpoint remembers which files were read.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = al.positional_fields(batch).persist()
        write_batch(parsed.where("accepted").select("host", *al.POSITIONAL_COLUMNS), clean_table, batch_id)
        write_batch(parsed.where("NOT accepted").select("host", "line"), quarantine_table, batch_id)
        parsed.unpersist()
    return (lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or PRODUCTION_TRIGGERS["access_clean"])).start())


def status_count_stream(messages: DataFrame, sink: Transport, checkpoint: str,
                        window: str = "60 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Per arrival window, HTTP status counts of positionally clean lines."""
    def each(batch: DataFrame, batch_id: int) -> None:
        clean = al.clean_positional(message_lines(batch, ["kafka_ts"]), ["kafka_ts"])
        counts = (clean.groupBy(F.window("kafka_ts", window).start.alias("batch_start"), "status")
                  .agg(F.count(F.lit(1)).alias("n")))
        sink(counts, batch_id)
    return _on_messages(messages, each, checkpoint,
                  trigger or PRODUCTION_TRIGGERS["status_counts"])


def access_point_stream(messages: DataFrame, store: Transport, points_table: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Access points with replay-stable timestamps, posted in bounded bodies."""
    def each(batch: DataFrame, batch_id: int) -> None:
        points = al.access_points(al.clean_tokens(message_lines(batch))).persist()
        write_batch(points, points_table, batch_id)
        store(points.select("point"), batch_id)
        points.unpersist()
    return _on_messages(messages, each, checkpoint,
                  trigger or PRODUCTION_TRIGGERS["access_clean"])


def top_words_stream(messages: DataFrame, counts_table: str, checkpoint: str,
                     window: str = "20 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Per arrival window, word counts of the log lines (ranked when read)."""
    def each(batch: DataFrame, batch_id: int) -> None:
        lines = message_lines(batch, ["kafka_ts"])
        words = explode_words(lines, [*LINE_KEY, "kafka_ts"])
        counts = (words.groupBy(F.window("kafka_ts", window).start.alias("batch_start"), "word")
                  .agg(F.count(F.lit(1)).alias("n")))
        write_batch(counts, counts_table, batch_id)
    return _on_messages(messages, each, checkpoint,
                  trigger or PRODUCTION_TRIGGERS["top_words"])


def status_minute_stream(messages: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Status counts per event-time minute, added up over all batches when read.

    Each batch writes what it adds to the minutes it touches, so a late line
    updates its minute however late it comes, and a replay replaces its part.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        clean = al.clean_positional(message_lines(batch), with_offset=True)
        minute = F.date_trunc("minute", event_time(F.col("time_local"), F.col("utc_offset")))
        counts = clean.groupBy(minute.alias("minute"), "status").agg(F.count(F.lit(1)).alias("n"))
        write_batch(counts, table, batch_id)
    return _on_messages(messages, each, checkpoint, trigger or PRODUCTION_TRIGGERS["status_counts"])


SESSION_COLUMNS = ["ip", "session_start", "session_end", "requests"]
SESSION_SCHEMA = ("ip STRING, session_start TIMESTAMP, session_end TIMESTAMP, requests BIGINT, "
                  "stream STRING, batch_id BIGINT")


def latest_sessions(rows: DataFrame) -> DataFrame:
    """The sessions that stand after all batches in ``rows``."""
    return (latest_rows(rows, ["ip", "session_start"]).where("requests > 0")
            .select(*SESSION_COLUMNS))


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """The current sessions of a table that ``client_session_stream`` keeps."""
    return latest_sessions(read_batches(spark, table, SESSION_SCHEMA))


def client_session_stream(messages: DataFrame, table: str, checkpoint: str, gap_minutes: int = 30,
                          trigger: dict | None = None) -> StreamingQuery:
    """Client visits, kept right however late a line comes.

    A batch joins its own sessions to those stored near them in time and writes
    the ones that change. A session that has got an earlier start leaves the
    table by a row without requests. Sessions only grow, so the time range finds
    the newest row of a session whenever it finds an older one.
    """
    gap = gap_minutes * 60_000_000

    def each(batch: DataFrame, batch_id: int) -> None:
        lines = al.clean_positional(message_lines(batch), with_offset=True)
        new = client_sessions(lines, gap_minutes).persist()
        # In microseconds, as Python has no dates before year 1 or after 9999.
        first, last = new.agg(F.min(F.unix_micros("session_start")), F.max(F.unix_micros("session_end"))).first()
        stored = earlier_batches(batch.sparkSession, table, SESSION_SCHEMA, batch_id)
        if first is not None:
            stored = stored.where((F.col("session_end") >= F.timestamp_micros(F.lit(first - gap)))
                                  & (F.col("session_start") <= F.timestamp_micros(F.lit(last + gap))))
        near = latest_sessions(stored.join(new.select("ip").distinct(), "ip", "left_semi")).persist()
        joined = joined_sessions(near.unionByName(new), gap_minutes).persist()
        gone = near.join(joined, ["ip", "session_start"], "left_anti")
        write_batch(joined.join(near, SESSION_COLUMNS, "left_anti").unionByName(
            gone.withColumn("requests", F.lit(0).cast("bigint"))), table, batch_id)
        for rows in (joined, near, new):
            rows.unpersist()
    return _on_messages(messages, each, checkpoint, trigger or PRODUCTION_TRIGGERS["status_counts"])


class CatalogCache:
    """The catalog versions, reloaded when there is a newer update.

    ``load`` returns the ``catalog_updates`` rows. Each batch looks for the newest
    ``update_id`` only. A catalog that has changed is parsed, written to a folder of
    its own under ``folder`` and read from there, so it does not depend on its
    source any more. A failed reload keeps the last one; the first must succeed.
    """

    def __init__(self, load: Callable[[], DataFrame], folder: str):
        self._load = load
        self._folder = folder
        self._loads = 0
        self._newest: int | None = None
        self._versions: DataFrame | None = None
        self.refresh()

    def refresh(self) -> DataFrame:
        try:
            updates = self._load()
            newest = updates.agg(F.max("update_id")).first()[0]
            if self._versions is None or newest != self._newest:
                path = f"{self._folder}/load={self._loads}"
                self._loads += 1
                cat.catalog_versions(cat.catalog_entries(updates)).write.mode("overwrite").parquet(path)
                self._versions, self._newest = updates.sparkSession.read.parquet(path), newest
        except Exception:
            if self._versions is None:
                raise
        return self._versions


def telemetry_stream(probes: DataFrame,
                     catalog: CatalogCache, store: Transport, queue: Transport,
                     points_table: str, rejects_table: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Probes to JVM and pool points for the store, and alerts for the queue.

    A probe comes with its readings in one column (see ``probes_with_readings``),
    so a batch reads nothing but its own input and the catalog.

    Each batch parses its probes once, quarantines unusable targets, builds
    the snapshots once (persisted for both outputs), names c3p0 pools with the
    catalog version in force at each probe's time, then writes the points and
    the alert messages.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = tm.parse_targets(batch.drop("readings")).persist()
        write_batch(tm.target_rejects(parsed), rejects_table, batch_id)
        targets = tm.valid_targets(parsed)
        ok = targets.where(F.col("scan_result") == 0)
        readings = batch.select("probe_id", F.inline("readings"))
        snapshots = tm.telemetry_snapshot(ok, readings, with_pools=True).persist()
        keyed = snapshots.withColumn("key", F.concat_ws("_", "ip", "instance"))
        points = (pt.probe_points(cat.with_versions(keyed, catalog.refresh()), "collected_at")
                  .select("probe_id", "point").persist())
        write_batch(points, points_table, batch_id)
        store(points.select("point"), batch_id)
        alerts = alert_ops.all_alerts(alert_ops.probe_failure_alerts(targets),
                                      alert_ops.heap_usage_alerts(snapshots))
        queue(alert_ops.alert_queue_messages(alerts), batch_id)
        for df in (points, snapshots, parsed):
            df.unpersist()
    return _on_probes(probes, each, checkpoint, trigger or PRODUCTION_TRIGGERS["telemetry"])


def catalog_enrich_stream(probes: DataFrame,
                          catalog: CatalogCache, table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Name each c3p0 pool with the catalog version in force at its probe's time."""
    def each(batch: DataFrame, batch_id: int) -> None:
        ok = tm.valid_targets(tm.parse_targets(batch.drop("readings"))) \
            .where(F.col("scan_result") == 0)
        readings = batch.select("probe_id", F.inline("readings"))
        keyed = ok.withColumn("key", F.concat_ws("_", "ip", "instance"))
        c3p0 = tm.c3p0_pool_metrics(keyed, readings, ["ip", "instance", "collected_at", "key"])
        named = cat.name_pools(c3p0, catalog.refresh(), "collected_at")
        write_batch(named.select("probe_id", "object_name", "name"), table, batch_id)
    return _on_probes(probes, each, checkpoint, trigger or PRODUCTION_TRIGGERS["telemetry"])
