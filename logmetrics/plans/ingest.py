"""Batch ingestion: merging newly arrived messages into the clean-log table, and
cleaning a folder of raw access-log text files."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmetrics.operators import access_log as al
from logmetrics.operators.messages import LINE_KEY, message_lines
from logmetrics.operators.privacy import shortened_address
from logmetrics.plans.site import clean_requests
from logmetrics.session import job_folder
from logmetrics.sinks.tables import read_current, upsert
from logmetrics.sources.streams import text_scan

# New messages have new offsets, so a merge leaves the parts of older ones alone.
OFFSETS_PER_PART = 100_000


def merge_clean_log(spark: SparkSession, messages: DataFrame, table: str,
                    quarantine: str) -> DataFrame:
    """Upsert the pattern-clean lines of ``messages`` into ``table`` by line key.

    Rejected lines are upserted into ``quarantine`` with their reason. Rerunning
    a run, or receiving a message again, leaves both tables unchanged.
    """
    parsed = al.kept_or_rejected(message_lines(messages)).persist()
    clean = parsed.where(F.col("reason").isNull()).select(*LINE_KEY, *al.REGEX_COLUMNS)
    rejects = parsed.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")
    offsets = F.floor(F.col("kafka_offset") / OFFSETS_PER_PART)
    merged = upsert(spark, clean, table, LINE_KEY, offsets)
    upsert(spark, rejects, quarantine, LINE_KEY, offsets)
    parsed.unpersist()
    return merged


def clean_log_table(spark: SparkSession, table: str) -> DataFrame | None:
    return read_current(spark, table)


def ingest_log_folder(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, int]:
    """Clean every text line under ``folder`` positionally and write the accepted rows.

    Returns the written table and the number of rejected lines.
    """
    lines = text_scan(spark, folder)
    parsed = al.positional_fields(lines).persist()
    parsed.where("accepted").select(*al.POSITIONAL_COLUMNS).write.mode("overwrite").parquet(table)
    rejected = parsed.where(~F.col("accepted")).count()
    parsed.unpersist()
    return spark.read.parquet(table), rejected


def write_daily_log(clean: DataFrame, table: str) -> StructType:
    """Write positionally clean lines with ``ts`` to a table with a folder for each day.

    Returns the table's columns, as a table without lines has no file to tell them.
    """
    rows = clean.withColumn("day", F.to_date("ts"))
    rows.write.mode("overwrite").partitionBy("day").parquet(table)
    return rows.schema


def shorten_old_addresses(spark: SparkSession, table: str, schema: StructType, now: datetime, days: int = 7) -> None:
    """Shorten the client addresses of lines in ``table`` that are over ``days`` old.

    Only days that hold such lines are read. Their rows are written to a folder beside the
    checkpoints first, shortened, and then take the place of the day's old files, so no file
    of the table keeps a full address. Running it again changes nothing.
    """
    limit = F.lit(now) - F.make_dt_interval(F.lit(days))
    old = spark.read.schema(schema).parquet(table).where((F.col("day") <= F.to_date(limit)) | F.col("day").isNull())
    short = old.withColumn("ip", F.when(F.col("ts") < limit, shortened_address(F.col("ip"))).otherwise(F.col("ip")))
    # As columns, the rows take half the room of a checkpoint.
    staged = os.path.join(job_folder(spark, "shortened"), "rows")
    short.write.parquet(staged)
    (spark.read.schema(schema).parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))


def log_retention(spark: SparkSession, folder: str, now: datetime = datetime(2025, 3, 17, tzinfo=timezone.utc)) -> DataFrame:
    """Write the clean lines of ``folder`` to a table and shorten the addresses a week old at ``now``."""
    table = os.path.join(job_folder(spark, "log_retention"), "clean_log")
    schema = write_daily_log(clean_requests(spark, folder).select(*LINE_KEY, *al.POSITIONAL_COLUMNS, "ts"), table)
    shorten_old_addresses(spark, table, schema, now)
    return spark.read.schema(schema).parquet(table).select(*LINE_KEY, *al.POSITIONAL_COLUMNS)
