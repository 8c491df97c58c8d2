"""Readers for the input tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a folder.
Reads name only the columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
MESSAGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_key", "kafka_ts", "value"]

MESSAGE_SCHEMA = ("topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_key STRING, "
                  "kafka_ts TIMESTAMP, value STRING")
PROBE_SCHEMA = ("probe_id BIGINT, target STRING, collected_at TIMESTAMP, elapsed_ms BIGINT, "
                "error STRING")
PROBE_DELIVERY_SCHEMA = (PROBE_SCHEMA + ", readings ARRAY<STRUCT<object_name: STRING, "
                         "attribute: STRING, value: STRING>>")
READING_SCHEMA = "probe_id BIGINT, object_name STRING, attribute STRING, value STRING"
CATALOG_SCHEMA = "update_id BIGINT, loaded_at TIMESTAMP, payload STRING"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def access_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_messages", MESSAGE_COLUMNS)


def probes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "probes",
                      ["probe_id", "target", "collected_at", "elapsed_ms", "error"])


def mbean_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mbean_readings",
                      ["probe_id", "object_name", "attribute", "value"])


def probes_with_readings(probe_rows: DataFrame, readings: DataFrame) -> DataFrame:
    """Each probe with all its readings in the array column ``readings``."""
    own = readings.distinct().groupBy("probe_id").agg(
        F.sort_array(F.collect_list(F.struct("object_name", "attribute", "value"))).alias("readings"))
    return probe_rows.join(own, "probe_id", "left")


def catalog_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_updates", ["update_id", "loaded_at", "payload"])
