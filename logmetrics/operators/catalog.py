"""The data-source catalog that names connection pools.

The configuration store delivers catalog updates: a JSON array of
``{"key": "<ip>_<instance>", "dbinfo": [{"name", "user", "url"}, ...]}``.
Updates apply in ``update_id`` order; each entry replaces its key's whole
list, a later entry of the same payload wins, keys are never deleted, and a
payload that is not such an array is skipped whole.

The catalog describes the server fleet, so it grows with the fleet and not
with traffic. It is kept as one row per key holding the key's versions in
order; the version in force at a probe's time is picked inside the row. Spark
chooses the join from the sizes it finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATALOG_JSON = "array<struct<key: string, dbinfo: array<struct<name: string, user: string, url: string>>>>"
# By default, single quotes pass for double ones.
STRICT_JSON = {"allowSingleQuotes": "false"}
DEFAULT_POOL_NAME = "default"


def catalog_entries(updates: DataFrame) -> DataFrame:
    """One row per entry of every well-formed update, with its place in the payload."""
    entries = F.from_json(F.col("payload"), CATALOG_JSON, STRICT_JSON)
    # Wrapped in an array, the payload must be its only value; from_json alone
    # accepts a bare object, text after the array, and keys that are not text.
    whole = ((F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))) == 1)
             & F.json_array_length("payload").isNotNull())
    text_keys = F.forall(F.from_json(F.col("payload"), "array<struct<key: variant>>", STRICT_JSON),
                         lambda e: F.schema_of_variant(e["key"]) == "STRING")
    well_formed = whole & text_keys & entries.isNotNull() & F.forall(
        entries, lambda e: e.isNotNull() & e["key"].isNotNull() & e["dbinfo"].isNotNull())
    return (updates.where(F.coalesce(well_formed, F.lit(False)))
            .select("update_id", "loaded_at", F.posexplode(entries).alias("entry_pos", "entry"))
            .select("update_id", "loaded_at", "entry_pos", F.col("entry.key").alias("key"),
                    F.col("entry.dbinfo").alias("dbinfo")))


def catalog_versions(entries: DataFrame) -> DataFrame:
    """Per key, every list it was given, oldest first: ``(key, versions)``."""
    version = F.struct("update_id", "entry_pos", "loaded_at", "dbinfo")
    return entries.groupBy("key").agg(F.sort_array(F.collect_list(version)).alias("versions"))


def latest_versions(entries: DataFrame) -> DataFrame:
    """``catalog_versions`` with each key's last list only, for lookups that need no history."""
    version = F.struct("update_id", "entry_pos", "loaded_at", "dbinfo")
    return entries.groupBy("key").agg(F.array(F.max_by(version, F.struct("update_id", "entry_pos"))).alias("versions"))


def catalog_state(entries: DataFrame) -> DataFrame:
    """The final catalog: one row per entry of each key's latest list."""
    latest = entries.groupBy("key").agg(
        F.max_by("dbinfo", F.struct("update_id", "entry_pos")).alias("dbinfo"))
    return (latest.select("key", F.posexplode("dbinfo").alias("pos", "e"))
            .select("key", F.col("pos").cast("int").alias("pos"), F.col("e.name").alias("name"),
                    F.col("e.user").alias("user"), F.col("e.url").alias("url")))


def list_in_force(versions: Column, at: Column | None) -> Column:
    chosen = versions if at is None else F.filter(versions, lambda v: v["loaded_at"] <= at)
    return F.try_element_at(chosen, F.lit(-1))["dbinfo"]


def name_pools(pools: DataFrame, versions: DataFrame, at: str | None = None) -> DataFrame:
    """Add ``name`` to pools holding ``key``, ``user`` and ``jdbc_url``.

    The name is that of the first entry, in list order, of the key's list in
    force (at time column ``at``, or the latest) whose user and URL equal the
    pool's exactly; otherwise ``default``.
    """
    listed = list_in_force(F.col("versions"), F.col(at) if at else None)
    return (with_versions(pools, versions)
            .withColumn("name", pool_name(listed, F.col("user"), F.col("jdbc_url"))).drop("versions"))


def with_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the catalog versions of each row's ``key``; null if it has none."""
    dim = versions.select(F.col("key").alias("_key"), "versions")
    return rows.join(dim, rows["key"] == dim["_key"], "left").drop("_key")


def pool_name(listed: Column, user: Column, url: Column) -> Column:
    """The name of the first entry with this user and URL, or the default."""
    match = F.get(F.filter(listed, lambda e: (e["user"] == user) & (e["url"] == url)), 0)
    return F.coalesce(match["name"], F.lit(DEFAULT_POOL_NAME))
