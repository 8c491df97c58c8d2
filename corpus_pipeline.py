"""Turn raw documents into packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. All but the last
return rows with the columns of the documents table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm import mixing, packing, quality, repeats, simhash
from logmetrics.session import job_folder
from logmetrics.sources.tables import read_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rules learnt from the labels table reject."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"])
    return quality.good_documents(docs, quality.learn_quality(docs, labels))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a hash of id and text, as ids can be missing or repeated."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id.

    Rows without an id come last. Of rows that are delivered repeatedly, one stays.
    """
    keyed = with_row_key(docs)
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    ids = keyed.groupBy("row_key").agg(F.min("doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = (groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct().join(ids, "row_key")
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_key"))
    return keyed.dropDuplicates(["row_key"]).join(first, "row_key", "left_semi").select(*docs.columns)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take text of 200 bytes or more that is repeated elsewhere out of the documents."""
    return repeats.without_repeats(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of languages under their share of tokens; every document stays.

    A document is used as often as its rate says. The part of a rate after the
    point is the chance of one more use, by a fixed draw from a hash of the row.
    """
    keyed = with_row_key(docs)
    labelled = docs.select("text", F.col("lang").alias("domain"))
    rates = mixing.mixing_rates(keyed.select(F.col("row_key").alias("doc_id"), "text"), labelled,
                                mixing.LANGUAGE_SHARES, keep_all=True)
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 32)) / float(1 << 32)
    more = (rates.groupBy(F.col("doc_id").alias("row_key"))
            .agg(F.max(F.floor(F.col("rate") + draw).cast("int")).alias("uses")))
    uses = F.greatest(F.lit(1), "uses")
    return (keyed.join(more, "row_key").withColumn("use", F.explode(F.sequence(F.lit(1), uses)))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"],
                                                     packing.TOKENIZER_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_poor_text),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", drop_repeated_text),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table. Each result is written before the next starts."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
