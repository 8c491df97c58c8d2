"""Keyed transforms: words, counts, top-k, maps, filters, sums, joins and cogroup.

These are the general-purpose building blocks the log jobs use, offered on
any DataFrame. Everything is a built-in expression or aggregate, so grouping
combines map-side and texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmetrics.functions.ordering import with_global_rank


def text_lines(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line of ``text``: trailing newlines dropped, split on ``\\n``."""
    body = F.regexp_replace(F.col(text), r"\n+\z", "")
    return (df.where(F.col(text).isNotNull())
            .select(key, F.posexplode(F.split(body, "\n", -1)).alias("line_no", "line"))
            .withColumn("line_no", F.col("line_no").cast("int")))


def explode_words(lines: DataFrame, keys: list[str], line: str = "line") -> DataFrame:
    """Space-separated words with their 0-based place in the line.

    Trailing spaces are removed; a line of only spaces has no words, an empty
    line one empty word. Case, punctuation and Unicode stay as written.
    """
    trimmed = F.regexp_replace(F.col(line), r" +\z", "")
    only_spaces = (F.col(line) != "") & (trimmed == "")
    return (lines.where(~only_spaces)
            .select(*keys, F.posexplode(F.split(trimmed, " ", -1)).alias("pos", "word"))
            .withColumn("pos", F.col("pos").cast("int")))


def word_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def total_text_length(df: DataFrame, text: str) -> DataFrame:
    """Total length in code points of all lines of ``text``, without ``\\n``.

    Counting the text without its newlines equals summing the lines, so no
    line rows are materialised.
    """
    return df.agg(F.sum(F.length(F.replace(F.col(text), F.lit("\n"), F.lit(""))))
                  .cast("bigint").alias("total"))


def regex_matches(df: DataFrame, key: str, text: str, pattern: str) -> DataFrame:
    """Each non-overlapping, non-empty match of ``pattern`` with its order in the text."""
    found = F.filter(F.regexp_extract_all(F.col(text), F.lit(pattern), 0), lambda m: m != "")
    return (df.where(F.col(text).isNotNull())
            .select(key, F.posexplode(found).alias("pos", "match"))
            .withColumn("pos", F.col("pos").cast("int")))


def map_values(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """One output per input row with ``expression`` added as ``name``."""
    return df.withColumn(name, expression)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true (null fails)."""
    return df.where(predicate)


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def group_values(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """All non-null values per key, ascending, duplicates kept.

    The whole group becomes one array value, as the operator defines; lists are
    built map-side first and merged after the shuffle.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))


def global_sum(df: DataFrame, value: str, name: str = "total") -> DataFrame:
    return df.agg(F.sum(F.col(value).cast("bigint")).alias(name))


def sort_by_key(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row in ``order`` with its 1-based position (see ``with_global_rank``)."""
    return with_global_rank(df, order, rank_col)


def inner_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Many-to-many equi-join; null keys never match.

    Spark picks the strategy from sizes at run time; adaptive execution splits
    a skewed key's partition across tasks.
    """
    return left.join(right, left[left_key] == right[right_key], "inner")


def cogroup(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
            left_value: str, right_value: str, key: str,
            left_name: str, right_name: str) -> DataFrame:
    """Per key on either side, the sorted values of each side (empty, not null).

    Both sides are tagged and unioned, so one shuffle groups them together.
    """
    tagged = (left.select(F.col(left_key).alias(key), F.col(left_value).alias("_l"),
                          F.lit(None).cast(right.schema[right_value].dataType).alias("_r"))
              .unionByName(right.select(F.col(right_key).alias(key),
                                        F.lit(None).cast(left.schema[left_value].dataType).alias("_l"),
                                        F.col(right_value).alias("_r"))))
    return (tagged.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sort_array(F.collect_list("_l")).alias(left_name),
                 F.sort_array(F.collect_list("_r")).alias(right_name)))
