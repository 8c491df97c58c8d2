"""Keyed-transform jobs over the ``documents``, ``lineitem``, ``orders`` and
``customer`` tables of a folder, with their DuckDB statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.operators import transforms as tf
from logmetrics.operators.traffic import top_by_count
from logmetrics.session import use_utc
from logmetrics.sources.tables import read_table

# The default pattern of regex_matches: two nines then three digits 3-5.
DEFAULT_MATCH_PATTERN = "9{2}[3-5]{3}"


def _documents(spark, folder):
    use_utc(spark)
    return read_table(spark, folder, "documents", ["doc_id", "text"])


def _words(spark, folder) -> DataFrame:
    lines = tf.text_lines(_documents(spark, folder), "doc_id", "text")
    return tf.explode_words(lines, ["doc_id", "line_no"])


def explode_words(spark: SparkSession, folder: str) -> DataFrame:
    return _words(spark, folder)


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tf.word_counts(_words(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return top_by_count(_words(spark, folder), "word", 3)


def total_line_length(spark: SparkSession, folder: str) -> DataFrame:
    return tf.total_text_length(_documents(spark, folder), "text")


def regex_matches(spark: SparkSession, folder: str,
                  pattern: str = DEFAULT_MATCH_PATTERN) -> DataFrame:
    return tf.regex_matches(_documents(spark, folder), "doc_id", "text", pattern)


def _lineitem(spark, folder, columns):
    use_utc(spark)
    return read_table(spark, folder, "lineitem", columns)


def map_values(spark: SparkSession, folder: str) -> DataFrame:
    items = _lineitem(spark, folder, ["l_orderkey", "l_linenumber"])
    return tf.map_values(items, "doubled", F.col("l_linenumber").cast("bigint") * 2)


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    items = _lineitem(spark, folder, ["l_orderkey", "l_linenumber", "l_returnflag"])
    return tf.filter_rows(items, F.col("l_linenumber") % 2 == 0)


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    items = _lineitem(spark, folder, ["l_returnflag", "l_linenumber"])
    return tf.sum_by_key(items, "l_returnflag", "l_linenumber")


def global_sum(spark: SparkSession, folder: str) -> DataFrame:
    return tf.global_sum(_lineitem(spark, folder, ["l_linenumber"]), "l_linenumber")


def group_values(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    orders = read_table(spark, folder, "orders", ["o_custkey", "o_totalprice"])
    return tf.group_values(orders, "o_custkey", "o_totalprice", "prices")


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    orders = read_table(spark, folder, "orders", ["o_orderkey", "o_totalprice"])
    ranked = tf.sort_by_key(orders, [F.desc_nulls_last("o_totalprice"), F.asc("o_orderkey")])
    return ranked.select("rank", "o_orderkey", "o_totalprice")


def inner_join(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    customer = read_table(spark, folder, "customer", ["c_custkey", "c_name"])
    orders = read_table(spark, folder, "orders", ["o_orderkey", "o_custkey", "o_totalprice"])
    return (tf.inner_join(customer, orders, "c_custkey", "o_custkey")
            .select("c_custkey", "c_name", "o_orderkey", "o_totalprice"))


def cogroup(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    customer = read_table(spark, folder, "customer", ["c_custkey", "c_name"])
    orders = read_table(spark, folder, "orders", ["o_orderkey", "o_custkey"])
    return tf.cogroup(customer, orders, "c_custkey", "o_custkey", "c_name", "o_orderkey",
                      "custkey", "names", "orderkeys")


DOCUMENT_WORDS_SQL = r"""
WITH parts AS (SELECT doc_id, string_split(regexp_replace(text, '\n+$', ''), chr(10)) AS arr
               FROM documents WHERE text IS NOT NULL),
lines AS (SELECT doc_id, unnest(arr) AS line, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS line_no
          FROM parts),
trimmed AS (SELECT doc_id, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS w
            FROM lines WHERE NOT (line <> '' AND regexp_replace(line, ' +$', '') = '')),
words AS (SELECT doc_id, line_no, unnest(w) AS word, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos
          FROM trimmed)
"""

EXPLODE_WORDS_SQL = DOCUMENT_WORDS_SQL + "SELECT doc_id, line_no, pos, word FROM words"

WORD_COUNTS_SQL = DOCUMENT_WORDS_SQL + "SELECT word, count(*) AS n FROM words GROUP BY word"

TOP_WORDS_SQL = DOCUMENT_WORDS_SQL + """
, c AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 3"""

TOTAL_LINE_LENGTH_SQL = r"""
WITH parts AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)
SELECT CAST(sum(length(line)) AS BIGINT) AS total FROM parts"""

REGEX_MATCHES_SQL = """
WITH m AS (SELECT doc_id, regexp_extract_all(text, '9{2}[3-5]{3}') AS arr FROM documents
           WHERE text IS NOT NULL)
SELECT doc_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS match FROM m"""

MAP_VALUES_SQL = ("SELECT l_orderkey, l_linenumber, CAST(l_linenumber AS BIGINT) * 2 AS doubled "
                  "FROM lineitem")

FILTER_ROWS_SQL = ("SELECT l_orderkey, l_linenumber, l_returnflag FROM lineitem "
                   "WHERE l_linenumber % 2 = 0")

SUM_BY_KEY_SQL = ("SELECT l_returnflag, CAST(sum(l_linenumber) AS BIGINT) AS total FROM lineitem "
                  "GROUP BY l_returnflag")

GLOBAL_SUM_SQL = "SELECT CAST(sum(l_linenumber) AS BIGINT) AS total FROM lineitem"

GROUP_VALUES_SQL = """
SELECT o_custkey, coalesce(list_sort(list(o_totalprice) FILTER (WHERE o_totalprice IS NOT NULL)),
                           CAST([] AS DOUBLE[])) AS prices
FROM orders GROUP BY o_custkey"""

SORT_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS rank,
       o_orderkey, o_totalprice FROM orders"""

INNER_JOIN_SQL = """
SELECT c_custkey, c_name, o_orderkey, o_totalprice
FROM customer JOIN orders ON c_custkey = o_custkey"""

COGROUP_SQL = """
WITH k AS (SELECT c_custkey AS custkey FROM customer WHERE c_custkey IS NOT NULL
           UNION SELECT o_custkey FROM orders WHERE o_custkey IS NOT NULL)
SELECT k.custkey,
  coalesce((SELECT list_sort(list(c_name)) FROM customer c WHERE c.c_custkey = k.custkey
            AND c_name IS NOT NULL), CAST([] AS VARCHAR[])) AS names,
  coalesce((SELECT list_sort(list(o_orderkey)) FROM orders o WHERE o.o_custkey = k.custkey
            AND o_orderkey IS NOT NULL), CAST([] AS BIGINT[])) AS orderkeys
FROM k"""
