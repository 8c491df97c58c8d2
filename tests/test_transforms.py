"""Keyed transforms: DuckDB statements over the tables, and small hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, folder
from logmetrics.operators import transforms as tf
from logmetrics.operators.traffic import top_by_count
from logmetrics.plans import transforms as jobs

CASES = [
    (jobs.explode_words, jobs.EXPLODE_WORDS_SQL),
    (jobs.word_counts, jobs.WORD_COUNTS_SQL),
    (jobs.top_words, jobs.TOP_WORDS_SQL),
    (jobs.total_line_length, jobs.TOTAL_LINE_LENGTH_SQL),
    (jobs.regex_matches, jobs.REGEX_MATCHES_SQL),
    (jobs.map_values, jobs.MAP_VALUES_SQL),
    (jobs.filter_rows, jobs.FILTER_ROWS_SQL),
    (jobs.sum_by_key, jobs.SUM_BY_KEY_SQL),
    (jobs.global_sum, jobs.GLOBAL_SUM_SQL),
    (jobs.group_values, jobs.GROUP_VALUES_SQL),
    (jobs.sort_by_key, jobs.SORT_BY_KEY_SQL),
    (jobs.inner_join, jobs.INNER_JOIN_SQL),
    (jobs.cogroup, jobs.COGROUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    path = folder(scale)
    assert_same(job(spark, path), duck(path), sql)


def test_words_keep_inner_empty_tokens(spark):
    df = spark.createDataFrame([(1, "hello you"), (2, "hello me\nhello world\n"), (3, "a  b  "),
                                (4, "   "), (5, ""), (6, None)], "doc_id long, text string")
    words = tf.explode_words(tf.text_lines(df, "doc_id", "text"), ["doc_id", "line_no"])
    got = sorted((r.doc_id, r.line_no, r.pos, r.word) for r in words.collect())
    assert got == [(1, 0, 0, "hello"), (1, 0, 1, "you"), (2, 0, 0, "hello"), (2, 0, 1, "me"),
                   (2, 1, 0, "hello"), (2, 1, 1, "world"), (3, 0, 0, "a"), (3, 0, 1, ""),
                   (3, 0, 2, "b"), (5, 0, 0, "")]
    top = top_by_count(words.where(F.col("doc_id") <= 2), "word", 3).collect()
    assert [(r["rank"], r.word, r.n) for r in top] == [(1, "hello", 3), (2, "me", 1), (3, "world", 1)]


def test_cogroup_and_join_of_small_sides(spark):
    students = spark.createDataFrame([(1, "leo"), (2, "jack"), (3, "tom"), (2, "joe")],
                                     "id int, name string")
    scores = spark.createDataFrame([(1, 100), (2, 90), (2, 80), (4, 60)], "id int, score int")
    joined = tf.inner_join(students, scores.withColumnRenamed("id", "sid"), "id", "sid")
    assert sorted((r.id, r.name, r.score) for r in joined.collect()) == [
        (1, "leo", 100), (2, "jack", 80), (2, "jack", 90), (2, "joe", 80), (2, "joe", 90)]
    grouped = tf.cogroup(students, scores, "id", "id", "name", "score", "id", "names", "scores")
    assert sorted((r.id, r.names, r.scores) for r in grouped.collect()) == [
        (1, ["leo"], [100]), (2, ["jack", "joe"], [80, 90]), (3, ["tom"], []), (4, [], [60])]


def test_global_rank_is_a_total_order_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).cast("double").alias("price"),
                                     F.col("id").alias("key")).repartition(7)
    ranked = tf.sort_by_key(df, [F.desc("price"), F.asc("key")])
    got = [(r["rank"], r.price, r.key) for r in ranked.orderBy("rank").collect()]
    want = sorted(((p, k) for p, k in ((float(i % 97), i) for i in range(5000))),
                  key=lambda t: (-t[0], t[1]))
    assert [(p, k) for _, p, k in got] == want
    assert [r for r, _, _ in got] == list(range(1, 5001))


def test_regex_matches_non_overlapping(spark):
    df = spark.createDataFrame([(1, "99345 Scala,22298 Spark 993459934"), (2, None)],
                               "doc_id long, text string")
    got = [(r.doc_id, r.pos, r.match) for r in tf.regex_matches(df, "doc_id", "text", "9{2}[3-5]{3}")
           .orderBy("pos").collect()]
    assert got == [(1, 0, "99345"), (1, 1, "99345")]
