"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

DRAW = random.Random(5)
WORDS = {lang: ["".join(DRAW.choices(letters, k=5)) for _ in range(100)]
         for lang, letters in {"en": "abcde", "de": "fghij", "fr": "klmno", "es": "pqrst", "it": "uvwxy"}.items()}


def prose(lang: str, n: int = 60) -> str:
    return " ".join(DRAW.choices(WORDS[lang], k=n))


def test_one_row_stays_of_repeated_rows_and_missing_ids(spark):
    a, b, c, d = (prose("en") for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (4, c), (3, c), (None, c), (3, d)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert Counter(map(tuple, found)) == Counter([(1, a), (None, b), (3, c), (3, d)])


def test_a_scarce_language_is_repeated_and_no_document_lost(spark):
    sizes = {"en": 230, "de": 60, "fr": 60, "es": 10, "it": 20}
    rows = [(i, prose(lang), lang) for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    found = corpus_pipeline.mix_languages(spark, table, "").collect()
    assert {tuple(r) for r in found} == set(rows)
    uses = Counter(r["lang"] for r in found)
    assert uses["es"] > 30 and uses["it"] < 30 and uses["en"] < 250
