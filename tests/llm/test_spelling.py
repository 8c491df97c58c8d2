"""Spelling variants against a comparison of all pairs of words. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from logmetrics.llm.spelling import frequent_words, spelling_variants

DRAW = random.Random(11)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def by_all_pairs(uses: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in uses if one_edit(w, v)] for w in uses}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-uses[v], v), default=None)
        form[w] = best if best is not None and uses[best] >= 2 * uses[w] else None
    rows = set()
    for w in uses:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, uses[w], len(near[w]), uses.get(form[w])))
    return rows


def dense_words() -> dict[str, int]:
    """Words over three letters, so that many are near, and a few very long ones."""
    found = {"".join(DRAW.choices("abé", k=DRAW.randint(5, 9))) for _ in range(1500)}
    long = "".join(DRAW.choices("abcdef", k=20_000))
    found |= {"a" * n for n in range(5, 40)} | {long, long[:9_000] + long[9_001:], long[:-1], "z" + long[1:],
                                                 long[:15_000] + "z" + long[15_001:], long[::-1]}
    return {w: DRAW.choice([1, 2, 3, 5, 9, 20, 41, 100]) for w in sorted(found)}


def test_near_words_and_forms_equal_a_comparison_of_all_pairs(spark):
    uses = dense_words()
    words = spark.createDataFrame([*uses.items(), (None, 4)], "word string, n long").repartition(5)
    assert {tuple(r) for r in spelling_variants(words).collect()} == by_all_pairs(uses)


@pytest.mark.parametrize("rows", [[], [("alone", 3)], [("twice", 3), ("twice", 4)]])
def test_few_words(spark, rows):
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert [tuple(r) for r in found] == [(w, None, w, sum(n for _, n in rows), 0, None) for w, _ in rows[:1]]


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "12 ab", "Éclair ÉCLAIR naïve_naïve", "words Words WORDS " * 40, "x" * 500 + " words",
             "don't–stop" * 20]
    docs = spark.createDataFrame([(None if i == 4 else i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n int")
    want = Counter(run for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")
                   for run in [re.sub("[A-Z]", lambda m: m[0].lower(), run)] if len(run) >= 5)
    assert dict(frequent_words(docs, fewest=1, most=50).collect()) == want
