"""Shared-shingle groups against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from logmetrics.llm import minhash

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdefgh", k=5)) for _ in range(400)]


def changed(text: str, times: int) -> str:
    words = text.split()
    for at in DRAW.sample(range(len(words)), times):
        words[at] = DRAW.choice(WORDS)
    return " ".join(words)


def odd_texts() -> list[str | None]:
    base, long = " ".join(DRAW.choices(WORDS, k=100)), " ".join(DRAW.choices(WORDS, k=9000))
    chain = [" ".join(DRAW.choices(WORDS, k=60))]
    while len(chain) < 30:  # each is near the one before, the ends are far apart
        chain.append(changed(chain[-1], 3))
    short = [" ".join(DRAW.choices("ab c d é".split(), k=DRAW.randint(1, 9))) for _ in range(60)]
    return [None, "", " \t\n", "One", "one", "two words", "Two  WORDS\n", base, base, base.upper(), long, changed(long, 500),
            changed(long, 2500), *chain, *short, *(changed(base, DRAW.randint(0, 12)) for _ in range(150))]


def by_all_pairs(texts: list[str | None], wide: int) -> list[tuple]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        n = min(wide, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


@pytest.mark.parametrize("wide, block", [(2, minhash.BLOCK_SHINGLES), (2, 2000), (3, 2000)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, wide, block):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, set int, key string").repartition(7)
    assert sorted(map(tuple, minhash.shared_shingle_groups(docs, wide).collect())) == by_all_pairs(texts, wide)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "alone"), (7, None), (7, None)]
    found = minhash.shared_shingle_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 3, 4, False)] * 2 + [(4, 3, 4, True)] * 2 + [(None, 1, None, True)] + [(7, 0, 7, True)] * 2, key=str)
    assert minhash.shared_shingle_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_estimates_are_corrected_for_chance():
    hashes = np.sort(np.random.default_rng(1).integers(0, 1 << 63, (400, 3000), np.uint64) * np.uint64(2), axis=1)
    sizes = np.full(200, 3000)
    packed = [minhash.sketches(sizes, part.ravel()) for part in (hashes[:200], hashes[200:])]
    equal = (packed[0] == packed[1]).mean()
    assert equal == pytest.approx(minhash.equal_by_chance(sizes[:1], sizes[:1])[0], abs=2e-4)
    assert minhash.estimated(packed[0], sizes, packed[1], sizes).mean() == pytest.approx(0, abs=2e-4)
    assert minhash.estimated(packed[0], sizes, packed[0], sizes).min() == 1
