"""Vector searches against brute force, and main text of made-up pages."""

from __future__ import annotations

import numpy as np
import pytest

from logmetrics.llm import page_text, vectors


@pytest.fixture(scope="module")
def table(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(1500, 12)).astype(np.float32)
    x[700:720] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(None, x[0].tolist()), (9001, None), (9002, [None] * 12), (9003, [float("nan")] * 12), (9004, [1.0]), (9005, [])]
    return x, vectors.usable_vectors(spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<FLOAT>"))


def test_exact_products_with_ties(table, monkeypatch):
    from pyspark.sql import functions as F
    monkeypatch.setattr(vectors, "VECTOR_BLOCK", 400)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 6)
    x, usable = table
    rows = usable.withColumn("vector", F.transform("vector", lambda v: F.floor(v * 64).cast("double")))
    whole = np.floor(64 * x.astype(float))
    want = set()
    for q in range(0, 1500, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        want |= {(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(order)}
    found = vectors.top_products(rows.where("vec_id % 100 = 0"), rows).collect()
    assert set(map(tuple, found)) == want


@pytest.mark.parametrize("block", [7, vectors.QUERY_BLOCK])
def test_index_recall(table, monkeypatch, block):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", block)
    x, usable = table
    found = vectors.nearest_vectors(usable.where("vec_id % 50 = 0"), usable).collect()
    hits = 0
    for q in range(0, 1500, 50):
        distance = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        own = [r for r in found if r["query_id"] == q]
        hits += len({r["vec_id"] for r in own} & set(best))
        assert all(r["score"] == pytest.approx(distance[r["vec_id"]]) for r in own)
    assert hits >= 0.9 * 300


def test_small_tables_are_searched_whole(table):
    x, usable = table
    few = usable.where("vec_id < 16")
    found = vectors.nearest_vectors(few, few).collect()
    for q in range(16):
        distance = ((x[:16].astype(float) - x[q]) ** 2).sum(axis=1)
        best = [i for i in np.argsort(distance) if i != q][:10]
        assert {r["vec_id"] for r in found if r["query_id"] == q} == set(best)


def test_no_vectors(table):
    _, usable = table
    none = usable.limit(0)
    assert vectors.top_products(none, none).count() == vectors.nearest_vectors(none, none).count() == 0


def test_main_text(spark):
    words = "some words of a longer paragraph, which goes on for a while. " * 6
    page = (f"<html><head><title>no</title></head><body><nav class=menu><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav>"
            f"<div class='ad'>Buy now.</div><article><h1>Fish &amp; chips</h1><p><b>{words}<br><p>Second\n  one.</article>"
            f"<section id=comments><article class=comment><p>First!</p></article></section><footer>Imprint</footer>")
    rows = [(1, "u", page), (2, None, None), (3, "u", "")]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()
    text = "\n".join(["Fish & chips", " ".join(words.split()), "Second one."])
    assert {r["page_id"]: (r["text"], r["n_chars"]) for r in found} == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize("start, texts", [("<body>", ["Text"]), ("", ["Text"]), ("Hello", ["Hello", "Text"])])
def test_a_head_may_lack_its_end_tag(start, texts):
    page = page_text.read_page(f"<html><head><meta charset=utf-8><title>no</title><style>p {{}}</style>{start}<p>Text</p>")
    assert [data for _, _, data in page.pieces] == texts
