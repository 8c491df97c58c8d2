"""Jobs on texts against plain versions of the same rules. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logmetrics.llm import language_model, mixing, packing, quality, repeats, simhash, toxicity
from logmetrics.llm.bwt import repeated_starts

DOCS = "doc_id BIGINT, text STRING, lang STRING, words STRING, key BIGINT"
DRAW = random.Random(3)
VOCABULARY = ["".join(DRAW.choices("abcdefghij", k=DRAW.randint(2, 8))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(DRAW.choices(VOCABULARY, k=n)).capitalize() + "."


PASSAGE = prose(60)
TEXTS = [None, "", " \n\t ", "one", "Two words", prose(90), prose(5000), "ha " * 400, PASSAGE,
         prose(30) + PASSAGE + prose(30), prose(20) + "\n" + PASSAGE, "é\u0000" * 150,
         *[prose(DRAW.randint(3, 200)) for _ in range(40)]]
TEXTS += [TEXTS[5], TEXTS[5], TEXTS[6][:9000] + "changed" + TEXTS[6][9000:], TEXTS[12].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the jobs also use inside."""
    rows = [(i, t, "en", "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("many", [2, 5_000])
def test_repeated_text_goes_everywhere(docs, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY_PIECES", many)
    raw = [(t or "").encode() for t in TEXTS]
    seen = Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    want = {}
    for doc_id, t in enumerate(raw):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        spans = int(np.diff(np.concatenate([[0], gone])).clip(0).sum()) if not len(t) else int(
            gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        want[doc_id] = (len(t), int(gone.sum()), spans, bytes(np.frombuffer(t, np.uint8)[~gone]))
    found = repeats.remove_repeats(docs).collect()
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found} == want


def test_repeated_rows_and_missing_ids_keep_their_rows(spark):
    rows = [(None, PASSAGE), (7, PASSAGE), (7, PASSAGE), (7, "other")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert sorted(r["n_bytes"] - r["n_removed"] for r in found) == [0, 0, 0, 5]


def test_interval_expansion_counts_weights():
    for _ in range(100):
        length = DRAW.choice([1, 2, 4])
        texts = [bytes(DRAW.choices(b"ab\0", k=DRAW.randint(length, 12))) for _ in range(DRAW.randint(1, 5))]
        weights = [np.array([DRAW.randint(1, 2)] * (len(t) - length + 1)) for t in texts]
        total = Counter()
        for t, w in zip(texts, weights):
            for i, n in enumerate(w):
                total[t[i:i + length]] += n
        found = repeated_starts(texts, weights, length)
        assert [list(f) for f in found] == [
            [total[t[i:i + length]] > 1 for i in range(len(t) - length + 1)] for t in texts]


def test_fingerprints_and_components(docs):
    def fingerprint(text):
        words = [w.encode() for w in tokens(text)]
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42)
                  for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in TEXTS]
    root = list(range(len(prints)))
    for _ in root:
        root = [min(root[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 3)
                for i in range(len(prints))]
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, root))}


def test_base_scores_and_gain_of_the_class_model(docs):
    training = docs.where("doc_id % 5 != 1")
    counts = Counter(w for i, t in enumerate(TEXTS) if i % 5 != 1 for w in [*tokens(t), "\n"])
    total, different = sum(counts.values()), len(counts)
    found = {r["doc_id"]: r for r in language_model.language_scores(docs, training).collect()}
    assert len(found) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        own = [*tokens(t), "\n"]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (different + 1))) for w in own)
        assert found[i]["n_tokens"] == len(own) and found[i]["train_tokens"] == total
        assert found[i]["n_known"] == sum(counts[w] > 0 for w in own)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["score"] < 0


def test_all_words_but_the_rarest_get_a_class(spark, monkeypatch):
    words = [f"w{i}" for i in range(9000) for _ in range(8 if i < 700 else 3)] + ["once", "twice", "twice"]
    random.Random(4).shuffle(words)
    rows = [(i, " ".join(words[i::50])) for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    model = language_model.fit_classes(table, language_model.word_counts(table))
    assert model.table.where(F.col("kind") < model.classes).count() == 9000
    # Words that are not sent to tasks count like the others.
    scores = {r["doc_id"]: r["score"] for r in language_model.language_scores(table, table).collect()}
    monkeypatch.setattr(language_model, "SENT_WORDS", 1000)
    for r in language_model.language_scores(table, table).collect():
        assert r["score"] == pytest.approx(scores[r["doc_id"]])


def test_pieces_fill_sequences_without_gaps(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    want = {}
    for i, t in enumerate(TEXTS):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start:start + 256]
            want[i, piece] = (start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    found = packing.pack_documents(docs, path, capacity=256).collect()
    assert {(r[0], r[1]): tuple(r[2:5]) for r in found} == want
    filled: dict[int, list] = {}
    for r in found:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in filled.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(filled) <= 1.05 * sum(r["length"] for r in found) / 256 + 2


def test_quality_rules_hold_for_unseen_texts(spark):
    good = [prose(DRAW.randint(20, 150)) for _ in range(150)]
    bad = [re.sub(" ", "$$$ ", prose(DRAW.randint(20, 150))) for _ in range(150)]
    rows = [(i, t, int(i < 150)) for i, t in enumerate([*good, *bad])]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, quality INT")
    rules = quality.learn_quality(table, table.where("doc_id % 3 != 1").select("doc_id", "quality"))
    found = quality.score_quality(table, rules).join(table, "doc_id").where("doc_id % 3 = 1")
    assert found.where("predicted = quality").count() >= 0.97 * found.count()
    assert quality.good_documents(table, rules).columns == table.columns


def test_misspelt_insults_are_toxic(spark):
    insults = ["blockhead", "nitwitted", "dunderhead"]  # stand-ins for a word list
    rows = []
    for i in range(400):
        words = prose(DRAW.randint(20, 120)).split()
        if i % 2:
            for _ in range(3):
                words.insert(DRAW.randrange(len(words)), DRAW.choice(insults))
        rows.append((i, " ".join(words), i % 2))
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    model = toxicity.learn_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(table, model).join(table, "doc_id").where("doc_id >= 300")
    assert found.where("predicted = toxic").count() >= 95
    new = spark.createDataFrame([(1, prose(30) + " you blockheadd and dunderheads"), (2, prose(30)), (3, None)],
                                "doc_id BIGINT, text STRING")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(new, model).collect()}
    assert scores[1] > scores[2] and 0 <= scores[3] <= 1


def test_rates_meet_the_target_shares(spark):
    other = ["".join(DRAW.choices("uvwxyz", k=5)) for _ in range(200)]
    rows = [(i, " ".join(DRAW.choices(other if i % 4 == 0 else VOCABULARY, k=DRAW.randint(5, 80))),
             "b" if i % 4 == 0 else "a") for i in range(400)] + [(400, None, None)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, domain STRING")
    for most in (float("inf"), 1.0):
        found = mixing.mixing_rates(table, table, {"a": 1, "b": 1}, most).collect()
        tokens_of = [sum(r["rate"] * r["n_tokens"] * r["domains"][d] for r in found) for d in "ab"]
        assert tokens_of[0] == pytest.approx(tokens_of[1], rel=0.01)
        assert len(found) == 401 and all(0 <= r["rate"] <= most for r in found)


def test_a_domain_with_a_small_share_meets_it(spark):
    rows = [(i, 100, [1.0, 0.0] if i % 2 else [0.3, 0.7]) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, n_tokens BIGINT, posteriors ARRAY<DOUBLE>")
    found = mixing.fit_rates(table, ["a", "b"], {"a": 0.9995, "b": 0.0005}).collect()
    small, whole = (sum(r["rate"] * r["n_tokens"] * p for r in found for p in r["posteriors"][k:]) for k in (1, 0))
    assert small / whole == pytest.approx(0.0005, rel=0.001)


def test_targets_that_cannot_be_met_are_reported(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_STEPS", 3)
    table = spark.createDataFrame([(1, 100, [0.5, 0.5])], "doc_id BIGINT, n_tokens BIGINT, posteriors ARRAY<DOUBLE>")
    with pytest.warns(UserWarning, match="miss the wanted tokens"):
        mixing.fit_rates(table, ["a", "b"], {"a": 0.9, "b": 0.1})


def test_copies_count_once_in_the_labelled_sample(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(mixing, "trigram_shares", lambda t, own=mixing.trigram_shares: seen.append(len(t)) or own(t))
    rows = [(VOCABULARY[0], "a")] * 3000 + [(w, "b") for w in VOCABULARY[1:]]
    mixing.fit_domains(spark.createDataFrame(rows, "text STRING, domain STRING"), rows=1000, rounds=1)
    assert sum(seen) == len(set(VOCABULARY))


def test_empty_tables_give_no_rows(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    for found in (repeats.remove_repeats(none), simhash.near_duplicates(none),
                  language_model.language_scores(none, none), packing.pack_documents(none, path),
                  quality.score_quality(none, quality.learn_quality(none, labels)),
                  toxicity.score_toxicity(none, toxicity.learn_toxicity(none, labels)),
                  mixing.mixing_rates(none, none.withColumn("domain", F.lit("a")), {"a": 1})):
        assert found.count() == 0


def test_kept_text_is_whole_characters(spark):
    text = "é" * 300
    table = spark.createDataFrame([(1, "a" + text, 301), (2, text + "b", 301)], "doc_id BIGINT, text STRING, n_chars BIGINT")
    found = repeats.without_repeats(table).orderBy("doc_id").collect()
    assert [(r["text"], r["n_chars"]) for r in found] == [("a", 1), ("b", 1)]
    assert hashlib.sha256(b"a").hexdigest()
