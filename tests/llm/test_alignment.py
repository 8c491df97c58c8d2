"""Token alignment against a comparison of all token pairs. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logmetrics.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_LEVEL_FILE, alignment.PIECE_FILE)]
TEXTS = [None, "", " ", "\n\n x", "plain words, plainly", "plain words, plainly", "Unbelievable tokenisation!",
         "naïve café 漢字 😀 ½²", "<|endoftext|> and </s> are text", "a▁b", "nul \x00 tab\t\ttab", "word " * 700,
         " " * 3000 + "wide", "x" * 5000, "plain", "1234567890" * 9, "can't won't"]


def token_bytes() -> tuple[list[list[tuple[int, bytes]]], ...]:
    """Ids and bytes of each text's tokens, straight from both libraries."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = alignment.byte_of_character()
    a = [[(i, bytes(letters[c] for c in first.id_to_token(i)))
          for i in first.encode(" " + t, add_special_tokens=False).ids] if t else [] for t in TEXTS]
    b = [[(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
          for i in second.encode(t) for p in [second.id_to_piece(i)]] if t else [] for t in TEXTS]
    return a, b


def by_all_pairs() -> list[tuple]:
    plain, links = [], []
    for text, a, b in zip(TEXTS, *token_bytes()):
        want = b" " + text.encode() if text else b""
        if b"".join(x for _, x in a) != want or b"".join(x for _, x in b) != want:
            a, b = [], []
        spans = []
        for side in (a, b):
            at, own = 0, []
            for i, x in side:
                own.append((i, at, at + len(x)))
                at += len(x)
            spans.append(own)
        links.append([(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e])
        common = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups, low = [], 0
        for high in common:
            groups.append("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans))
            low = high
        written = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        plain.append((len(a), len(b), len(groups), len(links[-1]), written))
    count = Counter(link for own in links for link in set(own))
    most = Counter()
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    return [(*row[:4], sum(count[link] == most[link[0]] for link in own), sum(count[link] for link in own), row[4])
            for row, own in zip(plain, links)]


@pytest.mark.parametrize("most", [alignment.SLICE_BYTES, 100])
def test_links_and_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(alignment, "SLICE_BYTES", most)
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, slice string, pair int").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in alignment.align_tokens(docs, *FILES).collect()}
    assert [found[i] for i in range(len(TEXTS))] == by_all_pairs()


def test_no_documents(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
