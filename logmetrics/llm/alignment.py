"""Align the tokens of two tokenizers, and tell which token pairs a corpus often aligns.

Two tokens of a text are linked if their bytes overlap. Each token's start finds the
token of the other tokenizer that covers it, in a join on the nearest start before;
both directions together give every overlap. Where tokens of both sides end at the
same byte, they close a group: the smallest stretch that both cut out whole.

How usual a link is, the number of documents that hold it, takes the whole corpus. So
texts are handled in slices of bounded size, each written as one row with its different
links. Spark adds up the counts of all slices, and each slice gets back those of its own
links. A link that every document holds is thus one row of each slice.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import id_and_text, stored, text_slices
from logmetrics.sources.tables import read_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 2 << 20
# How byte-level vocabularies split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The faster library cannot split texts with far longer runs of white space.
LONG_GAP = re.compile(r"\s{1000}")

ALIGNED = ("slice long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
           "n_links array<long>, groups array<string>, pair array<int>, docs array<int>, "
           "held array<int>, place array<int>, times array<int>")


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow in order from 256.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Side:
    """A tokenizer: its token ids for a text, and the bytes of each id."""

    encode: object
    pieces: pa.Array

    def __post_init__(self) -> None:
        self.sizes = pc.binary_length(self.pieces).to_numpy().astype(np.int64)
        # Each id as text with each of the marks that can follow it.
        self.named = {mark: pa.array([f"{i}{mark}" for i in range(len(self.pieces))]) for mark in ",|;"}


@cache
def byte_level(path: str) -> Side:
    """Byte-level tokenizer from a tokenizers file. A space goes before each text."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["id"] for token in content["added_tokens"]}
    letters = byte_of_character()
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
    fast = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    patient = Tokenizer.from_file(path)
    patient.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if LONG_GAP.search(text):
            return patient.encode(" " + text, add_special_tokens=False).ids
        return fast.encode_ordinary(" " + text)

    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return Side(encode, pa.array(pieces, pa.binary()))


@cache
def piece_level(path: str) -> Side:
    """Sentence-piece tokenizer with bytes for unknown characters."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
              else p.replace("▁", " ").encode() for i in range(len(model)) for p in [model.id_to_piece(i)]]
    return Side(lambda text: model.encode(text, num_threads=1), pa.array(pieces, pa.binary()))


def joined(texts: pa.Array) -> np.ndarray:
    """The bytes of a fresh array of texts in a row."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:offsets[len(texts)]]


def encoded(side: Side, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts, their number in each text, and the bytes that they stand for."""
    found = [side.encode(text) if text else [] for text in texts]
    counts = np.array([len(ids) for ids in found], np.int64)
    ids = np.concatenate([np.zeros(0, np.int64), *(np.array(ids, np.int64) for ids in found)])
    return ids, counts, joined(side.pieces.take(pa.array(ids)))


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of overlapping tokens, from frames of doc, start and the place."""
    first = pd.merge_asof(a, b, on="start", by="doc")
    second = pd.merge_asof(b, a, on="start", by="doc")
    at_a, at_b = second["a"].to_numpy(), second["b"].to_numpy()
    # Tokens that start together are in both directions.
    apart = a["start"].to_numpy()[at_a] != b["start"].to_numpy()[at_b]
    return (np.concatenate([first["a"].to_numpy(), at_a[apart]]),
            np.concatenate([first["b"].to_numpy(), at_b[apart]]))


def aligned(texts: list[str], a: Side, b: Side) -> dict[str, np.ndarray | list]:
    """Token counts, groups and links of some texts.

    pair holds the different links (id of a times the size of b's vocabulary, plus id
    of b), docs the number of texts with each. held tells how many of them each text
    has; place (in pair) and times describe those, text by text.
    """
    n = len(texts)
    ids_a, n_a, bytes_a = encoded(a, texts)
    ids_b, n_b, bytes_b = encoded(b, texts)
    doc_a, doc_b = np.repeat(np.arange(n), n_a), np.repeat(np.arange(n), n_b)
    total_a = np.bincount(doc_a, a.sizes[ids_a], n).astype(np.int64)
    total_b = np.bincount(doc_b, b.sizes[ids_b], n).astype(np.int64)
    want = [b" " + text.encode() if text else b"" for text in texts]
    sizes = np.array([len(text) for text in want], np.int64)
    whole = np.frombuffer(b"".join(want), np.uint8)
    if not all(np.array_equal(x, y) for x, y in ((total_a, sizes), (total_b, sizes), (bytes_a, whole), (bytes_b, whole))):
        end_a, end_b = np.cumsum(total_a), np.cumsum(total_b)
        same = [bytes_a[ea - ta:ea].tobytes() == text == bytes_b[eb - tb:eb].tobytes() for text, ea, ta, eb, tb
                in zip(want, end_a, total_a, end_b, total_b)]
        return aligned([text if ok else "" for text, ok in zip(texts, same)], a, b)

    end_a, end_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    common = np.intersect1d(end_a, end_b, assume_unique=True)
    group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
    n_groups = np.bincount(np.searchsorted(np.cumsum(sizes), common), minlength=n)

    at_a, at_b = overlaps(
        pd.DataFrame({"doc": doc_a, "start": end_a - a.sizes[ids_a], "a": np.arange(len(ids_a))}),
        pd.DataFrame({"doc": doc_b, "start": end_b - b.sizes[ids_b], "b": np.arange(len(ids_b))}))
    pair, place = np.unique(ids_a[at_a] * len(b.pieces) + ids_b[at_b], return_inverse=True)
    owner = doc_a[at_a]
    keys, times = np.unique(owner * max(1, len(pair)) + place, return_counts=True)
    held_by, place = np.divmod(keys, max(1, len(pair)))
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.bincount(owner, minlength=n),
            "groups": written_groups(a, b, ids_a, ids_b, group_a, group_b, n_a, n_b),
            "pair": pair, "docs": np.bincount(place, minlength=len(pair)),
            "held": np.bincount(held_by, minlength=n), "place": place, "times": times}


def written_groups(a: Side, b: Side, ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray,
                   group_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``. Empty without tokens."""
    # The ids in written order: those of a group's first side, then those of its second.
    put_a = np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)
    put_b = np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, side="right")
    names, first = pa.chunked_array([s.named[mark] for s in (a, b) for mark in ",|;"]).combine_chunks(), len(a.pieces)
    chosen = np.zeros(len(ids_a) + len(ids_b), np.int64)
    last_a, last_b = (np.append(g[1:] != g[:-1], True) if len(g) else np.zeros(0, bool) for g in (group_a, group_b))
    chosen[put_a] = ids_a + first * last_a
    chosen[put_b] = 3 * first + ids_b + 2 * len(b.pieces) * last_b
    written = names.take(pa.array(chosen))
    offsets = np.frombuffer(written.buffers()[1], np.int32)[:len(written) + 1]
    ends = np.cumsum(n_a + n_b)
    text = joined(written)
    # The mark after a text's last group does not count.
    return [hashlib.sha256(text[offsets[end - n]:offsets[end] - 1]).hexdigest() if n else ""
            for end, n in zip(ends.tolist(), (n_a + n_b).tolist())]


def sliced_alignments(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row of ``ALIGNED`` for each slice of the texts."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(path_a), piece_level(path_b)
        kinds = pa.schema([(name, pa.list_(pa.string() if name == "groups" else pa.int64() if i < 6 else pa.int32()))
                           for i, name in enumerate(f.split()[0] for f in ALIGNED.split(", ")[1:])])
        for number, batch in enumerate(text_slices(batches, most=SLICE_BYTES)):
            found = aligned(batch.column("text").to_pylist(), a, b) | {"doc_id": batch.column("doc_id")}
            columns = [pa.ListArray.from_arrays(pa.array([0, len(found[f.name])], pa.int32()),
                                                pa.array(found[f.name], f.type.value_type)) for f in kinds]
            yield pa.RecordBatch.from_arrays(
                [pa.array([(TaskContext.get().partitionId() << 32) + number]), *columns], ["slice", *kinds.names])

    return id_and_text(docs).mapInArrow(align, ALIGNED)


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How two tokenizers cut each text, and how usual its links are in all of ``docs``.

    ``path_a`` names a byte-level tokenizer's file, ``path_b`` a sentence-piece model.
    Per row of ``docs``: doc_id; n_a, n_b tokens; n_groups; n_links; n_best, links
    that no other link of the same first token beats in documents; count_sum, the
    documents that hold each link, summed over the links; groups_sha256. Texts that are
    null, empty or not rendered byte for byte by both tokenizers have no tokens: zeros
    and an empty string. Other columns are ignored; repeated rows count as documents.
    """
    size_b = len(piece_level(path_b).pieces)
    slices = stored(sliced_alignments(docs, path_a, path_b), "alignments")
    links = slices.select("slice", F.posexplode(F.arrays_zip("pair", "docs")).alias("at", "link")).select(
        "slice", "at", "link.pair", "link.docs")
    counts = stored(links.groupBy("pair").agg(F.sum("docs").alias("count")), "links")
    first = F.floor(F.col("pair") / size_b).cast("int")
    # At most one row for each token of the first vocabulary.
    best = counts.groupBy(first.alias("a")).agg(F.max("count").alias("most"))
    counts = counts.withColumn("a", first).join(F.broadcast(best), "a").select(
        "pair", "count", (F.col("count") == F.col("most")).alias("is_best"))
    known = links.select("slice", "at", "pair").join(counts, "pair").groupBy("slice").agg(
        F.sort_array(F.collect_list(F.struct("at", "count", "is_best"))).alias("known")).select(
        "slice", "known.count", "known.is_best")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
        for batch in batches:
            for row in range(batch.num_rows):
                own = {name: batch.column(name)[row].values for name in batch.schema.names if name != "slice"}
                held = own["held"].to_numpy()
                owner, place, times = np.repeat(np.arange(len(held)), held), own["place"].to_numpy(), own["times"].to_numpy()
                count, is_best = ([] if own[name] is None else own[name].to_numpy(zero_copy_only=False)
                                  for name in ("count", "is_best"))
                sums = [np.zeros(len(held), np.int64) for _ in range(2)]
                if len(count):
                    np.add.at(sums[0], owner, times * is_best[place])
                    np.add.at(sums[1], owner, times * count[place])
                yield pa.RecordBatch.from_arrays(
                    [*(own[name] for name in names[:5]), *map(pa.array, sums), own["groups"]],
                    [*names[:5], "n_best", "count_sum", "groups_sha256"])

    return slices.drop("pair", "docs").join(known, "slice", "left").mapInArrow(
        weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
               "groups_sha256 string")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the byte-level and the sentence-piece tokens of every document."""
    files = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, folder, "documents", ["doc_id", "text"]),
                        os.path.join(files, BYTE_LEVEL_FILE), os.path.join(files, PIECE_FILE))
