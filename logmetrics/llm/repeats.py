"""Remove text that is repeated anywhere in a corpus, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts at some
other place. Equal strings are found with Burrows-Wheeler transforms of bounded
size. To bring equal strings together, each string is filed under the smallest
hash of the short grams in it, its anchor; neighbouring strings with the same
anchor form one piece of text. Then:

1. Anchors that occur once are dropped: no string filed there is repeated.
2. Of equal pieces, one is cut from its document; it counts for all of them.
3. All pieces of an anchor meet in one transform, whose expansion to prefixes of
   ``length`` bytes tells which strings occur at more than one place. Pieces that
   have their anchor to themselves are cut together with their neighbours, which
   saves the text they share.
4. The result goes back to every copy of each piece.

An anchor with very many different pieces (a short phrase that much of a corpus
shares) is not one task's work: its strings are counted by hash instead, which
Spark can spread and aggregate in part before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.bwt import repeated_starts
from logmetrics.llm.common import ranges, settled, text_slices
from logmetrics.sources.tables import read_table

LENGTH = 200
GRAM = 48
# Text of one transform, and text handled at once when anchors are sought.
BLOCK_BYTES = 1_500_000
ANCHOR_SLICE = 2 << 20
# Neighbouring pieces that are cut as one text, at most.
STRETCH_BYTES = 64 << 10
# Different pieces above which an anchor's strings are counted by hash: about as
# many as fill a transform.
MANY_PIECES = 5_000

# Odd multipliers and per-byte values of the gram hash, from a fixed seed.
DRAWN = np.random.default_rng(7).integers(0, 1 << 63, 320, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES, FACTORS = DRAWN[:256], DRAWN[256:]


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each place, built from halves."""
    powers, h, k, level = [], BYTE_VALUES[data], 1, 0
    while k <= size:
        if size & k:
            powers.append((k, h))
        h = h[:max(0, len(h) - k)] * FACTORS[level] + h[k:]
        k, level = 2 * k, level + 1
    (offset, out), *rest = powers[::-1]
    for k, h in rest:
        n = max(0, len(h) - offset)
        out = out[:n] * FACTORS[-1] + h[offset:offset + n]
        offset += k
    out = (out ^ (out >> np.uint64(31))) * FACTORS[-2]
    return out ^ (out >> np.uint64(29))


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place."""
    k = 1
    while 2 * k <= width:
        values, k = np.minimum(values[:-k], values[k:]), 2 * k
    rest = width - k
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchored_pieces(data: np.ndarray, sizes: np.ndarray, length: int,
                    gram: int) -> tuple[np.ndarray, ...]:
    """Pieces of texts that lie in a row in ``data``.

    For each piece: its anchor's hash, its text's number, and the first and the
    number of the strings in it. The strings of all pieces are those of all texts.
    """
    counts = np.maximum(sizes - length + 1, 0)
    if not counts.any():
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    starts = ranges(np.cumsum(sizes) - sizes, counts)
    owner = np.repeat(np.arange(len(sizes)), counts)
    hashes = gram_hashes(data, gram)
    # The low bits hold the place, so that equal grams rank from left to right.
    low = np.uint64((1 << 32) - 1)
    least = window_least((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64),
                         length - gram + 1)
    anchor = (least[starts] & low).astype(np.int64)
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])
    cuts = np.flatnonzero(new)
    return hashes[anchor[cuts]], owner[cuts], starts[cuts], np.diff(np.append(cuts, len(starts)))


def raw_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's number of bytes."""
    parts = texts.cast(pa.binary()).to_pylist()
    return b"".join(parts), np.fromiter(map(len, parts), np.int64, len(parts))


def anchors(texts: DataFrame, length: int, gram: int, keys_only: bool) -> DataFrame:
    """Every piece's anchor and, unless only keys are asked for, its content and place.

    ``span`` packs the first string's place and, in the low 8 bits, their number.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in text_slices(batches, most=ANCHOR_SLICE):
            data, sizes = raw_bytes(batch.column("text"))
            key, owner, start, n = anchored_pieces(
                np.frombuffer(data, np.uint8), sizes, length, gram)
            columns = [pa.array(key.view(np.int64))]
            if not keys_only:
                piece = np.array([digest(data[a:b]) for a, b in zip(
                    start.tolist(), (start + n + length - 1).tolist())], np.uint64)
                first = (np.cumsum(sizes) - sizes)[owner]
                columns += [pa.array(piece.view(np.int64)),
                            batch.column("doc").take(pa.array(owner)),
                            pa.array((start - first << 8) + n)]
            yield pa.RecordBatch.from_arrays(
                columns, ["key", "piece", "doc", "span"][:len(columns)])

    return texts.mapInArrow(find, "key long" if keys_only else
                            "key long, piece long, doc long, span long")


def cut_strings(wanted: DataFrame, length: int) -> DataFrame:
    """A hash of each string in the pieces of crowded anchors."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, pieces in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                    batch.column("pieces").to_pylist()):
                for p in (p for p in pieces if p["many"]):
                    start = p["span"] >> 8
                    rows += [(p["key"], p["piece"], p["weight"], i,
                              signed_hash(text[start + i:start + i + length]))
                             for i in range(p["span"] & 255)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 5)],
                ["key", "piece", "weight", "first", "string"])

    return wanted.mapInArrow(cut, "key long, piece long, weight long, first long, string long")


def cut_stretches(wanted: DataFrame, length: int) -> DataFrame:
    """The text of all other pieces, with each piece's key, id, weight and strings.

    ``key`` is the anchor that must meet its like. Neighbours whose anchors occur
    in no other piece form one text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows: list[tuple[int, bytes, list[int], list[int], list[int], list[int]]] = []
            for text, pieces in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                    batch.column("pieces").to_pylist()):
                first = end = -1
                pieces = [p for p in pieces if not p["many"]]
                for p in sorted(pieces, key=lambda p: p["span"]):
                    start, n = p["span"] >> 8, p["span"] & 255
                    if not p["alone"] or start != end or start - first > STRETCH_BYTES:
                        first = start
                        rows.append((p["key"], b"", [], [], [], []))
                    own = rows[-1]
                    for column, value in zip(own[2:], (p["key"], p["piece"], p["weight"], n)):
                        column.append(value)
                    rows[-1] = (own[0], text[first:start + n + length - 1], *own[2:])
                    end = start + n if p["alone"] else -1
            kinds = [pa.int64(), pa.binary(), *[pa.list_(pa.int64())] * 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                ["key", "text", "keys", "pieces", "weights", "counts"])

    return wanted.mapInArrow(cut, "key long, text binary, keys array<long>, pieces array<long>, "
                                  "weights array<long>, counts array<long>")


def signed_hash(value: bytes) -> int:
    found = xxhash.xxh3_64_intdigest(value)
    return found - (1 << 64) if found >> 63 else found


def repeated_runs(stretches: DataFrame, length: int) -> DataFrame:
    """Runs of repeated strings in each piece: the first string's place and their number.

    Texts come sorted by key; a transform takes as many whole keys as fit.
    """
    def compared(rows: list[tuple]) -> pa.RecordBatch:
        weights = [np.repeat(row[4], row[5]) for row in rows]
        out = []
        for row, found in zip(rows, repeated_starts([row[1] for row in rows], weights, length)):
            first = 0
            for key, piece, n in zip(row[2], row[3], row[5]):
                own = found[first:first + n]
                first += n
                if own.all():
                    out.append((key, piece, 0, n))
                    continue
                edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]])))
                out += [(key, piece, int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * 4)],
            ["key", "piece", "first", "n"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= BLOCK_BYTES and row[0] != held[-1][0]:
                    yield compared(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[1])
        if held:
            yield compared(held)

    return (stretches.repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "key long, piece long, first long, n long"))


def with_own_key(docs: DataFrame) -> DataFrame:
    """doc (a key of the row's text), doc_id, text and, if there is one, ``row``.

    The key is doc_id itself unless ids are missing or repeated.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       *(c for c in docs.columns if c == "row"))
    plain = rows.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()
    doc = F.coalesce("doc_id", F.lit(0)) if plain else F.xxhash64("doc_id", "text")
    return rows.select(doc.alias("doc"), "*")


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of each document.

    ``docs`` has doc_id and text; of other columns only ``row`` is passed on. A
    null text counts as empty; a text shorter than ``length`` bytes is kept whole.
    Repeated rows are repeated text like any other, and each of them keeps its row.
    """
    texts = with_own_key(docs)
    shared = settled(anchors(texts, length, gram, True).groupBy("key")
                     .agg(F.count(F.lit(1)).alias("total")).where("total > 1"))
    found = settled(anchors(texts, length, gram, False).join(shared, "key"))
    pieces = found.groupBy("key", "piece").agg(
        F.count(F.lit(1)).alias("weight"), F.max("total").alias("total"),
        F.min(F.struct("doc", "span")).alias("at"))
    crowded = pieces.groupBy("key").count().where(F.col("count") > MANY_PIECES)
    pieces = pieces.join(crowded, "key", "left").select(F.col("at.doc").alias("doc"), F.struct(
        "key", "piece", "weight", "at.span", F.col("count").isNotNull().alias("many"),
        (F.col("weight") == F.col("total")).alias("alone")).alias("p"))
    wanted = texts.join(pieces.groupBy("doc").agg(F.collect_list("p").alias("pieces")), "doc")
    # The same columns as in the last join, so that Spark shuffles the texts once.
    wanted = wanted.drop("doc")
    strings = cut_strings(wanted, length)
    twice = strings.groupBy("key", "string").agg(F.sum("weight").alias("n")).where("n > 1")
    runs = repeated_runs(cut_stretches(wanted, length), length).unionByName(
        strings.join(twice.select("key", "string"), ["key", "string"])
        .select("key", "piece", "first", F.lit(1).cast("long").alias("n")))
    start = F.shiftright("span", 8) + F.col("first")
    spans = found.join(runs, ["key", "piece"]).groupBy("doc").agg(F.collect_list(
        F.struct(start.alias("a"), (start + F.col("n") + (length - 1)).alias("b"))).alias("spans"))

    carried = [c for c in texts.columns if c == "row"]
    kinds = [f", row {texts.schema[c].dataType.simpleString()}" for c in carried]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, own in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                 batch.column("spans")):
                if not own.is_valid:
                    rows.append((len(text), 0, 0, text))
                    continue
                a, b = (x.to_numpy() for x in own.values.flatten())
                change = np.bincount(a, minlength=len(text) + 1) - np.bincount(
                    b, minlength=len(text) + 1)
                gone = np.cumsum(change)[:-1] > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((len(text), int(gone.sum()), spans, kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(batch.column(c) for c in carried), *(pa.array(x, t) for x, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", *carried, "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "doc", "left").drop("doc").mapInArrow(
        remove, "".join(["doc_id long", *kinds, ", n_bytes long, n_removed long, n_spans long, "
                         "kept binary"]))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated text taken out of ``text``, and ``n_chars`` to match.

    Characters that were cut in part go whole. A document may end up empty.
    """
    rest = [c for c in docs.columns if c != "text"]
    left = remove_repeats(docs.select("doc_id", "text", F.struct(*rest).alias("row")), length)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [kept.decode("utf-8", "ignore") for kept in batch.column("kept").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())],
                                             ["row", "text"])

    found = left.select("row", "kept").mapInArrow(
        decode, f"row {left.schema['row'].dataType.simpleString()}, text string")
    return found.select("row.*", "text").withColumns(
        {"n_chars": F.length("text").cast("long")} if "n_chars" in rest else {}).select(*docs.columns)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without text of 200 bytes or more seen elsewhere."""
    left = remove_repeats(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
