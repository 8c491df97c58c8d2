"""Small helpers shared by the jobs of this package."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmetrics.session import checkpoint_root, job_folder

# Text handled at once inside a task. A longer document is handled alone.
SLICE_BYTES = 4 << 20
# Rows that Spark hands to Python at once, in bytes. Its own 64 MB are held several
# times over: in the JVM, in the worker, and again as results.
BATCH_BYTES = SLICE_BYTES


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with the session set to hand rows to Python in batches of ``BATCH_BYTES``."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later steps reread it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder: smaller than a checkpoint for arrays."""
    path = f"{job_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns a text job reads; a null text counts as empty."""
    return in_small_batches(docs).select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def remainder(id_col: str, divisor: int) -> Column:
    """crc32 of an id's decimal text modulo ``divisor``, the split into folds."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % divisor


def hashed_sample(df: DataFrame, rows: int, *keys: str, total: int | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``keys``.

    The choice is the same in every run and needs no sort of the whole table.
    ``total`` is the number of rows to reckon with, if not that of ``df``.
    """
    total = df.count() if total is None else total
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(1 << 32))
                    < int((1 << 32) * rows / total))


def chosen_labels(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """doc_id and y (0 or 1) of about ``rows`` labelled ids at most.

    The bound makes them small enough to send to every task.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"),
                           F.col(label).cast("int").alias("y"))
             .where("doc_id IS NOT NULL AND y IN (0, 1)").dropDuplicates(["doc_id"]))
    return hashed_sample(known, rows, "doc_id")


def give_back_memory() -> None:
    """Return freed memory to the system.

    Spark keeps a Python worker for later tasks. What it holds on to meanwhile
    counts against the executor, next to the workers that are busy.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of at most ``most`` text bytes, or one row.

    After the last one, the worker's free memory goes back to the system.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes), 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(first, last - first)
            first = last
    give_back_memory()


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words between ASCII white space of each text, A-Z in lower case.

    Returns the offsets of each text's words and the words of all texts.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if full.all():
        return offsets, words
    kept = np.concatenate([[0], np.cumsum(full)])
    return kept[offsets], words.filter(pa.array(full))


def coded(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's place among the distinct words, and those words."""
    if not len(words):
        return np.zeros(0, np.int64), words
    found = words.dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), found.dictionary


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers starts[i] .. starts[i] + lengths[i] - 1 of all i, in a row."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def mixed(values: np.ndarray) -> np.ndarray:
    """Numbers as unrelated 64-bit patterns."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
