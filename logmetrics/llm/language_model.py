"""Log probabilities of documents under a class-based n-gram model.

Every word that is not very rare gets a class. The commonest words are put into
classes by exchange clustering: each word in turn moves to the class that most
raises the likelihood of the class bigrams. All words then move in rounds, each to
the class whose neighbours are most like its own. A word's probability is that of
its class after the two classes before it, times that of the word in its class.
The rarest words form one open class, which holds room for words never seen; as
they say little about what follows, the history skips them and only notes that
they were there.

Words, their classes and their neighbours are tables that grow with the corpus.
Texts are split once and kept as numbers, in runs. Tasks are sent a fixed number of
the commonest words; each run gets what it needs of the others by a join.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import (coded, id_and_text, remainder, settled, split_words,
                                   text_slices)
from logmetrics.sources.tables import read_table

# Text counted at once; the fewer runs, the fewer counts are shuffled.
RUN_BYTES = 8 << 20
CLASSES = 48
# A word needs so many uses to get a class.
LEAST_USES = 3
# Commonest words: those that the first classes are made of, and those sent to tasks.
FIRST_WORDS = 512
SENT_WORDS = 131_072
EXCHANGE_ROUNDS = 8
# Times that neighbours are counted, each time by the classes found before.
NEIGHBOUR_COUNTS = 2
# The end of a text counts as a token; no word holds a line feed.
END = "\n"
# Weight of the shorter history's estimate, in tokens.
SMOOTHING = 20.0


def text_runs(batches: Iterator[pa.RecordBatch], most: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, joined or cut to about ``most`` bytes of text."""
    held: list[pa.RecordBatch] = []
    size = 0
    for part in text_slices(batches, most=most):
        more = pc.sum(pc.binary_length(part.column("text"))).as_py()
        if held and size + more > most:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(part)
        size += more
    if held:
        yield pa.concat_batches(held)


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n over all texts, the end of each text included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_runs(batches):
            _, words = split_words(batch.column("text"))
            found = pc.value_counts(words)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([found.field("values").cast(pa.string()), pa.array([END])]),
                 pa.concat_arrays([found.field("counts"), pa.array([batch.num_rows], pa.int64())])],
                ["word", "n"])

    return docs.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encoded(docs: DataFrame, known: pa.Array) -> DataFrame:
    """Texts in runs: their ids, sizes in tokens, tokens as numbers, and words not in ``known``.

    A token is its place in ``known``; the next number is the end of a text, and
    those after it are the run's other words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = shared.value
        for batch in text_runs(batches):
            offsets, words = split_words(batch.column("text"))
            codes, different = coded(words)
            places = pc.fill_null(pc.index_in(different, value_set=sent), -1).to_numpy().astype(np.int64)
            far = np.flatnonzero(places < 0)
            places[far] = len(sent) + 1 + np.arange(len(far))
            tokens = np.insert(places[codes], offsets[1:], len(sent)).astype("<u4")
            # The upper halves are mostly zero and take little room on their own.
            halves = np.ascontiguousarray(tokens.view("<u2").reshape(-1, 2).T)
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets) + 1),
                       different.take(pa.array(far)).cast(pa.string())]
            ids, sizes, others = (pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns)
            yield pa.RecordBatch.from_arrays(
                [ids, sizes, pa.array([pa.compress(halves.tobytes(), "lz4", asbytes=True)], pa.binary()), others],
                ["ids", "sizes", "tokens", "others"])

    found = docs.mapInArrow(encode, "ids array<long>, sizes array<long>, tokens binary, others array<string>")
    return settled(found.withColumn("run", F.monotonically_increasing_id()))


def with_words(runs: DataFrame, words: DataFrame) -> DataFrame:
    """Add to each run what ``words`` (word, n, kind) has on its words that are not sent."""
    found = (runs.select("run", F.posexplode("others").alias("at", "word")).join(words, "word")
             .groupBy("run").agg(F.collect_list(F.struct("at", "n", "kind")).alias("found")))
    return runs.join(found, "run", "left")


@dataclass
class Run:
    """Texts as numbers, with the uses and the kind (class, open or end) of each number."""

    ids: pa.Array
    offsets: np.ndarray
    tokens: np.ndarray
    others: pa.Array
    n: np.ndarray
    kind: np.ndarray


def read_runs(batches: Iterator[pa.RecordBatch], n: np.ndarray, kind: np.ndarray, classes: int) -> Iterator[Run]:
    """The runs in ``batches``; ``n`` and ``kind`` are those of the words sent."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, sizes, others = (batch.column(c)[row].values for c in ("ids", "sizes", "others"))
            offsets = np.concatenate([[0], np.cumsum(sizes.to_numpy())])
            halves = np.frombuffer(pa.decompress(batch.column("tokens")[row].as_py(), int(offsets[-1]) * 4, "lz4",
                                                 asbytes=True), "<u2").reshape(2, -1).astype(np.int64)
            uses = np.concatenate([n, np.zeros(1 + len(others), np.int64)])
            kinds = np.concatenate([kind, [classes + 1], np.full(len(others), classes)])
            if "found" in batch.schema.names and batch.column("found")[row].is_valid:
                at, m, k = batch.column("found")[row].values.flatten()
                uses[len(n) + 1 + at.to_numpy()] = m.to_numpy()
                kinds[len(n) + 1 + at.to_numpy()] = k.to_numpy()
            yield Run(ids, offsets, halves[0] | halves[1] << 16, others, uses, kinds)


def summed(runs: DataFrame, size: int, n: np.ndarray, kind: np.ndarray, classes: int,
           places: Callable[[Run], np.ndarray]) -> np.ndarray:
    """How often ``places`` gives each number under ``size``, over all runs."""
    shared = runs.sparkSession.sparkContext.broadcast((n, kind))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for run in read_runs(batches, *shared.value, classes):
            total += np.bincount(places(run), minlength=size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = runs.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size)
    out[found["at"].to_numpy(np.int64)] = found["n"]
    return out


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """A class for each word but the last two rows, which keep classes of their own.

    ``pairs[v, w]`` says how often w follows v. A word moves to the class for
    which the log likelihood of the class bigrams is highest.
    """
    def h(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    words = len(pairs) - 2
    owner = np.append(np.arange(words) % classes, [classes, classes + 1])
    member = np.eye(classes + 2)[owner]
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after
    for _ in range(rounds):
        moved = 0
        for w in range(words):
            a, right, left, own = owner[w], after[w].copy(), before[w].copy(), pairs[w, w]
            # Take the word out; its own repetitions then count for no other class.
            right[a] -= own
            left[a] -= own
            table[a] -= right
            table[:, a] -= left
            table[a, a] -= own
            rows, columns = table.sum(axis=1) + left, table.sum(axis=0) + right
            gain = (h(table + right) - h(table)).sum(axis=1) + (h(table + left[:, None]) - h(table)).sum(axis=0)
            both = np.diag(table)
            gain += (h(both + right + left + own) - h(both + right) - h(both + left) + h(both))
            gain -= h(rows + right.sum() + own) - h(rows) + h(columns + left.sum() + own) - h(columns)
            c = int(gain[:classes].argmax())
            table[c] += right
            table[:, c] += left
            table[c, c] += own
            if c != a:
                moved += 1
                owner[w] = c
                after[:, a] -= pairs[:, w]
                after[:, c] += pairs[:, w]
                before[:, a] -= pairs[w]
                before[:, c] += pairs[w]
        if not moved:
            break
    return owner[:words]


def histories(tokens: np.ndarray, offsets: np.ndarray, classes: int) -> np.ndarray:
    """For each token, the last two classes before it in its text and the words skipped.

    ``classes`` stands for the start of a text, and for every class it numbers.
    Up to two skipped words are told apart.
    """
    n = len(tokens)
    starts = np.repeat(offsets[:-1], np.diff(offsets))
    place = np.arange(n)
    seen = np.maximum.accumulate(np.where(tokens < classes, place, -1))
    last = np.concatenate([[-1], seen[:-1]]) if n else seen
    second = np.where(last > 0, np.concatenate([[-1], seen])[np.maximum(last, 0)], -1)
    gap = np.minimum(place - np.maximum(last, starts - 1) - 1, 2)
    first = np.where(last >= starts, tokens[np.maximum(last, 0)], classes)
    earlier = np.where((second >= starts) & (last >= starts), tokens[np.maximum(second, 0)], classes)
    return (earlier * (classes + 1) + first) * 3 + gap


def packed(row: np.ndarray, place: np.ndarray, counts: np.ndarray, rows: int) -> pa.Array:
    """Counts at places under 128 as a list of short numbers for each row.

    A number has the place, six bits of the count, and which six bits they are.
    """
    high = [np.flatnonzero(counts >> 6 * part & 63) for part in range(8)]
    owner = np.concatenate([row[at] for at in high])
    values = np.concatenate([place[at] | (counts[at] >> 6 * part & 63) << 7 | part << 13
                             for part, at in enumerate(high)])
    order = np.argsort(owner, kind="stable")
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[order], np.arange(rows + 1)), pa.int32()),
                                    pa.array(values[order].astype(np.uint16).view(np.int16)))


def dense(entries: pa.Array, width: int) -> np.ndarray:
    """A row of ``width`` counts for each list that ``packed`` made, or for several joined."""
    values = entries.flatten().to_numpy().view(np.uint16).astype(np.int64)
    owner = np.repeat(np.arange(len(entries)), pc.list_value_length(entries).to_numpy())
    return np.bincount(owner * width + (values & 127), (values >> 7 & 63) << 6 * (values >> 13),
                       len(entries) * width).reshape(-1, width)


def neighbours(runs: DataFrame, words: pa.Array, n: np.ndarray, kind: np.ndarray, classes: int) -> DataFrame:
    """How often each kind follows and precedes each word that is to have a class.

    Returns word, its place among those sent (or -1), n, its kind so far, and
    entries as ``dense`` reads them.
    """
    width = 2 * (classes + 2)
    shared = runs.sparkSession.sparkContext.broadcast((words, n, kind))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, *known = shared.value
        for run in read_runs(batches, *known, classes):
            kinds = run.kind[run.tokens]
            left = np.flatnonzero(run.tokens[:-1] != len(sent))
            own = np.concatenate([run.tokens[left], run.tokens[left + 1]])
            near = np.concatenate([kinds[left + 1], classes + 2 + kinds[left]])
            used = run.n[own] >= LEAST_USES
            pairs, times = np.unique(own[used] * width + near[used], return_counts=True)
            found, owner = np.unique(pairs // width, return_inverse=True)
            names = pa.concat_arrays([sent, pa.array([END]), run.others.cast(pa.string())])
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(found)), pa.array(np.where(found < len(sent), found, -1)),
                 pa.array(run.n[found]), pa.array(run.kind[found]),
                 packed(owner, pairs % width, times, len(found))],
                ["word", "place", "n", "kind", "entries"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = dense(batch.column("entries"), width).astype(np.int64)
            row, at = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], packed(row, at, counts[row, at], len(counts))], batch.schema.names)

    schema = "word string, place long, n long, kind long, entries array<short>"
    found = runs.mapInArrow(count, schema).groupBy("word").agg(
        F.max("place").alias("place"), F.max("n").alias("n"), F.max("kind").alias("kind"),
        F.flatten(F.collect_list("entries")).alias("entries"))
    return settled(found.mapInArrow(merge, schema))


def exchanged(near: DataFrame, classes: int, rounds: int = EXCHANGE_ROUNDS) -> DataFrame:
    """word, place, n and the new kind of each word in ``near``.

    In each round all words move to the class under whose neighbours theirs are
    likeliest. Then the classes' neighbours are added up anew, so that the
    likelihood only grows. Words that have no class so far join in the first round.
    """
    width = 2 * (classes + 2)

    def best(counts: np.ndarray, profile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fit = counts @ profile.T
        return fit.argmax(axis=1), fit.max(axis=1, initial=-np.inf)

    def sums(profile: np.ndarray | None) -> tuple[np.ndarray, float]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, likelihood = np.zeros((classes + 1, width)), 0.0
            for batch in batches:
                counts, kind = dense(batch.column("entries"), width), batch.column("kind").to_numpy()
                if profile is not None:
                    kind, fit = best(counts, profile)
                    likelihood += fit.sum()
                total += np.eye(classes + 1)[kind].T @ counts
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size + 1)),
                                              pa.array(np.append(total.ravel(), likelihood))], ["at", "n"])

        out = np.zeros((classes + 1) * width + 1)
        for at, n in near.select("kind", "entries").mapInArrow(add, "at long, n double").groupBy("at").agg(
                F.sum("n")).collect():
            out[at] = n
        return out[:-1].reshape(-1, width)[:classes], float(out[-1])

    def logs(counts: np.ndarray) -> np.ndarray:
        return np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True))

    profile, before = logs(sums(None)[0]), -np.inf
    for _ in range(rounds):
        counts, likelihood = sums(profile)
        if likelihood - before <= 1e-4 * abs(likelihood):
            break
        profile, before = logs(counts), likelihood

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, _ = best(dense(batch.column("entries"), width), profile)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(kind)], ["word", "place", "n", "kind"])

    return settled(near.mapInArrow(choose, "word string, place long, n long, kind long"))


@dataclass
class ClassModel:
    """What tasks need of the corpus, of a fixed size, and the table of all words.

    ``words`` are the commonest, ``n`` and ``kind`` are theirs; ``held`` are the
    tokens of each class. ``table`` has word, n and kind.
    """

    words: pa.Array
    n: np.ndarray
    kind: np.ndarray
    classes: int
    transitions: np.ndarray
    held: np.ndarray
    tokens: int
    different: int
    ends: int
    open_total: float
    table: DataFrame | None

    @property
    def base_total(self) -> float:
        return self.tokens + 0.5 * (self.different + 1)


def smoothed_transitions(counts: np.ndarray, classes: int) -> np.ndarray:
    """log10 of each class after each history, each backed by the shorter one."""
    kinds = classes + 2
    counts = counts.reshape(classes + 1, classes + 1, 3, kinds)
    one = counts.sum(axis=(0, 1, 2)) + 0.5
    one /= one.sum()
    two = counts.sum(axis=0)
    two = (two + SMOOTHING * one) / (two.sum(axis=-1, keepdims=True) + SMOOTHING)
    three = (counts + SMOOTHING * two) / (counts.sum(axis=-1, keepdims=True) + SMOOTHING)
    return np.log10(three).reshape(-1, kinds)


def commonest(counts: DataFrame, most: int) -> DataFrame:
    """The words over the lowest count that at most ``most`` of them reach.

    Counts are told apart in steps of an eighth of a doubling, so that only a
    short table of them reaches the driver.
    """
    step = F.floor(F.log2("n") * 8).cast("int")
    sizes = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    least, words = 0 if not sizes else sizes[0]["step"] + 1, 0
    for at, n in sizes:
        words += n
        if words > most:
            break
        least = at
    return counts.where(step >= least)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does as the JVM frees their plans."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def fit_classes(docs: DataFrame, counts: DataFrame, classes: int = CLASSES) -> ClassModel:
    """Put words into classes and count class n-grams over all of ``docs``."""
    totals = counts.agg(F.sum("n"), F.count("n"), F.sum(F.when(F.col("word") == END, F.col("n")))).first()
    tokens, different, ends = (int(x or 0) for x in totals)
    common = commonest(counts.where(F.col("word") != END), SENT_WORDS).toPandas()
    common = common.sort_values(["n", "word"], ascending=[False, True])
    words = pa.array(common["word"], pa.string())
    number = common["n"].to_numpy(np.int64)
    runs = encoded(docs, words)
    few, end = min(FIRST_WORDS, len(words)), len(words)
    size = few + 2

    def pairs_in(run: Run) -> np.ndarray:
        codes = np.where(run.tokens < few, run.tokens, np.where(run.tokens == end, few + 1, few))
        return (codes[:-1] * size + codes[1:])[codes[:-1] != few + 1]

    classes = max(1, min(classes, few))
    kinds = classes + 2
    kind = np.full(len(words), classes)
    pairs = summed(runs, size * size, number, kind, classes, pairs_in).reshape(size, size)
    kind[:few] = exchange_classes(pairs, classes)
    table = counts.where((F.col("n") >= LEAST_USES) & (F.col("word") != END)).withColumn(
        "kind", F.lit(classes).cast("long"))
    for _ in range(NEIGHBOUR_COUNTS):
        table = exchanged(neighbours(with_words(runs, table), words, number, kind, classes), classes)
        sent = table.where("place >= 0").select("place", "kind").toPandas()
        kind = np.full(len(words), classes)
        kind[sent["place"].to_numpy(np.int64)] = sent["kind"]
        table = table.select("word", "n", "kind")
        free_shuffles(docs.sparkSession)

    def steps_in(run: Run) -> np.ndarray:
        own = run.kind[run.tokens]
        return histories(own, run.offsets, classes) * kinds + own

    steps = summed(with_words(runs, table), (classes + 1) ** 2 * 3 * kinds, number, kind, classes, steps_in)
    free_shuffles(docs.sparkSession)
    held, classed = np.zeros(classes), 0
    for k, n, m in table.groupBy("kind").agg(F.sum("n"), F.count("n")).collect():
        held[k], classed = n, classed + m
    open_words = max(0, different - (ends > 0) - classed)
    rest = counts.where((F.col("n") < LEAST_USES) & (F.col("word") != END)).select(
        "word", "n", F.lit(classes).cast("long").alias("kind"))
    return ClassModel(words, number, kind, classes, smoothed_transitions(steps, classes), held, tokens, different,
                      ends, tokens - ends - held.sum() + 0.5 * (open_words + 1), table.unionByName(rest))


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of each document.

    base_score is the log10 probability under smoothed word counts alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, table=None))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: ClassModel = shared.value
        held = np.append(m.held, [m.open_total, 1])
        for run in read_runs(batches, m.n, m.kind, m.classes):
            end = len(m.words)
            run.n[end] = m.ends
            base = np.log10(run.n + 0.5) - np.log10(m.base_total)
            own = np.log10(run.n + np.where(run.kind < m.classes, 0, 0.5)) - np.log10(held[run.kind])
            own[end] = 0
            kinds = run.kind[run.tokens]
            scores = m.transitions[histories(kinds, run.offsets, m.classes), kinds] + own[run.tokens]
            first = run.offsets[:-1]
            yield pa.RecordBatch.from_arrays(
                [run.ids, pa.array(np.diff(run.offsets)),
                 pa.array(np.add.reduceat((run.n > 0)[run.tokens].astype(np.int64), first)),
                 pa.array(np.add.reduceat(base[run.tokens], first)), pa.array(np.add.reduceat(scores, first))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return with_words(encoded(docs, model.words), model.table).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def language_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, text) by a model learnt from ``training`` (the same columns).

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score. A null
    text counts as empty, which still has its end to score. Every row keeps its
    row, repeated ones too; other columns are ignored.
    """
    train = id_and_text(training)
    counts = settled(word_counts(train.select("text")))
    model = fit_classes(train, counts)
    return score_documents(id_and_text(docs), model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from four fifths of them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    scored = language_scores(docs, docs.where(remainder("doc_id", 5) != 1))
    return scored.select("doc_id", (remainder("doc_id", 5) == 1).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")
