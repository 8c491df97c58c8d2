"""Group words by spelling: misspelt or rare variants under their common form.

Two words are near if one inserted, deleted or replaced letter tells them apart.
Near words are found by walking a trie of all words:

- The trie is a table of edges (node, label, child). A node stands only where
  words part or end, so an edge can carry many letters and a long word costs few
  steps.
- A state says that a word, read up to some letter, has reached a node with no
  edit or one. States without an edit are the nodes on the word's own path, so
  all of them are known at the start.
- Each level joins the states with the edges that leave their nodes. The first
  join spends the edit; later ones must match letter for letter. A state that has
  read its whole word at a node where another word ends has found a near word.

The top of a trie is crowded: every word passes through it. So edits are only made
in the second half of a word, once in a trie of the words and once in a trie of the
reversed words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from logmetrics.llm.common import id_and_text, mixed, ranges, settled, text_slices

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 5
FEWEST = 3
# Different words that a task counts before it hands them on.
COUNTED_AT_ONCE = 200_000
# Letters read from a text at once, up to the end of the last word.
READ_AT_ONCE = 1 << 20


def letter_runs(text: str, shortest: int, most: int) -> Iterator[list[str]]:
    """The maximal runs of letters of a text, in parts of about ``most`` letters."""
    run, gap, first = re.compile(f"[{LETTERS}]{{{shortest},}}"), re.compile(f"[^{LETTERS}]"), 0
    while first < len(text):
        end = gap.search(text, first + most)
        last = end.start() if end else len(text)
        yield run.findall(text, first, last)
        first = last


def frequent_words(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST,
                   most: int = READ_AT_ONCE) -> DataFrame:
    """word and n, its uses in all texts, of words with enough letters and uses.

    Words are runs of letters with A-Z in lower case. Null texts have none.
    A task reads about ``most`` letters at once.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(uses), pa.string()), pa.array(list(uses.values()), pa.int64())], ["word", "n"])

        uses: Counter[str] = Counter()
        for batch in text_slices(batches, most=most):
            for text in pc.ascii_lower(batch.column("text")).to_pylist():
                for runs in letter_runs(text, shortest, most):
                    uses.update(runs)
                    if len(uses) > COUNTED_AT_ONCE:
                        yield counted()
                        uses.clear()
        yield counted()

    return (id_and_text(docs).select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def path_nodes(spelt: DataFrame) -> DataFrame:
    """The nodes on the second half of each word's path through the trie.

    id and backwards as given; node, a hash of the letters read so far; depth,
    their number; letter, the next one, or 0 at the end of the word.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "spelling", 1 << 18):
            words = batch.column("spelling")
            letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
            sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
            back = batch.column("backwards").to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            places = ranges(np.zeros(len(sizes), np.int64), sizes)
            # A sum over letters, each weighed by its place: the hash of every prefix at once.
            sums = np.concatenate([[np.uint64(0)], np.cumsum(
                mixed(letters) * (mixed(places + (1 << 32)) | np.uint64(1)), dtype=np.uint64)])
            half = np.where(back, sizes - sizes // 2, sizes // 2)
            owner = np.repeat(np.arange(len(sizes)), sizes - half + 1)
            depth = ranges(half, sizes - half + 1)
            at = starts[owner] + depth
            node = mixed((sums[at] - sums[starts[owner]]) ^ mixed(2 * depth + back[owner]))
            following = np.where(depth < sizes[owner], np.append(letters, 0)[at], 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), pa.array(back[owner]), pa.array(node.view(np.int64)),
                 pa.array(depth.astype(np.int32)), pa.array(following.astype(np.int32))],
                ["id", "backwards", "node", "depth", "letter"])

    return spelt.mapInArrow(walk, "id long, backwards boolean, node long, depth int, letter int")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids of near words, in both orders, from ``words`` (id, word)."""
    spelt = words.select("id", F.lit(False).alias("backwards"), F.col("word").alias("spelling")).union(
        words.select("id", F.lit(True), F.reverse("word")))
    paths = path_nodes(spelt)
    forks = paths.groupBy("node").agg(F.min("letter").alias("least"), F.max("letter").alias("most")).where(
        "least != most OR least = 0").select("node")
    on_path = Window.partitionBy("id", "backwards").orderBy("depth")
    steps = settled(
        paths.join(forks, "node").join(spelt, ["id", "backwards"])
        .withColumn("child", F.lead("node").over(on_path)).withColumn("until", F.lead("depth").over(on_path))
        .select("id", "node", "child", F.expr("substring(spelling, depth + 1)").alias("rest"),
                F.expr("substring(spelling, depth + 1, until - depth)").alias("label")))
    ends = steps.where("child IS NULL").select("node", F.col("id").alias("b"))
    edges = settled(steps.where("child IS NOT NULL").select("node", "label", "child").dropDuplicates(["node", "child"]))

    # The edit: another letter in place of the next one, or the next one left out. Of
    # equal letters in a row only the last is left out. Words with one more letter find
    # the pair from the other side, as do words with the smaller letter in a place.
    size = F.length("label")
    other = (F.col("label") > F.col("rest")) & F.expr(
        "left(label, 1) != left(rest, 1) AND substring(label, 2) = substring(rest, 2, length(label) - 1)")
    without = F.expr("left(rest, 1) != substring(rest, 2, 1) AND label = substring(rest, 2, length(label))")
    states = (steps.where("rest != ''").select("id", "node", "rest").join(edges, "node").where(other | without)
              .select("id", F.col("child").alias("node"),
                      F.explode(F.filter(F.array(F.when(other, size), F.when(without, size + 1)),
                                         lambda read: read.isNotNull())).alias("read"), "rest")
              .select("id", "node", F.expr("substring(rest, read + 1)").alias("rest")))
    found = [steps.where("length(rest) = 1").select("id", "node")]
    while True:
        states = settled(states)
        found.append(states.where("rest = ''").select("id", "node"))
        states = states.where("rest != ''")
        if states.isEmpty():
            break
        states = (states.join(edges, "node").where("label = left(rest, length(label))")
                  .select("id", F.col("child").alias("node"), F.expr("substring(rest, length(label) + 1)").alias("rest")))
    reached = found[0]
    for more in found[1:]:
        reached = reached.union(more)
    pairs = reached.join(ends, "node").select(F.col("id").alias("a"), "b")
    return pairs.union(pairs.select("b", "a")).distinct()


def spelling_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Near words and common form of every word in ``words`` (word, n).

    word; form, its near word of largest n (ties: the first in code-point order), if
    that n is at least ``ratio`` times the word's own, else null; root, the last word
    on the way from form to form, the word itself if it has no form; n; n_near, its
    number of near words; form_n, the form's n. Null words are left out and n of
    repeated words is summed. An empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its word, so ratio must be over 1")
    words = settled(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n"))
                    .withColumn("id", F.monotonically_increasing_id()))
    near = near_words(words)
    named = words.select(F.col("id").alias("b"), F.struct((-F.col("n")).alias("order"), "word", "id").alias("near"))
    best = near.join(named, "b").groupBy(F.col("a").alias("id")).agg(
        F.count("*").alias("n_near"), F.min("near").alias("near"))
    forms = settled(words.join(best, "id", "left").withColumn(
        "near", F.when(-F.col("near.order") >= ratio * F.col("n"), F.col("near"))))

    # Each round doubles the steps that a word has gone towards its root.
    up = forms.where("near IS NOT NULL").select("id", F.col("near.id").alias("up"), F.col("near.word").alias("root"))
    while True:
        further = up.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("root").alias("next_root"))
        up = settled(up.join(further, "up", "left").select(
            "id", F.coalesce("next", "up").alias("up"), F.coalesce("next_root", "root").alias("root"),
            F.col("next").isNotNull().alias("moved")))
        if up.where("moved").isEmpty():
            break
        up = up.drop("moved")
    return forms.join(up.select("id", "root"), "id", "left").select(
        "word", F.col("near.word").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), (-F.col("near.order")).alias("form_n"))
