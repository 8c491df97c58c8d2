"""Pack documents into sequences of a fixed number of tokens, with little padding.

Linear grouping. Only the number of pieces of each length reaches the driver,
so the plan's size depends on the sequence length and not on the corpus:

1. Lengths over an eighth of a sequence are sorted and cut into groups of equal
   cardinality, and each length is rounded up to its group's largest.
2. With these few sizes, configurations that fill a sequence best are found by
   dynamic programming, each starting from the largest size left, and used as
   often as the demand allows.
3. The actual pieces take the places of their rounded sizes, which frees room.
4. Shorter pieces fill the room left, longest first, each into the fullest
   sequence that can take it.

Each piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmetrics.llm.common import coded, id_and_text, ranges, settled, text_slices
from logmetrics.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
GROUPS = 32
# Ranks are counted within this many parts of each length, so that a length
# that a large share of all pieces has is spread over many tasks.
RANK_PARTS = 64
REMEMBERED_WORDS = 400_000
TOKENIZER_FILE = "word_bpe_49k.json"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of words, kept between batches for a bounded number of words.

    The tokenizer splits at white space, so a text's ids are those of its words
    in a row. Entry 0 stands for the end of a document.
    """

    def __init__(self, path: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self.clear()

    def clear(self) -> None:
        self.entries = {" ": 0}
        self.ids = np.array([self.end_id], np.uint32)
        self.lengths = np.ones(1, np.int64)
        self.starts = np.zeros(1, np.int64)

    def places(self, words: pa.Array) -> np.ndarray:
        """The entry of each of these distinct words."""
        if len(self.entries) > REMEMBERED_WORDS:
            self.clear()
        texts = words.to_pylist()
        new = [w for w in texts if w not in self.entries]
        if new:
            # Lower-case letters are one unit for the merges and need no normalising.
            plain = [w.isascii() and w.isalpha() for w in new]
            merge = self.tokenizer.model.tokenize
            rest = iter(self.tokenizer.encode_batch_fast(
                [w for w, p in zip(new, plain) if not p], add_special_tokens=False))
            found = [[t.id for t in merge(w)] if p else next(rest).ids for w, p in zip(new, plain)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
            self.starts = np.concatenate(
                [self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids])
            self.entries.update(zip(new, range(len(self.entries), len(self.entries) + len(new))))
        return np.fromiter(map(self.entries.__getitem__, texts), np.int64, len(texts))

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets of each text's ids, end id included, and the ids of all texts."""
        # A full stop or comma after a letter is a token boundary anyway; split
        # there, fewer different words have to be tokenized.
        spaced = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2")
        lists = pc.ascii_split_whitespace(spaced)
        at = lists.offsets.to_numpy().astype(np.int64)
        codes, words = coded(lists.values.slice(at[0], at[-1] - at[0]))
        codes = self.places(words)[codes] if len(words) else codes
        codes = np.insert(codes, at[1:] - at[0], 0)
        ends = at - at[0] + np.arange(len(at))
        sizes = self.lengths[codes]
        offsets = np.concatenate([[0], np.cumsum(sizes)])[ends]
        return offsets, self.ids[ranges(self.starts[codes], sizes)]

    def of_text(self, text: str) -> np.ndarray:
        """Ids of a text that may hold the name of a special token."""
        found = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array([*found, self.end_id], np.uint32)


KEPT: dict[tuple[str, int], WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut those over ``capacity`` tokens.

    One row per piece. An empty or null text is one piece that holds the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if (tokenizer, end_id) not in KEPT:
            KEPT[tokenizer, end_id] = WordIds(tokenizer, end_id)
        codes = KEPT[tokenizer, end_id]
        for batch in text_slices(batches):
            texts, rows = batch.column("text"), []
            special = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
            plain = pc.if_else(pa.array(special), "", texts) if special.any() else texts
            offsets, ids = codes.of_texts(plain)
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                own = codes.of_text(texts[i].as_py()) if special[i] else ids[offsets[i]:offsets[i + 1]]
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part),
                                 zlib.crc32(part.astype("<u4", copy=False).tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return id_and_text(docs).mapInArrow(cut, PIECES)


def best_configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Sizes (by index) that fill a sequence best, the largest one left among them."""
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    # via[c]: the last size put in to reach exactly c tokens; -1 where c can't be reached.
    via = np.full(room + 1, -1)
    via[0] = len(sizes)
    for i in range(first, len(sizes)):
        for _ in range(min(left[i] - (i == first), room // sizes[i])):
            shifted = (via[:room + 1 - sizes[i]] >= 0) & (via[sizes[i]:] < 0)
            if not shifted.any():
                break
            via[sizes[i]:][shifted] = i
    at, chosen = int(np.flatnonzero(via >= 0)[-1]), [first]
    while at:
        chosen.append(int(via[at]))
        at -= sizes[chosen[-1]]
    return chosen


class Sequences:
    """Runs of equally filled sequences, found by the room that is left in them."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.count = capacity, 0
        self.places: list[tuple[int, int, int, int, int]] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rooms: list[int] = []
        self.used: dict[int, int] = defaultdict(int)

    def leave(self, room: int, first: int, n: int) -> None:
        if room and n:
            if not self.open[room]:
                bisect.insort(self.rooms, room)
            self.open[room].append((first, n))

    def put(self, length: int, rank: int, n: int, first: int, offset: int) -> None:
        """The pieces ``rank`` .. ``rank + n - 1`` of a length go to n sequences."""
        self.places.append((length, rank, n, first, offset))

    def fill(self, length: int, rank: int, n: int) -> None:
        """Best fit for n pieces of one length; new sequences where none has room."""
        while n:
            at = bisect.bisect_left(self.rooms, length)
            if at == len(self.rooms):
                new = -(-n // (self.capacity // length))
                self.leave(self.capacity, self.count, new)
                self.count += new
                continue
            room = self.rooms[at]
            first, free = self.open[room].pop()
            if not self.open[room]:
                self.rooms.pop(at)
            each = min(room // length, n)
            taken = min(free, n // each)
            for k in range(each):
                self.put(length, rank, taken, first, self.capacity - room + k * length)
                rank += taken
            n -= each * taken
            self.leave(room - each * length, first, taken)
            self.leave(room, first + taken, free - taken)


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY,
                 groups: int = GROUPS) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Places for ``counts[length]`` pieces of each length, and the number of sequences.

    A place (length, rank, n, first, offset) says that the pieces with ranks
    rank .. rank + n - 1 among those of this length start at ``offset`` in the
    sequences first .. first + n - 1.
    """
    out = Sequences(capacity)
    if counts.get(capacity):
        out.put(capacity, 0, counts[capacity], 0, 0)
        out.count = counts[capacity]
    large = sorted((x for x in counts if capacity // 8 < x < capacity and counts[x]), reverse=True)
    share = -(-sum(counts[x] for x in large) // groups) or 1
    # Each group holds stretches (length, rank, n) of actual pieces, longest first.
    members: list[list[list[int]]] = []
    room = 0
    for length in large:
        rank = 0
        while rank < counts[length]:
            if not room:
                members.append([])
                room = share
            n = min(room, counts[length] - rank)
            members[-1].append([length, rank, n])
            rank, room = rank + n, room - n
    sizes, left = [m[0][0] for m in members], [sum(x[2] for x in m) for m in members]
    while any(left):
        chosen = best_configuration(sizes, left, capacity)
        times = min(left[i] // chosen.count(i) for i in set(chosen))
        first, out.count = out.count, out.count + times
        slots = []
        for i in chosen:
            left[i] -= times
            slot, need = [], times
            while need:
                stretch = members[i][0]
                n = min(need, stretch[2])
                slot.append((stretch[0], stretch[1], n))
                stretch[1], stretch[2], need = stretch[1] + n, stretch[2] - n, need - n
                if not stretch[2]:
                    members[i].pop(0)
            slots.append(slot)
        while slots[0]:
            n, offset = min(slot[0][2] for slot in slots), 0
            for slot in slots:
                length, rank, have = slot[0]
                out.put(length, rank, n, first, offset)
                offset += length
                slot[0] = (length, rank + n, have - n)
                if have == n:
                    slot.pop(0)
            out.leave(capacity - offset, first, n)
            first += n
    for length in sorted((x for x in counts if x <= capacity // 8 and counts[x]), reverse=True):
        out.fill(length, 0, counts[length])
    return out.places, out.count


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Add sequence_id and offset to token pieces of 1 .. ``capacity`` tokens."""
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_PARTS)).cast("int")
    pieces = settled(pieces.withColumn("part", part))
    found = pieces.groupBy("length", "part").count().collect()
    counts: dict[int, int] = defaultdict(int)
    before = np.zeros((capacity + 1, RANK_PARTS), np.int64)
    for length, part_no, n in sorted(found):
        before[length, part_no] = counts[length]
        counts[length] += n
    places = np.array(sorted(packing_plan(counts, capacity, groups)[0]), np.int64).reshape(-1, 5)
    starts = (places[:, 0] << 40) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, part_no, rank = (batch.column(x).to_numpy() for x in ("length", "part", "rank"))
            rank = before[length, part_no] + rank - 1
            at = np.searchsorted(starts, (length << 40) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(places[at, 3] + rank - places[at, 1]),
                 pa.array(places[at, 4])], [*batch.schema.names[:5], "sequence_id", "offset"])

    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("rank", F.row_number().over(order).cast("long"))
            .mapInArrow(place, f"{PIECES}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """Tokenize, cut and pack ``docs`` (doc_id, text).

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, one
    row per piece. Repeated rows are packed as often as they come; an empty
    table gives no rows; other columns are ignored.
    """
    return pack_pieces(token_pieces(docs, tokenizer, capacity, end_id), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens.

    The tokenizer's folder is the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), path)
