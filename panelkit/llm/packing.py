"""Packing documents into training sequences by fitted length patterns.

Documents are encoded and cut into pieces of at most ``capacity`` tokens.
Which pieces share a sequence depends on their lengths alone, so the plan is
made on the histogram of lengths, whose size does not grow with the corpus:

1. patterns of up to four length classes that fill a sequence are enumerated,
   and non-negative least squares fits how often each occurs to the histogram;
2. the rounded-down counts are filled with real lengths, longest first;
3. the pieces left over go, longest first, where they leave the least room,
   into those sequences or new ones.

The plan says which ranks of each length go to which sequences; every piece
finds its place by its length and its rank among the pieces of that length.

Defined results: a null or empty text is one piece holding only the end id; a
null id is packed like any other; repeated rows are packed each on their own;
an empty table gives an empty result.  Only the columns named are read.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import BYTES, INT, LONG, batch, in_parts, release_memory
from panelkit.llm.word_bpe import ChunkEncoder, WordBpe
from panelkit.session import ship_package

CAPACITY = 2048
CLASSES = 64
MOST_IN_PATTERN = 4
MOST_WASTE = 1

PIECES = ("doc_id long, piece int, start long, length long, ids binary, "
          "block long, nth long")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(WordBpe(definition), lambda ids: array("I", ids).tobytes())


def encode_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY,
                  id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut every ``capacity`` tokens.

    ``definition`` is the text of the tokenizer's JSON file.  ``ids`` holds
    little-endian unsigned 32-bit ids.  ``block`` and ``nth`` number the pieces of
    one length within a task; write the result before using them, so that they stay.
    """
    ship_package(docs.sparkSession)

    def encode(batches):
        encoder, seen = _encoder(definition), [0] * (capacity + 1)
        block, end, step = TaskContext.get().partitionId(), array("I", [end_id]).tobytes(), 4 * capacity
        for docs_in in in_parts(batches):
            rows = []
            for doc, text in zip(*(c.to_pylist() for c in docs_in.columns), strict=True):
                ids = b"".join(encoder.values_of(text)) + end
                for at in range(0, len(ids), step):
                    part = ids[at:at + step]
                    n = len(part) // 4
                    rows.append((doc, at // step, at // 4, n, part, block, seen[n]))
                    seen[n] += 1
            if rows:
                doc, piece, start, length, ids, blocks, nth = zip(*rows, strict=True)
                yield batch(doc_id=(LONG, doc), piece=(INT, piece), start=(LONG, start), length=(LONG, length),
                            ids=(BYTES, ids), block=(LONG, blocks), nth=(LONG, nth))
        encoder.forget_rare()
        release_memory()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(encode, PIECES)


def non_negative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least |a x - b|, by active sets (Lawson and Hanson)."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(10 * a.shape[0]):
        slope = np.where(used, -np.inf, a.T @ (b - a @ x))
        if used.all() or slope.max() <= tolerance:
            break
        used[slope.argmax()] = True
        while True:
            tried = np.zeros_like(x)
            tried[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (tried <= 0)
            if not below.any():
                break
            step = (x[below] / np.maximum(x[below] - tried[below], 1e-300)).min()
            x += step * (tried - x)
            used &= x > 1e-12
            x[~used] = 0
        x = tried
    return x


def _patterns(classes: int) -> list[tuple[int, ...]]:
    """Every group of up to ``MOST_IN_PATTERN`` classes that adds up to a full sequence."""
    found = [(classes,)]
    for k in range(1, MOST_IN_PATTERN):
        for some in combinations_with_replacement(range(1, classes), k):
            last = classes - sum(some)
            if last >= some[-1]:
                found.append((*some, last))
    return found


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Runs ``(number of sequences, lengths in each)`` that hold every piece once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    runs: list[tuple[int, tuple[int, ...]]] = []
    if left[capacity]:
        runs.append((int(left[capacity]), (capacity,)))
        left[capacity] = 0
    width = -(-capacity // CLASSES)
    classes = capacity // width
    of_class = [[n for n in range(c * width, (c - 1) * width, -1) if left[n]] for c in range(classes + 1)]
    have = np.array([sum(left[n] for n in ns) for ns in of_class[1:]], float)
    if have.any():
        patterns = _patterns(classes)
        matrix = np.zeros((classes, len(patterns)))
        for j, pattern in enumerate(patterns):
            for c in pattern:
                matrix[c - 1, j] += 1
        counts = np.floor(non_negative_fit(matrix, have) + 1e-6).astype(int)
        for j in np.flatnonzero(counts):
            runs += _fill(patterns[j], int(counts[j]), of_class, left)
    return _pack_rest(runs, left, capacity)


def _fill(pattern: tuple[int, ...], times: int, of_class: list[list[int]], left: np.ndarray) -> list:
    """Up to ``times`` sequences of a pattern, from the longest lengths its classes still have.

    The largest slot takes the longest length that fits into the room that is really
    left, so the rounding of lengths to classes costs no room.  A pattern ends when no
    length fills its sequences to within ``MOST_WASTE`` tokens; the rest is packed later.
    """
    capacity, runs = len(left) - 1, []
    while times:
        lengths: list[int] = []
        for c in pattern[:-1]:
            length = next((n for n in of_class[c] if left[n] > lengths.count(n)), None)
            if length is None:
                return runs
            lengths.append(length)
        room = capacity - sum(lengths)
        last = next((n for n in range(room, max(0, room - MOST_WASTE - 1), -1)
                     if left[n] > lengths.count(n)), None)
        if last is None:
            return runs
        lengths.append(last)
        n = min(times, *(int(left[x]) // lengths.count(x) for x in lengths))
        for x in lengths:
            left[x] -= n
        runs.append((n, tuple(lengths)))
        times -= n
    return runs


def _pack_rest(runs: list, left: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Place the remaining pieces, longest first, where they leave the least room."""
    by_room: dict[int, list] = {}
    rooms: list[int] = []

    def put(n: int, lengths: tuple[int, ...]) -> None:
        room = capacity - sum(lengths)
        if room not in by_room:
            by_room[room] = []
            insort(rooms, room)
        by_room[room].append((n, lengths))

    for run in runs:
        put(*run)
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, n)
                put(n // each, (length,) * each)
                n %= each
                continue
            room = rooms[at]
            have, lengths = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            placed = min(have, n)
            if have > placed:
                put(have - placed, lengths)
            put(placed, (*lengths, length))
            n -= placed
    return [run for room in rooms for run in by_room[room]]


def _places(runs: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """``(length, first rank, rank after the last, first sequence, offset)`` of each slot of each run."""
    rank: dict[int, int] = {}
    places, sequence = [], 0
    for n, lengths in runs:
        offset = 0
        for length in lengths:
            first = rank.get(length, 0)
            places.append((length, first, first + n, sequence, offset))
            rank[length] = first + n
            offset += length
        sequence += n
    return places


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written pieces.

    The driver sees one count per length.  The plan it returns has one row per
    slot and run; both are bounded by ``capacity``, not by the corpus, so the plan is
    broadcast.  Pieces are ranked by counting per task and length, never by a sort of
    all pieces of a length.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(histogram, capacity))
    plan = spark.createDataFrame(places or [(0, 0, 0, 0, 0)], "length long, low long, high long, first long, offset long")
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(base, ["length", "block"]).withColumn("rank", F.col("base") + F.col("nth"))
    return (ranked.join(F.broadcast(plan), "length")
            .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
            .withColumn("sequence_id", F.col("first") + F.col("rank") - F.col("low"))
            .drop("rank", "base", "low", "high", "first", "block", "nth"))
