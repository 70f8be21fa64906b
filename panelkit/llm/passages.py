"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive words of one document.  A word goes
if a window over it has a word sequence that also starts somewhere else.

Windows are counted exactly without sending each one separately.  The least
hash among the short word groups inside a window, its minimiser, is the same
wherever the window occurs, and consecutive windows mostly share it.  Such a run
of windows travels as one packed string to the bucket of its minimiser; a run
that a task meets more than once travels once, with all its places.  Each bucket
sorts the windows of its strings and marks those found twice.  The marked ranges
return to their documents.

Buckets hold about the same amount of text however large the corpus is.  Phrases that very many
texts share would still fill one bucket, so minimisers are counted first, and windows
under a very common one are dealt by a second minimiser too.

Defined results: a null or empty text has no words; documents shorter than a window
lose nothing; rows that repeat an id are documents of their own; a null id is an id like
any other; an empty table gives an empty result.  Other columns may have any name but
``passages``.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.batches import BYTES, INT, LONG, TEXT, batch, in_parts
from panelkit.llm.words import WordHashes, mixed, sequence_hashes, words_of
from panelkit.session import ship_package

USUAL_BYTES = 1 << 19    # hashed at once, in most calls
GROUP_WORDS = 5          # words in a group; the least group hash of a window is its minimiser
BUCKET_BYTES = 6 << 20   # text whose runs share a bucket, on average
SLICE_BYTES = 1 << 18    # of a bucket's runs, hashed at once; one more run may follow
MOST_WORDS = 1_000_000   # words whose runs a task packs together

_WORD = re.compile(rb"[^ \t-\r]+")

PACKED = "bucket int, runs binary"
RANGES = "doc_id long, digest long, low long, high long"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    least, covered = values, 1
    while covered * 2 <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def _minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """The minimiser of each window in one document's words."""
    group = min(GROUP_WORDS, window)
    return sliding_minimum(sequence_hashes(hashes, group), window - group + 1)


def runs_of(hashes: np.ndarray, window: int, common: np.ndarray = np.zeros(0, np.uint64)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, window after the last, and key of each run in one document's words.

    The key is the minimiser; for those in ``common`` (sorted) it also depends on a second one.
    """
    least = _minimisers(hashes, window)
    if len(common):
        crowded = common[np.minimum(np.searchsorted(common, least), len(common) - 1)] == least
        if crowded.any():
            second = _minimisers(mixed(~hashes), window)
            least = np.where(crowded, mixed(least) + second, least)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    return starts, np.append(starts[1:], len(least)), least[starts]


def common_minimisers(texts: DataFrame, window: int, most: int, parts: int) -> np.ndarray:
    """Every minimiser over more than ``2 * most`` windows of ``texts``, and perhaps some over ``most``.

    Each of the ``parts`` tasks reports those with more than its share of ``most``, so what goes
    unreported is less than ``most`` in all.
    """
    def count(batches):
        known, keys, times, held = WordHashes(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0

        def merged():
            unique, at = np.unique(np.concatenate(keys), return_inverse=True)
            return unique, np.bincount(at, np.concatenate(times), len(unique)).astype(np.int64)

        for rows in in_parts(batches):
            for text in rows["text"].to_pylist():
                words = words_of(text)
                if len(words) >= window:
                    starts, ends, least = runs_of(known.of(words), window)
                    keys.append(least)
                    times.append(ends - starts)
                    held += len(least)
            if held > MOST_WORDS:
                total = merged()
                keys, times, held = [total[0]], [total[1]], 0
        unique, total = merged()
        many = total * parts > most
        yield batch(key=(LONG, unique[many].view(np.int64)), n=(LONG, total[many]))

    found = texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")) \
        .where(F.col("n") > most).select("key").collect()
    return np.sort(np.array([r.key for r in found], np.int64).view(np.uint64))


def _pack(runs: dict[bytes, list], buckets: dict[bytes, int]) -> pa.RecordBatch:
    """One compressed string per bucket: its runs' texts, and the documents and places of each."""
    by_bucket: dict[int, list[bytes]] = {}
    for text, bucket in buckets.items():
        by_bucket.setdefault(bucket, []).append(text)
    packer, packed = zstandard.ZstdCompressor(level=1), []
    for texts in by_bucket.values():
        counts = np.array([len(runs[t]) // 2 for t in texts], np.int64)
        places = np.array([x for t in texts for x in runs[t]], np.int64)
        head = np.array([len(texts), len(places)], np.int64)
        packed.append(packer.compress(head.tobytes() + counts.tobytes() + places.tobytes() + b"\n".join([*texts, b""])))
    return batch(bucket=(INT, list(by_bucket)), runs=(BYTES, packed))


def _unpack(data: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The runs of a packed string, each closed by a line feed, their numbers of places, and the places."""
    raw = zstandard.ZstdDecompressor().decompress(data)
    n, m = np.frombuffer(raw, np.int64, 2)
    at = 16 + 8 * int(n)
    counts = np.frombuffer(raw, np.int64, n, 16)
    return raw[at + 8 * int(m):], counts, np.frombuffer(raw, np.int64, m, at).reshape(-1, 2)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2^64."""
    base = 0x9E3779B97F4A7C13
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers for most inputs; larger tables are not kept, as workers live on after their task."""
    return _powers(USUAL_BYTES)


def _span_hashes(data: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running sum over all bytes."""
    up, down = _usual_powers() if len(data) < USUAL_BYTES else _powers(len(data) + 1)
    codes = np.random.default_rng(seed).integers(0, 2**64, 256, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=total[1:])
    return (total[high] - total[low]) * down[low]


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """All parts as one array; the list is emptied."""
    whole = np.concatenate(parts)
    parts.clear()
    return whole


def repeated_windows(texts: bytes, times: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of several runs occur more than once, and the runs' ends, both counted in words.

    ``texts`` holds the runs, each closed by a line feed, their words between single spaces, so equal
    word sequences are equal bytes.  ``times`` says how often each run occurs.  A window is known
    by 128 bits of its bytes.
    """
    data = np.frombuffer(texts, np.uint8)
    breaks = np.flatnonzero(data == 10) + 1
    stops, ends, firsts, seconds, ats, runs = 0, [], [], [], [], []
    edge = 0
    while edge < len(data):
        # whole runs of about SLICE_BYTES: hashing takes many times their size, the hashes little
        to = int(breaks[min(np.searchsorted(breaks, edge + SLICE_BYTES), len(breaks) - 1)])
        part = data[edge:to]
        space = np.flatnonzero((part == 32) | (part == 10))
        end = np.flatnonzero(part[space] == 10) + 1
        sizes = np.diff(end, prepend=0) - window + 1
        run = np.repeat(np.arange(len(end)), sizes)
        at = np.arange(len(run)) + (run * (window - 1))  # a run has window - 1 more words than windows
        low, high = np.append(0, space[:-1] + 1)[at], space[at + window - 1]
        firsts.append(_span_hashes(part, low, high, 1))
        seconds.append(_span_hashes(part, low, high, 2))
        ats.append((at + stops).astype(np.int32))
        runs.append((run + sum(map(len, ends))).astype(np.int32))
        ends.append(end + stops)
        stops += len(space)
        edge = to
    # one after the other, so that few arrays over all windows are held at once
    first, second, at, run, ends = (_joined(parts) for parts in (firsts, seconds, ats, runs, ends))
    order = np.argsort(first)
    first, second = first[order], second[order]
    same, other = first[1:] == first[:-1], second[1:] != second[:-1]
    if (same & other).any():  # two sequences share 64 bits: sort by all 128
        again = np.lexsort((second, first))
        order, first, second = order[again], first[again], second[again]
        same, other = first[1:] == first[:-1], second[1:] != second[:-1]
    del first, second
    new = np.append(True, ~same | other)
    total = np.add.reduceat(times[run[order]], np.flatnonzero(new))
    found = np.zeros(stops, bool)
    found[at[order]] = (total > 1)[np.cumsum(new) - 1]
    return found, ends


def _ranges(found: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run, first word and word after the last of each stretch of marked windows, counted in its run."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))
    low, high = edges[::2], edges[1::2]
    run = np.searchsorted(ends, low, side="right")
    start = np.concatenate([[0], ends[:-1]])[run]
    return run, low - start, high - start + window - 1


def repeated_ranges(texts: DataFrame, window: int) -> DataFrame:
    """``(doc_id, digest, low, high)``: word ranges under repeated windows.

    ``texts`` holds ``(doc_id, digest, text)``; the digest, of 32 bits, tells rows with equal ids apart.
    """
    spark = texts.sparkSession
    size = texts.select(F.octet_length("text").alias("n"), F.spark_partition_id().alias("part")).groupBy("part").agg(F.sum("n").alias("n")) \
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("bytes"), F.count(F.lit(1)).alias("parts")).first()
    n_buckets = max(size["bytes"] // BUCKET_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # a bucket holds about a million words; a minimiser over a quarter of that is common
    common = common_minimisers(texts, window, BUCKET_BYTES // 24, max(size["parts"], 1))

    def pack(batches):
        known, runs, buckets, held = WordHashes(), {}, {}, 0
        for rows in in_parts(batches):
            for doc, digest, text in zip(rows["doc_id"].to_pylist(), rows["digest"].to_pylist(), rows["text"].to_pylist(), strict=True):
                words = words_of(text)
                if len(words) < window:
                    continue
                starts, ends, keys = runs_of(known.of(words), window, common)
                for low, high, bucket in zip(starts.tolist(), ends.tolist(),
                                             (keys % np.uint64(n_buckets)).tolist(), strict=True):
                    run = b" ".join(words[low:high + window - 1])
                    if run not in runs:
                        runs[run], buckets[run] = [], bucket
                    runs[run] += (doc, digest - (1 << 31) << 32 | low)
                held += len(words)
                if held >= MOST_WORDS:
                    yield _pack(runs, buckets)
                    runs, buckets, held = {}, {}, 0
        if runs:
            yield _pack(runs, buckets)

    def count(table: pa.Table) -> pa.Table:
        texts, times, places = zip(*map(_unpack, table["runs"].to_pylist()), strict=True)
        times, places = np.concatenate(times), np.concatenate(places)
        texts = b"".join(texts)  # the single ones are not needed beside it
        found, ends = repeated_windows(texts, times, window)
        run, low, high = _ranges(found, ends, window)
        # every stretch of a run, at every place of that run
        each = times[run]
        first = np.repeat((np.cumsum(times) - times)[run], each)
        nth = np.arange(len(first)) - np.repeat(np.cumsum(each) - each, each)
        place = places[first + nth]
        start = place[:, 1] & 0xFFFFFFFF
        return pa.table({"doc_id": place[:, 0], "digest": (place[:, 1] >> 32) + (1 << 31),
                         "low": start + np.repeat(low, each), "high": start + np.repeat(high, each)})

    return texts.mapInArrow(pack, PACKED).groupBy("bucket").applyInArrow(count, RANGES)


def without_ranges(text: str, ranges: list[tuple[int, int]]) -> tuple[str, int, int]:
    """A text without the words in some ranges, its number of words, and how many went.

    What stays keeps its own white space; the space after a removed stretch goes with it.
    """
    data = text.encode("utf-8", "replace")
    starts = [m.start() for m in _WORD.finditer(data)]
    kept, at, removed, byte = [], 0, 0, 0
    for low, high in ranges:
        low = max(low, at)
        if high > low:
            kept.append(data[byte:starts[low]])
            byte = starts[high] if high < len(starts) else len(data)
            removed += high - low
            at = high
    kept.append(data[byte:])
    return b"".join(kept).decode("utf-8"), len(starts), removed


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Every row with its text rid of repeated windows, and ``passages(n_words, n_removed)``.

    All columns of ``docs`` are returned as they are but for the text; a text that loses
    nothing is unchanged.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.col(text_col).cast("string")
    key = (F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("doc_id"),
           F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("digest"))
    found = repeated_ranges(docs.select(*key, text.alias("text")), window).groupBy("doc_id", "digest") \
        .agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("ranges"))

    def cut(batches):
        for rows in in_parts(batches):
            kept, n_words, n_removed = [], [], []
            lows, highs = rows["lows"].to_pylist(), rows["highs"].to_pylist()
            for text, low, high in zip(rows["text"].to_pylist(), lows, highs, strict=True):
                n, gone = 0, 0
                if low and text is not None:
                    text, n, gone = without_ranges(text, list(zip(low, high, strict=True)))
                else:
                    n = len(words_of(text))
                kept.append(text)
                n_words.append(n)
                n_removed.append(gone)
            yield batch(others=(None, rows["others"]), text=(TEXT, kept), n_words=(LONG, n_words),
                        n_removed=(LONG, n_removed))

    kept = [c for c in docs.columns if c != text_col]
    others = F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate(kept)), F.lit(0).alias("none")).alias("others")
    joined = docs.select(*key, text.alias("text"), others).join(found, ["doc_id", "digest"], "left") \
        .select("others", "text", F.col("ranges.low").alias("lows"), F.col("ranges.high").alias("highs"))
    kinds = T.StructType([joined.schema["others"], T.StructField("text", T.StringType()),
                          T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    cleaned = joined.mapInArrow(cut, kinds)
    return cleaned.select(*(F.col("text").alias(c) if c == text_col else F.col("others")[f"c{kept.index(c)}"].alias(c)
                            for c in docs.columns), F.struct("n_words", "n_removed").alias("passages"))
