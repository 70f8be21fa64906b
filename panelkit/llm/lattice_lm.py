"""Language-model scores that sum over every way to split words into subwords.

The vocabulary is an existing one, whose pieces either continue or end a word.
A word's probability is the sum over all its segmentations of the product of
the pieces' probabilities, found by a forward recursion over its bytes.  A word of the
training documents is also a piece by itself, with its count less ``DISCOUNT``; what the
discounts free goes to the segmentations into vocabulary pieces.  As every word ends
with an ending piece, the probabilities of all words add up to one at most.

The pieces start with scores that fall with their rank in the vocabulary and are then
fitted by expectation maximisation to the distinct training words, each counting once:
they have to explain new words, not how often known ones recur.

Spark counts words in chunks of documents: within a chunk each distinct word is
one row, however often it occurs, so frequent words cost no more than rare ones.
Every distinct word of the corpus is scored once, and the scores return to the
chunks, which add them up by document.

Defined results: a null or empty text is just its end; null ids are scored and belong
to the training documents if the caller says so; repeated rows each keep their row; an
empty table gives an empty result.  Only the columns named are read.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import BYTES, DOUBLE, FLAG, LONG, batch
from panelkit.llm.word_bpe import byte_symbols
from panelkit.plans.tables import publish
from panelkit.session import ship_package

CHUNK_TOKENS = 1_000_000
TOKEN_BYTES = 16          # of text that count as one token at least, so that long words do not fill a chunk
LONG_BYTES = 8_000_000    # of long words read side by side
ROUNDS = 3                # of expectation maximisation
LONG_WORD = 64            # bytes; longer words are read side by side, whatever their lengths
SEGMENT = 4096            # places of long words whose states are held at once
DISCOUNT = 0.75           # taken from the count of every training word
ADDED = 0.1               # to every piece's expected count, so that none becomes impossible

CHUNKS = ("chunk long, docs array<long>, learned array<boolean>, ends array<long>, tokens binary, "
          "words array<binary>, counts array<long>")
SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, base double, score double"

_BASE = np.uint64(0x100000001B3 * 2 + 1)


class Pieces:
    """The vocabulary's pieces by a hash of their bytes; ending pieces have their own hashes."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        end = model["end_of_word_suffix"]
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        found: dict[int, float] = {}
        self.longest = 1
        for piece, rank in model["vocab"].items():
            ends = piece.endswith(end)
            data = bytes(byte_of[c] for c in (piece[:-len(end)] if ends else piece))
            self.longest = max(self.longest, len(data))
            found[self._hash(data, ends)] = 1 / (rank + 100)
        self.keys = np.array(sorted(found), np.uint64)
        self.start = np.array([found[k] for k in sorted(found)])

    @staticmethod
    def _hash(data: bytes, ends: bool) -> int:
        h = 0
        for b in data:
            h = (h * int(_BASE) + b + 1) % 2**64
        return h ^ (0x5555555555555555 if ends else 0)

    def spans(self, words: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """For words of one length, the piece at each span of bytes; ``len(keys)`` where there is none."""
        n, length = words.shape
        found = {}
        for low in range(length):
            h = np.zeros(n, np.uint64)
            for high in range(low + 1, min(length, low + self.longest) + 1):
                h = h * _BASE + words[:, high - 1] + np.uint64(1)
                key = h ^ np.uint64(0x5555555555555555) if high == length else h
                at = np.searchsorted(self.keys, key)
                at[at == len(self.keys)] = 0
                hit = self.keys[at] == key
                if hit.any():
                    found[low, high] = np.where(hit, at, len(self.keys))
        return found

    def ending(self, before: np.ndarray, now: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The pieces from each of the last ``longest`` places to the present one, by hashes of the words up to there."""
        powers = np.cumprod(np.full(self.longest, _BASE))[::-1, None]
        keys = (now - before * powers) ^ np.where(ends, np.uint64(0x5555555555555555), np.uint64(0))
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, at, len(self.keys))


class LongWords:
    """Words of different lengths, one in each column of ``data``.

    Only the last ``longest`` states lead on, so a word is read in segments and
    no more than one segment's states are held, however long it is.
    """

    def __init__(self, pieces: Pieces, words: list[bytes], log_p: np.ndarray):
        self.pieces, self.log_p = pieces, log_p
        self.sizes = np.array([len(w) for w in words])
        self.data = np.zeros((self.sizes.max(), len(words)), np.uint8)
        for i, word in enumerate(words):
            self.data[:len(word), i] = np.frombuffer(word, np.uint8)
        back = (pieces.longest, len(words))
        hashes, totals = np.zeros(back, np.uint64), np.full(back, -np.inf)
        totals[-1] = 0
        self.starts, self.total = [], np.zeros(len(words))  # log probability summed over all segmentations
        for start in range(0, len(self.data), SEGMENT):
            self.starts.append((start, hashes, totals))
            hashes, totals = self._read(start, hashes, totals)
            here = np.flatnonzero((self.sizes > start) & (self.sizes <= start + SEGMENT))
            self.total[here] = totals[pieces.longest - 1 + self.sizes[here] - start, here]
            hashes, totals = hashes[-pieces.longest:].copy(), totals[-pieces.longest:].copy()

    def _read(self, start: int, hashes: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and log probabilities up to every place of a segment, after those of the places before it."""
        data, back = self.data[start:start + SEGMENT], self.pieces.longest
        hashes = np.concatenate([hashes, np.zeros(data.shape, np.uint64)])
        totals = np.concatenate([totals, np.zeros(data.shape)])
        for i, new in enumerate(data):
            hashes[back + i] = hashes[back + i - 1] * _BASE + new + np.uint64(1)
            piece = self.pieces.ending(hashes[i:back + i], hashes[back + i], self.sizes == start + i + 1)
            totals[back + i] = np.logaddexp.reduce(totals[i:back + i] + self.log_p[piece], axis=0)
        return hashes, totals

    def expected_pieces(self) -> np.ndarray:
        """How often each piece is expected if every word occurs once."""
        back, counts = self.pieces.longest, np.zeros(len(self.log_p))
        after = np.full((back, len(self.sizes)), -np.inf)
        for start, *state in reversed(self.starts):
            hashes, ahead = self._read(start, *state)
            behind = np.concatenate([np.full((len(ahead) - back, len(self.sizes)), -np.inf), after])
            for i in reversed(range(len(ahead) - back)):
                ends = self.sizes == start + i + 1
                behind[back + i, ends] = 0
                piece = self.pieces.ending(hashes[i:back + i], hashes[back + i], ends)
                onward = self.log_p[piece] + behind[back + i]
                share = np.exp(ahead[i:back + i] + onward - self.total)
                np.add.at(counts, piece[share > 0], share[share > 0])
                np.logaddexp(behind[i:back + i], onward, out=behind[i:back + i])
            after = behind[:back]
        return counts


def forward(spans: dict, log_p: np.ndarray, n: int, length: int) -> np.ndarray:
    """Log probability of each word's first bytes, summed over all segmentations."""
    total = np.full((length + 1, n), -np.inf)
    total[0] = 0
    for (low, high), piece in sorted(spans.items()):  # by start: everything before it is complete
        np.logaddexp(total[high], total[low] + log_p[piece], out=total[high])
    return total


def expected_pieces(spans: dict, log_p: np.ndarray, times: np.ndarray, length: int) -> np.ndarray:
    """How often each piece is expected in the words, given how often the words occur."""
    n = len(times)
    ahead, behind = forward(spans, log_p, n, length), np.full((length + 1, n), -np.inf)
    behind[length] = 0
    for (low, high), piece in sorted(spans.items(), reverse=True):
        np.logaddexp(behind[low], behind[high] + log_p[piece], out=behind[low])
    counts = np.zeros(len(log_p))
    for (low, high), piece in spans.items():
        share = np.exp(ahead[low] + log_p[piece] + behind[high] - ahead[length])
        counts += np.bincount(piece, share * times, len(log_p))
    return counts


def _by_length(words: list[bytes]):
    """Words of up to ``LONG_WORD`` bytes as matrices of one length, with their places."""
    parts: dict[int, list[tuple[int, bytes]]] = {}
    for i, word in enumerate(words):
        if len(word) <= LONG_WORD:
            parts.setdefault(len(word), []).append((i, word))
    for length, found in parts.items():
        for at in range(0, len(found), 20_000):
            some = found[at:at + 20_000]
            yield np.array([i for i, _ in some]), np.frombuffer(b"".join(p for _, p in some), np.uint8) \
                .reshape(-1, length).astype(np.uint64)


def _long_words(words: list[bytes], pieces: Pieces, log_p: np.ndarray):
    """The words of more than ``LONG_WORD`` bytes, those of similar length together, with their places."""
    places = sorted((i for i, w in enumerate(words) if len(w) > LONG_WORD), key=lambda i: len(words[i]))
    while places:
        most = min(1.5 * len(words[places[0]]), 1_000_000)
        n = max(1, sum(len(words[i]) <= most for i in places[:min(500, int(LONG_BYTES / most))]))
        yield np.array(places[:n]), LongWords(pieces, [words[i] for i in places[:n]], log_p)
        places = places[n:]


def word_scores(words: list[bytes], pieces: Pieces, log_p: np.ndarray) -> np.ndarray:
    """Log probability of each word, summed over all its segmentations into pieces."""
    found = np.zeros(len(words))
    for at, some in _by_length(words):
        n, length = some.shape
        found[at] = forward(pieces.spans(some), log_p, n, length)[length]
    for at, some in _long_words(words, pieces, log_p):
        found[at] = some.total
    return found


def word_pieces(words: list[bytes], pieces: Pieces, log_p: np.ndarray) -> np.ndarray:
    """How often each piece is expected if every word occurs once."""
    counts = np.zeros(len(log_p))
    for at, some in _by_length(words):
        counts += expected_pieces(pieces.spans(some), log_p, np.ones(len(at)), some.shape[1])
    for _, some in _long_words(words, pieces, log_p):
        counts += some.expected_pieces()
    return counts


def _planes(numbers: np.ndarray) -> bytes:
    """Small numbers as four planes of bytes: the upper ones are nearly all zero and compress to nothing."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _chunks(docs: DataFrame) -> DataFrame:
    def row(chunk, docs_in, learned, ends, tokens, words, counts):
        return batch(chunk=(LONG, [chunk]), docs=(pa.list_(LONG), [docs_in]), learned=(pa.list_(FLAG), [learned]),
                     ends=(pa.list_(LONG), [ends]), tokens=(BYTES, [_planes(np.concatenate(tokens))]),
                     words=(pa.list_(BYTES), [list(words)]), counts=(pa.list_(LONG), [counts.tolist()]))

    def read(batches):
        chunk = TaskContext.get().partitionId() << 32
        held = 0
        for rows in batches:
            for doc, text, learn in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                if not held:
                    docs_in, learned, ends, tokens, words, seen = [], [], [], [], {}, []
                found = text.encode("utf-8", "replace").lower().split() if text else []
                ids = np.fromiter((words.setdefault(w, len(words)) for w in found), np.int64, len(found))
                docs_in.append(doc)
                learned.append(learn)
                tokens.append(ids)
                if learn:
                    seen.append(ids)
                held += max(len(found) + 1, len(text or "") // TOKEN_BYTES)
                ends.append((ends[-1] if ends else 0) + len(found))
                if held >= CHUNK_TOKENS:
                    yield row(chunk, docs_in, learned, ends, tokens, words,
                              np.bincount(np.concatenate([*seen, np.empty(0, np.int64)]).astype(np.int64), minlength=len(words)))
                    chunk, held = chunk + 1, 0
        if held:
            yield row(chunk, docs_in, learned, ends, tokens, words,
                      np.bincount(np.concatenate([*seen, np.empty(0, np.int64)]).astype(np.int64), minlength=len(words)))

    return docs.mapInArrow(read, CHUNKS)


def _fit(words: DataFrame, pieces: Pieces, rounds: int) -> np.ndarray:
    """Log probabilities of the pieces after some rounds over all training words.

    Each round returns one sum per piece to the driver: as many as the vocabulary has.
    """
    p = np.append(pieces.start, 0.0)
    for _ in range(rounds):
        with np.errstate(divide="ignore"):
            log_p = np.log(p / p.sum())

        def expect(batches, log_p=log_p):
            counts = np.zeros(len(log_p))
            for rows in batches:
                counts += word_pieces(rows["word"].to_pylist(), pieces, log_p)
            used = np.flatnonzero(counts[:-1])
            yield batch(piece=(LONG, used), n=(DOUBLE, counts[used]))

        sums = words.where("n > 0").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        p = np.append(np.full(len(pieces.keys), ADDED), 0.0)
        for r in sums.collect():
            p[r["piece"]] += r["n"]
    with np.errstate(divide="ignore"):
        return np.log(p / p.sum())


def score_texts(docs: DataFrame, may_learn: Column, definition: str, work_dir: str, rounds: int = ROUNDS,
                id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """Scores of whole texts in log10, and the number of training tokens.

    The model learns from the rows where ``may_learn`` is true.  ``base`` is the score of a word-count
    model with 0.5 added to every count, ``n_known`` the tokens that training contains.  The end of a
    text is a token too.  A-Z are lower-cased.  Intermediate tables are written under ``work_dir``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = Pieces(definition)
    chunks = publish(_chunks(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                                         F.coalesce(may_learn, F.lit(False)).alias("learn"))), f"{work_dir}/chunks")
    entries = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry")) \
        .select("chunk", "place", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    words = publish(entries.groupBy("word").agg(F.sum("n").alias("n")), f"{work_dir}/words")
    ends = chunks.select(F.explode("learned").alias("learn")).where("learn").count()
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    n_tokens, n_types = sums["n"] + ends, sums["v"] + (ends > 0)
    log_p = _fit(words, pieces, rounds)
    log_end = np.log((ends + 0.5) / (n_tokens + 1))
    log_word = np.log1p(-np.exp(log_end))

    n_words, new = max(1, sums["n"]), DISCOUNT * sums["v"] / sums["n"] if sums["n"] else 1.0

    def score(batches):
        for rows in batches:
            found = word_scores(rows["word"].to_pylist(), pieces, log_p)
            times = rows["n"].to_numpy(zero_copy_only=False)
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(times - DISCOUNT, 0) / n_words)
            log_p10 = (np.logaddexp(whole, found + np.log(new)) + log_word) / np.log(10)
            yield batch(word=(BYTES, rows["word"]), n=(LONG, rows["n"]), log_p=(DOUBLE, log_p10))

    scored = words.mapInArrow(score, "word binary, n long, log_p double")

    def add_up(table: pa.Table, scores: pa.Table) -> pa.Table:
        out = []
        order = np.argsort(scores["place"].to_numpy())
        n, log10_p = scores["n"].to_numpy()[order], scores["log_p"].to_numpy()[order]
        scale = np.log10(n_tokens + 0.5 * (n_types + 1))
        per_word = np.stack([n > 0, np.log10(n + 0.5) - scale, log10_p]) if len(n) else np.zeros((3, 0))
        for r in table.to_pylist():
            tokens = _numbers(r["tokens"])
            ends_at = np.array(r["ends"])
            sizes = np.diff(ends_at, prepend=0)
            doc = np.repeat(np.arange(len(sizes)), sizes)
            known, base, lattice = (np.bincount(doc, x[tokens], len(sizes)) for x in per_word)
            out.append(pa.table({
                "doc_id": pa.array(r["docs"], LONG), "learned": pa.array(r["learned"], FLAG),
                "n_tokens": pa.array(sizes + 1, LONG), "n_known": pa.array((known + (ends > 0)).astype(np.int64)),
                "base": base + np.log10(ends + 0.5) - scale, "score": lattice + log_end / np.log(10)}))
        return pa.concat_tables(out) if out else pa.schema(
            [("doc_id", LONG), ("learned", FLAG), ("n_tokens", LONG), ("n_known", LONG), ("base", DOUBLE),
             ("score", DOUBLE)]).empty_table()

    back = entries.select("chunk", "place", "word").join(scored, "word").select("chunk", "place", "n", "log_p")
    light = spark.read.parquet(f"{work_dir}/chunks").select("chunk", "docs", "learned", "ends", "tokens")
    return light.groupBy("chunk").cogroup(back.groupBy("chunk")).applyInArrow(add_up, SCORES), n_tokens
