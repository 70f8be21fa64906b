"""BPE encoding with a memory-mapped lexicon of frequent words.

Words of a corpus are counted with Spark and the most frequent are compiled,
with their ids, into a minimal acyclic transducer: words share prefixes and
suffixes, and the numbers on the edges of a word's path add up to its row in
the id table.  Spark gives the file to every executor, whose workers map it
into memory and share its pages.  Words outside the lexicon are merged
exactly as the vocabulary says, so the lexicon only changes the speed.

Defined results: a null or empty text has no ids and decodes to an empty
text; null ids and repeated rows each keep their row; an empty table gives an
empty result.  Only the columns named are read.
"""

from __future__ import annotations

import mmap
import os
import tempfile
import uuid
from array import array
from collections import Counter
from functools import lru_cache
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import INT, LONG, TEXT, batch
from panelkit.llm.word_bpe import ChunkEncoder, WordBpe, normalised_chunks
from panelkit.plans.tables import publish
from panelkit.session import run_dir, ship_package

LEXICON_WORDS = 50_000
MAX_COUNTED = 400_000

ENCODED = "doc_id long, ids array<int>, decoded string"


def build_lexicon(words: dict[str, list[int]], path: str) -> None:
    """Compile words and their ids into a minimal transducer and write it to ``path``.

    Words come in byte order, so once the next word leaves a branch, that branch is final
    and is replaced by an equal one if there is one already.
    """
    keys = sorted((w.encode(), ids) for w, ids in words.items() if w)
    nodes: list[tuple[bool, tuple]] = []     # final?, ((label, node), ...)
    size: list[int] = []                     # words that end at or below a node
    known: dict[tuple, int] = {}

    def close(state: list) -> int:
        key = (state[0], tuple(state[1]))
        if key not in known:
            known[key] = len(nodes)
            nodes.append(key)
            size.append(key[0] + sum(size[n] for _, n in key[1]))
        return known[key]

    path_states: list[list] = [[False, []]]  # open states along the last word
    last = b""
    for word, _ in [*keys, (b"", None)]:
        same = len(os.path.commonprefix([word, last]))
        while len(path_states) > same + 1:
            done = close(path_states.pop())
            path_states[-1][1].append((last[len(path_states) - 1], done))
        path_states += [[False, []] for _ in word[same:]]
        if word:
            path_states[-1][0] = True
        last = word
    root = close(path_states[0])

    first, labels, targets, skips, final = [0], bytearray(), [], [], []
    for ends, edges in nodes:
        skip = int(ends)
        for label, node in edges:
            labels.append(label)
            targets.append(node)
            skips.append(skip)
            skip += size[node]
        first.append(len(labels))
        final.append(int(ends))
    id_at = np.cumsum([0, *(len(ids) for _, ids in keys)])
    flat = [i for _, ids in keys for i in ids]
    numbers = np.concatenate([np.asarray(x, np.uint32) for x in (first, targets, skips, final, id_at, flat)])
    head = np.array([len(first), len(targets), len(final), len(id_at), len(flat), root], np.uint32)
    with open(path, "wb") as out:
        out.write(head.tobytes() + numbers.tobytes() + bytes(labels))


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._bytes = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        n_first, n_edges, n_nodes, n_at, n_ids, self._root = memoryview(self._bytes)[:24].cast("I")
        ends = np.cumsum([0, n_first, n_edges, n_edges, n_nodes, n_at, n_ids]).tolist()
        self._labels = 24 + 4 * ends[-1]
        numbers = memoryview(self._bytes)[24:self._labels].cast("I")
        self._first, self._target, self._skip, self._final, self._at, self._ids = (
            numbers[a:b] for a, b in zip(ends, ends[1:], strict=False))

    def ids(self, word: str) -> list[int] | None:
        """The ids of a word, or None if the lexicon lacks it."""
        node, row, start = self._root, 0, self._labels
        first, find = self._first, self._bytes.find
        for byte in word.encode("utf-8", "replace"):
            edge = find(byte.to_bytes(), start + first[node], start + first[node + 1]) - start
            if edge < 0:
                return None
            row += self._skip[edge]
            node = self._target[edge]
        return self._ids[self._at[row]:self._at[row + 1]].tolist() if self._final[node] else None


@lru_cache(maxsize=1)
def _bpe(definition: str) -> WordBpe:
    return WordBpe(definition)


def frequent_words(docs: DataFrame, definition: str, most: int = LEXICON_WORDS,
                   text_col: str = "text") -> list[str]:
    """The most frequent words of all texts, ``most`` at the most.

    A histogram of the counts, a few hundred rows, shows how frequent a word must be, so only
    words of the lexicon come to the driver.  Words of about equal frequency enter together or not at all.
    """
    ship_package(docs.sparkSession)

    def counted(counts: Counter, bpe: WordBpe) -> pa.RecordBatch:
        words: Counter = Counter()
        for chunk, n in counts.items():
            for word in bpe.words(chunk):
                words[word] += n
        return batch(word=(TEXT, list(words.keys())), n=(LONG, list(words.values())))

    def count(batches):
        bpe, counts = _bpe(definition), Counter()
        for texts in batches:
            for text in texts["text"].to_pylist():
                counts.update(normalised_chunks(text))
                if len(counts) > MAX_COUNTED:
                    yield counted(counts, bpe)
                    counts = Counter()
        yield counted(counts, bpe)

    counts = publish(
        docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
        .mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")),
        run_dir(docs.sparkSession, "word-counts"))
    size = F.floor(F.log2("n") * 8)   # steps of 9 %; small counts have one each
    steps = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect()
    fitting = [step["size"] for step, total in zip(steps, accumulate(step["words"] for step in steps), strict=True)
               if total <= most]
    return [r["word"] for r in counts.where(size >= fitting[-1]).select("word").collect()] if fitting else []


def share_lexicon(docs: DataFrame, definition: str, words: list[str]) -> str:
    """Compile a lexicon on the driver and give its file to every executor; returns its name."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="panelkit-lexicon-")), name)
    bpe = _bpe(definition)
    build_lexicon({w: bpe.merge(w) for w in words}, path)
    docs.sparkSession.sparkContext.addFile(path)
    return name


@lru_cache(maxsize=1)
def _encoder(definition: str, lexicon: str) -> ChunkEncoder:
    bpe = _bpe(definition)
    tokens = bpe.tokens

    def both(ids: list[int]) -> tuple[bytes, str]:
        return array("i", ids).tobytes(), " ".join([tokens[i] for i in ids])

    return ChunkEncoder(bpe, both, Lexicon(SparkFiles.get(lexicon)).ids)


def encode_and_decode(docs: DataFrame, definition: str, most: int = LEXICON_WORDS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)`` of every row: the ids of the whole text, and those ids as text.

    ``definition`` is the text of a word-end BPE vocabulary's JSON file.  It has no
    decoder, so decoding joins the tokens with spaces.
    """
    lexicon = share_lexicon(docs, definition, frequent_words(docs, definition, most, text_col))

    def encode(batches):
        encoder = _encoder(definition, lexicon)
        for texts in batches:
            all_ids, ends, decoded = bytearray(), [0], []
            for text in texts["text"].to_pylist():
                values = encoder.values_of(text)
                all_ids += b"".join(map(itemgetter(0), values))
                ends.append(len(all_ids) // 4)
                decoded.append(" ".join(map(itemgetter(1), values)))
            lists = pa.ListArray.from_arrays(pa.array(ends, INT), pa.array(np.frombuffer(all_ids, np.int32)))
            yield batch(doc_id=(LONG, texts["id"]), ids=(lists.type, lists), decoded=(TEXT, decoded))

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(encode, ENCODED)
