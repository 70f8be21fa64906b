"""Byte-pair encoding with word ends, one white-space-free chunk at a time.

The vocabulary is a ``tokenizers`` JSON file whose model drops white space,
lower-cases and marks the last symbol of a word (``</w>``).  No rule of such a
model reaches across white space, so a chunk between spaces always gets the
same ids.  Texts repeat most of their chunks; encoding one is then a
dictionary lookup, and only new chunks are split and merged.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable
from itertools import islice, pairwise

import regex

# str.split() also splits at the separators U+001C..U+001F, which the model's \s does not match.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

MAX_CACHED = 600_000  # while a task runs
KEPT = 250_000        # from one task to the next

_BITS = 24  # for one id; vocabularies are far below 16 million tokens
_MASK = (1 << _BITS) - 1
_NEVER = 1 << 62


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """The merges and special tokens of one vocabulary file, given as its JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("expected a BPE model with an end-of-word suffix")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.tokens = {i: t for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        symbols = byte_symbols()
        self._inner = [vocab[s] for s in symbols]
        self._last = [vocab[s + end] for s in symbols]
        # pair of ids -> rank and joined id, each pair and each result packed in one integer
        self._merges = {vocab[a] << _BITS | vocab[b]: rank << _BITS | vocab[a + b]
                        for rank, (a, b) in enumerate(model["merges"])}
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                  if p["type"] == "Split"]
        self._words = regex.compile(splits[0])
        self._special_at = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def words(self, chunk: str) -> list[str]:
        """The words of a normalised chunk: letter runs, single digits, symbol runs."""
        return self._words.findall(chunk)

    def merge(self, word: str) -> list[int]:
        """The ids of one word: the lowest-ranked pair is joined until none is left."""
        data = word.encode("utf-8", "replace")
        inner = self._inner
        ids = [inner[b] for b in data[:-1]]
        ids.append(self._last[data[-1]])
        known = self._merges.get
        ranks = [known(a << _BITS | b, _NEVER) for a, b in pairwise(ids)]
        while ranks and (best := min(ranks)) < _NEVER:
            at = ranks.index(best)
            ids[at] = joined = best & _MASK
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = known(ids[at - 1] << _BITS | joined, _NEVER)
            if at < len(ranks):
                ranks[at] = known(joined << _BITS | ids[at + 1], _NEVER)
        return ids

    def segments(self, text: str) -> list[tuple[bool, str]]:
        """The text cut at special tokens: ``(is_special, part)``."""
        parts = self._special_at.split(text) if "<" in text or self._odd_special() else [text]
        return [(i % 2 == 1, p) for i, p in enumerate(parts)]

    def _odd_special(self) -> bool:
        return any("<" not in t for t in self.special)


def normalised_chunks(text: str) -> list[str]:
    """A text in composed form and lower case, cut at white space."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text)
        if "Σ" in text:  # the model lower-cases letter by letter: no final sigma
            text = text.replace("Σ", "σ")
    text = text.lower()
    if _SEPARATORS.search(text):
        return [c for c in _WHITE_SPACE.split(text) if c]
    return text.split()


def _keep_first(known: dict, most: int) -> None:
    """Leave only the entries that a table got first: common words are met early."""
    if len(known) > most:
        first = list(islice(known.items(), most))
        known.clear()
        known.update(first)


class ChunkEncoder(dict):
    """Chunk -> value made from its ids, remembered up to ``MAX_CACHED`` chunks.

    ``look_up(word)`` gives a word's ids or None for a word that must be merged.
    """

    def __init__(self, bpe: WordBpe, make: Callable[[list[int]], object],
                 look_up: Callable[[str], list[int] | None] | None = None):
        super().__init__()
        self.bpe, self._make, self._look_up = bpe, make, look_up
        self._merged: dict[str, array] = {}

    def __missing__(self, chunk: str):
        ids: list[int] = []
        words = self.bpe.words(chunk)
        for word in words:
            got = self._merged.get(word)
            if got is None:
                got = (self._look_up and self._look_up(word)) or self.bpe.merge(word)
                if len(words) > 1:  # a chunk of one word is remembered as a chunk
                    self._merged[word] = array("I", got)  # a list takes several times the memory
            ids += got
        value = self[chunk] = self._make(ids)
        return value

    def forget_rare(self) -> None:
        """Keep common chunks only.  To be called when a task ends, as Spark's Python workers live on."""
        _keep_first(self, KEPT)
        _keep_first(self._merged, KEPT)

    def values_of(self, text: str | None) -> list:
        """The values of a text's chunks and special tokens, in order."""
        if not text:
            return []
        if len(self) > MAX_CACHED or len(self._merged) > MAX_CACHED:
            self.forget_rare()
        out: list = []
        for special, part in self.bpe.segments(text):
            if special:
                out.append(self._make([self.bpe.special[part]]))
            else:
                out += map(self.__getitem__, normalised_chunks(part))
        return out
