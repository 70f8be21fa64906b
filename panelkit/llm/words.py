"""Words of whole texts as 64-bit hashes, the same on every machine."""

from __future__ import annotations

import numpy as np
import xxhash

MAX_CACHED = 200_000

# Odd multipliers that mix a word's hash with its place in a sequence.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def words_of(text: str | None) -> list[bytes]:
    """The runs of bytes other than space, tab, line feed, vertical tab, form feed and return."""
    return text.encode("utf-8", "replace").split() if text else []


class WordHashes(dict):
    """Word -> 64-bit hash, remembered while the table stays small."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > MAX_CACHED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(32))) * _FOLD
    x = (x ^ (x >> np.uint64(29))) * _SPREAD
    return x ^ (x >> np.uint64(32))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return hashes[:0]
    out = hashes[:n].copy()
    for i in range(1, length):
        out = mixed(out) + hashes[i:i + n]
    return mixed(out)
