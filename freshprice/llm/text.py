"""Words, shingles and hashes of texts, as the corpus operators share them.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  A null text is an empty text.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Separators as a character class for Spark's regular expressions.
SPACES = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def word_bytes(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def mix64(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that scatters close values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def mix32(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers that scatters close values."""
    x = x ^ (x >> np.uint32(16))
    x = x * np.uint32(0x85EBCA6B)
    x = x ^ (x >> np.uint32(13))
    x = x * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a text.

    A text of fewer words than ``size`` has its whole word sequence as its only shingle; one
    without words has none.
    """
    words = word_bytes(text)
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - size + 1
    rolled = hashes[:count]
    for i in range(1, size):
        rolled = mix64(rolled) + hashes[i : i + count]
    return np.unique(mix64(rolled))
