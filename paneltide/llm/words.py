"""Words of a text and their 64-bit hashes, shared by the text operators.

A word is a longest run of characters other than the space and the control
characters tab to carriage return; ``bytes.split`` cuts at exactly these.
"""

from __future__ import annotations

import numpy as np
import xxhash

SPACES = b" \t\n\x0b\x0c\r"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8; none for null."""
    return text.encode("utf-8").split() if text else []


def split_lower(text: str | None) -> list[bytes]:
    """The words of ``text`` with A-Z in lower case; other letters stay as they are."""
    return text.encode("utf-8").lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each window of ``size`` consecutive words, in text order."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * _MIX + hashes[i : i + count]
    return mix(out)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of ``text``, A-Z in lower case.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives none.  Two different shingles share a hash with
    probability 2**-64.
    """
    words = split_lower(text)
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(hash_windows(hash_words(words), min(size, len(words))) ^ np.uint64(min(size, len(words))))
