"""Words, word hashes and word shingles of whole texts, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased; every other byte stays as it is.
"""

from __future__ import annotations

import numpy as np
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for a null."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordHashes(dict):
    """64-bit hash of each word, remembered for the words a task has seen lately."""

    def __init__(self, remember: int = 400_000):
        super().__init__()
        self.remember = remember

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.remember:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Values with their bits stirred, so that neighbouring inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` words, in text order; a shorter text is one run, an empty one has none."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for at in range(width):
        total = mixed(total * ODD + hashes[at : at + count])
    return total


def text_shingles(texts: list[np.ndarray], width: int) -> list[np.ndarray]:
    """The shingles of each text's word hashes, as ``shingles`` gives them, computed for all texts at once."""
    ends = np.cumsum([len(text) for text in texts])
    runs = shingles(np.concatenate(texts), width)
    return [runs[end - len(text) : end - width + 1] if len(text) >= width else shingles(text, width) for end, text in zip(ends, texts)]
