"""Words and word shingles of texts as 64-bit hashes, for use inside Python tasks."""

from __future__ import annotations

import numpy as np
import xxhash

# Words whose hashes a task remembers before it starts afresh.
_REMEMBERED_WORDS = 100_000

_STEP = np.uint64(0x9E3779B97F4A7C15)

# ASCII punctuation becomes a blank when texts are compared by letters and digits only.
_PUNCTUATION = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class _WordHashes(dict):
    """Hash of each word, computed once per Python worker; bounded in size."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hash_of = _WordHashes()


def blank_separated_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and nothing else changed."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words with ASCII punctuation read as blanks."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_PUNCTUATION).split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """One hash for each run of ``width`` words, in text order.

    A shorter text is one shingle, its whole word sequence; no words give none.
    """
    n = len(words)
    if n == 0:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(_hash_of.__getitem__, words), np.uint64, n)
    span = min(width, n)
    total = np.full(n - span + 1, span, np.uint64)
    for i in range(span):
        total = total * _STEP + h[i : n - span + 1 + i]
    return mix(total)


def shingle_set(words: list[bytes], width: int) -> np.ndarray:
    """The distinct shingle hashes, sorted."""
    return np.unique(shingle_hashes(words, width))
