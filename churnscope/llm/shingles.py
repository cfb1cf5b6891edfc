"""Word shingles as 64-bit hashes: lower-cased A-Z, words divided by ASCII white space."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each of their bits depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def chained(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive values, in order."""
    runs = len(hashes) - width + 1
    total = hashes[:runs]
    for k in range(1, width):
        total = total * _STEP + hashes[k : k + runs]
    return mixed(total)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct shingles of ``width`` words; a shorter text is one shingle, an empty one has none."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return np.unique(chained(word_hashes(words), min(width, len(words)))) if words else np.empty(0, np.uint64)
