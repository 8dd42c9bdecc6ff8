"""Word shingles of a text as sets of 64-bit hashes, for use inside Arrow batches."""

from __future__ import annotations

import numpy as np
import xxhash

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def word_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, by the position of its first word."""
    n = len(hashes) - width + 1
    runs = np.full(n, width, np.uint64)
    for i in range(width):
        runs = mix(runs * _GOLDEN + hashes[i:n + i])
    return runs


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``k`` words. Fewer than ``k`` words make one
    shingle of the whole text; no words make an empty set."""
    hashes = word_hashes(words(text))
    if not len(hashes):
        return hashes
    return np.unique(word_runs(hashes, min(k, len(hashes))))
