"""Words of a text as 64-bit hashes, and hashes of runs of words."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

ODD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio: spreads nearby values


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words; empty if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(length):
        mixed = (mixed ^ words[i : i + n]) * ODD
        mixed ^= mixed >> np.uint64(29)
    return mixed
