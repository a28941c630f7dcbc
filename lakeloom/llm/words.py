"""Texts as arrays of word numbers, for comparing them word by word."""

from __future__ import annotations

from zlib import crc32

import numpy as np

# ASCII white space, control characters and punctuation all separate words.
_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_numbers(text: str) -> np.ndarray:
    """A 32-bit number for each word of the text, lower-cased, without punctuation."""
    words = text.lower().encode("utf-8", "replace").translate(_SPACED).split()
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def run_hashes(numbers: np.ndarray, picked: tuple[int, ...]) -> np.ndarray:
    """For each run of words, a 64-bit hash of those at the ``picked`` places in it."""
    n = max(0, len(numbers) - picked[-1])
    total = np.zeros(n, np.uint64)
    for place in picked:
        total = total * np.uint64(0x9E3779B97F4A7C15) + numbers[place : place + n] + np.uint64(1)
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))
