"""Words and runs of words as arrays of hashes, for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Texts are handled in chunks of about so many characters, which bounds memory.
CHUNK_CHARACTERS = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(texts: pd.Series) -> Iterator[tuple[int, list[list[str]]]]:
    """The words of every text, in runs of whole texts with the position of the first."""
    start, size, found = 0, 0, []
    for i, text in enumerate(texts):
        found.append(text.split() if text else [])
        size += len(text or "")
        if size >= CHUNK_CHARACTERS:
            yield start, found
            start, size, found = i + 1, 0, []
    if found:
        yield start, found


def flatten(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words as codes into an array of distinct ones, and for each text the position of its first word."""
    words = np.array([word for text in texts for word in text], dtype=object)
    codes, distinct = pd.factorize(words)
    return codes, np.asarray(distinct, dtype=object), np.cumsum([0, *map(len, texts)])


def hashes(words: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(words, categorize=False) if len(words) else np.empty(0, dtype=np.uint64)


def windows(hashed: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, at the position of its first word."""
    n = len(hashed) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total = (total ^ hashed[i : i + n]) * MULTIPLIER
        total ^= total >> np.uint64(29)
    return total
