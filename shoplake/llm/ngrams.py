"""Hashed character n-grams of many byte strings at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def hashed_ngrams(data: np.ndarray, lengths: range, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the bucket of the n-gram that begins at each byte or code point of ``data`` (as many as fit)."""
    state = np.zeros(len(data), dtype=np.uint64)
    for n in range(1, lengths.stop):
        if len(data) < n:
            return
        state = (state[: len(data) - n + 1] + data[n - 1 :] + np.uint64(n)) * _FACTOR
        state ^= state >> np.uint64(29)
        if n in lengths:
            yield n, (state % np.uint64(buckets)).astype(np.int64)


def word_ngrams(found: list[bytes], lengths: range, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word with a space at either end, and the number of the word of each."""
    data = np.frombuffer(b" " + b" ".join(found) + b" ", dtype=np.uint8)
    space = data == 32
    gaps = np.concatenate(([0], np.cumsum(space)))  # spaces before each byte
    ids, owners = [], []
    for n, hashed in hashed_ngrams(data, lengths, buckets):
        start = np.arange(len(hashed))
        inside = gaps[start + n - 1] == gaps[np.minimum(start + 1, len(data))]  # a space may only begin or end it
        ids.append(hashed[inside])
        owners.append((gaps[start + 1] - 1)[inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(ids)[order], owner[order]
