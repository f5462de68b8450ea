"""Similarity digests of texts from their improbable features.

A window of bytes begins at every byte, so texts need no white space. The entropy of a window tells
how varied it is; how common that entropy is in the corpus ranks the window, the rarer the better.
Among neighbouring windows the best one is chosen as a feature, by its content alone, so a passage
yields the same features wherever it stands. Short texts choose among fewer neighbours and so keep
several features. Features go into Bloom filters of fixed size, a new one whenever the last is full.
Two digests are compared by the bits that their filters share beyond what chance gives. What two
texts share in passages shorter than a window is not seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import as_bytes, spans

WINDOW = 32
#: Windows among which one is chosen, as a power of two; short texts halve it until it is an eighth of their windows.
NEIGHBOUR_BITS = 6
LEVELS = 64
#: Entropy, in levels, below which a window is so monotonous that any other is preferred.
DULL = 16
FILTER_BITS = 2048
FILTER_FEATURES = 128
HASHES = 5
BATCH_BYTES = 1 << 20
#: Windows handled at once, few enough to stay in the processor's cache.
BLOCK = 1 << 15
_ODD = np.random.default_rng(7).integers(0, 1 << 63, WINDOW // 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: n log2 n in whole steps, so that sums are exact and equal windows have equal entropy.
_TERM = np.array([0, *(round(n * np.log2(n) * (1 << 16)) for n in range(1, WINDOW + 1))], dtype=np.int64)
_GROWTH = np.append(0, np.diff(_TERM)).astype(np.int32)
_MOST = int(_TERM[WINDOW])
_CONTENT = np.uint64((1 << 56) - 1)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end and their bounds; a text under one window in length is padded to one."""
    texts = [t if len(t) >= WINDOW or not t else t.ljust(WINDOW, b"\0") for t in texts]
    return np.frombuffer(b"".join(texts), dtype=np.uint8), spans([len(t) for t in texts])


def _blocks(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of ``data`` with up to ``BLOCK`` windows each, and where they begin."""
    for begin in range(0, len(data) - WINDOW + 1, BLOCK):
        yield begin, data[begin : begin + BLOCK + WINDOW - 1]


def _levels(data: np.ndarray) -> np.ndarray:
    """The entropy of the window at each byte in ``LEVELS`` equal steps.

    From one window to the next one byte leaves and one enters; how often each of them is in its
    window gives the change of the entropy.
    """
    n = len(data) - WINDOW + 1
    leaving, entering = np.ones(len(data), dtype=np.uint8), np.ones(len(data), dtype=np.uint8)
    for k in range(1, WINDOW):
        same = (data[:-k] == data[k:]).view(np.uint8)
        leaving[:-k] += same
        entering[k:] += same
    counts = np.bincount(data[:WINDOW], minlength=256)
    change = _GROWTH[entering[WINDOW:]] - _GROWTH[leaving[: n - 1]]
    spent = np.cumsum(np.append(_TERM[counts].sum(), change))
    return np.minimum((_MOST - spent) * LEVELS // _MOST, LEVELS - 1)


def _worths(data: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For the window at each byte its rank in the highest byte and a hash of its content below; the least is the best."""
    worth = np.empty(max(0, len(data) - WINDOW + 1), dtype=np.uint64)
    high = ranks.astype(np.uint64) << np.uint64(56)
    for begin, part in _blocks(data):
        n = len(part) - WINDOW + 1
        lanes = np.lib.stride_tricks.sliding_window_view(part, 8).copy().view(np.uint64).ravel()
        features = np.zeros(n, dtype=np.uint64)
        for i, odd in enumerate(_ODD):
            features ^= lanes[8 * i : 8 * i + n]
            features *= odd
            features ^= features >> np.uint64(32)
        worth[begin : begin + n] = high[_levels(part)] | (features >> np.uint64(8))
    return worth


def _features(worth: np.ndarray) -> np.ndarray:
    """The contents chosen from one text's windows, each once, in the order in which they come up."""
    for k in range(min(NEIGHBOUR_BITS, max(0, (len(worth) // 8).bit_length() - 1))):
        worth = np.minimum(worth[: -(1 << k)], worth[1 << k :])  # now the best of 2 << k windows
    worth = worth[np.concatenate(([True], worth[1:] != worth[:-1]))]
    found, first = np.unique(worth, return_index=True)
    return found[np.argsort(first)] & _CONTENT


def _parts(texts: list[bytes]) -> Iterator[list[bytes]]:
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BATCH_BYTES or i == len(texts) - 1:
            yield texts[begin : i + 1]
            begin, size = i + 1, 0


def entropy_ranks(df: DataFrame, text: str) -> np.ndarray:
    """The rank of each entropy level, 0 for the rarest over all windows of all texts; dull levels come last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, dtype=np.int64)
        for batch in batches:
            for texts in _parts(batch.column(0).to_pylist()):
                data, bounds = _joined(texts)
                whole = np.ones(len(data), dtype=bool)
                for end in bounds[1:]:
                    whole[max(0, end - WINDOW + 1) : end] = False  # such a window would reach into the next text
                for begin, part in _blocks(data):
                    levels = _levels(part)
                    total += np.bincount(levels[whole[begin : begin + len(levels)]], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int64()), pa.array(total)], ["level", "n"])

    found = df.select(as_bytes(text).alias("text")).mapInArrow(run, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LEVELS, dtype=np.int64)
    for row in found:
        counts[row["level"]] = row["n"]
    ranks = np.empty(LEVELS, dtype=np.int64)
    ranks[np.lexsort((np.arange(LEVELS), counts, np.arange(LEVELS) < DULL))] = np.arange(LEVELS)
    return ranks


def digests(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """The chained filters of each text, end to end; none for an empty text."""
    data, bounds = _joined(texts)
    worth = _worths(data, ranks)
    chosen = [_features(worth[a : b - WINDOW + 1]) if b > a else worth[:0] for a, b in zip(bounds[:-1], bounds[1:])]
    begins = spans([len(c) for c in chosen])
    features = np.concatenate([*chosen, worth[:0]])
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    filters = -(-np.diff(begins) // FILTER_FEATURES)
    offsets = spans(list(filters))
    number = offsets[owner] + (np.arange(len(owner)) - begins[owner]) // FILTER_FEATURES
    bits = np.zeros(int(offsets[-1]) * FILTER_BITS, dtype=bool)
    for i in range(HASHES):
        bits[number * FILTER_BITS + ((features >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
    packed = np.packbits(bits).tobytes()
    size = FILTER_BITS // 8
    return [packed[i * size : j * size] for i, j in zip(offsets[:-1], offsets[1:])]


def fingerprint_texts(df: DataFrame, keep: Sequence[str], texts: Sequence[str], ranks: np.ndarray) -> DataFrame:
    """The columns ``keep`` and, for each column of ``texts``, its digest (binary) in ``<column>_fingerprint``.

    Whole texts are read; a null text counts as empty and has an empty digest. Equal texts have equal
    digests, and those that meet in one batch are digested once.
    """
    names = [*keep, *(f"{t}_fingerprint" for t in texts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(len(keep) + i).to_pylist() for i in range(len(texts))]
            different = list(dict.fromkeys(t for c in columns for t in c))
            found = dict(zip(different, (d for part in _parts(different) for d in digests(part, ranks))))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *(pa.array([found[t] for t in c], pa.binary()) for c in columns)], names)

    kept = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep)
    source = df.select(*keep, *(as_bytes(t).alias(f"text {i}") for i, t in enumerate(texts)))
    return source.mapInArrow(run, ", ".join([kept, *(f"`{n}` binary" for n in names[len(keep) :])]))


def likeness(one: bytes, two: bytes) -> float:
    """0 to 1: the mean, over the filters of the shorter digest, of the best match among the other's filters.

    A match is the share of common bits above what two unrelated filters have in common.
    Two empty digests are alike, an empty one and another are not.
    """
    if one == two:
        return 1.0
    if not one or not two:
        return 0.0
    short, long = sorted((np.frombuffer(x, dtype=np.uint64).reshape(-1, FILTER_BITS // 64) for x in (one, two)), key=len)
    own, other = (np.bitwise_count(x).sum(axis=1).astype(np.float64) for x in (short, long))
    total = 0.0
    for bits, n in zip(short, own):
        common = np.bitwise_count(long & bits).sum(axis=1)
        chance = n * other / FILTER_BITS
        chance = chance + 2 * np.sqrt(chance)
        most = np.minimum(n, other)
        total += np.clip((common - chance) / np.maximum(most - chance, 1.0), 0.0, 1.0).max()
    return float(total / len(short))


def alike(one: str, two: str) -> Column:
    """The likeness of two digest columns."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x or b"", y or b"") for x, y in zip(a, b)], dtype="float64")

    return compare(F.col(one), F.col(two))
