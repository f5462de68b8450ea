"""Quality rules on repetition: suffix arrays over the words of each text.

A suffix array lists the suffixes of a text in sorted order, so suffixes that begin alike
lie next to each other, and the longest common prefixes of neighbours (LCP) form intervals:
each interval is a passage that occurs once per suffix in it. The deepest interval around a
suffix gives the longest passage that begins there and occurs elsewhere too. The union of
these spans is the union of all maximal repeated passages of the text.

A text is kept if the repeated passages cover a limited share of it and none is too long, in words
or for the length of the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import as_bytes, free_memory, maxima, spans, sums, words

#: Words in the windows that the plain rule counts, and the least length of a passage that is looked for.
WINDOW = 5
SYMBOLS = "#*$%&|<>"
#: Words handled at once; a longer text is handled alone.
BATCH_WORDS = 250_000
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, covered_words long, longest_repeat long"


@dataclass(frozen=True)
class RepetitionLimits:
    """What a kept text may repeat: passages of ``passage`` words or more count as repeats.

    The longer a passage, the less likely it recurs by chance, so long ones may cover half of what the
    plain rule grants to 5-word windows. A passage that stands twice covers twice its length: with
    ``longest_share`` one passage alone may take 8 % of a text, and only several together ``covered``.
    """

    passage: int = 10
    covered: float = 0.1
    longest: int = 100
    longest_share: float = 0.04


def repeat_lengths(symbols: np.ndarray, least: int) -> np.ndarray:
    """For each position, the length of the longest passage from there that also begins elsewhere.

    Lengths under ``least`` may be given as 0. The suffix array is built by prefix doubling: each
    round sorts only the suffixes that still tie, by twice as many symbols as before. The ranks
    of all rounds are kept, and the common prefix of two neighbours is read off them from the
    longest step to the shortest.
    """
    n = len(symbols)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    suffixes = np.argsort(symbols)
    ordered = symbols[suffixes]
    first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    tied = np.arange(n)
    rank = np.full(n + 1, -1, dtype=np.int64)
    levels: list[np.ndarray] = []
    step = 0
    while True:
        at = suffixes[tied]
        rank = rank.copy()
        rank[at] = tied[np.maximum.accumulate(np.where(first, np.arange(len(tied)), 0))]
        levels.append(rank)
        tied_still = ~(first & np.concatenate((first[1:], [True])))
        tied = tied[tied_still]
        if not len(tied):
            break
        step = 2 * step or 1
        at = suffixes[tied]
        key = rank[at] * (n + 1) + rank[np.minimum(at + step, n)] + 1
        order = np.argsort(key)
        suffixes[tied] = at[order]
        key = key[order]
        first = np.concatenate(([True], key[1:] != key[:-1]))

    level = min(int(least).bit_length() - 1, len(levels) - 1)
    near = levels[level][suffixes]
    slots = np.flatnonzero(near[1:] == near[:-1]) + 1
    one, two = suffixes[slots - 1], suffixes[slots]
    common = np.zeros(len(slots), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        common += (levels[k][one + common] == levels[k][two + common]).astype(np.int64) << k
    lcp = np.zeros(n + 1, dtype=np.int64)
    lcp[slots] = common
    lengths = np.empty(n, dtype=np.int64)
    lengths[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    return lengths


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Whether each position lies in a repeated passage of at least ``least`` symbols."""
    starts = np.flatnonzero(lengths >= least)
    edges = np.bincount(starts, minlength=len(lengths) + 1) - np.bincount(starts + lengths[starts], minlength=len(lengths) + 1)
    return np.cumsum(edges)[:-1] > 0


def _measure(texts: list[bytes], passage: int) -> list[np.ndarray]:
    """The measures of several texts, computed over one array of their words."""
    tokens = [words(t) for t in texts]
    bounds = spans([len(t) for t in tokens])
    ids: dict[bytes, int] = defaultdict(count().__next__)
    symbols = np.fromiter((i for t in tokens for i in map(ids.__getitem__, t)), dtype=np.int64, count=int(bounds[-1]))
    symbols += np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(bounds)) << 32  # no passage crosses two texts
    lengths = repeat_lengths(symbols, min(WINDOW, passage))
    plain = [t.decode("utf-8", "replace") for t in texts]
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    return [
        np.diff(bounds),
        np.array([len(t) - sum(map(t.count, " \t\n\v\f\r")) for t in plain]),
        np.array([sum(map(t.count, SYMBOLS)) for t in plain]),
        np.array([len(x) - len(set(x)) for x in lines]),
        sums(covered(lengths, WINDOW), bounds),
        sums(covered(lengths, passage), bounds),
        maxima(np.where(lengths >= passage, lengths, 0), bounds, 0),
    ]


def measure_repetition(df: DataFrame, keep: Sequence[str], text: str, passage: int = RepetitionLimits.passage) -> DataFrame:
    """Measures of each row's whole text: the columns ``keep`` and those of ``MEASURES``.

    A null or empty text has zeros. Rows are independent: repeated rows and null keys give a row each.
    Memory holds one batch of words, or one text where that is longer.
    """
    source = df.select(*keep, as_bytes(text).alias("text of the row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep)).to_pylist()
            begin = size = 0
            for i, value in enumerate(texts):
                size += len(value)
                if size >= 6 * BATCH_WORDS or i == len(texts) - 1:
                    found = _measure(texts[begin : i + 1], passage)
                    yield pa.RecordBatch.from_arrays([*batch.slice(begin, i + 1 - begin).columns[: len(keep)], *(pa.array(x, pa.int64()) for x in found)], names)
                    begin, size = i + 1, 0
        free_memory()

    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep), MEASURES])
    names = [*keep, *(x.split()[0] for x in MEASURES.split(", "))]
    return source.mapInArrow(run, schema)


def judge_repetition(df: DataFrame, keep: Sequence[str], text: str, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The measures with ``base_failed`` and ``kept``.

    ``base_failed``: under 10 words, or over a fifth of the words in 5-word windows that occur
    twice. ``kept``: not ``base_failed``, and within the limits on repeated passages.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    longest = F.least(F.lit(limits.longest), limits.longest_share * F.col("n_words"))
    within = (F.col("covered_words") <= limits.covered * F.col("n_words")) & (F.col("longest_repeat") <= longest)
    return measure_repetition(df, keep, text, limits.passage).withColumn("base_failed", failed).withColumn("kept", ~failed & within)
