"""Toxicity scores from subword embeddings.

A word is the average of the embeddings of its character n-grams, a window of words is the average
of its words, and a linear softmax over the average tells toxic from clean. Embeddings and softmax
are trained together in numpy. A misspelt or inflected word shares most n-grams, and so most of its
vector, with the words seen in training. A text is as toxic as its most toxic window, whatever its
length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import as_bytes, maxima, spans, words
from shoplake.llm.ngrams import word_ngrams

BUCKETS = 1 << 18
LENGTHS = range(3, 7)
SIZE = 8
WINDOW = 5
#: Labelled documents of each class that the model is fitted on at most, chosen by a hash of their key.
EXAMPLES = 4_000
BATCH_BYTES = 4 << 20
BLOCK_WORDS = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings already multiplied by the difference of the two softmax rows, and the bias."""

    grams: np.ndarray
    bias: float


class _Texts:
    """Texts as numbers of their distinct words."""

    def __init__(self, texts: list[bytes]):
        ids: dict[bytes, int] = defaultdict(count().__next__)
        tokens = [np.array(list(map(ids.__getitem__, words(t.lower()))), dtype=np.int64) for t in texts]
        self.bounds = spans([len(t) for t in tokens])
        self.tokens = np.concatenate([*tokens, np.zeros(0, dtype=np.int64)])
        self.words = list(ids)

    def windows(self, worth: np.ndarray) -> np.ndarray:
        """Mean worth of the window that begins at each word; windows are cut at the end of their text."""
        total = np.concatenate(([0.0], np.cumsum(worth[self.tokens])))
        end = np.minimum(np.arange(len(self.tokens)) + WINDOW, np.repeat(self.bounds[1:], np.diff(self.bounds)))
        return (total[end] - total[:-1]) / (end - np.arange(len(self.tokens)))


def _worths(model: ToxicityModel, found: list[bytes]) -> np.ndarray:
    """What each word adds to the toxic side: the mean over its n-grams."""
    worths = []
    for begin in range(0, len(found), BLOCK_WORDS):
        ids, owners = word_ngrams(found[begin : begin + BLOCK_WORDS], LENGTHS, BUCKETS)
        worths.append(np.bincount(owners, weights=model.grams[ids]) / np.bincount(owners))
    return np.concatenate(worths)


class _Trainer:
    """Embeddings and softmax difference under one AdaGrad step rule."""

    def __init__(self, rate: float = 0.3):
        draw = np.random.default_rng(0)
        self.rate = rate
        self.grams = draw.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
        self.softmax = draw.normal(0, 0.5, SIZE).astype(np.float32)
        self.bias = 0.0
        self.seen_grams = np.full(BUCKETS, 1e-6, dtype=np.float32)
        self.seen_softmax = np.full(SIZE + 1, 1e-6)

    def step(self, ids: np.ndarray, shares: np.ndarray, owners: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """One step on bags: ``ids`` with their ``shares`` of the average of bag ``owners`` (sorted)."""
        begins = np.searchsorted(owners, np.arange(len(labels)))
        mean = np.add.reduceat(self.grams[ids] * shares[:, None], begins, axis=0)
        error = ((1 / (1 + np.exp(-(mean @ self.softmax + self.bias))) - labels) * weights).astype(np.float32)
        order = np.argsort(ids, kind="stable")
        distinct, first = np.unique(ids[order], return_index=True)
        push = np.add.reduceat((error[owners] * shares)[order], first)
        gradient = push[:, None] * self.softmax
        self.seen_grams[distinct] += (gradient**2).mean(axis=1)
        change = np.append(error @ mean, error.sum())
        self.seen_softmax += change**2
        self.grams[distinct] -= self.rate * gradient / np.sqrt(self.seen_grams[distinct])[:, None]
        moved = 0.1 * self.rate * change / np.sqrt(self.seen_softmax)
        self.softmax -= moved[:-1].astype(np.float32)
        self.bias -= moved[-1]

    def model(self) -> ToxicityModel:
        return ToxicityModel(self.grams @ self.softmax, float(self.bias))


def fit_toxicity(texts: list[bytes], labels: np.ndarray, epochs: int = 20, batch: int = 128) -> ToxicityModel:
    """Train on labelled texts.

    First each word that several texts use learns the share of toxic texts among them, which
    shows where in a text to look. Then each text is represented by its most toxic window as the
    model sees it, and these windows learn the labels.
    """
    data, trainer, draw = _Texts(texts), _Trainer(), np.random.default_rng(1)
    text_of = np.repeat(np.arange(len(texts)), np.diff(data.bounds))
    pairs = np.unique(data.tokens * len(texts) + text_of)
    used = np.bincount(pairs // len(texts), minlength=len(data.words))
    toxic = np.bincount(pairs // len(texts), weights=labels[pairs % len(texts)], minlength=len(data.words))

    def bags(groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """N-grams, shares and owners of bags of words."""
        bag = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        ids, owners = word_ngrams([data.words[i] for g in groups for i in g], LENGTHS, BUCKETS)
        shares = 1 / (np.bincount(owners)[owners] * np.bincount(bag)[bag[owners]])
        return ids, shares.astype(np.float32), bag[owners]

    common = np.flatnonzero(used >= 3)
    for _ in range(2):
        for part in np.array_split(draw.permutation(common), len(common) // 1024 + 1):
            if len(part):
                share = (toxic[part] + 1) / (used[part] + 2)
                trainer.step(*bags([part[i : i + 1] for i in range(len(part))]), share, np.sqrt(used[part]) / 10)
    full = np.flatnonzero(np.diff(data.bounds))
    balance = len(labels) / (2 * np.maximum(np.bincount(labels.astype(int), minlength=2), 1))  # both classes count alike
    for _ in range(epochs):
        windows = data.windows(_worths(trainer.model(), data.words))
        best = {i: data.bounds[i] + int(np.argmax(windows[data.bounds[i] : data.bounds[i + 1]])) for i in full}
        for part in np.array_split(draw.permutation(full), len(full) // batch + 1):
            if len(part):
                chosen = [data.tokens[best[i] : min(best[i] + WINDOW, data.bounds[i + 1])] for i in part]
                trainer.step(*bags(chosen), labels[part], balance[labels[part].astype(int)])
    return trainer.model()


def score_texts(model: ToxicityModel, texts: list[bytes]) -> np.ndarray:
    """Probability that each text is toxic: that of its most toxic window, of the bias alone for a text without a word."""
    data = _Texts(texts)
    best = np.zeros(len(texts))
    if data.words:
        best = maxima(data.windows(_worths(model, data.words)), data.bounds, 0.0)
    return 1 / (1 + np.exp(-np.clip(best + model.bias, -50, 50)))


def train_toxicity(df: DataFrame, labels: DataFrame, key: str, text: str, label: str, examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from the rows of ``df`` that ``labels`` marks 0 or 1 in ``label``; at most ``examples`` of each class.

    Without labels of both classes every text scores a half.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, label)
    chosen = marked.where(f"`{label}` = 1").orderBy(F.xxhash64(key), key).limit(examples)
    chosen = chosen.unionByName(marked.where(f"`{label}` = 0").orderBy(F.xxhash64(key), key).limit(examples))
    # The chosen labels are few by the bound above, so they go to the texts, not the texts to them.
    rows = df.select(key, as_bytes(text).alias("text")).join(F.broadcast(chosen), key).select("text", label).collect()
    rows.sort(key=lambda r: (r["text"], r[label]))
    marks = np.array([r[label] for r in rows], dtype=np.float64)
    if len(set(marks)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), 0.0)
    return fit_toxicity([r["text"] for r in rows], marks)


def score_toxicity(df: DataFrame, key: str, text: str, model: ToxicityModel) -> DataFrame:
    """``key`` and ``score`` (0 to 1) of each row's whole text; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, begin, size = batch.column(1).to_pylist(), [], 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= BATCH_BYTES or i == len(texts) - 1:
                    found.append(score_texts(model, texts[begin : i + 1]))
                    begin, size = i + 1, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*found, []]))], [key, "score"])

    return df.select(F.col(key), as_bytes(text).alias("text")).mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, score double")
