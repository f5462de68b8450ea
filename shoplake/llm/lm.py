"""Scoring texts with a log-bilinear language model.

The vocabulary is the corpus's most frequent words, a class for all other words and the end of a
text. The two words before a position predict a vector, each through weights for its distance, and
the vector's product with a word's own vector gives that word's score. Training uses
noise-contrastive estimation: the model learns to tell the word that follows from words drawn at
random, so no step sums over the vocabulary. For scoring, the sums over the vocabulary that make
probabilities add up to one are needed for pairs of context words only, and one matrix product
gives them all. A rare word takes its share, by its count in the corpus, of the rare words' class.

Counts of rare words grow with the corpus, so they are never gathered in one place: texts are dealt
into chunks, every chunk states its words once, the counts are summed by word and sent back to the
chunks that use them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import as_bytes, saved, spans, sums, words

VOCABULARY = 2048  # at most 65,536
SIZE = 16
#: Words drawn as noise for each group of positions.
NOISE = 8
GROUP = 32
BATCH = 4096
#: Texts (about) that the first fit on the driver uses; all training texts refine it afterwards.
FIRST_TEXTS = 2_000
FIRST_STEPS = 600
CHUNK_BITS = 13  # texts per chunk, as a power of two
BLOCK_WORDS = 500_000
#: Stands for the end of a text; no word holds white space.
END = b"\n"


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


class Bilinear:
    """Parameters and training steps of the log-bilinear model; classes are numbers."""

    def __init__(self, counts: np.ndarray, parameters: np.ndarray | None = None, rate: float = 0.1, settled: float = 1e-2):
        n = len(counts)
        share = (counts + 1) / (counts + 1).sum()
        if parameters is None:
            draw = np.random.default_rng(0)
            vectors = draw.normal(0, 0.1, 2 * n * SIZE)
            parameters = np.concatenate((vectors, np.ones(2 * SIZE), np.log(share))).astype(np.float32)
        self.parameters = parameters.copy()
        context, own, distance, self.bias = np.split(self.parameters, np.cumsum([n * SIZE, n * SIZE, 2 * SIZE]))
        self.context, self.own, self.distance = context.reshape(n, SIZE), own.reshape(n, SIZE), distance.reshape(2, SIZE)
        self.noise_bias = np.log(NOISE * share).astype(np.float32)
        self.reach = np.cumsum(share)
        self.rate = rate
        self.seen = [np.full((n, 1), settled, dtype=np.float32) for _ in range(3)]
        self.draw = np.random.default_rng(1)

    def _move(self, values: np.ndarray, seen: np.ndarray, ids: np.ndarray, pushes: np.ndarray) -> None:
        order = np.argsort(ids.astype(np.uint16), kind="stable")
        ordered = ids[order]
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        at = ordered[first]
        push = np.add.reduceat(pushes[order], first, axis=0)
        seen[at] += (push**2).mean(axis=1, keepdims=True)
        values[at] += self.rate * push / np.sqrt(seen[at])

    def step(self, before: np.ndarray, last: np.ndarray, word: np.ndarray) -> None:
        """Learn that ``word`` follows the words ``before`` and ``last``; the number of positions is a multiple of ``GROUP``."""
        groups = len(word) // GROUP
        noise = np.minimum(np.searchsorted(self.reach, self.draw.random((groups, NOISE))), len(self.bias) - 1)
        one, two = self.context[last], self.context[before]
        predicted = one * self.distance[0] + two * self.distance[1]
        grouped = predicted.reshape(groups, GROUP, SIZE)
        own, other = self.own[word], self.own[noise]
        free = self.bias - self.noise_bias
        up = 1 - _chance((predicted * own).sum(axis=1) + free[word])
        down = -_chance(grouped @ other.transpose(0, 2, 1) + free[noise][:, None, :])
        pull = up[:, None] * own + (down @ other).reshape(-1, SIZE)
        ids = np.concatenate((word, noise.ravel()))
        away = (down.transpose(0, 2, 1) @ grouped).reshape(-1, SIZE)
        self._move(self.own, self.seen[0], ids, np.concatenate((up[:, None] * predicted, away)))
        self._move(self.bias[:, None], self.seen[1], ids, np.concatenate((up, down.sum(axis=1).ravel()))[:, None])
        self._move(self.context, self.seen[2], np.concatenate((last, before)), np.concatenate((pull * self.distance[0], pull * self.distance[1])))

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each word after each last word and each word before it, and the log of the sum over all words."""
        last = (self.context * self.distance[0]) @ self.own.T
        before = (self.context * self.distance[1]) @ self.own.T + self.bias
        high, low = last.max(axis=1, keepdims=True), before.max(axis=1, keepdims=True)
        total = np.exp(last - high) @ np.exp(before - low).T
        return last, before, np.log(np.maximum(total, 1e-30)) + high + low.T


@dataclass(frozen=True)
class LanguageModel:
    """The classes of frequent words, the tables of their scores, and what the counts add up to."""

    classes: dict[bytes, int]
    tables: tuple[np.ndarray, np.ndarray, np.ndarray]
    tokens: int
    kinds: int
    rare_tokens: int
    rare_kinds: int


def _contexts(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The class before last and the last class at each position; ends of texts stand before each text."""
    last = np.concatenate(([end], ids[:-1]))
    before = np.concatenate(([end, end], ids[:-2]))[: len(ids)]
    before[bounds[:-1]] = end  # a text's first word follows the end before it, and so does the second
    before[bounds[:-1][np.diff(bounds) > 1] + 1] = end
    return before, last


def _numbers(texts: list[bytes], classes: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all words and ends, and the bounds of the texts."""
    rare = len(classes)
    tokens = [words(t.lower()) for t in texts]
    bounds = spans([len(t) + 1 for t in tokens])
    find = classes.get
    return np.array([find(w, rare) for t in tokens for w in (*t, END)], dtype=np.int64), bounds


def _learn(model: Bilinear, ids: np.ndarray, bounds: np.ndarray, end: int, steps: int | None = None) -> None:
    """Steps over all positions in random order, or as many as ``steps`` says."""
    before, last = _contexts(ids, bounds, end)
    done = 0
    while done < (steps or 1):
        order = model.draw.permutation(len(ids))
        for begin in range(0, len(ids), BATCH):
            at = order[begin : begin + BATCH]
            at = np.resize(at, -(-len(at) // GROUP) * GROUP)
            model.step(before[at], last[at], ids[at])
            done += 1
            if done == steps:
                return


def _in_blocks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Lists of texts of about ``BLOCK_WORDS`` words."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= 6 * BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def word_counts(texts: DataFrame, path: str) -> DataFrame:
    """Each word of each chunk with its count in all training texts: ``chunk``, ``word``, ``n``, ``first`` (in one row per word).

    ``texts`` has ``chunk``, ``learn`` and ``text``. A word has one row per chunk at most, however
    often it occurs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(chunk: int, found: Counter) -> Iterator[pa.RecordBatch]:
            names, numbers = list(found), list(found.values())
            for i in range(0, len(names), 100_000):
                part = names[i : i + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(part), pa.int64()), pa.array(part, pa.binary()), pa.array(numbers[i : i + 100_000], pa.int64())], ["chunk", "word", "here"])

        now, found = None, Counter()
        for batch in batches:
            for chunk, learn, text in zip(*(c.to_pylist() for c in batch.columns)):
                if chunk != now:
                    yield from rows(now, found)
                    now, found = chunk, Counter()
                tokens = words(text.lower())
                tokens.append(END)
                if learn:
                    found.update(tokens)
                else:
                    for token in tokens:
                        found.setdefault(token, 0)
        yield from rows(now, found)

    said = texts.select("chunk", "learn", "text").mapInArrow(run, "chunk long, word binary, here long")
    same = Window.partitionBy("word")
    return saved(said.select("chunk", "word", F.sum("here").over(same).alias("n"), (F.row_number().over(same.orderBy("chunk")) == 1).alias("first")), path)


def train_language_model(texts: DataFrame, counts: DataFrame, vocabulary: int = VOCABULARY) -> LanguageModel:
    """Fit the model: a first fit on the driver over a bounded sample, then one pass over all training texts.

    In the pass each task refines the first fit on its own texts; the average of all tasks' parameters,
    weighted by their words and added up in a tree, is the model.
    """
    kinds = counts.where("first and n > 0")
    total = kinds.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds"), F.coalesce(F.max(F.when(F.col("word") == F.lit(END), F.col("n"))), F.lit(0)).alias("ends")).first()
    top = kinds.where(F.col("word") != F.lit(END)).orderBy(F.desc("n"), "word").limit(vocabulary - 2).select("word", "n").collect()
    classes = {bytes(r["word"]): i for i, r in enumerate(top)} | {END: len(top)}
    frequent = sum(r["n"] for r in top)
    rare = total["tokens"] - frequent - total["ends"]
    each = np.array([*(r["n"] for r in top), total["ends"], rare], dtype=np.float64)
    end = len(top)

    learn = texts.where("learn")
    chance = min(1.0, FIRST_TEXTS / max(1, total["ends"]))
    sample = learn.where(F.pmod(F.xxhash64("key", "text"), F.lit(1 << 20)) < chance * (1 << 20)).select("key", "text").distinct().select("text").collect()
    model = Bilinear(each)
    if sample:
        _learn(model, *_numbers(sorted(bytes(r["text"]) for r in sample), classes), end, FIRST_STEPS)
    first = model.parameters

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = Bilinear(each, first, rate=0.05, settled=1.0), 0
        for block in _in_blocks(t for batch in batches for t in batch.column(0).to_pylist()):
            ids, bounds = _numbers(block, classes)
            _learn(own, ids, bounds, end)
            seen += len(ids)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), pa.array([own.parameters.tobytes()], pa.binary())], ["seen", "parameters"])

    refined = learn.select("text").mapInArrow(refine, "seen double, parameters binary").rdd
    weighted = refined.map(lambda r: (r["seen"], r["seen"] * np.frombuffer(r["parameters"], dtype=np.float32).astype(np.float64)))
    if sample:
        seen, added = weighted.treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        model = Bilinear(each, (added / seen).astype(np.float32))
    return LanguageModel(classes, model.tables(), total["tokens"], total["kinds"], rare, max(0, total["kinds"] - len(top) - (total["ends"] > 0)))


def score_texts(df: DataFrame, key: str, text: str, learn, folder: str, vocabulary: int = VOCABULARY) -> DataFrame:
    """Log10 probability of each row's whole text under a model learnt from the rows where ``learn`` (a column) is true.

    Returns ``key``, ``learn``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (word frequencies alone) and ``score`` (the model). Letters A to Z
    are lower-cased. Null texts count as empty and consist of their end. Without training texts all
    words are equally unknown. Repeated rows and null keys are scored like any others.
    """
    chunk = F.shiftright(F.monotonically_increasing_id(), CHUNK_BITS)
    texts = df.select(F.col(key).alias("key"), learn.alias("learn"), as_bytes(text).alias("text")).withColumn("chunk", chunk)
    texts.write.option("compression", "zstd").parquet(f"{folder}/texts")
    texts = df.sparkSession.read.schema(texts.schema).parquet(f"{folder}/texts")
    counts = word_counts(texts, f"{folder}/counts")
    model = train_language_model(texts, counts, vocabulary)
    shared = df.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the vocabulary's
    names = ["key", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        last_table, before_table, sum_table = model.tables
        end, rare = model.classes[END], len(model.classes)
        every = np.log10(model.tokens + 0.5 * (model.kinds + 1))
        rare_all = np.log10(model.rare_tokens + 0.5 * (model.rare_kinds + 1))
        now, places, numbers, finished = None, {}, [], None
        for batch in batches:
            chunks, are_texts = batch.column("chunk").to_numpy(), batch.column("is_text").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((chunks[1:] != chunks[:-1]) | (are_texts[1:] != are_texts[:-1])) + 1
            for begin, stop in zip([0, *edges], [*edges, len(chunks)]):
                part = batch.slice(begin, stop - begin)
                if chunks[begin] != now:
                    now, places, numbers, finished = chunks[begin], {}, [], None
                if not are_texts[begin]:
                    for word, n in zip(part.column("word").to_pylist(), part.column("n").to_pylist()):
                        if word not in places:
                            places[word] = len(places)
                            numbers.append(n)
                    continue
                if finished is None:
                    seen = np.array(numbers, dtype=np.int64)
                    finished = seen, np.log10(seen + 0.5), np.fromiter((model.classes.get(w, rare) for w in places), dtype=np.int64, count=len(places))
                seen, logs, classes = finished
                at = 0
                for block in _in_blocks(part.column("text").to_pylist()):
                    tokens = [words(t.lower()) for t in block]
                    bounds = spans([len(t) + 1 for t in tokens])
                    ids = np.fromiter((i for t in tokens for i in map(places.__getitem__, (*t, END))), dtype=np.int64, count=int(bounds[-1]))
                    kinds = classes[ids]
                    before, last = _contexts(kinds, bounds, end)
                    likely = (last_table[last, kinds] + before_table[before, kinds] - sum_table[last, before]) / np.log(10)
                    likely = likely + np.where(kinds == rare, logs[ids] - rare_all, 0.0)
                    rows = part.slice(at, len(block))
                    at += len(block)
                    n = np.diff(bounds)
                    columns = [n, sums(seen[ids] > 0, bounds), np.full(len(block), model.tokens, dtype=np.int64), sums(logs[ids], bounds) - n * every, sums(likely, bounds)]
                    yield pa.RecordBatch.from_arrays([rows.column("key"), rows.column("learn"), *map(pa.array, columns)], names)

    # A chunk's words come before its texts, so a task holds one chunk's words and lets the texts pass.
    said = counts.select("chunk", F.lit(False).alias("is_text"), "word", "n")
    whole = said.unionByName(texts.withColumn("is_text", F.lit(True)), allowMissingColumns=True)
    dealt = whole.repartitionByRange("chunk").sortWithinPartitions("chunk", "is_text")
    schema = f"key {df.schema[key].dataType.simpleString()}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.mapInArrow(run, schema).withColumnRenamed("key", key)
