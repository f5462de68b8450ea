"""Language identification: sparse multinomial logistic regression on TF-IDF of character n-grams.

A text's features are the frequencies of its hashed n-grams of characters, each weighted by how few
documents hold it. Document frequencies come from all labelled documents. The weights are trained
with the follow-the-regularised-leader rule, whose L1 part leaves most of them at exactly zero and
whose L2 part keeps the rest small. A temperature fitted on documents that the training has not
seen then makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplake.llm.common import as_bytes, free_memory, spans
from shoplake.llm.ngrams import hashed_ngrams

BUCKETS = 1 << 15
LENGTHS = range(1, 4)
#: Labelled documents that the regression is fitted on, about; languages share them evenly.
EXAMPLES = 6_000
#: What a language's share is at least, however many languages there are; one with fewer documents gives all.
LEAST_EXAMPLES = 200
UNKNOWN = "und"
#: Characters whose n-grams are held at once; longer texts are summed up block by block.
BLOCK = 1 << 18
#: Scores held at once, one for each character and language; with more languages the blocks are shorter.
SCORES = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row per bucket, document weights included
    bias: np.ndarray
    temperature: float


def characters(text: bytes) -> np.ndarray:
    """The code points of a lower-cased text, so that an n-gram is as many letters in any script."""
    return np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le"), dtype=np.uint32)


def counts(text: bytes) -> np.ndarray:
    """How often each hashed n-gram occurs in a lower-cased text."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    data = characters(text)
    for begin in range(0, len(data), BLOCK):
        for _, hashed in hashed_ngrams(data[begin : begin + BLOCK + LENGTHS.stop - 2], LENGTHS, BUCKETS):
            total += np.bincount(hashed[:BLOCK], minlength=BUCKETS)
    return total


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of ``text`` each n-gram occurs, and the number of rows; one vector of fixed size per task is added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column(0):
                seen = np.zeros(BUCKETS, dtype=bool)
                data = characters(text.as_py())
                for begin in range(0, len(data), BLOCK):
                    for _, hashed in hashed_ngrams(data[begin : begin + BLOCK + LENGTHS.stop - 2], LENGTHS, BUCKETS):
                        seen[hashed] = True
                held += seen
        at = np.append(np.flatnonzero(held), -1)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.append(held[at[:-1]], rows))], ["bucket", "n"])

    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(BUCKETS, dtype=np.int64)
    known = found[found["bucket"] >= 0]
    held[known["bucket"].to_numpy()] = known["n"].to_numpy()
    return held, int(found.loc[found["bucket"] < 0, "n"].sum())


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3, rate: float = 0.5, l1: float = 0.002, l2: float = 0.01) -> np.ndarray:
    """Weights (a row per bucket, the last for the bias) by follow-the-regularised-leader with elastic net."""
    lead = np.zeros((BUCKETS + 1, classes))
    squares = np.zeros((BUCKETS + 1, classes))

    def weights(at):
        z, n = lead[at], squares[at]
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, x = examples[i]
            w = weights(at)
            error = _softmax(x @ w)
            error[labels[i]] -= 1
            gradient = x[:, None] * error
            grown = squares[at] + gradient**2
            lead[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes the labels likeliest, from a fixed scale of candidates."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.5, 20, 81)
    likely = [np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmax(likely))])


def choose_examples(known: DataFrame, examples: int = EXAMPLES) -> list[Row]:
    """``text`` and ``language`` of some rows of every language in ``known`` (``key``, ``text``, ``language``).

    A language gives its even share of ``examples``, more or less, but ``LEAST_EXAMPLES`` at least, or
    all rows if it has fewer. They are chosen by a hash of key and text (rows may share a key or have
    none), the row with the smallest hash always; equal rows count once.
    """
    hashed = known.withColumn("place", F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)))
    found = hashed.groupBy("language").agg(F.count("*").alias("n"), F.min("place").alias("first")).collect()
    if not found:
        return []
    share = max(LEAST_EXAMPLES, examples // len(found))
    last = [(r["language"], max(r["first"], int(min(1.0, share / r["n"]) * (1 << 30)))) for r in found]
    limits = known.sparkSession.createDataFrame(last, StructType([known.schema["language"], StructField("last", LongType())]))
    return hashed.join(F.broadcast(limits), "language").where("place <= last").select("key", "text", "language").distinct().drop("key").collect()


def train_language_model(df: DataFrame, key: str, text: str, language: str, examples: int = EXAMPLES) -> LanguageModel | None:
    """Learn from the rows of ``df`` that have a text and a language; None if there are none.

    Document frequencies cover all of these rows, and every language among them can be predicted. The
    regression sees the rows of ``choose_examples``, so languages count alike, however rare; every
    fifth of a language's only serves to fit the temperature.
    """
    known = df.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(F.col(key).alias("key"), as_bytes(text).alias("text"), F.col(language).alias("language"))
    held, rows = document_frequencies(known)
    if not rows:
        return None
    idf = np.append(np.log((1 + rows) / (1 + held)) + 1, 1.0)
    sample = choose_examples(known, examples)
    sample.sort(key=lambda r: (r["text"], r["language"]))
    order = np.random.default_rng(0).permutation(len(sample))
    sample = [sample[i] for i in order]
    languages = sorted({r["language"] for r in sample})
    numbers = {x: i for i, x in enumerate(languages)}
    labels = np.array([numbers[r["language"]] for r in sample])
    features = []
    for row in sample:
        n = counts(row["text"])
        at = np.flatnonzero(n)
        features.append((np.append(at, BUCKETS), np.append(SCALE * n[at] / max(1, n.sum()) * idf[at], 1.0)))
    late = np.zeros(len(sample), dtype=bool)
    for i in range(len(languages)):
        late[np.flatnonzero(labels == i)[4::5]] = True
    seen = [f for f, x in zip(features, late) if not x]
    weights = fit_ftrl(seen, labels[~late], len(languages))
    logits = np.array([x @ weights[at] for (at, x), unseen in zip(features, late) if unseen]).reshape(-1, len(languages))
    return LanguageModel(languages, (weights[:-1] * idf[:-1, None] * SCALE).astype(np.float32), weights[-1], fit_temperature(logits, labels[late]))


#: Brings n-gram frequencies to the order of 1.
SCALE = 30.0


def predict_language(df: DataFrame, keep: Sequence[str], text: str, model: LanguageModel | None) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` (its probability) for each row's whole text.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter, or where there is
    no model. Equal probabilities go to the language that comes first by name.
    """
    fields = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep)
    names = [*keep, "lang_pred", "score"]

    languages = len(model.languages) if model else 1
    block = max(1024, SCORES // languages)

    def score(texts: list[np.ndarray]) -> np.ndarray:
        """Probabilities of texts (as characters) that are laid end to end; n-grams across two texts are left out."""
        bounds = spans([len(t) for t in texts])
        data = np.concatenate(texts)
        logits = np.zeros((languages, len(texts)))
        total = np.zeros(len(texts))
        for start in range(0, len(data), block):
            for n, hashed in hashed_ngrams(data[start : start + block + LENGTHS.stop - 2], LENGTHS, BUCKETS):
                begin = np.clip(bounds[:-1] - start, 0, min(block, len(hashed)))
                end = np.clip(bounds[1:] - n + 1 - start, begin, min(block, len(hashed)))
                full = np.flatnonzero(end > begin)
                if not len(full):
                    continue
                # Each text is added up by itself, so its neighbours do not change its last digits.
                edges = np.stack((begin[full], end[full]), axis=1).ravel()
                values = np.zeros((languages, len(hashed) + 1))
                values[:, :-1] = model.weights[hashed].T
                logits[:, full] += np.add.reduceat(values, edges, axis=1)[:, ::2]
                total += end - begin
        return _softmax((logits.T / np.maximum(total, 1)[:, None] + model.bias) / model.temperature)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep))
            best, sure = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            rows, parts, size = [], [], 0

            def settle() -> None:
                if rows:
                    found = score(parts)
                    best[rows] = np.array(model.languages, dtype=object)[found.argmax(axis=1)]
                    sure[rows] = found.max(axis=1)

            for i, text in enumerate(texts if model else []):
                text = text.as_py()
                if not any(map(str.isalpha, text.decode("utf-8", "replace"))):
                    continue
                part = characters(text)
                if size + len(part) > block:  # a text longer than a block begins one of its own
                    settle()
                    rows, parts, size = [], [], 0
                rows.append(i)
                parts.append(part)
                size += len(part)
            settle()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(best, pa.string()), pa.array(sure)], names)
        free_memory()

    return df.select(*keep, as_bytes(text).alias("text of the row")).mapInArrow(run, f"{fields}, lang_pred string, score double")
