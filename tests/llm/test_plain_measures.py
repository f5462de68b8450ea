"""Measures that a few lines of plain Python can state; all texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplake.llm import language, lm, mixing, repetition, simhash, warc
from shoplake.session import run_folder


@pytest.fixture(scope="module")
def texts() -> list[str]:
    draw = random.Random(4)
    words = ["red", "Green", "blue", "ein", "#tag", "a&b", "50%", "one.", "two", "\n", "\n"]
    return [" ".join(draw.choice(words) for _ in range(draw.randint(0, 60))) for _ in range(200)]


def test_word_frequencies_and_company_of_a_text(spark, texts):
    rows = [(i, t) for i, t in enumerate([*texts, *["red two blue"] * 50])]
    df = spark.createDataFrame(rows, "id long, text string")
    found = lm.score_texts(df, "id", "text", F.col("id") % 5 != 1, run_folder(spark, "lm")).collect()
    tokens = {i: [*t.lower().split(), None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i % 5 != 1 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for r in found:
        own = tokens[r["id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own))
    alike = [r["score"] for r in found if r["id"] >= len(texts)]
    assert max(alike) - min(alike) < 1e-6  # whatever text stands before it


def test_repetition_measures(spark, texts):
    found = repetition.judge_repetition(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), ["id"], "text").collect()
    for r in found:
        text = texts[r["id"]]
        words, lines = text.split(), [x for x in text.split("\n") if x.split()]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        want = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want


def test_simhash_bits(texts):
    for text in texts:
        words = text.lower().split()
        parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        assert simhash.simhash(text.encode()) == sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_archived_payloads(spark, texts):
    index = warc.write_archives(spark.createDataFrame([(i, "u", t) for i, t in enumerate(texts)], "id long, url string, html string"), "id", "url", "html", run_folder(spark, "warc"), "2026-01-01T00:00:00Z")
    for r in warc.read_archives(index).collect():
        payload = texts[r["key"]].encode()
        same = max(i for i, t in enumerate(texts) if t == texts[r["key"]])
        assert r["payload_bytes"] == len(payload) and r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if same == r["key"] else ("revisit", same))


def test_mix_targets_share_the_excess(spark):
    rows = [(s * 1_000 + i, "w " * 10, name) for s, (name, n) in enumerate([("a", 5), ("b", 200), ("c", 60)]) for i in range(n)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "id long, text string, source string"), "id", "text", "source", run_folder(spark, "mix"))
    sizes, weights = {"a": 50, "b": 2_000, "c": 600}, {"a": 3, "b": 1, "c": 2}
    left, open_, want = 1.5 * sum(sizes.values()), set(sizes), {}
    while True:
        shares = {x: left * weights[x] / sum(weights[y] for y in open_) for x in open_}
        full = {x for x in open_ if shares[x] > 2 * sizes[x]}
        if not full:
            break
        want |= {x: 2.0 * sizes[x] for x in full}
        left -= sum(want[x] for x in full)
        open_ -= full
    want |= shares
    assert {(r["source_size"], round(r["target"], 6)) for r in found.collect()} == {(sizes[x], round(want[x], 6)) for x in sizes}


@pytest.mark.parametrize(("languages", "size"), [(4, 10_000_000), (40, 1_000_000)])
def test_language_scores_take_little_memory(spark, monkeypatch, languages, size):
    draw = np.random.default_rng(5)
    model = language.LanguageModel([f"l{i:02}" for i in range(languages)], draw.normal(size=(language.BUCKETS, languages)).astype(np.float32), np.zeros(languages), 1.0)
    taken = {}
    df = spark.createDataFrame([(1, "")], "id long, text string")
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, run, schema: taken.update(run=run))
    language.predict_language(df, ["id"], "text", model)
    text = draw.integers(97, 123, size).astype(np.uint8).tobytes()
    tracemalloc.start()
    found = next(taken["run"](iter([pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text], pa.binary())], ["id", "text"])])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 1 and peak < 12 * size + 100_000_000
