"""Groups of texts that share n-grams against all pairs; all texts are made up for the tests."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from shoplake.llm import ngram_join
from shoplake.session import run_folder

SCHEMA = "id long, text string, component_id string"


def plain_groups(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        found = (text or "").lower().split()
        sets[i] = {tuple(found[j : j + 4]) for j in range(max(1, len(found) - 3))} if found else set()
    root = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def made_up(draw: np.random.Generator) -> dict[int, str]:
    """Originals with copies that have up to nine words replaced, some of them by the same words, and a passage shared by many."""
    texts, passage = {}, [f"common{i}" for i in range(30)]
    for group in range(4):
        base = [f"w{group}x{i}" for i in range(120)] + passage
        for _ in range(35 if group else 90):
            words = list(base)
            for at in draw.integers(0, len(words), draw.integers(0, 10)):
                words[at] = f"new{draw.integers(0, 3)}"
            texts[len(texts)] = " ".join(words)
    return texts | {900: "One two", 901: "one TWO", 902: "one two three", 903: "", 904: None, 905: " \n"}


@pytest.mark.parametrize("crowds", [(16, 256), (2, 3)], ids=["few", "crowded"])
def test_groups_equal_all_pairs(spark, monkeypatch, crowds):
    monkeypatch.setattr(ngram_join, "CROWD_OF_EDITS", crowds[1])
    texts = made_up(np.random.default_rng(3))
    df = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], SCHEMA)
    found = ngram_join.ngram_groups(df, "id", "text", run_folder(spark, "ngrams"), crowd=crowds[0])
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == plain_groups(texts)


def test_common_passages_stay_out_of_prefixes(spark, monkeypatch):
    """Made-up texts with a common passage, where counters tell nothing, as they hardly do for a very large corpus."""
    monkeypatch.setattr(ngram_join, "common_share", lambda texts, size: np.zeros(1 << ngram_join.COUNTER_BITS, dtype=np.uint8))
    passage = " ".join(f"common{i}" for i in range(30))
    texts = {i: " ".join(f"own{i}x{j}" for j in range(60)) + " " + passage for i in range(60)}
    texts[60] = texts[7] + " more"
    folder = run_folder(spark, "ngrams")
    found = ngram_join.ngram_groups(spark.createDataFrame([(i, t, "") for i, t in texts.items()], SCHEMA), "id", "text", folder)
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == plain_groups(texts)
    assert spark.read.parquet(f"{folder}/compared-0").isEmpty()  # no crowd of texts that share only the passage


def test_edited_copies_form_few_pairs(spark):
    """Made-up copies of one text with one word or four replaced: those that only miss the same words are not paired."""
    draw, texts = np.random.default_rng(5), {0: " ".join(f"w{i}" for i in range(150))}
    for i in range(1, 241):
        words = texts[0].split()
        for at in draw.choice(150, 1 if i % 2 else 4, replace=False):
            words[at] = f"new{i}x{at}"
        texts[i] = " ".join(words)
    folder = run_folder(spark, "ngrams")
    found = ngram_join.ngram_groups(spark.createDataFrame([(i, t, "") for i, t in texts.items()], SCHEMA), "id", "text", folder)
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == plain_groups(texts)
    assert spark.read.parquet(f"{folder}/pairs-*").count() < len(texts)


def test_sketches_never_overstate_the_difference():
    draw = np.random.default_rng(7)
    for n in (0, 1, 60, 64, 65, 130, 1000):
        whole = np.unique(draw.integers(0, 1 << 63, n + n // 8).astype(np.uint64))
        a, b = whole[:n], whole[n // 8 :]
        apart = len(np.setxor1d(a, b))
        assert ngram_join.least_apart(ngram_join.sketch(a), ngram_join.sketch(b)) <= apart
        assert ngram_join.least_apart(ngram_join.sketch(b), ngram_join.sketch(whole)) <= len(np.setxor1d(b, whole))
    other = np.unique(draw.integers(0, 1 << 63, 1000).astype(np.uint64))
    assert ngram_join.least_apart(ngram_join.sketch(a), ngram_join.sketch(other)) > 300  # unlike sets are told apart


def test_rows_without_keys_repeated_and_none(spark):
    rows = [(None, "a b c d e", ""), (7, "a b c d e", ""), (7, "a b c d e", ""), (8, "f g h i", ""), (None, None, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in ngram_join.ngram_groups(df, "id", "text", run_folder(spark, "ngrams")).collect()]
    assert sorted(found, key=str) == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (8, 1, 8), (None, 0, None)], key=str)
    assert ngram_join.ngram_groups(df.limit(0), "id", "text", run_folder(spark, "ngrams")).count() == 0


def test_tasks_hold_little_text_and_one_python_process(spark, monkeypatch):
    """Every step reads bounded batches and never hands rows to a second Python process."""
    steps, saved = {}, ngram_join.saved

    def noted(df, path):
        limit = int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", str(1 << 31)))
        steps[path.rsplit("/", 1)[1]] = (limit, "EvalPython" in df._jdf.queryExecution().executedPlan().toString())
        return saved(df, path)

    monkeypatch.setattr(ngram_join, "saved", noted)
    df = spark.createDataFrame([(i, t, "") for i, t in made_up(np.random.default_rng(4)).items()], SCHEMA)
    ngram_join.ngram_groups(df, "id", "text", run_folder(spark, "ngrams"), crowd=2)
    assert {"prints", "prints-0", "sets", "links-0", "compared-0"} <= set(steps)
    assert all(limit <= 4 << 20 and not second for limit, second in steps.values())


def test_places_and_counters_agree_with_numpy(spark):
    draw = np.random.default_rng(6).integers(-(1 << 63), (1 << 63) - 1, 3000)
    noted = spark.createDataFrame([(int(x),) for x in draw[:1000]] * 2, "hash long")
    rows = spark.createDataFrame([(int(x) ^ 1,) for x in draw], "mark long")
    bits = ngram_join._bits(ngram_join.noted_places(noted), draw.view(np.uint64))
    for how, bit in (("left_semi", 1), ("left_anti", 0)):
        found = ngram_join.at_noted(rows, ngram_join.noted_blocks(noted), how)
        assert sorted(r["mark"] ^ 1 for r in found.collect()) == sorted(draw[bits == bit].tolist())

    texts = [f"a b c d{i % 5} e{i}".encode() for i in range(40)]
    held = np.zeros(1 << ngram_join.COUNTER_BITS)
    for text in texts:
        held[ngram_join.ngram_set(text) >> np.uint64(64 - ngram_join.COUNTER_BITS)] += 1
    share = ngram_join.common_share(spark.createDataFrame([(t,) for t in texts], "text binary").repartition(3), 4)
    assert share.tolist() == np.log2(np.maximum(held, 1)).astype(int).tolist()
