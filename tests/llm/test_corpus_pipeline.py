"""Every stage of the corpus pipeline on odd rows and on no rows; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
draw = np.random.default_rng(8)


def prose(n: int = 60) -> str:
    return " ".join("".join(draw.choice(list("aeioulmnrst"), 5)) for _ in range(n))


FIRST, SECOND, THIRD, FOURTH = (prose() for _ in range(4))
ROWS = [
    (1, FIRST, "en", "web", 1, "x"),
    (2, FIRST, None, None, None, None),  # a copy under another id
    (7, FIRST, "en", "web", 1, "x"),
    (7, SECOND, "en", "web", 1, "x"),  # the same id, another text
    (7, SECOND, "en", "web", 1, "x"),
    (None, FIRST, "en", "web", 1, "x"),
    (None, THIRD, "en", None, 1, "x"),
    (9, FOURTH, "en", "books", 1, "x"),
]
BLANK = [(20, None, None, None, None, None), (21, "", "en", "web", 0, ""), (22, " \n ", "en", "web", 3, "")]


def texts(df) -> list:
    return sorted((r["doc_id"] or 0, r["text"]) for r in df.collect())


def test_one_document_of_each_group_stays(spark):
    kept = pipeline.drop_near_duplicates(spark, spark.createDataFrame(ROWS, SCHEMA), "")
    assert texts(kept) == sorted([(1, FIRST), (7, SECOND), (0, THIRD), (9, FOURTH)])


def test_clean_documents_pass_language_and_quality(spark):
    docs = spark.createDataFrame(ROWS + BLANK, SCHEMA)
    for stage in (pipeline.identify_language, pipeline.apply_quality_rules):
        assert texts(stage(spark, docs, "")) == texts(spark.createDataFrame(ROWS, SCHEMA))


def test_mix_takes_rows_without_an_id_too(spark):
    rows = [(None if i % 3 else i // 2, prose(20 + i), "en", "ab"[i % 2], 1, "") for i in range(60)]
    taken = texts(pipeline.mix_to_targets(spark, spark.createDataFrame(rows, SCHEMA), ""))
    size = sum(len(t.split()) for _, t in taken)
    assert abs(size - 1.5 * sum(20 + i for i in range(60))) <= 160
    assert any(i == 0 for i, _ in taken) and max(map(taken.count, taken)) <= 2


@pytest.mark.parametrize("rows", [ROWS + BLANK, BLANK, []], ids=["odd", "blank", "none"])
def test_every_stage_takes_any_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in pipeline.STAGES:
        found = stage(spark, docs, "")
        assert found.columns == (["doc_id", "ids"] if name == "encode" else pipeline.COLUMNS)
        assert found.count() <= 2 * len(rows)
