"""Quality constraints, suites and gates on small hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.operators import quality
from shoplake.plans.audit import StepLog
from shoplake.plans.zones import Lake, QualityGateError, gate, master_table
from shoplake.session import run_folder
from shoplake.specs import ORDERS


def people(spark):
    # A three-row table of made-up people.
    return spark.createDataFrame([("Noor", 51), ("Ines", 62), ("Tarek", 38)], "name string, age bigint")


def test_all_constraints_pass_on_a_clean_table(spark):
    check = quality.Check(
        "people",
        quality.ERROR,
        (
            quality.has_size(lambda n: n == 3),
            quality.has_min("age", lambda m: m == 38),
            quality.is_complete("name"),
            quality.is_unique("name"),
        ),
    )
    result = quality.verify(spark, people(spark), check)
    assert result.status == quality.SUCCESS
    assert [r.value for r in result.results] == [3.0, 38.0, 1.0, 1.0]


def test_uniqueness_is_not_distinctness(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    assert quality.uniqueness(df, "v").first()["uniqueness"] == pytest.approx(1 / 3)


def test_empty_table_measures_size_zero_and_fails_the_rest(spark):
    empty = spark.createDataFrame([], "v double")
    check = quality.Check(
        "empty",
        quality.WARNING,
        (quality.has_size(lambda n: n >= 0), quality.has_min("v", lambda m: m >= 0), quality.is_complete("v"),
         quality.is_unique("v"), quality.is_non_negative("v")),
    )
    result = quality.verify(spark, empty, check)
    assert [r.value for r in result.results] == [0.0, None, None, None, None]
    assert [r.passed for r in result.results] == [True, False, False, False, False]
    assert result.status == quality.WARNING


def test_all_null_column_and_nulls_under_non_negative(spark):
    df = spark.createDataFrame([(None, 1.0), (None, None), (None, 2.0)], "a double, b double")
    values = quality.measure(df, [quality.is_complete("a"), quality.is_non_negative("b"), quality.is_unique("a")])
    assert values == [0.0, 1.0, None]


def test_negative_values_fail_non_negative(spark):
    df = spark.createDataFrame([(-1.0,), (2.0,), (None,), (3.0,)], "p double")
    assert quality.measure(df, [quality.is_non_negative("p")]) == [0.75]


def test_results_and_metrics_tables(spark):
    check = quality.Check("batch", quality.WARNING, (quality.has_size(lambda n: n > 5), quality.is_unique("name")))
    result = quality.verify(spark, people(spark), check)
    rows = {r.constraint: r for r in result.constraint_results(spark).collect()}
    assert rows["size"].constraint_status == "Failure" and "3.0" in rows["size"].constraint_message
    assert rows["unique(name)"].constraint_status == "Success" and rows["unique(name)"].constraint_message == ""
    assert {r.check_status for r in rows.values()} == {"Warning"}
    metrics = {(r.entity, r.instance, r.name): r.value for r in result.metrics(spark).collect()}
    assert metrics == {("Dataset", "*", "Size"): 3.0, ("Column", "name", "Uniqueness"): 1.0}


def test_warning_blocks_the_gate_and_keeps_the_old_master(spark):
    lake = Lake(spark, run_folder(spark, "gate-test"), None)
    lake.log = StepLog(spark, f"{lake.root}/_audit/step_status")
    good = spark.createDataFrame([(1, 2), (2, 3)], "order_id bigint, quantity int")
    master_table(lake, ORDERS, good, "quantity", "quantity_plus_1")
    repeated = spark.createDataFrame([(1, 2), (1, 3), (None, 1)], "order_id bigint, quantity int")
    with pytest.raises(QualityGateError, match="validation_master of orders"):
        master_table(lake, ORDERS, repeated, "quantity", "quantity_plus_1")
    kept = sorted(tuple(r) for r in spark.read.parquet(lake.path("04_master", "orders")).collect())
    assert kept == [(1, 2, 3), (2, 3, 4)]
    log = [(r.step_name, r.status) for r in lake.log.read().orderBy("logged_at").collect()]
    assert log == [
        ("validation_master", "success"),
        ("mastering", "success"),
        ("validation_master", "failure"),
    ]


def test_gate_passes_rows_through(spark):
    lake = Lake(spark, run_folder(spark, "gate-pass"), None)
    lake.log = StepLog(spark, f"{lake.root}/_audit/step_status")
    df = spark.createDataFrame([(1,), (2,)], "order_id bigint")
    assert gate(lake, df, quality.key_check("k", "order_id"), "validation_x", "orders", "full_load") is df


def test_data_tests_list_offending_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "id int")
    assert [tuple(r) for r in quality.test_unique(df, "id").collect()] == [(1, 2)]
    assert quality.test_not_null(df, "id").count() == 1


def test_assertion_stays_a_spark_expression(spark):
    constraint = quality.has_size(lambda n: F.lit(True) & (n > 2))
    result = quality.verify(spark, people(spark), quality.Check("c", quality.ERROR, (constraint,)))
    assert result.status == quality.SUCCESS


def test_gate_on_raw_full_loads_fails_naming_the_stage(spark, small):
    import os

    lake = Lake(spark, run_folder(spark, "raw-gate"), None)
    lake.log = StepLog(spark, f"{lake.root}/_audit/step_status")
    raw = spark.read.parquet(os.path.join(small, "order_feed.parquet")).filter(F.col("process_type") == "full_load")
    with pytest.raises(QualityGateError, match="validation_staging of orders"):
        gate(lake, raw, quality.key_check("orders staging", "order_id"), "validation_staging", "orders", "full_load")
    assert [(r.step_name, r.status) for r in lake.log.read().collect()] == [("validation_staging", "failure")]
    assert not os.path.exists(lake.path("03_preprocessed", "orders").replace("file:", ""))


def test_one_pass_metrics_equal_the_separate_aggregations(spark):
    rows = [(k % 7 if k % 11 else None, float(k % 5) - 1.0 if k % 13 else None, k % 3) for k in range(200)]
    df = spark.createDataFrame(rows, "k int, p double, other int")
    constraints = [
        quality.has_size(lambda n: n > 0),
        quality.has_min("p", lambda m: m >= 0),
        quality.is_complete("k"),
        quality.is_unique("k"),
        quality.is_non_negative("p"),
    ]
    one_pass = quality.measure(df, constraints)
    separate = quality.measure(df, [*constraints, quality.is_unique("other")])[: len(constraints)]
    assert one_pass == pytest.approx(separate)
    assert quality.measure(df.limit(0), constraints) == [0.0, None, None, None, None]
