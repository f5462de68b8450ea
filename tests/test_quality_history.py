"""Measures stored per batch give the quality of all data so far."""

from __future__ import annotations

import os
import tempfile

from helpers import tables
from pyspark.sql import functions as F

from shoplake.plans.quality_history import history, measure_batches, quality_history
from shoplake.specs import CUSTOMERS, SPECS


def test_totals_equal_a_full_scan(spark):
    folder = tables("sf0.01")
    got = {(r.table_name, r.ingestion_date, r.column_name): r for r in quality_history(spark, folder).collect()}
    for spec in SPECS.values():
        feed = spark.read.parquet(os.path.join(folder, f"{spec.feed}.parquet"))
        stamps = sorted(r[0] for r in feed.select("ingestion_date").distinct().collect())
        assert len([k for k in got if k[0] == spec.table]) == len(stamps) * len(spec.columns)
        for stamp in (stamps[0], stamps[-1]):
            so_far = feed.filter(F.col("ingestion_date") <= stamp)
            for column in spec.columns:
                rows, present, distinct, least = so_far.agg(
                    F.count("*"), F.count(column), F.count_distinct(column), F.min(column)).first()
                row = got[spec.table, stamp, column]
                assert (row.total_rows, row.total_completeness) == (rows, present / rows)
                assert abs(row.total_distinct - distinct) <= 0.05 * distinct
                assert row.total_minimum == (least if isinstance(least, int | float) else None)


def test_a_batch_measured_again_replaces_its_measures_alone(spark):
    # Customers made up for the test; one has an empty name.
    columns = "customer_id bigint, name string, event_type string, process_type string, ingestion_date string"

    def batch(stamp, *names):
        return spark.createDataFrame([(i, name, None, "cdc", stamp) for i, name in enumerate(names)], columns)

    store = tempfile.mkdtemp() + "/measures"
    measure_batches(batch("2026010100", "Ann", ""), CUSTOMERS, store)
    measure_batches(batch("2026010200", "Bo", "Cy", None), CUSTOMERS, store)
    measure_batches(batch("2026010200", "Ann", None), CUSTOMERS, store)
    names = history(spark, store).filter("column_name = 'name'").orderBy("ingestion_date").collect()
    assert [(r.batch_rows, r.batch_completeness, r.total_rows, r.total_completeness, r.total_distinct) for r in names] == [
        (2, 1.0, 2, 1.0, 2), (2, 0.5, 4, 0.75, 2)]
