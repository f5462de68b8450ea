"""The scheduled run: masters follow the feeds batch by batch, and curated tables agree with them."""

from __future__ import annotations

import os
import random

import pytest
from helpers import tables
from pyspark.sql import functions as F

from shoplake.operators.changes import current_table
from shoplake.plans import schedule
from shoplake.plans.zones import Lake, QualityGateError
from shoplake.sources.raw_zone import feed_schema, land_batches
from shoplake.specs import PRODUCTS, SPECS


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_run_leaves_the_state_of_the_batches_so_far(spark, scale):
    folder = tables(scale)
    report = {(r.ingestion_date, r.table_name): r for r in schedule.incremental_lake_run(spark, folder).collect()}
    stamps = sorted({stamp for stamp, _ in report})
    totals = {"orders": "quantity", "products": "stock_quantity"}
    for spec in SPECS.values():
        feed = spark.read.parquet(os.path.join(folder, f"{spec.feed}.parquet"))
        assert sum(report[s, spec.table].new_rows for s in stamps) == feed.count()
        for stamp in (stamps[0], stamps[len(stamps) // 2], stamps[-1]):
            state = current_table(feed.filter(F.col("ingestion_date") <= stamp), spec)
            got = report[stamp, spec.table]
            assert got.master_rows == state.count()
            measure = totals.get(spec.table)
            assert got.curated_total == (state.agg(F.sum(measure)).first()[0] if measure else None)


def test_curated_and_master_tables_agree_after_changes(spark, small):
    schedule.scheduled_lake_run(spark, small)
    ordered = spark.table("master.orders").agg(F.sum("quantity")).first()[0]
    assert spark.table("curated.orders_aggregated").agg(F.sum("sum_quantity")).first()[0] == ordered
    assert spark.table("master.orders").columns == list(SPECS["orders"].columns)


# Product batches made up for the tests: key, category, stock, event type, process type, stamp.
FULL = [(key, "Gadgets" if key % 2 else None, key, None, "full_load", "2026010100") for key in range(40)]
FEED = "product_id bigint, name string, category string, price double, stock_quantity int, event_type string, process_type string, ingestion_date string"


def _feed(spark, rows):
    return spark.createDataFrame([(key, "Tablet", category, 1.5, *rest) for key, category, *rest in rows], FEED)


def _run(lake, feed, **options):
    land_batches(feed, PRODUCTS.table, lake.root)
    return schedule.take_new_batches(lake, PRODUCTS, feed_schema(feed), **options)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_batches_count_in_whatever_order_they_arrive(spark):
    chance = random.Random(5)
    batches = [FULL, [(key, "Tools", 7, None, "full_load", "2026010500") for key in range(20, 50)]]
    for day in range(2, 9):
        kinds = ["INSERT", " update", "DELETE", "other"]
        keys = [None, *range(60)]
        batches.append([(chance.choice(keys), chance.choice(["Gadgets", "Tools", None]), chance.choice([None, 3, 9]),
                         chance.choice(kinds), "cdc", f"202601{day:02d}00") for _ in range(6)])
    chance.shuffle(batches)
    lake, landed = Lake.fresh(spark, "shuffled"), []
    for batch in batches:
        landed += batch
        rows, now = _run(lake, _feed(spark, batch), bucket_rows=5)
        assert rows == len(batch)
    state = current_table(_feed(spark, landed), PRODUCTS)
    assert _rows(spark.table("master.products")) == _rows(state)
    assert now.master_rows == state.count()
    recount = state.groupBy("category").agg(F.sum("stock_quantity"), F.count("*"))
    assert _rows(spark.table("curated.products_aggregated")) == _rows(recount)


def test_a_change_rewrites_only_its_bucket_and_a_failed_check_nothing(spark):
    lake = Lake.fresh(spark, "buckets")
    _, first = _run(lake, _feed(spark, FULL), bucket_rows=5)
    assert first.buckets == 8
    _, second = _run(lake, _feed(spark, [(3, "Gadgets", 100, "UPDATE", "cdc", "2026010200")]), bucket_rows=5)
    assert sum(first.runs[b] != second.runs[b] for b in first.runs) == 1
    assert second.curated_total == first.curated_total + 97
    before = _rows(spark.table("master.products")), _rows(spark.table("curated.products_aggregated"))

    with pytest.raises(QualityGateError):  # stock below zero
        _run(lake, _feed(spark, [(5, "Broken", -1, "INSERT", "cdc", "2026010300")]), bucket_rows=5)
    assert before == (_rows(spark.table("master.products")), _rows(spark.table("curated.products_aggregated")))
    assert schedule.progress(lake, PRODUCTS) == second

    # Landed again without the fault, the same batch is taken; then there is nothing new.
    rows, third = _run(lake, _feed(spark, [(5, "Mended", 1, "INSERT", "cdc", "2026010300")]), bucket_rows=5)
    assert rows == 1 and third.number == 3
    assert schedule.take_new_batches(lake, PRODUCTS, feed_schema(_feed(spark, FULL))) == (0, third)


def test_only_changed_keys_are_grouped(spark):
    """Rows of other keys pass a merge as they are, even if a key repeats among them; for changed keys the latest event stays."""
    columns = [*PRODUCTS.columns, "ingestion_date", "type_rank"]
    types = "product_id bigint, name string, category string, price double, stock_quantity int, ingestion_date string, type_rank int"

    def rows(*found):
        return spark.createDataFrame([(key, "Tablet", "Tools", 1.5, stock, stamp, rank) for key, stock, stamp, rank in found], types).select(*columns)

    old = rows((1, 5, None, 0), (2, 5, None, 0), (3, 5, "2026010900", 1), (4, 5, None, 0), (4, 5, None, 0))
    changes = rows((1, 6, "2026010200", 2), (1, 7, "2026010300", 2), (2, 5, "2026010200", 3), (3, 9, "2026010300", 2), (8, 1, "2026010300", 1))
    left = schedule.merged(old, changes, PRODUCTS).select("product_id", "stock_quantity", "type_rank")
    assert _rows(left) == [(1, 7, 2), (2, 5, 3), (3, 5, 1), (4, 5, 0), (4, 5, 0), (8, 1, 1)]
