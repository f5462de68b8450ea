"""Tables of all zones: they follow changed data and outlive vanished data."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplake.plans.zone_catalog import CATALOG_ZONES_SQL, DATASETS, catalog_zones, describe_zones, register_zones
from shoplake.plans.zones import Lake
from shoplake.sources.catalog import ADDED, CHANGED, SAME, VANISHED, follow_dataset
from shoplake.session import run_folder

from helpers import assert_matches_sql, duck


def test_every_dataset_of_the_zones_is_a_table(spark, small, odd):
    for tables in (small, odd):
        assert_matches_sql(catalog_zones(spark, tables), duck(tables), CATALOG_ZONES_SQL)


def test_a_table_follows_new_columns_and_outlives_its_data(spark):
    root = run_folder(spark, "followed")
    follow = lambda path: follow_dataset(spark, "followed", "numbers", f"{root}/{path}")
    assert follow("a") == VANISHED and not spark.catalog.tableExists("followed.numbers")
    spark.range(3).write.parquet(f"{root}/a")
    assert [follow("a"), follow("a")] == [ADDED, SAME]
    spark.range(2).withColumn("extra", F.lit("x")).write.mode("append").parquet(f"{root}/a")
    assert follow("a") == CHANGED
    table = spark.table("followed.numbers")
    assert table.columns == ["id", "extra"] and table.count() == 5 and table.where("extra = 'x'").count() == 2
    assert follow("gone") == VANISHED and spark.table("followed.numbers").count() == 5


def test_vanished_datasets_are_reported_with_their_declared_columns(spark, small):
    catalog_zones(spark, small)
    outcomes = register_zones(Lake.fresh(spark, "empty-lake"))
    assert outcomes == {key: VANISHED for key in DATASETS}
    report = {(r.zone, r.dataset): r for r in describe_zones(spark, outcomes).collect()}
    assert report["curated", "orders_aggregated"].column_names == "product_id,sum_quantity"
    assert {r.row_count for r in report.values()} == {None}
