"""Erasure rewrites only what it has to and survives a run that fails midway; sources do not touch each other."""

from __future__ import annotations

import os
from glob import glob

import pytest
from helpers import assert_matches_sql, duck, tables
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shoplake.plans import erasure, sources
from shoplake.plans.zones import Lake
from shoplake.session import run_folder
from shoplake.sources.raw_zone import land_batches, raw_table_path
from shoplake.specs import CUSTOMERS, FULL_LOAD


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erasure_matches_sql(spark, scale):
    assert_matches_sql(erasure.erase_deleted_customers(spark, tables(scale)), duck(tables(scale)), erasure.ERASE_DELETED_CUSTOMERS_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sources_match_sql(spark, scale):
    assert_matches_sql(sources.stage_customer_sources(spark, tables(scale)), duck(tables(scale)), sources.STAGE_CUSTOMER_SOURCES_SQL)


def files(path: str) -> dict[str, float]:
    found = glob(f"{path.replace('file:', '')}/**/part-*", recursive=True)
    return {f: os.path.getmtime(f) for f in found}


def test_a_failed_run_is_finished_by_the_next(spark, monkeypatch):
    rows = [("a", 1), ("a", 2), ("a", None), ("b", 1), ("c", 3), ("c", 3)]
    df = spark.createDataFrame(rows, "day string, id long").select("id", "day")
    landed = erasure.land(df, f"{run_folder(spark, 'landed')}/days", ("day",))
    untouched = {f: t for f, t in files(landed.path).items() if "day=c" in f}
    ids = spark.createDataFrame([("1",)], "id string")

    write = DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        if path == f"{landed.path}/day=b":
            raise OSError("disk lost")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(OSError, match="disk lost"):
        erasure.erase_rows(spark, landed, ids, [F.col("id").cast("string")])
    monkeypatch.undo()
    assert erasure.erase_rows(spark, landed, ids, [F.col("id").cast("string")]) == 0  # the first run has been finished
    left = sorted(((r["day"], r["id"]) for r in landed.read(spark).collect()), key=str)
    assert left == [("a", 2), ("a", None), ("c", 3), ("c", 3)]
    assert untouched.items() <= files(landed.path).items()


def test_one_source_again_leaves_the_other(spark):
    lake = Lake.fresh(spark, "two-sources")
    schema = "customer_id long, name string, email string, address string, signup_date date"
    feed = spark.createDataFrame([(1, "A", None, "x\ny", None), (None, "B", "", "", None)], schema)
    feed = feed.withColumn("process_type", F.lit(FULL_LOAD)).withColumn("ingestion_date", F.lit("2026030106"))

    def run(source: str, rows) -> None:
        land_batches(rows, CUSTOMERS.table, lake.root, source)
        landed = sources.scan_raw(spark, lake.root, CUSTOMERS.table, FULL_LOAD, feed.drop("process_type", "ingestion_date").schema, source=source)
        sources.stage_source(lake, CUSTOMERS, source, landed)

    run("store", feed)
    run("web", feed)
    folders = [raw_table_path(lake.root, CUSTOMERS.table, source="web"), f"{lake.path('02_staging', 'customers_by_source')}/source=web"]
    before = [files(f) for f in folders]
    run("store", feed.withColumn("name", F.lit("C")))
    assert all(before) and [files(f) for f in folders] == before
    assert {(r["source"], r["name"]) for r in sources.staged_sources(lake, CUSTOMERS).collect()} == {("store", "C"), ("web", "A")}
