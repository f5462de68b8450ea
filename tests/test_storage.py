"""CSV fidelity, raw-zone landing, catalog tables and safe publishing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shoplake.session import run_folder
from shoplake.sources import catalog
from shoplake.sources.csv import read_csv, write_csv
from shoplake.sources.lake import write_parquet
from shoplake.sources.raw_zone import land_batches, scan_raw

SCHEMA = "customer_id bigint, name string, address string, email string, event_type string, process_type string, ingestion_date string"


def awkward_rows():
    # Made-up customers whose text holds newlines, quotes, commas, blanks and Unicode.
    return [
        (1, "Ñaçé Öberg", '12 "Old" Mill, Apt 3\nSpringfield, XX', "", None, "full_load", "2026030106"),
        (2, "  padded  ", None, None, None, "full_load", "2026030106"),
        (3, "Line\r\nbreak", ",", '"', "INSERT", "cdc", "2026030107"),
        (3, "Line\r\nbreak", ",", '"', "INSERT", "cdc", "2026030107"),
        (None, "\\N", "#", "a,b", "UPDATE", "cdc", "2026030108"),
    ]


def test_csv_round_trip_keeps_values_empty_strings_and_nulls(spark):
    df = spark.createDataFrame(awkward_rows(), SCHEMA)
    path = f"{run_folder(spark, 'csv-test')}/x"
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_header_only_file_reads_as_no_rows(spark):
    df = spark.createDataFrame([], "a string, b bigint")
    path = f"{run_folder(spark, 'csv-empty')}/x"
    write_csv(df, path)
    assert read_csv(spark, path, schema=df.schema).count() == 0


def test_non_numeric_text_under_a_numeric_schema_fails(spark):
    df = spark.createDataFrame([("abc",)], "price string")
    path = f"{run_folder(spark, 'csv-bad')}/x"
    write_csv(df, path)
    with pytest.raises(Exception):
        read_csv(spark, path, schema="price double").collect()


def test_landing_a_stamp_again_replaces_only_its_folder(spark):
    root = run_folder(spark, "land-test")
    feed = spark.createDataFrame(awkward_rows(), SCHEMA)
    land_batches(feed, "customers", root)
    again = feed.filter(F.col("ingestion_date") == "2026030107").limit(1)
    land_batches(again, "customers", root)
    schema = feed.drop("process_type", "ingestion_date").schema
    cdc = scan_raw(spark, root, "customers", "cdc", schema)
    counts = {r.ingestion_date: r["count"] for r in cdc.groupBy("ingestion_date").count().collect()}
    assert counts == {"2026030107": 1, "2026030108": 1}
    full = scan_raw(spark, root, "customers", "full_load", schema)
    assert sorted(full.collect(), key=str) == sorted(
        feed.filter("process_type = 'full_load'").drop("process_type").collect(), key=str
    )


def test_stamp_range_reads_only_its_partitions(spark):
    root = run_folder(spark, "range-test")
    feed = spark.createDataFrame(awkward_rows(), SCHEMA)
    land_batches(feed, "customers", root)
    schema = feed.drop("process_type", "ingestion_date").schema
    ranged = scan_raw(spark, root, "customers", "cdc", schema, since="2026030108", until="2026030108")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan[plan.index("PartitionFilters: [") :].split("]")[0]
    assert "ingestion_date" in partition_filters and "2026030108" in partition_filters
    assert ranged.count() == 1


def test_a_job_refuses_to_overwrite_its_own_input(spark):
    path = f"{run_folder(spark, 'self-write')}/t"
    write_parquet(spark.range(3), path)
    with pytest.raises(ValueError, match="refusing to write"):
        write_parquet(spark.read.parquet(path).withColumn("x", F.lit(1)), path)
    assert spark.read.parquet(path).count() == 3


def test_external_table_reads_default_partition_as_null(spark):
    location = f"{run_folder(spark, 'ext-test')}/t"
    rows = spark.createDataFrame([("1", 2.0, "2026-01-05"), ("2", None, None)], "order_id string, price double, day string")
    catalog.write_text_table(rows, location, ["day"])
    catalog.forget_table(spark, "ext_test.t")
    catalog.declare_text_table(spark, "ext_test.t", [("order_id", "string"), ("price", "double")], ["day"], ["date"], location)
    got = sorted(spark.table("ext_test.t").collect(), key=str)
    assert [tuple(r) for r in got] == [("1", 2.0, dt.date(2026, 1, 5)), ("2", None, None)]


def test_a_managed_table_is_never_dropped(spark):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS managed_test")
    spark.range(3).write.mode("overwrite").saveAsTable("managed_test.t")
    with pytest.raises(ValueError, match="refusing to drop"):
        catalog.forget_table(spark, "managed_test.t")
    assert spark.table("managed_test.t").count() == 3


text_values = st.one_of(
    st.none(),
    # Any text but the lone NUL character, which the reader uses as its null marker.
    st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=12),
    st.sampled_from(["", " ", '"', '""', ",", "\n", "\r\n", "a\nb", "\\N", "#", "Ñ"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(text_values, text_values), min_size=1, max_size=8))
def test_csv_round_trip_keeps_any_text(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    path = f"{run_folder(spark, 'csv-property')}/x"
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_scan_table_by_name_or_by_path(spark):
    path = f"{run_folder(spark, 'scan-table')}/t"
    write_parquet(spark.range(4), path)
    catalog.register_table(spark, "scan_test.t", path)
    assert catalog.scan_table(spark, name="scan_test.t").count() == 4
    assert catalog.scan_table(spark, path=path).count() == 4
    with pytest.raises(ValueError):
        catalog.scan_table(spark, name="scan_test.t", path=path)
