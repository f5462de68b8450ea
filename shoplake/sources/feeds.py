"""Readers for the landed tables kept as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<tables_dir>/<name>.parquet``.

    Projections and filters applied to the result reach the scan, so callers
    select and filter instead of reading whole rows.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    """Read a table's landed change feed (full loads and change batches)."""
    return read_table(spark, tables_dir, spec.feed)
