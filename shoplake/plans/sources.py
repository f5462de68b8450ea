"""Customers from several source systems that use the same ids and the same hours.

The source is a folder level of the raw zone, a partition of the staging dataset and part of the
key. Landing or staging a source again therefore replaces its own data only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.changes import full_load_stamps
from shoplake.operators.dedup import asc, first_per_key
from shoplake.plans.audit import SUCCESS
from shoplake.plans.zones import Lake
from shoplake.sources.feeds import read_feed
from shoplake.sources.raw_zone import feed_schema, land_batches, scan_raw
from shoplake.specs import CUSTOMERS, FULL_LOAD, PROCESS_TYPE, STAMP, TableSpec

SOURCE = "source"


def stage_source(lake: Lake, spec: TableSpec, source: str, landed: DataFrame) -> None:
    """Stage what one source has landed: one row per key, the first in value order; rows without a key are set aside."""
    rows = landed.withColumn(SOURCE, F.lit(source))
    keyed = first_per_key(rows.filter(F.col(spec.key).isNotNull()), [spec.key, STAMP], [asc(c) for c in spec.values])
    keyed = keyed.select(SOURCE, *spec.columns, F.col(STAMP).alias("batch_id"))
    aside = rows.filter(F.col(spec.key).isNull())
    for part, folder in ((aside, f"_rejected/{spec.table}_by_source"), (keyed, f"{spec.table}_by_source")):
        writer = part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(SOURCE).parquet(lake.path("02_staging", folder))
    lake.log.record("staging", f"{source}.{spec.table}", FULL_LOAD, SUCCESS)


def staged_sources(lake: Lake, spec: TableSpec) -> DataFrame:
    """The staged rows of all sources."""
    rows = lake.spark.read.parquet(lake.path("02_staging", f"{spec.table}_by_source"))
    return rows.select(F.col(SOURCE).cast("string").alias(SOURCE), *spec.columns, "batch_id")


def stage_customer_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land and stage the customers of a shop's till (``store``) and of its web site (``web``), both in the same hour.

    The earliest full load stands for the till's customers, the latest for the web site's.
    """
    lake = Lake.fresh(spark, "sources")
    feed = read_feed(spark, tables_dir, CUSTOMERS).filter(F.col(PROCESS_TYPE) == F.lit(FULL_LOAD))
    first, last = full_load_stamps(feed)
    for source, stamp in (("store", first), ("web", last)):
        delivered = feed.filter(F.col(STAMP) == F.lit(stamp)).withColumn(STAMP, F.lit(last).cast("string"))
        land_batches(delivered, CUSTOMERS.table, lake.root, source)
        lake.log.record("landing", f"{source}.{CUSTOMERS.table}", FULL_LOAD, SUCCESS)
        stage_source(lake, CUSTOMERS, source, scan_raw(spark, lake.root, CUSTOMERS.table, FULL_LOAD, feed_schema(feed), source=source))
    return staged_sources(lake, CUSTOMERS)


STAGE_CUSTOMER_SOURCES_SQL = """
WITH loads AS (SELECT * FROM customer_feed WHERE process_type = 'full_load'),
ends AS (SELECT min(ingestion_date) AS a, max(ingestion_date) AS f FROM loads),
delivered AS (
  SELECT 'store' AS source, loads.*, f FROM loads, ends WHERE ingestion_date = a
  UNION ALL SELECT 'web', loads.*, f FROM loads, ends WHERE ingestion_date = f)
SELECT source, customer_id, name, email, address, signup_date, f AS batch_id FROM delivered
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, customer_id
  ORDER BY name NULLS LAST, email NULLS LAST, address NULLS LAST, signup_date NULLS LAST) = 1
"""
