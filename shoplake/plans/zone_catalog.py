"""Every dataset of the zones, from staging to curated, as a catalog table that follows its data."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import zones
from shoplake.plans.zones import Lake, full_load_zones, today_utc
from shoplake.sources.catalog import VANISHED, follow_dataset
from shoplake.sources.feeds import read_feed
from shoplake.sources.raw_zone import feed_schema, land_batches, scan_raw
from shoplake.specs import CUSTOMERS, FULL_LOAD, ORDERS, PROCESS_TYPE, PRODUCTS

# The namespace of each zone and the folder that its datasets lie in.
NAMESPACES = {"staging": "02_staging", "preprocessed": "03_preprocessed", "master": "04_master", "curated": "06_curated"}
TABLES = tuple(spec.table for spec in (CUSTOMERS, PRODUCTS, ORDERS))
AGGREGATED = tuple(f"{spec.table}_aggregated" for spec in (PRODUCTS, ORDERS))
DATASETS = tuple((zone, name) for zone in NAMESPACES for name in (AGGREGATED if zone == "curated" else TABLES))


def register_zones(lake: Lake) -> dict[tuple[str, str], str]:
    """Bring the catalog in line with the lake; returns what became of each zone and dataset.

    A dataset without data files is reported as vanished, and its table stays declared.
    """
    return {
        (zone, name): follow_dataset(lake.spark, zone, name, lake.path(NAMESPACES[zone], name)) for zone, name in DATASETS
    }


def describe_zones(spark: SparkSession, outcomes: dict[tuple[str, str], str]) -> DataFrame:
    """Rows and columns of each registered dataset as its table shows them; no row count for a vanished one."""

    def described(zone: str, name: str, outcome: str) -> DataFrame:
        table = f"{zone}.{name}"
        columns = ",".join(sorted(spark.table(table).columns)) if spark.catalog.tableExists(table) else None
        if outcome == VANISHED:
            counted = spark.range(1).select(F.lit(None).cast("bigint").alias("row_count"))
        else:
            counted = spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
        return counted.select(F.lit(zone).alias("zone"), F.lit(name).alias("dataset"), "row_count", F.lit(columns).alias("column_names"))

    return reduce(DataFrame.unionByName, [described(*key, outcome) for key, outcome in outcomes.items()])


def catalog_zones(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Run the full loads of the three tables through the zones and make every dataset they leave a table."""
    lake = Lake.fresh(spark, "zone-catalog")
    for spec in (CUSTOMERS, PRODUCTS, ORDERS):
        feed = read_feed(spark, tables_dir, spec).filter(F.col(PROCESS_TYPE) == F.lit(FULL_LOAD))
        land_batches(feed, spec.table, lake.root)
        full_load_zones(lake, spec, scan_raw(spark, lake.root, spec.table, FULL_LOAD, feed_schema(feed)), as_of or today_utc())
    return describe_zones(spark, register_zones(lake))


def _described_sql(zone: str, name: str, rows: str) -> str:
    return f"""
SELECT '{zone}' AS zone, '{name}' AS dataset, (SELECT count(*) FROM ({rows}) AS r) AS row_count,
       (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE {rows})) AS column_names
"""


CATALOG_ZONES_SQL = "UNION ALL".join(
    _described_sql(zone, name, rows)
    for zone, name, rows in (
        *((zone, "customers", zones.STAGE_CUSTOMERS_SQL) for zone in ("staging", "preprocessed", "master")),
        *((zone, "products", zones.STAGE_PRODUCTS_SQL) for zone in ("staging", "preprocessed", "master")),
        ("staging", "orders", zones.STAGE_ORDERS_SQL),
        ("preprocessed", "orders", zones.PREPROCESS_ORDERS_SQL),
        ("master", "orders", zones.MASTER_ORDERS_SQL),
        ("curated", "products_aggregated", zones.PRODUCTS_ZONE_RUN_SQL),
        ("curated", "orders_aggregated", zones.ORDERS_ZONE_RUN_SQL),
    )
)
