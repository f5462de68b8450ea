"""The zone job: raw to staging, preprocessed, master and curated, behind quality gates.

Steps, in order, each recording one outcome in the step log:

``staging``
    Landed full loads get their types, rows with a null key are set aside, one row
    per key is kept (the greatest batch stamp, then the first in value order), the
    stamp is kept as ``batch_id`` and ``ingestion_date`` becomes the run date.
``validation_preprocessed`` / ``preprocessing``
    A derived measure is added; the rows are checked, then published.
``validation_master`` / ``mastering``
    A derived offset column is added; the rows are checked, then replace the master.
``validation_curated`` / ``aggregation``
    The master is aggregated into ``<table>_aggregated``; checked, then published.

Every check is at ``Warning`` level, and any status other than success stops the
run with an error: nothing after a failed gate is published, and the previous
master stays as it was, because data is only written after it passed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplake.functions.dates import add_ingestion_date, parse_date
from shoplake.operators import quality
from shoplake.operators.changes import (
    bad_changes,
    full_load,
    full_load_stamps,
    good_changes,
    merge_changes,
)
from shoplake.operators.dedup import asc, desc, first_per_key
from shoplake.plans.audit import FAILURE, SUCCESS, StepLog
from shoplake.session import run_folder, work_root
from shoplake.sources.catalog import register_table
from shoplake.sources.feeds import read_feed
from shoplake.sources.lake import read_parquet, write_parquet, zone_path
from shoplake.sources.raw_zone import feed_schema, land_batches, scan_raw
from shoplake.specs import CDC, CUSTOMERS, EVENT_TYPE, FULL_LOAD, ORDERS, PROCESS_TYPE, PRODUCTS, STAMP, TableSpec


# Zones whose datasets are also published as catalog tables, and their namespaces.
CATALOG_ZONES = {"04_master": "master", "06_curated": "curated"}


class QualityGateError(RuntimeError):
    """A stage's data failed its quality check; nothing further is published."""


def today_utc() -> dt.date:
    """The run date, fixed once per run."""
    return dt.datetime.now(dt.timezone.utc).date()


@dataclass
class Lake:
    """A lake root with its step log; one run of the zone job works in one ``Lake``."""

    spark: SparkSession
    root: str
    log: StepLog

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Lake":
        root = run_folder(spark, job)
        return cls(spark, root, StepLog(spark, f"{root}/_audit/step_status"))

    def path(self, zone: str, table: str) -> str:
        return zone_path(self.root, zone, table)

    def publish(self, df: DataFrame, zone: str, table: str) -> DataFrame:
        """Write ``df`` as the zone's dataset; master and curated datasets also become catalog tables."""
        path = self.path(zone, table)
        write_parquet(df, path)
        if zone in CATALOG_ZONES:
            register_table(self.spark, f"{CATALOG_ZONES[zone]}.{table}", path)
        return read_parquet(self.spark, path)


# --------------------------------------------------------------------------- gate


def gate(
    lake: Lake,
    df: DataFrame,
    check: quality.Check,
    step_name: str,
    table: str,
    process_type: str,
    ingestion_date: str = "",
) -> DataFrame:
    """Verify ``df`` against ``check``; record the step; raise unless every constraint succeeded."""
    result = quality.verify(lake.spark, df, check)
    if result.status != quality.SUCCESS:
        lake.log.record(step_name, table, process_type, FAILURE, ingestion_date)
        failed = ", ".join(r.constraint.name for r in result.results if not r.passed)
        raise QualityGateError(f"{step_name} of {table}: check '{check.name}' is {result.status} ({failed})")
    lake.log.record(step_name, table, process_type, SUCCESS, ingestion_date)
    return df


def _step(lake: Lake, step_name: str, spec: TableSpec, process_type: str, action):
    try:
        out = action()
    except Exception:
        lake.log.record(step_name, spec.table, process_type, FAILURE)
        raise
    lake.log.record(step_name, spec.table, process_type, SUCCESS)
    return out


# --------------------------------------------------------------------------- steps

# Columns parsed from landed text during staging.
TYPED_COLUMNS: dict[str, dict[str, object]] = {ORDERS.table: {"order_date": parse_date}}


def staged(rows: DataFrame, spec: TableSpec, as_of: dt.date) -> DataFrame:
    """One row per non-null key of landed full-load rows, typed and stamped with ``as_of``."""
    keyed = rows.filter(F.col(spec.key).isNotNull()).select(*spec.columns, STAMP)
    chosen = first_per_key(keyed, [spec.key], [desc(STAMP), *[asc(c) for c in spec.values]])
    for name, parse in TYPED_COLUMNS.get(spec.table, {}).items():
        chosen = chosen.withColumn(name, parse(F.col(name)))
    return add_ingestion_date(chosen, as_of)


def stage_table(lake: Lake, spec: TableSpec, rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Staging step: set null keys aside, stage, write staging Parquet and read it back."""

    def action() -> DataFrame:
        write_parquet(rows.filter(F.col(spec.key).isNull()), lake.path("02_staging", f"_rejected/{spec.table}"))
        return lake.publish(staged(rows, spec, as_of), "02_staging", spec.table)

    return _step(lake, "staging", spec, FULL_LOAD, action)


def materialized(lake: Lake, df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's checkpoint folder, lineage cut.

    Used where the gate and the publish would otherwise each recompute a shuffle
    (applying changes, aggregating): both then read the checkpointed rows.
    """
    work_root(lake.spark)
    return df.checkpoint(eager=True)


def derive(df: DataFrame, out: str, expr: Column) -> DataFrame:
    return df.withColumn(out, expr)


def preprocess_table(
    lake: Lake, spec: TableSpec, staged_rows: DataFrame, source: str, out: str, factor: float = 2.0,
    process_type: str = FULL_LOAD,
) -> DataFrame:
    """Preprocessing step: ``out = source * factor`` (null stays null), gate, publish."""
    rows = derive(staged_rows, out, F.col(source).try_cast("double") * F.lit(factor))
    gate(lake, rows, quality.key_check(f"{spec.table} preprocessed", spec.key), "validation_preprocessed",
         spec.table, process_type)
    return _step(lake, "preprocessing", spec, process_type, lambda: lake.publish(rows, "03_preprocessed", spec.table))


def master_table(
    lake: Lake, spec: TableSpec, rows_in: DataFrame, source: str, out: str, offset: int = 1,
    process_type: str = FULL_LOAD,
) -> DataFrame:
    """Mastering step: ``out = source + offset``, gate, then replace the master."""
    rows = derive(rows_in, out, F.col(source) + F.lit(offset))
    gate(lake, rows, quality.key_check(f"{spec.table} master", spec.key), "validation_master", spec.table,
         process_type)
    return _step(lake, "mastering", spec, process_type, lambda: lake.publish(rows, "04_master", spec.table))


def curate_table(
    lake: Lake, spec: TableSpec, master: DataFrame, aggregated: DataFrame, check: quality.Check,
    process_type: str = FULL_LOAD,
) -> DataFrame:
    """Curation step: gate the aggregate, then publish ``<table>_aggregated``."""
    aggregated = materialized(lake, aggregated)
    gate(lake, groups_as_values(aggregated), check, "validation_curated", spec.table, process_type)
    return _step(
        lake, "aggregation", spec, process_type,
        lambda: lake.publish(aggregated, "06_curated", f"{spec.table}_aggregated"),
    )


def groups_as_values(aggregated: DataFrame) -> DataFrame:
    """Aggregated rows whose text key is wrapped, so that a check counts the group without a key like any other."""
    key = aggregated.columns[0]
    return aggregated.withColumn(key, F.struct(key)) if aggregated.schema[key].dataType == StringType() else aggregated


def group_sum(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Sum of ``measure`` per ``key`` (null key is a group; null when all values are null)."""
    return df.groupBy(key).agg(F.sum(measure).cast("bigint").alias(f"sum_{measure}"))


def stock_per_category(products: DataFrame) -> DataFrame:
    """Stock and number of products per category (null category is a group)."""
    return products.groupBy("category").agg(
        F.sum("stock_quantity").cast("bigint").alias("stock"), F.count(F.lit(1)).alias("products")
    )


#: What stock per category has to satisfy.
CURATED_STOCK = quality.Check(
    "products curated",
    quality.WARNING,
    (quality.is_unique("category"), quality.is_complete("products"), quality.is_non_negative("stock")),
)


# --------------------------------------------------------------------------- jobs over the feeds


def _full_loads(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    return read_feed(spark, tables_dir, spec).filter(F.col(PROCESS_TYPE) == F.lit(FULL_LOAD))


def _stage_from_feed(spark: SparkSession, tables_dir: str, spec: TableSpec, job: str, as_of) -> tuple[Lake, DataFrame]:
    lake = Lake.fresh(spark, job)
    return lake, stage_table(lake, spec, _full_loads(spark, tables_dir, spec), as_of or today_utc())


def stage_customers(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Staging step for customer full loads."""
    return _stage_from_feed(spark, tables_dir, CUSTOMERS, "stage-customers", as_of)[1]


def stage_products(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Staging step for product full loads."""
    return _stage_from_feed(spark, tables_dir, PRODUCTS, "stage-products", as_of)[1]


def stage_orders(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Staging step for order full loads; the order date text becomes a date."""
    return _stage_from_feed(spark, tables_dir, ORDERS, "stage-orders", as_of)[1]


def preprocess_orders(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Staged orders plus ``price_x2``, gated and written to the preprocessed zone."""
    lake, rows = _stage_from_feed(spark, tables_dir, ORDERS, "preprocess-orders", as_of)
    return preprocess_table(lake, ORDERS, rows, "price", "price_x2")


def master_orders(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Preprocessed orders plus ``quantity_plus_1``, gated, replacing the master orders."""
    lake, rows = _stage_from_feed(spark, tables_dir, ORDERS, "master-orders", as_of)
    rows = preprocess_table(lake, ORDERS, rows, "price", "price_x2")
    return master_table(lake, ORDERS, rows, "quantity", "quantity_plus_1")


def _orders_through_curation(lake: Lake, staged_rows: DataFrame) -> DataFrame:
    rows = preprocess_table(lake, ORDERS, staged_rows, "price", "price_x2")
    master = master_table(lake, ORDERS, rows, "quantity", "quantity_plus_1")
    return curate_table(
        lake, ORDERS, master, group_sum(master, "product_id", "quantity"),
        quality.key_check("orders curated", "product_id"),
    )


def curate_orders(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Master orders summed per product into the curated ``orders_aggregated`` table."""
    lake, rows = _stage_from_feed(spark, tables_dir, ORDERS, "curate-orders", as_of)
    return _orders_through_curation(lake, rows)


def quality_gate(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Gate the staged orders (order_id complete, unique, non-negative) and return them if they pass."""
    lake, rows = _stage_from_feed(spark, tables_dir, ORDERS, "quality-gate", as_of)
    return gate(lake, rows, quality.key_check("orders staging", ORDERS.key), "validation_staging",
                ORDERS.table, FULL_LOAD)


# --------------------------------------------------------------------------- zone runs from the raw zone


def _land_and_read_full_loads(lake: Lake, spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    feed = read_feed(spark, tables_dir, spec).filter(F.col(PROCESS_TYPE) == F.lit(FULL_LOAD))
    land_batches(feed, spec.table, lake.root)
    return scan_raw(spark, lake.root, spec.table, FULL_LOAD, feed_schema(feed))


def full_load_zones(lake: Lake, spec: TableSpec, raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Run one table's full loads from raw rows through every zone; returns the last dataset published.

    Orders derive ``price_x2`` and ``quantity_plus_1`` and end in ``orders_aggregated``
    (quantity per product); customers end in the master; products end in
    ``products_aggregated`` (stock per category).
    """
    rows = stage_table(lake, spec, raw, as_of)
    if spec is ORDERS:
        return _orders_through_curation(lake, rows)
    check = quality.key_check(spec.table, spec.key)
    gate(lake, rows, check, "validation_preprocessed", spec.table, FULL_LOAD)
    rows = _step(lake, "preprocessing", spec, FULL_LOAD, lambda: lake.publish(rows, "03_preprocessed", spec.table))
    gate(lake, rows, check, "validation_master", spec.table, FULL_LOAD)
    master = _step(lake, "mastering", spec, FULL_LOAD, lambda: lake.publish(rows, "04_master", spec.table))
    if spec is not PRODUCTS:
        return master
    return curate_table(lake, PRODUCTS, master, stock_per_category(master), CURATED_STOCK)


def change_zones(lake: Lake, spec: TableSpec, feed: DataFrame) -> DataFrame:
    """Stage a table's change batches, apply them onto its latest full load, gate, publish the master."""
    _, latest = full_load_stamps(feed)

    def stage_changes() -> DataFrame:
        pending = feed.filter(F.col(STAMP) >= F.lit(latest)) if latest is not None else feed
        write_parquet(bad_changes(pending, spec), lake.path("02_staging", f"_rejected/{spec.table}_changes"))
        changes = good_changes(pending, spec).withColumn("batch_id", F.col(STAMP))
        return lake.publish(changes, "02_staging", f"{spec.table}_changes")

    changes = _step(lake, "staging", spec, CDC, stage_changes)
    master = merge_changes(full_load(feed, spec, latest), changes.select(*spec.columns, EVENT_TYPE, STAMP), spec)
    master = materialized(lake, master)
    gate(lake, master, quality.key_check(f"{spec.table} master", spec.key), "validation_master", spec.table, CDC)
    return _step(lake, "mastering", spec, CDC, lambda: lake.publish(master, "04_master", spec.table))


def orders_zone_run(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Whole zone job for order full loads, from the raw zone to ``orders_aggregated``."""
    lake = Lake.fresh(spark, "orders-zone")
    raw = _land_and_read_full_loads(lake, spark, tables_dir, ORDERS)
    return full_load_zones(lake, ORDERS, raw, as_of or today_utc())


def customers_zone_run(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Zone job for customer full loads: staging, preprocessed and master, gated; returns the master."""
    lake = Lake.fresh(spark, "customers-zone")
    raw = _land_and_read_full_loads(lake, spark, tables_dir, CUSTOMERS)
    return full_load_zones(lake, CUSTOMERS, raw, as_of or today_utc())


def products_zone_run(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Zone job for product full loads, ending in stock per category (``products_aggregated``)."""
    lake = Lake.fresh(spark, "products-zone")
    raw = _land_and_read_full_loads(lake, spark, tables_dir, PRODUCTS)
    return full_load_zones(lake, PRODUCTS, raw, as_of or today_utc())


def orders_cdc_zone_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone job for order change batches: stage the changes, apply them to the base, gate, publish the master."""
    lake = Lake.fresh(spark, "orders-cdc-zone")
    return change_zones(lake, ORDERS, read_feed(spark, tables_dir, ORDERS))


# --------------------------------------------------------------------------- reference SQL

_ORDER_DAY_SQL = (
    "CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END"
)


def staged_sql(spec: TableSpec) -> str:
    """Reference SQL of the staging step (run date = the current date)."""
    values = ", ".join(spec.values)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in spec.values)
    typed = ", ".join(_ORDER_DAY_SQL + " AS order_date" if c == "order_date" else c for c in spec.values)
    return f"""
SELECT {spec.key}, {typed}, batch_id, current_date AS ingestion_date FROM (
  SELECT {spec.key}, {values}, ingestion_date AS batch_id,
         row_number() OVER (PARTITION BY {spec.key} ORDER BY ingestion_date DESC, {order}) AS rn
  FROM {spec.feed} WHERE process_type = 'full_load' AND {spec.key} IS NOT NULL
) AS ranked WHERE rn = 1
"""


STAGE_CUSTOMERS_SQL = staged_sql(CUSTOMERS)
STAGE_PRODUCTS_SQL = staged_sql(PRODUCTS)
STAGE_ORDERS_SQL = staged_sql(ORDERS)
QUALITY_GATE_SQL = STAGE_ORDERS_SQL
PREPROCESS_ORDERS_SQL = f"SELECT *, CAST(price AS DOUBLE) * 2 AS price_x2 FROM ({STAGE_ORDERS_SQL}) AS s"
MASTER_ORDERS_SQL = f"SELECT *, quantity + 1 AS quantity_plus_1 FROM ({PREPROCESS_ORDERS_SQL}) AS p"
CURATE_ORDERS_SQL = f"""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS sum_quantity FROM ({MASTER_ORDERS_SQL}) AS m GROUP BY product_id
"""
ORDERS_ZONE_RUN_SQL = CURATE_ORDERS_SQL
CUSTOMERS_ZONE_RUN_SQL = STAGE_CUSTOMERS_SQL
PRODUCTS_ZONE_RUN_SQL = f"""
SELECT category, CAST(sum(stock_quantity) AS BIGINT) AS stock, count(*) AS products
FROM ({STAGE_PRODUCTS_SQL}) AS s GROUP BY category
"""


def _orders_cdc_sql() -> str:
    from shoplake.plans.sqltext import CURRENT_ORDERS_SQL

    return CURRENT_ORDERS_SQL


ORDERS_CDC_ZONE_RUN_SQL = _orders_cdc_sql()
