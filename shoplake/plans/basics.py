"""Row-level jobs over the landed feeds: stamping, deduplication, filters, renames, previews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import add_ingestion_date as stamp_run_date
from shoplake.functions.dates import midnight_ntz, parse_date, parse_date_strict
from shoplake.operators.dedup import dedup_by_key as keep_one_per_key
from shoplake.plans.changes import current
from shoplake.plans.sqltext import CURRENT_PRODUCTS_SQL
from shoplake.plans.zones import today_utc
from shoplake.sources.feeds import read_feed
from shoplake.specs import ORDERS, PRODUCTS


def add_ingestion_date(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every order feed row with its batch stamp kept as ``batch_id`` and the run date as ``ingestion_date``."""
    return stamp_run_date(read_feed(spark, tables_dir, ORDERS), as_of or today_utc())


ADD_INGESTION_DATE_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, order_date, event_type, process_type,
       ingestion_date AS batch_id, current_date AS ingestion_date
FROM order_feed
"""


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One order feed row per order_id (null is one group), chosen by ascending values, nulls last."""
    return keep_one_per_key(read_feed(spark, tables_dir, ORDERS), ["order_id"])


DEDUP_BY_KEY_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, order_date, event_type, process_type, ingestion_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
      quantity ASC NULLS LAST, price ASC NULLS LAST, order_date ASC NULLS LAST, event_type ASC NULLS LAST,
      process_type ASC NULLS LAST, ingestion_date ASC NULLS LAST) AS rn
  FROM order_feed) AS r
WHERE rn = 1
"""


def filter_expression(spark: SparkSession, tables_dir: str, predicate: str = "event_type != 'INSERT'") -> DataFrame:
    """Order feed rows for which a SQL predicate is true (null is not true)."""
    return read_feed(spark, tables_dir, ORDERS).filter(predicate)


FILTER_EXPRESSION_SQL = "SELECT * FROM order_feed WHERE event_type != 'INSERT'"


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by ``mapping``; names the data lacks are ignored."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products with ``name`` renamed to ``product_name``."""
    return rename(current(spark, tables_dir, PRODUCTS), {"name": "product_name", "old_column_name": "new_column_name"})


RENAME_COLUMNS_SQL = f"""
SELECT product_id, name AS product_name, category, price, stock_quantity FROM ({CURRENT_PRODUCTS_SQL}) AS p
"""


def preview_table(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A handful of rows of the current orders; the limit is the point of the job."""
    return current(spark, tables_dir, ORDERS).limit(n)


def parse_order_date(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The landed order date text and its midnight timestamp; bad text is null, or an error when strict."""
    parse = parse_date_strict if strict else parse_date
    return read_feed(spark, tables_dir, ORDERS).select(
        "order_id", "order_date", midnight_ntz(parse(F.col("order_date"))).alias("order_ts")
    )


PARSE_ORDER_DATE_SQL = """
SELECT order_id, order_date,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS order_ts
FROM order_feed
"""
