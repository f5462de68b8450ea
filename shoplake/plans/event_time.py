"""Activity with the values of its time, for training and analysis without hindsight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.versions import key_versions, value_at
from shoplake.plans.activity import DEDUP_ACTIVITY_SQL
from shoplake.session import run_folder
from shoplake.sources.feeds import read_feed
from shoplake.sources.lake import publish
from shoplake.specs import CUSTOMERS, PRODUCTS, TableSpec
from shoplake.streaming.activity import distinct_activity

#: What each record gets of its customer and its product.
LOOKED_UP = {CUSTOMERS: ("name", "email"), PRODUCTS: ("price", "stock_quantity")}


def activity_at_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity record with its customer's and product's values as of the time it happened.

    A batch counts from the start of the hour it is stamped with. Later batches never alter what
    earlier records get; a record that arrives late still gets the values of its event time. The
    versions are stored before the joins, so that both sides of a join are shuffled for it and a
    busy customer's records are split over tasks.
    """
    records = distinct_activity(spark, tables_dir).drop("arrival_ts")
    folder = run_folder(spark, "versions")
    for spec, columns in LOOKED_UP.items():
        versions = publish(spark, key_versions(read_feed(spark, tables_dir, spec), spec, columns), f"{folder}/{spec.table}")
        values = {column: value_at("versions", "event_time", column) for column in columns}
        records = records.join(versions, spec.key, "left").withColumns(values).drop("versions")
    return records.select(
        "seq_no", "customer_id", "product_id", "activity", "event_time", *[c for columns in LOOKED_UP.values() for c in columns]
    )


def _versions_sql(spec: TableSpec, columns: tuple[str, ...]) -> str:
    """Every key's state from each stamp on, with the time at which the next full load ends it."""
    order = ", ".join(f"{c} ASC NULLS LAST" for c in spec.values)
    return f"""
  SELECT {spec.key}, {', '.join(columns)}, rank <> 3 AS live,
    timezone('UTC', strptime(ingestion_date, '%Y%m%d%H')) AS since,
    (SELECT timezone('UTC', strptime(min(l.ingestion_date), '%Y%m%d%H')) FROM {spec.feed} AS l
     WHERE l.process_type = 'full_load' AND l.ingestion_date > e.ingestion_date) AS until
  FROM (
    SELECT *, row_number() OVER (PARTITION BY {spec.key}, ingestion_date ORDER BY rank DESC, {order}) AS rn
    FROM (
      SELECT *, CASE WHEN process_type = 'full_load' THEN 0 ELSE
        CASE upper(trim(event_type)) WHEN 'INSERT' THEN 1 WHEN 'UPDATE' THEN 2 WHEN 'DELETE' THEN 3 END END AS rank
      FROM {spec.feed} WHERE {spec.key} IS NOT NULL) AS ranked
    WHERE rank IS NOT NULL) AS e
  WHERE rn = 1"""


ACTIVITY_AT_EVENT_TIME_SQL = f"""
WITH customers AS ({_versions_sql(CUSTOMERS, LOOKED_UP[CUSTOMERS])}),
products AS ({_versions_sql(PRODUCTS, LOOKED_UP[PRODUCTS])})
SELECT a.seq_no, a.customer_id, a.product_id, a.activity, a.event_time,
  CASE WHEN c.live AND (c.until IS NULL OR a.event_time < c.until) THEN c.name END AS name,
  CASE WHEN c.live AND (c.until IS NULL OR a.event_time < c.until) THEN c.email END AS email,
  CASE WHEN p.live AND (p.until IS NULL OR a.event_time < p.until) THEN p.price END AS price,
  CASE WHEN p.live AND (p.until IS NULL OR a.event_time < p.until) THEN p.stock_quantity END AS stock_quantity
FROM ({DEDUP_ACTIVITY_SQL}) AS a
ASOF LEFT JOIN customers AS c ON a.customer_id = c.customer_id AND a.event_time >= c.since
ASOF LEFT JOIN products AS p ON a.product_id = p.product_id AND a.event_time >= p.since
"""
