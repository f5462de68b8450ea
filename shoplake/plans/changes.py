"""Change-data jobs: current tables, derived change feeds, audits of the batches.

Each job takes the session and the folder holding the landed tables, and returns a
DataFrame. Jobs that publish a dataset write it below a fresh run folder of the
work root and return it as read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.changes import (
    bad_changes,
    change_rows,
    current_table,
    derive_feed_changes,
    full_load_stamps,
    history,
    normalised_event_type,
    stamp_events,
    state_totals,
)
from shoplake.plans.sqltext import CURRENT_ORDERS_SQL, current_table_sql, snapshot_sql
from shoplake.session import run_folder
from shoplake.sources.feeds import read_feed
from shoplake.sources.lake import publish, write_parquet
from shoplake.specs import CUSTOMERS, EVENT_TYPE, ORDERS, PRODUCTS, PROCESS_TYPE, SPECS, STAMP, TableSpec

# --------------------------------------------------------------------------- current tables


def current(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    """The current table of ``spec`` as a lazy plan (nothing is written)."""
    return current_table(read_feed(spark, tables_dir, spec), spec)


def stored_current(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    """The current table written to a new folder and read back, to be joined by its key.

    The lazy table comes out of a window partitioned by the key. A join would reuse that
    partitioning, and adaptive execution then leaves the partition of a hot key whole. Read from
    files, both sides are shuffled for the join and a hot key's partition is split.
    """
    return publish(spark, current(spark, tables_dir, spec), f"{run_folder(spark, 'joined')}/{spec.table}")


def publish_current(spark: SparkSession, tables_dir: str, spec: TableSpec, lake: str | None = None) -> DataFrame:
    """Quarantine the feed's bad change rows, then write and return the current table."""
    lake = lake or run_folder(spark, f"current-{spec.table}")
    feed = read_feed(spark, tables_dir, spec)
    write_parquet(bad_changes(feed, spec), f"{lake}/quarantine/{spec.table}")
    return publish(spark, current_table(feed, spec), f"{lake}/current/{spec.table}")


def apply_customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers: the latest customer full load with its change batches applied."""
    return publish_current(spark, tables_dir, CUSTOMERS)


def apply_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products: the latest product full load with its change batches applied."""
    return publish_current(spark, tables_dir, PRODUCTS)


def apply_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders; deleting a customer or product does not delete its orders."""
    return publish_current(spark, tables_dir, ORDERS)


APPLY_CUSTOMER_CHANGES_SQL = current_table_sql(CUSTOMERS)
APPLY_PRODUCT_CHANGES_SQL = current_table_sql(PRODUCTS)
APPLY_ORDER_CHANGES_SQL = current_table_sql(ORDERS)

# --------------------------------------------------------------------------- derived feeds


def derive_customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that turn the earlier customer full load into the later one."""
    return derive_feed_changes(read_feed(spark, tables_dir, CUSTOMERS), CUSTOMERS)


def derive_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that turn the earlier product full load into the later one."""
    return derive_feed_changes(read_feed(spark, tables_dir, PRODUCTS), PRODUCTS)


def derive_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that turn the earlier order full load into the later one."""
    return derive_feed_changes(read_feed(spark, tables_dir, ORDERS), ORDERS)


def derive_changes_sql(spec: TableSpec) -> str:
    """Reference SQL of the change feed between a table's two full loads."""
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in spec.values)
    chosen = ", ".join(f"CASE WHEN b.{spec.key} IS NULL THEN a.{c} ELSE b.{c} END AS {c}" for c in spec.values)
    return f"""
WITH a AS ({snapshot_sql(spec, 'min')}), b AS ({snapshot_sql(spec, 'max')})
SELECT coalesce(a.{spec.key}, b.{spec.key}) AS {spec.key}, {chosen},
       CASE WHEN a.{spec.key} IS NULL THEN 'INSERT' WHEN b.{spec.key} IS NULL THEN 'DELETE' ELSE 'UPDATE' END
         AS event_type
FROM a FULL OUTER JOIN b ON a.{spec.key} = b.{spec.key}
WHERE a.{spec.key} IS NULL OR b.{spec.key} IS NULL OR {differs}
"""


DERIVE_CUSTOMER_CHANGES_SQL = derive_changes_sql(CUSTOMERS)
DERIVE_PRODUCT_CHANGES_SQL = derive_changes_sql(PRODUCTS)
DERIVE_ORDER_CHANGES_SQL = derive_changes_sql(ORDERS)

# --------------------------------------------------------------------------- batch audits


def _feeds(spark: SparkSession, tables_dir: str) -> list[tuple[TableSpec, DataFrame]]:
    return [(spec, read_feed(spark, tables_dir, spec)) for spec in SPECS.values()]


def change_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per feed, batch stamp, process type and normalised event type."""
    parts = [
        feed.groupBy(STAMP, PROCESS_TYPE, normalised_event_type().alias(EVENT_TYPE)).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(spec.key).alias("distinct_keys"),
            F.count_if(F.col(spec.key).isNull()).alias("null_keys"),
        )
        .select(F.lit(spec.table).alias("table_name"), STAMP, PROCESS_TYPE, EVENT_TYPE,
                "row_count", "distinct_keys", "null_keys")
        for spec, feed in _feeds(spark, tables_dir)
    ]
    return reduce(DataFrame.unionByName, parts)


CHANGE_BATCH_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{spec.table}' AS table_name, ingestion_date, process_type, upper(trim(event_type)) AS event_type,
       count(*) AS row_count, count(DISTINCT {spec.key}) AS distinct_keys,
       count(*) FILTER (WHERE {spec.key} IS NULL) AS null_keys
FROM {spec.feed} GROUP BY ingestion_date, process_type, upper(trim(event_type))"""
    for spec in SPECS.values()
)


def quarantine_bad_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows of the three feeds that cannot be applied, with the reason."""
    return reduce(DataFrame.unionByName, [bad_changes(feed, spec) for spec, feed in _feeds(spark, tables_dir)])


QUARANTINE_BAD_CHANGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{spec.table}' AS table_name, {spec.key} AS key_value, event_type, ingestion_date,
       CASE WHEN {spec.key} IS NULL THEN 'null_key' ELSE 'bad_event_type' END AS reason
FROM {spec.feed}
WHERE process_type = 'cdc' AND ({spec.key} IS NULL OR event_type IS NULL
      OR upper(trim(event_type)) NOT IN ('INSERT', 'UPDATE', 'DELETE'))"""
    for spec in SPECS.values()
)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event log of the change rows of the three feeds, repeats and nulls kept."""
    return reduce(
        DataFrame.union,
        [
            change_rows(feed).select(
                F.lit(spec.table).alias("table_name"),
                F.col(spec.key).alias("key_value"),
                F.col(EVENT_TYPE),
                F.col(STAMP),
            )
            for spec, feed in _feeds(spark, tables_dir)
        ],
    )


UNION_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.table}' AS table_name, {spec.key} AS key_value, event_type, ingestion_date "
    f"FROM {spec.feed} WHERE process_type = 'cdc'"
    for spec in SPECS.values()
)


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete events per feed (event type trimmed and upper-cased), zero included."""
    return reduce(
        DataFrame.union,
        [
            feed.agg(F.count_if(normalised_event_type() == F.lit("DELETE")).alias("matching")).select(
                F.lit(spec.table).alias("table_name"), "matching"
            )
            for spec, feed in _feeds(spark, tables_dir)
        ],
    )


COUNT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.table}' AS table_name, count(*) FILTER (WHERE upper(trim(event_type)) = 'DELETE') AS matching "
    f"FROM {spec.feed}"
    for spec in SPECS.values()
)

# --------------------------------------------------------------------------- cross-table checks


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders whose customer or product is missing from the current tables."""
    orders = current(spark, tables_dir, ORDERS)
    customers = stored_current(spark, tables_dir, CUSTOMERS).select(
        F.col("customer_id"), F.lit(True).alias("has_customer")
    )
    products = stored_current(spark, tables_dir, PRODUCTS).select(F.col("product_id"), F.lit(True).alias("has_product"))
    return (
        orders.select("order_id", "customer_id", "product_id")
        .join(customers, "customer_id", "left")
        .join(products, "product_id", "left")
        .select(
            "order_id",
            "customer_id",
            "product_id",
            F.col("has_customer").isNull().alias("missing_customer"),
            F.col("has_product").isNull().alias("missing_product"),
        )
        .filter(F.col("missing_customer") | F.col("missing_product"))
    )


ORPHAN_ORDERS_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}), c AS ({current_table_sql(CUSTOMERS)}), p AS ({current_table_sql(PRODUCTS)}),
flagged AS (
  SELECT o.order_id, o.customer_id, o.product_id,
         c.customer_id IS NULL AS missing_customer, p.product_id IS NULL AS missing_product
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN p ON o.product_id = p.product_id)
SELECT * FROM flagged WHERE missing_customer OR missing_product
"""

# --------------------------------------------------------------------------- incremental state


def order_state_per_batch(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Live orders and their total price after each order change batch, as an incremental job sees them.

    The state is kept as a log of per-batch changes: for every stamp, each touched
    key's winning event (deletes included) is written to ``state/ingestion_date=S``,
    replacing only that stamp's folder, so rerunning a batch rewrites the same rows.
    The state after S is the latest event per key up to S; the report is a running
    sum of the changes each batch made, so no batch rewrites the whole table. A batch
    that holds no applicable change reports the totals as they were.
    """
    lake = lake or run_folder(spark, "order-state")
    feed = read_feed(spark, tables_dir, ORDERS)
    log_path = f"{lake}/state"
    events = stamp_events(feed, ORDERS)
    (
        events.hint("rebalance", F.col(STAMP))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(STAMP)
        .parquet(log_path)
    )
    log = spark.read.schema(events.schema).parquet(log_path)
    _, latest = full_load_stamps(feed)
    batches = change_rows(feed)
    reported = (batches if latest is None else batches.filter(F.col(STAMP) >= F.lit(latest))).select(STAMP).distinct()
    totals = state_totals(log, ORDERS, "price", reported)
    return totals.join(reported, STAMP).select(
        STAMP, F.col("live").alias("live_orders"), F.col("total").alias("total_price")
    )


ORDER_STATE_PER_BATCH_SQL = f"""
WITH stamps AS (
  SELECT DISTINCT ingestion_date AS s FROM order_feed
  WHERE process_type = 'cdc'
    AND ingestion_date >= (SELECT max(ingestion_date) FROM order_feed WHERE process_type = 'full_load')),
base AS (
  SELECT order_id, customer_id, product_id, quantity, price, order_date FROM order_feed
  WHERE process_type = 'full_load' AND order_id IS NOT NULL
    AND ingestion_date = (SELECT max(ingestion_date) FROM order_feed WHERE process_type = 'full_load')),
chg AS (
  SELECT order_id, customer_id, product_id, quantity, price, order_date, ingestion_date AS stamp,
         CASE upper(trim(event_type)) WHEN 'INSERT' THEN 1 WHEN 'UPDATE' THEN 2 WHEN 'DELETE' THEN 3 END AS type_rank
  FROM order_feed
  WHERE process_type = 'cdc' AND order_id IS NOT NULL
    AND upper(trim(event_type)) IN ('INSERT', 'UPDATE', 'DELETE')
    AND ingestion_date >= (SELECT max(ingestion_date) FROM order_feed WHERE process_type = 'full_load')),
cand AS (
  SELECT s.s, b.*, CAST(NULL AS VARCHAR) AS stamp, 0 AS type_rank FROM stamps s CROSS JOIN base b
  UNION ALL
  SELECT s.s, c.* FROM stamps s JOIN chg c ON c.stamp <= s.s),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY s, order_id ORDER BY stamp DESC NULLS LAST, type_rank DESC,
      customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST,
      order_date ASC NULLS LAST) AS rn
  FROM cand)
SELECT stamps.s AS ingestion_date, count(order_id) AS live_orders,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_price
FROM stamps LEFT JOIN ranked ON ranked.s = stamps.s AND rn = 1 AND type_rank <> 3 GROUP BY stamps.s
"""


# --------------------------------------------------------------------------- history


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer since the latest full load, with its validity in batch stamps."""
    return history(read_feed(spark, tables_dir, CUSTOMERS), CUSTOMERS)


CUSTOMER_HISTORY_SQL = """
WITH f AS (SELECT max(ingestion_date) AS s FROM customer_feed WHERE process_type = 'full_load'),
cand AS (
  SELECT customer_id, name, email, address, signup_date, ingestion_date AS stamp, 0 AS type_rank
  FROM customer_feed WHERE process_type = 'full_load' AND customer_id IS NOT NULL
    AND ingestion_date = (SELECT s FROM f)
  UNION ALL
  SELECT customer_id, name, email, address, signup_date, ingestion_date,
         CASE upper(trim(event_type)) WHEN 'INSERT' THEN 1 WHEN 'UPDATE' THEN 2 WHEN 'DELETE' THEN 3 END
  FROM customer_feed WHERE process_type = 'cdc' AND customer_id IS NOT NULL
    AND upper(trim(event_type)) IN ('INSERT', 'UPDATE', 'DELETE') AND ingestion_date >= (SELECT s FROM f)),
events AS (
  SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY customer_id, stamp ORDER BY type_rank DESC,
      name ASC NULLS LAST, email ASC NULLS LAST, address ASC NULLS LAST, signup_date ASC NULLS LAST) = 1),
versions AS (
  SELECT *, lead(stamp) OVER (PARTITION BY customer_id ORDER BY stamp) AS valid_to FROM events)
SELECT customer_id, name, email, address, signup_date, stamp AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions WHERE type_rank <> 3
"""
