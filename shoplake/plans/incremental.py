"""Scheduled incremental jobs: batches land hour by hour and each run takes only what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.changes import full_load, full_load_stamps
from shoplake.plans.sqltext import CURRENT_ORDERS_SQL
from shoplake.session import run_folder
from shoplake.sources.feeds import read_feed
from shoplake.sources.lake import write_parquet
from shoplake.sources.raw_zone import feed_schema, land_batches
from shoplake.specs import CDC, ORDERS, PROCESS_TYPE, STAMP
from shoplake.streaming.batches import (
    apply_change_stream,
    current_master,
    ingest_new_files,
    raw_stream,
    to_state,
)


def _stamps(feed: DataFrame) -> list[str]:
    # The distinct batch stamps: one per landed hour, a short list.
    return sorted(r[STAMP] for r in feed.select(STAMP).distinct().collect())


def ingest_new_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the order feed one stamp at a time, ingesting after each landing, then once more with nothing new.

    Returns the bronze dataset: every landed row exactly once, with its stamp as ``batch_id``.
    """
    root = run_folder(spark, "ingest")
    feed = read_feed(spark, tables_dir, ORDERS)
    schema = feed_schema(feed)
    bronze, checkpoint = f"{root}/bronze/orders", f"{root}/_checkpoints/bronze_orders"
    for stamp in _stamps(feed):
        land_batches(feed.filter(F.col(STAMP) == F.lit(stamp)), ORDERS.table, root)
        ingest_new_files(spark, root, ORDERS.table, schema, bronze, checkpoint)
    ingest_new_files(spark, root, ORDERS.table, schema, bronze, checkpoint)
    return spark.read.parquet(bronze).select(*schema.fieldNames(), PROCESS_TYPE, "batch_id")


INGEST_NEW_BATCHES_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, order_date, event_type, process_type,
       ingestion_date AS batch_id
FROM order_feed
"""


def stream_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply order change batches as a stream, one landed stamp per micro-batch, onto the latest full load."""
    root = run_folder(spark, "order-changes-stream")
    feed = read_feed(spark, tables_dir, ORDERS)
    _, latest = full_load_stamps(feed)
    base_state = f"{root}/state_base/orders"
    write_parquet(to_state(full_load(feed, ORDERS, latest), ORDERS), base_state)
    pending = feed.filter(F.col(PROCESS_TYPE) == F.lit(CDC))
    if latest is not None:
        pending = pending.filter(F.col(STAMP) >= F.lit(latest))
    schema = feed_schema(feed)
    deltas, quarantine = f"{root}/deltas/orders", f"{root}/quarantine/orders"
    checkpoint = f"{root}/_checkpoints/orders_changes"
    for stamp in _stamps(pending):
        land_batches(pending.filter(F.col(STAMP) == F.lit(stamp)), ORDERS.table, root)
        stream = raw_stream(spark, root, ORDERS.table, CDC, schema)
        apply_change_stream(spark, stream, ORDERS, deltas, quarantine, checkpoint)
    return current_master(spark, ORDERS, base_state, deltas)


STREAM_ORDER_CHANGES_SQL = CURRENT_ORDERS_SQL
