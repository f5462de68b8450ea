"""Activity stream jobs and reports.

Batch reports read the landed records; stream jobs read the same records through
Spark's file source with a checkpoint below the work root, so a rerun on the same
checkpoint continues where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import batch_hour_stamp as hour_stamp
from shoplake.functions.dates import epoch_seconds as to_epoch_seconds
from shoplake.functions.dates import from_epoch_seconds, iso_timestamp as to_iso, utc_date
from shoplake.operators.dedup import desc, first_per_key
from shoplake.plans.changes import stored_current
from shoplake.plans.sqltext import CURRENT_CUSTOMERS_SQL, CURRENT_PRODUCTS_SQL
from shoplake.session import run_folder
from shoplake.specs import ACTIVITY_COLUMNS, CUSTOMERS, PRODUCTS
from shoplake.streaming.activity import (
    CONSUMED_COLUMNS,
    customer_activity_counts,
    decoded,
    distinct_activity,
    hourly_customer_counts,
    landed_record_stream,
    merged_customer_activity,
    merged_hourly_counts,
    publish_messages,
    read_sink,
    records,
    run_consumer,
    run_partial_counts,
)
from shoplake.streaming.reminders import read_reminders, run_cart_reminders

# --------------------------------------------------------------------------- column functions


def decode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its message decoded into typed columns and a corrupt flag."""
    return decoded(records(spark, tables_dir)).select(
        "seq_no", "customer_id", "product_id", "activity", "ts", "corrupt"
    )


def epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival time in whole epoch seconds and back, independent of the session time zone."""
    epoch = to_epoch_seconds("arrival_ts")
    return records(spark, tables_dir).select(
        "seq_no", epoch.alias("arrival_epoch"), from_epoch_seconds(epoch).alias("arrival_second")
    )


def batch_hour_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly batch stamp ``yyyyMMddHH`` (UTC) of each record's arrival."""
    return records(spark, tables_dir).select("seq_no", "arrival_ts", hour_stamp("arrival_ts").alias("batch_stamp"))


def iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival time as ISO 8601 text in UTC with microseconds."""
    return records(spark, tables_dir).select("seq_no", to_iso("arrival_ts").alias("arrival_iso"))


# Records with their text kept only where it is well-formed JSON (j), so that the
# JSON functions below never see malformed input.
_PARSED = "(SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM activity_records)"
_OBJECT = "coalesce(json_type(j) = 'OBJECT', false)"
_VALID = f"""{_OBJECT}
  AND coalesce(json_type(j, '$.customer_id') IN ('BIGINT', 'UBIGINT'), false)
  AND coalesce(json_type(j, '$.product_id') IN ('BIGINT', 'UBIGINT'), false)
  AND coalesce(json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT'), false)
  AND coalesce(json_type(j, '$.activity') = 'VARCHAR', false)"""

DECODE_JSON_SQL = f"""
SELECT seq_no,
  CASE WHEN {_OBJECT} THEN TRY_CAST(json_extract(j, '$.customer_id') AS BIGINT) END AS customer_id,
  CASE WHEN {_OBJECT} THEN TRY_CAST(json_extract(j, '$.product_id') AS BIGINT) END AS product_id,
  CASE WHEN {_OBJECT} THEN json_extract_string(j, '$.activity') END AS activity,
  CASE WHEN {_OBJECT} THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS ts,
  NOT {_OBJECT} AS corrupt
FROM {_PARSED} AS p
"""

CONSUMED_SQL = f"""
SELECT seq_no,
  CAST(json_extract(j, '$.customer_id') AS BIGINT) AS customer_id,
  CAST(json_extract(j, '$.product_id') AS BIGINT) AS product_id,
  json_extract_string(j, '$.activity') AS activity,
  to_timestamp(CAST(json_extract(j, '$.timestamp') AS BIGINT)) AS event_time,
  arrival_ts
FROM {_PARSED} AS p WHERE {_VALID}
"""

DEDUP_ACTIVITY_SQL = f"""
SELECT seq_no, customer_id, product_id, activity, event_time, arrival_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY seq_no ORDER BY arrival_ts) AS rn FROM ({CONSUMED_SQL}) AS c
) AS r WHERE rn = 1
"""

EPOCH_SECONDS_SQL = """
SELECT seq_no, CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS arrival_epoch,
       to_timestamp(CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT)) AS arrival_second
FROM activity_records
"""

BATCH_HOUR_STAMP_SQL = """
SELECT seq_no, arrival_ts, strftime(timezone('UTC', arrival_ts), '%Y%m%d%H') AS batch_stamp FROM activity_records
"""

ISO_TIMESTAMP_SQL = """
SELECT seq_no, strftime(timezone('UTC', arrival_ts), '%Y-%m-%dT%H:%M:%S.%f') AS arrival_iso FROM activity_records
"""

# --------------------------------------------------------------------------- reports over distinct records


def dedup_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid activity with redelivered records dropped (one row per seq_no)."""
    return distinct_activity(spark, tables_dir)


def late_activity_report(spark: SparkSession, tables_dir: str, lateness_seconds: int = 300) -> DataFrame:
    """Records that reached the broker more than ``lateness_seconds`` after their event time."""
    delay = F.floor(
        (F.unix_micros("arrival_ts") - F.unix_micros("event_time")) / F.lit(1_000_000)
    ).cast("bigint")
    return (
        distinct_activity(spark, tables_dir)
        .select("seq_no", "customer_id", "event_time", "arrival_ts", delay.alias("delay_seconds"))
        .filter(F.unix_micros("arrival_ts") - F.unix_micros("event_time") > F.lit(lateness_seconds * 1_000_000))
    )


LATE_ACTIVITY_REPORT_SQL = f"""
SELECT seq_no, customer_id, event_time, arrival_ts,
       CAST(floor((epoch_us(arrival_ts) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM ({DEDUP_ACTIVITY_SQL}) AS d
WHERE epoch_us(arrival_ts) - epoch_us(event_time) > 300 * 1000000
"""


def approx_active_customers_daily(spark: SparkSession, tables_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct active customers per UTC event day (HyperLogLog++, mergeable)."""
    return (
        distinct_activity(spark, tables_dir)
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(F.approx_count_distinct("customer_id", relative_sd).alias("active_customers"))
    )


def product_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: views, adds, removes, purchases and distinct customers."""
    return distinct_activity(spark, tables_dir).groupBy("product_id").agg(
        *[F.count_if(F.col("activity") == F.lit(kind)).alias(name) for kind, name in ACTIVITY_COLUMNS],
        F.count_distinct("customer_id").alias("customers"),
    )


PRODUCT_ACTIVITY_COUNTS_SQL = f"""
SELECT product_id,
  {", ".join(f"count(*) FILTER (WHERE activity = '{kind}') AS {name}" for kind, name in ACTIVITY_COLUMNS)},
  count(DISTINCT customer_id) AS customers
FROM ({DEDUP_ACTIVITY_SQL}) AS d GROUP BY product_id
"""


def activity_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct activity record with the current customer's name and email (null when unknown).

    The customer side grows with the data, so no broadcast is forced; adaptive
    execution picks a broadcast when the measured size allows it and splits the
    partition of a hot customer otherwise.
    """
    customers = stored_current(spark, tables_dir, CUSTOMERS).select("customer_id", "name", "email")
    return (
        distinct_activity(spark, tables_dir)
        .select("seq_no", "customer_id", "activity", "event_time")
        .join(customers, "customer_id", "left")
        .select("seq_no", "customer_id", "activity", "event_time", "name", "email")
    )


ACTIVITY_WITH_CUSTOMER_SQL = f"""
SELECT d.seq_no, d.customer_id, d.activity, d.event_time, c.name, c.email
FROM ({DEDUP_ACTIVITY_SQL}) AS d LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) AS c ON d.customer_id = c.customer_id
"""


def cart_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that customers left in their carts, with what a reminder mail needs.

    The last cart event of a customer and product decides, by event time and then by sequence
    number, so records that arrive late count where they belong.
    """
    events = distinct_activity(spark, tables_dir).filter(
        F.col("activity").isin("add_to_cart", "remove_from_cart", "purchase")
    )
    last = first_per_key(events, ["customer_id", "product_id"], [desc("event_time"), desc("seq_no")])
    left = last.filter(F.col("activity") == F.lit("add_to_cart"))
    products = stored_current(spark, tables_dir, PRODUCTS).select("product_id", F.col("name").alias("product_name"), "price")
    customers = stored_current(spark, tables_dir, CUSTOMERS).filter(F.trim("email") != F.lit(""))
    return (
        left.join(products, "product_id")
        .join(customers.select("customer_id", "name", "email"), "customer_id")
        .select("customer_id", "product_id", F.col("event_time").alias("added_at"), "name", "email", "product_name", "price")
    )


CART_REMINDERS_SQL = f"""
SELECT l.customer_id, l.product_id, l.event_time AS added_at, c.name, c.email, p.name AS product_name, p.price
FROM (
  SELECT * FROM ({DEDUP_ACTIVITY_SQL}) AS d
  WHERE activity IN ('add_to_cart', 'remove_from_cart', 'purchase')
  QUALIFY row_number() OVER (PARTITION BY customer_id, product_id ORDER BY event_time DESC, seq_no DESC) = 1
) AS l
JOIN ({CURRENT_PRODUCTS_SQL}) AS p ON l.product_id = p.product_id
JOIN ({CURRENT_CUSTOMERS_SQL}) AS c ON l.customer_id = c.customer_id
WHERE l.activity = 'add_to_cart' AND trim(c.email, ' ') <> ''
"""

# --------------------------------------------------------------------------- stream jobs


def consume_activity(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Stream consumer: decode records into a sink, quarantining undecodable ones."""
    lake = lake or run_folder(spark, "consume-activity")
    run_consumer(landed_record_stream(spark, tables_dir), f"{lake}/sink", f"{lake}/quarantine", f"{lake}/_checkpoints")
    return read_sink(spark, f"{lake}/sink").select(*CONSUMED_COLUMNS)


def activity_to_lake(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Land the decoded stream in a lake table partitioned by event date, with a checkpoint.

    The job stops after its first micro-batch and is restarted on the same checkpoint, where it
    runs until the input is exhausted; a further run finds nothing new and adds nothing.
    """
    lake = lake or run_folder(spark, "activity-lake")
    for stop_after in (1, None, None):
        run_consumer(
            landed_record_stream(spark, tables_dir),
            f"{lake}/activity",
            f"{lake}/quarantine",
            f"{lake}/_checkpoints",
            partition_by_date=True,
            stop_after=stop_after,
        )
    return read_sink(spark, f"{lake}/activity", partition_by_date=True).select(
        "seq_no", "customer_id", "product_id", "activity", "event_time", "arrival_ts", "event_date"
    )


ACTIVITY_TO_LAKE_SQL = f"""
SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM ({CONSUMED_SQL}) AS c
"""


def activity_counts_per_customer(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Running count, first and last event per customer and activity, maintained by a stream."""
    lake = lake or run_folder(spark, "activity-per-customer")
    stream = landed_record_stream(spark, tables_dir)
    run_partial_counts(stream, customer_activity_counts, f"{lake}/counts", f"{lake}/_checkpoint")
    return merged_customer_activity(spark.read.parquet(f"{lake}/counts"))


ACTIVITY_COUNTS_PER_CUSTOMER_SQL = f"""
SELECT customer_id, activity, count(*) AS events, min(event_time) AS first_event, max(event_time) AS last_event
FROM ({DEDUP_ACTIVITY_SQL}) AS d GROUP BY customer_id, activity
"""


def activity_hourly_counts(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Events and distinct customers per event hour and activity, late records included."""
    lake = lake or run_folder(spark, "activity-hourly")
    stream = landed_record_stream(spark, tables_dir)
    run_partial_counts(stream, hourly_customer_counts, f"{lake}/counts", f"{lake}/_checkpoint")
    return merged_hourly_counts(spark.read.parquet(f"{lake}/counts"))


ACTIVITY_HOURLY_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, activity,
       count(*) AS events, count(DISTINCT customer_id) AS customers
FROM ({DEDUP_ACTIVITY_SQL}) AS d GROUP BY 1, 2
"""


def cart_reminder_stream(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """A reminder for every product that lay in a cart for a day, given while the stream runs.

    The job works in time slots: each run takes what has landed since the last one.
    """
    lake = lake or run_folder(spark, "cart-reminders")
    run_cart_reminders(landed_record_stream(spark, tables_dir), lake)
    return read_reminders(spark, lake).select("seq_no", "customer_id", "product_id", "due_at")


CART_REMINDER_STREAM_SQL = f"""
WITH d AS ({DEDUP_ACTIVITY_SQL}),
carts AS (
  SELECT *, arrival_ts + INTERVAL 24 HOUR AS due_at,
         lead(arrival_ts) OVER (PARTITION BY customer_id, product_id ORDER BY arrival_ts, seq_no) AS answered_at
  FROM d WHERE activity IN ('add_to_cart', 'remove_from_cart', 'purchase')
)
SELECT seq_no, customer_id, product_id, due_at FROM carts
WHERE activity = 'add_to_cart' AND (answered_at IS NULL OR answered_at > due_at)
  AND due_at < (SELECT max(arrival_ts) FROM d)
"""


def publish_activity(spark: SparkSession, tables_dir: str, lake: str | None = None, partitions: int = 8) -> DataFrame:
    """Publish decoded activity as JSON messages keyed by customer, one sink partition per key hash."""
    lake = lake or run_folder(spark, "publish-activity")
    stream = landed_record_stream(spark, tables_dir)
    from shoplake.streaming.activity import consumed

    query = (
        publish_messages(consumed(stream), partitions)
        .writeStream.format("json")
        .option("path", f"{lake}/messages")
        .option("checkpointLocation", f"{lake}/_checkpoint")
        .partitionBy("partition")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("key string, value string, partition int").json(f"{lake}/messages").select("key", "value")


PUBLISH_ACTIVITY_SQL = f"""
SELECT CAST(customer_id AS VARCHAR) AS key,
       json_object('customer_id', customer_id, 'product_id', product_id, 'activity', activity,
                   'timestamp', CAST(epoch(event_time) AS BIGINT))::VARCHAR AS value
FROM ({CONSUMED_SQL}) AS c
"""


def product_conversion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and UTC event day: views, cart adds, purchases and the view-to-purchase rate.

    One aggregation over the distinct records, combined map-side, so a product that
    draws a large share of the activity costs one partial row per map task.
    """
    counts = {name: F.count_if(F.col("activity") == F.lit(kind)) for kind, name in ACTIVITY_COLUMNS}
    return (
        distinct_activity(spark, tables_dir)
        .groupBy("product_id", utc_date("event_time").alias("event_date"))
        .agg(counts["views"].alias("views"), counts["adds"].alias("adds"), counts["purchases"].alias("purchases"))
        .withColumn("view_to_purchase", F.try_divide(F.col("purchases").cast("double"), F.col("views")))
    )


PRODUCT_CONVERSION_DAILY_SQL = f"""
SELECT product_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       count(*) FILTER (WHERE activity = 'view_product') AS views,
       count(*) FILTER (WHERE activity = 'add_to_cart') AS adds,
       count(*) FILTER (WHERE activity = 'purchase') AS purchases,
       CAST(count(*) FILTER (WHERE activity = 'purchase') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE activity = 'view_product'), 0) AS view_to_purchase
FROM ({DEDUP_ACTIVITY_SQL}) AS d GROUP BY 1, 2
"""
