"""Reminders of products that lie in a cart, given while the activity stream runs.

An ``add_to_cart`` starts a wait for its customer and product. The next cart record of the
same two ends it, if it arrives in time; otherwise one reminder falls due. Time is that of
the records' arrival, so a replay of old records gives the reminders of their own days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.streaming.activity import consumed
from shoplake.streaming.deliveries import first_deliveries

ADD = "add_to_cart"
CART_ACTIVITIES = (ADD, "remove_from_cart", "purchase")
WAITING_TIME = dt.timedelta(hours=24)

# What each micro-batch writes: reminders, waits still open, and the latest arrival so far.
SCHEMAS = {
    "reminders": "seq_no bigint, customer_id bigint, product_id bigint, due_at timestamp",
    "waits": "seq_no bigint, customer_id bigint, product_id bigint, activity string, arrival_ts timestamp",
    "clock": "arrival_ts timestamp",
}
COLUMNS = {kind: [field.split()[0] for field in schema.split(", ")] for kind, schema in SCHEMAS.items()}


def waits_without_answer(carts: DataFrame, waiting_time: dt.timedelta) -> DataFrame:
    """The ``add_to_cart`` records that no cart record of the same two followed in time, with ``due_at``."""
    in_order = Window.partitionBy("customer_id", "product_id").orderBy("arrival_ts", "seq_no")
    return (
        carts.withColumn("due_at", F.col("arrival_ts") + F.lit(waiting_time))
        .withColumn("answered_at", F.lead("arrival_ts").over(in_order))
        .filter((F.col("activity") == F.lit(ADD)) & (F.col("answered_at").isNull() | (F.col("answered_at") > F.col("due_at"))))
    )


def run_cart_reminders(stream: DataFrame, lake: str, waiting_time: dt.timedelta = WAITING_TIME) -> None:
    """Write the reminders that fall due in a record stream below ``lake``, until the input is exhausted.

    Each micro-batch takes the waits that the previous one left open and its own cart records,
    writes the reminders due before the latest arrival so far, and leaves what is still open to
    the next. Its folders carry its number: a batch that runs again after a failure reads the
    same waits and replaces its own folders, so no reminder is lost or given twice. What stays
    open is at most the carts of one waiting time.

    Files must land in the order of arrival; inside a micro-batch any order will do. A reminder
    once given is not withdrawn. Records without an arrival time are left out.
    """

    def remind(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.filter(F.col("arrival_ts").isNotNull()).persist()
        carts = rows.filter(F.col("activity").isin(*CART_ACTIVITIES)).select(*COLUMNS["waits"])
        newest = rows.agg(F.max("arrival_ts").alias("arrival_ts"))
        if batch_id > 0:
            carts = carts.unionByName(_of_batch(spark, lake, "waits", batch_id - 1))
            newest = newest.unionByName(_of_batch(spark, lake, "clock", batch_id - 1)).agg(F.max("arrival_ts").alias("arrival_ts"))
        newest.write.mode("overwrite").parquet(f"{lake}/clock/batch_id={batch_id}")
        now = F.timestamp_micros(F.lit(newest.select(F.unix_micros("arrival_ts")).first()[0]).cast("bigint"))
        waits = waits_without_answer(carts, waiting_time).persist()
        for kind, part in (("reminders", waits.filter(F.col("due_at") < now)), ("waits", waits.filter(F.col("due_at") >= now))):
            part.select(*COLUMNS[kind]).write.mode("overwrite").parquet(f"{lake}/{kind}/batch_id={batch_id}")
        waits.unpersist()
        rows.unpersist()

    query = (
        first_deliveries(consumed(stream))
        .writeStream.outputMode("append")
        .foreachBatch(remind)
        .option("checkpointLocation", f"{lake}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_reminders(spark: SparkSession, lake: str) -> DataFrame:
    """Every reminder given so far."""
    return spark.read.schema(SCHEMAS["reminders"]).parquet(f"{lake}/reminders")


def _of_batch(spark: SparkSession, lake: str, kind: str, batch_id: int) -> DataFrame:
    return spark.read.schema(SCHEMAS[kind]).parquet(f"{lake}/{kind}/batch_id={batch_id}")
