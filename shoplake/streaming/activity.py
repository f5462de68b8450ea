"""The activity stream: decoding, deduplication and stream jobs.

Records arrive as ``seq_no`` (broker sequence number), ``partition_key`` (the
customer id as text), ``data`` (a JSON message) and ``arrival_ts``. A record is
valid when ``data`` is a JSON object whose ``customer_id``, ``product_id`` and
``timestamp`` are integers and whose ``activity`` is text. Invalid records never
stop a job; they go to a quarantine with their raw text.

The transformations work on batch and streaming DataFrames alike; the stream jobs
read landed record files with Spark's file source, keep their progress in a
checkpoint and write each micro-batch to folders keyed by its batch id, replacing
only those, so a stopped job resumes where it left off without losing or repeating
records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import epoch_seconds, from_epoch_seconds, hour_start, utc_date
from shoplake.functions.jsoncodec import as_object, decode_activity, parse_closed
from shoplake.sources.feeds import read_table
from shoplake.streaming.deliveries import first_deliveries

RECORDS = "activity_records"
CONSUMED_COLUMNS = ("seq_no", "customer_id", "product_id", "activity", "event_time", "arrival_ts")


# --------------------------------------------------------------------------- transformations


def decoded(records: DataFrame) -> DataFrame:
    """Records with their decoded message fields, ``corrupt`` and ``valid`` flags.

    The text is parsed once per record, and its object is taken out once: both come out of
    generators (``explode`` of a one-element array), which the optimizer does not inline into
    the expressions and filters that read the fields. A reader pays for the fields it selects.
    """
    parsed = records.select(
        "seq_no", "data", "arrival_ts", F.explode(F.array(parse_closed("data"))).alias("parsed")
    )
    objects = parsed.select(
        "seq_no", "data", "arrival_ts", F.explode(F.array(as_object("parsed", "data"))).alias("object")
    )
    message = decode_activity("object")
    fields = ("customer_id", "product_id", "activity", "ts", "corrupt", "valid")
    return objects.select("seq_no", "data", "arrival_ts", *[message[field].alias(field) for field in fields])


def consumed(records: DataFrame) -> DataFrame:
    """The valid records as typed rows (repeats kept)."""
    return valid_rows(decoded(records))


def valid_rows(decoded_records: DataFrame) -> DataFrame:
    """The valid rows of ``decoded`` output, typed, with the event time as a timestamp."""
    return (
        decoded_records.filter(F.col("valid"))
        .select(
            "seq_no",
            "customer_id",
            "product_id",
            "activity",
            from_epoch_seconds("ts").alias("event_time"),
            "arrival_ts",
        )
    )


def quarantined(records: DataFrame) -> DataFrame:
    """The records that do not decode into a valid message, with their raw text."""
    return invalid_rows(decoded(records))


def invalid_rows(decoded_records: DataFrame) -> DataFrame:
    """The invalid rows of ``decoded`` output, with their raw text."""
    return decoded_records.filter(~F.col("valid")).select("seq_no", "data", "arrival_ts")


def dedup_records(rows: DataFrame) -> DataFrame:
    """One row per broker record: redeliveries repeat ``seq_no`` with the whole row.

    A stream remembers every number it has seen, one bit each: a watermark would drop a genuine
    record whose file landed late.
    """
    return first_deliveries(rows) if rows.isStreaming else rows.dropDuplicates(["seq_no"])


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when its input has fewer splits than slots.

    JSON decoding is the expensive step; an input landed as a few large files would
    otherwise be decoded by a few tasks. Inputs with enough splits are left as they are.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed activity records as a batch DataFrame."""
    return spread(read_table(spark, tables_dir, RECORDS))


def distinct_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid activity, one row per broker record."""
    return dedup_records(consumed(records(spark, tables_dir)))


# Files per micro-batch: a backlog is worked off in bounded batches, which bounds what
# a batch decodes, caches and writes.
MAX_FILES_PER_BATCH = 1000


def record_stream(
    spark: SparkSession, folder: str, pattern: str = f"{RECORDS}*", max_files: int | None = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Activity record files landing in ``folder`` as a stream (Parquet, schema fixed)."""
    schema = "seq_no bigint, partition_key string, data string, arrival_ts timestamp"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def landed_record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed activity records of ``tables_dir`` as a stream.

    The records may be one file (``activity_records.parquet``) or a folder of that
    name holding many files; the file listing tells which, and the stream reads
    exactly those records.
    """
    path = f"{tables_dir.rstrip('/')}/{RECORDS}.parquet"
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{RECORDS}.parquet")
    if single_file:
        return record_stream(spark, tables_dir, f"{RECORDS}.parquet")
    return record_stream(spark, path, "*")


# --------------------------------------------------------------------------- stream jobs


SINK_SCHEMA = (
    "seq_no bigint, customer_id bigint, product_id bigint, activity string, event_time timestamp, arrival_ts timestamp"
)


def read_sink(spark: SparkSession, path: str, partition_by_date: bool = False) -> DataFrame:
    """The rows that ``run_consumer`` wrote; none if no record was valid."""
    partitions = "event_date date, batch_id bigint" if partition_by_date else "batch_id bigint"
    return spark.read.schema(f"{SINK_SCHEMA}, {partitions}").parquet(path).drop("batch_id")


def run_consumer(
    stream: DataFrame,
    sink: str,
    quarantine: str,
    checkpoint: str,
    partition_by_date: bool = False,
    stop_after: int | None = None,
) -> None:
    """Decode a record stream into ``sink`` and quarantine bad records, until the input is exhausted.

    ``stop_after`` ends the run once that many micro-batches are written, for a job that works in
    limited time slots; the next run on the same checkpoint goes on from there.

    One query reads and decodes each micro-batch once and writes both outputs. Every
    batch's rows go to folders keyed by its batch id (below ``event_date`` folders when
    ``partition_by_date``), replacing only those folders, so a batch replayed after a
    failure writes the same rows again; the checkpoint makes a restart continue after
    the last committed batch. Readers select the record columns and leave ``batch_id``.
    """

    written = []

    def deliver(batch: DataFrame, batch_id: int) -> None:
        rows = decoded(spread(batch)).persist()
        try:
            good = valid_rows(rows).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            partitions = ["batch_id"]
            if partition_by_date:
                # Clustered by day, so each day folder gets few files.
                good = good.withColumn("event_date", utc_date("event_time")).hint("rebalance", F.col("event_date"))
                partitions = ["event_date", "batch_id"]
            _replace_partitions(good, sink, partitions)
            bad = invalid_rows(rows).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            _replace_partitions(bad, quarantine, ["batch_id"])
            written.append(batch_id)
        finally:
            rows.unpersist()

    query = (
        stream.writeStream.foreachBatch(deliver)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if stop_after is not None:
        while len(written) < stop_after and not query.awaitTermination(0.05):
            pass
        query.stop()
    query.awaitTermination()


def _replace_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


# What the counts below read of a record; no other column is moved to find redeliveries.
COUNTED_COLUMNS = ("customer_id", "activity", "event_time")


def run_partial_counts(stream: DataFrame, counts: Callable[[DataFrame], DataFrame], path: str, checkpoint: str) -> None:
    """Count a record stream batch by batch until the input is exhausted.

    ``counts`` aggregates the distinct valid records of one micro-batch by ``COUNTED_COLUMNS``. Its
    groups go to ``path/batch_id=<n>`` (replacing that folder, so a replayed batch writes the same
    rows). A batch costs what it holds, and no state is kept for the groups: readers merge the parts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        counts(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    query = (
        dedup_records(consumed(stream).select("seq_no", *COUNTED_COLUMNS))
        .writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def customer_activity_counts(rows: DataFrame) -> DataFrame:
    """Count, first and last event time per customer and activity."""
    return rows.groupBy("customer_id", "activity").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def merged_customer_activity(parts: DataFrame) -> DataFrame:
    """The counts of ``customer_activity_counts`` over all batches together."""
    return parts.groupBy("customer_id", "activity").agg(
        F.sum("events").alias("events"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )


def hourly_customer_counts(rows: DataFrame) -> DataFrame:
    """Records per event hour, activity and customer; late records count in their event hour."""
    return rows.groupBy(hour_start("event_time").alias("hour_start"), "activity", "customer_id").agg(
        F.count(F.lit(1)).alias("events")
    )


def merged_hourly_counts(parts: DataFrame) -> DataFrame:
    """Events and distinct customers per hour and activity over all batches of ``hourly_customer_counts``."""
    customers = parts.groupBy("hour_start", "activity", "customer_id").agg(F.sum("events").alias("events"))
    return customers.groupBy("hour_start", "activity").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("customers")
    )


def publish_messages(rows: DataFrame, partitions: int) -> DataFrame:
    """Activity rows as broker messages: ``key`` (customer id text), ``value`` (JSON), ``partition``.

    ``partition`` is a hash of the key, so all messages of one key share a partition.
    """
    from shoplake.functions.jsoncodec import encode_json

    key = F.col("customer_id").cast("string")
    value = encode_json(
        "customer_id", "product_id", "activity", epoch_seconds("event_time").alias("timestamp")
    )
    return rows.select(
        key.alias("key"), value.alias("value"), F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition")
    )
