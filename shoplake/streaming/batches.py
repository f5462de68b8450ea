"""Landed batches as a stream: incremental ingestion and change application.

Both jobs read raw-zone CSV with Spark's file source. The source's checkpoint
records which files were processed, so a run picks up exactly the files landed
since the last committed batch; ``availableNow`` makes each run end by itself
once the files present at its start are processed.

Changes are applied merge-on-read: the base state and a log of per-batch deltas.
Each micro-batch writes only its own touched keys' winning events (with batch stamp
and type, deletes included as tombstones) to the log, so a batch costs what it
carries, not the size of the table. The master is, per key, the winner over the
base and all deltas, without tombstones. Because the winner is decided by stamp
and type, not by arrival, a batch that arrives late or twice cannot revive a
deleted row, and a replayed micro-batch rewrites the same delta.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.operators.changes import EVENT_TYPES, bad_changes, is_bad_change, normalised_event_type, type_rank
from shoplake.operators.dedup import asc, desc, first_per_key
from shoplake.sources.csv import READ_OPTIONS
from shoplake.sources.lake import write_parquet
from shoplake.sources.raw_zone import PROCESS_TYPES, raw_table_path
from shoplake.specs import CDC, PROCESS_TYPE, STAMP, TableSpec

TYPE_RANK = "type_rank"
VERSION = "batch_id"


def raw_stream(
    spark: SparkSession, root: str, table: str, process_type: str, schema: StructType
) -> DataFrame:
    """New files of one table and process type in the raw zone, as a stream with the stamp column.

    A micro-batch takes all files that have landed, so a batch stamp is never split over two of them.
    """
    full = StructType([*schema.fields, StructField(STAMP, StringType(), True)])
    return (
        spark.readStream.options(**READ_OPTIONS)
        .schema(full)
        .csv(raw_table_path(root, table, process_type))
        .withColumn(PROCESS_TYPE, F.lit(process_type))
    )


# --------------------------------------------------------------------------- incremental ingestion


def ingest_new_files(
    spark: SparkSession, root: str, table: str, schema: StructType, bronze: str, checkpoint: str
) -> None:
    """Append the rows of raw files not seen by earlier runs to the bronze dataset (exactly once).

    ``batch_id`` carries each row's batch stamp. A run with no new files adds nothing.
    """
    streams = [raw_stream(spark, root, table, pt, schema) for pt in PROCESS_TYPES]
    rows = streams[0].unionByName(streams[1]).withColumnRenamed(STAMP, "batch_id")
    query = (
        rows.writeStream.format("parquet")
        .option("path", bronze)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --------------------------------------------------------------------------- change application


def to_state(rows: DataFrame, spec: TableSpec, stamp: str | None = None, rank: int = 0) -> DataFrame:
    """Base rows as state rows (no stamp, rank 0: any change beats them)."""
    return rows.select(*spec.columns, F.lit(stamp).cast("string").alias(STAMP), F.lit(rank).alias(TYPE_RANK))


def change_events(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Applicable change rows as state rows: the table's columns, stamp and type rank."""
    return changes.filter(~is_bad_change(spec)).select(
        *spec.columns, F.col(STAMP), type_rank(normalised_event_type()).alias(TYPE_RANK)
    )


def winners(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, the state row with the greatest stamp, then type, then first in value order."""
    return first_per_key(rows, [spec.key], [desc(STAMP), desc(TYPE_RANK), *[asc(c) for c in spec.values]])


def live_rows(state: DataFrame, spec: TableSpec) -> DataFrame:
    """The published table: state rows whose winner is not a delete."""
    return state.filter(F.col(TYPE_RANK) != F.lit(len(EVENT_TYPES))).select(*spec.columns)


def apply_change_stream(
    spark: SparkSession,
    changes: DataFrame,
    spec: TableSpec,
    delta_root: str,
    quarantine_root: str,
    checkpoint: str,
) -> None:
    """Apply a stream of change rows micro-batch by micro-batch, until the input is exhausted.

    Batch ``n`` writes its touched keys' winning events to ``delta_root/batch_id=n``
    and its bad rows to ``quarantine_root/batch_id=n``. Both writes replace their
    folder, so a batch replayed after a failure gives the same result.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            bad_changes(batch, spec).write.mode("overwrite").parquet(f"{quarantine_root}/{VERSION}={batch_id}")
            winners(change_events(batch, spec), spec).write.mode("overwrite").parquet(f"{delta_root}/{VERSION}={batch_id}")
        finally:
            batch.unpersist()

    query = (
        changes.filter(F.col(PROCESS_TYPE) == F.lit(CDC))
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def applied_batches(spark: SparkSession, delta_root: str) -> list[int]:
    """Batch ids with a delta below ``delta_root``, from the file listing (no data is read)."""
    try:
        files = spark.read.format("parquet").load(delta_root).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted({int(m.group(1)) for f in files if (m := re.search(rf"/{VERSION}=(\d+)/", f))})


def current_master(
    spark: SparkSession, spec: TableSpec, base_state: str, delta_root: str, after_batch: int | None = None
) -> DataFrame:
    """The master after every applied batch: per key the winner over the base and the deltas.

    ``after_batch`` skips the deltas already folded into ``base_state`` by ``compact``;
    the batch id is a partition value, so the skipped folders are not read.
    """
    state = spark.read.parquet(base_state).select(*spec.columns, STAMP, TYPE_RANK)
    if not applied_batches(spark, delta_root):
        return live_rows(state, spec)
    deltas = spark.read.parquet(delta_root)
    if after_batch is not None:
        deltas = deltas.filter(F.col(VERSION) > F.lit(after_batch))
    return live_rows(winners(state.unionByName(deltas.select(*state.columns)), spec), spec)


def compact(spark: SparkSession, spec: TableSpec, base_state: str, delta_root: str, target: str) -> int | None:
    """Fold the base and every delta written so far into a new base state at ``target``.

    Tombstones are kept, so a late batch still cannot revive a deleted key. Returns the
    greatest batch id folded in (pass it as ``after_batch`` when reading the master
    from the new base), or None when there was nothing to fold.
    """
    batches = applied_batches(spark, delta_root)
    if not batches:
        return None
    upto = batches[-1]
    state = spark.read.parquet(base_state).select(*spec.columns, STAMP, TYPE_RANK)
    deltas = spark.read.parquet(delta_root).filter(F.col(VERSION) <= F.lit(upto)).select(*state.columns)
    write_parquet(winners(state.unionByName(deltas), spec), target)
    return upto
