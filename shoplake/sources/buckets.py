"""Tables stored by hash of their key, so that a change rewrites only the buckets it touches.

Every run writes the buckets it changed to a folder of its own, ``run=<id>/bucket=<n>``. A version of
the table is the list of the folders its buckets lie in: most of them from earlier runs, a few from the
latest. Versions therefore share the files of what did not change, and an earlier version stays whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.sources.catalog import create_partitioned_table, forget_table, register_view

BUCKET = "bucket"


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a key, from 0 up to but not including ``buckets``."""
    return F.pmod(F.hash(F.col(key)), F.lit(buckets))


def bucket_folder(root: str, run: str, bucket: int) -> str:
    return f"{root}/run={run}/{BUCKET}={bucket}"


def write_buckets(rows: DataFrame, root: str, run: str, key: str, buckets: int) -> DataFrame:
    """Write ``rows`` as the buckets of one run, few files each; returns them as read back, with ``bucket``."""
    placed = rows.withColumn(BUCKET, bucket_of(key, buckets)).hint("rebalance", F.col(BUCKET))
    placed.write.partitionBy(BUCKET).parquet(f"{root}/run={run}")
    return rows.sparkSession.read.schema(placed.schema).parquet(f"{root}/run={run}")


def read_buckets(spark: SparkSession, root: str, schema: StructType, runs: Mapping[int, str], only: Iterable[int] | None = None) -> DataFrame:
    """The rows of a version (``runs``: the run each bucket was last written by), or of some of its buckets."""
    wanted = runs if only is None else [b for b in only if b in runs]
    folders = [bucket_folder(root, runs[b], b) for b in sorted(wanted)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def register_buckets(
    spark: SparkSession, qualified: str, root: str, schema: StructType, runs: Mapping[int, str], run: str, select: str, old: str | None
) -> None:
    """Let view ``qualified`` show a version: ``select`` is its column list and condition with ``{table}`` for the source.

    The buckets are the partitions of a table named after the run. The view changes to it in one step;
    then the entry of the ``old`` run's table goes, while its files stay.
    """
    table = f"{qualified}_buckets_{run}"
    create_partitioned_table(spark, table, schema, BUCKET, root, {b: bucket_folder(root, r, b) for b, r in runs.items()})
    register_view(spark, qualified, select.format(table=table))
    if old is not None:
        forget_table(spark, f"{qualified}_buckets_{old}")
