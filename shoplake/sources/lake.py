"""Parquet datasets of the lake zones: read, replace, and publish safely.

Parquet has no transactions, so a dataset is replaced by writing the new content
in full. A job must never overwrite a path it is reading: Spark would delete the
input before reading it. ``write_parquet`` refuses such a target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Lake zones, in the order data moves through them.
ZONES = ("01_raw", "02_staging", "03_preprocessed", "04_master", "06_curated")


def zone_path(root: str, zone: str, table: str) -> str:
    """Folder of ``table`` in ``zone`` below the lake root."""
    return f"{root.rstrip('/')}/{zone}/{table}"


def input_paths(df: DataFrame) -> list[str]:
    """Files the plan of ``df`` reads."""
    return list(df.inputFiles())


def _under(path: str, folder: str) -> bool:
    def strip(p: str) -> str:
        return p.replace("file://", "").replace("file:", "").rstrip("/")

    path, folder = strip(path), strip(folder)
    return path == folder or path.startswith(folder + "/")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as Parquet at ``path``; refuses a target that is also an input.

    A target that does not exist yet cannot be an input, so input files are only listed when an
    existing dataset is replaced or added to.
    """
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    try:
        writer.mode("error").parquet(path)
        return
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
    if any(_under(p, path) for p in input_paths(df)):
        raise ValueError(f"refusing to write {path}: the data being written is read from it")
    writer.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset of the lake."""
    return spark.read.parquet(path)


def publish(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the dataset at ``path`` with ``df`` and return it as read back."""
    write_parquet(df, path, partition_by=partition_by)
    return read_parquet(spark, path)
