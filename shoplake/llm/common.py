"""Helpers that the text operators share: word splitting, folds, saved tables and files in the shared folder."""

from __future__ import annotations

import ctypes
import re
import sys
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def words(text: bytes) -> list[bytes]:
    """Runs of bytes other than space, tab, newline, vertical tab, form feed and carriage return."""
    return text.split()


def as_bytes(column: str) -> Column:
    """The text of ``column`` as UTF-8 bytes, a null text as an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def fold(key: str, folds: int) -> Column:
    """A fixed fold of ``folds`` for each key, from the CRC-32 of the key as text; a null key is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)), F.lit(0))


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once below the shared folder and go on from the written table.

    This cuts the lineage, so a lost executor costs only the stage that it was in, and it
    lets Spark split skewed join sides, which it cannot do below an aggregation.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def batches_bounded(spark: SparkSession, size: int = 4 << 20) -> AbstractContextManager[None]:
    """Inside, the batches of rows that Python functions get end at about ``size`` bytes.

    Otherwise only their rows are counted, so long texts make large batches, which the JVM and Python
    both hold. For work that is done inside; a query that runs later is not concerned.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def shuffles_dropped(spark: SparkSession) -> AbstractContextManager[None]:
    """Inside, Spark deletes the shuffle files of each query as soon as it has ended.

    Otherwise they stay until the driver's garbage collector finds them unused. For work that goes
    from one written table to the next, and so never reads them again.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark names it, and the path within it."""
    if re.match(r"file:/|/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def spans(lengths: list[int]) -> np.ndarray:
    """Where each of several runs begins when they are laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(np.asarray(lengths, dtype=np.int64)))).astype(np.int64)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each run given by ``bounds``; 0 for an empty run."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def maxima(values: np.ndarray, bounds: np.ndarray, empty: float) -> np.ndarray:
    """Largest of ``values`` in each run given by ``bounds``; ``empty`` for an empty run."""
    out = np.full(len(bounds) - 1, empty, dtype=values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.maximum.reduceat(values, bounds[:-1][full])
    return out


def free_memory() -> None:
    """Return memory that a task no longer uses to the system; Spark keeps the worker process for other work."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
