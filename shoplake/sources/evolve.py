"""Schema evolution of landed CSV batches.

CSV carries its layout in each file's header, and a source may add or drop
columns over time. Batches are grouped by header layout; each group is read with
its own header, and the groups are unioned by column name. A column that appears
later is adopted (null in earlier batches); a column that disappears is kept (null
in the batches that lack it) and reported, never dropped.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.sources.csv import read_csv

_PARTITION = re.compile(r"^(.*/([^/=]+)=([^/]+))/[^/]+$")


@dataclass(frozen=True)
class SchemaChange:
    column: str
    change: str  # "added" or "missing"
    since: str  # first stamp with the change


def partition_folders(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """Partition value -> folder, from the file listing of ``folder`` (no data is read)."""
    files = spark.read.format("text").load(folder).inputFiles()
    found: dict[str, str] = {}
    for path in files:
        match = _PARTITION.match(path)
        if match and match.group(2) == column:
            found[match.group(3)] = match.group(1)
    return found


def layouts(spark: SparkSession, folders: dict[str, str]) -> dict[tuple[str, ...], list[str]]:
    """Header layout -> stamps carrying it (each folder's header is read once)."""
    by_layout: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for stamp in sorted(folders):
        header = tuple(read_csv(spark, folders[stamp]).columns)
        by_layout[header].append(stamp)
    return by_layout


def read_evolving(
    spark: SparkSession,
    folder: str,
    types: dict[str, str],
    partition_column: str = "ingestion_date",
) -> tuple[DataFrame, list[SchemaChange]]:
    """Read every batch below ``folder`` into one table, with a report of added and missing columns.

    ``types`` gives known columns their Spark types; other columns are text. The
    partition value (the batch stamp) stays text.
    """
    folders = partition_folders(spark, folder, partition_column)
    groups = layouts(spark, folders)
    first_stamp = min(folders)
    first_layout = next(layout for layout, stamps in groups.items() if first_stamp in stamps)

    parts = []
    all_columns: list[str] = []
    for layout, stamps in groups.items():
        schema = StructType(
            [StructField(c, StringType(), True) for c in layout]
            + [StructField(partition_column, StringType(), True)]
        )
        part = read_csv(spark, [folders[s] for s in stamps], schema=schema, basePath=folder)
        parts.append(part.select(*[F.col(c).try_cast(types.get(c, "string")).alias(c) for c in layout], partition_column))
        all_columns += [c for c in layout if c not in all_columns]
    table = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    ordered = [c for c in types if c in all_columns] + [c for c in all_columns if c not in types]

    changes: list[SchemaChange] = []
    for column in all_columns:
        carrying = sorted(s for layout, stamps in groups.items() if column in layout for s in stamps)
        lacking = sorted(s for layout, stamps in groups.items() if column not in layout for s in stamps)
        if column not in first_layout:
            changes.append(SchemaChange(column, "added", carrying[0]))
        elif lacking:
            changes.append(SchemaChange(column, "missing", lacking[0]))
    return table.select(*ordered, partition_column), changes


def report_frame(spark: SparkSession, changes: list[SchemaChange]) -> DataFrame:
    """The schema changes as a small table: column, change, since."""
    return spark.createDataFrame(
        [(c.column, c.change, c.since) for c in changes], "column string, change string, since string"
    )
