"""The raw zone: landed batches as headed CSV, one folder per table, process type and stamp.

Layout: ``<root>/01_raw/<table>/<process_type>/ingestion_date=<yyyyMMddHH>/``. Tables that
several source systems deliver have the source as a folder above the table, so that one
never replaces what another landed in the same hour. The stamp is only in the folder name; readers declare it as text so that ordering and
comparison stay those of the stamp (``2026030106`` is not a number).
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.sources.csv import read_csv, write_csv
from shoplake.specs import CDC, FULL_LOAD, PROCESS_TYPE, STAMP, TableSpec

PROCESS_TYPES = (FULL_LOAD, CDC)

RAW = "01_raw"

# Rows per landed file: values may span lines, so a file is read by one task; bounded
# files let a large batch be read by many tasks.
LANDING_FILE_ROWS = 500_000


def raw_table_path(root: str, table: str, process_type: str | None = None, source: str | None = None) -> str:
    path = "/".join([root.rstrip("/"), RAW, *([source] if source else []), table])
    return f"{path}/{process_type}" if process_type else path


def land_batches(feed: DataFrame, table: str, root: str, source: str | None = None) -> None:
    """Land a feed's rows as headed CSV in their hourly raw folders.

    Rows are rebalanced by process type and stamp before writing, so a batch folder
    is written by few tasks, while adaptive execution splits a batch that holds a
    large share of the rows over several tasks instead of one. Only the folders of
    the stamps present are replaced; a rerun of a stamp replaces that folder alone.
    """
    for process_type in PROCESS_TYPES:
        rows = feed.filter(F.col(PROCESS_TYPE) == F.lit(process_type)).drop(PROCESS_TYPE)
        write_csv(
            rows.hint("rebalance", F.col(STAMP)),
            raw_table_path(root, table, process_type, source),
            partition_by=(STAMP,),
            dynamic_overwrite=True,
            max_records_per_file=LANDING_FILE_ROWS,
        )


def feed_schema(feed: DataFrame) -> StructType:
    """Schema of a landed batch file: the feed's columns without the folder columns."""
    return StructType([f for f in feed.schema.fields if f.name not in (PROCESS_TYPE, STAMP)])


def scan_raw(
    spark: SparkSession,
    root: str,
    table: str,
    process_type: str,
    schema: StructType,
    since: str | None = None,
    until: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Read every landed batch of one table and process type, the stamp as text column ``ingestion_date``.

    ``since`` and ``until`` bound the stamps; the bound is a partition filter, so
    only the folders in range are listed and read.
    """
    full = StructType([*schema.fields, StructField(STAMP, StringType(), True)])
    try:
        df = read_csv(spark, raw_table_path(root, table, process_type, source), schema=full)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Nothing of this table and process type has landed yet.
        return spark.createDataFrame([], full)
    if since is not None:
        df = df.filter(F.col(STAMP) >= F.lit(since))
    if until is not None:
        df = df.filter(F.col(STAMP) <= F.lit(until))
    return df


def landed_stamps(batches: DataFrame) -> set[str]:
    """The stamps of the folders that ``scan_raw`` found, from their names; no data is read."""
    return {m.group(1) for path in batches.inputFiles() if (m := re.search(rf"/{STAMP}=([^/]+)/", path))}


def new_batches(
    spark: SparkSession, root: str, spec: TableSpec, schema: StructType, taken: set[tuple[str, str]]
) -> tuple[DataFrame, set[tuple[str, str]]]:
    """Rows and (process type, stamp) of a table's landed batches that are not in ``taken``, however old their stamps.

    Only the folders of these batches are read. The rows have ``process_type`` and ``ingestion_date`` columns.
    """
    parts, found = [], set()
    for process_type in PROCESS_TYPES:
        landed = scan_raw(spark, root, spec.table, process_type, schema)
        fresh = sorted(stamp for stamp in landed_stamps(landed) if (process_type, stamp) not in taken)
        found |= {(process_type, stamp) for stamp in fresh}
        parts.append(landed.filter(F.col(STAMP).isin(fresh)).withColumn(PROCESS_TYPE, F.lit(process_type)))
    return parts[0].unionByName(parts[1]), found
