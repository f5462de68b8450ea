"""Headed CSV that keeps every value intact.

Values may hold newlines, commas, double quotes, surrounding blanks and any
Unicode. Writing quotes such fields and doubles inner quotes; a null becomes an
empty unquoted field and an empty string becomes ``""``. Reading back with the
same schema gives the same rows: the reader treats only an unquoted empty field as
null, so the empty string survives.

``multiLine`` reading cannot split a file between tasks; land many files rather
than few large ones for tables whose values span lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# A null marker no landed text contains: only unquoted empty fields map to it.
_NULL_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARKER,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    dynamic_overwrite: bool = False,
    max_records_per_file: int | None = None,
) -> None:
    """Write ``df`` as headed CSV. With ``dynamic_overwrite`` only the partitions written are replaced.

    ``max_records_per_file`` bounds each file, so that multi-line files, which one
    task must read whole, stay small and many tasks share a large batch.
    """
    writer = df.write.mode(mode).options(**WRITE_OPTIONS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    infer: bool = False,
    multiline: bool = True,
    **options: str,
) -> DataFrame:
    """Read headed CSV written by ``write_csv``.

    Without a schema every column is text, unless ``infer`` asks Spark to infer types
    from the data (one extra pass over the files).
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower()).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
