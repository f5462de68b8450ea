"""Catalog tables over lake folders: typed tables, declared text tables, discovered tables.

Tables are created with an explicit location, so their data outlives the session
catalog and a rerun never collides with a folder left by an earlier session. The
table provider is a parameter (Parquet by default); a table-format provider can be
named where its connector is installed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.sources.csv import READ_OPTIONS, WRITE_OPTIONS

# Delimited-text conventions of the declared external tables, as (write, read) options. Plain text
# separates fields by \x01 and marks null by \N, for values that hold neither nor a line break;
# quoted text keeps every value and tells the empty string from null.
_PLAIN = {"sep": "\u0001", "nullValue": "\\N", "quote": "", "header": "false"}
PLAIN_TEXT = (_PLAIN, _PLAIN)
QUOTED_TEXT = tuple({**o, "sep": "\u0001", "header": "false"} for o in (WRITE_OPTIONS, READ_OPTIONS))


def _options_sql(options: dict[str, str]) -> str:
    return ", ".join(f"{name} {_sql_string(value)}" for name, value in options.items())


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def forget_table(spark: SparkSession, qualified: str) -> None:
    """Drop the catalog entry of an external table or a view, if it exists; its files stay.

    A managed table owns its files, which dropping would delete, so it is refused.
    """
    if not spark.catalog.tableExists(qualified):
        return
    kind = spark.catalog.getTable(qualified).tableType
    if kind == "VIEW":
        spark.sql(f"DROP VIEW {qualified}")
    elif kind == "EXTERNAL":
        spark.sql(f"DROP TABLE {qualified}")
    else:
        raise ValueError(f"{qualified} is a {kind.lower()} table; refusing to drop data this job did not write")


def create_table(
    spark: SparkSession, namespace: str, table: str, schema: StructType, location: str, provider: str = "parquet"
) -> None:
    """Create the namespace and a typed table unless they exist; an existing table is left as it is."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(namespace)}.{_quote(table)} ({columns}) "
        f"USING {provider} LOCATION {_sql_string(location)}"
    )


def register_table(spark: SparkSession, qualified: str, location: str, provider: str = "parquet") -> None:
    """Point catalog table ``qualified`` at the dataset in ``location``, replacing an earlier entry.

    The schema comes from the data. Only the catalog entry of an earlier external
    table is replaced; its files stay where they are.
    """
    namespace = qualified.split(".")[0]
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")
    forget_table(spark, qualified)
    spark.sql(f"CREATE TABLE {qualified} USING {provider} LOCATION {_sql_string(location)}")


# What ``follow_dataset`` finds.
ADDED, CHANGED, SAME, VANISHED = "added", "changed", "same", "vanished"


def follow_dataset(spark: SparkSession, namespace: str, table: str, location: str) -> str:
    """Let a table show the Parquet dataset in ``location`` with the columns that its files have now.

    Columns that only some of the files have count too. Where no data files are left, the table
    stays as it was declared. Returns ``ADDED``, ``CHANGED`` (other columns than before), ``SAME``
    or ``VANISHED``.
    """
    qualified = f"{_quote(namespace)}.{_quote(table)}"
    try:
        schema = spark.read.option("mergeSchema", "true").parquet(location).schema
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return VANISHED
    before = spark.table(qualified).schema if spark.catalog.tableExists(qualified) else None
    forget_table(spark, qualified)
    create_table(spark, namespace, table, schema, location)
    return ADDED if before is None else SAME if before == schema else CHANGED


def register_view(spark: SparkSession, qualified: str, query: str) -> None:
    """Let ``qualified`` show the rows of ``query``; an earlier view changes in one step, an external table's entry goes first."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(qualified.split('.')[0])}")
    if spark.catalog.tableExists(qualified) and spark.catalog.getTable(qualified).tableType != "VIEW":
        forget_table(spark, qualified)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {query}")


# Partitions named by one statement.
PARTITIONS_A_STATEMENT = 1000


def create_partitioned_table(
    spark: SparkSession, qualified: str, schema: StructType, partition: str, location: str, folders: Mapping[int, str]
) -> None:
    """Create a Parquet table of which each partition lies in the folder given for it."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(qualified.split('.')[0])}")
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {qualified} ({columns}, {_quote(partition)} int) USING parquet "
        f"PARTITIONED BY ({_quote(partition)}) LOCATION {_sql_string(location)}"
    )
    parts = [f"PARTITION ({_quote(partition)} = {value}) LOCATION {_sql_string(folder)}" for value, folder in sorted(folders.items())]
    for start in range(0, len(parts), PARTITIONS_A_STATEMENT):
        spark.sql(f"ALTER TABLE {qualified} ADD " + " ".join(parts[start : start + PARTITIONS_A_STATEMENT]))


def scan_table(
    spark: SparkSession, name: str | None = None, path: str | None = None, provider: str = "parquet"
) -> DataFrame:
    """Read a table by catalog name, or a dataset by path; exactly one of the two is given."""
    if (name is None) == (path is None):
        raise ValueError("give a table name or a path, not both")
    return spark.table(name) if name is not None else spark.read.format(provider).load(path)


def append_rows(spark: SparkSession, qualified: str, rows: DataFrame) -> None:
    """Append rows to a table by column position (``INSERT INTO``)."""
    rows.write.insertInto(qualified, overwrite=False)
    spark.sql(f"REFRESH TABLE {qualified}")


def all_text(schema: StructType) -> StructType:
    """The same columns, every one as text."""
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def conform(
    df: DataFrame,
    declared: Sequence[tuple[str, str]],
    special: dict[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Exactly the declared columns in declared order, each of its declared type.

    A value that cannot take its type becomes null instead of failing; a declared
    column the data lacks is a typed null; ``special`` gives a column its own rule.
    """
    special = special or {}
    columns = []
    for name, dtype in declared:
        if name in special:
            value = special[name](dtype)
        elif name in df.columns:
            value = F.col(name).try_cast(dtype)
        else:
            value = F.lit(None).cast(dtype)
        columns.append(value.alias(name))
    return df.select(*columns)


def write_text_table(df: DataFrame, location: str, partition_by: Sequence[str], text=PLAIN_TEXT) -> None:
    """Write rows as delimited text, one folder per partition value.

    A null partition value goes to the default partition folder. Rows are rebalanced
    by the partition columns first, so each folder gets few files, while adaptive
    execution splits a value that holds a large share of the rows.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in partition_by])
        .write.mode("overwrite")
        .options(**text[0])
        .partitionBy(*partition_by)
        .csv(location)
    )


def declare_text_table(
    spark: SparkSession,
    qualified: str,
    data_columns: Sequence[tuple[str, str]],
    partition_columns: Sequence[str],
    partition_types: Sequence[str],
    location: str,
    text=PLAIN_TEXT,
) -> None:
    """Declare a partitioned delimited-text table over ``location`` and register its partitions."""
    namespace = qualified.split(".")[0]
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")
    columns = [f"{_quote(n)} {t}" for n, t in data_columns]
    columns += [f"{_quote(n)} {t}" for n, t in zip(partition_columns, partition_types)]
    spark.sql(
        f"CREATE TABLE {qualified} ({', '.join(columns)}) USING csv "
        f"OPTIONS ({_options_sql(text[1])}) "
        f"PARTITIONED BY ({', '.join(_quote(c) for c in partition_columns)}) LOCATION {_sql_string(location)}"
    )
    spark.catalog.recoverPartitions(qualified)


def register_partitioned_csv(
    spark: SparkSession,
    qualified: str,
    location: str,
    partition_column: str,
) -> None:
    """Register headed CSV under ``location`` as a table: schema discovered from the files, partitions recovered.

    Column types are inferred from all rows; the partition column stays text. Reading the table
    fails on a value that does not fit, as files landed later may hold.
    """
    discovered = spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(location).schema
    fields = [f for f in discovered.fields if f.name != partition_column]
    namespace = qualified.split(".")[0]
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")
    forget_table(spark, qualified)
    columns = [f"{_quote(f.name)} {f.dataType.simpleString()}" for f in fields] + [f"{_quote(partition_column)} string"]
    spark.sql(
        f"CREATE TABLE {qualified} ({', '.join(columns)}) USING csv OPTIONS ({_options_sql(READ_OPTIONS)}) "
        f"PARTITIONED BY ({_quote(partition_column)}) LOCATION {_sql_string(location)}"
    )
    spark.catalog.recoverPartitions(qualified)
