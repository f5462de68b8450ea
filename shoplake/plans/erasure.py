"""Privacy erasure: remove deleted customers from landed data, partition by partition.

Only partitions that hold something to erase are rewritten. What stays of them is first written
aside in full, together with the list of these partitions; only then are they replaced. A run that
fails before that leaves everything as it was. One that fails while replacing is finished from the
copy by the next run, so no other row is lost. The copies hold nothing that was to be erased.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.functions.dates import utc_date
from shoplake.functions.jsoncodec import as_object, decode_activity, parse_closed
from shoplake.operators.changes import change_rows, current_table, normalised_event_type
from shoplake.plans.sqltext import current_table_sql
from shoplake.session import run_folder
from shoplake.sources.feeds import read_feed, read_table
from shoplake.specs import CUSTOMERS, EVENT_TYPE, PROCESS_TYPE, STAMP
from shoplake.streaming.activity import RECORDS

ARRIVAL_DATE = "arrival_date"


@dataclass(frozen=True)
class Landed:
    """A partitioned dataset: where it lies, where copies are kept while it is rewritten, and its columns."""

    path: str
    aside: str
    schema: StructType
    partitions: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


def land(df: DataFrame, path: str, partitions: tuple[str, ...]) -> Landed:
    """Write ``df`` as a dataset with the given partition columns (text)."""
    df.hint("rebalance", *[F.col(c) for c in partitions]).write.partitionBy(*partitions).parquet(path)
    return Landed(path, f"{path}_erasure", df.schema, partitions)


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _replace(spark: SparkSession, landed: Landed, run: str) -> None:
    """Put the copies of a run in the place of its partitions; doing it again changes nothing."""
    rows = spark.read.schema(landed.schema).parquet(f"{landed.aside}/rows/{run}")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*landed.partitions).parquet(landed.path)
    # A partition of which nothing stays has no rows to replace it.
    emptied = spark.read.parquet(f"{landed.aside}/emptied/{run}").collect()
    nothing = rows.drop(*landed.partitions).limit(0)
    for partition in emptied:
        folder = "/".join(f"{c}={partition[c]}" for c in landed.partitions)
        nothing.write.mode("overwrite").parquet(f"{landed.path}/{folder}")
    spark.createDataFrame([(run,)], "run string").write.mode("append").parquet(f"{landed.aside}/done")


def finish_erasure(spark: SparkSession, landed: Landed) -> None:
    """Complete runs that had written their copies but not replaced all partitions."""
    ready, done = _written(spark, f"{landed.aside}/ready"), _written(spark, f"{landed.aside}/done")
    if ready is None:
        return
    left = ready if done is None else ready.join(done, "run", "left_anti")
    for row in left.orderBy("at").collect():
        _replace(spark, landed, row["run"])


def erase_rows(spark: SparkSession, landed: Landed, ids: DataFrame, owners: list[Column]) -> int:
    """Erase the rows of which one of ``owners`` (text) is in ``ids`` (one distinct text column); returns how many there were."""
    finish_erasure(spark, landed)

    def marked(rows: DataFrame) -> DataFrame:
        """The rows with ``doomed``. Each owner is looked up by itself, which keeps the joins plain."""
        for i, owner in enumerate(owners):
            listed = ids.select(F.col(ids.columns[0]).alias(f"__id{i}"))
            rows = rows.withColumn(f"__owner{i}", owner).join(listed, F.col(f"__owner{i}") == F.col(f"__id{i}"), "left")
        found = F.lit(False)
        for i in range(len(owners)):
            found = found | F.col(f"__id{i}").isNotNull()
        return rows.select(*landed.schema.names, found.alias("doomed"))

    counted = marked(landed.read(spark)).groupBy(*landed.partitions).agg(F.count_if("doomed").alias("doomed"), F.count("*").alias("rows"))
    touched = counted.filter("doomed > 0").collect()  # one row for each day or batch
    if not touched:
        return 0
    run = uuid.uuid4().hex[:12]
    inside = F.struct(*landed.partitions).isin(*[F.struct(*[F.lit(row[c]).alias(c) for c in landed.partitions]) for row in touched])
    for column in landed.partitions:  # prunes the scan to the folders in question
        inside = inside & F.col(column).isin(*{row[column] for row in touched})
    kept = marked(landed.read(spark).filter(inside)).filter(~F.col("doomed")).drop("doomed")
    kept.write.parquet(f"{landed.aside}/rows/{run}")
    names = ", ".join(f"{c} string" for c in landed.partitions)
    emptied = [tuple(row[c] for c in landed.partitions) for row in touched if row["doomed"] == row["rows"]]
    spark.createDataFrame(emptied, names).write.parquet(f"{landed.aside}/emptied/{run}")
    spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("at")).write.mode("append").parquet(f"{landed.aside}/ready")
    _replace(spark, landed, run)
    return sum(row["doomed"] for row in touched)


def deleted_customers(feed: DataFrame) -> DataFrame:
    """Ids (as text) of customers that were deleted and are not in the current table."""
    deleted = change_rows(feed).filter((normalised_event_type(EVENT_TYPE) == "DELETE") & F.col(CUSTOMERS.key).isNotNull())
    gone = deleted.select(CUSTOMERS.key).distinct().join(current_table(feed, CUSTOMERS), CUSTOMERS.key, "left_anti")
    return gone.select(F.col(CUSTOMERS.key).cast("string").alias("id"))


def erase_deleted_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase deleted customers from the landed customer batches and the landed activity; rows before and after per partition."""
    root = run_folder(spark, "erasure")
    feed = read_feed(spark, tables_dir, CUSTOMERS)
    ids = deleted_customers(feed)
    ids.write.parquet(f"{root}/ids")
    ids = spark.read.parquet(f"{root}/ids")
    records = read_table(spark, tables_dir, RECORDS).withColumn(ARRIVAL_DATE, utc_date("arrival_ts").cast("string"))
    customers = land(feed, f"{root}/customers", (PROCESS_TYPE, STAMP))
    activity = land(records, f"{root}/activity", (ARRIVAL_DATE,))
    named = decode_activity(as_object(parse_closed("data"), "data"))["customer_id"].cast("string")
    kind = F.concat(F.lit("customers_"), F.col(PROCESS_TYPE))

    def rows_left(name: str) -> DataFrame:
        parts = [
            customers.read(spark).select(kind.alias("dataset"), F.col(STAMP).alias("partition_value")),
            activity.read(spark).select(F.lit("activity").alias("dataset"), F.col(ARRIVAL_DATE).alias("partition_value")),
        ]
        return parts[0].unionByName(parts[1]).groupBy("dataset", "partition_value").agg(F.count("*").alias(name))

    rows_left("rows_before").write.parquet(f"{root}/before")
    erase_rows(spark, customers, ids, [F.col(CUSTOMERS.key).cast("string")])
    erase_rows(spark, activity, ids, [F.col("partition_key"), named])
    before = spark.read.parquet(f"{root}/before")
    after = before.join(rows_left("rows_left"), ["dataset", "partition_value"], "left")
    return after.select("dataset", "partition_value", "rows_before", F.coalesce("rows_left", F.lit(0)).alias("rows_left"))


ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH gone AS (
  SELECT DISTINCT customer_id AS id FROM customer_feed
  WHERE process_type = 'cdc' AND upper(trim(event_type)) = 'DELETE' AND customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM ({current_table_sql(CUSTOMERS)}) AS c)),
landed AS (
  SELECT 'customers_' || process_type AS dataset, ingestion_date AS partition_value,
         coalesce(customer_id IN (SELECT id FROM gone), false) AS doomed
  FROM customer_feed
  UNION ALL
  SELECT 'activity', strftime(arrival_ts, '%Y-%m-%d'),
         partition_key IN (SELECT CAST(id AS VARCHAR) FROM gone) OR coalesce(
           CASE WHEN json_valid(data) AND json_type(data, '$.customer_id') IN ('BIGINT', 'UBIGINT')
                THEN CAST(data->>'$.customer_id' AS BIGINT) END IN (SELECT id FROM gone), false)
  FROM activity_records)
SELECT dataset, partition_value, count(*) AS rows_before, count(*) FILTER (NOT doomed) AS rows_left
FROM landed GROUP BY ALL
"""
