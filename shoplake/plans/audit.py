"""The step log: one outcome record per job step, appended, never rewritten.

Records carry the run, step, table, process type, batch stamp, status
(``success`` or ``failure``) and the local time of logging as ISO 8601 text with
microseconds. The latest state of a step is derived from the log, so concurrent
runs never overwrite each other's records.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.jsoncodec import encode_json
from shoplake.sources.feeds import read_table

LOG_SCHEMA = (
    "run_id bigint, step_name string, table_name string, process_type string, "
    "ingestion_date string, status string, logged_at string"
)

SUCCESS, FAILURE = "success", "failure"


class StepLog:
    """Append-only step log stored as a Parquet dataset at ``path``."""

    def __init__(self, spark: SparkSession, path: str, run_id: int | None = None) -> None:
        self.spark = spark
        self.path = path
        self.run_id = run_id if run_id is not None else uuid.uuid4().int >> 65
        self.writer = uuid.uuid4().hex

    def record(self, step_name: str, table_name: str, process_type: str, status: str, ingestion_date: str = "") -> None:
        """Append one outcome record.

        Every writing thread of every log appends to a folder of its own, so
        concurrent jobs and runs never commit into the same output folder.
        """
        logged_at = dt.datetime.now().isoformat(timespec="microseconds")
        row = (self.run_id, step_name, table_name, process_type, ingestion_date, status, logged_at)
        folder = f"{self.path}/writer={self.writer}-{threading.get_ident()}"
        columns = [F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(row, (c.split() for c in LOG_SCHEMA.split(", ")))]
        self.spark.range(1).coalesce(1).select(*columns).write.mode("append").parquet(folder)

    def read(self) -> DataFrame:
        columns = [c.split()[0] for c in LOG_SCHEMA.split(", ")]
        return self.spark.read.parquet(self.path).select(*columns)


def latest_steps(log: DataFrame) -> DataFrame:
    """Latest outcome per table, process type and step.

    The latest record has the greatest ``logged_at`` (compared as time); ties go to
    the greatest ``run_id``, then failure over success over a null status.
    ``records`` counts the group's distinct records. One aggregation, so a step
    with many records costs one partial row per map task.
    """
    status_rank = F.when(F.col("status") == F.lit(FAILURE), F.lit(2)).when(
        F.col("status") == F.lit(SUCCESS), F.lit(1)
    ).otherwise(F.lit(0))
    ordering = F.struct(
        F.try_to_timestamp(F.col("logged_at")).alias("t"),
        F.col("logged_at").alias("text"),
        F.col("run_id").alias("run"),
        status_rank.alias("rank"),
    )
    distinct = log.dropDuplicates()
    return distinct.groupBy("table_name", "process_type", "step_name").agg(
        F.max_by(F.struct("status", "logged_at"), ordering).alias("latest"),
        F.count(F.lit(1)).alias("records"),
    ).select("table_name", "process_type", "step_name", "latest.status", "latest.logged_at", "records")


def step_audit_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest recorded outcome of each job step per table and process type."""
    return latest_steps(read_table(spark, tables_dir, "step_status"))


STEP_AUDIT_LATEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM step_status),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, process_type, step_name
      ORDER BY TRY_CAST(logged_at AS TIMESTAMP) DESC NULLS LAST, logged_at DESC, run_id DESC,
               CASE status WHEN 'failure' THEN 2 WHEN 'success' THEN 1 ELSE 0 END DESC) AS rn,
      count(*) OVER (PARTITION BY table_name, process_type, step_name) AS records
  FROM d)
SELECT table_name, process_type, step_name, status, logged_at, records FROM ranked WHERE rn = 1
"""


def encode_steps(log: DataFrame) -> DataFrame:
    """Step records as a string key (run id) and a JSON value of step, status and time."""
    return log.select(
        F.col("run_id").cast("string").alias("key"),
        encode_json("step_name", "status", F.col("logged_at").alias("timestamp")).alias("value"),
    )


def encode_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every step record as key and JSON value, as the job writes its status log entries."""
    return encode_steps(read_table(spark, tables_dir, "step_status"))


ENCODE_JSON_SQL = """
SELECT CAST(run_id AS VARCHAR) AS key,
       json_object('step_name', step_name, 'status', status, 'timestamp', logged_at)::VARCHAR AS value
FROM step_status
"""
