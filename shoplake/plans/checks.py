"""Data-quality jobs: single constraints, a verification suite, and SQL-style data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import quality
from shoplake.operators.changes import full_load_stamps
from shoplake.plans.changes import current
from shoplake.plans.sqltext import CURRENT_CUSTOMERS_SQL
from shoplake.sources.feeds import read_feed
from shoplake.specs import CUSTOMERS, FULL_LOAD, ORDERS, PROCESS_TYPE, STAMP


def latest_order_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows (null keys and repeats included) of the latest order full load."""
    feed = read_feed(spark, tables_dir, ORDERS)
    _, latest = full_load_stamps(feed)
    return feed.filter((F.col(PROCESS_TYPE) == F.lit(FULL_LOAD)) & (F.col(STAMP) == F.lit(latest)))


_LATEST_ORDER_BATCH_SQL = """
SELECT * FROM order_feed WHERE process_type = 'full_load'
  AND ingestion_date = (SELECT max(ingestion_date) FROM order_feed WHERE process_type = 'full_load')
"""

# --------------------------------------------------------------------------- single constraints


def check_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the order feed; passes when it is above 0."""
    return (
        read_feed(spark, tables_dir, ORDERS)
        .agg(quality.size_metric().alias("row_count"))
        .select("row_count", (F.col("row_count") > F.lit(0)).alias("passed"))
    )


CHECK_SIZE_SQL = "SELECT count(*) AS row_count, count(*) > 0 AS passed FROM order_feed"


def check_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest order price; passes when it exists and is at least 0."""
    return (
        read_feed(spark, tables_dir, ORDERS)
        .agg(quality.minimum_metric("price").alias("min_value"))
        .select("min_value", F.coalesce(F.col("min_value") >= F.lit(0), F.lit(False)).alias("passed"))
    )


CHECK_MIN_SQL = """
SELECT CAST(min(price) AS DOUBLE) AS min_value, coalesce(min(price) >= 0, false) AS passed FROM order_feed
"""


def check_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customer feed rows with an email (empty strings count); passes at 1."""
    return (
        read_feed(spark, tables_dir, CUSTOMERS)
        .agg(quality.completeness_metric("email").alias("completeness"))
        .select("completeness", F.coalesce(F.col("completeness") == F.lit(1.0), F.lit(False)).alias("passed"))
    )


CHECK_COMPLETE_SQL = """
SELECT CAST(count(email) AS DOUBLE) / nullif(count(*), 0) AS completeness,
       coalesce(CAST(count(email) AS DOUBLE) / nullif(count(*), 0) = 1, false) AS passed
FROM customer_feed
"""


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness of order_id in the latest order full load; passes at 1."""
    return quality.uniqueness(latest_order_batch(spark, tables_dir), "order_id").select(
        "uniqueness", F.coalesce(F.col("uniqueness") == F.lit(1.0), F.lit(False)).alias("passed")
    )


CHECK_UNIQUE_SQL = f"""
WITH counts AS (SELECT order_id, count(*) AS n FROM ({_LATEST_ORDER_BATCH_SQL}) AS b
                WHERE order_id IS NOT NULL GROUP BY order_id),
u AS (SELECT CAST(count(*) FILTER (WHERE n = 1) AS DOUBLE) / nullif(sum(n), 0) AS uniqueness FROM counts)
SELECT uniqueness, coalesce(uniqueness = 1, false) AS passed FROM u
"""


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of order feed rows whose price is null or at least 0; passes at 1."""
    return (
        read_feed(spark, tables_dir, ORDERS)
        .agg(quality.compliance_metric(quality.non_negative("price")).alias("compliance"))
        .select("compliance", F.coalesce(F.col("compliance") == F.lit(1.0), F.lit(False)).alias("passed"))
    )


CHECK_NON_NEGATIVE_SQL = """
SELECT CAST(count(*) FILTER (WHERE price IS NULL OR price >= 0) AS DOUBLE) / nullif(count(*), 0) AS compliance,
       coalesce(CAST(count(*) FILTER (WHERE price IS NULL OR price >= 0) AS DOUBLE) / nullif(count(*), 0) = 1, false)
         AS passed
FROM order_feed
"""

# --------------------------------------------------------------------------- suite

ORDER_BATCH_CHECK = quality.Check(
    "order batch",
    quality.WARNING,
    (
        quality.has_size(lambda n: n > 0, "size > 0"),
        quality.has_min("price", lambda m: m >= 0, "minimum >= 0"),
        quality.is_complete("order_id"),
        quality.is_unique("order_id"),
        quality.is_non_negative("price"),
    ),
)


def run_order_batch_suite(spark: SparkSession, tables_dir: str) -> quality.VerificationResult:
    """Verify the latest order full load against the ``order batch`` check."""
    return quality.verify(spark, latest_order_batch(spark, tables_dir), ORDER_BATCH_CHECK)


def verify_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall status of the ``order batch`` check and how many constraints failed."""
    return run_order_batch_suite(spark, tables_dir).summary(spark)


def quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics measured by the ``order batch`` suite."""
    return run_order_batch_suite(spark, tables_dir).metrics(spark)


def quality_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail per constraint of the ``order batch`` suite."""
    return run_order_batch_suite(spark, tables_dir).constraint_results(spark)


_SUITE_METRICS_SQL = f"""
WITH b AS ({_LATEST_ORDER_BATCH_SQL}),
counts AS (SELECT order_id, count(*) AS n FROM b WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT CAST(count(*) AS DOUBLE) AS size, CAST(min(price) AS DOUBLE) AS minimum,
       CAST(count(order_id) AS DOUBLE) / nullif(count(*), 0) AS completeness,
       (SELECT CAST(count(*) FILTER (WHERE n = 1) AS DOUBLE) / nullif(sum(n), 0) FROM counts) AS uniqueness,
       CAST(count(*) FILTER (WHERE price IS NULL OR price >= 0) AS DOUBLE) / nullif(count(*), 0) AS compliance
FROM b
"""

QUALITY_METRICS_SQL = f"""
WITH m AS ({_SUITE_METRICS_SQL})
SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, size AS value FROM m
UNION ALL SELECT 'Column', 'price', 'Minimum', minimum FROM m
UNION ALL SELECT 'Column', 'order_id', 'Completeness', completeness FROM m
UNION ALL SELECT 'Column', 'order_id', 'Uniqueness', uniqueness FROM m
UNION ALL SELECT 'Column', 'price', 'Compliance', compliance FROM m
"""

VERIFY_SUITE_SQL = f"""
WITH m AS ({_SUITE_METRICS_SQL}),
f AS (SELECT CAST(NOT coalesce(size > 0, false) AS INT) + CAST(NOT coalesce(minimum >= 0, false) AS INT)
           + CAST(NOT coalesce(completeness = 1, false) AS INT) + CAST(NOT coalesce(uniqueness = 1, false) AS INT)
           + CAST(NOT coalesce(compliance = 1, false) AS INT) AS failed FROM m)
SELECT 'order batch' AS "check", 'Warning' AS check_level,
       CASE WHEN failed = 0 THEN 'Success' ELSE 'Warning' END AS check_status, CAST(failed AS INT) AS failed_constraints
FROM f
"""

# --------------------------------------------------------------------------- data tests


def test_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_id values repeated in the latest order full load, with their occurrences."""
    return quality.test_unique(latest_order_batch(spark, tables_dir), "order_id")


TEST_UNIQUE_SQL = f"""
SELECT order_id, count(*) AS occurrences FROM ({_LATEST_ORDER_BATCH_SQL}) AS b
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""


def test_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers without an email (an empty email is not null)."""
    return quality.test_not_null(current(spark, tables_dir, CUSTOMERS), "email").select("customer_id", "name")


TEST_NOT_NULL_SQL = f"SELECT customer_id, name FROM ({CURRENT_CUSTOMERS_SQL}) AS c WHERE email IS NULL"
