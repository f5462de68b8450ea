"""SQL models and their data tests.

A model is a named SELECT stored as a table or exposed as a view. Models are built
in dependency order (a model's upstream first) with Spark SQL in one session, and
each declared data test lists offending rows: ``unique`` lists values that occur
more than once, ``not_null`` lists rows with a null. A test with no rows passes.
Tables get an explicit location in a fresh run folder, so reruns never collide with
folders left by earlier sessions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.audit import FAILURE, SUCCESS, StepLog
from shoplake.plans.changes import current
from shoplake.plans.sqltext import CURRENT_CUSTOMERS_SQL
from shoplake.session import run_folder
from shoplake.sources.catalog import forget_table
from shoplake.specs import CUSTOMERS

NAMESPACE = "models"

# Customers that can be written to, for the analysts.
CUSTOMERS_MODEL = "SELECT customer_id, name, email, address, signup_date FROM {source} WHERE email IS NOT NULL"

# Two small models that show a table, a view on it, and a data test that finds a null.
MY_FIRST_MODEL = "SELECT id FROM VALUES (1), (NULL) AS examples(id)"
MY_SECOND_MODEL = "SELECT id FROM {my_first_model} WHERE id = 1"


@dataclass(frozen=True)
class Model:
    name: str
    sql: str
    materialized: str  # "table" or "view"
    upstream: tuple[str, ...] = ()


@dataclass(frozen=True)
class DataTest:
    model: str
    test: str  # "unique" or "not_null"
    column: str


def build_order(models: list[Model]) -> list[Model]:
    """Models with every upstream before its dependents (stable for independent models)."""
    by_name = {m.name: m for m in models}
    done: list[Model] = []
    seen: set[str] = set()

    def visit(model: Model, path: tuple[str, ...]) -> None:
        if model.name in seen:
            return
        if model.name in path:
            raise ValueError(f"model cycle through {model.name}")
        for up in model.upstream:
            if up in by_name:
                visit(by_name[up], (*path, model.name))
        seen.add(model.name)
        done.append(model)

    for m in models:
        visit(m, ())
    return done


def build_models(spark: SparkSession, models: list[Model], location: str, sources: dict[str, str]) -> None:
    """Create every model in dependency order; tables are written below ``location``."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {NAMESPACE}")
    names = {m.name: f"{NAMESPACE}.{m.name}" for m in models}
    for model in build_order(models):
        query = model.sql.format(**sources, **names)
        qualified = names[model.name]
        forget_table(spark, qualified)
        if model.materialized == "view":
            spark.sql(f"CREATE VIEW {qualified} AS {query}")
        else:
            spark.sql(
                f"CREATE TABLE {qualified} USING parquet LOCATION '{location}/{model.name}' AS {query}"
            )


def data_test_rows(spark: SparkSession, test: DataTest) -> DataFrame:
    """The rows a data test lists (none means the test passes)."""
    table, column = f"{NAMESPACE}.{test.model}", test.column
    if test.test == "unique":
        return spark.sql(
            f"SELECT {column}, count(*) AS occurrences FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"
        )
    if test.test == "not_null":
        return spark.sql(f"SELECT * FROM {table} WHERE {column} IS NULL")
    raise ValueError(f"unknown data test {test.test}")


def run_tests(spark: SparkSession, tests: list[DataTest]) -> DataFrame:
    """One row per test: model, test, column_name, failures and status (pass or fail)."""
    parts = [
        data_test_rows(spark, t).selectExpr(
            f"'{t.model}' AS model", f"'{t.test}' AS test", f"'{t.column}' AS column_name", "1 AS one"
        )
        for t in tests
    ]
    listed = parts[0]
    for part in parts[1:]:
        listed = listed.unionByName(part)
    declared = spark.createDataFrame(
        [(t.model, t.test, t.column) for t in tests], "model string, test string, column_name string"
    )
    counts = listed.groupBy("model", "test", "column_name").count()
    return (
        declared.join(counts, ["model", "test", "column_name"], "left")
        .selectExpr(
            "model", "test", "column_name", "coalesce(`count`, 0) AS failures",
            "CASE WHEN coalesce(`count`, 0) = 0 THEN 'pass' ELSE 'fail' END AS status",
        )
    )


LAKE_MODELS = [
    Model("customers", CUSTOMERS_MODEL, "table"),
    Model("my_second_model", MY_SECOND_MODEL, "view", ("my_first_model",)),
    Model("my_first_model", MY_FIRST_MODEL, "table"),
]

LAKE_TESTS = [
    DataTest("my_first_model", "unique", "id"),
    DataTest("my_first_model", "not_null", "id"),
    DataTest("my_second_model", "unique", "id"),
    DataTest("my_second_model", "not_null", "id"),
]


def _register_current_customers(spark: SparkSession, tables_dir: str, view: str) -> str:
    current(spark, tables_dir, CUSTOMERS).createOrReplaceTempView(view)
    return view


def build_customers_model(spark: SparkSession, source: str) -> DataFrame:
    """Build the ``customers`` model from the table or view ``source``."""
    build_models(spark, [LAKE_MODELS[0]], run_folder(spark, "models"), {"source": source})
    return spark.table(f"{NAMESPACE}.customers")


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``customers`` model: current customers that have an email, stored as a table."""
    return build_customers_model(spark, _register_current_customers(spark, tables_dir, "current_customers"))


CLEAN_CUSTOMERS_SQL = CUSTOMERS_MODEL.format(source=f"({CURRENT_CUSTOMERS_SQL})")


def run_models_and_tests(spark: SparkSession, tables_dir: str, log: StepLog | None = None) -> DataFrame:
    """Build the models upstream first, run their declared data tests and report every result.

    The run's outcome goes to the step log: ``models`` succeeds when every model is
    built, ``tests`` fails when any test lists rows.
    """
    location = run_folder(spark, "models")
    log = log or StepLog(spark, f"{location}/_audit/step_status")
    source = _register_current_customers(spark, tables_dir, "current_customers")
    try:
        build_models(spark, LAKE_MODELS, location, {"source": source})
    except Exception:
        log.record("models", "models", "sql", FAILURE)
        raise
    log.record("models", "models", "sql", SUCCESS)
    results = run_tests(spark, LAKE_TESTS)
    failed = results.filter("status = 'fail'").count()
    log.record("tests", "models", "sql", FAILURE if failed else SUCCESS)
    return results


RUN_MODELS_AND_TESTS_SQL = """
SELECT * FROM (VALUES
  ('my_first_model', 'unique', 'id', 0, 'pass'),
  ('my_first_model', 'not_null', 'id', 1, 'fail'),
  ('my_second_model', 'unique', 'id', 0, 'pass'),
  ('my_second_model', 'not_null', 'id', 0, 'pass')
) AS t(model, test, column_name, failures, status)
"""
