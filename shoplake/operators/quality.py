"""Data-quality constraints, verification suites and gates.

Metrics follow the usual definitions of declarative data-quality checks:

* ``Size``: number of rows.
* ``Minimum``: smallest non-null value; null when there is none.
* ``Completeness``: rows with a non-null value / rows; null on empty input.
* ``Uniqueness``: non-null values occurring in exactly one row / rows with a non-null
  value (so ``a, a, b`` gives 1/3); null when there is no such row.
* ``Compliance`` (non-negative): rows whose value is null or at least 0 / rows.

When uniqueness is asked of one column (the usual key check), all metrics come from
one scan: rows are counted per key value, then the groups are aggregated once.
Otherwise the plain metrics come from one aggregation and each uniqueness metric
adds one over the value counts of its column. Only the metric
values, one number per constraint, reach the driver, where the assertions are
evaluated as Spark expressions over those numbers.

A constraint whose metric is null fails. A failed check takes its level
(``Warning`` or ``Error``) as its status; a gate stops on any status other than
``Success``, so warnings block too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Assertion = Callable[[Column], Column]

SUCCESS, FAILURE = "Success", "Failure"
WARNING, ERROR = "Warning", "Error"


def _is_one(value: Column) -> Column:
    return value == F.lit(1.0)


# --------------------------------------------------------------------------- metric expressions


def size_metric() -> Column:
    return F.count(F.lit(1))


def minimum_metric(column: str) -> Column:
    return F.min(F.col(column)).cast("double")


def completeness_metric(column: str) -> Column:
    return F.try_divide(F.count(F.col(column)).cast("double"), F.count(F.lit(1)))


def compliance_metric(predicate: Column) -> Column:
    return F.try_divide(F.count_if(F.coalesce(predicate, F.lit(True))).cast("double"), F.count(F.lit(1)))


def non_negative(column: str) -> Column:
    """Rows whose value is null or at least 0 comply."""
    return F.col(column).isNull() | (F.col(column) >= F.lit(0))


def uniqueness(df: DataFrame, column: str) -> DataFrame:
    """One row, ``uniqueness``: the share of non-null rows whose value occurs exactly once.

    Counting per value is a partial-then-final aggregation, so a value that repeats
    in a large share of the rows costs one partial count per map task.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.try_divide(F.count_if(F.col("n") == F.lit(1)).cast("double"), F.sum("n")).alias("uniqueness")
    )


# --------------------------------------------------------------------------- constraints and checks


@dataclass(frozen=True)
class Constraint:
    """One constraint: a metric on a column (or the dataset) and an assertion on its value."""

    name: str
    metric: str
    column: str | None
    assertion: Assertion
    description: str

    @property
    def entity(self) -> str:
        return "Dataset" if self.column is None else "Column"

    @property
    def instance(self) -> str:
        return "*" if self.column is None else self.column


def has_size(assertion: Assertion, description: str = "size satisfies assertion") -> Constraint:
    return Constraint("size", "Size", None, assertion, description)


def has_min(column: str, assertion: Assertion, description: str = "minimum satisfies assertion") -> Constraint:
    return Constraint(f"min({column})", "Minimum", column, assertion, description)


def is_complete(column: str) -> Constraint:
    return Constraint(f"complete({column})", "Completeness", column, _is_one, "completeness is 1")


def is_unique(column: str) -> Constraint:
    return Constraint(f"unique({column})", "Uniqueness", column, _is_one, "uniqueness is 1")


def is_non_negative(column: str) -> Constraint:
    return Constraint(f"non_negative({column})", "Compliance", column, _is_one, "compliance is 1")


@dataclass(frozen=True)
class Check:
    """A named group of constraints at one level (``Warning`` or ``Error``)."""

    name: str
    level: str
    constraints: tuple[Constraint, ...] = field(default_factory=tuple)


def key_check(name: str, key: str, level: str = WARNING) -> Check:
    """The gate's check on a key column: complete, unique and non-negative."""
    return Check(name, level, (is_complete(key), is_unique(key), is_non_negative(key)))


# --------------------------------------------------------------------------- verification


@dataclass(frozen=True)
class ConstraintResult:
    constraint: Constraint
    value: float | None
    passed: bool

    @property
    def status(self) -> str:
        return SUCCESS if self.passed else FAILURE

    @property
    def message(self) -> str:
        if self.passed:
            return ""
        if self.value is None:
            return f"{self.constraint.metric} of {self.constraint.instance} could not be measured"
        return f"Value: {self.value} does not meet the constraint requirement ({self.constraint.description})"


@dataclass(frozen=True)
class VerificationResult:
    check: Check
    results: tuple[ConstraintResult, ...]

    @property
    def failed(self) -> int:
        return sum(not r.passed for r in self.results)

    @property
    def status(self) -> str:
        return SUCCESS if self.failed == 0 else self.check.level

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row: check, check_level, check_status, failed_constraints."""
        return spark.createDataFrame(
            [(self.check.name, self.check.level, self.status, self.failed)],
            "check string, check_level string, check_status string, failed_constraints int",
        )

    def metrics(self, spark: SparkSession) -> DataFrame:
        """One row per measured metric: entity, instance, name, value."""
        seen: dict[tuple[str, str, str], float | None] = {}
        for r in self.results:
            c = r.constraint
            seen.setdefault((c.entity, c.instance, c.metric), r.value)
        rows = [(e, i, n, v) for (e, i, n), v in seen.items()]
        return spark.createDataFrame(rows, "entity string, instance string, name string, value double")

    def constraint_results(self, spark: SparkSession) -> DataFrame:
        """One row per constraint with its status and, on failure, a message."""
        rows = [
            (self.check.name, self.check.level, self.status, r.constraint.name, r.status, r.message)
            for r in self.results
        ]
        return spark.createDataFrame(
            rows,
            "check string, check_level string, check_status string, constraint string, "
            "constraint_status string, constraint_message string",
        )


def _plain_metric(c: Constraint) -> Column | None:
    if c.metric == "Size":
        return size_metric().cast("double")
    if c.metric == "Minimum":
        return minimum_metric(c.column)
    if c.metric == "Completeness":
        return completeness_metric(c.column)
    if c.metric == "Compliance":
        return compliance_metric(non_negative(c.column))
    return None


def _measure_grouped(df: DataFrame, constraints: Sequence[Constraint], key: str) -> dict[int, float | None]:
    """Every metric in one pass, when uniqueness is asked of the single column ``key``.

    Rows are first counted per value of ``key`` (with the partial sums the other
    metrics need, combined map-side before the shuffle); one final aggregation over
    the groups then gives all metrics, so the data is scanned once.
    """
    parts = [F.count(F.lit(1)).alias("__n")]
    finals: dict[int, Column] = {}
    total = F.sum("__n")
    for i, c in enumerate(constraints):
        if c.metric == "Size":
            finals[i] = F.coalesce(total, F.lit(0)).cast("double")
        elif c.metric == "Minimum":
            parts.append(F.min(F.col(c.column)).alias(f"__min{i}"))
            finals[i] = F.min(f"__min{i}").cast("double")
        elif c.metric == "Completeness":
            parts.append(F.count(F.col(c.column)).alias(f"__cnt{i}"))
            finals[i] = F.try_divide(F.sum(f"__cnt{i}").cast("double"), total)
        elif c.metric == "Compliance":
            parts.append(F.count_if(F.coalesce(non_negative(c.column), F.lit(True))).alias(f"__ok{i}"))
            finals[i] = F.try_divide(F.sum(f"__ok{i}").cast("double"), total)
        elif c.metric == "Uniqueness":
            keyed = F.col(key).isNotNull()
            finals[i] = F.try_divide(
                F.count_if(keyed & (F.col("__n") == F.lit(1))).cast("double"),
                F.sum(F.when(keyed, F.col("__n"))),
            )
    row = df.groupBy(key).agg(*parts).agg(*[e.alias(f"m{i}") for i, e in finals.items()]).first()
    return {i: row[f"m{i}"] for i in finals}


def measure(df: DataFrame, constraints: Sequence[Constraint]) -> list[float | None]:
    """Metric value of each constraint.

    With uniqueness on at most one column, all metrics come from one scan; otherwise
    one aggregation for the plain metrics plus one per uniqueness column.
    """
    unique_columns = sorted({c.column for c in constraints if c.metric == "Uniqueness"})
    if len(unique_columns) == 1:
        values = _measure_grouped(df, constraints, unique_columns[0])
        return [None if values.get(i) is None else float(values[i]) for i in range(len(constraints))]
    plain = {i: _plain_metric(c) for i, c in enumerate(constraints)}
    values = {}
    exprs = [(i, e) for i, e in plain.items() if e is not None]
    if exprs:
        row = df.agg(*[e.alias(f"m{i}") for i, e in exprs]).first()
        values.update({i: row[f"m{i}"] for i, _ in exprs})
    by_column: dict[str, float | None] = {}
    for i, c in enumerate(constraints):
        if c.metric == "Uniqueness":
            if c.column not in by_column:
                by_column[c.column] = uniqueness(df, c.column).first()["uniqueness"]
            values[i] = by_column[c.column]
    return [None if values.get(i) is None else float(values[i]) for i in range(len(constraints))]


def verify(spark: SparkSession, df: DataFrame, check: Check) -> VerificationResult:
    """Measure every constraint of ``check`` on ``df`` and evaluate its assertion."""
    values = measure(df, check.constraints)
    # The assertions run over literals on a one-row local relation, which Spark folds
    # and evaluates without launching a job.
    verdicts = spark.sql("SELECT 0 AS unit").select(
        *[
            F.coalesce(c.assertion(F.lit(v).cast("double")), F.lit(False)).alias(f"a{i}")
            for i, (c, v) in enumerate(zip(check.constraints, values))
        ]
    ).first()
    results = tuple(
        ConstraintResult(c, v, v is not None and bool(verdicts[f"a{i}"]))
        for i, (c, v) in enumerate(zip(check.constraints, values))
    )
    return VerificationResult(check, results)


# --------------------------------------------------------------------------- SQL-style data tests


def test_unique(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` occurring in more than one row, with ``occurrences``; no rows means pass."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > F.lit(1))
    )


def test_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null; no rows means pass."""
    return df.filter(F.col(column).isNull())
