"""The scheduled lake run: take the batches that are new, bring every table up to date, rebuild the models.

A run takes the landed batches that no earlier run has taken, whatever their stamps, so a batch that
arrives after later ones still counts. Masters are stored by hash of the key: a run reads and writes
only the buckets that its changes touch. Each bucket keeps, for every key, the deciding event with its
stamp, deletes included; hence the order in which batches arrive does not matter.

Curated tables follow by signed changes: what the rewritten buckets added to each group before is
subtracted, what they add now is added. So the master is not summed again, and the two always agree.

All is written to folders of the run and checked there; only then do the catalog's views
(``master.<table>``, ``curated.<table>_aggregated``) and the run's progress record point to it. A failed
check or a lost run therefore leaves the earlier tables in place, and the next run takes the same
batches again. A run with nothing new changes nothing.

The three tables are independent until the models, so they run as concurrent Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from shoplake.operators import quality
from shoplake.operators.changes import bad_changes, full_load, is_bad_change
from shoplake.plans.audit import SUCCESS
from shoplake.plans.models import build_customers_model, run_models_and_tests
from shoplake.plans.zones import CATALOG_ZONES, CURATED_STOCK, Lake, gate, groups_as_values, stage_table, today_utc
from shoplake.sources.buckets import BUCKET, bucket_of, read_buckets, register_buckets, write_buckets
from shoplake.sources.catalog import register_view
from shoplake.sources.feeds import read_feed
from shoplake.sources.lake import publish, read_parquet, write_parquet
from shoplake.sources.raw_zone import feed_schema, land_batches, new_batches, scan_raw
from shoplake.specs import CDC, CUSTOMERS, EVENT_TYPES, FULL_LOAD, ORDERS, PROCESS_TYPE, PRODUCTS, SPECS, STAMP, TableSpec
from shoplake.streaming.batches import TYPE_RANK, change_events, live_rows, to_state, winners

# Rows a bucket should hold. The number of buckets is chosen anew when a full load replaces the
# master, and when the buckets have grown to GROWTH times this size.
BUCKET_ROWS = 1_000_000
GROWTH = 4


@dataclass(frozen=True)
class Progress:
    """What the runs so far have made of one table."""

    number: int = 0  # runs that took something
    run: str | None = None  # the run whose buckets table the master view shows
    full_load: str | None = None  # stamp of the full load the master builds on
    buckets: int = 1
    runs: dict[int, str] = field(default_factory=dict)  # the run that last wrote each bucket
    rows: dict[int, int] = field(default_factory=dict)  # live rows of each bucket
    totals: str | None = None  # folder of the curated totals
    curated_total: int | None = None
    taken: frozenset[tuple[str, str]] = frozenset()  # process type and stamp of every batch taken

    @property
    def master_rows(self) -> int:
        return sum(self.rows.values())


PROGRESS_SCHEMA = (
    "number int, run string, full_load string, buckets int, runs map<int, string>, rows map<int, bigint>, "
    "totals string, curated_total bigint, taken array<struct<process_type: string, ingestion_date: string>>"
)

_PROGRESS_TYPES = pa.schema({
    "number": pa.int32(), "run": pa.string(), "full_load": pa.string(), "buckets": pa.int32(),
    "runs": pa.map_(pa.int32(), pa.string()), "rows": pa.map_(pa.int32(), pa.int64()),
    "totals": pa.string(), "curated_total": pa.int64(),
    "taken": pa.list_(pa.struct({"process_type": pa.string(), "ingestion_date": pa.string()})),
})


@dataclass(frozen=True)
class Curated:
    """A measure summed by group over a master. ``columns`` are SQL over the stored totals."""

    key: str
    measure: str
    columns: tuple[str, ...]

    def shares(self, state: DataFrame, spec: TableSpec, sign: int) -> DataFrame:
        """What each live row of a master adds to its group, times ``sign``."""
        value = F.col(self.measure).cast("bigint")
        return live_rows(state, spec).select(
            self.key,
            F.lit(sign).cast("bigint").alias("members"),
            (value.isNotNull().cast("bigint") * sign).alias("known"),
            (F.coalesce(value, F.lit(0)) * sign).alias("total"),
        )

    def summed(self, shares: DataFrame) -> DataFrame:
        """Members, members with a value, and total of each group that has members."""
        sums = [F.sum(c).alias(c) for c in ("members", "known", "total")]
        return shares.groupBy(self.key).agg(*sums).filter(F.col("members") > 0)


_TOTAL = "CASE WHEN known > 0 THEN total END"
CURATED = {
    ORDERS.table: Curated("product_id", "quantity", ("product_id", f"{_TOTAL} AS sum_quantity")),
    PRODUCTS.table: Curated("category", "stock_quantity", ("category", f"{_TOTAL} AS stock", "members AS products")),
}


def _progress_path(lake: Lake, spec: TableSpec) -> str:
    return f"{lake.root}/_progress/{spec.table}"


def progress(lake: Lake, spec: TableSpec) -> Progress:
    """Where the latest run left a table, with the batches of all runs; a blank one before the first."""
    try:
        records = lake.spark.read.schema(PROGRESS_SCHEMA).parquet(_progress_path(lake, spec))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return Progress()
    latest = F.max_by(F.struct(*[c for c in records.columns if c != "taken"]), "number").alias("latest")
    found = records.agg(latest, F.flatten(F.collect_list("taken")).alias("taken")).first()
    return Progress(**found["latest"].asDict(), taken=frozenset(tuple(batch) for batch in found["taken"]))


def _record(lake: Lake, spec: TableSpec, after: Progress, batches: set[tuple[str, str]]) -> Progress:
    """Store where a run left a table, and the batches it took."""
    maps = {name: list(getattr(after, name).items()) for name in ("runs", "rows")}
    row = {**vars(after), **maps, "taken": [dict(zip((PROCESS_TYPE, STAMP), batch)) for batch in sorted(batches)]}
    record = pa.table({f.name: pa.array([row[f.name]], f.type) for f in _PROGRESS_TYPES})
    lake.spark.createDataFrame(record).coalesce(1).write.mode("append").parquet(_progress_path(lake, spec))
    return replace(after, taken=after.taken | batches)


def state_schema(spec: TableSpec, schema: StructType) -> StructType:
    """Columns of a stored master: the table's, and the stamp and kind of the event that decided the row."""
    return StructType([*[schema[c] for c in spec.columns], StructField(STAMP, StringType()), StructField(TYPE_RANK, IntegerType())])


def master_state(lake: Lake, spec: TableSpec, schema: StructType, at: Progress, only: list[int] | None = None) -> DataFrame:
    """The stored rows of a master, deletes included; ``only`` names the buckets to read."""
    return read_buckets(lake.spark, lake.path("04_master", spec.table), state_schema(spec, schema), at.runs, only)


def merged(old: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of a stored master after ``changes``; rows whose key did not change pass without being grouped."""
    keys = changes.select(spec.key)
    met = old.join(keys, spec.key, "left_semi").select(*old.columns)
    rest = old.join(keys, spec.key, "left_anti").select(*old.columns)
    return rest.unionByName(winners(met.unionByName(changes), spec))


def take_new_batches(lake: Lake, spec: TableSpec, schema: StructType, bucket_rows: int = BUCKET_ROWS) -> tuple[int, Progress]:
    """Merge one table's new batches into its master and curated table; returns their rows and the progress."""
    before = progress(lake, spec)
    new, batches = new_batches(lake.spark, lake.root, spec, schema, set(before.taken))
    if not batches:
        return 0, before
    new.persist()  # landed text is parsed once
    try:
        return _take(lake, spec, schema, bucket_rows, before, new, batches)
    finally:
        new.unpersist()


def _take(
    lake: Lake, spec: TableSpec, schema: StructType, bucket_rows: int, before: Progress, new: DataFrame, batches: set[tuple[str, str]]
) -> tuple[int, Progress]:
    kinds, upto = sorted({kind for kind, _ in batches}), max(stamp for _, stamp in batches)
    run, root = uuid.uuid4().hex[:12], lake.path("04_master", spec.table)

    def done(step: str) -> None:
        """Record a step for each process type among the batches it has worked on."""
        for kind in kinds:
            lake.log.record(step, spec.table, kind, SUCCESS, upto)

    def checked(rows: DataFrame, check: quality.Check, step: str) -> None:
        gate(lake, rows, check, step, spec.table, kinds[0], upto)

    write_parquet(bad_changes(new, spec), f"{lake.path('02_staging', f'_rejected/{spec.table}_changes')}/run={run}")
    done("staging")

    # The latest full load is the base; changes stamped before it no longer count.
    base = max((stamp for kind, stamp in batches if kind == FULL_LOAD), default=None)
    base = max(filter(None, (base, before.full_load)), default=None)
    replaced = base != before.full_load
    counts = F.col(PROCESS_TYPE) == F.lit(CDC) if base is None else (F.col(PROCESS_TYPE) == F.lit(CDC)) & (F.col(STAMP) >= F.lit(base))
    bucket = F.when(counts & ~is_bad_change(spec), bucket_of(spec.key, before.buckets))
    count, touched = new.agg(F.count(F.lit(1)), F.collect_set(bucket)).first()
    if not replaced and not touched:
        return count, _record(lake, spec, replace(before, number=before.number + 1), batches)

    rebuilt = replaced or not before.runs or before.master_rows + count > GROWTH * before.buckets * bucket_rows
    old = master_state(lake, spec, schema, before, None if rebuilt else touched)
    changes = change_events(new.filter(counts), spec)
    if replaced:
        events = old.filter(F.col(STAMP) >= F.lit(base)).unionByName(changes)
        state = winners(events.unionByName(to_state(full_load(new, spec, base), spec)), spec)
    else:
        state = merged(old, changes, spec)
    buckets = max(1, math.ceil((before.master_rows + count) / bucket_rows)) if rebuilt else before.buckets
    written = write_buckets(state, root, run, spec.key, buckets)
    live = F.count_if(F.col(TYPE_RANK) != F.lit(len(EVENT_TYPES)))
    rows = {row[0]: row[1] for row in written.groupBy(BUCKET).agg(live).collect()}
    if any(rows.values()):
        checked(live_rows(written, spec), quality.key_check(f"{spec.table} master", spec.key), "validation_master")
    kept = Progress() if rebuilt else before
    after = replace(
        before, number=before.number + 1, run=run, full_load=base, buckets=buckets,
        runs={**kept.runs, **dict.fromkeys(rows, run)}, rows={**kept.rows, **rows},
    )

    curated = CURATED.get(spec.table)
    if curated:
        shares = curated.shares(written, spec, 1)
        if not rebuilt:
            shares = shares.unionByName(curated.shares(old, spec, -1)).unionByName(read_parquet(lake.spark, before.totals))
        folder = f"{lake.path('06_curated', f'{spec.table}_aggregated')}/run={run}"
        totals = publish(lake.spark, curated.summed(shares), folder)
        if after.master_rows:
            unique = quality.Check(f"{spec.table} curated", quality.WARNING, (quality.is_unique(curated.key),))
            shown = groups_as_values(totals.selectExpr(*curated.columns))
            checked(shown, CURATED_STOCK if spec is PRODUCTS else unique, "validation_curated")
        after = replace(after, totals=folder, curated_total=totals.agg(F.sum(F.expr(_TOTAL))).first()[0])
        done("aggregation")

    show_tables(lake, spec, schema, after, before.run)
    after = _record(lake, spec, after, batches)
    done("mastering")
    return count, after


def show_tables(lake: Lake, spec: TableSpec, schema: StructType, at: Progress, old_run: str | None = None) -> None:
    """Let the catalog's views of a table's master and curated table show what a run has left."""
    select = f"SELECT {', '.join(spec.columns)} FROM {{table}} WHERE {TYPE_RANK} <> {len(EVENT_TYPES)}"
    master = f"{CATALOG_ZONES['04_master']}.{spec.table}"
    root = lake.path("04_master", spec.table)
    register_buckets(lake.spark, master, root, state_schema(spec, schema), at.runs, at.run, select, old_run)
    if spec.table in CURATED:
        columns = ", ".join(CURATED[spec.table].columns)
        register_view(lake.spark, f"{CATALOG_ZONES['06_curated']}.{spec.table}_aggregated", f"SELECT {columns} FROM parquet.`{at.totals}`")


def for_every_table(action) -> dict[str, object]:
    """The results of ``action(spec)`` for all tables, run concurrently; the first error is raised when all have ended."""
    with ThreadPoolExecutor(max_workers=len(SPECS)) as pool:
        runs = {spec.table: pool.submit(action, spec) for spec in SPECS.values()}
    return {table: run.result() for table, run in runs.items()}


def incremental_lake_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feeds batch by batch with a run after each; per batch and table, what the run took and left.

    Columns: the batch stamp, the table, the batch's rows, the rows of the master after the run and
    the curated total (units ordered, stock). A last run finds nothing new.
    """
    lake = Lake.fresh(spark, "incremental")
    feeds = {spec.table: read_feed(spark, tables_dir, spec) for spec in SPECS.values()}
    stamps = sorted({row[0] for feed in feeds.values() for row in feed.select(STAMP).distinct().collect()})
    report = []
    for stamp in [*stamps, None]:

        def run(spec: TableSpec) -> tuple[int, Progress]:
            feed = feeds[spec.table]
            if stamp is not None:
                land_batches(feed.filter(F.col(STAMP) == F.lit(stamp)), spec.table, lake.root)
            return take_new_batches(lake, spec, feed_schema(feed))

        taken = for_every_table(run)
        if taken[CUSTOMERS.table][0]:
            build_customers_model(spark, f"master.{CUSTOMERS.table}")
            lake.log.record("models", "models", "sql", SUCCESS, stamp)
        if stamp is not None:
            report += [(stamp, table, rows, now.master_rows, now.curated_total) for table, (rows, now) in taken.items()]
    return spark.createDataFrame(
        report, "ingestion_date string, table_name string, new_rows bigint, master_rows bigint, curated_total bigint"
    )


def scheduled_lake_run(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """One scheduled run over all landed batches, then the models and their tests; returns the run's step log.

    A failing data test is recorded as a failed ``tests`` step and does not stop the run.
    """
    as_of = as_of or today_utc()
    lake = Lake.fresh(spark, "scheduled")

    def run(spec: TableSpec) -> None:
        feed = read_feed(spark, tables_dir, spec)
        schema = feed_schema(feed)
        land_batches(feed, spec.table, lake.root)
        lake.log.record("landing", spec.table, "all", SUCCESS)
        stage_table(lake, spec, scan_raw(spark, lake.root, spec.table, FULL_LOAD, schema), as_of)
        take_new_batches(lake, spec, schema)

    for_every_table(run)
    run_models_and_tests(spark, tables_dir, log=lake.log)
    return lake.log.read().orderBy(F.col("logged_at"))
