"""Audits that hold the change feeds against their full loads and against the order of arrival.

A full load says what a table holds at its stamp, so it shows whether the changes before it were
complete. The arrival times show what a job that applies batches as they come would get wrong.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import batch_hour_stamp
from shoplake.operators.changes import TYPE_RANK, current_table, full_load_stamps, good_changes, snapshot, type_rank
from shoplake.operators.dedup import asc, desc, first_per_key
from shoplake.plans.sqltext import current_table_sql, snapshot_sql
from shoplake.sources.feeds import read_feed, read_table
from shoplake.specs import EVENT_TYPE, EVENT_TYPES, SPECS, STAMP, TableSpec


def differences(expected: DataFrame, actual: DataFrame, spec: TableSpec) -> DataFrame:
    """The keys whose rows differ between two tables that hold one row per key, null equal to null."""
    e, a = (df.select(F.col(spec.key).alias("key"), F.struct(*spec.values).alias("row")) for df in (expected, actual))
    both = e.alias("e").join(a.alias("a"), F.col("e.key") == F.col("a.key"), "full_outer")
    differing = F.concat_ws(
        ",", *[F.when(~F.col(f"e.row.{c}").eqNullSafe(F.col(f"a.row.{c}")), F.lit(c)) for c in spec.values]
    )
    difference = (
        F.when(F.col("a.key").isNull(), F.lit("missing"))
        .when(F.col("e.key").isNull(), F.lit("unexpected"))
        .when(differing != F.lit(""), F.lit("changed"))
    )
    return both.select(
        F.lit(spec.table).alias("table_name"),
        F.coalesce("e.key", "a.key").cast("bigint").alias("key_value"),
        difference.alias("difference"),
        F.when(difference == F.lit("changed"), differing).alias("changed_columns"),
    ).filter(F.col("difference").isNotNull())


def reconcile_full_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each feed's latest full load differs from what the one before it and its changes predict."""
    parts = []
    for spec in SPECS.values():
        feed = read_feed(spark, tables_dir, spec)
        latest = full_load_stamps(feed)[1]
        earlier = feed.filter(F.col(STAMP) < F.lit(latest))
        found = differences(current_table(earlier, spec), snapshot(feed, spec, latest), spec)
        # Without an earlier full load there is nothing to compare with.
        parts.append(found if full_load_stamps(earlier)[1] is not None else found.filter(F.lit(False)))
    return reduce(DataFrame.unionByName, parts)


def _reconcile_sql(spec: TableSpec) -> str:
    latest = f"(SELECT max(ingestion_date) FROM {spec.feed} WHERE process_type = 'full_load')"
    earlier = replace(spec, feed=f"(SELECT * FROM {spec.feed} WHERE ingestion_date < {latest})")
    differing = ", ".join(f"CASE WHEN e.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in spec.values)
    return f"""
SELECT '{spec.table}' AS table_name, coalesce(e.{spec.key}, a.{spec.key}) AS key_value,
       CASE WHEN a.{spec.key} IS NULL THEN 'missing' WHEN e.{spec.key} IS NULL THEN 'unexpected' ELSE 'changed' END
         AS difference,
       CASE WHEN a.{spec.key} IS NOT NULL AND e.{spec.key} IS NOT NULL THEN concat_ws(',', {differing}) END
         AS changed_columns
FROM ({current_table_sql(earlier)}) AS e FULL OUTER JOIN ({snapshot_sql(spec, 'max')}) AS a ON e.{spec.key} = a.{spec.key}
WHERE (a.{spec.key} IS NULL OR e.{spec.key} IS NULL OR concat_ws(',', {differing}) <> '')
  AND EXISTS (SELECT 1 FROM {spec.feed} WHERE process_type = 'full_load' AND ingestion_date < {latest})
"""


RECONCILE_FULL_LOADS_SQL = "\nUNION ALL\n".join(_reconcile_sql(spec) for spec in SPECS.values())


def arrival_impact(feed: DataFrame, arrivals: DataFrame, spec: TableSpec) -> DataFrame:
    """What each late batch changes if batches are applied as they arrive.

    ``arrivals`` holds ``ingestion_date`` and ``arrived_at``. The latest full load is in place from
    its hour; batches that arrive from then on follow by arrival. A batch is late if the full load
    or a batch applied before it has a greater stamp. ``changed_keys`` are the keys it changes,
    ``stale_keys`` those among them that already had newer values.
    """
    latest = full_load_stamps(feed)[1]
    older = F.col(STAMP) < F.lit(latest)
    # One row per batch: the windows without a key see no more than that.
    batches = arrivals.groupBy(STAMP).agg(F.min("arrived_at").alias("arrived_at"))
    batches = batches.filter(batch_hour_stamp("arrived_at") >= F.lit(latest))
    arrived = Window.orderBy("arrived_at", STAMP)
    before = arrived.rowsBetween(Window.unboundedPreceding, -1)
    late = older | F.coalesce(F.max(STAMP).over(before) > F.col(STAMP), F.lit(False))
    batches = batches.select(STAMP, F.row_number().over(arrived).alias("place"), late.alias("late"))

    changes = good_changes(feed, spec).withColumn(TYPE_RANK, type_rank(F.col(EVENT_TYPE)))
    winners = first_per_key(changes, [spec.key, STAMP], [desc(TYPE_RANK), *[asc(c) for c in spec.values]])
    row = F.struct(*spec.values)
    applied = winners.join(batches, STAMP).select(
        spec.key, STAMP, "place", "late", F.when(F.col(TYPE_RANK) != F.lit(len(EVENT_TYPES)), row).alias("row")
    )
    base = snapshot(feed, spec, latest).select(
        spec.key, F.lit(None).cast("string").alias(STAMP), F.lit(0).alias("place"), F.lit(False).alias("late"), row.alias("row")
    )
    by_key = Window.partitionBy(spec.key).orderBy("place")
    newest = F.max(STAMP).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    changed = ~F.col("row").eqNullSafe(F.lag("row").over(by_key))
    stale = changed & (older | F.coalesce(newest > F.col(STAMP), F.lit(False)))
    seen = base.unionByName(applied).select(STAMP, "late", changed.alias("changed"), stale.alias("stale"))
    counts = seen.filter("late").groupBy(STAMP).agg(
        F.count_if("changed").alias("changed_keys"), F.count_if("stale").alias("stale_keys")
    )
    return batches.filter("late").join(counts, STAMP, "left").select(
        F.lit(spec.table).alias("table_name"),
        STAMP,
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("changed_keys", "stale_keys")],
    )


def late_batch_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per late change batch, the keys it would change, and wrongly so, if batches were applied as they arrive."""
    arrivals = read_table(spark, tables_dir, "batch_arrivals")
    return reduce(
        DataFrame.unionByName,
        [
            arrival_impact(read_feed(spark, tables_dir, s), arrivals.filter(F.col("table_name") == F.lit(s.table)), s)
            for s in SPECS.values()
        ],
    )
