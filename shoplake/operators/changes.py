"""Change data: apply change batches to a full load, derive changes from snapshots.

Rules for applying a feed (the batch stamp is the only ordering):

* The base is the feed's latest full load; change rows stamped at or after it apply.
* Event types compare after trimming blanks and upper-casing. A change row whose
  type is then not INSERT, UPDATE or DELETE, or whose key is null, is quarantined.
* Per key the change with the greatest stamp wins; within a stamp DELETE beats
  UPDATE beats INSERT; remaining ties go to the first row in ascending order of the
  value columns, nulls last. A key without changes keeps its base row, chosen by the
  same order. Keys whose winner is a DELETE are absent from the result.

Because the result is the winner over the full load and *all* its batches, arrival
order does not matter, applying a batch twice changes nothing, and a late batch
cannot revive a deleted row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.dedup import asc, desc, first_per_key
from shoplake.specs import CDC, EVENT_TYPE, EVENT_TYPES, FULL_LOAD, PROCESS_TYPE, STAMP, TableSpec

_TYPE_RANK = "__type_rank"
TYPE_RANK = "type_rank"


def normalised_event_type(column: str | Column = EVENT_TYPE) -> Column:
    """Event type with surrounding blanks removed, upper-cased (null stays null)."""
    column = F.col(column) if isinstance(column, str) else column
    return F.upper(F.trim(column))


def type_rank(column: Column) -> Column:
    """1 for INSERT, 2 for UPDATE, 3 for DELETE: the order in which they win within a stamp."""
    rank = F.when(column == F.lit(EVENT_TYPES[0]), F.lit(1))
    for position, name in enumerate(EVENT_TYPES[1:], start=2):
        rank = rank.when(column == F.lit(name), F.lit(position))
    return rank


def change_rows(feed: DataFrame) -> DataFrame:
    """The cdc rows of a feed."""
    return feed.filter(F.col(PROCESS_TYPE) == F.lit(CDC))


def is_bad_change(spec: TableSpec) -> Column:
    """True for a change row that cannot be applied (null key or unknown event type)."""
    return F.col(spec.key).isNull() | ~F.coalesce(normalised_event_type().isin(*EVENT_TYPES), F.lit(False))


def bad_changes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Quarantined change rows of one feed, with the reason they cannot be applied."""
    return (
        change_rows(feed)
        .filter(is_bad_change(spec))
        .select(
            F.lit(spec.table).alias("table_name"),
            F.col(spec.key).cast("bigint").alias("key_value"),
            F.col(EVENT_TYPE),
            F.col(STAMP),
            F.when(F.col(spec.key).isNull(), F.lit("null_key")).otherwise(F.lit("bad_event_type")).alias("reason"),
        )
    )


def good_changes(feed: DataFrame, spec: TableSpec, since: str | None = None, until: str | None = None) -> DataFrame:
    """Applicable change rows stamped in ``[since, until]``, with the normalised event type."""
    rows = change_rows(feed)
    if since is not None:
        rows = rows.filter(F.col(STAMP) >= F.lit(since))
    if until is not None:
        rows = rows.filter(F.col(STAMP) <= F.lit(until))
    return rows.filter(~is_bad_change(spec)).select(
        *spec.columns, normalised_event_type().alias(EVENT_TYPE), F.col(STAMP)
    )


def full_load_stamps(feed: DataFrame) -> tuple[str | None, str | None]:
    """Smallest and greatest full-load stamps of a feed (one small aggregate)."""
    row = (
        feed.filter(F.col(PROCESS_TYPE) == F.lit(FULL_LOAD))
        .agg(F.min(STAMP).alias("first"), F.max(STAMP).alias("last"))
        .first()
    )
    return (row["first"], row["last"]) if row else (None, None)


def full_load(feed: DataFrame, spec: TableSpec, stamp: str | None) -> DataFrame:
    """Rows of the full load stamped ``stamp`` with a non-null key (none when ``stamp`` is None)."""
    rows = feed.filter((F.col(PROCESS_TYPE) == F.lit(FULL_LOAD)) & F.col(spec.key).isNotNull())
    if stamp is None:
        return rows.filter(F.lit(False)).select(*spec.columns)
    return rows.filter(F.col(STAMP) == F.lit(stamp)).select(*spec.columns)


def snapshot(feed: DataFrame, spec: TableSpec, stamp: str | None) -> DataFrame:
    """One row per key of a full load, the first in ascending order of the values."""
    return first_per_key(full_load(feed, spec, stamp), [spec.key], [asc(c) for c in spec.values])


def merge_changes(base: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply normalised change rows (``good_changes``) onto a base table.

    ``base`` may hold several rows per key; the first in value order stands for it.
    """
    base_rows = base.select(
        *spec.columns, F.lit(None).cast("string").alias(STAMP), F.lit(0).alias(_TYPE_RANK)
    )
    change_rows_ = changes.select(*spec.columns, F.col(STAMP), type_rank(F.col(EVENT_TYPE)).alias(_TYPE_RANK))
    winners = first_per_key(
        base_rows.unionByName(change_rows_),
        [spec.key],
        [desc(STAMP), desc(_TYPE_RANK), *[asc(c) for c in spec.values]],
    )
    return winners.filter(F.col(_TYPE_RANK) != F.lit(len(EVENT_TYPES))).select(*spec.columns)


def _candidates(feed: DataFrame, spec: TableSpec, latest: str | None, until: str | None, base_stamp: bool) -> DataFrame:
    """Base rows of the latest full load and applicable changes, read in one scan, with stamp and rank."""
    is_base = F.col(PROCESS_TYPE) == F.lit(FULL_LOAD)
    is_base = is_base & (F.col(STAMP) == F.lit(latest)) if latest is not None else F.lit(False)
    is_change = (F.col(PROCESS_TYPE) == F.lit(CDC)) & ~is_bad_change(spec)
    if latest is not None:
        is_change = is_change & (F.col(STAMP) >= F.lit(latest))
    if until is not None:
        is_change = is_change & (F.col(STAMP) <= F.lit(until))
    stamp = F.col(STAMP) if base_stamp else F.when(is_base, F.lit(None).cast("string")).otherwise(F.col(STAMP))
    return feed.filter(F.col(spec.key).isNotNull() & (is_base | is_change)).select(
        *spec.columns,
        stamp.alias(STAMP),
        F.when(is_base, F.lit(0)).otherwise(type_rank(normalised_event_type())).alias(_TYPE_RANK),
    )


def current_table(feed: DataFrame, spec: TableSpec, until: str | None = None) -> DataFrame:
    """The current table: the latest full load with its change batches applied.

    ``until`` limits the change batches to stamps up to and including it.
    """
    _, latest = full_load_stamps(feed)
    # One scan serves both the base rows and the changes; base rows carry no stamp
    # and rank 0, so any applicable change beats them.
    candidates = _candidates(feed, spec, latest, until, base_stamp=False)
    winners = first_per_key(candidates, [spec.key], [desc(STAMP), desc(_TYPE_RANK), *[asc(c) for c in spec.values]])
    return winners.filter(F.col(_TYPE_RANK) != F.lit(len(EVENT_TYPES))).select(*spec.columns)


def _tag_changes(paired: DataFrame, spec: TableSpec) -> DataFrame:
    """From rows of ``key``, ``a`` (before) and ``b`` (after) structs, the tagged change rows."""
    event = (
        F.when(F.col("a").isNull(), F.lit("INSERT"))
        .when(F.col("b").isNull(), F.lit("DELETE"))
        .when(~F.col("a").eqNullSafe(F.col("b")), F.lit("UPDATE"))
    )
    chosen = F.when(F.col("b").isNull(), F.col("a")).otherwise(F.col("b"))
    return (
        paired.withColumn(EVENT_TYPE, event)
        .filter(F.col(EVENT_TYPE).isNotNull())
        .select(F.col(spec.key), *[chosen[c].alias(c) for c in spec.values], F.col(EVENT_TYPE))
    )


def derive_changes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """The change feed that turns snapshot ``before`` into ``after`` (one row per key in each).

    INSERT carries ``after``'s values for keys only in ``after``; DELETE carries
    ``before``'s values for keys only in ``before``; UPDATE carries ``after``'s values
    where any value differs, null equal to null. Unchanged keys give no row.
    """
    a = before.select(F.col(spec.key), F.struct(*spec.values).alias("a"))
    b = after.select(F.col(spec.key), F.struct(*spec.values).alias("b"))
    return _tag_changes(a.join(b, spec.key, "full_outer"), spec)


def derive_feed_changes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Changes from a feed's earliest full load to its latest one.

    Both full loads come from one scan: rows are reduced to one per key and stamp
    (limited before the shuffle), then each key's two snapshot rows are paired by one
    aggregation, so no join and no second read of the feed is needed.
    """
    first, last = full_load_stamps(feed)
    if first is None:
        return derive_changes(snapshot(feed, spec, None), snapshot(feed, spec, None), spec)
    rows = feed.filter(
        (F.col(PROCESS_TYPE) == F.lit(FULL_LOAD)) & F.col(spec.key).isNotNull() & F.col(STAMP).isin(first, last)
    ).select(*spec.columns, STAMP)
    snapshots = first_per_key(rows, [spec.key, STAMP], [asc(c) for c in spec.values])
    values = F.struct(*spec.values)
    paired = snapshots.groupBy(spec.key).agg(
        F.first(F.when(F.col(STAMP) == F.lit(first), values), ignorenulls=True).alias("a"),
        F.first(F.when(F.col(STAMP) == F.lit(last), values), ignorenulls=True).alias("b"),
    )
    return _tag_changes(paired, spec)


def stamp_events(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """One event per key and batch stamp since the latest full load: the stamp's winner.

    The base rows carry the full load's stamp and rank 0, so a change in the same hour
    beats them. Columns: the table's columns, ``ingestion_date`` and ``type_rank``
    (0 base, 1 INSERT, 2 UPDATE, 3 DELETE). The keep-first step limits rows per key and
    stamp before its shuffle, so a hot key sends one row per stamp and map task.
    """
    _, latest = full_load_stamps(feed)
    candidates = _candidates(feed, spec, latest, None, base_stamp=True)
    events = first_per_key(candidates, [spec.key, STAMP], [desc(_TYPE_RANK), *[asc(c) for c in spec.values]])
    return events.withColumnRenamed(_TYPE_RANK, TYPE_RANK)


def history(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Every live version of each key since the latest full load (slowly changing dimension, type 2).

    One version per key and stamp (the stamp's winning event); a version is valid from
    its stamp until the key's next event, whatever its type. Deleted keys have no live
    version after the delete; a later insert starts a new one. Ordering a key's events
    touches one row per stamp, a number bounded by the batches, not by the data.
    """
    from pyspark.sql import Window

    following = F.lead(STAMP).over(Window.partitionBy(spec.key).orderBy(STAMP))
    return (
        stamp_events(feed, spec)
        .withColumn("valid_to", following)
        .filter(F.col(TYPE_RANK) != F.lit(len(EVENT_TYPES)))
        .select(
            *spec.columns,
            F.col(STAMP).alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def state_totals(events: DataFrame, spec: TableSpec, measure: str, stamps: DataFrame | None = None) -> DataFrame:
    """Live keys and the exact sum of ``measure`` over them after every stamp of ``events`` and of ``stamps``.

    Each event changes the totals by the difference between the key's state after it
    and before it (its previous event), so the totals after stamp S are a running sum
    of those differences over stamps: one pass over the events, whatever the number
    of stamps. The running sum is over one row per stamp.
    """
    from pyspark.sql import Window

    from shoplake.operators.features import MONEY

    live = (F.col(TYPE_RANK) != F.lit(len(EVENT_TYPES))).cast("int")
    priced = (live == 1) & F.col(measure).isNotNull()
    amount = F.when(priced, F.col(measure).cast(MONEY)).otherwise(F.lit(0).cast(MONEY))
    states = events.select(
        spec.key, STAMP, live.alias("live"), priced.cast("int").alias("priced"), amount.alias("amount")
    )
    by_key = Window.partitionBy(spec.key).orderBy(STAMP)

    def change(column: str):
        return F.col(column) - F.coalesce(F.lag(column).over(by_key), F.lit(0))

    deltas = (
        states.select(STAMP, change("live").alias("d_live"), change("priced").alias("d_priced"),
                      change("amount").alias("d_amount"))
        .groupBy(STAMP)
        .agg(F.sum("d_live").alias("d_live"), F.sum("d_priced").alias("d_priced"), F.sum("d_amount").alias("d_amount"))
    )
    if stamps is not None:
        none = {name: F.lit(0) for name in ("d_live", "d_priced", "d_amount")}
        unchanged = stamps.select(STAMP).distinct().join(deltas.select(STAMP), STAMP, "left_anti")
        deltas = deltas.unionByName(unchanged.withColumns(none))
    running = Window.orderBy(STAMP).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deltas.select(
        STAMP,
        F.sum("d_live").over(running).cast("bigint").alias("live"),
        F.when(F.sum("d_priced").over(running) > 0, F.sum("d_amount").over(running)).cast(MONEY).alias("total"),
    )
