"""Values as they stood at a time: look records up in the versions of their key.

The versions of a key, at most one for each batch, are gathered into one row. Records then meet their
versions by an equality join on the key and pick one within the row. There is no range join, and no
key's records are ordered: a key that holds a large share of them is split like any other join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import epoch_seconds, stamp_start
from shoplake.operators.changes import TYPE_RANK, is_bad_change, normalised_event_type, type_rank
from shoplake.operators.dedup import asc, desc, first_per_key
from shoplake.specs import EVENT_TYPES, FULL_LOAD, PROCESS_TYPE, STAMP, TableSpec


def key_versions(feed: DataFrame, spec: TableSpec, columns: Sequence[str]) -> DataFrame:
    """One row for each key: the key and ``versions``, an array in order of time.

    A version holds from the start of its batch's hour (``since``, epoch seconds) until the key's next
    one, and no longer than to the next full load (``until``), which replaces all that came before.
    A deleted key has a version without values (``live`` is false).

    Of the rows that a batch has for a key, the first in the order of the table's values counts. The
    values behind the last one in ``columns`` cannot change what is taken from it, and are not read.
    """
    deciding = spec.values[: 1 + max(spec.values.index(c) for c in columns)]
    is_load = F.col(PROCESS_TYPE) == F.lit(FULL_LOAD)
    loads = [row[0] for row in feed.filter(is_load).select(STAMP).distinct().collect()]
    events = feed.filter(F.col(spec.key).isNotNull() & (is_load | ~is_bad_change(spec))).select(
        spec.key, *deciding, STAMP, F.when(is_load, F.lit(0)).otherwise(type_rank(normalised_event_type())).alias(TYPE_RANK)
    )
    events = first_per_key(events, [spec.key, STAMP], [desc(TYPE_RANK), *[asc(c) for c in deciding]])
    later = F.filter(F.array(*[F.lit(load) for load in loads]).cast("array<string>"), lambda load: load > F.col(STAMP))
    version = F.struct(
        stamp_start(STAMP).alias("since"),
        stamp_start(F.array_min(later)).alias("until"),
        (F.col(TYPE_RANK) != F.lit(len(EVENT_TYPES))).alias("live"),
        *columns,
    )
    return events.groupBy(spec.key).agg(F.sort_array(F.collect_list(version)).alias("versions"))


def value_at(versions: str, time: str, column: str) -> Column:
    """``column`` of the version that held at timestamp ``time``; null where there was none."""
    at = epoch_seconds(time)
    latest = F.try_element_at(F.filter(versions, lambda v: v["since"] <= at), F.lit(-1))
    holds = latest["live"] & (latest["until"].isNull() | (at < latest["until"]))
    return F.when(holds, latest[column])
