"""Keep one row per key, repeatably.

``first_per_key`` ranks rows within each key by an explicit ordering and keeps the
first. Spark plans ``row_number() ... = 1`` with a partial group limit before the
shuffle, so each map task forwards at most one row per key: a key that holds a
large share of the rows does not pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def asc(name: str | Column) -> Column:
    """Ascending, nulls last."""
    column = F.col(name) if isinstance(name, str) else name
    return column.asc_nulls_last()


def desc(name: str | Column) -> Column:
    """Descending, nulls last."""
    column = F.col(name) if isinstance(name, str) else name
    return column.desc_nulls_last()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each distinct key, the first row in ``order`` (a null key is one group).

    ``order`` should end with every column that can differ between rows of a key, so
    that the kept row does not depend on input order or partitioning.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def dedup_by_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: first by ``prefer``, then by all other columns, ascending, nulls last."""
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    return first_per_key(df, keys, [asc(c) for c in (*prefer, *rest)])
