"""SQL text shared by the reference statements of the jobs.

The statements state, in plain SQL over the landed tables, what each job returns.
They are written for an engine that has the feed tables as views under their own
names and are used to test the Spark jobs.
"""

from __future__ import annotations

from shoplake.specs import CUSTOMERS, ORDERS, PRODUCTS, TableSpec


def _values_order(spec: TableSpec) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in spec.values)


def current_table_sql(spec: TableSpec, until: str | None = None) -> str:
    """A SELECT of the current table of ``spec`` (latest full load plus its change batches)."""
    cols = ", ".join(spec.columns)
    limit = f" AND ingestion_date <= '{until}'" if until else ""
    return f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY {spec.key}
      ORDER BY stamp DESC NULLS LAST, type_rank DESC, {_values_order(spec)}) AS rn
  FROM (
    SELECT {cols}, CAST(NULL AS VARCHAR) AS stamp, 0 AS type_rank
    FROM {spec.feed}
    WHERE process_type = 'full_load' AND {spec.key} IS NOT NULL
      AND ingestion_date = (SELECT max(ingestion_date) FROM {spec.feed} WHERE process_type = 'full_load')
    UNION ALL
    SELECT {cols}, ingestion_date AS stamp,
           CASE upper(trim(event_type)) WHEN 'INSERT' THEN 1 WHEN 'UPDATE' THEN 2 WHEN 'DELETE' THEN 3 END
    FROM {spec.feed}
    WHERE process_type = 'cdc' AND {spec.key} IS NOT NULL
      AND upper(trim(event_type)) IN ('INSERT', 'UPDATE', 'DELETE')
      AND ingestion_date >= (SELECT max(ingestion_date) FROM {spec.feed} WHERE process_type = 'full_load'){limit}
  ) AS candidates
) AS ranked
WHERE rn = 1 AND type_rank <> 3
"""


def snapshot_sql(spec: TableSpec, which: str) -> str:
    """A SELECT of one row per key of the earliest (``min``) or latest (``max``) full load."""
    cols = ", ".join(spec.columns)
    return f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY {_values_order(spec)}) AS rn
  FROM {spec.feed}
  WHERE process_type = 'full_load' AND {spec.key} IS NOT NULL
    AND ingestion_date = (SELECT {which}(ingestion_date) FROM {spec.feed} WHERE process_type = 'full_load')
) AS ranked WHERE rn = 1
"""


CURRENT_CUSTOMERS_SQL = current_table_sql(CUSTOMERS)
CURRENT_PRODUCTS_SQL = current_table_sql(PRODUCTS)
CURRENT_ORDERS_SQL = current_table_sql(ORDERS)
