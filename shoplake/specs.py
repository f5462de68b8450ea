"""Table specs of the lake: names, natural keys and value columns.

Each landed feed carries one table's columns plus ``event_type`` (INSERT, UPDATE or
DELETE on change rows, null on full-load rows), ``process_type`` (``full_load`` or
``cdc``) and ``ingestion_date`` (the hourly batch stamp ``yyyyMMddHH``).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """One lake table: its name, its feed's name, its key and its value columns."""

    table: str
    feed: str
    key: str
    values: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.values]


CUSTOMERS = TableSpec("customers", "customer_feed", "customer_id", ("name", "email", "address", "signup_date"))
PRODUCTS = TableSpec("products", "product_feed", "product_id", ("name", "category", "price", "stock_quantity"))
ORDERS = TableSpec(
    "orders", "order_feed", "order_id", ("customer_id", "product_id", "quantity", "price", "order_date")
)

SPECS = {spec.table: spec for spec in (CUSTOMERS, PRODUCTS, ORDERS)}

# Columns every landed feed carries besides the table's own.
EVENT_TYPE = "event_type"
PROCESS_TYPE = "process_type"
STAMP = "ingestion_date"
FULL_LOAD = "full_load"
CDC = "cdc"

# Change event types, in the order in which they win a tie within one batch stamp.
EVENT_TYPES = ("INSERT", "UPDATE", "DELETE")

# Activity kinds of the stream, and the feature column each one counts into.
ACTIVITY_COLUMNS = (
    ("view_product", "views"),
    ("add_to_cart", "adds"),
    ("remove_from_cart", "removes"),
    ("purchase", "purchases"),
)
