"""Activity gets the values that held when it happened."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import assert_matches_sql, duck, tables
from pyspark.sql import functions as F

from shoplake.operators.changes import current_table
from shoplake.operators.versions import key_versions, value_at
from shoplake.plans.event_time import ACTIVITY_AT_EVENT_TIME_SQL, activity_at_event_time
from shoplake.sources.feeds import read_feed
from shoplake.specs import CUSTOMERS, PRODUCTS


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_values_equal_the_reference_sql(spark, scale):
    assert_matches_sql(activity_at_event_time(spark, tables(scale)), duck(tables(scale)), ACTIVITY_AT_EVENT_TIME_SQL)


def test_values_are_those_of_the_table_at_that_time(spark):
    # Made-up batches: two full loads, changes before, between and after them.
    chance = random.Random(3)
    rows = []
    for day in range(1, 10):
        load = day in (3, 6)
        for _ in range(8):
            event = None if load else chance.choice(["INSERT", "UPDATE", "delete ", "other"])
            rows.append((chance.choice([None, 1, 2, 3, 4]), "Tablet", "Tools", float(chance.randint(1, 99)), chance.choice([None, 5]),
                         event, "full_load" if load else "cdc", f"202601{day:02d}12"))
    feed = spark.createDataFrame(
        rows, "product_id bigint, name string, category string, price double, stock_quantity int, "
        "event_type string, process_type string, ingestion_date string")
    for day, hour in [(1, 11), (1, 12), (2, 13), (3, 11), (3, 12), (5, 0), (6, 12), (9, 13)]:
        at = dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)
        asked = spark.createDataFrame([(key, at) for key in range(1, 6)], "product_id bigint, at timestamp")
        found = asked.join(key_versions(feed, PRODUCTS, ("price",)), "product_id", "left")
        got = {r[0]: r[1] for r in found.select("product_id", value_at("versions", "at", "price")).collect()}
        table = current_table(feed.filter(F.col("ingestion_date") <= f"202601{day:02d}{hour:02d}"), PRODUCTS)
        held = {r.product_id: r.price for r in table.collect()}
        assert got == {key: held.get(key) for key in range(1, 6)}


def test_values_that_decide_nothing_are_not_read(spark, small):
    versions = key_versions(read_feed(spark, small, CUSTOMERS), CUSTOMERS, ("name", "email"))
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert "email" in plan and "address" not in plan and "signup_date" not in plan


def test_the_first_row_of_a_batch_counts(spark):
    # Made-up customers: rows of one batch that differ in name, email or only behind them, and rows without values.
    rows = [
        (1, "Bo", "b@example.com", "A Street"), (1, "Al", "z@example.com", "C Street"), (1, "Al", "a@example.com", "B Street"),
        (1, "Al", "a@example.com", "A Street"), (2, None, None, None), (2, None, "c@example.com", None), (3, None, None, "D Street"),
        (None, "Cy", "d@example.com", "E Street"),
    ]
    feed = spark.createDataFrame(
        [(*row, None, kind, "cdc", "2026010112") for row in rows for kind in ("INSERT", " update")],
        "customer_id bigint, name string, email string, address string, signup_date date, "
        "event_type string, process_type string, ingestion_date string")
    versions = key_versions(feed, CUSTOMERS, ("name", "email"))
    got = {r.customer_id: [(v["name"], v["email"]) for v in r.versions] for r in versions.collect()}
    table = {r.customer_id: [(r.name, r.email)] for r in current_table(feed, CUSTOMERS).collect()}
    assert got == table == {1: [("Al", "a@example.com")], 2: [(None, "c@example.com")], 3: [(None, None)]}
