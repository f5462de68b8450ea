"""Change application and change derivation on hand-built feeds.

Feeds here are small made-up batches; names and values are invented for the test.
"""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.operators.changes import (
    bad_changes,
    current_table,
    derive_changes,
    good_changes,
    merge_changes,
)
from shoplake.operators.dedup import dedup_by_key
from shoplake.specs import PRODUCTS

FEED_SCHEMA = (
    "product_id bigint, name string, category string, price double, stock_quantity int, "
    "event_type string, process_type string, ingestion_date string"
)
TABLE_SCHEMA = "product_id bigint, name string, category string, price double, stock_quantity int"


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def current(spark, rows):
    return sorted(tuple(r) for r in current_table(feed(spark, rows), PRODUCTS).collect())


def base_row(key, price, stamp="2026030106", name="Laptop"):
    return (key, name, "Gadgets", price, 5, None, "full_load", stamp)


def change(key, event, price, stamp, name="Laptop"):
    return (key, name, "Gadgets", price, 5, event, "cdc", stamp)


def test_latest_full_load_is_the_base(spark):
    rows = [base_row(1, 10.0, "2026030106"), base_row(2, 20.0, "2026030106"), base_row(1, 11.0, "2026090106")]
    assert current(spark, rows) == [(1, "Laptop", "Gadgets", 11.0, 5)]


def test_insert_on_existing_key_upserts(spark):
    rows = [base_row(1, 10.0), change(1, "INSERT", 12.0, "2026030107")]
    assert current(spark, rows) == [(1, "Laptop", "Gadgets", 12.0, 5)]


def test_update_or_delete_of_absent_key(spark):
    rows = [base_row(1, 10.0), change(7, "UPDATE", 3.0, "2026030107"), change(8, "DELETE", 4.0, "2026030107")]
    assert current(spark, rows) == [(1, "Laptop", "Gadgets", 10.0, 5), (7, "Laptop", "Gadgets", 3.0, 5)]


def test_within_a_stamp_delete_beats_update_beats_insert(spark):
    rows = [
        base_row(1, 10.0),
        change(1, "INSERT", 1.0, "2026030107"),
        change(1, "UPDATE", 2.0, "2026030107"),
        change(1, "DELETE", 3.0, "2026030107"),
        change(2, "INSERT", 1.0, "2026030107"),
        change(2, "UPDATE", 2.0, "2026030107"),
    ]
    assert current(spark, rows) == [(2, "Laptop", "Gadgets", 2.0, 5)]


def test_delete_then_insert_in_a_later_batch(spark):
    rows = [base_row(1, 10.0), change(1, "DELETE", 10.0, "2026030107"), change(1, "INSERT", 9.0, "2026030108")]
    assert current(spark, rows) == [(1, "Laptop", "Gadgets", 9.0, 5)]


def test_ties_go_to_the_first_in_value_order(spark):
    rows = [
        base_row(1, 10.0, name="Tablet"),
        base_row(1, 10.0, name="Laptop"),
        change(2, "UPDATE", 5.0, "2026030107", name="Tablet"),
        change(2, "UPDATE", 5.0, "2026030107", name=None),
        change(2, "UPDATE", 4.0, "2026030107", name="Tablet"),
    ]
    assert current(spark, rows) == [(1, "Laptop", "Gadgets", 10.0, 5), (2, "Tablet", "Gadgets", 4.0, 5)]


def test_changes_before_the_base_are_ignored(spark):
    rows = [base_row(1, 10.0, "2026090106"), change(1, "DELETE", 10.0, "2026080106")]
    assert current(spark, rows) == [(1, "Laptop", "Gadgets", 10.0, 5)]


def test_event_types_are_trimmed_and_upper_cased(spark):
    rows = [base_row(1, 10.0), base_row(2, 20.0), change(1, " delete", 10.0, "2026030107"), change(2, "Update ", 21.0, "2026030107")]
    assert current(spark, rows) == [(2, "Laptop", "Gadgets", 21.0, 5)]


def test_unknown_types_and_null_keys_are_quarantined_and_ignored(spark):
    rows = [
        base_row(1, 10.0),
        change(1, "UPSERT", 99.0, "2026030107"),
        change(None, "DELETE", 1.0, "2026030107"),
        change(1, None, 98.0, "2026030107"),
    ]
    assert current(spark, rows) == [(1, "Laptop", "Gadgets", 10.0, 5)]
    quarantined = sorted(
        ((r.key_value, r.event_type, r.reason) for r in bad_changes(feed(spark, rows), PRODUCTS).collect()), key=str
    )
    assert quarantined == sorted(
        [(None, "DELETE", "null_key"), (1, None, "bad_event_type"), (1, "UPSERT", "bad_event_type")], key=str
    )


def test_exact_repeats_and_batch_order_change_nothing(spark):
    rows = [
        base_row(1, 10.0),
        base_row(2, 20.0),
        change(1, "UPDATE", 11.0, "2026030109"),
        change(2, "DELETE", 20.0, "2026030108"),
        change(3, "INSERT", 30.0, "2026030107"),
    ]
    expected = current(spark, rows)
    shuffled = rows + rows[2:]
    random.Random(3).shuffle(shuffled)
    assert current(spark, shuffled) == expected


def test_applying_a_batch_twice_changes_nothing(spark):
    base = spark.createDataFrame([(1, "Laptop", "Gadgets", 10.0, 5), (2, "Tablet", "Gadgets", 20.0, 5)], TABLE_SCHEMA)
    batch = good_changes(
        feed(spark, [change(1, "UPDATE", 11.0, "2026030107"), change(2, "DELETE", 20.0, "2026030107")]), PRODUCTS
    )
    once = merge_changes(base, batch, PRODUCTS)
    twice = merge_changes(base, batch.unionByName(batch), PRODUCTS)
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, "Laptop", "Gadgets", 11.0, 5)]


def test_dedup_does_not_depend_on_partitioning(spark):
    rows = [(k % 7, f"n{k % 3}", None if k % 5 == 0 else "c", float(k % 4), k % 2, None, "full_load", "s")
            for k in range(200)]
    df = feed(spark, rows)
    one = sorted(dedup_by_key(df.coalesce(1), ["product_id"]).collect())
    many = sorted(dedup_by_key(df.repartition(13), ["product_id"]).collect())
    assert one == many and len(one) == 7


# --------------------------------------------------------------------------- law: applying derived changes

snapshot_rows = st.dictionaries(
    keys=st.integers(min_value=1, max_value=12),
    values=st.tuples(
        st.sampled_from(["Laptop", "Tablet", None]),
        st.sampled_from(["Gadgets", "Accessories"]),
        st.one_of(st.none(), st.sampled_from([10.0, 10.5, 99.99])),
        st.integers(min_value=0, max_value=3),
    ),
    max_size=10,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(before=snapshot_rows, after=snapshot_rows)
def test_applying_derived_changes_to_before_gives_after(spark, before, after):
    a = spark.createDataFrame([(k, *v) for k, v in before.items()], TABLE_SCHEMA)
    b = spark.createDataFrame([(k, *v) for k, v in after.items()], TABLE_SCHEMA)
    changes = derive_changes(a, b, PRODUCTS).withColumn("ingestion_date", F.lit("2026030107"))
    applied = merge_changes(a, changes, PRODUCTS)
    assert sorted(applied.collect(), key=str) == sorted(b.collect(), key=str)
    unchanged = {k for k in before if k in after and before[k] == after[k]}
    assert not unchanged & {r.product_id for r in changes.collect()}


def test_a_key_holding_a_third_of_the_rows(spark):
    # One hot product with many updates across batches, among many quiet products.
    rows = [base_row(k, float(k)) for k in range(1, 301)]
    rows += [change(1, "UPDATE", float(i), f"2026030{1 + i % 9}07") for i in range(150)]
    rows += [change(1, "UPDATE", 0.5, "2026030906")]
    got = dict((r[0], r[3]) for r in current(spark, rows))
    assert len(got) == 300
    # Within the latest stamp the updates tie on stamp and type; the first in value order wins.
    assert got[1] == min(float(i) for i in range(150) if 1 + i % 9 == 9)
    assert all(got[k] == float(k) for k in range(2, 301))


def test_state_after_the_last_batch_equals_the_current_table(spark, small):
    import os

    from shoplake.plans.changes import order_state_per_batch
    from shoplake.specs import ORDERS

    feed = spark.read.parquet(os.path.join(small, "order_feed.parquet"))
    last = order_state_per_batch(spark, small).orderBy(F.col("ingestion_date").desc()).first()
    current_orders = current_table(feed, ORDERS)
    assert last.live_orders == current_orders.count()
    total = current_orders.agg(F.sum(F.col("price").cast("decimal(18,2)"))).first()[0]
    assert last.total_price == total


def test_a_batch_of_bad_rows_only_reports_unchanged_totals(spark):
    from shoplake.plans.changes import order_state_per_batch
    from shoplake.session import run_folder

    rows = [
        ("full_load", "2026030106", None, 1, 10.0),
        ("full_load", "2026030106", None, 2, 5.0),
        ("cdc", "2026030105", "DELETE", 2, None),
        ("cdc", "2026030107", "UPSERT", 1, 99.0),
        ("cdc", "2026030107", "DELETE", None, None),
        ("cdc", "2026030108", "DELETE", 1, None),
        ("cdc", "2026030109", "DELETE", 2, None),
        ("cdc", "2026030110", None, 2, 1.0),
    ]
    feed = spark.createDataFrame(rows, "process_type string, ingestion_date string, event_type string, order_id int, price double")
    tables = run_folder(spark, "bad-batch")
    feed.selectExpr(
        "*", "1 as customer_id", "1 as product_id", "1 as quantity", "'2026-03-01' as order_date"
    ).write.parquet(f"{tables}/order_feed.parquet")
    got = order_state_per_batch(spark, tables).orderBy("ingestion_date").collect()
    assert [(r[0], r[1], None if r[2] is None else float(r[2])) for r in got] == [
        ("2026030107", 2, 15.0), ("2026030108", 1, 5.0), ("2026030109", 0, None), ("2026030110", 0, None)
    ]


feed_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=6),
        st.sampled_from(["INSERT", "UPDATE", "DELETE", " delete", "UPSERT", None]),
        st.one_of(st.none(), st.sampled_from([1.0, 2.5, 10.0])),
        st.sampled_from(["2026030106", "2026030107", "2026030108", "2026030109"]),
    ),
    max_size=14,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=st.lists(st.integers(min_value=1, max_value=6), max_size=6), changes=feed_rows)
def test_running_totals_equal_a_recount_after_every_batch(spark, base, changes):
    from shoplake.operators.changes import stamp_events, state_totals

    rows = [base_row(k, float(k)) for k in base]
    rows += [change(k, event, price, stamp) for k, event, price, stamp in changes]
    if not rows:
        return
    df = feed(spark, rows)
    totals = {r.ingestion_date: (r.live, r.total) for r in state_totals(stamp_events(df, PRODUCTS), PRODUCTS, "price").collect()}
    stamps = sorted({s for k, e, p, s in changes if (e or "").strip().upper() in ("INSERT", "UPDATE", "DELETE")})
    for stamp in stamps:
        state = current_table(df, PRODUCTS, until=stamp).collect()
        prices = [r.price for r in state if r.price is not None]
        expected_total = round(sum(prices), 2) if prices else None
        live, total = totals[stamp]
        assert live == len(state)
        assert (None if total is None else float(total)) == expected_total


def test_current_versions_of_the_history_are_the_current_table(spark, small):
    import os

    from shoplake.operators.changes import history
    from shoplake.specs import CUSTOMERS

    feed_df = spark.read.parquet(os.path.join(small, "customer_feed.parquet"))
    versions = history(feed_df, CUSTOMERS)
    current_versions = versions.filter("is_current").select(*CUSTOMERS.columns)
    assert sorted(current_versions.collect()) == sorted(current_table(feed_df, CUSTOMERS).collect())
    overlapping = versions.filter("valid_to IS NOT NULL AND valid_to <= valid_from").count()
    assert overlapping == 0
