"""Redelivered records and cart reminders over several runs of a stream."""

from __future__ import annotations

import datetime as dt
import json
import random

from shoplake.plans.activity import CART_REMINDER_STREAM_SQL, cart_reminder_stream
from shoplake.session import run_folder
from shoplake.streaming.activity import record_stream
from shoplake.streaming.reminders import read_reminders, run_cart_reminders

from helpers import assert_matches_sql, duck

SCHEMA = "seq_no bigint, partition_key string, data string, arrival_ts timestamp"
START = dt.datetime(2026, 3, 1)


def record(seq_no, customer, product, activity, hours):
    """A made-up record that arrives some hours after the start."""
    data = json.dumps({"customer_id": customer, "product_id": product, "activity": activity, "timestamp": 0})
    return seq_no, str(customer), data, START + dt.timedelta(hours=hours)


def reminders_of(spark, waves):
    """(seq_no, hours until due) of all reminders, after one run for each wave of records."""
    root = run_folder(spark, "reminders")
    for number, wave in enumerate(waves):
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.parquet(f"{root}/landing/wave={number}")
        run_cart_reminders(record_stream(spark, f"{root}/landing", "*.parquet"), f"{root}/lake")
    run_cart_reminders(record_stream(spark, f"{root}/landing", "*.parquet"), f"{root}/lake")
    return sorted((r.seq_no, (r.due_at - START) / dt.timedelta(hours=1)) for r in read_reminders(spark, f"{root}/lake").collect())


def test_a_reminder_comes_once_after_the_waiting_time(spark):
    first = [
        record(1, 1, 1, "add_to_cart", 0),  # nothing follows
        record(2, 1, 2, "add_to_cart", 0),  # bought in the next run, just in time
        record(3, 1, 3, "add_to_cart", 0),  # bought too late
        record(4, 2, 1, "add_to_cart", 1),  # added again, which starts a new wait
    ]
    second = [first[0], record(5, 1, 2, "purchase", 24), record(6, 2, 1, "add_to_cart", 20)]
    third = [record(7, 1, 3, "purchase", 25), first[1]]
    fourth = [record(8, 9, 9, "view_product", 44), first[2], third[0]]
    assert reminders_of(spark, [first, second]) == []  # due at 24, and the latest arrival is 24
    assert reminders_of(spark, [first, second, third]) == [(1, 24.0), (3, 24.0)]
    assert reminders_of(spark, [first, second, third, fourth]) == [(1, 24.0), (3, 24.0)]
    last = [record(10, 9, 9, "view_product", 44.5)]
    assert reminders_of(spark, [first, second, third, fourth, last]) == [(1, 24.0), (3, 24.0), (6, 44.0)]


def test_reminders_over_several_runs_equal_those_of_one(spark):
    rng = random.Random(5)
    kinds = ["add_to_cart", "remove_from_cart", "purchase", "view_product"]
    log = [record(n, rng.randrange(4), rng.randrange(4), rng.choice(kinds), n // 3) for n in range(600)]
    waves = [log[:150], log[150:151], log[100:400], log[400:]]
    once = reminders_of(spark, [log])
    assert once and reminders_of(spark, waves) == once


def test_reminders_match_their_sql(spark, small, odd):
    for tables in (small, odd):
        assert_matches_sql(cart_reminder_stream(spark, tables), duck(tables), CART_REMINDER_STREAM_SQL)
