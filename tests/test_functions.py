"""Column functions: dates, times, money and JSON on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions import dates, jsoncodec, money


def test_parse_date_turns_bad_text_into_null(spark):
    texts = ["2026-01-05", None, "", "n/a", "2026-02-30", "2026-13-01", "31/12/2026", " 2026-01-05", "2026-1-5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(dates.parse_date("t").alias("d")).collect()]
    assert got == [dt.date(2026, 1, 5)] + [None] * 8


def test_strict_parse_raises_on_bad_text_only(spark):
    ok = spark.createDataFrame([("2026-01-05",), (None,)], "t string")
    assert ok.select(dates.parse_date_strict("t")).count() == 2
    bad = spark.createDataFrame([("2026-02-30",)], "t string")
    with pytest.raises(Exception, match="invalid yyyy-MM-dd date"):
        bad.select(dates.parse_date_strict("t")).collect()


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_renderings_do_not_depend_on_the_session_zone(new_york):
    spark = new_york
    df = spark.sql("SELECT TIMESTAMP '2026-11-01 03:04:05.000007 UTC' AS ts")
    row = df.select(
        dates.batch_hour_stamp("ts").alias("stamp"),
        dates.iso_timestamp("ts").alias("iso"),
        dates.epoch_seconds("ts").alias("epoch"),
        dates.utc_date("ts").alias("day"),
    ).first()
    assert row.stamp == "2026110103"
    assert row.iso == "2026-11-01T03:04:05.000007"
    assert row.epoch == int(dt.datetime(2026, 11, 1, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp())
    assert row.day == dt.date(2026, 11, 1)


def test_epoch_seconds_round_down_before_1970(spark):
    df = spark.sql("SELECT TIMESTAMP '1969-12-31 23:59:59.5 UTC' AS ts")
    assert df.select(dates.epoch_seconds("ts")).first()[0] == -1


def test_round_half_even_on_decimal_text(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (1.005,), (None,)], "x double")
    assert [r[0] for r in df.select(money.round_half_even_cents("x")).collect()] == [2.68, 2.66, 1.0, None]


def test_decode_marks_corrupt_incomplete_and_mistyped_messages(spark):
    # Made-up messages: one good, one truncated, one missing a field, others with wrong types.
    messages = [
        '{"customer_id": 5, "product_id": 7, "activity": "purchase", "timestamp": 100, "extra": 1}',
        '{"customer_id": 5, "product_id": 7, "act',
        '{"customer_id": 5, "product_id": 7, "timestamp": 100}',
        '{"customer_id": "5", "product_id": 7, "activity": "view_product", "timestamp": 100}',
        '{"customer_id": 5, "product_id": 7, "activity": 3, "timestamp": 100}',
        '{"customer_id": 5, "product_id": 7, "activity": "x", "timestamp": 1.5}',
        '{"customer_id": null, "product_id": 7, "activity": "x", "timestamp": 1}',
        "[1, 2]",
    ]
    df = spark.createDataFrame([(m,) for m in messages], "data string")
    out = df.select(jsoncodec.decode_activity(jsoncodec.parse_json_object("data")).alias("m")).select("m.*").collect()
    assert [r.valid for r in out] == [True, False, False, False, False, False, False, False]
    assert [r.corrupt for r in out] == [False, True, False, False, False, False, False, True]
    assert (out[0].customer_id, out[0].product_id, out[0].activity, out[0].ts) == (5, 7, "purchase", 100)
    assert out[2].activity is None and out[2].customer_id == 5


def test_encode_json_round_trips_with_nulls(spark):
    df = spark.createDataFrame([("staging", None, "2026-01-01T00:00:00.000001")], "step_name string, status string, t string")
    text = df.select(jsoncodec.encode_json("step_name", "status", F.col("t").alias("timestamp"))).first()[0]
    assert json.loads(text) == {"step_name": "staging", "status": None, "timestamp": "2026-01-01T00:00:00.000001"}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            st.integers(min_value=-(2**62), max_value=2**62),
            st.integers(min_value=0, max_value=2**40),
            st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=10),
            st.integers(min_value=0, max_value=4_000_000_000),
        ),
        min_size=1,
        max_size=6,
    )
)
def test_published_messages_decode_to_the_same_values(spark, rows):
    from shoplake.streaming.activity import publish_messages

    df = spark.createDataFrame(rows, "customer_id bigint, product_id bigint, activity string, ts bigint")
    messages = publish_messages(df.withColumn("event_time", F.timestamp_seconds("ts")), partitions=4)
    decoded = messages.select(
        jsoncodec.decode_activity(jsoncodec.parse_json_object("value")).alias("m")
    ).select("m.customer_id", "m.product_id", "m.activity", "m.ts", "m.valid")
    assert sorted(decoded.collect(), key=repr) == sorted(((*r, True) for r in rows), key=repr)


def test_text_around_a_json_object_makes_it_corrupt(spark):
    # Made-up messages.
    texts = ['{"a": 1}', '  {"a": 1}  ', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', '{},0', '{},0] x', '{}],[0', "[1]", "null", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "data string")
    parsed = [r[0] for r in df.select(jsoncodec.parse_json_object("data").isNotNull()).collect()]
    assert parsed == [True, True] + [False] * 10
