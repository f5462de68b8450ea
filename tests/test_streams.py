"""Stream jobs: restarts on the same checkpoint neither lose nor repeat rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplake.operators.changes import current_table
from shoplake.session import run_folder
from shoplake.sources.raw_zone import feed_schema, land_batches
from shoplake.specs import ORDERS
from shoplake.streaming.activity import consumed, decoded, read_sink, record_stream, run_consumer
from shoplake.streaming.batches import apply_change_stream, current_master, ingest_new_files, raw_stream, to_state
from shoplake.operators.changes import full_load, full_load_stamps


def records(spark, small):
    return spark.read.parquet(os.path.join(small, "activity_records.parquet"))


def test_consumer_restart_neither_loses_nor_repeats(spark, small):
    root = run_folder(spark, "consumer-restart")
    log = records(spark, small)
    landing = f"{root}/landing"
    first, second = log.filter("seq_no % 2 = 0"), log.filter("seq_no % 2 = 1")
    first.write.parquet(f"{landing}/part=1")
    run = lambda: run_consumer(
        record_stream(spark, landing, "*.parquet"), f"{root}/sink", f"{root}/quarantine", f"{root}/ck",
        partition_by_date=True,
    )
    run()
    after_first = spark.read.parquet(f"{root}/sink").count()
    second.write.parquet(f"{landing}/part=2")
    run()
    run()
    sink = spark.read.parquet(f"{root}/sink")
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert 0 < after_first < sink.count()
    assert sink.count() + quarantine.count() == log.count()
    assert sink.select("event_date").distinct().count() > 1


def test_ingestion_takes_only_new_files_and_an_empty_run_adds_nothing(spark, small):
    root = run_folder(spark, "ingest-restart")
    feed = spark.read.parquet(os.path.join(small, "order_feed.parquet"))
    stamps = sorted(r[0] for r in feed.select("ingestion_date").distinct().collect())
    schema = feed_schema(feed)
    bronze, ck = f"{root}/bronze", f"{root}/ck"
    half = len(stamps) // 2
    land_batches(feed.filter(F.col("ingestion_date").isin(stamps[:half])), "orders", root)
    ingest_new_files(spark, root, "orders", schema, bronze, ck)
    land_batches(feed.filter(F.col("ingestion_date").isin(stamps[half:])), "orders", root)
    ingest_new_files(spark, root, "orders", schema, bronze, ck)
    ingest_new_files(spark, root, "orders", schema, bronze, ck)
    got = spark.read.parquet(bronze).drop("batch_id").select(*feed.drop("ingestion_date").columns)
    expected = feed.drop("ingestion_date")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_change_stream_out_of_order_and_replayed_batches(spark, small):
    root = run_folder(spark, "change-stream")
    feed = spark.read.parquet(os.path.join(small, "order_feed.parquet"))
    _, latest = full_load_stamps(feed)
    base = f"{root}/base"
    to_state(full_load(feed, ORDERS, latest), ORDERS).write.parquet(base)
    changes = feed.filter((F.col("process_type") == "cdc") & (F.col("ingestion_date") >= latest))
    stamps = sorted(r[0] for r in changes.select("ingestion_date").distinct().collect())
    schema = feed_schema(feed)
    # Land the newest batch first, then the rest, then the newest again.
    for wave in ([stamps[-1]], stamps[:-1], [stamps[-1]]):
        land_batches(changes.filter(F.col("ingestion_date").isin(wave)), "orders", root)
        stream = raw_stream(spark, root, "orders", "cdc", schema)
        apply_change_stream(spark, stream, ORDERS, f"{root}/deltas", f"{root}/quarantine", f"{root}/ck")
    master = current_master(spark, ORDERS, base, f"{root}/deltas")
    expected = current_table(feed, ORDERS)
    assert master.exceptAll(expected).count() == 0 and expected.exceptAll(master).count() == 0


def test_a_consumer_stopped_midway_goes_on_from_there(spark, small):
    root = run_folder(spark, "consumer-stopped")
    log = records(spark, small)
    log.repartition(6).write.parquet(f"{root}/landing")

    def run(stop_after=None):
        stream = record_stream(spark, f"{root}/landing", "*.parquet", max_files=1)
        run_consumer(stream, f"{root}/sink", f"{root}/quarantine", f"{root}/ck", stop_after=stop_after)

    run(stop_after=2)
    begun = read_sink(spark, f"{root}/sink").count()
    run()
    run()
    sink, expected = read_sink(spark, f"{root}/sink"), consumed(log)
    assert 0 < begun < sink.count()
    assert sink.exceptAll(expected).count() == 0 and expected.exceptAll(sink).count() == 0


def test_records_without_a_valid_message_leave_an_empty_sink(spark, small):
    from shoplake.plans import activity

    root = run_folder(spark, "no-valid-record")
    # Made-up broken messages.
    broken = records(spark, small).limit(5).withColumn("data", F.lit('{"customer_id": 1'))
    broken.write.parquet(f"{root}/activity_records.parquet")
    assert activity.consume_activity(spark, root).count() == 0
    assert activity.activity_to_lake(spark, root).count() == 0


def test_a_message_is_taken_apart_once_for_its_check_and_its_fields(spark, small):
    plan = consumed(records(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$[0], VariantType") == 1 and plan.count("$[1]") == 1


def test_odd_messages_are_decoded_or_marked(spark):
    good = '{"customer_id": 1, "product_id": 2, "activity": "x", "timestamp": 3}'
    # Made-up messages: missing, empty, no object, damaged, with text behind them, with a repeated key.
    odd = [None, "", "null", "[{}]", good[:-1], f"{good} x", f"{good},{good}", '{"customer_id": 1, "customer_id": 1}']
    texts = [good, good, "{}", good.replace("1", "1.0"), *odd]
    rows = spark.createDataFrame([(n, text, None) for n, text in enumerate(texts)], "seq_no bigint, data string, arrival_ts timestamp")
    got = decoded(rows).orderBy("seq_no").select("customer_id", "activity", "ts", "corrupt", "valid").collect()
    assert got[:4] == [(1, "x", 3, False, True)] * 2 + [(None, None, None, False, False), (1, "x", 3, False, False)]
    assert got[4:] == [(None, None, None, True, False)] * len(odd)


def test_running_counts_over_two_runs_equal_the_batch_counts(spark, small):
    from shoplake.streaming.activity import (
        customer_activity_counts,
        dedup_records,
        merged_customer_activity,
        run_partial_counts,
    )

    root = run_folder(spark, "running-counts")
    log = records(spark, small)
    landing = f"{root}/landing"
    log.filter("seq_no % 3 = 0").write.parquet(f"{landing}/part=1")
    for wave in (1, 2):
        if wave == 2:
            # Every record of the first run is delivered again.
            log.write.parquet(f"{landing}/part=2")
        stream = record_stream(spark, landing, "*.parquet")
        run_partial_counts(stream, customer_activity_counts, f"{root}/counts", f"{root}/ck")
    got = merged_customer_activity(spark.read.parquet(f"{root}/counts"))
    expected = customer_activity_counts(dedup_records(consumed(log)))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_counts_move_only_the_columns_they_read(spark, small):
    from shoplake.streaming.activity import hourly_customer_counts, merged_hourly_counts, run_partial_counts

    root = run_folder(spark, "counted-columns")
    log = records(spark, small)
    # Every record is delivered twice.
    log.union(log).write.parquet(f"{root}/landing")
    moved = set()

    def counts(rows):
        moved.update(rows.columns)
        return hourly_customer_counts(rows)

    run_partial_counts(record_stream(spark, f"{root}/landing", "*.parquet"), counts, f"{root}/counts", f"{root}/ck")
    assert moved == {"seq_no", "customer_id", "activity", "event_time"}
    got = merged_hourly_counts(spark.read.parquet(f"{root}/counts"))
    expected = merged_hourly_counts(hourly_customer_counts(consumed(log).dropDuplicates(["seq_no"])))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_compaction_folds_deltas_without_changing_the_master(spark, small):
    from shoplake.streaming.batches import compact

    root = run_folder(spark, "compaction")
    feed = spark.read.parquet(os.path.join(small, "order_feed.parquet"))
    _, latest = full_load_stamps(feed)
    base = f"{root}/base"
    to_state(full_load(feed, ORDERS, latest), ORDERS).write.parquet(base)
    changes = feed.filter((F.col("process_type") == "cdc") & (F.col("ingestion_date") >= latest))
    stamps = sorted(r[0] for r in changes.select("ingestion_date").distinct().collect())
    schema = feed_schema(feed)

    def apply(wave):
        land_batches(changes.filter(F.col("ingestion_date").isin(wave)), "orders", root)
        stream = raw_stream(spark, root, "orders", "cdc", schema)
        apply_change_stream(spark, stream, ORDERS, f"{root}/deltas", f"{root}/quarantine", f"{root}/ck")

    apply(stamps[: len(stamps) // 2])
    upto = compact(spark, ORDERS, base, f"{root}/deltas", f"{root}/base_compacted")
    assert upto is not None
    apply(stamps[len(stamps) // 2 :])
    master = current_master(spark, ORDERS, f"{root}/base_compacted", f"{root}/deltas", after_batch=upto)
    assert sorted(master.collect()) == sorted(current_table(feed, ORDERS).collect())


def test_records_landed_as_a_folder_stream_like_a_single_file(spark, small):
    from shoplake.plans import activity

    root = run_folder(spark, "records-folder")
    records(spark, small).repartition(3).write.parquet(f"{root}/tables/activity_records.parquet")
    from_folder = activity.consume_activity(spark, f"{root}/tables")
    from_file = activity.consume_activity(spark, small)
    assert sorted(from_folder.collect()) == sorted(from_file.collect())


def test_spread_fills_the_task_slots_only_when_needed(spark):
    from shoplake.streaming.activity import spread

    slots = spark.sparkContext.defaultParallelism
    assert spread(spark.range(10).coalesce(1)).rdd.getNumPartitions() == slots
    many = spark.range(100).repartition(slots + 3)
    assert spread(many).rdd.getNumPartitions() == slots + 3
