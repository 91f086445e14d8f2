"""Logs of micro-batch sums: replayed and unfinished batches, and what a stream keeps; all rows are made up."""

import os

from tests.frames import assert_same_rows
from turnscope.keys import FLIGHT_KEY
from turnscope.operators.rollups import bag_rollup, booking_rollup
from turnscope.streaming import rollups

SCHEMA = ", ".join(f"{name} string" for name in (*FLIGHT_KEY, "bag_tag_unique_number", "bag_type"))
KEY = ("XX", "7", "2025-07-01", "AAA", "BBB")


def bags(spark, *tags):
    return spark.createDataFrame([(*KEY, tag, "Transfer") for tag in tags], SCHEMA)


def test_replayed_and_unfinished_batches_count_once(spark, scratch_dir):
    log = os.path.join(scratch_dir, "bag_log")
    for batch, tags in ((0, ("1", "2")), (1, ("2", "3")), (1, ("2", "3")), (11, ("4",))):
        rollups.append_batch(spark, rollups.bag_updates(bags(spark, *tags)), log, batch, by_day=True)
    stopped = rollups.bag_updates(bags(spark, "5")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    stopped.parquet(os.path.join(log, "batch-12-stopped"))
    found = rollups.read_bag_rollup(spark, scratch_dir).first()
    assert (found.total_bags, found.transfer_bags) == (4, 5)


def test_a_bag_stream_keeps_no_state_in_memory(spark, scratch_dir):
    feed, state = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "state")
    rows = bags(spark, "1", "1", "2", None)
    rows.repartition(3).write.parquet(feed)
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(feed)
    rollups.run_until_caught_up([rollups.start_bag_rollup(stream, state)])
    assert_same_rows(rollups.read_bag_rollup(spark, state).toPandas(), bag_rollup(rows).toPandas())
    assert not os.path.exists(os.path.join(state, "bag_checkpoint", "state"))


def test_a_booking_stream_keeps_no_state_in_memory(spark, scratch_dir):
    feed, state = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "state")
    columns = ", ".join(f"{name} string" for name in (*FLIGHT_KEY, "record_locator"))
    rows = spark.createDataFrame([(*KEY, locator, 2) for locator in ("A", "A", "B", None)], columns + ", total_pax long")
    rows.repartition(3).write.parquet(feed)
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(feed)
    rollups.run_until_caught_up([rollups.start_booking_rollup(stream, state)])
    found = rollups.read_booking_rollup(spark, state).first()
    assert (found.total_pax, found.pnr_count) == (8, 2)
    assert not os.path.exists(os.path.join(state, "booking_checkpoint", "state"))


def test_a_large_bag_log_is_added_up_in_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(rollups, "TASK_ROWS", 10)
    rows = bags(spark, *(str(tag) for tag in range(300)), "1", None)
    log = os.path.join(scratch_dir, "bag_log")
    sums = rollups.bag_updates(rows)
    assert sums.rdd.getNumPartitions() == 31
    rollups.append_batch(spark, sums, log, 0)
    assert rollups.current_sums(spark, log, rollups.BAG_GRAIN).rdd.getNumPartitions() == 31
    assert_same_rows(rollups.read_bag_rollup(spark, scratch_dir).toPandas(), bag_rollup(rows).toPandas())


def test_a_large_booking_batch_is_added_up_in_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(rollups, "TASK_ROWS", 10)
    columns = ", ".join(f"{name} string" for name in (*FLIGHT_KEY, "record_locator"))
    rows = spark.createDataFrame([(*KEY, str(locator), 2) for locator in [*range(300), 1]], columns + ", total_pax long")
    sums = rollups.booking_updates(rows)
    assert sums.rdd.getNumPartitions() == 31
    rollups.append_batch(spark, sums, os.path.join(scratch_dir, "booking_log"), 0)
    assert_same_rows(rollups.read_booking_rollup(spark, scratch_dir).toPandas(), booking_rollup(rows).toPandas())
