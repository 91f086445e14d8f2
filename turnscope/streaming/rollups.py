"""Per-flight rollups maintained continuously as feed rows arrive.

Each micro-batch is summed at the grain the batch rollup already uses for its
first level:

* bags      per flight key and tag: transfer rows and rows
* bookings  per flight key and locator: sums of every reading and rows
* remarks   per match key (locator, flight number, date): flag counts
* booking legs per flight key and locator (for the remark alignment)

The sums of a batch are appended to a log table, in a folder of their own. The
current rollup adds them up and finishes them by the same second-level
aggregation as the batch rollup, so the stream and the batch job cannot drift
apart. No lateness limit is applied, and nothing is kept in memory between
batches.

The checkpoint makes a restarted query resume from its last committed
batch. A batch that is replayed after a failure finds its finished folder and is
not written again; folders that were never finished are not read. So nothing is
lost or counted twice, and nothing has to be deleted.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from turnscope.keys import FLIGHT_KEY, KEY_COL, key_struct, unpack_key
from turnscope.operators.conform import conform_bookings, fallback_choices
from turnscope.operators.rollups import (
    SSR_COUNT_COLUMNS,
    bag_tag_sums,
    bag_transfer_flags,
    booking_leg_sums,
    finish_bag_rollup,
    finish_booking_rollup,
    remark_counts,
    ssr_flags,
)

BAG_GRAIN = [KEY_COL, "bag_tag_unique_number"]
BOOKING_GRAIN = [KEY_COL, "record_locator"]
REMARK_GRAIN = ["_rk"]
REMARK_KEY = ["record_locator", "flight_number", "scheduled_departure_date_local"]
DAY_PART = "_day"
#: Rows that one task adds up, about; larger inputs are dealt out to more tasks.
TASK_ROWS = 500_000


def dealt_by_group(rows: DataFrame, *group: Column) -> DataFrame:
    """``rows`` dealt out by ``group``, so that the memory of a task that adds them up does not grow with the input.

    By itself Spark makes about as many grouping tasks as there are cores,
    which is right for smaller inputs.
    """
    if rows.isStreaming:
        return rows
    parts = math.ceil(rows.count() / TASK_ROWS)
    return rows.repartition(parts, *group) if parts > rows.sparkSession.sparkContext.defaultParallelism else rows


def finished_folders(spark: SparkSession, log: str, batch_id: int | None = None) -> list[str]:
    """Folders of a log whose batch was written to its end: all of them, or those of one batch."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(os.path.join(log, f"batch-{'*' if batch_id is None else batch_id}-*", "_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def append_batch(spark: SparkSession, sums: DataFrame, log: str, batch_id: int, by_day: bool = False) -> DataFrame:
    """Write the sums of a batch to the log, unless it has them, and return them as written.

    With ``by_day`` they are partitioned by the flight day of each group, so
    that rescoring a few days reads only their partitions.
    """
    if not finished_folders(spark, log, batch_id):
        folder = os.path.join(log, f"batch-{batch_id}-{uuid.uuid4().hex[:12]}")
        if by_day:
            dated = sums.withColumn(DAY_PART, F.col(f"{KEY_COL}.scheduled_departure_date_local"))
            dated.hint("rebalance", F.col(DAY_PART)).write.partitionBy(DAY_PART).parquet(folder)
        else:
            sums.write.parquet(folder)
    return spark.read.schema(sums.schema).parquet(finished_folders(spark, log, batch_id)[0])


def logged_sums(spark: SparkSession, log: str, schema: StructType | None = None) -> DataFrame:
    """The sums of every batch of a log; a group has a row for each batch that it was in.

    Before the first batch there is no log; with ``schema`` (that of a batch's
    sums) that reads as no groups.
    """
    folders = finished_folders(spark, log)
    if not folders and schema is None:
        raise FileNotFoundError(f"no batch has been written to {log}")
    batches = [spark.read.parquet(folder) for folder in folders] or [spark.createDataFrame([], schema)]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), batches)


def current_sums(spark: SparkSession, log: str, grain: list[str], schema: StructType | None = None, days: DataFrame | None = None) -> DataFrame:
    """The sums of every group over all batches of a log (see ``logged_sums``).

    ``days`` (a one-column ``day`` table) keeps only those days' groups of a
    log partitioned by day, which prunes the other days' partitions.
    """
    rows = logged_sums(spark, log, schema)
    values = [c for c in rows.columns if c not in (*grain, DAY_PART)]
    if days is not None and DAY_PART in rows.columns:
        d = days.select(F.col("day").cast("string").alias("_d")).distinct()
        rows = rows.join(F.broadcast(d), rows[DAY_PART].cast("string").eqNullSafe(d["_d"]), "left_semi")
    else:
        rows = dealt_by_group(rows, *map(F.col, grain))
    return rows.groupBy(*grain).agg(*[F.sum(c).alias(c) for c in values])


def _start(
    feed: DataFrame,
    sums: Callable[[DataFrame], DataFrame],
    log: str,
    checkpoint: str,
    name: str,
    available_now: bool,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    by_day: bool = False,
) -> StreamingQuery:
    spark = feed.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        written = append_batch(spark, sums(batch), log, batch_id, by_day)
        if on_batch is not None:
            on_batch(written, batch_id)

    w = feed.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.foreachBatch(each).start()


# ---------------------------------------------------------------- bags

def bag_updates(bag_stream: DataFrame) -> DataFrame:
    return bag_tag_sums(dealt_by_group(bag_transfer_flags(bag_stream), key_struct(), F.col("bag_tag_unique_number")))


def start_bag_rollup(
    bag_stream: DataFrame, folder: str, available_now: bool = True, on_batch=None
) -> StreamingQuery:
    """Keep ``<folder>/bag_log`` current from a stream of bag scans."""
    return _start(
        bag_stream, bag_updates, os.path.join(folder, "bag_log"), os.path.join(folder, "bag_checkpoint"),
        "bag_rollup", available_now, on_batch,
    )


def bag_rollup_keyed_from_log(spark: SparkSession, folder: str, schema=None, days=None) -> DataFrame:
    return finish_bag_rollup(current_sums(spark, os.path.join(folder, "bag_log"), BAG_GRAIN, schema, days))


def read_bag_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The current bag rollup: one row per flight key."""
    return unpack_key(bag_rollup_keyed_from_log(spark, folder))


# ---------------------------------------------------------------- bookings

def booking_updates(booking_stream: DataFrame) -> DataFrame:
    return booking_leg_sums(dealt_by_group(conform_bookings(booking_stream), key_struct(), F.col("record_locator")))


def start_booking_rollup(
    booking_stream: DataFrame, folder: str, available_now: bool = True, on_batch=None
) -> StreamingQuery:
    """Keep ``<folder>/booking_log`` current from a stream of booking rows."""
    return _start(
        booking_stream, booking_updates, os.path.join(folder, "booking_log"),
        os.path.join(folder, "booking_checkpoint"), "booking_rollup", available_now, on_batch,
    )


def booking_choices_from_log(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """Fallback choices from every booking row read so far (the sums of all logged sums)."""
    totals = logged_sums(spark, os.path.join(folder, "booking_log"), schema).agg(
        F.sum("pax").alias("sum_pax"),
        F.sum("basic_count").alias("sum_basic"),
        F.sum("child_num").alias("sum_child"),
        F.sum("stroller_num").alias("sum_stroller"),
    )
    return fallback_choices(totals)


def booking_rollup_keyed_from_log(spark: SparkSession, folder: str, schema=None, days=None, choices=None) -> DataFrame:
    """Booking rollup of the given days (all days by default); the fallbacks, unless given as ``choices``, still use every row."""
    legs = current_sums(spark, os.path.join(folder, "booking_log"), BOOKING_GRAIN, schema, days)
    return finish_booking_rollup(legs, booking_choices_from_log(spark, folder, schema) if choices is None else choices)


def read_booking_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The current booking rollup, with fallbacks decided on every row read so far."""
    return unpack_key(booking_rollup_keyed_from_log(spark, folder))


# ---------------------------------------------------------------- remarks

def remark_updates(remark_stream: DataFrame) -> DataFrame:
    return remark_counts(ssr_flags(remark_stream), REMARK_KEY)


def leg_updates(booking_stream: DataFrame) -> DataFrame:
    legs = dealt_by_group(conform_bookings(booking_stream), key_struct(), F.col("record_locator"))
    return legs.groupBy(key_struct().alias(KEY_COL), F.col("record_locator")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def start_ssr_rollup(
    remark_stream: DataFrame,
    booking_stream: DataFrame,
    folder: str,
    available_now: bool = True,
    on_batch=None,
) -> list[StreamingQuery]:
    """Keep remark counts and booking legs current; the rollup joins them when read.

    A remark that arrives before its booking legs waits in the remark log
    and meets them when they arrive, and the other way round.
    """
    return [
        _start(remark_stream, remark_updates, os.path.join(folder, "remark_log"),
               os.path.join(folder, "remark_checkpoint"), "remark_counts", available_now, on_batch),
        _start(booking_stream, leg_updates, os.path.join(folder, "leg_log"), os.path.join(folder, "leg_checkpoint"),
               "booking_legs", available_now, on_batch),
    ]


def ssr_rollup_keyed_from_log(
    spark: SparkSession, folder: str, leg_schema=None, remark_schema=None, days=None, leg_log: str = "leg_log"
) -> DataFrame:
    """Remark counts per flight key; any log with a group for each booking leg can serve as ``leg_log``."""
    legs = current_sums(spark, os.path.join(folder, leg_log), BOOKING_GRAIN, leg_schema, days).select(*BOOKING_GRAIN)
    counts = current_sums(spark, os.path.join(folder, "remark_log"), REMARK_GRAIN, remark_schema)
    keyed = legs.withColumn(
        "_rk",
        F.struct(
            F.col("record_locator"),
            F.col(f"{KEY_COL}.flight_number").alias("flight_number"),
            F.col(f"{KEY_COL}.scheduled_departure_date_local").alias("scheduled_departure_date_local"),
        ),
    )
    aligned = keyed.join(counts, "_rk", "left").fillna(0, subset=SSR_COUNT_COLUMNS)
    return aligned.groupBy(KEY_COL).agg(*[F.sum(c).cast("bigint").alias(c) for c in SSR_COUNT_COLUMNS])


def read_ssr_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The current remark rollup per flight key of the bookings read so far."""
    return unpack_key(ssr_rollup_keyed_from_log(spark, folder))


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish everything that was available."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


__all__ = [
    "FLIGHT_KEY",
    "read_bag_rollup",
    "read_booking_rollup",
    "read_ssr_rollup",
    "run_until_caught_up",
    "start_bag_rollup",
    "start_booking_rollup",
    "start_ssr_rollup",
]
