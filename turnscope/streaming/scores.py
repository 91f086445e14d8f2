"""Daily scores kept current while bookings, remarks and bags stream in.

Flight legs are read whole. The three feeds update their rollup logs (see
``turnscope.streaming.rollups``); after each micro-batch the days whose
inputs it changed are rescored from the current rollups and replace their
partitions of the scored table (Parquet partitioned by ``day``, dynamic
partition overwrite). A day's score depends only on that day's flights, so
rescoring touched days keeps every day current. When a booking batch flips
one of the whole-table fallback choices, every day is rescored.

Rescoring runs under one lock per scored table, so micro-batches of
different feeds never replace a day concurrently; each rescoring reads the
newest logs, and any later change to a day triggers a later rescoring.
Before the first batch every day is scored once from empty rollups, so
days that never receive a feed row are present too.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnscope.keys import KEY_COL
from turnscope.operators.assembly import add_features, assemble
from turnscope.operators.conform import clean_flights
from turnscope.operators.scoring import DAY, daily_difficulty, score_columns
from turnscope.plans.workspace import written
from turnscope.sources.sinks import replace_days
from turnscope.streaming import rollups as R

_LOCKS: dict[str, threading.Lock] = {}
CHOICES = "_fallback_choices"
FIRST_SCORING = "_first_scoring_done"


def _lock(folder: str) -> threading.Lock:
    return _LOCKS.setdefault(folder, threading.Lock())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class DailyScoreStream:
    """The streaming queries and the rescoring that keep ``<folder>/scored`` current."""

    def __init__(self, spark: SparkSession, flights: DataFrame, bookings: DataFrame, remarks: DataFrame,
                 bags: DataFrame, folder: str):
        self.spark = spark
        self.flights = clean_flights(flights)
        self.folder = folder
        self.scored = os.path.join(folder, "scored")
        # The booking log has a group for each booking leg, which the remarks are matched with.
        self.feeds = {
            "booking": (bookings, R.booking_updates),
            "remark": (remarks, R.remark_updates),
            "bag": (bags, R.bag_updates),
        }
        self.schemas = {name: sums(feed).schema for name, (feed, sums) in self.feeds.items()}

    # ------------------------------------------------------------ rescoring

    def _rollups(self, days: DataFrame | None, choices: DataFrame | None):
        s, f = self.spark, self.folder
        pnr = R.booking_rollup_keyed_from_log(s, f, self.schemas["booking"], days, choices)
        bags = R.bag_rollup_keyed_from_log(s, f, self.schemas["bag"], days)
        ssr = R.ssr_rollup_keyed_from_log(s, f, self.schemas["booking"], self.schemas["remark"], days, "booking_log")
        return pnr, bags, ssr

    def rescore(self, days: DataFrame | None, choices: DataFrame | None = None) -> None:
        """Rescore ``days`` (a one-column ``day`` table; ``None`` means every day).

        ``choices`` are the booking fallbacks, where they are known already.
        """
        flights = self.flights
        if days is not None:
            days = written(days.select(DAY).distinct(), "rescored-days")
            d = days.select(F.col(DAY).alias("_d"))
            if d.isEmpty():
                return
            flights = flights.join(
                F.broadcast(d), flights["scheduled_departure_date_local"].eqNullSafe(d["_d"]), "left_semi"
            )
        pnr, bags, ssr = self._rollups(days, choices)
        scored = daily_difficulty(written(add_features(assemble(flights, pnr, bags, ssr)), "rescored-features"))
        replace_days(scored.select(*score_columns()), self.scored)

    def _rescore_after_bookings(self, batch: DataFrame) -> None:
        """Rescore the batch's days, or all days if it changes a fallback choice.

        The new choices are saved last: a batch that stops on the way is
        replayed, finds the old ones and rescores all days again.
        """
        path = os.path.join(self.folder, CHOICES)
        now = R.booking_choices_from_log(self.spark, self.folder, self.schemas["booking"])
        current = now.first()
        now = self.spark.createDataFrame([current], now.schema)
        before = self.spark.read.parquet(path).first() if path_exists(self.spark, os.path.join(path, "_SUCCESS")) else None
        if before == current:
            self.rescore(self._days_of_keys(batch), now)
        else:
            self.rescore(None, now)
            now.coalesce(1).write.mode("overwrite").parquet(path)

    def _days_of_keys(self, batch: DataFrame) -> DataFrame:
        return batch.select(F.col(f"{KEY_COL}.scheduled_departure_date_local").alias(DAY))

    def _days_of_remarks(self, batch: DataFrame) -> DataFrame:
        legs = R.current_sums(self.spark, os.path.join(self.folder, "booking_log"), R.BOOKING_GRAIN, self.schemas["booking"])
        keyed = legs.select(
            F.struct(
                F.col("record_locator"),
                F.col(f"{KEY_COL}.flight_number").alias("flight_number"),
                F.col(f"{KEY_COL}.scheduled_departure_date_local").alias("scheduled_departure_date_local"),
            ).alias("_rk"),
            F.col(f"{KEY_COL}.scheduled_departure_date_local").alias(DAY),
        )
        return keyed.join(batch.select("_rk"), "_rk", "left_semi").select(DAY)

    def _after(self, feed: str):
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            with _lock(self.folder):
                if feed == "booking":
                    self._rescore_after_bookings(batch)
                elif feed == "remark":
                    self.rescore(self._days_of_remarks(batch))
                else:
                    self.rescore(self._days_of_keys(batch))

        return on_batch

    # ------------------------------------------------------------ queries

    def start(self, available_now: bool = True) -> list[StreamingQuery]:
        """Score every day once, then start one query per feed."""
        with _lock(self.folder):
            # The marker tells a finished first scoring from one that was stopped.
            marker = os.path.join(self.folder, FIRST_SCORING)
            if not path_exists(self.spark, os.path.join(marker, "_SUCCESS")):
                self.rescore(None)
                self.spark.range(1).write.mode("overwrite").parquet(marker)
        f = self.folder
        queries = []
        for name, (feed, sums) in self.feeds.items():
            log, checkpoint = (os.path.join(f, f"{name}_{part}") for part in ("log", "checkpoint"))
            q = R._start(feed, sums, log, checkpoint, f"scores_{name}", available_now, self._after(name), by_day=name != "remark")
            if available_now:
                R.run_until_caught_up([q])
            queries.append(q)
        return queries

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.scored).select(*score_columns())

