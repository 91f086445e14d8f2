"""How many turnarounds are in progress at once, to plan turn teams.

A turn occupies its departure station from its scheduled ground time before
the scheduled departure until that departure. Each turn is two events, one up
and one down; running sums over a station's events in time order give the
number in progress after each. ``prefix_sums_within`` spreads them over range
partitions, so the busiest station is not one task's work. A further event at
each midnight carries over the turns that are in progress then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscope.operators.ranking import prefix_sums_within
from turnscope.operators.scoring import CLASS, DIFFICULT

STATION = "scheduled_departure_station_code"
DEPARTURE = "scheduled_departure_datetime_local"
GROUND = "scheduled_ground_time_minutes"


def turns_in_progress(scored: DataFrame) -> DataFrame:
    """Per station, kind of turn and moment of change, the turns in progress from then on.

    Columns: ``station``, ``kind`` (``all`` or ``difficult``), ``at``,
    ``turns`` and ``departures``, the turns that end at that moment. Every day
    with a departure has a moment at midnight.
    """
    end, occupied = F.col(DEPARTURE), (F.col(GROUND) > 0).cast("int")
    # No turn lasts longer than the bound, which keeps absurd numbers within the range of times.
    minutes = F.greatest(F.lit(0.0), F.least(F.col(GROUND), F.lit(1e7)))
    begin = end - F.make_dt_interval(secs=(minutes * 60).cast("decimal(18,6)"))

    def event(at: Column, change: Column, departures: int) -> Column:
        return F.struct(at.alias("at"), change.alias("change"), F.lit(departures).alias("departures"))

    events = F.array(event(begin, occupied, 0), event(end, -occupied, 1), event(F.to_date(DEPARTURE).cast("timestamp_ntz"), F.lit(0), 0))
    # Both kinds have all moments, so that a turn counts on days without a change of its kind too.
    difficult = F.col(CLASS).eqNullSafe(DIFFICULT).cast("int")
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), counts.alias("counts")) for kind, counts in (("all", F.lit(1)), ("difficult", difficult))])
    rows = scored.where(end.isNotNull()).select(F.col(STATION).alias("station"), kinds.alias("kinds"), events.alias("events"))
    rows = rows.select("station", F.inline("kinds"), "events")
    changes = rows.select(F.struct("station", "kind").alias("place"), "counts", F.inline("events")).withColumn("change", F.col("change") * F.col("counts"))
    moments = changes.groupBy("place", "at").agg(F.sum("change").alias("change"), F.sum("departures").alias("departures"))
    summed = prefix_sums_within(moments, "place", [F.col("at").asc()], F.col("change"))
    return summed.select("place.station", "place.kind", "at", (F.col("_before") + F.col("change")).cast("bigint").alias("turns"), "departures")


def turn_team_demand(scored: DataFrame) -> DataFrame:
    """Per station and day with a departure: departures, most turns at once and since when, most Difficult ones at once.

    The day is that of the scheduled departure; turns count on every day that
    they overlap. ``scored`` has one row for each turn. Rows without a
    scheduled departure are left out, and turns without ground time are never
    in progress.
    """
    every = F.col("kind") == "all"
    days = turns_in_progress(scored).groupBy(F.col("station").alias(STATION), F.to_date("at").alias("day")).agg(
        F.sum(F.when(every, F.col("departures"))).alias("departures"),
        F.min(F.when(every, F.struct((-F.col("turns")).alias("fewer"), "at"))).alias("peak"),
        F.max(F.when(~every, F.col("turns"))).alias("peak_difficult_turns"),
    )
    return days.where("departures > 0").select(
        STATION,
        "day",
        "departures",
        (-F.col("peak.fewer")).alias("peak_turns"),
        F.when(F.col("peak.fewer") < 0, F.col("peak.at")).alias("peak_start"),
        "peak_difficult_turns",
    )
