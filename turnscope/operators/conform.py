"""Conforming the raw feeds to typed columns.

* ``clean_flights``     typed flight legs (dates, wall-clock times, numbers, hour)
* ``conform_bookings``  booking rows mapped to roles by column-name aliases
* ``booking_fallbacks`` booking counts after the whole-table fallback rules

No operator here shuffles; each is a projection over the scan, so Catalyst
prunes the columns it does not need and keeps it in one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscope.functions import flag01, lenient_date, lenient_number, lenient_timestamp, parsed_number
from turnscope.keys import FLIGHT_KEY, require_columns

FLIGHT_TIMES = (
    "scheduled_departure_datetime_local",
    "scheduled_arrival_datetime_local",
    "actual_departure_datetime_local",
    "actual_arrival_datetime_local",
)
FLIGHT_NUMBERS = (
    "total_seats",
    "scheduled_ground_time_minutes",
    "actual_ground_time_minutes",
    "minimum_turn_minutes",
)

# Booking roles and the column names accepted for each, in priority order.
BOOKING_ROLE_ALIASES: dict[str, list[str]] = {
    "passengers": ["total_pax", "pax", "passenger_count", "pnr_pax_count", "pax_count"],
    "lap_children": ["lap_child_count", "lap_infant_count", "lap_infants", "lap_infant"],
    "basic_count": ["basic_economy_pax", "basic_economy_count", "basic_econ_pax"],
    "basic_flag": ["is_basic_economy", "basic_economy_flag", "is_basic_econ"],
    "child": ["is_child", "child_flag", "is_child_flag", "child_indicator"],
    "stroller": ["is_stroller_user", "stroller", "stroller_flag", "stroller_indicator"],
    "booking_id": ["record_locator", "pnr_id", "pnr_number", "pnr"],
}

# The conformed readings of each booking row.
BOOKING_READINGS = (
    "pax", "lap_children", "basic_count", "basic_flag",
    "child_num", "child_flag", "stroller_num", "stroller_flag",
)


def pick_column(df: DataFrame, names: list[str]) -> str | None:
    """The first of ``names`` that is a column of ``df``."""
    for n in names:
        if n in df.columns:
            return n
    return None


def clean_flights(flights: DataFrame) -> DataFrame:
    """Typed flight legs; one row per input row, nothing dropped.

    The key date becomes a date, the four local times zone-less timestamps,
    the four numbers lenient doubles (junk is 0), and ``sched_dep_hour`` the
    hour of the scheduled departure. Absent optional columns are skipped;
    key columns pass through unchanged.
    """
    types = dict(flights.dtypes)
    out: dict[str, Column] = {}
    if "scheduled_departure_date_local" in types:
        out["scheduled_departure_date_local"] = lenient_date("scheduled_departure_date_local")
    for c in FLIGHT_TIMES:
        if c in types:
            out[c] = lenient_timestamp(c, flights.schema[c].dataType)
    for c in FLIGHT_NUMBERS:
        if c in types:
            out[c] = lenient_number(F.col(c), dtype=flights.schema[c].dataType)
    df = flights.withColumns(out)
    if "scheduled_departure_datetime_local" in types:
        df = df.withColumn("sched_dep_hour", F.hour("scheduled_departure_datetime_local"))
    keep = [c for c in FLIGHT_KEY if c in df.columns]
    keep += [c for c in FLIGHT_TIMES + FLIGHT_NUMBERS if c in df.columns]
    keep += [c for c in df.columns if c not in keep]
    return df.select(*keep)


def _number_of(df: DataFrame, name: str | None) -> Column:
    if name is None:
        return F.lit(0.0)
    return lenient_number(F.col(name), dtype=df.schema[name].dataType)


def _flag_of(name: str | None) -> Column:
    if name is None:
        return F.lit(0)
    return flag01(F.col(name))


def conform_bookings(bookings: DataFrame) -> DataFrame:
    """Booking rows with each role read by its first present alias.

    A missing flight-key column is an error. Absent roles read as 0. Counts
    are lenient numbers; flags are 1 for Y/YES/T/TRUE/1 after stripping and
    upper-casing, else 0.
    """
    require_columns(bookings, FLIGHT_KEY, "booking table")
    pick = {role: pick_column(bookings, names) for role, names in BOOKING_ROLE_ALIASES.items()}
    booking_id = pick["booking_id"]
    return bookings.select(
        (F.col(booking_id).cast("string") if booking_id else F.lit(None).cast("string")).alias("record_locator"),
        F.col("company_id"),
        F.col("flight_number"),
        lenient_date("scheduled_departure_date_local").alias("scheduled_departure_date_local"),
        F.col("scheduled_departure_station_code"),
        F.col("scheduled_arrival_station_code"),
        _number_of(bookings, pick["passengers"]).alias("pax"),
        _number_of(bookings, pick["lap_children"]).alias("lap_children"),
        _number_of(bookings, pick["basic_count"]).alias("basic_count"),
        _flag_of(pick["basic_flag"]).alias("basic_flag"),
        _number_of(bookings, pick["child"]).alias("child_num"),
        _flag_of(pick["child"]).alias("child_flag"),
        _number_of(bookings, pick["stroller"]).alias("stroller_num"),
        _flag_of(pick["stroller"]).alias("stroller_flag"),
    )


def reading_totals(conformed: DataFrame) -> DataFrame:
    """One row: whole-table sums of the numeric readings that decide the fallbacks."""
    return conformed.agg(
        F.sum("pax").alias("sum_pax"),
        F.sum("basic_count").alias("sum_basic"),
        F.sum("child_num").alias("sum_child"),
        F.sum("stroller_num").alias("sum_stroller"),
    )


def fallback_choices(totals: DataFrame) -> DataFrame:
    """Which reading each count uses, from the whole-table totals (one row)."""
    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0)) == 0

    return totals.select(
        zero("sum_pax").alias("pax_fallback"),
        zero("sum_basic").alias("basic_fallback"),
        zero("sum_child").alias("child_fallback"),
        zero("sum_stroller").alias("stroller_fallback"),
    )


def apply_fallbacks(df: DataFrame, prefix: str = "") -> DataFrame:
    """Choose the reading of each count given the ``*_fallback`` columns.

    Works on rows (``prefix=''``) or on per-key sums of the readings, since
    every choice is linear: a sum of chosen readings is the chosen sum.
    """
    p = prefix
    return df.withColumns(
        {
            "total_pax": F.when(F.col("pax_fallback"), F.col(f"{p}rows").cast("double")).otherwise(F.col(f"{p}pax")),
            "lap_child_count": F.col(f"{p}lap_children").cast("double"),
            "basic_economy_pax": F.when(F.col("basic_fallback"), F.col(f"{p}basic_flag").cast("double")).otherwise(
                F.col(f"{p}basic_count")
            ),
            "child_count": F.when(F.col("child_fallback"), F.col(f"{p}child_flag").cast("double")).otherwise(
                F.col(f"{p}child_num")
            ),
            "stroller_users": F.when(F.col("stroller_fallback"), F.col(f"{p}stroller_flag").cast("double")).otherwise(
                F.col(f"{p}stroller_num")
            ),
        }
    )


def booking_fallbacks(bookings: DataFrame) -> DataFrame:
    """Per booking row, the counts after the whole-table fallback rules.

    A count whose numeric reading sums to 0 over every booking row falls back
    to its flag (passengers fall back to 1 per row). The totals are one
    global aggregate joined back as a single broadcast row.
    """
    conformed = conform_bookings(bookings)
    choices = fallback_choices(reading_totals(conformed))
    rows = conformed.withColumn("rows", F.lit(1))
    chosen = apply_fallbacks(rows.crossJoin(F.broadcast(choices)))
    return chosen.select(
        "record_locator", *FLIGHT_KEY,
        "total_pax", "lap_child_count", "basic_economy_pax", "child_count", "stroller_users",
    )
