"""Flight assembly and per-flight turnaround features.

``flight_assembly`` left-joins each flight leg to the booking, remark and bag
rollups on the struct flight key; every flight row survives (repeats too) and
rollup keys without a flight drop out. The rollups arrive hash-partitioned on
that key, so only the flight side is shuffled for the two joins; adaptive
execution turns a join into a broadcast when a rollup proves small at run
time.

``flight_features`` is a single projection of derived columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscope.functions import bounded_ratio, minutes_between
from turnscope.keys import FLIGHT_KEY, KEY_COL, key_struct, require_columns
from turnscope.operators.conform import clean_flights
from turnscope.operators.rollups import (
    BAG_COUNT_COLUMNS,
    BOOKING_COUNT_COLUMNS,
    SSR_CATEGORIES,
    SSR_COUNT_COLUMNS,
    bag_rollup_keyed,
    booking_and_remark_rollup_keyed,
    booking_rollup_keyed,
)

SSR_RATIO_COLUMNS = [f"{c}_ratio" for c in SSR_CATEGORIES]


def remarks_usable(bookings: DataFrame, remarks: DataFrame | None) -> bool:
    """Remarks reach flights only through a booking column named ``record_locator``
    and only when they carry request text."""
    return (
        remarks is not None
        and "record_locator" in bookings.columns
        and "special_service_request" in remarks.columns
        and "record_locator" in remarks.columns
    )


def assemble(
    clean: DataFrame,
    pnr_agg: DataFrame,
    bag_agg: DataFrame,
    ssr_agg: DataFrame | None = None,
    ssr_counts_included: bool = False,
) -> DataFrame:
    """Join cleaned flights to keyed rollups (struct ``_fk`` plus counts); missing counts become 0.

    ``ssr_agg`` is a separate remark rollup; ``ssr_counts_included`` says the
    booking rollup already carries the remark counts.
    """
    require_columns(clean, FLIGHT_KEY, "flight table")
    pnr = pnr_agg
    if ssr_agg is not None:
        pnr = pnr.join(ssr_agg, KEY_COL, "left")
    flights = clean.withColumn(KEY_COL, key_struct())
    joined = flights.join(pnr, KEY_COL, "left").join(bag_agg, KEY_COL, "left").drop(KEY_COL)
    with_ssr = ssr_agg is not None or ssr_counts_included
    counts = BOOKING_COUNT_COLUMNS + (SSR_COUNT_COLUMNS if with_ssr else []) + BAG_COUNT_COLUMNS
    return joined.fillna(0, subset=counts)


def flight_assembly(
    flights: DataFrame,
    bookings: DataFrame,
    bags: DataFrame,
    remarks: DataFrame | None = None,
    fallback: DataFrame | None = None,
) -> DataFrame:
    """One row per flight leg with its booking, remark and bag counts (0 when unmatched).

    Without a usable remarks table the ``ssr_*`` columns are absent.
    ``fallback`` optionally fixes the booking fallback choices.
    """
    clean = clean_flights(flights)
    if remarks_usable(bookings, remarks):
        both = booking_and_remark_rollup_keyed(bookings, remarks, fallback)
        return assemble(clean, both, bag_rollup_keyed(bags), ssr_counts_included=True)
    return assemble(clean, booking_rollup_keyed(bookings, fallback), bag_rollup_keyed(bags))


def _zero_if_absent(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(0.0)


def add_features(df: DataFrame) -> DataFrame:
    """Derive slack, load, transfer and special-needs ratios, SSR ratios, delays and ``day``."""
    cols = set(df.columns)
    out = {}
    if {"scheduled_ground_time_minutes", "minimum_turn_minutes"} <= cols:
        slack = F.col("scheduled_ground_time_minutes") - F.col("minimum_turn_minutes")
        out["slack_minutes"] = slack
        out["neg_slack_minutes"] = -slack
    else:
        out["neg_slack_minutes"] = F.lit(None).cast("double")
    pax = _zero_if_absent(df, "total_pax")
    out["pax_load_factor"] = bounded_ratio(pax, F.col("total_seats")) if "total_seats" in cols else F.lit(0.0)
    out["transfer_bag_ratio"] = (
        bounded_ratio(F.col("transfer_bags"), F.col("total_bags"))
        if {"transfer_bags", "total_bags"} <= cols
        else F.lit(0.0)
    )
    numer = (
        _zero_if_absent(df, "child_count")
        + _zero_if_absent(df, "lap_child_count")
        + _zero_if_absent(df, "stroller_users")
        + _zero_if_absent(df, "ssr_total")
    ).cast("double")
    out["special_needs_numer"] = numer
    out["special_needs_ratio"] = bounded_ratio(numer, pax)
    for cat, ratio in zip(SSR_CATEGORIES, SSR_RATIO_COLUMNS):
        raw = f"ssr_{cat}"
        out[ratio] = bounded_ratio(F.col(raw), pax) if raw in cols else F.lit(0.0)
    if {"scheduled_departure_datetime_local", "actual_departure_datetime_local"} <= cols:
        out["departure_delay_minutes"] = minutes_between(
            "scheduled_departure_datetime_local", "actual_departure_datetime_local"
        )
    if {"scheduled_arrival_datetime_local", "actual_arrival_datetime_local"} <= cols:
        out["arrival_delay_minutes"] = minutes_between(
            "scheduled_arrival_datetime_local", "actual_arrival_datetime_local"
        )
    if "scheduled_departure_date_local" in cols:
        out["day"] = F.col("scheduled_departure_date_local")
    else:
        out["day"] = F.to_date("scheduled_departure_datetime_local")
    return df.withColumns(out)


def flight_features(
    flights: DataFrame,
    bookings: DataFrame,
    bags: DataFrame,
    remarks: DataFrame | None = None,
    fallback: DataFrame | None = None,
) -> DataFrame:
    """The feature table: assembled flights plus derived turnaround features."""
    return add_features(flight_assembly(flights, bookings, bags, remarks, fallback))
