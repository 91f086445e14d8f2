"""Rollups of the booking, remark and bag feeds to the flight key.

Every rollup aggregates before it joins: the fact tables are reduced to one
row per flight key, so the later flight assembly joins tables of flight
cardinality. Distinct counts are computed in two levels (first per key and
locator or tag, then per key), which keeps both levels plain hash aggregates
with map-side partial aggregation; a key that holds a large share of the
rows is split across the first level by its locators or tags and collapsed
map-side at the second.

All rollups group on one struct column over the five key columns, so null
key parts form their own groups and the following join on the same struct
matches them, without another shuffle of the rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscope.functions import SSR_CATEGORY_CODES, has_code, has_request, is_transfer_bag, lenient_date
from turnscope.keys import FLIGHT_KEY, KEY_COL, key_struct, require_columns, unpack_key
from turnscope.operators.conform import (
    BOOKING_READINGS,
    BOOKING_ROLE_ALIASES,
    apply_fallbacks,
    conform_bookings,
    fallback_choices,
    pick_column,
    reading_totals,
)

SSR_CATEGORIES = list(SSR_CATEGORY_CODES)
SSR_COUNT_COLUMNS = ["ssr_total"] + [f"ssr_{c}" for c in SSR_CATEGORIES]
BOOKING_COUNT_COLUMNS = [
    "total_pax", "lap_child_count", "basic_economy_pax", "child_count", "stroller_users", "pnr_count",
]
BAG_COUNT_COLUMNS = ["total_bags", "transfer_bags"]


# ---------------------------------------------------------------- bookings

def booking_leg_sums(conformed: DataFrame) -> DataFrame:
    """Per flight key and booking locator: sums of every reading, row and dated-row counts.

    This is the first level of the booking rollup, and the grain that the
    streaming rollup keeps in its state.
    """
    return conformed.groupBy(key_struct().alias(KEY_COL), F.col("record_locator")).agg(
        *[F.sum(c).cast("double").alias(c) for c in BOOKING_READINGS],
        F.count(F.lit(1)).alias("rows"),
        F.count("scheduled_departure_date_local").alias("dated_rows"),
    )


def finish_booking_rollup(leg_sums: DataFrame, choices: DataFrame, has_booking_id: bool = True) -> DataFrame:
    """Second level: per flight key (struct ``_fk``), with the fallback choices applied.

    ``choices`` is the one-row table of ``fallback_choices``; every choice is
    linear in the rows, so summing chosen leg sums equals summing chosen rows.
    The grouping comes last, so that Spark knows the result to be unique by
    key and drops the whole rollup from a plan that needs none of its columns.
    """
    return _chosen_legs(leg_sums, choices).groupBy(KEY_COL).agg(*_booking_counts(has_booking_id))


def _chosen_legs(leg_sums: DataFrame, choices: DataFrame) -> DataFrame:
    return apply_fallbacks(leg_sums.crossJoin(F.broadcast(choices)))


def _booking_counts(has_booking_id: bool) -> list[Column]:
    sums = [F.sum(c).alias(c) for c in BOOKING_COUNT_COLUMNS if c != "pnr_count"]
    return [*sums, (F.count("record_locator") if has_booking_id else F.sum("dated_rows")).alias("pnr_count")]


def booking_rollup_keyed(bookings: DataFrame, fallback: DataFrame | None = None) -> DataFrame:
    """Booking rollup keyed by the struct flight key, as the flight assembly joins it.

    The whole-table totals that decide the fallbacks are one global
    aggregate over the conformed rows; it aggregates map-side, so it moves
    one row per task. ``fallback`` passes choices decided on a larger table
    (for example every booking row when only some days are rescored).
    """
    conformed = conform_bookings(bookings)
    has_id = pick_column(bookings, BOOKING_ROLE_ALIASES["booking_id"]) is not None
    choices = fallback if fallback is not None else fallback_choices(reading_totals(conformed))
    return finish_booking_rollup(booking_leg_sums(conformed), choices, has_booking_id=has_id)


def booking_rollup(bookings: DataFrame) -> DataFrame:
    """Per flight key: summed passengers, lap children, basic economy, children,
    strollers (over rows, repeats counted) and distinct non-null locators."""
    return unpack_key(booking_rollup_keyed(bookings))


# ---------------------------------------------------------------- remarks

def ssr_flags(remarks: DataFrame) -> DataFrame:
    """Per remark: any request, and six whole-word code categories (non-exclusive)."""
    require_columns(remarks, ["record_locator"], "remark table")
    text = F.col("special_service_request")
    cols = [c for c in remarks.columns if c in ("remark_id",)]
    out = remarks.select(
        *cols,
        F.col("record_locator"),
        (F.col("flight_number") if "flight_number" in remarks.columns else F.lit(None).cast("string")).alias(
            "flight_number"
        ),
        (
            lenient_date("scheduled_departure_date_local")
            if "scheduled_departure_date_local" in remarks.columns
            else F.lit(None).cast("date")
        ).alias("scheduled_departure_date_local"),
        has_request(text).alias("ssr_any"),
        *[has_code(text, codes).alias(f"ssr_{cat}") for cat, codes in SSR_CATEGORY_CODES.items()],
    )
    return out


def distinct_booking_legs(bookings: DataFrame) -> DataFrame:
    """Distinct (flight key, locator) pairs; null equals null, text exact."""
    require_columns(bookings, FLIGHT_KEY, "booking table")
    locator = pick_column(bookings, BOOKING_ROLE_ALIASES["booking_id"])
    return (
        bookings.select(
            *[
                lenient_date(c).alias(c) if c == "scheduled_departure_date_local" else F.col(c)
                for c in FLIGHT_KEY
            ],
            (F.col(locator).cast("string") if locator else F.lit(None).cast("string")).alias("record_locator"),
        )
        .distinct()
    )


def remark_join_columns(remarks: DataFrame, bookings: DataFrame) -> list[str]:
    """Locator, plus flight number and date when both tables carry them."""
    cols = ["record_locator"]
    for c in ("flight_number", "scheduled_departure_date_local"):
        if c in remarks.columns and c in bookings.columns:
            cols.append(c)
    return cols


def remark_counts(flags: DataFrame, join_cols: list[str]) -> DataFrame:
    """Remark flags summed per match key, so a leg meets at most one row."""
    return flags.groupBy(key_struct(join_cols).alias("_rk")).agg(
        F.count_if("ssr_any").alias("ssr_total"),
        *[F.count_if(f"ssr_{c}").alias(f"ssr_{c}") for c in SSR_CATEGORIES],
    )


def remark_alignment(bookings: DataFrame, remarks: DataFrame) -> DataFrame:
    """Per distinct booking leg, the number of matching remarks in total and per category.

    A remark matches every distinct leg with equal locator, flight number and
    date (null equal to null), so a remark naming only a locator counts on
    each leg of the booking, once. Legs without a match get 0.
    """
    legs = distinct_booking_legs(bookings)
    join_cols = remark_join_columns(remarks, bookings)
    counts = remark_counts(ssr_flags(remarks), join_cols)
    aligned = legs.withColumn("_rk", key_struct(join_cols)).join(counts, "_rk", "left").drop("_rk")
    return aligned.fillna(0, subset=SSR_COUNT_COLUMNS).select(
        *FLIGHT_KEY, "record_locator", *[F.col(c).cast("bigint").alias(c) for c in SSR_COUNT_COLUMNS]
    )


def booking_and_remark_rollup_keyed(
    bookings: DataFrame, remarks: DataFrame, fallback: DataFrame | None = None
) -> DataFrame:
    """Booking counts and remark counts per flight key from one pass over the bookings.

    The groups of the first booking level (flight key and locator) are the
    distinct booking legs, so the remark counts are joined onto them there
    and both rollups finish in the same per-key aggregation.
    """
    conformed = conform_bookings(bookings)
    has_id = pick_column(bookings, BOOKING_ROLE_ALIASES["booking_id"]) is not None
    choices = fallback if fallback is not None else fallback_choices(reading_totals(conformed))
    legs = booking_leg_sums(conformed)
    join_cols = remark_join_columns(remarks, bookings)
    counts = remark_counts(ssr_flags(remarks), join_cols)
    leg_key = F.struct(
        *[
            (F.col("record_locator") if c == "record_locator" else F.col(f"{KEY_COL}.{c}")).alias(c)
            for c in join_cols
        ]
    )
    aligned = legs.withColumn("_rk", leg_key).join(counts, "_rk", "left").fillna(0, subset=SSR_COUNT_COLUMNS)
    requests = [F.sum(c).cast("bigint").alias(c) for c in SSR_COUNT_COLUMNS]
    return _chosen_legs(aligned, choices).groupBy(KEY_COL).agg(*_booking_counts(has_id), *requests)


def ssr_rollup_keyed(bookings: DataFrame, remarks: DataFrame) -> DataFrame:
    aligned = remark_alignment(bookings, remarks)
    return aligned.groupBy(key_struct().alias(KEY_COL)).agg(*[F.sum(c).alias(c) for c in SSR_COUNT_COLUMNS])


def ssr_rollup(bookings: DataFrame, remarks: DataFrame) -> DataFrame:
    """Per flight key of the bookings: remark counts summed over its distinct booking legs."""
    return unpack_key(ssr_rollup_keyed(bookings, remarks))


# ---------------------------------------------------------------- bags

def bag_transfer_flags(bags: DataFrame) -> DataFrame:
    """Per bag scan: key (date parsed), tag and a 0/1 transfer flag from the bag type text."""
    require_columns(bags, FLIGHT_KEY, "bag table")
    require_columns(bags, ["bag_type"], "bag table")
    tag = (
        F.col("bag_tag_unique_number").cast("string")
        if "bag_tag_unique_number" in bags.columns
        else F.lit(None).cast("string")
    )
    scan = [F.col("scan_id")] if "scan_id" in bags.columns else []
    return bags.select(
        *scan,
        *[lenient_date(c).alias(c) if c == "scheduled_departure_date_local" else F.col(c) for c in FLIGHT_KEY],
        tag.alias("bag_tag_unique_number"),
        is_transfer_bag("bag_type").alias("is_transfer"),
    )


def bag_tag_sums(flags: DataFrame) -> DataFrame:
    """First level of the bag rollup: per flight key and tag, transfer rows and all rows."""
    return flags.groupBy(key_struct().alias(KEY_COL), F.col("bag_tag_unique_number")).agg(
        F.sum("is_transfer").cast("bigint").alias("transfer_rows"),
        F.count(F.lit(1)).alias("rows"),
    )


def finish_bag_rollup(tag_sums: DataFrame, has_tag: bool = True) -> DataFrame:
    return tag_sums.groupBy(KEY_COL).agg(
        (F.count("bag_tag_unique_number") if has_tag else F.sum("rows")).cast("bigint").alias("total_bags"),
        F.sum("transfer_rows").cast("bigint").alias("transfer_bags"),
    )


def bag_rollup_keyed(bags: DataFrame) -> DataFrame:
    has_tag = "bag_tag_unique_number" in bags.columns
    return finish_bag_rollup(bag_tag_sums(bag_transfer_flags(bags)), has_tag=has_tag)


def bag_rollup(bags: DataFrame) -> DataFrame:
    """Per flight key: distinct non-null bag tags, and transfer-flagged scan rows (rescans counted)."""
    return unpack_key(bag_rollup_keyed(bags))


def bag_rollup_approx(bags: DataFrame, size: int = 17) -> DataFrame:
    """Bag rollup with approximate distinct tags; the key set and transfer rows are exact.

    Each flight keeps one HyperLogLog sketch of ``2 ** size`` slots, which
    tasks fill before the shuffle, so no row for each tag is moved. Small
    sketches count exactly; the expected error of large ones is about 0.2%.
    """
    flags = bag_transfer_flags(bags)
    tags = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("bag_tag_unique_number", size)), F.lit(0))
    return unpack_key(
        flags.groupBy(key_struct().alias(KEY_COL)).agg(
            tags.cast("bigint").alias("total_bags"), F.sum("is_transfer").cast("bigint").alias("transfer_bags")
        )
    )
