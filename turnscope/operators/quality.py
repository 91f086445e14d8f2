"""Data-quality checks on the raw feeds.

These surface input problems that silently change results downstream:
repeated flight keys (which repeat flights everywhere), rollup keys that
match no flight (whose rows the assembly drops) and unparseable values in
the columns the scoring job parses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscope.functions import lenient_date, lenient_timestamp, parsed_number
from turnscope.keys import FLIGHT_KEY, KEY_COL, require_columns, unpack_key
from turnscope.operators.conform import FLIGHT_NUMBERS, FLIGHT_TIMES


def parsed_key() -> Column:
    """The struct flight key with the key date parsed."""
    return F.struct(
        *[
            (lenient_date(c) if c == "scheduled_departure_date_local" else F.col(c)).alias(c)
            for c in FLIGHT_KEY
        ]
    )


def duplicate_flight_keys(flights: DataFrame) -> DataFrame:
    """Flight keys on two or more rows, with their row count and number of distinct whole rows.

    Counted in two levels (per key and raw row, then per key), so a key with
    many copies is collapsed map-side rather than gathered in one task.
    """
    require_columns(flights, FLIGHT_KEY, "flight table")
    raw = F.struct(*[F.col(c) for c in flights.columns])
    per_row = flights.groupBy(parsed_key().alias(KEY_COL), raw.alias("_row")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_key = per_row.groupBy(KEY_COL).agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
    )
    return unpack_key(per_key.where(F.col("n_rows") >= 2))


def unmatched_keys(facts: DataFrame, flights: DataFrame, source: str) -> DataFrame:
    """Distinct flight keys of ``facts`` equal to no flight key (null equal to null), with row counts."""
    require_columns(facts, FLIGHT_KEY, source)
    require_columns(flights, FLIGHT_KEY, "flight table")
    fact_keys = facts.groupBy(parsed_key().alias(KEY_COL)).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    flight_keys = flights.select(parsed_key().alias(KEY_COL))
    missing = fact_keys.join(flight_keys, KEY_COL, "left_anti")
    return unpack_key(missing).select(F.lit(source).alias("source"), *FLIGHT_KEY, "n_rows")


def unmatched_rollup_keys(flights: DataFrame, bookings: DataFrame, bags: DataFrame) -> DataFrame:
    """Booking and bag flight keys that match no flight, per source."""
    return unmatched_keys(bookings, flights, "bookings").unionByName(unmatched_keys(bags, flights, "bags"))


def _counts(df: DataFrame, table: str, column: str, parsed: Column) -> list[Column]:
    raw = F.col(column)
    return [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_if(raw.isNull()).cast("bigint").alias("n_null"),
            F.count_if(raw.isNotNull() & parsed.isNull()).cast("bigint").alias("n_bad"),
        ).alias(f"{table}.{column}")
    ]


def table_quality(df: DataFrame, table: str, dates=(), times=(), numbers=()) -> DataFrame:
    """One row per parsed column of one table, from a single aggregate over the table."""
    aggs = []
    for c in dates:
        if c in df.columns:
            aggs += _counts(df, table, c, lenient_date(c))
    for c in times:
        if c in df.columns:
            aggs += _counts(df, table, c, lenient_timestamp(c))
    for c in numbers:
        if c in df.columns:
            aggs += _counts(df, table, c, parsed_number(F.col(c), df.schema[c].dataType))
    rec = df.agg(*aggs)
    return rec.select(F.explode(F.array(*[F.col(f"`{a}`") for a in rec.columns])).alias("r")).select("r.*")


def input_quality_report(
    flights: DataFrame,
    bookings: DataFrame,
    bags: DataFrame,
    remarks: DataFrame | None = None,
) -> DataFrame:
    """Rows, nulls and unparseable values for every column the scoring job parses."""
    date = ["scheduled_departure_date_local"]
    parts = [
        table_quality(flights, "flight_legs", dates=date, times=FLIGHT_TIMES, numbers=FLIGHT_NUMBERS),
        table_quality(bookings, "booking_legs", dates=date, numbers=["total_pax", "lap_infant_count"]),
        table_quality(bags, "bag_tags", dates=date),
    ]
    if remarks is not None:
        parts.append(table_quality(remarks, "ssr_remarks", dates=date))
    return reduce(DataFrame.unionByName, parts)
