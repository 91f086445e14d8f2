"""The flight key and helpers for matching on it null-safely.

A flight leg is identified by five columns. Rows from different feeds are
matched on all five, and a null part matches a null part (a flight with an
unknown arrival station still meets its bookings). Grouping and joining on a
single struct column gives exactly that equality, and because the aggregate
and the join use the same expression, a rollup that was just shuffled on the
key is not shuffled again for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLIGHT_KEY: tuple[str, ...] = (
    "company_id",
    "flight_number",
    "scheduled_departure_date_local",
    "scheduled_departure_station_code",
    "scheduled_arrival_station_code",
)

KEY_COL = "_fk"


def key_struct(cols: tuple[str, ...] | list[str] = FLIGHT_KEY) -> Column:
    """One struct column over ``cols``; struct equality treats null fields as equal."""
    return F.struct(*[F.col(c) for c in cols])


def with_key(df: DataFrame, cols: tuple[str, ...] | list[str] = FLIGHT_KEY, name: str = KEY_COL) -> DataFrame:
    return df.withColumn(name, key_struct(cols))


def unpack_key(df: DataFrame, cols: tuple[str, ...] | list[str] = FLIGHT_KEY, name: str = KEY_COL) -> DataFrame:
    """Replace the struct key by its fields, placed first."""
    rest = [c for c in df.columns if c != name and c not in cols]
    return df.select(*[F.col(f"{name}.{c}").alias(c) for c in cols], *rest)


def require_columns(df: DataFrame, cols, what: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"{what} is missing required columns: {missing}")


def key_order(cols: tuple[str, ...] | list[str] = FLIGHT_KEY) -> list[Column]:
    """Ascending flight-key order, nulls last, used to break ties."""
    return [F.col(c).asc_nulls_last() for c in cols]
