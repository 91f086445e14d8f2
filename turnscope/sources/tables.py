"""Readers for the input tables.

The scoring job reads four feeds (flights, bookings, bags and, optionally,
special service request remarks) plus an optional airport list. Tables are
read as Parquet by default; headered CSV exports are read as all-string
columns with the usual missing-value tokens turned into nulls.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.functions.parsing import iso_text

FLIGHTS = "flight_legs"
BOOKINGS = "booking_legs"
REMARKS = "ssr_remarks"
BAGS = "bag_tags"
AIRPORTS = "airports"

# Text that CSV exports use for a missing value; these become null when a CSV
# fact table is read (the airport list keeps them, since `NA` is a country code).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "None", "NULL", "null",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


KEY_DATE = "scheduled_departure_date_local"
LOCAL_TIMES = "_datetime_local"


@dataclass(frozen=True)
class ExportFormat:
    """How a CSV export writes what all its tables share.

    ``dates`` is the pattern of the flight key's date and ``times`` that of the
    local times, for example ``MM/dd/yyyy`` and ``MM/dd/yyyy HH:mm``; without
    them the text is ISO. Text of any other shape reads as null. With
    ``numeric_flight_numbers`` a flight number of digits only loses its leading
    zeros, so that ``0007`` in one table meets ``7`` in another.
    """

    dates: str | None = None
    times: str | None = None
    numeric_flight_numbers: bool = False


@dataclass
class FlightInputs:
    """The raw tables of one scoring run. ``remarks`` and ``airports`` may be absent."""

    flights: DataFrame
    bookings: DataFrame
    bags: DataFrame
    remarks: DataFrame | None = None
    airports: DataFrame | None = None


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; a missing table is an error."""
    return spark.read.parquet(table_path(folder, name))


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table that may be absent; absence gives ``None``."""
    return _if_present(lambda: spark.read.parquet(table_path(folder, name)))


def _if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        return read()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise


def load_inputs(
    spark: SparkSession,
    folder: str,
    with_remarks: bool = True,
    with_airports: bool = True,
) -> FlightInputs:
    """The input set of a run, from one folder of Parquet tables."""
    return FlightInputs(
        flights=read_table(spark, folder, FLIGHTS),
        bookings=read_table(spark, folder, BOOKINGS),
        bags=read_table(spark, folder, BAGS),
        remarks=read_optional(spark, folder, REMARKS) if with_remarks else None,
        airports=read_optional(spark, folder, AIRPORTS) if with_airports else None,
    )


def null_missing_tokens(df: DataFrame, tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Turn missing-value tokens of every string column into null."""
    return df.select(
        *[
            F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in df.dtypes
        ]
    )


def read_csv_table(spark: SparkSession, path: str, missing_tokens: bool = True) -> DataFrame:
    """Read a headered CSV export as strings; with ``missing_tokens`` the usual tokens become null."""
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .csv(path)
    )
    return null_missing_tokens(df) if missing_tokens else df


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Airport list from CSV: header names are stripped of padding; `NA` stays a value, empty fields are null."""
    df = read_csv_table(spark, path, missing_tokens=False)
    return null_missing_tokens(df.toDF(*[c.strip() for c in df.columns]), [""])


def conform_export(df: DataFrame, export: ExportFormat) -> DataFrame:
    """Dates, times and flight numbers of one table in the form that all jobs expect."""
    changed = {}
    if export.dates and KEY_DATE in df.columns:
        changed[KEY_DATE] = iso_text(KEY_DATE, export.dates)
    if export.times:
        changed |= {c: iso_text(c, export.times) for c in df.columns if c.endswith(LOCAL_TIMES)}
    if export.numeric_flight_numbers and "flight_number" in df.columns:
        number = F.col("flight_number")
        changed["flight_number"] = F.when(number.rlike(r"\A[0-9]+\z"), F.regexp_replace(number, "^0+(?=[0-9])", "")).otherwise(number)
    return df.withColumns(changed)


def load_csv_inputs(
    spark: SparkSession,
    folder: str,
    export: ExportFormat = ExportFormat(),
    with_remarks: bool = True,
    with_airports: bool = True,
) -> FlightInputs:
    """The input set of a run from CSV exports ``<folder>/<table>.csv``, each a file or a folder of part files.

    A missing flight, booking or bag export is an error; remarks and airports
    may be absent. A file is read by one task, since quoted text may hold line
    breaks, so large exports should come as many files.
    """

    def path(name: str) -> str:
        return os.path.join(folder, f"{name}.csv")

    def feed(name: str) -> DataFrame:
        return conform_export(read_csv_table(spark, path(name)), export)

    return FlightInputs(
        flights=feed(FLIGHTS),
        bookings=feed(BOOKINGS),
        bags=feed(BAGS),
        remarks=_if_present(lambda: feed(REMARKS)) if with_remarks else None,
        airports=_if_present(lambda: read_airports_csv(spark, path(AIRPORTS))) if with_airports else None,
    )
