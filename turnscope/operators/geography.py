"""Destination countries: airport lookup and the country summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscope.operators.summaries import COUNTRY, DEST, difficulty_measures, top_by_mean

# An airport list is a reference dimension (a few thousand rows worldwide);
# above this many rows it is joined by shuffle instead of broadcast.
MAX_BROADCAST_AIRPORTS = 200_000


def airport_countries(airports: DataFrame) -> DataFrame:
    """The lookup side: code and country, not de-duplicated (a repeated code repeats its flights)."""
    return airports.select(F.col("airport_iata_code").alias("_iata"), F.col(COUNTRY).cast("string").alias(COUNTRY))


def airport_lookup(scored: DataFrame, airports: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_AIRPORTS) -> DataFrame:
    """Every scored row with the country of its destination; no match or a null destination keeps one
    row with a null country.

    The airport list is broadcast after its row count is checked, so a hub
    destination with a large share of flights never lands in one join task.
    """
    lookup = airport_countries(airports)
    if lookup.count() <= max_broadcast_rows:
        lookup = F.broadcast(lookup)
    joined = scored.join(lookup, scored[DEST] == lookup["_iata"], "left")
    return joined.drop("_iata")


def country_summary(scored: DataFrame, airports: DataFrame | None) -> DataFrame:
    """Per destination country (unmatched and null countries together): flights, mean score, percent Difficult.

    Without an airport list the summary is empty.
    """
    if airports is None:
        spark = scored.sparkSession
        return spark.createDataFrame(
            [], f"{COUNTRY} string, flights bigint, avg_difficulty double, pct_difficult double"
        )
    rows = airport_lookup(scored, airports)
    return (
        rows.groupBy(COUNTRY)
        .agg(*difficulty_measures())
        .orderBy(F.col("avg_difficulty").desc_nulls_last(), F.col(COUNTRY).asc_nulls_last())
    )


def top_countries(countries: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` countries of the summary by mean score (null country included)."""
    return top_by_mean(countries, COUNTRY, n, extra=["pct_difficult"])


def top_destinations_chart(destinations: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows of the destination summary by mean score, a null destination included."""
    return top_by_mean(destinations, DEST, n)


def top_countries_chart(countries: DataFrame, n: int = 10) -> DataFrame:
    return top_by_mean(countries, COUNTRY, n)
