"""The explanation and headline jobs, both starting from the persisted scored table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.operators.geography import country_summary, top_countries_chart, top_destinations_chart
from turnscope.operators.insights import insight_rows
from turnscope.operators.regression import destination_drivers, overall_drivers, top_drivers
from turnscope.operators.summaries import (
    destination_daily,
    destination_summary,
    is_high_ssr,
    is_high_transfer,
    is_tight_turn,
    top_destinations,
)
from turnscope.operators.scoring import DEFAULT_WEIGHTS
from turnscope.sources.sinks import write_csv, write_parquet

STATION_SUMMARY = "station_summary"
STATION_DAILY = "station_daily_summary"
DRIVERS = "driver_coefficients"
DEST_DRIVERS = "destination_driver_coeffs"
COUNTRIES = "country_summary"
TOP10_DEST = "top10_destinations"
TOP10_COUNTRIES = "top10_countries"
INSIGHTS = "insight_rows"


def _save(df: DataFrame, spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Write a summary (Parquet and CSV) and continue from the written copy."""
    path = os.path.join(out_dir, name)
    write_parquet(df, path)
    saved = spark.read.parquet(path)
    write_csv(saved, path + "_csv")
    return saved


def run_explanation(
    spark: SparkSession,
    scored: DataFrame,
    airports: DataFrame | None,
    out_dir: str,
    top_n: int = 5,
    min_flights: int = 3,
    weights: dict | None = None,
) -> DataFrame:
    """Destination, daily, country and driver summaries plus the insight rows, all from this run.

    ``weights`` are those that the scores were made with; drivers are
    estimated for exactly their features.
    """
    features = list(DEFAULT_WEIGHTS if weights is None else weights)
    dests = _save(destination_summary(scored), spark, out_dir, STATION_SUMMARY)
    _save(destination_daily(scored), spark, out_dir, STATION_DAILY)
    drivers = _save(overall_drivers(scored, features), spark, out_dir, DRIVERS)
    per_dest = _save(destination_drivers(scored, top_destinations(scored, top_n), features, min_flights=min_flights),
                     spark, out_dir, DEST_DRIVERS)
    countries = _save(country_summary(scored, airports), spark, out_dir, COUNTRIES) if airports is not None else None
    _save(top_destinations_chart(dests, 10), spark, out_dir, TOP10_DEST)
    if countries is not None:
        _save(top_countries_chart(countries, 10), spark, out_dir, TOP10_COUNTRIES)
    rows = insight_rows(dests, drivers, top_drivers(per_dest), countries)
    return _save(rows, spark, out_dir, INSIGHTS)


def headline_summary(scored: DataFrame, top_n: int = 5) -> DataFrame:
    """One row: tight-turn share, transfer and request delay gaps, mean load, top destinations."""
    cols = set(scored.columns)
    d = F.col("departure_delay_minutes")
    n = F.count(F.lit(1))
    aggs = []
    if {"scheduled_ground_time_minutes", "minimum_turn_minutes"} <= cols:
        aggs.append((F.lit(100.0) * F.try_divide(F.count_if(is_tight_turn(10.0)).cast("double"), n)).alias("pct_tight_turn"))
    else:
        aggs.append(F.lit(None).cast("double").alias("pct_tight_turn"))
    for name, high in (("transfer_gap_minutes", is_high_transfer(0.3) if "transfer_bag_ratio" in cols else None),
                       ("ssr_gap_minutes", is_high_ssr(10) if "ssr_total" in cols else None)):
        if high is None or "departure_delay_minutes" not in cols:
            aggs.append(F.lit(None).cast("double").alias(name))
        else:
            h = F.coalesce(high, F.lit(False))
            aggs.append((F.avg(F.when(h, d)) - F.avg(F.when(~h, d))).alias(name))
    aggs.append(F.avg("pax_load_factor").alias("avg_load_factor") if "pax_load_factor" in cols
                else F.lit(None).cast("double").alias("avg_load_factor"))
    metrics = scored.agg(*aggs)
    top = top_destinations(scored, top_n).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", "scheduled_arrival_station_code"))),
            lambda s: s["scheduled_arrival_station_code"],
        ).alias("top_destinations")
    )
    return metrics.crossJoin(top)
