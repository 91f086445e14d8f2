"""Ready-made queries over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables
(``flight_legs``, ``booking_legs``, ``ssr_remarks``, ``bag_tags``,
``airports``) and returns the DataFrame of one result, with the columns a
reader of that result expects. Jobs that write outputs put them in a fresh
run folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import os
from collections import OrderedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.keys import FLIGHT_KEY
from turnscope.operators import charts, conform, geography, quality, regression, rollups, summaries
from turnscope.operators.assembly import SSR_RATIO_COLUMNS, flight_assembly
from turnscope.operators.scoring import (
    CLASS,
    DAY,
    DEFAULT_WEIGHTS,
    RANK,
    SCORE,
    daily_classes,
    daily_classes_approx,
    daily_difficulty,
    daily_rank,
    daily_top,
    percentile_ranks,
    score_columns,
    weighted_score,
)
from turnscope.plans.explanation import headline_summary, run_explanation
from turnscope.plans.scoring import ScoringSettings, eda_summary, feature_table, run_scoring, scored_table
from turnscope.plans.workspace import new_run_folder, written
from turnscope.sources import sinks
from turnscope.sources.tables import FlightInputs, load_inputs

FEATURE_COLUMNS = [
    *FLIGHT_KEY, DAY, "slack_minutes", "neg_slack_minutes", "pax_load_factor", "transfer_bag_ratio",
    "special_needs_numer", "special_needs_ratio", *SSR_RATIO_COLUMNS,
    "departure_delay_minutes", "arrival_delay_minutes",
]
# Caller-chosen weights of the custom scoring example: a name that is not a
# feature column (basic_econ_ratio) ranks as 0 on every row.
CUSTOM_WEIGHTS = OrderedDict(
    [("neg_slack_minutes", 0.4), ("special_needs_ratio", 0.3), ("pax_load_factor", 0.2), ("basic_econ_ratio", 0.1)]
)


def _inputs(spark: SparkSession, folder: str, remarks: bool = True) -> FlightInputs:
    return load_inputs(spark, folder, with_remarks=remarks)


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return scored_table(_inputs(spark, folder))


def _scored_once(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The scored table written once to a fresh run folder, for queries that read it more than once.

    Reading the written copy keeps every later pass a Parquet scan instead of
    a rerun of the rollups, and cuts the lineage.
    """
    path = os.path.join(new_run_folder(spark, name), "scored")
    sinks.write_parquet(_scored(spark, folder), path)
    return spark.read.parquet(path)


def _written(spark: SparkSession, df: DataFrame, name: str, order=None) -> DataFrame:
    """Write a result (Parquet and headered CSV) to a fresh run folder and return the written copy.

    ``order`` restores the result's ordering on the copy.
    """
    path = os.path.join(new_run_folder(spark, name), name)
    sinks.write_parquet(df, path)
    saved = spark.read.parquet(path)
    sinks.write_csv(saved, path + "_csv")
    return saved.orderBy(*order) if order else saved


def _by_mean(key: str):
    return [F.col("avg_difficulty").desc_nulls_last(), F.col(key).asc_nulls_last()]


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return feature_table(_inputs(spark, folder))


# ---------------------------------------------------------------- conforming

def cleaned_flights(spark: SparkSession, folder: str) -> DataFrame:
    return conform.clean_flights(_inputs(spark, folder).flights)


def conformed_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_bookings(_inputs(spark, folder).bookings)


def bookings_after_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    return conform.booking_fallbacks(_inputs(spark, folder).bookings)


def remark_flags(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.ssr_flags(_inputs(spark, folder).remarks)


def bag_flags(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.bag_transfer_flags(_inputs(spark, folder).bags)


def booking_legs_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.distinct_booking_legs(_inputs(spark, folder).bookings)


def remarks_on_legs(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return rollups.remark_alignment(i.bookings, i.remarks)


# ---------------------------------------------------------------- data quality

def repeated_flight_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_flight_keys(_inputs(spark, folder).flights)


def orphan_rollup_keys(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return quality.unmatched_rollup_keys(i.flights, i.bookings, i.bags)


def parse_quality(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return quality.input_quality_report(i.flights, i.bookings, i.bags, i.remarks)


# ---------------------------------------------------------------- rollups and features

def bookings_per_flight(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.booking_rollup(_inputs(spark, folder).bookings)


def requests_per_flight(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return rollups.ssr_rollup(i.bookings, i.remarks)


def bags_per_flight(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.bag_rollup(_inputs(spark, folder).bags)


def bags_per_flight_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.bag_rollup_approx(_inputs(spark, folder).bags)


def assembled_flights(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return flight_assembly(i.flights, i.bookings, i.bags, i.remarks)


def turnaround_features(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).select(*FEATURE_COLUMNS)


def threshold_predicates(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.threshold_flags(_features(spark, folder))


# ---------------------------------------------------------------- daily scoring

def _ranked(spark: SparkSession, folder: str) -> DataFrame:
    return percentile_ranks(written(_features(spark, folder), "features"), list(DEFAULT_WEIGHTS))


def feature_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked(spark, folder).select(*FLIGHT_KEY, DAY, *[f"{f}_pr" for f in DEFAULT_WEIGHTS])


def difficulty_scores(spark: SparkSession, folder: str) -> DataFrame:
    return weighted_score(_ranked(spark, folder), DEFAULT_WEIGHTS).select(*FLIGHT_KEY, DAY, SCORE)


def _weighted(spark: SparkSession, folder: str) -> DataFrame:
    return written(weighted_score(_ranked(spark, folder), DEFAULT_WEIGHTS), "weighted")


def ranks_within_day(spark: SparkSession, folder: str) -> DataFrame:
    return daily_rank(_weighted(spark, folder)).select(*FLIGHT_KEY, DAY, SCORE, RANK)


def classes_within_day(spark: SparkSession, folder: str) -> DataFrame:
    return daily_classes(_weighted(spark, folder)).select(*FLIGHT_KEY, DAY, SCORE, CLASS)


def classes_within_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    return daily_classes_approx(_weighted(spark, folder)).select(*FLIGHT_KEY, DAY, SCORE, CLASS)


def scores_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: every flight's feature ranks, score, daily rank and class.

    The full scored table (with every feature column) is persisted for
    later jobs; the score columns of the persisted copy are returned.
    """
    path = os.path.join(new_run_folder(spark, "daily_scores"), "scored")
    sinks.write_parquet(_scored(spark, folder), path)
    return spark.read.parquet(path).select(*score_columns())


def hardest_per_day(spark: SparkSession, folder: str) -> DataFrame:
    top = daily_top(_scored(spark, folder), 15)
    cols = [*FLIGHT_KEY, DAY, SCORE, RANK, CLASS]
    out = new_run_folder(spark, "daily_top")
    sinks.write_csv(top.select(*cols), out)
    return sinks.read_csv_export(
        spark, out, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in top.select(*cols).schema.fields)
    )


def class_mix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.daily_class_mix(_scored(spark, folder))


def delays_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.score_validation_by_class(_scored(spark, folder))


def scores_with_custom_weights(spark: SparkSession, folder: str) -> DataFrame:
    scored = daily_difficulty(written(_features(spark, folder), "features"), CUSTOM_WEIGHTS)
    return scored.select(*score_columns(CUSTOM_WEIGHTS))


def scores_without_remark_table(spark: SparkSession, folder: str) -> DataFrame:
    return scored_table(_inputs(spark, folder, remarks=False)).select(*score_columns())


def scored_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the scored table as CSV and return it read back with the scored types."""
    scored = _scored(spark, folder)
    out = new_run_folder(spark, "scored_csv")
    sinks.write_csv(scored, out)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in scored.schema.fields)
    return sinks.read_csv_export(spark, out, schema).select(*score_columns())


# ---------------------------------------------------------------- exploratory metrics

def departure_delay_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.delay_metrics(_features(spark, folder))


def tight_turn_share(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.tight_turns(_features(spark, folder))


def transfer_ratio_mean(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.mean_transfer_ratio(assembled_flights(spark, folder))


def load_factor_mean(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.mean_load_factor(_features(spark, folder))


def request_ratio_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.ratio_profile(_features(spark, folder))


def request_ratio_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.ratio_profile(_features(spark, folder), exact=False)


def transfer_delay_gap(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.transfer_cohort_gap(_features(spark, folder))


def request_delay_gap(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.ssr_cohort_gap(_features(spark, folder))


def departure_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return charts.delay_histogram(_features(spark, folder))


def ground_slack_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return charts.slack_histogram(conform.clean_flights(_inputs(spark, folder).flights))


def load_and_delay_points(spark: SparkSession, folder: str) -> DataFrame:
    return charts.load_delay_pairs(_features(spark, folder))


def transfer_and_score_points(spark: SparkSession, folder: str) -> DataFrame:
    return charts.transfer_score_pairs(_scored(spark, folder))


def load_delay_regression_slope(spark: SparkSession, folder: str) -> DataFrame:
    return regression.load_delay_slope(_features(spark, folder))


def delay_on_needs_and_load(spark: SparkSession, folder: str) -> DataFrame:
    return regression.delay_regression(_features(spark, folder))


def exploratory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary record, written as one JSON object and returned as read back."""
    rec = eda_summary(_scored_once(spark, folder, "eda_summary"))
    out = new_run_folder(spark, "eda_summary")
    sinks.write_json_record(rec, out)
    return spark.read.schema(rec.schema).json(out)


# ---------------------------------------------------------------- explanation

def destination_table(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, summaries.destination_summary(_scored(spark, folder)), "station_summary",
                    _by_mean(summaries.DEST))


def origin_table(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.origin_summary(_scored(spark, folder))


def hour_table(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.difficulty_by_hour(_scored(spark, folder))


def destination_day_table(spark: SparkSession, folder: str) -> DataFrame:
    order = [F.col(DAY).asc_nulls_last(), *_by_mean(summaries.DEST)]
    return _written(spark, summaries.destination_daily(_scored(spark, folder)), "station_daily_summary", order)


def flights_with_country(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    scored = scored_table(i)
    return geography.airport_lookup(scored, i.airports).select(
        *FLIGHT_KEY, DAY, SCORE, CLASS, summaries.COUNTRY
    )


def country_table(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return _written(spark, geography.country_summary(scored_table(i), i.airports), "country_summary",
                    _by_mean(summaries.COUNTRY))


def hardest_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_destinations(_scored(spark, folder), 5)


def hardest_countries(spark: SparkSession, folder: str) -> DataFrame:
    return geography.top_countries(country_table(spark, folder), 5)


def flights_to_hardest_destinations(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored_once(spark, folder, "hardest_destination_flights")
    top = summaries.top_destinations(scored, 5).select(summaries.DEST)
    return scored.join(F.broadcast(top), summaries.DEST, "left_semi").select(*FLIGHT_KEY, DAY, SCORE, CLASS)


def feature_zscores(spark: SparkSession, folder: str) -> DataFrame:
    return regression.standardized_features(_scored_once(spark, folder, "standardized_features"))


def drivers_overall(spark: SparkSession, folder: str) -> DataFrame:
    order = [F.col("coef").desc_nulls_last(), F.col("feature")]
    return _written(spark, regression.overall_drivers(_scored(spark, folder)), "driver_coefficients", order)


def drivers_per_destination(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored_once(spark, folder, "destination_drivers")
    drivers = regression.destination_drivers(scored, summaries.top_destinations(scored, 5), min_flights=3)
    order = [F.col("destination"), F.col("coef").desc_nulls_last(), F.col("feature")]
    return _written(spark, drivers, "destination_driver_coeffs", order)


def strongest_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return regression.top_drivers(drivers_per_destination(spark, folder), 3)


def destination_chart(spark: SparkSession, folder: str) -> DataFrame:
    return geography.top_destinations_chart(destination_table(spark, folder), 10)


def country_chart(spark: SparkSession, folder: str) -> DataFrame:
    return geography.top_countries_chart(country_table(spark, folder), 10)


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    from turnscope.operators.insights import insight_rows

    i = _inputs(spark, folder)
    scored = _scored_once(spark, folder, "insight_rows")
    dests = summaries.destination_summary(scored)
    drivers = regression.overall_drivers(scored)
    per_dest = regression.destination_drivers(scored, summaries.top_destinations(scored, 5), min_flights=3)
    countries = geography.country_summary(scored, i.airports) if i.airports is not None else None
    rows = insight_rows(dests, drivers, regression.top_drivers(per_dest), countries)
    return _written(spark, rows, "insight_rows", [F.col("section"), F.col("position")])


# ---------------------------------------------------------------- whole jobs

def scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "scoring")
    return run_scoring(spark, _inputs(spark, folder), out)


def explanation_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "explanation")
    i = _inputs(spark, folder)
    run_scoring(spark, i, out)
    scored = spark.read.parquet(os.path.join(out, "scored"))
    return run_explanation(spark, scored, i.airports, os.path.join(out, "explained"))


def headline_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "headline")
    run_scoring(spark, _inputs(spark, folder), out)
    return headline_summary(spark.read.parquet(os.path.join(out, "scored")))
