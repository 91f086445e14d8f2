"""The scoring job: raw feeds to the persisted scored table and its side outputs.

Stages, each ending in a written table so that later stages (and later
jobs) start from storage rather than from a long lineage:

1. clean flights, roll up bookings, remarks and bags, assemble and derive
   features; the feature table is written;
2. score every day from the written features; the scored table is written
   as Parquet (for later jobs) and exported as CSV;
3. from the written scored table: the exploratory summary record (JSON),
   the daily top list, histogram and scatter data.

Every output is overwritten, so rerunning after a stop leaves the same
content. Missing key or ``bag_type`` columns fail while the plan is built,
before anything is written.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.operators.assembly import SSR_RATIO_COLUMNS, flight_features
from turnscope.operators.charts import delay_histogram, load_delay_pairs, slack_histogram, transfer_score_pairs
from turnscope.operators.regression import delay_coefficients, delay_moments, load_delay_slope_column
from turnscope.operators.scoring import (
    DEFAULT_QUANTILES,
    DEFAULT_WEIGHTS,
    daily_difficulty,
    daily_top,
    score_columns,
)
from turnscope.operators.summaries import (
    delay_metric_columns,
    mean_transfer_ratio_column,
    profile_columns,
    profile_struct,
    tight_turn_columns,
)
from turnscope.plans.workspace import written
from turnscope.sources.sinks import write_csv, write_json_record, write_parquet
from turnscope.sources.tables import FlightInputs

FEATURES_TABLE = "features"
SCORED_TABLE = "scored"
SCORED_CSV = "difficulty_scores_csv"
EDA_JSON = "eda_summary_json"
TOP_CSV = "daily_top_csv"
DELAY_HIST = "hist_departure_delay"
SLACK_HIST = "hist_slack"
LOAD_DELAY = "scatter_load_vs_delay"
TRANSFER_SCORE = "scatter_transfer_vs_difficulty"


# Metrics of the exploratory summary; those whose inputs are absent are null.
EDA_METRICS = {
    "avg_departure_delay_minutes": "double",
    "pct_departures_late": "double",
    "n_flights_tight_turn": "bigint",
    "pct_flights_tight_turn": "double",
    "avg_transfer_bag_ratio": "double",
    "avg_load_factor": "double",
    "load_vs_delay_slope": "double",
    "delay_coeff_special_needs": "double",
    "delay_coeff_load_factor": "double",
}


@dataclass
class ScoringSettings:
    weights: dict | None = None
    quantiles: tuple = DEFAULT_QUANTILES
    late_threshold: float = 0.0
    tight_turn_margin: float = 10.0
    top_n: int = 15

    @property
    def weight_map(self):
        return DEFAULT_WEIGHTS if self.weights is None else self.weights


def feature_table(inputs: FlightInputs, fallback: DataFrame | None = None) -> DataFrame:
    return flight_features(inputs.flights, inputs.bookings, inputs.bags, inputs.remarks, fallback)


def scored_table(
    inputs: FlightInputs,
    settings: ScoringSettings | None = None,
    fallback: DataFrame | None = None,
) -> DataFrame:
    """The full scored table (features plus ranks, score and class), from a written feature table."""
    s = settings or ScoringSettings()
    return daily_difficulty(written(feature_table(inputs, fallback), FEATURES_TABLE), s.weight_map, s.quantiles)


def eda_summary(scored: DataFrame, settings: ScoringSettings | None = None) -> DataFrame:
    """The exploratory summary record: one row of metrics and per-ratio statistic structs.

    Metrics, regression moments and profiles are one aggregate, so the table is read once.
    """
    s = settings or ScoringSettings()
    cols = set(scored.columns)
    ratios = [r for r in SSR_RATIO_COLUMNS if r in cols]
    measures = [col for r in ratios for col in profile_columns(r)]
    found = {}
    if "departure_delay_minutes" in cols:
        measures += delay_metric_columns(s.late_threshold)
    if {"scheduled_ground_time_minutes", "minimum_turn_minutes"} <= cols:
        measures += tight_turn_columns(s.tight_turn_margin)
    if {"transfer_bags", "total_bags"} <= cols:
        measures.append(mean_transfer_ratio_column())
    if "pax_load_factor" in cols:
        measures.append(F.avg("pax_load_factor").alias("avg_load_factor"))
    if {"pax_load_factor", "departure_delay_minutes"} <= cols:
        measures.append(load_delay_slope_column().alias("load_vs_delay_slope"))
        if "special_needs_ratio" in cols:
            measures.append(delay_moments().alias("_moments"))
            found = {"delay_coeff_special_needs": F.col("_slopes")[0], "delay_coeff_load_factor": F.col("_slopes")[1]}
    record = scored.agg(F.count(F.lit(1)).alias("_rows"), *measures)
    if found:
        record = record.withColumn("_slopes", delay_coefficients("_moments"))
    found |= {name: F.col(name) for name in record.columns}
    metrics = [found.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in EDA_METRICS.items()]
    return record.select(*metrics, *[profile_struct(r).alias(r) for r in ratios])


def run_scoring(
    spark: SparkSession,
    inputs: FlightInputs,
    out_dir: str,
    settings: ScoringSettings | None = None,
) -> DataFrame:
    """Run the scoring job into ``out_dir`` and return the persisted scored table's score columns."""
    s = settings or ScoringSettings()
    features = feature_table(inputs)
    features_path = os.path.join(out_dir, FEATURES_TABLE)
    write_parquet(features, features_path)
    written_features = spark.read.parquet(features_path)

    scored = daily_difficulty(written_features, s.weight_map, s.quantiles)
    scored_path = os.path.join(out_dir, SCORED_TABLE)
    write_parquet(scored, scored_path)
    persisted = spark.read.parquet(scored_path)

    write_csv(persisted, os.path.join(out_dir, SCORED_CSV))
    write_json_record(eda_summary(persisted, s), os.path.join(out_dir, EDA_JSON))
    write_csv(daily_top(persisted, s.top_n), os.path.join(out_dir, TOP_CSV))
    if "departure_delay_minutes" in persisted.columns:
        write_csv(delay_histogram(persisted), os.path.join(out_dir, DELAY_HIST))
        write_csv(load_delay_pairs(persisted), os.path.join(out_dir, LOAD_DELAY))
    if {"scheduled_ground_time_minutes", "minimum_turn_minutes"} <= set(persisted.columns):
        write_csv(slack_histogram(persisted), os.path.join(out_dir, SLACK_HIST))
    write_csv(transfer_score_pairs(persisted), os.path.join(out_dir, TRANSFER_SCORE))
    return persisted.select(*score_columns(s.weight_map))
