"""Exploratory and explanatory summaries of the feature and scored tables.

Global metrics are single aggregates (map-side partial aggregation, one row
per task into the final merge). Grouped summaries aggregate by destination,
day or country with partial aggregation, so a hub destination that holds a
large share of flights is pre-aggregated on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnscope.keys import FLIGHT_KEY
from turnscope.operators.assembly import SSR_RATIO_COLUMNS
from turnscope.operators.scoring import CLASS, DAY, DEFAULT_WEIGHTS, DIFFICULT, SCORE

DEST = "scheduled_arrival_station_code"
COUNTRY = "iso_country_code"

LATE_THRESHOLD = 0.0
TIGHT_TURN_MARGIN = 10.0
HIGH_TRANSFER = 0.3
HIGH_SSR = 10

PROFILE_STATS = ("count", "mean", "std", "min", "max", "p50", "p90")
PROFILE_TYPE = "struct<count:bigint,mean:double,std:double,min:double,max:double,p50:double,p90:double>"


def _pct(numer: Column, denom: Column) -> Column:
    return F.lit(100.0) * F.try_divide(numer.cast("double"), denom.cast("double"))


# ---------------------------------------------------------------- predicates

def is_late(late: float = LATE_THRESHOLD) -> Column:
    return F.col("departure_delay_minutes") > F.lit(float(late))


def is_tight_turn(margin: float = TIGHT_TURN_MARGIN) -> Column:
    return F.col("scheduled_ground_time_minutes") <= F.col("minimum_turn_minutes") + F.lit(float(margin))


def is_high_transfer(threshold: float = HIGH_TRANSFER) -> Column:
    return F.col("transfer_bag_ratio") > F.lit(float(threshold))


def is_high_ssr(threshold: float = HIGH_SSR) -> Column:
    return F.col("ssr_total") > F.lit(threshold)


def threshold_flags(
    features: DataFrame,
    late: float = LATE_THRESHOLD,
    margin: float = TIGHT_TURN_MARGIN,
    transfer: float = HIGH_TRANSFER,
    ssr: float = HIGH_SSR,
) -> DataFrame:
    """Per flight: late departure, tight turn, high transfer share and many service requests."""
    high_ssr = is_high_ssr(ssr) if "ssr_total" in features.columns else F.lit(None).cast("boolean")
    return features.select(
        *FLIGHT_KEY,
        DAY,
        is_late(late).alias("is_late"),
        is_tight_turn(margin).alias("is_tight_turn"),
        is_high_transfer(transfer).alias("is_high_transfer"),
        high_ssr.alias("is_high_ssr"),
    )


# ---------------------------------------------------------------- global metrics

def delay_metric_columns(late: float = LATE_THRESHOLD) -> list[Column]:
    d = F.col("departure_delay_minutes")
    return [
        F.avg(d).alias("avg_departure_delay_minutes"),
        (F.lit(100.0) * F.avg((d > F.lit(float(late))).cast("double"))).alias("pct_departures_late"),
    ]


def delay_metrics(features: DataFrame, late: float = LATE_THRESHOLD) -> DataFrame:
    """Mean departure delay and percent late over rows with a delay; both null without any."""
    return features.agg(*delay_metric_columns(late))


def tight_turn_columns(margin: float = TIGHT_TURN_MARGIN) -> list[Column]:
    n = F.count_if(is_tight_turn(margin))
    return [n.cast("bigint").alias("n_flights_tight_turn"), _pct(n, F.count(F.lit(1))).alias("pct_flights_tight_turn")]


def tight_turns(features: DataFrame, margin: float = TIGHT_TURN_MARGIN) -> DataFrame:
    """Count and percent of flights whose scheduled ground time is within ``margin`` of the minimum turn."""
    return features.agg(*tight_turn_columns(margin))


def mean_transfer_ratio_column() -> Column:
    t, b = F.col("transfer_bags"), F.col("total_bags")
    return F.avg(F.when(b > 0, t / b)).alias("avg_transfer_bag_ratio")


def mean_transfer_ratio(assembled: DataFrame) -> DataFrame:
    """Mean unclipped transfer share over flights with bags (rescans can push it above 1)."""
    return assembled.agg(mean_transfer_ratio_column())


def mean_load_factor(features: DataFrame) -> DataFrame:
    """Mean load factor over all flights, zeros included."""
    return features.agg(F.avg("pax_load_factor").alias("avg_load_factor"))


def profile_columns(c: str, exact: bool = True, accuracy: int = 10000) -> list[Column]:
    x = F.col(c).cast("double")
    if exact:
        qs = F.percentile(x, F.array(F.lit(0.5), F.lit(0.9)))
    else:
        qs = F.percentile_approx(x, [0.5, 0.9], accuracy)
    return [
        F.count(x).alias(f"{c}__count"),
        F.avg(x).alias(f"{c}__mean"),
        F.stddev_samp(x).alias(f"{c}__std"),
        F.min(x).alias(f"{c}__min"),
        F.max(x).alias(f"{c}__max"),
        qs.alias(f"{c}__q"),
    ]


def profile_struct(c: str) -> Column:
    q = F.col(f"{c}__q")
    return F.struct(
        F.col(f"{c}__count").cast("bigint").alias("count"),
        F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__std").alias("std"),
        F.col(f"{c}__min").alias("min"),
        F.col(f"{c}__max").alias("max"),
        q[0].cast("double").alias("p50"),
        q[1].cast("double").alias("p90"),
    )


def ratio_profile_record(features: DataFrame, ratios=SSR_RATIO_COLUMNS, exact: bool = True) -> DataFrame:
    """One row, one struct of statistics per ratio column."""
    present = [r for r in ratios if r in features.columns]
    aggs = [col for r in present for col in profile_columns(r, exact)]
    return features.agg(*aggs).select(*[profile_struct(r).alias(r) for r in present])


def ratio_profile(features: DataFrame, ratios=SSR_RATIO_COLUMNS, exact: bool = True) -> DataFrame:
    """Per ratio: count, mean, sample std, min, max and the 0.5 and 0.9 quantiles of its non-null values.

    One global aggregate computes every ratio; exact quantiles keep a map of
    distinct values per ratio (ratios of small counts have few), and the
    approximate form keeps a fixed-size sketch instead.
    """
    rec = ratio_profile_record(features, ratios, exact)
    present = [r for r in ratios if r in features.columns]
    rows = F.explode(F.array(*[F.struct(F.lit(r).alias("ratio"), F.col(r).alias("s")) for r in present]))
    return rec.select(rows.alias("r")).select(
        F.col("r.ratio").alias("ratio"), *[F.col(f"r.s.{k}").alias(k) for k in PROFILE_STATS]
    )


def cohort_gap(features: DataFrame, high: Column) -> DataFrame:
    """Rows per cohort and the mean departure delay of the high cohort minus the rest's."""
    h = F.coalesce(high, F.lit(False))
    d = F.col("departure_delay_minutes")
    return features.agg(
        F.count_if(h).cast("bigint").alias("n_high"),
        F.count_if(~h).cast("bigint").alias("n_other"),
        (F.avg(F.when(h, d)) - F.avg(F.when(~h, d))).alias("gap_minutes"),
    )


def transfer_cohort_gap(features: DataFrame, threshold: float = HIGH_TRANSFER) -> DataFrame:
    return cohort_gap(features, is_high_transfer(threshold))


def ssr_cohort_gap(features: DataFrame, threshold: float = HIGH_SSR) -> DataFrame:
    high = is_high_ssr(threshold) if "ssr_total" in features.columns else F.lit(False)
    return cohort_gap(features, high)


# ---------------------------------------------------------------- grouped summaries

def difficulty_measures() -> list[Column]:
    n = F.count(F.lit(1))
    return [
        n.alias("flights"),
        F.avg(SCORE).alias("avg_difficulty"),
        _pct(F.count_if(F.col(CLASS) == DIFFICULT), n).alias("pct_difficult"),
    ]


def destination_summary(scored: DataFrame) -> DataFrame:
    """Per destination (null as its own group): flights, mean score, percent Difficult, mean features."""
    return (
        scored.groupBy(DEST)
        .agg(
            *difficulty_measures(),
            F.avg("neg_slack_minutes").alias("avg_neg_slack"),
            F.avg("transfer_bag_ratio").alias("avg_transfer_bag_ratio"),
            F.avg("special_needs_ratio").alias("avg_special_needs_ratio"),
            F.avg("pax_load_factor").alias("avg_pax_load_factor"),
        )
        .orderBy(F.col("avg_difficulty").desc_nulls_last(), F.col(DEST).asc_nulls_last())
    )


def origin_summary(scored: DataFrame) -> DataFrame:
    """Per departure station: flights, mean score, percent Difficult and mean key features."""
    origin = "scheduled_departure_station_code"
    return (
        scored.groupBy(origin)
        .agg(
            *difficulty_measures(),
            F.avg("neg_slack_minutes").alias("avg_neg_slack"),
            F.avg("transfer_bag_ratio").alias("avg_transfer_bag_ratio"),
            F.avg("special_needs_ratio").alias("avg_special_needs_ratio"),
            F.avg("pax_load_factor").alias("avg_pax_load_factor"),
        )
        .orderBy(F.col("avg_difficulty").desc_nulls_last(), F.col(origin).asc_nulls_last())
    )


def difficulty_by_hour(scored: DataFrame) -> DataFrame:
    """Per scheduled departure hour (null hour as its own group): flights, mean score, percent Difficult."""
    return scored.groupBy("sched_dep_hour").agg(*difficulty_measures()).orderBy(F.col("sched_dep_hour").asc_nulls_last())


def destination_daily(scored: DataFrame) -> DataFrame:
    """Per day and destination: flights, mean score and percent Difficult."""
    return (
        scored.groupBy(DAY, DEST)
        .agg(*difficulty_measures())
        .orderBy(F.col(DAY).asc_nulls_last(), F.col("avg_difficulty").desc_nulls_last(), F.col(DEST).asc_nulls_last())
    )


def top_by_mean(summary: DataFrame, key: str, n: int, extra: list[str] | None = None) -> DataFrame:
    """First ``n`` rows by ``avg_difficulty`` descending, ties by ``key`` ascending (nulls last), with positions.

    The ordering has no partition key, so Spark plans it as a top-k
    (``TakeOrderedAndProject``-style partial limits), never a full sort of
    the summary in one task.
    """
    extra = extra or []
    order = [F.col("avg_difficulty").desc_nulls_last(), F.col(key).asc_nulls_last()]
    top = summary.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), key, "avg_difficulty", *extra)


def top_destinations(scored: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` destinations with the highest mean score; a null destination is left out."""
    means = scored.where(F.col(DEST).isNotNull()).groupBy(DEST).agg(F.avg(SCORE).alias("avg_difficulty"))
    return top_by_mean(means, DEST, n)


def daily_class_mix(scored: DataFrame) -> DataFrame:
    """Per day (null day included): flights and the count in each class, plus unclassed rows."""
    c = F.col(CLASS)
    return scored.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(c == "Easy").cast("bigint").alias("easy"),
        F.count_if(c == "Medium").cast("bigint").alias("medium"),
        F.count_if(c == "Difficult").cast("bigint").alias("difficult"),
        F.count_if(c.isNull()).cast("bigint").alias("unclassed"),
    )


def score_validation_by_class(scored: DataFrame, late: float = LATE_THRESHOLD) -> DataFrame:
    """Per class (null class included): flights and realised departure and arrival delay statistics."""
    return scored.groupBy(CLASS).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("departure_delay_minutes").alias("avg_departure_delay_minutes"),
        F.avg("arrival_delay_minutes").alias("avg_arrival_delay_minutes"),
        (F.lit(100.0) * F.avg((F.col("departure_delay_minutes") > F.lit(float(late))).cast("double"))).alias(
            "pct_departures_late"
        ),
    )


# What a report calls each feature that makes a flight hard.
REASONS = {
    "neg_slack_minutes": "Tight turns / negative slack",
    "pax_load_factor": "High passenger load factor",
    "transfer_bag_ratio": "High transfer bag ratio",
    "special_needs_ratio": "High special needs ratio",
}


def difficult_flight_reasons(scored: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Each Difficult flight with the weighted feature that adds most to its score, and that feature's share of it.

    Of equal parts the feature weighted first is named. A score of 0 has no
    reason and no share.
    """
    parts = [
        F.struct((F.lit(float(w)) * F.col(f"{f}_pr")).alias("part"), F.lit(-i).alias("sooner"), F.lit(REASONS.get(f, f)).alias("reason"))
        for i, (f, w) in enumerate(weights.items())
    ]
    most = F.when(F.col(SCORE) != 0, F.array_max(F.array(*parts)))
    return scored.where(F.col(CLASS) == DIFFICULT).select(
        *FLIGHT_KEY, DAY, SCORE, most["reason"].alias("reason"), (most["part"] / F.col(SCORE)).alias("share")
    )
