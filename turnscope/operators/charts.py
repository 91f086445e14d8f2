"""Chart data: equal-width histograms and counted scatter pairs.

Charts are reduced to their data in Spark; nothing is plotted. A histogram
is one global min/max aggregate, a per-bin count (partial aggregation, at
most 30 groups) and a left join of the counts onto the generated bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 30


def bin_edge(lo: Column, hi: Column, i: Column, bins: int) -> Column:
    """Edge ``i`` of ``bins`` equal bins from ``lo`` to ``hi``: ``lo + i * ((hi - lo) / bins)``, the last edge ``hi``."""
    return F.when(i >= bins, hi).otherwise(lo + i.cast("double") * ((hi - lo) / F.lit(float(bins))))


def histogram(df: DataFrame, value: Column, bins: int = BINS) -> DataFrame:
    """Counts of the non-null values in ``bins`` equal-width bins from min to max.

    Bin b (1..bins) holds [edge b-1, edge b); the last bin also holds the
    maximum, and a value on an inner edge goes to the upper bin. A constant
    column spans v - 0.5 to v + 0.5. No values, no rows.
    """
    vals = df.select(value.cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    rng = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx")).where(F.col("mn").isNotNull())
    rng = rng.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    lo, hi = F.col("lo"), F.col("hi")
    guess = F.least(
        F.greatest(F.floor((F.col("v") - lo) / (hi - lo) * F.lit(float(bins))), F.lit(0)), F.lit(bins - 1)
    ).cast("int")
    # Correct the floating-point guess against the edges themselves.
    k = (
        F.when((F.col("k0") < bins - 1) & (F.col("v") >= bin_edge(lo, hi, F.col("k0") + 1, bins)), F.col("k0") + 1)
        .when((F.col("k0") > 0) & (F.col("v") < bin_edge(lo, hi, F.col("k0"), bins)), F.col("k0") - 1)
        .otherwise(F.col("k0"))
    )
    counts = (
        vals.crossJoin(F.broadcast(rng))
        .withColumn("k0", guess)
        .select((k + 1).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    all_bins = rng.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    all_bins = all_bins.select(
        F.col("bin").cast("int").alias("bin"),
        bin_edge(lo, hi, F.col("bin") - 1, bins).alias("lo"),
        bin_edge(lo, hi, F.col("bin"), bins).alias("hi"),
    )
    return (
        all_bins.join(counts, "bin", "left")
        .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
        .orderBy("bin")
    )


def delay_histogram(features: DataFrame, bins: int = BINS) -> DataFrame:
    return histogram(features, F.col("departure_delay_minutes"), bins)


def slack_histogram(clean: DataFrame, bins: int = BINS) -> DataFrame:
    return histogram(clean, F.col("scheduled_ground_time_minutes") - F.col("minimum_turn_minutes"), bins)


def counted_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct complete (x, y) pairs with their row counts (a scatter that scales with distinct points)."""
    return (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(x, y)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def load_delay_pairs(features: DataFrame) -> DataFrame:
    return counted_pairs(features, "pax_load_factor", "departure_delay_minutes")


def transfer_score_pairs(scored: DataFrame) -> DataFrame:
    return counted_pairs(scored, "transfer_bag_ratio", "difficulty_score")
