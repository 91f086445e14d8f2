"""Daily difficulty scoring.

Each flight is compared with the other flights of its day only:

* ``percentile_ranks``  average percentile rank of each weighted feature
* ``weighted_score``    weighted sum of the ranks, in weight order, not normalised
* ``daily_rank``        1 for the hardest flight of the day, ties by flight key
* ``daily_classes``     Easy / Medium / Difficult against the day's score quantiles

All four are built from running counts within a day: how many values lie
below a value, and how many there are. ``prefix_sums_within`` computes them
over range partitions, so a day may hold any share of the flights.

The class cut points are the day's linearly interpolated quantiles, read from
the scores at the two order statistics around ``(n - 1) q``.

Rows with a null day belong to no day and get null ranks, scores and classes.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnscope.keys import FLIGHT_KEY, key_order
from turnscope.operators.ranking import prefix_sums_within
from turnscope.plans.workspace import written

DEFAULT_WEIGHTS: "OrderedDict[str, float]" = OrderedDict(
    [
        ("neg_slack_minutes", 0.25),
        ("pax_load_factor", 0.25),
        ("transfer_bag_ratio", 0.25),
        ("special_needs_ratio", 0.25),
    ]
)
DEFAULT_QUANTILES = (0.25, 0.75)
DAY = "day"
SCORE = "difficulty_score"
RANK = "daily_rank"
CLASS = "difficulty_class"
EASY, MEDIUM, DIFFICULT = "Easy", "Medium", "Difficult"


#: A table with one row a day is broadcast up to this many rows, and joined by shuffle beyond.
MAX_BROADCAST_DAYS = 1_000_000


def per_day(df: DataFrame) -> DataFrame:
    """A table with one row a day, ready for a join with flights."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_DAYS else df


def percentile_ranks(df: DataFrame, features) -> DataFrame:
    """Add ``<feature>_pr``: the average 1-based rank of the value among the day's non-null values, over their count.

    A day with at most one distinct non-null value gives 0 on every row, nulls
    included; a null value otherwise gives null; a null day gives null. A
    feature that is not a column gets 0 on every row.

    All features are ranked together: their values are counted by day,
    feature and value, and running sums over these counts give the ranks.
    """
    present = [f for f in features if f in df.columns]
    missing = {f"{f}_pr": F.lit(0.0) for f in features if f not in present}
    if not present:
        return df.withColumns(missing)
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in present])
    counts = (
        df.where(F.col(DAY).isNotNull())
        .select(DAY, F.explode(values).alias("_f"))
        .where(F.col("_f.value").isNotNull())
        .groupBy(F.struct(DAY, "_f.feature").alias("_group"), F.col("_f.value").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    below = prefix_sums_within(counts, "_group", [F.col("_v").asc()], F.col("_c"))
    rank = (F.col("_before") + (F.col("_c") + 1) / F.lit(2.0)) / F.col("_total")
    ranks = below.select(F.col(f"_group.{DAY}").alias(DAY), F.col("_group.feature").alias("_feature"), "_v", rank.alias("_rank"), (F.col("_c") < F.col("_total")).alias("_varied"))
    varied = ranks.where("_varied").groupBy(DAY).agg(F.collect_set("_feature").alias("_features"))
    out = df.join(per_day(varied), DAY, "left")
    for f in present:
        own = ranks.where(F.col("_feature") == f).select(DAY, F.col("_v").alias("_value"), F.col("_rank").alias(f"{f}_pr"))
        out = out.withColumn("_value", F.col(f).cast("double")).join(own, [DAY, "_value"], "left").drop("_value")
        varies = F.coalesce(F.array_contains("_features", f), F.lit(False))
        out = out.withColumn(f"{f}_pr", F.when(F.col(DAY).isNull(), F.lit(None).cast("double")).when(~varies, F.lit(0.0)).otherwise(F.col(f"{f}_pr")))
    return out.drop("_features").withColumns(missing) if missing else out.drop("_features")


def score_of(weights) -> Column:
    """Sum of weight x rank, added in weight order; a null rank nulls it."""
    score = None
    for f, w in weights.items():
        term = F.lit(float(w)) * F.col(f"{f}_pr")
        score = term if score is None else score + term
    return score if score is not None else F.lit(0.0)


def weighted_score(df: DataFrame, weights) -> DataFrame:
    """Add ``difficulty_score`` (see ``score_of``)."""
    return df.withColumn(SCORE, score_of(weights))


def cut_positions(n: Column, q: float):
    """Floor and next 0-based positions of the virtual position ``(n - 1) q``, and its fraction."""
    virtual = (n - 1).cast("double") * F.lit(float(q))
    prev = F.floor(virtual)
    return prev, F.least(prev + 1, n - 1), virtual - prev


def lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation with NumPy's floating-point steps."""
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def class_of(score: Column, n: Column, lo: Column, hi: Column) -> Column:
    """Difficult at or above ``hi``, else Easy at or below ``lo``, else Medium; all-null day Medium."""
    return (
        F.when(F.col(DAY).isNull(), F.lit(None).cast("string"))
        .when(n == 0, F.lit(MEDIUM))
        .when(score.isNull(), F.lit(None).cast("string"))
        .when(score >= hi, F.lit(DIFFICULT))
        .when(score <= lo, F.lit(EASY))
        .otherwise(F.lit(MEDIUM))
    )


def rank_and_classes(df: DataFrame, quantiles=DEFAULT_QUANTILES, tie_columns=FLIGHT_KEY) -> DataFrame:
    """Add ``daily_rank`` and ``difficulty_class`` from positions in the day's score order.

    ``daily_rank`` is 1..n within each day, highest score first, ties by
    ``tie_columns`` ascending; null scores and null days get none. The class
    cut values are the day's linearly interpolated score quantiles, read off
    the rows at the order statistics around ``(n - 1) q``; Difficult wins ties.
    """
    lo_q, hi_q = quantiles
    score = F.col(SCORE)
    has = F.col(DAY).isNotNull() & score.isNotNull()
    cols = df.columns
    placed = prefix_sums_within(df.where(has), DAY, [score.desc(), *key_order(tie_columns)])
    ranked = placed.withColumn(RANK, (F.col("_before") + 1).cast("int"))
    n, position = F.col("_total"), F.col("_total") - 1 - F.col("_before")
    parts = [F.max(n).cast("long").alias("_n")]
    for name, q in (("lo", lo_q), ("hi", hi_q)):
        previous, following, share = cut_positions(n, q)
        parts += [
            F.max(F.when(position == previous, score)).alias(f"_{name}_a"),
            F.max(F.when(position == following, score)).alias(f"_{name}_b"),
            F.max(share).alias(f"_{name}_t"),
        ]
    cuts = ranked.groupBy(DAY).agg(*parts)
    cuts = cuts.select(DAY, "_n", *[lerp(F.col(f"_{c}_a"), F.col(f"_{c}_b"), F.col(f"_{c}_t")).alias(f"_{c}") for c in ("lo", "hi")])
    unranked = df.where(~has).withColumn(RANK, F.lit(None).cast("int"))
    rows = ranked.select(*cols, RANK).unionByName(unranked.select(*cols, RANK))
    with_cuts = rows.join(per_day(cuts), DAY, "left").withColumn("_n", F.coalesce(F.col("_n"), F.lit(0)))
    return with_cuts.withColumn(CLASS, class_of(score, F.col("_n"), F.col("_lo"), F.col("_hi"))).drop("_n", "_lo", "_hi")


def daily_rank(df: DataFrame, tie_columns=FLIGHT_KEY) -> DataFrame:
    """Add ``daily_rank`` (see ``rank_and_classes``)."""
    return rank_and_classes(df, tie_columns=tie_columns).drop(CLASS)


def daily_classes(df: DataFrame, quantiles=DEFAULT_QUANTILES) -> DataFrame:
    """Add ``difficulty_class`` (see ``rank_and_classes``)."""
    return rank_and_classes(df, quantiles, tie_columns=()).drop(RANK)


def _nearest_score(n: Column, q: float, cut: str) -> Column:
    """Of a cut value and its neighbours, the one whose position is nearest to ``(n - 1) q``."""
    wanted = (n - 1) * F.lit(float(q))
    below, upto = F.col(f"{cut}_below"), F.col(f"{cut}_upto")
    distances = F.array(
        F.struct(F.greatest(below - wanted, wanted - (upto - 1), F.lit(0.0)).alias("d"), F.lit(0).alias("o"), F.col(cut).alias("v")),
        F.struct(F.abs(wanted - (below - 1)).alias("d"), F.lit(1).alias("o"), F.col(f"{cut}_before").alias("v")),
        F.struct(F.abs(upto - wanted).alias("d"), F.lit(2).alias("o"), F.col(f"{cut}_after").alias("v")),
    )
    return F.array_min(F.filter(distances, lambda x: x["v"].isNotNull()))["v"]


def daily_classes_approx(df: DataFrame, quantiles=DEFAULT_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Classes against per-day cut values that are scores near the quantile positions.

    One aggregate takes both cut values from a mergeable quantile sketch. A
    second one counts the scores below and at each of them and finds their
    neighbours in the day; the nearest of the three to the position
    ``(n - 1) q`` is the cut. No day is sorted or gathered in one task.
    """
    score, dated = F.col(SCORE), df.where(F.col(DAY).isNotNull())
    sketch = dated.groupBy(DAY).agg(F.percentile_approx(SCORE, [float(q) for q in quantiles], accuracy).alias("_cuts"))
    cuts = per_day(sketch.select(DAY, F.col("_cuts")[0].alias("_lo"), F.col("_cuts")[1].alias("_hi")))
    around = [F.count(score).alias("_n")]
    for cut in ("_lo", "_hi"):
        value = F.col(cut)
        around += [
            F.max(value).alias(cut),
            F.count_if(score < value).alias(f"{cut}_below"),
            F.count_if(score <= value).alias(f"{cut}_upto"),
            F.max(F.when(score < value, score)).alias(f"{cut}_before"),
            F.min(F.when(score > value, score)).alias(f"{cut}_after"),
        ]
    counted = dated.join(cuts, DAY).groupBy(DAY).agg(*around)
    nearest = counted.select(DAY, "_n", *[_nearest_score(F.col("_n"), q, cut).alias(cut) for cut, q in zip(("_lo", "_hi"), quantiles)])
    cls = class_of(score, F.coalesce(F.col("_n"), F.lit(0)), F.col("_lo"), F.col("_hi"))
    return df.join(per_day(nearest), DAY, "left").withColumn(CLASS, cls).drop("_lo", "_hi", "_n")


def daily_difficulty(df: DataFrame, weights=None, quantiles=DEFAULT_QUANTILES) -> DataFrame:
    """Percentile ranks, weighted score, daily rank and class for every row of a feature table.

    The table is read several times, so callers pass a written one. So are the
    scores, which are written in between.
    """
    weights = DEFAULT_WEIGHTS if weights is None else weights
    scored = written(weighted_score(percentile_ranks(df, list(weights)), weights), "weighted-scores")
    return rank_and_classes(scored, quantiles)


def daily_top(scored: DataFrame, n: int = 15, tie_columns=FLIGHT_KEY) -> DataFrame:
    """The ``n`` hardest flights of every non-null day, ties by flight key, null scores last.

    For scored rows these are the daily ranks 1..n; a null score can still
    fill a short day. ``row_number() <= n`` is planned as a window group
    limit, which also trims each day map-side before any shuffle.
    """
    o = Window.partitionBy(DAY).orderBy(F.col(SCORE).desc_nulls_last(), *key_order(tie_columns))
    return (
        scored.where(F.col(DAY).isNotNull())
        .withColumn("_rn", F.row_number().over(o))
        .where(F.col("_rn") <= n)
        .drop("_rn")
    )


def score_columns(weights=None) -> list[str]:
    weights = DEFAULT_WEIGHTS if weights is None else weights
    return [*FLIGHT_KEY, DAY, *[f"{f}_pr" for f in weights], SCORE, RANK, CLASS]
