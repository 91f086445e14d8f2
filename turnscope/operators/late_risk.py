"""The chance that a flight departs late, learned from the flights of other days.

Flights are counted by the band that each of their features lies in and by
fold, a group of days: a table of bounded size, whatever the number of flights.
For each fold a logistic model over the bands is fitted to the counts of all
other folds, so no day is scored by a model that saw it. Only what is known
before the departure is a feature.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscope.operators.scoring import DAY, per_day
from turnscope.plans.workspace import written

DELAY = "departure_delay_minutes"
HOUR = "sched_dep_hour"
#: Lower ends of the bands of each feature; below the first and null are bands too.
BANDS = {
    HOUR: list(range(24)),
    "neg_slack_minutes": [-60, -30, -15, 0, 15],
    "pax_load_factor": [0.5, 0.7, 0.85, 1.0],
    "transfer_bag_ratio": [0.1, 0.3, 0.5],
    "special_needs_ratio": [0.02, 0.05, 0.1],
}
FOLDS = 10
#: Strength of the pull towards the overall share, in flights for each band.
CAUTION = 10.0


def band(feature: str, ends: list[float]) -> Column:
    """Number of the band that a value lies in; null counts as below all others."""
    value = F.col(feature)
    return F.coalesce(sum(((value >= end).cast("int") for end in ends[1:]), (value >= ends[0]).cast("int")) + 1, F.lit(0))


def _indicators(cells: pd.DataFrame) -> np.ndarray:
    """A column of ones, and one for each band."""
    parts = [np.ones((len(cells), 1))]
    for feature, ends in BANDS.items():
        parts.append(np.eye(len(ends) + 2)[cells[feature].to_numpy(int)])
    return np.hstack(parts)


def fit_late(cells: pd.DataFrame, steps: int = 25) -> np.ndarray:
    """Coefficients of a logistic model of ``late`` out of ``flights`` in each cell, by Newton steps.

    All but the constant are drawn towards 0, so a band with few flights stays
    near the overall share.
    """
    inputs, flights, late = _indicators(cells), cells["flights"].to_numpy(float), cells["late"].to_numpy(float)
    pull = np.full(inputs.shape[1], CAUTION / 4)
    pull[0] = 1e-6
    share = (late.sum() + 0.5) / (flights.sum() + 1)
    weights = np.zeros(inputs.shape[1])
    weights[0] = np.log(share / (1 - share))
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (flights * chance - late) + pull * np.append(0, weights[1:])
        bend = (inputs * (flights * chance * (1 - chance))[:, None]).T @ inputs + np.diag(pull)
        step = np.linalg.solve(bend, slope)
        weights -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _chances(names: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For one fold: the chance in each cell, from the counts of the cells outside the fold."""

    def learn(cells: pd.DataFrame) -> pd.DataFrame:
        seen = cells[cells["flights"] > 0]
        chance = 1 / (1 + np.exp(-np.clip(_indicators(cells) @ fit_late(seen), -30, 30))) if len(seen) else None
        return cells.assign(chance=chance)[["fold", *names, "chance"]]

    return learn


def late_departure_risk(features: DataFrame) -> DataFrame:
    """Add ``late_probability`` to a feature table that callers have written.

    A flight is late if its delay is above 0; flights with an unknown delay
    teach nothing. If all known delays lie in the day's own fold, the late share
    of the other days stands in; without any on other days the value is null.
    A null day counts as one day.
    """
    names = list(BANDS)
    missing = {name: F.lit(None).cast("double") for name in [*names, DELAY] if name not in features.columns}
    table = features.withColumns(missing) if missing else features
    keys = {f"_{name}": band(name, ends) for name, ends in BANDS.items()}
    late = (F.col(DELAY) > 0).cast("int")
    placed = table.withColumns(keys | {"_fold": F.pmod(F.xxhash64(DAY), F.lit(FOLDS)).cast("int"), "_day": F.struct(DAY)})
    cells = written(placed.groupBy("_fold", *keys).agg(F.count(late).alias("flights"), F.coalesce(F.sum(late), F.lit(0)).alias("late")), "late-cells")
    # Every fold asks about all cells and learns from the counts of the other folds.
    spread = cells.select(F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))).alias("fold"), "*")
    others = [F.sum(F.when(F.col("fold") != F.col("_fold"), F.col(name)).otherwise(0)).alias(name) for name in ("flights", "late")]
    spread = spread.groupBy("fold", *[F.col(f"_{name}").alias(name) for name in names]).agg(*others)
    schema = f"fold int, {', '.join(f'{name} int' for name in names)}, chance double"
    learnt = written(spread.groupBy("fold").applyInPandas(_chances(names), schema), "late-chances")
    learnt = learnt.select(F.col("fold").alias("_fold"), *[F.col(name).alias(f"_{name}") for name in names], F.col("chance").alias("_chance"))
    days = written(placed.groupBy("_day").agg(F.count(late).alias("_n"), F.coalesce(F.sum(late), F.lit(0)).alias("_late")), "late-days")
    total = days.agg(F.sum("_n").alias("n"), F.sum("_late").alias("late")).first()
    elsewhere = F.try_divide(F.lit(total["late"] or 0) - F.col("_late"), F.lit(total["n"] or 0) - F.col("_n"))
    shares = days.select("_day", elsewhere.cast("double").alias("_others"))
    scored = placed.join(F.broadcast(learnt), ["_fold", *keys], "left").join(per_day(shares), "_day", "left")
    chance = F.when(F.col("_others").isNotNull(), F.coalesce("_chance", "_others"))
    return scored.withColumn("late_probability", chance).select(*features.columns, "late_probability")
