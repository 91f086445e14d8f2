"""Least-squares models fitted from moments aggregated in Spark.

A linear model with an intercept needs only the feature means and the
population covariances of features and target. Those are mergeable
aggregates (``covar_pop``, ``avg``), computed with partial aggregation over
any number of rows, per group when one model is fitted per destination. The
small moment table, one row per model, is solved with NumPy inside a
``mapInPandas`` task: the coefficients are the minimum-norm least-squares
solution, ``pinv(C) c`` on the (optionally standardised) covariance matrix,
so collinear features share weight and a constant feature gets 0, as a
minimum-norm solver does on the rows themselves.

A feature counts as constant when its minimum equals its maximum, an exact
test that merged floating-point variances cannot blur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from turnscope.keys import FLIGHT_KEY
from turnscope.operators.scoring import DAY, SCORE

DRIVER_FEATURES = ["neg_slack_minutes", "pax_load_factor", "transfer_bag_ratio", "special_needs_ratio"]
RCOND = 1e-10


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no null in ``cols``."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def _m(name: str) -> str:
    return f"__{name}"


def moment_columns(features: list[str], target: str, rows: Column | None = None) -> list[Column]:
    """Row count, min/max and mean of each feature, and all population covariances.

    ``rows`` limits the moments to the rows where it is true, so that they can
    be taken in one aggregate with measures over other rows.
    """

    def of(name: str) -> Column:
        return F.col(name) if rows is None else F.when(rows, F.col(name))

    cols = [(F.count(F.lit(1)) if rows is None else F.count_if(rows)).alias("n")]
    for i, a in enumerate(features):
        cols += [
            F.min(of(a)).alias(_m(f"min_{i}")),
            F.max(of(a)).alias(_m(f"max_{i}")),
            F.avg(of(a)).alias(_m(f"mean_{i}")),
            F.covar_pop(of(a), of(target)).alias(_m(f"cy_{i}")),
        ]
        for j in range(i, len(features)):
            cols.append(F.covar_pop(of(a), of(features[j])).alias(_m(f"c_{i}_{j}")))
    return cols


def _moment_solver(k: int, standardize: bool, rcond: float = RCOND):
    """The slopes of ``k`` features from one row of moments; self-contained so it ships by value."""

    def solve_one(row) -> np.ndarray:
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                cov[i, j] = cov[j, i] = row[f"__c_{i}_{j}"]
        cy = np.array([row[f"__cy_{i}"] for i in range(k)], dtype=float)
        varying = np.array([row[f"__max_{i}"] > row[f"__min_{i}"] for i in range(k)])
        cov[~varying, :] = 0.0
        cov[:, ~varying] = 0.0
        cy[~varying] = 0.0
        if standardize:
            sd = np.where(varying, np.sqrt(np.clip(np.diag(cov), 0.0, None)), 1.0)
            sd[sd == 0] = 1.0
            corr = cov / np.outer(sd, sd)
            return np.linalg.pinv(corr, rcond=rcond) @ (cy / sd)
        return np.linalg.pinv(cov, rcond=rcond) @ cy

    return solve_one


def _solver(group_cols: list[str], features: list[str], standardize: bool, min_rows: int, rcond: float = RCOND):
    """The per-batch solve run in Python workers."""
    solve_one = _moment_solver(len(features), standardize, rcond)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                n = int(row["n"])
                if n < min_rows:
                    if group_cols:
                        continue
                    coefs = [None] * len(features)
                else:
                    coefs = [float(v) for v in solve_one(row)]
                for f, c in zip(features, coefs):
                    out.append({**{g: row[g] for g in group_cols}, "feature": f, "coef": c, "n": n})
            yield pd.DataFrame(out, columns=[*group_cols, "feature", "coef", "n"])

    return solve


def fit_least_squares(
    df: DataFrame,
    features: list[str],
    target: str,
    group_cols: list[str] | None = None,
    standardize: bool = True,
    min_rows: int = 20,
) -> DataFrame:
    """Slopes of ``target`` on ``features`` (with an intercept) over complete rows, one model per group.

    Without groups the result always has one row per feature, with null
    coefficients under ``min_rows`` rows; with groups, a group under
    ``min_rows`` rows has no rows.
    """
    group_cols = list(group_cols or [])
    rows = complete_rows(df, [*features, target])
    moments = rows.groupBy(*group_cols).agg(*moment_columns(features, target)) if group_cols else rows.agg(
        *moment_columns(features, target)
    )
    group_fields = [df.schema[g] for g in group_cols]
    schema = StructType(
        [
            *[StructField(g.name, g.dataType, True) for g in group_fields],
            StructField("feature", StringType(), False),
            StructField("coef", DoubleType(), True),
            StructField("n", LongType(), False),
        ]
    )
    return moments.mapInPandas(_solver(group_cols, features, standardize, min_rows), schema)


# ---------------------------------------------------------------- models

SLOPE_COLUMNS = ["pax_load_factor", "departure_delay_minutes"]
DELAY_FEATURES = ["special_needs_ratio", "pax_load_factor"]


def _complete(cols: list[str]) -> Column:
    return reduce(and_, [F.col(c).isNotNull() for c in cols])


def load_delay_slope_column(min_rows: int = 6) -> Column:
    """An aggregate: the slope of departure delay on load factor over the rows that have both."""
    rows = _complete(SLOPE_COLUMNS)
    x, y = (F.when(rows, F.col(c)) for c in SLOPE_COLUMNS)
    return (
        F.when(F.count_if(rows) < min_rows, F.lit(None).cast("double"))
        .when(F.max(x) == F.min(x), F.lit(0.0))
        .otherwise(F.covar_pop(x, y) / F.var_pop(x))
    )


def load_delay_slope(features: DataFrame, min_rows: int = 6) -> DataFrame:
    """Slope of departure delay on load factor; null under ``min_rows`` complete rows, 0 for constant load."""
    return features.agg(F.count_if(_complete(SLOPE_COLUMNS)).alias("n"), load_delay_slope_column(min_rows).alias("load_vs_delay_slope"))


def delay_moments() -> Column:
    """An aggregate: the moments that ``delay_coefficients`` needs, over complete rows."""
    target = "departure_delay_minutes"
    return F.struct(*moment_columns(DELAY_FEATURES, target, _complete([*DELAY_FEATURES, target])))


def delay_coefficients(moments: str, min_rows: int = 6) -> Column:
    """Slopes of departure delay on special-needs ratio and load factor, an array; null under ``min_rows`` rows."""
    solve_one = _moment_solver(len(DELAY_FEATURES), standardize=False)

    @F.pandas_udf("array<double>")
    def solve(rows: pd.DataFrame) -> pd.Series:
        return pd.Series([solve_one(row).tolist() if row["n"] >= min_rows else None for _, row in rows.iterrows()], dtype=object)

    return solve(F.col(moments))


def delay_regression(features: DataFrame, min_rows: int = 6) -> DataFrame:
    """Departure delay on special-needs ratio and load factor together, unstandardised; one row."""
    fitted = features.agg(delay_moments().alias("moments")).select("moments.n", delay_coefficients("moments", min_rows).alias("slopes"))
    return fitted.select("n", F.col("slopes")[0].alias("delay_coeff_special_needs"), F.col("slopes")[1].alias("delay_coeff_load_factor"))


def driver_features(df: DataFrame, features=DRIVER_FEATURES) -> list[str]:
    return [f for f in features if f in df.columns]


def standardized_features(scored: DataFrame, features=DRIVER_FEATURES) -> DataFrame:
    """Z-scores (population std; a constant feature gives 0) over rows with all features and score."""
    feats = driver_features(scored, features)
    rows = complete_rows(scored, [*feats, SCORE])
    stats = rows.agg(
        *[
            c
            for i, f in enumerate(feats)
            for c in (
                F.avg(f).alias(f"_mu{i}"),
                F.stddev_pop(f).alias(f"_sd{i}"),
                (F.max(f) > F.min(f)).alias(f"_var{i}"),
            )
        ]
    )
    joined = rows.crossJoin(F.broadcast(stats))
    zs = [
        F.when(F.col(f"_var{i}"), (F.col(f) - F.col(f"_mu{i}")) / F.col(f"_sd{i}")).otherwise(F.lit(0.0)).alias(f"{f}_z")
        for i, f in enumerate(feats)
    ]
    return joined.select(*FLIGHT_KEY, DAY, *zs)


def overall_drivers(scored: DataFrame, features=DRIVER_FEATURES, min_rows: int = 20) -> DataFrame:
    """Standardised coefficients of the score on the raw features, one row per feature, by coef descending."""
    feats = driver_features(scored, features)
    fit = fit_least_squares(scored, feats, SCORE, standardize=True, min_rows=min_rows)
    return fit.select("feature", "coef").orderBy(F.col("coef").desc_nulls_last(), F.col("feature"))


def destination_drivers(
    scored: DataFrame,
    top: DataFrame,
    features=DRIVER_FEATURES,
    min_flights: int = 3,
) -> DataFrame:
    """Standardised coefficients per destination of ``top`` (chosen before any size check).

    ``top`` holds at most a handful of destinations, so it is broadcast into
    a semi-join; the moments are then one grouped aggregate per destination.
    """
    dest = "scheduled_arrival_station_code"
    feats = driver_features(scored, features)
    codes = top.select(F.col(dest))
    rows = scored.join(F.broadcast(codes), dest, "left_semi")
    fit = fit_least_squares(rows, feats, SCORE, group_cols=[dest], standardize=True, min_rows=min_flights)
    return fit.select(F.col(dest).alias("destination"), "feature", "coef", "n").orderBy(
        "destination", F.col("coef").desc_nulls_last(), "feature"
    )


def top_drivers(dest_drivers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest signed coefficients per destination, ties by feature name."""
    w = Window.partitionBy("destination").orderBy(F.col("coef").desc_nulls_last(), F.col("feature"))
    return (
        dest_drivers.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
        .select("destination", "position", "feature", "coef", "n")
    )
