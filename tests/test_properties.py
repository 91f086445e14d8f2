"""Properties that must hold for any input: row counts, bounds, permutations, independence."""

import os

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from turnscope.operators.assembly import SSR_RATIO_COLUMNS
from turnscope.operators.scoring import daily_difficulty, percentile_ranks, score_columns
from turnscope.plans.scoring import feature_table
from turnscope.sources.tables import load_inputs

RATIOS = ["pax_load_factor", "transfer_bag_ratio", "special_needs_ratio", *SSR_RATIO_COLUMNS]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def features(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return load_inputs(spark, folder), feature_table(load_inputs(spark, folder)).cache()


def test_one_feature_row_per_flight_row(features):
    inputs, f = features
    assert f.count() == inputs.flights.count()


def test_ratios_stay_in_unit_interval(features):
    _, f = features
    row = f.agg(*[F.min(c).alias(f"lo_{c}") for c in RATIOS], *[F.max(c).alias(f"hi_{c}") for c in RATIOS]).first()
    assert all(row[f"lo_{c}"] >= 0 and row[f"hi_{c}"] <= 1 for c in RATIOS)


def test_daily_ranks_are_a_permutation(features):
    _, f = features
    scored = daily_difficulty(f)
    per_day = scored.where(F.col("daily_rank").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("daily_rank").alias("k"),
        F.min("daily_rank").alias("lo"), F.max("daily_rank").alias("hi"),
    )
    assert per_day.where((F.col("n") != F.col("k")) | (F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0
    bounds = scored.agg(F.min("difficulty_score"), F.max("difficulty_score")).first()
    assert bounds[0] >= 0 and bounds[1] <= 1


def test_one_day_does_not_change_another(features):
    _, f = features
    day = f.where(F.col("day").isNotNull()).agg(F.min("day")).first()[0]
    cols = score_columns()
    alone = daily_difficulty(f.where(F.col("day") == day)).select(*cols).toPandas()
    together = daily_difficulty(f).where(F.col("day") == day).select(*cols).toPandas()
    assert_same_rows(alone, together, rel=0, abs_=0)


def test_repartitioning_changes_nothing(features):
    _, f = features
    cols = score_columns()
    base = daily_difficulty(f).select(*cols).toPandas()
    shuffled = daily_difficulty(f.repartition(5, "company_id")).select(*cols).toPandas()
    assert_same_rows(shuffled, base, rel=0, abs_=0)


values = st.lists(
    st.tuples(st.sampled_from(["2025-01-01", "2025-01-02", None]),
              st.one_of(st.none(), st.integers(-3, 3).map(float), st.floats(-1, 1, allow_nan=False))),
    min_size=1, max_size=30,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values)
def test_percentile_ranks_match_pandas(spark, rows):
    pdf = pd.DataFrame(rows, columns=["day", "x"])
    df = spark.createDataFrame([(i, d, x) for i, (d, x) in enumerate(rows)], "i int, day string, x double")
    got = percentile_ranks(df.withColumn("day", F.to_date("day")), ["x"]).orderBy("i").toPandas()["x_pr"]
    want = pd.Series(np.nan, index=pdf.index)
    for _, part in pdf.dropna(subset=["day"]).groupby("day"):
        s = part["x"]
        want[part.index] = 0.0 if s.nunique(dropna=True) <= 1 else s.rank(pct=True, method="average")
    assert np.allclose(got.to_numpy(float), want.to_numpy(float), equal_nan=True, rtol=0, atol=0)
