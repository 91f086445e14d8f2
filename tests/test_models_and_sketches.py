"""Regressions against NumPy least squares, approximate results within their promised bounds,
and the report text against Python formatting."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from turnscope.operators import geography, regression, rollups, summaries
from turnscope.operators.insights import insight_rows
from turnscope.operators.scoring import daily_classes_approx, percentile_ranks, weighted_score, DEFAULT_WEIGHTS
from turnscope.plans.scoring import eda_summary, feature_table, scored_table
from turnscope.sources.tables import load_inputs

FEATURES = regression.DRIVER_FEATURES


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return load_inputs(spark, os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="module")
def scored_pdf(inputs):
    return scored_table(inputs).toPandas()


def lstsq_slopes(x: np.ndarray, y: np.ndarray, standardize: bool) -> np.ndarray:
    xc = x - x.mean(axis=0)
    if standardize:
        sd = x.std(axis=0)
        varying = x.max(axis=0) > x.min(axis=0)
        xc = np.where(varying, xc / np.where(sd > 0, sd, 1.0), 0.0)
    coef, *_ = np.linalg.lstsq(np.column_stack([xc, np.ones(len(x))]), y, rcond=None)
    return coef[:-1]


def test_overall_drivers_match_lstsq(spark, inputs, scored_pdf):
    got = {r["feature"]: r["coef"] for r in regression.overall_drivers(scored_table(inputs)).collect()}
    rows = scored_pdf.dropna(subset=FEATURES + ["difficulty_score"])
    want = lstsq_slopes(rows[FEATURES].to_numpy(float), rows["difficulty_score"].to_numpy(float), True)
    assert [got[f] for f in FEATURES] == pytest.approx(list(want), rel=1e-7, abs=1e-9)


def test_destination_drivers_match_lstsq(spark, inputs, scored_pdf):
    scored = scored_table(inputs)
    top = summaries.top_destinations(scored, 5)
    got = regression.destination_drivers(scored, top, min_flights=3).toPandas()
    for dest, part in got.groupby("destination"):
        rows = scored_pdf[scored_pdf["scheduled_arrival_station_code"] == dest].dropna(subset=FEATURES + ["difficulty_score"])
        want = lstsq_slopes(rows[FEATURES].to_numpy(float), rows["difficulty_score"].to_numpy(float), True)
        coefs = part.set_index("feature")["coef"]
        assert [coefs[f] for f in FEATURES] == pytest.approx(list(want), rel=1e-6, abs=1e-9)
        assert (part["n"] == len(rows)).all()


def test_delay_regression_matches_lstsq(spark, inputs):
    features = feature_table(inputs)
    got = regression.delay_regression(features).first()
    pdf = features.select("special_needs_ratio", "pax_load_factor", "departure_delay_minutes").toPandas().dropna()
    want = lstsq_slopes(pdf[["special_needs_ratio", "pax_load_factor"]].to_numpy(float),
                        pdf["departure_delay_minutes"].to_numpy(float), False)
    assert [got["delay_coeff_special_needs"], got["delay_coeff_load_factor"]] == pytest.approx(list(want), rel=1e-7)


def test_collinear_features_share_weight(spark):
    rows = [(float(i), 2.0 * i, float(i % 3), 1.0, 0.5 * i + (i % 3)) for i in range(30)]
    df = spark.createDataFrame(rows, "neg_slack_minutes double, pax_load_factor double, transfer_bag_ratio double, "
                                     "special_needs_ratio double, difficulty_score double")
    got = {r["feature"]: r["coef"] for r in regression.overall_drivers(df).collect()}
    x = np.array([[r[0], r[1], r[2], r[3]] for r in rows])
    want = lstsq_slopes(x, np.array([r[4] for r in rows]), True)
    assert [got[f] for f in FEATURES] == pytest.approx(list(want), rel=1e-6, abs=1e-9)
    assert got["neg_slack_minutes"] == pytest.approx(got["pax_load_factor"])


def test_approximate_bag_counts_within_bound(spark, inputs):
    exact = rollups.bag_rollup(inputs.bags).toPandas()
    approx = rollups.bag_rollup_approx(inputs.bags).toPandas()
    key = ["company_id", "flight_number", "scheduled_departure_date_local",
           "scheduled_departure_station_code", "scheduled_arrival_station_code"]
    m = exact.merge(approx, on=key, how="outer", suffixes=("", "_approx"), indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["transfer_bags"] == m["transfer_bags_approx"]).all()
    bound = np.maximum(1, 0.02 * m["total_bags"])
    assert ((m["total_bags"] - m["total_bags_approx"]).abs() <= bound).all()


def _within_rank(values: np.ndarray, got: float, q: float) -> bool:
    s = np.sort(values)
    n = len(s)
    exact = (n - 1) * q
    positions = np.nonzero(s == got)[0]
    return len(positions) > 0 and np.min(np.abs(positions - exact)) <= 0.01 * n + 1e-9


def test_approximate_ratio_profile_within_bound(spark, inputs):
    features = feature_table(inputs)
    pdf = features.toPandas()
    approx = {r["ratio"]: r for r in summaries.ratio_profile(features, exact=False).collect()}
    for ratio, row in approx.items():
        vals = pdf[ratio].dropna().to_numpy(float)
        assert row["count"] == len(vals) and row["min"] == vals.min() and row["max"] == vals.max()
        assert row["mean"] == pytest.approx(vals.mean(), rel=1e-9)
        assert _within_rank(vals, row["p50"], 0.5) and _within_rank(vals, row["p90"], 0.9)


def test_approximate_classes_follow_their_cuts(spark, inputs):
    scored = weighted_score(percentile_ranks(feature_table(inputs), list(DEFAULT_WEIGHTS)), DEFAULT_WEIGHTS)
    pdf = daily_classes_approx(scored).select("day", "difficulty_score", "difficulty_class").toPandas()
    for _, day in pdf.dropna(subset=["day"]).groupby("day"):
        s = day["difficulty_score"].to_numpy(float)
        diff = day.loc[day["difficulty_class"] == "Difficult", "difficulty_score"]
        easy = day.loc[day["difficulty_class"] == "Easy", "difficulty_score"]
        med = day.loc[day["difficulty_class"] == "Medium", "difficulty_score"]
        hi, lo = diff.min(), easy.max()
        assert _within_rank(s, hi, 0.75)
        if len(easy):
            assert _within_rank(s, lo, 0.25)
        assert (med > lo).all() if len(easy) else True
        assert (med < hi).all()


def test_insight_text_matches_python_formatting(spark, inputs, scored_pdf):
    scored = scored_table(inputs)
    dests = summaries.destination_summary(scored)
    drivers = regression.overall_drivers(scored)
    top = regression.top_drivers(regression.destination_drivers(scored, summaries.top_destinations(scored, 5), min_flights=3))
    countries = geography.country_summary(scored, inputs.airports)
    rows = insight_rows(dests, drivers, top, countries).toPandas()
    d = dests.toPandas().head(5)
    lines = rows[rows["section"] == "destinations"].sort_values("position")
    for (_, r), (_, t) in zip(d.iterrows(), lines.iterrows()):
        want = f"avg difficulty {r['avg_difficulty']:.2f}, {r['pct_difficult']:.1f}% flights classified as Difficult (n={int(r['flights'])})"
        assert t["text"] == want and t["subject"] == r["scheduled_arrival_station_code"]
    c = countries.toPandas().head(5)
    clines = rows[rows["section"] == "countries"].sort_values("position")
    assert list(clines["text"]) == [f"avg difficulty {r['avg_difficulty']:.2f}, {r['pct_difficult']:.1f}% flights Difficult." for _, r in c.iterrows()]
    dd = top.toPandas()
    for _, t in rows[rows["section"] == "destination_drivers"].iterrows():
        part = dd[dd["destination"] == t["subject"]].sort_values("position")
        desc = "; ".join(f"{r['feature']} ({r['coef']:.3f})" for _, r in part.iterrows())
        assert t["text"] == f"top drivers → {desc} [n={int(part['n'].iloc[0])}]"
    assert set(rows["section"]) == {"destinations", "drivers", "destination_drivers", "countries"} - (
        set() if len(dd) else {"destination_drivers"})


def test_report_formatting_rounds_half_to_even(spark):
    from turnscope.functions.formatting import fixed

    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (None,)], "v double")
    got = [r[0] for r in df.select(fixed("v", 2)).collect()]
    assert got == [format(0.125, ".2f"), format(1.015, ".2f"), format(2.675, ".2f"), None]
    assert got[0] == "0.12"


def test_approximate_classes_on_a_large_day(spark):
    import random

    rng = random.Random(3)
    # Made-up scores: one day large enough to take its cuts from the sketch.
    scores = [round(rng.random(), 3) for _ in range(5000)]
    df = spark.createDataFrame([("2025-01-01", s) for s in scores], "day string, difficulty_score double")
    pdf = daily_classes_approx(df.withColumn("day", F.to_date("day"))).toPandas()
    s = np.array(scores)
    hi = pdf.loc[pdf["difficulty_class"] == "Difficult", "difficulty_score"].min()
    lo = pdf.loc[pdf["difficulty_class"] == "Easy", "difficulty_score"].max()
    assert _within_rank(s, hi, 0.75) and _within_rank(s, lo, 0.25)


def test_the_exploratory_record_reads_the_table_once(spark, scratch_dir):
    draw = np.random.default_rng(3)
    rows = [(float(a), float(b), float(3 * a - 2 * b), 0.25) for a, b in draw.random((40, 2))]
    rows += [(None, 0.5, 9.0, None), (0.5, None, 9.0, 0.75), (0.5, 0.5, None, None)]
    table = spark.createDataFrame(rows, "special_needs_ratio double, pax_load_factor double, departure_delay_minutes double, pet_ratio double")
    table.write.parquet(scratch_dir + "/scored")
    record = eda_summary(spark.read.parquet(scratch_dir + "/scored"))
    assert record._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    row = record.first()
    assert row.delay_coeff_special_needs == pytest.approx(3) and row.delay_coeff_load_factor == pytest.approx(-2)
    load, delay = np.array([(b, d) for _, b, d, _ in rows if b is not None and d is not None]).T
    assert row.load_vs_delay_slope == pytest.approx(np.polyfit(load, delay, 1)[0])
    assert row.n_flights_tight_turn is None and (row.pet_ratio["count"], row.pet_ratio["max"]) == (41, 0.75)
    empty = eda_summary(table.limit(0)).first()
    assert empty.delay_coeff_load_factor is None and empty.load_vs_delay_slope is None and empty.pet_ratio["count"] == 0
