"""A four-flight day worked out by hand, run through the whole scoring and summary chain."""

import pytest
from pyspark.sql import functions as F

from turnscope.operators import geography, regression, summaries
from turnscope.operators.assembly import flight_features
from turnscope.operators.scoring import daily_difficulty
from turnscope.plans.explanation import headline_summary

KEY = "company_id string, flight_number string, scheduled_departure_date_local string, " \
      "scheduled_departure_station_code string, scheduled_arrival_station_code string"


def _key(flight, dest):
    return ("XX", str(flight), "2025-08-01", "HUB", dest)


@pytest.fixture(scope="module")
def tables(spark):
    flights = spark.createDataFrame(
        [
            (*_key(1, "AAA"), "2025-08-01 08:00:00", "2025-08-01 10:00:00", "2025-08-01 08:30:00", None, "10", "30", None, "40"),
            (*_key(2, "AAA"), "2025-08-01 09:00:00", "2025-08-01 11:00:00", "2025-08-01 08:55:00", None, "10", "50", None, "40"),
            (*_key(3, "BBB"), "2025-08-01 10:00:00", "2025-08-01 12:00:00", "2025-08-01 10:01:30", None, "4", "50", None, "40"),
            (*_key(4, "BBB"), "2025-08-01 11:00:00", "2025-08-01 13:00:00", "bad", None, "0", "100", None, "40"),
        ],
        KEY + ", scheduled_departure_datetime_local string, scheduled_arrival_datetime_local string, "
        "actual_departure_datetime_local string, actual_arrival_datetime_local string, total_seats string, "
        "scheduled_ground_time_minutes string, actual_ground_time_minutes string, minimum_turn_minutes string",
    )
    bookings = spark.createDataFrame(
        [
            ("R1", *_key(1, "AAA"), 4, 1, "Y", "N"),
            ("R2", *_key(1, "AAA"), 4, 0, "N", "y"),
            ("R3", *_key(2, "AAA"), 5, 0, "N", "N"),
            ("R4", *_key(3, "BBB"), 5, 0, "N", "N"),
        ],
        "record_locator string, " + KEY + ", total_pax bigint, lap_child_count bigint, is_child string, "
        "is_stroller_user string",
    )
    remarks = spark.createDataFrame(
        [("R1", "1", "WCHR"), ("R3", "2", "None"), ("R4", "3", "wheelchair")],
        "record_locator string, flight_number string, special_service_request string",
    )
    bags = spark.createDataFrame(
        [
            (*_key(1, "AAA"), "T1", "Transfer"),
            (*_key(1, "AAA"), "T1", "Hot Transfer"),
            (*_key(2, "AAA"), "T2", "xfer"),
            (*_key(2, "AAA"), "T3", "Origin"),
            (*_key(3, "BBB"), "T4", "Origin"),
        ],
        KEY + ", bag_tag_unique_number string, bag_type string",
    )
    features = flight_features(flights, bookings, bags, remarks)
    return {"features": features, "scored": daily_difficulty(features)}


def _by_flight(df, cols):
    return {r["flight_number"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_features_and_ranks(tables):
    got = _by_flight(
        tables["scored"],
        ["neg_slack_minutes", "pax_load_factor", "transfer_bag_ratio", "special_needs_ratio",
         "neg_slack_minutes_pr", "pax_load_factor_pr", "transfer_bag_ratio_pr", "special_needs_ratio_pr"],
    )
    assert got["1"] == pytest.approx((10, 0.8, 1, 0.5, 1, 0.75, 1, 1))
    assert got["2"] == pytest.approx((-10, 0.5, 0.5, 0, 0.625, 0.5, 0.75, 0.375))
    assert got["3"] == pytest.approx((-10, 1, 0, 0.2, 0.625, 1, 0.375, 0.75))
    assert got["4"] == pytest.approx((-60, 0, 0, 0, 0.25, 0.25, 0.375, 0.375))


def test_score_rank_class(tables):
    got = _by_flight(tables["scored"], ["difficulty_score", "daily_rank", "difficulty_class"])
    assert got == {
        "1": (0.9375, 1, "Difficult"),
        "2": (0.5625, 3, "Medium"),
        "3": (0.6875, 2, "Medium"),
        "4": (0.3125, 4, "Easy"),
    }


def test_metrics(tables):
    f = tables["features"]
    d = summaries.delay_metrics(f).first()
    assert d["avg_departure_delay_minutes"] == pytest.approx(26.5 / 3)
    assert d["pct_departures_late"] == pytest.approx(200 / 3)
    t = summaries.tight_turns(f).first()
    assert (t["n_flights_tight_turn"], t["pct_flights_tight_turn"]) == (3, 75.0)
    assert summaries.mean_transfer_ratio(f).first()[0] == pytest.approx(2.5 / 3)
    assert summaries.mean_load_factor(f).first()[0] == pytest.approx(0.575)
    gap = summaries.transfer_cohort_gap(f).first()
    assert (gap["n_high"], gap["n_other"], gap["gap_minutes"]) == (2, 2, pytest.approx(11.0))
    assert summaries.ssr_cohort_gap(f).first()["gap_minutes"] is None


def test_models_have_too_few_rows(tables):
    scored = tables["scored"]
    assert regression.load_delay_slope(scored).first()["load_vs_delay_slope"] is None
    reg = regression.delay_regression(scored).first()
    assert reg["delay_coeff_special_needs"] is None and reg["delay_coeff_load_factor"] is None
    coefs = regression.overall_drivers(scored).collect()
    assert len(coefs) == 4 and all(r["coef"] is None for r in coefs)
    top = summaries.top_destinations(scored, 5)
    assert regression.destination_drivers(scored, top, min_flights=3).count() == 0


def test_destinations(tables):
    got = {r[0]: (r["avg_difficulty"], r["pct_difficult"]) for r in summaries.destination_summary(tables["scored"]).collect()}
    assert got == {"AAA": (0.75, 50.0), "BBB": (0.5, 0.0)}


def test_headline(tables):
    row = headline_summary(tables["scored"]).first()
    assert row["pct_tight_turn"] == 75.0
    assert row["transfer_gap_minutes"] == pytest.approx(11.0)
    assert row["ssr_gap_minutes"] is None
    assert row["avg_load_factor"] == pytest.approx(0.575)
    assert row["top_destinations"] == ["AAA", "BBB"]


def test_country_lookup_repeats_and_misses(spark, tables):
    # Made-up airport list: AAA is listed twice, BBB not at all.
    airports = spark.createDataFrame([("AAA", "X1"), ("AAA", "X2")], "airport_iata_code string, iso_country_code string")
    rows = geography.airport_lookup(tables["scored"], airports)
    assert rows.count() == 6
    countries = {r[0]: r["flights"] for r in geography.country_summary(tables["scored"], airports).collect()}
    assert countries == {"X1": 2, "X2": 2, None: 2}
    assert rows.where(F.col("iso_country_code").isNull()).count() == 2
