"""Whole jobs: outputs, reruns, failures before writing, and the CSV round trip."""

import json
import os

import pytest

from tests.frames import assert_same_rows
from turnscope.plans.explanation import headline_summary, run_explanation
from turnscope.plans.scoring import run_scoring
from turnscope.sources import sinks
from turnscope.sources.tables import FlightInputs, load_inputs

OUTPUTS = ["features", "scored", "difficulty_scores_csv", "eda_summary_json", "daily_top_csv",
           "hist_departure_delay", "hist_slack", "scatter_load_vs_delay", "scatter_transfer_vs_difficulty"]


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return load_inputs(spark, os.path.join(data_root, "sf0.01"))


def test_scoring_run_writes_every_output_and_reruns_identically(spark, inputs, scratch_dir):
    first = run_scoring(spark, inputs, scratch_dir).toPandas()
    assert all(os.path.exists(os.path.join(scratch_dir, o, "_SUCCESS")) for o in OUTPUTS)
    again = run_scoring(spark, inputs, scratch_dir).toPandas()
    assert_same_rows(again, first, rel=0, abs_=0)
    record = [json.loads(line) for p in sorted(os.listdir(os.path.join(scratch_dir, "eda_summary_json")))
              if p.endswith(".json") for line in open(os.path.join(scratch_dir, "eda_summary_json", p))]
    assert len(record) == 1 and "wheelchair_ratio" in record[0] and "p90" in record[0]["wheelchair_ratio"]


def test_scoring_run_fails_before_writing_without_bag_type(spark, inputs, scratch_dir):
    broken = FlightInputs(inputs.flights, inputs.bookings, inputs.bags.drop("bag_type"), inputs.remarks)
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(KeyError):
        run_scoring(spark, broken, out)
    assert not os.path.exists(out)
    no_key = FlightInputs(inputs.flights, inputs.bookings.drop("flight_number"), inputs.bags, inputs.remarks)
    with pytest.raises(KeyError):
        run_scoring(spark, no_key, out)
    assert not os.path.exists(out)


def test_explanation_and_headline_read_the_persisted_table(spark, inputs, scratch_dir):
    run_scoring(spark, inputs, scratch_dir)
    scored = spark.read.parquet(os.path.join(scratch_dir, "scored"))
    rows = run_explanation(spark, scored, inputs.airports, os.path.join(scratch_dir, "explained")).toPandas()
    assert {"destinations", "drivers", "countries"} <= set(rows["section"])
    for name in ["station_summary", "station_daily_summary", "driver_coefficients", "destination_driver_coeffs",
                 "country_summary", "top10_destinations", "top10_countries", "insight_rows"]:
        assert os.path.exists(os.path.join(scratch_dir, "explained", name + "_csv", "_SUCCESS"))
    no_airports = run_explanation(spark, scored, None, os.path.join(scratch_dir, "explained2")).toPandas()
    assert "countries" not in set(no_airports["section"])
    head = headline_summary(scored).first()
    assert 0 <= head["pct_tight_turn"] <= 100 and len(head["top_destinations"]) == 5


def test_csv_export_round_trips_awkward_text(spark, scratch_dir):
    # Made-up rows with commas, quotes, newlines, empty text and nulls.
    rows = [("a,b", 'say "hi"', 1.0000000000000002), ("line\nbreak", "", None), (None, "x", -0.0)]
    df = spark.createDataFrame(rows, "s string, t string, d double")
    path = os.path.join(scratch_dir, "csv")
    sinks.write_csv(df, path)
    back = sinks.read_csv_export(spark, path, "s string, t string, d double")
    assert_same_rows(back.toPandas(), df.toPandas(), rel=0, abs_=0)
    header = open([os.path.join(path, p) for p in sorted(os.listdir(path)) if p.endswith(".csv")][0]).readline()
    assert header.strip() == "s,t,d"
