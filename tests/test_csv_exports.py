"""Reading CSV exports with other date formats and padded flight numbers."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from turnscope.functions.parsing import iso_text, lenient_date, lenient_timestamp
from turnscope.sources import ExportFormat, load_csv_inputs, read_airports_csv, read_csv_export, write_csv


@pytest.mark.parametrize(
    ("pattern", "text", "expected"),
    [
        ("MM/dd/yyyy", "07/04/2025", dt.date(2025, 7, 4)),
        ("MM/dd/yyyy", "13/04/2025", None),
        ("MM/dd/yyyy", "02/30/2025", None),
        ("MM/dd/yyyy", "7/4/2025", None),
        ("MM/dd/yyyy", "07/04/2025\n", None),
        ("MM/dd/yyyy", "2025-07-04", None),
        ("dd.MM.yyyy", "04.07.2025", dt.date(2025, 7, 4)),
        ("dd.MM.yyyy", "04x07x2025", None),
        ("yyyyMMdd", "20250704", dt.date(2025, 7, 4)),
        ("MM/dd/yyyy", None, None),
    ],
)
def test_dates_of_other_shapes(spark, pattern, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(lenient_date(iso_text("t", pattern)).alias("d")).first()
    assert row.d == expected


def test_times_of_other_shapes(spark):
    times = spark.createDataFrame([("07/04/2025 18:05",), ("07/04/2025",), ("07/04/2025 25:00",)], "t string")
    found = times.select(lenient_timestamp(iso_text("t", "MM/dd/yyyy HH:mm")).alias("at")).collect()
    assert [row.at for row in found] == [dt.datetime(2025, 7, 4, 18, 5), None, None]
    with pytest.raises(ValueError, match="date pattern"):
        iso_text("t", "MM/yyyy")


def write(folder, name, text):
    with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as file:
        file.write(text)


KEY = "company_id,flight_number,scheduled_departure_date_local,scheduled_departure_station_code,scheduled_arrival_station_code"


def test_exports_meet_on_conformed_keys(spark, scratch_dir):
    # Made-up feeds; the quoted remark holds a comma, quotes and a line break.
    write(scratch_dir, "flight_legs", f"{KEY},actual_departure_datetime_local\nXX,0007,07/04/2025,AAA,NA,NULL\nXX,000,bad,AAA,BBB,n/a \nXX,07A,07/04/2025,AAA,BBB,\n")
    write(scratch_dir, "booking_legs", f"record_locator,{KEY}\nR1,XX,7,07/04/2025,AAA,\n")
    write(scratch_dir, "bag_tags", f"{KEY},bag_type\nXX,00000000000000000000000000007,07/04/2025,AAA,NA,#N/A N/A\n")
    export = ExportFormat(dates="MM/dd/yyyy", numeric_flight_numbers=True)
    inputs = load_csv_inputs(spark, scratch_dir, export)
    assert inputs.remarks is None and inputs.airports is None
    keys = ["flight_number", "scheduled_departure_date_local", "scheduled_arrival_station_code"]
    assert [tuple(row) for row in inputs.flights.select(*keys, "actual_departure_datetime_local").collect()] == [
        ("7", "2025-07-04", None, None), ("0", None, "BBB", "n/a "), ("07A", "2025-07-04", "BBB", None)
    ]
    for feed in (inputs.bookings, inputs.bags):
        assert tuple(feed.select(*keys).first()) == ("7", "2025-07-04", None)
    assert inputs.bags.first().bag_type is None
    write(scratch_dir, "ssr_remarks", 'record_locator,special_service_request\nR1," WCHR, ""two""\nlines "\n')
    assert load_csv_inputs(spark, scratch_dir, export).remarks.first().special_service_request == ' WCHR, "two"\nlines '


@pytest.mark.parametrize("missing", ["flight_legs", "booking_legs", "bag_tags"])
def test_a_missing_feed_is_an_error(spark, scratch_dir, missing):
    for name in {"flight_legs", "booking_legs", "bag_tags"} - {missing}:
        write(scratch_dir, name, f"{KEY}\n")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_csv_inputs(spark, scratch_dir)


def test_padded_airport_headers_and_the_country_na(spark, scratch_dir):
    write(scratch_dir, "airports", ' airport_iata_code , iso_country_code\nAAA,NA\nBBB,\nCCC,""\n')
    airports = read_airports_csv(spark, os.path.join(scratch_dir, "airports.csv"))
    assert [tuple(row) for row in airports.orderBy(F.col("airport_iata_code")).collect()] == [("AAA", "NA"), ("BBB", None), ("CCC", None)]


def test_a_large_table_becomes_many_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("turnscope.sources.sinks.CSV_FILE_ROWS", 10)
    path = os.path.join(scratch_dir, "numbers.csv")
    write_csv(spark.range(35).coalesce(1), path)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == 4
    assert read_csv_export(spark, path, "id long").count() == 35
