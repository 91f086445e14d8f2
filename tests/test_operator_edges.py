"""One small table per operator edge case."""

import pytest
from pyspark.sql import functions as F

from turnscope.functions import flag01, has_code, has_request, is_transfer_bag, lenient_date, lenient_number, lenient_timestamp
from turnscope.operators import charts, conform, regression, rollups, summaries
from turnscope.operators.assembly import assemble
from turnscope.operators.scoring import daily_classes, daily_difficulty, daily_top, percentile_ranks

KEY_COLS = ["company_id", "flight_number", "scheduled_departure_date_local",
            "scheduled_departure_station_code", "scheduled_arrival_station_code"]


def column(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def evaluate(spark, values, expr, dtype="string"):
    rows = column(spark, values, dtype).select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()
    return [r["r"] for r in rows]


def test_lenient_number(spark):
    assert evaluate(spark, ["3", "x", "NaN", None, "45.0", ""], lenient_number) == [3.0, 0.0, 0.0, 0.0, 45.0, 0.0]


def test_lenient_date_and_time(spark):
    dates = evaluate(spark, ["2025-07-01", "2025-07-01 00:00:00", "2025-07-01T08:00", "2025", "bad", None], lenient_date)
    assert [str(d) if d else None for d in dates] == ["2025-07-01", "2025-07-01", "2025-07-01", None, None, None]
    times = evaluate(spark, ["2025-07-01 08:05:00", "2025-07-01T08:05:00", "--:--", "08/01/2025 10:00", ""], lenient_timestamp)
    assert [str(t) if t else None for t in times] == ["2025-07-01 08:05:00", "2025-07-01 08:05:00", None, None, None]


def test_flag_text(spark):
    # Flag spellings as they occur in booking exports, padded with tabs and spaces.
    assert evaluate(spark, ["\ty\t", "true", "1", "N", "1.0", None, " Y ", "YES"], flag01) == [1, 1, 1, 0, 0, 0, 1, 1]


def test_request_text(spark):
    texts = ["wchr/umnr", "wheelchair", "WCHRX", "none", None, " ", "ÉWCHR", "MEDAL", "oxyg 2l", "\t"]
    assert evaluate(spark, texts, has_request) == [True, True, True, False, False, True, True, True, True, True]
    assert evaluate(spark, texts, lambda c: has_code(c, ["WCHC", "WCHR", "WCHS"])) == [
        True, False, False, False, False, False, False, False, False, False]
    assert evaluate(spark, texts, lambda c: has_code(c, ["UMNR"]))[0] is True
    assert evaluate(spark, texts, lambda c: has_code(c, ["MEDA", "STCR", "OXYG"])) == [
        False, False, False, False, False, False, False, False, True, False]


def test_transfer_bag_text(spark):
    assert evaluate(spark, ["Hot Transfer", "XFR", "non-connecting", "Origin", None, " conn bag "], is_transfer_bag) == [
        1, 1, 1, 0, 0, 1]


def _bookings(spark, rows, cols):
    return spark.createDataFrame(rows, cols)


def test_passenger_fallback(spark):
    base = "record_locator string, company_id string, flight_number string, scheduled_departure_date_local string, " \
           "scheduled_departure_station_code string, scheduled_arrival_station_code string, total_pax string"
    zero = _bookings(spark, [("A", "X", "1", "2025-01-01", "H", "D", "0"), ("B", "X", "1", "2025-01-01", "H", "D", None)], base)
    assert [r["total_pax"] for r in conform.booking_fallbacks(zero).orderBy("record_locator").collect()] == [1.0, 1.0]
    some = _bookings(spark, [("A", "X", "1", "2025-01-01", "H", "D", "0"), ("B", "X", "1", "2025-01-01", "H", "D", "3")], base)
    assert [r["total_pax"] for r in conform.booking_fallbacks(some).orderBy("record_locator").collect()] == [0.0, 3.0]


def test_child_fallback(spark):
    base = "record_locator string, company_id string, flight_number string, scheduled_departure_date_local string, " \
           "scheduled_departure_station_code string, scheduled_arrival_station_code string, is_child string"
    flags = _bookings(spark, [("A", "X", "1", "2025-01-01", "H", "D", "Y"), ("B", "X", "1", "2025-01-01", "H", "D", "N")], base)
    assert [r["child_count"] for r in conform.booking_fallbacks(flags).orderBy("record_locator").collect()] == [1.0, 0.0]
    digits = _bookings(spark, [("A", "X", "1", "2025-01-01", "H", "D", "Y"), ("B", "X", "1", "2025-01-01", "H", "D", "2")], base)
    assert [r["child_count"] for r in conform.booking_fallbacks(digits).orderBy("record_locator").collect()] == [0.0, 2.0]


def test_missing_key_column_fails(spark):
    df = spark.createDataFrame([("A", "X")], "record_locator string, company_id string")
    with pytest.raises(KeyError):
        conform.conform_bookings(df)
    with pytest.raises(KeyError):
        rollups.bag_transfer_flags(spark.createDataFrame([("X",) * 5], ", ".join(f"{c} string" for c in KEY_COLS)))


def test_booking_rollup_counts_rows_and_distinct_locators(spark):
    rows = [("R", "X", "1", "2025-01-01", "H", "D", 2), ("R", "X", "1", "2025-01-01", "H", "D", 2)]
    df = spark.createDataFrame(rows, "record_locator string, " + ", ".join(f"{c} string" for c in KEY_COLS) + ", total_pax bigint")
    r = rollups.booking_rollup(df).first()
    assert (r["total_pax"], r["pnr_count"]) == (4.0, 1)


def test_remark_with_only_a_locator_counts_on_every_leg(spark):
    legs = spark.createDataFrame(
        [("R", "X", "1", "2025-01-01", "H", "M"), ("R", "X", "2", "2025-01-01", "M", "D"), ("R", "X", "2", "2025-01-01", "M", "D")],
        "record_locator string, " + ", ".join(f"{c} string" for c in KEY_COLS),
    )
    remarks = spark.createDataFrame([(1, "R", "WCHR")], "remark_id bigint, record_locator string, special_service_request string")
    got = {r["flight_number"]: (r["ssr_total"], r["ssr_wheelchair"]) for r in rollups.ssr_rollup(legs, remarks).collect()}
    assert got == {"1": (1, 1), "2": (1, 1)}


def test_null_destination_matches_between_feeds(spark):
    key = ", ".join(f"{c} string" for c in KEY_COLS)
    flights = conform.clean_flights(spark.createDataFrame([("X", "1", "2025-01-01", "H", None)], key))
    bookings = spark.createDataFrame([("R", "X", "1", "2025-01-01", "H", None, 3)], "record_locator string, " + key + ", total_pax bigint")
    bags = spark.createDataFrame([("X", "1", "2025-01-01", "H", None, "T", "Origin")], key + ", bag_tag_unique_number string, bag_type string")
    out = assemble(flights, rollups.booking_rollup_keyed(bookings), rollups.bag_rollup_keyed(bags)).first()
    assert (out["total_pax"], out["pnr_count"], out["total_bags"]) == (3.0, 1, 1)


def _day_values(spark, rows, dtype="double"):
    return spark.createDataFrame(rows, f"i int, day string, x {dtype}").withColumn("day", F.to_date("day"))


def test_percentile_rank_ties_and_flat_days(spark):
    df = _day_values(spark, [(0, "2025-01-01", 10.0), (1, "2025-01-01", 20.0), (2, "2025-01-01", 20.0),
                             (3, "2025-01-01", 40.0), (4, "2025-01-01", None), (5, "2025-01-02", 7.0),
                             (6, "2025-01-02", 7.0), (7, "2025-01-02", None), (8, None, 3.0)])
    got = [r["x_pr"] for r in percentile_ranks(df, ["x"]).orderBy("i").collect()]
    assert got == [0.25, 0.625, 0.625, 1.0, None, 0.0, 0.0, 0.0, None]


def _classes(spark, scores):
    rows = [(i, "2025-01-01", s) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "i int, day string, difficulty_score double").withColumn("day", F.to_date("day"))
    return [r["difficulty_class"] for r in daily_classes(df).orderBy("i").collect()]


def test_classes(spark):
    assert _classes(spark, [1.0, 2.0, 3.0, 4.0, 5.0]) == ["Easy", "Easy", "Medium", "Difficult", "Difficult"]
    assert _classes(spark, [0.5, 0.5, 0.5]) == ["Difficult"] * 3
    assert _classes(spark, [0.5]) == ["Difficult"]
    assert _classes(spark, [None, None]) == ["Medium", "Medium"]
    assert _classes(spark, [1.0, None, 2.0]) == ["Easy", None, "Difficult"]


def test_null_day_is_unscored_and_left_out_of_the_top(spark):
    df = spark.createDataFrame(
        [("X", "1", None, 1.0), ("X", "2", "2025-01-01", 2.0), ("X", "3", "2025-01-01", 3.0)],
        "company_id string, flight_number string, day string, f double",
    ).withColumn("day", F.to_date("day"))
    for c in KEY_COLS[2:]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    scored = daily_difficulty(df, {"f": 1.0})
    row = scored.where(F.col("day").isNull()).first()
    assert (row["difficulty_score"], row["daily_rank"], row["difficulty_class"]) == (None, None, None)
    assert sorted(r["flight_number"] for r in daily_top(scored, 15).collect()) == ["2", "3"]


def test_ratio_profile_statistics(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, None), (3.0, None), (4.0, None)], "a double, b double")
    got = {r["ratio"]: r for r in summaries.ratio_profile(df, ["a", "b"]).collect()}
    assert got["a"]["p50"] == pytest.approx(2.5)
    assert got["a"]["p90"] == pytest.approx(3.7)
    assert got["a"]["std"] == pytest.approx(1.290994, rel=1e-6)
    assert got["b"]["count"] == 1 and got["b"]["std"] is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (15.0,), (30.0,)], "v double")
    bins = {r["bin"]: r["n"] for r in charts.histogram(df, F.col("v")).collect() if r["n"]}
    assert bins == {1: 1, 16: 1, 30: 1}
    flat = charts.histogram(spark.createDataFrame([(5.0,), (5.0,)], "v double"), F.col("v")).collect()
    assert len(flat) == 30 and flat[0]["lo"] == 4.5 and flat[-1]["hi"] == 5.5
    assert [r["bin"] for r in flat if r["n"]] == [16]
    assert charts.histogram(spark.createDataFrame([(None,)], "v double"), F.col("v")).count() == 0


def test_simple_slope_thresholds(spark):
    five = spark.createDataFrame([(float(i), float(2 * i)) for i in range(5)], "pax_load_factor double, departure_delay_minutes double")
    assert regression.load_delay_slope(five).first()["load_vs_delay_slope"] is None
    flat = spark.createDataFrame([(0.5, float(i)) for i in range(6)], "pax_load_factor double, departure_delay_minutes double")
    assert regression.load_delay_slope(flat).first()["load_vs_delay_slope"] == 0.0


def _driver_rows(spark, n, constant=False):
    rows = []
    for i in range(n):
        a, b, c = float(i % 7), float((i * 3) % 5), float((i * 5) % 11)
        d = 1.0 if constant else float((i * i) % 13)
        rows.append(("DST", a, b, c, d, 0.1 * a + 0.2 * b - 0.05 * c + 0.01 * d + 0.001 * (i % 3)))
    cols = "scheduled_arrival_station_code string, neg_slack_minutes double, pax_load_factor double, " \
           "transfer_bag_ratio double, special_needs_ratio double, difficulty_score double"
    return spark.createDataFrame(rows, cols)


def test_overall_drivers_minimum_rows_and_constant_feature(spark):
    assert all(r["coef"] is None for r in regression.overall_drivers(_driver_rows(spark, 19)).collect())
    got = {r["feature"]: r["coef"] for r in regression.overall_drivers(_driver_rows(spark, 40, constant=True)).collect()}
    assert got["special_needs_ratio"] == 0.0
    assert all(v is not None for v in got.values())


def test_destination_drivers_skip_small_destinations_without_back_fill(spark):
    sizes = {"A": 4, "B": 2, "C": 2, "D": 4, "E": 2, "F": 9}
    rows = []
    for dest, k in sizes.items():
        for i in range(k):
            rows.append((dest, float(i), float(i % 2), float(i * i), 0.0, 1.0 if dest != "F" else 0.1 * i))
    cols = "scheduled_arrival_station_code string, neg_slack_minutes double, pax_load_factor double, " \
           "transfer_bag_ratio double, special_needs_ratio double, difficulty_score double"
    scored = spark.createDataFrame(rows, cols)
    top = summaries.top_destinations(scored, 5)
    assert sorted(r[1] for r in top.collect()) == ["A", "B", "C", "D", "E"]
    kept = {r["destination"] for r in regression.destination_drivers(scored, top, min_flights=3).collect()}
    assert kept == {"A", "D"}
