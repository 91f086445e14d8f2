"""Turn teams, late departures, feed lateness and scoring scenarios against direct computations."""

import datetime as dt
import os
import random
from collections import Counter

import numpy as np
import pytest

from turnscope.operators.late_risk import late_departure_risk
from turnscope.operators.turn_teams import turn_team_demand

TURN = "scheduled_departure_station_code string, scheduled_departure_datetime_local timestamp_ntz, scheduled_ground_time_minutes double, difficulty_class string"


def demand_by_minute(turns):
    """Counts the turns in progress in every minute of every day with a departure."""
    rows = set()
    days = Counter((station, departure.date()) for station, departure, _, _ in turns if departure)
    for (station, day), departures in days.items():
        every, difficult = [], []
        for minute in range(24 * 60):
            now = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=minute)
            there = [kind for place, end, ground, kind in turns if end and place == station and end - dt.timedelta(minutes=ground) <= now < end]
            every.append(len(there))
            difficult.append(there.count("Difficult"))
        start = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=every.index(max(every))) if max(every) else None
        rows.add((station, day, departures, max(every), start, max(difficult)))
    return rows


def test_turn_teams_match_a_count_of_every_minute(spark):
    draw = random.Random(4)
    begin = dt.datetime(2025, 3, 1)
    turns = [
        (draw.choice("AB"), begin + dt.timedelta(minutes=draw.randrange(5 * 1440)), float(draw.choice([0, -5, 30, 45, 200, 2000])), draw.choice(["Easy", "Difficult", None]))
        for _ in range(60)
    ]
    turns += [("C", None, 30.0, "Easy"), ("D", begin, 0.0, "Difficult"), ("E", begin + dt.timedelta(days=2), 2880.0, "Difficult"), ("E", begin + dt.timedelta(days=1, hours=3), 0.0, "Easy")]
    found = turn_team_demand(spark.createDataFrame(turns, TURN))
    assert {tuple(row) for row in found.collect()} == demand_by_minute(turns)


KEY = ("XX", "1", "2025-08-01", "AAA", "BBB")
KEY_SCHEMA = "company_id string, flight_number string, scheduled_departure_date_local string, scheduled_departure_station_code string, scheduled_arrival_station_code string"


RISK = "flight int, day date, sched_dep_hour int, neg_slack_minutes double, pax_load_factor double, transfer_bag_ratio double, special_needs_ratio double, departure_delay_minutes double"


def delayed_flights(days, flights, seed=1):
    draw = np.random.default_rng(seed)
    rows = []
    for number in range(flights):
        hour, load = int(draw.integers(5, 23)), float(draw.uniform(0.3, 1))
        late = draw.random() < 1 / (1 + np.exp(4 - hour / 5 - load))
        delay = None if number % 20 == 0 else 7.0 if late else -2.0
        day = None if number % days == 0 else dt.date(2025, 1, 1) + dt.timedelta(days=number % days)
        rows.append((number, day, hour, float(draw.integers(-40, 20)), load, float(draw.random()), 0.05, delay))
    return rows


def log_loss(late, chance):
    chance = np.clip(chance, 1e-12, 1 - 1e-12)
    return -np.mean(np.where(late, np.log(chance), np.log(1 - chance)))


def test_late_risk_is_better_than_shares(spark):
    rows = [row for row in late_departure_risk(spark.createDataFrame(delayed_flights(12, 5000), RISK)).collect() if row.departure_delay_minutes is not None]
    late, chance = np.array([row.departure_delay_minutes > 0 for row in rows]), np.array([row.late_probability for row in rows])
    hours = np.array([row.sched_dep_hour for row in rows])
    by_hour = np.array([late[hours == hour].mean() for hour in hours])
    assert ((chance >= 0) & (chance <= 1)).all()
    assert log_loss(late, chance) < log_loss(late, np.full(len(late), late.mean())) - 0.05
    assert log_loss(late, chance) < log_loss(late, by_hour) + 0.005


def test_a_days_own_delays_change_nothing_on_that_day(spark):
    rows = delayed_flights(4, 200)
    day = rows[1][1]
    changed = [(*row[:-1], -row[-1] if row[1] == day and row[-1] is not None else row[-1]) for row in rows]
    before, after = ({row.flight: row.late_probability for row in late_departure_risk(spark.createDataFrame(table, RISK)).collect()} for table in (rows, changed))
    assert len(before) == len(rows)
    assert all(before[row[0]] == after[row[0]] for row in rows if row[1] == day)
    assert any(before[row[0]] != after[row[0]] for row in rows if row[1] != day)


def test_late_risk_without_other_days_is_null(spark):
    one_day = [row for row in delayed_flights(4, 40) if row[1] is None]
    unknown = [(*row[:-1], None) for row in delayed_flights(4, 40) if row[1] is not None]
    found = late_departure_risk(spark.createDataFrame(one_day + unknown, RISK)).collect()
    assert len(found) == 40
    assert all((row.late_probability is None) == (row.day is None) for row in found)
    assert late_departure_risk(spark.createDataFrame([], RISK)).count() == 0
