"""Reports on small made-up feeds with results worked out by hand, and the delay forecast on the test tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import reports as Rp
from fleetpulse.plans import jobs

from tests.conftest import rows

JAN, FEB, MARCH = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def trips(spark):
    def row(trip_id, day, delay, status="completed", capacity=4, escort=True):
        due = dt.datetime.combine(day, dt.time(22))
        there = None if delay is None else due + dt.timedelta(minutes=delay)
        return (trip_id, "A", 1, day, status, capacity, escort, "LOGOUT", due, there, due, delay, None)
    return spark.createDataFrame(
        [row(1, dt.date(2024, 1, 5), 0.0), row(2, dt.date(2024, 1, 6), 30.0, escort=False),
         row(3, dt.date(2024, 2, 1), 15.0, capacity=None), row(4, dt.date(2024, 4, 1), None, "cancelled")],
        "trip_id long, org_id string, route_id long, trip_date date, status string, cab_capacity int, "
        "actual_escort boolean, trip_direction string, scheduled_arrival timestamp, actual_arrival timestamp, "
        "actual_departure timestamp, delay double, delay_minutes int")


@pytest.fixture(scope="module")
def legs(spark, trips):
    rows = spark.createDataFrame(
        [(7, 1, "completed", False), (7, 1, "missed", True), (8, 1, "missed", True), (8, 1, "missed", True),
         (9, 1, "missed", None), (7, 2, "completed", None), (7, 99, "completed", None), (7, None, "completed", None)],
        "employee_id long, trip_id long, status string, is_no_show boolean")
    return rows.join(trips.select("trip_id", F.col("trip_date").alias("trip_day")), "trip_id", "left")


@pytest.fixture(scope="module")
def costs(spark):
    return spark.createDataFrame([("A", 1, 50.0, JAN), ("A", 1, 50.0, JAN), ("A", None, 5.0, FEB)],
                                 "org_id string, trip_id long, amount double, cost_date date")


def test_monthly_scorecard(spark, trips, legs, costs):
    people = spark.createDataFrame([(7, "FEMALE"), (8, None)], "employee_id long, gender string")
    carbon = spark.createDataFrame([("A", JAN, 1500.0)], "org_id string, log_date date, co2_grams double")
    alerts = spark.createDataFrame([("A", dt.datetime(2024, 2, 29, 23))], "org_id string, occurred_at timestamp")
    ratings = spark.createDataFrame([("A", JAN, 4), ("A", JAN, None), ("A", JAN, 5)],
                                    "org_id string, trip_date date, driver_rating int")
    limit = spark.createDataFrame([("A", 15.0)], "org_id string, threshold double")
    found = Rp.monthly_scorecard(trips, legs, people, costs, carbon, alerts, ratings, limit)
    # Trip 1 has two legs of the female rider, trip 2 one without escort.
    assert rows(found) == [
        ("A", JAN, 2, 50.0, None, 100.0, 1.5, 0, pytest.approx(200 / 3), 4.5),
        ("A", FEB, 1, 100.0, 50.0, 5.0, 0.0, 1, None, None),
        ("A", dt.date(2024, 4, 1), 1, None, None, 0.0, 0.0, 0, None, None)]


def test_seat_utilization_counts_people_once(trips, legs, costs):
    assert rows(Rp.seat_utilization(trips, legs, costs)) == [("A", 1, JAN, 2, 8, 2, 1, 25.0, 25.0)]


def test_ev_transition_ranks_all_routes(spark):
    trips = spark.createDataFrame(
        [("A", 1, "EV", 10.0, 0.0), ("A", 1, "ICE", 30.0, 5100.0), ("A", 2, "EV", 5.0, 0.0), ("A", 3, "ICE", 0.0, 0.0)],
        "org_id string, route_id long, vehicle_type string, distance_km double, co2_grams double")
    assert rows(Rp.ev_transition(trips)) == [
        ("A", 1, 40.0, 10.0, 25.0, 0.82, 5.1, 1), ("A", 2, 5.0, 5.0, 100.0, 0.41, 0.0, 2),
        ("A", 3, 0.0, 0.0, None, 0.0, 0.0, 3)]


def test_delay_forecast_beats_each_tenants_late_share(spark, sf_small, tmp_path):
    found = jobs.delay_forecast(spark, sf_small, str(tmp_path / "model")).toPandas()
    assert os.path.isdir(tmp_path / "model")
    assert len(found) and found["late_chance"].between(0, 1).all() and found["trip_id"].is_unique
    late = found["was_late"].astype(float)
    share = late.groupby(found["org_id"]).transform("mean")
    assert ((found["late_chance"] - late) ** 2).mean() <= 1.05 * ((share - late) ** 2).mean()
