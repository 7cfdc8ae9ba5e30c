"""Late feed rows folded into the warehouse against a full load of old and new rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import quality as Q
from fleetpulse.operators import warehouse as W
from fleetpulse.plans import jobs
from fleetpulse.plans.refresh import DIMENSIONS, RefreshableWarehouse
from fleetpulse.plans.warehouse import Warehouse
from fleetpulse.sources.feeds import load_feeds, read_table

from tests.feeds import epoch, feeds, trip


def as_of():
    return F.lit("2026-08-10").cast("date")


def contents(df):
    """All rows with their columns in a fixed order."""
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


def assert_equals_full_load(refreshed, full):
    for name in [*DIMENSIONS, *Warehouse.SORT_KEY]:
        assert contents(refreshed.read(name)) == contents(getattr(full, name)), name
    typed = {"trip_feed": full.typed_trips, "rider_feed": full.typed_riders, "bill_feed": full.typed_bills,
             "alert_feed": full.typed_alerts, "rating_feed": full.typed_ratings}
    assert contents(refreshed.read("flags")) == contents(Q.load_flags(full.feeds, typed, full.trip))
    assert contents(refreshed.read("benchmark")) == contents(
        W.default_targets(full.trip, refreshed.read("targets"), as_of()))


@pytest.fixture
def arrivals(spark, data_root):
    return {feed: read_table(spark, f"{data_root}/sf0.001", name) for feed, name in jobs.ARRIVALS.items()}


@pytest.fixture
def full(spark, data_root, arrivals):
    rows = load_feeds(spark, f"{data_root}/sf0.001")
    joint = {feed: df.unionByName(arrivals[feed].select(*df.columns)) if feed in arrivals else df for feed, df in rows.items()}
    wh = Warehouse(spark, joint, as_of())
    wh.materialize()
    return wh


def test_a_refreshed_warehouse_equals_a_full_load(spark, data_root, arrivals, full, tmp_path):
    start = Warehouse(spark, load_feeds(spark, f"{data_root}/sf0.001"), as_of())
    start.materialize()
    targets = read_table(spark, f"{data_root}/sf0.001", "metric_targets")
    refreshed = RefreshableWarehouse.create(start, str(tmp_path), targets, as_of())
    for number, batches in enumerate(([4, 1], [2, 3, 5])):
        rows = {feed: df.where(F.col("batch_no").isin(*batches)) for feed, df in arrivals.items()}
        assert refreshed.apply([str(number)], rows)
    assert_equals_full_load(refreshed, full)
    again = RefreshableWarehouse(spark, str(tmp_path), as_of())
    assert not again.apply(["0"], rows)
    assert contents(again.read("cost")) == contents(full.cost)


def test_new_names_riders_and_late_trips(spark, tmp_path):
    """Made-up rows: a vendor and a cab that move all numbers, a rider known only by a rating, an orphan whose trip comes."""
    leg = {"business_unit": "OrgA", "office": "HQ", "product_type": "CAB", "trip_date": "2024-01-10", "stwid": "7",
           "signintype": "LOGIN", "boarding_status": "Boarded", "actual_pickup_epoch": epoch("2024-01-10 08:00:00")}
    bill = {"business_unit": "OrgA", "vendor": "Acme", "total_trip_km": "10", "trip_cost": "100",
            "cycle_start": "January 1, 2024, 12:00 AM"}
    alert = {"business_unit": "OrgA", "event_id": "e1", "event_type": "SOS", "start_time": "January 10, 2024, 8:00 AM",
             "severity": "Sev-1"}
    first = dict(trips=[trip(trip_id="1"), trip(trip_id="1", source_month="february"), trip(trip_id="3", vendor_id="Zeta")],
                 riders=[{**leg, "trip_id": "1"}, {**leg, "trip_id": "2", "stwid": "8"}, {**leg, "trip_id": None}],
                 bills=[{**bill, "trip_id": "2"}, {**bill, "trip_id": "2"}], alerts=[{**alert, "trip_id": "2"}],
                 ratings=[{"business_unit": "OrgA", "trip_id": "2", "stwid": "9", "driver_rating": "4"}])
    late = dict(trips=[trip(trip_id="2", vendor_id="Aardvark", actual_cab_registration="AA00", trip_date="February 3, 2024"),
                       trip(trip_id="1", business_unit="OrgB", actual_end_epoch=epoch("2024-01-10 09:00:00")),
                       trip(trip_id="n/a")],
                riders=[{**leg, "trip_id": "3", "stwid": "9"}, {**leg, "trip_id": None, "planned_km": "-1"}],
                bills=[{**bill, "trip_id": "4", "trip_cost": "-5"}],
                alerts=[{**alert, "trip_id": "3", "event_id": "e2", "severity": "False"}])
    start = Warehouse(spark, feeds(spark, **first), as_of())
    full = Warehouse(spark, feeds(spark, **{kind: first[kind] + late.get(kind, []) for kind in first}), as_of())
    start.materialize()
    full.materialize()
    targets = spark.createDataFrame([("OrgZ", "m", 1)], "org_id string, metric_name string, n int").selectExpr(
        "org_id", "metric_name", "cast(n as decimal(10,3)) target_value", "cast(null as decimal(10,3)) threshold_value",
        "date'2024-01-01' effective_from")
    refreshed = RefreshableWarehouse.create(start, str(tmp_path), targets, as_of())
    before = RefreshableWarehouse(spark, str(tmp_path)).tables
    raw = feeds(spark, **late)
    refreshed.apply(["late"], {feed: raw[feed] for feed in jobs.ARRIVALS})
    assert_equals_full_load(refreshed, full)
    changes = {r.trip_id: (r.change, r.org_id, r.legs) for r in refreshed.changed_trips(before).collect()}
    assert changes == {1: ("updated", "OrgB", 1), 2: ("inserted", "OrgA", 1)}
