"""Tables are written when they are needed, each once."""

import os

from fleetpulse.plans.context import Analytics
from fleetpulse.plans.refresh import RefreshableWarehouse
from fleetpulse.plans.warehouse import Warehouse

from tests.feeds import feeds, trip

RIDER = {"business_unit": "OrgA", "office": "HQ", "product_type": "CAB", "trip_date": "2024-01-10", "trip_id": "1", "stwid": "7"}
BILL = {"business_unit": "OrgA", "vendor": "Acme", "trip_id": "1", "total_trip_km": "10", "trip_cost": "100"}
RATING = {"business_unit": "OrgA", "trip_id": "1", "stwid": "7", "driver_rating": "4"}


def _warehouse(spark, kind=Warehouse):
    wh = kind(spark, feeds(spark, trips=[trip(trip_id="1")], riders=[RIDER], bills=[BILL], ratings=[RATING]))
    return wh, wh.write_to()


def test_costs_need_no_rider_tables(spark):
    wh, root = _warehouse(spark)
    assert not os.path.exists(root)
    assert [r.route_id for r in wh.cost.collect()] == [1]
    assert sorted(os.listdir(root)) == ["cost", "driver", "route", "schemas", "trip", "typed_bills", "typed_trips", "vendor"]


def test_another_session_goes_on_from_the_written_tables(spark):
    wh, root = _warehouse(spark)
    assert wh.vendor.count() == 1
    again = Warehouse(spark, wh.feeds).attach(root)
    assert all(f"{root}/vendor/" in path for path in again.vendor.inputFiles())
    assert again.cost.count() == 1 and "cost" not in os.listdir(root)


def test_ratings_need_only_the_known_riders(spark):
    wh, root = _warehouse(spark)
    assert [r.employee_id for r in wh.feedback.collect()] == [7]
    assert sorted(os.listdir(root)) == ["employee", "feedback", "schemas"]


def test_anchors_read_the_stored_fact(spark):
    wh, root = _warehouse(spark, Analytics)
    assert [r.anchor.isoformat() for r in wh.anchors("attendance").collect()] == ["2024-01-10"]
    assert "attendance" in os.listdir(root) and "cost" not in os.listdir(root)


def test_a_refreshable_warehouse_writes_its_tables_once(spark, tmp_path):
    wh, root = _warehouse(spark)
    refreshed = RefreshableWarehouse.create(wh, str(tmp_path), wh.table("metric_targets"))
    assert refreshed.read("cost").count() == 1
    assert not os.path.exists(root)
