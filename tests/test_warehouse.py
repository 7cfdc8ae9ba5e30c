import datetime as dt
from decimal import Decimal

from fleetpulse.operators import warehouse as W
from fleetpulse.plans.warehouse import Warehouse

from tests.conftest import rows
from tests.feeds import epoch, feeds, raw, trip


def test_vendor_dim_picks_most_frequent_spelling_and_tenant(spark):
    trips = [trip(vendor_id="Acme")] * 3 + [trip(vendor_id=" ACME ")] * 2 + \
        [trip(business_unit="OrgB", vendor_id="ACME")] * 2 + [trip(vendor_id="  ")]
    wh = Warehouse(spark, feeds(spark, trips=trips))
    assert rows(wh.vendor) == [(1, "acme", "Acme", "OrgA")]


def test_driver_dim_suspension_threshold(spark):
    def t(plate, nc):
        return trip(actual_cab_registration=plate, is_driver_nc="true" if nc else "false", actual_cab_fuel_type="Diesel")
    trips = [t("P1", i < 2) for i in range(4)] + [t("P2", i < 3) for i in range(4)]
    wh = Warehouse(spark, feeds(spark, trips=trips))
    assert rows(wh.driver, "plate", "status", "trip_count", "fuel_mode") == [
        ("P1", "active", 4, "Diesel"), ("P2", "suspended", 4, "Diesel")]


def test_team_hierarchy_teams_of_twenty(spark):
    riders = [{"business_unit": "OrgA", "office": "HQ", "stwid": str(1000 + i), "trip_date": "2024-01-10"}
              for i in range(41)]
    wh = Warehouse(spark, feeds(spark, riders=riders))
    members = wh.team_members
    sizes = rows(members.filter("not is_synthetic_manager").groupBy("team_id").count())
    assert sizes == [(1, 20), (2, 20), (3, 1)]
    assert rows(members.filter("is_synthetic_manager"), "employee_id", "team_id") == [(-3, 3), (-2, 2), (-1, 1)]


def test_trip_fact_keeps_latest_then_smallest_month(spark):
    end = epoch("2024-01-10 09:00:00")
    trips = [trip(trip_id="7", business_unit="OrgA", source_month="june", actual_start_epoch=end,
                  actual_end_epoch=end),
             trip(trip_id="7", business_unit="OrgB", source_month="july", actual_start_epoch=end,
                  actual_end_epoch=end),
             trip(trip_id="n/a"), trip(trip_id="8", trip_date="soon")]
    wh = Warehouse(spark, feeds(spark, trips=trips))
    assert rows(wh.trip, "trip_id", "org_id", "source_month", "status") == [(7, "OrgB", "july", "completed")]


def test_attendance_lateness_boundaries(spark):
    plan = "2024-01-10 08:00:00"
    trips = [trip(trip_id=str(i)) for i in range(1, 4)]

    def leg(i, late_seconds, status="Boarded"):
        import datetime as d
        pick = d.datetime.fromisoformat(plan) + d.timedelta(seconds=late_seconds)
        return {"business_unit": "OrgA", "trip_id": str(i), "stwid": str(100 + i), "trip_date": "2024-01-10",
                "planned_pickup_epoch": epoch(plan), "actual_pickup_epoch": epoch(pick.isoformat(sep=" ")),
                "boarding_status": status}
    riders = [leg(1, 600), leg(2, 601), leg(3, 0, "No Show")]
    wh = Warehouse(spark, feeds(spark, trips=trips, riders=riders))
    assert rows(wh.attendance, "employee_id", "status", "late_minutes") == [
        (101, "present", 10), (102, "late", 10), (103, "absent", 0)]


def test_cost_and_emission_rules(spark):
    trips = [trip(trip_id="1", actual_cab_fuel_type="Diesel", traveled_km="10", actualemployee_cnt="3"),
             trip(trip_id="2", actual_cab_fuel_type="Diesel", traveled_km="10", actualemployee_cnt="0"),
             trip(trip_id="3", actual_cab_fuel_type="DIESEL", traveled_km="10", actualemployee_cnt="3")]
    bills = [{"business_unit": "OrgA", "vendor": "Acme", "trip_id": "1", "total_trip_km": "0.1", "trip_cost": "100"},
             {"business_unit": "OrgA", "vendor": "Acme", "trip_id": "1", "total_trip_km": "0.2", "trip_cost": "100"},
             {"business_unit": "OrgA", "vendor": "Acme", "trip_id": "OverHead", "total_trip_km": "3",
              "trip_cost": "-5"}]
    wh = Warehouse(spark, feeds(spark, trips=trips, bills=bills))
    assert rows(wh.cost, "distance_km", "cost_per_km") == [(Decimal("0.100"), None),
                                                           (Decimal("0.200"), Decimal("500.0000"))]
    assert rows(wh.emission, "trip_id", "co2_grams", "co2_per_passenger_km") == [
        (1, Decimal("1700.00"), Decimal("56.667"))]


def test_typed_trip_feed_keeps_every_row(spark):
    trips = [trip(), trip(), trip(trip_id="x", trip_date="soon", actual_escort="N/A")]
    typed = W.type_trip_feed(raw(spark, "trip_feed", trips))
    assert typed.count() == 3
    assert rows(typed, "trip_date")[-1] == (None,)
    assert rows(typed.filter("trip_date is not null"), "trip_date") == [(dt.date(2024, 1, 10),)] * 2
