import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetpulse.operators import detectors as D
from fleetpulse.operators import rules as R
from fleetpulse.operators.windows import dense_anchor
from fleetpulse.plans.context import Analytics

from tests.conftest import rows
from tests.feeds import epoch, feeds, trip


def test_dense_anchor_ignores_sparse_tail(spark):
    def days(n10, n20):
        return [(dt.date(2024, 1, 10),)] * n10 + [(dt.date(2024, 1, 20),)] * n20
    for data, want in [(days(20, 19), dt.date(2024, 1, 10)), (days(19, 19), dt.date(2024, 1, 20))]:
        df = spark.createDataFrame(data, "d date").withColumn("org_id", F.lit("A"))
        assert rows(dense_anchor(df, "d"), "anchor") == [(want,)]


def _delay_trips(route_office, delays, day=10):
    out = []
    for i, d in enumerate(delays):
        sched = f"2024-01-{day:02d} 09:00:00"
        actual = (dt.datetime.fromisoformat(sched) + dt.timedelta(minutes=d)).isoformat(sep=" ")
        out.append(trip(trip_id=f"{route_office}{i}".replace("R", "9"), office=route_office,
                        trip_date=f"January {day}, 2024", planned_end_epoch=epoch(sched),
                        actual_start_epoch=epoch(sched), actual_end_epoch=epoch(actual)))
    return out


def test_delay_breach_severity_cases(spark):
    cases = {"R1": [15, 15, 15], "R2": [0, 0, 0, 16], "R3": [0, 0, 60], "R4": [16, 16, 16], "R5": [90, 90]}
    trips = [t for office, ds in cases.items() for t in _delay_trips(office, ds)]
    trips += [trip(trip_id=str(500 + i), office="filler", trip_date="January 10, 2024") for i in range(20)]
    a = Analytics(spark, feeds(spark, trips=trips))
    got = a.delay_breach.join(a.route.select("route_id", "office"), "route_id")
    assert rows(got, "office", "severity") == [("R2", "medium"), ("R3", "high"), ("R4", "critical")]


def test_slab_bands_and_misbilling(spark):
    bills = spark.createDataFrame(
        [("A", "Short", 5.0, 200.0, 1)] * 20 + [("A", "Long", 15.0, 500.0, 1)] * 20 + [("A", "Long", 5.0, 500.0, 2)] * 3,
        "org_id string, slab_name string, km double, amount double, vendor_id int").withColumn(
        "trip_id", F.lit(1).cast("bigint"))
    bands = D.slab_bands(bills.filter("vendor_id = 1"), 20, 5)
    assert rows(bands, "slab_name", "lo_km", "hi_km", "expected_cost") == [
        ("Long", 10.0, 1030.0, 500.0), ("Short", 0.0, 10.0, 200.0)]
    mis = D.misbilled_trips(bills, bands)
    assert rows(mis.groupBy("vendor_id").agg(F.count("*"), F.sum("discrepancy"))) == [(2, 3, 900.0)]


def test_cost_divergence_peer_gaps(spark):
    costs = spark.createDataFrame(
        [("A", v, dt.date(2024, 1, 10), float(m)) for v, m in [(1, 10), (2, 10), (3, 16)] for _ in range(3)],
        "org_id string, vendor_id bigint, cost_date date, cost_per_km double")
    stats = spark.createDataFrame([(1, 10.0), (2, 10.0), (3, 16.0)], "vendor_id bigint, cost_per_km double")
    window = spark.createDataFrame([("A", dt.date(2024, 1, 3))], "org_id string, start_date date")
    rules = R.effective_rules(spark.createDataFrame([("A",)], "org_id string"),
                              spark.createDataFrame([], "org_id string, signal_type string, params string, "
                                                        "gate_mode string, notification_cadence string"),
                              spark.createDataFrame([], "org_id string"))
    got = D.cost_divergence(costs, stats, window, rules)
    assert [(v, round(g, 4), s) for v, g, s in rows(got, "vendor_id", "gap_peer", "severity")] == [
        (1, 0.2308, "medium"), (2, 0.2308, "medium"), (3, 0.6, "critical")]


def test_escort_night_boundaries(spark):
    def t(i, hhmm):
        dep = f"2024-01-10 {hhmm}:00"
        return trip(trip_id=str(i), actual_escort="false", actual_start_epoch=epoch(dep),
                    actual_end_epoch=epoch(dep), trip_direction="LOGOUT")
    trips = [t(1, "20:59"), t(2, "21:00"), t(3, "05:59"), t(4, "06:00")]
    riders = [{"business_unit": "OrgA", "trip_id": str(i), "stwid": str(100 + i), "gender": "FEMALE",
               "trip_date": "2024-01-10"} for i in range(1, 5)]
    a = Analytics(spark, feeds(spark, trips=trips, riders=riders))
    assert rows(a.escort_violations, "trip_id") == [(2,), (3,)]
    comp = a.escort_compliance.filter("trip_direction = 'LOGOUT'")
    assert rows(comp, "total_legs", "unescorted_legs", "compliance_pct") == [(2, 2, 0.0)]


def test_exact_aggregates_ignore_partitioning(spark):
    import statistics
    from decimal import Decimal

    from fleetpulse.functions.frames import exact_mean, exact_std_pop
    values = [Decimal(f"{(i * 7919) % 1000 / 100:.2f}") for i in range(500)] + [Decimal("-3.25"), Decimal("0.05")]
    df = spark.createDataFrame([(v,) for v in values], "x decimal(10,2)")
    want_mean = float(sum(values) / len(values))
    want_std = statistics.pstdev([float(v) for v in values])
    results = set()
    for parts in (1, 3, 17):
        r = df.repartition(parts).agg(exact_mean("x", 2).alias("m"), exact_std_pop("x", 2).alias("s")).first()
        results.add((r["m"], r["s"]))
    assert len(results) == 1
    mean, std = results.pop()
    assert abs(mean - want_mean) < 1e-9 and abs(std - want_std) < 1e-9


def test_audited_bills_stay_where_they_are(spark):
    """Only the small rate card moves, even where tables are too large to be broadcast unasked."""
    costs = spark.createDataFrame(
        [("A", i, 1, "near" if i % 2 else "far", Decimal(100), Decimal(5 if i % 2 else 50)) for i in range(80)]
        + [("A", 90, 1, "far", Decimal(300), Decimal(6)), ("A", 91, 1, "far", Decimal(300), None)],
        "org_id string, trip_id bigint, vendor_id bigint, slab_name string, amount decimal(12,2), trip_km decimal(10,3)")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        bills = D.slab_bills(costs)
        found = D.misbilled_trips(bills, D.slab_bands(bills, 20, 5).localCheckpoint())
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert rows(found, "trip_id", "billed_slab", "band_slab", "discrepancy") == [(90, "far", "near", 200.0)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
