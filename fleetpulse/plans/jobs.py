"""One function per published query: ``f(spark, data_dir) -> DataFrame``.

Each opens the data folder's warehouse (whose tables are written once per
session, see :func:`fleetpulse.plans.open.open_analytics`) and returns a lazy
DataFrame with the query's published columns.  Jobs that need to know the time
take it as ``as_of`` (text, a date or a time).  Without it, it is that of the
latest logged decision or notice, so results are reproducible; alert passes
with a ``state_dir`` go by the present time.

Indicators with ``**period`` take ``days``, or ``since`` and ``until`` as
dates, in place of their usual period.  Jobs that keep a ledger, log or
notifications take ``state_dir``, a shared folder that outlives the session;
without it their state lasts as long as the opened warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.frames import join_keys
from fleetpulse.operators import adhoc as X
from fleetpulse.operators import alerts as A
from fleetpulse.operators import detectors as D
from fleetpulse.operators import kpis as K
from fleetpulse.operators import quality as Q
from fleetpulse.operators import reports as Rp
from fleetpulse.operators import warehouse as W
from fleetpulse.operators import windows as Wn
from fleetpulse.plans.alert_cycle import AlertState, run_alert_cycle
from fleetpulse.plans.ledger import QualityLedger
from fleetpulse.plans.open import open_analytics
from fleetpulse.plans.refresh import RefreshableWarehouse
from fleetpulse.session import new_run_dir
from fleetpulse.sources.feeds import read_table
from fleetpulse.sources.snapshot import Snapshot
from fleetpulse.sources.store import AppendLog, VersionedTable


def _a(spark: SparkSession, data_dir: str):
    return open_analytics(spark, data_dir)


def _latest(df: DataFrame, col: str) -> Column:
    """The latest value of a timestamp column as a literal (one scalar read from a global aggregate)."""
    value = df.agg(F.max(col)).first()[0]
    return F.lit(value if value is not None else dt.datetime(1970, 1, 1)).cast("timestamp")


def state_root(a, name: str, state_dir: str | None = None) -> str:
    """Folder of one mutable table or log, in ``state_dir`` or belonging to this opened warehouse."""
    return f"{state_dir or f'{a.root}/state'}/{name}"


def decision_clock(a) -> Column:
    """'Now' for alert history: the latest logged gate decision."""
    return _latest(a.table("gate_decisions"), "created_at")


def notice_clock(a) -> Column:
    """'Now' for notifications: the latest notice update."""
    return _latest(a.table("notices"), "updated_at")


def _time(as_of, usual: Callable[[], Column]) -> Column:
    """A given time as a column, or else the usual clock."""
    if as_of is None:
        return usual()
    return (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("timestamp")


def _alert_pass(a, as_of, run_id: str | None, state_dir: str | None) -> tuple[Column, str]:
    """The time of an alert pass, fixed for all its steps, and its run id.

    A pass is known by its time unless it is given an id; so the next one finds
    what is new, and one that is repeated for the same time adds nothing.
    """
    now = _time(as_of, F.current_timestamp if state_dir else lambda: decision_clock(a))
    text = a.spark.range(1).select(now.cast("string")).first()[0]
    return F.lit(text).cast("timestamp"), run_id or text


def _alert_state(a, name: str, state_dir: str | None) -> AlertState:
    return AlertState(a.spark, a.table("gate_decisions"), a.table("notices"), root=state_root(a, name, state_dir))


# ------------------------------------------------------- typing and tables

def type_trip_feed(spark, data_dir):
    """Every trip export row with typed columns; unparseable values are NULL and no row is dropped."""
    return _a(spark, data_dir).typed_trips.select(*W.TYPED_TRIP_COLUMNS)


def type_rider_feed(spark, data_dir):
    """Every rider-leg export row with typed dates, epochs, distances, rider ids and flags."""
    return _a(spark, data_dir).typed_riders.select(*W.TYPED_RIDER_COLUMNS)


def vendor_dim(spark, data_dir):
    """One vendor per normalised name, named and homed by its most frequent spelling and tenant."""
    return _a(spark, data_dir).vendor.select("vendor_id", "norm_name", "name", "org_id")


def route_dim(spark, data_dir):
    """One route per (tenant, office, product) with its code, mean planned distance, modal vendor and shift band."""
    return _a(spark, data_dir).route.select("route_id", "org_id", "office", "product_type", "route_code",
                                            "scheduled_distance_km", "vendor_id", "shift_band")


def driver_dim(spark, data_dir):
    """One driver per (vendor, cab plate), homed in its busiest tenant, with modal fuel and suspension status."""
    return _a(spark, data_dir).driver.select("vendor_id", "plate", "org_id", "fuel_mode", "trip_count", "status")


def employee_dim(spark, data_dir):
    """One employee per rider id with modal tenant, office, gender and role."""
    return _a(spark, data_dir).employee.select("employee_id", "org_id", "office", "gender", "emp_role", "email",
                                               "is_synthetic_manager")


def team_hierarchy(spark, data_dir):
    """Riders grouped into synthetic teams of up to 20 per office, plus one synthetic manager per team."""
    return _a(spark, data_dir).team_members.select("employee_id", "org_id", "office", "team_id", "line_manager_id",
                                                   "is_synthetic_manager")


def trip_fact(spark, data_dir):
    """The de-duplicated trip fact (one row per trip id) with status, passengers, delay, escort and keys."""
    return _a(spark, data_dir).trip.select(*W.TRIP_FACT_COLUMNS)


def commute_fact(spark, data_dir):
    """Rider legs with mode and boarding status; placeholder riders and bad dates dropped, orphan trips kept."""
    return _a(spark, data_dir).commute.select(*W.COMMUTE_FACT_COLUMNS)


def attendance_fact(spark, data_dir):
    """Present, late or absent per rider and day, from the earliest boarded LOGIN leg."""
    return _a(spark, data_dir).attendance.select("employee_id", "work_date", "org_id", "clock_in_time", "status",
                                                 "late_minutes")


def incident_fact(spark, data_dir):
    """Safety alerts as incidents with mapped severity and status, linked to the trip's route and driver."""
    return _a(spark, data_dir).incident.select(*W.INCIDENT_FACT_COLUMNS)


def _costs(a, as_of) -> DataFrame:
    """The cost fact; ``as_of`` dates bills that have no date of their own."""
    return a.cost if as_of is None else W.cost_fact(a.typed_bills, a.trip, a.vendor, _time(as_of, F.current_timestamp))


def cost_fact(spark, data_dir, as_of=None):
    """Bill lines as cost rows: non-negative amounts, a cost date and cost per km when distance is meaningful."""
    return _costs(_a(spark, data_dir), as_of).select("org_id", "trip_id", "vendor_id", "route_id", "cost_date", "distance_km",
                                           "amount", "cost_per_km", "slab_name", "contract")


def emission_fact(spark, data_dir):
    """CO2 per trip from its fuel factor, distance and passengers."""
    return _a(spark, data_dir).emission.select("trip_id", "org_id", "route_id", "log_date", "fuel_type", "vehicle_type",
                                               "distance_km", "passenger_count", "co2_grams", "co2_per_passenger_km")


def feedback_fact(spark, data_dir):
    """Rider ratings typed; unknown or placeholder riders become NULL."""
    return _a(spark, data_dir).feedback.select("org_id", "trip_id", "employee_id", "trip_type", "trip_date",
                                               "route_rating", "driver_rating", "cab_rating", "safety_rating",
                                               "marshal_rating", "creation_time")


def vendor_observed_stats(spark, data_dir):
    """Each vendor's all-time on-time percentage and mean cost per km."""
    return _a(spark, data_dir).vendor_stats.select("vendor_id", "name", "org_id", "sla_target_pct", "cost_per_km")


def default_targets(spark, data_dir):
    """Benchmark rows after a load: three default targets per loaded tenant, other tenants unchanged."""
    a = _a(spark, data_dir)
    return W.default_targets(a.trip, a.table("metric_targets"), F.current_date())


ARRIVALS = {"trip_feed": "trip_arrivals", "rider_feed": "rider_arrivals", "bill_feed": "bill_arrivals",
            "alert_feed": "alert_arrivals"}


def refresh_warehouse(spark, data_dir, state_dir: str | None = None):
    """Late feed rows folded into the warehouse; returns the trips that are new or changed.

    All batches that wait are taken up in one go, which gives the same as one after another.

    With ``state_dir`` a later call goes on from there and applies only batches that have come since.
    """
    a = _a(spark, data_dir)
    root = state_root(a, "refreshed", state_dir) if state_dir else new_run_dir(spark, "refreshed")
    wh = RefreshableWarehouse(spark, root)
    if not wh.tables.entries:
        wh = RefreshableWarehouse.create(a, root, a.table("metric_targets"))
    before = Snapshot(spark, root)
    arrived = {feed: read_table(spark, data_dir, name) for feed, name in ARRIVALS.items()}
    numbers = reduce(DataFrame.unionByName, [rows.select("batch_no") for rows in arrived.values()]).distinct()
    waiting = [number for (number,) in sorted(numbers.collect()) if not wh.applied(str(number))]
    wh.apply([str(number) for number in waiting],
             {feed: rows.where(F.col("batch_no").isin(waiting)) for feed, rows in arrived.items()})
    return wh.changed_trips(before)


# ------------------------------------------------------------ quality

def _typed(a) -> dict:
    return {"trip_feed": a.typed_trips, "rider_feed": a.typed_riders, "bill_feed": a.typed_bills,
            "alert_feed": a.typed_alerts, "rating_feed": a.typed_ratings}


def flag_unparseable_trips(spark, data_dir):
    """Ledger flags for raw trip rows with an unparseable date or trip id."""
    return Q.flag_unparseable_trips(_a(spark, data_dir).feeds["trip_feed"])


def flag_trip_id_collisions(spark, data_dir):
    """Ledger flags for trip ids that appear on more than one raw row, with where they appear."""
    return Q.flag_trip_id_collisions(_a(spark, data_dir).typed_trips)


def flag_negative_distance(spark, data_dir):
    """Ledger flags for rider legs with a negative planned or traveled distance."""
    return Q.flag_negative_distance(_a(spark, data_dir).typed_riders)


def flag_orphans(spark, data_dir):
    """Ledger flags for rider, alert, bill and rating rows whose trip id matches no trip."""
    a = _a(spark, data_dir)
    return Q.flag_orphans(a.typed_riders, a.typed_alerts, a.typed_bills, a.typed_ratings, a.trip)


def flag_dirty_severity(spark, data_dir):
    """Ledger flags for alerts whose severity is set but unknown."""
    return Q.flag_dirty_severity(_a(spark, data_dir).feeds["alert_feed"])


def flag_bill_ranges(spark, data_dir):
    """Ledger flags for bill lines with missing or tiny distance or a negative amount."""
    return Q.flag_bill_ranges(_a(spark, data_dir).feeds["bill_feed"])


def load_flags(a) -> DataFrame:
    return Q.load_flags(a.feeds, _typed(a), a.trip)


def _ledger(a, job: str, state_dir: str | None) -> QualityLedger:
    """The ledger kept in ``state_dir``; without one, each kind of job starts with an empty ledger of its own."""
    return QualityLedger(a.spark, state_root(a, "quality_ledger" if state_dir else f"{job}_ledger", state_dir))


def replace_quality_flags(spark, data_dir, state_dir: str | None = None):
    """The ledger after this load: other sources' rows kept, the feeds' rows replaced, as a new version."""
    a = _a(spark, data_dir)
    return _ledger(a, "load", state_dir).replace_feed_flags(load_flags(a))


def load_audit(spark, data_dir):
    """Row counts of the twelve warehouse tables and flag counts per source feed and issue type."""
    a = _a(spark, data_dir)
    return Q.load_audit(table_counts(a), load_flags(a))


def table_counts(a) -> DataFrame:
    """Row count of each of the twelve warehouse tables."""
    from fleetpulse.plans.load import table_counts as counts
    return counts(a)


def flag_required_fields(spark, data_dir):
    """Runtime flags: windowed completed trips without arrival, employees without email, drivers without license."""
    a = _a(spark, data_dir)
    return Q.flag_required_fields(a.trip, a.employee, a.driver, a.window)


def flag_implausible_times(spark, data_dir):
    """Runtime flags for windowed trips arriving more than a day from their trip date."""
    a = _a(spark, data_dir)
    return Q.flag_implausible_times(a.trip, a.window)


def flag_duplicate_route_days(spark, data_dir):
    """Runtime flags for route-days in the window with more than one completed trip."""
    a = _a(spark, data_dir)
    return Q.flag_duplicate_route_days(a.trip, a.window)


def flag_passenger_range(spark, data_dir):
    """Runtime flags for windowed trips with a passenger count below 0 or above 100."""
    a = _a(spark, data_dir)
    return Q.flag_passenger_range(a.trip, a.window)


def _scan(a, run_id: str, state_dir: str | None) -> None:
    """Add the runtime flags to the ledger and the quality signals to their log, once per ``run_id``."""
    _ledger(a, "scan", state_dir).add_scan(a.runtime_flags, run_id)
    AppendLog(a.spark, "quality_signals", root=state_root(a, "quality_signals", state_dir)).append_once(
        a.quality_signal, run_id)


def quality_signal(spark, data_dir, run_id: str = "latest-window", state_dir: str | None = None):
    """One data-quality signal per tenant; its flags are logged once per run id."""
    a = _a(spark, data_dir)
    _scan(a, run_id, state_dir)
    return a.quality_signal


def runtime_quality_scan(spark, data_dir, run_id: str = "latest-window", state_dir: str | None = None):
    """Runtime flags tagged with ``run_id``; they and the quality signals are logged once per run id."""
    a = _a(spark, data_dir)
    _scan(a, run_id, state_dir)
    return a.runtime_flags.select(F.lit(run_id).alias("run_id"), *Q.LEDGER_COLUMNS)


# ---------------------------------------------------- windows and lookups

def dense_anchor(spark, data_dir):
    """Per tenant, the latest trip date with at least 20 trips (a sparse tail does not define now)."""
    return Wn.dense_anchor(_a(spark, data_dir).trip, "trip_date")


def analysis_windows(spark, data_dir):
    """Per tenant, the detector start and the current and previous KPI windows."""
    return Wn.analysis_windows(_a(spark, data_dir).trip)


def latest_benchmark(spark, data_dir):
    """Per tenant and metric, the benchmark row with the greatest effective date."""
    return _a(spark, data_dir).latest_targets


def effective_rules(spark, data_dir):
    """Per tenant and detector type, resolved thresholds, gate mode, cadence and gate settings."""
    return _a(spark, data_dir).rules.select(
        "org_id", "signal_type", "params", "stored_min_sample_size", "gate_mode", "notification_cadence",
        "recurrence_window_hours", "max_consecutive_suppressions", "rule_only_margin_ratio")


def data_coverage(spark, data_dir):
    """Per tenant, first and last trip date, trip count and dense end date."""
    return Wn.data_coverage(_a(spark, data_dir).trip)


def scope_options(spark, data_dir):
    """Per tenant and persona, the first 50 sorted vendors, routes or teams a user may scope alerts to."""
    a = _a(spark, data_dir)
    return Wn.scope_options(a.vendor, a.route, a.team)


# ------------------------------------------------------------ detectors

def delay_breach(spark, data_dir):
    """Routes whose timed trips in the latest week breach the tenant's delay threshold, with severity."""
    return _a(spark, data_dir).delay_breach.drop("threshold")


def open_incidents(spark, data_dir):
    """Open incidents of the latest week at or above the tenant's severity threshold."""
    return _a(spark, data_dir).open_incidents


def cost_divergence(spark, data_dir):
    """Vendors whose recent cost per km diverges from their stored rate or from peer vendors."""
    return _a(spark, data_dir).cost_divergence.select("org_id", "vendor_id", "sample_count", "observed_cost_per_km",
                                                      "gap_stored", "gap_peer", "severity")


def emissions_over_target(spark, data_dir):
    """Routes whose recent mean carbon per passenger-km exceeds the tenant's carbon baseline."""
    return _a(spark, data_dir).emissions_over_target


def attendance_correlation(spark, data_dir):
    """Frequently late riders classified as late because of transport or for unrelated reasons."""
    return _a(spark, data_dir).attendance_correlation


def escort_compliance(spark, data_dir):
    """Escort compliance of female riders' night legs per tenant and direction in the latest week."""
    return _a(spark, data_dir).escort_compliance


def escort_violations(spark, data_dir):
    """The latest unescorted night trips carrying a female rider, per tenant and direction."""
    return _a(spark, data_dir).escort_violations


def active_panic_alerts(spark, data_dir, as_of=None):
    """Open critical or panic incidents of the latest week, with the time to or since their acknowledgement."""
    a = _a(spark, data_dir)
    return D.active_panic_alerts(a.incident, a.window, _time(as_of, lambda: notice_clock(a))).drop("signal_type")


def slab_bands(spark, data_dir):
    """Each tenant's distance-slab rate card inferred from the latest week's bills."""
    return _a(spark, data_dir).slab_bands.drop("expected_exact")


def misbilled_trips(spark, data_dir):
    """Bills charged under another slab than the band their driven distance falls in."""
    return _a(spark, data_dir).misbilled_trips.drop("discrepancy_exact")


def billing_discrepancy(spark, data_dir):
    """Vendors whose misbilling is frequent and large, with share of spend and tenant leakage."""
    return _a(spark, data_dir).billing_discrepancy.drop("min_discrepancy")


def performance_variability(spark, data_dir):
    """Routes with erratic delays or distance overruns and vendors with erratic cost per km."""
    return _a(spark, data_dir).performance_variability.drop("cv_threshold")


def detection_pass(spark, data_dir, as_of=None):
    """Every detector for every tenant as one uniform signal table, stamped with the time of the pass."""
    from fleetpulse.plans.detection import SIGNAL_COLUMNS
    a = _a(spark, data_dir)
    return a.signals.withColumn("detected_at", _time(as_of, lambda: decision_clock(a))).select(*SIGNAL_COLUMNS)


# ------------------------------------------------------------------ KPIs

def ota_trend(spark, data_dir, **period):
    """Daily on-time percentage with pooled current vs previous window and the timeliness target."""
    a = _a(spark, data_dir)
    return K.ota_trend(a.trip, a.latest_targets, a.threshold(), anchors=a.anchors("trip"), **period)


def delay_reason_breakdown(spark, data_dir, **period):
    """Top delay reasons of completed trips and the change in delayed trips vs the previous window."""
    a = _a(spark, data_dir)
    return K.delay_reason_breakdown(a.trip, anchors=a.anchors("trip"), **period)


def no_show_trend(spark, data_dir, **period):
    """Daily no-show percentage of rider legs with the change vs the previous window."""
    a = _a(spark, data_dir)
    return K.no_show_trend(a.commute, anchors=a.anchors("commute"), **period)


def absence_split(spark, data_dir, **period):
    """No-show legs of the window split into transport-caused and employee-caused."""
    a = _a(spark, data_dir)
    return K.absence_split(a.commute, a.trip, a.threshold(), anchors=a.anchors("commute"), **period)


def billing_leakage_by_month(spark, data_dir, months: int = 6):
    """Monthly overbilling by vendor over about six months: top vendors zero-filled, the rest grouped."""
    a = _a(spark, data_dir)
    return K.billing_leakage_by_month(a.cost, a.vendor, months)


def billing_contributors(spark, data_dir, months: int = 6):
    """The top vendors by overbilling with their share of the tenant's total."""
    a = _a(spark, data_dir)
    return K.billing_contributors(a.cost, a.vendor, months)


def emissions_by_fuel(spark, data_dir, **period):
    """Weekly CO2 tonnes by fuel, zero-filled, and the mean carbon rate against the target."""
    a = _a(spark, data_dir)
    return K.emissions_by_fuel(a.emission, a.latest_targets, anchors=a.anchors("emission"), **period)


def escort_compliance_trend(spark, data_dir, **period):
    """Weekly escort compliance of female night legs with pooled current vs previous."""
    a = _a(spark, data_dir)
    return K.escort_compliance_trend(a.trip, a.commute, a.employee, anchors=a.anchors("trip"), **period)


def vendor_scorecard(spark, data_dir, **period):
    """Top vendors homed in the tenant by on-time percent, with cost, incidents and a weekly series."""
    a = _a(spark, data_dir)
    return K.vendor_scorecard(a.trip, a.vendor_stats, a.incident, a.threshold(), anchors=a.anchors("trip"), **period)


def hotspot_timeline(spark, data_dir, **period):
    """Daily unescorted female night legs and critical and high incidents."""
    a = _a(spark, data_dir)
    return K.hotspot_timeline(a.trip, a.commute, a.employee, a.incident, anchors=a.anchors("trip"), **period)


def lateness_timeline(spark, data_dir, **period):
    """Daily late attendance pairs, marking days when at least half are transport-caused."""
    a = _a(spark, data_dir)
    return K.lateness_timeline(a.attendance, a.commute, a.trip, a.threshold(), anchors=a.anchors("attendance"), **period)


def spend_carbon_timeline(spark, data_dir, **period):
    """Daily spend and a marker for days whose mean carbon rate exceeds the baseline."""
    a = _a(spark, data_dir)
    return K.spend_carbon_timeline(a.cost, a.emission, a.carbon_baseline, anchors=a.anchors("cost"), **period)


def no_show_snapshot(spark, data_dir, team_id: int | None = None):
    """No-shows on the last day and last week against a 30-day baseline, with a trend word."""
    a = _a(spark, data_dir)
    return K.no_show_snapshot(a.commute, a.team_members, team_id)


def flagged_drivers(spark, data_dir, **period):
    """Drivers with enough recent trips and how many have a high non-compliance rate."""
    a = _a(spark, data_dir)
    return K.flagged_drivers(a.trip, anchors=a.anchors("trip"), **period)


def cost_outlook(spark, data_dir, since=None, until=None):
    """Spend on the latest dense day per calendar day against the preceding 30 days' active-day mean."""
    return K.cost_outlook(_a(spark, data_dir).cost, since, until)


def cost_opportunities(spark, data_dir, since=None, until=None):
    """Top vendors by cost-per-km variability in the cost outlook period."""
    return K.cost_opportunities(_a(spark, data_dir).cost, since, until)


# --------------------------------------------------------------- reports

def monthly_scorecard(spark, data_dir, as_of=None):
    """Per tenant and month: punctuality and its change, spend, carbon, incidents, escorts and driver rating."""
    a = _a(spark, data_dir)
    return Rp.monthly_scorecard(a.trip, a.commute, a.employee, _costs(a, as_of), a.emission, a.incident, a.feedback,
                                a.threshold())


def seat_utilization(spark, data_dir):
    """Per route and month, how full the vehicles ran and what seats lost to no-shows cost."""
    a = _a(spark, data_dir)
    return Rp.seat_utilization(a.trip, a.commute, a.cost)


def ev_transition(spark, data_dir):
    """Each tenant's routes by the carbon that electric vehicles would still save."""
    return Rp.ev_transition(_a(spark, data_dir).emission)


def delay_forecast(spark, data_dir, model_path: str | None = None):
    """The chance of a late arrival for every timed trip of the latest week; the fitted model is saved."""
    from fleetpulse.operators.forecast import delay_forecast as forecast
    a = _a(spark, data_dir)
    return forecast(a.trip, a.window, a.threshold(), model_path or new_run_dir(spark, "delay-forecast"))


# --------------------------------------------------------------- ad hoc

def entity_tables(a) -> dict[str, DataFrame]:
    """The entity tables an ad-hoc question may read, under their own names."""
    return {"trip": a.trip.select(*W.TRIP_FACT_COLUMNS, "delay"), "commute": a.commute, "attendance": a.attendance,
            "incident": a.incident.select(*W.INCIDENT_FACT_COLUMNS), "cost": a.cost.drop("trip_km"), "emission": a.emission,
            "feedback": a.feedback, "vendor": a.vendor_stats, "route": a.route, "driver": a.driver,
            "employee": a.employee, "team": a.team, "targets": a.table("metric_targets")}


# A standing question used when no SQL is given: the busiest routes and their mean delay.
SAMPLE_QUESTION = """
SELECT r.org_id, r.route_code, COUNT(*) AS trips, ROUND(AVG(t.delay), 2) AS avg_delay_minutes
FROM trip t JOIN route r ON t.route_id = r.route_id
GROUP BY r.org_id, r.route_code
ORDER BY trips DESC, r.route_code
"""


def adhoc_query(spark, data_dir, sql: str = SAMPLE_QUESTION, org_id: str | None = None):
    """One caller-written SELECT over the entity tables, of one tenant or all, with at most 200 rows."""
    a = _a(spark, data_dir)
    return X.adhoc_query(spark, entity_tables(a), sql, org_id)


def entity_totals(spark, data_dir):
    """The twelve standard per-tenant totals (delay, cost, CO2, rating and entity counts)."""
    a = _a(spark, data_dir)
    return X.entity_totals(a.trip, a.cost, a.emission, a.feedback, a.incident, a.vendor, a.commute, a.attendance,
                           a.route, a.employee, a.driver, a.team)


def unescorted_ride_count(spark, data_dir):
    """Per tenant, distinct unescorted trips that carried at least one female rider."""
    a = _a(spark, data_dir)
    return X.unescorted_ride_count(a.trip, a.commute, a.employee)


def incidents_by_vendor(spark, data_dir):
    """Top vendors by incident count, attributed through the route's vendor."""
    a = _a(spark, data_dir)
    return X.incidents_by_vendor(a.incident, a.route, a.vendor)


# ---------------------------------------------------------------- alerts

def _routed(a) -> DataFrame:
    return A.route_signals(a.signals)


def route_signals(spark, data_dir):
    """Every detected signal routed to its personas with a scope and a stable thread key."""
    return _routed(_a(spark, data_dir)).select(*A.ROUTED_COLUMNS)


def new_signals(spark, data_dir):
    """Routed signals whose tenant and thread never had a notification."""
    a = _a(spark, data_dir)
    return A.new_signals(_routed(a), a.table("notices")).select(*A.ROUTED_COLUMNS)


def suppression_streak(spark, data_dir):
    """Per gate key, the trailing run of suppress decisions."""
    return A.suppression_streak(_a(spark, data_dir).table("gate_decisions"))


def recent_dispatches(spark, data_dir, as_of=None, hours: int = 24):
    """Per gate key, dispatching decisions in the ``hours`` before ``as_of``."""
    a = _a(spark, data_dir)
    return A.recent_dispatches(a.table("gate_decisions"), _time(as_of, lambda: decision_clock(a)), hours)


def false_positive_rate(spark, data_dir, as_of=None):
    """Per tenant and type, the share of recent dispatched alerts marked false positive."""
    a = _a(spark, data_dir)
    return A.false_positive_rate(a.table("gate_decisions"), a.table("notices"), _time(as_of, lambda: decision_clock(a)))


def _settings(a) -> DataFrame:
    from fleetpulse.operators.rules import gate_settings_for
    orgs = (a.orgs.unionByName(a.table("gate_decisions").select("org_id"))
            .unionByName(a.table("notices").select("org_id")).distinct())
    return gate_settings_for(orgs, a.table("gate_settings"))


def _gated(a, as_of: Column) -> DataFrame:
    fresh = A.new_signals(_routed(a), a.table("notices"))
    return A.gate_signals(fresh, a.table("gate_decisions"), a.table("notices"), a.rules, _settings(a), as_of)


def gate_signals(spark, data_dir, run_id: str | None = None, state_dir: str | None = None, as_of=None):
    """New routed signals classified by the gate ladder; every decision is logged once per run id.

    Decisions logged by earlier runs count as history, like those in the data folder.
    """
    a = _a(spark, data_dir)
    now, run_id = _alert_pass(a, as_of, run_id, state_dir)
    state = _alert_state(a, "gate_signals", state_dir)
    if not state.log.has_run(run_id):
        fresh = A.new_signals(_routed(a), a.table("notices"))
        state.log.append_once(
            A.gate_signals(fresh, state.decisions(), a.table("notices"), a.rules, _settings(a), now), run_id)
    return state.log.read_run(run_id)


def _signal_values(a) -> DataFrame:
    cd = a.cost_divergence.select("org_id", F.lit("cost_divergence").alias("signal_type"), "vendor_id",
                                  F.col("observed_cost_per_km").alias("value")).withColumnRenamed("vendor_id", "entity_id")
    em = a.emissions_over_target.select("org_id", F.lit("emissions_over_target").alias("signal_type"),
                                        F.col("route_id").alias("entity_id"), F.col("avg_co2_per_passenger_km").alias("value"))
    return cd.unionByName(em)


def benchmark_verdict(spark, data_dir):
    """Cost and carbon signal values against the tenant's latest benchmark."""
    a = _a(spark, data_dir)
    return A.benchmark_verdict(_signal_values(a), a.latest_targets)


def _context(a, as_of, state_dir: str | None) -> DataFrame:
    now = _time(as_of, lambda: decision_clock(a))
    return _explained(a, _alert_state(a, "alert_cycle", state_dir).with_prior_values(_gated(a, now), now))


def _explained(a, gated: DataFrame) -> DataFrame:
    """The impact context of the dispatched signals among gate decisions."""
    metrics = A.route_signals(a.signals).select("org_id", "persona", "signal_type", "entity_id", "variant",
                                                "headline_metric", "headline_value")
    g = join_keys(gated, metrics, ["org_id", "persona", "signal_type", "entity_id", "variant"], "left")
    return _impact(a, g.filter(F.col("action") != "suppress"))


def _impact(a, signals: DataFrame) -> DataFrame:
    """The impact context of routed signals that carry their headline metric."""
    return A.impact_context(signals, A.benchmark_verdict(_signal_values(a), a.latest_targets))


def impact_context(spark, data_dir, as_of=None, state_dir: str | None = None):
    """Headline metric, trend, severity, baseline kind and an impact sentence per dispatched signal.

    The trend is against the latest earlier value that :func:`alert_cycle` kept in ``state_dir``.
    """
    return _context(_a(spark, data_dir), as_of, state_dir)


def decide_actions(spark, data_dir, as_of=None, state_dir: str | None = None):
    """Per dispatched signal: a recommendation, whether sign-off is needed and a vendor draft."""
    return A.decide_actions(_context(_a(spark, data_dir), as_of, state_dir))


def _standin_alerts(a) -> DataFrame:
    """Logged dispatching gate decisions read as alerts (created at their decision time)."""
    return a.table("gate_decisions").filter(F.col("action") != "suppress")


def schedule_visibility(spark, data_dir):
    """When each dispatched alert becomes visible under its tenant's cadence."""
    a = _a(spark, data_dir)
    return A.schedule_visibility(_standin_alerts(a), a.rules)


def merge_notifications(spark, data_dir, state_dir: str | None = None):
    """Notices with the logged alerts upserted, written as a new version of the notifications table."""
    a = _a(spark, data_dir)
    merged = A.merge_notifications(a.table("notices"), _standin_alerts(a))
    written = VersionedTable(spark, "notifications", root=state_root(a, "merged_notifications", state_dir)).replace(merged)
    return written.select("org_id", "thread_id", "persona", "severity", "status", "title", "created_at", "updated_at")


def apply_feedback(spark, data_dir):
    """Notifications after operator approve, reject and false-positive clicks."""
    a = _a(spark, data_dir)
    return A.apply_feedback(a.table("notices"), a.table("notice_verdicts")).select(
        "id", "org_id", "status", "is_false_positive", "false_positive_marked_at", "updated_at")


def escalate_overdue(spark, data_dir, state_dir: str | None = None, as_of=None):
    """Copies of overdue notices; the stamped notifications table is written as a new version.

    A run at a time that is already recorded copies nothing again and returns the copies it made then.
    """
    a = _a(spark, data_dir)
    clock, run_id = _alert_pass(a, _time(as_of, F.current_timestamp if state_dir else lambda: notice_clock(a)), None, state_dir)
    made = AppendLog(spark, "escalations", root=state_root(a, "escalations", state_dir))
    finished = AppendLog(spark, "finished", root=state_root(a, "finished_escalations", state_dir))
    if not finished.has_run(run_id):
        # A run that broke off between the two writes finds its copies recorded and stamps their sources now.
        notes = VersionedTable(spark, "notifications", root=state_root(a, "escalated_notifications", state_dir))
        current = notes.read() if notes.latest() else a.table("notices")
        copies, stamped = A.escalate_overdue(current, _settings(a), clock)
        made.append_once(copies.select("source_id", "org_id", "persona", "scope", "severity", "thread_id", "status"), run_id)
        notes.replace(stamped)
        finished.append_once(spark.range(1), run_id)
    return made.read_run(run_id)


def inbox(spark, data_dir, as_of=None, limit: int = 50, offset: int = 0):
    """Per tenant and persona, a page of visible notifications, newest first, with the total."""
    a = _a(spark, data_dir)
    return A.inbox(a.table("notices"), _time(as_of, lambda: notice_clock(a)), limit, offset)


def suppression_health(spark, data_dir, as_of=None):
    """Per tenant and type, the share of recent decisions that suppressed, with a warning."""
    a = _a(spark, data_dir)
    return A.suppression_health(a.table("gate_decisions"), _settings(a), _time(as_of, lambda: decision_clock(a)))


def gate_funnel(spark, data_dir):
    """Daily suppress, rule-only and escalate counts over 30 days, zero-filled by action."""
    a = _a(spark, data_dir)
    return A.gate_funnel(a.table("gate_decisions"), decision_clock(a))


def escalation_volume(spark, data_dir, as_of=None):
    """Daily escalations on a gap-free calendar against a daily budget."""
    a = _a(spark, data_dir)
    return A.escalation_volume(a.table("gate_decisions"), _time(as_of, lambda: decision_clock(a)))


def activity_feed(spark, data_dir, state_dir: str | None = None):
    """Described gate outcomes, notifications and recorded reports of every persona, newest first, paged."""
    a = _a(spark, data_dir)
    reports = _reports(a, state_dir)
    return A.activity_feed(a.table("gate_decisions"), a.table("notices"), reports.read() if reports.has_rows() else None)


def alert_lineage(spark, data_dir, state_dir: str | None = None):
    """Per notification, the ordered steps that produced it, inherited along escalations.

    With ``state_dir`` it covers the notifications of the alert passes and shows
    the context and recommendation that each pass recorded; without it, those
    of the signals as they are now.
    """
    a = _a(spark, data_dir)
    state = _alert_state(a, "alert_cycle", state_dir)
    if state.explained.has_rows():
        reasons = state.explained.read()
    else:
        reasons = A.decide_actions(_impact(a, _routed(a).withColumn("action", F.lit("escalate"))))
    return A.alert_lineage(state.notifications(), state.decisions(), reasons)


def _reports(a, state_dir: str | None) -> AppendLog:
    return AppendLog(a.spark, "reports", root=state_root(a, "reports", state_dir))


def digest(spark, data_dir, state_dir: str | None = None):
    """Per-persona digests; each generated digest is recorded as a report row."""
    a = _a(spark, data_dir)
    out = A.digest(a.table("notices"), a.table("gate_decisions"))
    reports = out.select("org_id", "persona", F.lit("digest").alias("report_type"), "summary",
                         F.current_timestamp().alias("generated_at"))
    _reports(a, state_dir).append(reports)
    return out


def alert_cycle(spark, data_dir, run_id: str | None = None, state_dir: str | None = None, as_of=None):
    """One full alert pass over the data folder at ``as_of``, idempotent by ``run_id``.

    Give every pass of a deployment the same ``state_dir``: it then finds what
    is new since the last one, and escalates what nobody has dealt with.
    """
    a = _a(spark, data_dir)
    now, run_id = _alert_pass(a, as_of, run_id, state_dir)
    return run_alert_cycle(a, _alert_state(a, "alert_cycle", state_dir), now, run_id, _settings(a),
                           explain=lambda gated: _explained(a, gated))
