"""Warehouse plus the per-tenant windows, rules and detector outputs built on it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import detectors as D
from fleetpulse.operators import quality as Q
from fleetpulse.operators import rules as R
from fleetpulse.operators import windows as Wn
from fleetpulse.plans.warehouse import Table, Warehouse, built_from


def _anchors(fact: str, date: str) -> Table:
    """Per tenant, the dense anchor date of a fact (computed once per load)."""
    return Table(lambda wh: Wn.dense_anchor(getattr(wh, fact), date), inputs=(fact,))


class Analytics(Warehouse):
    """The warehouse with detection inputs: windows, resolved rules and targets.

    ``as_of`` is the wall-clock time of a detection pass; it defaults to the
    current timestamp.
    """

    def __init__(self, spark: SparkSession, feeds: dict[str, DataFrame], as_of: Column | None = None,
                 now: Column | None = None):
        super().__init__(spark, feeds, as_of)
        self.now = now if now is not None else F.current_timestamp()

    def anchors(self, fact: str) -> DataFrame:
        """Per-tenant dense anchors of one fact's date column."""
        return getattr(self, f"{fact}_anchors")

    trip_anchors = _anchors("trip", "trip_date")
    commute_anchors = _anchors("commute", "log_date")
    attendance_anchors = _anchors("attendance", "work_date")
    cost_anchors = _anchors("cost", "cost_date")
    emission_anchors = _anchors("emission", "log_date")

    @cached_property
    def orgs(self) -> DataFrame:
        """Tenants present in the trip fact."""
        return self.trip.select("org_id").distinct()

    @built_from("trip")
    def window(self) -> DataFrame:
        return Wn.detector_window(self.trip)

    @built_from("trip")
    def rules(self) -> DataFrame:
        return R.effective_rules(self.orgs, self.table("signal_rules"), self.table("gate_settings"))

    @built_from()
    def latest_targets(self) -> DataFrame:
        return Wn.latest_benchmark(self.table("metric_targets"))

    @built_from("latest_targets", "trip")
    def carbon_baseline(self) -> DataFrame:
        return D.carbon_baseline(self.latest_targets, self.orgs)

    def threshold(self) -> DataFrame:
        return R.param(self.rules, "delay_breach", "delay_threshold_minutes", "threshold")

    # detectors ----------------------------------------------------------
    @cached_property
    def delay_breach(self) -> DataFrame:
        return D.delay_breach(self.trip, self.route, self.window, self.rules)

    @cached_property
    def open_incidents(self) -> DataFrame:
        return D.open_incidents(self.incident, self.route, self.window, self.rules)

    @cached_property
    def cost_divergence(self) -> DataFrame:
        return D.cost_divergence(self.cost, self.vendor_stats, self.window, self.rules)

    @cached_property
    def emissions_over_target(self) -> DataFrame:
        return D.emissions_over_target(self.emission, self.carbon_baseline, self.window, self.rules)

    @cached_property
    def attendance_correlation(self) -> DataFrame:
        return D.attendance_correlation(self.attendance, self.commute, self.trip, self.team_members,
                                        self.window, self.rules)

    @cached_property
    def escort_compliance(self) -> DataFrame:
        return D.escort_compliance(self.trip, self.commute, self.employee, self.window, self.rules)

    @cached_property
    def escort_violations(self) -> DataFrame:
        return D.escort_violations(self.trip, self.commute, self.employee, self.window, self.rules)

    @cached_property
    def active_panic_alerts(self) -> DataFrame:
        return D.active_panic_alerts(self.incident, self.window, self.now)

    @cached_property
    def window_costs(self) -> DataFrame:
        return D._since(self.cost, self.window, "cost_date")

    @cached_property
    def slab_bills(self) -> DataFrame:
        mins = R.param(self.rules, "billing_discrepancy", "min_slab_sample", "min_slab")
        return D.slab_bills(self.window_costs).join(mins, "org_id")

    @cached_property
    def slab_bands(self) -> DataFrame:
        return D.slab_bands(self.slab_bills, F.col("min_slab"), 5)

    @cached_property
    def misbilled_trips(self) -> DataFrame:
        return D.misbilled_trips(self.slab_bills, self.slab_bands)

    @cached_property
    def billing_discrepancy(self) -> DataFrame:
        return D.billing_discrepancy(self.misbilled_trips, self.window_costs, self.rules)

    @cached_property
    def performance_variability(self) -> DataFrame:
        return D.performance_variability(self.trip, self.cost, self.window, self.rules)

    @cached_property
    def runtime_flags(self) -> DataFrame:
        return Q.runtime_flags(self.trip, self.employee, self.driver, self.window)

    @cached_property
    def quality_signal(self) -> DataFrame:
        return Q.quality_signal(self.runtime_flags)

    # detection pass ------------------------------------------------------
    @cached_property
    def signals(self) -> DataFrame:
        """Every detector's findings in one uniform signal table (see :mod:`fleetpulse.plans.detection`)."""
        from fleetpulse.plans.detection import all_signals
        signals = all_signals(self)
        if self.root is None:
            return signals
        # Written once per opened warehouse: routing, gating and explaining all read it.
        path = f"{self.root}/signals"
        signals.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)
