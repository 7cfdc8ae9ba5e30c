"""Detectors: each turns recent facts into typed findings with a severity.

All tenants run in one plan.  Per-tenant thresholds arrive as columns joined
from :func:`fleetpulse.operators.rules.effective_rules`; the detector window
starts 7 days before each tenant's dense trip anchor and has no upper bound.
Aggregation always happens before any per-tenant window, so a hot tenant or
route is only ever a handful of pre-aggregated rows in a window partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.frames import exact_mean, exact_mean_minutes, exact_std_pop, severity_rank
from fleetpulse.operators.rules import param

# Incident types treated as panic alerts whatever their severity.
PANIC_TYPES = ["PANIC_MOBILE", "PANIC_DEVICE", "PANIC_FIXED_DEVICE", "WOMAN_TRAVELLING_ALONE"]

MIN_GROUP = 3  # rows a route or vendor needs before delay, cost or carbon means are judged
DEFAULT_CARBON_BASELINE = 82.0
CARBON_METRIC = "carbon_gco2_per_passenger_km"


def top_per_group(df: DataFrame, partition: list, order: list, limit: Column, cap: int) -> DataFrame:
    """Rows ranked 1..``limit`` per group, where ``limit`` may differ per row's tenant.

    ``cap`` is a literal upper bound of every limit, so Spark keeps only the
    top ``cap`` rows of each group per partition before the shuffle
    (a partial group limit) and no task ever sorts a whole hot group.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= cap)
    return ranked.filter(F.col("_rn") <= limit).drop("_rn")


def largest_param(rules: DataFrame, signal_type: str, name: str) -> int:
    """The largest value of one parameter over all tenants (a scalar from the small rules table)."""
    value = rules.filter(F.col("signal_type") == signal_type).agg(F.max(F.col("params")[name])).first()[0]
    return int(value) if value is not None else 0


def earliest(window: DataFrame, col: str):
    """The earliest per-tenant bound of a window table (one scalar from a one-row-per-tenant table)."""
    return window.agg(F.min(col)).first()[0]


def _since(df: DataFrame, window: DataFrame, date_col: str) -> DataFrame:
    """Rows on or after their tenant's window start.

    The earliest start over all tenants is applied first as a literal, so the
    filter reaches the parquet scan and old row groups are skipped; the
    per-tenant bound then applies exactly.
    """
    lo = earliest(window, "start_date")
    base = df.filter(F.col(date_col) >= F.lit(lo)) if lo is not None else df
    return (base.join(window.select("org_id", "start_date"), "org_id")
            .filter(F.col(date_col) >= F.col("start_date")).drop("start_date"))


def _since_ts(df: DataFrame, window: DataFrame, ts_col: str) -> DataFrame:
    """Rows at or after their tenant's window start timestamp (literal pre-filter as in ``_since``)."""
    lo = earliest(window, "start_ts")
    base = df.filter(F.col(ts_col) >= F.lit(lo)) if lo is not None else df
    return base.join(window.select("org_id", "start_ts"), "org_id").filter(F.col(ts_col) >= F.col("start_ts"))


def timed_trips(trips: DataFrame) -> DataFrame:
    """Completed trips with both arrival times (their ``delay`` is defined)."""
    return trips.filter((F.col("status") == "completed") & F.col("scheduled_arrival").isNotNull()
                        & F.col("actual_arrival").isNotNull())


def delay_breach(trips: DataFrame, routes: DataFrame, window: DataFrame, rules: DataFrame) -> DataFrame:
    """Routes whose recent timed trips breach the tenant's delay threshold."""
    t = param(rules, "delay_breach", "delay_threshold_minutes", "threshold")
    recent = _since(timed_trips(trips), window, "trip_date").join(t, "org_id")
    g = recent.groupBy("org_id", "route_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_mean_minutes("scheduled_arrival", "actual_arrival").alias("avg_delay_minutes"),
        F.max("delay").alias("max_delay_minutes"),
        (F.count_if(F.col("delay") > F.col("threshold")) * 100.0 / F.count(F.lit(1))).alias("pct_over_threshold"),
        F.first("threshold").alias("threshold"))
    fired = g.filter((F.col("trip_count") >= MIN_GROUP)
                     & ((F.col("pct_over_threshold") >= 25) | (F.col("avg_delay_minutes") >= 20)))
    sev = (F.when((F.col("avg_delay_minutes") >= 35) | (F.col("pct_over_threshold") >= 80), "critical")
           .when((F.col("avg_delay_minutes") >= 20) | (F.col("pct_over_threshold") >= 50), "high")
           .otherwise("medium"))
    return (fired.join(routes.select("route_id", "route_code"), "route_id", "left")
            .select("org_id", "route_id", "route_code", "trip_count", "avg_delay_minutes", "max_delay_minutes",
                    "pct_over_threshold", sev.alias("severity"), "threshold"))


def open_incidents(incidents: DataFrame, routes: DataFrame, window: DataFrame, rules: DataFrame) -> DataFrame:
    """Open or investigating recent incidents at or above the tenant's severity threshold."""
    th = rules.filter(F.col("signal_type") == "incident").select("org_id", "severity_threshold")
    recent = (_since_ts(incidents, window, "occurred_at")
              .filter(F.col("status").isin("open", "investigating"))
              .join(th, "org_id")
              .filter(severity_rank("severity") >= severity_rank("severity_threshold")))
    return (recent.join(routes.select("route_id", "route_code"), "route_id", "left")
            .select("org_id", "incident_id", "incident_type", "route_code", "occurred_at", "severity"))


def cost_divergence(costs: DataFrame, vendor_stats: DataFrame, window: DataFrame, rules: DataFrame) -> DataFrame:
    """Vendors whose recent mean cost per km diverges from their stored rate or their peers.

    The peer mean is leave-one-out: (sum of qualifying vendor means - own) / (n - 1).
    """
    d = param(rules, "cost_divergence", "divergence_pct", "divergence_pct")
    recent = _since(costs.filter(F.col("cost_per_km").isNotNull() & F.col("vendor_id").isNotNull()), window,
                    "cost_date")
    per_vendor = (recent.groupBy("org_id", "vendor_id")
                  .agg(F.count(F.lit(1)).alias("sample_count"),
                       exact_mean("cost_per_km", 4).alias("observed_cost_per_km"))
                  .filter(F.col("sample_count") >= MIN_GROUP))
    org = Window.partitionBy("org_id")
    peers = per_vendor.withColumn(
        "peer", F.try_divide(F.sum("observed_cost_per_km").over(org) - F.col("observed_cost_per_km"),
                             (F.count(F.lit(1)).over(org) - 1).cast("double")))
    stored = vendor_stats.select("vendor_id", F.col("cost_per_km").cast("double").alias("stored"))
    j = peers.join(stored, "vendor_id", "left").join(d, "org_id")

    def gap(base):
        b = F.col(base)
        return F.when(b.isNotNull() & (b != 0), F.abs(F.col("observed_cost_per_km") - b) / b)
    j = j.withColumn("gap_stored", gap("stored")).withColumn("gap_peer", gap("peer"))
    j = j.withColumn("gap", F.greatest("gap_stored", "gap_peer"))
    fired = j.filter(F.col("gap") >= F.col("divergence_pct"))
    sev = F.when(F.col("gap") >= 0.5, "critical").when(F.col("gap") >= 0.3, "high").otherwise("medium")
    return fired.select("org_id", "vendor_id", "sample_count", "observed_cost_per_km", "gap_stored", "gap_peer",
                        sev.alias("severity"), "gap", "divergence_pct", "stored", "peer")


def carbon_baseline(latest_targets: DataFrame, orgs: DataFrame) -> DataFrame:
    """Per tenant: carbon threshold, else target (when the threshold is NULL or 0), else 82."""
    carbon = latest_targets.filter(F.col("metric_name") == CARBON_METRIC).select(
        "org_id", F.coalesce(F.when(F.col("threshold_value") != 0, F.col("threshold_value")),
                             F.col("target_value")).cast("double").alias("baseline"), F.lit(True).alias("_has"))
    return orgs.join(carbon, "org_id", "left").select(
        "org_id", F.when(F.col("_has"), F.col("baseline")).otherwise(F.lit(DEFAULT_CARBON_BASELINE)).alias("baseline"))


def emissions_over_target(emissions: DataFrame, baseline: DataFrame, window: DataFrame, rules: DataFrame) -> DataFrame:
    """Routes whose recent mean carbon per passenger-km exceeds the tenant's baseline."""
    r = param(rules, "emissions_over_target", "min_ratio_over_baseline", "min_ratio")
    recent = _since(emissions, window, "log_date")
    g = (recent.groupBy("org_id", "route_id")
         .agg(F.count(F.lit(1)).alias("sample_count"),
              exact_mean("co2_per_passenger_km", 3).alias("avg_co2_per_passenger_km"))
         .filter(F.col("sample_count") >= MIN_GROUP))
    g = g.join(baseline, "org_id").join(r, "org_id").withColumn(
        "ratio", F.try_divide(F.col("avg_co2_per_passenger_km"), F.col("baseline")))
    fired = g.filter(F.col("ratio") >= F.col("min_ratio"))
    sev = F.when(F.col("ratio") >= 1.5, "critical").when(F.col("ratio") >= 1.2, "high").otherwise("medium")
    return fired.select("org_id", "route_id", "sample_count", "avg_co2_per_passenger_km", "baseline", "ratio",
                        sev.alias("severity"))


def late_pairs(attendance: DataFrame, legs: DataFrame, trips: DataFrame, threshold: DataFrame) -> DataFrame:
    """Late attendance rows paired with every leg of that rider that day.

    A late row without legs stays as one non-transport pair.  A pair is
    transport-caused when the leg's trip delay exceeds the tenant threshold.
    """
    late = attendance.filter(F.col("status") == "late").select("org_id", "employee_id", "work_date")
    leg = legs.select("employee_id", F.col("log_date").alias("work_date"), "trip_id", "mode")
    pairs = late.join(leg, ["employee_id", "work_date"], "left")
    pairs = pairs.join(trips.select("trip_id", "delay"), "trip_id", "left").join(threshold, "org_id", "left")
    return pairs.withColumn(
        "transport", F.coalesce(F.col("mode").isin("shuttle", "cab") & (F.col("delay") > F.col("threshold")),
                                F.lit(False)))


def attendance_correlation(attendance: DataFrame, legs: DataFrame, trips: DataFrame, teams: DataFrame,
                           window: DataFrame, rules: DataFrame) -> DataFrame:
    """Frequently late riders, late because of transport delays or for unrelated reasons."""
    threshold = param(rules, "delay_breach", "delay_threshold_minutes", "threshold")
    pairs = late_pairs(_since(attendance, window, "work_date"), legs, trips, threshold)
    per = pairs.groupBy("org_id", "employee_id").agg(
        F.count(F.lit(1)).alias("late_count"), F.count_if("transport").alias("transport_count"))
    p = rules.filter(F.col("signal_type") == "attendance_correlated_with_transport").select(
        "org_id", F.col("params")["min_late_samples"].alias("m"), F.col("params")["signal_limit"].alias("limit"),
        F.col("params")["transport_correlation_ratio"].alias("hi"),
        F.col("params")["unrelated_correlation_ratio"].alias("lo"))
    per = per.join(p, "org_id").filter(F.col("late_count") >= F.col("m"))
    per = per.withColumn("correlation_ratio", F.col("transport_count") / F.col("late_count"))
    typ = (F.when(F.col("correlation_ratio") >= F.col("hi"), "attendance_correlated_with_transport")
           .when(F.col("correlation_ratio") <= F.col("lo"), "attendance_unrelated_late"))
    per = per.withColumn("signal_type", typ).filter(F.col("signal_type").isNotNull())
    sev = (F.when(F.col("signal_type") == "attendance_correlated_with_transport",
                  F.when(F.col("correlation_ratio") >= 0.85, "high").otherwise("medium"))
           .otherwise(F.when(F.col("late_count") >= 2 * F.col("m"), "medium").otherwise("low")))
    top = top_per_group(per, ["org_id", "signal_type"], [F.desc("late_count"), F.asc("employee_id")], F.col("limit"),
                        largest_param(rules, "attendance_correlated_with_transport", "signal_limit"))
    top = top.join(teams.select("employee_id", "team_id"), "employee_id", "left")
    return top.select("org_id", "employee_id", "team_id", "signal_type", "late_count", "transport_count",
                      "correlation_ratio", sev.alias("severity"))


def _night(hour: Column, start: Column, end: Column) -> Column:
    wraps = start > end
    return F.when(wraps, (hour >= start) | (hour < end)).otherwise((hour >= start) & (hour < end))


def female_night_legs(trips: DataFrame, legs: DataFrame, employees: DataFrame, start: Column, end: Column) -> DataFrame:
    """Legs of riders whose gender is exactly FEMALE on trips departing in night hours (UTC).

    ``start``/``end`` may be per-tenant columns present on ``trips``.  The join
    on the day carries any bound on the trips' dates over to the scan of legs.
    """
    female = employees.filter(F.col("gender") == "FEMALE").select("employee_id")
    t = trips.filter(_night(F.hour("actual_departure"), start, end))
    return (legs.select("employee_id", "trip_id", F.col("trip_day").alias("trip_date")).join(female, "employee_id")
            .join(t.select("trip_id", "org_id", "trip_direction", "trip_date", "actual_escort", "actual_departure",
                           "delay_minutes", *[c for c in ("night_start", "night_end", "violation_limit",
                                                          "critical_delay") if c in t.columns]), ["trip_id", "trip_date"]))


DIRECTIONS = ["LOGIN", "LOGOUT"]


def _escort_params(rules: DataFrame) -> DataFrame:
    return rules.filter(F.col("signal_type") == "escort_compliance_violation").select(
        "org_id", F.col("params")["night_window_start_hour"].alias("night_start"),
        F.col("params")["night_window_end_hour"].alias("night_end"),
        F.col("params")["violation_limit"].alias("violation_limit"),
        F.col("params")["drop_delay_critical_minutes"].alias("critical_delay"))


def _recent_night_legs(trips, legs, employees, window, rules):
    recent = _since(trips, window, "trip_date").join(_escort_params(rules), "org_id")
    return female_night_legs(recent, legs, employees, F.col("night_start"), F.col("night_end"))


def escort_compliance(trips: DataFrame, legs: DataFrame, employees: DataFrame, window: DataFrame,
                      rules: DataFrame) -> DataFrame:
    """Escort compliance of female riders' recent night legs per tenant and direction."""
    night = _recent_night_legs(trips, legs, employees, window, rules)
    counts = night.groupBy("org_id", "trip_direction").agg(
        F.count(F.lit(1)).alias("total_legs"), F.count_if(F.col("actual_escort") == F.lit(False)).alias("unescorted_legs"))
    grid = window.select("org_id", F.explode(F.array(*[F.lit(d) for d in DIRECTIONS])).alias("trip_direction"))
    out = grid.join(counts, ["org_id", "trip_direction"], "left").fillna(0, ["total_legs", "unescorted_legs"])
    pct = F.when(F.col("total_legs") == 0, F.lit(100.0)).otherwise(
        F.round(100.0 * (1 - F.col("unescorted_legs") / F.col("total_legs")), 2))
    return out.select("org_id", "trip_direction", F.col("total_legs").cast("bigint"),
                      F.col("unescorted_legs").cast("bigint"), pct.alias("compliance_pct"))


def escort_violations(trips: DataFrame, legs: DataFrame, employees: DataFrame, window: DataFrame,
                      rules: DataFrame) -> DataFrame:
    """Unescorted night trips with a female rider: the latest N per tenant and direction."""
    night = _recent_night_legs(trips, legs, employees, window, rules)
    bad = night.filter(F.col("actual_escort") == F.lit(False))
    per_trip = bad.groupBy("org_id", "trip_id", "trip_direction", "actual_departure", "delay_minutes",
                           "violation_limit", "critical_delay").agg(F.min("employee_id").alias("employee_id"))
    top = top_per_group(per_trip, ["org_id", "trip_direction"], [F.desc_nulls_last("actual_departure"), F.desc("trip_id")],
                        F.col("violation_limit"), largest_param(rules, "escort_compliance_violation", "violation_limit"))
    totals = escort_compliance(trips, legs, employees, window, rules).select(
        "org_id", "trip_direction", "total_legs", "unescorted_legs")
    sev = F.when((F.col("trip_direction") == "LOGOUT") & (F.col("delay_minutes") >= F.col("critical_delay")),
                 "critical").otherwise("high")
    return top.join(totals, ["org_id", "trip_direction"], "left").select(
        "org_id", "trip_id", "trip_direction", "employee_id", "actual_departure", sev.alias("severity"),
        "total_legs", "unescorted_legs")


def active_panic_alerts(incidents: DataFrame, window: DataFrame, as_of: Column) -> DataFrame:
    """Open recent incidents that are critical or panic-type, with acknowledgement timing."""
    recent = (_since_ts(incidents, window, "occurred_at")
              .filter((F.col("status") == "open")
                      & ((F.col("severity") == "critical") | F.col("incident_type").isin(PANIC_TYPES))))
    ack = F.floor((F.unix_micros("acknowledge_time") - F.unix_micros("occurred_at")) / 1_000_000).cast("bigint")
    waiting = F.floor((F.unix_micros(as_of.cast("timestamp")) - F.unix_micros("occurred_at")) / 60_000_000).cast("bigint")
    return recent.select(
        "org_id", "incident_id", "incident_type", "occurred_at", F.lit("critical").alias("severity"),
        F.when(F.col("acknowledge_time").isNotNull(), ack).alias("ack_seconds"),
        F.when(F.col("acknowledge_time").isNull(), waiting).alias("minutes_unacknowledged"),
        F.lit("escort_compliance_violation").alias("signal_type"))


# ------------------------------------------------------------ slab audit


def slab_bills(costs: DataFrame) -> DataFrame:
    """Bills that can be audited: a slab, an amount and a driven distance."""
    return (costs.filter(F.col("slab_name").isNotNull() & F.col("amount").isNotNull() & (F.col("trip_km") > 0))
            .withColumn("km", F.col("trip_km").cast("double")).drop("trip_km"))


def slab_bands(bills: DataFrame, min_slab_sample, min_cost_sample) -> DataFrame:
    """Infer each tenant's distance-slab rate card from its bills.

    Median km per slab (exact), bands meeting at midpoints of adjacent
    medians (first from 0, last to 2 * median + 1000), expected cost = mean
    amount of the slab's bills that fall inside its own band.  Thresholds
    may be numbers or per-tenant columns present on ``bills``.
    """
    def as_col(v):
        return v if isinstance(v, Column) else F.lit(v)
    bills = bills.withColumn("_min_slab", as_col(min_slab_sample)).withColumn("_min_cost", as_col(min_cost_sample))
    med = (bills.groupBy("org_id", "slab_name")
           .agg(F.count(F.lit(1)).alias("sample_count"), F.percentile("km", 0.5).alias("median_km"),
                F.first("_min_slab").alias("_min_slab"), F.first("_min_cost").alias("_min_cost"))
           .filter(F.col("sample_count") >= F.col("_min_slab")))
    w = Window.partitionBy("org_id").orderBy("median_km", "slab_name")
    bands = med.select(
        "org_id", "slab_name", "sample_count", "median_km", "_min_cost",
        F.coalesce((F.lag("median_km").over(w) + F.col("median_km")) / 2, F.lit(0.0)).alias("lo_km"),
        F.coalesce((F.lead("median_km").over(w) + F.col("median_km")) / 2,
                   F.col("median_km") * 2 + 1000).alias("hi_km"))
    inside = (bills.select("org_id", "slab_name", "km", F.col("amount").cast("decimal(12,2)").alias("amount"))
              .join(F.broadcast(bands.select("org_id", "slab_name", "lo_km", "hi_km")), ["org_id", "slab_name"])
              .filter((F.col("km") >= F.col("lo_km")) & (F.col("km") < F.col("hi_km")))
              .groupBy("org_id", "slab_name").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.avg(F.col("amount").cast("decimal(30,10)")).alias("_avg")))
    return (bands.join(inside, ["org_id", "slab_name"], "left")
            .select("org_id", "slab_name", "sample_count", "median_km", "lo_km", "hi_km",
                    F.when(F.col("_n") >= F.col("_min_cost"), F.col("_avg")).cast("double").alias("expected_cost"),
                    F.when(F.col("_n") >= F.col("_min_cost"), F.col("_avg")).alias("expected_exact")))


# Width in km of the distance buckets on which bills and rate cards are joined.
BAND_BUCKET_KM = 10.0


def misbilled_trips(bills: DataFrame, bands: DataFrame, extra: list[str] | tuple = ()) -> DataFrame:
    """Bills charged under a different slab than the band their distance falls in.

    Each band is expanded over the distance buckets it covers and bills join on
    (tenant, bucket).  The rate card grows with the tenants and their slabs only,
    so it is broadcast and the bills stay where they are.
    """
    card = bands.filter(F.col("expected_cost").isNotNull()).select(
        F.col("org_id").alias("_org"), F.col("slab_name").alias("band_slab"), "lo_km", "hi_km", "expected_cost",
        "expected_exact")
    first = F.floor(F.col("lo_km") / BAND_BUCKET_KM).cast("bigint")
    last = F.floor(F.col("hi_km") / BAND_BUCKET_KM).cast("bigint")
    spread = card.withColumn("_bucket", F.explode(F.sequence(first, last)))
    keyed = bills.withColumn("_bucket", F.floor(F.col("km") / BAND_BUCKET_KM).cast("bigint"))
    j = keyed.join(F.broadcast(spread), (keyed["org_id"] == spread["_org"]) & (keyed["_bucket"] == spread["_bucket"])
                   & (keyed["km"] >= spread["lo_km"]) & (keyed["km"] < spread["hi_km"]))
    return j.filter(F.col("slab_name") != F.col("band_slab")).select(
        "org_id", "trip_id", "vendor_id", F.col("slab_name").alias("billed_slab"), "band_slab", "km", "amount",
        "expected_cost", (F.col("amount") - F.col("expected_exact")).cast("double").alias("discrepancy"),
        (F.col("amount") - F.col("expected_exact")).alias("discrepancy_exact"), *extra)


def billing_discrepancy(misbilled: DataFrame, window_costs: DataFrame, rules: DataFrame) -> DataFrame:
    """Vendors whose misbilling is frequent and large, with share of their spend and tenant leakage."""
    mn = param(rules, "billing_discrepancy", "min_discrepancy_inr", "min_discrepancy")
    per = (misbilled.filter(F.col("vendor_id").isNotNull()).groupBy("org_id", "vendor_id")
           .agg(F.count(F.lit(1)).alias("flagged_trip_count"),
                F.sum("discrepancy_exact").cast("double").alias("net_discrepancy"))
           .join(mn, "org_id")
           .filter((F.col("flagged_trip_count") >= 3) & (F.col("net_discrepancy") >= F.col("min_discrepancy"))))
    spend = window_costs.groupBy("org_id", "vendor_id").agg(F.sum("amount").cast("double").alias("spend"))
    org_spend = window_costs.groupBy("org_id").agg(F.sum("amount").cast("double").alias("org_spend"))
    per = per.join(spend, ["org_id", "vendor_id"], "left").join(org_spend, "org_id", "left")
    per = per.withColumn("share_pct", F.round(F.try_divide(100.0 * F.col("net_discrepancy"), F.col("spend")), 2))
    org = Window.partitionBy("org_id")
    per = per.withColumn("org_leakage_pct", F.round(
        F.try_divide(100.0 * F.sum("net_discrepancy").over(org), F.col("org_spend")), 2))
    sev = F.when(F.col("share_pct") >= 20, "critical").when(F.col("share_pct") >= 12, "high").otherwise("medium")
    return per.select("org_id", "vendor_id", "flagged_trip_count", "net_discrepancy", "share_pct",
                      sev.alias("severity"), "org_leakage_pct", "min_discrepancy")


def performance_variability(trips: DataFrame, costs: DataFrame, window: DataFrame, rules: DataFrame) -> DataFrame:
    """Routes with erratic delays or distance overruns and vendors with erratic cost per km."""
    p = rules.filter(F.col("signal_type") == "performance_variability").select(
        "org_id", F.col("params")["cv_threshold_pct"].alias("c"), F.col("params")["min_sample_size"].alias("n_min"),
        F.col("params")["variability_minutes_floor"].alias("floor"))
    recent_trips = _since(trips, window, "trip_date").filter(F.col("route_id").isNotNull())
    delay = (recent_trips.filter(F.col("delay_minutes").isNotNull())
             .groupBy("org_id", F.col("route_id").alias("entity_id"))
             .agg(F.count(F.lit(1)).alias("sample_count"),
                  exact_mean("delay_minutes", 2).alias("mean_value"),
                  exact_std_pop("delay_minutes", 2).alias("std_value"))
             .withColumn("kind", F.lit("delay"))
             .withColumn("cv_pct", F.when(F.abs("mean_value") >= 1,
                                          F.round(100.0 * F.col("std_value") / F.abs("mean_value"), 2))))
    dist_rows = recent_trips.filter((F.col("planned_km") > 0) & F.col("traveled_km").isNotNull())
    distance = (dist_rows.groupBy("org_id", F.col("route_id").alias("entity_id"))
                .agg(F.count(F.lit(1)).alias("sample_count"),
                     exact_mean("planned_km", 3).alias("mean_value"),
                     exact_std_pop(F.col("traveled_km") - F.col("planned_km"), 3).alias("std_value"))
                .withColumn("kind", F.lit("distance"))
                .withColumn("cv_pct", F.round(F.try_divide(100.0 * F.col("std_value"), F.col("mean_value")), 2)))
    cost_rows = _since(costs, window, "cost_date").filter((F.col("cost_per_km") > 0) & F.col("vendor_id").isNotNull())
    cost = (cost_rows.groupBy("org_id", F.col("vendor_id").alias("entity_id"))
            .agg(F.count(F.lit(1)).alias("sample_count"),
                 exact_mean("cost_per_km", 4).alias("mean_value"),
                 exact_std_pop("cost_per_km", 4).alias("std_value"))
            .withColumn("kind", F.lit("cost"))
            .withColumn("cv_pct", F.round(F.try_divide(100.0 * F.col("std_value"), F.col("mean_value")), 2)))
    allk = reduce(DataFrame.unionByName, [delay, distance, cost]).join(p, "org_id")
    allk = allk.filter(F.col("sample_count") >= F.col("n_min"))
    fires = F.when(F.col("cv_pct").isNull(), (F.col("kind") == "delay") & (F.col("std_value") >= F.col("floor"))) \
        .otherwise(F.col("cv_pct") >= F.col("c"))
    sev = F.when(F.col("cv_pct") >= 2 * F.col("c"), "high").otherwise("medium")
    return allk.filter(fires).select("org_id", "kind", "entity_id", "sample_count", "mean_value", "std_value",
                                     "cv_pct", sev.alias("severity"), F.col("c").alias("cv_threshold"))
