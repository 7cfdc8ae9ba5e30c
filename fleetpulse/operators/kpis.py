"""KPI series, scorecards and timelines.

Each KPI anchors on its own first table (the tenant's dense date), takes a
current window (since, until] and compares it with the equal-length window
before it.  One scan is tagged by period, aggregated per day or week, and the
pooled figures come from a second aggregate over those few daily rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.frames import exact_mean, exact_std_pop, pct
from fleetpulse.operators import detectors as D
from fleetpulse.operators.windows import dense_anchor, kpi_window, tag_period

TIMELINESS_METRIC = "sla_timeliness_pct"
CARBON_METRIC = "carbon_gco2_per_passenger_km"
NODELAY = "NODELAY"
OTHER_VENDORS = "Other vendors"
UNATTRIBUTED = "Unattributed"


def windows_for(df: DataFrame, date_col: str, days: int, since=None, until=None,
                anchors: DataFrame | None = None) -> DataFrame:
    """Per-tenant KPI window anchored on the dense date of ``date_col``.

    ``anchors`` (org_id, anchor) may be given precomputed, e.g. from the
    warehouse load, to avoid aggregating the whole fact again.
    """
    return kpi_window(anchors if anchors is not None else dense_anchor(df, date_col), days, since, until)


def _pooled(daily: DataFrame, num: str, den: str, digits: int = 1) -> DataFrame:
    """Per tenant: pooled current and previous percentages from tagged daily rows."""
    return daily.groupBy("org_id").agg(
        pct(F.sum(F.when(F.col("period") == "current", F.col(num))),
            F.sum(F.when(F.col("period") == "current", F.col(den))), digits).alias("current_pct"),
        pct(F.sum(F.when(F.col("period") == "previous", F.col(num))),
            F.sum(F.when(F.col("period") == "previous", F.col(den))), digits).alias("previous_pct"))


def _target(latest_targets: DataFrame, metric: str, alias: str) -> DataFrame:
    return latest_targets.filter(F.col("metric_name") == metric).select(
        "org_id", F.col("target_value").cast("double").alias(alias))


def ota_trend(trips: DataFrame, latest_targets: DataFrame, threshold: DataFrame, days: int = 45,
              since=None, until=None,
              anchors: DataFrame | None = None) -> DataFrame:
    """Daily on-time percent of timed trips with pooled current vs previous and the timeliness target."""
    win = windows_for(trips, "trip_date", days, since, until, anchors)
    timed = tag_period(D.timed_trips(trips), "trip_date", win).join(threshold, "org_id")
    daily = timed.groupBy("org_id", "period", "trip_date").agg(
        F.count(F.lit(1)).alias("timed_trips"), F.count_if(F.col("delay") <= F.col("threshold")).alias("on_time"))
    pooled = _pooled(daily, "on_time", "timed_trips")
    cur = daily.filter(F.col("period") == "current")
    return (cur.join(pooled, "org_id").join(_target(latest_targets, TIMELINESS_METRIC, "target_pct"), "org_id", "left")
            .select("org_id", "trip_date", "timed_trips", pct(F.col("on_time"), F.col("timed_trips")).alias("on_time_pct"),
                    "current_pct", "previous_pct",
                    F.round(F.col("current_pct") - F.col("previous_pct"), 1).alias("change_pts"), "target_pct"))


def delay_reason_breakdown(trips: DataFrame, days: int = 90, since=None, until=None, top_n: int = 8,
                           anchors: DataFrame | None = None) -> DataFrame:
    """Top delay reasons of completed trips and the change in delayed trips vs the previous window."""
    win = windows_for(trips, "trip_date", days, since, until, anchors)
    done = tag_period(trips.filter(F.col("status") == "completed"), "trip_date", win)
    reason = F.upper(F.trim("delay_reason"))
    done = done.withColumn("reason", F.when(reason != "", reason).otherwise(F.lit(NODELAY)))
    cur = done.filter(F.col("period") == "current").groupBy("org_id", "reason").agg(
        F.count(F.lit(1)).alias("trip_count"))
    w = Window.partitionBy("org_id").orderBy(F.desc("trip_count"), F.asc("reason"))
    top = cur.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    cur_total = top.groupBy("org_id").agg(
        F.sum(F.when(F.col("reason") != NODELAY, F.col("trip_count")).otherwise(0)).cast("bigint").alias("current_delayed"))
    prev = (done.filter((F.col("period") == "previous") & (F.trim("delay_reason") != ""))
            .groupBy("org_id").agg(F.count(F.lit(1)).alias("previous_delayed")))
    out = top.join(cur_total, "org_id").join(prev, "org_id", "left").fillna(0, ["previous_delayed"])
    return out.select("org_id", "reason", "trip_count", F.col("rank").cast("int"), "current_delayed",
                      F.col("previous_delayed").cast("bigint"),
                      F.round(F.try_divide((F.col("current_delayed") - F.col("previous_delayed")) * 100.0,
                                           F.col("previous_delayed").cast("double")), 1).alias("change_pct"))


def no_show_trend(legs: DataFrame, days: int = 45, since=None, until=None,
                  anchors: DataFrame | None = None) -> DataFrame:
    """Daily no-show percent of all rider legs with the point change vs the previous window."""
    win = windows_for(legs, "log_date", days, since, until, anchors)
    tagged = tag_period(legs, "log_date", win)
    daily = tagged.groupBy("org_id", "period", "log_date").agg(
        F.count(F.lit(1)).alias("legs"), F.count_if(F.col("is_no_show") == F.lit(True)).alias("no_shows"))
    pooled = _pooled(daily, "no_shows", "legs")
    cur = daily.filter(F.col("period") == "current")
    return cur.join(pooled, "org_id").select(
        "org_id", "log_date", "legs", "no_shows", pct(F.col("no_shows"), F.col("legs")).alias("no_show_pct"),
        "current_pct", "previous_pct", F.round(F.col("current_pct") - F.col("previous_pct"), 1).alias("change_pts"))


def absence_split(legs: DataFrame, trips: DataFrame, threshold: DataFrame, days: int = 90,
                  since=None, until=None,
                  anchors: DataFrame | None = None) -> DataFrame:
    """No-show legs of the window split into transport-caused and employee-caused."""
    win = windows_for(legs, "log_date", days, since, until, anchors)
    cur = tag_period(legs, "log_date", win).filter(F.col("period") == "current")
    cur = cur.join(trips.select("trip_id", "delay"), "trip_id", "left").join(threshold, "org_id", "left")
    no_show = F.col("is_no_show") == F.lit(True)
    transport = no_show & F.coalesce(F.col("mode").isin("shuttle", "cab") & (F.col("delay") > F.col("threshold")),
                                     F.lit(False))
    g = cur.groupBy("org_id").agg(F.count_if(no_show).alias("no_show_legs"), F.count_if(transport).alias("transport_caused"))
    return g.select("org_id", "no_show_legs", "transport_caused",
                    (F.col("no_show_legs") - F.col("transport_caused")).alias("employee_caused"),
                    pct(F.col("transport_caused"), F.col("no_show_legs")).alias("transport_pct"))


def _between(df: DataFrame, date_col: str, bounds: DataFrame, first: str, last: str) -> DataFrame:
    """Rows dated from ``first`` to ``last`` of their tenant.

    The widest bounds of all tenants apply first, as literals that reach the scan.
    """
    lo, hi = bounds.agg(F.min(first), F.max(last)).first()
    if lo is not None:
        df = df.filter(F.col(date_col).between(F.lit(lo), F.lit(hi)))
    return df.join(F.broadcast(bounds), "org_id").filter(F.col(date_col).between(F.col(first), F.col(last)))


def _leakage_window(costs: DataFrame, months: int) -> DataFrame:
    anchor = dense_anchor(costs, "cost_date")
    return _between(costs, "cost_date", anchor.withColumn("first", F.date_sub("anchor", months * 31 - 1)), "first", "anchor")


def leakage_bills(costs: DataFrame, vendors: DataFrame, months: int = 6,
                  min_slab_sample: int = 30, min_cost_sample: int = 30) -> DataFrame:
    """Overbilled bills of the leakage window, with month and vendor name."""
    win = _leakage_window(costs, months)
    bills = D.slab_bills(win)
    bands = D.slab_bands(bills, min_slab_sample, min_cost_sample)
    mis = D.misbilled_trips(bills, bands, extra=["cost_date"])
    return (mis.withColumn("overbilled", F.greatest(F.col("discrepancy_exact"), F.lit(0)))
            .join(vendors.select("vendor_id", F.col("name").alias("vendor")), "vendor_id", "left")
            .withColumn("vendor", F.coalesce("vendor", F.lit(UNATTRIBUTED))))


def _leak_months(costs: DataFrame, months: int) -> DataFrame:
    win = _leakage_window(costs, months)
    return win.select("org_id", F.trunc("cost_date", "month").alias("month")).distinct()


def billing_leakage_by_month(costs: DataFrame, vendors: DataFrame, months: int = 6, top_n: int = 4) -> DataFrame:
    """Monthly overbilling: the top vendors zero-filled, the rest grouped as 'Other vendors'."""
    monthly = (leakage_bills(costs, vendors, months)
               .groupBy("org_id", F.trunc("cost_date", "month").alias("month"), "vendor").agg(F.sum("overbilled").alias("amt")))
    totals = monthly.groupBy("org_id", "vendor").agg(F.sum("amt").alias("total"))
    w = Window.partitionBy("org_id").orderBy(F.desc("total"), F.asc("vendor"))
    top = totals.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top_n)
    month_list = _leak_months(costs, months)
    grid = month_list.join(top.select("org_id", "vendor"), "org_id")
    top_rows = (grid.join(monthly, ["org_id", "month", "vendor"], "left")
                .select("org_id", "month", "vendor", F.round(F.coalesce("amt", F.lit(0)), 2).cast("double").alias("overbilled")))
    rest = (monthly.join(top.select("org_id", "vendor"), ["org_id", "vendor"], "left_anti")
            .groupBy("org_id", "month").agg(F.sum("amt").alias("amt")).filter(F.col("amt") > 0.01)
            .select("org_id", "month", F.lit(OTHER_VENDORS).alias("vendor"), F.round("amt", 2).cast("double").alias("overbilled")))
    return top_rows.unionByName(rest)


def billing_contributors(costs: DataFrame, vendors: DataFrame, months: int = 6, top_n: int = 3) -> DataFrame:
    """Top vendors by overbilling in the leakage window, with share of the tenant's total."""
    over = leakage_bills(costs, vendors, months)
    totals = over.groupBy("org_id", "vendor").agg(F.sum("overbilled").alias("amount"))
    totals = totals.withColumn("_org_total", F.sum("amount").over(Window.partitionBy("org_id")))
    w = Window.partitionBy("org_id").orderBy(F.desc("amount"), F.asc("vendor"))
    top = totals.filter(F.col("amount") > 0).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    return top.select("org_id", "vendor", F.round("amount", 2).cast("double").alias("amount"),
                      pct(F.col("amount"), F.col("_org_total")).alias("share_pct"), F.col("rank").cast("int"))


def emissions_by_fuel(emissions: DataFrame, latest_targets: DataFrame, days: int = 90, since=None,
                      until=None,
                      anchors: DataFrame | None = None) -> DataFrame:
    """Weekly CO2 tonnes by fuel (zero-filled) and the window's mean carbon rate vs target."""
    win = windows_for(emissions, "log_date", days, since, until, anchors)
    cur = tag_period(emissions, "log_date", win).filter(F.col("period") == "current")
    cur = cur.withColumn("week_start", F.date_trunc("week", "log_date").cast("date"))
    weekly = cur.groupBy("org_id", "week_start", "fuel_type").agg(F.sum("co2_grams").alias("grams"))
    axes = cur.groupBy("org_id").agg(F.collect_set("week_start").alias("weeks"), F.collect_set("fuel_type").alias("fuels"),
                                     exact_mean("co2_per_passenger_km", 3).alias("_rate"))
    grid = (axes.select("org_id", "fuels", "_rate", F.explode("weeks").alias("week_start"))
            .select("org_id", "week_start", "_rate", F.explode("fuels").alias("fuel_type")))
    target = _target(latest_targets, CARBON_METRIC, "target")
    out = grid.join(weekly, ["org_id", "week_start", "fuel_type"], "left").join(target, "org_id", "left")
    return out.select(
        "org_id", "week_start", "fuel_type",
        F.round(F.coalesce(F.col("grams"), F.lit(0)).cast("double") / 1e6, 3).alias("tonnes"),
        F.round("_rate", 1).alias("avg_rate"), "target",
        F.round(F.try_divide((F.col("_rate") - F.col("target")) * 100.0, F.col("target")), 1).alias("gap_pct"))


NIGHT_START, NIGHT_END = 21, 6


def escort_compliance_trend(trips: DataFrame, legs: DataFrame, employees: DataFrame, days: int = 90,
                            since=None, until=None,
                            anchors: DataFrame | None = None) -> DataFrame:
    """Weekly escort compliance of female night legs with pooled current vs previous."""
    win = windows_for(trips, "trip_date", days, since, until, anchors)
    night = D.female_night_legs(trips, legs, employees, F.lit(NIGHT_START), F.lit(NIGHT_END))
    tagged = tag_period(night, "trip_date", win).withColumn("week_start", F.date_trunc("week", "trip_date").cast("date"))
    weekly = tagged.groupBy("org_id", "period", "week_start").agg(
        F.count(F.lit(1)).alias("legs"), F.count_if(F.col("actual_escort") == F.lit(True)).alias("escorted"))
    pooled = _pooled(weekly, "escorted", "legs").join(
        weekly.filter(F.col("period") == "current").groupBy("org_id")
        .agg((F.sum("legs") - F.sum("escorted")).cast("bigint").alias("unescorted_legs")), "org_id", "left")
    cur = weekly.filter(F.col("period") == "current")
    return cur.join(pooled, "org_id").select(
        "org_id", "week_start", "legs", pct(F.col("escorted"), F.col("legs")).alias("compliance_pct"),
        "current_pct", "previous_pct", F.coalesce("unescorted_legs", F.lit(0)).cast("bigint").alias("unescorted_legs"),
        F.lit(100.0).alias("target_pct"))


def vendor_scorecard(trips: DataFrame, vendor_stats: DataFrame, incidents: DataFrame, threshold: DataFrame,
                     days: int = 90, since=None, until=None, limit: int = 12,
                     anchors: DataFrame | None = None) -> DataFrame:
    """Top vendors homed in the tenant by all-time on-time percent, with recent weekly series.

    Incidents count through the vendor operating the incident's trip, over
    the window's midnights; the previous window is always ``days`` long.
    Trips and incidents of other tenants don't count, and a trip is on time by
    the tenant's own ``threshold``.
    """
    win = windows_for(trips, "trip_date", days, since, until, anchors).withColumn(
        "prev_since", F.date_sub("kpi_since", days))
    w = Window.partitionBy("org_id").orderBy(F.desc_nulls_last("sla_target_pct"), F.asc("name"), F.asc("vendor_id"))
    top = (vendor_stats.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
           .join(win.select("org_id", "kpi_since", "kpi_until", "prev_since"), "org_id"))
    timed = D.timed_trips(trips)
    first_day = D.earliest(win, "prev_since")
    if first_day is not None:
        timed = timed.filter(F.col("trip_date") > F.lit(first_day))
    timed = timed.join(threshold, "org_id").select("org_id", "vendor_id", "trip_date",
                                                   (F.col("delay") <= F.col("threshold")).alias("on_time"))
    vt = top.select("org_id", "vendor_id", "kpi_since", "kpi_until", "prev_since").join(timed, ["org_id", "vendor_id"])
    cur = (F.col("trip_date") > F.col("kpi_since")) & (F.col("trip_date") <= F.col("kpi_until"))
    prev = (F.col("trip_date") > F.col("prev_since")) & (F.col("trip_date") <= F.col("kpi_since"))
    on = F.col("on_time")
    weekly = (vt.filter(cur).groupBy("org_id", "vendor_id", F.date_trunc("week", "trip_date").cast("date").alias("week"))
              .agg(pct(F.count_if(on), F.count(F.lit(1))).alias("on_time_pct"))
              .groupBy("org_id", "vendor_id")
              .agg(F.to_json(F.array_sort(F.collect_list(F.struct("week", "on_time_pct")))).alias("weekly_on_time")))
    periods = vt.groupBy("org_id", "vendor_id").agg(
        pct(F.count_if(cur & on), F.count_if(cur)).alias("current_pct"),
        pct(F.count_if(prev & on), F.count_if(prev)).alias("previous_pct"))
    inc = (incidents.filter(F.col("trip_vendor_id").isNotNull())
           .join(top.select("org_id", F.col("vendor_id").alias("trip_vendor_id"), "kpi_since", "kpi_until"),
                 ["org_id", "trip_vendor_id"])
           .filter((F.col("occurred_at") >= F.col("kpi_since").cast("timestamp"))
                   & (F.col("occurred_at") < F.col("kpi_until").cast("timestamp")))
           .groupBy("org_id", F.col("trip_vendor_id").alias("vendor_id")).agg(F.count(F.lit(1)).alias("incidents")))
    out = (top.join(weekly, ["org_id", "vendor_id"], "left").join(periods, ["org_id", "vendor_id"], "left")
           .join(inc, ["org_id", "vendor_id"], "left"))
    return out.select("org_id", F.col("rank").cast("int"), "vendor_id", "name",
                      F.coalesce(F.col("sla_target_pct").cast("double"), F.lit(0.0)).alias("on_time_pct"),
                      F.col("cost_per_km").cast("double").alias("cost_per_km"),
                      F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
                      "weekly_on_time", "current_pct", "previous_pct")


def hotspot_timeline(trips: DataFrame, legs: DataFrame, employees: DataFrame, incidents: DataFrame, days: int = 90,
                     since=None, until=None,
                     anchors: DataFrame | None = None) -> DataFrame:
    """Per day: unescorted female night legs, critical incidents and high incidents."""
    win = windows_for(trips, "trip_date", days, since, until, anchors)
    night = D.female_night_legs(trips, legs, employees, F.lit(NIGHT_START), F.lit(NIGHT_END))
    leg_side = (tag_period(night, "trip_date", win).filter(F.col("period") == "current")
                .groupBy("org_id", F.col("trip_date").alias("day"))
                .agg(F.count_if(F.coalesce(F.col("actual_escort"), F.lit(False)) == F.lit(False)).alias("unescorted_legs")))
    inc = tag_period(incidents.withColumn("day", F.to_date("occurred_at")), "day", win).filter(F.col("period") == "current")
    inc_side = inc.groupBy("org_id", "day").agg(
        F.count_if(F.col("severity") == "critical").alias("critical_incidents"),
        F.count_if(F.col("severity") == "high").alias("high_incidents"))
    out = leg_side.join(inc_side, ["org_id", "day"], "full_outer")
    return out.select("org_id", "day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                         for c in ["unescorted_legs", "critical_incidents", "high_incidents"]])


def lateness_timeline(attendance: DataFrame, legs: DataFrame, trips: DataFrame, threshold: DataFrame, days: int = 90,
                      since=None, until=None,
                      anchors: DataFrame | None = None) -> DataFrame:
    """Daily late attendance pairs, marking days when at least half are transport-caused."""
    win = windows_for(attendance, "work_date", days, since, until, anchors)
    cur = tag_period(attendance, "work_date", win).filter(F.col("period") == "current")
    pairs = D.late_pairs(cur, legs, trips, threshold)
    g = pairs.groupBy("org_id", F.col("work_date").alias("day")).agg(
        F.count(F.lit(1)).alias("late_count"), F.count_if("transport").alias("transport_count"))
    return g.withColumn("transport_marker", F.col("transport_count") >= 0.5 * F.col("late_count"))


def spend_carbon_timeline(costs: DataFrame, emissions: DataFrame, baseline: DataFrame, days: int = 90,
                          since=None, until=None,
                          anchors: DataFrame | None = None) -> DataFrame:
    """Daily spend and a marker for days whose mean carbon rate exceeds the carbon baseline."""
    win = windows_for(costs, "cost_date", days, since, until, anchors)
    spend = (tag_period(costs, "cost_date", win).filter(F.col("period") == "current")
             .groupBy("org_id", F.col("cost_date").alias("day")).agg(F.sum("amount").alias("spend")))
    carbon = (tag_period(emissions, "log_date", win).filter(F.col("period") == "current")
              .groupBy("org_id", F.col("log_date").alias("day"))
              .agg(exact_mean("co2_per_passenger_km", 3).alias("rate")))
    out = spend.join(carbon, ["org_id", "day"], "full_outer").join(baseline, "org_id", "left")
    return out.select("org_id", "day", F.round(F.coalesce("spend", F.lit(0))).cast("bigint").alias("spend"),
                      F.coalesce(F.col("rate") > F.col("baseline"), F.lit(False)).alias("carbon_marker"))


def no_show_snapshot(legs: DataFrame, members: DataFrame | None = None, team_id: int | None = None,
                     baseline_days: int = 30) -> DataFrame:
    """No-shows on the last day and last week against a 30-day daily baseline, with a trend word."""
    if team_id is not None:
        legs = legs.join(members.filter(F.col("team_id") == team_id).select("employee_id"), "employee_id", "left_semi")
    daily = legs.groupBy("org_id", "log_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_no_show") == F.lit(True)).alias("ns"))
    ends = daily.groupBy("org_id").agg(
        F.max("log_date").alias("last_day"),
        F.coalesce(F.max(F.when(F.col("n") >= 20, F.col("log_date"))), F.max("log_date")).alias("anchor"))
    d = daily.join(ends, "org_id")
    g = d.groupBy("org_id", "last_day").agg(
        F.sum(F.when(F.col("log_date") == F.col("last_day"), F.col("ns")).otherwise(0)).cast("bigint").alias("no_shows_last_day"),
        F.sum(F.when(F.col("log_date") >= F.date_sub("last_day", 6), F.col("ns")).otherwise(0)).cast("bigint")
        .alias("no_shows_last_7"),
        F.avg(F.when((F.col("log_date") > F.date_sub("anchor", baseline_days)) & (F.col("log_date") <= F.col("anchor")),
                     F.col("ns"))).alias("baseline"))
    rel = F.try_divide(F.abs(F.col("no_shows_last_day") - F.col("baseline")), F.col("baseline"))
    trend = (F.when(F.col("baseline").isNull() | (F.col("baseline") == 0) | (rel < 0.01), "flat")
             .when(F.col("no_shows_last_day") > F.col("baseline"), "up").otherwise("down"))
    return g.select("org_id", "last_day", "no_shows_last_day", "no_shows_last_7", "baseline", trend.alias("trend"))


def flagged_drivers(trips: DataFrame, days: int = 30, nc_rate_threshold: float = 0.20, min_trips: int = 10,
                    since=None, until=None,
                    anchors: DataFrame | None = None) -> DataFrame:
    """Drivers with enough recent trips, and how many have a high non-compliance rate."""
    win = windows_for(trips, "trip_date", days, since, until, anchors)
    cur = tag_period(trips.filter(F.col("driver_id").isNotNull()), "trip_date", win).filter(F.col("period") == "current")
    nc = (F.coalesce(F.col("is_driver_nc"), F.lit(False)) | F.coalesce(F.col("is_cab_nc"), F.lit(False)))
    per = cur.groupBy("org_id", "driver_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(nc).alias("nc"))
    per = per.filter(F.col("n") >= min_trips)
    counts = per.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("evaluated_drivers"),
        F.count_if(F.col("nc") / F.col("n") >= nc_rate_threshold).alias("flagged_drivers"))
    # A tenant without an evaluated driver still gets its row.
    return win.select("org_id").distinct().join(counts, "org_id", "left").fillna(0, ["evaluated_drivers", "flagged_drivers"])


def _outlook_period(costs: DataFrame, since=None, until=None) -> DataFrame:
    from fleetpulse.operators.windows import _date_lit
    anchor = dense_anchor(costs, "cost_date")
    return anchor.select("org_id", F.coalesce(_date_lit(since), F.col("anchor")).alias("since"),
                         F.coalesce(_date_lit(until), F.col("anchor")).alias("until"))


def cost_outlook(costs: DataFrame, since=None, until=None, baseline_days: int = 30) -> DataFrame:
    """Spend in [since, until] per calendar day vs the mean per active day of the 30 days before."""
    period = _outlook_period(costs, since, until)
    recent = _between(costs, "cost_date", period.withColumn("first", F.date_sub("since", baseline_days)), "first", "until")
    d = recent.groupBy("org_id", "cost_date", "since", "until").agg(F.sum("amount").alias("amt"))
    inside = (F.col("cost_date") >= F.col("since")) & (F.col("cost_date") <= F.col("until"))
    before = (F.col("cost_date") >= F.date_sub("since", baseline_days)) & (F.col("cost_date") < F.col("since"))
    g = d.groupBy("org_id", "since", "until").agg(
        F.sum(F.when(inside, F.col("amt"))).alias("spend"),
        F.sum(F.when(before, F.col("amt"))).alias("_base_sum"),
        F.count_if(before).alias("_base_days"))
    g = period.join(g.drop("since", "until"), "org_id", "left")
    spend = F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(22,2)")
    per_day = spend.cast("double") / (F.datediff("until", "since") + 1)
    base = F.when(F.col("_base_days") > 0, F.col("_base_sum").cast("double") / F.col("_base_days"))
    return g.select("org_id", spend.alias("spend"), per_day.alias("per_day"), base.alias("baseline_per_day")).select(
        "org_id", "spend", "per_day", "baseline_per_day",
        F.try_divide((F.col("per_day") - F.col("baseline_per_day")) * 100.0, F.col("baseline_per_day")).alias("change_pct"))


def cost_opportunities(costs: DataFrame, since=None, until=None, min_rates: int = 15, min_cv: float = 20.0,
                       top_n: int = 5) -> DataFrame:
    """Top vendors by cost-per-km variability in the cost outlook period."""
    period = _outlook_period(costs, since, until)
    rows = _between(costs.filter((F.col("cost_per_km") > 0) & F.col("vendor_id").isNotNull()), "cost_date", period,
                    "since", "until")
    g = rows.groupBy("org_id", "vendor_id").agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.round(F.try_divide(100.0 * exact_std_pop("cost_per_km", 4), exact_mean("cost_per_km", 4)), 1).alias("cv_pct"))
    g = g.filter((F.col("sample_count") >= min_rates) & (F.col("cv_pct") >= min_cv))
    w = Window.partitionBy("org_id").orderBy(F.desc("cv_pct"), F.asc("vendor_id"))
    return g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n).withColumn(
        "rank", F.col("rank").cast("int"))
