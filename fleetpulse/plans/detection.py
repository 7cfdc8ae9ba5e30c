"""The detection pass: every detector under its tenant's rules, as one signal table.

Each signal carries what later steps need: scope parts (route code, vendor
name, team), the sample size and magnitude ratio the gate reads, and the
headline metric the impact context reports.  ``detector_rank`` orders
signals that share a gate key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNAL_COLUMNS = ["org_id", "signal_type", "entity_type", "entity_id", "variant", "severity", "detected_at"]
_RICH = SIGNAL_COLUMNS + ["route_code", "vendor_name", "team_id", "sample_size", "ratio", "headline_metric",
                          "headline_value", "detector_rank"]


def _shape(df: DataFrame, rank: int, signal_type, entity_type: str, entity_id, *, variant=None, route_code=None,
           vendor_name=None, team_id=None, sample=None, ratio=None, metric=None, value=None) -> DataFrame:
    def lit_or(col, t):
        return col if col is not None else F.lit(None).cast(t)
    st = signal_type if not isinstance(signal_type, str) else F.lit(signal_type)
    return df.select(
        "org_id", st.alias("signal_type"), F.lit(entity_type).alias("entity_type"),
        entity_id.cast("string").alias("entity_id"), lit_or(variant, "string").alias("variant"), "severity",
        lit_or(route_code, "string").alias("route_code"), lit_or(vendor_name, "string").alias("vendor_name"),
        lit_or(team_id, "bigint").alias("team_id"), lit_or(sample, "double").cast("double").alias("sample_size"),
        lit_or(ratio, "double").cast("double").alias("ratio"),
        (F.lit(metric) if metric else F.lit(None).cast("string")).alias("headline_metric"),
        lit_or(value, "double").cast("double").alias("headline_value"), F.lit(rank).alias("detector_rank"))


def all_signals(a) -> DataFrame:
    """Union of all detectors for all tenants, stamped with ``detected_at`` = the pass time."""
    vname = a.vendor.select("vendor_id", F.col("name").alias("_vname"))
    rcode = a.route.select("route_id", F.col("route_code").alias("_rcode"))
    parts = [
        _shape(a.delay_breach, 1, "delay_breach", "route", F.col("route_id"), route_code=F.col("route_code"),
               sample=F.col("trip_count"), ratio=F.col("avg_delay_minutes") / F.col("threshold"),
               metric="avg_delay_minutes", value=F.col("avg_delay_minutes")),
        _shape(a.open_incidents, 2, "incident", "incident", F.col("incident_id"), route_code=F.col("route_code")),
        _shape(a.cost_divergence.join(vname, "vendor_id", "left"), 3, "cost_divergence", "vendor", F.col("vendor_id"),
               vendor_name=F.col("_vname"), sample=F.col("sample_count"),
               ratio=F.try_divide(F.col("gap"), F.col("divergence_pct")),
               metric="observed_cost_per_km", value=F.col("observed_cost_per_km")),
        _shape(a.emissions_over_target.join(rcode, "route_id", "left"), 4, "emissions_over_target", "route",
               F.col("route_id"), route_code=F.col("_rcode"), sample=F.col("sample_count"),
               ratio=(F.col("ratio") - 1) * 100 / 5, metric="avg_co2_per_passenger_km",
               value=F.col("avg_co2_per_passenger_km")),
        _shape(a.attendance_correlation, 5, F.col("signal_type"), "employee", F.col("employee_id"),
               team_id=F.col("team_id"), sample=F.col("late_count"), ratio=F.col("correlation_ratio"),
               metric="correlation_ratio", value=F.col("correlation_ratio")),
        _shape(a.escort_violations, 6, "escort_compliance_violation", "trip", F.col("trip_id")),
        _shape(a.active_panic_alerts, 7, "escort_compliance_violation", "incident", F.col("incident_id")),
        _shape(a.billing_discrepancy.join(vname, "vendor_id", "left"), 8, "billing_discrepancy", "vendor",
               F.col("vendor_id"), vendor_name=F.col("_vname"), sample=F.col("flagged_trip_count"),
               ratio=F.try_divide(F.col("net_discrepancy"), F.col("min_discrepancy")),
               metric="net_discrepancy", value=F.col("net_discrepancy")),
        _shape(a.performance_variability.join(rcode, F.col("entity_id") == F.col("route_id"), "left")
               .join(vname, F.col("entity_id") == F.col("vendor_id"), "left"), 9, "performance_variability",
               "route", F.col("entity_id"), variant=F.col("kind"),
               route_code=F.when(F.col("kind") != "cost", F.col("_rcode")),
               vendor_name=F.when(F.col("kind") == "cost", F.col("_vname")), sample=F.col("sample_count"),
               ratio=F.try_divide(F.col("cv_pct"), F.col("cv_threshold")), metric="cv_pct", value=F.col("cv_pct"))
        .withColumn("entity_type", F.when(F.col("variant") == "cost", "vendor").otherwise("route")),
        _shape(a.quality_signal, 10, "data_quality_issue", "data_quality", F.col("org_id"),
               sample=F.col("total_flags"), metric="total_flags", value=F.col("total_flags")),
    ]
    out = reduce(DataFrame.unionByName, parts)
    # Lateness that transport doesn't explain is reported by how often it happened.
    unrelated = F.col("signal_type") == "attendance_unrelated_late"
    out = out.withColumns({
        "headline_metric": F.when(unrelated, "late_count").otherwise(F.col("headline_metric")),
        "headline_value": F.when(unrelated, F.col("sample_size")).otherwise(F.col("headline_value"))})
    return out.withColumn("detected_at", a.now.cast("timestamp")).select(*_RICH)
