"""Per-tenant detector thresholds, gate modes, cadences and gate settings.

Stored overrides are sparse JSON objects; this resolves them against the
defaults into one typed row per (tenant, signal type), which detectors and
the gate join in.  Rule tables hold one row per tenant and type, so they are
tiny next to the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Detector defaults per signal type (numeric parameters a tenant may override).
DETECTOR_DEFAULTS: dict[str, dict[str, float]] = {
    "delay_breach": {"delay_threshold_minutes": 15},
    "incident": {},
    "cost_divergence": {"divergence_pct": 0.20},
    "emissions_over_target": {"min_ratio_over_baseline": 1.05},
    "attendance_correlated_with_transport": {
        "delay_threshold_minutes": 15, "min_late_samples": 3, "signal_limit": 25,
        "transport_correlation_ratio": 0.6, "unrelated_correlation_ratio": 0.15},
    "attendance_unrelated_late": {
        "delay_threshold_minutes": 15, "min_late_samples": 3, "signal_limit": 25,
        "transport_correlation_ratio": 0.6, "unrelated_correlation_ratio": 0.15},
    "escort_compliance_violation": {
        "violation_limit": 50, "night_window_start_hour": 21, "night_window_end_hour": 6,
        "drop_delay_critical_minutes": 15},
    "billing_discrepancy": {"min_slab_sample": 20, "min_discrepancy_inr": 500},
    "performance_variability": {"cv_threshold_pct": 20, "min_sample_size": 15, "variability_minutes_floor": 10},
}
DETECTOR_TYPES = list(DETECTOR_DEFAULTS)

# Incident signals fire at or above this severity unless a tenant overrides it.
DEFAULT_SEVERITY_THRESHOLD = "medium"

# The attendance types share the correlated type's stored parameters.
PARAM_SOURCE = {"attendance_unrelated_late": "attendance_correlated_with_transport"}

# Gate settings used when a tenant has no row (or a NULL column).
GATE_DEFAULTS = {
    "recurrence_window_hours": ("int", 24),
    "recurrence_suppress_after": ("int", 3),
    "max_consecutive_suppressions": ("int", 5),
    "rule_only_margin_ratio": ("double", 2.0),
    "max_fp_rate_for_rule_only": ("double", 0.20),
    "min_confidence_for_rule_only": ("double", 0.60),
    "max_healthy_suppression_rate": ("double", 0.80),
    "escalation_after_hours_critical": ("double", 1.0),
    "escalation_after_hours_high": ("double", 4.0),
    "escalation_after_hours_medium": ("double", 24.0),
}


def _defaults_map(signal_type: Column) -> Column:
    """Literal map signal_type -> (param -> default), indexed by the row's type."""
    entries = []
    for st, params in DETECTOR_DEFAULTS.items():
        if params:
            inner = F.create_map(*[x for k, v in params.items() for x in (F.lit(k), F.lit(float(v)))])
        else:
            inner = F.create_map().cast("map<string,double>")
        entries += [F.lit(st), inner]
    return F.create_map(*entries)[signal_type]


def gate_settings_for(orgs: DataFrame, settings: DataFrame) -> DataFrame:
    """Per tenant, every gate setting with per-column fallback to the defaults."""
    joined = orgs.join(settings, "org_id", "left")

    def stored(c, t):
        return F.col(c).cast(t) if c in settings.columns else F.lit(None).cast(t)
    return joined.select("org_id", *[F.coalesce(stored(c, t), F.lit(v).cast(t)).alias(c)
                                     for c, (t, v) in GATE_DEFAULTS.items()])


def effective_rules(orgs: DataFrame, rules: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per (tenant, detector signal type) with resolved parameters and gate settings.

    ``orgs`` has one ``org_id`` per tenant.  ``params`` holds every numeric
    parameter of the type (stored non-NULL values over defaults; unknown
    keys ignored).  ``stored_min_sample_size`` is the stored value only.
    """
    types = F.array(*[F.lit(t) for t in DETECTOR_TYPES])
    grid = orgs.select("org_id", F.explode(types).alias("signal_type"))
    source = F.coalesce(F.create_map(*[x for k, v in PARAM_SOURCE.items() for x in (F.lit(k), F.lit(v))])
                        [F.col("signal_type")], F.col("signal_type"))
    grid = grid.withColumn("_param_type", source)
    stored = rules.select("org_id", F.col("signal_type").alias("_rule_type"),
                          F.from_json("params", "map<string,string>").alias("_stored"),
                          "gate_mode", "notification_cadence")
    with_params = grid.join(stored.select("org_id", F.col("_rule_type").alias("_param_type"), "_stored"),
                            ["org_id", "_param_type"], "left")
    with_mode = with_params.join(stored.select("org_id", F.col("_rule_type").alias("signal_type"),
                                               "gate_mode", "notification_cadence"),
                                 ["org_id", "signal_type"], "left")
    numeric = F.transform_values(F.coalesce(F.col("_stored"), F.create_map().cast("map<string,string>")),
                                 lambda k, v: v.try_cast("double"))
    merged = F.map_filter(
        F.map_zip_with(_defaults_map(F.col("signal_type")), numeric,
                       lambda k, d, s: F.when(d.isNotNull(), F.coalesce(s, d))),
        lambda k, v: v.isNotNull())
    out = with_mode.select(
        "org_id", "signal_type", merged.alias("params"),
        F.col("_stored")["min_sample_size"].try_cast("double").cast("int").alias("stored_min_sample_size"),
        F.coalesce(F.col("_stored")["severity_threshold"], F.lit(DEFAULT_SEVERITY_THRESHOLD)).alias("severity_threshold"),
        F.coalesce("gate_mode", F.lit("auto")).alias("gate_mode"),
        F.coalesce("notification_cadence", F.lit("immediate")).alias("notification_cadence"),
    )
    return out.join(gate_settings_for(orgs, settings), "org_id", "left")


def param(rules: DataFrame, signal_type: str, name: str, alias: str | None = None) -> DataFrame:
    """Per tenant, one resolved parameter of one signal type."""
    return (rules.filter(F.col("signal_type") == signal_type)
            .select("org_id", F.col("params")[name].alias(alias or name)))
