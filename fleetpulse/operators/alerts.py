"""Alert triage: route, de-duplicate, gate, explain, decide, notify, escalate, report.

Each step is a job over a table of signals or notifications, and wall-clock
"now" is an explicit ``as_of``.  The gate is sequential per key -- each
decision changes the streak and recent-dispatch count seen by the next -- so
signals sharing a key are folded in order with ``aggregate`` over a sorted
array.  Those groups are small because detectors aggregate their output.
Incidents and escort violations come one by one but always escalate, so they
are decided without the fold.  History is summarised by aggregates, never
collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import new_run_dir

PERSONAS = ["transport_manager", "line_manager", "transport_head"]
TM, LM, TH = PERSONAS

# Who receives each signal type; unknown types go to transport managers and
# data-quality signals to nobody.
ROUTING = {
    "delay_breach": [TM],
    "incident": [TM],
    "escort_compliance_violation": [TM],
    "performance_variability": [TM],
    "emissions_over_target": [TH],
    "billing_discrepancy": [TH],
    "cost_divergence": [TM, TH],
    "attendance_correlated_with_transport": [LM],
    "attendance_unrelated_late": [LM],
    "data_quality_issue": [],
}
SAFETY_TYPES = ["incident", "escort_compliance_violation"]
DISPATCH_ACTIONS = ["rule_only", "escalate"]
STREAK_HISTORY = 1000
ESCALATION_STEP = {LM: TM, TM: TH}


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_safety(signal_type, severity) -> Column:
    return _c(signal_type).isin(SAFETY_TYPES) | (_c(severity) == "critical")


def route_signals(signals: DataFrame) -> DataFrame:
    """One row per (signal, persona) with its scope and a stable thread key."""
    routing = F.create_map(*[x for k, v in ROUTING.items()
                             for x in (F.lit(k), F.array(*[F.lit(p) for p in v]).cast("array<string>"))])
    personas = F.coalesce(routing[F.col("signal_type")], F.array(F.lit(TM)))
    scope = F.coalesce(F.concat(F.lit("route:"), F.col("route_code")), F.concat(F.lit("vendor:"), F.col("vendor_name")),
                       F.concat(F.lit("team:"), F.col("team_id").cast("string")),
                       F.concat(F.col("entity_type"), F.lit(":"), F.col("entity_id")))
    out = signals.withColumn("persona", F.explode(personas)).withColumn("scope", scope)
    return out.withColumn("thread_id", F.concat_ws(":", "persona", "scope",
                                                    F.concat(F.col("signal_type"), F.lit("-"), F.col("entity_id"))))


ROUTED_COLUMNS = ["org_id", "persona", "signal_type", "entity_id", "variant", "scope", "thread_id", "severity"]


def new_signals(routed: DataFrame, notifications: DataFrame) -> DataFrame:
    """Routed signals whose (tenant, thread) has never had a notification."""
    seen = notifications.select("org_id", "thread_id").distinct()
    return routed.join(seen, ["org_id", "thread_id"], "left_anti")


GATE_KEY = ["org_id", "persona", "signal_type", "scope"]


def suppression_streak(decisions: DataFrame, history: int = STREAK_HISTORY) -> DataFrame:
    """Per gate key, the trailing run of 'suppress' decisions (capped at the last ``history``).

    The run is everything after the newest non-suppress decision, found with
    two aggregates; no key's history is ever sorted in one place.
    """
    order = F.struct("created_at", "id")
    last = decisions.groupBy(*GATE_KEY).agg(F.max(F.when(F.col("action") != "suppress", order)).alias("_last"))
    j = decisions.select(*GATE_KEY, order.alias("_o")).join(last, GATE_KEY)
    g = j.groupBy(*GATE_KEY).agg(F.count_if(F.col("_last").isNull() | (F.col("_o") > F.col("_last"))).alias("_run"))
    return g.select(*GATE_KEY, F.least(F.col("_run"), F.lit(history)).cast("int").alias("streak"))


def recent_dispatches(decisions: DataFrame, as_of: Column, hours: Column | int = 24) -> DataFrame:
    """Per gate key with a decision at or before ``as_of``: dispatches in the preceding ``hours``."""
    hrs = hours if isinstance(hours, Column) else F.lit(hours)
    start = as_of - F.make_dt_interval(F.lit(0), hrs.cast("int"))
    past = decisions.filter(F.col("created_at") <= as_of)
    return past.groupBy(*GATE_KEY).agg(F.count_if(F.col("action").isin(DISPATCH_ACTIONS)
                                                  & (F.col("created_at") > start)).alias("dispatches"))


def false_positive_rate(decisions: DataFrame, notifications: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Per (tenant, signal type): percent of recent dispatched decisions marked false positive.

    Decisions without a notification drop out; no matched decision means the
    rate is unknown (NULL), not 0.
    """
    disp = decisions.filter(F.col("action").isin(DISPATCH_ACTIONS) & (F.col("created_at") <= as_of)
                            & (F.col("created_at") > as_of - F.make_dt_interval(F.lit(days))))
    fp = notifications.groupBy("org_id", "thread_id").agg(
        F.max(F.coalesce(F.col("is_false_positive"), F.lit(False))).alias("_fp"), F.lit(True).alias("_hit"))
    j = disp.join(fp, ["org_id", "thread_id"], "left")
    g = j.groupBy("org_id", "signal_type").agg(F.count_if("_hit").alias("joined"), F.count_if("_fp").alias("_fps"))
    return g.select("org_id", "signal_type", "joined",
                    F.round(F.try_divide(F.col("_fps") * 100.0, F.col("joined").cast("double")), 1).alias("fp_rate_pct"))


# ------------------------------------------------------------------ gate

_DECISION = ("struct<entity_id:string,variant:string,severity:string,thread_id:string,action:string,"
             "matched_rule:string,confidence:double,streak:int,dispatches:int>")


def _decide(acc: Column, x: Column) -> Column:
    """One ladder step: decide ``x`` given the running (streak, dispatches) and append it."""
    streak, disp = acc["streak"], acc["dispatches"]
    ratio, margin = x["ratio"], x["margin"]
    conf6 = F.least(F.lit(0.95), F.lit(0.5) + (ratio - margin) * 0.1)
    high_margin = (ratio.isNotNull() & (ratio >= margin) & x["fp_rate"].isNotNull()
                   & (x["fp_rate"] <= x["max_fp"]) & (conf6 >= x["min_conf"]))
    forced = F.when(x["gate_mode"] == "force_suppress", "suppress").when(
        x["gate_mode"] == "force_rule_only", "rule_only").otherwise("escalate")
    min_sample = x["min_sample"]
    small = (min_sample.isNotNull() & (min_sample != 0) & x["sample"].isNotNull() & (x["sample"] < min_sample))
    rule = (F.when(x["safety"], "safety_floor").when(x["gate_mode"] != "auto", "operator_override")
            .when(streak >= x["max_streak"], "suppression_heartbeat").when(small, "insufficient_sample")
            .when(disp >= x["recur_after"], "recurrence").when(high_margin, "high_margin_breach")
            .otherwise("default_escalate"))
    action = (F.when(rule == "operator_override", forced)
              .when(rule.isin("insufficient_sample", "recurrence"), "suppress")
              .when(rule == "high_margin_breach", "rule_only").otherwise("escalate"))
    confidence = (F.when(rule.isin("safety_floor", "operator_override"), 1.0)
                  .when(rule == "suppression_heartbeat", 0.9).when(rule == "insufficient_sample", 0.7)
                  .when(rule == "recurrence", 0.6).when(rule == "high_margin_breach", F.round(conf6, 3))
                  .otherwise(0.5))
    new_streak = F.when(action == "suppress", streak + 1).otherwise(0)
    new_disp = F.when(action.isin(DISPATCH_ACTIONS), disp + 1).otherwise(disp)
    decision = F.struct(x["entity_id"].alias("entity_id"), x["variant"].alias("variant"),
                        x["severity"].alias("severity"), x["thread_id"].alias("thread_id"),
                        action.alias("action"), rule.alias("matched_rule"), confidence.cast("double").alias("confidence"),
                        streak.alias("streak"), disp.alias("dispatches"))
    return F.struct(new_streak.alias("streak"), new_disp.alias("dispatches"),
                    F.concat(acc["out"], F.array(decision)).alias("out"))


def _safety_decisions(asked: DataFrame, streak: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Escalations of the safety types, whose keys may hold any number of signals.

    The outcome never depends on earlier signals, so a row's place in its key
    gives the streak and dispatch count that it sees.
    """
    place = F.row_number().over(Window.partitionBy(*GATE_KEY).orderBy("item")) - 1
    rows = asked.join(streak, GATE_KEY, "left").join(dispatches, GATE_KEY, "left").withColumn("place", place)
    return rows.select(
        *GATE_KEY, "place", *[F.col(f"item.{c}").alias(c) for c in ("entity_id", "variant", "severity", "thread_id")],
        F.lit("escalate").alias("action"), F.lit("safety_floor").alias("matched_rule"), F.lit(1.0).alias("confidence"),
        F.when(F.col("place") == 0, F.coalesce("streak", F.lit(0))).otherwise(0).cast("int").alias("streak"),
        (F.coalesce("dispatches", F.lit(0)) + F.col("place")).cast("int").alias("dispatches"))


def gate_signals(signals: DataFrame, decisions: DataFrame, notifications: DataFrame, rules: DataFrame,
                 settings: DataFrame, as_of: Column) -> DataFrame:
    """Classify each new routed signal as suppress, rule_only or escalate, first matching step wins.

    ``signals`` are new routed signals carrying ``sample_size``, ``ratio`` and
    ``detector_rank``.  Ladder: safety floor; operator override; heartbeat
    after too many suppressions; insufficient sample (stored floor only);
    recurrence after recent dispatches; high-margin breach with a proven low
    false-positive rate; default escalate.  Signals sharing a key are decided
    in (detector rank, entity id) order, each seeing the previous ones'
    effect; the false-positive rate is frozen for the pass.
    """
    streak = suppression_streak(decisions)
    window_h = settings.select("org_id", "recurrence_window_hours")
    disp = (decisions.join(window_h, "org_id", "left")
            .withColumn("_h", F.coalesce("recurrence_window_hours", F.lit(24))))
    disp = (disp.filter((F.col("created_at") <= as_of)
                        & (F.col("created_at") > as_of - F.make_dt_interval(F.lit(0), F.col("_h").cast("int"))))
            .groupBy(*GATE_KEY).agg(F.count_if(F.col("action").isin(DISPATCH_ACTIONS)).alias("dispatches")))
    fp = false_positive_rate(decisions, notifications, as_of).select(
        "org_id", "signal_type", (F.col("fp_rate_pct") / 100.0).alias("fp_rate"))
    r = rules.select("org_id", "signal_type", "gate_mode", F.col("stored_min_sample_size").alias("min_sample"))
    s = (signals.join(r, ["org_id", "signal_type"], "left").join(settings, "org_id", "left")
         .join(fp, ["org_id", "signal_type"], "left"))
    item = F.struct(
        F.col("detector_rank").alias("rank"), F.col("entity_id"), F.col("variant"), F.col("severity"),
        F.col("thread_id"), is_safety("signal_type", "severity").alias("safety"),
        F.coalesce("gate_mode", F.lit("auto")).alias("gate_mode"),
        F.col("sample_size").cast("double").alias("sample"), F.col("min_sample").cast("double").alias("min_sample"),
        F.col("ratio").cast("double").alias("ratio"),
        F.coalesce(F.col("rule_only_margin_ratio").cast("double"), F.lit(2.0)).alias("margin"),
        F.col("fp_rate").cast("double").alias("fp_rate"),
        F.coalesce(F.col("max_fp_rate_for_rule_only").cast("double"), F.lit(0.2)).alias("max_fp"),
        F.coalesce(F.col("min_confidence_for_rule_only").cast("double"), F.lit(0.6)).alias("min_conf"),
        F.coalesce(F.col("max_consecutive_suppressions"), F.lit(5)).alias("max_streak"),
        F.coalesce(F.col("recurrence_suppress_after"), F.lit(3)).alias("recur_after"))
    asked = s.select(*GATE_KEY, item.alias("item"))
    always = F.coalesce(F.col("signal_type").isin(SAFETY_TYPES), F.lit(False))
    grouped = (asked.filter(~always).groupBy(*GATE_KEY).agg(F.array_sort(F.collect_list("item")).alias("items"))
               .join(streak, GATE_KEY, "left").join(disp, GATE_KEY, "left"))
    zero = F.struct(F.coalesce("streak", F.lit(0)).cast("int").alias("streak"),
                    F.coalesce("dispatches", F.lit(0)).cast("int").alias("dispatches"),
                    F.array().cast(f"array<{_DECISION}>").alias("out"))
    folded = grouped.select(*GATE_KEY, F.aggregate("items", zero, _decide)["out"].alias("out"))
    out = folded.select(*GATE_KEY, F.posexplode("out").alias("place", "one")).select(*GATE_KEY, "place", "one.*")
    out = out.unionByName(_safety_decisions(asked.filter(always), streak, disp))
    reason = F.format_string("%s: %s (streak %d, recent dispatches %d)", F.col("matched_rule"), F.col("action"),
                             F.col("streak"), F.col("dispatches"))
    return out.select(
        # Signals of different kinds can share a thread; their place under the gate key tells them apart.
        F.xxhash64(*GATE_KEY, "thread_id", "place", as_of.cast("string")).alias("id"), *GATE_KEY, "entity_id", "variant",
        "severity", "action", reason.alias("reason"), "matched_rule", "confidence", "thread_id",
        as_of.alias("created_at"))


# --------------------------------------------------------- explain/decide

BENCHMARK_METRIC = {"cost_divergence": "cost_efficiency_inr_per_passenger_km",
                    "emissions_over_target": "carbon_gco2_per_passenger_km"}


def benchmark_verdict(values: DataFrame, latest_targets: DataFrame) -> DataFrame:
    """Compare signal values with the tenant's latest benchmark of the matching metric.

    ``values`` has ``org_id, signal_type, entity_id, value``.  Tolerance is
    |threshold - target|, or 5% of the target when the threshold is NULL or
    equal; bounds are inclusive.  Without a benchmark the verdict is NULL.
    """
    metric = F.create_map(*[x for k, v in BENCHMARK_METRIC.items() for x in (F.lit(k), F.lit(v))])
    v = values.withColumn("metric_name", metric[F.col("signal_type")])
    t = latest_targets.select("org_id", "metric_name", F.col("target_value").cast("double").alias("target"),
                              F.col("threshold_value").cast("double").alias("threshold"))
    j = v.join(t, ["org_id", "metric_name"], "left")
    tol = F.when(F.col("threshold").isNull() | (F.col("threshold") == F.col("target")), F.abs(F.col("target")) * 0.05) \
        .otherwise(F.abs(F.col("threshold") - F.col("target")))
    verdict = (F.when(F.col("target").isNull(), F.lit(None).cast("string"))
               .when(F.col("value") > F.col("target") + tol, "above_target")
               .when(F.col("value") < F.col("target") - tol, "below_target").otherwise("within_range"))
    return j.select("org_id", "signal_type", "entity_id", F.col("value").cast("double").alias("value"), "target",
                    verdict.alias("verdict"),
                    F.try_divide((F.col("value") - F.col("target")) * 100.0, F.col("target")).alias("gap_pct"))


def _sev_by_gap(gap: Column) -> Column:
    a = F.abs(gap)
    return F.when(a >= 75, "critical").when(a >= 40, "high").when(a >= 15, "medium").otherwise("low")


def impact_context(gated: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Headline metric, trend against an optional prior value, severity, baseline kind and a sentence.

    ``gated`` carries ``headline_metric``, ``headline_value`` and optionally
    ``prior_value``; ``verdicts`` come from :func:`benchmark_verdict`.
    """
    g = gated if "prior_value" in gated.columns else gated.withColumn("prior_value", F.lit(None).cast("double"))
    j = g.join(verdicts.select("org_id", "signal_type", F.col("entity_id").cast("string").alias("entity_id"),
                               "target", "verdict", "gap_pct"), ["org_id", "signal_type", "entity_id"], "left")
    change = F.try_divide(F.col("headline_value") - F.col("prior_value"), F.abs(F.col("prior_value")))
    trend = (F.when(F.col("prior_value").isNull() | F.col("headline_value").isNull(), "unknown")
             .when(F.abs(change) <= 0.02, "flat").when(change > 0, "rising").otherwise("falling"))
    severity = F.coalesce(F.col("severity"), F.when(F.col("gap_pct").isNotNull(), _sev_by_gap(F.col("gap_pct"))))
    kind = F.when(F.col("verdict").isNotNull(), "benchmark").when(F.col("headline_metric").isNotNull(), "threshold") \
        .otherwise("event")
    sentence = F.when(
        F.col("headline_metric").isNotNull(),
        F.format_string("%s on %s: %s is %.2f%s.", F.regexp_replace("signal_type", "_", " "), F.col("scope"),
                        F.col("headline_metric"), F.col("headline_value"),
                        F.coalesce(F.format_string(", %s (%.1f%% vs target)", F.regexp_replace("verdict", "_", " "),
                                                   F.col("gap_pct")), F.lit(""))),
    ).otherwise(F.format_string("%s on %s needs attention.", F.regexp_replace("signal_type", "_", " "), F.col("scope")))
    return j.select("org_id", "persona", "signal_type", "entity_id", "variant", "scope", "thread_id", "action",
                    "headline_metric", "headline_value", "prior_value", trend.alias("trend"), severity.alias("severity"),
                    kind.alias("baseline_kind"), "verdict", "gap_pct", sentence.alias("impact"))


# Standing recommendation per signal type, used when the gate lets a rule speak.
RECOMMENDATIONS = {
    "delay_breach": "Review the route's schedule and vendor dispatch times.",
    "cost_divergence": "Check the vendor's recent rates against the contract.",
    "emissions_over_target": "Shift trips on this route to cleaner or fuller vehicles.",
    "attendance_correlated_with_transport": "Fix the transport delays before addressing attendance.",
    "attendance_unrelated_late": "Discuss punctuality with the employee; transport is not the cause.",
    "billing_discrepancy": "Audit the vendor's slab assignments and recover the overbilling.",
    "performance_variability": "Investigate the causes of erratic performance.",
    "incident": "Contact the driver and rider and confirm safety.",
    "escort_compliance_violation": "Confirm rider safety and enforce escort rules with the vendor.",
}


def decide_actions(context: DataFrame) -> DataFrame:
    """Turn gated signals with context into decisions, sign-off needs and vendor message drafts."""
    rec = F.create_map(*[x for k, v in RECOMMENDATIONS.items() for x in (F.lit(k), F.lit(v))])
    safety = F.col("signal_type").isin(SAFETY_TYPES) | (F.col("severity") == "critical")
    message = F.col("signal_type").isin(SAFETY_TYPES)
    draft = F.when(message, F.format_string(
        "Dear vendor partner, a %s was recorded for %s. Please confirm the rider's safety and reply with the "
        "corrective action taken.", F.regexp_replace("signal_type", "_", " "), F.col("scope")))
    return context.select(
        "org_id", "persona", "signal_type", "entity_id", "variant", "scope", "thread_id", "action", "severity",
        F.coalesce(rec[F.col("signal_type")], F.lit("Review the finding.")).alias("recommendation"),
        safety.alias("needs_signoff"), F.when(message, "vendor_message").alias("message_kind"), draft.alias("draft"),
        "impact")


def next_visible(cadence: Column, as_of: Column) -> Column:
    """When an alert created at ``as_of`` becomes visible under ``cadence`` (NULL: at once)."""
    hour = F.date_trunc("hour", as_of)
    return (F.when(cadence == "hourly", hour + F.expr("INTERVAL 1 HOUR"))
            .when(cadence == "every_2_hours",
                  F.timestamp_add("HOUR", F.lit(2) - F.hour(as_of) % 2, hour))
            .when(cadence == "daily", F.date_trunc("day", as_of) + F.expr("INTERVAL 1 DAY"))
            .when(cadence == "weekly", F.next_day(F.to_date(as_of), "Mon").cast("timestamp")))


def schedule_visibility(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """Visibility time of each alert under its tenant's cadence; safety alerts are immediate.

    ``alerts`` carry ``id, org_id, signal_type, severity, created_at``.
    """
    r = rules.select("org_id", "signal_type", "notification_cadence")
    j = alerts.join(r, ["org_id", "signal_type"], "left").withColumn(
        "cadence", F.coalesce("notification_cadence", F.lit("immediate")))
    when = F.when(is_safety("signal_type", "severity"), F.lit(None).cast("timestamp")).otherwise(
        next_visible(F.col("cadence"), F.col("created_at")))
    return j.select("id", "org_id", "signal_type", "cadence", when.alias("scheduled_for"))


NOTICE_SEVERITY = {"critical": "critical", "high": "warning", "medium": "warning", "low": "info"}
TITLE_LIMIT = 120


def alert_rows(alerts: DataFrame) -> DataFrame:
    """Notification fields of dispatched alerts (severity, status, title, message)."""
    sev = F.create_map(*[x for k, v in NOTICE_SEVERITY.items() for x in (F.lit(k), F.lit(v))])[F.col("severity")]
    safety = is_safety("signal_type", "severity")
    words = F.regexp_replace("signal_type", "_", " ")
    title = F.substring(F.concat(F.upper(F.substring(words, 1, 1)), F.substring(words, 2, 10_000), F.lit(" on "),
                                 F.col("scope")), 1, TITLE_LIMIT)
    message = F.format_string("%s flagged for %s.", words, F.col("scope"))
    if "explanation" in alerts.columns:
        message = F.coalesce(F.col("explanation"), message)
    sched = F.col("scheduled_for") if "scheduled_for" in alerts.columns else F.lit(None).cast("timestamp")
    return alerts.select(
        "id", "org_id", "thread_id", "persona", "scope", "signal_type", "entity_id", "created_at",
        F.when(safety, "critical").otherwise(F.coalesce(sev, F.lit("info"))).alias("severity"),
        F.when(safety, "needs_intervention").otherwise("open").alias("status"), title.alias("title"),
        message.alias("message"), sched.alias("scheduled_for"))


NOTICE_COLUMNS = ["id", "org_id", "persona", "scope", "severity", "title", "message", "related_entity_type",
                  "related_entity_id", "status", "thread_id", "is_false_positive", "false_positive_note",
                  "false_positive_marked_at", "scheduled_for", "escalated_at", "escalated_to_persona", "created_at",
                  "updated_at"]
_ALERT_FIELDS = ["persona", "scope", "entity_id", "severity", "status", "title", "message", "scheduled_for"]


def merge_notifications(current: DataFrame, alerts: DataFrame) -> DataFrame:
    """Upsert alerts into the notifications on (tenant, thread); existing rows change only mutable fields.

    ``alerts`` carry ``id, org_id, persona, scope, signal_type, entity_id,
    severity, thread_id, created_at``.  They are applied in (created_at, id)
    order, so the last per key wins.  A new key gets a deterministic id
    derived from the key, so re-running with the same alerts gives the same
    table.
    """
    rows = alert_rows(alerts)
    last = rows.groupBy("org_id", "thread_id").agg(
        F.max(F.struct("created_at", "id", *_ALERT_FIELDS)).alias("_a"))
    last = last.select("org_id", "thread_id", *[F.col(f"_a.{c}").alias(f"a_{c}")
                                                for c in ["created_at", *_ALERT_FIELDS]])
    j = current.select(*NOTICE_COLUMNS).join(last, ["org_id", "thread_id"], "full_outer")
    exists = F.col("id").isNotNull()
    upd = F.col("a_created_at").isNotNull()

    def mut(c):
        return F.when(upd, F.col(f"a_{c}")).otherwise(F.col(c))
    return j.select(
        F.when(exists, F.col("id")).otherwise(F.abs(F.xxhash64("org_id", "thread_id"))).alias("id"),
        "org_id", F.coalesce("persona", "a_persona").alias("persona"), F.coalesce("scope", "a_scope").alias("scope"),
        mut("severity").alias("severity"), mut("title").alias("title"), mut("message").alias("message"),
        F.when(exists, F.col("related_entity_type")).otherwise(F.split_part("a_scope", F.lit(":"), F.lit(1)))
        .alias("related_entity_type"),
        F.when(exists, F.col("related_entity_id")).otherwise(F.col("a_entity_id").try_cast("bigint"))
        .alias("related_entity_id"),
        mut("status").alias("status"), "thread_id",
        F.when(exists, F.col("is_false_positive")).otherwise(F.lit(False)).alias("is_false_positive"),
        "false_positive_note", "false_positive_marked_at",
        F.when(exists, F.col("scheduled_for")).otherwise(F.col("a_scheduled_for")).alias("scheduled_for"),
        "escalated_at", "escalated_to_persona",
        F.when(exists, F.col("created_at")).otherwise(F.col("a_created_at")).alias("created_at"),
        F.when(upd, F.col("a_created_at")).otherwise(F.col("updated_at")).alias("updated_at"))


def apply_feedback(notifications: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Apply approve, reject and false-positive clicks; repeated clicks change nothing."""
    o = F.struct("acted_at", "verdict_id")
    v = verdicts.groupBy("notice_id").agg(
        F.min(F.when(F.col("verdict") == "false_positive", o)).alias("_fp"),
        F.min(F.when(F.col("verdict").isin("approve", "reject"), F.struct("acted_at", "verdict_id", "verdict")))
        .alias("_ar"))
    j = notifications.join(v.withColumnRenamed("notice_id", "id"), "id", "left")
    fp = F.col("_fp").isNotNull()
    ar = (F.col("status") == "needs_intervention") & F.col("_ar").isNotNull()
    status = (F.when(fp, "resolved").when(ar, F.when(F.col("_ar.verdict") == "approve", "acked").otherwise("resolved"))
              .otherwise(F.col("status")))
    return j.select(
        *[c for c in notifications.columns if c not in ("status", "is_false_positive", "false_positive_marked_at",
                                                       "updated_at")],
        status.alias("status"), F.when(fp, F.lit(True)).otherwise(F.col("is_false_positive")).alias("is_false_positive"),
        F.when(fp, F.col("_fp.acted_at")).otherwise(F.col("false_positive_marked_at")).alias("false_positive_marked_at"),
        F.when(fp, F.col("_fp.acted_at")).when(ar, F.col("_ar.acted_at")).otherwise(F.col("updated_at"))
        .alias("updated_at"))


def _overdue(notifications: DataFrame, settings: DataFrame, as_of: Column) -> DataFrame:
    s = settings.select("org_id", "escalation_after_hours_critical", "escalation_after_hours_high")
    j = notifications.join(s, "org_id", "left")
    hours = (F.when(F.col("severity") == "critical", F.coalesce(F.col("escalation_after_hours_critical").cast("double"),
                                                                F.lit(1.0)))
             .when(F.col("severity") == "warning", F.coalesce(F.col("escalation_after_hours_high").cast("double"),
                                                              F.lit(4.0))))
    due = as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), hours * 3600)
    up = F.create_map(*[x for k, v in ESCALATION_STEP.items() for x in (F.lit(k), F.lit(v))])[F.col("persona")]
    return (j.filter((F.col("status") == "open") & F.col("escalated_at").isNull() & hours.isNotNull()
                     & (F.col("created_at") < due) & up.isNotNull())
            .withColumn("_to", up))


def escalate_overdue(notifications: DataFrame, settings: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Overdue open notifications copied one persona up; returns (copies, stamped notifications).

    Critical rows are overdue after the tenant's critical timeout (1 h by
    default), warnings after the high timeout (4 h); info never.  Line
    managers escalate to transport managers, who escalate to transport
    heads.  Copies are visible at once; originals are stamped, so a rerun
    copies nothing again.
    """
    due = _overdue(notifications, settings, as_of)
    copies = due.select(
        F.col("id").alias("source_id"), "org_id", F.col("_to").alias("persona"), "scope", "severity",
        F.concat_ws(":", F.col("_to"), F.col("scope"), F.concat(F.lit("escalated-"), F.col("id").cast("string")))
        .alias("thread_id"), F.lit("open").alias("status"), "title", "message", "related_entity_type",
        "related_entity_id")
    stamp = due.select("id", F.col("_to").alias("_stamp_to"))
    stamped = (notifications.join(stamp, "id", "left")
               .withColumn("escalated_to_persona", F.when(F.col("_stamp_to").isNotNull(), F.col("_stamp_to"))
                           .otherwise(F.col("escalated_to_persona")))
               .withColumn("escalated_at", F.when(F.col("_stamp_to").isNotNull(), as_of)
                           .otherwise(F.col("escalated_at"))).drop("_stamp_to"))
    new_rows = copies.select(
        F.abs(F.xxhash64("org_id", "thread_id")).alias("id"), "org_id", "persona", "scope", "severity",
        F.concat(F.lit("Escalated: "), F.col("title")).substr(1, TITLE_LIMIT).alias("title"), "message",
        "related_entity_type", "related_entity_id", "status", "thread_id", F.lit(False).alias("is_false_positive"),
        F.lit(None).cast("string").alias("false_positive_note"),
        F.lit(None).cast("timestamp").alias("false_positive_marked_at"), F.lit(None).cast("timestamp").alias("scheduled_for"),
        F.lit(None).cast("timestamp").alias("escalated_at"), F.lit(None).cast("string").alias("escalated_to_persona"),
        as_of.alias("created_at"), as_of.alias("updated_at"))
    return copies, stamped.select(*NOTICE_COLUMNS).unionByName(new_rows.select(*NOTICE_COLUMNS))


def inbox(notifications: DataFrame, as_of: Column, limit: int = 50, offset: int = 0) -> DataFrame:
    """Per (tenant, persona): visible notifications newest first, one page, with the total."""
    vis = notifications.filter((F.col("scheduled_for").isNull() | (F.col("scheduled_for") <= as_of))
                               & ~F.coalesce(F.col("thread_id").startswith("chat:"), F.lit(False)))
    totals = vis.groupBy("org_id", "persona").agg(F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy("org_id", "persona").orderBy(F.desc("created_at"), F.desc("id"))
    page = vis.withColumn("position", F.row_number().over(w)).filter(
        (F.col("position") > offset) & (F.col("position") <= offset + limit))
    return page.join(totals, ["org_id", "persona"]).select(
        "org_id", "persona", "id", F.col("position").cast("int"),
        F.when(F.col("status") == "resolved", "acked").otherwise(F.col("status")).alias("status"), "severity", "title",
        "created_at", "total")


def suppression_health(decisions: DataFrame, settings: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """Per (tenant, signal type): share of recent decisions that suppressed, warning when too high."""
    recent = decisions.filter((F.col("created_at") <= as_of) & (F.col("created_at") > as_of - F.make_dt_interval(F.lit(days))))
    g = recent.groupBy("org_id", "signal_type").agg(
        F.count(F.lit(1)).alias("decisions"), F.count_if(F.col("action") == "suppress").alias("suppressed"))
    g = g.join(settings.select("org_id", "max_healthy_suppression_rate"), "org_id", "left")
    limit = F.coalesce(F.col("max_healthy_suppression_rate").cast("double"), F.lit(0.8))
    return g.select("org_id", "signal_type", "decisions", "suppressed",
                    F.round(F.col("suppressed") * 100.0 / F.col("decisions"), 1).alias("suppression_pct"),
                    ((F.col("decisions") >= 5) & (F.col("suppressed") / F.col("decisions") > limit)).alias("warning"))


ACTIONS = ["suppress", "rule_only", "escalate"]


def gate_funnel(decisions: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Daily counts of each gate action over ``days`` ending at the tenant's latest decision, zero-filled."""
    past = decisions.filter(F.col("created_at") <= as_of).withColumn("day", F.to_date("created_at"))
    last = past.groupBy("org_id").agg(F.max("day").alias("_l"))
    win = past.join(last, "org_id").filter(F.col("day") >= F.date_sub("_l", days - 1))
    daily = win.groupBy("org_id", "day").agg(*[F.count_if(F.col("action") == a).alias(a) for a in ACTIONS])
    stacked = F.array(*[F.struct(F.lit(a).alias("action"), F.col(a).cast("bigint").alias("decisions")) for a in ACTIONS])
    return daily.select("org_id", "day", F.inline(stacked))


def escalation_volume(decisions: DataFrame, as_of: Column, days: int = 14, budget: int = 500) -> DataFrame:
    """Daily escalations on a gap-free calendar from the latest decision minus ``days`` to ``as_of``."""
    d = decisions.withColumn("day", F.to_date("created_at"))
    last = d.groupBy("org_id").agg(F.max("day").alias("_l"))
    cal = last.select("org_id", F.explode(F.sequence(F.date_sub("_l", days), F.greatest(F.to_date(as_of),
                                                                                        F.date_sub("_l", days))))
                      .alias("day"), F.date_sub("_l", days).alias("_first"))
    esc = d.filter(F.col("action") == "escalate").groupBy("org_id", "day").agg(F.count(F.lit(1)).alias("n"))
    out = cal.join(esc, ["org_id", "day"], "left")
    return out.select("org_id", "day", F.when(F.col("day") == F.col("_first"), F.lit(0))
                      .otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("escalations"),
                      F.lit(budget).cast("int").alias("budget"))


def activity_feed(decisions: DataFrame, notifications: DataFrame, reports: DataFrame | None = None, limit: int = 100,
                  offset: int = 0) -> DataFrame:
    """One described row per gate outcome, notification or report run of a persona, newest first, paged, with a total.

    Decisions recording an already-processed signal are skipped.
    """
    gate = decisions.filter(~F.coalesce(F.col("matched_rule") == "already_processed", F.lit(False))).select(
        "org_id", "persona", F.concat(F.lit("gate_"), F.col("action")).alias("action"), "thread_id",
        F.lit("gate").alias("triggered_by"),
        F.format_string("%s %s for %s by %s", F.regexp_replace("signal_type", "_", " "),
                        F.when(F.col("action") == "suppress", "suppressed")
                        .when(F.col("action") == "rule_only", "sent without review").otherwise("escalated"),
                        F.col("scope"), F.coalesce("matched_rule", F.lit("rule"))).alias("description"),
        "created_at", F.col("id").alias("source_id"))
    notes = notifications.select(
        "org_id", "persona", F.concat(F.lit("notice_"), F.col("status")).alias("action"), "thread_id",
        F.when(F.col("thread_id").contains(":escalated-"), "escalation").otherwise("alert").alias("triggered_by"),
        F.format_string("%s notice '%s' is %s", F.col("severity"), F.col("title"), F.col("status")).alias("description"),
        "created_at", F.col("id").alias("source_id"))
    rows = gate.unionByName(notes)
    if reports is not None:
        rows = rows.unionByName(reports.select(
            "org_id", "persona", F.concat(F.lit("report_"), F.col("report_type")).alias("action"),
            F.lit(None).cast("string").alias("thread_id"), F.lit("report").alias("triggered_by"),
            F.col("summary").alias("description"), F.col("generated_at").alias("created_at"),
            F.xxhash64("org_id", "persona", "report_type", "generated_at").alias("source_id")))
    totals = rows.groupBy("org_id").agg(F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy("org_id").orderBy(F.desc("created_at"), F.desc("source_id"), F.asc("action"))
    page = rows.withColumn("position", F.row_number().over(w)).filter(
        (F.col("position") > offset) & (F.col("position") <= offset + limit))
    return page.join(totals, "org_id").withColumn("position", F.col("position").cast("int"))


def escalation_chains(notifications: DataFrame) -> DataFrame:
    """For every escalated copy, the first original of its chain and the escalation steps since, oldest first.

    ``notice_id, source_id, taken``.  Each turn of the loop follows all chains
    by one link, so there are as many turns as the longest has links.
    """
    spark = notifications.sparkSession
    step = F.struct(F.lit("escalation").alias("step"), F.format_string("escalated to %s", "persona").alias("detail"),
                    F.col("created_at").alias("at"))
    parent = F.regexp_extract("thread_id", r":escalated-(\d+)$", 1).try_cast("bigint")
    copies = notifications.select("id", parent.alias("parent_id"), step.alias("step")).filter("parent_id is not null")
    links = copies.select(F.col("id").alias("source_id"), F.col("parent_id").alias("next_id"), F.col("step").alias("earlier"))
    open_chains = copies.select(F.col("id").alias("notice_id"), F.col("parent_id").alias("source_id"),
                                F.array("step").alias("taken"), F.array("id").alias("seen"))
    ended = []
    while True:
        # A chain that leads back to itself ends where it does.
        path = new_run_dir(spark, "chains")
        follows = F.coalesce(~F.array_contains("seen", F.col("source_id")), F.lit(False)) & F.col("next_id").isNotNull()
        open_chains.join(links, "source_id", "left").withColumn("follows", follows).write.parquet(path)
        found = spark.read.parquet(path)
        ended.append(found.filter(~F.col("follows")).select("notice_id", "source_id", "taken"))
        further = found.filter("follows")
        if further.isEmpty():
            return reduce(DataFrame.unionByName, ended)
        open_chains = further.select("notice_id", F.col("next_id").alias("source_id"),
                                     F.concat(F.array("earlier"), "taken").alias("taken"),
                                     F.concat("seen", F.array("source_id")).alias("seen"))


def alert_lineage(notifications: DataFrame, decisions: DataFrame, reasons: DataFrame | None = None) -> DataFrame:
    """Per notification, the ordered steps that produced it.

    Steps: signal, latest gate decision, context, decision.  ``reasons`` are
    rows of :func:`decide_actions`, whose sentence and recommendation the last
    two show; a thread without them shows its severity and action.  An escalated
    copy (thread ``...:escalated-<id>``) inherits the steps of the first
    original and one escalation step for each copy since; when the original is
    gone it has only those.
    """
    latest = decisions.groupBy("org_id", "thread_id").agg(F.max(F.struct(
        "created_at", "id", "signal_type", "entity_id", "severity", "action", "matched_rule", "confidence")).alias("d"))
    if reasons is None:
        latest = latest.withColumn("r", F.lit(None).cast("struct<impact:string,recommendation:string>"))
    else:
        said = reasons.groupBy("org_id", "thread_id").agg(F.max(F.struct("impact", "recommendation")).alias("r"))
        latest = latest.join(said, ["org_id", "thread_id"], "left")

    def step(name: str, detail: Column) -> Column:
        return F.struct(F.lit(name).alias("step"), detail.alias("detail"), F.col("d.created_at").alias("at"))

    first_steps = F.array(
        step("signal", F.format_string("%s on %s (%s)", F.col("d.signal_type"), F.col("d.entity_id"), F.col("d.severity"))),
        step("gate", F.format_string("%s by %s at confidence %.3f", F.col("d.action"), F.col("d.matched_rule"),
                                     F.col("d.confidence").cast("double"))),
        step("context", F.coalesce("r.impact", F.format_string("severity %s", F.col("d.severity")))),
        step("decision", F.coalesce("r.recommendation", "d.action")))
    own = (notifications.select("id", "org_id", "thread_id")
           .join(latest.select("org_id", "thread_id", first_steps.alias("steps")), ["org_id", "thread_id"], "left"))
    chains = escalation_chains(notifications)
    sources = own.select(F.col("id").alias("source_id"), F.col("steps").alias("first"))
    copied = chains.join(sources, "source_id", "left").select(
        F.col("notice_id").alias("id"), F.when(F.col("first").isNull(), F.col("taken"))
        .otherwise(F.concat("first", "taken")).alias("inherited"))
    out = own.join(copied, "id", "left").select(F.col("id").alias("notice_id"), "org_id",
                                                F.coalesce("inherited", "steps").alias("steps"))
    return out.select("notice_id", "org_id", F.posexplode("steps").alias("pos", "s")).select(
        "notice_id", "org_id", (F.col("pos") + 1).cast("int").alias("step_no"), F.col("s.step").alias("step"),
        F.col("s.detail").alias("detail"), F.col("s.at").alias("at"))


def digest(notifications: DataFrame, decisions: DataFrame, limit: int = 25) -> DataFrame:
    """Per (tenant, persona): a digest of the latest ``limit`` notifications."""
    w = Window.partitionBy("org_id", "persona").orderBy(F.desc("created_at"), F.desc("id"))
    items = notifications.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= limit)
    conf = decisions.groupBy("org_id", "thread_id").agg(
        F.max(F.struct("created_at", "id", "confidence")).alias("_d")).select(
        "org_id", "thread_id", F.col("_d.confidence").cast("double").alias("confidence"))
    j = items.join(conf, ["org_id", "thread_id"], "left").withColumn(
        "_target", F.coalesce("escalated_to_persona", F.lit("none")))
    per_target = j.groupBy("org_id", "persona", "_target").agg(F.count(F.lit(1)).alias("_n"))
    targets = per_target.groupBy("org_id", "persona").agg(
        F.map_from_entries(F.collect_list(F.struct("_target", "_n"))).alias("by_target"))
    g = j.groupBy("org_id", "persona").agg(
        F.count(F.lit(1)).alias("item_count"), F.count_if(F.col("status") == "needs_intervention").alias("signoff_items"),
        F.avg("confidence").alias("mean_confidence"))
    out = g.join(targets, ["org_id", "persona"])
    summary = F.format_string("%d recent alerts for %s, %d awaiting sign-off.", F.col("item_count"),
                              F.regexp_replace("persona", "_", " "), F.col("signoff_items"))
    return out.select("org_id", "persona", "item_count", "signoff_items", "mean_confidence", "by_target",
                      summary.alias("summary"))
