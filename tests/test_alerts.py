import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.operators import alerts as A

from tests.conftest import rows

AS_OF = dt.datetime(2024, 1, 1, 0, 0)
DECISIONS = ("id bigint, org_id string, persona string, signal_type string, scope string, action string, "
             "thread_id string, created_at timestamp, confidence double, matched_rule string, entity_id string, "
             "severity string")
NOTICES = ("id bigint, org_id string, persona string, scope string, severity string, title string, message string, "
           "related_entity_type string, related_entity_id bigint, status string, thread_id string, "
           "is_false_positive boolean, false_positive_note string, false_positive_marked_at timestamp, "
           "scheduled_for timestamp, escalated_at timestamp, escalated_to_persona string, created_at timestamp, "
           "updated_at timestamp")


def _decisions(spark, actions, key=("A", "line_manager", "attendance_unrelated_late", "team:1")):
    data = [(i, *key, a, f"t{i}", AS_OF - dt.timedelta(days=10) + dt.timedelta(hours=i), 0.5, None, "1", "medium")
            for i, a in enumerate(actions)]
    return spark.createDataFrame(data, DECISIONS)


def test_suppression_streak_counts_trailing_run(spark):
    got = A.suppression_streak(_decisions(spark, ["suppress", "escalate", "suppress", "suppress"]))
    assert rows(got, "streak") == [(2,)]
    assert rows(A.suppression_streak(_decisions(spark, ["suppress"] * 3)), "streak") == [(3,)]


def _signals(spark, specs):
    data = [("A", "line_manager", st, "team:1", eid, None, sev, f"line_manager:team:1:{st}-{eid}", rank, sample, ratio)
            for st, eid, sev, rank, sample, ratio in specs]
    return spark.createDataFrame(data, "org_id string, persona string, signal_type string, scope string, "
                                       "entity_id string, variant string, severity string, thread_id string, "
                                       "detector_rank int, sample_size double, ratio double")


def _rules(spark, mode="auto", min_sample=None, st="attendance_unrelated_late"):
    return spark.createDataFrame([("A", st, mode, min_sample)], "org_id string, signal_type string, gate_mode string, "
                                                                "stored_min_sample_size int")


def _settings(spark):
    from fleetpulse.operators.rules import gate_settings_for
    return gate_settings_for(spark.createDataFrame([("A",)], "org_id string"),
                             spark.createDataFrame([], "org_id string"))


def _gate(spark, signals, rules, decisions=None):
    decisions = decisions if decisions is not None else spark.createDataFrame([], DECISIONS)
    notices = spark.createDataFrame([], NOTICES)
    return A.gate_signals(signals, decisions, notices, rules, _settings(spark), F.lit(AS_OF))


def test_gate_is_sequential_within_a_key(spark):
    sig = _signals(spark, [("attendance_unrelated_late", str(100 + i), "medium", 5, 10.0, 0.1) for i in range(10)])
    got = _gate(spark, sig, _rules(spark))
    ordered = [r for _, r in sorted((int(x["entity_id"]), x["matched_rule"]) for x in got.collect())]
    assert ordered == ["default_escalate"] * 3 + ["recurrence"] * 5 + ["suppression_heartbeat", "recurrence"]


def test_gate_safety_floor_and_sample_floor(spark):
    sig = _signals(spark, [("incident", "9", "critical", 2, None, None),
                           ("attendance_unrelated_late", "1", "medium", 5, 2.0, 0.1),
                           ("attendance_unrelated_late", "2", "medium", 5, 50.0, 0.1)])
    rules = _rules(spark, min_sample=10).unionByName(_rules(spark, mode="force_suppress", st="incident"))
    got = {r["entity_id"]: (r["action"], r["matched_rule"]) for r in _gate(spark, sig, rules).collect()}
    assert got == {"9": ("escalate", "safety_floor"), "1": ("suppress", "insufficient_sample"),
                   "2": ("escalate", "default_escalate")}


def test_gate_high_margin_needs_proven_false_positive_rate(spark):
    sig = _signals(spark, [("delay_breach", "1", "high", 1, 50.0, 4.0)])
    rules = _rules(spark, st="delay_breach")
    assert [r["action"] for r in _gate(spark, sig, rules).collect()] == ["escalate"]
    past = _decisions(spark, ["escalate"], key=("A", "line_manager", "delay_breach", "team:9"))
    notices = spark.createDataFrame(
        [(1, "A", "line_manager", "team:9", "warning", "t", "m", None, None, "open", "t0", False, None, None, None,
          None, None, AS_OF - dt.timedelta(days=2), AS_OF - dt.timedelta(days=2))], NOTICES)
    got = A.gate_signals(sig, past, notices, rules, _settings(spark), F.lit(AS_OF)).collect()
    assert [(r["action"], r["confidence"]) for r in got] == [("rule_only", 0.7)]


def test_schedule_visibility_cadences(spark):
    alerts = spark.createDataFrame(
        [(i, "A", f"t{i}", "medium", AS_OF) for i in range(5)],
        "id bigint, org_id string, signal_type string, severity string, created_at timestamp")
    rules = spark.createDataFrame([("A", f"t{i}", c) for i, c in
                                   enumerate(["hourly", "every_2_hours", "daily", "weekly", "immediate"])],
                                  "org_id string, signal_type string, notification_cadence string")
    got = rows(A.schedule_visibility(alerts, rules), "id", "scheduled_for")
    assert got == [(0, dt.datetime(2024, 1, 1, 1)), (1, dt.datetime(2024, 1, 1, 2)), (2, dt.datetime(2024, 1, 2)),
                   (3, dt.datetime(2024, 1, 8)), (4, None)]


def test_benchmark_verdict_bounds(spark):
    values = spark.createDataFrame([("A", "cost_divergence", i, v) for i, v in enumerate([11.99, 12.0, 18.0, 18.01])],
                                   "org_id string, signal_type string, entity_id bigint, value double")
    targets = spark.createDataFrame([("A", "cost_efficiency_inr_per_passenger_km", 15.0, 18.0)],
                                    "org_id string, metric_name string, target_value double, threshold_value double")
    got = rows(A.benchmark_verdict(values, targets), "entity_id", "verdict")
    assert [v for _, v in got] == ["below_target", "within_range", "within_range", "above_target"]


def test_escalate_overdue_cases(spark):
    def n(i, persona, status, hours):
        t = AS_OF - dt.timedelta(hours=hours)
        return (i, "A", persona, "team:1", "warning", "t", "m", None, None, status, f"th{i}", False, None, None, None,
                None, None, t, t)
    notes = spark.createDataFrame([n(1, "line_manager", "open", 4), n(2, "line_manager", "open", 5),
                                   n(3, "transport_head", "open", 5), n(4, "line_manager", "needs_intervention", 5)],
                                  NOTICES)
    copies, stamped = A.escalate_overdue(notes, _settings(spark), F.lit(AS_OF))
    assert rows(copies, "source_id", "persona", "thread_id") == [(2, "transport_manager",
                                                                  "transport_manager:team:1:escalated-2")]
    again, _ = A.escalate_overdue(stamped, _settings(spark), F.lit(AS_OF))
    assert again.count() == 0
