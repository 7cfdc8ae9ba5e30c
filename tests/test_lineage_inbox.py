import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.operators import alerts as A
from fleetpulse.plans import jobs

from tests.conftest import rows
from tests.test_alerts import DECISIONS, NOTICES

T0 = dt.datetime(2024, 1, 1, 12, 0)


def _notice(i, persona, thread, created=T0, status="open", scheduled=None):
    return (i, "A", persona, "team:1", "warning", f"t{i}", "m", None, None, status, thread, False, None, None, scheduled,
            None, None, created, created)


def test_lineage_of_orphaned_escalation_and_unknown_thread(spark):
    notes = spark.createDataFrame([
        _notice(1, "line_manager", "line_manager:team:1:escalated-999999999"),
        _notice(2, "transport_manager", "transport_manager:team:1:delay_breach-5"),
        _notice(3, "transport_head", "transport_head:team:1:escalated-2", created=T0 + dt.timedelta(hours=5)),
    ], NOTICES)
    decisions = spark.createDataFrame(
        [(7, "A", "transport_manager", "delay_breach", "team:1", "escalate", "transport_manager:team:1:delay_breach-5",
          T0 - dt.timedelta(minutes=5), 0.5, "default_escalate", "5", "high")], DECISIONS)
    steps = A.alert_lineage(notes, decisions)
    assert rows(steps.filter("notice_id = 1"), "step_no", "step", "detail", "at") == [
        (1, "escalation", "escalated to line_manager", T0)]
    assert [r[0] for r in rows(steps.filter("notice_id = 2"), "step_no", "step")] == [1, 2, 3, 4]
    inherited = rows(steps.filter("notice_id = 3"), "step_no", "step")
    assert [s for _, s in inherited] == ["signal", "gate", "context", "decision", "escalation"]
    unknown = spark.createDataFrame([_notice(4, "line_manager", "line_manager:team:1:delay_breach-404")], NOTICES)
    assert A.alert_lineage(unknown, decisions).count() == 0


def test_inbox_pages_visible_notifications(spark):
    notes = spark.createDataFrame(
        [_notice(i, "transport_manager", f"tm:{i}", created=T0 + dt.timedelta(minutes=i),
                 status="resolved" if i == 9 else "open") for i in range(10)]
        + [_notice(20, "transport_manager", "chat:x"),
           _notice(21, "transport_manager", "tm:later", scheduled=T0 + dt.timedelta(days=1))], NOTICES)
    page = A.inbox(notes, F.lit(T0 + dt.timedelta(hours=1)), limit=3, offset=2)
    assert rows(page, "position", "id", "status", "total") == [(3, 7, "open", 10), (4, 6, "open", 10),
                                                              (5, 5, "open", 10)]
    first = A.inbox(notes, F.lit(T0 + dt.timedelta(hours=1)), limit=1)
    assert rows(first, "id", "status") == [(9, "acked")]


def test_lineage_explains_signals_by_their_own_metric(spark, sf_small):
    a = jobs.open_analytics(spark, sf_small)
    found = jobs._impact(a, A.route_signals(a.signals).withColumn("action", F.lit("escalate")))
    assert found.count() == A.route_signals(a.signals).count()
    steps = rows(jobs.alert_lineage(spark, sf_small), "notice_id", "step_no")
    assert steps and len(steps) == len(set(steps))
