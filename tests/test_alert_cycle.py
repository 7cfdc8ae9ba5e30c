import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans import jobs
from fleetpulse.plans.alert_cycle import AlertState, run_alert_cycle
from fleetpulse.plans.open import open_analytics


def test_cycle_reruns_create_no_duplicate_notification(spark, data_root):
    a = open_analytics(spark, os.path.join(data_root, "sf0.01"))
    state = AlertState(spark, a.table("gate_decisions"), a.table("notices"), root=tempfile.mkdtemp(prefix="cycle-"))
    clock, settings = jobs.decision_clock(a), jobs._settings(a)
    first = run_alert_cycle(a, state, clock, "pass-1", settings)
    after_first = state.notifications()
    assert first.count() > 0
    assert after_first.select("org_id", "thread_id").distinct().count() == after_first.count()
    dispatched = first.filter(F.col("action") != "suppress").select("org_id", "thread_id").distinct()
    assert dispatched.join(after_first, ["org_id", "thread_id"], "left_anti").count() == 0

    replay = run_alert_cycle(a, state, clock, "pass-1", settings)
    assert replay.count() == first.count()
    run_alert_cycle(a, state, clock, "pass-2", settings)
    after_second = state.notifications()
    assert after_second.select("org_id", "thread_id").distinct().count() == after_second.count()
    new_threads = after_second.join(after_first, ["org_id", "thread_id"], "left_anti")
    assert new_threads.join(first.select("org_id", "thread_id"), ["org_id", "thread_id"], "left_semi").count() == 0


def test_broken_off_run_notifies_once_and_explains(spark, data_root):
    a = open_analytics(spark, os.path.join(data_root, "sf0.001"))
    root, clock, settings = tempfile.mkdtemp(prefix="cycle-"), jobs.decision_clock(a), jobs._settings(a)
    run_id = "2026-08-01T05:00:00"  # its colons may not stand in a folder name

    class Broken(AlertState):
        def notifications(self):
            if self.log.has_run(run_id):
                raise RuntimeError("lost between the two writes")
            return super().notifications()

    with pytest.raises(RuntimeError):
        run_alert_cycle(a, Broken(spark, a.table("gate_decisions"), a.table("notices"), root), clock, run_id, settings)
    state = AlertState(spark, a.table("gate_decisions"), a.table("notices"), root)
    done = run_alert_cycle(a, state, clock, run_id, settings, explain=lambda gated: jobs._explained(a, gated))
    sent = done.filter(F.col("action") != "suppress")
    assert sent.count() > 0 and sent.filter("notification_id is null").count() == 0
    assert done.count() == done.select("id").distinct().count()
    notes = state.notifications().join(sent.select("org_id", "thread_id").distinct(), ["org_id", "thread_id"])
    assert notes.count() == notes.select("org_id", "thread_id").distinct().count()
    assert notes.filter(F.col("message").rlike("is [0-9.-]+|needs attention")).count() == notes.count()


def test_reopen_written_warehouse(spark, data_root):
    from fleetpulse.plans.open import open_analytics as reopen
    first = reopen(spark, os.path.join(data_root, "sf0.001"))
    again = reopen(spark, os.path.join(data_root, "sf0.001"), warehouse_root=first.root)
    assert again.trip.count() == first.trip.count()
    assert again.delay_breach.count() == first.delay_breach.count()
