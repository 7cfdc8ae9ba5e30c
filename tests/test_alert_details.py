"""Chains of escalations, trends, isolated questions and streams whose batches come in any order, on made-up rows."""

import datetime as dt
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetpulse.operators import adhoc
from fleetpulse.operators import alerts as A
from fleetpulse.plans.alert_cycle import AlertState
from fleetpulse.plans.load import table_counts
from fleetpulse.plans.warehouse import Warehouse
from fleetpulse.streaming import alert_feed
from fleetpulse.streaming.gate_stream import gate_key_batches

from tests.conftest import rows
from tests.feeds import feeds
from tests.test_alerts import DECISIONS, NOTICES
from tests.test_lineage_inbox import T0, _notice


def test_lineage_follows_chains_of_any_length_and_shows_reasons(spark):
    thread = "line_manager:team:1:delay_breach-5"
    notes = [_notice(1, "line_manager", thread)]
    notes += [_notice(i, "transport_head", f"transport_head:team:1:escalated-{i - 1}", T0 + dt.timedelta(hours=i)) for i in range(2, 6)]
    notes += [_notice(8, "line_manager", "line_manager:team:1:escalated-9"), _notice(9, "line_manager", "line_manager:team:1:escalated-8")]
    decisions = spark.createDataFrame([(7, "A", "line_manager", "delay_breach", "team:1", "escalate", thread, T0, 0.5,
                                        "default_escalate", "5", "high")], DECISIONS)
    reasons = spark.createDataFrame([("A", thread, "Delay is 31.", "Review.")],
                                    "org_id string, thread_id string, impact string, recommendation string")
    steps = A.alert_lineage(spark.createDataFrame(notes, NOTICES), decisions, reasons)
    last = rows(steps.filter("notice_id = 5"), "step_no", "step", "detail")
    assert [s for _, s, _ in last] == ["signal", "gate", "context", "decision"] + ["escalation"] * 4
    assert [d for _, s, d in last if s in ("context", "decision")] == ["Delay is 31.", "Review."]
    assert {s for _, s in rows(steps.filter("notice_id = 8"), "step_no", "step")} == {"escalation"}


def test_values_of_earlier_passes_give_a_trend(spark, tmp_path):
    state = AlertState(spark, None, None, root=str(tmp_path))
    signals = "org_id string, signal_type string, entity_id string, variant string, headline_value double"
    gated = spark.createDataFrame([("A", "delay_breach", "5", None), ("A", "delay_breach", "6", None)],
                                  "org_id string, signal_type string, entity_id string, variant string")
    at = [F.lit(f"2026-01-0{day} 05:00:00").cast("timestamp") for day in (1, 2, 3)]
    assert "prior_value" not in state.with_prior_values(gated, at[0]).columns
    for day, value in enumerate((10.0, 20.0)):
        state.record_values(spark.createDataFrame([("A", "delay_breach", "5", None, value)], signals), at[day], str(day))
    for day, prior in ((1, 10.0), (2, 20.0)):
        assert rows(state.with_prior_values(gated, at[day]), "entity_id", "prior_value") == [("5", prior), ("6", None)]


def test_a_question_sees_its_tenant_and_no_files(spark, tmp_path):
    trips = spark.createDataFrame([("A", 1), ("B", 2)], "org_id string, trip_id int")
    trips.write.parquet(f"{tmp_path}/all")
    spark.range(3).createOrReplaceTempView("trip")
    assert rows(adhoc.adhoc_query(spark, {"trip": trips}, "SELECT * FROM trip", "A")) == [("A", 1)]
    assert spark.table("trip").count() == 3
    with pytest.raises(AnalysisException):
        adhoc.adhoc_query(spark, {"trip": trips}, f"SELECT * FROM parquet.`{tmp_path}/all`", "A").collect()
    with pytest.raises(ValueError):
        adhoc.adhoc_query(spark, {"trip": trips}, "SELECT reflect('java.lang.System', 'getenv')", "A")


def test_a_backlog_is_decided_in_order_of_time():
    """The older pass has the higher rank; its dispatches count for the newer one, not the other way round."""
    base = dict(org_id="A", persona="p", signal_type="delay_breach", scope="s", variant=None, thread_id="t", severity="high",
                gate_mode="auto", min_sample=None, sample_size=None, ratio=None, margin=2.0, fp_rate=None, max_fp=0.2,
                min_conf=0.6, max_streak=5, recur_after=1, window_hours=24, history_streak=None, history_dispatch_micros=None)
    signals = [{**base, "entity_id": "1", "detector_rank": 1, "created_at": pd.Timestamp("2026-01-02 06:00")},
               {**base, "entity_id": "2", "detector_rank": 2, "created_at": pd.Timestamp("2026-01-02 05:00")}]
    kept = []
    state = SimpleNamespace(exists=False, update=kept.append)
    out = pd.concat(gate_key_batches(None, iter([pd.DataFrame(signals)]), state))
    assert list(zip(out.entity_id, out.action)) == [("2", "escalate"), ("1", "suppress")]
    assert kept[0][0] == 1 and len(kept[0][1]) == 1


def test_a_feed_may_start_without_events(spark, tmp_path):
    notices = spark.createDataFrame([(1, "A", "line_manager", "line_manager:team:1:x-1", T0, T0)],
                                    "id bigint, org_id string, persona string, thread_id string, scheduled_for timestamp, created_at timestamp")
    clicks = spark.createDataFrame([(9, 1, "approve", T0)], "verdict_id bigint, notice_id bigint, verdict string, acted_at timestamp")
    notices.write.parquet(f"{tmp_path}/notices")
    clicks.limit(0).write.parquet(f"{tmp_path}/clicks")

    def run():
        return rows(alert_feed.run_alert_feed(spark, f"{tmp_path}/notices", f"{tmp_path}/clicks", notices.schema, clicks.schema,
                                              f"{tmp_path}/feed", f"{tmp_path}/state"), "notice_id", "event")

    assert run() == []
    clicks.write.mode("append").parquet(f"{tmp_path}/clicks")
    assert run() == [(1, "dispatched")]


def test_empty_feeds_load_and_open_again(spark):
    wh = Warehouse(spark, feeds(spark), F.lit("2026-01-01").cast("date"))
    root = wh.materialize()
    again = Warehouse(spark, {}).attach(root)
    assert {r.row_count for r in table_counts(again).collect()} == {0}
