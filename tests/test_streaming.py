import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fleetpulse.streaming import alert_feed as AF
from fleetpulse.streaming.change_events import CHANGE_SCHEMA, run_change_events, typed_change_events

from tests.conftest import rows

T0 = dt.datetime(2024, 1, 1)

# Made-up insert notifications: valid, re-sent, truncated, unknown table, missing id.
PAYLOADS = [
    '{"event": "insert", "table": "trip", "id": 1}',
    '{"event": "insert", "table": "trip", "id": 1}',
    '{"event": "insert", "table": "incident", "id": "EV1"}',
    '{"event": "insert", "table": "tr',
    '{"event": "insert", "table": "invoice", "id": 5}',
    '{"event": "insert", "table": "cost"}',
    '{"event": "insert", "table": "emission", "id": 9}',
]


def _events(spark, start, payloads):
    data = [(start + i, "fact_inserts", p, T0, T0 + dt.timedelta(seconds=start + i)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(data, CHANGE_SCHEMA)


def test_change_stream_equals_batch_and_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{root}/source"
    _events(spark, 0, PAYLOADS[:4]).coalesce(1).write.mode("append").parquet(src)
    first = run_change_events(spark, src, f"{root}/sink", f"{root}/ckpt", max_files_per_trigger=1)
    assert first.count() == 3
    _events(spark, 4, PAYLOADS[4:]).coalesce(1).write.mode("append").parquet(src)
    again = run_change_events(spark, src, f"{root}/sink", f"{root}/ckpt", max_files_per_trigger=1)
    batch = typed_change_events(_events(spark, 0, PAYLOADS))
    assert rows(again) == rows(batch)
    assert rows(again, "event_seq") == [(0,), (1,), (2,), (6,)]


def test_malformed_payloads_give_no_event(spark):
    # Made-up payloads: an event that is a number, an object as id, a null id, text or a second object behind the first.
    good = '{"event": "insert", "table": "trip", "id": 1}'
    bad = [good.replace('"insert"', "3"), good.replace("1", '{"a": 1}'), good.replace("1", "null"), good + " x",
           good + "}", f"{good}, {good}", f"[{good}]", "", None]
    found = typed_change_events(_events(spark, 0, [good, *bad, good.replace("1", '"EV-7"') + " "]))
    assert rows(found, "event_seq", "entity_id") == [(0, "1"), (10, "EV-7")]


def test_alert_feed_keeps_clicks_that_arrive_before_their_notice(spark):
    root = tempfile.mkdtemp(prefix="feed-test-")
    kinds = "id bigint, org_id string, persona string, thread_id string, scheduled_for timestamp, created_at timestamp"
    first, second = [spark.createDataFrame([(i, "A", "line_manager", f"line_manager:team:1:x-{i}", None, T0)], kinds)
                     for i in (1, 2)]
    clicks = spark.createDataFrame([(10, 2, "approve", T0)],
                                   "verdict_id bigint, notice_id bigint, verdict string, acted_at timestamp")
    clicks.write.parquet(f"{root}/verdicts")

    def run(notices):
        notices.write.mode("append").parquet(f"{root}/notices")
        feed = AF.run_alert_feed(spark, f"{root}/notices", f"{root}/verdicts", notices.schema, clicks.schema,
                                 f"{root}/feed", f"{root}/ckpt")
        return rows(feed, "notice_id", "event")

    assert run(first) == [(1, "created")]
    assert run(second) == [(1, "created"), (2, "created"), (2, "dispatched")]


def test_alert_feed_sends_each_event_once(spark):
    root = tempfile.mkdtemp(prefix="feed-test-")
    notices = spark.createDataFrame(
        [(1, "A", "transport_manager", "transport_manager:trip:1:escort_compliance_violation-1", None, T0),
         (2, "A", "line_manager", "line_manager:team:1:attendance_unrelated_late-5", None, T0),
         (3, "A", "line_manager", "line_manager:team:1:attendance_unrelated_late-6", T0, T0)],
        "id bigint, org_id string, persona string, thread_id string, scheduled_for timestamp, created_at timestamp")
    verdicts = spark.createDataFrame(
        [(10, 2, "approve", T0 + dt.timedelta(hours=2)), (11, 2, "approve", T0 + dt.timedelta(hours=1)),
         (12, 1, "reject", T0 + dt.timedelta(hours=3))],
        "verdict_id bigint, notice_id bigint, verdict string, acted_at timestamp")
    notices.write.parquet(f"{root}/notices")
    verdicts.write.parquet(f"{root}/verdicts")
    feed = AF.run_alert_feed(spark, f"{root}/notices", f"{root}/verdicts", notices.schema, verdicts.schema,
                             f"{root}/feed", f"{root}/ckpt")
    want = [(1, "needs_intervention", T0), (1, "rejected", T0 + dt.timedelta(hours=3)), (2, "created", T0),
            (2, "dispatched", T0 + dt.timedelta(hours=1))]
    assert rows(feed, "notice_id", "event", "event_time") == want
    verdicts.write.mode("append").parquet(f"{root}/verdicts")
    again = AF.run_alert_feed(spark, f"{root}/notices", f"{root}/verdicts", notices.schema, verdicts.schema,
                              f"{root}/feed", f"{root}/ckpt")
    assert rows(again, "notice_id", "event", "event_time") == want
    assert set(r[0] for r in again.select(F.col("persona")).collect()) == {"transport_manager", "line_manager"}


def test_streaming_gate_decides_like_the_batch_gate(spark, data_root):
    import os

    from fleetpulse.plans import jobs
    from fleetpulse.streaming import jobs as stream_jobs
    sf = os.path.join(data_root, "sf0.01")
    cols = ["org_id", "persona", "signal_type", "scope", "entity_id", "action", "matched_rule"]
    batch = jobs.gate_signals(spark, sf).select(*cols)
    stream = stream_jobs.stream_gate(spark, sf).select(*cols)
    assert rows(stream) == rows(batch)


def test_streaming_gate_keeps_no_state_for_safety_types(spark, tmp_path):
    from fleetpulse.streaming.gate_stream import gate_stream
    schema = ("org_id string, persona string, signal_type string, scope string, entity_id string, variant string, "
              "thread_id string, severity string, detector_rank int, gate_mode string, min_sample double, "
              "sample_size double, ratio double, margin double, fp_rate double, max_fp double, min_conf double, "
              "max_streak int, recur_after int, window_hours int, history_streak int, "
              "history_dispatch_micros array<bigint>, created_at timestamp")
    signals = [("t", "p", kind, "route:r", str(i), None, "x", "medium", 1, "auto", None, None, None, 2.0, None, 0.2, 0.6,
                9, 9, 24, None, None, T0) for kind in ("incident", "delay_breach") for i in range(3)]
    spark.createDataFrame(signals, schema).write.parquet(str(tmp_path / "signals"))
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "signals"))
    query = (gate_stream(stream).writeStream.format("parquet").option("path", str(tmp_path / "sink"))
             .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) == 1
    got = rows(spark.read.parquet(str(tmp_path / "sink")), "signal_type", "entity_id", "matched_rule")
    assert got == [("delay_breach", str(i), "default_escalate") for i in range(3)] + [
        ("incident", str(i), "safety_floor") for i in range(3)]
