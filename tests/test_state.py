"""Ledgers, logs and notifications that a deployment keeps between sessions."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import alerts as A
from fleetpulse.plans import jobs
from fleetpulse.plans.ledger import QualityLedger
from fleetpulse.sources.store import AppendLog, VersionedTable
from fleetpulse.streaming.jobs import run_alerts_on_changes


def copy_tables(source, target, folders=()):
    """Copy tables without their permissions; those in ``folders`` become folders that can take further files."""
    for path in Path(source).rglob("*.parquet"):
        if path.is_file():
            copy = target / path.relative_to(source)
            if path.parent == Path(source) and path.stem in folders:
                copy = copy / "first.parquet"
            copy.parent.mkdir(parents=True, exist_ok=True)
            shutil.copyfile(path, copy)


@pytest.fixture
def sf_dir(data_root):
    return f"{data_root}/sf0.001"


def test_loads_and_scans_share_one_ledger(spark, sf_dir, tmp_path):
    state = str(tmp_path)
    loaded = jobs.replace_quality_flags(spark, sf_dir, state_dir=state).count()
    flags = jobs.runtime_quality_scan(spark, sf_dir, run_id="2026-01-09T05:00:00", state_dir=state).count()
    jobs.quality_signal(spark, sf_dir, run_id="2026-01-09T05:00:00", state_dir=state)
    assert flags > 0
    assert QualityLedger(spark, f"{state}/quality_ledger").read().count() == loaded + flags
    assert jobs.replace_quality_flags(spark, sf_dir, state_dir=state).count() == loaded + flags


def test_a_broken_off_write_is_ignored_and_repeated(spark, tmp_path):
    log = AppendLog(spark, "log", root=str(tmp_path / "log"))
    assert log.append_once(spark.range(3), "a:b")
    assert not log.append_once(spark.range(3), "a:b")
    assert not log.has_run("a_b")
    done = next((tmp_path / "log").glob("*/*/_SUCCESS"))
    done.unlink()
    assert not log.has_run("a:b") and not log.has_rows()
    assert log.append_once(spark.range(5), "a:b")
    assert log.read_run("a:b").count() == 5 and [r[0] for r in log.read().select("run_id").distinct().collect()] == ["a:b"]


def test_digests_appear_in_the_activity_feed(spark, sf_dir, tmp_path):
    state = str(tmp_path)
    before = jobs.activity_feed(spark, sf_dir, state_dir=state)
    assert before.filter("triggered_by = 'report'").count() == 0
    jobs.digest(spark, sf_dir, state_dir=state)
    reports = jobs.activity_feed(spark, sf_dir, state_dir=state).filter("triggered_by = 'report'")
    assert reports.count() > 0 and reports.filter("description is null or position is null").count() == 0


def test_an_indicator_for_chosen_dates(spark, sf_dir):
    usual = jobs.ota_trend(spark, sf_dir)
    day = usual.columns[[f.dataType.typeName() for f in usual.schema].index("date")]
    last = usual.agg(F.max(day)).first()[0]
    since = last - dt.timedelta(days=7)
    found = jobs.ota_trend(spark, sf_dir, since=since, until=last).agg(F.min(day), F.max(day)).first()
    assert since < found[0] and found[1] == last


def test_many_incidents_of_one_route_pass_the_gate(spark):
    signals = spark.range(20_000).select(
        F.lit("t1").alias("org_id"), F.lit("transport_manager").alias("persona"), F.lit("incident").alias("signal_type"),
        F.lit("route:R1").alias("scope"), F.col("id").cast("string").alias("entity_id"), F.lit(None).cast("string").alias("variant"),
        F.lit("high").alias("severity"), F.concat(F.lit("t-"), "id").alias("thread_id"), F.lit(1).alias("detector_rank"),
        F.lit(None).cast("double").alias("sample_size"), F.lit(None).cast("double").alias("ratio"))
    at = "timestamp'2026-01-05 10:00:00'"
    history = spark.sql(f"""select 1L id, 't1' org_id, 'transport_manager' persona, 'incident' signal_type, 'route:R1' scope,
                            'suppress' action, 'old' thread_id, {at} created_at""")
    notices = spark.sql("select 't1' org_id, 'none' thread_id, false is_false_positive")
    rules = spark.sql("select 't1' org_id, 'incident' signal_type, 'auto' gate_mode, 5 stored_min_sample_size")
    settings = spark.sql("""select 't1' org_id, 24 recurrence_window_hours, 2.0 rule_only_margin_ratio,
                            0.2 max_fp_rate_for_rule_only, 0.6 min_confidence_for_rule_only, 5 max_consecutive_suppressions,
                            3 recurrence_suppress_after""")
    out = A.gate_signals(signals, history, notices, rules, settings, F.expr(at))
    row = out.agg(F.count("*"), F.countDistinct("id"), F.count_if(F.col("action") == "escalate"),
                  F.count_if(F.col("reason").contains("streak 1,")), F.count_if(F.col("reason").contains("dispatches 19999)")))
    assert tuple(row.first()) == (20_000, 20_000, 20_000, 1, 1)


def test_each_batch_of_changes_sees_the_feeds_as_they_are_then(spark, sf_dir, tmp_path):
    data, state, checkpoint = str(tmp_path / "data"), str(tmp_path / "state"), str(tmp_path / "checkpoint")
    copy_tables(sf_dir, tmp_path / "data", folders=("change_events", "alert_feed"))
    monday = jobs.alert_cycle(spark, data, state_dir=f"{state}-daily", as_of="2026-08-03 06:00:00")
    assert monday.count() > 0
    first = run_alerts_on_changes(spark, data, state, checkpoint)
    runs = first.select("run_id").distinct().count()
    assert run_alerts_on_changes(spark, data, state, checkpoint).select("run_id").distinct().count() == runs
    # A made-up alert like one that counts as an open incident, and the event that reports it.
    known = jobs.open_incidents(spark, data).select("incident_id").first()[0]
    alert = spark.read.parquet(f"{data}/alert_feed.parquet").filter(F.col("event_id") == known).limit(1)
    alert.withColumn("event_id", F.lit("EV-late")).write.mode("append").parquet(f"{data}/alert_feed.parquet")
    event = spark.read.parquet(f"{data}/change_events.parquet").limit(1)
    event.withColumn("payload", F.lit('{"event": "insert", "table": "incident", "id": "EV-late"}')) \
        .write.mode("append").parquet(f"{data}/change_events.parquet")
    after = run_alerts_on_changes(spark, data, state, checkpoint)
    assert after.select("run_id").distinct().count() == runs + 1
    assert after.filter("entity_id = 'EV-late'").count() == 1

    # A daily pass with the same state: it finds the new incident, and what was open on Monday goes one persona up.
    tuesday = jobs.alert_cycle(spark, data, state_dir=f"{state}-daily", as_of="2026-08-04 06:00:00")
    assert tuesday.filter("entity_id = 'EV-late'").count() == 1
    assert jobs.alert_cycle(spark, data, state_dir=f"{state}-daily", as_of="2026-08-04 06:00:00").count() == tuesday.count()
    notes = VersionedTable(spark, "notifications", root=f"{state}-daily/alert_cycle/notifications").read()
    day = F.col("created_at").cast("date").cast("string")
    assert notes.filter((day == "2026-08-04") & F.col("thread_id").contains(":escalated-")).count() > 0
    steps = jobs.alert_lineage(spark, data, state_dir=f"{state}-daily")
    told = steps.join(notes.filter(day == "2026-08-04"), steps.notice_id == notes.id, "left_semi").filter("step = 'context'")
    assert told.count() > 0 and told.filter("detail like 'severity %'").count() < told.count()
