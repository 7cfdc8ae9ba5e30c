"""Streaming queries over a data folder: ``f(spark, data_dir) -> DataFrame``.

Each runs its stream to completion with an ``availableNow`` trigger into a
fresh sink and checkpoint under the session's work dir and returns the sink
contents; rerunning the same stream on the same checkpoint adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import alerts as A
from fleetpulse.plans import jobs as J
from fleetpulse.plans.alert_cycle import AlertState, run_alert_cycle
from fleetpulse.session import new_run_dir
from fleetpulse.streaming import alert_feed as AF
from fleetpulse.streaming.alert_stream import run_alert_stream
from fleetpulse.streaming.change_events import run_change_events
from fleetpulse.streaming.gate_stream import ALLOWED_LATENESS_HOURS, gate_stream


def _src(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert notifications streamed into typed change events (unparseable payloads dropped)."""
    run = new_run_dir(spark, "stream-change-events")
    return run_change_events(spark, _src(data_dir, "change_events"), f"{run}/sink", f"{run}/checkpoint")


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert cycle runs triggered by the change stream; returns the gate decisions of all of them."""
    run = new_run_dir(spark, "stream-alerts")
    return run_alerts_on_changes(spark, data_dir, f"{run}/state", f"{run}/checkpoint")


def run_alerts_on_changes(spark: SparkSession, data_dir: str, state_dir: str, checkpoint: str) -> DataFrame:
    """Process the change events that have arrived since the last call with the same checkpoint.

    Each batch runs a whole alert cycle over the feeds as they are then: the
    folder is opened again, and loaded again if its files have changed.  A
    cycle's time is that of its latest event, or of the latest logged decision
    if that is later; so alerts that nobody deals with escalate as events go on.
    """
    start = J._a(spark, data_dir)
    state = AlertState(spark, start.table("gate_decisions"), start.table("notices"), root=state_dir)

    def cycle(run_id: str, received_at: Column) -> None:
        a = J._a(spark, data_dir)
        run_alert_cycle(a, state, F.greatest(received_at, J.decision_clock(a)), run_id, J._settings(a), explain=lambda gated: J._explained(a, gated))

    run_alert_stream(spark, _src(data_dir, "change_events"), checkpoint, cycle)
    return state.log.read()


def _gate_inputs(a, as_of) -> DataFrame:
    """New routed signals with everything the streaming gate reads, including the history baseline."""
    decisions, notes = a.table("gate_decisions"), a.table("notices")
    settings = J._settings(a)
    fresh = A.new_signals(A.route_signals(a.signals), notes)
    streak = A.suppression_streak(decisions).withColumnRenamed("streak", "history_streak")
    win = settings.select("org_id", "recurrence_window_hours")
    times = (decisions.join(win, "org_id", "left")
             .filter(F.col("action").isin(A.DISPATCH_ACTIONS) & (F.col("created_at") <= as_of)
                     & (F.col("created_at") > as_of - F.make_dt_interval(
                         F.lit(0), F.coalesce("recurrence_window_hours", F.lit(24)).cast("int") + ALLOWED_LATENESS_HOURS)))
             .groupBy(*A.GATE_KEY).agg(F.collect_list(F.unix_micros(F.col("created_at").cast("timestamp")))
                                       .alias("history_dispatch_micros")))
    fp = A.false_positive_rate(decisions, notes, as_of).select(
        "org_id", "signal_type", (F.col("fp_rate_pct") / 100.0).alias("fp_rate"))
    r = a.rules.select("org_id", "signal_type", "gate_mode", F.col("stored_min_sample_size").cast("double")
                       .alias("min_sample"))
    s = (fresh.join(r, ["org_id", "signal_type"], "left").join(settings, "org_id", "left")
         .join(fp, ["org_id", "signal_type"], "left").join(streak, A.GATE_KEY, "left").join(times, A.GATE_KEY, "left"))
    return s.select(
        *A.GATE_KEY, "entity_id", "variant", "thread_id", "severity", "detector_rank",
        F.coalesce("gate_mode", F.lit("auto")).alias("gate_mode"), "min_sample", "sample_size", "ratio",
        F.col("rule_only_margin_ratio").cast("double").alias("margin"), "fp_rate",
        F.col("max_fp_rate_for_rule_only").cast("double").alias("max_fp"),
        F.col("min_confidence_for_rule_only").cast("double").alias("min_conf"),
        F.col("max_consecutive_suppressions").alias("max_streak"), F.col("recurrence_suppress_after").alias("recur_after"),
        F.col("recurrence_window_hours").alias("window_hours"), "history_streak", "history_dispatch_micros",
        as_of.alias("created_at"))


def stream_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate over a stream of this pass's routed signals, one file per signal type per trigger."""
    a = J._a(spark, data_dir)
    run = new_run_dir(spark, "stream-gate")
    inputs = _gate_inputs(a, J.decision_clock(a))
    inputs.repartition("signal_type").write.mode("errorifexists").parquet(f"{run}/signals")
    source = spark.read.parquet(f"{run}/signals")
    stream = spark.readStream.schema(source.schema).option("maxFilesPerTrigger", 1).parquet(f"{run}/signals")
    query = (gate_stream(stream).writeStream.format("parquet").option("path", f"{run}/sink")
             .option("checkpointLocation", f"{run}/checkpoint").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{run}/sink")


def stream_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices and operator clicks streamed into a per-persona feed of events, each sent once."""
    a = J._a(spark, data_dir)
    run = new_run_dir(spark, "stream-alert-feed")
    return AF.run_alert_feed(spark, _src(data_dir, "notices"), _src(data_dir, "notice_verdicts"),
                             a.table("notices").schema, a.table("notice_verdicts").schema,
                             f"{run}/feed", f"{run}/checkpoint")
