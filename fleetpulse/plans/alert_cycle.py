"""One full alert pass: detect, route, de-duplicate, gate, explain, decide, notify, escalate.

State lives in two stores under the work dir: an append-only gate log (one
run folder per pass) and a versioned notifications table.  A pass is keyed
by ``run_id``: rerunning a finished run writes nothing, one that broke off
goes on from its recorded decisions, and a new run sees
the notifications of earlier runs, so it never creates a second
notification for a thread.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.frames import join_keys
from fleetpulse.operators import alerts as A
from fleetpulse.sources.store import AppendLog, VersionedTable

GATE_LOG_COLUMNS = ["id", "org_id", "persona", "signal_type", "scope", "entity_id", "severity", "action", "reason",
                    "matched_rule", "confidence", "thread_id", "created_at"]

VALUE_KEY = ["org_id", "signal_type", "entity_id", "variant"]
SIGNAL_KEY = ["org_id", "persona", "signal_type", "entity_id", "variant"]


class AlertState:
    """Gate log and notifications of one deployment (seeded from the given history tables)."""

    def __init__(self, spark, seed_decisions: DataFrame, seed_notices: DataFrame, root: str | None = None):
        self.spark = spark
        self.log = AppendLog(spark, "gate_log", root=f"{root}/gate_log" if root else None)
        self.notes = VersionedTable(spark, "notifications", root=f"{root}/notifications" if root else None)
        self.finished = AppendLog(spark, "finished_runs", root=f"{root}/finished_runs" if root else None)
        self.values = AppendLog(spark, "signal_values", root=f"{root}/signal_values" if root else None)
        self.explained = AppendLog(spark, "explained", root=f"{root}/explained" if root else None)
        self.seed_decisions = seed_decisions
        self.seed_notices = seed_notices

    def decisions(self) -> DataFrame:
        base = self.seed_decisions.select(*[F.col(c) for c in GATE_LOG_COLUMNS[:-2]],
                                          "thread_id", F.col("created_at").cast("timestamp").alias("created_at"))
        base = base.withColumn("confidence", F.col("confidence").cast("double"))
        if not self.log.has_rows():
            return base
        return base.unionByName(self.log.read().select(*GATE_LOG_COLUMNS))

    def notifications(self) -> DataFrame:
        latest = self.notes.latest()
        if latest is None:
            return self.seed_notices.select(*A.NOTICE_COLUMNS)
        return self.spark.read.parquet(latest).select(*A.NOTICE_COLUMNS)

    def record_values(self, signals: DataFrame, as_of: Column, run_id: str) -> None:
        """Keep the headline values of a pass, so that later ones can tell a trend."""
        known = signals.filter(F.col("headline_value").isNotNull())
        self.values.append_once(known.select(*VALUE_KEY, "headline_value", as_of.alias("observed_at")), run_id)

    def with_prior_values(self, gated: DataFrame, as_of: Column) -> DataFrame:
        """Gate decisions with ``prior_value``, the latest value of the same signal before ``as_of``."""
        if not self.values.has_rows():
            return gated
        latest = F.max(F.struct("observed_at", "headline_value"))["headline_value"].cast("double")
        prior = self.values.read().filter(F.col("observed_at") < as_of).groupBy(*VALUE_KEY).agg(latest.alias("prior_value"))
        return join_keys(gated, prior, VALUE_KEY, "left")


def run_alert_cycle(a, state: AlertState, as_of: Column, run_id: str, settings: DataFrame,
                    explain: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Run one pass and return its gate decisions with the resulting notification status.

    ``explain`` gives dispatched decisions their impact context; its sentence
    and the recommendation that follows from it become the notification's
    message.
    """
    if not state.log.has_run(run_id):
        notes = state.notifications()
        fresh = A.new_signals(A.route_signals(a.signals), notes)
        state.log.append_once(A.gate_signals(fresh, state.decisions(), notes, a.rules, settings, as_of), run_id)
    gated = state.log.read_run(run_id)
    if not state.finished.has_run(run_id):
        dispatched = gated.filter(F.col("action") != "suppress")
        sched = A.schedule_visibility(dispatched, a.rules).select("id", "scheduled_for")
        alerts = dispatched.join(sched, "id", "left")
        if explain:
            state.record_values(a.signals, as_of, run_id)
            state.explained.append_once(A.decide_actions(explain(state.with_prior_values(gated, as_of))), run_id)
            decided = state.explained.read_run(run_id).select(
                *SIGNAL_KEY, F.concat_ws(" ", "impact", "recommendation").alias("explanation"))
            alerts = join_keys(alerts, decided.dropDuplicates(SIGNAL_KEY), SIGNAL_KEY, "left")
        merged = A.merge_notifications(state.notifications(), alerts)
        _, escalated = A.escalate_overdue(merged, settings, as_of)
        state.notes.replace(escalated)
        state.finished.append_once(state.spark.range(1), run_id)
    return gated.join(state.notifications().select("org_id", "thread_id", F.col("id").alias("notification_id"),
                                                   F.col("status").alias("notification_status")),
                      ["org_id", "thread_id"], "left")
