"""The gate ladder over a stream of routed signals, with per-key state between batches.

State per gate key (tenant, persona, type, scope) is the running suppression
streak and the times of recent dispatches.  Each key's rows in a batch are
decided in order of their time, and those of one pass in (detector rank, entity
id) order, exactly like the batch gate.  Signals may arrive up to
``lateness_hours`` after newer ones of their key and still find all dispatches
of their recurrence window.
The history baseline (streak and dispatch times before the stream started)
arrives as columns on each row from a stream-static join and seeds the state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

GATE_KEY = ["org_id", "persona", "signal_type", "scope"]
OUTPUT_SCHEMA = ("org_id string, persona string, signal_type string, scope string, entity_id string, "
                 "variant string, thread_id string, action string, matched_rule string, confidence double, "
                 "created_at timestamp")
STATE_SCHEMA = "streak int, dispatch_micros array<bigint>"
SAFETY_TYPES = {"incident", "escort_compliance_violation"}
ALLOWED_LATENESS_HOURS = 7 * 24


def _ladder(row, streak: int, dispatches: int) -> tuple[str, str, float]:
    if row.signal_type in SAFETY_TYPES or row.severity == "critical":
        return "escalate", "safety_floor", 1.0
    if row.gate_mode and row.gate_mode != "auto":
        forced = {"force_suppress": "suppress", "force_rule_only": "rule_only"}.get(row.gate_mode, "escalate")
        return forced, "operator_override", 1.0
    if streak >= row.max_streak:
        return "escalate", "suppression_heartbeat", 0.9
    if (pd.notna(row.min_sample) and row.min_sample and pd.notna(row.sample_size)
            and row.sample_size < row.min_sample):
        return "suppress", "insufficient_sample", 0.7
    if dispatches >= row.recur_after:
        return "suppress", "recurrence", 0.6
    if pd.notna(row.ratio) and row.ratio >= row.margin and pd.notna(row.fp_rate) and row.fp_rate <= row.max_fp:
        conf = min(0.95, 0.5 + 0.1 * (row.ratio - row.margin))
        if conf >= row.min_conf:
            return "rule_only", "high_margin_breach", round(conf, 3)
    return "escalate", "default_escalate", 0.5


def gate_key_batches(key, pdfs: Iterator[pd.DataFrame], state: GroupState,
                     lateness_hours: int = ALLOWED_LATENESS_HOURS) -> Iterator[pd.DataFrame]:
    """Decide one key's new signals, carrying (streak, dispatch times) across batches."""
    rows = pd.concat(list(pdfs), ignore_index=True).sort_values(["created_at", "detector_rank", "entity_id"])
    if state.exists:
        streak, times = state.get
        times = list(times or [])
    else:
        first = rows.iloc[0]
        streak = 0 if pd.isna(first.history_streak) else int(first.history_streak)
        past = first.history_dispatch_micros
        times = [] if past is None or (isinstance(past, float) and pd.isna(past)) else [int(t) for t in past]
    out = []
    for row in rows.itertuples(index=False):
        now = int(row.created_at.value // 1000)
        window = int(row.window_hours) * 3_600_000_000
        recent = sum(1 for t in times if now - window < t <= now)
        action, rule, conf = _ladder(row, streak, recent)
        streak = streak + 1 if action == "suppress" else 0
        if action != "suppress":
            times.append(now)
        out.append((row.org_id, row.persona, row.signal_type, row.scope, row.entity_id, row.variant, row.thread_id,
                    action, rule, float(conf), row.created_at))
    # The latest signal still allowed looks back one recurrence window from its own time.
    kept_hours = int(rows["window_hours"].max()) + lateness_hours
    horizon = int(rows["created_at"].max().value // 1000) - kept_hours * 3_600_000_000
    state.update((int(streak), [t for t in times if t > horizon]))
    yield pd.DataFrame(out, columns=[c.split(" ")[0] for c in OUTPUT_SCHEMA.split(", ")])


def gate_stream(signals: DataFrame, lateness_hours: int = ALLOWED_LATENESS_HOURS) -> DataFrame:
    """Apply the gate to a (streaming) DataFrame of enriched routed signals.

    Dispatch times are kept for the recurrence window and ``lateness_hours``
    more.  A signal that comes later than that still gets its decision, but may
    miss dispatches of its window.

    The safety types always escalate, whatever came before.  They are decided
    without state, since their keys may hold any number of signals.
    """
    always = F.coalesce(F.col("signal_type").isin(SAFETY_TYPES), F.lit(False))
    safety = signals.filter(always).select(
        *GATE_KEY, "entity_id", "variant", "thread_id", F.lit("escalate").alias("action"),
        F.lit("safety_floor").alias("matched_rule"), F.lit(1.0).alias("confidence"),
        F.col("created_at").cast("timestamp").alias("created_at"))

    def decide(key, pdfs, state):
        return gate_key_batches(key, pdfs, state, lateness_hours)

    others = signals.filter(~always).groupBy(*GATE_KEY).applyInPandasWithState(
        decide, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return others.unionByName(safety)
