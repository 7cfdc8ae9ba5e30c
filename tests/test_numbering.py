import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from fleetpulse.functions.frames import number_rows
from fleetpulse.streaming.gate_stream import gate_key_batches


def test_every_row_gets_its_number_at_any_size(spark):
    rows = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"), F.col("id").alias("payload"))
    got = number_rows(rows, [F.col("name")], "n").cache()
    assert got.agg(F.count("*"), F.countDistinct("n"), F.min("n"), F.max("n")).first() == (300_000, 300_000, 1, 300_000)
    assert [r.n for r in got.orderBy("name").limit(5).collect()] == [1, 2, 3, 4, 5]


class _State:
    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def _gate_actions(days, window_hours):
    def signal(day):
        return pd.DataFrame([{
            "org_id": "t", "persona": "p", "signal_type": "delay_breach", "scope": "route:r", "entity_id": "1",
            "variant": None, "thread_id": "x", "severity": "medium", "gate_mode": "auto", "max_streak": 9,
            "min_sample": None, "sample_size": None, "recur_after": 1, "ratio": None, "margin": 2.0, "fp_rate": None,
            "max_fp": 0.2, "min_conf": 0.6, "window_hours": window_hours, "detector_rank": 1, "history_streak": None,
            "history_dispatch_micros": None, "created_at": pd.Timestamp(dt.datetime(2026, 7, day))}])

    state = _State()
    return [next(iter(gate_key_batches((), iter([signal(day)]), state))).action[0] for day in days]


def test_gate_remembers_dispatches_for_the_whole_recurrence_window():
    assert _gate_actions((1, 9, 10, 20), 240) == ["escalate", "suppress", "suppress", "escalate"]


def test_gate_counts_dispatches_before_a_signal_that_arrives_late():
    assert _gate_actions((1, 4, 2), 25) == ["escalate", "escalate", "suppress"]
