"""Rerun the alert cycle on each micro-batch of change events.

Detection needs whole windows (dense anchors, exact medians, top-k), so each
non-empty batch reruns the full pass over the current warehouse rather than
folding the batch's rows in.  Each batch is a cycle run keyed by its batch
id, so a replayed batch writes nothing and no notification is duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.streaming.change_events import read_change_stream, typed_change_events


def run_alert_stream(spark: SparkSession, source: str, checkpoint: str, cycle, max_files_per_trigger: int | None = None):
    """Drive ``cycle(run_id, received_at)`` from the change stream at ``source``; returns when all files are processed.

    ``received_at`` is the time of the batch's latest event.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("received_at").cast("string")).first()[0]
        if latest is not None:
            cycle(f"stream-batch-{batch_id}", F.lit(latest).cast("timestamp"))

    events = typed_change_events(read_change_stream(spark, source, max_files_per_trigger))
    query = (events.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
