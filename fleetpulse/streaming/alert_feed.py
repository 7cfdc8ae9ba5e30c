"""Per-persona feed of notification events, each sent once.

Events: 'created' for a non-safety notice visible at once, 'needs_intervention'
for each safety notice, 'dispatched' / 'rejected' for a notice's first
approve / reject click.  Only events whose (notice, event) key is not yet in
the feed are appended, so replays and repeated inputs add nothing.  Clicks are
kept: one that arrives before its notice counts once the notice is there, and
the earliest click wins in whatever order a run receives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.store import path_exists
from fleetpulse.streaming.change_events import file_stream

FEED_SCHEMA = "notice_id bigint, event string, org_id string, persona string, event_time timestamp"
FEED_COLUMNS = [field.split(" ")[0] for field in FEED_SCHEMA.split(", ")]


def notice_events(notices: DataFrame) -> DataFrame:
    safety = F.col("thread_id").contains(":incident-") | F.col("thread_id").contains(":escort_compliance_violation-")
    ev = F.when(safety, "needs_intervention").when(F.col("scheduled_for").isNull(), "created")
    return notices.select(F.col("id").alias("notice_id"), ev.alias("event"), "org_id", "persona",
                          F.col("created_at").alias("event_time")).filter(F.col("event").isNotNull())


def verdict_events(verdicts: DataFrame, notices: DataFrame) -> DataFrame:
    """First approve / reject per notice in (acted_at, verdict_id) order, with the notice's persona."""
    kind = F.when(F.col("verdict") == "approve", "dispatched").when(F.col("verdict") == "reject", "rejected")
    first = (verdicts.withColumn("event", kind).filter(F.col("event").isNotNull())
             .groupBy("notice_id", "event").agg(F.min(F.struct("acted_at", "verdict_id")).alias("_f")))
    who = notices.select(F.col("id").alias("notice_id"), "org_id", "persona")
    return first.join(who, "notice_id").select("notice_id", "event", "org_id", "persona",
                                               F.col("_f.acted_at").alias("event_time"))


def read_feed(spark: SparkSession, sink: str) -> DataFrame:
    """The feed so far; it may have no event or not exist yet."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], FEED_SCHEMA)
    return spark.read.schema(FEED_SCHEMA).parquet(sink).select(*FEED_COLUMNS)


def _append_new(spark: SparkSession, events: DataFrame, sink: str) -> None:
    events = events.join(read_feed(spark, sink).select("notice_id", "event"), ["notice_id", "event"], "left_anti")
    events.select(*FEED_COLUMNS).write.mode("append").partitionBy("persona").parquet(sink)


def run_alert_feed(spark: SparkSession, notices_src: str, verdicts_src: str, notices_schema, verdicts_schema,
                   sink: str, checkpoint: str) -> DataFrame:
    """Stream notices, then verdicts, into the feed at ``sink``; return the feed."""
    clicks = f"{checkpoint}/clicks"

    def on_notices(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("notice_id", "event", "org_id", "persona").agg(F.min("event_time").alias("event_time"))
        _append_new(spark, first, sink)

    def on_verdicts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{clicks}/batch={batch_id}")

    q1 = (notice_events(file_stream(spark, notices_src, notices_schema)).writeStream
          .foreachBatch(on_notices).option("checkpointLocation", f"{checkpoint}/notices")
          .trigger(availableNow=True).start())
    q1.awaitTermination()
    q2 = (file_stream(spark, verdicts_src, verdicts_schema).writeStream
          .foreachBatch(on_verdicts).option("checkpointLocation", f"{checkpoint}/verdicts")
          .trigger(availableNow=True).start())
    q2.awaitTermination()
    if path_exists(spark, clicks):
        notices = spark.read.schema(notices_schema).parquet(notices_src)
        _append_new(spark, verdict_events(spark.read.schema(verdicts_schema).parquet(clicks), notices), sink)
    return read_feed(spark, sink)
