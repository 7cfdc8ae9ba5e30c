"""Insert notifications as a stream of typed change events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from fleetpulse.sources.store import is_file

CHANGE_SCHEMA = StructType([
    StructField("event_seq", LongType()), StructField("channel", StringType()), StructField("payload", StringType()),
    StructField("sent_at", TimestampType()), StructField("received_at", TimestampType()),
])
FACT_TABLES = ["trip", "incident", "cost", "emission"]


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A parquet file stream over a folder, or over one table file ``<folder>/<name>.parquet``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change notification files under ``path`` as a streaming DataFrame."""
    return file_stream(spark, path, CHANGE_SCHEMA, max_files_per_trigger)


def typed_change_events(events: DataFrame) -> DataFrame:
    """One typed event per parseable payload ``{"event", "table", "id"}`` on a fact table.

    The payload is one JSON object and nothing else; its event is text and its
    id a number or text, returned as text.
    Works on streaming and batch frames alike.  Truncated or malformed
    payloads, unknown tables and missing ids give no row; re-sent events are
    kept as separate rows (they have their own sequence number).
    """
    body = F.from_json("payload", "map<string,string>")
    # Inside an array, text behind the object makes the whole malformed instead of being passed over.
    whole = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]")))
    parsed = events.select("event_seq", body.alias("m"), whole.alias("v"), "received_at",
                           F.col("payload").rlike(r"\}\s*$").alias("ends"))

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get("v", path, "variant"))

    ok = (F.col("ends") & F.try_variant_get("v", "$[1]", "variant").isNull() & (kind("$[0].event") == "STRING")
          & F.col("m")["table"].isin(FACT_TABLES) & kind("$[0].id").rlike("^(STRING|BIGINT|DOUBLE|DECIMAL.*)$"))
    return parsed.filter(ok).select("event_seq", F.col("m")["event"].alias("event"),
                                    F.col("m")["table"].alias("table_name"), F.col("m")["id"].alias("entity_id"),
                                    "received_at")


def run_change_events(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available change file into ``sink`` (exactly once across restarts); return the sink."""
    stream = typed_change_events(read_change_stream(spark, source, max_files_per_trigger))
    query = (stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(sink)
