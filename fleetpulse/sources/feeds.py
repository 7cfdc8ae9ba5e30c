"""Raw feed readers.

The five feeds arrive as text exports whose columns are matched by position.
They are read with a fixed all-string schema: no inference, so a stray value
can never change a column's type, and typing happens once, later, in
:mod:`fleetpulse.operators.warehouse`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Positional column layout of each raw feed export, in file order.
TRIP_COLUMNS = [
    "business_unit", "office", "product_type", "trip_date", "shift_type", "trip_id", "trip_direction",
    "actual_escort", "vendor_id", "planned_cab_registration", "actual_cab_registration",
    "actual_cab_capacity", "planned_km", "traveled_km", "planned_start_epoch", "planned_end_epoch",
    "actual_start_epoch", "actual_end_epoch", "delay_reason", "delay_minutes", "route_source",
    "actual_cab_fuel_type", "is_driver_nc", "is_cab_nc", "trip_nodal", "plannedemployee_cnt",
    "actualemployee_cnt", "noshow_cnt",
]
RIDER_COLUMNS = [
    "business_unit", "office", "product_type", "trip_date", "shift_type", "trip_id",
    "planned_pickup_epoch", "planned_drop_epoch", "actual_pickup_epoch", "actual_drop_epoch",
    "planned_km", "traveled_km", "stwid", "signintype", "gender", "emp_role", "boarding_status",
    "not_boarding_reason", "is_no_show",
]
BILL_COLUMNS = [
    "business_unit", "office", "vendor", "cycle_start", "cycle_end", "trip_id", "contract", "slab_name",
    "total_trip_km", "trip_cost",
]
ALERT_COLUMNS = [
    "business_unit", "trip_id", "stwid", "event_id", "event_type", "start_time", "acknowledge_time",
    "state_text", "severity", "source",
]
RATING_COLUMNS = [
    "business_unit", "trip_id", "trip_type", "trip_date", "stwid", "route_rating", "driver_rating",
    "cab_rating", "safety_rating", "marshal_rating", "creation_time",
]

FEED_COLUMNS = {
    "trip_feed": TRIP_COLUMNS,
    "rider_feed": RIDER_COLUMNS,
    "bill_feed": BILL_COLUMNS,
    "alert_feed": ALERT_COLUMNS,
    "rating_feed": RATING_COLUMNS,
}

# Names the quality ledger uses for each raw feed.
LEDGER_SOURCE = {
    "trip_feed": "ride_data_trip",
    "rider_feed": "emp_data",
    "bill_feed": "bill_data",
    "alert_feed": "alerts_data",
    "rating_feed": "trip_feedback",
}

RULE_TABLES = ["metric_targets", "signal_rules", "gate_settings", "gate_decisions", "notices",
               "notice_verdicts", "change_events"]


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a value of a CSV export goes on in the next line: its first line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.text(path).agg(F.count_if(quotes % 2 == 1)).first()[0] > 0


def read_csv_feed(spark: SparkSession, path: str, columns: list[str], multiline: bool = True) -> DataFrame:
    """One CSV export (file or folder of part files) as text, columns by position.

    The header row is skipped, values may be quoted with '"' (doubled inside
    quotes), and both empty and quoted-empty fields become NULL.  A missing
    path raises.

    With ``multiline``, values may hold line breaks.  Only an export that has
    some is read with one task per file; any other is split, however large its
    files are.
    """
    multiline = multiline and _has_line_breaks(spark, path)
    return (spark.read.schema(text_schema(columns))
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", multiline).option("enforceSchema", True)
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_raw_feeds(spark: SparkSession, paths: Mapping[str, str], multiline: bool = True) -> dict[str, DataFrame]:
    """Read the five raw feeds from CSV; every feed must be present.

    ``paths`` maps feed name (``trip_feed`` ...) to its file.  The trip
    entry may instead be a mapping of month name to file, which is stacked
    by :func:`union_trip_months`.
    """
    missing = [name for name in FEED_COLUMNS if name not in paths]
    if missing:
        raise FileNotFoundError(f"raw feeds missing: {', '.join(missing)}")
    out = {}
    for name, columns in FEED_COLUMNS.items():
        where = paths[name]
        if name == "trip_feed" and isinstance(where, Mapping):
            out[name] = union_trip_months(spark, where, multiline=multiline)
        else:
            df = read_csv_feed(spark, where, columns, multiline=multiline)
            if name == "trip_feed":
                df = df.withColumn("source_month", F.lit(None).cast("string"))
            out[name] = df
    return out


def union_trip_months(spark: SparkSession, month_paths: Mapping[str, str], multiline: bool = True,
                      expected: list[str] | None = None) -> DataFrame:
    """Stack monthly trip exports, tagging each row with its month file's name.

    Exact repeats are kept.  When ``expected`` months are given, a month
    without a file is an error rather than an empty month.
    """
    if expected:
        lacking = [m for m in expected if m not in month_paths]
        if lacking:
            raise FileNotFoundError(f"trip month files missing: {', '.join(lacking)}")
    if not month_paths:
        raise FileNotFoundError("no trip month files given")
    frames = [read_csv_feed(spark, path, TRIP_COLUMNS, multiline=multiline)
              .withColumn("source_month", F.lit(month.lower()))
              for month, path in sorted(month_paths.items())]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five feeds from parquet copies of the exports, in the export layout."""
    out = {}
    for name, columns in FEED_COLUMNS.items():
        df = read_table(spark, data_dir, name)
        keep = columns + (["source_month"] if name == "trip_feed" else [])
        out[name] = df.select(*[F.col(c).cast("string") for c in keep])
    return out


def feed_row_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per feed with the number of data rows read."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("feed"), "rows")
             for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
