"""Data-quality checks and the quality ledger.

Load-time checks look at the raw feeds; runtime checks look at the recent
trip window.  Every check returns ledger rows ``(org_id, source_table,
source_pk, issue_type, severity)`` (some carry extra columns), so they can be
unioned and counted together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetpulse.functions import parse as P
from fleetpulse.operators.detectors import _since
from fleetpulse.sources.feeds import LEDGER_SOURCE

LEDGER_COLUMNS = ["org_id", "source_table", "source_pk", "issue_type", "severity"]
LEDGER_COLUMNS_SCHEMA = StructType([StructField(c, StringType(), True) for c in LEDGER_COLUMNS])
FEED_LEDGER_SOURCES = list(LEDGER_SOURCE.values())

# Ledger severities in increasing order.
FLAG_SEVERITIES = ["low", "medium", "high"]


def _flag(issue: str, severity: str, pk: Column) -> Column:
    return F.struct(F.lit(issue).alias("issue_type"), F.lit(severity).alias("severity"), pk.alias("source_pk"))


def _explode_flags(df: DataFrame, source: str, flags: list[tuple[Column, Column]]) -> DataFrame:
    """One ledger row per (row, firing flag); a row may raise several flags."""
    arr = F.array_compact(F.array(*[F.when(cond, flag) for cond, flag in flags]))
    return (df.select(F.col("business_unit").alias("org_id"), F.inline(arr))
            .select("org_id", F.lit(source).alias("source_table"), "source_pk", "issue_type", "severity"))


def flag_unparseable_trips(raw_trips: DataFrame) -> DataFrame:
    """Bad trip date (medium) and bad trip id (high) on raw trip rows."""
    pk = F.coalesce(F.col("trip_id"), F.lit("(null)"))
    return _explode_flags(raw_trips, LEDGER_SOURCE["trip_feed"], [
        (P.long_date("trip_date").isNull(), _flag("malformed_timestamp", "medium", pk)),
        (P.integer("trip_id").isNull(), _flag("other", "high", pk)),
    ])


def flag_trip_id_collisions(typed_trips: DataFrame) -> DataFrame:
    """Trip ids on more than one raw row; detail lists each tenant/month/direction seen.

    Rows are first counted per (id, tenant, month, direction), so the detail
    grows with the distinct combinations, never with the row count.
    """
    base = typed_trips.filter(F.col("trip_id").isNotNull() & F.col("trip_date").isNotNull())
    combos = base.groupBy("trip_id", "org_id", "source_month", "trip_direction").agg(F.count(F.lit(1)).alias("n"))
    label = F.concat_ws("/", F.coalesce("org_id", F.lit("?")), F.coalesce("source_month", F.lit("?")),
                        F.coalesce("trip_direction", F.lit("?")))
    combos = combos.withColumn("label", F.when(F.col("n") > 1, F.concat(label, F.lit(" x"), F.col("n").cast("string")))
                               .otherwise(label))
    per_id = combos.groupBy("trip_id").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.array_join(F.array_sort(F.collect_set("org_id")), ",").alias("org_id"),
        F.array_join(F.array_sort(F.collect_list("label")), "; ").alias("issue_detail"))
    return per_id.filter(F.col("occurrences") > 1).select(
        F.col("trip_id").cast("string").alias("source_pk"), "org_id", "occurrences",
        F.lit("duplicate_row").alias("issue_type"), F.lit("high").alias("severity"),
        F.concat(F.lit("trip id seen on "), F.col("occurrences").cast("string"), F.lit(" rows: "),
                 F.col("issue_detail")).alias("issue_detail"))


def flag_negative_distance(typed_riders: DataFrame) -> DataFrame:
    """Rider legs with a negative planned or traveled distance."""
    bad = typed_riders.filter((F.col("planned_km") < 0) | (F.col("traveled_km") < 0))
    return bad.select("org_id", F.lit(LEDGER_SOURCE["rider_feed"]).alias("source_table"),
                      F.concat(F.col("trip_id_raw"), F.lit(":"), F.col("stwid_raw")).alias("source_pk"),
                      F.lit("out_of_range_value").alias("issue_type"), F.lit("low").alias("severity"))


def flag_orphans(typed_riders: DataFrame, typed_alerts: DataFrame, typed_bills: DataFrame,
                 typed_ratings: DataFrame, trips: DataFrame) -> DataFrame:
    """Rider, alert, bill and rating rows whose trip id matches no trip (any tenant).

    The four feeds are unioned first so a single anti join checks them all.
    """
    real_rider = ~(F.col("stwid_raw").isNull() | (F.trim("stwid_raw") == "")
                   | F.coalesce(F.col("stwid") == 0, F.lit(False)))
    refs = reduce(DataFrame.unionByName, [
        typed_riders.filter(real_rider).select(
            "org_id", "trip_id", F.lit(LEDGER_SOURCE["rider_feed"]).alias("source_table"),
            F.concat(F.col("trip_id").cast("string"), F.lit(":"), F.col("stwid").cast("string")).alias("source_pk")),
        typed_alerts.select("org_id", "trip_id", F.lit(LEDGER_SOURCE["alert_feed"]).alias("source_table"),
                            F.col("incident_id").alias("source_pk")),
        typed_bills.select("org_id", "trip_id", F.lit(LEDGER_SOURCE["bill_feed"]).alias("source_table"),
                           F.col("trip_id").cast("string").alias("source_pk")),
        typed_ratings.select("org_id", "trip_id", F.lit(LEDGER_SOURCE["rating_feed"]).alias("source_table"),
                             F.concat(F.col("trip_id").cast("string"), F.lit(":"),
                                      F.coalesce(F.col("stwid"), F.lit(0)).cast("string")).alias("source_pk")),
    ])
    orphans = refs.filter(F.col("trip_id").isNotNull()).join(trips.select("trip_id"), "trip_id", "left_anti")
    return orphans.select("org_id", "source_table", "source_pk", F.lit("orphaned_reference").alias("issue_type"),
                          F.lit("low").alias("severity"))


KNOWN_ALERT_SEVERITIES = ["Sev-1", "Sev-2", "Sev-3"]


def flag_dirty_severity(raw_alerts: DataFrame) -> DataFrame:
    """Alerts whose severity is set but is none of the three known levels (case matters)."""
    bad = raw_alerts.filter(F.col("severity").isNotNull() & ~F.col("severity").isin(KNOWN_ALERT_SEVERITIES))
    return bad.select(F.col("business_unit").alias("org_id"), F.lit(LEDGER_SOURCE["alert_feed"]).alias("source_table"),
                      F.col("event_id").alias("source_pk"), F.lit("other").alias("issue_type"),
                      F.lit("low").alias("severity"))


def flag_bill_ranges(raw_bills: DataFrame) -> DataFrame:
    """Bill lines with missing or tiny distance (low) and with a negative amount (medium)."""
    km = P.decimal("total_trip_km", 10, 3)
    amount = P.decimal("trip_cost", 12, 2)
    trip = P.integer("trip_id").cast("string")
    return _explode_flags(raw_bills, LEDGER_SOURCE["bill_feed"], [
        (km.isNull() | (km <= 0.1), _flag("out_of_range_value", "low", F.coalesce(trip, F.lit("(unparsed)")))),
        (amount < 0, _flag("out_of_range_value", "medium",
                           F.coalesce(trip, F.lit("(OverHead/adjustment line)")))),
    ])


def load_flags(raw: dict[str, DataFrame], typed: dict[str, DataFrame], trips: DataFrame) -> DataFrame:
    """All load-time flags in ledger shape."""
    return reduce(DataFrame.unionByName, [
        flag_unparseable_trips(raw["trip_feed"]),
        flag_trip_id_collisions(typed["trip_feed"]).select(
            "org_id", F.lit(LEDGER_SOURCE["trip_feed"]).alias("source_table"), "source_pk", "issue_type", "severity"),
        flag_negative_distance(typed["rider_feed"]),
        flag_orphans(typed["rider_feed"], typed["alert_feed"], typed["bill_feed"], typed["rating_feed"], trips),
        flag_dirty_severity(raw["alert_feed"]),
        flag_bill_ranges(raw["bill_feed"]),
    ])


def replace_quality_flags(ledger: DataFrame, flags: DataFrame) -> DataFrame:
    """Ledger rows of other sources kept; the five raw feeds' rows replaced by ``flags``."""
    kept = ledger.filter(~F.col("source_table").isin(FEED_LEDGER_SOURCES)).select(*LEDGER_COLUMNS)
    return kept.unionByName(flags.select(*LEDGER_COLUMNS))


# ---------------------------------------------------------- runtime checks


def _in_window(trips: DataFrame, window: DataFrame) -> DataFrame:
    return _since(trips, window, "trip_date")


def flag_required_fields(trips: DataFrame, employees: DataFrame, drivers: DataFrame, window: DataFrame) -> DataFrame:
    """Completed windowed trips without arrival, employees without email, drivers without license."""
    no_arrival = (_in_window(trips, window)
                  .filter((F.col("status") == "completed") & F.col("actual_arrival").isNull())
                  .select("org_id", F.lit("trip").alias("source_table"), F.col("trip_id").cast("string").alias("source_pk"),
                          F.lit("medium").alias("severity")))
    no_email = (employees.filter(F.col("email").isNull())
                .select("org_id", F.lit("employee").alias("source_table"),
                        F.col("employee_id").cast("string").alias("source_pk"), F.lit("low").alias("severity")))
    # License numbers are not part of any feed, so every driver lacks one.
    no_license = drivers.select("org_id", F.lit("driver").alias("source_table"),
                                F.col("driver_id").cast("string").alias("source_pk"), F.lit("medium").alias("severity"))
    return (no_arrival.unionByName(no_email).unionByName(no_license)
            .withColumn("issue_type", F.lit("null_required_field")).select(*LEDGER_COLUMNS))


def flag_implausible_times(trips: DataFrame, window: DataFrame) -> DataFrame:
    """Windowed trips arriving more than a day from midnight of the trip date."""
    midnight = F.unix_micros(F.col("trip_date").cast("timestamp"))
    day = 86_400_000_000

    def off(c):
        return F.abs(F.unix_micros(c) - midnight) > day
    bad = _in_window(trips, window).filter(off("scheduled_arrival") | off("actual_arrival"))
    return bad.select("org_id", F.col("trip_id").cast("string").alias("source_pk"),
                      F.lit("malformed_timestamp").alias("issue_type"), F.lit("medium").alias("severity"))


def flag_duplicate_route_days(trips: DataFrame, window: DataFrame) -> DataFrame:
    """Route-days in the window with more than one completed trip."""
    done = _in_window(trips, window).filter((F.col("status") == "completed") & F.col("route_id").isNotNull())
    g = done.groupBy("org_id", "route_id", "trip_date").agg(
        F.count(F.lit(1)).alias("trip_count"), F.array_sort(F.collect_list("trip_id")).alias("ids"))
    return g.filter(F.col("trip_count") > 1).select(
        "org_id", "route_id", "trip_date", "trip_count",
        F.array_join(F.transform("ids", lambda x: x.cast("string")), ",").alias("source_pk"),
        F.lit("duplicate_row").alias("issue_type"), F.lit("low").alias("severity"))


def flag_passenger_range(trips: DataFrame, window: DataFrame) -> DataFrame:
    """Windowed trips with a passenger count below 0 or above 100."""
    bad = _in_window(trips, window).filter((F.col("passenger_count") < 0) | (F.col("passenger_count") > 100))
    return bad.select("org_id", F.col("trip_id").cast("string").alias("source_pk"), "passenger_count",
                      F.lit("out_of_range_value").alias("issue_type"), F.lit("low").alias("severity"))


def runtime_flags(trips: DataFrame, employees: DataFrame, drivers: DataFrame, window: DataFrame) -> DataFrame:
    """The four runtime checks in ledger shape."""
    trip_src = F.lit("trip").alias("source_table")
    return reduce(DataFrame.unionByName, [
        flag_required_fields(trips, employees, drivers, window),
        flag_implausible_times(trips, window).select("org_id", trip_src, "source_pk", "issue_type", "severity"),
        flag_duplicate_route_days(trips, window).select("org_id", trip_src, "source_pk", "issue_type", "severity"),
        flag_passenger_range(trips, window).select("org_id", trip_src, "source_pk", "issue_type", "severity"),
    ])


def quality_signal(flags: DataFrame) -> DataFrame:
    """At most one data-quality signal per tenant: total, counts by type and worst severity."""
    rank = F.array_position(F.array(*[F.lit(s) for s in FLAG_SEVERITIES]), F.col("severity"))
    per_type = flags.groupBy("org_id", "issue_type").agg(F.count(F.lit(1)).alias("n"), F.max(rank).alias("r"))
    per_org = per_type.groupBy("org_id").agg(
        F.sum("n").cast("bigint").alias("total_flags"),
        F.map_from_entries(F.collect_list(F.struct("issue_type", "n"))).alias("counts_by_type"),
        F.max("r").alias("r"))
    return per_org.select(
        "org_id", F.lit("data_quality_issue").alias("signal_type"), F.lit("data_quality").alias("entity_type"),
        "total_flags", "counts_by_type",
        F.element_at(F.array(*[F.lit(s) for s in FLAG_SEVERITIES]), F.col("r").cast("int")).alias("severity"))


def load_audit(table_counts: DataFrame, flags: DataFrame) -> DataFrame:
    """Row count per warehouse table plus flag count per (source feed, issue type)."""
    tables = table_counts.select(F.lit("table").alias("kind"), "name", F.lit(None).cast("string").alias("issue_type"),
                                 F.col("row_count").cast("bigint"))
    per_flag = flags.groupBy(F.col("source_table").alias("name"), "issue_type").agg(
        F.count(F.lit(1)).alias("row_count"))
    return tables.unionByName(per_flag.select(F.lit("flags").alias("kind"), "name", "issue_type", "row_count"))
