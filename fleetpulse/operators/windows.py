"""Time anchors, analysis windows and small per-tenant lookups.

"Now" for a tenant is the latest date that still has a dense day of data
(a sparse tail must not define it).  Windows are one row per tenant and are
joined to the facts; they never hold fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DETECTOR_LOOKBACK_DAYS = 7


def dense_anchor(df: DataFrame, date_col: str, min_rows: int = 20, key: str = "org_id") -> DataFrame:
    """Per tenant, the latest date with at least ``min_rows`` rows, else the latest date."""
    daily = (df.filter(F.col(date_col).isNotNull())
             .groupBy(key, F.col(date_col).alias("_d")).agg(F.count(F.lit(1)).alias("_n")))
    return daily.groupBy(key).agg(
        F.coalesce(F.max(F.when(F.col("_n") >= min_rows, F.col("_d"))), F.max("_d")).cast("date").alias("anchor"))


def _date_lit(value) -> Column:
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def kpi_window(anchors: DataFrame, days: int, since=None, until=None) -> DataFrame:
    """Per tenant: current window (since, until] and the equal-length previous one.

    ``until`` defaults to the anchor, ``since`` to ``until - days``; explicit
    bounds win.  ``prev_since`` = ``since - (until - since)``.
    """
    until_c = F.coalesce(_date_lit(until), F.col("anchor"))
    out = anchors.select("org_id", "anchor", until_c.alias("kpi_until"))
    since_c = F.coalesce(_date_lit(since), F.date_sub(F.col("kpi_until"), days))
    out = out.withColumn("kpi_since", since_c)
    return out.withColumn("prev_since", F.date_sub(F.col("kpi_since"),
                                                   F.datediff(F.col("kpi_until"), F.col("kpi_since"))))


def analysis_windows(trips: DataFrame, days: int = 7, since=None, until=None, min_rows: int = 20) -> DataFrame:
    """Per tenant: trip anchor, detector start and the KPI windows."""
    anchors = dense_anchor(trips, "trip_date", min_rows)
    win = kpi_window(anchors, days, since, until)
    start_date = F.date_sub(F.col("anchor"), DETECTOR_LOOKBACK_DAYS)
    detector_start = F.timestamp_add("MICROSECOND", F.lit(86_400_000_000 - 1), start_date.cast("timestamp"))
    return win.select("org_id", "anchor", detector_start.alias("detector_start"),
                      "kpi_since", "kpi_until", "prev_since")


def detector_window(trips: DataFrame, min_rows: int = 20) -> DataFrame:
    """Per tenant: ``start_date`` = anchor - 7 days and ``start_ts`` at its last microsecond."""
    anchors = dense_anchor(trips, "trip_date", min_rows)
    start_date = F.date_sub(F.col("anchor"), DETECTOR_LOOKBACK_DAYS)
    return anchors.select(
        "org_id", "anchor", start_date.alias("start_date"),
        F.timestamp_add("MICROSECOND", F.lit(86_400_000_000 - 1), start_date.cast("timestamp")).alias("start_ts"))


def tag_period(df: DataFrame, date_col: str, windows: DataFrame) -> DataFrame:
    """Join the per-tenant KPI window and tag each row 'current', 'previous' or drop it.

    The earliest previous-window start and the latest window end over all
    tenants are applied first as literals, so the scan skips data outside
    every tenant's windows.
    """
    lo, hi = windows.agg(F.min("prev_since"), F.max("kpi_until")).first()
    if lo is not None:
        df = df.filter((F.col(date_col) > F.lit(lo)) & (F.col(date_col) <= F.lit(hi)))
    joined = df.join(windows.select("org_id", "kpi_since", "kpi_until", "prev_since"), "org_id")
    d = F.col(date_col)
    period = (F.when((d > F.col("kpi_since")) & (d <= F.col("kpi_until")), "current")
              .when((d > F.col("prev_since")) & (d <= F.col("kpi_since")), "previous"))
    return joined.withColumn("period", period).filter(F.col("period").isNotNull())


def latest_benchmark(targets: DataFrame) -> DataFrame:
    """Per (tenant, metric), the row with the greatest effective date (ties: greater id)."""
    from fleetpulse.functions.frames import pick_first
    return pick_first(targets, ["org_id", "metric_name"],
                      [-F.unix_date("effective_from"), -F.col("id")],
                      ["target_value", "threshold_value", "effective_from"])


def data_coverage(trips: DataFrame, min_rows: int = 20) -> DataFrame:
    """Per tenant: first and last trip date, trip count and dense end date."""
    daily = (trips.filter(F.col("trip_date").isNotNull())
             .groupBy("org_id", "trip_date").agg(F.count(F.lit(1)).alias("n")))
    return daily.groupBy("org_id").agg(
        F.min("trip_date").alias("first_date"), F.max("trip_date").alias("last_date"),
        F.sum("n").cast("bigint").alias("trip_count"),
        F.coalesce(F.max(F.when(F.col("n") >= min_rows, F.col("trip_date"))), F.max("trip_date")).alias("dense_end"))


SCOPE_LIMIT = 50


def scope_options(vendors: DataFrame, routes: DataFrame, teams: DataFrame, limit: int = SCOPE_LIMIT) -> DataFrame:
    """Per tenant and persona, the first ``limit`` sorted values a user may scope alerts to.

    Transport managers scope by vendor (homed in the tenant) and route,
    line managers by team, transport heads by vendor and vendor region.
    """
    from pyspark.sql import Window
    vendor_vals = vendors.select("org_id", F.col("name").alias("value"))
    values = (
        vendor_vals.select("org_id", F.lit("transport_manager").alias("persona"), F.lit("vendor").alias("kind"), "value")
        .unionByName(routes.select("org_id", F.lit("transport_manager").alias("persona"), F.lit("route").alias("kind"),
                                   F.col("route_code").alias("value")))
        .unionByName(teams.select("org_id", F.lit("line_manager").alias("persona"), F.lit("team").alias("kind"),
                                  F.col("team_id").cast("string").alias("value")))
        .unionByName(vendor_vals.select("org_id", F.lit("transport_head").alias("persona"), F.lit("vendor").alias("kind"),
                                        "value"))
        .filter(F.col("value").isNotNull()).distinct())
    w = Window.partitionBy("org_id", "persona", "kind").orderBy("value")
    return values.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
