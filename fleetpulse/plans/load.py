"""Full warehouse load from the five raw CSV feeds.

Reads every feed with a fixed all-text schema (a missing file fails the
load), builds the twelve warehouse tables, the benchmark defaults and the
quality ledger, writes them as a full refresh under ``out_root`` and returns
the load audit.  Loading the same files twice gives identical tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import quality as Q
from fleetpulse.operators import warehouse as W
from fleetpulse.plans.ledger import QualityLedger
from fleetpulse.plans.warehouse import Warehouse
from fleetpulse.sources import feeds as S

TENANT_TABLES = ["trip", "commute", "attendance", "incident", "cost", "emission", "feedback"]


def table_counts(wh: Warehouse) -> DataFrame:
    """Row count of each of the twelve warehouse tables."""
    from functools import reduce
    tables = {"vendor": wh.vendor, "route": wh.route, "driver": wh.driver, "team": wh.team,
              "employee": wh.team_members, "trip": wh.trip, "commute": wh.commute, "attendance": wh.attendance,
              "incident": wh.incident, "cost": wh.cost, "emission": wh.emission, "feedback": wh.feedback}
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("name"), "row_count")
             for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def load_warehouse(spark: SparkSession, feed_paths: Mapping[str, object], targets: DataFrame, out_root: str,
                   as_of: Column | None = None, ledger_root: str | None = None) -> DataFrame:
    """Load the feeds into ``out_root/<table>`` and return the audit (kind, name, issue_type, row_count)."""
    raw = S.read_raw_feeds(spark, feed_paths)
    wh = Warehouse(spark, dict(raw), as_of)
    wh.materialize(out_root)
    typed = {"trip_feed": wh.typed_trips, "rider_feed": wh.typed_riders, "bill_feed": wh.typed_bills,
             "alert_feed": wh.typed_alerts, "rating_feed": wh.typed_ratings}
    flags = Q.load_flags(raw, typed, wh.trip)
    QualityLedger(spark, ledger_root or f"{out_root}/quality_ledger").replace_feed_flags(flags)
    W.default_targets(wh.trip, targets, as_of if as_of is not None else F.current_date()) \
        .write.mode("errorifexists").parquet(f"{out_root}/benchmark")
    return Q.load_audit(table_counts(wh), flags)
