"""Ad-hoc questions over the entity tables and the standard per-tenant totals."""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.frames import exact_mean_minutes
from fleetpulse.operators import detectors as D

ROW_LIMIT = 200

_COMMENTS = re.compile(r"--[^\n]*|/\*.*?\*/", re.S)
_WRITE_WORDS = re.compile(r"\b(insert|update|delete|merge|drop|create|alter|truncate|refresh|cache|uncache|"
                          r"set|reset|add|load|msck|grant|revoke|use|analyze|reflect|java_method)\b", re.I)


def check_read_only(sql: str) -> str:
    """Accept one plain SELECT (or WITH ... SELECT); reject anything that could write.

    This is a guard against accidents, not a security boundary: Spark's
    parser still decides what the statement means.
    """
    body = _COMMENTS.sub(" ", sql).strip().rstrip(";").strip()
    if ";" in body:
        raise ValueError("only one statement is allowed")
    if not re.match(r"(?is)^(select|with)\b", body):
        raise ValueError("only SELECT queries are allowed")
    if _WRITE_WORDS.search(re.sub(r"'[^']*'", "''", body)):
        raise ValueError("statement contains a write or session command")
    return body


def adhoc_query(spark: SparkSession, tables: dict[str, DataFrame], sql: str, org_id: str | None = None,
                row_limit: int = ROW_LIMIT) -> DataFrame:
    """Run one caller-written read-only SELECT over the tenant's entity tables, at most ``row_limit`` rows.

    Every question has a session of its own, whose only temporary views are the
    given tables under their own names, filtered to ``org_id`` when given
    (tables without a tenant column are exposed whole).  It can't name files,
    and the caller's views stay as they are.
    """
    body = check_read_only(sql)
    child = spark.newSession()
    child.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    child.conf.set("spark.sql.runSQLOnFiles", "false")
    for name, df in tables.items():
        view = df.filter(F.col("org_id") == org_id) if org_id is not None and "org_id" in df.columns else df
        # Sessions share global views only; this one is gone before the question is read.
        passed = f"question_{uuid.uuid4().hex}"
        view.createGlobalTempView(passed)
        child.table(f"global_temp.{passed}").createTempView(name)
        child.catalog.dropGlobalTempView(passed)
    return child.sql(body).limit(row_limit)


def entity_totals(trips, costs, emissions, feedback, incidents, vendors, legs, attendance, routes, employees,
                  drivers, teams) -> DataFrame:
    """The twelve standard per-tenant totals, one row per (tenant, metric)."""
    def agg(df, metric, expr):
        return df.groupBy("org_id").agg(expr.cast("double").alias("value")).withColumn("metric", F.lit(metric))
    parts = [
        agg(D.timed_trips(trips), "avg_delay_minutes", exact_mean_minutes("scheduled_arrival", "actual_arrival")),
        agg(costs, "total_cost", F.sum("amount")),
        agg(emissions, "total_co2_kg", F.sum("co2_grams") / 1000),
        agg(feedback, "avg_driver_rating", F.avg("driver_rating")),
        agg(incidents, "incidents", F.count(F.lit(1))),
        agg(vendors, "vendors", F.count(F.lit(1))),
        agg(legs, "no_shows", F.count_if(F.col("is_no_show") == F.lit(True))),
        agg(attendance, "late_marks", F.count_if(F.col("status") == "late")),
        agg(routes, "routes", F.count(F.lit(1))),
        agg(employees, "employees", F.count(F.lit(1))),
        agg(drivers, "drivers", F.count(F.lit(1))),
        agg(teams, "teams", F.count(F.lit(1))),
    ]
    metrics = ["avg_delay_minutes", "total_cost", "total_co2_kg", "avg_driver_rating", "incidents", "vendors",
               "no_shows", "late_marks", "routes", "employees", "drivers", "teams"]
    means = ["avg_delay_minutes", "avg_driver_rating"]
    values = reduce(DataFrame.unionByName, parts)
    orgs = reduce(DataFrame.unionByName, [p.select("org_id") for p in parts]).filter(F.col("org_id").isNotNull()).distinct()
    grid = orgs.select("org_id", F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
    out = grid.join(values, ["org_id", "metric"], "left")
    return out.select("org_id", "metric", F.when(F.col("metric").isin(means), F.col("value"))
                      .otherwise(F.coalesce("value", F.lit(0.0))).alias("value"))


def unescorted_ride_count(trips: DataFrame, legs: DataFrame, employees: DataFrame) -> DataFrame:
    """Per tenant, distinct unescorted trips that carried at least one female rider (any hour)."""
    female_legs = legs.select("employee_id", "trip_id").join(
        employees.filter(F.col("gender") == "FEMALE").select("employee_id"), "employee_id", "left_semi")
    bad = (trips.filter(F.col("actual_escort") == F.lit(False)).select("org_id", "trip_id")
           .join(female_legs.select("trip_id"), "trip_id", "left_semi"))
    counts = bad.groupBy("org_id").agg(F.count(F.lit(1)).alias("trips"))
    return (trips.select("org_id").distinct().join(counts, "org_id", "left")
            .select("org_id", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


def incidents_by_vendor(incidents: DataFrame, routes: DataFrame, vendors: DataFrame, limit: int = 10) -> DataFrame:
    """Top vendors by incident count, attributing incidents through the route's modal vendor."""
    j = (incidents.select("org_id", "route_id").join(routes.select("route_id", "vendor_id"), "route_id")
         .join(vendors.select("vendor_id", F.col("name").alias("vendor")), "vendor_id"))
    g = j.groupBy("org_id", "vendor").agg(F.count(F.lit(1)).alias("incidents"))
    w = Window.partitionBy("org_id").orderBy(F.desc("incidents"), F.asc("vendor"))
    return g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit).withColumn(
        "rank", F.col("rank").cast("int"))
