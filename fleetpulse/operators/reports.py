"""Management reports: the monthly scorecard, how full vehicles run, and the move to electric vehicles.

Facts are aggregated per tenant and month (or route) before they meet, so the
joins and rankings only see those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators import detectors as D
from fleetpulse.operators.kpis import NIGHT_END, NIGHT_START

MONTH_KEY = ["org_id", "month"]
# Carbon per km, in grams, that an electric vehicle saves against the fleet it replaces.
OFFSET_GRAMS_PER_KM = 82


def _by_month(facts: DataFrame, date_col: str, *measures: Column) -> DataFrame:
    return facts.groupBy("org_id", F.trunc(date_col, "month").alias("month")).agg(*measures)


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(F.count_if(part) * F.lit(100.0), F.count_if(whole).cast("double"))


def monthly_scorecard(trips: DataFrame, legs: DataFrame, employees: DataFrame, costs: DataFrame, emissions: DataFrame,
                      incidents: DataFrame, feedback: DataFrame, threshold: DataFrame) -> DataFrame:
    """Per tenant and month with trips: punctuality and its change, spend, carbon, incidents, escorts and ratings.

    The change is in points against the calendar month before and NULL if that
    has no punctuality.  Sums and counts are 0 without data, shares and means NULL.
    """
    timed = ((F.col("status") == "completed") & F.col("scheduled_arrival").isNotNull()
             & F.col("actual_arrival").isNotNull())
    out = _by_month(trips.join(threshold, "org_id", "left"), "trip_date", F.count("*").alias("trips"),
                    _share(timed & (F.col("delay") <= F.col("threshold")), timed).alias("ontime_pct"))
    before = Window.partitionBy("org_id").orderBy("month")
    adjacent = F.lag("month").over(before) == F.add_months("month", -1)
    out = out.withColumn("ontime_change", F.when(adjacent, F.col("ontime_pct") - F.lag("ontime_pct").over(before)))
    night = D.female_night_legs(trips, legs, employees, F.lit(NIGHT_START), F.lit(NIGHT_END))
    for part in [
        _by_month(costs, "cost_date", F.sum("amount").cast("double").alias("spend")),
        _by_month(emissions, "log_date", (F.sum("co2_grams").cast("double") / 1000).alias("co2_kg")),
        _by_month(incidents, "occurred_at", F.count("*").alias("incidents")),
        _by_month(night, "trip_date", _share(F.col("actual_escort"), F.lit(True)).alias("escort_pct")),
        _by_month(feedback, "trip_date", F.avg("driver_rating").alias("driver_rating")),
    ]:
        out = out.join(part, MONTH_KEY, "left")
    return out.fillna(0, ["spend", "co2_kg", "incidents"]).select(
        *MONTH_KEY, "trips", "ontime_pct", "ontime_change", "spend", "co2_kg", "incidents", "escort_pct", "driver_rating")


def seat_utilization(trips: DataFrame, legs: DataFrame, costs: DataFrame) -> DataFrame:
    """Per route and month: seats, riders and no-shows of completed trips, and what the no-shows' seats cost.

    An employee counts once per trip: as a rider if any leg was completed,
    else as a no-show if any leg says so.
    """
    people = legs.where("trip_id is not null").groupBy("trip_id", "employee_id").agg(
        F.max(F.col("status") == "completed").alias("rode"), F.max("is_no_show").alias("missed"))
    people = people.groupBy("trip_id").agg(
        F.count_if("rode").alias("riders"), F.count_if(~F.col("rode") & F.col("missed")).alias("no_shows"))
    billed = costs.where("trip_id is not null").groupBy("trip_id").agg(F.sum("amount").cast("double").alias("billed"))
    runs = (trips.where("status = 'completed' and cab_capacity > 0").join(people, "trip_id", "left")
            .join(billed, "trip_id", "left").fillna(0, ["riders", "no_shows", "billed"]))
    return runs.groupBy("org_id", "route_id", F.trunc("trip_date", "month").alias("month")).agg(
        F.count("*").alias("trips"), F.sum("cab_capacity").alias("seats"), F.sum("riders").alias("riders"),
        F.sum("no_shows").alias("no_shows"), (100.0 * F.sum("riders") / F.sum("cab_capacity")).alias("occupancy_pct"),
        F.sum(F.col("no_shows") * F.col("billed") / F.col("cab_capacity")).alias("wasted_cost"))


def ev_transition(emissions: DataFrame) -> DataFrame:
    """A tenant's routes ranked by the carbon that electric vehicles would still save, with their electric share."""
    electric = F.col("vehicle_type") == "EV"
    km = emissions.groupBy("org_id", "route_id").agg(
        F.sum("distance_km").cast("double").alias("total_km"),
        F.coalesce(F.sum(F.when(electric, F.col("distance_km"))), F.lit(0)).cast("double").alias("ev_km"),
        F.coalesce(F.sum(F.when(~electric, F.col("co2_grams"))), F.lit(0)).cast("double").alias("avoidable"))
    order = Window.partitionBy("org_id").orderBy(F.desc("avoidable"), "route_id")
    return km.select("org_id", "route_id", "total_km", "ev_km",
                     F.try_divide(100.0 * F.col("ev_km"), F.col("total_km")).alias("ev_share_pct"),
                     (F.col("ev_km") * OFFSET_GRAMS_PER_KM / 1000).alias("offset_kg"),
                     (F.col("avoidable") / 1000).alias("avoidable_kg"), F.row_number().over(order).alias("priority"))
