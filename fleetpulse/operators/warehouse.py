"""Typing, dimensions and facts: the raw feeds become a typed star schema.

Every function here is a lazy transformation.  Shuffles happen only at the
dimension aggregates, the trip de-duplication and the fact-to-trip joins.
Trip ids are matched on the id alone across tenants, as the feeds do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import parse as P
from fleetpulse.functions.frames import join_keys, minutes_between, modal, number_rows, pick_first

# ---------------------------------------------------------------- typing


def typed_trips(raw: DataFrame) -> DataFrame:
    """Every trip export row typed; bad values become NULL and no row is dropped."""
    return raw.select(
        F.col("business_unit").alias("org_id"),
        P.text("office").alias("office"),
        P.text("product_type").alias("product_type"),
        F.col("trip_id").alias("trip_id_raw"),
        P.integer("trip_id").alias("trip_id"),
        P.long_date("trip_date").alias("trip_date"),
        P.text("shift_type").alias("shift_type"),
        P.text("trip_direction").alias("trip_direction"),
        P.text("vendor_id").alias("vendor_name"),
        P.text("planned_cab_registration").alias("planned_plate"),
        P.text("actual_cab_registration").alias("plate"),
        P.integer("actual_cab_capacity", "int").alias("cab_capacity"),
        P.epoch("planned_start_epoch").alias("scheduled_departure"),
        P.epoch("planned_end_epoch").alias("scheduled_arrival"),
        P.epoch("actual_start_epoch").alias("actual_departure"),
        P.epoch("actual_end_epoch").alias("actual_arrival"),
        P.decimal("planned_km", 10, 3).alias("planned_km"),
        P.decimal("traveled_km", 10, 3).alias("traveled_km"),
        P.decimal("delay_minutes", 10, 2).alias("delay_minutes"),
        P.blank_to_null("delay_reason").alias("delay_reason"),
        P.text("route_source").alias("route_source"),
        P.text("actual_cab_fuel_type").alias("fuel_type"),
        P.boolean("actual_escort").alias("actual_escort"),
        P.boolean("is_driver_nc").alias("is_driver_nc"),
        P.boolean("is_cab_nc").alias("is_cab_nc"),
        P.text("trip_nodal").alias("trip_nodal"),
        P.integer("plannedemployee_cnt", "int").alias("planned_passengers"),
        P.integer("actualemployee_cnt", "int").alias("passenger_count"),
        P.integer("noshow_cnt", "int").alias("noshow_cnt"),
        P.text("source_month").alias("source_month"),
    )


TYPED_TRIP_COLUMNS = [
    "org_id", "office", "product_type", "trip_id", "trip_date", "trip_direction", "vendor_name",
    "scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival", "planned_km",
    "traveled_km", "delay_minutes", "actual_escort", "is_driver_nc", "is_cab_nc", "passenger_count",
    "source_month",
]


def type_trip_feed(raw: DataFrame) -> DataFrame:
    """The published typed trip feed (one row per export row)."""
    return typed_trips(raw).select(*TYPED_TRIP_COLUMNS)


def typed_riders(raw: DataFrame) -> DataFrame:
    """Every rider-leg export row typed; ISO dates, epochs, km and booleans."""
    return raw.select(
        F.col("business_unit").alias("org_id"),
        P.text("office").alias("office"),
        P.text("product_type").alias("product_type"),
        P.iso_date("trip_date").alias("trip_date"),
        P.text("shift_type").alias("shift_type"),
        F.col("trip_id").alias("trip_id_raw"),
        P.integer("trip_id").alias("trip_id"),
        F.col("stwid").alias("stwid_raw"),
        P.integer("stwid").alias("stwid"),
        P.epoch("planned_pickup_epoch").alias("planned_pickup"),
        P.epoch("planned_drop_epoch").alias("planned_drop"),
        P.epoch("actual_pickup_epoch").alias("actual_pickup"),
        P.epoch("actual_drop_epoch").alias("actual_drop"),
        P.decimal("planned_km", 10, 3).alias("planned_km"),
        P.decimal("traveled_km", 10, 3).alias("traveled_km"),
        P.text("signintype").alias("signintype"),
        P.text("gender").alias("gender"),
        P.text("emp_role").alias("emp_role"),
        P.text("boarding_status").alias("boarding_status"),
        P.text("not_boarding_reason").alias("not_boarding_reason"),
        P.boolean("is_no_show").alias("is_no_show"),
    )


TYPED_RIDER_COLUMNS = [
    "org_id", "office", "product_type", "trip_date", "trip_id", "stwid", "planned_pickup", "planned_drop",
    "actual_pickup", "actual_drop", "planned_km", "traveled_km", "signintype", "gender", "emp_role",
    "boarding_status", "is_no_show",
]


def type_rider_feed(raw: DataFrame) -> DataFrame:
    """The published typed rider feed (one row per export row)."""
    return typed_riders(raw).select(*TYPED_RIDER_COLUMNS)


def typed_bills(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("business_unit").alias("org_id"),
        P.text("office").alias("office"),
        P.text("vendor").alias("vendor_name"),
        P.long_time("cycle_start").alias("cycle_start"),
        P.long_time("cycle_end").alias("cycle_end"),
        P.integer("trip_id").alias("trip_id"),
        P.blank_to_null("contract").alias("contract"),
        P.blank_to_null("slab_name").alias("slab_name"),
        P.decimal("total_trip_km", 10, 3).alias("distance_km"),
        P.decimal("trip_cost", 12, 2).alias("amount"),
    )


def typed_alerts(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("business_unit").alias("org_id"),
        P.integer("trip_id").alias("trip_id"),
        P.integer("stwid").alias("stwid"),
        F.col("event_id").alias("incident_id"),
        F.col("event_type").alias("incident_type"),
        P.long_time("start_time").alias("occurred_at"),
        P.long_time("acknowledge_time").alias("acknowledge_time"),
        F.col("state_text").alias("state_text"),
        F.col("severity").alias("severity_raw"),
        F.col("source").alias("source"),
    )


def typed_ratings(raw: DataFrame) -> DataFrame:
    def rating(c):
        return P.integer(c, "smallint").alias(c)
    return raw.select(
        F.col("business_unit").alias("org_id"),
        P.integer("trip_id").alias("trip_id"),
        P.text("trip_type").alias("trip_type"),
        P.long_time("trip_date").alias("trip_date"),
        P.integer("stwid").alias("stwid"),
        rating("route_rating"), rating("driver_rating"), rating("cab_rating"),
        rating("safety_rating"), rating("marshal_rating"),
        P.long_time("creation_time").alias("creation_time"),
    )


# ------------------------------------------------------------ dimensions


def vendor_dim(trips: DataFrame, bills: DataFrame) -> DataFrame:
    """One vendor per normalised name; the most frequent (spelling, tenant) pair names it.

    ``trips`` and ``bills`` are the typed feeds (trimmed ``vendor_name``).
    """
    names = (trips.select("vendor_name", "org_id")
             .unionByName(bills.select("vendor_name", "org_id"))
             .filter(F.col("vendor_name").isNotNull())
             .withColumn("norm_name", F.lower("vendor_name")))
    counts = names.groupBy("norm_name", "vendor_name", "org_id").agg(F.count(F.lit(1)).alias("n"))
    best = pick_first(counts, ["norm_name"], [-F.col("n"), F.col("vendor_name"), F.col("org_id")],
                      ["vendor_name", "org_id"])
    best = best.withColumnRenamed("vendor_name", "name")
    return number_rows(best, [F.col("norm_name")], "vendor_id").select("vendor_id", "norm_name", "name", "org_id")


def _shift_band(shift: Column) -> Column:
    hour = F.split_part(shift, F.lit(":"), F.lit(1)).try_cast("int")
    return (F.when(hour.between(5, 11), "morning").when(hour.between(12, 16), "afternoon")
            .when(hour.between(17, 20), "evening").otherwise("night"))


# Day parts by shift start hour; ties between equally common parts go in this order.
SHIFT_BANDS = ["morning", "afternoon", "evening", "night"]


def _band_order(band: Column) -> Column:
    return F.array_position(F.array(*[F.lit(b) for b in SHIFT_BANDS]), band)


def route_dim(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """One route per (tenant, office, product): code, mean planned km, modal vendor and shift band."""
    keys = ["org_id", "office", "product_type"]
    base = trips.select(*keys, "planned_km", F.lower("vendor_name").alias("norm_name"),
                        _shift_band(F.col("shift_type")).alias("band"))
    stats = base.groupBy(*keys).agg(F.round(F.avg("planned_km"), 3).try_cast("decimal(8,3)").alias("scheduled_distance_km"))
    top_vendor = modal(base, keys, "norm_name", "norm_name")
    top_band = modal(base, keys, "band", "shift_band", tie=_band_order(F.col("band")))
    joined = join_keys(join_keys(stats, top_vendor, keys, "left"), top_band, keys, "left")
    joined = (joined.join(vendors.select("norm_name", "vendor_id"), "norm_name", "left")
              .withColumn("route_code", F.lower(F.regexp_replace(
                  F.concat(F.col("org_id"), F.lit("-"), F.col("office"), F.lit("-"), F.col("product_type")),
                  "[^a-zA-Z0-9]+", "-"))))
    numbered = number_rows(joined, [F.col("org_id").asc_nulls_last(), F.col("office").asc_nulls_last(),
                                    F.col("product_type").asc_nulls_last()], "route_id")
    return numbered.select("route_id", *keys, "route_code", "scheduled_distance_km", "vendor_id", "shift_band")


def driver_dim(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """One driver per (vendor, plate), homed in its busiest tenant; suspended above 50% flagged trips."""
    base = (trips.filter(F.col("plate").isNotNull())
            .join(vendors.select("norm_name", "vendor_id"), F.lower(trips["vendor_name"]) == F.col("norm_name"))
            .select("vendor_id", "org_id", "plate", "fuel_type",
                    (F.coalesce(F.col("is_driver_nc"), F.lit(False)) | F.coalesce(F.col("is_cab_nc"), F.lit(False)))
                    .alias("flagged")))
    keys = ["vendor_id", "org_id", "plate"]
    groups = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("trip_count"),
                                     F.count_if("flagged").alias("flagged_count"))
    home = pick_first(groups, ["vendor_id", "plate"], [-F.col("trip_count"), F.col("org_id")],
                      ["org_id", "trip_count", "flagged_count"])
    fuel = modal(base, keys, "fuel_type", "fuel_mode")
    out = (home.join(fuel, keys, "left")
           .withColumn("status", F.when(F.col("flagged_count") * 2 > F.col("trip_count"), "suspended")
                       .otherwise("active")))
    out = number_rows(out, [F.col("vendor_id"), F.col("plate")], "driver_id")
    return out.select("driver_id", "vendor_id", "plate", "org_id", "fuel_mode", "trip_count", "status")


def employee_dim(riders: DataFrame) -> DataFrame:
    """One employee per rider id; tenant, office, gender and role are each the modal value.

    The four modes share one pass: (rider, attribute, value) counts, then the
    best value per (rider, attribute), then a pivot back to columns.
    """
    base = riders.filter(F.col("stwid").isNotNull() & (F.col("stwid") != 0))
    attrs = F.array(
        F.struct(F.lit("org_id").alias("k"), F.col("org_id").alias("v")),
        F.struct(F.lit("office").alias("k"), F.col("office").alias("v")),
        F.struct(F.lit("gender").alias("k"), F.col("gender").alias("v")),
        F.struct(F.lit("emp_role").alias("k"), F.col("emp_role").alias("v")),
    )
    long = (base.select(F.col("stwid").alias("employee_id"), F.inline(attrs))
            .filter(F.col("v").isNotNull() | F.col("k").isin("org_id", "office")))
    best = modal(long, ["employee_id", "k"], "v", "v", keep_null=True)
    wide = best.groupBy("employee_id").agg(*[F.max(F.when(F.col("k") == k, F.col("v"))).alias(k)
                                              for k in ["org_id", "office", "gender", "emp_role"]])
    return wide.select(
        "employee_id", "org_id", "office", "gender", "emp_role",
        F.concat(F.lit("rider-"), F.col("employee_id").cast("string"), F.lit("@placeholder.invalid")).alias("email"),
        F.lit(False).alias("is_synthetic_manager"),
    )


TEAM_SIZE = 20


def team_hierarchy(employees: DataFrame) -> DataFrame:
    """Teams of up to 20 per (tenant, office) by rider id, plus one synthetic manager per team."""
    order = [F.col("org_id").asc_nulls_last(), F.col("office").asc_nulls_last(), F.col("employee_id")]
    numbered = number_rows(employees.select("employee_id", "org_id", "office"), order, "_g")
    starts = numbered.groupBy("org_id", "office").agg(F.min("_g").alias("_start"))
    ranked = (join_keys(numbered, starts, ["org_id", "office"])
              .select("employee_id", "org_id", "office",
                      (F.floor((F.col("_g") - F.col("_start")) / TEAM_SIZE) + 1).cast("bigint").alias("team_no")))
    teams = number_rows(ranked.select("org_id", "office", "team_no").distinct(),
                        [F.col("org_id").asc_nulls_last(), F.col("office").asc_nulls_last(), F.col("team_no")],
                        "team_id")
    members = (join_keys(ranked, teams, ["org_id", "office", "team_no"])
               .select("employee_id", "org_id", "office", "team_id",
                       (-F.col("team_id")).alias("line_manager_id"), F.lit(False).alias("is_synthetic_manager")))
    managers = teams.select((-F.col("team_id")).alias("employee_id"), "org_id", "office", "team_id",
                            F.lit(None).cast("bigint").alias("line_manager_id"),
                            F.lit(True).alias("is_synthetic_manager"))
    return members.unionByName(managers)


# ----------------------------------------------------------------- facts


def trip_fact(trips: DataFrame, routes: DataFrame, vendors: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per trip id: the latest-arriving export row, with status and dimension keys.

    Rows without a parseable id or date are dropped.  Among rows sharing an
    id (across tenants), the latest ``actual_arrival`` wins (NULLs last), then
    the smallest ``source_month`` text.
    """
    valid = trips.filter(F.col("trip_id").isNotNull() & F.col("trip_date").isNotNull())
    payload = [c for c in valid.columns if c not in ("trip_id", "trip_id_raw")]
    kept = pick_first(valid, ["trip_id"],
                      [F.col("actual_arrival").isNull(), -F.unix_micros("actual_arrival"), F.col("source_month")],
                      payload)
    keys = ["org_id", "office", "product_type"]
    kept = join_keys(kept, routes.select(*keys, "route_id"), keys, "left")
    kept = kept.join(vendors.select(F.col("norm_name").alias("_norm"), "vendor_id"),
                     F.lower(kept["vendor_name"]) == F.col("_norm"), "left").drop("_norm")
    kept = kept.join(drivers.select("vendor_id", "plate", "driver_id"), ["vendor_id", "plate"], "left")
    status = (F.when(F.col("actual_departure").isNotNull() & F.col("actual_arrival").isNotNull(), "completed")
              .when(F.col("actual_departure").isNull() & F.col("actual_arrival").isNull(), "cancelled")
              .otherwise("in_progress"))
    return kept.select(
        "trip_id", "org_id", "office", "product_type", "route_id", "vendor_id", "driver_id", "trip_date",
        "trip_direction", status.alias("status"),
        F.coalesce(F.col("passenger_count"), F.lit(0)).alias("passenger_count"),
        "actual_escort", "delay_minutes", "scheduled_departure", "scheduled_arrival", "actual_departure",
        "actual_arrival", "planned_km", "traveled_km", "delay_reason", "fuel_type", "is_driver_nc",
        "is_cab_nc", "shift_type", "plate", "cab_capacity", "vendor_name", "source_month",
        minutes_between("scheduled_arrival", "actual_arrival").alias("delay"),
    )


TRIP_FACT_COLUMNS = [
    "trip_id", "org_id", "route_id", "vendor_id", "driver_id", "trip_date", "trip_direction", "status",
    "passenger_count", "actual_escort", "delay_minutes", "actual_departure", "actual_arrival",
    "scheduled_arrival", "source_month",
]


def commute_fact(riders: DataFrame, trips: DataFrame) -> DataFrame:
    """Rider legs: placeholders and bad dates dropped, mode and status mapped, orphan trips kept.

    ``trip_day`` is the date of the leg's trip, which may differ from the
    rider's own; queries over a period of trips read only the legs of that period.
    """
    legs = riders.filter(F.col("stwid").isNotNull() & (F.col("stwid") != 0) & F.col("trip_date").isNotNull())
    legs = legs.join(trips.select("trip_id", "route_id", F.col("trip_date").alias("trip_day")), "trip_id", "left")
    return legs.select(
        F.col("stwid").alias("employee_id"), "trip_id", "route_id", "org_id",
        F.col("trip_date").alias("log_date"),
        F.when(F.col("product_type") == "BUS", "shuttle").otherwise("cab").alias("mode"),
        F.when(F.col("boarding_status") == "Boarded", "completed").otherwise("missed").alias("status"),
        "signintype",
        F.col("actual_pickup").alias("boarding_time"), F.col("actual_drop").alias("alighting_time"),
        F.when(F.col("planned_km") >= 0, F.col("planned_km")).alias("planned_km"),
        F.when(F.col("traveled_km") >= 0, F.col("traveled_km")).alias("traveled_km"),
        "is_no_show", "planned_pickup", "trip_day",
    )


COMMUTE_FACT_COLUMNS = [
    "employee_id", "trip_id", "route_id", "org_id", "log_date", "mode", "status", "signintype",
    "boarding_time", "alighting_time", "planned_km", "traveled_km", "is_no_show",
]


def attendance_fact(legs: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per (employee, day) from the earliest-boarded LOGIN leg: present, late or absent."""
    login = legs.join(trips.filter(F.col("trip_direction") == "LOGIN").select("trip_id"), "trip_id")
    first = pick_first(login, ["employee_id", "log_date"],
                       [F.col("boarding_time").isNull(), F.col("boarding_time"), F.col("trip_id")],
                       ["org_id", "boarding_time", "planned_pickup", "status"])
    late_micros = F.unix_micros("boarding_time") - F.unix_micros("planned_pickup")
    status = (F.when(F.col("status") != "completed", "absent")
              .when(late_micros > 600_000_000, "late").otherwise("present"))
    minutes = F.greatest(F.lit(0), F.round(late_micros / F.lit(60_000_000.0), 0)).cast("int")
    return first.select(
        "employee_id", F.col("log_date").alias("work_date"), "org_id",
        F.col("boarding_time").alias("clock_in_time"), status.alias("status"),
        F.when((F.col("status") == "completed") & late_micros.isNotNull(), minutes).otherwise(0).alias("late_minutes"),
    )


_SEVERITY_MAP = {"Sev-1": "critical", "Sev-2": "high", "Sev-3": "medium"}


def incident_fact(alerts: DataFrame, trips: DataFrame) -> DataFrame:
    """Safety alerts as incidents: mapped severity and status, linked to the trip's route and driver."""
    sev = F.col("severity_raw")
    mapped = None
    for raw_value, level in _SEVERITY_MAP.items():
        mapped = (F.when(sev == raw_value, level) if mapped is None else mapped.when(sev == raw_value, level))
    base = alerts.filter(F.col("occurred_at").isNotNull())
    base = base.join(trips.select("trip_id", "route_id", "driver_id", F.col("vendor_id").alias("trip_vendor_id")),
                     "trip_id", "left")
    return base.select(
        "incident_id", "org_id", "trip_id", "route_id", "driver_id",
        F.when(F.col("stwid") != 0, F.col("stwid")).alias("stwid"),
        "incident_type", mapped.alias("severity"),
        F.when(F.col("state_text") == "CLOSED", "resolved").otherwise("open").alias("status"),
        "occurred_at", "acknowledge_time", "trip_vendor_id",
    )


INCIDENT_FACT_COLUMNS = [
    "incident_id", "org_id", "trip_id", "route_id", "driver_id", "stwid", "incident_type", "severity",
    "status", "occurred_at", "acknowledge_time",
]


def cost_fact(bills: DataFrame, trips: DataFrame, vendors: DataFrame, as_of: Column) -> DataFrame:
    """Bill lines as cost rows; identical lines are separate charges and all stay.

    ``trip_km`` is the distance that the bill's trip has driven, so that
    audits of bills don't need the trips again.
    """
    base = bills.filter(F.col("amount") >= 0)
    base = base.join(trips.select("trip_id", F.col("trip_date").alias("_trip_date"), "route_id",
                                  F.col("traveled_km").alias("trip_km")), "trip_id", "left")
    base = base.join(vendors.select(F.col("norm_name").alias("_norm"), "vendor_id"),
                     F.lower(base["vendor_name"]) == F.col("_norm"), "left")
    per_km = F.round(F.try_divide(F.col("amount"), F.col("distance_km")), 4).try_cast("decimal(12,4)")
    return base.select(
        "org_id", "trip_id", "vendor_id", "route_id",
        F.coalesce(F.col("_trip_date"), F.to_date("cycle_start"), as_of.cast("date")).alias("cost_date"),
        "distance_km", "amount",
        F.when(F.col("distance_km") > 0.1, per_km).alias("cost_per_km"),
        "slab_name", "contract", "trip_km",
    )


# Grams of CO2 per vehicle-km by fuel; other spellings have no factor.
FUEL_FACTORS = {"Diesel": 170, "Petrol": 150, "Electric": 0}


def emission_fact(trips: DataFrame) -> DataFrame:
    """CO2 per trip with a known fuel, a distance and passengers."""
    factor = F.create_map(*[x for k, v in FUEL_FACTORS.items() for x in (F.lit(k), F.lit(v))])[F.col("fuel_type")]
    distance = F.coalesce(F.col("traveled_km"), F.col("planned_km"))
    base = trips.filter(F.col("fuel_type").isin(list(FUEL_FACTORS)) & distance.isNotNull()
                        & (F.col("passenger_count") > 0))
    return base.select(
        "trip_id", "org_id", "route_id", F.col("trip_date").alias("log_date"), "fuel_type",
        F.when(F.col("fuel_type") == "Electric", "EV").otherwise("ICE").alias("vehicle_type"),
        distance.alias("distance_km"), "passenger_count",
        F.round(distance * factor, 2).cast("decimal(12,2)").alias("co2_grams"),
        F.round(factor.cast("decimal(10,3)") / F.col("passenger_count"), 3).cast("decimal(10,3)")
        .alias("co2_per_passenger_km"),
    )


def feedback_fact(ratings: DataFrame, employees: DataFrame) -> DataFrame:
    """Rider ratings typed; riders that are not known employees become NULL."""
    known = employees.select(F.col("employee_id").alias("stwid"), F.lit(True).alias("_known"))
    base = ratings.join(known, "stwid", "left")
    return base.select(
        "org_id", "trip_id", F.when(F.col("_known"), F.col("stwid")).alias("employee_id"), "trip_type",
        "trip_date", "route_rating", "driver_rating", "cab_rating", "safety_rating", "marshal_rating",
        "creation_time",
    )


def vendor_observed_stats(vendors: DataFrame, trips: DataFrame, costs: DataFrame) -> DataFrame:
    """All-time on-time percent and mean cost per km written onto each vendor."""
    timed = trips.filter(F.col("scheduled_arrival").isNotNull() & F.col("actual_arrival").isNotNull())
    sla = timed.groupBy("vendor_id").agg(
        F.round(F.count_if(F.col("delay") <= 15) * F.lit(100.0) / F.count(F.lit(1)), 2)
        .cast("decimal(5,2)").alias("sla_target_pct"))
    rate = costs.filter(F.col("cost_per_km").isNotNull()).groupBy("vendor_id").agg(
        F.round(F.avg("cost_per_km"), 4).cast("decimal(12,4)").alias("cost_per_km"))
    return (vendors.join(sla, "vendor_id", "left").join(rate, "vendor_id", "left")
            .select("vendor_id", "name", "org_id", "norm_name", "sla_target_pct", "cost_per_km"))


# Default benchmark rows written for every loaded tenant: (metric, target, threshold).
DEFAULT_TARGETS = [
    ("cost_efficiency_inr_per_passenger_km", 15, 18),
    ("sla_timeliness_pct", 95, 92),
    ("carbon_gco2_per_passenger_km", 82, 82),
]


def default_targets(trips: DataFrame, targets: DataFrame, effective_from: Column) -> DataFrame:
    """Replace each loaded tenant's benchmark rows with the three defaults; keep other tenants' rows."""
    loaded = trips.select("org_id").distinct()
    keep = (targets.join(loaded, "org_id", "left_anti")
            .select("org_id", "metric_name", "target_value", "threshold_value", "effective_from"))
    rows = F.array(*[F.struct(F.lit(m).alias("metric_name"),
                              F.lit(t).cast("decimal(10,3)").alias("target_value"),
                              F.lit(h).cast("decimal(10,3)").alias("threshold_value"))
                     for m, t, h in DEFAULT_TARGETS])
    fresh = loaded.select("org_id", F.inline(rows)).withColumn("effective_from", effective_from.cast("date"))
    return keep.unionByName(fresh)
