"""Fold feed rows that arrive after a full load into the loaded warehouse.

A late row touches few keys: its own trip, what refers to that trip, and the
days of the riders aboard.  Only these are computed again, from the typed rows
of all loads, and only the months that hold them are written again.  The
result equals a full load of old and new rows, however they are split into
batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.frames import join_keys
from fleetpulse.operators import quality as Q
from fleetpulse.operators import warehouse as W
from fleetpulse.plans.warehouse import Warehouse
from fleetpulse.session import new_run_dir
from fleetpulse.sources.snapshot import Snapshot, months

TYPED = {"trip_feed": ("typed_trips", W.typed_trips), "rider_feed": ("typed_riders", W.typed_riders),
         "bill_feed": ("typed_bills", W.typed_bills), "alert_feed": ("typed_alerts", W.typed_alerts),
         "rating_feed": ("typed_ratings", W.typed_ratings)}
DIMENSIONS = ["vendor", "route", "driver", "employee", "team_members", "vendor_stats"]
# Which facts bear the number of which dimension row.
NUMBERS = {"trip": {"route_id": "route", "vendor_id": "vendor", "driver_id": "driver"},
           "commute": {"route_id": "route"},
           "incident": {"route_id": "route", "driver_id": "driver", "trip_vendor_id": "vendor"},
           "cost": {"route_id": "route", "vendor_id": "vendor"},
           "emission": {"route_id": "route"}}


def _together(*steps: Callable[[], None]) -> None:
    """Run independent steps as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()


class RefreshableWarehouse:
    """A loaded warehouse under ``root`` that takes up further feed rows batch by batch."""

    def __init__(self, spark: SparkSession, root: str, as_of: Column | None = None):
        self.spark = spark
        self.as_of = as_of if as_of is not None else F.current_date()
        self.tables = Snapshot(spark, root)

    @classmethod
    def create(cls, wh: Warehouse, root: str, targets: DataFrame, as_of: Column | None = None) -> RefreshableWarehouse:
        """Take over the tables of a full load; those that ``wh`` hasn't built yet are written only here."""
        new = cls(wh.spark, root, as_of)

        def keep(name: str, rows: DataFrame) -> DataFrame:
            new.tables.put(name, rows, Warehouse.SORT_KEY.get(name))
            return new.read(name)

        own = Warehouse(wh.spark, wh.feeds, wh.as_of)
        own.keep_tables(keep, dict(wh.__dict__))
        own.fetch([*(name for name, _ in TYPED.values()), *DIMENSIONS, *Warehouse.SORT_KEY])
        typed = {feed: getattr(own, name) for feed, (name, _) in TYPED.items()}
        _together(lambda: new.tables.put("flags", Q.load_flags(own.feeds, typed, own.trip)),
                  lambda: new.tables.put("targets", targets),
                  lambda: new.tables.put("benchmark", W.default_targets(own.trip, targets, new.as_of)))
        new.tables.publish()
        return new

    def read(self, name: str) -> DataFrame:
        """A warehouse table, ``flags`` (the ledger rows of the feeds) or ``benchmark``."""
        return self.tables.read(name)

    def warehouse(self, feeds: dict[str, DataFrame]) -> Warehouse:
        """The tables as a :class:`Warehouse`; ``feeds`` are its rule and log tables."""
        wh = Warehouse(self.spark, feeds, self.as_of)
        names = [name for name, _ in TYPED.values()] + DIMENSIONS + list(Warehouse.SORT_KEY)
        wh.__dict__.update({name: self.read(name) for name in names})
        return wh

    def applied(self, batch: str) -> bool:
        """Whether a batch is in the tables."""
        return self.tables.has("batch", batch)

    def apply(self, batches: Sequence[str], feeds: Mapping[str, DataFrame]) -> bool:
        """Fold the raw rows of one or several batches in; False if they have been applied before.

        A run that breaks off changes nothing and can be repeated.
        """
        done = {self.applied(batch) for batch in batches}
        if done == {True, False}:
            raise ValueError(f"some of the batches {', '.join(batches)} have been applied, others not")
        if done != {False}:
            return False
        # Typed once, and fixed for all steps below.
        scratch = new_run_dir(self.spark, "refresh")
        new = {}
        for feed, (name, typed) in TYPED.items():
            if feed in feeds:
                typed(feeds[feed]).write.parquet(f"{scratch}/{name}")
                new[feed] = self.spark.read.schema(self.read(name).schema).parquet(f"{scratch}/{name}")
            else:
                new[feed] = self.read(name).limit(0)
        old = {feed: self.read(name) for feed, (name, _) in TYPED.items()}
        for feed in feeds:
            self.tables.add(TYPED[feed][0], new[feed], batches[0])
        every = {feed: self.read(name) for feed, (name, _) in TYPED.items()}
        old_trip, old_employee = self.read("trip"), self.read("employee")

        self._dimensions(every, new)
        trip_ids = new["trip_feed"].where("trip_id is not null").select("trip_id").distinct()
        self._trip_facts(trip_ids, every, new, old)
        trip = self.read("trip")
        _together(
            partial(self._feedback, every, new, old_employee),
            partial(self._flags, trip_ids, feeds, every, new, old, old_trip),
            lambda: self.tables.put("vendor_stats", W.vendor_observed_stats(self.read("vendor"), trip, self.read("cost"))),
            lambda: self.tables.put("benchmark", W.default_targets(trip, self.read("targets"), self.as_of)))
        for batch in batches:
            self.tables.note("batch", batch)
        self.tables.publish()
        return True

    def _dimensions(self, every: dict[str, DataFrame], new: dict[str, DataFrame]) -> None:
        """Dimension rows follow from counts over the typed rows, riders only from their own.

        Rows are numbered in the order of their names, so a new one can move
        the numbers behind it.  The facts then get the new numbers.
        """
        before = {name: self.read(name) for name in ("vendor", "route", "driver")}
        trips = every["trip_feed"]
        self.tables.put("vendor", W.vendor_dim(trips, every["bill_feed"]))
        vendors = self.read("vendor")

        def employees() -> None:
            riders = new["rider_feed"].select("stwid").distinct()
            changed = W.employee_dim(every["rider_feed"].join(riders, "stwid", "left_semi"))
            kept = self.read("employee").join(riders, F.col("employee_id") == F.col("stwid"), "left_anti")
            self.tables.put("employee", kept.unionByName(changed))
            self.tables.put("team_members", W.team_hierarchy(self.read("employee")))

        _together(lambda: self.tables.put("route", W.route_dim(trips, vendors)),
                  lambda: self.tables.put("driver", W.driver_dim(trips, vendors)), employees)

        def moved(name: str, keys: list[str], old: DataFrame, now: DataFrame) -> DataFrame:
            number = f"{name}_id"
            pairs = join_keys(old.select(*keys, F.col(number).alias("_old")), now.select(*keys, number), keys)
            return pairs.where(F.col("_old") != F.col(number)).select("_old", F.col(number).alias("_new"))

        def named(drivers: DataFrame, vendors: DataFrame) -> DataFrame:
            return drivers.join(vendors.select("vendor_id", "norm_name"), "vendor_id")

        numbers = {"vendor": moved("vendor", ["norm_name"], before["vendor"], self.read("vendor")),
                   "route": moved("route", ["org_id", "office", "product_type"], before["route"], self.read("route")),
                   "driver": moved("driver", ["norm_name", "plate"], named(before["driver"], before["vendor"]),
                                   named(self.read("driver"), self.read("vendor")))}
        numbers = {name: pairs for name, pairs in numbers.items() if not pairs.isEmpty()}
        for fact, columns in NUMBERS.items():
            rows = self.read(fact)
            for column, name in columns.items():
                if name in numbers:
                    rows = rows.join(numbers[name], F.col(column) == F.col("_old"), "left").withColumn(
                        column, F.coalesce("_new", column)).drop("_old", "_new")
            if any(name in numbers for name in columns.values()):
                self.tables.put(fact, rows, Warehouse.SORT_KEY[fact])

    def _replace(self, fact: str, keys: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in the place of those with one of ``keys``, in the months that either lie in."""
        date = Warehouse.SORT_KEY[fact]
        now = self.read(fact)
        touched = months(now.join(keys, keys.columns, "left_semi"), date) | months(rows, date)
        kept = self.tables.read(fact, touched).join(keys, keys.columns, "left_anti")
        self.tables.put(fact, kept.unionByName(rows.select(*now.columns)), date, touched)

    def _trip_facts(self, trip_ids: DataFrame, every: dict[str, DataFrame], new: dict[str, DataFrame],
                    old: dict[str, DataFrame]) -> None:
        """Trips with new rows, and what refers to them."""
        def again(feed: str) -> DataFrame:
            """All new rows of a feed, and the old ones of the touched trips."""
            return new[feed].unionByName(old[feed].join(trip_ids, "trip_id", "left_semi"))

        route, vendor, driver = (self.read(name) for name in ("route", "vendor", "driver"))
        self._replace("trip", trip_ids, W.trip_fact(every["trip_feed"].join(trip_ids, "trip_id", "left_semi"),
                                                    route, vendor, driver))
        trip = self.read("trip")
        _together(partial(self._legs, trip_ids, trip, again("rider_feed")),
                  lambda: self._replace("incident", trip_ids, W.incident_fact(again("alert_feed"), trip)),
                  lambda: self._replace("cost", trip_ids, W.cost_fact(again("bill_feed"), trip, vendor, self.as_of)),
                  lambda: self._replace("emission", trip_ids, W.emission_fact(trip.join(trip_ids, "trip_id", "left_semi"))))

    def _legs(self, trip_ids: DataFrame, trip: DataFrame, riders: DataFrame) -> None:
        """Legs, and attendance on the days that they touch."""
        gone = self.read("commute").join(trip_ids, "trip_id", "left_semi").select("employee_id", "log_date")
        legs = W.commute_fact(riders, trip)
        days = gone.unionByName(legs.select("employee_id", "log_date")).distinct()
        self._replace("commute", trip_ids, legs)
        self._replace("attendance", days.withColumnRenamed("log_date", "work_date"), W.attendance_fact(
            self.read("commute").join(days, ["employee_id", "log_date"], "left_semi"), trip))

    def _feedback(self, every: dict[str, DataFrame], new: dict[str, DataFrame], old_employee: DataFrame) -> None:
        """New ratings, and the months with ratings of riders who were unknown so far."""
        ratings, riders = every["rating_feed"], self.read("employee")
        known = riders.select("employee_id").join(old_employee, "employee_id", "left_anti")
        touched = months(ratings.join(known, F.col("stwid") == F.col("employee_id"), "left_semi")
                         .unionByName(new["rating_feed"]), "creation_time")
        period = F.coalesce(F.date_format("creation_time", "yyyy-MM"), F.lit("none"))
        if touched:
            self.tables.put("feedback", W.feedback_fact(ratings.where(period.isin(touched)), riders), "creation_time", touched)

    def _flags(self, trip_ids: DataFrame, feeds: Mapping[str, DataFrame], every: dict[str, DataFrame],
               new: dict[str, DataFrame], old: dict[str, DataFrame], old_trip: DataFrame) -> None:
        """Flags of the new rows; those for repeated ids anew; those of orphans whose trip has come go."""
        trip, flags = self.read("trip"), self.read("flags")
        raw = {feed: feeds.get(feed) for feed in TYPED}
        parts = [Q.flag_negative_distance(new["rider_feed"])]
        parts += [check(raw[feed]) for feed, check in (("trip_feed", Q.flag_unparseable_trips),
                                                       ("alert_feed", Q.flag_dirty_severity),
                                                       ("bill_feed", Q.flag_bill_ranges)) if raw[feed] is not None]

        def orphans(rows: dict[str, DataFrame], trips: DataFrame) -> DataFrame:
            return Q.flag_orphans(rows["rider_feed"], rows["alert_feed"], rows["bill_feed"], rows["rating_feed"], trips)

        parts.append(orphans(new, trip))
        again = Q.flag_trip_id_collisions(every["trip_feed"].join(trip_ids, "trip_id", "left_semi"))
        parts.append(again.select("org_id", F.lit(Q.LEDGER_SOURCE["trip_feed"]).alias("source_table"), "source_pk",
                                  "issue_type", "severity"))
        is_orphan, is_repeat = F.col("issue_type") == "orphaned_reference", F.col("issue_type") == "duplicate_row"
        come = trip.select("trip_id").join(trip_ids, "trip_id", "left_semi").join(old_trip, "trip_id", "left_anti")
        found = {feed: rows.join(come, "trip_id", "left_semi") for feed, rows in old.items()}
        parts.append(flags.where(is_orphan).exceptAll(orphans(found, old_trip).select(*flags.columns)))
        ids = trip_ids.select(F.col("trip_id").cast("string").alias("source_pk"))
        parts.append(flags.where(is_repeat).join(ids, "source_pk", "left_anti"))
        out = flags.where(~is_orphan & ~is_repeat)
        for part in parts:
            out = out.unionByName(part.select(*flags.columns))
        self.tables.put("flags", out)

    def changed_trips(self, since: Snapshot) -> DataFrame:
        """Trips that are new or differ from an earlier state in tenant, date, status or arrival, with their legs.

        Only months written since then are compared.
        """
        then, now = since.folders("trip"), self.tables.folders("trip")
        touched = {period for period in then.keys() | now.keys() if then.get(period) != now.get(period)}
        watched = ["org_id", "trip_date", "status", "actual_arrival"]
        before = since.read("trip", touched).select("trip_id", F.struct(*watched).alias("_before"))
        after = self.tables.read("trip", touched).select("trip_id", *watched, F.struct(*watched).alias("_after"))
        change = F.when(F.col("_before").isNull(), "inserted").when(~F.col("_before").eqNullSafe(F.col("_after")), "updated")
        found = after.join(before, "trip_id", "left").withColumn("change", change).where("change is not null")
        legs = (self.read("commute").join(found, "trip_id", "left_semi").groupBy("trip_id").agg(F.count("*").alias("legs")))
        return found.join(legs, "trip_id", "left").select("trip_id", "change", *watched,
                                                          F.coalesce("legs", F.lit(0)).alias("legs"))
