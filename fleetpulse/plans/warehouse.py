"""The typed warehouse as a lazily built set of DataFrames.

:class:`Warehouse` wires the warehouse operators together.  Each table is
built once per instance and the same DataFrame object is reused by every
consumer, so Spark can share exchanges between them.  After ``write_to`` each
table is written when it is first used and then read from its files, which both
cuts lineage and lets many queries share one load.  ``materialize`` writes them all.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.operators import warehouse as W
from fleetpulse.session import new_run_dir, use_utc
from fleetpulse.sources import feeds as S
from fleetpulse.sources.store import path_exists

# Folder of the written tables' schemas, beside them; a table is complete when its schema is there.
SCHEMAS = "schemas"


class Table(cached_property):
    """A table of a warehouse, built when first used and stored if the warehouse stores its tables.

    Its ``inputs`` are the tables that it is built from; they are stored before it, as concurrent Spark jobs.
    """

    def __init__(self, build: Callable[[Warehouse], DataFrame], inputs: tuple[str, ...] = ()):
        super().__init__(build)
        self.inputs = inputs

    def __get__(self, wh: Warehouse | None, owner: type | None = None):
        if wh is None or wh.store is None:
            return super().__get__(wh, owner)
        name = self.attrname
        with wh.locks[name]:
            if name not in wh.__dict__:
                rows = wh.planned.get(name)
                if rows is None:
                    wh.fetch(self.inputs)
                    rows = self.func(wh)
                wh.__dict__[name] = wh.store(name, rows)
            return wh.__dict__[name]


def built_from(*inputs: str) -> Callable[[Callable[[Warehouse], DataFrame]], Table]:
    """Make a method a :class:`Table` built from ``inputs``."""
    return partial(Table, inputs=inputs)


class Warehouse:
    """Feeds in, typed tables out.

    ``feeds`` holds the five raw feeds (all-text, export layout) and may hold
    the rule tables (``metric_targets``, ``signal_rules`` ...).  ``as_of`` is
    the load date used where a bill has no other date.
    """

    def __init__(self, spark: SparkSession, feeds: dict[str, DataFrame], as_of: Column | None = None):
        self.spark = spark
        self.feeds = feeds
        self.as_of = as_of if as_of is not None else F.current_date()
        self.root: str | None = None
        self.timings: dict[str, float] = {}
        # What stores a table and gives it back; without it, tables are only planned.
        self.store: Callable[[str, DataFrame], DataFrame] | None = None
        self.planned: dict[str, DataFrame] = {}
        self.locks = {name: Lock() for name in self.table_names()}
        use_utc(spark)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str, as_of: Column | None = None) -> "Warehouse":
        """Feeds and rule tables from ``<data_dir>/<name>.parquet``."""
        tables = S.load_feeds(spark, data_dir)
        for name in S.RULE_TABLES:
            tables[name] = S.read_table(spark, data_dir, name)
        return cls(spark, tables, as_of)

    def table(self, name: str) -> DataFrame:
        """A rule or log table given with the feeds."""
        return self.feeds[name]

    # typed feeds
    @built_from()
    def typed_trips(self) -> DataFrame:
        return W.typed_trips(self.feeds["trip_feed"])

    @built_from()
    def typed_riders(self) -> DataFrame:
        return W.typed_riders(self.feeds["rider_feed"])

    @built_from()
    def typed_bills(self) -> DataFrame:
        return W.typed_bills(self.feeds["bill_feed"])

    @built_from()
    def typed_alerts(self) -> DataFrame:
        return W.typed_alerts(self.feeds["alert_feed"])

    @built_from()
    def typed_ratings(self) -> DataFrame:
        return W.typed_ratings(self.feeds["rating_feed"])

    # dimensions
    @built_from("typed_trips", "typed_bills")
    def vendor(self) -> DataFrame:
        return W.vendor_dim(self.typed_trips, self.typed_bills)

    @built_from("typed_trips", "vendor")
    def route(self) -> DataFrame:
        return W.route_dim(self.typed_trips, self.vendor)

    @built_from("typed_trips", "vendor")
    def driver(self) -> DataFrame:
        return W.driver_dim(self.typed_trips, self.vendor)

    @built_from()
    def employee(self) -> DataFrame:
        # Few columns of the legs are needed, so only these are typed.
        return W.employee_dim(W.typed_riders(self.feeds["rider_feed"]))

    @built_from("employee")
    def team_members(self) -> DataFrame:
        return W.team_hierarchy(self.employee)

    @cached_property
    def team(self) -> DataFrame:
        """One row per synthetic team."""
        return (self.team_members.filter(F.col("is_synthetic_manager"))
                .select("team_id", "org_id", "office", F.col("employee_id").alias("line_manager_id")))

    # facts
    @built_from("typed_trips", "route", "vendor", "driver")
    def trip(self) -> DataFrame:
        return W.trip_fact(self.typed_trips, self.route, self.vendor, self.driver)

    @built_from("typed_riders", "trip")
    def commute(self) -> DataFrame:
        return W.commute_fact(self.typed_riders, self.trip)

    @built_from("commute", "trip")
    def attendance(self) -> DataFrame:
        return W.attendance_fact(self.commute, self.trip)

    @built_from("typed_alerts", "trip")
    def incident(self) -> DataFrame:
        return W.incident_fact(self.typed_alerts, self.trip)

    @built_from("typed_bills", "trip", "vendor")
    def cost(self) -> DataFrame:
        return W.cost_fact(self.typed_bills, self.trip, self.vendor, self.as_of)

    @built_from("trip")
    def emission(self) -> DataFrame:
        return W.emission_fact(self.trip)

    @built_from("employee")
    def feedback(self) -> DataFrame:
        return W.feedback_fact(W.typed_ratings(self.feeds["rating_feed"]), self.employee)

    @built_from("vendor", "trip", "cost")
    def vendor_stats(self) -> DataFrame:
        return W.vendor_observed_stats(self.vendor, self.trip, self.cost)

    # ------------------------------------------------------------ writing
    TENANT_PARTITIONED = {"trip", "commute", "attendance", "incident", "cost", "emission", "feedback"}
    # Facts are written sorted by their date inside each tenant partition, so parquet row-group
    # statistics let recent-window queries skip old data.
    SORT_KEY = {"trip": "trip_date", "commute": "log_date", "attendance": "work_date", "incident": "occurred_at",
                "cost": "cost_date", "emission": "log_date", "feedback": "creation_time"}

    @classmethod
    def table_names(cls) -> list[str]:
        """The tables that are stored."""
        return [name for part in reversed(cls.__mro__) for name, value in vars(part).items() if isinstance(value, Table)]

    def keep_tables(self, store: Callable[[str, DataFrame], DataFrame], planned: dict[str, DataFrame]) -> None:
        """From now on give every table to ``store`` when it is first used; those in ``planned`` needn't be built."""
        self.planned = {name: rows for name, rows in planned.items() if name in self.locks}
        for name in self.locks:
            self.__dict__.pop(name, None)
        self.store = store

    def fetch(self, names: Iterable[str]) -> None:
        """Build and store several tables, side by side as far as they don't need each other."""
        missing = [name for name in names if name not in self.__dict__]
        if missing:
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                list(pool.map(partial(getattr, self), missing))

    def write_to(self, root: str | None = None) -> str:
        """Write each table to a folder of its own under ``root`` when it is first used, and serve it from there.

        Without ``root`` they go to a fresh folder under the session's shared
        work dir.  Facts carrying a tenant are partitioned by ``org_id``.
        """
        # A table whose writing broke off is written again, but only in a folder made here.
        mode = "errorifexists" if root else "overwrite"
        self.root = root or new_run_dir(self.spark, "warehouse")
        self.keep_tables(partial(self._write, self.root, mode), dict(self.__dict__))
        return self.root

    def materialize(self, root: str | None = None) -> str:
        """Write all tables now (see :meth:`write_to`)."""
        root = self.write_to(root)
        self.fetch(self.locks)
        return root

    def attach(self, root: str) -> "Warehouse":
        """Serve the tables written by an earlier session from its folder; others are written elsewhere when needed."""
        written = {}
        if path_exists(self.spark, f"{root}/{SCHEMAS}"):
            written = dict(self.spark.read.parquet(f"{root}/{SCHEMAS}").select("name", "schema").collect())
        self.write_to()
        self.root = root
        self.__dict__.update({name: self._read(f"{root}/{name}", StructType.fromJson(json.loads(schema)))
                              for name, schema in written.items() if name in self.locks})
        return self

    def _write(self, root: str, mode: str, name: str, df: DataFrame) -> DataFrame:
        started = time.time()
        path = f"{root}/{name}"
        if name in self.SORT_KEY:
            # The partitioned write sorts by tenant again unless the rows already are, and would lose the date order.
            tenant = ["org_id"] if name in self.TENANT_PARTITIONED else []
            df = df.sortWithinPartitions(*tenant, self.SORT_KEY[name])
        writer = df.write.mode(mode)
        if name in self.TENANT_PARTITIONED:
            writer = writer.partitionBy("org_id")
        writer.parquet(path)
        schema = self.spark.range(1).select(F.lit(df.schema.json()).alias("schema"))
        schema.coalesce(1).write.mode(mode).parquet(f"{root}/{SCHEMAS}/name={name}")
        self.timings[name] = round(time.time() - started, 3)
        return self._read(path, df.schema)

    def _read(self, path: str, schema: StructType) -> DataFrame:
        """Read a written table by its own schema: it may have no files, and tenant ids may look like numbers."""
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)
