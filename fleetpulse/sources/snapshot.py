"""Tables made of monthly segments, changed together and only as far as needed.

Every table is a list of folders, one for each month of its date column.  A
change writes new folders for the months it touches and then a new list, which
names the folders of all tables.  Readers go by the latest list, so they see
all of a change or nothing of it, and a job that breaks off leaves none.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.sources.store import VersionedTable, _children

ENTRY = "kind string, name string, period string, value string"
PERIOD = "_period"
NO_DATE = "none"


class Snapshot:
    """The tables under ``root`` as the latest list has them.

    Changes are prepared by :meth:`put`, :meth:`add` and :meth:`note` and take
    effect together in :meth:`publish`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.lists = VersionedTable(spark, "lists", root=f"{root}/lists")
        self.entries: dict[tuple[str, str, str], str] = {}
        if self.lists.latest():
            self.entries = {(e.kind, e.name, e.period): e.value for e in self.lists.read().collect()}

    def folders(self, name: str) -> dict[str, str]:
        """Folder of each month of a table."""
        return {period: path for (kind, table, period), path in list(self.entries.items()) if kind == "folder" and table == name}

    def read(self, name: str, periods: set[str] | None = None) -> DataFrame:
        """A table, or only some months of it."""
        schema = StructType.fromJson(json.loads(self.entries["schema", name, ""]))
        paths = [path for period, path in sorted(self.folders(name).items()) if periods is None or period in periods]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, name: str, rows: DataFrame, by: list[str]) -> dict[str, str]:
        """Write rows in order of tenant and date within each file, so that readers can skip parts of it."""
        path = f"{self.root}/{name}/{VersionedTable.new_name()}"
        rows.sortWithinPartitions(PERIOD, *by).write.partitionBy(PERIOD).parquet(path)
        self.entries["schema", name, ""] = rows.drop(PERIOD).schema.json()
        return {folder.removeprefix(f"{PERIOD}="): f"{path}/{folder}" for folder in _children(self.spark, path)
                if folder.startswith(PERIOD)}

    def put(self, name: str, rows: DataFrame, date: str | None = None, periods: set[str] | None = None) -> None:
        """Replace a table, or some months of it, by ``rows``; without a ``date`` column it is one segment."""
        period = F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(NO_DATE)) if date else F.lit("all")
        by = [c for c in ("org_id", date) if c and c in rows.columns] or rows.columns[:1]
        found = self._write(name, rows.withColumn(PERIOD, period), by)
        for old in self.folders(name):
            if periods is None or old in periods:
                del self.entries["folder", name, old]
        self.entries |= {("folder", name, new): path for new, path in found.items()}

    def add(self, name: str, rows: DataFrame, batch: str) -> None:
        """Append rows as a segment of their own."""
        found = self._write(name, rows.withColumn(PERIOD, F.lit("rows")), rows.columns[:1])
        self.entries |= {("folder", name, f"batch {batch}"): path for path in found.values()}

    def note(self, kind: str, name: str) -> None:
        """Record a fact about the tables, such as a batch that has been applied."""
        self.entries[kind, name, ""] = ""

    def has(self, kind: str, name: str) -> bool:
        """Whether :meth:`note` recorded this."""
        return (kind, name, "") in self.entries

    def publish(self) -> None:
        """Make all prepared changes visible."""
        rows = [(*key, value) for key, value in sorted(self.entries.items())]
        self.lists.replace(self.spark.createDataFrame(rows, ENTRY).coalesce(1))


def months(rows: DataFrame, date: str) -> set[str]:
    """The segments that rows belong to; as many as there are months."""
    found = rows.select(F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(NO_DATE))).distinct()
    return {row[0] for row in found.collect()}
