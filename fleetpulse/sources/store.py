"""Versioned and append-only tables on plain Parquet.

Plain Parquet has no MERGE, so mutable tables (notifications, the quality
ledger) are rewritten as a new version folder; readers take the newest
complete version and a version being read is never overwritten.  Logs
(runtime flags, reports) are append-only folders keyed by run id, so a rerun
of the same run adds nothing.  Everything lives under the session's shared
work dir unless a root is given.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a table is a single file and not a folder of files."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def folder_state(spark: SparkSession, path: str) -> tuple:
    """Names, times, sizes and file counts of what a folder holds; it changes when files are added."""
    fs, p = _fs(spark, path)
    entries = []
    for status in fs.listStatus(p):
        content = fs.getContentSummary(status.getPath())
        entries.append((status.getPath().getName(), status.getModificationTime(), content.getLength(),
                        content.getFileCount()))
    return fs.makeQualified(p).toString(), tuple(sorted(entries))


def _run_folder(run_id: str) -> str:
    """A folder name of its own for every run id, whatever characters the id has."""
    return "run=" + "".join(c if c.isascii() and (c.isalnum() or c in "-.") else f"_{ord(c):x}_" for c in run_id)


class VersionedTable:
    """A table rewritten as whole new versions ``<root>/v=<time>-<id>``."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType | None = None, root: str | None = None):
        self.spark = spark
        self.schema = schema
        self.root = root or f"{work_dir(spark)}/tables/{name}"

    @staticmethod
    def new_name() -> str:
        """A folder name that sorts behind those given before."""
        return f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def latest(self) -> str | None:
        done = [c for c in _children(self.spark, self.root)
                if c.startswith("v=") and path_exists(self.spark, f"{self.root}/{c}/_SUCCESS")]
        return f"{self.root}/{done[-1]}" if done else None

    def read(self) -> DataFrame:
        path = self.latest()
        if path is None:
            if self.schema is None:
                raise FileNotFoundError(f"no version of {self.root} yet")
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the newest version and return it read back."""
        path = f"{self.root}/{self.new_name()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)


class AppendLog:
    """An append-only table whose rows carry the ``run_id`` that wrote them.

    Every write has its own folder ``<root>/run=<id>/<attempt>``.  One that
    broke off is never read and doesn't keep its run from being written again.
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.root = root or f"{work_dir(spark)}/logs/{name}"

    def _complete(self, folder: str) -> str | None:
        """The first complete write in a run's folder."""
        attempts = (f"{self.root}/{folder}/{name}" for name in _children(self.spark, f"{self.root}/{folder}"))
        return next((path for path in attempts if path_exists(self.spark, f"{path}/_SUCCESS")), None)

    def has_run(self, run_id: str) -> bool:
        return self._complete(_run_folder(run_id)) is not None

    def has_rows(self) -> bool:
        """Whether any run is recorded."""
        return any(self._complete(folder) for folder in _children(self.spark, self.root))

    def append_once(self, df: DataFrame, run_id: str) -> bool:
        """Append ``df`` as run ``run_id`` unless that run is already recorded; True when written."""
        if self.has_run(run_id):
            return False
        path = f"{self.root}/{_run_folder(run_id)}/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        df.withColumn("run_id", F.lit(run_id)).write.mode("errorifexists").parquet(path)
        return True

    def append(self, df: DataFrame) -> str:
        """Append ``df`` as a fresh run; returns its run id."""
        run_id = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        self.append_once(df, run_id)
        return run_id

    def read_run(self, run_id: str) -> DataFrame:
        """The rows of one recorded run, without its id."""
        path = self._complete(_run_folder(run_id))
        if path is None:
            raise FileNotFoundError(f"run {run_id} is not recorded in {self.root}")
        return self.spark.read.parquet(path).drop("run_id")

    def read(self) -> DataFrame:
        """The rows of all recorded runs with their ``run_id``."""
        paths = [path for folder in _children(self.spark, self.root) if (path := self._complete(folder))]
        if not paths:
            raise FileNotFoundError(f"no run is recorded in {self.root} yet")
        return self.spark.read.parquet(*paths)
