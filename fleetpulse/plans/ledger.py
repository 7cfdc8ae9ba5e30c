"""The quality ledger: flags of the latest load and of every runtime scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import quality as Q
from fleetpulse.sources.store import AppendLog, VersionedTable


class QualityLedger:
    """One ledger in two parts, since loads replace their flags and scans only add theirs."""

    def __init__(self, spark: SparkSession, root: str):
        self.loads = VersionedTable(spark, "loads", Q.LEDGER_COLUMNS_SCHEMA, root=f"{root}/loads")
        self.scans = AppendLog(spark, "scans", root=f"{root}/scans")

    def read(self) -> DataFrame:
        """All flags of both parts."""
        flags = self.loads.read().select(*Q.LEDGER_COLUMNS)
        return flags.unionByName(self.scans.read().select(*Q.LEDGER_COLUMNS)) if self.scans.has_rows() else flags

    def replace_feed_flags(self, flags: DataFrame) -> DataFrame:
        """Put a load's flags in place of those of earlier loads; returns the whole ledger."""
        self.loads.replace(Q.replace_quality_flags(self.loads.read(), flags))
        return self.read()

    def add_scan(self, flags: DataFrame, run_id: str) -> None:
        """Add the flags of a runtime scan, once per run id."""
        self.scans.append_once(flags.select(*Q.LEDGER_COLUMNS), run_id)
