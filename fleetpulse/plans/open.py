"""Open a data folder as a warehouse whose tables are loaded when they are needed (once per session)."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession

from fleetpulse.plans.context import Analytics
from fleetpulse.sources.store import folder_state

_LOCK = threading.Lock()
_OPENED: dict[tuple, Analytics] = {}


def open_analytics(spark: SparkSession, data_dir: str, materialize: bool = True,
                   warehouse_root: str | None = None) -> Analytics:
    """The warehouse of ``data_dir`` with detection inputs, loaded once per session and state of its files.

    With ``materialize`` each table is written to a fresh folder under the
    session's shared work dir when a query first needs it, and every later query
    of this session reads it from there.  So the typing, de-duplication and
    dimension joins run once instead of once per query, only for tables that
    are used, and query plans stay shallow.  With
    ``warehouse_root`` the tables written by an earlier session are reused.
    """
    key = (spark.sparkContext.applicationId, folder_state(spark, data_dir), materialize, warehouse_root)
    with _LOCK:
        found = _OPENED.get(key)
        if found is None:
            found = Analytics.from_parquet(spark, data_dir)
            if warehouse_root is not None:
                found.attach(warehouse_root)
            elif materialize:
                found.write_to()
            _OPENED[key] = found
        return found
