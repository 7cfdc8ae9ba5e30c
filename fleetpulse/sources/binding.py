"""Reading a warehouse whose tables and columns bear other names.

A mapping gives each logical entity its physical table and each logical
column its physical one::

    {"trip": {"table": "T_RUNS", "columns": {"id": "run_no", "org_id": "client"}}}
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _known(name: str, names: dict, what: str) -> None:
    if name not in names:
        raise KeyError(f"unknown {what} {name!r}; known: {', '.join(sorted(names))}")


class Binding:
    """Logical names over the parquet tables of one folder; names are case sensitive."""

    def __init__(self, entities: dict[str, dict]):
        if not entities:
            raise ValueError("the mapping defines no entities")
        for name, entity in entities.items():
            if not entity.get("table"):
                raise ValueError(f"entity {name!r} has no table")
        self.entities = entities

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Binding:
        """The mapping in a JSON file, wherever Spark can read it."""
        found = spark.read.text(path, wholetext=True).first()
        return cls(json.loads(found[0]) if found else {})

    def read(self, spark: SparkSession, folder: str, entity: str, columns: list[str] | None = None) -> DataFrame:
        """An entity's rows under its logical names; ``columns`` defaults to all that the mapping defines."""
        _known(entity, self.entities, "entity")
        bound = self.entities[entity].get("columns", {})
        table = spark.read.parquet(f"{folder}/{self.entities[entity]['table']}")
        physical = dict.fromkeys(table.columns)
        for name in columns or bound:
            _known(name, bound, f"column of {entity}")
            _known(bound[name], physical, f"physical column of {entity}")
        return table.select(*[F.col(f"`{bound[name]}`").alias(name) for name in columns or bound])
