"""Intermediate tables written to the folder that all executors share, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetpulse.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and return it read from there."""
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Rewritten:
    """A table that is written anew round after round; each version takes the place of the one before.

    Nothing may read an earlier version once the next one is written.
    """

    def __init__(self, name: str):
        self.name = name
        self._made = None

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as :func:`written` does, then remove the version that this object wrote last."""
        spark = df.sparkSession
        path, before = new_run_dir(spark, f"llm/{self.name}"), self._made
        df.write.parquet(path)
        self._made = path
        if before:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return spark.read.schema(df.schema).parquet(path)
