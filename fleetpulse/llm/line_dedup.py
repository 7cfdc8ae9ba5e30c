"""Removal of lines that many documents share, through levelled sorted runs of line hashes.

Documents arrive in batches.  Each batch merge-anti-joins the run of lines
already known to be frequent, counts the rest and adds them as a sorted run of
its own; runs of one level are compacted into one of the next, which is also
when lines become frequent.  Later batches therefore carry no counts for the
boilerplate that makes up most repeated lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.scratch import written

BLANKS = b" \t\n\v\f\r"
MIN_DOCUMENTS = 10
BATCHES = 4
RUNS_PER_LEVEL = 2
# Over so many parts the documents that hold one frequent line are spread when it is looked up.
SPREAD = 16


def line_key(line: bytes, min_chars: int = 1) -> bytes | None:
    """128-bit hash of a line without outer blanks and with A-Z lower-cased; None if shorter than ``min_chars``."""
    key = line.strip(BLANKS).lower()
    short = len(key) < min_chars or min_chars > 1 and len(key.decode()) < min_chars
    return None if short else hashlib.blake2b(key, digest_size=16).digest()


def line_keys(text: Column | str, min_chars: int = 1) -> Column:
    """The distinct line keys of a whole text; a null text has none."""
    @F.arrow_udf("array<binary>")
    def run(texts: pa.Array) -> pa.Array:
        rows = [{line_key(line, min_chars) for line in (t.as_py() or "").encode().split(b"\n")} for t in texts]
        return pa.array([list(keys - {None}) for keys in rows], pa.list_(pa.binary()))

    return run(text)


class LineRuns:
    """In how many documents each line occurs, kept as levels of runs sorted by line hash in the shared folder."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS, runs_per_level: int = RUNS_PER_LEVEL):
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []
        self.settled: list[DataFrame] = []

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy("key").agg(F.sum("documents").alias("documents"))

    def add(self, keys: DataFrame) -> None:
        """Count a batch: ``keys`` has one row for each document and distinct ``key`` of its lines."""
        # Counted before the joins, so that a line of very many documents is one row there.
        counts = keys.groupBy("key").agg(F.count("*").alias("documents"))
        for frequent in self.settled:
            counts = counts.join(frequent.hint("merge"), "key", "left_anti")
        self._keep(written(counts.sortWithinPartitions("key"), "line-run"), 0)

    def _keep(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.runs_per_level:
            merged = written(self._merged(self.levels[level]).sortWithinPartitions("key"), "line-run")
            self.levels[level] = []
            self.settled.append(merged.where(F.col("documents") >= self.min_documents).select("key"))
            self._keep(merged.where(F.col("documents") < self.min_documents), level + 1)

    def frequent(self) -> DataFrame:
        """The ``key`` of every line found in at least ``min_documents`` documents of all batches."""
        runs = [run for level in self.levels for run in level]
        found = [self._merged(runs).where(F.col("documents") >= self.min_documents).select("key")] if runs else []
        found += self.settled
        keys = found[0]
        for more in found[1:]:
            keys = keys.unionByName(more)
        return keys


def batches_by_file(docs: DataFrame, count: int = BATCHES) -> list[DataFrame]:
    """Deal a table read from files into batches of whole files, so that each file is read for one batch only."""
    if not docs.inputFiles():
        return [docs]
    dealt = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(count))
    return [docs.where(dealt == number) for number in range(count)]


def _unused(name: str, df: DataFrame) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def strip_frequent_lines(docs: DataFrame, batches: Iterable[DataFrame] | None = None,
                         min_documents: int = MIN_DOCUMENTS, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` rows hold; adds ``n_lines`` and ``n_dropped``.

    Lines are compared without outer blanks and by lower-cased A-Z; those
    shorter than ``min_chars`` always stay.  A null text counts as one empty
    line and becomes an empty text.  Rows with the same ``doc_id`` are separate
    documents, and null ids are allowed.  All other columns of ``docs`` stay as
    they are, also one named ``n_lines`` or ``n_dropped``; that count is then
    left out.  An empty table gives an empty result.  ``batches`` are the parts
    of ``docs`` in which they arrive.
    """
    same_id, drop, found = (_unused(name, docs) for name in ("id_of_lines", "lines_to_drop", "kept_lines"))
    runs = LineRuns(min_documents)
    for batch in [docs] if batches is None else batches:
        runs.add(batch.select(F.explode(line_keys("text", min_chars)).alias("key")))
    held = docs.select("doc_id", F.explode(line_keys("text", min_chars)).alias("key"),
                       F.pmod(F.hash("doc_id"), F.lit(SPREAD)).alias("part"))
    frequent = runs.frequent().select("key", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    drops = (held.join(frequent, ["key", "part"], "left_semi").groupBy("doc_id")
             .agg(F.collect_set("key").alias(drop)).withColumnRenamed("doc_id", same_id))

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, before, gone = [], [], []
        for text, keys in zip(texts, dropped.to_pylist(), strict=True):
            lines = (text.as_py() or "").encode().split(b"\n")
            before.append(len(lines))
            if keys:
                keys = set(keys)
                lines = [line for line in lines if line_key(line, min_chars) not in keys]
            kept.append(b"\n".join(lines))
            gone.append(before[-1] - len(lines))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()),
                                           pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"])

    joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops[same_id]), "left").drop(same_id)
    result = joined.withColumn(found, keep("text", drop)).drop(drop)
    added = ["text", *(name for name in ("n_lines", "n_dropped") if _unused(name, docs) == name)]
    return result.withColumns({name: F.col(f"{found}.{name}") for name in added}).drop(found)


def documents_without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line deduplication leaves of every document: ``doc_id, n_lines, n_dropped, kept_sha256``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    stripped = strip_frequent_lines(docs, batches_by_file(docs))
    return stripped.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
