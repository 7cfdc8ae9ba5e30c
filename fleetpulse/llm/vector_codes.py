"""Product codes of vectors from small integer codebooks, fitted with adaptive distance bounds.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  Between rounds every part keeps its
own entry, the few next ones with a lower bound of their distance each, and
one outer bound for all the rest.  Entries move little, so most parts can be
left where they are after a look at their bounds.  Where bounds don't decide,
distances are computed in whole numbers, so the codes are always exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.hot_keys import join_totals
from fleetpulse.llm.scratch import Rewritten, written

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# A part keeps bounds of a quarter of the entries at first and of an eighth at least.  The number shrinks to what
# all but one in twenty parts needed in the round before.
FIRST_BOUNDS = ENTRIES // 4
LEAST_BOUNDS = ENTRIES // 8
RARELY_NEEDED = 0.05
# Bounds are rounded by more than floating-point arithmetic can be off.
SLACK = 1e-9


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, exact for the whole numbers that :func:`whole_vectors` admits."""
    return (points * points).sum(1)[:, None] + (entries * entries).sum(1)[None] - 2 * (points @ entries.T)


class PartState:
    """What one part of every vector in a batch knows about its codebook.

    ``code`` is the nearest entry and ``distance`` its squared distance,
    ``near`` the next entries, ``lower`` bounds of their distances and behind
    them the outer bound of all entries that aren't in ``near``.
    """

    def __init__(self, code: np.ndarray, near: np.ndarray, lower: np.ndarray):
        self.code, self.near, self.lower = code, near, lower
        self.distance = np.zeros(len(code), np.int64)
        self.needed = np.zeros(len(code), np.int64)

    @classmethod
    def empty(cls, size: int, bounds: int) -> PartState:
        """The state before the first round, whose bounds decide nothing."""
        return cls(np.zeros(size, np.int64), np.zeros((size, bounds), np.int64), np.full((size, bounds + 1), -np.inf))

    def shrink(self, bounds: int) -> None:
        """Keep fewer entries; the outer bound takes over the others."""
        self.lower = np.column_stack([self.lower[:, :bounds], self.lower[:, bounds:].min(1)])
        self.near = self.near[:, :bounds]

    def reassign(self, points: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
        """Find the nearest entries after they have moved by at most ``moved``; of equal ones the first."""
        bounds = self.near.shape[1]
        self.lower[:, :bounds] -= moved[self.near]
        self.lower[:, bounds] -= moved.max(initial=0)
        # From here on a bound also holds for everything behind it.
        self.lower = np.minimum.accumulate(self.lower[:, ::-1], 1)[:, ::-1]
        self.distance = ((points - entries[self.code]) ** 2).sum(1)
        own = np.sqrt(self.distance) * (1 + SLACK)
        self.needed = (self.lower <= own[:, None]).sum(1)
        for depth in range(1, bounds + 1):
            self._look(np.flatnonzero(self.needed == depth), depth, points, entries)
        self._look_at_all(np.flatnonzero(self.needed > bounds), points, entries)

    def _look(self, rows: np.ndarray, depth: int, points: np.ndarray, entries: np.ndarray) -> None:
        """Compare the own entry with the first ``depth`` next ones and put them in order."""
        asked = np.column_stack([self.code[rows], self.near[rows, :depth]])
        distances = ((points[rows, None] - entries[asked]) ** 2).sum(2)
        order = np.lexsort((asked, distances))
        asked, distances = np.take_along_axis(asked, order, 1), np.take_along_axis(distances, order, 1)
        self.code[rows], self.distance[rows] = asked[:, 0], distances[:, 0]
        self.near[rows, :depth] = asked[:, 1:]
        self.lower[rows, :depth] = np.sqrt(distances[:, 1:]) * (1 - SLACK)

    def _look_at_all(self, rows: np.ndarray, points: np.ndarray, entries: np.ndarray) -> None:
        bounds = self.near.shape[1]
        distances = squares(points[rows], entries)
        order = np.argsort(distances, 1, kind="stable")
        distances = np.take_along_axis(distances, order, 1)
        self.code[rows], self.distance[rows] = order[:, 0], distances[:, 0]
        known = order[:, 1:bounds + 1]
        self.near[rows, :known.shape[1]] = known
        self.lower[rows] = np.inf  # of entries that a small codebook doesn't have
        behind = np.sqrt(distances[:, 1:bounds + 2]) * (1 - SLACK)
        self.lower[rows, :behind.shape[1]] = behind


def _floats(lower: np.ndarray) -> np.ndarray:
    """Bounds in single precision, rounded down."""
    return np.nextafter(lower.astype(np.float32), np.float32(-np.inf))


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def whole_vectors(vectors: DataFrame, vector: str, parts: int = PARTS) -> DataFrame:
    """``vec_id, label, whole``: every usable vector as whole numbers ``floor(4096 * x)``.

    Left out are vectors that are null, hold null or non-finite components or
    such whose squares would leave the range of a long, and those whose length
    isn't the most common one that can be cut into equal parts.
    """
    lengths = vectors.groupBy(F.size(vector).alias("n")).count().where(f"n > 0 and n % {parts} = 0")
    common = lengths.orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else parts
    largest = int((2 ** 63 / length) ** 0.5 / 2) // SCALE
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < largest, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return (vectors.where((F.size(vector) == length) & F.coalesce(usable, F.lit(False)))
            .select("vec_id", "label", whole.alias("whole")))


def first_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as ``[part, entry, position]``; equal ids go by their numbers."""
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    return np.array([np.array(row[0], np.int64).reshape(parts, -1) for row in first]).transpose(1, 0, 2)


def assign(table: DataFrame, codebooks: np.ndarray, moved: np.ndarray, kept: int, bounds: int) -> DataFrame:
    """One round: the table with the new state of every part, its ``error`` and how many bounds each part ``needed``.

    A table without state gets one.  ``kept`` bounds are in the table and ``bounds`` are written.
    """
    fresh = "code" not in table.columns
    parts = len(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            points = batch.column(2).flatten().to_numpy().astype(np.int64).reshape(size, parts, codebooks.shape[2])
            if not fresh:
                codes = _matrix(batch.column(3), np.uint8, parts)
                near = _matrix(batch.column(4), np.uint8, parts * kept).reshape(size, parts, kept)
                lower = _matrix(batch.column(5), np.float32, parts * (kept + 1)).reshape(size, parts, kept + 1)
            states = []
            for part in range(parts):
                state = PartState.empty(size, bounds) if fresh else PartState(
                    codes[:, part].astype(np.int64), near[:, part].astype(np.int64), lower[:, part].astype(np.float64))
                if not fresh and bounds < kept:
                    state.shrink(bounds)
                state.reassign(points[:, part], codebooks[part], moved[part])
                states.append(state)

            def packed(values: list[np.ndarray], kind: type) -> pa.Array:
                return pa.array([row.tobytes() for row in np.stack(values, 1).astype(kind)], pa.binary())

            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], packed([s.code for s in states], np.uint8), packed([s.near for s in states], np.uint8),
                 packed([_floats(s.lower) for s in states], np.float32), packed([s.needed for s in states], np.uint8),
                 pa.array(sum(s.distance for s in states))],
                ["vec_id", "label", "whole", "code", "near", "lower", "needed", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in table.schema}
    return table.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, whole array<int>, code binary, "
                                 "near binary, lower binary, needed binary, error long")


def moved_codebooks(table: DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every entry replaced by the floored mean of its parts, and how many parts needed how many bounds.

    Each task adds up its own rows; only sums as large as the codebooks are shuffled.
    """
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        needs = np.zeros(ENTRIES + 1, np.int64)
        for batch in batches:
            points = batch.column(0).flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
            codes = _matrix(batch.column(1), np.uint8, parts)
            for part in range(parts):
                np.add.at(sums[part], codes[:, part], points[:, part])
                counts[part] += np.bincount(codes[:, part], minlength=entries)
            needs += np.bincount(_matrix(batch.column(2), np.uint8, parts).ravel(), minlength=len(needs))
        values = np.concatenate([sums.ravel(), counts.ravel(), needs])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    # A task's sums fit a long; those of all tasks may not.
    added = (table.select("whole", "code", "needed").mapInArrow(run, "place long, value long")
             .groupBy("place").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("value")))
    totals = {row.place: int(row.value or Decimal(0)) for row in added.collect()}
    size = parts * entries
    new = codebooks.copy()
    for place in range(size):
        count = totals.get(size * width + place, 0)
        if count:
            part, entry = divmod(place, entries)
            new[part, entry] = [totals[place * width + k] // count for k in range(width)]
    return new, np.array([totals.get(size * (width + 1) + n, 0) for n in range(ENTRIES + 1)])


def compress(vectors: DataFrame, vector: str = "embedding", rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as ``[part, entry, position]`` of whole numbers.

    The table has ``vec_id, label, code`` (one byte per part) and ``error``, the
    squared distance between the scaled vector and its entries; one row for each
    row with a usable vector (see :func:`whole_vectors`), also for repeated and
    null ids.  With fewer rows than entries the codebooks are as small as the
    table; an empty one gives an empty table and codebooks without entries.
    Every round's state is written to the shared work folder and takes the
    place of the one before.
    """
    table = written(whole_vectors(vectors, vector), "whole-vectors")
    if table.isEmpty():
        empty = table.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((PARTS, 0, 0), np.int64)
    codebooks = first_codebooks(table)
    moved = np.zeros(codebooks.shape[:2])
    kept = bounds = FIRST_BOUNDS
    rounds_table = Rewritten("vector-codes")
    for number in range(rounds + 1):
        table = rounds_table.write(assign(table, codebooks, moved, kept, bounds))
        kept = bounds
        if number < rounds:
            new, needs = moved_codebooks(table, codebooks)
            moved = np.sqrt(((new - codebooks) ** 2).sum(2)) * (1 + SLACK)
            codebooks = new
            if number:  # in the first round every part looks at all entries
                deeper = needs[::-1].cumsum()[::-1] > RARELY_NEEDED * needs.sum()
                bounds = int(np.clip(np.flatnonzero(deeper)[-1], LEAST_BOUNDS, kept))
    return table.select("vec_id", "label", "code", "error"), codebooks


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the ``embeddings`` table: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``code`` has two hexadecimal digits per part, ``label_error`` adds up the
    errors of all rows with the same label (nulls together), and the digest is
    that of the final codebooks' numbers, joined by commas.
    """
    codes, codebooks = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = written(codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows")), "labels")
    return join_totals(codes, labels, ["label"], "rows").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
