"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised by its own small codebook, so a few
centroids per half make a fine grid of cells.  A query visits cells in order
of its summed distance to their two centroids, taken from a heap, until they
hold enough different vectors; those are reranked by their true distance.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.scratch import written

CENTROIDS = 128
SAMPLE_VECTORS = 10_000
CANDIDATE_SHARE = 0.4
MIN_CANDIDATES = 1000
NEIGHBOURS = 10
BLOCK_VECTORS = 4000
BLOCK_QUERIES = 2000


def usable(vector: Column | str) -> Column:
    """Whether a vector has only finite components, not all of them zero; false for null and empty ones."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of a list array as one matrix of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0.0)


def codebook(points: np.ndarray, size: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Up to ``size`` centroids by k-means."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(seed).permutation(len(points))[:size]]
    for _ in range(rounds):
        near = _squares(points, centres).argmin(1)
        count = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def cells_in_order(first: np.ndarray, second: np.ndarray, distinct: np.ndarray, wanted: int) -> list[int]:
    """Cells by rising ``first[i] + second[j]`` until they hold ``wanted`` different vectors; empty ones are passed over."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, found = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, []
    while heap and wanted > 0:
        _, i, j = heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if distinct[cell]:
            found.append(cell)
            wanted -= distinct[cell]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return found


def nearest_in_block(queries: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Of one block, the ``k`` entries nearest to each query in the cells it visits; ties go to the smaller id."""
    out: list[tuple[int, int, float]] = []
    if len(queries) and len(entries):
        ids, cells = entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
        x = np.stack(entries["vector"].to_numpy()).astype(np.float64)
        for start in range(0, len(queries), 200):
            part = queries.iloc[start: start + 200]
            q = np.stack(part["vector"].to_numpy()).astype(np.float64)
            visited = np.unpackbits(np.stack([np.frombuffer(v, np.uint8) for v in part["visited"]]), axis=1)
            rough = np.where(visited[:, cells] == 1, _squares(q, x), np.inf)
            rough[part["vec_id"].to_numpy()[:, None] == ids[None]] = np.inf
            cut = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            for row, query in enumerate(part["vec_id"]):
                # The product form rounds; keep what rounding could have moved, then measure exactly.
                slack = 1e-9 * (1.0 + (q[row] ** 2).sum() + (0.0 if np.isinf(cut[row]) else cut[row]))
                near = np.flatnonzero((rough[row] <= cut[row] + slack) & np.isfinite(rough[row]))
                exact = np.sqrt(((x[near] - q[row]) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], exact))[:k]
                out += zip([query] * len(best), ids[near][best], exact[best], strict=True)
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype(
        {"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, share: float = CANDIDATE_SHARE) -> DataFrame:
    """The ``k`` nearest rows found for each row that ``is_query`` marks: ``query_id, rank, vec_id, score``.

    ``vectors`` has a unique ``vec_id`` and ``embedding``.  Each query is
    measured against the nearest cells that hold at least ``share`` of all
    different vectors and ``MIN_CANDIDATES``; copies of a vector count once, so
    that a common one doesn't end the search early.  Vectors that are null,
    zero, not finite, or not of the most common length take no part; without
    any, the result is empty.
    Codebooks are fitted on up to ``SAMPLE_VECTORS`` rows.  The entries lie in
    blocks of bounded size in cell order: small cells share one, and a cell
    with most of the rows fills many.
    """
    spark = vectors.sparkSession
    good = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    length = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size("vector") == length["n"])
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("vector").toArrow()
    points, half = _matrix(sample["vector"].combine_chunks()), (length["n"] + 1) // 2
    books = codebook(points[:, :half], CENTROIDS), codebook(points[:, half:], CENTROIDS) if length["n"] > 1 else np.zeros((1, 0))
    width = len(books[1])

    @F.arrow_udf("int")
    def cell_of(rows: pa.Array) -> pa.Array:
        x = _matrix(rows)
        return pa.array((_squares(x[:, :half], books[0]).argmin(1) * width
                         + _squares(x[:, half:], books[1]).argmin(1)).astype(np.int32))

    entries = written(good.withColumn("cell", cell_of("vector")), "cells")
    held, distinct = np.zeros((2, len(books[0]) * width), dtype=np.int64)
    copies = entries.groupBy("cell", F.xxhash64("vector")).count()
    for row in copies.groupBy("cell").agg(F.sum("count").alias("held"), F.count("*").alias("distinct")).collect():
        held[row["cell"]], distinct[row["cell"]] = row["held"], row["distinct"]
    wanted = max(MIN_CANDIDATES, int(np.ceil(share * distinct.sum()))) + 1
    before = np.cumsum(held) - held

    @F.arrow_udf("long")
    def block_of(cells: pa.Array, spread: pa.Array) -> pa.Array:
        cell = cells.to_numpy()
        return pa.array((before[cell] + spread.to_numpy() % held[cell]) // BLOCK_VECTORS)

    @F.arrow_udf("visited binary, blocks array<long>")
    def visits(rows: pa.Array) -> pa.Array:
        x = _matrix(rows)
        first, second = _squares(x[:, :half], books[0]), _squares(x[:, half:], books[1])
        maps, blocks = [], []
        for f, s in zip(first, second, strict=True):
            cells = np.array(cells_in_order(f, s, distinct, wanted))
            mark = np.zeros(len(held), np.uint8)
            mark[cells] = 1
            maps.append(np.packbits(mark).tobytes())
            low, high = before[cells] // BLOCK_VECTORS, (before[cells] + held[cells] - 1) // BLOCK_VECTORS
            blocks.append(np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high, strict=True)])))
        return pa.StructArray.from_arrays([pa.array(maps, pa.binary()), pa.array(blocks, pa.list_(pa.int64()))],
                                          ["visited", "blocks"])

    parts = max(1, -(-entries.where("asks").count() // BLOCK_QUERIES))
    asked = entries.where("asks").select("vec_id", "vector", visits("vector").alias("v")).select(
        "vec_id", "vector", "v.visited", F.explode("v.blocks").alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
    placed = entries.select("vec_id", "vector", "cell",
                            block_of("cell", F.xxhash64("vec_id").bitwiseAND(F.lit((1 << 62) - 1))).alias("block"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    found = asked.groupBy("block", "part").cogroup(placed.groupBy("block", "part")).applyInPandas(
        lambda q, e: nearest_in_block(q, e, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one: ``query_id, rank, vec_id, score`` (Euclidean distance)."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
