"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PARTS = 64


def id_remainder(doc_id: Column | str, folds: int) -> Column:
    """``crc32(id as text) mod folds``, which deals documents into folds; a null id has none."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_label: int, max_labels: int = 1000,
                    on: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``label`` and ``text`` of up to ``rows_per_label`` documents of each label, the same ones on every run.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are left
    out, and so are labels beyond the ``max_labels`` most common.  Only the ids
    of the sample, at most ``rows_per_label * max_labels``, are broadcast.  An
    id counts once for each of its labels, however many rows repeat it, and
    gives the smallest of its texts.  Where ``docs`` has a ``label`` of its own,
    ``on`` can name it too, so that a text only stands for its own row's label.
    """
    known = labels.where("doc_id is not null and label is not null").select("doc_id", "label").distinct()
    common = known.groupBy("label").count().orderBy(F.desc("count"), "label").limit(max_labels)
    picked = known.join(F.broadcast(common.select("label")), "label").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_PARTS)))
    # First within parts of each label, so that no task sorts all rows of a common one.
    for keys in (["label", "part"], ["label"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        picked = picked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_label)
    picked = picked.select("doc_id", "label")
    found = docs.select(*on, "text").join(F.broadcast(picked), list(on))
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("label", "text")
