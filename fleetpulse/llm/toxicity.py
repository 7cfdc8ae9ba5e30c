"""Toxic documents, found by a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its 3- and 5-byte n-grams, hashed into buckets.  Each
bucket's value is the log ratio of how often toxic and clean training texts
hold it; logistic regression weighs these values.  A few insults in a long
text thus count as much as in a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.fitting import fit_logistic, sigmoid
from fleetpulse.llm.grams import gram_buckets, gram_sets, row_sums
from fleetpulse.llm.sampling import id_remainder, labelled_sample

GRAM_SIZES = (3, 5)
BUCKET_BITS = 20
TRAINING_ROWS_PER_LABEL = 2000
FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by n-gram bucket, already multiplied by the log-count ratios, and the ``bias``."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Chance from 0 to 1 that the whole text is toxic; null counts as empty and gets the score of no evidence."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def run(texts: pa.Array) -> pa.Array:
            margins = [row_sums(weights[ids], sizes) for ids, sizes in gram_sets(texts, GRAM_SIZES, BUCKET_BITS)]
            return pa.array(sigmoid(np.concatenate([np.zeros(0), *margins]) + bias))

        return run(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = TRAINING_ROWS_PER_LABEL,
                 penalty: float = 1e-3) -> ToxicityModel:
    """Fit on up to ``rows_per_label`` toxic and as many clean documents.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 clean, null unknown).
    The bias is corrected for how common each label really is.  Without
    examples of both kinds every text gets the smoothed share of toxic labels.
    """
    seen = {r["label"]: r["count"] for r in labels.where("label in (0, 1)").groupBy("label").count().collect()}
    clean, toxic = seen.get(0, 0), seen.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log((toxic + 1) / (clean + 1))))
    sample = labelled_sample(docs, labels.where("label in (0, 1)"), rows_per_label)
    table = sample.select("label", gram_buckets("text", GRAM_SIZES, BUCKET_BITS).alias("buckets")).toArrow()
    y = np.asarray(table["label"].to_pylist(), dtype=np.float64)
    found = [np.frombuffer(b, "<i4") for b in table["buckets"].to_pylist()]
    sizes = np.array([len(x) for x in found], dtype=np.int64)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log((toxic + 1) / (clean + 1))))
    ids = np.concatenate(found)
    del table, found
    of_toxic = np.repeat(y == 1, sizes)
    p = np.bincount(ids[of_toxic], minlength=1 << BUCKET_BITS) + 1.0
    q = np.bincount(ids[~of_toxic], minlength=1 << BUCKET_BITS) + 1.0
    ratio = np.log(p / (y.sum() + 2)) - np.log(q / (len(y) - y.sum() + 2))
    weights, bias = fit_logistic(ids, sizes, y, ratio, penalty)
    bias += np.log(toxic / clean) - np.log(y.sum() / (len(y) - y.sum()))
    return ToxicityModel(weights.astype(np.float32), float(bias))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``threshold``, with their columns as they are."""
    return docs.where(model.score("text") < threshold)


def training_labels(labels: DataFrame) -> DataFrame:
    """The toxicity labels that may be learned from: those of documents outside the held-out fold."""
    return labels.where(id_remainder("doc_id", FOLDS) != 0).select("doc_id", F.col("toxic").alias("label"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``; held-out documents taught nothing."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(docs, training_labels(spark.read.parquet(f"{data_dir}/labels.parquet")))
    scored = docs.select("doc_id", (id_remainder("doc_id", FOLDS) == 0).alias("held_out"),
                         model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
