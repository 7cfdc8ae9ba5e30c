"""Language of a text by error-correcting output codes over character n-grams.

Every language has a codeword of bits.  One binary n-gram classifier per bit
predicts it, and decoding picks the language whose codeword costs least, each
bit's loss weighted by how reliable its classifier was.  Texts whose two best
codewords cost nearly the same are flagged as ambiguous.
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

GRAM_SIZES = (2, 4)
BUCKET_BITS = 16
TRAINING_ROWS_PER_LANGUAGE = 600
FOLDS = 3
UNKNOWN = "und"


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of bits per language, as far apart as chance finds them; no bit is constant or repeats another's split.

    Up to five languages get every possible split, more get 15 or more bits.
    """
    if languages <= 5:
        splits = np.arange(1, max(2, 1 << max(0, languages - 1)))
        return ((splits[None, :] >> np.arange(languages)[:, None]) & 1).astype(np.int8)
    bits, random = max(15, 5 * int(np.ceil(np.log2(languages)))), np.random.default_rng(seed)
    best, best_gap = None, -1
    for _ in range(200):
        code = random.integers(0, 2, (languages, bits), dtype=np.int8)
        gap = min((code[i] != code[i + 1:]).sum(axis=1).min() for i in range(languages - 1))
        if gap > best_gap and ((0 < code.sum(axis=0)) & (code.sum(axis=0) < languages)).all():
            best, best_gap = code, gap
    return best


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` (bucket by bit), ``bias`` and ``trust`` by bit, and each of the ``languages``' ``code``."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its share of belief and the lead over the second, for rows of bit margins."""
        signs = 2.0 * self.code - 1.0
        loss = np.logaddexp(0.0, -margins[:, None, :] * signs[None]) @ self.trust
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        belief /= belief.sum(axis=1, keepdims=True)
        ranked = np.sort(belief, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if belief.shape[1] > 1 else 0.0)
        return belief.argmax(axis=1), ranked[:, -1], lead

    def identify(self, text: Column | str, min_lead: float = 0.1) -> Column:
        """A struct ``lang, score, ambiguous`` for the whole text.

        ``lang`` is ``und`` with score 0 for texts that are null or hold no
        letter.  ``ambiguous`` says that the second-best language comes within
        ``min_lead`` of the best; it is false for ``und``.
        """
        model = self
        kind = "lang string, score double, ambiguous boolean"
        column = F.col(text) if isinstance(text, str) else text

        @F.arrow_udf(kind)
        def run(texts: pa.Array) -> pa.Array:
            rows = [row_sums(model.weights[ids], sizes) / np.sqrt(np.maximum(sizes, 1))[:, None]
                    for ids, sizes in gram_sets(texts, GRAM_SIZES, BUCKET_BITS)]
            if not rows:
                return pa.StructArray.from_arrays([pa.array([], pa.string()), pa.array([], pa.float64()),
                                                   pa.array([], pa.bool_())], ["lang", "score", "ambiguous"])
            best, score, lead = model.decode(np.concatenate(rows) + model.bias)
            names = pa.array(model.languages, pa.string()).take(pa.array(best))
            return pa.StructArray.from_arrays([names, pa.array(score), pa.array(lead < min_lead)],
                                              ["lang", "score", "ambiguous"])

        nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
        if not self.languages:
            return nothing
        return F.when(F.coalesce(column.rlike(r"\p{L}"), F.lit(False)), run(column)).otherwise(nothing)


def fit_languages(docs: DataFrame, rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE,
                  penalty: float = 1e-4) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of up to ``rows_per_language`` documents of each language.

    Rows without a language or text are not used.  Without any, the model
    calls every text ``und``.
    """
    labels = docs.where("text is not null").select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs.withColumn("label", F.col("lang")), labels, rows_per_language, on=("doc_id", "label")).select("label", gram_buckets("text", GRAM_SIZES, BUCKET_BITS).alias("buckets")).toArrow()
    names = sorted(set(sample["label"].to_pylist()))
    place = {n: i for i, n in enumerate(names)}
    y = np.array([place[n] for n in sample["label"].to_pylist()], dtype=np.int64)
    found = [np.frombuffer(b, "<i4") for b in sample["buckets"].to_pylist()]
    sizes = np.array([len(x) for x in found], dtype=np.int64)
    ids = np.concatenate([np.zeros(0, np.int32), *found])
    code = codewords(len(names))
    bits = code.shape[1] if len(names) > 1 else 0
    weights, bias, trust = np.zeros((1 << BUCKET_BITS, bits)), np.zeros(bits), np.ones(bits)
    value = np.repeat(1.0 / np.sqrt(np.maximum(sizes, 1)), sizes)
    for bit in range(bits):
        goal = code[y, bit].astype(np.float64)
        weights[:, bit], bias[bit] = fit_logistic(ids, sizes, goal, np.ones(1 << BUCKET_BITS), penalty, value=value)
        margin = row_sums(weights[ids, bit] * value, sizes) + bias[bit]
        wrong = (((margin >= 0) != (goal == 1)).sum() + 1) / (len(goal) + 2)
        trust[bit] = np.log((1 - wrong) / wrong)
    trust = trust / trust.mean() if bits else trust
    return LanguageModel(names, code[:, :bits], weights.astype(np.float32), bias, trust)


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language is found, with their columns as they are.

    Ambiguous texts stay: they are in one of the model's languages or mix several.
    """
    return docs.where(model.identify("text")["lang"] != UNKNOWN)


def language_training_rows(docs: DataFrame) -> DataFrame:
    """The documents that may be learned from: those outside the held-out fold."""
    return docs.where(id_remainder("doc_id", FOLDS) != 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score, ambiguous``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(language_training_rows(docs))
    found = docs.select("doc_id", (id_remainder("doc_id", FOLDS) == 1).alias("held_out"),
                        model.identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
