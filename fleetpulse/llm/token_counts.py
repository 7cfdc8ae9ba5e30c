"""How many tokens a corpus has under every context limit, from an exact histogram of document lengths.

Documents are counted by encoded length; sums over all greater lengths then
answer totals, quantiles and truncated totals for any limit without another
pass over the texts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.scratch import written
from fleetpulse.llm.word_tokens import default_tokenizer, word_encoder

BLOCK = 4096


def token_length(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens of the whole text; 0 for a null text."""
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([len(word_encoder(tokenizer).encode(t.as_py())) // 4 for t in texts], pa.int64())

    return run(text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``: the answers for a context limit of that many tokens.

    ``documents`` have exactly this length and ``documents_longer`` more;
    ``tokens_longer`` is the total length of the longer ones.  Cut to the limit,
    all documents together keep ``tokens_within_limit`` tokens.
    ``share_not_longer`` is the share of documents that fit whole.  Null lengths
    are left out; an empty table gives an empty result.

    Lengths are summed in blocks first, so that no task sees all of them.
    """
    counts = written(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
                     .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "lengths")
    # Only now: a filter in front of the counts would make Spark compute every length twice.
    counts = counts.where("n_tokens is not null")
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("n"), F.sum(F.expr("documents * n_tokens")).alias("t"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    later = blocks.select("block", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
                          F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
                          F.sum("n").over(whole).alias("n_all"), F.sum("t").over(whole).alias("t_all"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    rows = counts.join(later, "block").select(
        "n_tokens", "documents", "n_all", "t_all",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("n_above")).alias("documents_longer"),
        (F.coalesce(F.sum(F.expr("documents * n_tokens")).over(longer), F.lit(0)) + F.col("t_above"))
        .alias("tokens_longer"))
    return rows.select(
        "n_tokens", "documents", "documents_longer", "tokens_longer",
        F.expr("t_all - tokens_longer + documents_longer * n_tokens").alias("tokens_within_limit"),
        F.expr("(n_all - documents_longer) / n_all").alias("share_not_longer"))


def tokens_within(histogram: DataFrame, limit: int) -> int:
    """Tokens that all documents keep when cut to ``limit``, which need not be a length that occurs."""
    below = histogram.where(F.col("n_tokens") <= limit).orderBy(F.desc("n_tokens")).first()
    if below:
        return below["tokens_within_limit"] + below["documents_longer"] * (limit - below["n_tokens"])
    return limit * (histogram.agg(F.sum("documents")).first()[0] or 0)


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed; None without documents."""
    return histogram.where(F.col("share_not_longer") >= share).agg(F.min("n_tokens")).first()[0]


def document_token_lengths(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The length histogram of all documents, one row per length that occurs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return length_histogram(docs.select(token_length("text", tokenizer or default_tokenizer()).alias("n_tokens")))
