"""From raw documents to packed training sequences, in five stages.

Toxic documents and those in no recognisable language go, then lines that many
documents share, then all but one of each group of near-duplicates; the rest
is tokenised and packed.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.language import fit_languages, in_known_language
from fleetpulse.llm.line_dedup import batches_by_file, strip_frequent_lines
from fleetpulse.llm.packing import packed_documents
from fleetpulse.llm.scratch import written
from fleetpulse.llm.simhash import without_near_duplicates
from fleetpulse.llm.toxicity import fit_toxicity, without_toxic
from fleetpulse.llm.word_tokens import default_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier, fitted on the labelled ones, calls clean."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return without_toxic(docs, fit_toxicity(docs, labels))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents in which a language of the corpus is found, those that mix several included."""
    return in_known_language(docs, fit_languages(docs))


def strip_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that ten or more documents share out of every text; ``n_chars`` follows."""
    stripped = strip_frequent_lines(docs, batches_by_file(docs))
    return stripped.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one of smallest id, of each near-duplicate group."""
    return without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into sequences of 4096 tokens."""
    return packed_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("line deduplication", strip_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if number < len(STAGES) - 1:
            docs = written(docs, f"stage-{number}")
    return docs
