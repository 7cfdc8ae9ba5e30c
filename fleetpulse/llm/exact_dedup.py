"""Exact duplicates by stateful streaming: new files are compared with everything that ever came before.

The stream keeps one state per text digest, on disk and without expiry: the
smallest document id, where its content lies, and how many documents share
the digest.  Documents that hit an existing digest are then compared with that
content byte by byte, so equal digests of different texts do no harm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.scratch import written
from fleetpulse.session import new_run_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, every state partition reserves megabytes of disk however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
BATCH_BYTES = str(10 ** 12)
# By default the file stream ignores new files that are a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def one_space(text: Column | str) -> Column:
    """The text with each run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    """The SHA-256 digest of a text as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def stream_digests(spark: SparkSession, path: str, digest: Callable[[Column], Column], state_dir: str,
                   **options: str) -> DataFrame:
    """Run all files under ``path`` that the state in ``state_dir`` hasn't seen through it; returns every digest.

    Columns ``digest``, ``keep`` (``doc_id`` and ``file`` of the first content
    by id) and ``documents``.  Run again with the same folder, it reads only
    files that were added since, however old their modification times are.
    """
    docs = spark.read.parquet(path)
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        folder, name = path.rstrip("/").rsplit("/", 1)  # as a pattern, a path may also be a single file
        options = {"maxFileAge": MAX_FILE_AGE} | options
        stream = spark.readStream.schema(docs.schema).options(**options).parquet(f"{folder}/{{{name}}}")
        states = (stream.select(digest(one_space("text")).alias("digest"), F.col("doc_id").isNull().alias("no_id"),
                                "doc_id", F.col("_metadata.file_path").alias("file"))
                  .groupBy("digest").agg(F.min(F.struct("no_id", "doc_id", "file")).alias("keep"),
                                         F.count("*").alias("documents")))
        changes = f"{state_dir}/changes"

        def save(rows: DataFrame, batch: int) -> None:
            rows.write.mode("overwrite").parquet(f"{changes}/batch={batch}")

        query = (states.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/checkpoint")
                 .trigger(availableNow=True).foreachBatch(save).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    found = spark.read.schema(states.schema).parquet(changes)
    return found.groupBy("digest").agg(F.min("keep").alias("keep"), F.max("documents").alias("documents"))


def exact_duplicates(spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256,
                     state_dir: str | None = None, **options: str) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal if identical after every run of white space became one
    space; null counts as empty.  Of equal texts the smallest ``doc_id`` stays.
    Rows without an id are kept only if their whole group has none.  Of rows
    that repeat an id and text, all are marked alike.  An empty table gives an
    empty result.  ``options`` go to the stream reader, such as
    ``maxFilesPerTrigger``.
    """
    options = {"maxBytesPerTrigger": BATCH_BYTES} if not options else options
    groups = stream_digests(spark, path, digest, state_dir or new_run_dir(spark, "llm/digests"), **options)
    docs = spark.read.parquet(path).select("doc_id", one_space("text").alias("text"),
                                           F.col("_metadata.file_path").alias("file"))
    met = docs.withColumn("digest", digest(F.col("text"))).join(groups, "digest")
    is_first = F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("file") == F.col("keep.file"))
    content = met.where((F.col("documents") > 1) & is_first).groupBy("digest").agg(F.min("text").alias("content"))
    # Null for what equals the kept content; other texts of the same digest form groups of their own.
    other = F.when(~is_first & (F.col("text") != F.col("content")), F.col("text"))
    checked = written(met.join(content, "digest", "left").select("doc_id", "digest", other.alias("other")), "checked")
    sizes = checked.groupBy(F.col("digest").alias("d"), F.col("other").alias("o")).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    same = (F.col("digest") == F.col("d")) & F.col("other").eqNullSafe(F.col("o"))
    return checked.join(sizes, same).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate group of every document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    found = exact_duplicates(spark, f"{data_dir}/documents.parquet")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
