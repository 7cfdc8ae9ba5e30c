"""Which tokens of two tokenizers cover the same text, per document and over a whole corpus.

Tokens of both tokenizers are linked where their bytes overlap.  Most stand
alone on exactly the same bytes on both sides.  For those an array gives the
second tokenizer's id for each id of the first, so that documents are counted
in one vector as long as the vocabulary.  Only the other links are shuffled,
as pairs of ids.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.byte_bpe import SPLIT_PATTERN
from fleetpulse.llm.hot_keys import join_totals
from fleetpulse.llm.scratch import written

BYTES_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def byte_alphabet() -> dict[str, int]:
    """The characters by which a byte-level tokenizer file writes bytes.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


class Aligner:
    """Encodes texts by a byte-level tokenizer (A) and by a SentencePiece model (B), and compares the borders.

    B begins every text with a space of its own, so A gets one as well.
    """

    def __init__(self, bytes_file: str, pieces_file: str):
        with open(bytes_file, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        alphabet = byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, token)): number for token, number in vocabulary.items()}
        self.encode_a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={}).encode_ordinary
        model = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        self.encode_b = model.encode
        pieces = [model.id_to_piece(n) for n in range(len(model))]
        self.tokens_b = [bytes([int(piece[3:5], 16)]) if model.is_byte(n) else piece.replace("▁", " ").encode()
                         for n, piece in enumerate(pieces)]
        self.size_a = max(ranks.values()) + 1
        self.lengths_a = np.zeros(self.size_a, np.int64)
        self.lengths_b = np.array([*map(len, self.tokens_b)])
        # For every A id the B id of the same bytes, a whole piece before a single byte; -1 without one.
        by_bytes = {self.tokens_b[n]: n for byte in (True, False) for n in range(len(model))
                    if model.is_byte(n) is byte and not model.is_control(n) and not model.is_unknown(n)}
        self.same = np.full(self.size_a, -1)
        for token, number in ranks.items():
            self.lengths_a[number] = len(token)
            self.same[number] = by_bytes.get(token, -1)
        # How an id is written within a group and at its end, in eight bytes each.
        self.digits = np.array([f"{n}{end}" for ids, ends in ((self.size_a, ",|"), (len(pieces), ",;"))
                                for n in range(ids) for end in ends], "S8").view(np.int64)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none if the text is empty or one of them doesn't keep its bytes."""
        if text:
            b = self.encode_b(text)
            if b"".join(map(self.tokens_b.__getitem__, b)) == b" " + text.encode():
                return np.array(self.encode_a(" " + text)), np.array(b)
        return np.empty(0, np.int64), np.empty(0, np.int64)


class Overlaps:
    """The overlaps of two token sequences over the same bytes, one for each stretch between neighbouring borders."""

    def __init__(self, both: Aligner, a: np.ndarray, b: np.ndarray):
        self.both, self.a, self.b = both, a, b
        ends_a, ends_b = np.cumsum(both.lengths_a[a]), np.cumsum(both.lengths_b[b])
        borders = np.zeros(int(ends_a[-1]) + 1 if len(a) else 1, np.uint8)
        borders[ends_a] = 1
        borders[ends_b] |= 2
        kinds = borders[borders > 0]
        # Whether an A token, a B token or both end with the overlap, and how many have ended by then.
        self.ends_a, self.ends_b, self.ends_both = (kinds & 1).view(bool), (kinds >> 1).view(bool), kinds == 3
        self.done_a, self.done_b = np.cumsum(self.ends_a), np.cumsum(self.ends_b)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """A id and B id of every overlap."""
        return self.a[self.done_a - self.ends_a], self.b[self.done_b - self.ends_b]

    def groups(self) -> list[dict[str, list[int]]]:
        """The shortest stretches that both tokenizers cut out, with the ids of each side."""
        sides = np.split(self.a, self.done_a[self.ends_both])[:-1], np.split(self.b, self.done_b[self.ends_both])[:-1]
        return [{"a": x.tolist(), "b": y.tolist()} for x, y in zip(*sides)]

    def group_text(self) -> bytes:
        """All groups written as ``a1,a2|b1;a3|b2,b3``."""
        group = np.cumsum(self.ends_both) - self.ends_both
        of_a, of_b = group[self.ends_a], group[self.ends_b]
        order = np.empty(len(self.a) + len(self.b), np.int64)
        b_before = np.concatenate([[0], self.done_b[self.ends_both]])[of_a]
        order[np.arange(len(self.a)) + b_before] = 2 * self.a + self.ends_both[self.ends_a]
        a_before = self.done_a[self.ends_both][of_b]
        order[np.arange(len(self.b)) + a_before] = 2 * (self.both.size_a + self.b) + self.ends_both[self.ends_b]
        return self.both.digits[order].tobytes().translate(None, b"\0")[:-1]


@lru_cache(maxsize=1)
def aligner(bytes_file: str, pieces_file: str) -> Aligner:
    """The aligner of two tokenizer files, loaded once in each Python worker."""
    return Aligner(bytes_file, pieces_file)


def aligned_groups(text: Column | str, bytes_file: str, pieces_file: str) -> Column:
    """The groups of a text as ``array<struct<a: array<int>, b: array<int>>>``, in order; empty without tokens."""
    @F.arrow_udf("array<struct<a: array<int>, b: array<int>>>")
    def run(texts: pa.Array) -> pa.Array:
        both = aligner(bytes_file, pieces_file)
        kind = pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))]))
        return pa.array([Overlaps(both, *both.encode(t.as_py())).groups() for t in texts], kind)

    return run(text)


def document_links(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """The links of every document, written to the shared work folder.

    One row per row of ``docs`` with a number of its own (``row``), its
    ``doc_id``, the counts ``n_a, n_b, n_groups, n_links``, a digest of the
    groups, and its different links with how often each occurs: ``same`` has
    the A ids linked with the B id of the same bytes, ``pairs`` all others.
    Null, empty and unencodable texts have zeros, an empty digest and no links.
    """
    @F.arrow_udf("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, same_a array<int>, "
                 "same_n array<int>, pair_a array<int>, pair_b array<int>, pair_n array<int>")
    def run(texts: pa.Array) -> pa.Array:
        both = aligner(bytes_file, pieces_file)
        counts: list[tuple] = []
        digests, lists = [], [[] for _ in range(5)]
        for text in texts:
            a, b = both.encode(text.as_py())
            found = Overlaps(both, a, b)
            digests.append(hashlib.sha256(found.group_text()).hexdigest() if len(a) else "")
            link_a, link_b = found.links()
            counts.append((len(a), len(b), np.count_nonzero(found.ends_both), len(link_a)))
            pairs, times = np.unique(link_a << 32 | link_b, return_counts=True)
            a, b = pairs >> 32, pairs & 0xFFFFFFFF
            same = both.same[a] == b
            for column, values in zip(lists, (a[same], times[same], a[~same], b[~same], times[~same])):
                column.append(values)
        numbers = np.array(counts, np.int64).reshape(-1, 4).T
        columns = [pa.array(n) for n in numbers] + [pa.array(digests, pa.string())]
        for column in lists:
            ends = np.cumsum([0, *map(len, column)]).astype(np.int32)
            values = np.concatenate(column) if column else np.empty(0)
            columns.append(pa.ListArray.from_arrays(ends, values.astype(np.int32)))
        return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "same_a",
                                                    "same_n", "pair_a", "pair_b", "pair_n"])

    found = docs.select("doc_id", run("text").alias("found")).select("doc_id", "found.*")
    return written(found.withColumn("row", F.monotonically_increasing_id()), "links")


def same_documents(links: DataFrame, size: int) -> DataFrame:
    """In how many documents each A id is linked with the B id of the same bytes: ``a_id, documents``.

    Every task counts in one vector with ``size`` places.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["a_id", "documents"])

    counted = links.select("same_a").mapInArrow(count, "a_id long, documents long")
    return counted.groupBy("a_id").agg(F.sum("documents").alias("documents"))


def _pair_rows(links: DataFrame) -> DataFrame:
    zipped = F.arrays_zip(F.col("pair_a").alias("a_id"), F.col("pair_b").alias("b_id"), F.col("pair_n").alias("n"))
    return links.select("row", F.inline(zipped))


def pair_documents(links: DataFrame) -> DataFrame:
    """In how many documents each pair of ids of different bytes is linked: ``a_id, b_id, documents``."""
    return _pair_rows(links).groupBy("a_id", "b_id").agg(F.count("*").alias("documents"))


def align_documents(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """How well the links of each document agree with those of all documents.

    ``docs`` has ``doc_id`` and ``text``.  A pair of ids counts as many times
    as documents hold it linked, repeated rows each for themselves.
    ``count_sum`` adds up the counts of a document's links, and ``n_best`` is the number of links
    whose count no other partner of their A id exceeds.  The counts and digest
    of :func:`document_links` come along.  An empty table gives an empty result.
    """
    links = document_links(docs, bytes_file, pieces_file)
    size = aligner(bytes_file, pieces_file).size_a
    same = same_documents(links, size)
    pairs = written(pair_documents(links), "pairs")
    # No more rows than A has ids.
    best = (same.unionByName(pairs.select("a_id", "documents")).groupBy("a_id").agg(F.max("documents").alias("best")))
    table = best.join(same, "a_id", "left").select("a_id", "best", F.coalesce("documents", F.lit(0))).toArrow()
    ids = table.column(0).to_numpy()
    of_best, of_same = np.zeros(size, np.int64), np.zeros(size, np.int64)
    of_best[ids], of_same[ids] = table.column(1).to_numpy(), table.column(2).to_numpy()

    @F.arrow_udf("n_best long, count_sum long")
    def score_same(a_ids: pa.Array, times: pa.Array) -> pa.Array:
        flat, n = a_ids.flatten().to_numpy(zero_copy_only=False), times.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum([0, *a_ids.value_lengths().to_pylist()])
        sums = [np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
                for values in (n * (of_same[flat] == of_best[flat]), n * of_same[flat])]
        return pa.StructArray.from_arrays([pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums], ["n_best", "count_sum"])

    known = pairs.join(F.broadcast(best), "a_id").select("a_id", "b_id", "documents",
                                                         (F.col("documents") == F.col("best")).alias("is_best"))
    scored = join_totals(_pair_rows(links), known, ["a_id", "b_id"], "documents")
    by_row = scored.groupBy("row").agg(F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("more_best"),
                                       F.sum(F.col("n") * F.col("documents")).alias("more_sum"))
    return links.withColumn("same", score_same("same_a", "same_n")).join(by_row, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("same.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("same.count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Align the two tokenizers over the ``documents`` table, one row per document.

    ``folder`` holds the tokenizer files; it defaults to the one that the
    environment variable TOKENIZER_DIR names.
    """
    where = folder or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return align_documents(docs, os.path.join(where, BYTES_FILE), os.path.join(where, PIECES_FILE))
