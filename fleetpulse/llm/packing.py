"""Packing of tokenised documents into sequences of fixed length with little padding.

Documents are dealt at random into groups of bounded size, and each group is
packed by itself: best fit gives the first arrangement, and a local search
improves it.  The search takes the fullest unfinished sequence and fills it
from emptier ones -- it moves a document over, exchanges one for one, or one
for two -- so the sum of squared fills only rises, and the last sequences
run empty.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetpulse.llm.scratch import written
from fleetpulse.llm.word_tokens import default_tokenizer, word_encoder

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
GROUP_PIECES = 20_000


class _Lengths:
    """The pieces of unfinished sequences by length; finds the longest one up to a limit."""

    def __init__(self, capacity: int):
        self.by_length: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.present = 0

    def add(self, piece: int, length: int) -> None:
        self.by_length[length].add(piece)
        self.present |= 1 << length

    def remove(self, piece: int, length: int) -> None:
        self.by_length[length].discard(piece)
        if not self.by_length[length]:
            self.present &= ~(1 << length)

    def longest(self, limit: int) -> int:
        """The greatest length present up to ``limit``, or 0."""
        return max(0, (self.present & ((1 << (limit + 1)) - 1)).bit_length() - 1) if limit > 0 else 0


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest first, each into the fullest bin that still holds it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(room, (lengths[piece], -1))
        if at < len(room):
            left, number = room.pop(at)
            bins[number].append(piece)
        else:
            left, number = capacity, len(bins)
            bins.append([piece])
        if left > lengths[piece]:
            insort(room, (left - lengths[piece], number))
    return bins


def _fill(number: int, bins: list[list[int]], fill: list[int], home: list[int], lengths: list[int], pool: _Lengths,
          capacity: int) -> None:
    """Fill one bin from the emptier ones in the pool until no move or exchange gains."""
    mine = bins[number]

    def move(piece: int, to: int) -> None:
        """Take a piece into this bin, or give one to a bin of the pool."""
        bins[home[piece]].remove(piece)
        fill[home[piece]] -= lengths[piece]
        (pool.remove if to == number else pool.add)(piece, lengths[piece])
        bins[to].append(piece)
        fill[to] += lengths[piece]
        home[piece] = to

    while fill[number] < capacity:
        room = capacity - fill[number]
        gain, plan = pool.longest(room), ()
        for piece in mine:
            length = lengths[piece]
            other = pool.longest(length + room)
            if other - length > gain:
                gain, plan = other - length, (piece, other)
            first = pool.longest(length + room - 1)
            second = pool.longest(length + room - first) if first else 0
            if second and (second != first or len(pool.by_length[first]) > 1) and first + second - length > gain:
                giver = home[min(pool.by_length[first])]
                if fill[giver] - first + length <= capacity:
                    gain, plan = first + second - length, (piece, first, second)
        if gain <= 0:
            break
        if not plan:
            move(min(pool.by_length[gain]), number)
            continue
        first = min(pool.by_length[plan[1]])
        giver = home[first]
        move(first, number)
        if len(plan) == 3:
            move(min(pool.by_length[plan[2]]), number)
        move(plan[0], giver)


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Improve an arrangement until a sweep over the unfinished bins frees none."""
    while True:
        fill = [sum(lengths[p] for p in b) for b in bins]
        home = [0] * len(lengths)
        pool = _Lengths(capacity)
        for number, pieces in enumerate(bins):
            for piece in pieces:
                home[piece] = number
                if fill[number] < capacity:
                    pool.add(piece, lengths[piece])
        for number in sorted((n for n in range(len(bins)) if fill[n] < capacity), key=lambda n: (-fill[n], n)):
            for piece in bins[number]:
                pool.remove(piece, lengths[piece])
            _fill(number, bins, fill, home, lengths, pool, capacity)
        kept = [b for b in bins if b]
        if len(kept) == len(bins):
            return bins
        bins = kept


def token_pieces(text: Column | str, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> Column:
    """The whole text's ids and the ``end`` id, cut every ``capacity`` tokens: an array of ``length, ids_crc32``."""
    @F.arrow_udf("array<struct<length: long, ids_crc32: long>>")
    def run(texts: pa.Array) -> pa.Array:
        step, stop, counts, lengths, sums = 4 * capacity, end.to_bytes(4, "little"), [0], [], []
        for text in texts:
            ids = word_encoder(tokenizer).encode(text.as_py()) + stop
            for at in range(0, len(ids), step):
                part = ids[at: at + step]
                lengths.append(len(part) // 4)
                sums.append(zlib.crc32(part))
            counts.append(len(lengths))
        parts = pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                                           ["length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), parts)

    return run(text)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``.
    Rows with equal ids are separate pieces.  They are dealt by their place in
    the table, not by id, so that a common id can't fill a group; ``pieces``
    must therefore be a written table, which reads the same each time.  At most one sequence per group of
    about ``group_pieces`` rows is wasted against packing all at once.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    columns = pieces.columns
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    # As Arrow tables, since pandas would round long ids beside a null one.
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = rows["length"].to_pylist()
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        order = np.array([p for b in bins for p in b], dtype=np.int64)
        sizes = [len(b) for b in bins]
        held = np.array(lengths, dtype=np.int64)[order]
        begin = np.cumsum(held) - held
        first = np.cumsum(sizes) - sizes
        sequence = (key[0].as_py() << 32) + np.repeat(np.arange(len(bins)), sizes)
        return (rows.select(columns).take(pa.array(order)).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(begin - np.repeat(begin[first], sizes))))

    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return pieces.groupBy(dealt.alias("dealt")).applyInArrow(run, schema)


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, one row per piece.

    Only documents longer than a sequence are cut.  A null or empty text is
    the end token alone.  An empty table gives an empty result.
    """
    cut = docs.select("doc_id", F.posexplode(token_pieces("text", tokenizer, capacity)).alias("piece", "part"))
    pieces = cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                        "part.length", "part.ids_crc32")
    return pack(written(pieces, "pieces"), capacity)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document into sequences of 4096 tokens, each document followed by an end token."""
    return packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer or default_tokenizer())
