"""Hashed character n-grams of whole texts, over the UTF-8 bytes of an Arrow block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.llm.shingles import _LOWER, text_blocks

_SPREAD = np.uint64(0x9E3779B97F4A7C15)  # 2^64 over the golden ratio: spreads neighbouring values over all buckets


def gram_ids(offsets: np.ndarray, data: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document of every run of ``size`` (up to 8) bytes in a block; A-Z count as a-z, all blanks as one kind."""
    sizes = np.diff(offsets)
    docs = np.repeat(np.arange(len(sizes)), np.maximum(sizes - size + 1, 0))
    if not len(docs):
        return np.zeros(0, np.int64), docs
    text = np.concatenate([_LOWER[data], np.zeros(8, np.uint8)])
    runs = np.ndarray(len(data), dtype="<u8", buffer=text, strides=(1,)) << np.uint64(64 - 8 * size)
    inside = np.ones(len(data), dtype=bool)
    for back in range(1, size):
        inside[np.maximum(offsets[1:] - back, offsets[:-1])[sizes > 0]] = False
    return ((runs[inside] + np.uint64(size)) * _SPREAD >> np.uint64(64 - bits)).astype(np.int64), docs


def gram_sets(texts: pa.Array, sizes: tuple[int, ...], bits: int, block_bytes: int = 1 << 18
              ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block: the distinct n-gram buckets of its documents, one after another, and how many each has."""
    for _, offsets, data in text_blocks(texts, block_bytes):
        keys = np.concatenate([docs << bits | ids for ids, docs in (gram_ids(offsets, data, n, bits) for n in sizes)])
        keys.sort()
        keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
        yield keys & ((1 << bits) - 1), np.bincount(keys >> bits, minlength=len(offsets) - 1)


def row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over consecutive rows of the given sizes; rows of size 0 give 0."""
    out = np.zeros((len(sizes), *values.shape[1:]))
    filled = np.flatnonzero(sizes)
    if len(filled):
        out[filled] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[filled], axis=0)
    return out


def gram_buckets(text: Column | str, sizes: tuple[int, ...], bits: int) -> Column:
    """The distinct n-gram buckets of each whole text, as little-endian 32-bit numbers in a binary value."""
    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for ids, counts in gram_sets(texts, sizes, bits):
            rows += [part.astype("<i4").tobytes() for part in np.split(ids, np.cumsum(counts)[:-1])]
        return pa.array(rows, pa.binary())

    return run(text)
