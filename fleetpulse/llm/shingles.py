"""Word-shingle hashes and SimHash fingerprints of a block of UTF-8 texts, computed with numpy.

A block is the data buffer of an Arrow string array: all words, shingles and
hashes of its documents are found with whole-array operations, so no Python
code runs per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SEED = 42
_MASK = (1 << 64) - 1
# The five primes of the public XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[_SPACE] = 0x20
# For each byte, its eight bits as the eight byte lanes of a 64-bit counter (lowest bit in the lowest lane).
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view("<u8")[:, 0]


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def _round(acc: np.ndarray | np.uint64, lane: np.ndarray) -> np.ndarray:
    return _rotl(acc + lane * _P2, 31) * _P1


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = SEED) -> np.ndarray:
    """XXH64 of every slice ``data[start:end]``; ``data`` needs 8 spare bytes behind the last slice."""
    words = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    size = (ends - starts).astype(np.uint64)
    at, left = starts.copy(), ends - starts
    h = np.full(len(starts), (seed + int(_P5)) & _MASK, dtype=np.uint64)
    if len(long := np.flatnonzero(left >= 32)):
        acc = [np.full(len(long), v & _MASK, dtype=np.uint64)
               for v in (seed + int(_P1) + int(_P2), seed + int(_P2), seed, seed - int(_P1))]
        live = np.arange(len(long))
        while len(live):
            rows = long[live]
            for k in range(4):
                acc[k][live] = _round(acc[k][live], words[at[rows] + 8 * k])
            at[rows] += 32
            left[rows] -= 32
            live = live[left[rows] >= 32]
        merged = _rotl(acc[0], 1) + _rotl(acc[1], 7) + _rotl(acc[2], 12) + _rotl(acc[3], 18)
        for a in acc:
            merged = (merged ^ _round(np.uint64(0), a)) * _P1 + _P4
        h[long] = merged
    h += size
    live = np.flatnonzero(left >= 8)
    while len(live):
        h[live] = _rotl(h[live] ^ _round(np.uint64(0), words[at[live]]), 27) * _P1 + _P4
        at[live] += 8
        left[live] -= 8
        live = live[left[live] >= 8]
    live = np.flatnonzero(left >= 4)
    h[live] = _rotl(h[live] ^ ((words[at[live]] & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
    at[live] += 4
    left[live] -= 4
    live = np.flatnonzero(left)
    while len(live):
        h[live] = _rotl(h[live] ^ (data[at[live]].astype(np.uint64) * _P5), 11) * _P1
        at[live] += 1
        left[live] -= 1
        live = live[left[live] > 0]
    h ^= h >> np.uint64(33)
    h *= _P2
    h ^= h >> np.uint64(29)
    h *= _P3
    return h ^ (h >> np.uint64(32))


def text_blocks(texts: pa.Array, block_bytes: int):
    """Cut a string array into ``(first row, offsets, data)`` blocks of about ``block_bytes``; a text is never cut."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, offsets[row: stop + 1] - offsets[row], data[offsets[row]: offsets[stop]]
        row = stop


def shingle_hashes(offsets: np.ndarray, data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of a block, and how many each document has.

    Words are runs of non-blank bytes with A-Z lower-cased, joined by one
    space.  A document of fewer than ``width`` words has one shingle, its whole
    word sequence; one without words has none.
    """
    docs = len(offsets) - 1
    blank = _SPACE[data]
    before = np.empty_like(blank)
    before[:1] = True
    before[1:] = blank[:-1]
    begins = before.copy()
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    first = np.flatnonzero(begins & ~blank)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(docs, np.int64)
    after = np.empty_like(blank)
    after[-1:] = True
    after[:-1] = blank[1:] | begins[1:]
    last = np.flatnonzero(after & ~blank)
    keep = ~(blank & before)
    place = np.cumsum(keep) - 1
    packed = np.concatenate([_LOWER[data][keep], np.zeros(8, np.uint8)])
    starts, ends = place[first], place[last] + 1
    words = np.searchsorted(first, offsets)
    count = np.diff(words)
    shingles = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    total = int(shingles.sum())
    within = np.arange(total) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    head = np.repeat(words[:-1], shingles) + within
    tail = np.minimum(head + width, np.repeat(words[1:], shingles)) - 1
    return xxh64(packed, starts[head], ends[tail]), shingles


def simhash(hashes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint per document: a bit is set if set in more than half of its hashes; no hashes give 0."""
    out = np.zeros(len(shingles), dtype=np.uint64)
    full = np.flatnonzero(shingles)
    if not len(full):
        return out
    begin = np.cumsum(shingles) - shingles
    lanes = _LANES[hashes.view(np.uint8).reshape(-1, 8)]
    parts = -(-shingles[full] // 255)  # a byte lane counts to 255
    part_first = np.cumsum(parts) - parts
    cut = np.repeat(begin[full], parts) + 255 * (np.arange(int(parts.sum())) - np.repeat(part_first, parts))
    ones = np.add.reduceat(lanes, cut, axis=0).view(np.uint8).reshape(-1, 64)
    ones = np.add.reduceat(ones, part_first, axis=0, dtype=np.int64)
    bits = 2 * ones > shingles[full][:, None]
    out[full] = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprints(texts: pa.Array, width: int, block_bytes: int = 1 << 19) -> np.ndarray:
    """The SimHash fingerprint of every text (null counts as empty)."""
    found = [simhash(*shingle_hashes(offsets, data, width)) for _, offsets, data in text_blocks(texts, block_bytes)]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)
