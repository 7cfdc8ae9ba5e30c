"""Document quality from a linear-chain conditional random field that calls every line good or bad.

A line is described by the make-up of its characters and that of its two
neighbours.  The chain adds how likely a good line follows a good or bad one.
Forward-backward gives each line's chance of being good; weighted by length,
these chances make up the quality of the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.fitting import minimise, sigmoid
from fleetpulse.llm.grams import row_sums
from fleetpulse.llm.sampling import id_remainder, labelled_sample
from fleetpulse.llm.shingles import text_blocks, xxh64

TRAINING_ROWS_PER_LABEL = 3000
TRAINING_CHAIN = 200
# Chains are scored in groups whose padded tables hold about so many lines.
GROUP_LINES = 1 << 16
FOLDS = 3

# Kinds of bytes whose shares describe a line; what is in none of them is a control character.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\v\f\r", b".,", b"!", b"?;:",
         b"'\"()-", b"|", b"*#$%&@^~+=", b"<>[]{}/\\_`", bytes(range(128, 256))]
_KIND = np.full(256, len(KINDS), dtype=np.int64)
for _number, _members in enumerate(KINDS):
    _KIND[list(_members)] = _number


def _repeated_words(data: np.ndarray, starts: np.ndarray, line: np.ndarray, blank: np.ndarray) -> np.ndarray:
    """The lines of all words that equal the word before them in their line."""
    if len(starts) < 2:
        return np.zeros(0, dtype=np.int64)
    ends = np.flatnonzero(~blank & np.append(blank[1:] | (line[1:] != line[:-1]), True)) + 1
    size = (ends - starts).astype(np.uint64)
    padded = np.append(data, np.zeros(8, np.uint8))
    heads = np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))[starts]
    heads = heads << (np.uint64(64) - np.uint64(8) * np.minimum(size, 8))
    same = (heads[1:] == heads[:-1]) & (size[1:] == size[:-1]) & (line[starts[1:]] == line[starts[:-1]])
    # Equal beginnings; of longer words, the whole ones are compared by their hashes.
    long = np.flatnonzero(same & (size[1:] > 8))
    if len(long):
        same[long] = xxh64(padded, starts[long], ends[long]) == xxh64(padded, starts[long + 1], ends[long + 1])
    return line[starts[1:]][same]


def line_makeup(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Own features of every line of a block, the number of lines of each document, and each line's length in bytes."""
    ends = np.flatnonzero(data == 10)
    lines = np.diff(np.searchsorted(ends, offsets)) + 1
    total = int(lines.sum())
    # A byte's line: newlines before it, plus one for each document before it.
    line = np.cumsum(data == 10) - (data == 10) + np.repeat(np.arange(len(lines)), np.diff(offsets))
    text = data != 10
    kinds = np.bincount(line[text] * (len(KINDS) + 1) + _KIND[data[text]], minlength=total * (len(KINDS) + 1))
    kinds = kinds.reshape(total, -1).astype(np.float64)
    size = kinds.sum(axis=1)
    blank = np.isin(data, (9, 10, 11, 12, 13, 32))
    begins = ~blank & np.append(True, blank[:-1] | (line[1:] != line[:-1]))[: len(data)]
    words = np.bincount(line[begins], minlength=total)
    again = np.bincount(_repeated_words(data, np.flatnonzero(begins), line, blank), minlength=total)
    own = np.column_stack([kinds / np.maximum(size, 1)[:, None], again / np.maximum(words, 1), np.log1p(size) / 5,
                           np.minimum(size / np.maximum(words, 1), 30) / 10, size == 0])
    return own, lines, size


def _borders(lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which lines are the first and the last of their document."""
    first = np.zeros(int(lines.sum()), dtype=bool)
    first[np.cumsum(lines) - lines] = True
    return first, np.append(first[1:], True)[:len(first)]


def line_features(own: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """The features of every line, those of the lines above and below it, and its place."""
    first, last = _borders(lines)
    above = np.where(first[:, None], 0.0, np.roll(own, 1, axis=0))
    below = np.where(last[:, None], 0.0, np.roll(own, -1, axis=0))
    return np.column_stack([own, above, below, first, last, np.ones(len(own))])


def line_scores(own: np.ndarray, lines: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``line_features(own, lines) @ weights`` without the table of all features."""
    first, last = _borders(lines)
    mine, above, below = (own @ weights[:-3].reshape(3, -1).T).T
    return (mine + np.where(first, weights[-3], np.roll(above, 1)) + np.where(last, weights[-2], np.roll(below, -1))
            + weights[-1])


def _padded(values: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line values as a (line, document) table, and which places are filled."""
    filled = np.arange(lines.max())[:, None] < lines[None]
    table = np.zeros(filled.shape)
    table.T[filled.T] = values
    return table, filled


def chain(scores: np.ndarray, lines: np.ndarray, moves: np.ndarray,
          count_moves: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Forward-backward over many chains: each line's chance of being good, log partitions, expected moves.

    The moves are only needed for fitting.  ``scores`` are the lines' log odds for good (state 1) against bad (state
    0), ``moves[i, j]`` the weight of state j behind state i.
    """
    table, filled = _padded(scores, lines)
    steps, docs = table.shape
    ahead, behind = np.zeros((steps, docs, 2)), np.zeros((steps, docs, 2))
    ahead[0, :, 1] = table[0]
    for t in range(1, steps):
        step = np.logaddexp(ahead[t - 1, :, :1] + moves[0], ahead[t - 1, :, 1:] + moves[1])
        step[:, 1] += table[t]
        ahead[t] = np.where(filled[t][:, None], step, ahead[t - 1])
    total = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
    for t in range(steps - 2, -1, -1):
        later = behind[t + 1].copy()
        later[:, 1] += table[t + 1]
        step = np.logaddexp(later[:, :1] + moves[:, 0], later[:, 1:] + moves[:, 1])
        behind[t] = np.where(filled[t + 1][:, None], step, 0.0)
    good = np.exp(np.minimum(ahead[:, :, 1] + behind[:, :, 1] - total, 0.0))
    if not count_moves:
        return good.T[filled.T], total, None
    later = behind[1:].copy()
    later[:, :, 1] += table[1:]
    pairs = np.exp(np.minimum(ahead[:-1, :, :, None] + moves + later[:, :, None] - total[:, None, None], 0.0))
    return good.T[filled.T], total, (pairs * filled[1:, :, None, None]).sum(axis=(0, 1))


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the line features, the chain's ``moves``, and ``scale`` and ``shift`` of the final score."""

    weights: np.ndarray
    moves: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def good_share(self, own: np.ndarray, lines: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Length-weighted mean chance of a good line, by document."""
        scores, good = line_scores(own, lines, self.weights), np.zeros(len(own))
        begin, order, at = np.cumsum(lines) - lines, np.argsort(-lines, kind="stable"), 0
        while at < len(order):  # chains of like length, so that little is padding
            part = order[at: at + max(1, min(256, GROUP_LINES // int(lines[order[at]])))]
            rows = np.repeat(begin[part] - (np.cumsum(lines[part]) - lines[part]), lines[part]) + np.arange(lines[part].sum())
            good[rows] = chain(scores[rows], lines[part], self.moves, count_moves=False)[0]
            at += len(part)
        return row_sums(good * (size + 1), lines) / row_sums(size + 1.0, lines)

    def score(self, text: Column | str) -> Column:
        """Quality of the whole text from 0 (bad) to 1 (good); null counts as one empty line."""
        model = self

        @F.arrow_udf("double")
        def run(texts: pa.Array) -> pa.Array:
            shares = [model.good_share(*line_makeup(offsets, data)) for _, offsets, data in text_blocks(texts, 1 << 20)]
            return pa.array(sigmoid(model.scale * (np.concatenate([np.zeros(0), *shares]) - 0.5) + model.shift))

        return run(text)


def _as_table(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [line_makeup(offsets, data) for _, offsets, data in text_blocks(texts, 1 << 20)]
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = TRAINING_ROWS_PER_LABEL,
                penalty: float = 1e-3) -> QualityModel:
    """Fit on up to ``rows_per_label`` good and as many bad documents.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad, null unknown); a
    document's lines are taken to be as it is.  For fitting, chains are cut
    every ``TRAINING_CHAIN`` lines.  Without examples of both kinds every text
    gets the smoothed share of good labels.
    """
    known = labels.where("label in (0, 1)")
    seen = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    table = labelled_sample(docs, known, rows_per_label).toArrow()
    y = np.asarray(table["label"].to_pylist(), dtype=np.float64)
    if not len(y) or y.min() == y.max():
        flat = float(np.log((seen.get(1, 0) + 1) / (seen.get(0, 0) + 1)))
        return QualityModel(np.zeros(3 * (len(KINDS) + 5) + 3), np.zeros((2, 2)), 0.0, flat)
    own, lines, size = _as_table(table["text"].combine_chunks())
    features = line_features(own, lines)
    cuts = [np.append(np.full(n // TRAINING_CHAIN, TRAINING_CHAIN), n % TRAINING_CHAIN) for n in lines]
    chains = np.concatenate(cuts)
    of_chain = np.repeat(y, [len(c) for c in cuts])[chains > 0]
    chains = chains[chains > 0].astype(np.int64)
    goal, width = np.repeat(of_chain, chains), features.shape[1]
    stays = np.array([((1 - of_chain) * (chains - 1)).sum(), (of_chain * (chains - 1)).sum()])

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        scores, moves = features @ w[:width], w[width:].reshape(2, 2)
        good, total, pairs = chain(scores, chains, moves)
        seen_moves = np.diag(stays)
        value = (total.sum() - goal @ scores - (seen_moves * moves).sum()) / len(y)
        slope = np.append(features.T @ (good - goal), (pairs - seen_moves).ravel()) / len(y)
        return value + 0.5 * penalty * (w @ w), slope + penalty * w

    w = minimise(loss, np.zeros(width + 4), steps=60)
    model = QualityModel(w[:width], w[width:].reshape(2, 2))
    share = model.good_share(own, lines, size) - 0.5

    def final(v: np.ndarray) -> tuple[float, np.ndarray]:
        margin = v[0] * share + v[1]
        error = sigmoid(margin) - y
        return ((np.logaddexp(0.0, margin) - y * margin).mean() + 1e-4 * v[0] ** 2,
                np.array([(error * share).mean() + 2e-4 * v[0], error.mean()]))

    scale, shift = minimise(final, np.array([4.0, 0.0]))
    return QualityModel(model.weights, model.moves, float(scale), float(shift))


def quality_training_labels(labels: DataFrame) -> DataFrame:
    """The quality labels that may be learned from: those of documents outside the held-out fold."""
    return labels.where(id_remainder("doc_id", FOLDS) != 1).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``; held-out documents taught nothing."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_quality(docs, quality_training_labels(spark.read.parquet(f"{data_dir}/labels.parquet")))
    scored = docs.select("doc_id", (id_remainder("doc_id", FOLDS) == 1).alias("held_out"),
                         model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
