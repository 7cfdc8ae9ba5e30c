"""Byte-level BPE encoding by a lazily determinised transducer, and incremental decoding.

The merge ranks are compiled into a transducer that reads bytes and writes
tokens.  A BPE encoding is right exactly when every two neighbouring tokens
would also come out of encoding their own bytes, so the nondeterministic form
follows all partial tokens at once and checks pairs.  Its reachable sets of
partial tokens become states only when a text first needs them; tokens are
written once all members of a state agree on them.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How the rank files' vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Memory bounds of one Python worker.  A full table of states is emptied and refills from the texts that follow; a
# full memory of words keeps those it met first, which are the common ones.
MAX_STATES = 150_000
MAX_WORDS = 500_000
COMMON_WORDS = 100_000
LONGEST_KEPT = 100
# After so many bytes of one piece, the tokens that have become certain are written.
LOOKAHEAD = 1024
ROOT = 0


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTransducer:
    """Encodes one piece of text (the split pattern's match) at a time.

    Exactly one encoding of every prefix is right, so a move writes just the
    last token of the prefix it reaches.  Tokens leave the transducer once all
    partial tokens of the state agree on what lies before them.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        # The trie of all tokens.  Nodes are multiples of 256, and edges by node + byte lead to the next node, whether
        # longer tokens go on behind it, and the token that ends there (or None).
        nodes: dict[bytes, int] = {b"": ROOT}
        inner: set[bytes] = set()
        for token in ranks:
            for length in range(1, len(token) + 1):
                nodes.setdefault(token[:length], len(nodes) << 8)
                inner.add(token[:length - 1])
        self.edges = {nodes[text[:-1]] + text[-1]: (node, text in inner, ranks.get(text)) for text, node in nodes.items() if text}
        self.depths = {node: len(text) for text, node in nodes.items()}
        self.sides: dict[int, tuple[list, list] | None] = {}
        self.pairs: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        # A state's members are the partial tokens, longest first: the token before each, and its node.  States are
        # multiples of 256 too, and moves are kept by state + byte.
        start = ((-1, ROOT),)
        self.states = {start: 0}
        self.members = [start]
        self.moves: dict[int, tuple[int, int]] = {}

    def _edges_of(self, token: int) -> tuple[list, list] | None:
        """The parts that stand at a token's left and right end while it is merged, each with the rank that ends it.

        None if merging the token's own bytes doesn't lead to the token.
        """
        if token not in self.sides:
            parts = [self.tokens[token][i:i + 1] for i in range(len(self.tokens[token]))]
            left, right = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == 1 << 62:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            whole = (self.tokens[token], 1 << 61)
            self.sides[token] = ([*left, whole], [*right, whole]) if len(parts) == 1 else None
        return self.sides[token]

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` may stand behind ``before`` (-1: at the start).

        It may not if, while both are merged, two parts at their border would
        join before either joins its own token; of equal ranks the left one
        goes first.
        """
        mine = self._edges_of(token)
        if mine is None or before < 0:
            return mine is not None
        join = self.ranks.get
        for a, a_ends in self._edges_of(before)[1]:
            for b, b_ends in mine[0]:
                rank = join(a + b)
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def _step(self, move: int) -> tuple[int, int]:
        """Determinise one move: the next state and the last token of the prefix read so far."""
        following, edges, pairs, last, byte = [], self.edges, self.pairs, -1, move & 255
        for before, node in self.members[move >> 8]:
            edge = edges.get(node + byte)
            if edge:
                child, longer, token = edge
                if longer:
                    following.append((before, child))
                if last < 0 and token is not None:
                    key = before << 32 | token
                    fits = pairs.get(key)
                    if fits is None:
                        fits = pairs[key] = self._follows(before, token)
                    if fits:
                        last = token
        following.append((last, ROOT))
        members = tuple(following)
        number = self.states.get(members)
        if number is None:
            number = self.states[members] = len(self.members) << 8
            self.members.append(members)
        self.moves[move] = number, last
        return number, last

    def _written(self, last: list[int], end: int) -> list[int]:
        """The tokens up to ``end``, from the last token of every prefix."""
        out, sizes = [], self.sizes
        while end > 0:
            token = last[end - 1]
            out.append(token)
            end -= sizes[token]
        out.reverse()
        return out

    def _agreed(self, last: list[int], state: int) -> int:
        """The latest place that the encodings behind all partial tokens of a state have in common."""
        places = {len(last) - self.depths[node] for _, node in self.members[state >> 8]}
        while len(places) > 1:
            latest = max(places)
            places.remove(latest)
            places.add(latest - self.sizes[last[latest - 1]])
        return places.pop()

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of a piece; a piece that is a token itself is that token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.members) > MAX_STATES:
            self._forget()
        if len(self.pairs) > 10 * MAX_STATES:
            self.pairs.clear()
        out: list[int] = []
        last: list[int] = []
        state, known = 0, self.moves.get
        for start in range(0, len(piece), LOOKAHEAD):
            if start:
                agreed = self._agreed(last, state)
                out += self._written(last, agreed)
                del last[:agreed]
            for byte in piece[start:start + LOOKAHEAD]:
                state, token = known(state + byte) or self._step(state + byte)
                last.append(token)
        return out + self._written(last, len(last))


class StreamingDecoder:
    """Turns token ids into text as they arrive; bytes of an unfinished character wait for the next ids.

    Bytes that can't be UTF-8 become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int]) -> str:
        """The text that these ids complete."""
        return self.machine.decode(b"".join(map(self.tokens.__getitem__, ids)))

    def finish(self) -> str:
        """End the text: an unfinished character becomes U+FFFD."""
        rest = self.machine.decode(b"", final=True)
        self.machine.reset()
        return rest


class Codec:
    """Encoder and decoder of one rank file, with a bounded memory of the words met so far.

    The split pattern begins a new piece at every space in front of another
    character.  So texts are cut there first, and each different stretch
    between two cuts is split and encoded once.
    """

    def __init__(self, path: str):
        self.transducer = MergeTransducer(read_ranks(path))
        self.decoder = StreamingDecoder(self.transducer.tokens)
        self.cut = re.compile(r" (?=\S)").split
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}
        # Every id with a comma, in eight bytes.
        self.decimals = np.array([f"{n}," for n in range(max(self.transducer.tokens) + 1)], "S8").view(np.int64)

    def _pack(self, text: str) -> bytes:
        if text.isascii() and text[1:].isalpha() and text[0] == " ":  # one piece, as most words are
            return array("i", self.transducer.encode(text.encode())).tobytes()
        return array("i", [i for piece in self.split(text) for i in self.transducer.encode(piece.encode())]).tobytes()

    def _learn(self, word: str) -> bytes:
        if word[-1] in ".," and word[-2:-1].isalpha():
            # A stop behind a letter is a piece of its own.
            packed = (self.known.get(word[:-1]) or self._learn(word[:-1])) + self._pack(word[-1])
        else:
            packed = self._pack(f" {word}")
        if len(word) <= LONGEST_KEPT:
            if len(self.known) >= MAX_WORDS:
                self.known = dict(islice(self.known.items(), COMMON_WORDS))
            self.known[word] = packed
        return packed

    def encode(self, text: str) -> list[int]:
        """The token ids of a whole text."""
        return self.ids(text).tolist()

    def ids(self, text: str) -> np.ndarray:
        """The token ids of a whole text as an array."""
        first, *words = self.cut(text)
        known = self.known.get
        return np.frombuffer(self._pack(first) + b"".join([known(word) or self._learn(word) for word in words]), np.int32)

    def written(self, ids: np.ndarray) -> bytes:
        """Ids as decimal numbers, joined by commas."""
        return self.decimals[ids].tobytes().translate(None, b"\0")[:-1]

    def decode(self, ids: list[int]) -> str:
        return self.decoder.feed(ids) + self.decoder.finish()


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """The codec of a rank file, compiled once in each Python worker."""
    return Codec(path)


def encode(text: Column | str, rank_file: str) -> Column:
    """Token ids of the whole text as ``array<int>``, without special tokens; null counts as empty."""
    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([codec(rank_file).encode(t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))

    return run(text)


def decode(ids: Column | str, rank_file: str) -> Column:
    """The text of an array of token ids; null counts as empty, null ids are left out."""
    @F.arrow_udf("string")
    def run(rows: pa.Array) -> pa.Array:
        return pa.array([codec(rank_file).decode([i for i in r or [] if i is not None]) for r in rows.to_pylist()],
                        pa.string())

    return run(ids)


def round_trip_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``rank_file`` defaults to the multilingual ranks in the folder that the
    environment variable TOKENIZER_DIR names.  Both directions run in one pass,
    so that only digests leave the Python workers.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        both, counts, of_ids, of_text = codec(path), [], [], []
        for text in texts:
            ids = both.ids(text.as_py() or "")
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(both.written(ids)).hexdigest())
            of_text.append(hashlib.sha256(both.decode(ids.tolist()).encode()).hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                           pa.array(of_text, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")
