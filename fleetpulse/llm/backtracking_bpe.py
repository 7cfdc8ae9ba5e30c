"""Exact BPE encoding by longest matches with backtracking, and decoding from an offset table.

Merging pair after pair takes a pass over the word for every merge.  Here an
Aho-Corasick automaton gives the longest token that starts at each place of a
word, and tokens are put down greedily.  Two neighbours stay only if merging
their joint text would leave them apart; if not, a shorter token is tried, or
the one before is taken back.  No place is entered twice, so the time grows
with the length of the word, and the tokens are those that merging gives.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_FILE = "word_bpe_49k.json"
# Memory bounds of one Python worker.  A full memory of words keeps those it met first, which are the common ones.
MAX_WORDS = 500_000
COMMON_WORDS = 100_000
LONGEST_KEPT_WORD = 100
MAX_PAIRS = 2_000_000
NEVER = 1 << 60
_STOP = re.compile(rb"(?<=[A-Za-z])([,.])(?=\s)")


class MergeTable:
    """Encodes words into the tokens that a list of merges makes of them.

    ``merges`` are pairs of ids, the earliest first; the merge at place ``n``
    makes the token ``first_merged + n``.  Ids below ``first_merged`` are
    symbols, and a word is a text with the character ``symbol(id)`` for each.
    """

    def __init__(self, merges: list[tuple[int, int]], first_merged: int):
        self.halves = merges
        self.first = first_merged
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.spelled = [self.symbol(number) for number in range(first_merged)]
        for left, right in merges:
            self.spelled.append(self.spelled[left] + self.spelled[right])
        self.ids = {text: token for token, text in enumerate(self.spelled)}
        self.lengths = [len(text) for text in self.spelled]
        # Read from the back, all tokens that end at a place are those that start there.
        self.automaton = ahocorasick.Automaton()
        for token, text in enumerate(self.spelled):
            self.automaton.add_word(text[::-1], token)
        self.automaton.make_automaton()
        self.shorter: dict[int, int] = {}
        self.pairs: dict[int, bool] = {}

    @staticmethod
    def symbol(number: int) -> str:
        """The character that stands for a symbol in words."""
        return chr(number + 1)

    def _next_shorter(self, token: int) -> int:
        """The longest token that is a proper beginning of this one; -1 if there is none."""
        found = self.shorter.get(token)
        if found is None:
            text = self.spelled[token]
            found = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)
            self.shorter[token] = found
        return found

    def _border_parts(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one end of a token while it is merged, each part with the rank of the merge that ends it."""
        parts = [(token, NEVER)]
        while token >= self.first:
            rank = token - self.first
            token = self.halves[rank][side]
            parts.append((token, rank))
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two tokens gives these two tokens again.

        It doesn't if two parts at the border merge before either has gone into
        its own token.  Of merges with equal rank the left one comes first.
        """
        apart = True
        right_parts = self._border_parts(right, 0)
        for a, a_ends in self._border_parts(left, 1):
            for b, b_ends in right_parts:
                rank = self.ranks.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends:
                    apart = False
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        self.pairs[left << 32 | right] = apart
        return apart

    def encode(self, word: str) -> list[int]:
        """The token ids of one word."""
        size = len(word)
        # The automaton gives the longest match at a place first, so the last one kept for each place is the longest.
        longest = dict([*self.automaton.iter(word[::-1])][::-1])
        pairs, lengths = self.pairs, self.lengths
        out: list[int] = []
        closed = set()  # places from which no way leads to the end
        place = 0
        while place < size:
            token = longest[size - 1 - place]
            while True:
                if token < 0:
                    closed.add(place)
                    before = out.pop()
                    place -= lengths[before]
                    token = self._next_shorter(before)
                    continue
                if place + lengths[token] not in closed:
                    if not out:
                        break
                    apart = pairs.get(out[-1] << 32 | token)
                    if apart or apart is None and self._stay_apart(out[-1], token):
                        break
                token = self._next_shorter(token)
            out.append(token)
            place += lengths[token]
        return out


class OffsetTable:
    """Token texts laid end to end, with the place where each begins."""

    def __init__(self, texts: list[bytes]):
        self.starts = np.cumsum([0, *map(len, texts)])
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The texts of all ids, one after another."""
        starts = self.starts[ids]
        sizes = self.starts[ids + 1] - starts
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ids) else 0
        return self.bytes[np.arange(total) + np.repeat(starts - ends + sizes, sizes)].tobytes()


class WordCodec(dict):
    """Encoder and decoder of a tokenizer file whose merges stay within words.

    Also the memory of the words met so far: bytes of a word to its ids, as
    little-endian unsigned 32-bit numbers.  With ``special`` the names of
    special tokens in a text become those tokens; otherwise they are plain text.
    """

    def __init__(self, path: str, special: bool = True):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        first = len(vocabulary) - len(merges)
        if any(vocabulary[a + b] != first + rank for rank, (a, b) in enumerate(merges)):
            raise ValueError(f"the tokens of {path} are not numbered in the order of its merges")
        self.table = MergeTable([(vocabulary[a], vocabulary[b]) for a, b in merges], first)
        symbols = {token: self.table.symbol(number) for token, number in vocabulary.items() if number < first}
        self.inner = str.maketrans({token: symbol for token, symbol in symbols.items() if len(token) == 1})
        self.last = {token.removesuffix(end): symbol for token, symbol in symbols.items() if token.endswith(end)}
        # How texts are normalised and cut into words is the library's part; its model isn't used.
        self.rules = Tokenizer.from_file(path)
        self.lowers = self._words("Ab, c") == ["ab", ",", "c"]
        names = {number: token.content for number, token in self.rules.get_added_tokens_decoder().items()}
        self.special = {name.encode(): number.to_bytes(4, "little") for number, name in names.items()} if special else {}
        self.cut = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if self.special else None
        texts = {number: token for token, number in vocabulary.items()} | names
        # The library puts a space between the tokens of a file without a decoder.
        self.texts = OffsetTable([f" {texts.get(number, '')}".encode() for number in range(max(texts) + 1)])

    def _words(self, text: str) -> list[str]:
        return [part for part, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))]

    def __missing__(self, word: bytes) -> bytes:
        # Letters alone stay one word.
        parts = [word.lower().decode()] if self.lowers and word.isalpha() else self._words(word.decode())
        ids = [i for part in parts for i in self.table.encode(part[:-1].translate(self.inner) + self.last[part[-1]])]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST_KEPT_WORD:
            if len(self) >= MAX_WORDS:
                common = list(islice(self.items(), COMMON_WORDS))
                self.clear()
                self.update(common)
            self[word] = packed
        return packed

    def _encode_plain(self, text: bytes) -> bytes:
        if self.lowers:
            # A stop behind a letter is a word of its own, and case counts only where characters are composed.
            text = _STOP.sub(rb" \1", text.lower() if text.isascii() else text)
        return b"".join(map(self.__getitem__, text.split()))

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a whole text; null counts as empty."""
        whole = (text or "").encode()
        if self.cut is None or not self.cut.search(whole):
            return self._encode_plain(whole)
        return b"".join(self.special.get(part) or self._encode_plain(part) for part in self.cut.split(whole))

    def decode(self, packed: bytes) -> bytes:
        """The text of packed ids in UTF-8, as the library's decoder gives it."""
        return self.texts.decode(np.frombuffer(packed, "<u4").astype(np.int64))[1:]


@lru_cache(maxsize=2)
def word_codec(path: str, special: bool = True) -> WordCodec:
    """The codec of a tokenizer file, loaded once in each Python worker."""
    return WordCodec(path, special)


def encode(text: Column | str, tokenizer: str, special: bool = True) -> Column:
    """Token ids of the whole text as ``array<int>``; null counts as empty."""
    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        codec = word_codec(tokenizer, special)
        packed = [codec.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *[len(p) // 4 for p in packed]]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), "<i4"))

    return run(text)


def decode(ids: Column | str, tokenizer: str) -> Column:
    """The text of an array of token ids; null counts as empty, null ids are left out."""
    @F.arrow_udf("string")
    def run(rows: pa.Array) -> pa.Array:
        codec = word_codec(tokenizer)
        return pa.array([codec.decode(np.array([i for i in row or [] if i is not None], "<u4").tobytes()).decode()
                         for row in rows.to_pylist()], pa.string())

    return run(ids)


def word_round_trip_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    One row for each row of ``documents``, also for null, empty and repeated
    texts.  ``tokenizer`` defaults to the word tokenizer in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        codec, counts, of_ids, of_text = word_codec(path), [], [], []
        for text in texts:
            packed = codec.encode(text.as_py())
            counts.append(len(packed) // 4)
            of_ids.append(hashlib.sha256(packed).hexdigest())
            of_text.append(hashlib.sha256(codec.decode(packed)).hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                           pa.array(of_text, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")
