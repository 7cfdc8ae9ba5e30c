"""Word BPE, tokenizer alignment and vector codes against brute-force versions, on small rows made up for these tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm import alignment, backtracking_bpe, vector_codes
from fleetpulse.llm.scratch import written

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_FILE = os.path.join(FOLDER, backtracking_bpe.WORD_FILE)
PAIR_FILES = [os.path.join(FOLDER, name) for name in (alignment.BYTES_FILE, alignment.PIECES_FILE)]


def texts():
    """Invented texts: words, letter soup, composed characters, white space of all kinds, names of special tokens."""
    rng = random.Random(3)
    kinds = ["aehinrst ',.", "0123 it's don't we'll ", "éßΣσ J̌́世\U0001f600 ", "AB \t\n\r\x1c 　.,!"]
    made = ["".join(rng.choice(rng.choice([kind, "the and "])) for _ in range(rng.randrange(1, 60)))
            for kind in kinds for _ in range(25)]
    return [*made, made[0], made[0], "", None, " ", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "</s><s> x",
            "▁ taken for a space", "a" * 5000, "no spaces" * 3000, "word " * 20_000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("made-up"))
    rows = [(n, text, 1, "x") for n, text in enumerate(texts())] + [(None, "no id", None, None)]
    # The further columns bear names that operators use for results.
    spark.createDataFrame(rows, "doc_id long, text string, row int, found string").write.parquet(f"{path}/documents.parquet")
    return path


def test_word_round_trip_equals_the_library(spark, folder):
    library = Tokenizer.from_file(WORD_FILE)
    expected = Counter()
    for number, text in [*enumerate(texts()), (None, "no id")]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[number, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                 hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()] += 1
    assert Counter(map(tuple, backtracking_bpe.word_round_trip_digests(spark, folder).collect())) == expected


def test_word_columns_and_plain_special_names(spark):
    docs = spark.createDataFrame([("<|endoftext|> The river",), (None,)], "text string")
    ids = docs.select(backtracking_bpe.encode("text", WORD_FILE).alias("a"),
                      backtracking_bpe.encode("text", WORD_FILE, special=False).alias("b")).collect()
    library = Tokenizer.from_file(WORD_FILE)
    assert ids[0].a == library.encode("<|endoftext|> The river", add_special_tokens=False).ids
    library.encode_special_tokens = True
    assert ids[0].b == library.encode("<|endoftext|> The river", add_special_tokens=False).ids
    assert ids[1].a == [] == ids[1].b
    rows = spark.createDataFrame([([*ids[0].a, None],), (None,)], "ids array<int>")
    decoded = [r[0] for r in rows.select(backtracking_bpe.decode("ids", WORD_FILE)).collect()]
    assert decoded == [library.decode(ids[0].a, skip_special_tokens=False), ""]


def test_longest_matches_that_merging_would_not_give():
    """A made-up vocabulary of three letters in which the longest match is often wrong."""
    rng = random.Random(4)
    tokens, merges = [(0,), (1,), (2,)], []

    def by_merging(word):
        ids = list(word)
        while found := [(merges.index(pair), at) for at, pair in enumerate(zip(ids, ids[1:])) if pair in merges]:
            rank, at = min(found)
            ids[at:at + 2] = [3 + rank]
        return ids

    while len(merges) < 40:
        pair = rng.randrange(len(tokens)), rng.randrange(len(tokens))
        joint = tokens[pair[0]] + tokens[pair[1]]
        if len(joint) < 7 and by_merging(joint) == [*pair]:
            merges.append(pair)
            tokens.append(joint)
    table = backtracking_bpe.MergeTable(merges, 3)
    longest_first = 0
    for _ in range(3000):
        word = [rng.randrange(3) for _ in range(rng.randrange(1, 16))]
        expected = by_merging(word)
        assert table.encode("".join(map(table.symbol, word))) == expected
        longest_first += len(tokens[expected[0]]) == max(len(t) for t in tokens if tuple(word[:len(t)]) == t)
    assert longest_first < 2900


def align_by_bytes(rows):
    """The same results from sets of byte places, without arrays."""
    a_side, b_side = Tokenizer.from_file(PAIR_FILES[0]), sentencepiece.SentencePieceProcessor(model_file=PAIR_FILES[1])
    a_side.encode_special_tokens = True
    alphabet = alignment.byte_alphabet()
    done = []
    for number, text in rows:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        bytes_a = [bytes(alphabet[c] for c in a_side.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i)
                   else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            done.append((number, [], [], [], []))
            continue
        owner_a = [n for n, piece in enumerate(bytes_a) for _ in piece]
        owner_b = [n for n, piece in enumerate(bytes_b) for _ in piece]
        links = [(a[x], b[y]) for x, y in sorted(set(zip(owner_a, owner_b)))]
        groups, x, y = [], [], []
        for place, (i, j) in enumerate(zip(owner_a, owner_b)):
            end_a, end_b = owner_a[place + 1:place + 2] != [i], owner_b[place + 1:place + 2] != [j]
            x += [a[i]] if end_a else []
            y += [b[j]] if end_b else []
            if end_a and end_b:
                groups.append((x, y))
                x, y = [], []
        done.append((number, a, b, links, groups))
    count = Counter(pair for *_, links, _ in done for pair in set(links))
    best = defaultdict(int)
    for (one, _), n in count.items():
        best[one] = max(best[one], n)
    out = Counter()
    for number, a, b, links, groups in done:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out[number, len(a), len(b), len(groups), len(links), sum(count[link] == best[link[0]] for link in links),
            sum(count[link] for link in links), hashlib.sha256(text.encode()).hexdigest() if a else ""] += 1
    return out


def test_alignment_equals_a_comparison_of_bytes(spark, folder):
    found = alignment.document_alignment(spark, folder)
    assert Counter(map(tuple, found.collect())) == align_by_bytes([*enumerate(texts()), (None, "no id")])


def test_aligned_groups_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "unbelievable rivers"), (2, None)], "doc_id long, text string")
    first, second = docs.select(alignment.aligned_groups("text", *PAIR_FILES)).collect()
    a = Tokenizer.from_file(PAIR_FILES[0]).encode(" unbelievable rivers", add_special_tokens=False).ids
    b = sentencepiece.SentencePieceProcessor(model_file=PAIR_FILES[1]).encode("unbelievable rivers")
    assert [i for g in first[0] for i in g.a] == a and [i for g in first[0] for i in g.b] == b
    assert second[0] == []
    assert alignment.align_documents(docs.limit(0), *PAIR_FILES).collect() == []


def codes_by_full_search(rows, parts=8, entries=16, rounds=6):
    kept = sorted(((i, [int(np.floor(4096 * float(np.float32(x)))) for x in v]) for i, v in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // parts
    books = [[v[p * width:(p + 1) * width] for _, v in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), n) for n, entry in enumerate(book))

    for turn in range(rounds + 1):
        found = [[nearest(v[p * width:(p + 1) * width], books[p]) for p in range(parts)] for _, v in kept]
        if turn < rounds:
            for p in range(parts):
                for n in range(len(books[p])):
                    mine = [v[p * width:(p + 1) * width] for (_, v), f in zip(kept, found) if f[p][1] == n]
                    if mine:
                        books[p][n] = [sum(column) // len(mine) for column in zip(*mine)]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return (Counter((i, "".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, found)),
            hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("size", [5, 400])
def test_codes_equal_a_full_search(spark, tmp_path, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(40, 16))
    # Coarse numbers make many ties; one vector is repeated often.
    vectors = [np.round(centres[rng.integers(40)] + rng.normal(size=16) / 4, 1).tolist() for _ in range(size)]
    vectors += [vectors[0]] * (size // 3)
    rows = [(i if i != 3 else None, v, None if i % 7 == 0 else i % 3) for i, v in enumerate(vectors)]
    unusable = [(900, None, 1), (901, [float("nan")] * 16, 1), (902, [None] + [0.5] * 15, 1), (903, [float("inf")] * 16, 1), (904, [], 1)]
    spark.createDataFrame([(*r, 0.5, "x") for r in rows + unusable],
                          "vec_id long, embedding array<float>, label int, error double, code string") \
        .repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    codes, digest = codes_by_full_search([(i, v) for i, v, _ in rows])
    assert Counter((r.vec_id, r.code, r.error) for r in found) == codes
    assert {r.codebooks_sha256 for r in found} == {digest}
    labels = {i: label for i, _, label in rows}
    sums = Counter()
    for r in found:
        sums[labels[r.vec_id]] += r.error
    assert all(r.label_error == sums[labels[r.vec_id]] for r in found)


def test_codes_of_an_empty_table(spark):
    none = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    table, codebooks = vector_codes.compress(none)
    assert table.collect() == [] and codebooks.size == 0


def test_bounds_shrink_and_are_used(spark):
    """After the first round most parts of clustered vectors are settled by their bounds alone."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(16, 8)) * 4
    rows = [(i, [float(x) for x in np.tile(centres[i % 16], 2)[:16] + rng.normal(size=16) / 50], 0) for i in range(640)]
    whole = vector_codes.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), "embedding")
    books = vector_codes.first_codebooks(whole)
    still = np.zeros(books.shape[:2])
    first = written(vector_codes.assign(whole, books, still, 4, 4), "first-round")
    second = vector_codes.assign(first, books, still, 4, 2)
    looked = np.frombuffer(b"".join(r.needed for r in second.select("needed").collect()), np.uint8)
    assert (looked == 0).mean() > 0.9
    assert second.select(F.length("near")).distinct().collect() == [(16,)]
