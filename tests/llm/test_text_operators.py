"""Text-preparation operators against brute-force versions, on small rows made up for these tests."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm import (byte_bpe, exact_dedup, language, line_dedup, neighbours, packing, quality, simhash,
                            token_counts, toxicity)
from fleetpulse.llm.components import connected_components
from fleetpulse.llm.sampling import labelled_sample
from fleetpulse.llm.shingles import fingerprints
from fleetpulse.llm.word_tokens import default_tokenizer

WORDS = {"en": "the of and house river light every stone walks".split(),
         "de": "der und nicht straße häuser schnell über zwischen".split(),
         "fr": "les une être très château rivière avec dans".split()}


def invented(seed, n=120):
    """Made-up documents: three languages, insults in some, copies, blank and null texts, a null id, a long text."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(list(WORDS))
        lines = [" ".join(rng.choice(WORDS[lang]) for _ in range(rng.randrange(4, 30))) for _ in range(rng.randrange(1, 6))]
        if i % 4 == 0:
            lines[0] += " you stupid idiot"
        if i % 3 == 0:
            lines.append("  All Rights reserved. ")
        rows.append((i, "\n".join(lines), lang, i % 4 == 0))
    rows += [(n, rows[5][1], "en", False), (n + 1, rows[5][1].replace(" ", "  "), "en", False), (n + 2, "", None, False),
             (n + 3, None, "en", None), (n + 4, " \n\t ", "en", None), (n + 5, "1234 !!", None, None),
             (n + 6, "many words here " * 9000, "en", None), (None, "no id", "en", None)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return invented(1)


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The further columns bear names that operators use for results.
    return spark.createDataFrame([(*r, 1.5, "x") for r in rows],
                                 "doc_id long, text string, lang string, toxic boolean, score double, found string")


def test_fingerprints_follow_the_definition(rows):
    texts = [r[1] for r in rows]
    for text, got in zip(texts, fingerprints(pa.array(texts, pa.string()), 3, 5000), strict=True):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        assert got == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_links_find_every_close_pair(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for base in list(prints)[:20]:
        prints.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = {(r.a, r.b) for r in simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()}
    close = {(max(a, b), min(a, b)) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert found == close


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (1, 0)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_keep_one_of_each_group(docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups[120] == groups[121] == groups[5] == 5
    assert groups[122] == groups[123] == groups[124] == 122
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({g for g in groups.values() if g is not None})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_frequent_lines_go_everywhere(rows, docs):
    def key(line):
        return line.encode().strip(b" \t\n\v\f\r").lower()

    counts = Counter(k for r in rows for k in {key(line) for line in (r[1] or "").split("\n")} if k)
    got = {r.doc_id: r for r in line_dedup.strip_frequent_lines(
        docs, [docs.where(F.coalesce(F.col("doc_id"), F.lit(0)) % 5 == k) for k in range(5)]).collect()}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if counts[key(line)] < 10]
        assert (got[doc_id].text, got[doc_id].n_lines, got[doc_id].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert counts[b"all rights reserved."] >= 10


def test_columns_with_any_name_outlive_line_removal(docs):
    names = ["n_lines", "N_Dropped", "lines_to_drop", "id_of_lines", "kept_lines"]
    wide = docs.withColumns({name: F.lit(name) for name in names})
    got = line_dedup.strip_frequent_lines(wide)
    assert got.columns == wide.columns
    assert {tuple(r) for r in got.select(*names).collect()} == {tuple(names)}
    assert line_dedup.strip_frequent_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda t: F.substring(F.sha2(t, 256), 1, 1)])
def test_exact_duplicates_even_with_colliding_digests(spark, rows, docs, tmp_path, digest):
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(
        spark, str(tmp_path / "docs"), digest, maxFilesPerTrigger="1").collect()}
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    assert got == {i: (min((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g}


def test_exact_duplicates_continue_from_their_state(spark, tmp_path):
    path, state = str(tmp_path / "docs"), str(tmp_path / "state")
    spark.createDataFrame([(5, "a b")], "doc_id long, text string").write.parquet(path)
    assert exact_dedup.exact_duplicates(spark, path, state_dir=state).first().group_size == 1
    spark.createDataFrame([(3, "a  b")], "doc_id long, text string").write.mode("append").parquet(path)
    got = exact_dedup.exact_duplicates(spark, path, state_dir=state).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {(5, 3, 2, False), (3, 3, 2, True)}


def test_exact_duplicates_see_added_files_with_old_times(spark, tmp_path):
    path, state = tmp_path / "docs", str(tmp_path / "state")
    spark.createDataFrame([(5, "a b")], "doc_id long, text string").write.parquet(str(path))
    exact_dedup.exact_duplicates(spark, str(path), state_dir=state).collect()
    before = set(path.glob("*.parquet"))
    spark.createDataFrame([(3, "a  b"), (4, "new")], "doc_id long, text string").coalesce(1).write.mode("append").parquet(str(path))
    for file in set(path.glob("*.parquet")) - before:
        month_ago = file.stat().st_mtime - 30 * 86400
        os.utime(file, (month_ago, month_ago))
    got = exact_dedup.exact_duplicates(spark, str(path), state_dir=state).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(5, 3, 2), (3, 3, 2), (4, 4, 1)}


def test_transducer_encodes_like_the_library_and_decodes_any_bytes(rows):
    codec = byte_bpe.codec(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    ranks = codec.transducer.ranks
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    pieces = ["a", "th", "ing", " ", "\n", "é", "ß", "日本", "😀", "'s", "12", "...", "́", "Ж", "aaaa"]
    texts = [r[1] or "" for r in rows] + ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(500)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text
    for _ in range(2000):
        data = bytes(rng.choice([0x41, 0x80, 0xBF, 0xC2, 0xE0, 0xA0, 0xED, 0x9F, 0xF0, 0x90, 0xF4, 0x8F, 0xFF]) for _ in range(8))
        assert codec.decode([ranks[bytes([b])] for b in data]) == data.decode("utf-8", "replace")


def test_packing_holds_every_token_once(rows, docs):
    library = Tokenizer.from_file(default_tokenizer())
    got = packing.packed_documents(docs.where("doc_id is not null"), default_tokenizer(), 512).toPandas()
    pieces = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got.itertuples()}
    want = {}
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids) if doc_id is not None else 0, 512):
            part = ids[at:at + 512]
            want[doc_id, at // 512] = (at, len(part), zlib.crc32(part.tobytes()))
    assert pieces == want
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= 512


def test_packing_spreads_pieces_that_share_an_id(spark, tmp_path):
    ids = [None if i % 3 == 0 else 2 ** 60 + i for i in range(3000)]
    spark.createDataFrame([(i, 0, 5) for i in ids], "doc_id long, piece int, length long").write.parquet(str(tmp_path / "pieces"))
    got = packing.pack(spark.read.parquet(str(tmp_path / "pieces")), 100, group_pieces=100).collect()
    assert max(Counter(r.sequence_id >> 32 for r in got).values()) < 300
    assert Counter(r.doc_id for r in got) == Counter(ids)


def test_local_search_keeps_pieces_and_saves_bins():
    rng, saved = random.Random(4), 0
    for _ in range(100):
        lengths = [rng.randint(1, 30) for _ in range(rng.randrange(50))]
        before = [[i] for i in range(len(lengths))]
        after = packing.local_search([list(b) for b in before], lengths, 30)
        assert sorted(p for b in after for p in b) == list(range(len(lengths)))
        assert all(sum(lengths[p] for p in b) <= 30 for b in after)
        saved += len(before) - len(after)
    assert saved > 0


def test_local_search_frees_a_bin_that_best_fit_needs():
    lengths = [5, 6, 4, 2, 2, 5]
    first = packing.best_fit(lengths, 12)
    after = packing.local_search([list(b) for b in first], lengths, 12)
    assert (len(first), len(after)) == (3, 2)
    assert sorted(p for b in after for p in b) == list(range(6)) and all(sum(lengths[p] for p in b) <= 12 for b in after)


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 3, 10, 5000, 9000, 9000]
    table = token_counts.length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long"))
    for limit in (0, 1, 3, 7, 4999, 5000, 20000):
        assert token_counts.tokens_within(table, limit) == sum(min(n, limit) for n in lengths)
    assert token_counts.length_quantile(table, 0.5) == 3
    assert token_counts.length_quantile(table, 1.0) == 9000


def test_nearest_vectors_are_exact_where_all_cells_are_visited(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(300, 6)), 1)
    x[50:80] = x[0]  # copies, so that ties are broken by id
    odd = [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [1.0]), (904, [1.0, None, 1.0, 1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0, share=1.0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    for q in range(0, 300, 50):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        assert got[q] == [i for i in np.lexsort((np.arange(300), distance)) if i != q][:10]
    assert set(got) == set(range(0, 300, 50))


def test_nearest_vectors_are_found_beside_a_very_common_one(spark):
    x = np.random.default_rng(6).normal(size=(6000, 16))
    x[3000:] = 0.01  # copies of one vector in the middle, which queries meet early
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for r in neighbours.nearest(table, (F.col("vec_id") % 30 == 0) & (F.col("vec_id") < 3000)).collect():
        got[r.query_id].add(r.vec_id)
    found = 0
    for q in range(0, 3000, 30):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        found += len(got[q] & {i for i in np.lexsort((np.arange(6000), distance))[:11] if i != q})
    assert found >= 0.9 * 1000


def test_classifiers_on_documents_they_never_saw(spark, docs):
    new = spark.createDataFrame([(*r, 1.5, "x") for r in invented(9)], docs.schema)
    insults = toxicity.fit_toxicity(docs, docs.select("doc_id", F.col("toxic").cast("int").alias("label")))
    scored = new.where("toxic is not null and text <> ''").select("toxic", insults.score("text").alias("s")).collect()
    assert sum((r.s >= 0.5) == r.toxic for r in scored) >= 0.95 * len(scored)
    tongues = language.fit_languages(docs)
    named = new.select("doc_id", "lang", "text", tongues.identify("text").alias("f")).collect()
    for r in named:
        if r.text is None or not any(c.isalpha() for c in r.text):
            assert (r.f.lang, r.f.score) == ("und", 0.0)
    told = [r.f.lang == r.lang for r in named if r.doc_id is not None and r.doc_id < 120]
    assert sum(told) >= 0.95 * len(told)
    # Without labels, every text gets the same score.
    none = toxicity.fit_toxicity(docs, docs.select("doc_id", F.lit(None).cast("int").alias("label")))
    assert docs.select(none.score("text")).distinct().count() == 1


def test_texts_between_two_languages_are_kept(docs):
    undecided = language.LanguageModel(["de", "en"], np.array([[0], [1]], np.int8),
                                       np.zeros((1 << language.BUCKET_BITS, 1), np.float32), np.zeros(1), np.ones(1))
    kept = language.in_known_language(docs, undecided)
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()


def test_samples_are_bounded_when_rows_repeat_an_id(spark):
    rows = [(7, f"text {i}", "en" if i % 2 else "de") for i in range(300)] + [(i, "other", "en") for i in range(100, 104)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label string")
    for on in (("doc_id",), ("doc_id", "label")):
        got = labelled_sample(table, table, 3, on=on).collect()
        assert Counter(r.label for r in got) == {"en": 3, "de": 1}
    own = {(r[2], r[1]) for r in rows}
    assert all((r.label, r.text) in own for r in got)


def test_quality_chain_matches_enumeration():
    rng = np.random.default_rng(0)
    lines, scores, moves = np.array([3, 1, 4]), rng.normal(size=8), rng.normal(size=(2, 2))
    good, total, _ = quality.chain(scores, lines, moves)
    start = 0
    for number, n in enumerate(lines):
        weight = {y: np.exp(sum(scores[start + i] for i in range(n) if y[i]) + sum(moves[a, b] for a, b in zip(y, y[1:])))
                  for y in itertools.product((0, 1), repeat=int(n))}
        assert np.isclose(np.log(sum(weight.values())), total[number])
        for i in range(n):
            assert np.isclose(sum(w for y, w in weight.items() if y[i]) / sum(weight.values()), good[start + i])
        start += n


def test_repeated_words_are_equal_as_a_whole():
    texts = pa.array(["transported transporter", "transporter transporter x x", "x\nx", "", None, "ab ab\nabcdefgh abcdefgh"])
    made = [quality.line_makeup(offsets, data) for _, offsets, data in quality.text_blocks(texts, 1 << 20)]
    own, lines, _ = made[0]
    assert lines.tolist() == [1, 1, 2, 1, 1, 2]
    assert own[:, len(quality.KINDS) + 1].tolist() == [0, 0.5, 0, 0, 0, 0, 0.5, 0.5]


def test_documents_score_alike_alone_and_beside_long_ones():
    rng = random.Random(8)
    texts = ["\n".join(rng.choice(["a b", "Buy NOW!!", "", "some words here."]) for _ in range(rng.choice([1, 2, 7, 40])))
             for _ in range(300)] + ["ab\n" * 70_000]
    weights = np.random.default_rng(1).normal(size=3 * (len(quality.KINDS) + 5) + 3)
    model = quality.QualityModel(weights, np.array([[0.5, -0.2], [0.1, 0.3]]))

    def shares(rows):
        return np.concatenate([model.good_share(*quality.line_makeup(o, d)) for _, o, d in quality.text_blocks(pa.array(rows), 1 << 20)])

    assert np.allclose(shares(texts), [shares([t])[0] for t in texts])
    own, lines, _ = quality.line_makeup(*next(quality.text_blocks(pa.array(texts), 1 << 20))[1:])
    assert np.allclose(quality.line_features(own, lines) @ weights, quality.line_scores(own, lines, weights))


def test_quality_tells_shouting_from_prose(spark, docs):
    mixed = docs.where("doc_id < 120").withColumn("label", (F.col("doc_id") % 2).cast("int")).withColumn(
        "text", F.when(F.col("label") == 1, F.col("text")).otherwise(F.regexp_replace(F.upper("text"), " ", "!! ")))
    model = quality.fit_quality(mixed.where("doc_id < 60"), mixed.select("doc_id", "label"))
    scored = mixed.where("doc_id >= 60").select("label", model.score("text").alias("s")).collect()
    assert all((r.s >= 0.5) == (r.label == 1) for r in scored)
    assert all(0 <= r.s <= 1 for r in docs.select(model.score("text").alias("s")).collect())


def test_decoded_digest_is_that_of_the_text(rows, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    got = docs.select("text", byte_bpe.decode(byte_bpe.encode("text", path), path).alias("back")).collect()
    assert all(hashlib.sha256((r.text or "").encode()).digest() == hashlib.sha256(r.back.encode()).digest() for r in got)
