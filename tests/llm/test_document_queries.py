"""The text queries as they are run: on a folder of small tables made up for these tests, every column checked."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from fleetpulse.llm import (byte_bpe, exact_dedup, language, line_dedup, neighbours, packing, quality, simhash,
                            token_counts, toxicity)
from fleetpulse.llm.word_tokens import default_tokenizer

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
WORDS = {"en": "the of and house river light every stone walks under trees near water".split(),
         "de": "der und nicht straße häuser schnell über zwischen wasser baum licht".split()}


def written(spark, folder, docs, labels, vectors):
    for name, rows, kind in (("documents", docs, DOCUMENTS), ("labels", labels, LABELS),
                             ("embeddings", vectors, "vec_id long, embedding array<float>, label int")):
        spark.createDataFrame(rows, kind).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents by id: two languages, insults in every fifth, a common line, copies, empty and null texts."""
    rng = random.Random(11)
    made = {}
    for i in range(200):
        lang = "de" if i % 2 else "en"
        lines = [" ".join(rng.choices(WORDS[lang], k=rng.randrange(5, 25))).capitalize() + "." for _ in range(rng.randrange(1, 6))]
        if i % 5 == 0:
            lines[0] += " You stupid idiot."
        if i % 7 == 0:
            lines.append(" Subscribe to our letter ")
        made[i] = "\n".join(lines)
    return made | {200: made[3], 201: made[3].replace(" ", " \t"), 202: "", 203: None, 204: "123 !"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    docs = [(i, t, "de" if i % 2 else "en", "web", len(t or "")) for i, t in texts.items()]
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(200)]
    vectors = [(i, np.random.default_rng(i).normal(size=8).tolist(), i % 3) for i in range(300)]
    return written(spark, tmp_path_factory.mktemp("tables"), docs, labels, vectors)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return written(spark, tmp_path_factory.mktemp("empty"), [], [], [])


def by_id(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_near_duplicate_components(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id along all links
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = by_id(simhash.near_duplicate_components(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_line_removal(spark, folder, texts):
    def key(line):
        return line.strip(" \t\n\v\f\r").lower()

    counts = Counter(k for t in texts.values() for k in {key(line) for line in (t or "").split("\n")} if k)
    got = by_id(line_dedup.documents_without_frequent_lines(spark, folder))
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if counts[key(line)] < 10]
        assert tuple(got[i]) == (i, len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_exact_duplicates(spark, folder, texts):
    groups, plain = defaultdict(list), {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    for i, text in plain.items():
        groups[text].append(i)
    got = by_id(exact_dedup.exact_duplicate_groups(spark, folder))
    for i, text in plain.items():
        r, same = got[i], groups[text]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (min(same), len(same), i == min(same), sha(text))


def test_byte_tokens(spark, folder, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(byte_bpe.round_trip_digests(spark, folder))
    for i, text in texts.items():
        ids = library.encode_ordinary(text or "")
        assert tuple(got[i]) == (i, len(ids), sha(",".join(map(str, ids))), sha(text or ""))


def test_token_lengths_and_packing(spark, folder, texts):
    library = Tokenizer.from_file(default_tokenizer())
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    lengths = {r.n_tokens: r.documents for r in token_counts.document_token_lengths(spark, folder).collect()}
    assert lengths == Counter(map(len, ids.values()))
    got = by_id(packing.pack_documents(spark, folder))
    used = defaultdict(list)
    for i, r in got.items():
        assert (r.piece, r.start, r.length, r.ids_crc32) == (0, 0, len(ids[i]) + 1, zlib.crc32(np.array([*ids[i], 1], "<u4").tobytes()))
        used[r.sequence_id].append((r.offset, r.length))
    for parts in used.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    assert set(got) == set(texts) and len(used) == -(-sum(len(x) + 1 for x in ids.values()) // 4096)


def test_nearest_vectors(spark, folder):
    x = np.array([np.random.default_rng(i).normal(size=8) for i in range(300)]).astype(np.float32).astype(np.float64)
    want = []
    for q in (0, 100, 200):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        nearest = [i for i in np.lexsort((np.arange(300), distance)) if i != q][:10]
        want += [(q, rank, i, distance[i]) for rank, i in enumerate(nearest, 1)]
    got = neighbours.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect()
    assert [tuple(r)[:3] for r in got] == [w[:3] for w in want]
    assert np.allclose([r.score for r in got], [w[3] for w in want], rtol=1e-12)


def test_classifiers(spark, folder, texts):
    toxic = by_id(toxicity.toxicity_scores(spark, folder))
    good = by_id(quality.document_quality(spark, folder))
    tongue = by_id(language.document_languages(spark, folder))
    assert set(toxic) == set(good) == set(tongue) == set(texts)
    for i in texts:
        assert (toxic[i].held_out, good[i].held_out, tongue[i].held_out) == (
            held_out(i, 5, 0), held_out(i, 3, 1), held_out(i, 3, 1))
        for r in (toxic[i], good[i]):
            assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
        assert 0 <= tongue[i].score <= 1
    assert [tongue[i].lang_pred for i in (202, 203, 204)] == ["und"] * 3
    unseen = [i for i in range(200) if toxic[i].held_out]
    assert sum(toxic[i].predicted == (i % 5 == 0) for i in unseen) >= 0.95 * len(unseen)
    unseen = [i for i in range(200) if tongue[i].held_out]
    assert sum(tongue[i].lang_pred == ("de" if i % 2 else "en") for i in unseen) >= 0.95 * len(unseen)


def test_labels_outside_the_training_fold_change_nothing(spark, folder, tmp_path):
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    labels = [(r.doc_id, r.quality, 1 - r.toxic if held_out(r.doc_id, 5, 0) else r.toxic)
              for r in spark.read.parquet(f"{folder}/labels.parquet").collect()]
    other = written(spark, tmp_path / "other", docs, labels, [])
    before, after = (by_id(toxicity.toxicity_scores(spark, f)) for f in (folder, other))
    assert all(abs(before[i].score - after[i].score) < 1e-6 for i in before)


def test_pipeline(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {i for i in range(200) if i % 5}
    assert kept <= clean and len(clean - kept) <= 0.05 * len(clean)


@pytest.mark.parametrize("query", [
    simhash.near_duplicate_components, quality.document_quality, line_dedup.documents_without_frequent_lines,
    exact_dedup.exact_duplicate_groups, byte_bpe.round_trip_digests, language.document_languages, neighbours.nearest_vectors,
    token_counts.document_token_lengths, packing.pack_documents, toxicity.toxicity_scores, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, empty, query):
    assert query(spark, empty).count() == 0
