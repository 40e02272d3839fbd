"""Token counts, document fingerprints and nearest neighbours against plain versions."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reportflow.llm.document_fingerprints import fingerprint_versions, paragraph_digests
from reportflow.llm.hashing import pieces
from reportflow.llm.nearest_vectors import nearest_neighbours
from reportflow.llm.unigram_counts import MARK, UNKNOWN, count_long, count_tokens


def pieces_of(word, costs):
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        ways = [(best[end - 1][0] + UNKNOWN, best[end - 1][1] + 1)]
        ways += [(best[a][0] + costs[word[a:end]], best[a][1] + 1) for a in range(end) if word[a:end] in costs]
        best.append(min(ways))
    return best[-1][1]


def test_token_counts_equal_the_cheapest_path_of_each_word(make_docs):
    rnd = random.Random(2)
    costs = {b"".join(rnd.choice([b"a", b"b", b"c", "é".encode(), MARK]) for _ in range(rnd.randint(1, 5))): rnd.randint(1, 40) for _ in range(60)}
    texts = [" ".join("".join(rnd.choice("abcé") for _ in range(rnd.randint(1, 12))) for _ in range(rnd.randint(1, 60))) for _ in range(40)]
    texts += ["", None, " \n", "a" * 3000, "zz  zz"]
    got = {r.doc_id: r.n_tokens for r in count_tokens(make_docs(texts).withColumn("n_tokens", F.lit("x")), costs).collect()}
    assert got == {i: sum(pieces_of(MARK + w, costs) for w in (t or "").encode().split()) for i, t in enumerate(texts)}
    assert count_tokens(make_docs([]), costs).count() == 0


def test_a_long_unbroken_word_takes_seconds():
    rnd = random.Random(5)
    costs = {bytes(rnd.choices(b"abcdefgh", k=rnd.randint(1, 12))): rnd.randint(1, 40) for _ in range(3000)}
    word = bytes(rnd.choices(b"abcdefgh", k=300_000))
    began = time.process_time()
    assert count_long(word[:2000], costs) == pieces_of(word[:2000], costs)
    assert 60_000 < count_long(word, costs) < 300_000 and time.process_time() - began < 30


def test_fingerprints_follow_the_order_and_measure_likeness(make_docs):
    rnd = random.Random(6)
    texts = ["\n".join(" ".join(f"é{rnd.randrange(999)}" for _ in range(12)) for _ in range(rnd.randint(1, 40))) for _ in range(60)]
    texts += ["", None, "x", texts[0], "a\n" * 500]
    ids = random.Random(1).sample(range(10**12), len(texts))
    rows = sorted(zip(ids, [t or "" for t in texts], strict=True), reverse=True)
    got = {r.doc_id: r for r in fingerprint_versions(make_docs(list(zip(ids, texts, strict=True)))).collect()}
    assert len(got) == len(texts)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        half = len(text) // 2
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
        if len(text) > 1500 and "é" in after:
            assert 0.15 < got[i].near_edited < 0.6 and got[i].near_next < 0.1
    assert got[ids[0]].fingerprint == got[ids[63]].fingerprint
    assert fingerprint_versions(make_docs([])).count() == 0
    twice = fingerprint_versions(make_docs([(None, "a b"), (4, "a b"), (4, "a b")])).collect()
    assert len(twice) == 3 and {r.near_next for r in twice} == {1.0}


def test_likeness_is_the_shared_part_of_all_paragraph_parts(make_docs):
    rnd = np.random.default_rng(5)
    lines = [" ".join(rnd.choice(["red", "tree", "ünder", "sky", "7", "walks"], rnd.integers(1, 40))) for _ in range(60)]
    texts = ["\n".join(rnd.choice(lines, n)) for n in (1, 3, 20, 20, 200, 200, 0, 0, 3000)]
    texts[3], texts[5] = texts[2] + "\nmore", texts[4].replace("tree", "bush", 2)

    def parts(text):
        return set(paragraph_digests(next(pieces(pa.array([text], pa.string()))))[1].tolist())

    def alike(one, two):
        one, two = parts(one), parts(two)
        return len(one & two) / len(one | two) if one | two else 1.0

    got = {r.doc_id: r for r in fingerprint_versions(make_docs(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        following, half = texts[i - 1], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i].near_next == pytest.approx(alike(text, following)) and got[i].near_edited == pytest.approx(alike(text, edited))


def test_neighbours_reach_nine_tenths_of_the_true_ones(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.standard_normal((30, 24))
    vectors = (centres[rnd.integers(0, 30, 3000)] + 0.5 * rnd.standard_normal((3000, 24))) * rnd.uniform(0.5, 1.5, (3000, 1))
    vectors[100:1100] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3001, [0.0] * 24), (3020, [float("nan")] * 24), (3040, [None] * 24), (None, rows[0][1]), (3060, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, "vec_id % 20 = 0").collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    right = 0
    for i in range(0, 3000, 20):
        score = vectors @ vectors[i]
        score[i] = -np.inf
        true = np.lexsort((np.arange(3000), -np.round(score, 9)))[:20]
        found = [got[i][k][0] for k in range(1, 21)]
        np.testing.assert_allclose([got[i][k][1] for k in range(1, 21)], score[found])
        right += len(set(true) & set(found))
    assert set(got) == set(range(0, 3000, 20)) and right >= 0.9 * 20 * len(got)
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert nearest_neighbours(few, "vec_id = 0").count() == 2
    assert nearest_neighbours(few.limit(0), "true").count() == 0


def test_neighbours_of_many_vectors_without_clusters(spark):
    rnd = np.random.default_rng(5)
    vectors = rnd.standard_normal((100_000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    parts = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), 64).cast(pa.list_(pa.float32()))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": parts}))
    got = {}
    for r in nearest_neighbours(table, "vec_id % 400 = 0").collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    asked = np.arange(0, len(vectors), 400)
    score = vectors[asked] @ vectors.T
    score[np.arange(len(asked)), asked] = -np.inf
    true = np.argpartition(-score, 20, axis=1)[:, :20]
    recall = np.mean([len(got[i] & set(t)) / 20 for i, t in zip(asked.tolist(), true.tolist(), strict=True)])
    assert recall >= 0.9, recall


def test_small_groups_far_from_all_others_get_twenty_neighbours(spark):
    rnd = np.random.default_rng(7)
    group = np.append(np.repeat(np.arange(4), 500), np.repeat(np.arange(4, 64), 10))
    vectors = np.eye(64)[group] + 0.001 * rnd.standard_normal((len(group), 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, "vec_id >= 2000").groupBy("query_id").count().collect()
    assert len(found) == 600 and {r["count"] for r in found} == {20}
