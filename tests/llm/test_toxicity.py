"""The recurrent network's gradients, what it learns, and scores of odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reportflow.llm import recurrent, toxicity
from reportflow.llm.hashing import pieces


def test_gradients_equal_differences_of_the_loss():
    texts = next(pieces(pa.array(["one two three four " * 30, "five, six", "seven"])))
    vocabulary, index, bounds = recurrent.read_words(texts)
    _, start, length = recurrent.windows(bounds)
    order = np.argsort(-length, kind="stable")
    words = recurrent._words_at(index, start[order])
    p = {k: v.astype(np.float64) for k, v in recurrent.initial().items()}
    label = np.arange(len(order)) % 2
    found, _ = recurrent.gradients(p, vocabulary, words, length[order], label)
    for name, g in found.items():
        at = np.unravel_index(np.argmax(abs(g)), g.shape)
        losses = []
        for move in (1e-2, -1e-2):
            q = {k: v.copy() for k, v in p.items()}
            q[name][at] += move
            losses.append(recurrent.gradients(q, vocabulary, words, length[order], label)[1])
        assert g[at] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=1e-2)


def test_windows_cover_every_word():
    bounds = np.cumsum([0, 0, 1, 64, 65, 112, 113, 500])
    text, start, length = recurrent.windows(bounds)
    seen = np.zeros(bounds[-1], int)
    for a, n in zip(start, length, strict=True):
        seen[a:a + n] += 1
    assert seen.min() == 1 and length.min() > 0 and set(text) == {1, 2, 3, 4, 5, 6}


def test_held_out_documents_are_told_apart(make_docs, spark):
    """Texts made up for the test: those labelled 1 hold a few words with the stem 'zorg'."""
    rnd = random.Random(3)
    rows, marks = [], []
    for i in range(500):
        words = [f"{rnd.choice('abcdef')}{rnd.choice(['lo', 'mi', 'ta', 'ru'])}{rnd.choice('xyz')}" for _ in range(rnd.randint(20, 200))]
        if i % 4 == 0:
            for _ in range(1 + len(words) // 30):
                words[rnd.randrange(len(words))] = "zorg" + rnd.choice(["a", "us", "ter", "lich"])
        rows.append((i, " ".join(words)))
        marks.append((i, int(i % 4 == 0)))
    labels = spark.createDataFrame([*marks, (None, 1), (3, None)], "doc_id long, toxic int")
    docs = make_docs([*rows, (900, None), (901, ""), (None, "alox")])
    model = toxicity.fit(docs, labels)
    got = toxicity.score(docs.withColumn("toxic", F.lit("x")), model).where(toxicity.held_out(F.col("doc_id"))).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in got if r.doc_id < 500]
    assert len(right) > 80 and sum(right) >= 0.95 * len(right)
    odd = toxicity.score(docs, model).where("doc_id >= 900 or doc_id is null").collect()
    assert sorted(r.score for r in odd)[:2] == [0, 0] and len(odd) == 3


def test_one_class_or_no_rows(make_docs, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(make_docs(["a", "b"]), none)
    assert [r.score for r in toxicity.score(make_docs(["a", None]), model).collect()] == [0, 0]
    assert toxicity.score(make_docs([]), model).count() == 0
