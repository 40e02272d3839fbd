"""Budgets of the tree against filling it step by step, and the documents that a leaf takes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reportflow.llm.mixing import mix, share_out


def fill(supply, weights, budget, path=()):
    """Quotas by giving out the budget again and again to the children that are not yet exhausted."""
    depth = len(path)
    own = {k: v for k, v in supply.items() if k[:depth] == path}
    if depth == 2:
        return {path: min(budget, own[path])}
    room = defaultdict(float)
    for k, v in own.items():
        room[k[:depth + 1]] += v
    got = dict.fromkeys(room, 0.0)
    while budget > 1e-9 and (free := [c for c in room if room[c] - got[c] > 1e-9]):
        total, spent = sum(weights.get(c, 1) for c in free), 0
        for c in free:
            give = min(budget * weights.get(c, 1) / total, room[c] - got[c])
            got[c] += give
            spent += give
        budget -= spent
    return {k: q for c in room for k, q in fill(supply, weights, got[c], c).items()}


def test_quotas_equal_filling_step_by_step(spark):
    rnd = random.Random(8)
    supply = {(a, b): rnd.choice([1, 10, 100, 1000]) for a in "xyz" for b in "pqrst"}
    weights = {("x",): 5, ("y",): 0.5, ("x", "p"): 7, ("z", "q"): 3}
    table = spark.createDataFrame([(*k, v) for k, v in supply.items()], "a string, b string, supply long")
    for share in (0.05, 0.4, 0.8, 1.0):
        want = fill(supply, weights, share * sum(supply.values()))
        got = {(r.a, r.b): r.quota for r in share_out(table, ["a", "b"], weights, share).collect()}
        assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_leaves_take_a_prefix_of_their_last_epoch(make_docs):
    rnd = random.Random(4)
    rows = [(i, "w " * rnd.randint(1, 9)) for i in range(2000)]
    docs = make_docs(rows).withColumn("source", F.when(F.col("doc_id") % 10 == 0, "rare").when(F.col("doc_id") % 2 == 0, None).otherwise("hot"))
    size = dict((i, len(t.split())) for i, t in rows)
    tokens = defaultdict(int)
    for i, n in size.items():
        tokens["rare" if i % 10 == 0 else None if i % 2 == 0 else "hot"] += n
    got = mix(docs, {"source": F.col("source")}, {("rare",): 2.0}, share=0.25, max_epochs=3, seed=1).collect()
    taken, epochs = defaultdict(int), defaultdict(set)
    for r in got:
        taken[r.source] += size[r.doc_id]
        assert r.epoch not in epochs[r.doc_id]
        epochs[r.doc_id].add(r.epoch)
    budget = 0.75 * sum(tokens.values())
    rare = min(budget / 2, 3 * tokens["rare"])
    for source, quota in {"rare": rare, None: (budget - rare) / 2, "hot": (budget - rare) / 2}.items():
        assert quota - 9 <= taken[source] <= quota + 1e-6
    assert all(e == set(range(len(e))) for e in epochs.values())


def test_everything_and_nothing(make_docs):
    docs = make_docs([(1, "a b"), (1, "a b"), (None, None), (3, "")]).withColumn("epoch", F.lit("x"))
    assert mix(docs, {"lang": F.col("lang")}, {}, share=1.0).count() == 4
    assert mix(make_docs([]), {"lang": F.col("lang")}, {}, share=0.5).count() == 0
