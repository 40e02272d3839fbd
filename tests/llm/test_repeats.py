"""Removal of repeated passages and strings against looking up every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reportflow.llm import shared_passages
from reportflow.llm.repeated_passages import remove_repeated_passages
from reportflow.llm.repeated_strings import remove_repeated_strings


def corpus():
    """Random texts made up for the test, with shared passages, edited copies and dull runs."""
    rnd = random.Random(11)
    text = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    passages = [text(n) for n in (49, 50, 51, 60, 90, 200)]
    texts = [text(rnd.randint(0, 80)) for _ in range(25)]
    for _ in range(60):
        texts.append(text(rnd.randint(0, 40)) + rnd.choice(passages) + text(rnd.randint(0, 40)) + rnd.choice(passages))
    for base in texts[30:40]:
        edited = list(base)
        for _ in range(3):
            edited[rnd.randrange(len(edited))] = "edit"
        texts.append(edited)
    out = [" ".join(t) for t in texts]
    return [*out, out[50], out[51] + "\n", "a " * 300, "é" * 700, "x" * 199, "é" * 120, "a " * 90, None, "", " \t"]


def without_passages(rows):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for a in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][a:a + 50]), i)
    out = []
    for i, w in words.items():
        gone = {k for a in range(len(w) - 49) if first[tuple(w[a:a + 50])] < i for k in range(a, a + 50)}
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out)


def without_strings(rows):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[a:a + 200] for _, d in data for a in range(len(d) - 199))
    out = []
    for i, d in data:
        gone = {k for a in range(len(d) - 199) if seen[d[a:a + 200]] > 1 for k in range(a, a + 200)}
        out.append((i, len(d), len(gone), sum(k - 1 not in gone for k in gone), bytes(x for k, x in enumerate(d) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [shared_passages.SHARD_BYTES, 20_000, 900])
def test_removal_equals_looking_up_every_window(make_docs, monkeypatch, shard_bytes):
    monkeypatch.setattr(shared_passages, "SHARD_BYTES", shard_bytes)
    texts = corpus()
    rows = list(zip(random.Random(2).sample(range(9999), len(texts)), texts, strict=True))
    docs = make_docs(rows).withColumnRenamed("lang", "doc")
    got = remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(tuple, got)) == without_passages(rows)
    got = remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == without_strings(rows)


def test_null_ids_repeated_rows_and_no_rows(make_docs):
    long = " ".join(f"a{i}" for i in range(60))
    rows = [(5, long), (5, long), (None, long), (2, "b"), (5, "other")]
    got = remove_repeated_passages(make_docs(rows)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 60), (2, 0), (5, 0), (5, 0), (5, 0)]
    got = remove_repeated_strings(make_docs(rows)).collect()
    assert sorted(r.n_removed for r in got) == [0, 0, *[len(long)] * 3]
    assert remove_repeated_passages(make_docs([])).count() == 0 and remove_repeated_strings(make_docs([])).count() == 0


def test_no_shard_exceeds_its_bytes(spark):
    sizes = [*range(1, 60), 499, 500, 501, 900, 999, 1000, 1001, 5000]  # several anchors fill a shard alone, two are too large for any
    rows = [(anchor, b"x" * part) for anchor, size in enumerate(sizes) for part in (size // 2, size - size // 2)]
    packed = shared_passages.pack_anchors(spark.createDataFrame(rows, "anchor long, content binary"), 1000).collect()
    assert sorted(r.anchor for r in packed) == list(range(len(sizes)))
    assert sorted(sizes[r.anchor] for r in packed if r.shard is None) == [1001, 5000]
    held = Counter()
    for r in packed:
        if r.shard is not None:
            held[r.shard] += sizes[r.anchor]
    assert max(held.values()) <= 1000 and len(held) < 15
