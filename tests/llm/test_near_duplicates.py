"""Near-duplicate groups against comparing all pairs of sets."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from reportflow.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 4:
        return {tuple(words)}
    return {tuple(words[i:i + 4]) for i in range(len(words) - 3)}


def groups(rows):
    """(doc_id, set size, component, kept) of every row, by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in rows]
    part = {i: i for i, _ in rows}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                part[y] = x
    return sorted((i, len(s), root(i) if s else i, (root(i) if s else i) == i) for i, s in sets)


def corpus():
    """Random texts made up for the test: copies, chains of edits, and a passage that many share."""
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    text = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    texts = [text(rnd.randint(1, 120)) for _ in range(60)]
    passage = text(60)
    texts += [text(15) + passage + text(15) for _ in range(40)]
    for base in texts[:12]:
        for _ in range(6):
            edited = list(base)
            for _ in range(max(1, len(base) // 40)):
                edited[rnd.randrange(len(base))] = "edit"
            texts.append(edited)
            base = edited
    out = [" ".join(t) for t in texts]
    return out + out[3:9] + [out[0].upper(), out[1].replace(" ", "\n\t "), "", " \n", None, "é a b", "é a b", "one two three"]


def test_groups_equal_comparing_all_pairs(make_docs):
    texts = corpus()
    ids = random.Random(1).sample(range(10_000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    got = sorted(tuple(r) for r in near_duplicates(make_docs(rows)).collect())
    assert got == groups(rows)


def test_null_and_repeated_ids_and_no_rows(make_docs):
    long = " ".join(f"a{i}" for i in range(50))
    rows = [(7, "one two three four five"), (7, long), (3, long), (None, long), (9, "one two three four five"), (9, None)]
    got = sorted(near_duplicates(make_docs(rows).withColumn("bits", F.lit(1))).collect(), key=str)
    assert {(r.doc_id, r.component_id) for r in got} == {(7, 3), (3, 3), (None, None), (9, 3), (9, 9)}
    assert len(got) == 6
    assert near_duplicates(make_docs([])).count() == 0


def test_many_edits_of_one_text(make_docs):
    """Copies made up for the test, with edits and cuts on both sides of the threshold."""
    rnd = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = [base]
    for i in range(160):
        copy = base[:150 - rnd.choice([0, 0, 10, 25])]
        for _ in range(rnd.randint(0, 9)):
            copy[rnd.randrange(len(copy))] = f"e{rnd.randrange(40) if i % 2 else i}"
        texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    expected = groups(rows)
    assert 1 < len({r[2] for r in expected}) < 100
    assert sorted(tuple(r) for r in near_duplicates(make_docs(rows)).collect()) == expected


def test_chains_of_short_texts(make_docs):
    """Texts of 7 to 12 words, each with one word more than the one before; only neighbours in a chain are alike enough."""
    rnd = random.Random(3)
    texts = []
    for _ in range(250):
        words = [f"w{rnd.randrange(10**9)}" for _ in range(12)]
        texts += [" ".join(words[:n]) for n in range(7, 13)]
    rows = list(zip(rnd.sample(range(10_000), len(texts)), texts, strict=True))
    assert sorted(tuple(r) for r in near_duplicates(make_docs(rows)).collect()) == groups(rows)


def test_the_pipeline_keeps_a_text_with_scattered_edits(spark, make_docs):
    """Five changed words in 200 leave 82% of the runs of four words alike, but 77% of those of five."""
    words = [f"w{i}" for i in range(200)]
    edited = [f"e{i}" if i % 40 == 20 else w for i, w in enumerate(words)]
    docs = make_docs([" ".join(words), " ".join(edited), " ".join(words)])
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == [0, 1]
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}
