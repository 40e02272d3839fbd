"""Rearranged texts against the same cuts made in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from reportflow.llm.fill_in_middle import fill_in_middle, restore


def rearranged(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_equals_plain_cuts_and_restores(spark, make_docs):
    rnd = random.Random(3)
    texts = [None, "", "a", " ", "x<P>y", "<M", "<", "P>", "$1 \\2 {3}", "\r\n \u0085 a\n", "\U0001f600é\U0001f600 z", "b\x00c", "ab " * 60_000]
    texts += ["".join(rnd.choice(["a", "Zb", " ", "é", "\n", "<", "S", ">", "\U0001f600", "\\", "$"]) for _ in range(rnd.randint(1, 40))) for _ in range(300)]
    rows = list(enumerate(texts)) + [(3, " "), (None, "no id"), (None, None)]
    docs = make_docs(rows).withColumn("output", F.lit("clash"))
    got = fill_in_middle(docs).withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    want = sorted(((i, t, *rearranged(i, t)) for i, t in rows), key=key)
    assert sorted(((r.doc_id, r.text, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got), key=key) == want
    assert all(r.back == (r.text or "") for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents(make_docs):
    assert fill_in_middle(make_docs([])).collect() == []
