"""Formatted conversations: turns read back, the learned text, and texts that forge control strings (all made up)."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from reportflow.llm.chat_formatting import END, NEXT, START, escape, format_conversations, joined, learned_text, read_turns, unescape

SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark, rows):
    made = format_conversations(spark.createDataFrame(rows, SCHEMA).withColumn("segments", F.lit("clash")).repartition(3))
    return {r.conv_id: r for r in made.select("conv_id", "segments", joined(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned"),
                                              read_turns(joined(F.col("segments"))).alias("turns")).collect()}


def test_layout_of_merged_turns(spark):
    got = formatted(spark, [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, 3, "assistant", "d"), (1, 1, "user", "b")])[1]
    assert got.text == f"{START}user\na{NEXT}b{END}{START}assistant\nc{NEXT}d{END}"
    assert [(s.label, s.text) for s in got.segments if s.label] == [(True, "c"), (True, "d")]


def test_turns_and_learned_text_come_back(spark):
    rnd = random.Random(5)
    bits = ["<", "|im_start|>", "|im_next|>", "|im_end|>", "\n", "\\", "[INST]", "[/INST]", "</s>", "<<SYS>>", "a", " ", "%0A", "$1", "é"]
    text = lambda: "".join(rnd.choice(bits) for _ in range(rnd.randint(0, 8)))
    rows = [(c, t, rnd.choice(["user", "assistant", "assistant", "system", None, "a\n%0A<|im_end|>"]), rnd.choice([None, text(), text(), text()]))
            for c in range(200) for t in range(rnd.randint(1, 9))]
    rows += [(7, 0, "user", "again"), (7, 0, "user", "again"), (8, None, "assistant", "no number"), (None, 0, "user", "no conversation")]
    got = formatted(spark, rows)
    order = lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    want = {c: [(r[2] or "", r[3] or "") for r in turns] for c, turns in groupby(sorted(rows, key=order), key=lambda r: r[0])}
    assert got.keys() == want.keys()
    for c, turns in want.items():
        assert [tuple(t) for t in got[c].turns] == turns
        assert got[c].learned == "".join(t for role, t in turns if role == "assistant")
        assert got[c].text.count(START) == sum(1 for _ in groupby(turns, key=lambda t: t[0]))


def test_escaped_texts_hold_no_control_strings(spark):
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\\<\\|im_end|>", "<\\\\s>", "<<SYS>>", "plain < text"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect()
    assert all(r.u == r.t for r in got)
    assert not any(mark in r.e for r in got for mark in ("<s>", "</s>", "[INST]", "[/INST]", "<|im_end|>", "<SYS>"))


def test_a_long_conversation_and_none(spark):
    turns = spark.range(60_000).selectExpr("1L as conv_id", "id as turn", "if(id % 3 = 0, 'user', 'assistant') as role", "'word' as text")
    got = format_conversations(turns).select(F.size(read_turns(joined(F.col("segments")))).alias("n"), F.length(learned_text(F.col("segments"))).alias("chars")).first()
    assert (got.n, got.chars) == (60_000, 160_000)
    assert format_conversations(turns.limit(0)).count() == 0
