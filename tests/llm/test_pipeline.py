"""The whole corpus pipeline on small tables with nulls, copies and empty texts, and on empty ones."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline


@pytest.fixture()
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def _run(spark, make_docs, folder, rows):
    make_docs(rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 0) for i, _ in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_stages_take_effect_and_odd_rows_pass(spark, make_docs, tokenizer, tmp_path):
    rnd = random.Random(8)
    text = lambda n: " ".join(f"w{rnd.randrange(5000)}" for _ in range(n))
    passage = text(60)
    texts = {i: text(100) for i in range(20)} | {20: f"{text(200)} {passage} {text(10)}", 21: f"{text(10)} {passage} {text(200)}"}
    copies = {100 + i: texts[i] for i in range(5)}
    rows = [*(texts | copies).items(), (200, None), (201, ""), (None, "no id"), (202, " \n")]
    got = {r.doc_id: r.token_ids for r in _run(spark, make_docs, tmp_path, rows).collect()}
    assert len(got) >= 15 and not got.keys() & copies.keys()
    for i in got.keys() & set(range(21)):
        assert got[i] == tokenizer.encode(texts[i], add_special_tokens=False).ids
    if 21 in got:
        assert tokenizer.decode(got[21]) == " ".join(texts[21].replace(passage, "").split())


def test_no_documents(spark, make_docs, tokenizer, tmp_path):
    assert _run(spark, make_docs, tmp_path, []).count() == 0
