"""Encoding and decoding against the tokenizers library itself."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from reportflow.llm import word_encoding
from reportflow.llm.word_encoding import decode, encode

TEXTS = ["Hello  world,\n\n it's 42€ or 1½!  ", "", None, " ", "\t\n x  y\x1c\x1dz\x85w ​", "<|endoftext|>a <|endoftext|> \n<|endoftext|>b",
         "¿Qué? 日本語 ١٢٣ 🙂👍🏽 é", "don't DON'T we'll '' 's's", "ab " * 5000, "Hello  world,", "\r\n\r\n \r\nx", "a\0b \0"]


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.mark.parametrize(("block", "bucket"), [(1 << 22, 1 << 24), (30, 70)])
def test_ids_and_texts_equal_the_librarys(make_docs, tokenizer_file, monkeypatch, block, bucket):
    monkeypatch.setattr(word_encoding, "BLOCK_BYTES", block)
    monkeypatch.setattr(word_encoding, "BUCKET_BYTES", bucket)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = encode(make_docs(TEXTS).withColumnRenamed("lang", "row"), tokenizer_file)
    assert encoded.columns == ["doc_id", "row", "source", "n_chars", "token_ids"]
    got = {r.doc_id: r for r in decode(encoded, tokenizer_file).collect()}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids, text
        assert got[i].text == tokenizer.decode(ids, skip_special_tokens=False)
    assert encode(make_docs([]), tokenizer_file).count() == 0


def test_decoding_odd_ids(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    half = tokenizer.encode("🙂").ids[:1]
    rows = spark.createDataFrame([(half,), ([10**6, -1],), (None,), ([50256],)], "token_ids array<int>")
    assert [r.text for r in decode(rows, tokenizer_file).collect()] == [tokenizer.decode(half), "", "", "<|endoftext|>"]
