"""Byte-pair encoding of whole texts, with every distinct word encoded once.

Texts are cut into blocks. A block keeps its distinct words and, for every
document, the places of its words among them. The words of all blocks meet in
buckets by hash, where each distinct one is encoded once; the ids return to the
blocks and are put at the words' places. Blocks are shuffled once, and Spark
uses that shuffle both to deal out the words and to take back their ids. What
travels is compressed, and no task holds more than a block or a bucket.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reportflow.llm.hashing import BYTE_VALUES, pieces, prefix_sums, run_hash
from reportflow.llm.storage import release_memory

BLOCK_BYTES = 1 << 23
#: Bytes of text for each bucket of words, which therefore holds far fewer.
BUCKET_BYTES = 1 << 24
#: The split pattern of byte-level byte-pair encodings.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"


def _pack(**columns: pa.Array) -> bytes:
    sink, batch = pa.BufferOutputStream(), pa.RecordBatch.from_pydict(columns)
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _gather(values: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``at`` of those that ``bounds`` cuts ``values`` into, one after another, and their own bounds."""
    size = np.diff(bounds)[at]
    own = np.append(0, np.cumsum(size))
    return values[np.arange(own[-1]) + np.repeat(bounds[at] - own[:-1], size)], own


def _pack_numbers(values: np.ndarray) -> bytes:
    """Numbers stored byte by byte, all lowest bytes first; small numbers then take little room."""
    planes = values.astype("<i4").view(np.uint8).reshape(-1, 4)
    return _pack(**{f"byte_{i}": pa.array(np.ascontiguousarray(planes[:, i])) for i in range(4)})


def _unpack_numbers(data: bytes) -> np.ndarray:
    planes = _unpack(data)
    return np.stack([planes.column(i).to_numpy() for i in range(4)], axis=1).reshape(-1).view("<i4")


def _hashes(words: pa.Array) -> np.ndarray:
    if not len(words):
        return np.zeros(0, np.uint64)
    texts = next(pieces(words, 1 << 62))
    return run_hash(prefix_sums(BYTE_VALUES[texts.data]), texts.offsets[:-1], texts.offsets[1:])


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``documents`` with token_ids in place of text: each whole text's ids, without added special tokens.

    The file holds a byte-level byte-pair encoding in the JSON form of the
    tokenizers library; its special tokens are recognised in the texts. A null
    text has no ids. ``decode`` brings the text back. A column named token_ids
    is replaced; all others pass through.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    special = sorted((t.content for t in Tokenizer.from_str(definition).get_added_tokens_decoder().values()), key=len, reverse=True)
    rows = documents.select(F.struct(F.lit(0).alias("text"), *(c for c in documents.columns if c not in ("text", "token_ids"))).alias("row"),
                            F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(PATTERN).findall
        parts = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split
        n, task = 0, TaskContext.get().partitionId()
        for batch in batches:
            for texts in pieces(batch.column("text"), BLOCK_BYTES):
                numbers: dict[str, int] = {}
                places = []
                for text in batch.column("text").slice(texts.first, len(texts)).to_pylist():
                    if any(s in text for s in special):
                        words = [w for i, part in enumerate(parts(text)) for w in ([part] if i % 2 else find(part))]
                    else:
                        words = find(text)
                    places.append(np.fromiter([numbers.setdefault(w, len(numbers)) for w in words], np.int32, len(words)))
                docs = _pack(row=batch.column("row").slice(texts.first, len(texts)), size=pa.array([len(p) for p in places], pa.int32()))
                # words are kept in the order of their hashes and numbered by how often they occur
                words, places = pa.array(list(numbers), pa.string()), np.concatenate(places)
                by_hash, by_count = np.argsort(_hashes(words), kind="stable"), np.argsort(-np.bincount(places, minlength=len(words)), kind="stable")
                rank, number = np.empty((2, len(words)), np.int32)
                rank[by_hash] = number[by_count] = np.arange(len(words))
                yield pa.RecordBatch.from_pydict({
                    "block": [f"{task}-{n}"], "words": [_pack(word=words.take(pa.array(by_hash)))], "docs": [docs],
                    "places": [_pack_numbers(number[places])], "ranks": [_pack_numbers(rank[by_count])]})
                n += 1
            release_memory()

    # both uses read all columns, so that Spark makes the shuffle once
    blocks = rows.mapInArrow(cut, "block string, words binary, docs binary, places binary, ranks binary").repartition("block")
    size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = -(-size // BUCKET_BYTES) or 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("words").to_pylist(), strict=True):
                words = _unpack(packed).column("word")
                edges = np.searchsorted((_hashes(words) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1).astype(np.uint64))
                full = np.flatnonzero(np.diff(edges)).tolist()
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block] * len(full), pa.string()), "bucket": pa.array(full, pa.int32()),
                    "words": pa.array([_pack(word=words.slice(edges[b], edges[b + 1] - edges[b])) for b in full], pa.binary())})
            release_memory()

    def encode_bucket(table: pa.Table) -> pa.Table:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already, and threads would hold memory each
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        lists = [_unpack(w).column("word") for w in table.column("words").to_pylist()]
        coded = pa.concat_arrays(lists).dictionary_encode()
        words, ids, sizes = coded.dictionary.to_pylist(), [], []
        for i in range(0, len(words), 1000):
            found = [e.ids for e in tokenizer.encode_batch_fast(words[i:i + 1000], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter((x for f in found for x in f), np.int32))
        ids, bounds = np.concatenate(ids), np.append(0, np.cumsum(sizes))
        packed, lengths, at = [], [], 0
        for words in lists:
            flat, own = _gather(ids, bounds, coded.indices.to_numpy()[at:at + len(words)])
            packed.append(_pack_numbers(flat))
            lengths.append(_pack_numbers(np.diff(own)))
            at += len(words)
        del tokenizer, coded, words, lists
        release_memory()
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "ids": pa.array(packed, pa.binary()), "lengths": pa.array(lengths, pa.binary())})

    encoded = (blocks.mapInArrow(deal, "block string, bucket int, words binary")
               .groupBy("bucket").applyInArrow(encode_bucket, "block string, bucket int, ids binary, lengths binary"))
    result = rows.select("row", F.array().cast("array<int>").alias("token_ids")).schema

    def join_back(block: pa.Table, replies: pa.Table) -> pa.Table:
        docs = _unpack(block.column("docs")[0].as_py())
        place, rank = (_unpack_numbers(block.column(c)[0].as_py()) for c in ("places", "ranks"))
        replies = replies.sort_by("bucket")
        ids, lengths = (np.concatenate([np.zeros(0, np.int64), *map(_unpack_numbers, replies.column(c).to_pylist())]) for c in ("ids", "lengths"))
        flat, own = _gather(ids, np.append(0, np.cumsum(lengths)).astype(np.int64), rank[place])
        bounds = own[np.append(0, np.cumsum(docs.column("size").to_numpy()))]
        return pa.table({"row": docs.column("row"), "token_ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat.astype(np.int32)))})

    joined = blocks.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(join_back, result)
    return joined.select("row.*", "token_ids").drop("text")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with a column text, made by joining each id of token_ids with its piece; special tokens stay.

    Bytes that are not UTF-8 become U+FFFD and ids that are not in the
    vocabulary nothing. A null list becomes an empty text.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    # the printable character that stands for each byte in a vocabulary of this kind
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    vocabulary = {i: p for p, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    by_id = ["".join(byte_of[c] for c in p) if all(c in byte_of for c in p) else p.encode().decode("latin-1")
             for p in (vocabulary.get(i, "") for i in range(max(vocabulary) + 1))]
    # every byte is written as the character of its number, so pieces can be joined as text; Spark splits the list once, when it plans
    edge = chr(256)
    pieces_by_id = F.split(F.lit(edge.join(by_id)), edge)
    joined = F.array_join(F.transform("token_ids", lambda i: F.when(i >= 0, F.get(pieces_by_id, i))), "")
    text = F.make_valid_utf8(F.encode(joined, "ISO-8859-1").cast("string"))
    return encoded.select(*(c for c in encoded.columns if c != "text"), F.coalesce(text, F.lit("")).alias("text"))


def documents_encoded(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``: number and digest of its ids, digest of the decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return (decode(encode(documents, path), path)
            .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")))
