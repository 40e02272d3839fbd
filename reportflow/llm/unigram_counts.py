"""Count the tokens of texts under a unigram language model over a vocabulary of pieces.

A word's best segmentation is the cheapest path through its bytes. The distinct
words of a block stand in a trie, level by level, and each node's cost and
number of pieces are computed once, whatever number of words share the prefix.
Very long words, which share none, are taken one at a time.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reportflow.llm.hashing import BYTE_VALUES, pieces, prefix_sums, run_hash, split_words

BLOCK_BYTES = 1 << 22
#: Words of more bytes, such as encoded files, do not enter the trie.
LONG_WORD = 512
#: Put before every word, as the vocabulary marks the beginning of a word.
MARK = "▁".encode()
#: Cost of a byte that no piece covers; each counts as one token.
UNKNOWN = 40_000
STEP = 1 << 20  # costs are scaled by it, so that of equally cheap paths the one with fewer pieces is smaller


def load_costs(model_file: str) -> dict[bytes, int]:
    """Cost of each ordinary piece: a thousand times the logarithm of its rank, as word frequencies fall with rank."""
    model = SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i).encode(): round(1000 * np.log(rank + 2)) for rank, i in enumerate(plain)}


def _table(costs: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted hashes of the pieces, their scaled costs, and the longest piece's length."""
    joined = np.frombuffer(b"".join(costs), np.uint8)
    bounds = np.cumsum([0, *map(len, costs)])
    hashes = run_hash(prefix_sums(BYTE_VALUES[joined]), bounds[:-1], bounds[1:])
    order = np.argsort(hashes)
    return hashes[order], np.array(list(costs.values()), np.int64)[order] * STEP + 1, max(map(len, costs), default=1)


def count_long(word: bytes, costs: dict[bytes, int]) -> int:
    """Pieces in the cheapest segmentation of one word."""
    sizes = sorted({len(p) for p in costs})
    best = deque([0], maxlen=max(sizes, default=1))  # of the last prefixes
    for end in range(1, len(word) + 1):
        least = best[-1] + UNKNOWN * STEP + 1
        for size in sizes:
            if size > end:
                break
            cost = costs.get(word[end - size:end])
            if cost is not None:
                least = min(least, best[-size] + cost * STEP + 1)
        best.append(least)
    return best[-1] % STEP


def count_pieces(data: np.ndarray, start: np.ndarray, size: np.ndarray, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """Pieces in the cheapest segmentation of each word data[start:start + size]; all sizes are positive."""
    hashes, costs, longest = table
    order = np.argsort(-size, kind="stable")
    start, size, sums = start[order], size[order], prefix_sums(BYTE_VALUES[data])
    counts = np.empty(len(size), np.int64)
    nodes, best = [np.zeros(len(size), np.int64)], [np.zeros(1, np.int64)]  # by depth; each word's node there
    active = np.searchsorted(-size, -np.arange(size.max(initial=0) + 2), "right")  # words that reach a depth
    for depth in range(1, size.max(initial=0) + 1):
        here = start[:active[depth]]
        _, word, node = np.unique(run_hash(sums, here, here + depth), return_index=True, return_inverse=True)
        end = here[word] + depth
        cost = best[-1][nodes[-1][word]] + UNKNOWN * STEP + 1
        for length in range(1, min(depth, longest) + 1):
            piece = run_hash(sums, end - length, end)
            at = np.minimum(np.searchsorted(hashes, piece), len(hashes) - 1)
            found = np.flatnonzero(hashes[at] == piece) if len(hashes) else at[:0]
            cost[found] = np.minimum(cost[found], best[-length][nodes[-length][word[found]]] + costs[at[found]])
        nodes.append(node)
        best.append(cost)
        del nodes[:-longest], best[:-longest]
        counts[active[depth + 1]:active[depth]] = cost[node[active[depth + 1]:]] % STEP
    out = np.empty_like(counts)
    out[order] = counts
    return out


def count_tokens(documents: DataFrame, costs: dict[bytes, int]) -> DataFrame:
    """``documents`` with a column n_tokens: pieces of all words of each whole text.

    Words are runs of bytes other than white space. Null and wordless texts have
    none. A column named n_tokens is replaced; all others pass through.
    """
    shared = documents.sparkSession.sparkContext.broadcast((_table(costs), costs))
    kept = documents.select([c for c in documents.columns if c != "n_tokens"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, costs = shared.value
        for batch in batches:
            counts = [np.zeros(0, np.int64)]
            for texts in pieces(batch.column("text").fill_null(""), BLOCK_BYTES):
                words = split_words(texts)
                _, first, index = np.unique(words.hashes, return_index=True, return_inverse=True)
                size = (words.end - words.start)[first] + len(MARK)
                start = np.cumsum(size) - size
                data = np.empty(size.sum(), np.uint8)
                place = np.arange(len(data)) - np.repeat(start, size)
                own = place >= len(MARK)
                data[own] = texts.data[(place - len(MARK) + np.repeat(words.start[first], size))[own]]
                data[~own] = np.frombuffer(MARK, np.uint8)[place[~own]]
                short = size <= LONG_WORD
                found = np.empty(len(size), np.int64)
                found[short] = count_pieces(data, start[short], size[short], table)
                found[~short] = [count_long(data[a:a + n].tobytes(), costs) for a, n in zip(start[~short], size[~short], strict=True)]
                total = np.append(0, np.cumsum(found[index]))
                counts.append(np.diff(total[words.bounds]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(counts))], [*batch.schema.names, "n_tokens"])

    return kept.mapInArrow(add, kept.withColumn("n_tokens", F.lit(0).cast("long")).schema)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of unigram tokens of every text of ``documents``."""
    costs = load_costs(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), costs).select("doc_id", "n_tokens")
