"""Remove strings of 200 or more bytes that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.llm.hashing import BYTE_VALUES, prefix_sums, run_hash
from reportflow.llm.repeated_passages import LAST
from reportflow.llm.shared_passages import Measure, merge_spans, repeated_spans
from reportflow.llm.storage import release_memory
from reportflow.llm.suffixes import corpus_order

STRINGS = Measure(window=200, gram=110, words=False, earlier=False)


def search_shard(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of contexts that occur at another place, as neighbours in the suffix order of the shard."""
    window, none = STRINGS.window, np.zeros(0, np.int64)
    content = table.column("content").to_pylist()
    size = np.array([len(c) for c in content])
    end = np.cumsum(size + 1) - 1
    start = end - size
    data = np.frombuffer(b"\0".join([*content, b""]), np.uint8)
    count = np.maximum(0, size - window + 1)
    row = np.repeat(np.arange(len(size)), count)
    if not len(row):
        return none, none, none
    offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    order = corpus_order(data, start, end, start[row] + offset)
    row, offset = row[order], offset[order]

    at = start[row] + offset
    hashes = run_hash(prefix_sums(BYTE_VALUES[data]), at, at + window)
    group = np.cumsum(np.append(0, hashes[1:] != hashes[:-1]))  # neighbours with 200 equal bytes
    doc, key = (table.column(c).to_numpy()[row] for c in ("doc", "text_key"))
    place = table.column("at").to_numpy()[row] - table.column("before").to_numpy()[row] + offset
    first = np.flatnonzero(np.diff(group, prepend=-1))[group]
    other = (doc != doc[first]) | (key != key[first]) | (place != place[first]) | (table.column("copies").to_numpy()[row] > 1)
    again = np.bincount(group, other)[group] > 0
    row, offset = row[again], offset[again]
    order = np.lexsort((offset, row))
    row, offset = row[order], offset[order]
    new = np.append(True, (row[1:] != row[:-1]) | (offset[1:] > offset[:-1] + window))[:len(row)]
    last = np.append(new[1:], True)[:len(row)]
    return row[new], offset[new], offset[last] + window


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """``documents`` without the bytes of 200-byte strings that also start elsewhere in any text.

    Texts count as UTF-8 and all strings are judged on the input; matches never
    cross documents. Adds n_bytes, n_removed, n_spans (maximal removed runs)
    and ``kept``, the remaining bytes as binary; columns of these names are
    replaced and all others pass through. A null text counts as empty, rows
    that are repeated count as copies of one another.
    """
    columns = [c for c in documents.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept")]
    text = F.coalesce("text", F.lit(""))
    ids = {"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)), "text_key": F.xxhash64(text)}
    spans = repeated_spans(documents.select(*(c.alias(n) for n, c in ids.items()), text.alias("text")), STRINGS, search_shard)
    rows = (documents.select(F.struct(*columns).alias("row"), text.alias("text"), *(c.alias(n) for n, c in ids.items()))
            .join(spans, ["doc", "text_key"], "left").select("row", "text", "spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = text.encode()
                merged, parts, last = merge_spans(spans or [], len(data)), [], 0
                for start, stop in merged:
                    parts.append(data[last:start])
                    last = stop
                kept = b"".join([*parts, data[last:]])
                out.append((len(data), len(data) - len(kept), len(merged), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (*[pa.int64()] * 3, pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "n_bytes", "n_removed", "n_spans", "kept"])
        release_memory()

    row_type = rows.schema["row"].dataType.simpleString()
    return (rows.mapInArrow(cut, f"row {row_type}, n_bytes long, n_removed long, n_spans long, kept binary")
            .select("row.*", "n_bytes", "n_removed", "n_spans", "kept"))


def strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document of ``documents`` occur elsewhere too, and a digest of what is left."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
