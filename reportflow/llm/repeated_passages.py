"""Remove passages of fifty or more words that an earlier document has too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.llm.shared_passages import Measure, merge_spans, repeated_spans
from reportflow.llm.storage import release_memory
from reportflow.llm.suffixes import earlier_matches

PASSAGES = Measure(window=50, gram=32, words=True, earlier=True)
#: Stands for a null doc_id: such rows come after all others.
LAST = (1 << 63) - 1


def search_shard(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of contexts that occur in contexts of smaller documents, by an FM-index over the shard's words."""
    words = [c.split() for c in table.column("content").to_pylist()]
    size = np.array([len(w) for w in words])
    end = np.cumsum(size + 1) - 1
    start = end - size
    text = np.empty(int(end[-1]) + 1, np.int64)
    flat = np.ones(len(text), bool)
    flat[end] = False
    numbers: dict[bytes, int] = {}
    text[flat] = [numbers.setdefault(w, len(numbers)) for row in words for w in row]
    text[end] = len(numbers) + np.arange(len(end))
    doc, anchor = table.column("doc").to_numpy(), np.unique(table.column("anchor").to_numpy(), return_inverse=True)[1]
    # the first document with an anchor repeats none of its windows, and the last has none that others repeat
    least, most = np.full(anchor.max() + 1, LAST), np.full(anchor.max() + 1, -LAST)
    np.minimum.at(least, anchor, doc)
    np.maximum.at(most, anchor, doc)
    anchor_end = start + table.column("before").to_numpy() + PASSAGES.gram
    row, a, b = earlier_matches(text, start, end, doc, PASSAGES.window, doc < most[anchor], doc > least[anchor], anchor_end)
    return row, a - start[row], b - start[row]


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` without the words of windows that also start in a document with a smaller doc_id.

    A window is 50 consecutive words; all are judged on the input. Adds
    n_words, n_removed and ``kept``, the remaining words joined by one space
    ('' if none); columns of these names are replaced and all others pass
    through. A null text has no words; a null doc_id counts as the largest.
    Rows with one doc_id never take words from one another.
    """
    columns = [c for c in documents.columns if c not in ("n_words", "n_removed", "kept")]
    text = F.coalesce("text", F.lit(""))
    ids = {"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)), "text_key": F.xxhash64(text)}
    spans = repeated_spans(documents.select(*(c.alias(n) for n, c in ids.items()), text.alias("text")), PASSAGES, search_shard)
    rows = (documents.select(F.struct(*columns).alias("row"), text.alias("text"), *(c.alias(n) for n, c in ids.items()))
            .join(spans, ["doc", "text_key"], "left").select("row", "text", "spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                words = text.encode().split()
                counts.append(len(words))
                for start, stop in reversed(merge_spans(spans or [], len(words))):
                    del words[start:stop]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["row", "n_words", "n_removed", "kept"])
        release_memory()

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(cut, f"row {row_type}, n_words long, n_removed long, kept string").select("row.*", "n_words", "n_removed", "kept")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document of ``documents`` repeat earlier passages, and a digest of what is left."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
