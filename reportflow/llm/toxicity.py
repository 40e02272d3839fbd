"""Toxicity scores of whole documents from a recurrent network trained on labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.llm import recurrent
from reportflow.llm.hashing import pieces

FOLDS = 5
#: Most clean and most toxic labelled documents that the network is fitted on, in the order of a hash of their ids.
FIT_DOCUMENTS = (3000, 1500)
#: Longer texts are scored like all others, but the network is not fitted on them: the fitted ones fit into memory.
FIT_TEXT_BYTES = 1 << 16


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: crc32 of its id as text, modulo FOLDS, is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame) -> dict[str, np.ndarray] | float:
    """Train on at most FIT_DOCUMENTS labelled, not held-out documents, without texts over FIT_TEXT_BYTES.

    Of rows that repeat a doc_id, the text that sorts first is used.
    With labels of one class only, or none, there is nothing to tell apart;
    the result is then that class (0 without labels) as the score of all.
    """
    known = (labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
             .where("id is not null and toxic in (0, 1)").where(~held_out(F.col("id"))))
    order = F.xxhash64("id")
    picked = [known.where(F.col("toxic") == k).orderBy(order, "id").limit(FIT_DOCUMENTS[k]) for k in (0, 1)]
    texts = documents.select("doc_id", "text").where(F.octet_length("text") <= FIT_TEXT_BYTES)
    rows = (texts.join(F.broadcast(picked[0].union(picked[1])), F.col("doc_id") == F.col("id"))
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")]))
    label = rows.column("toxic").to_numpy().astype(np.float32)
    if len(set(label.tolist())) < 2:
        return float(label.max(initial=0))
    return recurrent.train(next(pieces(rows.column("text"), 1 << 62)), label)


def score(documents: DataFrame, model: dict[str, np.ndarray] | float) -> DataFrame:
    """``documents`` with a column ``score`` from 0 to 1: that of the most toxic of all overlapping windows.

    Null and wordless texts score 0. A column named score is replaced; all
    others, whatever their names, pass through untouched.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in documents.columns if c != "score"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            if isinstance(shared.value, float):
                scores = np.full(len(text), shared.value)
            else:
                found = [recurrent.text_logits(shared.value, t) for t in pieces(text.fill_null(""))]
                logits = np.concatenate([np.zeros(0), *found])
                scores = np.where(logits > -np.inf, 1 / (1 + np.exp(-logits.clip(-30, 30))), 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    kept = documents.select(columns)
    return kept.mapInArrow(add, kept.withColumn("score", F.lit(0.0)).schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents`` with a network trained on ``labels``: doc_id, held_out, score, predicted."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return (score(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
