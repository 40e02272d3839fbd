"""Turn raw documents into token ids for training: five stages, each written before the next reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.llm import mixing, near_duplicates, repeated_passages, toxicity, word_encoding
from reportflow.llm.storage import keep

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a network trained on ``labels`` scores under 0.5."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("score < 0.5").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, told by runs of five words; rows that share a doc_id stay or go together."""
    kept = near_duplicates.near_duplicates(docs, n_words=5).where("kept").select("doc_id").distinct()
    return docs.where("doc_id is null").union(docs.join(kept, "doc_id", "left_semi")).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier one has; texts that were nothing else go, untouched ones stay as they are."""
    cut = repeated_passages.remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return (cut.where("n_removed = 0 or n_removed < n_words").withColumn("text", text)
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Nine tenths of the words, by target weights of kinds of text, languages and sources."""
    levels = {"domain": mixing.domain(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, levels, mixing.WEIGHTS, share=0.9).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document with the token ids of its text."""
    return word_encoding.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
