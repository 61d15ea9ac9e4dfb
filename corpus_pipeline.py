"""Corpus cleaning from documents to tokens, one stage after another.

Each stage reads what the one before it wrote.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import byte_bpe, mixing, near_duplicates, repeated_passages, toxicity
from marquee.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity models don't reject."""
    scores = toxicity.score_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that repeat across the corpus; those left without words go."""
    cut = repeated_passages.remove_repeats(docs).where("n_removed > 0").select("doc_id", F.col("text").alias("_cut"))
    text = F.coalesce("_cut", "text")
    return (docs.join(cut, "doc_id", "left").where("_cut is null or _cut <> ''")
            .withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents sampled to flatter weights of source, language and form."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("repeated_passages", cut_repeats),
          ("mixing", mix_sources), ("tokens", tokenize)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
