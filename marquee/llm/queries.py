"""The operators applied to a folder of Parquet tables; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (byte_bpe, license_scan, mixing, near_duplicates, nearest, page_text, repeated_passages,
                         toxicity, url_filter, vector_codes)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def license_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan.scan_licenses(documents(spark, data_dir))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.score_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that repeat."""
    return repeated_passages.repeat_digests(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled to raked weights."""
    return mixing.mix(documents(spark, data_dir))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicates.near_duplicate_classes(documents(spark, data_dir))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return byte_bpe.token_digests(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest vectors of every twentieth vector."""
    return nearest.nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract(spark.read.parquet(f"{data_dir}/pages.parquet"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict of every page's url."""
    return url_filter.judge(spark.read.parquet(f"{data_dir}/pages.parquet"))


def vector_codes_of_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code of every vector."""
    return vector_codes.encode(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
