"""Approximate audience measures from sketches with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import epoch_month
from marquee.operators.sketches import (
    approx_distinct_per_key, distinct_sketch, heavy_hitters, quantiles_per_key, sketch_estimate,
)
from marquee.sources.warehouse import read_table

# Monthly and all-time counts use a finer sketch: 3% on every row.
MONTHLY_LG_K = 16


def distinct_raters_estimate(ratings: DataFrame) -> DataFrame:
    """Estimated distinct accounts per movie (about 0.8% standard error)."""
    rated = ratings.where(F.col("movie_id").isNotNull())
    return approx_distinct_per_key(rated, ["movie_id"], "user_id", "n_users_est")


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie from a mergeable sketch."""
    return distinct_raters_estimate(read_table(spark, data_dir, "ratings"))


def rating_quantiles(ratings: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile rating per movie; values that occur in its ratings."""
    rated = ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return quantiles_per_key(rated, ["movie_id"], "rating", {"p50": 0.5, "p90": 0.9})


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile rating per movie."""
    return rating_quantiles(read_table(spark, data_dir, "ratings"))


def frequent_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies drawing at least ``share`` of all ratings, counted with bounded memory."""
    return heavy_hitters(ratings, "movie_id", share).select(F.col("item").alias("movie_id"), "n_est")


def heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies drawing at least one percent of all ratings, found with bounded memory."""
    return frequent_movies(read_table(spark, data_dir, "ratings"))


def monthly_raters_estimate(ratings: DataFrame) -> DataFrame:
    """Estimated distinct accounts per UTC month, and for all time (null month).

    Monthly sketches are built once and merged for the all-time row, so the
    ratings are scanned once.
    """
    timed = ratings.where(F.col("ts").isNotNull() & (F.col("ts") != 0))
    monthly = timed.groupBy(epoch_month("ts").alias("month")).agg(
        distinct_sketch("user_id", MONTHLY_LG_K).alias("sketch")).cache()
    overall = monthly.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("date").alias("month"), "sketch")
    return monthly.unionByName(overall).select("month", sketch_estimate("sketch").alias("n_users_est"))


def approx_monthly_active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per month and for all time from merged sketches."""
    return monthly_raters_estimate(read_table(spark, data_dir, "ratings"))
