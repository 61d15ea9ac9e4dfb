"""Reports over the delivered event stream, computed as batch queries over its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import utc_date
from marquee.operators.ranking import top_k_per_group
from marquee.sources.warehouse import read_table

GUEST_ACCOUNT = 1
MINUTE, HOUR, DAY = 60, 3600, 86400


def deduplicated(events: DataFrame) -> DataFrame:
    """One row per event id: its first delivery."""
    first = Window.partitionBy("event_id").orderBy("ingest_time")
    return events.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")


def daily_trending(events: DataFrame, k: int = 10, guest: int = GUEST_ACCOUNT) -> DataFrame:
    """The k movies with the most distinct raters per UTC day of event time, however late."""
    rates = deduplicated(events).where((F.col("action") == "rate") & (F.col("user_id") != guest))
    per_day = (rates.groupBy(utc_date("event_time").alias("day"), "movie_id")
               .agg(F.count_distinct("user_id").alias("n_users")))
    return top_k_per_group(per_day, ["day"], "n_users", "movie_id", k).select("day", "rank", "movie_id", "n_users")


def stream_daily_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies with the most distinct raters per UTC day of the event stream."""
    return daily_trending(read_table(spark, data_dir, "rating_events"))


def lateness_buckets(events: DataFrame) -> DataFrame:
    """Delivered rows per UTC ingest day and delay bucket, with how many were redeliveries."""
    delay = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    us = 1_000_000
    bucket = (F.when(delay < 0, "early").when(delay < MINUTE * us, "<1m").when(delay < HOUR * us, "1m-1h")
              .when(delay < DAY * us, "1h-1d").otherwise(">=1d"))
    first_seen = F.min("ingest_time").over(Window.partitionBy("event_id"))
    return (events.withColumn("_first", first_seen)
            .groupBy(utc_date("ingest_time").alias("day"), bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("ingest_time") > F.col("_first")).alias("n_redelivered")))


def stream_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late events arrive, per ingest day and lateness bucket."""
    return lateness_buckets(read_table(spark, data_dir, "rating_events"))


def client_activity(events: DataFrame) -> DataFrame:
    """Per UTC day of event time and client app, after dropping redeliveries:
    events, rate and delete events, distinct accounts and the mean stars of
    rate events.  A null client is a group of its own."""
    action = F.col("action")
    return (deduplicated(events)
            .groupBy(utc_date("event_time").alias("day"), "client")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(action == "rate").alias("n_rates"),
                 F.count_if(action == "delete").alias("n_deletes"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.avg(F.when(action == "rate", F.col("rating"))).alias("avg_rating")))


def stream_client_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity per client app in the event stream, redeliveries dropped."""
    return client_activity(read_table(spark, data_dir, "rating_events"))
