"""Each user's current rating per movie, and running per-movie stats, kept up to date from the stream.

The job reads the deduplicated event table (see :mod:`marquee.streaming.ingest`)
as its stream.  A keyed table holds the winning event of every (user_id,
movie_id): the greatest event_time, ties by greatest event_id.  Each
micro-batch is merged into the table, its events and the held ones in one aggregation; a late event changes a pair
only if it wins, so arrival order never changes the outcome.  A winning ``delete`` stays in the
table, so that older ratings still lose to it, but readers do not see it.

A second keyed table holds per-movie counts and sums.  Each micro-batch adds the
difference between the touched part of the first table before and after it.

Both updates are versions numbered by micro-batch, which read only earlier versions: a
batch that is repeated after a failure applies nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.latest import latest_per_key
from marquee.sources.keyed_table import KeyedTable
from marquee.streaming.source import event_stream, run_available

VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def winners_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/current", "user_id bigint, movie_id bigint, event_time timestamp, event_id bigint, "
                                                   "action string, rating double", ["user_id", "movie_id"])


def stats_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/movie_stats", "movie_id bigint, n_ratings bigint, sum_rating double", ["movie_id"])


def winning_events(events: DataFrame) -> DataFrame:
    """The event that decides each pair."""
    return latest_per_key(events, ["user_id", "movie_id"], [F.col("event_time"), F.col("event_id")],
                          ["event_time", "event_id", "action", "rating"])


def movie_totals(winners: DataFrame, sign: int) -> DataFrame:
    """Each counted rating's part in its movie's count and sum."""
    counted = winners.where((F.col("action") == "rate") & F.col("rating").isin(VALID_STARS))
    return counted.select("movie_id", F.lit(sign).cast("bigint").alias("n_ratings"), (F.col("rating") * sign).alias("sum_rating"))


def summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("movie_id").agg(F.sum("n_ratings").alias("n_ratings"), F.sum("sum_rating").alias("sum_rating"))


def apply_events(winners: KeyedTable, stats: KeyedTable, events: DataFrame, version: int) -> None:
    """Merge one micro-batch of events into both tables."""
    events = events.where(F.col("action").isin("rate", "delete")).select(*winners.columns)
    touched = winners.update(events, lambda held, new: winning_events(held.unionByName(new)), version)
    before, after = winners.read(version, touched), winners.read(version + 1, touched)
    moved = summed(movie_totals(after, 1).unionByName(movie_totals(before, -1))).where("n_ratings <> 0 or sum_rating <> 0")
    moved.persist()  # at most a row per movie, used for finding the touched buckets and for their new content
    stats.update(moved, lambda held, new: summed(held.unionByName(new)), version)
    moved.unpersist()


def track_current_ratings(spark: SparkSession, events_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int = 1000):
    """Run the stream over everything available in the event table; returns the finished query."""
    winners, stats = winners_table(spark, out_dir), stats_table(spark, out_dir)
    writer = event_stream(spark, events_dir, max_files_per_trigger).writeStream.foreachBatch(
        lambda batch, batch_id: apply_events(winners, stats, batch, batch_id))
    return run_available(writer, checkpoint_dir)


def read_current_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current rating of every pair, withdrawn ones absent."""
    return (winners_table(spark, out_dir).read().where(F.col("action") == "rate")
            .select("user_id", "movie_id", "rating", F.col("event_time").alias("rated_at"), "event_id"))


def read_running_movie_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Count and mean of current 1-5 star ratings per movie that has any."""
    return (stats_table(spark, out_dir).read().where(F.col("n_ratings") > 0)
            .select("movie_id", "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating")))
