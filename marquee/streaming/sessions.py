"""Activity sessions per user from the event stream, ended by 30 minutes without events.

The job reads the deduplicated event table (see :mod:`marquee.streaming.ingest`)
as its stream.  A keyed table holds every session found so far.  Each micro-batch
joins its events to the sessions they touch, however late they are: an event may lengthen a session,
open one in the past or close the gap between two.  Repeating a micro-batch changes nothing (see
:mod:`marquee.sources.keyed_table`).

Events of one user and clock half-hour are always one session, so they are combined first, and then joined
within each day before they meet the stored sessions.  Even an account that never pauses then has few rows
to order at a time, and its movies are gathered as sets, which the catalog bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.keyed_table import KeyedTable
from marquee.streaming.source import event_stream, real_events, run_available

GAP_US = 30 * 60 * 1_000_000
DAY_US = 48 * GAP_US


def sessions_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, out_dir, "user_id bigint, first_us bigint, last_us bigint, n_events bigint, movies array<bigint>", ["user_id"])


def pieces_of(events: DataFrame) -> DataFrame:
    """Events combined by user and half-hour, as short sessions; those without a user or a time belong to none."""
    at = F.unix_micros("event_time")
    return events.where("user_id is not null and event_time is not null").groupBy("user_id", F.floor(at / GAP_US).alias("_half_hour")).agg(
        F.min(at).alias("first_us"), F.max(at).alias("last_us"), F.count("*").alias("n_events"),
        F.collect_set("movie_id").alias("movies")).drop("_half_hour")


def join_pieces(pieces: DataFrame, *within: str) -> DataFrame:
    """Sessions from pieces of sessions that may touch or overlap; those that differ in a column of ``within`` stay apart."""
    in_order = Window.partitionBy("user_id", *within).orderBy("first_us", "last_us")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("first_us") - F.max("last_us").over(before) > GAP_US, F.lit(True))
    told = pieces.withColumn("_opened", F.when(opens, F.col("first_us"))).withColumn("session", F.max("_opened").over(so_far))
    told = told.select("user_id", *within, "session", "last_us", "n_events", F.posexplode_outer("movies").alias("_at", "movie_id"))
    once = F.when(F.coalesce("_at", F.lit(0)) == 0, F.col("n_events"))
    return told.groupBy("user_id", *within, F.col("session").alias("first_us")).agg(
        F.max("last_us").alias("last_us"), F.sum(once).alias("n_events"), F.collect_set("movie_id").alias("movies")).drop(*within)


def merge_sessions(held: DataFrame, pieces: DataFrame) -> DataFrame:
    """The held sessions with new pieces, which are first joined within each day."""
    by_day = join_pieces(pieces.withColumn("day", F.floor(F.col("first_us") / DAY_US)), "day")
    return join_pieces(held.unionByName(by_day))


def user_sessions(spark: SparkSession, events_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1000):
    """Run the stream over everything available in the event table; returns the finished query."""
    table = sessions_table(spark, out_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        table.update(pieces_of(real_events(batch)), merge_sessions, batch_id)

    return run_available(event_stream(spark, events_dir, max_files_per_trigger).writeStream.foreachBatch(store), checkpoint_dir)


def read_user_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every session found so far; the latest one of a user may still grow."""
    return sessions_table(spark, out_dir).read().select(
        "user_id", F.timestamp_micros("first_us").alias("session_start"), F.timestamp_micros(F.col("last_us") + GAP_US).alias("session_end"),
        "n_events", F.size("movies").cast("bigint").alias("n_movies"))
