"""Hourly rate-event counts per movie with a one-day event-time watermark.

An event is late, and not counted, when its event_time is more than the
allowed lateness before the greatest event_time of all events ingested
before it.  The job applies that rule to every event, not per micro-batch:
the greatest earlier event time comes from the previous batches (a running
maximum kept per batch) and, inside the batch, from a running maximum over
ingest order computed per ingest minute and carried across minutes.

The job reads the deduplicated event table (see :mod:`marquee.streaming.ingest`)
as its stream, so every event is seen once.  Accepted events are stored in a table
partitioned by event date, each flagged when it is the first of its user in
its (hour, movie).  When the watermark (greatest event time minus the allowed
lateness) passes the end of an hour, no later event can be accepted into it,
so the hour's counts are final and are written once, in the batch that
closed it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import utc_date
from marquee.sources.warehouse import read_if_exists
from marquee.streaming.ingest import not_yet_stored
from marquee.streaming.source import append_by_date, event_stream, run_available, write_batch_partition

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000

ACCEPTED = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()), T.StructField("time_us", T.LongType()),
    T.StructField("window_us", T.LongType()), T.StructField("first_of_user", T.BooleanType()),
    T.StructField("event_date", T.DateType()),
])


def with_prior_max(batch: DataFrame, carried_us: int | None) -> DataFrame:
    """Adds ``prior_us``: the greatest event time among events ingested before each row."""
    t = batch.select("*", F.unix_micros("event_time").alias("time_us"),
                     F.floor(F.unix_micros("ingest_time") / MINUTE_US).alias("_minute"))
    minutes = t.groupBy("_minute").agg(F.max("time_us").alias("_m"))
    earlier_minutes = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("_minute", F.max("_m").over(earlier_minutes).alias("_before"))
    in_minute = Window.partitionBy("_minute").orderBy("ingest_time", "event_id").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = F.lit(carried_us).cast("bigint")
    return (t.join(minutes, "_minute")
            .withColumn("prior_us", F.greatest(F.max("time_us").over(in_minute), F.col("_before"), carried))
            .drop("_minute", "_before"))


def hourly_movie_counts(spark: SparkSession, events_dir: str, out_dir: str, checkpoint_dir: str,
                        lateness_hours: int = 24):
    """Run the stream over everything available; returns the finished query.

    All new files form one micro-batch.  One ingest batch is spread over many
    files, so a cut between files would judge events against later ones.
    """
    lateness_us = lateness_hours * HOUR_US
    accepted_dir, progress_dir, windows_dir = f"{out_dir}/accepted", f"{out_dir}/progress", f"{out_dir}/windows"

    def process(batch: DataFrame, batch_id: int) -> None:
        carried = None
        progress = read_if_exists(spark, progress_dir)
        if progress is not None:
            carried = progress.where(F.col("batch_id") < batch_id).agg(F.max("max_us")).first()[0]
        tagged = with_prior_max(batch, carried).persist()
        on_time = tagged.where(F.col("prior_us").isNull() | (F.col("time_us") >= F.col("prior_us") - lateness_us))
        rates = on_time.where(F.col("action") == "rate")
        fresh = rates.select("event_id", "user_id", "movie_id", "time_us",
                             (F.floor(F.col("time_us") / HOUR_US) * HOUR_US).alias("window_us"),
                             utc_date("event_time").alias("event_date"))
        stored = read_if_exists(spark, accepted_dir, ACCEPTED)
        if stored is not None:
            fresh = not_yet_stored(spark, fresh, accepted_dir, ACCEPTED)
            dates = [r[0] for r in fresh.select("event_date").distinct().collect()]
            stored = stored.where(F.col("event_date").isin(dates))
        by_user = Window.partitionBy("window_us", "movie_id", "user_id").orderBy("time_us", "event_id")
        fresh = fresh.withColumn("first_of_user", F.row_number().over(by_user) == 1)
        if stored is not None:
            seen = stored.where("first_of_user").select("window_us", "movie_id", "user_id").withColumn("_seen", F.lit(True))
            fresh = (fresh.join(seen, ["window_us", "movie_id", "user_id"], "left")
                     .withColumn("first_of_user", F.col("first_of_user") & F.col("_seen").isNull()).drop("_seen"))
        append_by_date(fresh.select(*ACCEPTED.fieldNames()), accepted_dir)

        batch_max = tagged.agg(F.max("time_us")).first()[0]
        tagged.unpersist()
        known = [v for v in (carried, batch_max) if v is not None]
        if not known:
            return
        new_max = max(known)
        old_mark = None if carried is None else carried - lateness_us
        new_mark = new_max - lateness_us
        closing = read_if_exists(spark, accepted_dir, ACCEPTED)
        if closing is not None:
            low_day = None if old_mark is None else (dt.datetime(1970, 1, 1) + dt.timedelta(
                microseconds=old_mark - HOUR_US)).date()
            if low_day is not None:
                closing = closing.where(F.col("event_date") >= F.lit(low_day))
            ended = (F.col("window_us") + HOUR_US <= new_mark)
            if old_mark is not None:
                ended = ended & (F.col("window_us") + HOUR_US > old_mark)
            final = (closing.where(ended).groupBy("window_us", "movie_id")
                     .agg(F.count(F.lit(1)).alias("n_events"), F.count_if("first_of_user").alias("n_users")))
            write_batch_partition(final, windows_dir, batch_id)
        write_batch_partition(spark.createDataFrame([(new_max,)], "max_us bigint"), progress_dir, batch_id)

    writer = event_stream(spark, events_dir, None).writeStream.foreachBatch(process)
    return run_available(writer, checkpoint_dir)


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final hourly counts: one row per (window_start, movie_id)."""
    return spark.read.parquet(f"{out_dir}/windows").select(
        F.timestamp_micros("window_us").alias("window_start"), "movie_id", "n_events", "n_users")


