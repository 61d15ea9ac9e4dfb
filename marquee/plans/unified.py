"""One current rating per account and movie from the warehouse, the event stream and the export drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.latest import latest_per_key, nulls_least
from marquee.session import new_work_dir
from marquee.sources import export_lines as X
from marquee.sources.keyed_table import KeyedTable
from marquee.sources.warehouse import Warehouse
from marquee.streaming.ingest import first_deliveries

# On equal times a later source in this list wins.
SOURCES = ["table", "events", "drops"]


def entries(ratings: DataFrame, events: DataFrame, lines: DataFrame) -> DataFrame:
    """Ratings and withdrawals of all three sources in one form; times are seconds and the microseconds after them."""
    from_table = ratings.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id", "rating", "ts")
    from_events = first_deliveries(events).select(
        "user_id", "movie_id", "rating", F.unix_seconds("event_time").alias("ts"),
        F.pmod(F.unix_micros("event_time"), F.lit(1_000_000)).alias("micros"), "event_id", (F.col("action") == "delete").alias("withdrawn"))
    from_drops = X.scan_rating_lines(lines).select("user_id", "movie_id", "rating", "ts")
    out = None
    for place, df in enumerate([from_table, from_events, from_drops]):
        df = df.withColumn("place", F.lit(place))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def unified_current(ratings: DataFrame, events: DataFrame, lines: DataFrame) -> DataFrame:
    """The latest entry of each pair, unless it withdraws the rating.

    On equal times drops beat events and events beat the table, then the greatest event id or rating wins.
    """
    order = [*nulls_least("ts"), F.coalesce("micros", F.lit(0)), F.col("place"), F.coalesce("event_id", F.lit(0)), *nulls_least("rating")]
    best = latest_per_key(entries(ratings, events, lines), ["user_id", "movie_id"], order, ["rating", "ts", "place", "withdrawn"])
    source = F.element_at(F.array(*map(F.lit, SOURCES)), F.col("place") + 1)
    return best.where(~F.coalesce("withdrawn", F.lit(False))).select("user_id", "movie_id", "rating", "ts", source.alias("source"))


def unified_table(spark: SparkSession, path: str, buckets: int = 16) -> KeyedTable:
    return KeyedTable(spark, path, "user_id bigint, movie_id bigint, rating double, ts bigint, source string", ["user_id", "movie_id"], buckets)


def unified_current_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per account and movie from all sources, published to a table of which only changed parts are written."""
    w = Warehouse(spark, data_dir)
    table = unified_table(spark, f"{new_work_dir(spark, 'unified-ratings')}/ratings")
    table.publish(unified_current(w.ratings, w.rating_events, w.dat_lines))
    return table.read()
