"""Weekly charts of the most-rated movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import epoch_date
from marquee.operators.joins import lookup_title
from marquee.operators.ranking import top_k_per_group
from marquee.plans.export_jobs import JobRun
from marquee.session import new_work_dir
from marquee.sources.warehouse import Warehouse

CHART = ["week", "rank", "movie_id", "title", "n_ratings", "previous_rank", "weeks_on_chart", "best_rank"]


def weekly_charts(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k most-rated movies of every week from Monday to Sunday (UTC), with each movie's chart history so far.

    Ratings are counted by week and movie first; only charted rows, k a week, are
    compared over time.
    """
    monday = F.date_sub(F.next_day(epoch_date("ts"), "Mon"), 7)
    counts = (ratings.where("movie_id is not null and ts <> 0").groupBy(monday.alias("week"), "movie_id")
              .agg(F.count("*").alias("n_ratings")))
    charts = top_k_per_group(counts, ["week"], "n_ratings", "movie_id", k)
    past = Window.partitionBy("movie_id").orderBy("week")
    week_before = F.lag("week").over(past) == F.date_sub("week", 7)
    so_far = past.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = (charts.withColumn("previous_rank", F.when(week_before, F.lag("rank").over(past)))
               .withColumn("weeks_on_chart", F.count("*").over(so_far)).withColumn("best_rank", F.min("rank").over(so_far)))
    return lookup_title(history, movies).select(*CHART)


def run_weekly_charts(ratings: DataFrame, movies: DataFrame, out_path: str) -> JobRun:
    """Write the charts as a new table, in order of week and rank."""
    weekly_charts(ratings, movies).repartitionByRange("week").sortWithinPartitions("week", "rank").write.mode("errorifexists").parquet(out_path)
    return JobRun({"charts": out_path})


def weekly_movie_charts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most-rated movies of every week with last week's place, weeks on the chart and best place, written and read back."""
    w = Warehouse(spark, data_dir)
    run = run_weekly_charts(w.ratings, w.movies, f"{new_work_dir(spark, 'charts')}/charts")
    return spark.read.parquet(run.paths["charts"])
