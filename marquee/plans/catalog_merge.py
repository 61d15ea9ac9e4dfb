"""Films that the catalog lists under several ids, and their ratings under one id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import display_name, release_year
from marquee.functions.names import name_key_of
from marquee.operators.graph import bipartite_components
from marquee.plans.export_jobs import JobRun
from marquee.session import new_work_dir
from marquee.sources.warehouse import Warehouse


def same_films(movies: DataFrame) -> DataFrame:
    """``(movie_id, canonical_id, n_ids)`` of every id that shares a film with another.

    Ids are linked by an equal year and name and grouped over any number of
    links; the group's smallest id stands for all.
    """
    named = movies.select("movie_id", display_name().alias("name"), release_year().alias("year")).where("year is not null").distinct()
    named = named.select("movie_id", F.concat_ws(" ", "year", name_key_of("name")).alias("film"))
    shared = named.distinct().groupBy("film").count().where("count > 1")
    _, groups = bipartite_components(named.join(shared, "film", "left_semi"), "film", "movie_id")
    sizes = groups.groupBy("label").agg(F.count("*").alias("n_ids"))
    return groups.join(sizes, "label").select("movie_id", F.col("label").alias("canonical_id"), "n_ids")


def merged_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each shared film's ids with their own ratings and those of all its ids together."""
    same = same_films(movies).checkpoint()
    counted = ratings.join(same.select("movie_id"), "movie_id", "left_semi").where("rating is not null")
    own = counted.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    known = same.join(own, "movie_id", "left").withColumn("n_ratings", F.coalesce("n", F.lit(0).cast("bigint")))
    groups = known.groupBy("canonical_id").agg(F.sum("n_ratings").alias("group_ratings"), (F.sum("s") / F.sum("n")).alias("group_avg"))
    return known.join(groups, "canonical_id").select("movie_id", "canonical_id", "n_ids", "n_ratings", "group_ratings", "group_avg")


def run_merge_movies(movies: DataFrame, ratings: DataFrame, out_path: str) -> JobRun:
    """Write the table of ids and the id that stands for each."""
    merged_movies(movies, ratings).write.mode("errorifexists").parquet(out_path)
    return JobRun({"same_movies": out_path})


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films listed under several ids, with their ratings under one id, written and read back."""
    w = Warehouse(spark, data_dir)
    run = run_merge_movies(w.movies, w.ratings, f"{new_work_dir(spark, 'same-movies')}/movies")
    return spark.read.parquet(run.paths["same_movies"])
