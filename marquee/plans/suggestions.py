"""First suggestions for accounts that have not rated anything yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_per_group
from marquee.plans import reports as R
from marquee.plans.history import current_profiles, user_profile_history_job
from marquee.schemas import GENRES
from marquee.sources.warehouse import Warehouse


def best_movies(candidates: DataFrame, keys: list[str], k: int) -> DataFrame:
    """``(keys, movies)``: for each group its k best-rated candidates as one short list."""
    ranked = top_k_per_group(candidates, keys, "avg_rating", "movie_id", k)
    movie = F.struct("rank", "movie_id", "title", "avg_rating", "genre")
    return ranked.groupBy(*keys).agg(F.sort_array(F.collect_list(movie)).alias("movies"))


def first_suggestions(profiles: DataFrame, ratings: DataFrame, users: DataFrame, movies: DataFrame, occupations: DataFrame,
                      k: int = 10, n_genres: int = 5) -> DataFrame:
    """The k best-rated movies in the genres that each new account's occupation and age band rates best.

    Lists are made once per segment, of which there are few, and handed to the
    accounts.  Accounts without a segment that rated documented genres get the
    best-rated movies of all.
    """
    stats = R.segment_genre_stats(ratings, users, movies, occupations).where(F.col("genre").isin(GENRES))
    liked = top_k_per_group(stats, ["occupation", "age_band"], "avg_rating", "genre", n_genres, "place").select(
        "occupation", "age_band", "genre", "place")
    known = R.movies_with_min_support(ratings, movies).where("title is not null").select("movie_id", "title", "avg_rating")
    in_genre = R.movie_genres_exploded(movies).select("movie_id", "genre").distinct().join(known, "movie_id")
    fitting = (liked.join(in_genre, "genre").groupBy("occupation", "age_band", "movie_id", "title", "avg_rating")
               .agg(F.min_by("genre", "place").alias("genre")))
    same = lambda a, b: a["occupation"].eqNullSafe(b["occupation"]) & (a["age_band"] == b["age_band"])
    segments, lists = liked.select("occupation", "age_band").distinct(), best_movies(fitting, ["occupation", "age_band"], k)
    lists = segments.join(lists, same(segments, lists), "left").select(
        segments["occupation"], segments["age_band"], F.coalesce("movies", F.array()).alias("movies"))
    overall = best_movies(known.withColumn("genre", F.lit(None).cast("string")).withColumn("all", F.lit(0)), ["all"], k).select("movies").scalar()
    new = R.users_with_segment(profiles.join(ratings.select("user_id").distinct(), "user_id", "left_anti"), occupations)
    return (new.join(lists, same(new, lists), "left").select("user_id", F.inline(F.coalesce("movies", overall)))
            .select("user_id", "rank", "movie_id", "title", "avg_rating", "genre"))


def first_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies for each account without ratings, by the taste of its occupation and age band."""
    w = Warehouse(spark, data_dir)
    profiles = current_profiles(user_profile_history_job(spark, data_dir))
    return first_suggestions(profiles, w.ratings, w.users, w.movies, w.occupations)
