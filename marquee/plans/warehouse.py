"""Reports and stage tables over a warehouse folder of Parquet tables.

Each function takes a session and the folder holding ``ratings``, ``users``,
``movies`` and ``occupations`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import reports as R
from marquee.sources.warehouse import Warehouse


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten most-rated movies with titles; unrated catalog movies and unknown ids compete."""
    w = Warehouse(spark, data_dir)
    return R.report_most_rated(w.ratings, w.movies, k)


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = 20, min_ratings: int = 40) -> DataFrame:
    """Twenty best mean ratings among movies with at least 40 ratings."""
    return R.report_top_rated(Warehouse(spark, data_dir).ratings, k, min_ratings)


def _segment_genre_stats(w: Warehouse) -> DataFrame:
    return R.segment_genre_stats(w.ratings, w.users, w.movies, w.occupations)


def genre_preferences_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best-rated genres of each occupation and age band of adult users."""
    return R.genres_by_segment_from_stats(_segment_genre_stats(Warehouse(spark, data_dir)))


def genre_preferences_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre ranking with each segment ranked on its own and all earlier segments."""
    return R.genres_cumulative_from_stats(_segment_genre_stats(Warehouse(spark, data_dir)))


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and title of every movie id in the ratings or the catalog."""
    w = Warehouse(spark, data_dir)
    return R.movie_rating_counts(w.ratings, w.movies)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean rating of every rated movie."""
    return R.movie_rating_stats(Warehouse(spark, data_dir).ratings)


def movies_with_min_support(spark: SparkSession, data_dir: str, min_ratings: int = 40) -> DataFrame:
    """Movies with at least 40 counted ratings, with stats and title."""
    w = Warehouse(spark, data_dir)
    return R.movies_with_min_support(w.ratings, w.movies, min_ratings)


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its movie's title, no row added or dropped."""
    w = Warehouse(spark, data_dir)
    return R.ratings_with_titles(w.ratings, w.movies)


def users_with_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each users row with its age band and occupation label."""
    w = Warehouse(spark, data_dir)
    return R.users_with_segment(w.users, w.occupations)


def adult_ratings_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating by an adult user with the user's segment: the genre report's first stage."""
    w = Warehouse(spark, data_dir)
    return R.adult_ratings_by_segment(w.ratings, w.users, w.occupations)


def movie_genres_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre piece of each catalog row."""
    return R.movie_genres_exploded(Warehouse(spark, data_dir).movies)


def segment_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each adult rating once per genre of its movie: the genre report's second stage."""
    w = Warehouse(spark, data_dir)
    return R.segment_genre_ratings(w.ratings, w.users, w.movies, w.occupations)


def segment_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean rating per genre in each adult segment."""
    return _segment_genre_stats(Warehouse(spark, data_dir)).select(
        "occupation", "age_band", "genre", "n_ratings", "sum_rating", "avg_rating")


def cumulative_genre_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean rating per genre across segments in key order."""
    return R.cumulative_genre_averages(_segment_genre_stats(Warehouse(spark, data_dir)))
