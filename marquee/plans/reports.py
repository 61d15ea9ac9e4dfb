"""The three ratings reports and the tables behind them.

* Most rated: the k movies with the most ratings, with titles; unrated catalog
  movies and uncatalogued ids both compete.
* Top rated: the k movies with the best mean rating among those with enough
  ratings.
* Genre preferences: the five best-rated genres of each audience segment
  (occupation and age band of adult users), either each segment on its own
  ratings, or cumulatively: segments taken in key order, each ranked on its
  own and all earlier segments' ratings.

All functions take and return DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import age_band, genre_pieces
from marquee.operators.fields import filter_adults
from marquee.operators.aggregates import avg_per_key, filter_min_support, ordered_list_agg
from marquee.operators.joins import join_counts_catalog, lookup_occupation, lookup_title, pair_with_few
from marquee.operators.ranking import running_totals_over_keys, top_k, top_k_per_group

SEGMENT = ("occupation", "age_band")


# --- most rated ----------------------------------------------------------------

def movie_rating_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating count of every id in the ratings or the catalog, with its title.

    Every ratings row counts (repeats, re-rates, any rating value); rows with
    a null movie id do not.  Counting happens before the join, so only one
    row per id meets the catalog.
    """
    counts = (ratings.where(F.col("movie_id").isNotNull())
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings")))
    return join_counts_catalog(counts, movies, "n_ratings")


def report_most_rated(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """``(movie_id, title, n_ratings)`` of the k most-rated ids, ties by id."""
    return (top_k(movie_rating_counts(ratings, movies), "n_ratings", "movie_id", k)
            .select("movie_id", "title", "n_ratings"))


# --- top rated -----------------------------------------------------------------

def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Count, sum and unrounded mean rating per rated movie (null ids and ratings ignored)."""
    rated = ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return avg_per_key(rated, ["movie_id"], "rating").select(
        "movie_id", "n_ratings", "sum_rating", "avg_rating")


def report_top_rated(ratings: DataFrame, k: int = 20, min_ratings: int = 40) -> DataFrame:
    """``(movie_id, avg_rating)`` of the k best means among movies with enough ratings."""
    qualified = filter_min_support(movie_rating_stats(ratings), "n_ratings", min_ratings)
    return top_k(qualified, "avg_rating", "movie_id", k).select("movie_id", "avg_rating")


def movies_with_min_support(ratings: DataFrame, movies: DataFrame, min_ratings: int = 40) -> DataFrame:
    """Movies with at least ``min_ratings`` counted ratings, with stats and title."""
    qualified = filter_min_support(movie_rating_stats(ratings), "n_ratings", min_ratings)
    return lookup_title(qualified, movies).select("movie_id", "title", "n_ratings", "avg_rating")


def ratings_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating with its movie's title; repeated catalog ids do not multiply rows."""
    return lookup_title(ratings, movies).select("user_id", "movie_id", "rating", "ts", "title")


# --- segments ------------------------------------------------------------------

def users_with_segment(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Each users row with its age band, occupation label and adult flag; no row added or dropped."""
    return (lookup_occupation(users, occupations)
            .select("user_id", "age", age_band("age").alias("age_band"),
                    "occupation_code", "occupation",
                    age_band("age").isNotNull().alias("adult")))


def adult_segments(users: DataFrame, occupations: DataFrame, extra=()) -> DataFrame:
    """One row per adult users row: ``user_id``, occupation label and age band.

    Repeated or conflicting rows of an account each stay, so they multiply
    that account's ratings in later joins.
    """
    adults = filter_adults(users)
    return (lookup_occupation(adults, occupations)
            .select("user_id", "occupation", age_band("age").alias("age_band"), *extra))


def _counted_ratings(ratings: DataFrame) -> DataFrame:
    return (ratings.where(F.col("rating").isNotNull() & F.col("movie_id").isNotNull())
            .select("user_id", "movie_id", "rating"))


def adult_ratings_by_segment(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Each rating paired with every adult users row of its account, with the segment."""
    return (pair_with_few(_counted_ratings(ratings), adult_segments(users, occupations), "user_id")
            .select("age_band", "occupation", "user_id", "movie_id", "rating"))


def movie_genres_exploded(movies: DataFrame) -> DataFrame:
    """One row per genre piece of each catalog row, with its 1-based position."""
    return movies.select("movie_id", F.posexplode(genre_pieces("genres")).alias("pos", "genre")).select(
        "movie_id", "genre", (F.col("pos") + 1).cast("int").alias("position"))


def segment_genre_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                          occupations: DataFrame) -> DataFrame:
    """Each adult rating once per genre piece of each catalog row of its movie."""
    pieces = movies.select("movie_id", F.explode(genre_pieces("genres")).alias("genre"))
    return (pair_with_few(adult_ratings_by_segment(ratings, users, occupations), pieces, "movie_id")
            .select("genre", "age_band", "occupation", "rating"))


def user_genre_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count and sum of ratings per (account, genre piece), over every catalog row and piece.

    The pairing of ratings with users only multiplies these totals, so
    aggregating per account first shrinks the table before it meets the users.
    """
    pieces = movies.select("movie_id", F.explode(genre_pieces("genres")).alias("genre"))
    return (_counted_ratings(ratings).join(pieces, "movie_id")
            .groupBy("user_id", "genre")
            .agg(F.count("rating").alias("n"), F.sum("rating").alias("s")))


def genre_stats_by(totals: DataFrame, segments: DataFrame, keys) -> DataFrame:
    """Count, sum and mean rating per segment and genre from per-account totals."""
    return (totals.join(segments, "user_id")
            .groupBy(*keys, "genre")
            .agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("sum_rating"))
            .withColumn("avg_rating", F.col("sum_rating") / F.col("n_ratings")))


def segment_genre_stats(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                        occupations: DataFrame) -> DataFrame:
    """Count, sum and mean rating per (occupation, age band, genre) of adult pairings."""
    return genre_stats_by(user_genre_totals(ratings, movies), adult_segments(users, occupations), SEGMENT)


def segment_key(occupation="occupation", band="age_band") -> Column:
    """``occupation::age_band`` with a null occupation written ``null``; sorts segments."""
    occ = F.col(occupation) if isinstance(occupation, str) else occupation
    return F.concat_ws("::", F.coalesce(occ, F.lit("null")), F.col(band))


def cumulative_genre_averages(stats: DataFrame) -> DataFrame:
    """Running count, sum and mean per genre across segments in key order.

    A genre rated in an earlier segment carries into every later segment;
    genres first rated after a segment do not appear for it.  Segments are
    bounded by the occupation labels times three age bands.
    """
    keyed = stats.withColumn("_key", segment_key())
    running = running_totals_over_keys(keyed, "_key", "genre", ["n_ratings", "sum_rating"],
                                       carry=["occupation", "age_band"])
    return running.select("occupation", "age_band", "genre", F.col("n_ratings").alias("run_n"),
                          F.col("sum_rating").alias("run_sum"),
                          (F.col("sum_rating") / F.col("n_ratings")).alias("run_avg"))


def top_genres(stats: DataFrame, keys=SEGMENT, mean: str = "avg_rating", k: int = 5) -> DataFrame:
    """Per group, its at most k genres by mean descending (ties by genre), joined with ``,``."""
    ranked = top_k_per_group(stats, list(keys), mean, "genre", k)
    return ordered_list_agg(ranked, list(keys), "genre", "rank", ",", "top_genres")


def genres_by_segment_from_stats(stats: DataFrame, k: int = 5) -> DataFrame:
    """``(occupation, age_band, top_genres)`` from segment-genre stats, each segment on its own ratings."""
    return top_genres(stats, SEGMENT, "avg_rating", k).select("occupation", "age_band", "top_genres")


def genres_cumulative_from_stats(stats: DataFrame, k: int = 5) -> DataFrame:
    """``(occupation, age_band, top_genres)`` from segment-genre stats, each segment ranked on its
    own and all earlier segments' ratings, segments in key order."""
    return top_genres(cumulative_genre_averages(stats), SEGMENT, "run_avg", k).select(
        "occupation", "age_band", "top_genres")


def report_genres_by_segment(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                             occupations: DataFrame, k: int = 5) -> DataFrame:
    """The k best-rated genres of each occupation and age band of adult users."""
    return genres_by_segment_from_stats(segment_genre_stats(ratings, users, movies, occupations), k)


def report_genres_cumulative(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                             occupations: DataFrame, k: int = 5) -> DataFrame:
    """The genre ranking as computed cumulatively over segments in key order."""
    return genres_cumulative_from_stats(segment_genre_stats(ratings, users, movies, occupations), k)

