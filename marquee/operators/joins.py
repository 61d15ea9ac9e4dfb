"""Single-key equi-joins between the ratings fact table and its dimensions.

No join here forces a broadcast: the planner broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (with adaptive
execution, the size measured at run time) and sort-merge joins otherwise, with
skewed partitions split by adaptive skew-join handling.  Only
:func:`pair_with_few` asks for a hash join of shuffled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_titles(movies: DataFrame) -> DataFrame:
    """One title per catalog id: the greatest title in binary order.

    Reading order is not defined in Spark, so a repeated id keeps a title
    chosen by value, not by position.
    """
    return movies.groupBy("movie_id").agg(F.max("title").alias("title"))


def join_ratings_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Inner, many-to-many: each rating once per users row of its account."""
    return ratings.join(users, "user_id", "inner")


def join_ratings_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner, many-to-many: each rating once per catalog row of its movie."""
    return ratings.join(movies, "movie_id", "inner")


def join_counts_catalog(counts: DataFrame, movies: DataFrame, count_col: str = "n_ratings") -> DataFrame:
    """Full outer join of per-movie counts with the catalog.

    One row per id on either side: an unrated catalog movie gets 0, an
    uncatalogued id keeps its count with a null title.
    """
    titles = catalog_titles(movies).withColumn("in_catalog", F.lit(True))
    return (counts.join(titles, "movie_id", "full")
            .select("movie_id", "title",
                    F.coalesce(F.col(count_col), F.lit(0).cast("bigint")).alias(count_col),
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def pair_with_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Inner join of many rows with the few of a dimension table, without sorting either.

    Tasks hold only the dimension rows and stream the others past them, so a key with
    a large share of the rows, such as a shared account, takes no memory.
    """
    return rows.join(few.hint("shuffle_hash"), key)


def lookup_title(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the catalog title by movie id without adding or dropping rows."""
    return df.join(catalog_titles(movies), "movie_id", "left")


def lookup_occupation(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Add the occupation label; a null or unlisted code keeps the row with a null label.

    ``occupations`` holds each code once, so no row is multiplied.
    """
    return users.join(occupations.select("occupation_code", "occupation"), "occupation_code", "left")
