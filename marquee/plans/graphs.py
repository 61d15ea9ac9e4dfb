"""Graph views of the ratings: isolated clusters of activity and co-rating popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.graph import bipartite_components, corating_pagerank
from marquee.plans.maintenance import current_ratings_of
from marquee.sources.warehouse import read_table

GUEST_ACCOUNT = 1


def rating_components(ratings: DataFrame, guest: int = GUEST_ACCOUNT) -> DataFrame:
    """Per movie: its connected component of accounts and movies linked by ratings.

    ``component`` is the smallest movie id in the component; the shared guest
    account's ratings link nothing.  Movies rated only by the guest are
    components of their own.
    """
    edges = ratings.where((F.col("user_id") != guest) & F.col("movie_id").isNotNull())
    user_lab, movie_lab = bipartite_components(edges, "user_id", "movie_id", right_nodes=ratings)
    n_users = user_lab.groupBy("label").agg(F.count(F.lit(1)).alias("n_users"))
    n_movies = movie_lab.groupBy("label").agg(F.count(F.lit(1)).alias("n_movies"))
    return (movie_lab.join(n_users, "label", "left").join(n_movies, "label")
            .select("movie_id", F.col("label").alias("component"),
                    F.coalesce("n_users", F.lit(0).cast("bigint")).alias("n_users"), "n_movies"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of accounts and movies linked by ratings."""
    return rating_components(read_table(spark, data_dir, "ratings"))


def corating_rank(ratings: DataFrame, guest: int = GUEST_ACCOUNT) -> DataFrame:
    """PageRank of movies over shared audiences, from current ratings without the guest account."""
    pairs = current_ratings_of(ratings).where(F.col("user_id") != guest)
    return corating_pagerank(pairs, "user_id", "movie_id")


def movie_corating_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of movies over the graph of movies sharing raters."""
    return corating_rank(read_table(spark, data_dir, "ratings"))
