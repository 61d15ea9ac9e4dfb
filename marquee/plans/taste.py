"""Audience groups by taste: accounts that rate the same genres above or below their own average."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import documented_genres
from marquee.plans.analytics import centered_ratings
from marquee.plans.export_jobs import JobRun
from marquee.schemas import GENRES
from marquee.session import new_work_dir, shared_dir
from marquee.sources.warehouse import Warehouse

GUEST_ACCOUNT, MIN_RATINGS, GROUPS = 1, 20, 8
# One column per genre; names such as Sci-Fi would need quoting everywhere.
COORDINATES = [f"genre_{i}" for i in range(len(GENRES))]


def taste_vectors(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per account with enough ratings, the mean of its centered ratings of each documented genre, 0 without any.

    A movie's genres are bits of one number.  Rated genres are brought together by account before
    they are averaged, as sums and counts of every genre would take far more room in a shuffle.
    """
    genres = movies.groupBy("movie_id").agg(F.array_distinct(F.flatten(F.collect_set(documented_genres()))).alias("genres"))
    bits = reduce(add, [F.when(F.array_contains("genres", name), 1 << i).otherwise(0) for i, name in enumerate(GENRES)])
    centered = centered_ratings(ratings.where(F.col("user_id") != GUEST_ACCOUNT).repartition("user_id"))
    rated = centered.join(genres.select("movie_id", bits.alias("bits")), "movie_id", "left").select("user_id", "centered", "bits").repartition("user_id")
    means = [F.coalesce(F.avg(F.when(F.getbit("bits", F.lit(i)) == 1, F.col("centered"))), F.lit(0.0)).alias(c)
             for i, c in enumerate(COORDINATES)]
    return rated.groupBy("user_id").agg(F.count("*").alias("n"), *means).where(F.col("n") >= MIN_RATINGS).drop("n")


def grouped(vectors: DataFrame, k: int = GROUPS, starts: int = 4) -> DataFrame:
    """Accounts with a ``taste_group`` from 1 to ``k``: the best of several k-means fits, by squared distance.

    With up to ``k`` different tastes each is a group.  The points are not cached here: each fit then keeps
    them as the vectors it needs, and not one of its hundreds of steps has to build them from rows.
    """
    tastes = vectors.select(*COORDINATES).distinct().limit(k + 1).collect()
    if len(tastes) <= k:
        numbers = vectors.sparkSession.createDataFrame([(*t, i + 1) for i, t in enumerate(tastes)],
                                                       ", ".join(f"{c} double" for c in COORDINATES) + ", taste_group int")
        return vectors.join(numbers, COORDINATES)
    points = VectorAssembler(inputCols=COORDINATES, outputCol="_point").transform(vectors)
    models = [KMeans(k=k, featuresCol="_point", predictionCol="taste_group", seed=seed, maxIter=200, tol=1e-7).fit(points) for seed in range(starts)]
    best = min(models, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
    return best.transform(points).withColumn("taste_group", F.col("taste_group") + 1).drop("_point")


def group_means(groups: DataFrame) -> DataFrame:
    """Size and genre means of each group."""
    return groups.groupBy("taste_group").agg(F.count("*").alias("n_accounts"), *[F.avg(c).alias(c) for c in COORDINATES])


def distances(groups: DataFrame, means: DataFrame) -> DataFrame:
    """Each account's distance to the mean of its group."""
    far = reduce(add, [F.pow(F.col(f"a.{c}") - F.col(f"m.{c}"), 2) for c in COORDINATES])
    return groups.alias("a").join(means.alias("m"), "taste_group").select("user_id", "taste_group", F.sqrt(far).alias("distance"))


def run_taste_groups(ratings: DataFrame, movies: DataFrame, out_dir: str) -> JobRun:
    """Write the accounts' groups, and each group's size and mean per genre."""
    shared_dir(ratings.sparkSession)
    groups = grouped(taste_vectors(ratings, movies).checkpoint()).checkpoint()
    means = group_means(groups).checkpoint()
    distances(groups, means).write.mode("errorifexists").parquet(f"{out_dir}/accounts")
    named = [F.col(c).alias(name) for c, name in zip(COORDINATES, GENRES)]
    means.select("taste_group", "n_accounts", *named).write.mode("errorifexists").parquet(f"{out_dir}/groups")
    return JobRun({"accounts": f"{out_dir}/accounts", "groups": f"{out_dir}/groups"})


def taste_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's taste group and its distance to the group's mean, written and read back."""
    w = Warehouse(spark, data_dir)
    return spark.read.parquet(run_taste_groups(w.ratings, w.movies, new_work_dir(spark, "taste-groups")).paths["accounts"])
