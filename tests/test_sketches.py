"""Sketch queries against brute-force exact answers and their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from marquee.functions import epoch_month
from marquee.operators.sketches import heavy_hitters
from marquee.plans import sketches
from marquee.sources.warehouse import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_raters_within_bounds(spark, root, scale):
    ratings = read_table(spark, f"{root}/{scale}", "ratings")
    est = sketches.distinct_raters_estimate(ratings)
    exact = (ratings.where("movie_id is not null").groupBy("movie_id")
             .agg(F.count_distinct("user_id").alias("x")))
    joined = est.join(exact, "movie_id", "full")
    assert joined.where("n_users_est is null or x is null").count() == 0
    bad = joined.where("abs(n_users_est - x) > 0.05 * x or (x < 100 and n_users_est != x)")
    assert bad.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_raters_within_bounds(spark, root, scale):
    ratings = read_table(spark, f"{root}/{scale}", "ratings")
    timed = ratings.where("ts is not null and ts != 0")
    exact = timed.groupBy(epoch_month("ts").alias("month")).agg(F.count_distinct("user_id").alias("x"))
    overall = timed.select(F.count_distinct("user_id")).first()[0]
    est = sketches.monthly_raters_estimate(ratings)
    assert est.where("month is null").count() == 1
    joined = est.join(exact, est.month.eqNullSafe(exact.month), "full").select(
        "n_users_est", F.coalesce(exact.x, F.lit(overall)).alias("x"))
    assert joined.count() == exact.count() + 1
    assert joined.where("n_users_est is null or abs(n_users_est - x) > 0.03 * x").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rating_quantiles_rank_error(spark, root, scale):
    ratings = read_table(spark, f"{root}/{scale}", "ratings").where("movie_id is not null and rating is not null")
    q = sketches.rating_quantiles(ratings)
    assert q.count() == ratings.select("movie_id").distinct().count()
    for col, p in [("p50", 0.5), ("p90", 0.9)]:
        ranks = (ratings.join(q.select("movie_id", col), "movie_id").groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("rating") < F.col(col)).alias("lo"),
                      F.count_if(F.col("rating") <= F.col(col)).alias("hi"),
                      F.count_if(F.col("rating") == F.col(col)).alias("occurs")))
        bad = ranks.where((F.col("occurs") == 0) | (F.col("hi") < p * F.col("n") - 0.01 * F.col("n"))
                          | (F.col("lo") > p * F.col("n") + 0.01 * F.col("n")))
        assert bad.count() == 0, bad.take(3)


def check_heavy(df, col, got, share=0.01, error=0.001):
    n = df.where(F.col(col).isNotNull()).count()
    exact = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("x"))
    joined = got.join(exact, got["item"] == exact[col], "left")
    assert joined.where("x is null or n_est < x or n_est > x + {0} or x < {1}".format(
        error * n, (share - error) * n)).count() == 0
    must = exact.where(F.col("x") >= share * n).select(col)
    assert must.join(got, must[col] == got["item"], "left_anti").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_meet_guarantees(spark, root, scale):
    ratings = read_table(spark, f"{root}/{scale}", "ratings")
    check_heavy(ratings, "movie_id", heavy_hitters(ratings, "movie_id"))
    assert sketches.frequent_movies(ratings).columns == ["movie_id", "n_est"]


def test_heavy_hitters_with_one_hot_item_and_long_tail(spark):
    # Made-up items for the test: one item holds a third of the rows; the rest spread over many items, in many partitions.
    hot = spark.range(0, 30000).select(F.lit(7).cast("bigint").alias("item"))
    tail = spark.range(0, 60000).select((F.col("id") % 5000 + 100).alias("item"))
    mid = spark.range(0, 1500).select(F.lit(42).cast("bigint").alias("item"))
    df = hot.unionByName(tail).unionByName(mid).repartition(13)
    got = heavy_hitters(df, "item")
    check_heavy(df, "item", got)
    assert {r.item for r in got.collect()} >= {7, 42}
