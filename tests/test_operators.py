"""Operator edge cases: boundaries, ties, duplicates, empty input, sinks and round trips.

Every row in these tests is made up for the test.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions import split_fields
from marquee.operators.fields import explode_genres, filter_adults, filter_field_count, parse_numbers, project_fields
from marquee.operators.joins import join_counts_catalog, join_ratings_users, lookup_title
from marquee.operators.ranking import running_avg
from marquee.operators.setops import union_tagged
from marquee.plans import reports as R
from marquee.schemas import RATINGS
from marquee.sources.sinks import parse_delimited, read_tab_text, sink_delimited_text, sink_tab_text, staged_dataset

RATING_COLS = "user_id bigint, movie_id bigint, rating double, ts bigint"


def ratings_of(spark, rows):
    return spark.createDataFrame(rows, RATING_COLS)


def test_tie_at_cut_and_fewer_than_k(spark):
    ratings = ratings_of(spark, [(1, m, 3.0, 1) for m in range(12, 0, -1)])
    movies = spark.createDataFrame([(1, "A", "Drama")], "movie_id bigint, title string, genres string")
    assert [r.movie_id for r in R.report_most_rated(ratings, movies).collect()] == list(range(1, 11))
    few = ratings_of(spark, [(1, m, 3.0, 1) for m in range(3)])
    assert R.report_most_rated(few, movies.where("false")).count() == 3


def test_duplicate_user_rows_multiply(spark):
    users = spark.createDataFrame([(1, 25, 1), (1, 25, 1)], "user_id bigint, age int, occupation_code int")
    ratings = ratings_of(spark, [(1, m, 4.0, 1) for m in range(3)])
    assert join_ratings_users(ratings, users).count() == 6


def test_duplicate_catalog_ids_keep_greatest_title(spark):
    movies = spark.createDataFrame([(1, "B", "x"), (1, "A", "y"), (2, "C", "z")], "movie_id bigint, title string, genres string")
    counts = spark.createDataFrame([(1, 5), (3, 2)], "movie_id bigint, n_ratings bigint")
    got = {r.movie_id: (r.title, r.n_ratings, r.in_catalog) for r in join_counts_catalog(counts, movies).collect()}
    assert got == {1: ("B", 5, True), 2: ("C", 0, True), 3: (None, 2, False)}
    ratings = ratings_of(spark, [(1, 1, 4.0, 1), (1, None, 4.0, 2)])
    assert lookup_title(ratings, movies).count() == 2


def test_no_ratings(spark):
    empty = ratings_of(spark, [])
    movies = spark.createDataFrame([(1, "A", "Drama")], "movie_id bigint, title string, genres string")
    users = spark.createDataFrame([(1, "F", 25, 1, "1")], "user_id bigint, gender string, age int, occupation_code int, zip string")
    occupations = spark.createDataFrame([(1, "x")], "occupation_code int, occupation string")
    assert [(r.movie_id, r.n_ratings) for r in R.report_most_rated(empty, movies).collect()] == [(1, 0)]
    assert R.report_top_rated(empty).count() == 0
    assert R.report_genres_by_segment(empty, users, movies, occupations).count() == 0
    assert R.report_genres_cumulative(empty, users, movies, occupations).count() == 0


def test_field_operators(spark):
    df = spark.createDataFrame([("1::2::5::9",), ("1::2::5::",), ("1::2::x::9",)], "line string")
    fields = df.select(split_fields("line").alias("f"))
    kept = filter_field_count(fields, "f", 4)
    assert kept.count() == 2
    picked = project_fields(kept, "f", {"movie_id": 1, "rating": 2})
    assert picked.columns == ["movie_id", "rating"]
    dropped = parse_numbers(picked, {"movie_id": "bigint", "rating": "double"}, on_error="drop")
    assert [(r.movie_id, r.rating) for r in dropped.collect()] == [(2, 5.0)]
    with pytest.raises(Exception):
        parse_numbers(picked, {"rating": "double"}).collect()


def test_explode_and_adults(spark):
    movies = spark.createDataFrame([(1, "A|B"), (2, "A|"), (3, "A||B"), (4, "|"), (5, "A|A")], "movie_id bigint, genres string")
    counts = {r.movie_id: r["count"] for r in explode_genres(movies).groupBy("movie_id").count().collect()}
    assert counts == {1: 2, 2: 1, 3: 3, 5: 2}
    users = spark.createDataFrame([(1, 17), (2, 18), (3, None)], "user_id bigint, age int")
    assert [r.user_id for r in filter_adults(users).collect()] == [2]


def test_running_avg_carries_categories_forward(spark):
    stats = spark.createDataFrame([("k1", "x", 4.0, 1), ("k2", "y", 2.0, 1), ("k3", "x", 2.0, 1)],
                                  "seg string, genre string, s double, n bigint")
    got = {(r.seg, r.genre): r.run_avg for r in running_avg(stats, "genre", "seg", "s", "n").collect()}
    assert got == {("k1", "x"): 4.0, ("k2", "x"): 4.0, ("k2", "y"): 2.0, ("k3", "x"): 3.0, ("k3", "y"): 2.0}


def test_union_tagged(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([("s",)], "y string")
    got = union_tagged({"a": a, "b": b}).orderBy("source").collect()
    assert [(r.x, r.y, r.source) for r in got] == [(1, None, "a"), (None, "s", "b")]


def test_sinks_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "Beta: Part II, The (1991)", 3), (9, None, 1)],
                               "movie_id bigint, title string, n_ratings bigint")
    out = str(tmp_path / "tab")
    sink_tab_text(df, out, "movie_id", ["movie_id", "title", "n_ratings"])
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("again", T.LongType()),
                           T.StructField("title", T.StringType()), T.StructField("n_ratings", T.LongType())])
    back = sorted(tuple(r) for r in read_tab_text(spark, out, schema, free=1).collect())
    assert back == [(1, 1, "Beta: Part II, The (1991)", 3), (9, 9, None, 1)]
    with pytest.raises(Exception):
        sink_delimited_text(df, out)
    ratings = ratings_of(spark, [(1, 2, 4.5, 1000), (3, None, None, None)])
    staged = staged_dataset(ratings, str(tmp_path / "stage"))
    assert staged.schema == RATINGS
    assert sorted(staged.collect(), key=str) == sorted(ratings.collect(), key=str)


def test_delimited_lines_are_cut_once(spark):
    # Lines made up for the test; the third field may hold separators.
    texts = ["1::2::x::4.5", "1::2::x::y::4.5", "1::null:::x::4.5", "1::2::4.5"]
    lines = spark.createDataFrame([(t,) for t in texts], "value string")
    parsed = parse_delimited(lines, StructType.fromDDL("a int, b string, c string, d double"), free=2)
    assert [tuple(r) for r in parsed.collect()] == [
        (1, "2", "x", 4.5), (1, "2", "x::y", 4.5), (1, None, ":x", 4.5)]
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") == 4 and plan.count("split(") == 1
