"""Jobs over all ratings hold only small tables in memory, and move or read the ratings no more often than needed."""

import re

import pytest

from marquee.operators.graph import bipartite_components
from marquee.plans import analytics, publishing, reports, taste

USERS = "user_id bigint, gender string, age int, occupation_code int, zip string"


@pytest.fixture(scope="module")
def tables(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 10), (1, 1, 5.0, 20), (2, 1, 3.0, 30)], "user_id bigint, movie_id bigint, rating double, ts bigint")
    users = spark.createDataFrame([(1, "F", 25, 0, "1"), (1, "F", 25, 0, "1"), (2, "M", 1, 0, "2")], USERS)
    movies = spark.createDataFrame([(1, "One (1999)", "Drama|Comedy")], "movie_id bigint, title string, genres string")
    occupations = spark.createDataFrame([(0, "other")], "occupation_code int, occupation string")
    return ratings, users, movies, occupations


def streamed_keys(df) -> set[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"ShuffledHashJoin \[(\w+)#", plan))


def test_each_rating_meets_its_users_rows_unsorted(tables):
    ratings, users, _, occupations = tables
    found = reports.adult_ratings_by_segment(ratings, users, occupations)
    assert found.count() == 4
    assert streamed_keys(found) == {"user_id"}


def test_each_rating_meets_its_genres_unsorted(tables):
    found = reports.segment_genre_ratings(*tables)
    assert found.count() == 8
    assert streamed_keys(found) == {"user_id", "movie_id"}


@pytest.mark.parametrize("report", [analytics.most_rated_in_segments, analytics.best_rated_in_segments, analytics.segment_lift_in_segments])
def test_segment_rankings_sum_no_pairs_of_account_and_movie(tables, report):
    ratings, users, _, occupations = tables
    found = report(ratings, users, occupations)
    assert "user_id" in streamed_keys(found)
    assert "keys=[user_id" not in found._jdf.queryExecution().executedPlan().toString()


def test_each_rating_meets_its_movies_first_time_unsorted(tables):
    ratings, _, movies, _ = tables
    found = analytics.launch_reception(ratings, movies)
    assert [(r.n_launch, r.avg_launch, r.n_later) for r in found.collect()] == [(3, 4.0, 0)]
    assert streamed_keys(found) == {"movie_id"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def moved_by_pair(df) -> bool:
    return bool(re.search(r"hashpartitioning\(user_id#\d+L?, movie_id#", plan_of(df)))


def test_similar_movies_move_ratings_by_account_only(tables):
    assert not moved_by_pair(analytics.similar_movies_of(tables[0]))


def test_taste_vectors_move_ratings_by_account_only(tables):
    assert not moved_by_pair(taste.taste_vectors(tables[0], tables[2]))


def test_component_labels_do_not_join_the_edges_again(spark):
    edges = spark.createDataFrame([(1, 7), (1, 8), (2, 8), (2, 9), (3, 5), (3, 5)], "u bigint, m bigint")
    users, movies = bipartite_components(edges, "u", "m")
    assert sorted(map(tuple, users.collect())) == [(1, 7), (2, 7), (3, 5)]
    assert sorted(map(tuple, movies.collect())) == [(5, 5), (7, 7), (8, 7), (9, 7)]
    assert "Join" not in plan_of(movies)


def test_published_ratings_are_worked_out_once(tables):
    ratings, users, movies, _ = tables
    assert "max_by" not in plan_of(publishing.public_dataset(ratings, users, movies)["ratings"])
