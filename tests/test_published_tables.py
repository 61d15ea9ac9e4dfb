"""The unified ratings, the public dataset and merged films: expected rows, reruns and made-up edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from marquee.plans import catalog_merge, publishing, unified
from marquee.schemas import DAT_LINES, MOVIES, RATING_EVENTS, RATINGS, USERS
from marquee.sources.warehouse import Warehouse


def test_ties_between_sources_and_a_rerun(spark, root, tmp_path):
    at = dt.datetime(2010, 1, 1, 0, 0, 5)
    s = int(at.replace(tzinfo=dt.timezone.utc).timestamp())
    ratings = spark.createDataFrame([(1, 1, 2.0, s), (1, 2, 5.0, s), (1, 3, 4.0, s), (1, 4, None, None), (1, 4, 0.5, None), (1, 5, 1.0, s + 1), (1, None, 1.0, s)], RATINGS)
    event = lambda i, movie, action, rating, micros=0: (i, 1, movie, action, rating, at + dt.timedelta(microseconds=micros), at, "web")
    events = spark.createDataFrame([event(1, 2, "rate", 1.0), event(2, 3, "rate", 1.0), event(3, 3, "delete", None), event(4, 5, "rate", 3.0, 999_999),
                                    event(5, 6, "rate", 3.0, 1), event(6, 7, "delete", None, 1)], RATING_EVENTS)
    lines = spark.createDataFrame([("drop/2010-04-01/ratings-1.dat", i, x) for i, x in enumerate([f"1::1::3::{s}", f"1::1::1::{s}", f"1::6::1::{s}", f"1::7::1::{s}", "1::8::1::99999999999999999"])], DAT_LINES)
    rows = unified.unified_current(ratings, events, lines)
    assert sorted(tuple(r)[1:] for r in rows.collect()) == [
        (1, 3.0, s, "drops"), (2, 1.0, s, "events"), (4, 0.5, None, "table"), (5, 1.0, s + 1, "table"), (6, 3.0, s, "events"), (8, 1.0, 99999999999999999, "drops")]
    table = unified.unified_table(spark, str(tmp_path / "t"), buckets=3)
    assert table.publish(rows) and not table.publish(unified.unified_current(ratings.union(ratings), events.union(events), lines))


def test_dataset_faults_are_found(spark, root, tmp_path):
    w = Warehouse(spark, f"{root}/odd")
    run = publishing.run_publish(w.ratings, w.users, w.movies, str(tmp_path / "d"))
    assert set(run.counts.values()) == {0}
    spark.createDataFrame([("999999::1::5",), ("999999::888888::5::1",)], "value string").write.mode("append").text(str(tmp_path / "d/ratings.dat"))
    assert publishing.check_published(spark, str(tmp_path / "d")) == {
        "ratings_fields": 1, "users_fields": 0, "movies_fields": 0, "missing_users": 1, "missing_movies": 1}


def test_lines_that_do_not_give_back_their_fields(spark):
    titles = ["A: b", ":A", "A:", "A::b", "", " ", None]
    df = spark.createDataFrame([(i, t, "drama | IMAX|War|Drama") for i, t in enumerate(titles)] + [(9, "x", "IMAX"), (10, "x", None)], MOVIES)
    assert sorted(tuple(r) for r in publishing.public_movies(df).collect()) == [(0, "A: b", "Drama|War"), (1, ":A", "Drama|War"), (4, "", "Drama|War"), (5, " ", "Drama|War")]


# Titles made up for the test; the second spelling of each name is the same film unless it says otherwise.
TITLES = [(5, "Café  Noir (1950)"), (3, "CAFÉ noir(1950)"), (9, "Cafe Noir (1950)"), (8, "Café Noir (1951)"), (4, "Café Noir"), (2, "café noir"),
          (7, "Letter, The (1960)"), (7, "Old Name (1961)"), (1, "The Letter (1960)"), (6, "old name (1961)"), (10, "Old Name! (1961)"), (6, "old name (1961)")]


def test_merged_films(spark):
    ratings = [(1, 5, 4.0, 1), (1, 5, 4.0, 1), (2, 3, 1.0, 1), (2, 3, None, 1), (3, 9, 5.0, 1)]
    got = catalog_merge.merged_movies(spark.createDataFrame([(i, t, "Drama") for i, t in TITLES], MOVIES), spark.createDataFrame(ratings, RATINGS))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 1, 3, 0, 0, None), (3, 3, 2, 1, 3, 3.0), (5, 3, 2, 2, 3, 3.0), (6, 1, 3, 0, 0, None), (7, 1, 3, 0, 0, None)]
    assert catalog_merge.merged_movies(spark.createDataFrame([], MOVIES), spark.createDataFrame(ratings, RATINGS)).count() == 0


def test_films_of_the_catalog_equal_plain_grouping(spark, root):
    from marquee.functions.names import name_key
    from marquee.plans.analytics import parse_movie_titles
    links = {}
    for r in parse_movie_titles(spark, f"{root}/sf0.1").collect():
        if r.year is not None:
            links.setdefault((r.year, name_key(r.name)), set()).add(r.movie_id)
    groups = {}
    for ids in links.values():
        joined = set().union(ids, *(groups.get(i, ()) for i in ids))
        groups.update({i: joined for i in joined})
    want = {(i, min(g), len(g)) for i, g in groups.items() if len(g) > 1}
    got = catalog_merge.merge_duplicate_movies(spark, f"{root}/sf0.1")
    assert {tuple(r) for r in got.select("movie_id", "canonical_id", "n_ids").collect()} == want and want
