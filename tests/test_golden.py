"""The four reports on a small hand-checked fixture, from `::` text files to result lines.

All rows are made up for the test.  Users: 1 is a minor, 5 has an unlisted
occupation, 6 has no ratings.  Movies: 10 is unrated, 11 is rejected (empty
last field).  Ratings: user 7 and movie 9 are unknown; the last two lines are
rejected (three and five fields).
"""

import pytest
from pyspark.sql import functions as F

from marquee.plans import reports as R
from marquee.sources import export_lines as X
from marquee.sources.sinks import sink_single_sorted_file, sink_tab_text

USERS = ["1::F::1::10::00001", "2::M::25::10::00002", "3::F::35::2::00003", "4::M::50::2::00004-1234",
         "5::M::56::99::00005", "6::F::18::20::00006"]
MOVIES = ["1::Alpha (1990)::Action|Comedy", "2::Beta: Part II, The (1991)::Drama",
          "3::Gamma (1992)::Action|Children's|Film-Noir|Horror|Sci-Fi|War", "10::Unrated (1993)::Western",
          "11::No Genres (1994)::"]
RATINGS = ["1::1::5::1000", "2::1::5::1001", "2::2::1::1002", "3::1::2::1003", "3::2::4::1004", "4::3::3::1005",
           "5::2::5::1006::", "7::1::4::1007", "3::9::5::1008", "2::3::4::", "2::3::4::1009::x"]


@pytest.fixture
def tables(spark, tmp_path):
    paths = {}
    for name, lines in [("users", USERS), ("movies", MOVIES), ("ratings", RATINGS)]:
        path = tmp_path / f"{name}.dat"
        path.write_text("\n".join(lines) + "\n")
        paths[name] = str(path)
    occupations = spark.createDataFrame([(2, "artist"), (10, "K-12 student"), (20, "writer")],
                                        "occupation_code int, occupation string")
    return (X.scan_ratings(spark, paths["ratings"]), X.scan_users(spark, paths["users"]),
            X.scan_movies(spark, paths["movies"]), occupations)


def lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_scans_apply_field_counts(tables):
    ratings, users, movies, _ = tables
    assert ratings.count() == 9 and users.count() == 6 and movies.count() == 4


def test_most_rated(spark, tables, tmp_path):
    ratings, _, movies, _ = tables
    out = str(tmp_path / "r1")
    sink_tab_text(R.report_most_rated(ratings, movies), out, "movie_id", ["title", "n_ratings"],
                  order=[F.desc("n_ratings"), F.asc("movie_id")])
    assert lines(spark, out) == ["1\tAlpha (1990)::4", "2\tBeta: Part II, The (1991)::3", "3\tGamma (1992)::1",
                                 "9\tnull::1", "10\tUnrated (1993)::0"]


def test_top_rated(spark, tables, tmp_path):
    ratings = tables[0]
    out = str(tmp_path / "r2")
    sink_tab_text(R.report_top_rated(ratings, min_ratings=3), out, "movie_id", ["avg_rating"],
                  order=[F.desc("avg_rating"), F.asc("movie_id")])
    assert lines(spark, out) == ["1\t4.0", "2\t3.3333333333333335"]
    assert R.report_top_rated(ratings).count() == 0


def test_genres_by_segment(spark, tables, tmp_path):
    out = str(tmp_path / "r3")
    sink_single_sorted_file(R.report_genres_by_segment(*tables), out, ["occupation", "age_band"], ["top_genres"])
    assert lines(spark, out) == ["K-12 student::18-35::Action,Comedy,Drama", "artist::18-35::Drama,Action,Comedy",
                                 "artist::36-50::Action,Children's,Film-Noir,Horror,Sci-Fi", "null::50+::Drama"]


def test_genres_cumulative(spark, tables, tmp_path):
    out = str(tmp_path / "r4")
    sink_single_sorted_file(R.report_genres_cumulative(*tables), out, ["occupation", "age_band"], ["top_genres"])
    assert lines(spark, out) == ["K-12 student::18-35::Action,Comedy,Drama", "artist::18-35::Action,Comedy,Drama",
                                 "artist::36-50::Comedy,Action,Children's,Film-Noir,Horror",
                                 "null::50+::Comedy,Action,Drama,Children's,Film-Noir"]
