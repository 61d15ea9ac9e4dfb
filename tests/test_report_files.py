"""The reports and scans over text files given by path; all lines are made up for the tests."""

import pytest

from marquee.plans import export_jobs as J
from marquee.sources.export_lines import scan_ratings
from marquee.sources.sinks import read_delimited_text, read_tab_text


@pytest.fixture
def files(tmp_path):
    lines = {
        "ratings.dat": ["1::10::5::100", "2::10::4::100", "1::20::3::100", "2::20::1", "3::30::5::100"],
        "users.dat": ["1::F::25::3::11111", "2::M::25::3::22222", "3::M::1::3::33333"],
        "movies.dat": ["10::Salt Letter (1957)::Drama|War", "20::Grey Boat (1960)::Comedy", "30::Late Tide (1999)::Horror"],
    }
    for name, rows in lines.items():
        (tmp_path / name).write_text("\n".join(rows) + "\n")
    return {name.split(".")[0]: str(tmp_path / name) for name in lines} | {"out": str(tmp_path)}


def test_most_rated(spark, files):
    run = J.most_rated_from_files(spark, files["ratings"], files["movies"], files["out"] + "/stage", files["out"] + "/result", k=2)
    rows = read_tab_text(spark, run.paths["result"], J.MOST_RATED_RESULT, free=0).collect()
    assert sorted((r.movie_id, r.title, r.n_ratings) for r in rows) == [(10, "Salt Letter (1957)", 2), (20, "Grey Boat (1960)", 1)]


def test_top_rated(spark, files):
    run = J.top_rated_from_files(spark, files["ratings"], files["out"] + "/stage", files["out"] + "/result", min_ratings=2)
    assert [tuple(r) for r in read_tab_text(spark, run.paths["result"], J.TOP_RATED_RESULT).collect()] == [(10, 4.5)]
    assert run.counts["dropped_field_count"] == 1


@pytest.mark.parametrize("cumulative", [False, True])
def test_genre_preferences(spark, files, cumulative):
    labels = spark.createDataFrame([(3, "clerk")], "occupation_code int, occupation string")
    run = J.genre_preferences_from_files(spark, files["ratings"], files["users"], files["movies"], labels,
                                         files["out"] + "/work", cumulative)
    rows = read_delimited_text(spark, run.paths["result"], J.GENRE_RESULT, free=2).collect()
    assert [tuple(r) for r in rows] == [("clerk", "18-35", "Drama,War,Comedy")]


def test_a_bad_number_can_end_the_scan(spark, tmp_path):
    path = tmp_path / "ratings.dat"
    path.write_text("1::10::five::100\n1::10::5::100\n")
    assert scan_ratings(spark, str(path)).count() == 1
    with pytest.raises(Exception, match="bad number in a line of ratings: 1::10::five::100"):
        scan_ratings(spark, str(path), on_error="fail").collect()
