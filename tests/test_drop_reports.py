"""The reports at each drop, and reports on files with text ids and bad numbers."""

import pytest

from marquee.plans import drop_reports as D
from marquee.plans import sql
from marquee.plans.export_jobs import BadNumbers, genre_preferences_from_files, top_rated_from_files
from marquee.sources.export_lines import scan_movies, scan_ratings
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_matches_reference_sql(spark, root, scale):
    assert_same_rows(D.drop_reports_from_paths_job(spark, f"{root}/{scale}"), sql.load("drop_reports_from_paths_job"), f"{root}/{scale}")


# Lines made up for the test, some with ids that are equal only as numbers, and with bad numbers.
RATINGS = ["1::07::5::1", "1::7::4::1", " 1::7::3::1", "a::7::x::1", "a:::7::2::1", "1::::5::1", "2::7::5", "1::07::::9", "m::07::1::9"]
USERS = ["1::F::25::3::z", " 1::F::25::3::z", "a::M::35::?::z", "m::M::1::?::z", "b::M::::3::z"]
MOVIES = ["7::Seven (1957)::Drama", "07::Double Seven (1960)::Comedy|War", ":7::: Colon :::Horror", "::Nameless::Western"]


@pytest.fixture
def files(tmp_path):
    out = {}
    for name, lines in {"r": RATINGS, "u": USERS, "m": MOVIES}.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        out[name] = str(tmp_path / name)
    return out


def test_text_ids_and_bad_numbers(spark, files, tmp_path):
    labels = spark.createDataFrame([(3, "clerk")], "occupation_code int, occupation string")
    runs = D.reports_from_files(spark, files["r"], files["u"], files["m"], labels, str(tmp_path / "out"))
    got = {run.report: (run.n_bad_lines, D.result_lines(spark, run).first().lines) for run in runs}
    assert got == {
        "most_rated": (0, ["07\tDouble Seven (1960)::3", "7\tSeven (1957)::3", "\tNameless::1", ":7\t: Colon ::1"]),
        "top_rated": (2, []),
        "genres": (4, ["clerk::18-35::Comedy,War,Western,Drama"]),
    }
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        D.reports_from_files(spark, files["r"], files["u"], files["m"], labels, str(tmp_path / "out"))


def test_strict_runs_stop_before_writing(spark, files, tmp_path):
    labels = spark.createDataFrame([(3, "clerk")], "occupation_code int, occupation string")
    with pytest.raises(BadNumbers, match="^2 lines"):
        top_rated_from_files(spark, files["r"], f"{tmp_path}/s", f"{tmp_path}/o", ids="string", on_error="fail")
    with pytest.raises(BadNumbers):
        genre_preferences_from_files(spark, files["r"], files["u"], files["m"], labels, f"{tmp_path}/g", on_error="fail")
    assert sorted(p.name for p in tmp_path.iterdir()) == ["m", "r", "u"]


def test_scans_with_a_schema(spark, files):
    ids = [r.movie_id for r in scan_ratings(spark, files["r"], "fail", "movie_id string").collect()]
    assert ids == ["07", "7", "7", "7", ":7", "", "07", "07"]
    assert scan_ratings(spark, files["r"], schema="rating double, user_id string").columns == ["rating", "user_id"]
    assert [r.movie_id for r in scan_movies(spark, files["m"]).collect()] == [7, 7]
    with pytest.raises(ValueError, match="cannot be read as title string, ts date"):
        scan_ratings(spark, files["r"], schema="title string, ts date")
