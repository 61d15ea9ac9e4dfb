"""Export-line scans, quarantine and the line-based report jobs against expected-result SQL."""

import pytest

from marquee.plans import export_jobs
from marquee.sources import export_lines

QUERIES = {
    "scan_rating_lines": export_jobs.scan_rating_lines,
    "scan_user_lines": export_jobs.scan_user_lines,
    "scan_movie_lines": export_jobs.scan_movie_lines,
    "quarantine_rejected_lines": export_jobs.quarantine_rejected_lines,
    "export_line_counts": export_jobs.export_line_counts,
    "most_rated_movies_job": export_jobs.most_rated_movies_job,
    "top_rated_movies_job": export_jobs.top_rated_movies_job,
    "genre_preferences_by_segment_job": export_jobs.genre_preferences_by_segment_job,
    "genre_preferences_cumulative_job": export_jobs.genre_preferences_cumulative_job,
}


def test_every_line_accepted_or_quarantined_once(spark, root):
    from marquee.sources.warehouse import read_table
    lines = read_table(spark, f"{root}/sf0.01", "dat_lines")
    classified = export_lines.classify_lines(lines)
    accepted = sum(export_lines.scan_lines(lines, k).count() for k in export_lines.KINDS)
    rejected = export_lines.rejected_lines(lines).count()
    assert accepted + rejected == classified.count()
    assert rejected == export_lines.rejected_lines(lines).dropDuplicates(["file_name", "line_no"]).count()


def test_job_refuses_existing_output(spark, tmp_path):
    # Made-up export lines for the test.
    lines = spark.createDataFrame(
        [("drop/2010-04-01/ratings-00000.dat", 1, "1::2::5::9"),
         ("drop/2010-04-01/movies-00000.dat", 1, "2::Beta (1991)::Drama")],
        "file_name string, line_no bigint, line string")
    out = tmp_path / "result"
    out.mkdir()
    with pytest.raises(Exception):
        export_jobs.run_most_rated(lines, lines, str(tmp_path / "stage"), str(out))


def test_most_rated_job_writes_layouts(spark, tmp_path):
    # Made-up export lines for the test: two catalog entries, one unrated, one uncatalogued id.
    lines = spark.createDataFrame(
        [("d/2010-04-01/ratings-0.dat", 1, "1::1::5::1000"),
         ("d/2010-04-01/ratings-0.dat", 2, "2::1::4::1001"),
         ("d/2010-04-01/ratings-0.dat", 3, "2::9::4::1002"),
         ("d/2010-04-01/ratings-0.dat", 4, "2::9::4::"),
         ("d/2010-04-01/movies-0.dat", 1, "1::Alpha: Part II, The (1990)::Action"),
         ("d/2010-04-01/movies-0.dat", 2, "10::Unrated (1993)::Western")],
        "file_name string, line_no bigint, line string")
    run = export_jobs.run_most_rated(lines, lines, str(tmp_path / "stage"), str(tmp_path / "out"))
    result = [r.value for r in spark.read.text(run.paths["result"]).collect()]
    assert result == ["1\tAlpha: Part II, The (1990)::2", "9\tnull::1", "10\tUnrated (1993)::0"]
    stage = sorted(r.value for r in spark.read.text(run.paths["stage"]).collect())
    assert stage == sorted(["10\t10::Unrated (1993)::0", "1\t1::Alpha: Part II, The (1990)::2", "9\t9::null::1"])


def test_top_rated_job_counts_dropped_lines(spark, tmp_path):
    # Made-up export lines for the test: two good lines, a short one, a trailing separator,
    # a non-numeric rating, an empty movie id and a line of another kind.
    lines = spark.createDataFrame(
        [("d/2010-04-01/ratings-0.dat", 1, "1::7::5::1000"),
         ("d/2010-04-01/ratings-0.dat", 2, "2::7::4::1001"),
         ("d/2010-04-01/ratings-0.dat", 3, "3::7::4"),
         ("d/2010-04-01/ratings-0.dat", 4, "3::7::4::"),
         ("d/2010-04-01/ratings-0.dat", 5, "4::7::five::1002"),
         ("d/2010-04-01/ratings-0.dat", 6, "5::::3::1003"),
         ("d/2010-04-01/movies-0.dat", 1, "7::Gamma (1990)")],
        "file_name string, line_no bigint, line string")
    run = export_jobs.run_top_rated(lines, str(tmp_path / "stage"), str(tmp_path / "result"), min_ratings=1)
    assert run.counts == {"dropped_field_count": 2, "dropped_bad_number": 2}
    result = spark.read.text(str(tmp_path / "result")).collect()
    assert [r.value for r in result] == ["7\t4.5"]
