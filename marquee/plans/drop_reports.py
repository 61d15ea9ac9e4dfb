"""The three reports at each export drop, from plain files whose paths are given.

Files carry ids as text: ``07`` and ``7`` are two movies.  A report is first run
strictly, which is an error if a number that it uses does not parse, and then once more without
the lines at fault, so bad exports are noticed and still reported on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import history as H
from marquee.plans.export_jobs import (
    BadNumbers, JobRun, genre_preferences_from_files, most_rated_from_files, top_rated_from_files,
)
from marquee.plans.maintenance import upsert_movies_from
from marquee.session import new_work_dir
from marquee.sources import export_lines as X
from marquee.sources.warehouse import Warehouse


@dataclass
class ReportRun:
    """Outcome of one report: how many lines ended the strict run (0: none), and where the result lies."""
    report: str
    n_bad_lines: int
    result_path: str


def strict_then_lenient(report: str, run: Callable[[str, str], JobRun], work_dir: str) -> ReportRun:
    """``run(on_error, folder)`` strictly, and without bad lines if that fails; each run has its own folder."""
    try:
        return ReportRun(report, 0, run("fail", f"{work_dir}/strict").paths["result"])
    except BadNumbers as error:
        return ReportRun(report, error.n_lines, run("drop", f"{work_dir}/lenient").paths["result"])


def reports_from_files(spark: SparkSession, ratings_path: str, users_path: str, movies_path: str,
                       occupations: DataFrame, work_dir: str) -> list[ReportRun]:
    """The most-rated, top-rated and genre reports on files of any name, with text ids.

    Stages and results go to a folder per report under ``work_dir``; an
    existing one is an error.
    """
    runs = {
        "most_rated": lambda on_error, at: most_rated_from_files(
            spark, ratings_path, movies_path, f"{at}/stage", f"{at}/result", ids="string", on_error=on_error),
        "top_rated": lambda on_error, at: top_rated_from_files(
            spark, ratings_path, f"{at}/stage", f"{at}/result", ids="string", on_error=on_error),
        "genres": lambda on_error, at: genre_preferences_from_files(
            spark, ratings_path, users_path, movies_path, occupations, at, ids="string", on_error=on_error),
    }
    return [strict_then_lenient(name, run, f"{work_dir}/{name}") for name, run in runs.items()]


def export_text(df: DataFrame, columns: list[str], path: str) -> str:
    """Write rows as ``::`` lines with nulls as empty fields."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    df.select(F.concat_ws("::", *fields).alias("value")).write.mode("errorifexists").text(path)
    return path


def result_lines(spark: SparkSession, run: ReportRun) -> DataFrame:
    """One row with a report's outcome and its result lines, in the order of its single file."""
    numbered = spark.read.text(run.result_path).select(F.monotonically_increasing_id().alias("at"), "value")
    lines = F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"])
    return numbered.agg(lines.alias("lines")).select(
        F.lit(run.report).alias("report"), F.lit(run.n_bad_lines == 0).alias("strict_ok"),
        F.lit(run.n_bad_lines).cast("bigint").alias("n_bad_lines"), "lines")


def drop_reports_from_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and result lines of each report at each export drop.

    A drop's ratings are reported on with today's profiles and catalog, all written to files first.
    """
    w = Warehouse(spark, data_dir)
    work = new_work_dir(spark, "drop-reports")
    lines = w.dat_lines.withColumn("drop_date", X.drop_date("file_name"))
    history = H.extend_history(H.versions(H.profiles_of_table(w.users)), H.profiles_of_drops(w.dat_lines))
    users = export_text(H.current_profiles(history), ["user_id", *H.PROFILE], f"{work}/users.dat")
    movies = export_text(upsert_movies_from(w.movies, w.dat_lines), ["movie_id", "title", "genres"], f"{work}/movies.dat")
    found = []
    for (date,) in lines.select("drop_date").distinct().orderBy("drop_date").collect():
        ratings = export_text(X.lines_of_kind(lines.where(F.col("drop_date") == date), "ratings"), ["line"], f"{work}/{date}/ratings.dat")
        for run in reports_from_files(spark, ratings, users, movies, w.occupations, f"{work}/{date}"):
            found.append(result_lines(spark, run).select(F.lit(date).cast("date").alias("drop_date"), "*"))
    if not found:
        return spark.createDataFrame([], "drop_date date, report string, strict_ok boolean, n_bad_lines bigint, lines array<string>")
    return reduce(DataFrame.unionAll, found)
