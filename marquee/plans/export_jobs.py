"""Jobs over the `::` export files: line scans, quarantine, and the three reports
run the way the project runs them, from export lines to text result files.

Export lines are a DataFrame of ``(file_name, line_no, line)`` (the
``dat_lines`` table, or text files read with
:func:`marquee.sources.export_lines.read_export_files`).  Each job writes its
intermediate ("stage") tables and its result as text under folders it is
given, failing if a folder exists, and later steps read the stage files back:
the files, not the lineage, carry the data from one step to the next.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import ADULT_AGE, age_band, genre_pieces, parse_double, parse_int, parse_long, split_fields
from marquee.operators.fields import filter_adults
from marquee.operators.joins import join_counts_catalog, lookup_occupation
from marquee.operators.ranking import top_k
from marquee.plans import reports as R
from marquee.session import new_work_dir
from marquee.sources import export_lines as X
from marquee.sources.sinks import (
    read_delimited_text, read_tab_text, sink_delimited_text, sink_single_sorted_file, sink_tab_text,
)
from marquee.sources.warehouse import read_table


@dataclass
class JobRun:
    """Where a job wrote its outputs, and the counts it reports."""
    paths: dict[str, str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


class BadNumbers(ValueError):
    """Lines with the right number of fields hold ``n_lines`` times a number that the report uses and that does not parse."""

    def __init__(self, n_lines: int):
        super().__init__(f"{n_lines} lines hold a number that does not parse")
        self.n_lines = n_lines


def _rows(lines: DataFrame, kind: str, n: int, fields: dict[str, Column]) -> DataFrame:
    """Values of the lines of one kind with ``n`` fields; numbers that do not parse are null.

    Each line is split and parsed once, into a zero- or one-element array
    that is then unpacked.  A plain filter on the parsed columns would be
    pushed below the projection by the optimizer, repeating the split and
    every parse for each condition.
    """
    row = F.array(F.struct(*[value.alias(name) for name, value in fields.items()]))
    return X.lines_of_kind(lines, kind).select(split_fields("line").alias("_f")).select(
        F.inline(F.when(F.size("_f") == n, row).otherwise(F.array())))


def _without_bad(on_error: str, *tables: tuple[DataFrame, Column]) -> list[DataFrame]:
    """Each table without the rows that its condition calls bad; with ``on_error="fail"`` any such row is an error.

    The check comes first and reads only what it needs, so a failing run writes nothing.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error is 'drop' or 'fail', not {on_error!r}")
    if on_error == "fail" and (n := sum(rows.where(bad).count() for rows, bad in tables)):
        raise BadNumbers(n)
    return [rows.where(~bad) for rows, bad in tables]


def _any_null(*names: str) -> Column:
    return reduce(Column.__or__, [F.col(name).isNull() for name in names])


def _id(i: int, ids: str) -> Column:
    """An id field as a number, or with ``ids="string"`` as written, so that ``07`` is not ``7``."""
    return parse_long(_field(i)) if ids == "bigint" else _field(i)


def _with_ids(schema: T.StructType, ids: str) -> T.StructType:
    """A stage's schema with its movie ids of the given type."""
    return T.StructType([T.StructField(f.name, T.StringType()) if ids == "string" and f.name.startswith("movie_id") else f
                         for f in schema.fields])


def rating_movie_ids(lines: DataFrame, ids: str = "bigint") -> tuple[DataFrame, Column]:
    """Movie id of every rating line with 4 fields, and when it is bad."""
    return _rows(lines, "ratings", 4, {"movie_id": _id(1, ids)}), _any_null("movie_id")


def catalog_lines(lines: DataFrame, ids: str = "bigint") -> tuple[DataFrame, Column]:
    """``(movie_id, title, genres)`` of every catalog line with 3 fields, and when it is bad."""
    return _rows(lines, "movies", 3, {"movie_id": _id(0, ids), "title": _field(1), "genres": _field(2)}), _any_null("movie_id")


def rating_values(lines: DataFrame, ids: str = "bigint") -> tuple[DataFrame, Column]:
    """``(user_id, movie_id, rating)`` of rating lines with 4 fields, and when they are bad."""
    rows = _rows(lines, "ratings", 4, {"user_id": _id(0, ids), "movie_id": _id(1, ids), "rating": parse_double(_field(2))})
    return rows, _any_null("user_id", "movie_id", "rating")


def user_profiles(lines: DataFrame, ids: str = "bigint") -> tuple[DataFrame, Column]:
    """``(user_id, age, occupation_code)`` of user lines with 5 fields, and when they are bad; a minor's occupation is not used."""
    rows = _rows(lines, "users", 5, {"user_id": _id(0, ids), "age": parse_int(_field(2)), "occupation_code": parse_int(_field(3))})
    return rows, _any_null("user_id", "age") | ((F.col("age") >= ADULT_AGE) & F.col("occupation_code").isNull())


# --- most rated, from export lines ---------------------------------------------

MOST_RATED_STAGE = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("movie_id_again", T.LongType()),
                                 T.StructField("title", T.StringType()), T.StructField("n_ratings", T.LongType())])
MOST_RATED_RESULT = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType()),
                                  T.StructField("n_ratings", T.LongType())])


def run_most_rated(rating_lines: DataFrame, catalog: DataFrame, stage_path: str, out_path: str,
                   k: int = 10, ids: str = "bigint", on_error: str = "drop") -> JobRun:
    """Count rating lines per movie, join catalog titles, keep the k most rated.

    The only numbers used are the ids, and with ``ids="string"`` not even those.

    Stage: ``id<TAB>id::title::count`` for every id in either input.
    Result: ``id<TAB>title::count`` in rank order, nulls written ``null``.
    """
    spark = rating_lines.sparkSession
    rated, titles = _without_bad(on_error, rating_movie_ids(rating_lines, ids), catalog_lines(catalog, ids))
    counts = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    table = join_counts_catalog(counts, titles.select("movie_id", "title"))
    sink_tab_text(table, stage_path, "movie_id", ["movie_id", "title", "n_ratings"])
    staged = read_tab_text(spark, stage_path, _with_ids(MOST_RATED_STAGE, ids), free=1)
    best = top_k(staged, "n_ratings", "movie_id", k)
    sink_tab_text(best, out_path, "movie_id", ["title", "n_ratings"],
                  order=[F.desc("n_ratings"), F.asc("movie_id")])
    return JobRun({"stage": stage_path, "result": out_path})


def most_rated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-rated report run from the export files, through its stage folder."""
    lines = read_table(spark, data_dir, "dat_lines")
    work = new_work_dir(spark, "most-rated")
    run = run_most_rated(lines, lines, f"{work}/stage", f"{work}/result")
    return read_tab_text(spark, run.paths["result"], MOST_RATED_RESULT, free=0)


# --- top rated, from export lines ----------------------------------------------

TOP_RATED_STAGE = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("movie_id_again", T.LongType()),
                                T.StructField("avg_rating", T.DoubleType())])
TOP_RATED_RESULT = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("avg_rating", T.DoubleType())])


def run_top_rated(rating_lines: DataFrame, stage_path: str, out_path: str,
                  k: int = 20, min_ratings: int = 40, ids: str = "bigint", on_error: str = "drop") -> JobRun:
    """Mean rating per movie over rating lines, for movies with enough lines; the k best.

    Lines without 4 fields or with an unparsable movie id or rating are
    dropped and counted; with ``on_error="fail"`` the latter are an error.  Stage: ``id<TAB>id::avg`` for every qualifying
    movie.  Result: ``id<TAB>avg`` in rank order.
    """
    spark = rating_lines.sparkSession
    # Unpacked from an array, so that conditions on the parsed values do not repeat the parsing.
    row = F.struct((F.size("_f") == 4).alias("count_ok"), _id(1, ids).alias("movie_id"), parse_double(_field(2)).alias("rating"))
    checked = X.lines_of_kind(rating_lines, "ratings").select(split_fields("line").alias("_f")).select(F.inline(F.array(row)))
    count_ok = F.col("count_ok")
    numbers_ok = F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    _without_bad(on_error, (checked, count_ok & ~numbers_ok))
    # The drop counts are gathered while the stage is written, like job
    # counters, instead of by a second pass over the lines.
    dropped = Observation("dropped_rating_lines")
    parsed = checked.observe(dropped, F.count_if(~count_ok).alias("field_count"),
                             F.count_if(count_ok & ~numbers_ok).alias("bad_number"))
    stats = (parsed.where(count_ok & numbers_ok).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
             .where(F.col("n") >= min_ratings)
             .select("movie_id", (F.col("s") / F.col("n")).alias("avg_rating")))
    sink_tab_text(stats, stage_path, "movie_id", ["movie_id", "avg_rating"])
    staged = read_tab_text(spark, stage_path, _with_ids(TOP_RATED_STAGE, ids))
    best = top_k(staged, "avg_rating", "movie_id", k)
    sink_tab_text(best, out_path, "movie_id", ["avg_rating"], order=[F.desc("avg_rating"), F.asc("movie_id")])
    counts = dropped.get
    return JobRun({"stage": stage_path, "result": out_path},
                  {"dropped_field_count": counts["field_count"], "dropped_bad_number": counts["bad_number"]})


def top_rated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-rated report run from the export files, through its stage folder."""
    lines = read_table(spark, data_dir, "dat_lines")
    work = new_work_dir(spark, "top-rated")
    run = run_top_rated(lines, f"{work}/stage", f"{work}/result")
    return read_tab_text(spark, run.paths["result"], TOP_RATED_RESULT)


# --- genre preferences, from export lines --------------------------------------

PAIRING_STAGE = T.StructType([T.StructField("age_band", T.StringType()), T.StructField("occupation", T.StringType()),
                              T.StructField("movie_id", T.LongType()), T.StructField("rating", T.DoubleType())])
GENRE_STAGE = T.StructType([T.StructField("genre", T.StringType()), T.StructField("age_band", T.StringType()),
                            T.StructField("occupation", T.StringType()), T.StructField("rating", T.DoubleType())])
GENRE_RESULT = T.StructType([T.StructField("occupation", T.StringType()), T.StructField("age_band", T.StringType()),
                             T.StructField("top_genres", T.StringType())])


def stage_genre_pairings(lines: DataFrame, occupations: DataFrame, stage1_path: str, stage2_path: str,
                         ids: str = "bigint", on_error: str = "drop") -> DataFrame:
    """Write both stages of the genre report and return stage 2 as read back.

    Stage 1: ``band::occupation::movie::rating``, each rating line once per
    adult user line of its account.  Stage 2: ``genre::band::occupation::rating``,
    each stage-1 row once per genre piece of each catalog line of its movie.
    """
    spark = lines.sparkSession
    ratings, profiles, catalog = _without_bad(on_error, rating_values(lines, ids), user_profiles(lines, ids), catalog_lines(lines, ids))
    adults = filter_adults(profiles)
    segments = lookup_occupation(adults, occupations).select(
        "user_id", age_band("age").alias("age_band"), "occupation")
    pairings = ratings.join(segments, "user_id").select("age_band", "occupation", "movie_id", "rating")
    sink_delimited_text(pairings, stage1_path)
    # An id given as text may start with the separator's character, an occupation's label never ends with it.
    stage1 = read_delimited_text(spark, stage1_path, _with_ids(PAIRING_STAGE, ids), free=1 if ids == "bigint" else 2)
    pieces = catalog.select("movie_id", F.explode(genre_pieces("genres")).alias("genre"))
    per_genre = stage1.join(pieces, "movie_id").select("genre", "age_band", "occupation", "rating")
    sink_delimited_text(per_genre, stage2_path)
    return read_delimited_text(spark, stage2_path, GENRE_STAGE, free=0)


def _genre_stats(stage2: DataFrame) -> DataFrame:
    return (stage2.groupBy("occupation", "age_band", "genre")
            .agg(F.count("rating").alias("n_ratings"), F.sum("rating").alias("sum_rating"))
            .withColumn("avg_rating", F.col("sum_rating") / F.col("n_ratings")))


def run_genre_preferences(lines: DataFrame, occupations: DataFrame, work_dir: str,
                          cumulative: bool = False, ids: str = "bigint", on_error: str = "drop") -> JobRun:
    """The genre report from export lines: two stage folders and one sorted result file.

    ``cumulative`` ranks each segment on its own and all earlier segments'
    ratings, segments in key order, as the project's code computes it.
    """
    paths = {"stage1": f"{work_dir}/stage1", "stage2": f"{work_dir}/stage2", "result": f"{work_dir}/result"}
    stats = _genre_stats(stage_genre_pairings(lines, occupations, paths["stage1"], paths["stage2"], ids, on_error))
    report = R.genres_cumulative_from_stats(stats) if cumulative else R.genres_by_segment_from_stats(stats)
    sink_single_sorted_file(report, paths["result"], ["occupation", "age_band"], ["top_genres"])
    return JobRun(paths)


def genre_preferences_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-segment genre report run from the export files, through both stages."""
    lines = read_table(spark, data_dir, "dat_lines")
    run = run_genre_preferences(lines, read_table(spark, data_dir, "occupations"),
                                new_work_dir(spark, "genre-by-segment"))
    return read_delimited_text(spark, run.paths["result"], GENRE_RESULT, free=2)


def genre_preferences_cumulative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cumulative genre report run from the export files, through both stages."""
    lines = read_table(spark, data_dir, "dat_lines")
    run = run_genre_preferences(lines, read_table(spark, data_dir, "occupations"),
                                new_work_dir(spark, "genre-cumulative"), cumulative=True)
    return read_delimited_text(spark, run.paths["result"], GENRE_RESULT, free=2)


# --- the reports from files ------------------------------------------------------

def most_rated_from_files(spark: SparkSession, ratings_path: str, movies_path: str, stage_path: str, out_path: str,
                          k: int = 10, ids: str = "bigint", on_error: str = "drop") -> JobRun:
    """:func:`run_most_rated` over a ratings file and a movies file (or folders of them) of any name."""
    return run_most_rated(X.read_export_files(spark, ratings_path, "ratings"),
                          X.read_export_files(spark, movies_path, "movies"), stage_path, out_path, k, ids, on_error)


def top_rated_from_files(spark: SparkSession, ratings_path: str, stage_path: str, out_path: str,
                         k: int = 20, min_ratings: int = 40, ids: str = "bigint", on_error: str = "drop") -> JobRun:
    """:func:`run_top_rated` over a ratings file (or a folder of them) of any name."""
    return run_top_rated(X.read_export_files(spark, ratings_path, "ratings"), stage_path, out_path, k, min_ratings, ids, on_error)


def genre_preferences_from_files(spark: SparkSession, ratings_path: str, users_path: str, movies_path: str,
                                 occupations: DataFrame, work_dir: str, cumulative: bool = False,
                                 ids: str = "bigint", on_error: str = "drop") -> JobRun:
    """:func:`run_genre_preferences` over a ratings, a users and a movies file (or folders of them) of any name."""
    lines = X.read_export_files(spark, ratings_path, "ratings")
    for path, kind in ((users_path, "users"), (movies_path, "movies")):
        lines = lines.unionByName(X.read_export_files(spark, path, kind))
    return run_genre_preferences(lines, occupations, work_dir, cumulative, ids, on_error)


# --- scans and quarantine -------------------------------------------------------

def scan_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rating lines of the export drops as typed rows with file and line number."""
    return X.scan_rating_lines(read_table(spark, data_dir, "dat_lines"))


def scan_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted user lines of the export drops as typed profile rows."""
    return X.scan_user_lines(read_table(spark, data_dir, "dat_lines"))


def scan_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted catalog lines of the export drops as typed movie rows."""
    return X.scan_movie_lines(read_table(spark, data_dir, "dat_lines"))


def run_quarantine(lines: DataFrame, quarantine_path: str, counts_path: str) -> JobRun:
    """Write every rejected line, with kind and reason, and per-file accepted/rejected counts."""
    X.rejected_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    X.line_counts_per_file(lines).write.mode("errorifexists").parquet(counts_path)
    return JobRun({"quarantine": quarantine_path, "counts": counts_path})


def export_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, accepted lines, and rejections by reason, for monitoring the drops."""
    return X.line_counts_per_file(read_table(spark, data_dir, "dat_lines"))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected export line with its kind and reason, written aside and read back."""
    work = new_work_dir(spark, "quarantine")
    run = run_quarantine(read_table(spark, data_dir, "dat_lines"), f"{work}/rejected", f"{work}/counts")
    return spark.read.parquet(run.paths["quarantine"])
