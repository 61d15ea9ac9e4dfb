"""Maintenance of the warehouse tables: collapsing re-rates, merging export
drops into the tables, monitoring data rules and exporting by month.

Merges write a new table under a folder they are given and are idempotent:
running one again on its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import epoch_date
from marquee.operators.joins import catalog_titles
from marquee.operators.latest import latest_per_key, nulls_least, upsert_by_key
from marquee.plans.export_jobs import JobRun
from marquee.schemas import RATINGS
from marquee.session import new_work_dir
from marquee.sources import export_lines as X
from marquee.sources.warehouse import Warehouse, read_table

RATING_KEY = ["user_id", "movie_id", "ts"]


# --- current ratings -----------------------------------------------------------

def current_ratings_of(ratings: DataFrame) -> DataFrame:
    """Each account's current rating of each movie: greatest ts, then greatest rating.

    A null ts counts as earliest and a null rating as least; ``n_versions``
    counts every row of the pair.
    """
    return latest_per_key(ratings.where(F.col("movie_id").isNotNull()), ["user_id", "movie_id"],
                          nulls_least("ts", "rating"), ["rating", "ts"], count_as="n_versions")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's latest rating of each movie."""
    return current_ratings_of(read_table(spark, data_dir, "ratings"))


# --- merging export drops ------------------------------------------------------

def new_drop_ratings(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted drop ratings whose (user_id, movie_id, ts) no ratings row has.

    Several drop lines with one triple give one row, from the smallest
    (file_name, line_no).  The table is first cut down to the triples the drop
    mentions (a semi-join whose small side the planner can broadcast), so the
    table is scanned once and only matching keys are shuffled.
    """
    scanned = X.scan_rating_lines(lines)
    first = (scanned.groupBy(*RATING_KEY)
             .agg(F.min_by("rating", F.struct("file_name", "line_no")).alias("rating")))
    present = ratings.select(*RATING_KEY).join(first.select(*RATING_KEY), RATING_KEY, "left_semi")
    return first.join(present, RATING_KEY, "left_anti").select("user_id", "movie_id", "rating", "ts")


def append_drop_ratings_to(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """The ratings table, unchanged, plus the drop ratings it does not yet have."""
    return ratings.unionByName(new_drop_ratings(ratings, lines))


def run_append_ratings(ratings: DataFrame, lines: DataFrame, out_path: str) -> JobRun:
    """Write the merged ratings table; reports how many rows the drops added."""
    added_rows = Observation("drop_ratings_added")
    added = new_drop_ratings(ratings, lines).observe(added_rows, F.count(F.lit(1)).alias("rows_added"))
    ratings.unionByName(added).write.mode("errorifexists").parquet(out_path)
    return JobRun({"ratings": out_path}, {"rows_added": added_rows.get["rows_added"]})


def append_drop_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings table with the drops' new ratings appended once, written and read back."""
    w = Warehouse(spark, data_dir)
    run = run_append_ratings(w.ratings, w.dat_lines, f"{new_work_dir(spark, 'ratings-merged')}/ratings")
    return spark.read.schema(RATINGS).parquet(run.paths["ratings"])


def upsert_users_from(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Users table with drop updates applied in drop order; one current row per account."""
    updates = X.scan_user_lines(lines).withColumn("drop_date", X.drop_date("file_name"))
    return upsert_by_key(users, updates, ["user_id"], ["drop_date", "line_no"],
                         ["gender", "age", "occupation_code", "zip"],
                         update_source=F.col("drop_date"))


def conflicting_user_ids(users: DataFrame) -> DataFrame:
    """Accounts the users table lists with more than one distinct row."""
    return (users.dropDuplicates().groupBy("user_id").agg(F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") > 1))


def run_upsert_users(users: DataFrame, lines: DataFrame, out_path: str, conflicts_path: str) -> JobRun:
    upsert_users_from(users, lines).write.mode("errorifexists").parquet(out_path)
    conflicting_user_ids(users).write.mode("errorifexists").parquet(conflicts_path)
    return JobRun({"users": out_path, "conflicts": conflicts_path})


def upsert_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users table with the drops' profile lines applied in drop order, written and read back."""
    w = Warehouse(spark, data_dir)
    work = new_work_dir(spark, "users-merged")
    run = run_upsert_users(w.users, w.dat_lines, f"{work}/users", f"{work}/conflicts")
    return spark.read.parquet(run.paths["users"])


def upsert_movies_from(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalog with drop updates applied in drop order; one current row per movie id.

    An id without updates keeps its greatest (title, genres) row.
    """
    updates = X.scan_movie_lines(lines).withColumn("drop_date", X.drop_date("file_name"))
    return upsert_by_key(movies, updates, ["movie_id"], ["drop_date", "line_no"], ["title", "genres"],
                         update_source=F.col("drop_date"))


def upsert_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog with the drops' movie lines applied in drop order, written and read back."""
    w = Warehouse(spark, data_dir)
    out = f"{new_work_dir(spark, 'catalog-merged')}/movies"
    upsert_movies_from(w.movies, w.dat_lines).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# --- data rules ----------------------------------------------------------------

VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]
# Span of valid rating times: 2000-01-01 00:00:00 to 2009-12-31 23:59:59 UTC, in epoch seconds.
TS_SPAN = (946684800, 1262303999)
RULES = ["null_rating", "rating_out_of_range", "null_ts", "ts_out_of_span", "null_movie_id",
         "unknown_user", "uncatalogued_movie", "repeated_row"]


def ratings_quality(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows of the ratings table breaking each data rule, with their share of all rows.

    Row-level rules are counted in one scan; the two lookups count per id
    first, so only distinct ids meet the dimension tables; repeats are counted
    per distinct row.  All eight rules always appear.
    """
    r, ts = F.col("rating"), F.col("ts")
    row_rules = ratings.agg(
        F.count_if(r.isNull()).alias("null_rating"),
        F.count_if(r.isNotNull() & ~r.isin(VALID_STARS)).alias("rating_out_of_range"),
        F.count_if(ts.isNull()).alias("null_ts"),
        F.count_if(ts.isNotNull() & ~ts.between(*TS_SPAN)).alias("ts_out_of_span"),
        F.count_if(F.col("movie_id").isNull()).alias("null_movie_id"))
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    unknown_user = (per_user.join(users.select("user_id"), "user_id", "left_anti")
                    .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unknown_user")))
    per_movie = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    uncatalogued = (per_movie.join(movies.select("movie_id"), "movie_id", "left_anti")
                    .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("uncatalogued_movie")))
    repeated = (ratings.groupBy("user_id", "movie_id", "rating", "ts").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_row")))
    longs = [row_rules.unpivot([], RULES[:5], "rule", "n_rows"),
             unknown_user.unpivot([], ["unknown_user"], "rule", "n_rows"),
             uncatalogued.unpivot([], ["uncatalogued_movie"], "rule", "n_rows"),
             repeated.unpivot([], ["repeated_row"], "rule", "n_rows")]
    out = longs[0]
    for part in longs[1:]:
        out = out.unionByName(part)
    total = ratings.select(F.count(F.lit(1))).scalar()
    return out.select("rule", F.col("n_rows").cast("bigint").alias("n_rows"),
                      F.try_divide(F.col("n_rows"), total).alias("share"))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the ratings table breaking each data rule."""
    w = Warehouse(spark, data_dir)
    return ratings_quality(w.ratings, w.users, w.movies)


# --- export by month -----------------------------------------------------------

RATINGS_BY_MONTH = T.StructType(RATINGS.fields + [T.StructField("year", T.IntegerType()),
                                                  T.StructField("month", T.IntegerType())])


def with_rating_month(ratings: DataFrame) -> DataFrame:
    d = epoch_date("ts")
    return ratings.select("*", F.year(d).alias("year"), F.month(d).alias("month"))


def write_ratings_by_month(ratings: DataFrame, path: str) -> JobRun:
    """Write ratings partitioned by UTC year and month of ts, replacing only the months present.

    Rows arrive roughly in time order, so sorting within each input split
    (no shuffle) keeps one open file per task and few files per month.
    """
    (with_rating_month(ratings).sortWithinPartitions("year", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))
    return JobRun({"ratings_by_month": path})


def read_ratings_by_month(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RATINGS_BY_MONTH).parquet(path)


def export_ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings written partitioned by year and month of rating, and read back."""
    path = f"{new_work_dir(spark, 'ratings-by-month')}/ratings"
    write_ratings_by_month(read_table(spark, data_dir, "ratings"), path)
    return read_ratings_by_month(spark, path)


# --- catalog and profile checks --------------------------------------------------

def catalog_duplicates(movies: DataFrame) -> DataFrame:
    """Ids the catalog lists more than once, with their distinct entries."""
    return (movies.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct("title", "genres")).alias("n_versions"),
                 F.array_sort(F.collect_set("title")).alias("titles"))
            .where(F.col("n_rows") >= 2))


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids the catalog lists more than once, with their entries."""
    return catalog_duplicates(read_table(spark, data_dir, "movies"))


def orphans(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings naming an unknown account or an uncatalogued movie, counted per id."""
    users_missing = (ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
                     .join(users.select("user_id"), "user_id", "left_anti")
                     .select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n_ratings"))
    movies_missing = (ratings.where(F.col("movie_id").isNotNull())
                      .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
                      .join(movies.select("movie_id"), "movie_id", "left_anti")
                      .select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "n_ratings"))
    return users_missing.unionByName(movies_missing)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings naming an unknown account or an uncatalogued movie, counted per id."""
    w = Warehouse(spark, data_dir)
    return orphans(w.ratings, w.users, w.movies)


def unrated(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog movies no rating names, with their greatest title."""
    rated = ratings.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    return catalog_titles(movies).join(rated, "movie_id", "left_anti")


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies that no rating names."""
    w = Warehouse(spark, data_dir)
    return unrated(w.ratings, w.movies)


VALID_GENDERS = ["M", "F"]
VALID_AGE_CODES = [1, 18, 25, 35, 45, 50, 56]
VALID_OCCUPATION_CODES = (0, 20)
ZIP_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"


def _broken(ok: Column) -> Column:
    return ~F.coalesce(ok, F.lit(False))


def invalid_profiles(users: DataFrame) -> DataFrame:
    """Distinct users rows breaking any profile rule, with every broken rule in order."""
    distinct_rows = users.dropDuplicates()
    versions = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    problems = F.array_compact(F.array(
        F.when(_broken(F.col("gender").isin(VALID_GENDERS)), F.lit("gender")),
        F.when(_broken(F.col("age").isin(VALID_AGE_CODES)), F.lit("age")),
        F.when(_broken(F.col("occupation_code").between(*VALID_OCCUPATION_CODES)), F.lit("occupation")),
        F.when(_broken(F.col("zip").rlike(ZIP_PATTERN)), F.lit("zip")),
        F.when(F.col("_versions") > 1, F.lit("conflicting_rows"))))
    return (distinct_rows.withColumn("_versions", versions)
            .select("user_id", "gender", "age", "occupation_code", "zip", problems.alias("problems"))
            .where(F.size("problems") > 0))


def invalid_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """User rows breaking the profile rules, with every broken rule."""
    return invalid_profiles(read_table(spark, data_dir, "users"))
