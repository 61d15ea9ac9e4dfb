"""The public dataset: ratings.dat, users.dat and movies.dat, written from the warehouse in their documented form.

Only rows that follow the documentation are published, and accounts get new
numbers, so the files can be read by any program made for the dataset and do not
give away account ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import documented_genres, split_fields
from marquee.operators.latest import latest_per_key
from marquee.operators.numbering import numbered
from marquee.plans.export_jobs import JobRun
from marquee.plans.maintenance import VALID_AGE_CODES, VALID_GENDERS, VALID_OCCUPATION_CODES, VALID_STARS, current_ratings_of
from marquee.schemas import LINE_LAYOUTS
from marquee.session import new_work_dir, shared_dir
from marquee.sources.warehouse import Warehouse

MIN_RATINGS = 20


def line_of(*columns: str) -> Column:
    """The ``::`` line of a row; null if any value is."""
    return F.concat(*[x for c in columns for x in (F.lit("::"), F.col(c).cast("string"))][1:])


def gives_back(*columns: str) -> Column:
    """Whether a row has no null and its line, when split, has the row's values as fields."""
    fields = F.array(*[F.col(c).cast("string") for c in columns])
    return F.coalesce(split_fields(line_of(*columns)) == fields, F.lit(False))


def public_movies(movies: DataFrame) -> DataFrame:
    """One row per movie: its greatest title with documented genres."""
    columns = ["movie_id", "title", "genres"]
    cut = F.when(F.col("genres").isNotNull(), F.array_join(documented_genres(), "|"))
    usable = movies.withColumn("genres", cut).where(gives_back(*columns))
    return latest_per_key(usable, ["movie_id"], [F.col("title"), F.col("genres")], columns)


def public_profiles(users: DataFrame) -> DataFrame:
    """One row per account: the greatest of its profiles with documented codes."""
    columns = ["user_id", "gender", "age", "occupation_code", "zip"]
    documented = (F.col("gender").isin(VALID_GENDERS) & F.col("age").isin(VALID_AGE_CODES)
                  & F.col("occupation_code").between(*VALID_OCCUPATION_CODES))
    return latest_per_key(users.where(documented & gives_back(*columns)), ["user_id"], [F.col(c) for c in columns[1:]], columns)


def public_dataset(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> dict[str, DataFrame]:
    """Ratings, users and movies to publish: whole-star current ratings of accounts with at least 20 of them."""
    shared_dir(ratings.sparkSession)
    movies, profiles = public_movies(movies), public_profiles(users)
    stars = current_ratings_of(ratings).where(F.col("rating").isin(VALID_STARS) & (F.col("ts") != 0))
    stars = stars.join(movies.select("movie_id"), "movie_id", "left_semi").select(
        "user_id", "movie_id", F.col("rating").cast("int").alias("rating"), "ts").checkpoint()
    active = stars.groupBy("user_id").count().where(F.col("count") >= MIN_RATINGS).select("user_id")
    accounts = numbered(profiles.join(active, "user_id", "left_semi"), "user_id", "number")
    rated = stars.join(accounts.select("user_id", "number"), "user_id")
    return {
        "ratings": rated.select(F.col("number").alias("user_id"), "movie_id", "rating", "ts"),
        "users": accounts.withColumn("user_id", F.col("number")).drop("number"),
        "movies": movies,
    }


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(file, line)`` of every line of the three files."""
    files = [spark.read.text(f"{out_dir}/{name}.dat").select(F.lit(f"{name}.dat").alias("file"), F.col("value").alias("line"))
             for name in LINE_LAYOUTS]
    return reduce(DataFrame.unionAll, files)


def check_published(spark: SparkSession, out_dir: str) -> dict[str, int]:
    """Faults of the written files: lines with a wrong number of fields, and ratings whose account or movie is missing."""
    fields = {name: spark.read.text(f"{out_dir}/{name}.dat").select(split_fields("value").alias("f")) for name in LINE_LAYOUTS}
    wrong = lambda name: F.count_if(F.size("f") != len(LINE_LAYOUTS[name])).alias("wrong")
    # The ratings are read once: what they name comes with the wrong lines among them.
    ends = F.explode(F.array(*[F.struct(F.lit(name).alias("file"), F.get("f", F.lit(place)).alias("id")) for place, name in enumerate(["users", "movies"])]))
    named = fields["ratings"].select("f", ends.alias("end")).groupBy("end.file", "end.id").agg(wrong("ratings")).checkpoint()
    faults = {"ratings_fields": named.where("file = 'users'").agg(F.coalesce(F.sum("wrong"), F.lit(0))).first()[0]}
    for name in ["users", "movies"]:
        faults[f"{name}_fields"] = fields[name].agg(wrong(name)).first()[0]
        known = fields[name].select(F.get("f", F.lit(0)).alias("id"))
        faults[f"missing_{name}"] = named.where(F.col("file") == name).join(known, "id", "left_anti").count()
    return faults


def run_publish(ratings: DataFrame, users: DataFrame, movies: DataFrame, out_dir: str) -> JobRun:
    """Write the three files as folders of text under ``out_dir`` and check them as read back; a fault is an error."""
    for name, df in public_dataset(ratings, users, movies).items():
        columns = [c for c, _ in LINE_LAYOUTS[name]]
        df.select(line_of(*columns).alias("value")).write.mode("errorifexists").text(f"{out_dir}/{name}.dat")
    faults = check_published(ratings.sparkSession, out_dir)
    if any(faults.values()):
        raise ValueError(f"the written dataset has faults: {faults}")
    return JobRun({name: f"{out_dir}/{name}.dat" for name in LINE_LAYOUTS}, faults)


def publish_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the public dataset, written, checked and read back."""
    w = Warehouse(spark, data_dir)
    out_dir = new_work_dir(spark, "public-dataset")
    run_publish(w.ratings, w.users, w.movies, out_dir)
    return read_published(spark, out_dir)
