"""Profile history: every version of an account's profile with the period in which it held.

Versions follow from dated statements: the users table states a profile without
a date, each export drop states those in its users files.  A stored version
keeps all dates on which it was stated, so drops can be applied one at a time,
together, again or late, and always give the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.latest import latest_per_key, nulls_least
from marquee.plans.export_jobs import JobRun
from marquee.session import new_work_dir
from marquee.sources import export_lines as X
from marquee.sources.warehouse import Warehouse

PROFILE = ["gender", "age", "occupation_code", "zip"]
HISTORY = ["user_id", "version", *PROFILE, "valid_from", "valid_to"]


def profiles_of_table(users: DataFrame) -> DataFrame:
    """One undated profile per account of the users table: the greatest of several, nulls least."""
    return latest_per_key(users, ["user_id"], nulls_least(*PROFILE), PROFILE).withColumn("stated", F.lit(None).cast("date"))


def profiles_of_drops(lines: DataFrame) -> DataFrame:
    """One profile per account and drop date, from the last of its accepted lines."""
    updates = X.scan_user_lines(lines).withColumn("stated", X.drop_date("file_name").try_cast("date"))
    return latest_per_key(updates, ["user_id", "stated"], [F.col("line_no"), F.col("file_name")], PROFILE)


def versions(stated: DataFrame) -> DataFrame:
    """History of the profiles ``stated`` on dates; one statement per account and date.

    Consecutive equal profiles are one version.  An account has at most one
    row per drop, so its rows always fit one window.
    """
    account = Window.partitionBy("user_id")
    in_order = account.orderBy(F.asc_nulls_first("stated"))
    profile = F.struct(*PROFILE)
    new = F.row_number().over(in_order).eqNullSafe(1) | ~profile.eqNullSafe(F.lag(profile).over(in_order))
    numbered = stated.withColumn("_new", new).withColumn("version", F.sum(F.col("_new").cast("int")).over(in_order).cast("int"))
    held = numbered.groupBy("user_id", "version", *PROFILE).agg(
        F.min_by("stated", F.struct(F.col("stated").isNotNull(), "stated")).alias("valid_from"),
        F.sort_array(F.collect_list(F.struct("stated"))).alias("statements"))
    return held.select("user_id", "version", *PROFILE, "valid_from",
                       F.lead("valid_from").over(account.orderBy("version")).alias("valid_to"), "statements")


def extend_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """A stored history with dated profiles applied; a date stated before takes the new statement."""
    known = history.select("user_id", *PROFILE, F.inline("statements")).withColumn("_new", F.lit(0))
    both = known.unionByName(updates.select("user_id", *PROFILE, "stated").withColumn("_new", F.lit(1)))
    return versions(latest_per_key(both, ["user_id", "stated"], [F.col("_new")], PROFILE))


def run_profile_history(history: DataFrame, lines: DataFrame, out_path: str) -> JobRun:
    """Apply the users lines of export drops to a history and write the result as a new table."""
    extend_history(history, profiles_of_drops(lines)).write.mode("errorifexists").parquet(out_path)
    return JobRun({"history": out_path})


def current_profiles(history: DataFrame) -> DataFrame:
    """Each account's profile of today."""
    return history.where(F.col("valid_to").isNull()).select("user_id", *PROFILE)


def user_profile_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each account's profile with its validity period, written and read back."""
    w = Warehouse(spark, data_dir)
    run = run_profile_history(versions(profiles_of_table(w.users)), w.dat_lines, f"{new_work_dir(spark, 'profile-history')}/history")
    return spark.read.parquet(run.paths["history"]).select(*HISTORY)
