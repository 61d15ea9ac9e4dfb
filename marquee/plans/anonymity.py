"""How many accounts of the public dataset each choice of profile fields singles out."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import split_fields
from marquee.plans.publishing import run_publish
from marquee.schemas import LINE_LAYOUTS
from marquee.session import new_work_dir
from marquee.sources.warehouse import Warehouse

FIELDS = ["gender", "age", "occupation_code", "zip"]


def singled_out(profiles: DataFrame) -> DataFrame:
    """For every choice of profile fields, how many groups of alike accounts exist and how small they are.

    Accounts are first counted by all fields, so the cube over the choices
    repeats combinations, not accounts.
    """
    alike = profiles.withColumn("zip", F.lower(F.trim("zip"))).groupBy(*FIELDS).agg(F.count("*").alias("n"))
    left_out = F.grouping_id().alias("left_out")
    groups = alike.cube(*FIELDS).agg(left_out, F.sum("n").alias("n"))
    found = groups.groupBy("left_out").agg(
        F.sum("n").alias("n_accounts"), F.count("*").alias("n_groups"), F.count_if(F.col("n") == 1).alias("n_unique"),
        F.sum(F.when(F.col("n") < 5, F.col("n")).otherwise(0)).alias("n_under_5"), F.min("n").alias("smallest_group"))
    # The cube marks each field left out of a choice by one bit, the last field by the lowest.
    bits = {name: 1 << i for i, name in enumerate(reversed(FIELDS))}
    choices = [(",".join(c), sum(bits[f] for f in FIELDS if f not in c)) for n in range(1, 5) for c in combinations(FIELDS, n)]
    named = profiles.sparkSession.createDataFrame(choices, "fields string, left_out long")
    none = F.lit(0).cast("long")
    return named.join(found, "left_out", "left").select(
        "fields", *[F.coalesce(c, none).alias(c) for c in ("n_accounts", "n_groups", "n_unique", "n_under_5")], "smallest_group")


def published_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    """The profile fields of a written dataset's accounts, as text."""
    fields = spark.read.text(f"{out_dir}/users.dat").select(split_fields("value").alias("f"))
    place = {name: i for i, (name, _) in enumerate(LINE_LAYOUTS["users"])}
    return fields.select(*[F.get("f", F.lit(place[name])).alias(name) for name in FIELDS])


def dataset_anonymity_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset and count the accounts that each choice of its profile fields singles out."""
    w = Warehouse(spark, data_dir)
    out_dir = new_work_dir(spark, "anonymity")
    run_publish(w.ratings, w.users, w.movies, out_dir)
    return singled_out(published_profiles(spark, out_dir))
