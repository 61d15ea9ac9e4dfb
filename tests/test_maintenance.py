"""Maintenance jobs: current ratings, drop merges, data rules, export by month, catalog checks."""

import pytest
from pyspark.sql import functions as F

from marquee.plans import maintenance, sql
from marquee.sources.warehouse import read_table
from tests.oracle import assert_same_rows

QUERIES = {
    "current_ratings": maintenance.current_ratings,
    "append_drop_ratings": maintenance.append_drop_ratings,
    "upsert_movie_catalog": maintenance.upsert_movie_catalog,
    "ratings_quality_report": maintenance.ratings_quality_report,
    "export_ratings_by_month": maintenance.export_ratings_by_month,
    "catalog_duplicate_ids": maintenance.catalog_duplicate_ids,
    "orphan_ratings": maintenance.orphan_ratings,
    "unrated_movies": maintenance.unrated_movies,
    "invalid_user_profiles": maintenance.invalid_user_profiles,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, root, name, scale):
    data_dir = f"{root}/{scale}"
    assert_same_rows(QUERIES[name](spark, data_dir), sql.load(name), data_dir)


def test_append_is_idempotent(spark, root):
    data_dir = f"{root}/sf0.01"
    ratings = read_table(spark, data_dir, "ratings")
    lines = read_table(spark, data_dir, "dat_lines")
    merged = maintenance.append_drop_ratings_to(ratings, lines)
    assert maintenance.new_drop_ratings(merged, lines).count() == 0
    assert merged.count() > ratings.count()


def test_append_reports_rows_added(spark, root, tmp_path):
    data_dir = f"{root}/odd"
    ratings = read_table(spark, data_dir, "ratings")
    run = maintenance.run_append_ratings(ratings, read_table(spark, data_dir, "dat_lines"), str(tmp_path / "r"))
    written = spark.read.parquet(run.paths["ratings"]).count()
    assert run.counts["rows_added"] == written - ratings.count() > 0


def test_upsert_users(spark, root):
    data_dir = f"{root}/odd"
    users = read_table(spark, data_dir, "users")
    lines = read_table(spark, data_dir, "dat_lines")
    merged = maintenance.upsert_users_from(users, lines).cache()
    assert merged.count() == merged.select("user_id").distinct().count()
    ids = users.select("user_id").union(
        maintenance.X.scan_user_lines(lines).select("user_id")).distinct()
    assert merged.select("user_id").subtract(ids).count() == 0
    assert ids.subtract(merged.select("user_id")).count() == 0
    # Accounts without updates keep one of their own table rows.
    from_table = merged.where(F.col("source") == "table").drop("source")
    assert from_table.subtract(users).count() == 0
    # Accounts with updates take the last line of the latest drop.
    updates = (maintenance.X.scan_user_lines(lines)
               .withColumn("source", maintenance.X.drop_date("file_name")))
    latest = maintenance.latest_per_key(updates, ["user_id"], [F.col("source"), F.col("line_no")],
                                        ["gender", "age", "occupation_code", "zip", "source"])
    assert latest.subtract(merged.where(F.col("source") != "table")).count() == 0
    # Applying the same updates again changes nothing.
    again = maintenance.upsert_users_from(merged.drop("source"), lines)
    assert again.subtract(merged).count() == 0
    merged.unpersist()
