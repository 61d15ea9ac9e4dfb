"""Physical plans of the core reports: pushed-down scans, JVM-only expressions, planned top-k."""

import contextlib
import io

import pytest

from marquee.plans import analytics, maintenance, warehouse


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("query", [
    warehouse.most_rated_movies, warehouse.top_rated_movies, warehouse.genre_preferences_by_segment,
    warehouse.genre_preferences_cumulative, maintenance.current_ratings, maintenance.ratings_quality_report,
    analytics.segment_rating_cube, analytics.user_rating_sessions,
])
def test_core_reports_stay_in_the_jvm(spark, root, query):
    text = formatted(query(spark, f"{root}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_global_top_k_is_a_bounded_sort(spark, root):
    for query in (warehouse.most_rated_movies, warehouse.top_rated_movies):
        text = formatted(query(spark, f"{root}/sf0.001"))
        assert "TakeOrderedAndProject" in text


def test_per_group_top_k_is_limited_before_the_shuffle(spark, root):
    text = formatted(warehouse.genre_preferences_by_segment(spark, f"{root}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_ratings_scan_is_pruned_and_filtered(spark, root):
    text = formatted(warehouse.top_rated_movies(spark, f"{root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating)]" in text
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in text


def test_aggregation_is_partial_before_the_shuffle(spark, root):
    text = formatted(warehouse.most_rated_movies(spark, f"{root}/sf0.001"))
    assert "partial_count" in text


def test_cumulative_ranking_reads_the_ratings_once(spark, root):
    df = warehouse.genre_preferences_cumulative(spark, f"{root}/sf0.01")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("ReusedExchange") >= 1 and final.count("/ratings.parquet") <= 1
