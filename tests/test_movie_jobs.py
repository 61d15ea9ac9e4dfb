"""Charts, page records, first suggestions, the anonymity check and adjusted scores."""

import numpy as np
import pytest

from marquee.operators.effects import item_effects
from marquee.plans import analytics, anonymity, suggestions
from marquee.schemas import RATINGS


def test_an_empty_dataset_still_has_every_choice(spark):
    rows = anonymity.singled_out(spark.createDataFrame([], "gender string, age string, occupation_code string, zip string")).collect()
    assert len({r.fields for r in rows}) == 15 and {tuple(r)[1:] for r in rows} == {(0, 0, 0, 0, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_adjusted_scores_solve_the_least_squares_problem(spark, root, scale):
    rows = analytics.user_centered_ratings(spark, f"{root}/{scale}").where("user_id <> 1").toPandas()
    users, u = np.unique(rows.user_id, return_inverse=True)
    movies, m = np.unique(rows.movie_id, return_inverse=True)
    x = np.zeros((len(rows), len(users) + len(movies)))
    x[np.arange(len(rows)), u] = x[np.arange(len(rows)), len(users) + m] = 1
    y = rows.rating.to_numpy()
    b = np.linalg.solve(x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (y - y.mean()))[len(users):]
    got = analytics.rater_adjusted_movie_scores(spark, f"{root}/{scale}").toPandas().sort_values("movie_id")
    assert (got.movie_id == movies).all() and (got.n_raters == np.bincount(m)).all()
    error = np.abs(got.score.to_numpy() - y.mean() - b).max()
    assert error < 1e-9, error


def test_effects_of_nothing_and_of_equal_values(spark):
    none = spark.createDataFrame([], "u long, i long, y double")
    assert item_effects(none, "y", "u", "i").count() == 0
    zeros = spark.createDataFrame([(1, 1, 0.0), (2, 1, 0.0)], "u long, i long, y double")
    assert [tuple(r) for r in item_effects(zeros, "y", "u", "i").collect()] == [(1, 2, 0.0)]
    assert analytics.adjusted_scores(spark.createDataFrame([], RATINGS)).count() == 0
