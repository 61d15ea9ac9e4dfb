"""Taste groups: vectors against plain sums, and the quality of the groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.plans import taste
from marquee.plans.analytics import user_centered_ratings
from marquee.schemas import GENRES
from marquee.sources.warehouse import Warehouse


def plain_vectors(spark, data_dir):
    genres = {}
    for r in Warehouse(spark, data_dir).movies.collect():
        known = {p.strip(" ").lower() for p in (r.genres or "").split("|")}
        genres.setdefault(r.movie_id, set()).update(i for i, g in enumerate(GENRES) if g.lower() in known)
    rated = {}
    for r in user_centered_ratings(spark, data_dir).collect():
        rated.setdefault(r.user_id, []).append((genres.get(r.movie_id, ()), r.centered))
    return {u: [np.mean([c for g, c in rows if i in g] or [0]) for i in range(18)] for u, rows in rated.items() if len(rows) >= 20 and u != 1}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_groups_are_tight(spark, root, scale):
    want = plain_vectors(spark, f"{root}/{scale}")
    got = {r.user_id: r for r in taste.taste_groups(spark, f"{root}/{scale}").collect()}
    assert set(got) == set(want)
    users = sorted(want)
    x, group = np.array([want[u] for u in users]), np.array([got[u].taste_group for u in users])
    assert set(group) == set(range(1, 9))
    means = np.array([x[group == g].mean(0) for g in range(1, 9)])
    far = np.sqrt(((x[:, None] - means) ** 2).sum(2))
    own = far[np.arange(len(x)), group - 1]
    assert np.allclose(own, [got[u].distance for u in users])
    share = (own ** 2).sum() / ((x - x.mean(0)) ** 2).sum()
    print("share of the total squared distance", share)
    assert share <= 0.72 and (far.min(1) < own - 1e-9).mean() <= 0.02


def test_few_accounts(spark, root):
    w = Warehouse(spark, f"{root}/odd")
    vectors = taste.taste_vectors(w.ratings, w.movies)
    assert taste.grouped(vectors.limit(0)).count() == 0
    same = vectors.limit(1).withColumn("user_id", F.explode(F.lit([2, 3, 4])))
    assert taste.grouped(same).select("taste_group").distinct().count() == 1
