"""Graph jobs against brute-force references computed in plain Python and numpy."""

import numpy as np
import pytest

from marquee.plans import graphs
from marquee.plans.maintenance import current_ratings_of
from marquee.sources.warehouse import read_table


def components_by_union_find(rows, guest=1):
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    for u, m in rows:
        parent.setdefault(("u", u), ("u", u))
        if m is not None:
            parent.setdefault(("m", m), ("m", m))
            if u != guest:
                union(("u", u), ("m", m))
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        movies = [n[1] for n in members if n[0] == "m"]
        users = [n for n in members if n[0] == "u"]
        for m in movies:
            out[m] = (min(movies), len(users), len(movies))
    return out


def check_components(spark, ratings):
    expected = components_by_union_find([(r.user_id, r.movie_id) for r in ratings.select("user_id", "movie_id").collect()])
    got = {r.movie_id: (r.component, r.n_users, r.n_movies) for r in graphs.rating_components(ratings).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, root, scale):
    check_components(spark, read_table(spark, f"{root}/{scale}", "ratings"))


def test_components_on_small_graph(spark):
    # Made-up ratings: two clusters joined only through the guest account, a chain, and a guest-only movie.
    rows = [(1, 10), (1, 20), (2, 10), (3, 10), (3, 11), (4, 20), (4, 21), (5, 30), (6, 30), (6, 31),
            (7, 31), (7, 32), (1, 40), (8, None)]
    ratings = spark.createDataFrame([(u, m, 4.0, 1000) for u, m in rows], "user_id bigint, movie_id bigint, rating double, ts bigint")
    check_components(spark, ratings)
    got = {r.movie_id: r.component for r in graphs.rating_components(ratings).collect()}
    assert got == {10: 10, 11: 10, 20: 20, 21: 20, 30: 30, 31: 30, 32: 30, 40: 40}


def dense_pagerank(pairs, damping=0.85):
    users = sorted({u for u, _ in pairs})
    items = sorted({m for _, m in pairs})
    ui = {u: i for i, u in enumerate(users)}
    mi = {m: i for i, m in enumerate(items)}
    a = np.zeros((len(users), len(items)))
    for u, m in pairs:
        a[ui[u], mi[m]] = 1.0
    w = a.T @ a
    np.fill_diagonal(w, 0.0)
    out = w.sum(axis=1)
    n = len(items)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        moved = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0) @ w
        new = (1 - damping) / n + damping * (moved + r[out == 0].sum() / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return dict(zip(items, r))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pagerank_matches_dense_power_iteration(spark, root, scale):
    ratings = read_table(spark, f"{root}/{scale}", "ratings")
    pairs = [(r.user_id, r.movie_id) for r in
             current_ratings_of(ratings).where("user_id != 1").select("user_id", "movie_id").collect()]
    expected = dense_pagerank(pairs)
    got = {r.movie_id: r.rank for r in graphs.corating_rank(ratings).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9


def test_pagerank_with_isolated_items(spark):
    # Made-up pairs: users rating one movie each create items without links.
    rows = [(2, 1), (2, 2), (3, 2), (3, 3), (4, 5), (5, 6), (5, 7), (5, 8)]
    ratings = spark.createDataFrame([(u, m, 3.0, 100) for u, m in rows], "user_id bigint, movie_id bigint, rating double, ts bigint")
    expected = dense_pagerank(rows)
    got = {r.movie_id: r.rank for r in graphs.corating_rank(ratings).collect()}
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9
