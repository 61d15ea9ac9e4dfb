import hashlib
import os

import numpy as np
import pytest

from marquee.llm import metric_tree, vector_codes


def plain(rows):
    """Codes from comparing every part with every entry."""
    rows = sorted((r for r in rows if r[1] is not None and all(c is not None and np.isfinite(c) for c in r[1])), key=lambda r: r[0])
    x = np.floor(np.array([r[1] for r in rows], np.float64) * 256).astype(np.int64)
    parts, books, codes, errors = np.split(x, 16, axis=1), [], [], np.zeros(len(x), np.int64)
    for p in parts:
        book = p[:64].copy()
        for turn in range(3):
            d = ((p[:, None] - book) ** 2).sum(2)
            near = d.argmin(1)
            if turn < 2:
                for i in set(near.tolist()):
                    book[i] = p[near == i].sum(0) // (near == i).sum()
        errors += d.min(1)
        codes.append(near)
        books += book.ravel().tolist()
    labels = {}
    for r, e in zip(rows, errors.tolist()):
        labels[r[2]] = labels.get(r[2], 0) + e
    sha = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    return [(r[0], "".join(f"{c[i]:02x}" for c in codes), e, labels[r[2]], sha) for i, (r, e) in enumerate(zip(rows, errors.tolist()))]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_equals_comparing_all_entries(spark, folder):
    df = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    assert sorted(map(tuple, vector_codes.encode(df).collect())) == plain([tuple(r) for r in df.collect()])


def test_ties_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v, None if i % 3 else i % 7) for i, v in enumerate((rng.integers(-2, 3, (900, 32)) / 128).tolist())]
    rows += [(i, rows[3][1], 1) for i in range(-40, 0)] + [(i, rows[9][1], 2) for i in range(2000, 6000)]
    rows += [(7000, None, 1), (7001, [float("inf")] * 32, 1), (7002, [None] * 32, 1), (7003, [float("nan")] * 32, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    assert sorted(map(tuple, vector_codes.encode(df).collect())) == plain(rows)


def test_few_or_no_vectors_and_other_lengths(spark):
    kind = "vec_id long, embedding array<float>, label string"
    assert vector_codes.encode(spark.createDataFrame([], kind)).count() == 0
    rows = [(None, [1e30] * 17, None), (5, [0.5] * 17, "a"), (5, [0.5] * 17, "a"), (6, [1.0], "a")]
    got = vector_codes.encode(spark.createDataFrame(rows, kind)).collect()
    assert sorted((r.vec_id or 0, r.code, r.error) for r in got) == [(0, "02" * 16, 0), (5, "00" * 16, 0), (5, "00" * 16, 0)]


def test_balls_hold_their_points():
    x = np.random.default_rng(1).integers(-300, 300, (3000, 4))
    tree = {k: np.asarray(v) for k, v in metric_tree.build(x).items()}
    assert sorted(tree["order"]) == list(range(3000))
    for a, b, left, right, radius, total in zip(*(tree[k] for k in ("starts", "ends", "left", "right", "radius", "sums"))):
        inside = x[tree["order"][a:b]]
        assert (inside.sum(0) == total).all() and np.sqrt(((inside - total / (b - a)) ** 2).sum(1)).max() <= radius + 1e-6
        assert left < 0 or (tree["starts"][left], tree["ends"][left], tree["ends"][right]) == (a, tree["starts"][right], b)
    (balls, _), (places, _) = metric_tree.nearest(tree, x[tree["order"]], x[:64])
    assert len(places) < 3000 and len(places) + (tree["ends"] - tree["starts"])[balls].sum() == 3000
