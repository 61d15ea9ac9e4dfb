"""Metric trees over integer points, built middle-out from anchors, that find each point's nearest codebook entry.

About as many anchors as the square root of the points are spread out, each new one
at the point farthest from its anchor, and take over the points nearer to them.
Anchors are merged upwards, the two with the smallest common ball first, and split downwards in the same way.  Each ball
keeps the sum and number of its points.  A search hands the entries that may
still be nearest down from ball to ball; where one is left, it owns the whole ball.
"""

from __future__ import annotations

import numpy as np

LEAF = 32
FIELDS = {"order": np.int32, "starts": np.int32, "ends": np.int32, "left": np.int32, "right": np.int32, "radius": np.float64, "sums": np.int64}


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``, exact for integers."""
    out = np.zeros((len(a), len(b)), np.result_type(a, b))
    for x, y in zip(a.T, b.T):
        out += (x[:, None] - y) ** 2
    return out


def anchors(x: np.ndarray, most: int) -> np.ndarray:
    """For each point the number of its anchor, nearest of up to ``most``."""
    owner, at = np.zeros(len(x), np.int64), [0]
    near = np.sqrt(((x - x[0]) ** 2).sum(1))
    while len(at) < most and near.max() > 0:
        new = int(near.argmax())
        apart = np.sqrt(((x[at] - x[new]) ** 2).sum(1))
        may = np.flatnonzero(near > apart[owner] / 2 - 1e-9)
        far = np.sqrt(((x[may] - x[new]) ** 2).sum(1))
        won = far < near[may]
        owner[may[won]], near[may[won]] = len(at), far[won]
        at.append(new)
    return np.unique(owner, return_inverse=True)[1]


def merged(x: np.ndarray, groups: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of balls to merge, in order; each merged ball gets the next number after the groups'."""
    size = 2 * len(groups) - 1
    centre, radius, count = np.zeros((size, x.shape[1])), np.zeros(size), np.zeros(size)
    for i, g in enumerate(groups):
        centre[i], count[i] = x[g].mean(0), len(g)
        radius[i] = np.sqrt(((x[g] - centre[i]) ** 2).sum(1)).max()
    common = np.full((size, size), np.inf)

    def meet(i: int, others: np.ndarray) -> None:
        common[i, others] = common[others, i] = np.sqrt(((centre[others] - centre[i]) ** 2).sum(1)) + radius[i] + radius[others]

    for i in range(1, len(groups)):
        meet(i, np.arange(i))
    live, pairs = np.arange(size) < len(groups), []
    for new in range(len(groups), size):
        a, b = divmod(int(common.argmin()), size)
        pairs.append((a, b))
        live[[a, b]] = False
        common[[a, b]] = common[:, [a, b]] = np.inf
        count[new] = count[a] + count[b]
        centre[new] = (centre[a] * count[a] + centre[b] * count[b]) / count[new]
        radius[new] = max(np.sqrt(((centre[i] - centre[new]) ** 2).sum()) + radius[i] for i in (a, b))
        meet(new, np.flatnonzero(live))
        live[new] = True
    return pairs


def build(points: np.ndarray) -> dict[str, np.ndarray]:
    """The tree over the rows of ``points``: their order, and each ball's range in it, children, radius and sum; the root comes first."""
    x = points.astype(np.float64)
    order, starts, ends, left, right = [], [], [], [], []

    def ball() -> int:
        for column in (starts, ends, left, right):
            column.append(-1)
        return len(starts) - 1

    def place(node: int, rows: np.ndarray) -> None:
        starts[node] = len(order)
        owner = anchors(x[rows], int(np.sqrt(len(rows)))) if len(rows) > LEAF else np.zeros(1, np.int64)
        if owner.max() == 0:
            order.extend(rows.tolist())
        else:
            groups = [np.flatnonzero(owner == i) for i in range(owner.max() + 1)]
            pairs = merged(x[rows], groups)

            def expand(at: int, i: int) -> None:
                if i < len(groups):
                    return place(at, rows[groups[i]])
                starts[at], left[at], right[at] = len(order), ball(), ball()
                for child, j in zip((left[at], right[at]), pairs[i - len(groups)]):
                    expand(child, j)
                ends[at] = len(order)

            expand(node, len(groups) + len(pairs) - 1)
        ends[node] = len(order)

    place(ball(), np.arange(len(x)))
    before = np.concatenate([np.zeros((1, x.shape[1]), np.int64), points[order].cumsum(0)])
    sums = before[ends] - before[starts]
    x, radius = x[order], np.empty(len(starts))
    for i, (a, b) in enumerate(zip(starts, ends)):
        radius[i] = np.sqrt(((x[a:b] - sums[i] / (b - a)) ** 2).sum(1).max())
    return {"order": order, "starts": starts, "ends": ends, "left": left, "right": right, "radius": radius, "sums": sums}


def within(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the given ranges, and for each the number of its range."""
    sizes = ends - starts
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(which)) - np.repeat(sizes.cumsum() - sizes, sizes) + starts[which], which


def nearest(tree: dict[str, np.ndarray], points: np.ndarray, entries: np.ndarray):
    """Nearest entries, ties to the lower: ``(balls, owners)`` of wholly owned balls, and ``(places, owners)`` of all other points.

    ``points`` are in the tree's order.
    """
    distinct = np.zeros(len(entries), bool)
    distinct[np.unique(entries, axis=0, return_index=True)[1]] = True
    apart = np.sqrt(squares(entries, entries).astype(np.float64))
    balls, may = np.zeros(1, np.int64), distinct[None]
    owned, single = [(balls[:0], balls[:0])], [(balls[:0], balls[:0])]
    while len(balls):
        centre = tree["sums"][balls] / (tree["ends"] - tree["starts"])[balls, None]
        far = np.where(may, squares(centre, entries.astype(np.float64)), np.inf)
        first = far.argmin(1)
        least = far[np.arange(len(far)), first][:, None]
        may = may & (far - least <= 2 * tree["radius"][balls, None] * apart[first] + 1e-9 * (1 + least))
        one = may.sum(1) == 1
        owned.append((balls[one], first[one]))
        balls, may = balls[~one], may[~one]
        leaf = tree["left"][balls] < 0
        places, which = within(tree["starts"][balls[leaf]], tree["ends"][balls[leaf]])
        if len(places):
            exact = np.where(may[leaf][which], squares(points[places], entries), np.iinfo(np.int64).max)
            single.append((places, exact.argmin(1)))
        inner = balls[~leaf]
        balls, may = np.concatenate([tree["left"][inner], tree["right"][inner]]), np.concatenate([may[~leaf]] * 2)
    return [tuple(np.concatenate(x) for x in zip(*found)) for found in (owned, single)]
