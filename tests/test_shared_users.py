"""Sums over shared users against plain Python."""

from collections import defaultdict

import pytest

from marquee.operators.shared_users import SharedUsers

PAIRS = [(u, m) for u in range(40) for m in range(1, 30) if (u * m + m) % 7 < 3] + [(100, 5), (None, 1), (3, None)]


@pytest.mark.parametrize("per_block, per_piece", [(16_000_000, 1_000_000), (50, 10)])
def test_totals_match_plain_sums(spark, per_block, per_piece):
    pairs = spark.createDataFrame(PAIRS + PAIRS[:9], "user bigint, item bigint")
    values = {m: m / 8 for m in range(1, 25)}
    of_user, expected = defaultdict(list), defaultdict(float)
    for u, m in PAIRS:
        if u is not None and m is not None:
            of_user[u].append(m)
    for items in of_user.values():
        for m in items:
            expected[m] += sum(values.get(i, 0) for i in items) / (len(items) + 5)
    relation = SharedUsers(pairs, "user", "item", per_block, per_piece)
    found = relation.totals(spark.createDataFrame([*values.items()], "item bigint, v double"), "v", lambda total, n: total / (n + 5))
    assert {r["item"]: r["total"] for r in found.collect()} == pytest.approx(expected)


def test_a_step_moves_no_pairs(spark):
    """Pairs stay in their blocks; only one number per item and block is sent and returned."""
    relation = SharedUsers(spark.createDataFrame(PAIRS, "user bigint, item bigint"), "user", "item", 50, 10)
    step = relation.totals(spark.range(1, 30).withColumnRenamed("id", "item"), "item")
    plan = step._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(block" in line and "ENSURE_REQUIREMENTS" in line]
    assert len(moved) == 1
