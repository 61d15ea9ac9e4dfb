"""Profile history: expected rows, and drops applied singly, together, again and out of order."""

import itertools

import pytest

from marquee.plans import history as H
from marquee.plans import sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_matches_reference_sql(spark, root, scale):
    assert_same_rows(H.user_profile_history_job(spark, f"{root}/{scale}"), sql.load("user_profile_history_job"), f"{root}/{scale}")


# Accounts and updates made up for the test: 1 changes back, 2 is stated again unchanged, 3 is new, 4 has no update.
USERS = [(1, "F", 25, 3, "11111"), (2, None, 35, 4, "22222"), (2, None, 35, None, "99999"), (4, "M", 1, 0, None)]
DROPS = {
    "2010-04-01": ["1::F::25::4::11111", "1::F::25::5::11111", "3::M::18::1::33333", "x::M::18::1::33333"],
    "2010-05-01": ["1::F::25::5::11111", "2::M::35::4::22222"],
    "2010-06-01": ["1::F::25::3::11111", "2::M::35::4::22222 "],
}
EXPECTED = {
    (1, 1, "F", 25, 3, "11111", None, "2010-04-01"), (1, 2, "F", 25, 5, "11111", "2010-04-01", "2010-06-01"),
    (1, 3, "F", 25, 3, "11111", "2010-06-01", None),
    (2, 1, None, 35, 4, "22222", None, "2010-05-01"), (2, 2, "M", 35, 4, "22222", "2010-05-01", "2010-06-01"),
    (2, 3, "M", 35, 4, "22222 ", "2010-06-01", None), (3, 1, "M", 18, 1, "33333", "2010-04-01", None), (4, 1, "M", 1, 0, None, None, None),
}


def test_any_order_of_drops_gives_one_history(spark, tmp_path):
    users = spark.createDataFrame(USERS, "user_id long, gender string, age int, occupation_code int, zip string")
    rows = [(f"drop/{date}/users-1.dat", i + 1, line) for date, drop in DROPS.items() for i, line in enumerate(drop)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")

    def result(history):
        return {tuple(v if v is None or isinstance(v, (int, str)) else str(v) for v in r) for r in history.select(*H.HISTORY).collect()}

    start = H.versions(H.profiles_of_table(users))
    assert result(H.extend_history(start, H.profiles_of_drops(lines))) == EXPECTED
    for turn, order in enumerate(itertools.permutations(DROPS)):
        history = start
        for date in [*order, order[0]]:
            path = f"{tmp_path}/{turn}-{len(list(tmp_path.iterdir()))}"
            H.run_profile_history(history, lines.where(f"file_name like '%{date}%'"), path)
            history = spark.read.parquet(path)
        assert result(history) == EXPECTED, order
