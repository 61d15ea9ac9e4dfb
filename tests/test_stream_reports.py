"""Event-stream reports against their expected-result SQL."""

import pytest

from marquee.streaming import reports
from marquee.streaming import sql
from tests.oracle import assert_same_rows

QUERIES = {
    "stream_daily_trending_movies": reports.stream_daily_trending_movies,
    "stream_lateness_report": reports.stream_lateness_report,
    "stream_client_daily_activity": reports.stream_client_daily_activity,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, root, name, scale):
    data_dir = f"{root}/{scale}"
    assert_same_rows(QUERIES[name](spark, data_dir), sql.load(name), data_dir)
