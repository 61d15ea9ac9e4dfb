"""Files of the event tables; the events are made up for the test."""

import datetime as dt
from pathlib import Path

from marquee.schemas import RATING_EVENTS
from marquee.streaming.hourly import hourly_movie_counts
from marquee.streaming.ingest import ingest_rating_events, read_event_table

DAYS = 6


def write_events(spark, path):
    start = dt.datetime(2010, 1, 1, 12)
    at = [start + dt.timedelta(days=i % DAYS, seconds=i) for i in range(600)]
    rows = [(i, i % 50, i % 9, "rate", 4.0, t, t, "web") for i, t in enumerate(at)]
    spark.createDataFrame(rows + rows[:100], RATING_EVENTS).repartition(1).write.parquet(str(path))


def files(path) -> int:
    return len(list(Path(path).rglob("*.parquet")))


def test_ingestion_writes_one_file_a_day(spark, tmp_path):
    write_events(spark, tmp_path / "feed")
    ingest_rating_events(spark, str(tmp_path / "feed"), str(tmp_path / "events"), str(tmp_path / "checkpoint"))
    assert read_event_table(spark, str(tmp_path / "events")).count() == 600
    assert files(tmp_path / "events") == DAYS


def test_accepted_events_are_one_file_a_day(spark, tmp_path):
    write_events(spark, tmp_path / "feed")
    hourly_movie_counts(spark, str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert files(tmp_path / "out" / "accepted") == DAYS
