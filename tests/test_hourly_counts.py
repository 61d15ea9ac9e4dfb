"""Hourly counts of a backlog in many files against a plain count; the events are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from marquee.streaming.hourly import hourly_movie_counts, read_hourly_counts
from marquee.streaming.source import HEARTBEAT

HOUR = dt.timedelta(hours=1)


def test_files_in_any_order(spark, tmp_path):
    rng, start, n_files = random.Random(3), dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc), 1010
    events = []
    for i in range(2500):
        ingest = start + i * dt.timedelta(minutes=5)
        late = rng.choice([0, 0, 0, 3, 20, 30, 70]) * HOUR
        events.append((i, rng.randrange(5), rng.randrange(3), "rate", 4.0, ingest - late, ingest, "web"))
    counts, users, newest = defaultdict(int), defaultdict(set), None
    for _, user, movie, _, _, at, _, _ in events:
        if newest is None or at >= newest - 24 * HOUR:
            key = (at.replace(minute=0, tzinfo=None), movie)
            counts[key] += 1
            users[key].add(user)
        newest = at if newest is None else max(newest, at)
    events.append((None, None, None, HEARTBEAT, None, events[-1][6] + 100 * HOUR, events[-1][6] + HOUR, None))
    rng.shuffle(events)
    names = ["event_id", "user_id", "movie_id", "action", "rating", "event_time", "ingest_time", "client"]
    time = pa.timestamp("us", "UTC")
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), time, time, pa.string()]
    (tmp_path / "events").mkdir()
    for i in range(n_files):
        columns = [pa.array(c, k) for c, k in zip(zip(*events[i::n_files]), kinds)]
        pq.write_table(pa.table(columns, names), tmp_path / "events" / f"{i}.parquet")
    hourly_movie_counts(spark, str(tmp_path / "events"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = {(r.window_start, r.movie_id): (r.n_events, r.n_users) for r in read_hourly_counts(spark, str(tmp_path / "out")).collect()}
    zone = dt.datetime.fromtimestamp(0) - dt.datetime(1970, 1, 1)
    assert got == {(hour + zone, movie): (n, len(users[hour, movie])) for (hour, movie), n in counts.items()}
