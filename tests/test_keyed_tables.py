"""Keyed tables and the stream jobs that keep them: late events, repeated batches, withdrawals."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marquee.schemas import RATING_EVENTS
from marquee.sources.keyed_table import KeyedTable
from marquee.streaming import current, sessions


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_publish_writes_only_what_changed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id bigint, name string", ["id"], buckets=4)
    df = spark.range(40).select("id", F.when(F.col("id") % 5 > 0, F.col("id").cast("string")).alias("name"))
    assert len(table.publish(df)) == 4 and table.publish(df.orderBy(F.desc("id"))) == []
    changed = df.withColumn("name", F.when(F.col("id") == 7, "new").otherwise(F.col("name")))
    assert len(table.publish(changed)) == 1 and rows(table.read().where("id = 7")) == [(7, "new")]
    assert len(table.publish(df.limit(0))) == 4 and table.read().count() == 0
    assert table.read(before=1).count() == 40


# Events made up for the test; user 1 never pauses for long, user 4's events come ten days late.
START = dt.datetime(2010, 1, 1)


def made_up_events(n=600):
    rng = random.Random(3)
    for i in range(n):
        user = rng.choice([1, 1, 2, 3, 4])
        minutes = rng.randrange(0, 4000) if user == 1 else rng.randrange(0, 40000)
        late = 10 * 1440 if user == 4 else rng.randrange(0, 90)
        action = rng.choice(["rate", "rate", "delete"])
        at = START + dt.timedelta(minutes=minutes)
        yield (i, user, rng.randrange(6), action, None if action == "delete" else float(rng.randrange(0, 7)), at, at + dt.timedelta(minutes=late), "web")


def expected_sessions(events):
    out = {}
    for _, user, movie, _, _, at, _, _ in sorted(events, key=lambda e: (e[1], e[5])):
        held = out.setdefault(user, [])
        if not held or at - held[-1][1] > dt.timedelta(minutes=30):
            held.append([at, at, 0, set()])
        held[-1][1], held[-1][2] = at, held[-1][2] + 1
        held[-1][3].add(movie)
    return sorted((u, a, b + dt.timedelta(minutes=30), n, len(m)) for u, held in out.items() for a, b, n, m in held)


def test_stream_jobs_on_late_events(spark, tmp_path):
    events = sorted(made_up_events(), key=lambda e: e[6])
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    for i in range(0, 600, 200):
        spark.createDataFrame(events[i:i + 200], RATING_EVENTS).coalesce(1).write.parquet(str(feed / f"part-{i}"))
        sessions.user_sessions(spark, str(feed), f"{out}/sessions", f"{out}/sessions-at")
        current.track_current_ratings(spark, str(feed), out, f"{out}/current-at")
    assert rows(sessions.read_user_sessions(spark, f"{out}/sessions")) == expected_sessions(events)

    best = {}
    for event_id, user, movie, action, rating, at, _, _ in events:
        best[user, movie] = max(best.get((user, movie), (START, -1, "", None)), (at, event_id, action, rating), key=lambda e: e[:2])
    want = sorted((u, m, e[3], e[0], e[1]) for (u, m), e in best.items() if e[2] == "rate")
    assert rows(current.read_current_ratings(spark, out)) == want
    stars = {}
    for _, movie, rating, _, _ in want:
        if 1 <= rating <= 5:
            stars.setdefault(movie, []).append(rating)
    stats = sorted((m, len(s), sum(s) / len(s)) for m, s in stars.items())
    assert rows(current.read_running_movie_stats(spark, out)) == stats

    # The last micro-batch is applied again, as after a failure.
    last = spark.createDataFrame(events[400:], RATING_EVENTS)
    current.apply_events(current.winners_table(spark, out), current.stats_table(spark, out), last, 2)
    assert rows(current.read_current_ratings(spark, out)) == want and rows(current.read_running_movie_stats(spark, out)) == stats


def test_a_micro_batch_is_merged_in_one_aggregation(spark, tmp_path, monkeypatch):
    calls, winning_events = [], current.winning_events
    monkeypatch.setattr(current, "winning_events", lambda events: calls.append(events) or winning_events(events))
    winners, stats = current.winners_table(spark, str(tmp_path)), current.stats_table(spark, str(tmp_path))
    current.apply_events(winners, stats, spark.createDataFrame(list(made_up_events(50)), RATING_EVENTS), 0)
    assert len(calls) == 1 and winners.read().count() > 0


def test_the_change_per_movie_is_worked_out_once(spark, tmp_path, monkeypatch):
    kept, update = {}, KeyedTable.update

    def watched(table, changes, merge, version):
        kept[table.path] = changes.is_cached
        return update(table, changes, merge, version)

    monkeypatch.setattr(KeyedTable, "update", watched)
    winners, stats = current.winners_table(spark, str(tmp_path)), current.stats_table(spark, str(tmp_path))
    events = spark.createDataFrame(list(made_up_events(50)), RATING_EVENTS)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    current.apply_events(winners, stats, events, 0)
    assert kept == {winners.path: False, stats.path: True} and stats.read().count() > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_sessions_on_odd_events(spark, tmp_path):
    """Events without a user or time count nowhere, one that comes twice counts twice, and a session may pass midnight."""
    day, minute = START + dt.timedelta(days=1), dt.timedelta(minutes=1)
    # Events made up for the test.
    told = [(1, 5, day - 20 * minute), (1, 5, day - 20 * minute), (1, 6, day + 10 * minute), (1, None, day + 41 * minute), (None, 5, day), (1, 5, None),
            (2, 7, START), (2, 7, START + 2 * 1440 * minute)]
    rows_in = [(i, user, movie, "rate", 3.0, at, START, None) for i, (user, movie, at) in enumerate(told)]
    table = sessions.sessions_table(spark, str(tmp_path))
    for version, part in enumerate((rows_in[:1] + rows_in[2:], rows_in[1:2], [(9, None, 5, "rate", 3.0, day, START, None)])):
        table.update(sessions.pieces_of(spark.createDataFrame(part, RATING_EVENTS)), sessions.merge_sessions, version)
    assert rows(sessions.read_user_sessions(spark, str(tmp_path))) == [
        (1, day - 20 * minute, day + 40 * minute, 3, 2), (1, day + 41 * minute, day + 71 * minute, 1, 0),
        (2, START, START + 30 * minute, 1, 1), (2, START + 2880 * minute, START + 2910 * minute, 1, 1)]


def test_a_merge_of_sessions_reads_events_and_sessions_once(spark):
    held = spark.createDataFrame([(1, 0, 5, 2, [3])], "user_id bigint, first_us bigint, last_us bigint, n_events bigint, movies array<bigint>")
    events = spark.createDataFrame(list(made_up_events(20)), RATING_EVENTS)
    merged = sessions.merge_sessions(held, sessions.pieces_of(events))
    assert merged._jdf.queryExecution().sparkPlan().toString().count("Scan ExistingRDD") == 2
