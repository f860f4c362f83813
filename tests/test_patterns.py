"""Analytical patterns and sessionization on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.patterns import (best_rolling_sum, longest_streak, state_changes,
                                         top_k_per_group, top_with_ties, top_with_ties_per_group)
from tidemark.streaming.sessions import sessionize


def test_state_changes_labels(spark):
    df = spark.createDataFrame([("p", i, v) for i, v in enumerate([True, True, False, False, True, None])],
                               "k string, s int, a boolean")
    got = [r.state for r in state_changes(df, ["k"], "s", "a").orderBy("s").collect()]
    assert got == ["New", "Continued Playing", "Retired", "Stayed Retired",
                   "Returned from Retirement", "Unknown"]


def test_first_row_is_new_even_if_inactive(spark):
    df = spark.createDataFrame([("p", 1, False)], "k string, s int, a boolean")
    assert state_changes(df, ["k"], "s", "a").first().state == "New"


def test_longest_streak_skips_nulls(spark):
    df = spark.createDataFrame([("p", i, v) for i, v in enumerate([11, None, 12, 10, 15])] + [("q", 1, None)],
                               "k string, s int, pts int")
    pts = F.col("pts")
    cond = F.when(pts.isNull(), F.lit(None).cast("boolean")).otherwise(pts > 10)
    got = {r.k: r.longest_streak for r in longest_streak(df, ["k"], ["s"], cond).collect()}
    assert got == {"p": 2, "q": 0}


def brute_best_window(values, n):
    return max(sum(values[max(0, i - n + 1):i + 1]) for i in range(len(values)))


def test_best_rolling_sum_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    rows, want = [], {}
    for team in range(4):
        wins = [rng.randint(0, 1) for _ in range(rng.randint(1, 40))]
        want[team] = brute_best_window(wins, 9)
        rows += [(team, i, w) for i, w in enumerate(wins)]
    df = spark.createDataFrame(rows, "team int, g int, win int")
    got = {r.team: r.best for r in best_rolling_sum(df, ["team"], ["g"], "win", 9, "best").collect()}
    assert got == want


def test_top_with_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", None)], "k string, v int")
    assert sorted(r.k for r in top_with_ties(df, "v").collect()) == ["b", "c"]
    grouped = spark.createDataFrame([("x", "a", 1), ("x", "b", 2), ("y", "c", 2), ("y", "d", 2),
                                     (None, "e", 1)], "g string, k string, v int")
    got = sorted((r.g, r.k) for r in top_with_ties_per_group(grouped, ["g"], "v").collect()
                 if r.g is not None)
    assert got == [("x", "b"), ("y", "c"), ("y", "d")]


def test_top_k_per_group_orders_and_breaks_ties(spark):
    df = spark.createDataFrame([("h", r, n) for r, n in [("z", 5), ("a", 5), ("m", 9), ("q", 1)]],
                               "host string, ref string, hits int")
    got = [(r.rank, r.ref) for r in
           top_k_per_group(df, ["host"], [F.desc("hits"), F.asc("ref")], 3).orderBy("rank").collect()]
    assert got == [(1, "m"), (2, "a"), (3, "z")]


def test_sessions_split_after_gap(spark):
    t0 = dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc)
    times = [t0, t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(minutes=10, milliseconds=1)]
    df = spark.createDataFrame([("1.1.1.1", "h", t) for t in times], "ip string, host string, ts timestamp")
    got = sorted((r.session_start, r.session_end, r.event_count)
                 for r in sessionize(df, ["ip", "host"], "ts").collect())
    utc = [(s.replace(tzinfo=None), e.replace(tzinfo=None), n) for s, e, n in got]
    start = t0.replace(tzinfo=None)
    assert utc == [(start, start + dt.timedelta(minutes=10), 2),
                   (start + dt.timedelta(minutes=10, milliseconds=1),
                    start + dt.timedelta(minutes=15, milliseconds=1), 1)]


def test_split_sessionization_equals_plain(spark):
    import random

    from tidemark.streaming.sessions import sessionize_split

    rng = random.Random(3)
    t0 = dt.datetime(2023, 2, 1, 23, 40, tzinfo=dt.timezone.utc)
    rows = []
    for ip in ("a", "b"):
        t = t0
        for _ in range(300):
            # Gaps around the 5-minute limit, exactly 5 minutes included, across hour edges.
            t = t + dt.timedelta(seconds=rng.choice([10, 60, 299, 300, 301, 900]))
            rows.append((ip, "h", t))
    df = spark.createDataFrame(rows, "ip string, host string, ts timestamp")
    plain = sorted(tuple(r) for r in sessionize(df, ["ip", "host"], "ts").collect())
    split = sorted(tuple(r) for r in sessionize_split(df, ["ip", "host"], "ts", bucket="1 hour").collect())
    assert split == plain and len(plain) > 10


def test_career_count_option(spark):
    df = spark.createDataFrame([("p", i, v) for i, v in enumerate([11, None, 12, 10, 15])],
                               "k string, s int, pts int")
    pts = F.col("pts")
    cond = F.when(pts.isNull(), F.lit(None).cast("boolean")).otherwise(pts > 10)
    assert longest_streak(df, ["k"], ["s"], cond, consecutive=False).first().longest_streak == 3


def test_running_max_before_matches_brute_force(spark):
    import random

    from tidemark.operators.patterns import running_max_before

    rng = random.Random(11)
    vals = [rng.randint(0, 1000) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int").repartition(7)
    got = {r.i: r.m for r in running_max_before(df, ["i"], "v", "m").collect()}
    want = {i: (max(vals[:i]) if i else None) for i in range(len(vals))}
    assert got == want


def test_slices_agree_when_a_key_spans_many_tasks(spark):
    rows = [(k % 3, k * 7919 % 5000, (k * 31) % 11) for k in range(5000)]
    df = spark.createDataFrame(rows, "player int, day int, points int")
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.player: r.longest_streak for r in longest_streak(df, ["player"], ["day"], F.col("points") > 2).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    for player in range(3):
        best = run = 0
        for _, points in sorted((d, p) for who, d, p in rows if who == player):
            run = run + 1 if points > 2 else 0
            best = max(best, run)
        assert got[player] == best
