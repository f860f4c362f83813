"""Property tests: operators against brute-force Python on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.bits import days_to_mask
from tidemark.streaming.sessions import sessionize, sessionize_split

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2023, 2, 1, 22, 50)


def brute_sessions(seconds: list[int], gap: int = 300):
    out, start, last, n = [], None, None, 0
    for s in sorted(seconds):
        if last is not None and s - last > gap:
            out.append((start, last + gap, n))
            start, n = None, 0
        if start is None:
            start = s
        last, n = s, n + 1
    if start is not None:
        out.append((start, last + gap, n))
    return out


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=3 * 3600), min_size=1, max_size=60))
def test_sessions_equal_brute_force(spark, seconds):
    rows = [("ip", "h", T0 + dt.timedelta(seconds=s)) for s in seconds]
    df = spark.createDataFrame(rows, "ip string, host string, ts timestamp")
    want = sorted((T0 + dt.timedelta(seconds=a), T0 + dt.timedelta(seconds=b), n)
                  for a, b, n in brute_sessions(seconds))
    for impl in (sessionize, sessionize_split):
        got = sorted((r.session_start, r.session_end, r.event_count)
                     for r in impl(df, ["ip", "host"], "ts").collect())
        assert got == want


@SETTINGS
@given(st.sets(st.integers(min_value=0, max_value=60), max_size=40))
def test_mask_decodes_to_its_days(spark, ages):
    as_of = dt.date(2023, 1, 31)
    days = [as_of - dt.timedelta(days=a) for a in ages]
    df = spark.createDataFrame([(days,)], "d array<date>")
    mask = df.select(days_to_mask(F.col("d"), F.lit(as_of))).first()[0]
    decoded = {31 - b for b in range(32) if mask >> b & 1}
    assert decoded == {a for a in ages if a < 32}
