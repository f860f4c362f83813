"""As-of lookup, graph distances and referral reports on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.operators.asof import known_as_of
from tidemark.operators.links import separation
from tidemark.plans.visitors import goal_conversion_sources
from tidemark.sources.tables import SCHEMAS

START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def test_known_as_of_equals_a_search_over_all_values(spark):
    draw = random.Random(5)
    moment = lambda: START + dt.timedelta(minutes=draw.randrange(0, 3000, 7))
    known = [(draw.choice("aab"), moment(), draw.randrange(9)) for _ in range(60)]
    rows = [(draw.choice("aabc"), moment(), n) for n in range(200)]

    def expected(key, time):
        own = [(t, v) for k, t, v in known if k == key]
        before = [pair for pair in own if pair[0] <= time]
        latest = max((t for t, _ in before), default=None)
        return min((v for t, v in before if t == latest), default=None), min(own, default=(None, None))[1]

    got = known_as_of(spark.createDataFrame(rows, "key string, time timestamp, n int"),
                      spark.createDataFrame(known, "key string, time timestamp, user int"), "key", "time", "user").collect()
    assert {r.n: (r.before, r["first"]) for r in got} == {n: expected(key, time) for key, time, n in rows}
    assert len(got) == len(rows)


def test_separation_follows_a_long_chain_and_stops_at_islands(spark, tmp_path):
    chain = [(f"m{k}", f"g{g}") for k in range(9) for g in (k, k + 1)]
    links = spark.createDataFrame([*chain, ("m0", "g9"), ("x", "island"), ("y", "island")], "member string, team string")
    got = dict(tuple(r) for r in separation(links, "member", "team", "m1", f"{tmp_path}/levels").collect())
    assert got == {"m0": 1, "m1": 0, "m2": 1, "m3": 2, "m4": 3, "m5": 4, "m6": 4, "m7": 3, "m8": 2}
    assert separation(links, "member", "team", "nobody", f"{tmp_path}/none").count() == 0


def test_sources_of_conversions(spark, tmp_path):
    # Made-up hits: user 1 comes from two sites at one time and again after signing up, user 2 only from the host itself.
    hits = [("/a", "https://B.org/x", 1, 0, 0), ("/a", "https://a.org?q=://c.org", 1, 0, 0), ("/signup?x=1", "http://z.org#top", 1, 0, 5),
            ("/signup", "https://late.org", 1, 0, 6), ("/signup", "https://H.io/a", 2, 0, 1), ("/a", "https://b.org", 3, 0, 1),
            ("/signup", "no site", 4, 0, 1), ("/signup", None, None, 0, 1)]
    rows = [dict(url=url, referrer=site, user_id=user, device_id=device, host="h.io", event_time=START + dt.timedelta(minutes=m))
            for url, site, user, device, m in [*hits, hits[0]]]
    schema = SCHEMAS["web_events"]
    spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema).write.parquet(f"{tmp_path}/web_events.parquet")
    got = {tuple(r) for r in goal_conversion_sources(spark, str(tmp_path)).collect()}
    assert got == {("a.org", 1, 0), ("z.org", 0, 1), (None, 2, 2)}
