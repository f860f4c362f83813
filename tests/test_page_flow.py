"""Steps between pages within sessions, against a plain walk over each visitor's events."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from itertools import groupby

from tidemark.plans.traffic import session_page_flow
from tidemark.sources.tables import SCHEMAS

START = dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc)


def walk(events):
    """Counter of (host, from, to) and of the sessions with such a step."""
    steps, sessions = Counter(), Counter()
    for (_, host), own in groupby(sorted(events, key=lambda e: e[:3]), key=lambda e: e[:2]):
        visits, last = [], None
        for _, _, time, url in own:
            if last is None or time - last > 300_000:
                visits.append(set())
            last = time
            if url is not None:
                visits[-1].add((time, url.split("?")[0]))
        for visit in filter(None, visits):
            pages = [None, *(page for _, page in sorted(visit)), None]
            moves = Counter(zip(pages, pages[1:]))
            steps.update({(host, *move): n for move, n in moves.items()})
            sessions.update((host, *move) for move in moves)
    return {key: (n, sessions[key]) for key, n in steps.items()}


def test_page_flow_equals_a_walk_over_events(spark, tmp_path):
    # Made-up visits: one address stays on one host for many hours, the others come and go.
    draw = random.Random(3)
    urls = ["/a", "/a?x=1", "/b", "/c?y=/d?z", "", "/é", None]
    events = [("10.0.0.1", "h.io", k * draw.choice([20_000, 20_001]), draw.choice(urls)) for k in range(3000)]
    events += [(f"10.0.1.{draw.randrange(9)}", draw.choice(["h.io", "H.io"]), draw.randrange(400) * 60_000, draw.choice(urls))
               for _ in range(600)]
    events += [("10.0.2.1", "h.io", 3_600_000 - 300_000, "/a"), ("10.0.2.1", "h.io", 3_600_000, "/b"),  # a gap of exactly 5 minutes
               ("10.0.2.2", "h.io", 0, "/a"), ("10.0.2.2", "h.io", 300_001, "/b"), ("10.0.2.3", "x.io", 0, None)]
    events += events[:50]
    stamp = lambda ms: (START + dt.timedelta(milliseconds=ms)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
    rows = [(0, k, START, None, json.dumps({"ip": ip, "host": host, "url": url, "event_time": stamp(ms)}))
            for k, (ip, host, ms, url) in enumerate(events)]
    rows.append((0, len(rows), START, None, '{"ip": "10.0.0.1"'))
    spark.createDataFrame(rows, SCHEMAS["traffic_messages"]).write.parquet(f"{tmp_path}/traffic_messages.parquet")
    got = session_page_flow(spark, str(tmp_path)).collect()
    assert {(r.host, r.from_page, r.to_page): (r.steps, r.sessions) for r in got} == walk(events)
    assert len(got) == len(walk(events))
