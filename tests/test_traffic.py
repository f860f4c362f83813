"""Decoding raw traffic messages, enrichment JSON and validation rules on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.plans.actors import actor_films_violations
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.traffic import decode_messages, enrich_location, parse_traffic, undecodable

KTS = dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc)

# Made-up messages for the test: a good one, a cut-off one, a JSON array, one
# without event_time, one in another time format, and one with escaped Unicode.
VALUES = [
    '{"url":"/a","referrer":null,"host":"h.io","ip":"10.0.0.1","headers":"{\\"x\\":1}",'
    '"event_time":"2023-02-01T10:00:00.123Z","extra":5}',
    '{"url":"/b","host":"h.io"',
    '[1,2]',
    '{"url":"/c","host":"h.io","ip":"10.0.0.2"}',
    '{"url":"/d","host":"h.io","ip":"10.0.0.3","event_time":"2023-02-01 10:00:00"}',
    '{"url":"/caf\\u00e9","host":"h.io","ip":"2001:db8::1","event_time":"2023-02-01T23:59:59.999Z"}',
]


def raw(spark):
    rows = [(0, i, KTS, None, v) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, SCHEMAS["traffic_messages"])


def test_decoding_and_quarantine(spark):
    parsed = {r.kafka_offset: r for r in parse_traffic(raw(spark)).collect()}
    assert sorted(parsed) == [0, 3, 4, 5]
    assert sorted(r.kafka_offset for r in undecodable(raw(spark)).collect()) == [1, 2]
    good = parsed[0]
    assert good.referrer is None and good.headers == '{"x":1}'
    assert good.event_timestamp.replace(tzinfo=None) == dt.datetime(2023, 2, 1, 10, 0, 0, 123000)
    assert parsed[3].event_timestamp is None and parsed[4].event_timestamp is None
    assert parsed[4].event_time == "2023-02-01 10:00:00"
    assert parsed[5].url == "/café"


def test_geodata_json(spark):
    events = spark.createDataFrame([("10.0.0.1",), ("10.0.0.9",), (None,), ("10.0.0.2",)], "ip string")
    locations = spark.createDataFrame([("10.0.0.1", "DE", "Bayern", "München"), ("10.0.0.2", "-", None, "")],
                                      "ip string, country_code string, region_name string, city_name string")
    got = {r.ip: json.loads(r.geodata) for r in enrich_location(events, locations).collect()}
    assert got == {"10.0.0.1": {"country": "DE", "state": "Bayern", "city": "München"},
                   "10.0.0.9": {}, None: {},
                   "10.0.0.2": {"country": "-", "state": "", "city": ""}}


def test_actor_film_rules(spark):
    # Made-up credits: a repeated credit, a name shared by two ids, a NULL and an out-of-range rating.
    rows = [("a1", "Ann", "f1", "F", 2000, 1, 7.0), ("a1", "Ann", "f1", "F", 2000, 1, 7.0),
            ("a2", "Ann", "f2", "G", 2001, 1, None), ("b1", "Bob", "f3", "H", 2001, 1, 11.0),
            ("c1", "Cy", "f4", "I", 2001, 1, 5.0)]
    df = spark.createDataFrame(rows, SCHEMAS["actor_films"])
    got = sorted(tuple(r) for r in actor_films_violations(df).collect())
    assert got == [("name_shared", "Ann", None, None, 2), ("null_rating", "Ann", "a2", "f2", 1),
                   ("rating_range", "Bob", "b1", "f3", 1), ("repeated_credit", "Ann", "a1", "f1", 2)]
    clean = df.filter(F.col("actor") == "Cy")
    assert actor_films_violations(clean).count() == 0


def test_check_constraints_counts_each_kind(spark):
    from tidemark.operators.validation import ConstraintViolation, check_constraints, require

    df = spark.createDataFrame([("a", 1, "star"), ("a", 1, "good"), ("b", 1, "great"), ("c", 2, None)],
                               "actor string, year int, quality_class string")
    counts = check_constraints(df, keys=["actor", "year"],
                               domains={"quality_class": ["star", "good", "average", "bad"]})
    assert counts == {"key:actor,year": 1, "domain:quality_class": 2}
    try:
        require(counts, "snapshots")
    except ConstraintViolation as err:
        assert "key:actor,year" in str(err)
    else:
        raise AssertionError("violations must raise")
    assert check_constraints(df.filter("actor = 'a' AND quality_class = 'star'"), keys=["actor"]) == {"key:actor": 0}


@pytest.mark.parametrize("value, decodable", [
    ('{"url":"/a"}', True), (' {"url":"/a"} ', True), ("{}", True), (None, False), ("", False), ("  ", False),
    ('{"url":"/a"} junk', False), ('{"url":"/a"}{"url":"/b"}', False), ('{"url":"/a"},{"url":"/b"}', False),
    ('{"url":"/a', False), ("[]", False), ("null", False)])
def test_only_one_whole_object_is_decodable(spark, value, decodable):
    # Values made up for the test, some of them deliberately broken.
    raw = spark.createDataFrame([(0, 1, value)], "kafka_partition int, kafka_offset bigint, value string")
    assert decode_messages(raw).first().decodable is decodable
