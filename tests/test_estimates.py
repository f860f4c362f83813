"""Jobs without reference SQL, checked against exact or brute-force results and their laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_day
from tidemark.plans import traffic, web
from tidemark.plans.common import load


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_unique_visitors_estimate_within_five_percent(spark, data):
    est = web.host_daily_unique_visitors_approx(spark, data)
    exact = (load(spark, data, "web_events").groupBy("host", utc_day("event_time").alias("day"))
             .agg(F.countDistinct("user_id").alias("exact")))
    rows = est.join(exact, ["host", "day"], "full").collect()
    assert rows and all(r.visitors_estimate is not None and r.exact is not None for r in rows)
    for r in rows:
        if r.exact == 0:
            assert r.visitors_estimate == 0
        else:
            assert abs(r.visitors_estimate - r.exact) <= 0.05 * r.exact


def test_unique_ips_estimate_within_five_percent(spark, data):
    est = traffic.host_daily_unique_ips_approx(spark, data)
    parsed = traffic.traffic_events(spark, data).union(
        traffic.parse_traffic(traffic.messages(spark, data))
        .filter(F.col("ip").isNull() & F.col("host").isNotNull() & F.col("event_timestamp").isNotNull()))
    exact = parsed.groupBy("host", utc_day("event_timestamp").alias("day")) \
        .agg(F.countDistinct("ip").alias("exact"))
    rows = est.join(exact, ["host", "day"], "full").collect()
    assert rows
    for r in rows:
        assert abs(r.ips_estimate - r.exact) <= max(0.05 * r.exact, 0)


def test_session_percentiles_within_one_percent_of_rank(spark, data):
    got = {r.host: r for r in traffic.session_duration_percentiles_approx(spark, data).collect()}
    durations = {}
    for r in traffic.batch_sessions(spark, data).select("host", traffic.session_seconds().alias("s")).collect():
        durations.setdefault(r.host, []).append(r.s)
    assert set(got) == set(durations)
    for host, values in durations.items():
        values.sort()
        n = len(values)
        assert got[host].sessions == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, got[host].p50_seconds), (0.9, got[host].p90_seconds)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack + 1


def test_daily_map_roll_equals_backfill_and_step(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    backfill = web.hosts_cumulated_backfill(spark, small)
    rolled = web.hosts_cumulated_daily_roll(spark, small)

    def as_set(df):
        return {(r.host, r.date, tuple(sorted(r.host_activity_datelist.items()))) for r in df.collect()}

    assert as_set(rolled) == as_set(backfill)
    stepped = as_set(web.hosts_cumulated_step(spark, small))
    last = backfill.agg(F.max("date")).first()[0]
    assert stepped == as_set(backfill.filter(F.col("date") == last))
    # A rerun replaces the same rows.
    assert as_set(web.hosts_cumulated_step(spark, small)) == stepped


def test_resolver_answers_each_new_ip_once(spark, data):
    new_ips = {r.ip for r in traffic.ips_to_resolve(spark, data).collect()}
    lookup = traffic.ip_geolocation_resolve(spark, data)
    ips = [r.ip for r in lookup.collect()]
    assert len(ips) == len(set(ips))
    known = {r.ip for r in load(spark, data, "ip_locations").collect()}
    assert set(ips) == known | new_ips
    answers = lookup.filter(F.col("ip").isin(list(new_ips))).collect() if new_ips else []
    assert all(a.country_code == "-" for a in answers)


def test_steps_rerun_change_nothing(spark):
    from tidemark.plans import actors, devices

    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for job in (actors.actors_cumulative_step, web.host_activity_reduced_step,
                devices.user_devices_cumulated_step):
        first = sorted(map(repr, job(spark, small).collect()))
        again = sorted(map(repr, job(spark, small).collect()))
        assert first == again and first


def test_reduced_step_on_last_day_equals_backfill(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    backfill = {(r.host, r.month): (r.hit_array, r.unique_visitors)
                for r in web.host_activity_reduced_backfill(spark, small).collect()}
    step = web.host_activity_reduced_step(spark, small).collect()
    month = step[0].month
    assert {(r.host, r.month): (r.hit_array, r.unique_visitors) for r in step} == \
        {k: v for k, v in backfill.items() if k[1] == month}
