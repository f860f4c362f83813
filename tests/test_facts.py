"""Fact-modelling operators: parsing, flags, date lists, masks, maps and monthly arrays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.bits import active_within, days_to_mask, mask_bits
from tidemark.functions.columns import contains_marker, is_played, parse_minutes, utc_day, week_start
from tidemark.operators.activity_map import COUNTS, map_backfill, map_step
from tidemark.operators.datelist import datelist_backfill, datelist_step
from tidemark.operators.reduced import monthly_arrays, reduced_step

D = dt.date


def test_parse_minutes(spark):
    df = spark.createDataFrame([("12:30",), ("12",), ("x",), (None,), ("10:05",), ("0:0:0",), ("",)],
                               "m string")
    got = [r[0] for r in df.select(parse_minutes(F.col("m"))).collect()]
    assert got == [12.5, 12.0, None, None, 10.08, None, None]


def test_markers_and_played(spark):
    df = spark.createDataFrame([("DNP - Coach's Decision",), ("dnp",), (None,), ("NWT ",), ("x DND",)],
                               "c string")
    rows = df.select(contains_marker(F.col("c"), "DNP"), is_played(F.col("c"))).collect()
    assert [tuple(r) for r in rows] == [(True, False), (False, True), (False, True),
                                        (False, False), (False, True)]


def test_utc_day_and_week(spark):
    ts = dt.datetime(2023, 1, 1, 23, 59, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(utc_day("t").alias("d"), week_start(utc_day("t")).alias("w")).first()
    assert row.d == D(2023, 1, 1) and row.w == D(2022, 12, 26)


def test_mask_example(spark):
    # Active 0, 2 and 31 days before the as-of day: bits 31, 29 and 0.
    df = spark.createDataFrame([([D(2023, 1, 31), D(2023, 1, 29), D(2022, 12, 31), D(2022, 12, 30)],)],
                               "days array<date>")
    row = df.select(days_to_mask(F.col("days"), F.lit(D(2023, 1, 31))).alias("m")).first()
    assert row.m == 2684354561
    bits = df.select(mask_bits(days_to_mask(F.col("days"), F.lit(D(2023, 1, 31))))).first()[0]
    assert bits == "10100000000000000000000000000001"
    flags = spark.createDataFrame([(2684354561,), (1,), (0,)], "m bigint").select(
        active_within(F.col("m"), 1), active_within(F.col("m"), 7), active_within(F.col("m"), 28)).collect()
    assert [tuple(r) for r in flags] == [(True, True, True), (False, False, False), (False, False, False)]


def test_datelist_backfill_and_step(spark):
    # Keys with NULL parts match each other; a repeated activity row changes nothing.
    active = spark.createDataFrame([(None, 1, D(2023, 1, 1)), (None, 1, D(2023, 1, 1)),
                                    (None, 1, D(2023, 1, 3)), (2, None, D(2023, 1, 2))],
                                   "user_id bigint, device_id bigint, day date")
    keys = ["user_id", "device_id"]
    full = datelist_backfill(active, keys, F.lit(D(2023, 1, 3)))
    got = {(r.user_id, r.device_id, r.date): r.device_activity_datelist for r in full.collect()}
    assert got[(None, 1, D(2023, 1, 2))] == [D(2023, 1, 1)]
    assert got[(None, 1, D(2023, 1, 3))] == [D(2023, 1, 1), D(2023, 1, 3)]
    assert (2, None, D(2023, 1, 1)) not in got
    prev = full.filter(F.col("date") == D(2023, 1, 2)).drop("date")
    step = datelist_step(prev, active.filter(F.col("day") == D(2023, 1, 3)), keys, D(2023, 1, 3))
    stepped = {(r.user_id, r.device_id): r.device_activity_datelist for r in step.collect()}
    assert stepped == {(None, 1): [D(2023, 1, 1), D(2023, 1, 3)], (2, None): [D(2023, 1, 2)]}


def test_map_step_adds_the_day(spark):
    prev = spark.createDataFrame([("shop.tern.example", {"2022-11-28": 14, "2022-11-30": 3})],
                                 "host string, host_activity_datelist map<string,bigint>")
    today = spark.createDataFrame([("shop.tern.example", 27)], "host string, hits bigint")
    row = map_step(prev, today, ["host"], D(2022, 12, 1)).first()
    assert row.host_activity_datelist == {"2022-11-28": 14, "2022-11-30": 3, "2022-12-01": 27}
    assert row.date == D(2022, 12, 1)


def test_map_step_idle_new_and_rerun(spark):
    prev = spark.createDataFrame([("idle.io", {"2023-01-01": 4}), ("busy.io", {"2023-01-02": 9})],
                                 "host string, host_activity_datelist map<string,bigint>")
    today = spark.createDataFrame([("busy.io", 2), ("new.io", 5)], "host string, hits bigint")
    once = map_step(prev, today, ["host"], D(2023, 1, 2))
    got = {r.host: r.host_activity_datelist for r in once.collect()}
    assert got == {"idle.io": {"2023-01-01": 4}, "busy.io": {"2023-01-02": 2}, "new.io": {"2023-01-02": 5}}
    assert once.schema["host_activity_datelist"].dataType == COUNTS


def test_map_backfill_extends_daily(spark):
    daily = spark.createDataFrame([("h", D(2023, 1, 1), 3), ("h", D(2023, 1, 3), 1)],
                                  "host string, day date, hits bigint")
    rows = sorted(map_backfill(daily, ["host"], F.lit(D(2023, 1, 4))).collect(), key=lambda r: r.date)
    assert [len(r.host_activity_datelist) for r in rows] == [1, 1, 2, 2]


def test_reduced_step_pads_late_first_hit(spark):
    today = spark.createDataFrame([("h", 5, 2)], "host string, hit_array bigint, unique_visitors bigint")
    row = reduced_step(None, today, ["host"], ["hit_array", "unique_visitors"], D(2023, 1, 3)).first()
    assert row.hit_array == [0, 0, 5] and row.unique_visitors == [0, 0, 2]
    assert row.month == D(2023, 1, 1)


def test_reduced_step_rerun_replaces_slot(spark):
    prev = spark.createDataFrame([("h", [1, 2, 3])], "host string, hit_array array<bigint>")
    today = spark.createDataFrame([("h", 7)], "host string, hit_array bigint")
    row = reduced_step(prev, today, ["host"], ["hit_array"], D(2023, 1, 3)).first()
    assert row.hit_array == [1, 2, 7]


def test_monthly_arrays(spark):
    daily = spark.createDataFrame([("h", D(2023, 1, 2), 4), ("h", D(2023, 1, 4), 1)],
                                  "host string, day date, hits bigint")
    row = monthly_arrays(daily, ["host"], {"hit_array": "hits"}, F.lit(5)).first()
    assert row.hit_array == [0, 4, 0, 1, 0]


def test_shifted_mask_option(spark):
    from tidemark.functions.bits import shifted_mask

    got = spark.createDataFrame([(2684354561,)], "m bigint").select(shifted_mask(F.col("m"))).first()[0]
    assert got == 1073741826


def test_command_line_lists_every_job(capsys):
    from tidemark.__main__ import JOBS, main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(JOBS) >= 67
