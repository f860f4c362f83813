"""CSV files read back as the rows they were written from, and column profiles of small tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tidemark.functions.schema import flat_schema
from tidemark.operators.profile import column_profile
from tidemark.sources.tables import read_csv, write_csv

TEXTS = [None, "", " ", '"', '""', "a,b", 'say "hi"', "\\", '\\"', "line\nbreak", "cr\rhere", "both\r\nhere", " out ", "\tx\t", "#no", "null",
         "NULL", "漢字", "é", "-", "'", "a\\,b", '"quoted"', "\n", "\\N", ",", "end\\"]


def test_odd_texts_read_back_equal(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    time = dt.datetime(2016, 1, 2, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)
    rows = [(t, k, TEXTS[-k], time if k % 3 else None, k % 2 == 0) for k, t in enumerate(TEXTS)] + [(None,) * 5, ("x",) + (None,) * 4] * 2
    df = spark.createDataFrame(rows, flat_schema("a STRING, n INT, b STRING, t TIMESTAMP, f BOOLEAN"))
    write_csv(df, f"{folder}/t")
    back = read_csv(spark, f"{folder}/t", df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_a_header_of_other_columns_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv(spark.createDataFrame([("x", 1)], "a string, n int"), f"{folder}/t")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, f"{folder}/t", flat_schema("b STRING, n INT")).collect()


def test_profile_of_columns(spark):
    df = spark.createDataFrame([("b", 10, None, True), ("Z", 9, None, False), ("é", None, None, True), ("b", 9, None, None)],
                               "s string, n int, t timestamp, f boolean")
    assert sorted(map(tuple, column_profile(df).collect())) == [
        ("f", 4, 1, 2, "false", "true"), ("n", 4, 1, 2, "9", "10"), ("s", 4, 0, 3, "Z", "é"), ("t", 4, 4, 0, None, None)]
    assert column_profile(df.limit(0)).where("rows = 0 and distinct_values = 0 and least is null").count() == 4
