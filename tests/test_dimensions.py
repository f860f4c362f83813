"""Cumulative dimensions and type-2 histories on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import norm
from tidemark.functions.columns import classify
from tidemark.operators.scd import scd2_backfill, scd2_step
from tidemark.operators.validation import ConstraintViolation
from tidemark.plans import actors, basketball
from tidemark.plans.actors import actor_snapshots, actors_step
from tidemark.session import database_name
from tidemark.sources.tables import SCHEMAS

# Made-up film credits for the tests; includes a repeated identical row, an
# idle year, two films in one year and a NULL rating.
CREDITS = [
    ("a1", "Ann", "f1", "One", 2000, 10, 8.4),
    ("a1", "Ann", "f1", "One", 2000, 10, 8.4),
    ("a1", "Ann", "f3", "Three", 2000, 5, 6.5),
    ("a1", "Ann", "f2", "Two", 2002, 7, None),
    ("b1", "Bob", "f4", "Four", 2001, 3, 7.2),
    ("b0", "Bob", "f5", "Five", 2002, 3, 9.0),
]
CREDIT_SCHEMA = "actorid string, actor string, filmid string, film string, year int, votes int, rating double"


@pytest.fixture()
def credits(spark):
    return spark.createDataFrame(CREDITS, CREDIT_SCHEMA)


def test_classify_thresholds(spark):
    df = spark.createDataFrame([(8.4,), (8.0,), (7.0,), (6.0,), (None,)], "r double")
    got = [r[0] for r in df.select(classify(F.col("r"))).collect()]
    assert got == ["star", "good", "average", "bad", "bad"]


def test_backfill_snapshots(spark, credits):
    rows = {(r.actor, r.current_year): r for r in actor_snapshots(credits).collect()}
    assert sorted(rows) == [("Ann", 2000), ("Ann", 2001), ("Ann", 2002), ("Bob", 2001), ("Bob", 2002)]
    ann00 = rows[("Ann", 2000)]
    # Films ordered by (year, filmid); the identical repeated credit counts once.
    assert [f.filmid for f in ann00.films] == ["f1", "f3"]
    assert ann00.quality_class == "average" and ann00.is_active
    ann01 = rows[("Ann", 2001)]
    assert [f.filmid for f in ann01.films] == ["f1", "f3"]
    assert ann01.quality_class == "average" and not ann01.is_active
    assert ann01.years_since_last_film == 1
    # A NULL rating on the last film classes as bad.
    assert rows[("Ann", 2002)].quality_class == "bad"
    # The greatest actorid seen with the name is kept.
    assert rows[("Bob", 2001)].actorid == "b1"


def test_steps_equal_backfill(spark, credits):
    backfill = actor_snapshots(credits).drop("years_since_last_film")
    prev = None
    for year in (2000, 2001, 2002):
        prev = actors_step(prev, credits, year)
        want = backfill.filter(F.col("current_year") == year)
        assert Counter(map(norm, prev.collect())) == Counter(map(norm, want.collect()))


def test_one_version_per_changed_year(spark):
    # A change of class or of activity starts a version; an unchanged later snapshot extends one.
    snaps = spark.createDataFrame([
        ("Mira", "star", 1988, True), ("Mira", "star", 1989, True), ("Mira", "average", 1990, True),
        ("Otto", "bad", 1991, True), ("Otto", "bad", 1992, False), ("Otto", "bad", 1993, False), ("Otto", "bad", 1996, False)],
        "actor string, quality_class string, current_year int, is_active boolean")
    hist = scd2_backfill(snaps, ["actor"], ["quality_class", "is_active"], "current_year", as_of=1999)
    got = sorted((r.actor, r.start_year, r.end_year, r.current_year) for r in hist.collect())
    assert got == [("Mira", 1988, 1989, 1999), ("Mira", 1990, 1990, 1999), ("Otto", 1991, 1991, 1999),
                   ("Otto", 1992, 1996, 1999)]


@pytest.mark.parametrize("values, versions", [
    (["A", "A", "B", "A"], [(1, 2), (3, 3), (4, 4)]),
    (["A", None, "A"], [(1, 1), (2, 2), (3, 3)]),
    ([None, None, "A"], [(1, 2), (3, 3)]),
])
def test_history_runs_compare_null_safely(spark, values, versions):
    snaps = spark.createDataFrame([("k", v, i + 1) for i, v in enumerate(values)],
                                  "actor string, quality_class string, current_year int")
    hist = scd2_backfill(snaps, ["actor"], ["quality_class"], "current_year")
    assert sorted((r.start_year, r.end_year) for r in hist.collect()) == versions


@pytest.mark.parametrize("values", [["A", "A", "B", "A"], ["A", None, "A"], ["A", "B", "B", None, None]])
def test_history_steps_equal_backfill(spark, values):
    schema = "actor string, quality_class string, current_year int"
    rows = [("k", v, i + 1) for i, v in enumerate(values)] + [("j", "A", 3)]
    snaps = spark.createDataFrame(rows, schema)
    hist = spark.createDataFrame([], "actor string, quality_class string, start_year int, "
                                     "end_year int, current_year int")
    for year in range(1, len(values) + 1):
        snap = snaps.filter(F.col("current_year") == year)
        hist = spark.createDataFrame(scd2_step(hist, snap, ["actor"], ["quality_class"], year).collect(),
                                     hist.schema)
        want = scd2_backfill(snaps.filter(F.col("current_year") <= year), ["actor"],
                             ["quality_class"], "current_year", as_of=year)
        assert Counter(map(norm, hist.collect())) == Counter(map(norm, want.collect()))


def test_closed_version_equal_to_today_stays_closed(spark):
    hist = spark.createDataFrame([("k", "A", 1, 1, 2), ("k", "B", 2, 2, 2)],
                                 "actor string, quality_class string, start_year int, end_year int, "
                                 "current_year int")
    snap = spark.createDataFrame([("k", "A", 3)], "actor string, quality_class string, current_year int")
    got = sorted((r.quality_class, r.start_year, r.end_year)
                 for r in scd2_step(hist, snap, ["actor"], ["quality_class"], 3).collect())
    assert got == [("A", 1, 1), ("A", 3, 3), ("B", 2, 2)]


def test_the_step_knows_ids_of_later_years(spark, tmp_path):
    # Made-up credits: the name gets a greater id the year after the step's.
    rows = [("b0", "Bo", "f1", "F", 2000, 1, 7.5), ("b0", "Bo", "f2", "G", 2001, 1, 8.5), ("b1", "Bo", "f3", "H", 2002, 1, 5.0)]
    spark.createDataFrame(rows, SCHEMAS["actor_films"]).write.parquet(f"{tmp_path}/actor_films.parquet")
    step = actors.actors_cumulative_step(spark, str(tmp_path), 2001).collect()
    whole = actors.actors_cumulative_backfill(spark, str(tmp_path)).where("current_year = 2001").drop("years_since_last_film")
    assert step == whole.collect()
    assert [(r.actorid, len(r.films)) for r in step] == [("b1", 2)]


def test_a_repeated_fact_key_leaves_the_stored_table_alone(spark, tmp_path):
    # Made-up box scores: at first one game, then a second one of the same team on the same day.
    def store(name, rows):
        fields = SCHEMAS[name].fieldNames()
        spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], SCHEMAS[name]) \
            .write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    games = [dict(game_id=g, game_date_est=dt.date(2020, 1, 1), season=2019, home_team_id=1, visitor_team_id=2) for g in (1, 2)]
    lines = [dict(game_id=g, team_id=1, player_id=7, player_name="P", min="10:30") for g in (1, 2)]
    store("games", games[:1])
    store("game_details", lines)
    stored = basketball.fct_game_details_load(spark, str(tmp_path)).collect()
    assert [r.m_minutes for r in stored] == [10.5]
    store("games", games)
    with pytest.raises(ConstraintViolation):
        basketball.fct_game_details_load(spark, str(tmp_path))
    name = f"{database_name(str(tmp_path))}.fct_game_details"
    assert spark.read.table(name).collect() == stored
