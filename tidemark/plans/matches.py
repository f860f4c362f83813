"""Online-game match jobs: typed bucketed ingest, the award-grain star join and rankings.

``matches``, ``match_details`` and ``medals_matches_players`` grow with the
data and are bucketed on ``match_id`` so joins between them read
co-partitioned files with no shuffle.  ``maps`` and ``medals`` are fixed
catalogues (tens to low hundreds of rows whatever the data size), which is
the size bound that makes broadcasting them safe.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.patterns import top_with_ties
from tidemark.operators.profile import column_profile
from tidemark.operators.validation import repeated_keys, row_violations, union_all, violations
from tidemark.plans.common import load, quarantine
from tidemark.session import database_name, work_path
from tidemark.sources.catalog import (create_database, create_table, read_parquet_or_none, rebalanced, write_bucketed,
                                      write_table)
from tidemark.sources.tables import SCHEMAS, files_version, read_csv

BUCKETS = 16
BUCKET_KEY = "match_id"
BUCKETED = ["matches", "match_details", "medals_matches_players"]
CATALOGUES = ["medals", "maps"]


def _renamed(name: str, df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("mapid", "map_id") if name == "matches" else df


def _table(data_dir: str, name: str) -> str:
    return f"`{database_name(data_dir)}`.{name}"


def match_tables_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the five raw match files into typed catalog tables.

    Each input is read with its declared schema and copied as read.  The
    three match-keyed tables are written in 16 buckets on match_id, sorted by
    it; the two catalogues unbucketed.  Every run replaces the tables.
    Returns the written matches table.
    """
    version = files_version(spark, data_dir, BUCKETED + CATALOGUES)
    load_tables(spark, data_dir, {name: load(spark, data_dir, name) for name in BUCKETED + CATALOGUES})
    # Written last: an ingest that stopped half-way, or whose inputs have changed since, counts as missing.
    spark.createDataFrame([(version,)], "version string").write.mode("overwrite").parquet(
        work_path(spark, data_dir, "catalog_version"))
    return spark.read.table(_table(data_dir, "matches")).select(
        "match_id", "map_id", "playlist_id", "game_variant_id", "completion_date")


def load_tables(spark: SparkSession, data_dir: str, inputs: dict[str, DataFrame]) -> None:
    """Replace the catalog tables of ``data_dir`` by ``inputs``, the match-keyed ones in buckets."""
    create_database(spark, database_name(data_dir), work_path(spark, data_dir, "catalog"))
    for name, df in inputs.items():
        df = _renamed(name, df)
        location = work_path(spark, data_dir, "catalog", name)
        bucketing = (BUCKETS, BUCKET_KEY) if name in BUCKETED else None
        create_table(spark, _table(data_dir, name), df.schema, location=location, buckets=bucketing)
        if bucketing:
            write_bucketed(df, _table(data_dir, name), BUCKET_KEY, location=location, n=BUCKETS)
        else:
            write_table(df, _table(data_dir, name), location=location)


def match_csv_ingest(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the five match files of ``csv_dir`` (``matches.csv`` and so on) into typed catalog tables; profile their columns."""
    load_tables(spark, csv_dir, {n: read_csv(spark, f"{csv_dir}/{n}.csv", SCHEMAS[n]) for n in BUCKETED + CATALOGUES})
    loaded = {n: spark.read.table(_table(csv_dir, n)) for n in BUCKETED + CATALOGUES}
    loaded["matches"] = loaded["matches"].select("match_id", "map_id", "playlist_id", "game_variant_id", "completion_date")
    return union_all([column_profile(df).select(F.lit(n).alias("table_name"), "*") for n, df in loaded.items()])


def _ensure_ingested(spark: SparkSession, data_dir: str) -> None:
    """Ingest the match tables unless they hold the current inputs."""
    done = read_parquet_or_none(spark, work_path(spark, data_dir, "catalog_version"))
    there = all(spark.catalog.tableExists(f"{database_name(data_dir)}.{n}") for n in BUCKETED + CATALOGUES)
    if not there or done is None or done.first()["version"] != files_version(spark, data_dir, BUCKETED + CATALOGUES):
        match_tables_ingest(spark, data_dir)


@contextmanager
def _co_partitioned_joins(spark: SparkSession):
    """Let a join on (match_id, more keys) reuse tables bucketed on match_id alone.

    Hash partitioning on match_id already puts equal (match_id, player) pairs
    together; Spark only insists on all join keys by default.  The setting is
    restored afterwards so the caller's session is unchanged.
    """
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def star_join(matches: DataFrame, details: DataFrame, awards: DataFrame, maps: DataFrame,
              medals: DataFrame) -> DataFrame:
    """Award-grain join of player results, awards, matches, maps and medals.

    Identical repeated rows count once.  Inner joins throughout, so players
    without awards, matches with a NULL or unknown map and awards of unknown
    medals drop out.  Maps and medals are fixed catalogues and broadcast.
    """
    if "map_id" not in matches.columns:
        matches = matches.withColumnRenamed("mapid", "map_id")
    m = matches.select("match_id", "map_id", "playlist_id", "completion_date").distinct()
    d = details.select("match_id", "player_gamertag", "player_total_kills",
                       "player_total_deaths", "did_win").distinct()
    a = awards.select("match_id", "player_gamertag", "medal_id", "count").distinct()
    mp = maps.select(F.col("mapid").alias("map_id")).distinct()
    md = medals.select("medal_id").distinct()
    joined = (d.join(m, "match_id")
               .join(a, ["match_id", "player_gamertag"])
               .join(F.broadcast(mp), "map_id")
               .join(F.broadcast(md), "medal_id"))
    return joined.select("match_id", "player_gamertag", "player_total_kills",
                         "player_total_deaths", "did_win", "playlist_id", "medal_id", "map_id",
                         "completion_date", "count")


def match_star_join_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the award-grain catalog table ``match_star`` from the bucketed tables, partitioned by map.

    The three match-keyed tables are read through their buckets, so the two
    joins on match_id need no exchange; files are written per map_id with
    rows sorted by playlist and medal to shrink them.
    """
    _ensure_ingested(spark, data_dir)
    t = {n: spark.read.table(_table(data_dir, n)) for n in BUCKETED + CATALOGUES}
    star = star_join(t["matches"], t["match_details"], t["medals_matches_players"], t["maps"],
                     t["medals"])
    with _co_partitioned_joins(spark):
        write_table(rebalanced(star, ["map_id"]).sortWithinPartitions("map_id", "playlist_id", "medal_id", "match_id"),
                    _table(data_dir, "match_star"), location=work_path(spark, data_dir, "match_star"), partition_by=["map_id"])
    return spark.read.table(_table(data_dir, "match_star")).select(*star.columns)


def medal_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each map and medal, how often the players who earned it won, and their average kills.

    Reads the star join from its catalog table, which is built first.
    """
    match_star_join_build(spark, data_dir)
    rates = spark.read.table(_table(data_dir, "match_star")).groupBy("map_id", "medal_id").agg(
        F.count(F.lit(1)).alias("player_matches"), F.sum("count").cast("bigint").alias("times_earned"),
        F.count(F.when(F.col("did_win"), 1)).alias("wins"), F.avg("player_total_kills").alias("avg_kills"))
    return rates.select("map_id", "medal_id", "player_matches", "times_earned", "wins",
                        (F.col("wins") / F.col("player_matches")).alias("win_rate"), "avg_kills")


def top_player_avg_kills(spark: SparkSession, data_dir: str, grain: str = "match") -> DataFrame:
    """The player(s) with the highest average kills per match.

    ``grain="row"`` averages over the award-grain rows of the star join
    instead, so each match weighs as many times as the player's awards in
    it (and players without awards drop out).
    """
    if grain == "row":
        star = star_join(*(load(spark, data_dir, n) for n in
                           ["matches", "match_details", "medals_matches_players", "maps", "medals"]))
        per_player = (star.filter(F.col("player_total_kills").isNotNull())
                      .groupBy("player_gamertag")
                      .agg(F.avg("player_total_kills").alias("avg_kills"),
                           F.countDistinct("match_id").alias("matches")))
        return top_with_ties(per_player, "avg_kills")
    d = (load(spark, data_dir, "match_details")
         .select("match_id", "player_gamertag", "player_total_kills")
         .dropDuplicates(["match_id", "player_gamertag"])
         .filter(F.col("player_total_kills").isNotNull()))
    per_player = d.groupBy("player_gamertag").agg(
        F.avg("player_total_kills").alias("avg_kills"), F.count(F.lit(1)).alias("matches"))
    return top_with_ties(per_player, "avg_kills")


def most_played_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The playlist(s) with the most matches."""
    m = load(spark, data_dir, "matches").filter(F.col("playlist_id").isNotNull())
    plays = m.groupBy("playlist_id").agg(F.countDistinct("match_id").alias("plays"))
    return top_with_ties(plays, "plays")


def most_played_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map(s) with the most matches; a map missing from the catalogue keeps a NULL name."""
    m = load(spark, data_dir, "matches").filter(F.col("mapid").isNotNull())
    plays = m.groupBy(F.col("mapid").alias("map_id")).agg(F.countDistinct("match_id").alias("plays"))
    names = load(spark, data_dir, "maps").select(F.col("mapid").alias("map_id"),
                                                 F.col("name").alias("map_name"))
    best = top_with_ties(plays, "plays")
    return best.join(F.broadcast(names), "map_id", "left").select("map_id", "map_name", "plays")


def _awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "medals_matches_players").distinct()


def _match_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return (load(spark, data_dir, "matches").select("match_id", "mapid").distinct()
            .filter(F.col("mapid").isNotNull()))


def top_map_for_killing_spree(spark: SparkSession, data_dir: str,
                              medal_name: str = "Killing Spree") -> DataFrame:
    """The map(s) on which the named medal was earned most often."""
    medal = (load(spark, data_dir, "medals").filter(F.col("name") == medal_name)
             .select("medal_id").distinct())
    earned = (_awards(spark, data_dir).join(F.broadcast(medal), "medal_id", "left_semi")
              .join(_match_maps(spark, data_dir), "match_id")
              .groupBy(F.col("mapid").alias("map_id"))
              .agg(F.sum("count").cast("bigint").alias("killing_spree_count")))
    return top_with_ties(earned, "killing_spree_count")


def player_kill_death_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career matches, wins, kills, deaths and kill-to-death ratio per player.

    Rows equal in (match_id, player) are copies, so one row per pair is kept
    and the counts below are exact distinct-match counts.  Busy players
    cannot skew the aggregation: it is partially aggregated before the
    shuffle.
    """
    d = (load(spark, data_dir, "match_details")
         .select("match_id", "player_gamertag", "player_total_kills", "player_total_deaths",
                 "did_win")
         .dropDuplicates(["match_id", "player_gamertag"]))
    agg = d.groupBy("player_gamertag").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("did_win"), 1)).alias("wins"),
        F.sum("player_total_kills").cast("bigint").alias("kills"),
        F.sum("player_total_deaths").cast("bigint").alias("deaths"))
    ratio = F.when(F.col("deaths") != 0, F.col("kills") / F.col("deaths"))
    return agg.withColumn("kd_ratio", ratio)


def map_medal_classification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals earned and players awarded per map and medal classification."""
    medals = load(spark, data_dir, "medals").select("medal_id", "classification").distinct()
    rows = (_awards(spark, data_dir).join(_match_maps(spark, data_dir), "match_id")
            .join(F.broadcast(medals), "medal_id"))
    return rows.groupBy(F.col("mapid").alias("map_id"), "classification").agg(
        F.sum("count").cast("bigint").alias("medals_earned"),
        F.countDistinct("match_id", "player_gamertag").alias("players"))


def medal_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every medal, the player(s) who earned it most often, ties included.

    Per-medal maxima are bounded by the medal catalogue, so they are
    broadcast back; a medal earned by millions of players never sorts in one
    task.
    """
    medals = load(spark, data_dir, "medals").select("medal_id", F.col("name").alias("medal_name"))
    earned = (_awards(spark, data_dir).join(F.broadcast(medals.select("medal_id").distinct()),
                                            "medal_id", "left_semi")
              .groupBy("medal_id", "player_gamertag")
              .agg(F.sum("count").cast("bigint").alias("earned")))
    best = earned.groupBy("medal_id").agg(F.max("earned").alias("_best"))
    top = (earned.join(F.broadcast(best), "medal_id")
           .filter(F.col("earned") == F.col("_best")).drop("_best"))
    return (top.join(F.broadcast(medals), "medal_id")
            .select("medal_id", "medal_name", "player_gamertag", "earned"))


RULE_COLUMNS = {"match_id": T.StringType(), "player_gamertag": T.StringType(),
                "medal_id": T.StringType()}


def match_violations(matches: DataFrame, details: DataFrame, awards: DataFrame,
                     maps: DataFrame, medals: DataFrame) -> DataFrame:
    """Key and reference violations across the match tables."""
    c = F.col
    rep_d = repeated_keys(details, ["match_id", "player_gamertag"])
    rep_a = repeated_keys(awards, ["match_id", "player_gamertag", "medal_id"])
    known_maps = maps.select("mapid", F.lit(True).alias("_known")).distinct()
    mapped = matches.select("match_id", "mapid").join(F.broadcast(known_maps), "mapid", "left")
    unknown_medal = awards.join(F.broadcast(medals.select("medal_id").distinct()), "medal_id",
                                "left_anti")
    unknown_match = details.join(matches.select("match_id").distinct(), "match_id", "left_anti")
    return union_all([
        violations("repeated_detail", rep_d, RULE_COLUMNS,
                   {"match_id": c("match_id"), "player_gamertag": c("player_gamertag")}, c("_rows")),
        violations("repeated_award", rep_a, RULE_COLUMNS,
                   {"match_id": c("match_id"), "player_gamertag": c("player_gamertag"),
                    "medal_id": c("medal_id")}, c("_rows")),
        row_violations(mapped, {"null_map": c("mapid").isNull(), "unknown_map": c("mapid").isNotNull() & c("_known").isNull()},
                       RULE_COLUMNS, {"match_id": c("match_id")}),
        violations("unknown_medal", unknown_medal, RULE_COLUMNS,
                   {"match_id": c("match_id"), "player_gamertag": c("player_gamertag"),
                    "medal_id": c("medal_id")}),
        violations("unknown_match", unknown_match, RULE_COLUMNS,
                   {"match_id": c("match_id"), "player_gamertag": c("player_gamertag")}),
    ])


def match_tables_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key and reference violation across the match tables, written to quarantine."""
    frames = {n: load(spark, data_dir, n) for n in BUCKETED + CATALOGUES}
    v = match_violations(frames["matches"], frames["match_details"],
                         frames["medals_matches_players"], frames["maps"], frames["medals"])
    return quarantine(spark, v, data_dir, "match_tables")


# Reference SQL (DuckDB, over views named after the raw tables) -----------------------------

MATCH_TABLES_INGEST_SQL = """
SELECT match_id, mapid AS map_id, playlist_id, game_variant_id,
       completion_date AT TIME ZONE 'UTC' AS completion_date
FROM matches
"""

MATCH_STAR_JOIN_BUILD_SQL = """
SELECT d.match_id, d.player_gamertag, d.player_total_kills, d.player_total_deaths, d.did_win,
       m.playlist_id, a.medal_id, m.mapid AS map_id, m.completion_date AT TIME ZONE 'UTC' AS completion_date,
       a.count
FROM (SELECT DISTINCT match_id, player_gamertag, player_total_kills, player_total_deaths, did_win
      FROM match_details) d
JOIN (SELECT DISTINCT match_id, mapid, playlist_id, completion_date FROM matches) m USING (match_id)
JOIN (SELECT DISTINCT * FROM medals_matches_players) a
  ON a.match_id = d.match_id AND a.player_gamertag = d.player_gamertag
JOIN (SELECT DISTINCT mapid FROM maps) mp ON mp.mapid = m.mapid
JOIN (SELECT DISTINCT medal_id FROM medals) md ON md.medal_id = a.medal_id
"""

TOP_PLAYER_AVG_KILLS_SQL = """
WITH d AS (SELECT DISTINCT match_id, player_gamertag, player_total_kills FROM match_details
           WHERE player_total_kills IS NOT NULL),
a AS (SELECT player_gamertag, avg(player_total_kills) AS avg_kills, count(*) AS matches
      FROM d GROUP BY player_gamertag)
SELECT * FROM a WHERE avg_kills = (SELECT max(avg_kills) FROM a)
"""

MOST_PLAYED_PLAYLIST_SQL = """
WITH p AS (SELECT playlist_id, count(DISTINCT match_id) AS plays FROM matches
           WHERE playlist_id IS NOT NULL GROUP BY playlist_id)
SELECT * FROM p WHERE plays = (SELECT max(plays) FROM p)
"""

MOST_PLAYED_MAP_SQL = """
WITH p AS (SELECT mapid AS map_id, count(DISTINCT match_id) AS plays FROM matches
           WHERE mapid IS NOT NULL GROUP BY mapid)
SELECT p.map_id, m.name AS map_name, p.plays
FROM p LEFT JOIN (SELECT DISTINCT mapid, name FROM maps) m ON m.mapid = p.map_id
WHERE p.plays = (SELECT max(plays) FROM p)
"""

TOP_MAP_FOR_KILLING_SPREE_SQL = """
WITH a AS (SELECT DISTINCT * FROM medals_matches_players),
k AS (SELECT DISTINCT medal_id FROM medals WHERE name = 'Killing Spree'),
m AS (SELECT DISTINCT match_id, mapid FROM matches WHERE mapid IS NOT NULL),
s AS (SELECT m.mapid AS map_id, sum(a.count)::BIGINT AS killing_spree_count
      FROM a JOIN k USING (medal_id) JOIN m USING (match_id) GROUP BY m.mapid)
SELECT * FROM s WHERE killing_spree_count = (SELECT max(killing_spree_count) FROM s)
"""

PLAYER_KILL_DEATH_RATIO_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_details)
SELECT player_gamertag, count(DISTINCT match_id) AS matches,
       count(DISTINCT match_id) FILTER (WHERE did_win) AS wins,
       sum(player_total_kills)::BIGINT AS kills, sum(player_total_deaths)::BIGINT AS deaths,
       CASE WHEN sum(player_total_deaths) <> 0
            THEN sum(player_total_kills)::DOUBLE / sum(player_total_deaths) END AS kd_ratio
FROM d GROUP BY player_gamertag
"""

MAP_MEDAL_CLASSIFICATION_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM medals_matches_players),
m AS (SELECT DISTINCT match_id, mapid FROM matches WHERE mapid IS NOT NULL),
md AS (SELECT DISTINCT medal_id, classification FROM medals)
SELECT m.mapid AS map_id, md.classification, sum(a.count)::BIGINT AS medals_earned,
       count(DISTINCT (a.match_id, a.player_gamertag)) AS players
FROM a JOIN m USING (match_id) JOIN md USING (medal_id) GROUP BY m.mapid, md.classification
"""

MEDAL_TOP_PLAYERS_SQL = """
WITH a AS (SELECT DISTINCT * FROM medals_matches_players),
md AS (SELECT DISTINCT medal_id, name FROM medals),
e AS (SELECT a.medal_id, md.name AS medal_name, a.player_gamertag, sum(a.count)::BIGINT AS earned
      FROM a JOIN md USING (medal_id) GROUP BY a.medal_id, md.name, a.player_gamertag)
SELECT * FROM e WHERE earned = (SELECT max(earned) FROM e e2 WHERE e2.medal_id = e.medal_id)
"""

MATCH_TABLES_VALIDATION_SQL = """
SELECT 'repeated_detail' AS rule, match_id, player_gamertag, NULL::VARCHAR AS medal_id, count(*) AS rows
FROM match_details GROUP BY match_id, player_gamertag HAVING count(*) > 1
UNION ALL
SELECT 'repeated_award', match_id, player_gamertag, medal_id, count(*)
FROM medals_matches_players GROUP BY match_id, player_gamertag, medal_id HAVING count(*) > 1
UNION ALL
SELECT 'null_map', match_id, NULL, NULL, 1 FROM matches WHERE mapid IS NULL
UNION ALL
SELECT 'unknown_map', match_id, NULL, NULL, 1 FROM matches
WHERE mapid IS NOT NULL AND mapid NOT IN (SELECT mapid FROM maps)
UNION ALL
SELECT 'unknown_medal', match_id, player_gamertag, medal_id, 1 FROM medals_matches_players
WHERE medal_id NOT IN (SELECT medal_id FROM medals)
UNION ALL
SELECT 'unknown_match', match_id, player_gamertag, NULL, 1 FROM match_details
WHERE match_id NOT IN (SELECT match_id FROM matches)
"""

MEDAL_WIN_RATES_SQL = f"""
SELECT map_id, medal_id, count(*) AS player_matches, sum(count)::BIGINT AS times_earned,
       count(*) FILTER (WHERE did_win) AS wins, (count(*) FILTER (WHERE did_win))::DOUBLE / count(*) AS win_rate,
       avg(player_total_kills) AS avg_kills
FROM ({MATCH_STAR_JOIN_BUILD_SQL}) GROUP BY map_id, medal_id
"""
