"""Basketball jobs: the box-score fact table, player and team reports.

Inputs are one row per game (``games``) and one box-score line per player
and game (``game_details``).  Both arrive with repeated rows; lines are made
unique on (game_id, team_id, player_id) and games on game_id before use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import contains_marker, is_played, parse_minutes
from tidemark.operators.patterns import (best_rolling_sum, longest_streak, state_label,
                                         top_with_ties)
from tidemark.operators.scd import scd2_backfill
from tidemark.operators.validation import check_constraints, repeated_keys, require, row_violations, union_all, violations
from tidemark.plans.common import load, materialize, quarantine
from tidemark.session import database_name, work_path
from tidemark.sources.catalog import create_database, create_table, write_table

LINE_KEY = ["game_id", "team_id", "player_id"]
COUNT_COLUMNS = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast",
                 "stl", "blk", "tov", "pf", "pts", "plus_minus"]


def unique_games(games: DataFrame) -> DataFrame:
    """One row per game_id (repeated games are identical rows)."""
    return games.dropDuplicates(["game_id"])


def unique_lines(details: DataFrame) -> DataFrame:
    """One box-score line per (game_id, team_id, player_id), NULL matching NULL."""
    return details.dropDuplicates(LINE_KEY)


def lines_of_known_games(spark: SparkSession, data_dir: str, *line_cols: str) -> DataFrame:
    """Unique lines joined to their unique game; lines of unknown games drop out.

    Only the needed columns are read.  Games grow with the data and take many
    times their file's size in memory, so they are merged with the lines and
    never broadcast.  Lines are dealt out by game once, for both steps.
    """
    games = unique_games(load(spark, data_dir, "games").select(
        "game_id", "game_date_est", "season", "home_team_id", "visitor_team_id", "home_team_wins"))
    lines = load(spark, data_dir, "game_details")
    if line_cols:
        lines = lines.select(*dict.fromkeys([*LINE_KEY, *line_cols]))
    return unique_lines(lines.repartition("game_id")).join(games.hint("merge"), "game_id", "inner")


def player_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and game: points (NULL as 0) and whether the player's team won.

    ``won`` is NULL when the game has no result (postponed).
    """
    lines = lines_of_known_games(spark, data_dir, "player_name", "pts")
    hw = F.col("home_team_wins")
    won = (F.when(hw.isNull(), F.lit(None).cast("boolean"))
            .when(F.col("team_id") == F.col("home_team_id"), hw == 1)
            .when(F.col("team_id") == F.col("visitor_team_id"), hw == 0)
            .otherwise(F.lit(False)))
    return lines.select("game_id", "game_date_est", "season", "team_id", "player_id",
                        "player_name", F.coalesce(F.col("pts"), F.lit(0)).alias("points"),
                        won.alias("won"))


def team_game_rows(games: DataFrame) -> DataFrame:
    """Two rows per unique game, one per side, in a single scan.

    Columns: team_id, is_home, game_id, game_date_est, season, won (NULL when
    the game has no result), points_for, points_against.
    """
    hw = F.col("home_team_wins")
    home = F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("is_home"),
                    (hw == 1).alias("won"), F.col("pts_home").alias("points_for"),
                    F.col("pts_away").alias("points_against"))
    away = F.struct(F.col("visitor_team_id").alias("team_id"), F.lit(False).alias("is_home"),
                    (hw == 0).alias("won"), F.col("pts_away").alias("points_for"),
                    F.col("pts_home").alias("points_against"))
    return (unique_games(games)
            .select("game_id", "game_date_est", "season", F.inline(F.array(home, away))))


# Fact table ------------------------------------------------------------------------------

def game_fact(lines_games: DataFrame) -> DataFrame:
    """The box-score fact: game date, season, home flag, sit-out flags, minutes, counts."""
    c = F.col
    dims = [c("game_date_est").alias("dim_game_date"), c("season").alias("dim_season"),
            c("team_id").alias("dim_team_id"), c("player_id").alias("dim_player_id"),
            c("player_name").alias("dim_player_name"),
            c("start_position").alias("dim_start_position"),
            (c("team_id") == c("home_team_id")).alias("dim_is_playing_at_home"),
            contains_marker(c("comment"), "DNP").alias("dim_did_not_play"),
            contains_marker(c("comment"), "DND").alias("dim_did_not_dress"),
            contains_marker(c("comment"), "NWT").alias("dim_not_with_team"),
            parse_minutes(c("min")).alias("m_minutes")]
    names = {"tov": "m_turnovers"}
    measures = [c(m).alias(names.get(m, f"m_{m}")) for m in COUNT_COLUMNS]
    return lines_games.select(*dims, *measures)


FACT_KEY = ["dim_game_date", "dim_team_id", "dim_player_id"]


def fct_game_details_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated box-score fact into its catalog table.

    The key is checked first, on its columns alone, so that a fact with a
    repeated key leaves the stored table as it was.
    """
    fact = game_fact(lines_of_known_games(spark, data_dir, "player_name", "start_position",
                                          "comment", "min", *COUNT_COLUMNS))
    require(check_constraints(fact.select(*FACT_KEY), keys=FACT_KEY), "fct_game_details")
    db = database_name(data_dir)
    create_database(spark, db, work_path(spark, data_dir, "catalog"))
    name = f"`{db}`.fct_game_details"
    location = work_path(spark, data_dir, "catalog", "fct_game_details")
    create_table(spark, name, fact.schema, location=location)
    write_table(fact, name, location=location)
    return spark.read.table(name)


LINE_RULE_COLUMNS = {"game_id": T.LongType(), "team_id": T.IntegerType(),
                     "player_id": T.LongType()}


def game_details_violations(details: DataFrame, games: DataFrame) -> DataFrame:
    """Lines breaking the fact table's rules; single-row rules report every copy."""
    c = F.col
    keyed = {k: c(k) for k in LINE_KEY}
    g = unique_games(games.select("game_id", "home_team_id", "visitor_team_id")).withColumn("_known", F.lit(True))
    mins = c("min")
    in_game = F.coalesce((c("team_id") == c("home_team_id")) | (c("team_id") == c("visitor_team_id")), F.lit(False))
    rules = {"unknown_game": c("_known").isNull(),
             "bad_minutes": ~mins.rlike(r"^\d+:\d+\z") & ~mins.rlike(r"^\d+\z"),
             "team_not_in_game": c("_known") & ~in_game,
             "rebounds": c("reb") != c("oreb") + c("dreb")}
    return union_all([
        violations("repeated_line", repeated_keys(details, LINE_KEY), LINE_RULE_COLUMNS, keyed, c("_rows")),
        row_violations(details.join(g, "game_id", "left"), rules, LINE_RULE_COLUMNS, keyed),
    ])


def game_details_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every box-score line breaking the fact table's rules, written to quarantine."""
    details = load(spark, data_dir, "game_details").select(*LINE_KEY, "min", "oreb", "dreb", "reb")
    return quarantine(spark, game_details_violations(details, load(spark, data_dir, "games")),
                      data_dir, "game_details")


# Player and team reports -------------------------------------------------------------------

def game_stats_grouping_sets(spark: SparkSession, data_dir: str, grain: str = "game") -> DataFrame:
    """Points and wins at (player, team), (player, season) and (team) level in one pass.

    The three levels are one Expand and one aggregation, not three scans.  The
    player's display name (from the latest line) is a partially aggregated
    per-player maximum, merged with the report rather than with every line.
    ``grain="row"`` counts won player lines rather than distinct won games.
    """
    stats = player_game_stats(spark, data_dir).where(F.col("player_id").isNotNull())
    names = stats.groupBy("player_id").agg(
        F.max_by("player_name", F.struct("game_date_est", "game_id")).alias("player_name"))
    grouped = stats.groupingSets([["player_id", "team_id"], ["player_id", "season"], ["team_id"]],
                                 "player_id", "team_id", "season")
    report = grouped.agg(
        F.sum("points").cast("bigint").alias("total_points"),
        (F.countDistinct(F.when(F.col("won"), F.col("game_id"))) if grain != "row"
         else F.count(F.when(F.col("won"), 1))).alias("total_wins"),
        F.grouping("team_id").alias("_g_team"), F.grouping("season").alias("_g_season"),
        F.grouping("player_id").alias("_g_player"))
    level = (F.when((F.col("_g_player") == 0) & (F.col("_g_team") == 0), "player_team")
              .when(F.col("_g_player") == 0, "player_season").otherwise("team"))
    return report.join(names.hint("merge"), "player_id", "left").select(
        level.alias("level"), "player_id",
        F.when(F.col("_g_player") == 1, F.lit("(overall)")).otherwise(F.col("player_name"))
         .alias("player_name"),
        "team_id", "season", "total_points", "total_wins")


def most_points_player_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player and team pair(s) with the most points."""
    totals = (player_game_stats(spark, data_dir).groupBy("player_id", "team_id")
              .agg(F.sum("points").cast("bigint").alias("total_points")))
    return top_with_ties(totals, "total_points")


def most_points_player_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player and season pair(s) with the most points."""
    totals = (player_game_stats(spark, data_dir).groupBy("player_id", "season")
              .agg(F.sum("points").cast("bigint").alias("total_points")))
    return top_with_ties(totals, "total_points")


def most_wins_team(spark: SparkSession, data_dir: str, grain: str = "game") -> DataFrame:
    """The team(s) with the most won games, each game counted once.

    ``grain="row"`` counts won player lines instead, multiplying each win
    by the number of the team's players in that game.
    """
    if grain == "row":
        stats = player_game_stats(spark, data_dir)
        wins = stats.filter(F.col("won")).groupBy("team_id").agg(F.count(F.lit(1)).alias("total_wins"))
        return top_with_ties(wins, "total_wins")
    rows = team_game_rows(load(spark, data_dir, "games"))
    wins = (rows.filter(F.col("won")).groupBy("team_id")
            .agg(F.countDistinct("game_id").alias("total_wins")))
    return top_with_ties(wins, "total_wins")


def team_best_90_game_stretch(spark: SparkSession, data_dir: str, n: int = 90) -> DataFrame:
    """Per team, the most wins in any ``n`` consecutive games (shorter openings count)."""
    rows = team_game_rows(load(spark, data_dir, "games")).withColumn(
        "win", F.coalesce(F.col("won").cast("int"), F.lit(0)))
    return best_rolling_sum(rows, ["team_id"], ["game_date_est", "game_id"], "win", n,
                            "max_wins_90")


def team_home_away_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's wins and losses at home and away, games without a result left out."""
    rows = team_game_rows(load(spark, data_dir, "games")).filter(F.col("won").isNotNull())
    home, won = F.col("is_home"), F.col("won")

    def tally(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    return rows.groupBy("team_id").agg(
        tally(home & won).alias("home_wins"), tally(home & ~won).alias("home_losses"),
        tally(~home & won).alias("away_wins"), tally(~home & ~won).alias("away_losses"))


def player_relationship_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who played with and against whom: games in common and each one's points in them, one row per pair and relation.

    Pairs are made within a game, where its two rosters bound them, and dealt out by pair before they are added up,
    so a task holds only its own pairs.  Games need telling apart only where a player has several lines in one.
    """
    lines = unique_lines(load(spark, data_dir, "game_details").select(*LINE_KEY, "comment", "pts").repartition("game_id"))
    several = F.count(F.lit(1)).over(Window.partitionBy("game_id", "player_id")) > 1
    lines = lines.where(is_played(F.col("comment"))).select(*LINE_KEY, F.coalesce("pts", F.lit(0)).alias("pts"), several.alias("several"))
    side = lambda name: lines.select("game_id", *(F.col(c).alias(f"{c}_{name}") for c in ("team_id", "player_id", "pts", "several")))
    pairs = side("a").join(side("b").hint("merge"), "game_id").where("player_id_a < player_id_b").select(
        "player_id_a", "player_id_b", F.coalesce(F.col("team_id_a") == F.col("team_id_b"), F.lit(False)).alias("same_team"),
        F.when(F.col("several_a") | F.col("several_b"), F.col("game_id")).alias("game"), "pts_a", "pts_b")
    per_game = pairs.repartition("player_id_a", "player_id_b").groupBy("player_id_a", "player_id_b", "same_team", "game").agg(
        F.count(F.lit(1)).alias("links"), F.sum("pts_a").alias("pts_a"), F.sum("pts_b").alias("pts_b"))
    relation = F.when(F.col("same_team"), "shares_team").otherwise("plays_against")
    return per_game.groupBy("player_id_a", "player_id_b", relation.alias("relation")).agg(
        F.sum(F.when(F.col("game").isNull(), F.col("links")).otherwise(1)).alias("games"),
        F.sum("pts_a").alias("points_a"), F.sum("pts_b").alias("points_b"))


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season: games, wins, losses, points for and against, win rate."""
    rows = team_game_rows(load(spark, data_dir, "games")).filter(F.col("won").isNotNull())
    won = F.col("won")
    agg = rows.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(won, 1)).alias("wins"),
        F.count(F.when(~won, 1)).alias("losses"),
        F.sum("points_for").cast("bigint").alias("points_for"),
        F.sum("points_against").cast("bigint").alias("points_against"))
    return agg.withColumn("win_pct", F.col("wins") / F.col("games"))


def longest_scoring_streak(spark: SparkSession, data_dir: str, above: int = 10,
                           consecutive: bool = True) -> DataFrame:
    """Per player, the longest run of consecutive games scoring more than ``above``.

    Lines with NULL points are skipped: they neither extend nor end a run.
    ``consecutive=False`` gives the career count of such games instead.
    """
    lines = lines_of_known_games(spark, data_dir, "pts")
    pts = F.col("pts")
    cond = F.when(pts.isNull(), F.lit(None).cast("boolean")).otherwise(pts > above)
    return longest_streak(lines, ["player_id"], ["game_date_est", "game_id"], cond,
                          consecutive=consecutive)


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season with a played line: games, points, rebounds, assists, per-game points."""
    lines = (lines_of_known_games(spark, data_dir, "comment", "pts", "reb", "ast")
             .filter(is_played(F.col("comment"))))

    def total(col):
        return F.sum(F.coalesce(F.col(col), F.lit(0))).cast("bigint")

    agg = lines.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("games_played"), total("pts").alias("points"),
        total("reb").alias("rebounds"), total("ast").alias("assists"))
    return agg.withColumn("points_per_game", F.col("points") / F.col("games_played"))


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative players dimension plus the helper columns the reports reuse.

    Per (player, season) the played games and latest line are aggregated;
    per player, the active seasons become a small sorted array (seasons are a
    fixed span), and each player row fans out to one row per season from
    the first active season to the last season in games.  Activity, recency
    and the year-over-year state are array lookups: no self-join, no window.
    """
    lines = lines_of_known_games(spark, data_dir, "player_name", "comment")
    per_season = lines.groupBy("player_id", "season").agg(
        F.countDistinct(F.when(is_played(F.col("comment")), F.col("game_id"))).alias("_games"),
        F.max(F.struct("game_date_est", "game_id", "player_name")).alias("_latest"))
    active = F.col("_games") > 0
    per_player = per_season.groupBy("player_id").agg(
        F.max("_latest")["player_name"].alias("player_name"),
        F.min(F.when(active, F.col("season"))).alias("_first"),
        F.array_sort(F.collect_list(F.when(active, F.col("season")))).alias("_seasons"),
        F.map_from_entries(F.collect_list(F.when(active, F.struct("season", "_games"))))
         .alias("_played"))
    last_season = unique_games(load(spark, data_dir, "games").select("game_id", "season")) \
        .agg(F.max("season").alias("_end"))
    rows = (per_player.filter(F.col("_first").isNotNull())
            .crossJoin(F.broadcast(last_season))
            .withColumn("current_season", F.explode(F.sequence("_first", "_end"))))
    s = F.col("current_season")
    is_active = F.array_contains("_seasons", s)
    last_active = F.array_max(F.filter("_seasons", lambda x: x <= s))
    return rows.select(
        "player_id", "player_name", s.cast("int").alias("current_season"),
        is_active.alias("is_active"),
        (s - last_active).cast("int").alias("years_since_last_active"),
        F.coalesce(F.element_at("_played", s), F.lit(0)).cast("bigint").alias("games_played"),
        state_label(s == F.col("_first"), F.array_contains("_seasons", s - 1), is_active)
         .alias("state"))


def player_seasons_cumulated(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player and season from first activity on, written by season."""
    rows = player_seasons(spark, data_dir).drop("state")
    return materialize(spark, rows, data_dir, "players_cumulated", partition_by=["current_season"])


def player_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player-season labelled New, Retired, Continued Playing, Returned or Stayed Retired."""
    return player_seasons(spark, data_dir).select("player_id", "current_season", "is_active",
                                                  "state")


def players_activity_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of each player's activity across seasons."""
    rows = player_seasons(spark, data_dir).select("player_id", "is_active", "current_season")
    return scd2_backfill(rows, ["player_id"], ["is_active"], "current_season",
                         start="start_season", end="end_season", stamp="current_season")



def player_team_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of each player's team across the seasons the player has lines in.

    A player's team in a season is the team of their latest line that season
    (by game date, then game_id); consecutive seasons with the same team form
    one version, and a season without lines does not end a version.
    """
    lines = lines_of_known_games(spark, data_dir)
    per_season = lines.groupBy("player_id", "season").agg(
        F.max_by("team_id", F.struct("game_date_est", "game_id")).alias("team_id"))
    hist = scd2_backfill(per_season, ["player_id"], ["team_id"], "season",
                         start="start_season", end="end_season", stamp="current_season")
    return hist.select("player_id", "team_id", "start_season", "end_season")

# Reference SQL (DuckDB, over views named after the raw tables) -----------------------------

_UNIQUE = """
WITH g AS (SELECT DISTINCT ON (game_id) * FROM games),
d AS (SELECT DISTINCT ON (game_id, team_id, player_id) * FROM game_details)"""

_PLAYED = ("(d.comment IS NULL OR NOT (starts_with(d.comment, 'DNP') OR starts_with(d.comment, 'DND')"
           " OR starts_with(d.comment, 'NWT')))")

TEAM_SEASON_STANDINGS_SQL = """
WITH g AS (SELECT DISTINCT ON (game_id) * FROM games WHERE home_team_wins IS NOT NULL),
r AS (SELECT home_team_id AS team_id, season, home_team_wins = 1 AS won, pts_home AS pf, pts_away AS pa FROM g
      UNION ALL
      SELECT visitor_team_id, season, home_team_wins = 0, pts_away, pts_home FROM g)
SELECT team_id, season, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE NOT won) AS losses, sum(pf)::BIGINT AS points_for,
       sum(pa)::BIGINT AS points_against,
       (count(*) FILTER (WHERE won))::DOUBLE / count(*) AS win_pct
FROM r GROUP BY team_id, season
"""

TEAM_HOME_AWAY_RECORD_SQL = """
WITH g AS (SELECT DISTINCT ON (game_id) * FROM games WHERE home_team_wins IS NOT NULL),
r AS (SELECT home_team_id AS team_id, TRUE AS is_home, home_team_wins = 1 AS won FROM g
      UNION ALL SELECT visitor_team_id, FALSE, home_team_wins = 0 FROM g)
SELECT team_id,
       count(*) FILTER (WHERE is_home AND won) AS home_wins,
       count(*) FILTER (WHERE is_home AND NOT won) AS home_losses,
       count(*) FILTER (WHERE NOT is_home AND won) AS away_wins,
       count(*) FILTER (WHERE NOT is_home AND NOT won) AS away_losses
FROM r GROUP BY team_id
"""

MOST_WINS_TEAM_SQL = """
WITH g AS (SELECT DISTINCT ON (game_id) * FROM games),
w AS (SELECT CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END AS team_id, game_id
      FROM g WHERE home_team_wins IN (0, 1)),
t AS (SELECT team_id, count(DISTINCT game_id) AS total_wins FROM w GROUP BY team_id)
SELECT * FROM t WHERE total_wins = (SELECT max(total_wins) FROM t)
"""

TEAM_BEST_90_GAME_STRETCH_SQL = """
WITH g AS (SELECT DISTINCT ON (game_id) * FROM games),
r AS (SELECT home_team_id AS team_id, game_date_est, game_id, coalesce(home_team_wins, 0) AS win FROM g
      UNION ALL
      SELECT visitor_team_id, game_date_est, game_id, coalesce(1 - home_team_wins, 0) FROM g),
s AS (SELECT team_id, sum(win) OVER (PARTITION BY team_id ORDER BY game_date_est, game_id
                                     ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS w FROM r)
SELECT team_id, max(w)::BIGINT AS max_wins_90 FROM s GROUP BY team_id
"""

PLAYER_SEASON_TOTALS_SQL = _UNIQUE + f""",
p AS (SELECT d.*, g.season FROM d JOIN g USING (game_id) WHERE {_PLAYED})
SELECT player_id, season, count(*) AS games_played, sum(coalesce(pts, 0))::BIGINT AS points,
       sum(coalesce(reb, 0))::BIGINT AS rebounds, sum(coalesce(ast, 0))::BIGINT AS assists,
       sum(coalesce(pts, 0))::DOUBLE / count(*) AS points_per_game
FROM p GROUP BY player_id, season
"""

LONGEST_SCORING_STREAK_SQL = _UNIQUE + """,
l AS (SELECT d.player_id, g.game_date_est, d.game_id, d.pts FROM d JOIN g USING (game_id)),
f AS (SELECT player_id, pts,
             sum(CASE WHEN pts <= 10 THEN 1 ELSE 0 END) OVER (
                 PARTITION BY player_id ORDER BY game_date_est, game_id ROWS UNBOUNDED PRECEDING) AS run
      FROM l),
r AS (SELECT player_id, run, count(*) FILTER (WHERE pts > 10) AS len FROM f GROUP BY player_id, run)
SELECT player_id, max(len)::BIGINT AS longest_streak FROM r GROUP BY player_id
"""

MOST_POINTS_PLAYER_TEAM_SQL = _UNIQUE + """,
s AS (SELECT d.player_id, d.team_id, sum(coalesce(d.pts, 0))::BIGINT AS total_points
      FROM d JOIN g USING (game_id) GROUP BY d.player_id, d.team_id)
SELECT * FROM s WHERE total_points = (SELECT max(total_points) FROM s)
"""

MOST_POINTS_PLAYER_SEASON_SQL = _UNIQUE + """,
s AS (SELECT d.player_id, g.season, sum(coalesce(d.pts, 0))::BIGINT AS total_points
      FROM d JOIN g USING (game_id) GROUP BY d.player_id, g.season)
SELECT * FROM s WHERE total_points = (SELECT max(total_points) FROM s)
"""

GAME_STATS_GROUPING_SETS_SQL = _UNIQUE + """,
s AS (SELECT d.player_id, d.team_id, g.season, d.game_id, coalesce(d.pts, 0) AS points,
             CASE WHEN g.home_team_wins IS NULL THEN NULL
                  WHEN d.team_id = g.home_team_id THEN g.home_team_wins = 1
                  WHEN d.team_id = g.visitor_team_id THEN g.home_team_wins = 0
                  ELSE FALSE END AS won,
             first_value(d.player_name) OVER (PARTITION BY d.player_id
                                              ORDER BY g.game_date_est DESC, d.game_id DESC) AS player_name
      FROM d JOIN g USING (game_id))
SELECT CASE WHEN grouping(player_id) = 0 AND grouping(team_id) = 0 THEN 'player_team'
            WHEN grouping(player_id) = 0 THEN 'player_season' ELSE 'team' END AS level,
       player_id,
       CASE WHEN grouping(player_id) = 1 THEN '(overall)' ELSE player_name END AS player_name,
       team_id, season, sum(points)::BIGINT AS total_points,
       count(DISTINCT CASE WHEN won THEN game_id END) AS total_wins
FROM s
GROUP BY GROUPING SETS ((player_id, player_name, team_id), (player_id, player_name, season), (team_id))
"""

GAME_DETAILS_VALIDATION_SQL = """
WITH g AS (SELECT DISTINCT ON (game_id) game_id, home_team_id, visitor_team_id FROM games)
SELECT 'repeated_line' AS rule, game_id, team_id, player_id, count(*) AS rows
FROM game_details GROUP BY game_id, team_id, player_id HAVING count(*) > 1
UNION ALL
SELECT 'unknown_game', game_id, team_id, player_id, 1 FROM game_details d
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.game_id = d.game_id)
UNION ALL
SELECT 'bad_minutes', game_id, team_id, player_id, 1 FROM game_details
WHERE min IS NOT NULL AND NOT regexp_full_match(min, '[0-9]+:[0-9]+') AND NOT regexp_full_match(min, '[0-9]+')
UNION ALL
SELECT 'team_not_in_game', d.game_id, d.team_id, d.player_id, 1 FROM game_details d JOIN g USING (game_id)
WHERE NOT coalesce(d.team_id = g.home_team_id OR d.team_id = g.visitor_team_id, FALSE)
UNION ALL
SELECT 'rebounds', game_id, team_id, player_id, 1 FROM game_details WHERE reb <> oreb + dreb
"""

FCT_GAME_DETAILS_LOAD_SQL = _UNIQUE + """
SELECT g.game_date_est AS dim_game_date, g.season AS dim_season, d.team_id AS dim_team_id,
       d.player_id AS dim_player_id, d.player_name AS dim_player_name,
       d.start_position AS dim_start_position, d.team_id = g.home_team_id AS dim_is_playing_at_home,
       coalesce(contains(d.comment, 'DNP'), FALSE) AS dim_did_not_play,
       coalesce(contains(d.comment, 'DND'), FALSE) AS dim_did_not_dress,
       coalesce(contains(d.comment, 'NWT'), FALSE) AS dim_not_with_team,
       CASE WHEN regexp_full_match(d.min, '[0-9]+:[0-9]+')
              THEN round(CAST(split_part(d.min, ':', 1) AS DOUBLE)
                         + CAST(split_part(d.min, ':', 2) AS DOUBLE) / 60, 2)
            WHEN regexp_full_match(d.min, '[0-9]+') THEN CAST(d.min AS DOUBLE) END AS m_minutes,
       d.fgm AS m_fgm, d.fga AS m_fga, d.fg3m AS m_fg3m, d.fg3a AS m_fg3a, d.ftm AS m_ftm,
       d.fta AS m_fta, d.oreb AS m_oreb, d.dreb AS m_dreb, d.reb AS m_reb, d.ast AS m_ast,
       d.stl AS m_stl, d.blk AS m_blk, d.tov AS m_turnovers, d.pf AS m_pf, d.pts AS m_pts,
       d.plus_minus AS m_plus_minus
FROM d JOIN g USING (game_id)
"""

_PLAYER_SEASON_ROWS = _UNIQUE + f""",
l AS (SELECT d.player_id, d.player_name, d.game_id, g.game_date_est, g.season, {_PLAYED} AS played
      FROM d JOIN g USING (game_id)),
ps AS (SELECT player_id, season, count(DISTINCT CASE WHEN played THEN game_id END) AS games
       FROM l GROUP BY player_id, season),
pl AS (SELECT player_id, min(season) FILTER (WHERE games > 0) AS first_active FROM ps GROUP BY player_id),
nm AS (SELECT DISTINCT player_id,
              first_value(player_name) OVER (PARTITION BY player_id
                                             ORDER BY game_date_est DESC, game_id DESC) AS player_name
       FROM l),
grid AS (SELECT player_id,
                unnest(generate_series(first_active, (SELECT max(season) FROM g))) AS current_season
         FROM pl WHERE first_active IS NOT NULL),
rows AS (
  SELECT grid.player_id, nm.player_name, CAST(grid.current_season AS INT) AS current_season,
         coalesce(ps.games, 0) > 0 AS is_active,
         CAST(grid.current_season - (SELECT max(p2.season) FROM ps p2
                                     WHERE p2.player_id = grid.player_id AND p2.games > 0
                                       AND p2.season <= grid.current_season) AS INT)
           AS years_since_last_active,
         CAST(coalesce(ps.games, 0) AS BIGINT) AS games_played
  FROM grid JOIN nm USING (player_id)
  LEFT JOIN ps ON ps.player_id = grid.player_id AND ps.season = grid.current_season)"""

PLAYER_SEASONS_CUMULATED_SQL = _PLAYER_SEASON_ROWS + "\nSELECT * FROM rows\n"

PLAYER_STATE_CHANGES_SQL = _PLAYER_SEASON_ROWS + """
SELECT player_id, current_season, is_active,
       CASE WHEN lag(is_active) OVER w IS NULL THEN 'New'
            WHEN lag(is_active) OVER w AND NOT is_active THEN 'Retired'
            WHEN NOT lag(is_active) OVER w AND is_active THEN 'Returned from Retirement'
            WHEN lag(is_active) OVER w AND is_active THEN 'Continued Playing'
            WHEN NOT lag(is_active) OVER w AND NOT is_active THEN 'Stayed Retired'
            ELSE 'Unknown' END AS state
FROM rows WINDOW w AS (PARTITION BY player_id ORDER BY current_season)
"""

PLAYERS_ACTIVITY_SCD_SQL = _PLAYER_SEASON_ROWS + """,
f AS (SELECT *, CASE WHEN lag(is_active) OVER w IS NULL OR lag(is_active) OVER w <> is_active
                     THEN 1 ELSE 0 END AS chg
      FROM rows WINDOW w AS (PARTITION BY player_id ORDER BY current_season)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY player_id ORDER BY current_season) AS grp FROM f)
SELECT player_id, is_active, min(current_season) AS start_season, max(current_season) AS end_season,
       (SELECT max(season) FROM g) AS current_season
FROM r GROUP BY player_id, grp, is_active
"""

PLAYER_TEAM_CHANGES_SQL = _UNIQUE + """,
ps AS (SELECT d.player_id, g.season,
              first(d.team_id ORDER BY g.game_date_est DESC, d.game_id DESC) AS team_id
       FROM d JOIN g USING (game_id) GROUP BY d.player_id, g.season),
f AS (SELECT *, CASE WHEN lag(season) OVER w IS NULL OR lag(team_id) OVER w IS DISTINCT FROM team_id
                     THEN 1 ELSE 0 END AS chg
      FROM ps WINDOW w AS (PARTITION BY player_id ORDER BY season)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY player_id ORDER BY season) AS grp FROM f)
SELECT player_id, team_id, min(season) AS start_season, max(season) AS end_season
FROM r GROUP BY player_id, grp, team_id
"""


PLAYER_RELATIONSHIP_EDGES_SQL = """
WITH d AS (SELECT DISTINCT game_id, team_id, player_id, coalesce(pts, 0) AS pts FROM game_details
           WHERE comment IS NULL OR NOT (starts_with(comment, 'DNP') OR starts_with(comment, 'DND') OR starts_with(comment, 'NWT')))
SELECT a.player_id AS player_id_a, b.player_id AS player_id_b,
       CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END AS relation,
       count(DISTINCT game_id) AS games, sum(a.pts)::BIGINT AS points_a, sum(b.pts)::BIGINT AS points_b
FROM d a JOIN d b USING (game_id) WHERE a.player_id < b.player_id GROUP BY ALL
"""
