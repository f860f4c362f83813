"""Reports over box-score lines that must stay right and bounded as games grow."""

from __future__ import annotations

import datetime as dt

from tidemark.plans import basketball
from tidemark.sources.tables import SCHEMAS


def write(spark, folder, name: str, rows: list[dict]) -> None:
    """Made-up rows; columns that are not given are NULL."""
    schema = SCHEMAS[name]
    spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def line(game: int, team: int, player: int, pts: int | None, name: str = "") -> dict:
    return {"game_id": game, "team_id": team, "player_id": player, "pts": pts, "player_name": name or f"P{player}"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_points_and_wins_are_reported_without_broadcasting_games_or_lines(spark, tmp_path):
    game = lambda k, wins: {"game_id": k, "game_date_est": dt.date(2020, 1, k), "season": 2019, "home_team_id": 1, "visitor_team_id": 2,
                            "home_team_wins": wins}
    write(spark, tmp_path, "games", [game(1, 1), game(2, 0), game(2, 0)])
    write(spark, tmp_path, "game_details", [line(1, 1, 7, 10, "Old Name"), line(2, 1, 7, 5, "New Name"), line(2, 2, 8, None), line(2, 2, 8, None)])
    report = basketball.game_stats_grouping_sets(spark, str(tmp_path))
    assert sorted(map(tuple, report.collect()), key=repr) == sorted([
        ("player_team", 7, "New Name", 1, None, 15, 1), ("player_team", 8, "P8", 2, None, 0, 1),
        ("player_season", 7, "New Name", None, 2019, 15, 1), ("player_season", 8, "P8", None, 2019, 0, 1),
        ("team", None, "(overall)", 1, None, 15, 1), ("team", None, "(overall)", 2, None, 0, 1)], key=repr)
    assert "Broadcast" not in plan(report)


def test_pairs_of_players_count_each_game_once_and_are_added_up_by_pair(spark, tmp_path):
    # In game 3 both players have lines for both teams.
    write(spark, tmp_path, "game_details", [
        line(1, 1, 7, 10), line(1, 1, 8, 1), line(1, 2, 9, 4), line(2, 1, 7, 20), line(2, 1, 8, None), line(2, 1, 8, None),
        line(3, 1, 7, 1), line(3, 2, 7, 2), line(3, 1, 8, 3), line(3, 2, 8, 4)])
    edges = basketball.player_relationship_edges(spark, str(tmp_path))
    assert sorted(map(tuple, edges.collect())) == [
        (7, 8, "plays_against", 1, 3, 7), (7, 8, "shares_team", 3, 33, 8), (7, 9, "plays_against", 1, 10, 4), (8, 9, "plays_against", 1, 1, 4)]
    assert "hashpartitioning(player_id_a" in plan(edges) and "distinct" not in plan(edges) and "Broadcast" not in plan(edges)
