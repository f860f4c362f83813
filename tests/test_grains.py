"""Row-grain options reproduce the counts of the original scripts on hand-built rows."""

from __future__ import annotations

import tempfile

from tidemark.plans import basketball, matches


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_wins_counted_per_game_or_per_player_row(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    import datetime as dt

    from tidemark.sources.tables import SCHEMAS

    # Made-up game: one home win with five home players.
    write(spark, folder, "games", [(1, dt.date(2020, 1, 1), 2020, 10, 20, "Final", 10, 100, 20, 90, 1)],
          SCHEMAS["games"])
    lines = [(1, 10, "AAA", p, f"P{p}", None, None, "30:00") + (1,) * 16 for p in range(5)]
    write(spark, folder, "game_details", lines, SCHEMAS["game_details"])
    assert [tuple(r) for r in basketball.most_wins_team(spark, folder).collect()] == [(10, 1)]
    assert [tuple(r) for r in basketball.most_wins_team(spark, folder, grain="row").collect()] == [(10, 5)]


def test_average_kills_per_match_or_per_award_row(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    import datetime as dt

    from tidemark.sources.tables import SCHEMAS

    # Made-up matches: 10 kills with three awards, 2 kills with one award.
    write(spark, folder, "matches", [("m1", "map", True, "pl", "gv", True, dt.datetime(2016, 1, 1)),
                                     ("m2", "map", True, "pl", "gv", True, dt.datetime(2016, 1, 2))],
          SCHEMAS["matches"])
    write(spark, folder, "match_details", [("m1", "p", 10, 1, True, "t"), ("m2", "p", 2, 1, False, "t")],
          SCHEMAS["match_details"])
    write(spark, folder, "medals_matches_players",
          [("m1", "p", "a", 1), ("m1", "p", "b", 1), ("m1", "p", "c", 1), ("m2", "p", "a", 1)],
          SCHEMAS["medals_matches_players"])
    write(spark, folder, "maps", [("map", "Map", None)], SCHEMAS["maps"])
    write(spark, folder, "medals", [(m, "", 0, 0, 0, 0, 0, 0, "c", "", m.upper(), None) for m in "abc"],
          SCHEMAS["medals"])
    assert matches.top_player_avg_kills(spark, folder).first().avg_kills == 6.0
    assert matches.top_player_avg_kills(spark, folder, grain="row").first().avg_kills == 8.0
