"""Raw input tables, read with declared schemas.

Every raw table is read with the schema declared here rather than whatever a
file happens to carry, so a drifted file fails fast instead of silently
changing a column's type.  Parquet column pruning and filter pushdown still
apply: callers select and filter after reading and Catalyst pushes both into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.schema import flat_schema


def _schema(ddl: str) -> T.StructType:
    return flat_schema(ddl)


# Declared schemas of the raw tables, by table name.
SCHEMAS: dict[str, T.StructType] = {
    "web_events": _schema(
        "url STRING, referrer STRING, user_id BIGINT, device_id BIGINT, host STRING, "
        "event_time TIMESTAMP"),
    "devices": _schema(
        "device_id BIGINT, browser_type STRING, browser_version_major INT, "
        "device_type STRING, os_type STRING"),
    "traffic_messages": _schema(
        "kafka_partition INT, kafka_offset BIGINT, kafka_timestamp TIMESTAMP, "
        "message_key STRING, value STRING"),
    "ip_locations": _schema(
        "ip STRING, country_code STRING, region_name STRING, city_name STRING"),
    "actor_films": _schema(
        "actorid STRING, actor STRING, filmid STRING, film STRING, year INT, votes INT, "
        "rating DOUBLE"),
    "games": _schema(
        "game_id BIGINT, game_date_est DATE, season INT, home_team_id INT, "
        "visitor_team_id INT, game_status_text STRING, team_id_home INT, pts_home INT, "
        "team_id_away INT, pts_away INT, home_team_wins INT"),
    "game_details": _schema(
        "game_id BIGINT, team_id INT, team_abbreviation STRING, player_id BIGINT, "
        "player_name STRING, start_position STRING, comment STRING, min STRING, fgm INT, "
        "fga INT, fg3m INT, fg3a INT, ftm INT, fta INT, oreb INT, dreb INT, reb INT, ast INT, "
        "stl INT, blk INT, tov INT, pf INT, pts INT, plus_minus INT"),
    "matches": _schema(
        "match_id STRING, mapid STRING, is_team_game BOOLEAN, playlist_id STRING, "
        "game_variant_id STRING, is_match_over BOOLEAN, completion_date TIMESTAMP"),
    "match_details": _schema(
        "match_id STRING, player_gamertag STRING, player_total_kills INT, "
        "player_total_deaths INT, did_win BOOLEAN, team_id STRING"),
    "medals_matches_players": _schema(
        "match_id STRING, player_gamertag STRING, medal_id STRING, count INT"),
    "medals": _schema(
        "medal_id STRING, sprite_uri STRING, sprite_left INT, sprite_top INT, "
        "sprite_sheet_width INT, sprite_sheet_height INT, sprite_width INT, "
        "sprite_height INT, classification STRING, description STRING, name STRING, "
        "difficulty STRING"),
    "maps": _schema("mapid STRING, name STRING, description STRING"),
}


def source_path(base: str, name: str) -> str:
    """Location of raw table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(source_path(base, name))


def files_version(spark: SparkSession, base: str, names: list[str]) -> str:
    """A short text that changes when files of the raw tables are added, removed or rewritten."""
    versions = []
    for name in names:
        files = read_source(spark, base, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        row = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("hash")).first()
        versions.append(f"{name} {row['n']} {row['hash']}")
    return "; ".join(versions)


#: Text between quotes may hold quotes (doubled), line breaks and outer spaces.  An empty field is NULL,
#: quotes around nothing are empty text; NULL's own mark when reading is a character that no text holds.
CSV = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
       "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files by their header; a header that differs from ``schema`` or a malformed row is an error.

    Line breaks inside text keep a file from being split, so large tables should come as many files.
    """
    return (spark.read.options(**CSV).option("multiLine", "true").option("nullValue", "\x00").option("emptyValue", "")
            .option("enforceSchema", "false").option("mode", "FAILFAST").schema(schema).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files that ``read_csv`` reads back as equal rows."""
    (df.write.mode("overwrite").options(**CSV).option("nullValue", "").option("emptyValue", '""').csv(path))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table or temporary view by name."""
    return spark.read.table(name)
