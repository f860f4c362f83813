"""Comparing Spark results with DuckDB reference SQL as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = ["web_events", "devices", "traffic_messages", "ip_locations", "actor_films", "games",
          "game_details", "matches", "match_details", "medals_matches_players", "medals", "maps"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, json_cols=False):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        # DuckDB returns structs as dicts in field order (Spark returns Rows);
        # maps of day keys are compared as their sorted entries.
        if v and all(isinstance(k, str) and len(k) == 10 and k[4] == "-" for k in v):
            return tuple(sorted((k, norm(x)) for k, x in v.items()))
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, parse_json=()):
    cols = df.columns
    out = []
    for r in df.collect():
        vals = []
        for c, v in zip(cols, r):
            if c in parse_json and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(norm(v))
        out.append(tuple(vals))
    return cols, out


def duck_rows(con, sql, parse_json=()):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        vals = []
        for c, v in zip(cols, r):
            if c in parse_json and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(norm(v))
        out.append(tuple(vals))
    return cols, out


def assert_same(df, con, sql, parse_json=()):
    s_cols, s_rows = spark_rows(df, parse_json)
    d_cols, d_rows = duck_rows(con, sql, parse_json)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s, d = Counter(s_rows), Counter(d_rows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {only_s}; "
                             f"only in DuckDB: {only_d}")
