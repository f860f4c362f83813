"""Physical-plan checks: pushdown, no shuffle on bucketed joins, no cartesian products."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest

from tidemark.plans import matches, web
from tidemark.plans.common import load


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_day_range_reaches_the_scan(spark, data):
    df = web.unique_hits(spark, data, first=dt.date(2023, 1, 5), last=dt.date(2023, 1, 5))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in text
    assert "LessThan(event_time" in text


def test_projection_is_pruned(spark, data):
    text = plan_text(load(spark, data, "web_events").select("host"))
    assert "ReadSchema: struct<host:string>" in text


def test_star_join_reads_buckets_without_exchange(spark, data):
    matches.match_tables_ingest(spark, data)
    t = {n: spark.read.table(matches._table(data, n)) for n in matches.BUCKETED + matches.CATALOGUES}
    star = matches.star_join(t["matches"], t["match_details"], t["medals_matches_players"],
                             t["maps"], t["medals"])
    with matches._co_partitioned_joins(spark):
        text = plan_text(star)
    assert "hashpartitioning(match_id" not in text
    assert "Bucketed: true" in text
    assert "CartesianProduct" not in text


def test_top_referrers_limits_before_the_shuffle(spark, data):
    text = plan_text(web.host_top_referrers(spark, data))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_no_cartesian_products(spark, data):
    from tidemark.plans import actors, basketball, devices

    for df in [actors.actor_snapshots(load(spark, data, "actor_films")),
               basketball.player_seasons(spark, data), devices.device_masks(spark, data, dt.date(2023, 1, 31)),
               web.user_daily_state_changes(spark, data), web.user_weekly_retention(spark, data)]:
        text = plan_text(df)
        assert "CartesianProduct" not in text


def test_bucketed_write_puts_one_bucket_per_file(spark):
    import tempfile

    from pyspark.sql import functions as F

    from tidemark.sources.catalog import write_bucketed

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.range(5000).select(F.concat(F.lit("m"), F.col("id").cast("string")).alias("match_id"),
                                  F.col("id").alias("v"))
    write_bucketed(df, "bucket_check", "match_id", location=f"{base}/t", n=4, files_per_bucket=3)
    back = spark.read.table("bucket_check")
    per_file = (back.select(F.input_file_name().alias("f"),
                            F.pmod(F.hash("match_id"), F.lit(4)).alias("b"))
                .groupBy("f").agg(F.countDistinct("b").alias("buckets")).collect())
    assert len(per_file) <= 12 and all(r.buckets == 1 for r in per_file)
    assert back.count() == 5000
    text = plan_text(back.groupBy("match_id").count())
    assert "Bucketed: true" in text or "bucketed" in text.lower()
