"""Jobs run again after their inputs changed return the new rows and no old ones."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tidemark.plans import actors, devices, matches, traffic, web

MATCH_TABLES = ["matches", "match_details", "medals_matches_players", "medals", "maps"]


def test_star_join_follows_its_inputs(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in MATCH_TABLES:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    before = matches.match_star_join_build(spark, folder).count()
    kept = spark.read.parquet(os.path.join(sf001, "matches.parquet")).where(F.crc32("match_id") % 4 == 0)
    kept.write.mode("overwrite").parquet(f"{folder}/matches.parquet")
    after = matches.match_star_join_build(spark, folder)
    assert 0 < after.count() < before
    assert after.join(kept, "match_id", "left_anti").count() == 0


def test_backfill_to_an_earlier_day_has_no_later_days(spark, sf001):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        web.hosts_cumulated_backfill(spark, sf001).count()
        last = web.hosts_cumulated_backfill(spark, sf001, end=dt.date(2023, 1, 10)).agg(F.max("date")).first()[0]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert last == dt.date(2023, 1, 10)


def test_yearly_roll_names_the_greatest_id_in_every_year(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("n1", "Ida Holm", "f1", "One", 2001, 10, 7.5), ("n2", "Ida Holm", "f2", "Two", 2002, 10, 8.5)],
                          "actorid string, actor string, filmid string, film string, year int, votes int, rating double"
                          ).write.parquet(f"{folder}/actor_films.parquet")
    rolled = {(r.current_year, r.actorid) for r in actors.actors_yearly_roll(spark, folder).collect()}
    backfill = {(r.current_year, r.actorid) for r in actors.actors_cumulative_backfill(spark, folder).collect()}
    assert rolled == {(y, a) for y, a in backfill if y <= 2002} == {(2001, "n2"), (2002, "n2")}


def test_rolls_take_in_events_that_arrive_later_for_a_finished_day(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    visits = [(7, 1, "a.example", 2, 9), (7, 1, "a.example", 3, 9), (8, 1, "b.example", 4, 9),
              (7, 1, "a.example", 2, 15), (9, 2, "c.example", 1, 8)]  # the last two arrive in a second load
    rows = [(u, d, None, host, f"/{hour}", dt.datetime(2023, 1, day, hour)) for u, d, host, day, hour in visits]
    columns = "user_id long, device_id long, referrer string, host string, url string, event_time timestamp"
    spark.createDataFrame([(1, "Lynx", "Linux", "PC"), (2, "Links", "Linux", "PC")],
                          "device_id long, browser_type string, os_type string, device_type string"
                          ).write.parquet(f"{folder}/devices.parquet")
    jobs = [(web.hosts_cumulated_daily_roll, web.hosts_cumulated_backfill),
            (devices.user_devices_daily_roll, devices.user_devices_cumulated_backfill)]
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, columns).write.mode("append").parquet(f"{folder}/web_events.parquet")
        for roll, backfill in jobs:
            rolled = sorted(map(str, roll(spark, folder).collect()))
            assert rolled == sorted(map(str, backfill(spark, folder).collect()))
    last = web.hosts_cumulated_daily_roll(spark, folder).where("host = 'a.example' and date = '2023-01-02'").first()
    assert last.host_activity_datelist == {"2023-01-02": 2}


def test_service_is_asked_once_for_an_ip_and_again_after_a_failure(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ips = ["192.0.2.1", "192.0.2.2", "192.0.2.3", "192.0.2.1"]  # made-up visitors
    spark.createDataFrame([(0, k, dt.datetime(2023, 1, 1), None, json.dumps({"ip": ip, "host": "a.example"}))
                           for k, ip in enumerate(ips)],
                          "kafka_partition int, kafka_offset long, kafka_timestamp timestamp, message_key string, value string"
                          ).write.parquet(f"{folder}/traffic_messages.parquet")
    spark.createDataFrame([("192.0.2.9", "SE", "Skane", "Lund")], traffic.LOCATION_SCHEMA).write.parquet(
        f"{folder}/ip_locations.parquet")
    calls = os.path.join(folder, "calls")

    def resolver(ip):
        with open(calls, "a+") as log:
            log.seek(0)
            asked = log.read().split()
            log.write(ip + "\n")
        if ip.endswith(".2"):
            return {"country_code": "-", "region_name": "", "city_name": ""}
        return {} if ip.endswith(".3") and ip not in asked else {"country_code": "NO", "region_name": "", "city_name": "Bergen"}

    def countries():
        return {r.ip: r.country_code for r in traffic.ip_geolocation_resolve(spark, folder, resolver).collect()}

    assert countries() == {"192.0.2.9": "SE", "192.0.2.1": "NO", "192.0.2.2": "-", "192.0.2.3": "-"}
    assert [r.ip for r in traffic.ips_to_resolve(spark, folder).collect()] == ["192.0.2.3"]
    assert countries()["192.0.2.3"] == countries()["192.0.2.3"] == "NO"
    with open(calls) as log:
        assert sorted(log.read().split()) == ["192.0.2.1", "192.0.2.2", "192.0.2.3", "192.0.2.3"]
    geodata = {r.ip: json.loads(r.geodata) for r in traffic.traffic_geo_enrichment_stream(spark, folder).collect()}
    assert geodata["192.0.2.1"] == {"country": "NO", "state": "", "city": "Bergen"} and geodata["192.0.2.2"] == {}
