"""Streaming pipelines: late events, restarts, replays, repairs and counts read while a stream runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import norm
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import pipelines
from tidemark.streaming.pipelines import (SessionSinks, enrichment_writer, processed_events, repair_locations,
                                          start_enrichment_pipeline, start_session_pipeline, start_topic_health, topic_health)
from tidemark.streaming.traffic import enrich_location, parse_traffic

T0 = dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc)


def at(hours=0, minutes=0):
    return T0 + dt.timedelta(hours=hours, minutes=minutes)


def write_events(spark, folder, name, times):
    rows = [("10.0.0.1", "h.io", t) for t in times]
    spark.createDataFrame(rows, "ip string, host string, event_timestamp timestamp") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def event_stream(spark, folder):
    return (spark.readStream.schema("ip string, host string, event_timestamp timestamp")
            .option("maxFilesPerTrigger", "1").parquet(f"{folder}/*"))


def found(sinks):
    return sorted((r.session_start.replace(tzinfo=None), r.event_count) for r in sinks.sessions().collect())


def naive(*rows):
    return [(t.replace(tzinfo=None), n) for t, n in rows]


def test_late_events_join_their_sessions_and_are_counted(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{base}/src"
    # One file per micro-batch, in this order.
    batches = [[at(0, 0), at(0, 5)], [at(1, 0)], [at(2, 0)], [at(0, 20), at(1, 58)], [at(9, 0)]]
    for i, times in enumerate(batches):
        write_events(spark, src, f"b{i}", times)
    sinks = SessionSinks(spark, f"{base}/sinks")
    report = start_session_pipeline(event_stream(spark, src), sinks, f"{base}/ckpt")
    assert found(sinks) == naive((at(0, 0), 2), (at(0, 20), 1), (at(1, 0), 1), (at(1, 58), 2), (at(9, 0), 1))
    assert report.late == 2


def test_a_second_run_goes_on_with_the_sessions_of_the_first(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, sinks = f"{base}/src", SessionSinks(spark, f"{base}/sinks")
    write_events(spark, src, "b0", [at(10, 0)])
    start_session_pipeline(event_stream(spark, src), sinks, f"{base}/ckpt")
    assert found(sinks) == naive((at(10, 0), 1))
    # the second event is before the first run's, the third within the gap after it
    write_events(spark, src, "b1", [at(9, 59), at(10, 2), at(10, 30)])
    start_session_pipeline(event_stream(spark, src), sinks, f"{base}/ckpt")
    assert found(sinks) == naive((at(9, 59), 3), (at(10, 30), 1))
    assert start_session_pipeline(event_stream(spark, src), sinks, f"{base}/ckpt").input_rows == 0
    assert [(m.host, m.sessions, float(m.avg_events_per_session)) for m in sinks.metrics().collect()] == [("h.io", 2, 2.0)]


def test_replayed_batch_changes_nothing(spark):
    sinks = SessionSinks(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    schema = "ip string, host string, event_timestamp timestamp"
    batches = [[("1.1.1.1", "a.io", at(0, 0)), (None, "a.io", at(0, 1))], [("1.1.1.1", "a.io", at(0, m)) for m in (5, 11)]]
    for k in (0, 1, 1, 0):
        sinks.write(spark.createDataFrame(batches[k], schema), k)
        sinks.metrics()
    assert found(sinks) == naive((at(0, 0), 2), (at(0, 11), 1))
    assert [(m.sessions, float(m.avg_events_per_session)) for m in sinks.metrics().collect()] == [(2, 1.5)]


def message(offset, arrival, value):
    return (0, offset, arrival, None, value)


def test_topic_health_can_be_read_while_it_runs_and_restarted(spark):
    """The messages are made up."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    timed = lambda minute: f'{{"ip": "1.1.1.1", "event_time": "2023-02-01T00:{minute:02d}:00.000Z"}}'
    files = [[message(0, at(0, 10), timed(10)), message(1, at(0, 59), "{"), message(2, at(0, 20), '{"ip": "x"}')],
             [message(3, at(1, 0), timed(58)), message(4, at(0, 1), timed(2))]]

    def add(k):
        spark.createDataFrame(files[k], SCHEMAS["traffic_messages"]).coalesce(1).write.parquet(f"{base}/src/{k}")

    def raw():
        return spark.readStream.schema(SCHEMAS["traffic_messages"]).parquet(f"{base}/src/*")

    def counts():
        return sorted((r.hour.replace(tzinfo=None), *list(r)[1:]) for r in topic_health(spark, f"{base}/out").collect())

    first_hour = at(0).replace(tzinfo=None), at(1).replace(tzinfo=None)
    add(0)
    query = start_topic_health(raw(), f"{base}/out")
    query.processAllAvailable()
    assert query.isActive and counts() == [(first_hour[0], 3, 1, 1, 0, 0.0)]
    query.stop()
    add(1)
    query = start_topic_health(raw(), f"{base}/out")
    query.processAllAvailable()
    query.stop()
    assert counts() == [(first_hour[0], 4, 1, 1, 0, 0.0), (first_hour[1], 1, 0, 0, 1, 120.0)]


def test_repair_fills_in_learned_locations_and_rewrites_only_their_batches(spark):
    """The addresses are made up."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    places = [("1.1.1.1", "NL", "Utrecht", None), ("2.2.2.2", "PT", "Porto", "Porto")]
    lookup = lambda n: spark.createDataFrame(places[:n], "ip string, country_code string, region_name string, city_name string")
    value = lambda ip: f'{{"ip": "{ip}"}}' if ip else "{}"
    write = enrichment_writer(lookup(1), root)
    for batch, ips in enumerate([["1.1.1.1", None], ["2.2.2.2", "1.1.1.1", "9.9.9.9"], ["2.2.2.2"]]):
        write(spark.createDataFrame([message(10 * batch + k, at(1), value(ip)) for k, ip in enumerate(ips)], SCHEMAS["traffic_messages"]), batch)
    untouched = sorted(os.listdir(f"{root}/processed_events/batch_id=0"))
    repaired = repair_locations(spark, root, lookup(2)).collect()
    assert sorted((r.kafka_offset, r.ip) for r in repaired) == [(10, "2.2.2.2"), (20, "2.2.2.2")]
    stored = {r.kafka_offset: r.geodata for r in processed_events(spark, root).collect()}
    assert len(stored) == 6 and stored[1] == stored[12] == "{}" and "Porto" in stored[10] and "Utrecht" in stored[11]
    assert sorted(os.listdir(f"{root}/processed_events/batch_id=0")) == untouched
    assert repair_locations(spark, root, lookup(2)).count() == 0


def test_enrichment_keeps_only_the_fields_in_use_of_a_batch(spark, monkeypatch):
    """The messages are made up; nearly all of their text is in a field that no table holds."""
    kept = []

    def write(df, path, batch_id):
        df.count()
        kept.append(sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()))

    monkeypatch.setattr(pipelines, "write_batch_partition", write)
    rows = [message(k, at(1), f'{{"ip": "1.1.1.1", "headers": "{str(k) * 5000}"}}') for k in range(100, 200)]
    places = spark.createDataFrame([], "ip string, country_code string, region_name string, city_name string")
    before = sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    enrichment_writer(places, "unused")(spark.createDataFrame(rows, SCHEMAS["traffic_messages"]), 0)
    assert 0 < kept[-1] - before < 100_000 < sum(len(r[-1]) for r in rows)


def test_enrichment_restart_neither_loses_nor_repeats(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    msgs = spark.read.schema(SCHEMAS["traffic_messages"]).parquet(f"{data}/traffic_messages.parquet")
    locations = spark.read.parquet(f"{data}/ip_locations.parquet")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{base}/src"
    parts = sorted(r[0] for r in msgs.select("kafka_partition").distinct().collect())
    half = len(parts) // 2 or 1
    msgs.filter(F.col("kafka_partition").isin(parts[:half])).write.parquet(f"{src}/first")

    def raw():
        return (spark.readStream.schema(SCHEMAS["traffic_messages"])
                .option("maxFilesPerTrigger", "1").parquet(f"{src}/*"))

    start_enrichment_pipeline(raw(), locations, f"{base}/out")
    msgs.filter(~F.col("kafka_partition").isin(parts[:half])).write.parquet(f"{src}/second")
    start_enrichment_pipeline(raw(), locations, f"{base}/out")
    got = processed_events(spark, f"{base}/out")
    want = enrich_location(parse_traffic(msgs).select(
        "kafka_partition", "kafka_offset", "ip", "event_timestamp", "referrer", "host", "url"),
        locations).select(*got.columns)
    assert sorted(map(norm, got.collect()), key=repr) == sorted(map(norm, want.collect()), key=repr)
    # Replaying a batch through the writer rewrites the same rows.
    writer = enrichment_writer(locations, f"{base}/out")
    writer(msgs.filter(F.col("kafka_partition").isin(parts[:half])), 0)
    again = processed_events(spark, f"{base}/out")
    assert sorted(map(norm, again.collect()), key=repr) == sorted(map(norm, want.collect()), key=repr)


def test_topic_export_to_folder_is_exactly_once(spark):
    from tidemark.streaming.pipelines import start_topic_export

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(None, '{"a":1}'), (None, '{"a":2}')], "key string, value string") \
        .write.parquet(f"{base}/src/f1")

    def stream():
        return spark.readStream.schema("key string, value string").parquet(f"{base}/src/*")

    start_topic_export(stream(), "g.process_events_kafka", f"{base}/ckpt", folder=f"{base}/topics")
    start_topic_export(stream(), "g.process_events_kafka", f"{base}/ckpt", folder=f"{base}/topics")
    got = sorted(r.value for r in spark.read.json(f"{base}/topics/g.process_events_kafka").collect())
    assert got == ['{"a":1}', '{"a":2}']
