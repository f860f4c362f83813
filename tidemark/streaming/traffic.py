"""Decoding raw traffic messages; the same code serves batch reads and streams.

A message value must be a JSON object.  Fields are read as strings against a
declared schema (absent or JSON null gives NULL, unknown fields are
ignored); anything that is not a JSON object is flagged undecodable and
routed to quarantine with its partition and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import parse_iso_millis_z

TRAFFIC_FIELDS = ["url", "referrer", "user_agent", "host", "ip", "headers", "event_time"]
TRAFFIC_JSON_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in TRAFFIC_FIELDS])
MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset"]
PARSED_COLUMNS = [*MESSAGE_COLUMNS, *TRAFFIC_FIELDS, "event_timestamp"]


def decode_messages(raw: DataFrame) -> DataFrame:
    """Add the decoded fields, ``event_timestamp`` and a ``decodable`` flag to raw messages.

    The value is parsed as the only element of an array, so blank values, text
    after the object and several objects in a row are not decodable.
    """
    listed = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), T.ArrayType(TRAFFIC_JSON_SCHEMA))
    out = raw.withColumn("_list", listed).withColumn("_json", F.get("_list", F.lit(0)))
    decodable = F.coalesce((F.size("_list") == 1) & F.col("_json").isNotNull(), F.lit(False))
    return out.select(
        *raw.columns,
        *[F.col(f"_json.{f}").alias(f) for f in TRAFFIC_FIELDS],
        parse_iso_millis_z(F.col("_json.event_time")).alias("event_timestamp"),
        decodable.alias("decodable"))


def parse_traffic(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decodable messages with their fields; ``keep`` adds raw columns such as kafka_timestamp."""
    decoded = decode_messages(raw).filter(F.col("decodable"))
    return decoded.select(*PARSED_COLUMNS, *(keep or []))


def undecodable(raw: DataFrame) -> DataFrame:
    """Messages that are not JSON objects, with where they came from."""
    return (decode_messages(raw).filter(~F.col("decodable"))
            .select("kafka_partition", "kafka_offset", "kafka_timestamp", "value"))


def geodata(country: F.Column, region: F.Column, city: F.Column, found: F.Column) -> F.Column:
    """Location JSON: country, state and city ('' for NULL) when found, else ``{}``."""
    obj = F.to_json(F.struct(F.coalesce(country, F.lit("")).alias("country"),
                             F.coalesce(region, F.lit("")).alias("state"),
                             F.coalesce(city, F.lit("")).alias("city")))
    return F.when(found, obj).otherwise(F.lit("{}"))


def enrich_location(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach each event's location by IP (left join; unknown or NULL IP gives ``{}``).

    The lookup has one row per IP and grows with the traffic, so no
    broadcast is forced: for batches adaptive execution chooses, and for a
    stream-static join Spark broadcasts only below its size threshold.
    """
    loc = locations.select("ip", "country_code", "region_name", "city_name") \
        .withColumn("_found", F.lit(True))
    j = events.join(loc, "ip", "left")
    return j.withColumn("geodata", geodata(F.col("country_code"), F.col("region_name"),
                                           F.col("city_name"), F.col("_found").isNotNull())) \
        .drop("country_code", "region_name", "city_name", "_found")
