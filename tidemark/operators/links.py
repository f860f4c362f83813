"""Distances in a graph whose members are linked by the groups they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import checkpointed


def separation(links: DataFrame, member: str, group: str, start: str, folder: str) -> DataFrame:
    """Rows (member, separation): the fewest shared groups that lead from ``start`` to each member it can reach.

    ``links`` holds one row for each member and group.  Every step takes the groups that the newest members
    are in, and with them everyone else there; then those groups are done and leave ``links``, so a step
    reads only what no step has reached yet.  Each distance is written under ``folder``, which must be new.
    """
    spark = links.sparkSession
    newest = links.where(F.col(member) == start).select(member).limit(1)
    distance = 0
    while True:
        path = f"{folder}/separation={distance}"
        newest.write.parquet(path)
        newest = spark.read.schema(newest.schema).parquet(path)
        if newest.isEmpty():
            return spark.read.schema(T.StructType([links.schema[member], T.StructField("separation", T.IntegerType())])).parquet(folder)
        reached = links.join(newest, member, "left_semi").select(group).distinct()
        there = links.join(reached, group, "left_semi").select(member).distinct()
        links = checkpointed(links.join(reached, group, "left_anti"))
        newest = there.join(newest, member, "left_anti")
        distance += 1
