"""Connected components of a large graph, by alternating star operations.

Links are rows of two ids.  Each round makes every node's larger neighbours
link to the node's smallest neighbour, then its smaller ones.  The links end as
stars around the smallest id of each component, after a number of rounds that
grows with the logarithm of the graph's size.  Nodes with very many links are
spread by adaptive skew joins; nothing is gathered on the driver but two
numbers a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed


def light(df: DataFrame, row_bytes: int, limit: int = 16 << 20) -> DataFrame:
    """``df`` marked for broadcast if its rows, counted now, fit in ``limit`` bytes; else as it is.

    Pass a frame that is cheap to count, such as a checkpointed one.
    """
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star operation on links (a, b) with a > b."""
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if large:
        near = near.union(links.select("b", "a"))
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    kept = near.where("other > node") if large else near
    moved = kept.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.union(least.select("node", "least"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (node, root) for every node that has a link to another; root is the component's smallest id."""
    pair = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    links = checkpointed(pair.where("a <> b").distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        state = found
        links = checkpointed(_star(_star(links, True), False))
