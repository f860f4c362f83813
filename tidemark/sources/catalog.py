"""Writing modelled tables: catalog tables, buckets, partitions and snapshots.

Snapshot tables are partitioned by their period column and written with
dynamic partition overwrite, so a daily or yearly job replaces exactly the
period it computed and never the rest of the table.  That makes every step
idempotent: rerunning a period rewrites the same partition with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog database if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def create_table(spark: SparkSession, name: str, schema: T.StructType, *,
                 location: str, partition_by: list[str] | None = None,
                 buckets: tuple[int, str] | None = None, fmt: str = "parquet") -> None:
    """Create a typed catalog table if it is absent.

    ``buckets`` is ``(n, column)``: the table is hash-bucketed on the column
    and each bucket file sorted by it, which lets later joins on that column
    read co-partitioned data without a shuffle.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    bucket = ""
    if buckets:
        n, col = buckets
        bucket = f" CLUSTERED BY ({col}) SORTED BY ({col}) INTO {n} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}{parts}{bucket} "
              f"LOCATION '{location}'")


def write_table(df: DataFrame, name: str, *, location: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Replace (or append to) a catalog table stored at ``location``."""
    writer = df.write.mode(mode).format("parquet").option("path", location).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def write_bucketed(df: DataFrame, name: str, key: str, *, location: str, n: int = 16,
                   files_per_bucket: int | None = None) -> None:
    """Write a table in ``n`` hash buckets on ``key``, each file sorted by it.

    The data is first hash-partitioned on the key into ``n * k`` partitions
    (``k`` files per bucket, by default enough to use every shuffle
    partition).  Because ``n`` divides ``n * k``, all rows of a partition
    fall in one bucket, so each task writes a single sorted file, and the
    write runs on ``n * k`` tasks instead of ``n`` however large the table.
    """
    spark = df.sparkSession
    if files_per_bucket is None:
        files_per_bucket = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // n)
    (df.repartition(n * files_per_bucket, key)
       .write.mode("overwrite").format("parquet").option("path", location)
       .bucketBy(n, key).sortBy(key)
       .saveAsTable(name))


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without this every task writes a file into every partition it holds
    rows for (tasks x partitions small files).  The rebalance hint shuffles
    rows by the partition columns and lets adaptive execution size the
    write tasks: small partitions are coalesced and a partition too big for
    one task is split, so a hot period does not become one huge task.
    """
    return df.hint("rebalance", *partition_by)


def write_snapshot(df: DataFrame, path: str, period_col: str) -> None:
    """Replace only the periods present in ``df`` inside a partitioned table."""
    (rebalanced(df, [period_col]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(period_col).parquet(path))


def read_parquet_or_none(spark: SparkSession, path: str,
                         schema: T.StructType | None = None) -> DataFrame | None:
    """Read a parquet table, or return None when nothing has been written yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None
