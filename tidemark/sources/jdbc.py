"""Appending stream output to a database table over JDBC.

The JDBC writer has no upsert; rows are appended per micro-batch, which is
at-least-once if a batch is replayed.  Keyed tables in this library use the
Parquet sinks in ``tidemark.streaming.pipelines`` instead, which replace a
replayed batch's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append a DataFrame's rows to ``table``; connection settings are never logged."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def jdbc_batch_writer(url: str, table: str, properties: dict[str, str] | None = None):
    """A ``foreachBatch`` function appending each micro-batch to ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_jdbc(batch, url, table, properties)

    return write
