"""Flat schemas written as ``name TYPE, ...`` text, built without a running session.

Schemas defined at import time must not need the JVM: Python workers import
these modules too (for example when a resolver runs inside ``mapInPandas``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "STRING": T.StringType, "INT": T.IntegerType, "BIGINT": T.LongType, "DOUBLE": T.DoubleType,
    "BOOLEAN": T.BooleanType, "DATE": T.DateType, "TIMESTAMP": T.TimestampType,
}


def flat_schema(text: str) -> T.StructType:
    """Schema of a comma-separated list of ``name TYPE`` pairs (primitive types only)."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()]()))
    return T.StructType(fields)
