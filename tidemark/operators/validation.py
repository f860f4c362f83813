"""Data-quality checks: violations as rows, and hard checks that stop a load.

Constraints the source database would have enforced (primary keys, enums,
references) are expressed as jobs that return one row per violation, so bad
rows can be quarantined instead of failing or silently corrupting a load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ConstraintViolation(Exception):
    """Raised when a hard check on a modelled table fails."""


def violations(rule: str, df: DataFrame, columns: dict[str, T.DataType],
               values: dict[str, Column], rows: Column | None = None) -> DataFrame:
    """Shape rows of ``df`` as violation records of ``rule``.

    ``columns`` gives the output columns and their types; those without an
    entry in ``values`` are NULL.  ``rows`` defaults to 1.
    """
    out = [F.lit(rule).alias("rule")]
    for name, dtype in columns.items():
        out.append((values.get(name, F.lit(None))).cast(dtype).alias(name))
    out.append((rows if rows is not None else F.lit(1)).cast("bigint").alias("rows"))
    return df.select(*out)


def row_violations(df: DataFrame, rules: dict[str, Column], columns: dict[str, T.DataType],
                   values: dict[str, Column]) -> DataFrame:
    """Violation records of rules on single rows, all checked in one pass: one for each row and rule it breaks.

    ``rules`` maps a rule's name to the condition of breaking it; NULL means kept.
    """
    broken = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in rules.items()]))
    shaped = [values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in columns.items()]
    return df.select(F.explode(broken).alias("rule"), *shaped, F.lit(1).cast("bigint").alias("rows"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_keys(df: DataFrame, keys: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Keys found in more than one row, with their row counts as ``_rows``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return df.groupBy(*keys).agg(*aggs).filter(F.col("_rows") > 1)


def check_constraints(df: DataFrame, keys: list[str] | None = None,
                      domains: dict[str, list] | None = None,
                      not_null: list[str] | None = None) -> dict[str, int]:
    """Count key, domain and NULL violations in a single job.

    Returns ``{check: count}``; all zero means the table is valid.  With
    keys, rows are grouped by the key once (partially aggregated) and the
    per-row checks ride along as sums, so the table is read and shuffled
    only once.
    """
    flags = {}
    for col, allowed in (domains or {}).items():
        flags[f"domain:{col}"] = F.col(col).isNull() | ~F.col(col).isin(allowed)
    for col in not_null or []:
        flags[f"null:{col}"] = F.col(col).isNull()
    sums = [F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in flags.items()]
    if keys:
        key_name = "key:" + ",".join(keys)
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *sums)
        totals = [F.sum(F.col(name)).alias(name) for name in flags]
        row = per_key.agg(F.sum(F.when(F.col("_rows") > 1, 1).otherwise(0)).alias(key_name),
                          *totals).first()
    elif sums:
        row = df.agg(*sums).first()
    else:
        return {}
    return {k: int(v or 0) for k, v in row.asDict().items()}


def require(counts: dict[str, int], what: str) -> None:
    """Raise if any check counted a violation."""
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        raise ConstraintViolation(f"{what}: {bad}")
