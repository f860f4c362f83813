"""Scalar column expressions: dates, classification, parsing and flags.

Everything here is a plain Spark expression, so it runs inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def week_start(day: Column | str) -> Column:
    """Monday of the week of a date (weeks start on Monday)."""
    d = F.col(day) if isinstance(day, str) else day
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def utc_iso_millis(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSS`` in UTC."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss.SSS")


# Strict ISO-8601 form with milliseconds and a literal Z, as the tracker writes it.
ISO_MILLIS_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"


def parse_iso_millis_z(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSSZ`` as a UTC instant; NULL for any other form."""
    return F.when(text.rlike(ISO_MILLIS_Z),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))


# Quality classes by score: strictly above each threshold, checked in order.
QUALITY_THRESHOLDS = [(8.0, "star"), (7.0, "good"), (6.0, "average")]
QUALITY_DEFAULT = "bad"
QUALITY_CLASSES = ["star", "good", "average", "bad"]


def classify(score: Column, thresholds=QUALITY_THRESHOLDS, default: str = QUALITY_DEFAULT,
             integer_score: bool = False) -> Column:
    """First label whose threshold the score exceeds; ``default`` otherwise, NULL included.

    ``integer_score`` first rounds the score half-to-even to a whole number,
    as a score stored in an integer column would be.
    """
    if integer_score:
        score = F.bround(score, 0)
    expr = None
    for bound, label in thresholds:
        expr = F.when(score > bound, label) if expr is None else expr.when(score > bound, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


# Sit-out markers in box-score comments: did not play, did not dress, not with team.
SIT_OUT_MARKERS = ["DNP", "DND", "NWT"]


def contains_marker(text: Column, marker: str) -> Column:
    """True when ``text`` contains ``marker`` (case-sensitive); NULL text gives false."""
    return F.coalesce(text.contains(marker), F.lit(False))


def is_played(comment: Column) -> Column:
    """A box-score line counts as played unless its comment starts with a sit-out marker."""
    starts = None
    for marker in SIT_OUT_MARKERS:
        cond = comment.startswith(marker)
        starts = cond if starts is None else (starts | cond)
    return comment.isNull() | ~starts


def parse_minutes(text: Column) -> Column:
    """Minutes played from ``MM:SS`` (rounded to 2 decimals) or whole ``MM``; else NULL."""
    mm_ss = text.rlike(r"^\d+:\d+\z")
    whole = text.rlike(r"^\d+\z")
    minutes = F.regexp_extract(text, r"^(\d+)", 1).cast("double")
    seconds = F.regexp_extract(text, r":(\d+)$", 1).cast("double")
    return (F.when(mm_ss, F.round(minutes + seconds / F.lit(60.0), 2))
             .when(whole, minutes))


def epoch_hour(time: str) -> Column:
    """Hours since the epoch of the timestamp column ``time``, the same in every time zone."""
    return F.expr(f"unix_micros({time}) div 3600000000")
