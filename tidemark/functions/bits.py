"""Activity bit masks: many days of activity packed into one integer.

Bit ``width - 1 - (as_of - day)`` is set for each active day within
``width`` days of ``as_of``, so the newest day is the top bit.  Masks combine
with bitwise OR, and window counts (daily, weekly, monthly active) become a
single AND against a constant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_left(bits: Column) -> Column:
    """``1 << bits`` as a BIGINT, with the shift taken from a column."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bits.cast("int"))


def days_to_mask(days: Column, as_of: Column, width: int = 32) -> Column:
    """Pack an array of dates into a mask relative to ``as_of``.

    Days after ``as_of`` or ``width`` or more days before it set no bit.
    """
    if not 1 <= width <= 63:
        raise ValueError("width must be between 1 and 63")
    in_range = F.filter(days, lambda d: (F.datediff(as_of, d) >= 0) & (F.datediff(as_of, d) < width))
    return F.aggregate(
        in_range, F.lit(0).cast("bigint"),
        lambda acc, d: acc.bitwiseOR(shift_left(F.lit(width - 1) - F.datediff(as_of, d))))


def mask_bits(mask: Column, width: int = 32) -> Column:
    """The mask in binary, ``width`` characters, most significant bit first."""
    return F.lpad(F.bin(mask), width, "0")


def window_bits(days: int, width: int = 32) -> int:
    """Constant selecting the ``days`` newest days of a ``width``-bit mask."""
    if not 1 <= days <= width:
        raise ValueError("days must be between 1 and width")
    return ((1 << days) - 1) << (width - days)


def active_within(mask: Column, days: int, width: int = 32) -> Column:
    """True when the mask has any active day among the ``days`` newest."""
    return mask.bitwiseAND(F.lit(window_bits(days, width)).cast("bigint")) != 0


def shifted_mask(mask: Column, width: int = 32) -> Column:
    """The mask with the as-of day dropped off the top: weights ``2^(width - days_since)``.

    This is the numbering where the as-of day would be bit ``width`` and is
    cut off by a ``width``-bit type, so day 1 ago is the top bit and bit 0 is
    never set.
    """
    return F.shiftleft(mask, 1).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))

