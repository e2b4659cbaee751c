"""Sets of months encoded as 64-bit bitmaps.

Each bitmap covers a fixed range of ``MONTHS_PER_BITMAP`` months. This lets a loan's statements be partially
aggregated into one or two rows before the shuffle, and duplicate months simply set the same bit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One of the 64 bits is reserved for a copy of the next bitmap's first month.
MONTHS_PER_BITMAP = 63


def month_bitmap_index(month: Column | str) -> Column:
    return F.floor(F.try_divide(month, F.lit(MONTHS_PER_BITMAP)))


def month_bit_position(month: Column | str) -> Column:
    """Return the month's bit position within its bitmap."""
    return F.pmod(month, F.lit(MONTHS_PER_BITMAP))


def collect(bit_position: Column, condition: Column | bool = True) -> Column:
    """Aggregate rows sharing a bitmap index into a bitmap, setting ``bit_position`` where ``condition`` is true."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(condition).cast("bigint"), bit_position)
    )


def size(months: Column) -> Column:
    """Count the months in the bitmap, excluding the reserved bit."""
    return F.bit_count(F.shiftleft(months, 1))


def without(months: Column, others: Column) -> Column:
    return months.bitwiseAND(F.bitwise_not(others))


def months_followed_by(months: Column, next_months: Column) -> Column:
    """Return the subset of ``months`` whose following month is in ``next_months``."""
    return months.bitwiseAND(F.shiftrightunsigned(next_months, 1))
