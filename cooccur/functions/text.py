"""Text and calendar helpers used by the filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_spaces(text: Column) -> Column:
    """The text with every U+0020 space removed (other white space stays)."""
    return F.translate(text, " ", "")


def code_points(text: Column) -> Column:
    """Length in Unicode code points: a character beyond U+FFFF counts once
    and a combining mark counts as its own code point."""
    return F.length(text)


def decade_of(year: Column) -> Column:
    """Decade index of a year, truncated toward zero: 1995 gives 199 (never
    1990).  The remainder takes the sign of the year, so subtracting it
    leaves an exact multiple of ten for every 32-bit year."""
    return ((year - year % 10) / 10).cast("int")
