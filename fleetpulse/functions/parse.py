"""Tolerant parsers for raw text feeds, as JVM-side Column expressions.

Every parser returns NULL for blank or malformed input instead of raising, so
one bad value never drops or fails a row.  They run inside whole-stage
codegen; no Python is evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed formats: long dates such as "May 1, 2026", long times such as
# "June 3, 2026, 11:00 AM", and ISO dates on the rider feed.
LONG_DATE = "MMMM d, yyyy"
LONG_TIME = "MMMM d, yyyy, h:mm a"
ISO_DATE = "yyyy-MM-dd"

# Boolean spellings accepted by the feeds (compared after trim + lower case).
TRUE_WORDS = ["true", "t", "1"]
FALSE_WORDS = ["false", "f", "0"]

# Epoch seconds outside years 0001..9999 are treated as garbage.
_EPOCH_MIN = -62135596800
_EPOCH_MAX = 253402300799


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text(col) -> Column:
    """Trimmed text; blank becomes NULL."""
    t = F.trim(_c(col))
    return F.when(t != "", t)


def blank_to_null(col) -> Column:
    """Text as given, but NULL when blank."""
    c = _c(col)
    return F.when(F.trim(c) != "", c)


# Number spellings: thousands commas and blanks are dropped; an exponent
# letter is turned into an invalid character so that only plain decimals
# (optional sign, optional fraction) survive the cast.
_EXPONENT, _EXPONENT_OUT = "eE", "xx"
_NUMBER_NOISE = ", \t\r\n"


def numeric_text(col) -> Column:
    """The value with commas and blanks removed (an exponent made invalid)."""
    return F.translate(_c(col), _EXPONENT + _NUMBER_NOISE, _EXPONENT_OUT)


def number(col) -> Column:
    """A plain (comma-tolerant) number as decimal(38,10), else NULL."""
    return numeric_text(col).try_cast("decimal(38,10)")


def decimal(col, precision: int, scale: int) -> Column:
    """Comma-tolerant decimal, rounded half up to ``scale``; NULL if malformed or too large."""
    return numeric_text(col).try_cast(f"decimal({precision},{scale})")


def integer(col, type_name: str = "bigint") -> Column:
    """Comma-tolerant integer; a fraction is rounded half up; NULL if malformed.

    Whole numbers take the cheap integer cast; only values with a fraction
    go through decimal rounding.
    """
    s = numeric_text(col)
    return F.coalesce(s.try_cast(type_name), F.round(s.try_cast("decimal(38,10)"), 0).try_cast(type_name))


def boolean(col) -> Column:
    """true/t/1 and false/f/0 in any case; anything else NULL."""
    s = F.lower(F.trim(_c(col)))
    return F.when(s.isin(TRUE_WORDS), F.lit(True)).when(s.isin(FALSE_WORDS), F.lit(False))


def long_date(col) -> Column:
    """'May 1, 2026' as a date."""
    return F.to_date(F.try_to_timestamp(F.trim(_c(col)), F.lit(LONG_DATE)))


def long_time(col) -> Column:
    """'June 3, 2026, 11:00 AM' as a UTC timestamp."""
    return F.try_to_timestamp(F.trim(_c(col)), F.lit(LONG_TIME))


def iso_date(col) -> Column:
    """'2026-07-09' only; other shapes and impossible dates are NULL."""
    s = F.trim(_c(col))
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, ISO_DATE))


def epoch(col) -> Column:
    """Epoch seconds (commas and fractions allowed) as a UTC timestamp, microsecond precision."""
    seconds = numeric_text(col).try_cast("decimal(18,6)")
    return F.when(seconds.between(_EPOCH_MIN, _EPOCH_MAX), F.timestamp_seconds(seconds))
