"""Lenient text-to-type parsing used when typing raw CRM and chat payloads.

Every parser returns NULL for text it cannot read instead of failing the job:
dirty values are data, not errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Longest run of digits read as epoch milliseconds that still fits a microsecond timestamp.
MAX_EPOCH_MILLIS_DIGITS = 15
# A date, optionally with a time of day and an offset; a time alone or a month is no point in time.
ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
# Seconds from which on a date lies beyond the year 9999.
END_OF_DATES = 253_402_300_800


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    """Empty text becomes NULL; text of spaces is kept."""
    c = _col(c)
    return F.when(c != "", c)


def parse_double(c) -> Column:
    """Trimmed decimal text as a double; anything else (``abc``, ``1,200.00``, ``''``) is NULL."""
    t = strip_whitespace(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_int(c) -> Column:
    """Decimal text truncated toward zero (``12.9`` is 12); NULL when unreadable or beyond 32 bits."""
    return parse_double(c).try_cast("int")


def parse_bool(c) -> Column:
    """``true``/``1``/``yes`` after stripping spaces and tabs and lower-casing is true.

    Any other non-empty text is false; empty or missing text is NULL.
    """
    c = _col(c)
    t = F.lower(F.regexp_replace(c, r"^[ \t]+|[ \t]+$", ""))
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("boolean")).otherwise(t.isin("true", "1", "yes"))


def parse_timestamp(c) -> Column:
    """ISO-8601 text (``Z`` or an offset; none means UTC) or all-digit epoch milliseconds.

    The result is truncated to milliseconds; anything unreadable is NULL.
    Relies on the session time zone being UTC for text without an offset.
    """
    t = strip_whitespace(c)
    digits = t.rlike(r"^[0-9]+$")
    number = F.regexp_replace(t, r"^0+(?=[0-9])", "")
    epoch = F.when(number.rlike(rf"^[0-9]{{1,{MAX_EPOCH_MILLIS_DIGITS}}}$"),
                   F.timestamp_millis(number.try_cast("bigint")))
    iso = F.when(t.rlike(ISO_TEXT), t.try_cast("timestamp"))
    return F.date_trunc("millisecond", F.when(digits, epoch).otherwise(iso)).cast("timestamp")


def slack_ts_decimal(c) -> Column:
    """A chat timestamp ``seconds.micros`` as an exact decimal, for numeric ordering."""
    return strip_whitespace(c).try_cast("decimal(20,6)")


def day_of_seconds(c) -> Column:
    """The UTC day of an epoch time in seconds; NULL when it is negative or beyond the calendar."""
    c = _col(c)
    return F.to_date(F.timestamp_seconds(F.when((c >= 0) & (c < END_OF_DATES), c)))
