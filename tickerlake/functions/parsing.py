"""Strict parsing of landed text: bar dates, macro values, bar completeness.

All are native column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five measures of a price bar.
BAR_MEASURES = ("open", "high", "low", "close", "volume")
PRICE_MEASURES = ("open", "high", "low", "close")

# A macro value is a plain decimal number: optional sign, digits, optional
# point followed by digits, optional exponent, and nothing else.
# (``\z`` anchors at the very end; ``$`` would also accept a trailing newline.)
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# The only text that means "no value".
MISSING_TEXT = "."
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; null when the text is not such a date."""
    t = _col(text)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def bar_date(bar_ts: Column | str = "bar_ts") -> Column:
    """The bar's own calendar day: the text before the first space.

    The vendor prints bars in the exchange's offset; converting through a UTC
    instant would move ``2024-01-02 00:00:00+09:00`` to January 1st, so the
    date is cut from the text instead.
    """
    return iso_date(F.substring_index(_col(bar_ts), " ", 1))


def is_present(c: Column | str) -> Column:
    """Non-null and not NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_complete_bar(measures=BAR_MEASURES) -> Column:
    """True when every measure of the bar is present (non-null, not NaN)."""
    return reduce(lambda a, b: a & b, [is_present(m) for m in measures])


def is_decimal_text(text: Column | str) -> Column:
    return _col(text).rlike(DECIMAL_TEXT)


def is_valid_value_text(text: Column | str) -> Column:
    """Exactly the missing marker, or a decimal number."""
    t = _col(text)
    return F.coalesce((t == F.lit(MISSING_TEXT)) | is_decimal_text(t), F.lit(False))


def value_from_text(text: Column | str) -> Column:
    """The number a valid value text denotes; null for the missing marker and
    for invalid text (check validity separately with ``is_valid_value_text``)."""
    t = _col(text)
    return F.when(is_decimal_text(t), t.cast("double"))


def truncated_volume(volume: Column | str = "volume") -> Column:
    """Volume truncated toward zero to an integer (1.9 -> 1, -1.9 -> -1)."""
    return _col(volume).cast("long")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone
    (``to_date`` would use the session's zone)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
