"""Strict date and timestamp parsing, and elapsed-time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Exact text shapes accepted: a calendar date YYYY-MM-DD, and an ISO 8601 timestamp with a
# 'T', optional fraction and an optional 'Z' or +hh:mm / -hh:mm offset.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c) -> Column:
    """The date written as YYYY-MM-DD after trimming spaces, or NULL when the text is null,
    empty, in another layout or not a calendar date (1996-02-30)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(YMD_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def ymd_unparseable(c) -> Column:
    """True when the text is present but does not parse as a date; null and empty after
    trimming are treated as missing, not as failures."""
    text = _col(c)
    return text.isNotNull() & (F.trim(text) != "") & parse_ymd(text).isNull()


def ymd_present_unparsed(c) -> Column:
    """True when the text is present (even empty) and does not parse."""
    return _col(c).isNotNull() & parse_ymd(c).isNull()


ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
EPOCH_NTZ = "1970-01-01 00:00:00"


def _epoch() -> Column:
    return F.lit(EPOCH_NTZ).cast("timestamp_ntz")


def parse_iso_utc(c) -> Column:
    """ISO 8601 text converted to a UTC ``timestamp_ntz``; text without offset is UTC.
    Text in any other shape gives NULL. The text gets an explicit 'Z' when it has no
    offset, is parsed to an instant, and the instant's epoch microseconds are laid onto
    the epoch, so the result does not depend on the session time zone."""
    text = _col(c)
    zoned = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    micros = F.unix_micros(F.try_to_timestamp(zoned))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), F.timestamp_add("MICROSECOND", micros, _epoch()))


def epoch_micros(c) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` read as UTC, independent of the
    session time zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(c).cast("timestamp_ntz"))


def epoch_millis(c) -> Column:
    """Milliseconds since the epoch, cut down to whole milliseconds."""
    return F.floor(epoch_micros(c) / F.lit(1000))


def seconds_between(start, end) -> Column:
    """(end - start) in seconds from whole milliseconds; NULL when either is missing."""
    return (epoch_millis(end) - epoch_millis(start)) / F.lit(1000.0)


def hours_between(start, end) -> Column:
    """(end - start) in hours at microsecond precision."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(3_600_000_000.0)
