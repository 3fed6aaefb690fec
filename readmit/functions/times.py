"""Parsing of time text found in record documents.

Two forms occur in one field: the US form ``M/d/yyyy h:mm:ss AM`` (12-hour,
one- or two-digit fields) and the ISO-like ``yyyy-MM-dd HH:mm:ss`` with an
optional fraction.  Text with a slash is read as the US form; anything else
is read as ISO.  The text ``null``, a JSON null, or unreadable text gives
null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-like form: all of date and time, with an optional fraction.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"

# US form: month/day/year hour:minute:second AM|PM, one- or two-digit fields.
US_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AP]M$"


def _us_time(text: Column) -> Column:
    """Wall-clock time from the US form, built field by field (no time zone is involved).

    The pattern runs once; the fields are then cut out at their separators, which
    costs far less than a pattern search for each.
    """
    part = lambda value, separator, i: F.split_part(value, F.lit(separator), F.lit(i))
    rest = part(text, "/", 3)
    clock = part(rest, " ", 2)
    hour12 = part(clock, ":", 1).try_cast("int")
    hour = hour12 % 12 + F.when(text.contains("AM"), F.lit(0)).otherwise(F.lit(12))
    built = F.try_make_timestamp_ntz(
        part(rest, " ", 1).try_cast("int"), part(text, "/", 1).try_cast("int"), part(text, "/", 2).try_cast("int"),
        hour, part(clock, ":", 2).try_cast("int"), part(clock, ":", 3).try_cast("decimal(16,6)"),
    )
    return F.when(text.rlike(US_PATTERN), F.when(hour12.between(1, 12), built))


def parse_record_time(text: Column) -> Column:
    """A ``timestamp_ntz`` from either text form; null when unreadable."""
    iso = F.when(text.rlike(ISO_PATTERN), text.try_cast("timestamp_ntz"))
    return F.when(text.contains("/"), _us_time(text)).otherwise(iso)


def format_record_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp without time zone, as documents carry it."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)
