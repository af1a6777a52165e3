"""Posting-time text to UTC timestamps.

Accepted text: ``yyyy-MM-dd``, then ``T`` or one space, then ``HH:mm:ss``,
optionally ``.`` and 1-6 fraction digits, optionally ``Z`` or ``±HH:mm``, and
nothing else.  It must name a real date and time.  Only the ``T`` between date
and time is replaced (a global replace would also break zone names).  An
offset is applied, giving UTC; no offset means UTC.  Anything else is NULL.

The result is a ``timestamp_ntz`` holding the UTC wall-clock time, so it does
not depend on the session time zone.  Everything is built from column
expressions and ``try_cast``: no Python runs per row and ANSI mode never
raises on junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Posting time: date, 'T' or space, time with optional 1-6 digit fraction, optional Z or ±HH:mm.
POSTING_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?\z"


def replace_date_time_separator(text: Column) -> Column:
    """Replace only the ``T`` between the date and the time by a space."""
    return F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2})T", "$1 ")


def parse_posting_time(text: Column | str) -> Column:
    """Parse posting-time text into a UTC ``timestamp_ntz``; NULL when invalid.

    One regular expression validates the text; after that every part sits at
    a known position (date 1-10, time from 12, an optional zone at the end),
    so the rest is plain substring work.
    """
    text = F.col(text) if isinstance(text, str) else text
    n = F.length(text)
    has_offset = F.substring(text, -6, 1).isin("+", "-") & (n >= 25)
    zone_len = F.when(text.endswith("Z"), 1).when(has_offset, 6).otherwise(0)
    wall = F.concat(F.substring(text, 1, 10), F.lit(" "), text.substr(F.lit(12), n - 11 - zone_len))
    sign = F.when(F.substring(text, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when(has_offset, sign * (F.substring(text, -5, 2).cast("int") * 3600 + F.substring(text, -2, 2).cast("int") * 60)).otherwise(0)
    utc = F.timestamp_add("SECOND", -offset_seconds, wall.try_cast("timestamp_ntz"))
    return F.when(text.rlike(POSTING_TIME_PATTERN), utc)
