"""Time expressions over zone-less UTC timestamps.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation.  They read ``timestamp_ntz`` values as UTC wall time and do
not depend on the session time zone, except the text parsers, which run under
the UTC session set by :func:`gridcast.session.use_utc`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted instant text: an ISO date, ``T`` or a space, a time with optional
# seconds and fraction, then ``Z`` or a numeric offset (which keep their
# instant) or nothing (read as UTC).  Each text is matched against this shape
# first and parsed with one format, so unreadable text costs no failed parses.
INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
)
INSTANT_FORMAT = "yyyy-MM-dd['T'][' ']HH:mm[:ss][.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S][XXX]"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: str | Column) -> Column:
    """Read instant text as UTC: zoned text keeps its instant, zone-less text is UTC.

    Blank text, date-only text and anything else unreadable give null.
    """
    t = F.trim(col_(text))
    return F.when(t.rlike(INSTANT_PATTERN), zoned_timestamp(t).cast("timestamp_ntz"))


def zoned_timestamp(text: Column) -> Column:
    """Timestamp of trimmed instant text; offsets ``+01:00``, ``+0100`` and ``+01`` are the same."""
    full = F.regexp_replace(text, r"(:\d{2}(?:\.\d+)?)([+-]\d{2})(?::?(\d{2}))?$", "$1$2:$3")
    return F.try_to_timestamp(F.regexp_replace(full, r"([+-]\d{2}):$", "$1:00"), F.lit(INSTANT_FORMAT))


def is_whole_hour(ts: str | Column) -> Column:
    """True when ``ts`` falls exactly on the hour (no minutes, seconds or fractions)."""
    t = col_(ts)
    return (F.minute(t) == 0) & (F.extract(F.lit("SECOND"), t) == 0)


def ts_literal(value: str) -> Column:
    """Literal zone-less timestamp from ``YYYY-MM-DD[ HH:MM[:SS]]`` text."""
    return F.lit(value).cast("timestamp_ntz")
