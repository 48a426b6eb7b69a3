"""Lenient conversions used by the gold layer.

Malformed input never fails a job: a value that cannot be converted becomes
null and the row is kept, so the audits can report it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordlake.functions.text import strip_ascii_control

# Optional sign and digits, then an optional '.' fraction that is dropped.
_LONG_TEXT = r"^([+-]?[0-9]+)(?:\.[0-9]*)?$"
# A leading yyyy, yyyy-m or yyyy-m-d followed by nothing, a space or 'T'.
_DATE_PREFIX = r"^([0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2})?)?)(?:[ T]|\z)"
# ISO-8601 instant with an offset and an optional fraction of up to six digits.
_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# The rarer ISO-8601 forms: no seconds, other fractions, offsets like -0300 and -03.
_INSTANT_PARTS = r"^([0-9-]{10})T([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:[.,]([0-9]{1,6})[0-9]*)?)?(?:(Z)|([+-][0-9]{2})(?::?([0-9]{2}))?)\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def lenient_long(c: Column) -> Column:
    """Text read as a 64-bit integer after trimming; anything else or overflow gives null."""
    integral = F.regexp_extract(strip_ascii_control(c), _LONG_TEXT, 1)
    return F.when(integral != "", integral.try_cast("long"))


def lenient_date(c: Column) -> Column:
    """Calendar date from a leading yyyy[-m[-d]] (missing parts are 1); else null.

    No time-zone shift is applied: '2024-03-05T23:30:00-03:00' is 2024-03-05.
    """
    prefix = F.regexp_extract(c, _DATE_PREFIX, 1)
    return F.when(prefix != "", prefix.try_cast("date"))


def parse_instant(c: Column) -> Column:
    """ISO-8601 text with offset read as an instant; unreadable text gives null.

    Seconds may be missing, digits of a fraction beyond the sixth are dropped, and the
    offset may be Z, -03:00, -0300 or -03.
    """
    part = lambda i: F.regexp_extract(c, _INSTANT_PARTS, i)
    or_zeros = lambda i: F.rpad(part(i), 2, "0")
    offset = F.when(part(5) == "Z", F.lit("Z")).otherwise(F.concat(part(6), F.lit(":"), or_zeros(7)))
    full = F.concat(part(1), F.lit("T"), part(2), F.lit(":"), or_zeros(3), F.lit("."), F.rpad(part(4), 6, "0"), offset)
    return F.coalesce(F.try_to_timestamp(c, F.lit(_INSTANT_PATTERN)), F.try_to_timestamp(full, F.lit(_INSTANT_PATTERN)))


def utc_wall_clock(ts: Column) -> Column:
    """An instant as a zone-less UTC wall-clock time, whatever the session time zone."""
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.expr(_EPOCH) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def wall_clock_floor(c: Column, unit: str) -> Column:
    """A zone-less wall-clock time cut down to its ``HOUR`` or ``MINUTE``, without zone arithmetic."""
    c = c.cast("timestamp_ntz")
    minutes = F.minute(c) if unit == "HOUR" else F.lit(0)
    return c - F.make_dt_interval(mins=minutes, secs=F.extract(F.lit("SECOND"), c))


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (wall-clock times, no zone arithmetic)."""
    return F.timestamp_diff("MICROSECOND", start, end)
