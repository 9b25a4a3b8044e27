"""Parsing of the sources' text change times.

Upstream systems deliver change times as text ``MM/dd/yyyy HH:mm:ss`` with an optional
millisecond or microsecond fraction, as wall-clock time in UTC. Anything else is dirty and
parses to NULL: this never raises, so one bad row cannot fail a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nothing may follow, not even a line break.
# Exact shape of a valid change time: two-digit month, day, hour, minute and second
# (seconds 00-59), four-digit year, optionally '.' and 3 or 6 fraction digits.
CHANGE_TIME_TEXT = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:[0-5]\d(\.\d{3}|\.\d{6})?\z"


def change_time(text: Column | str) -> Column:
    """Timestamp of a change-time text, read as UTC; NULL for anything not exactly valid.

    The text is first matched against ``CHANGE_TIME_TEXT``; the fields are then handed to
    ``try_make_timestamp`` with an explicit UTC zone, which rejects impossible calendar
    values (month 13, February 30, hour 24) without depending on the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    ts = F.try_make_timestamp(
        F.substring(c, 7, 4).cast("int"),
        F.substring(c, 1, 2).cast("int"),
        F.substring(c, 4, 2).cast("int"),
        F.substring(c, 12, 2).cast("int"),
        F.substring(c, 15, 2).cast("int"),
        F.substring(c, 18, 9).cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    return F.when(c.rlike(CHANGE_TIME_TEXT), ts)


def utc_day(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
