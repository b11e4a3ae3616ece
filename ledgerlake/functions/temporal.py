"""Strict parsing, shifting and formatting of zone-less dates and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then 'T' or one space, then HH:mm:ss with an optional 1-6 digit fraction.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Exactly yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_event_time(c: Column) -> Column:
    """Timestamp without zone when c has the strict event-time layout and names a real time, else NULL.

    Nothing is trimmed.  The layout is checked first because a plain cast also
    accepts shorter forms; the cast then rejects impossible calendar values.
    """
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_iso_date(c: Column) -> Column:
    """Date when c is exactly yyyy-MM-dd naming a real date, else NULL."""
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def offset_timestamp(ts: Column, days: int, hours: int, minutes: int) -> Column:
    """ts plus a fixed number of days, hours and minutes, as plain calendar arithmetic."""
    return ts + F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes), F.lit(0))


def format_iso8601(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss, plus a dot and six fraction digits only when the fraction is not zero."""
    micros = F.date_format(ts, "SSSSSS")
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))
