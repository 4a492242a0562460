"""Event-time parsing and calendar helpers that do not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of event-time text: date, 'T', time to the second, an
# optional 1-6 digit fraction, then optionally 'Z' or a +HH:MM / -HH:MM offset.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """The instant an ISO-8601 event-time text denotes, or null.

    The whole text must have the shape above and name a real date and time;
    text without a suffix is read as UTC whatever the session zone is. A year
    or a date alone, epoch digits, padding and impossible dates give null.
    """
    t = _col(text)
    # Once the shape has matched, a zone suffix is either 'Z' or an offset
    # whose sign is the sixth character from the end.
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_EVENT_TIME), zoned.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, by exact integer day arithmetic."""
    us = F.unix_micros(_col(ts))
    day = F.call_function("div", us - F.pmod(us, F.lit(_MICROS_PER_DAY)), F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(day.cast("int"))


def utc_wall_clock(ts: Column | str) -> Column:
    """Wall-clock time of an instant in UTC, as a zone-less timestamp.

    Built as the epoch plus an exact day-time interval, so no session-zone
    conversion (and no daylight-saving gap or overlap) is involved.
    """
    us = F.unix_micros(_col(ts))
    days = F.call_function("div", us - F.pmod(us, F.lit(_MICROS_PER_DAY)), F.lit(_MICROS_PER_DAY))
    secs = (F.pmod(us, F.lit(_MICROS_PER_DAY)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), secs)


def zone_date(ts: Column | str, zone: str) -> Column:
    """The calendar date of an instant as seen in ``zone`` (an id or an offset such as ``+07:00``)."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts)))


def format_utc_seconds(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC with the fraction dropped, not rounded."""
    return F.substring(utc_wall_clock(ts).cast("string"), 1, 19)


def iso_utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``: ISO-8601 text of an instant in UTC with microseconds."""
    us = F.unix_micros(_col(ts))
    fraction = F.lpad(F.pmod(us, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(F.regexp_replace(format_utc_seconds(ts), " ", "T"), F.lit("."), fraction, F.lit("+00:00"))
