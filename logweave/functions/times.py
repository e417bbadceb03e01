r"""Timestamp parsing for the log formats the jobs receive.

Every parser is strict: text that is not a real date and time gives NULL, so
callers can quarantine it.  Patterns end in ``\z`` (the very end of the
text), since ``$`` in Java patterns also matches before a trailing newline.  The zone in which the text is written is an
argument (default UTC) and is applied explicitly, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Game server local time: year年month月day日,weekday,HH:mm:ss (month and day
# with one or two digits, the weekday text between the commas ignored).
CN_LOG_TIME = r"^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日,[^,]*,([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"

# Station log time: exactly 14 digits yyyyMMddHHmmss.
COMPACT_TIME = r"^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"

# Item log time: yyyy-MM-dd HH:mm:ss.
ISO_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"

MICROS_PER_DAY = 86_400_000_000


def _as_int(c: Column) -> Column:
    return c.try_cast("int")


def _make(y, mo, d, h, mi, s, tz: str) -> Column:
    return F.try_make_timestamp(_as_int(y), _as_int(mo), _as_int(d), _as_int(h), _as_int(mi),
                                _as_int(s), F.lit(tz))


def parse_cn_log_time(text: Column, tz: str = "UTC") -> Column:
    """Parse ``2026年3月2日,星期一,00:09:14`` into a timestamp, NULL if not a real time."""
    g = [F.regexp_extract(text, CN_LOG_TIME, i) for i in range(1, 7)]
    return _make(*g, tz=tz)


def parse_compact_time(text: Column, tz: str = "UTC") -> Column:
    """Parse ``yyyyMMddHHmmss`` (exactly 14 digits) into a timestamp, NULL otherwise."""
    parts = [F.substring(text, p, n) for p, n in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))]
    return F.when(text.rlike(COMPACT_TIME), _make(*parts, tz=tz))


def parse_iso_time(text: Column, tz: str = "UTC") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into a timestamp, NULL if not a real time."""
    g = [F.regexp_extract(text, ISO_TIME, i) for i in range(1, 7)]
    return _make(*g, tz=tz)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_seconds_day(seconds: Column) -> Column:
    """The UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))


def cn_log_date(text: Column) -> Column:
    """The local calendar date written in a game log time, NULL unless the time is real."""
    g = [F.regexp_extract(text, CN_LOG_TIME, i) for i in (1, 2, 3)]
    valid = parse_cn_log_time(text).isNotNull()
    return F.when(valid, F.make_date(*[_as_int(x) for x in g]))


def local_day(ts: Column, tz: str = "UTC") -> Column:
    """The calendar date of a timestamp as read on a clock in zone ``tz``."""
    if tz == "UTC":
        return utc_day(ts)
    return utc_day(F.from_utc_timestamp(ts, tz))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day (0-23) of a timestamp, independent of the session zone."""
    micros_per_hour = 3_600_000_000
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(micros_per_hour)), F.lit(24)).cast("int")
