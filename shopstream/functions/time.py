"""Time expressions: local day and hour from epoch milliseconds or text.

The shop runs in UTC+8 without daylight saving.  For fixed offsets the local
day and hour are computed with integer arithmetic, which keeps the result
independent of the session time zone and inside generated code.  Named zones
go through ``convert_timezone`` on a zone-free timestamp.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000

# The shop's local zone.
SHOP_TZ = "+08:00"

_OFFSET = re.compile(r"^(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?$")


def offset_ms(tz: str) -> int | None:
    """Milliseconds east of UTC for a fixed-offset zone, else None."""
    if tz.upper() in ("UTC", "GMT", "Z"):
        return 0
    m = _OFFSET.match(tz.strip())
    if not m:
        return None
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * HOUR_MS + int(m.group(3) or 0) * MINUTE_MS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _local_wall_clock(ts_ms: Column, tz: str) -> Column:
    """Zone-free local timestamp of an instant given in epoch ms."""
    utc_wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(ts_ms / 1000).cast("decimal(20,3)")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_date(ts_ms: Column | str, tz: str = SHOP_TZ) -> Column:
    """Calendar date of an epoch-millisecond instant in ``tz``."""
    ts_ms = _col(ts_ms)
    off = offset_ms(tz)
    if off is not None:
        return F.date_from_unix_date(F.floor((ts_ms + F.lit(off)) / F.lit(DAY_MS)).cast("int"))
    return F.to_date(_local_wall_clock(ts_ms, tz))


def local_hour(ts_ms: Column | str, tz: str = SHOP_TZ) -> Column:
    """Two-digit hour '00'..'23' of an epoch-millisecond instant in ``tz``."""
    ts_ms = _col(ts_ms)
    off = offset_ms(tz)
    if off is not None:
        hour = F.floor(F.pmod(ts_ms + F.lit(off), F.lit(DAY_MS)) / F.lit(HOUR_MS))
        return F.lpad(hour.cast("string"), 2, "0")
    return F.date_format(_local_wall_clock(ts_ms, tz), "HH")


# Instants whose date a DATE can hold, counted in 32-bit days; two days short at either end so that every zone's date fits.
FIRST_MS, LAST_MS = (2 - 2**31) * DAY_MS, (2**31 - 3) * DAY_MS


def has_date(ts_ms: Column | str) -> Column:
    """True when an epoch-millisecond value names an instant whose date a DATE can hold."""
    return _col(ts_ms).between(FIRST_MS, LAST_MS)


def millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(_col(ts))


# Local date-time text as the shop database writes it.
LOCAL_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def is_local_datetime(text: Column | str) -> Column:
    """True when text is exactly 'yyyy-MM-dd HH:mm:ss' naming a real instant."""
    text = _col(text)
    return (
        text.isNotNull()
        & (F.length(text) == 19)  # the pattern's end also matches before a last line feed
        & text.rlike(LOCAL_DATETIME_PATTERN)
        & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
        & (F.substring(text, 12, 2).cast("int") < 24)
        & (F.substring(text, 15, 2).cast("int") < 60)
        & (F.substring(text, 18, 2).cast("int") < 60)
    )


def text_date(text: Column | str) -> Column:
    """Date part of a validated local date-time text (no zone shift)."""
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def text_hour(text: Column | str) -> Column:
    """Two-digit hour of a validated local date-time text."""
    return F.substring(_col(text), 12, 2)


# A birthday or other plain date as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column | str) -> Column:
    """DATE of 'yyyy-MM-dd' text; NULL for anything else."""
    text = _col(text)
    return F.when(text.rlike(ISO_DATE_PATTERN) & (F.length(text) == 10), F.try_to_date(text, "yyyy-MM-dd"))


def age_in_years(as_of: Column | str, birthday_text: Column | str) -> Column:
    """Whole 365-day years from a birthday text to a date; 0 when unknown.

    Leap days are ignored on purpose: the shop's reports have always counted
    ages in 365-day years.
    """
    born = parse_iso_date(birthday_text)
    years = F.floor(F.datediff(_col(as_of), born) / F.lit(365)).cast("int")
    return F.coalesce(years, F.lit(0))
