"""Timestamps: UTC days of epoch milliseconds, and local AM/PM date-time text.

Meter exports write local date-times with Chinese AM/PM markers.

``2015-2-27 上午12:00:00`` is midnight: 上午 marks the morning (AM) and 下午 the
afternoon (PM) on a 12-hour clock. Spark's pattern parser refuses one-digit
months under ``MM`` and returns null on the markers, so the fields are taken
apart by a regular expression and rebuilt with ``try_make_timestamp``, which
also rejects dates that do not exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmend.functions.text import _col, strip_blank

AM_MARKER = "上午"
PM_MARKER = "下午"
_LOCAL_AMPM = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) (上午|下午)([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"


def parse_local_ampm_ms(c: Column | str, tz: str) -> Column:
    """Epoch milliseconds of the local time in zone ``tz``, or null."""
    t = strip_blank(_col(c))

    def part(i: int) -> Column:
        return F.regexp_extract(t, _LOCAL_AMPM, i)

    ok = t.rlike(_LOCAL_AMPM)
    hour12 = part(5).try_cast("int")
    minute = part(6).try_cast("int")
    second = part(7).try_cast("int")
    hour24 = F.when(part(4) == AM_MARKER, hour12 % 12).otherwise(hour12 % 12 + 12)
    in_range = hour12.between(1, 12) & (minute <= 59) & (second <= 59)
    ts = F.try_make_timestamp(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"),
        hour24, minute, second.cast("decimal(16,6)"), F.lit(tz),
    )
    return F.when(ok & in_range, F.unix_millis(ts))


DAY_MS = 86_400_000


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds; times before 1970 fall on the earlier day."""
    m = _col(ms)
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int"))
