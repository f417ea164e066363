"""Time expressions.

All times are ``timestamp_ntz`` wall-clock values.  The helpers here stay in
that type, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = _dt.datetime(1970, 1, 1)
_MICROS = 1_000_000
DAY_SECONDS = 86_400
# Elapsed seconds are rounded to days through three decimal steps (four, then
# three places, then none).  Taken together they move a day up once the
# remainder reaches 43,153 s, which is the same as adding 43,247 s and
# truncating: 86,400 - 43,153 = 43,247.
ROUNDING_OFFSET = 43_247


def ts_lit(value: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, free of any zone conversion."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast(T.TimestampNTZType())


def date_lit(value: _dt.date | str) -> Column:
    """A ``date`` literal."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast(T.DateType())


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, rounded down (a ``bigint``)."""
    micros = F.timestamp_diff("MICROSECOND", ts_lit(_EPOCH), ts)
    # Subtracting the remainder first keeps the division exact in bigint range.
    return ((micros - F.pmod(micros, F.lit(_MICROS))) / F.lit(_MICROS)).cast("bigint")


def python_epoch_seconds(value: _dt.datetime) -> int:
    """``epoch_seconds`` of a Python datetime, for clock literals."""
    delta = value - _EPOCH
    return delta.days * DAY_SECONDS + delta.seconds


def elapsed_days(entered_ts: Column, as_of: _dt.datetime) -> Column:
    """Whole days from ``entered_ts`` to the clock, as ``decimal(7,0)``.

    Seconds are counted as second boundaries crossed (both ends truncated to
    whole seconds), negative for future entries; days are
    ``sign(s) * floor((|s| + 43247) / 86400)``.  NULL stays NULL.
    """
    s = F.lit(python_epoch_seconds(as_of)) - epoch_seconds(entered_ts)
    whole = F.floor((F.abs(s) + F.lit(ROUNDING_OFFSET)) / F.lit(DAY_SECONDS)).cast("bigint")
    signed = F.when(s < 0, -whole).otherwise(whole)
    return signed.cast(T.DecimalType(7, 0))


def month_label(ts: Column) -> Column:
    """English three-letter month and four-digit year, e.g. ``Jul 2018``."""
    return F.date_format(ts, "MMM yyyy")


def parts_to_date(year: Column, month: Column, day: Column) -> Column:
    """Date from year, month and day parts; NULL if a part is NULL or the date is impossible."""
    text = F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))
    parsed = F.try_to_date(text, "y-M-d")
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(), parsed)


def on_day(ts: Column, day: Column) -> Column:
    """``ts`` falls on calendar ``day``, as a half-open range so it can prune."""
    start = day.cast(T.TimestampNTZType())
    return (ts >= start) & (ts < F.date_add(day, 1).cast(T.TimestampNTZType()))


def weekdays_upto(day: Column) -> Column:
    """Mondays to Fridays from a fixed Monday up to and including ``day``, for differences between two days of any years."""
    # 1969-12-29, three days before day 0, was a Monday.
    n = F.unix_date(day).cast("bigint") + F.lit(4)
    rest = F.pmod(n, F.lit(7))
    return (((n - rest) / F.lit(7)).cast("bigint") * 5 + F.least(rest, F.lit(5))).cast("bigint")
