"""Business-day calendar.

The calendar window is two years starting on January 1 of the year of
(as_of - 2 months).  Saturdays and Sundays inside the window and every active
holiday are non-business days.  Holidays are not limited to the window, so an
entry older than the window sees its holidays but not its weekends.

All calendar frames have at most one row per calendar day of a bounded span
(the window, or the span of the fixed holiday lookup), so they are broadcast to
the fact tables, which meet them through equi-joins on a day.
"""

from __future__ import annotations

import calendar as _cal
import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow import config
from loanflow.functions.timefn import date_lit, parts_to_date

_SATURDAY_SUNDAY = (1, 7)  # dayofweek() numbering: 1 = Sunday ... 7 = Saturday


def _shift_months(value: _dt.datetime, months: int) -> _dt.datetime:
    """Add calendar months, keeping the time and clamping to the month end."""
    index = value.year * 12 + (value.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    day = min(value.day, _cal.monthrange(year, month)[1])
    return value.replace(year=year, month=month, day=day)


def calendar_bounds(
    as_of: _dt.datetime,
    lookback_months: int = config.CALENDAR_LOOKBACK_MONTHS,
    years: int = config.CALENDAR_YEARS,
) -> tuple[_dt.date, _dt.date]:
    """Half-open calendar window ``[first, end)`` for a clock reading."""
    anchor = _shift_months(as_of, -lookback_months)
    first = _dt.date(anchor.year, 1, 1)
    end = _dt.date(anchor.year + years, 1, 1)
    return first, end


def date_spine(spark: SparkSession, first: _dt.date, end: _dt.date) -> DataFrame:
    """One row per day of ``[first, end)``: ``day_id`` (from 1), ``day``, ``day_name``."""
    last = end - _dt.timedelta(days=1)
    if last < first:
        schema = "day_id int, day date, day_name string"
        return spark.createDataFrame([], schema)
    days = spark.range(1).select(F.posexplode(F.sequence(date_lit(first), date_lit(last))).alias("pos", "day"))
    return days.select(
        (F.col("pos") + 1).cast("int").alias("day_id"),
        F.col("day"),
        F.date_format("day", "EEEE").alias("day_name"),
    )


def window_spine(spark: SparkSession, as_of: _dt.datetime, lookback_months: int = config.CALENDAR_LOOKBACK_MONTHS,
                 years: int = config.CALENDAR_YEARS) -> DataFrame:
    """``date_spine`` of the calendar window of ``as_of``."""
    first, end = calendar_bounds(as_of, lookback_months, years)
    return date_spine(spark, first, end)


def weekend_dates(spine: DataFrame) -> DataFrame:
    """Saturdays and Sundays of a spine, as ``day``."""
    return spine.where(F.dayofweek("day").isin(*_SATURDAY_SUNDAY)).select("day")


def holiday_dates(holiday: DataFrame) -> DataFrame:
    """Each active holiday row resolved to one date: ``holiday_name, day``.

    The date of ``begin_ts`` wins when it is set; otherwise the year, month and
    day parts, which give NULL when a part is NULL or the date is impossible.
    Repeated rows are kept; holidays do not recur.
    """
    return holiday.where(F.col("is_active") == 1).select("holiday_name", resolved_holiday_day().alias("day"))


def resolved_holiday_day() -> Column:
    """The one date a holiday row names: its begin date when set, else its year, month and day parts."""
    parts = parts_to_date(F.col("year_num"), F.col("month_num"), F.col("day_num"))
    return F.when(F.col("begin_ts").isNotNull(), F.col("begin_ts").cast(T.DateType())).otherwise(parts)


def non_business_dates(spark: SparkSession, holiday: DataFrame, as_of: _dt.datetime,
                       lookback_months: int = config.CALENDAR_LOOKBACK_MONTHS,
                       years: int = config.CALENDAR_YEARS) -> DataFrame:
    """Distinct non-business ``day`` values: window weekends plus active holidays.

    A holiday that resolves to NULL contributes one NULL row, which matches no day.
    """
    weekends = weekend_dates(window_spine(spark, as_of, lookback_months, years))
    return weekends.unionByName(holiday_dates(holiday).select("day")).distinct()


def _window_non_business(spark: SparkSession, holiday: DataFrame, as_of: _dt.datetime,
                         lookback_months: int, years: int) -> DataFrame:
    """Non-business dates inside the calendar window only.

    At most one row per window day (730 or 731), whatever the holiday table
    holds, so it is safe to broadcast.
    """
    first, end = calendar_bounds(as_of, lookback_months, years)
    nbd = non_business_dates(spark, holiday, as_of, lookback_months, years)
    return nbd.where((F.col("day") >= date_lit(first)) & (F.col("day") < date_lit(end)))


def business_calendar(spark: SparkSession, holiday: DataFrame, as_of: _dt.datetime,
                      lookback_months: int = config.CALENDAR_LOOKBACK_MONTHS,
                      years: int = config.CALENDAR_YEARS) -> DataFrame:
    """Every window day with its business flag and previous business day.

    Columns: ``day_id, day, day_name, is_business, previous_business_day,
    offset_days``.  The previous business day is the latest business day
    strictly before the day inside the window (NULL if none).
    """
    first, end = calendar_bounds(as_of, lookback_months, years)
    spine = date_spine(spark, first, end)
    nbd = _window_non_business(spark, holiday, as_of, lookback_months, years)
    flagged = spine.join(F.broadcast(nbd.withColumn("_nb", F.lit(True))), "day", "left").select(
        "day_id", "day", "day_name", F.col("_nb").isNull().alias("is_business")
    )
    # The spine is bounded by the window length, so one ordered partition is fine.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max(F.when(F.col("is_business"), F.col("day"))).over(before)
    return flagged.select(
        "day_id", "day", "day_name", "is_business",
        prev.alias("previous_business_day"),
        F.datediff(F.col("day"), prev).cast("int").alias("offset_days"),
    )


def previous_business_day(spark: SparkSession, holiday: DataFrame, as_of: _dt.datetime,
                          lookback_months: int = config.CALENDAR_LOOKBACK_MONTHS,
                          years: int = config.CALENDAR_YEARS) -> DataFrame:
    """One row: the latest window business day strictly before ``date(as_of)``.

    Columns ``previous_day, offset_days``; both NULL when the window has no
    such day.  The as_of date itself is never tested.
    """
    as_of_day = as_of.date()
    spine = window_spine(spark, as_of, lookback_months, years).where(F.col("day") < date_lit(as_of_day))
    nbd = _window_non_business(spark, holiday, as_of, lookback_months, years)
    business = spine.join(F.broadcast(nbd), "day", "left_anti")
    return business.agg(F.max("day").alias("previous_day")).select(
        "previous_day",
        F.datediff(date_lit(as_of_day), F.col("previous_day")).cast("int").alias("offset_days"),
    )


# Largest span, in days, of a day-count table that is broadcast to fact rows.
MAX_BROADCAST_DAYS = 400_000


class DayCounter:
    """Counts listed days at or before any date, for range counts.

    ``days`` holds the listed days (e.g. non-business dates); NULL days are
    ignored and repeats count once.  One small aggregate fixes the span
    ``[lo, hi]`` and the total; the counting table then has one row per day of
    that span, which is checked against ``MAX_BROADCAST_DAYS`` before it is
    broadcast.  Fact rows meet it through an equi-join on their day, and days
    outside the span are answered from the span's literals, so no inequality
    join is ever planned.
    """

    def __init__(self, days: DataFrame, bounds: tuple | None = None):
        self.listed = days.where(F.col("day").isNotNull()).select("day").distinct()
        if bounds is None:
            row = self.listed.agg(F.min("day").alias("lo"), F.max("day").alias("hi"), F.count("*").alias("n")).first()
            bounds = (row["lo"], row["hi"], int(row["n"]))
        self.lo, self.hi, self.total = bounds
        self.table = None
        if self.lo is not None:
            spine = self.listed.sparkSession.range(1).select(
                F.explode(F.sequence(date_lit(self.lo), date_lit(self.hi))).alias("day")
            )
            # The listed days are distinct days of [lo, hi], so the span bounds them as well as the table.
            span = (self.hi - self.lo).days + 1
            small = span <= MAX_BROADCAST_DAYS
            hits = self.listed.withColumn("_hit", F.lit(1))
            marked = spine.join(F.broadcast(hits) if small else hits, "day", "left")
            # One row per day of the span: a single ordered partition of at most a few thousand
            # years of days, which stays far below a task's memory even past the broadcast limit.
            running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            table = marked.select("day", F.sum(F.coalesce("_hit", F.lit(0))).over(running).cast("int").alias("cum"))
            self.table = F.broadcast(table) if small else table

    def attach(self, df: DataFrame, day: Column, out: str) -> DataFrame:
        """Add column ``out`` = number of listed days <= ``day`` (NULL day gives NULL)."""
        if self.table is None:
            return df.withColumn(out, F.when(day.isNotNull(), F.lit(0)))
        key = f"_{out}_day"
        keyed = df.withColumn(key, day)
        lookup = self.table.select(F.col("day").alias(key), F.col("cum").alias(f"_{out}_cum"))
        joined = keyed.join(lookup, key, "left")
        value = (
            F.when(F.col(key).isNull(), F.lit(None).cast("int"))
            .when(F.col(key) < date_lit(self.lo), F.lit(0))
            .when(F.col(key) > date_lit(self.hi), F.lit(self.total))
            .otherwise(F.col(f"_{out}_cum"))
        )
        return joined.withColumn(out, value).drop(key, f"_{out}_cum")


class CalendarFacts:
    """Every calendar scalar a report needs for one clock, from one small aggregate.

    Computes, in a single job over the window spine and the holiday lookup:
    the span and number of non-business dates, how many fall on or before the
    as_of day, the span and number of window business days, and the previous
    business day of the as_of day.  It then offers range counters for
    non-business dates and for business days without further scalar jobs.
    """

    def __init__(self, spark: SparkSession, holiday: DataFrame, as_of: _dt.datetime,
                 lookback_months: int = config.CALENDAR_LOOKBACK_MONTHS, years: int = config.CALENDAR_YEARS):
        self.as_of = as_of
        day0 = date_lit(as_of.date())
        first, end = calendar_bounds(as_of, lookback_months, years)
        # The window spine and the resolved holidays are built once; every frame below derives from them.
        window = date_spine(spark, first, end).select("day")
        holidays = holiday_dates(holiday).where(F.col("day").isNotNull()).select("day")
        spine = window.select("day", F.lit(True).alias("in_window"),
                              F.dayofweek("day").isin(*_SATURDAY_SUNDAY).alias("off"))
        days = spine.unionByName(holidays.select("day", F.lit(False).alias("in_window"), F.lit(True).alias("off"))) \
            .groupBy("day").agg(F.max("in_window").alias("in_window"), F.max("off").alias("off"))
        nbd = weekend_dates(window).unionByName(holidays).distinct()
        business = F.col("in_window") & ~F.col("off")
        row = days.agg(
            F.min(F.when(F.col("off"), F.col("day"))).alias("nb_lo"),
            F.max(F.when(F.col("off"), F.col("day"))).alias("nb_hi"),
            F.count_if(F.col("off")).alias("nb_n"),
            F.count_if(F.col("off") & (F.col("day") <= day0)).alias("nb_upto"),
            F.min(F.when(business, F.col("day"))).alias("b_lo"),
            F.max(F.when(business, F.col("day"))).alias("b_hi"),
            F.count_if(business).alias("b_n"),
            F.max(F.when(business & (F.col("day") < day0), F.col("day"))).alias("previous_day"),
        ).first()
        self.non_business_upto_as_of = int(row["nb_upto"])
        self.previous_business_day: _dt.date | None = row["previous_day"]
        self.offset_days = (as_of.date() - self.previous_business_day).days if self.previous_business_day else None
        self.non_business = DayCounter(nbd, (row["nb_lo"], row["nb_hi"], int(row["nb_n"])))
        # Non-business dates inside the window: at most one row per window day, so safe to broadcast.
        window_nbd = nbd.where((F.col("day") >= date_lit(first)) & (F.col("day") < date_lit(end)))
        window_business = window.join(F.broadcast(window_nbd), "day", "left_anti")
        self.business = DayCounter(window_business, (row["b_lo"], row["b_hi"], int(row["b_n"])))


def non_business_day_count(spark: SparkSession, df: DataFrame, ts_col: str, holiday: DataFrame,
                           as_of: _dt.datetime, out: str = "nbd_count",
                           lookback_months: int = config.CALENDAR_LOOKBACK_MONTHS,
                           years: int = config.CALENDAR_YEARS, facts: CalendarFacts | None = None) -> DataFrame:
    """Add ``out``: non-business dates between ``date(ts_col)`` and ``date(as_of)``, both included.

    NULL times and entries after the as_of day count 0.
    """
    facts = facts or CalendarFacts(spark, holiday, as_of, lookback_months, years)
    entry_day = F.col(ts_col).cast(T.DateType())
    with_before = facts.non_business.attach(df, F.date_sub(entry_day, 1), f"_{out}_before")
    count = F.when(
        entry_day.isNull() | (entry_day > date_lit(as_of.date())), F.lit(0)
    ).otherwise(F.lit(facts.non_business_upto_as_of) - F.col(f"_{out}_before"))
    return with_before.withColumn(out, count.cast("int")).drop(f"_{out}_before")


def business_days_between(spark: SparkSession, df: DataFrame, start_col: str, end_col: str, holiday: DataFrame,
                          as_of: _dt.datetime, out: str = "days",
                          lookback_months: int = config.CALENDAR_LOOKBACK_MONTHS,
                          years: int = config.CALENDAR_YEARS) -> DataFrame:
    """Add ``out``: window business days d with date(start) < d <= date(end).

    Negative with the same rule when the end precedes the start; NULL when
    either time is NULL.
    """
    counter = CalendarFacts(spark, holiday, as_of, lookback_months, years).business
    start_day = F.col(start_col).cast(T.DateType())
    end_day = F.col(end_col).cast(T.DateType())
    staged = counter.attach(counter.attach(df, start_day, f"_{out}_s"), end_day, f"_{out}_e")
    return staged.withColumn(out, (F.col(f"_{out}_e") - F.col(f"_{out}_s")).cast("int")).drop(f"_{out}_s", f"_{out}_e")
