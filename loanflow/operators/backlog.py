"""What waited in the work queues on past days, from entry and exit times.

A visit waits on a span of days.  Visits are first counted per (loan type,
entry day, span), a table whose size is bounded by the calendar and not by the
visits.  Each span is then cut into aligned blocks of 1, 2, 4, ... days, at most
two of each length, and the blocks are aggregated; a day finds everything that
waited on it in the few blocks that contain it.  No row is made per visit and day.

The business-day age of a visit splits into a part of the report day and a part
of the entry: ``(D - nb(D)) + (shift - E + nb(E - 1))`` for report day number
``D``, entry day number ``E``, ``nb`` the non-business dates up to a day and
``shift`` -1, 0 or 1 by the rounding of the times of day.  So the largest age of
a day is that of the block with the largest entry part.  ``nb`` counts weekends
inside the calendar window only, and the window moves with the report day;
spans are therefore also cut where the window changes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanflow import config, session
from loanflow.functions.timefn import date_lit, elapsed_days, ts_lit
from loanflow.operators.calendar import holiday_dates
from loanflow.operators.queues import live_details, queue_names
from loanflow.sources.schemas import K2

_SATURDAY_SUNDAY = (1, 7)


def visits_with_exit(queue_history: DataFrame, queue_exit: DataFrame) -> DataFrame:
    """Distinct visits with a time of entry and their recorded ``exited_ts`` (NULL if none)."""
    visits = queue_history.where(F.col("entered_ts").isNotNull()).distinct()
    exits = queue_exit.where(F.col("exited_ts").isNotNull()).select("entry_id", "exited_ts").distinct()
    return visits.join(exits, "entry_id", "left")


def monitored_visits(queue_history: DataFrame, queue_exit: DataFrame, code_list: DataFrame,
                     queues=config.MONITORED_QUEUES) -> DataFrame:
    """``visits_with_exit`` of the given queues, as far as the code list knows them."""
    known = queue_names(code_list).select("queue_id")
    chosen = queue_history.where(F.col("queue_id").isin(*queues)).join(F.broadcast(known), "queue_id", "left_semi")
    return visits_with_exit(chosen, queue_exit)


def _day_at(ts: Column, clock: _dt.time, inclusive: bool) -> Column:
    """Number of the first day whose clock time is at (``inclusive``) or else after ``ts``."""
    on_day = ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(clock.hour), F.lit(clock.minute), F.lit(clock.second + clock.microsecond / 1e6))
    same = (ts <= on_day) if inclusive else (ts < on_day)
    return F.unix_date(ts.cast("date")) + F.when(same, 0).otherwise(1)


def window_year(day: Column, lookback_months: int = config.CALENDAR_LOOKBACK_MONTHS) -> Column:
    """First year of the calendar window of a report on ``day``."""
    return F.year(F.add_months(day, -lookback_months))


def waiting_spans(visits: DataFrame, app_detail: DataFrame, first: _dt.date, last: _dt.date, clock: _dt.time) -> DataFrame:
    """Number of visits (``n``) per loan type, entry day, rounding shift and span of waiting days ``lo`` to ``hi``.

    Days are numbers since 1970-01-01, cut to the range.  A visit without exit
    waits to the end if it is flagged current, and never otherwise.
    """
    types = live_details(app_detail).where(F.col("loan_type_id").isin(config.CONSUMER, config.SMALL_BUSINESS)).select(
        *K2, "loan_type_id").distinct()
    low, high = F.unix_date(date_lit(first)), F.unix_date(date_lit(last))
    until = F.when(F.col("exited_ts").isNotNull(), _day_at(F.col("exited_ts"), clock, True) - 1).when(F.col("is_current") == 1, high)
    # The rounding of the elapsed time does not depend on the day: whole days come out as whole days.
    entered = F.col("entered_ts")
    later = _dt.datetime.combine(_dt.date(2000, 1, 3), clock)
    time_of_day = ts_lit("2000-01-01 00:00:00") + (entered - entered.cast("date").cast("timestamp_ntz"))
    spans = visits.select(
        *K2, F.unix_date(entered.cast("date")).alias("entry_day"), (elapsed_days(time_of_day, later) - 2).cast("int").alias("shift"),
        F.greatest(_day_at(entered, clock, True), low).alias("lo"), F.least(until, high).alias("hi"),
        until.alias("until"),
    ).where(F.col("until").isNotNull() & (F.col("lo") <= F.col("hi")))
    return spans.join(types, list(K2)).groupBy("loan_type_id", "entry_day", "shift", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))


def _blocks(lo: Column, hi: Column, levels: int) -> Column:
    """The aligned blocks of 2^level days that together are exactly the days ``lo`` to ``hi``, as an array."""
    found = []
    for level in range(levels):
        size = 1 << level
        a, b = F.floor((lo + (size - 1)) / size), F.floor((hi + 1) / size)
        odd_a = F.pmod(a, F.lit(2))
        block = lambda at: F.struct(F.lit(level).alias("level"), at.cast("bigint").alias("block"))
        found += [F.when((odd_a == 1) & (a < b), block(a)), F.when((F.pmod(b, F.lit(2)) == 1) & (a + odd_a < b), block(b - 1))]
    return F.array_compact(F.array(*found))


def non_business_upto(windows: DataFrame, bounds: DataFrame, holiday: DataFrame, years: int = config.CALENDAR_YEARS) -> DataFrame:
    """``window_year, day, nb``: non-business dates from ``from_day`` up to each day until ``to_day``, as seen by each window."""
    off = holiday_dates(holiday).where(F.col("day").isNotNull()).select("day", F.lit(1).alias("off")).distinct()
    days = bounds.select(F.explode(F.sequence("from_day", "to_day")).alias("day")).join(F.broadcast(off), "day", "left")
    in_window = F.year("day").between(F.col("window_year"), F.col("window_year") + (years - 1))
    closed = F.col("off").isNotNull() | (F.dayofweek("day").isin(*_SATURDAY_SUNDAY) & in_window)
    running = Window.partitionBy("window_year").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.crossJoin(F.broadcast(windows)).select(
        "window_year", F.unix_date("day").alias("day"), F.sum(closed.cast("int")).over(running).alias("nb"))


def queue_backlog_history(spark: SparkSession, queue_history: DataFrame, queue_exit: DataFrame, code_list: DataFrame,
                          app_detail: DataFrame, holiday: DataFrame, first: _dt.date, last: _dt.date,
                          clock: _dt.time = _dt.time(14), queues=config.MONITORED_QUEUES) -> DataFrame:
    """Visits waiting at the clock time of every day of ``[first, last]``, per loan type 1 and 2.

    Columns ``day, loan_type_id, waiting, oldest_entry_day, max_age``; both
    types have a row on every day, with NULL day and age when nothing waits.
    """
    session.ensure_checkpoint_dir(spark)
    spans = waiting_spans(monitored_visits(queue_history, queue_exit, code_list, queues), app_detail, first, last, clock).checkpoint()
    days = spark.range(1).select(F.explode(F.sequence(date_lit(first), date_lit(last))).alias("date")).select(
        F.unix_date("date").alias("day"), window_year(F.col("date")).alias("window_year"))
    windows = days.groupBy("window_year").agg(F.min("day").alias("window_lo"), F.max("day").alias("window_hi"))
    bounds = spans.agg(F.date_from_unix_date(F.coalesce(F.min("entry_day") - 1, F.lit((first - _dt.date(1970, 1, 1)).days))).alias("from_day"),
                       date_lit(last).alias("to_day"))
    nb = non_business_upto(windows.select("window_year"), bounds, holiday)

    levels = max((last - first).days + 1, 1).bit_length()
    year = lambda number: window_year(F.date_from_unix_date(number))
    cut = spans.withColumn("window_year", F.explode(F.sequence(year(F.col("lo")), year(F.col("hi"))))).join(F.broadcast(windows), "window_year")
    aged = cut.join(nb.withColumn("day", F.col("day") + 1), (F.col("entry_day") == F.col("day")) & (cut["window_year"] == nb["window_year"]))
    blocks = aged.select(
        "loan_type_id", cut["window_year"], "n", "entry_day", (F.col("shift") - F.col("entry_day") + F.col("nb")).alias("entry_part"),
        F.explode(_blocks(F.greatest("lo", "window_lo"), F.least("hi", "window_hi"), levels)).alias("b"),
    ).groupBy("loan_type_id", "window_year", "b.level", "b.block").agg(
        F.sum("n").alias("n"), F.min("entry_day").alias("entry_day"), F.max("entry_part").alias("entry_part"))

    places = F.array(*[F.struct(F.lit(i).alias("level"), F.floor(F.col("day") / (1 << i)).alias("block")) for i in range(levels)])
    types = F.array(F.lit(config.CONSUMER).cast("bigint"), F.lit(config.SMALL_BUSINESS).cast("bigint"))
    grid = days.join(nb, ["window_year", "day"]).withColumn("loan_type_id", F.explode(types)).withColumn("b", F.explode(places)).select(
        "*", "b.level", "b.block").drop("b")
    return grid.join(blocks, ["loan_type_id", "window_year", "level", "block"], "left").groupBy("day", "loan_type_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("waiting"), F.min("entry_day").alias("entry_day"),
        F.max(F.col("day") - F.col("nb") + F.col("entry_part")).alias("age"),
    ).select(F.date_from_unix_date("day").alias("day"), "loan_type_id", "waiting",
             F.date_from_unix_date("entry_day").alias("oldest_entry_day"), F.col("age").cast("int").alias("max_age"))


def queue_exit_times(queue_history: DataFrame, queue_exit: DataFrame) -> DataFrame:
    """How long each visit with a recorded exit stayed, and whether its detail entered a queue after it.

    ``stay_seconds`` counts complete seconds and is NULL when the exit lies
    before the entry.  The last visit of a detail, by time of entry and entry
    id, has no next entry; it is found by a grouped maximum, so a detail with
    very many visits is not sorted.
    """
    visits = visits_with_exit(queue_history, queue_exit)
    place = F.struct("entered_ts", "entry_id")
    newest = queue_history.where(F.col("entered_ts").isNotNull()).groupBy(*K2).agg(F.max(place).alias("newest"))
    stay = F.when(F.col("exited_ts") >= F.col("entered_ts"), F.timestamp_diff("SECOND", F.col("entered_ts"), F.col("exited_ts")))
    return visits.where(F.col("exited_ts").isNotNull()).join(newest, list(K2)).select(
        "entry_id", *K2, "queue_id", "entered_ts", "exited_ts", stay.cast("bigint").alias("stay_seconds"),
        (place < F.col("newest")).alias("has_next_entry"))


def queue_status_reconciliation(queue_history: DataFrame, queue_exit: DataFrame, code_list: DataFrame, app_detail: DataFrame,
                                as_of: _dt.datetime, queues=config.MONITORED_QUEUES) -> DataFrame:
    """Visits that the status report counts otherwise than once for each loan type in which they really waited.

    ``counted`` is how often the report counts the visit, by its flag and with
    all repeated rows; ``waiting`` is 1 if it waited at the clock time by entry
    and exit.  ``reason`` is ``not_entered``, ``left``, ``not_flagged`` or
    ``repeated``.  The sum of ``waiting - counted`` is the difference between the
    backlog and the report.
    """
    known = queue_names(code_list).select("queue_id")
    visits = queue_history.where(F.col("queue_id").isin(*queues)).join(F.broadcast(known), "queue_id", "left_semi").groupBy(
        *queue_history.columns).agg(F.count(F.lit(1)).alias("copies"))
    exits = queue_exit.where(F.col("exited_ts").isNotNull()).select("entry_id", "exited_ts").distinct()
    types = live_details(app_detail).where(F.col("loan_type_id").isin(config.CONSUMER, config.SMALL_BUSINESS)).groupBy(
        *K2, "loan_type_id").agg(F.count(F.lit(1)).alias("rows"))
    now, entered = ts_lit(as_of), F.coalesce(F.col("entered_ts") <= ts_lit(as_of), F.lit(False))
    flagged = F.coalesce(F.col("is_current") == 1, F.lit(False))
    waits = entered & F.when(F.col("exited_ts").isNotNull(), F.col("exited_ts") > now).otherwise(flagged)
    rows = visits.join(exits, "entry_id", "left").join(types, list(K2)).select(
        "entry_id", "loan_type_id", *K2, "queue_id", "entered_ts", "exited_ts",
        F.when(flagged, F.col("copies") * F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("counted"),
        F.when(waits, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("waiting"))
    reason = (F.when((F.col("waiting") == 0) & ~entered, "not_entered").when(F.col("waiting") == 0, "left")
              .when(F.col("counted") == 0, "not_flagged").otherwise("repeated"))
    return rows.where("counted <> waiting").withColumn("reason", reason)
