"""Forecasting the monitored-queue backlog per loan type.

The backlog on a day is the number of monitored-queue visits of live details
that started on or before the day and had not been followed by the detail's
next queue entry by then (a last visit still flagged current stays open).
Visits are turned into +1 on their entry day and -1 on their exit day, summed
per (loan type, day) and accumulated over days, so the history costs one
aggregate over the visits and a window over days.  The forecast starts from the
last backlog and adds the mean change over as many days in the recent history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow import config
from loanflow.functions.timefn import date_lit
from loanflow.operators.calendar import business_calendar
from loanflow.operators.queues import live_details, queue_dwell_times
from loanflow.sources.schemas import K2


def backlog_history(queue_history: DataFrame, app_detail: DataFrame, first: _dt.date, last: _dt.date,
                    queues=config.MONITORED_QUEUES) -> DataFrame:
    """``loan_type_id, day, backlog`` for every day of ``[first, last]`` and loan types 1 and 2."""
    dwell = queue_dwell_times(queue_history).where(F.col("queue_id").isin(*queues))
    current = queue_history.where(F.col("is_current") == 1).select(*K2, "entry_id").distinct().withColumn("_open", F.lit(1))
    types = live_details(app_detail).groupBy(*K2).agg(F.min("loan_type_id").alias("loan_type_id"))
    visits = dwell.join(current, [*K2, "entry_id"], "left").join(types, list(K2)).where(
        F.col("loan_type_id").isin(config.CONSUMER, config.SMALL_BUSINESS)
    )
    start = F.col("entered_ts").cast(T.DateType())
    stop = F.when(F.col("next_entered_ts").isNotNull(), F.col("next_entered_ts").cast(T.DateType())) \
        .when(F.col("_open").isNull(), start)
    deltas = visits.select("loan_type_id", F.explode(F.array(
        F.struct(start.alias("day"), F.lit(1).alias("d")),
        F.struct(stop.alias("day"), F.lit(-1).alias("d")),
    )).alias("e")).where(F.col("e.day").isNotNull()).groupBy("loan_type_id", F.col("e.day").alias("day")).agg(
        F.sum("e.d").alias("d")
    )
    # Changes before the history starts are folded into its first day.
    folded = deltas.select("loan_type_id", F.greatest(F.col("day"), date_lit(first)).alias("day"), "d") \
        .where(F.col("day") <= date_lit(last)).groupBy("loan_type_id", "day").agg(F.sum("d").alias("d"))
    days = folded.sparkSession.range(1).select(F.explode(F.sequence(date_lit(first), date_lit(last))).alias("day"))
    grid = days.select("day", F.explode(F.array(F.lit(config.CONSUMER).cast("bigint"),
                                                F.lit(config.SMALL_BUSINESS).cast("bigint"))).alias("loan_type_id"))
    running = Window.partitionBy("loan_type_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(folded, ["loan_type_id", "day"], "left").select(
        "loan_type_id", "day", F.sum(F.coalesce("d", F.lit(0))).over(running).cast("bigint").alias("backlog")
    )


def queue_wait_forecast(spark: SparkSession, queue_history: DataFrame, app_detail: DataFrame, holiday: DataFrame,
                        as_of: _dt.datetime, history_days: int = 90, horizon: int = 10) -> DataFrame:
    """Backlog forecast for the next ``horizon`` business days after the as_of day, per loan type.

    Columns ``loan_type_id, day, horizon, forecast_backlog, last_backlog``.
    """
    last = as_of.date()
    first = last - _dt.timedelta(days=history_days - 1)
    hist = backlog_history(queue_history, app_detail, first, last)
    upcoming = business_calendar(spark, holiday, as_of).where(F.col("is_business") & (F.col("day") > date_lit(last)))
    steps = upcoming.select("day", F.row_number().over(Window.orderBy("day")).alias("horizon")).where(F.col("horizon") <= horizon).withColumn(
        "days", F.datediff("day", date_lit(last)))
    # One row per day of the history and forecast day.
    later = hist.select("loan_type_id", F.col("day").alias("then"), F.col("backlog").alias("reached"))
    changes = hist.crossJoin(F.broadcast(steps.select("days"))).withColumn("then", F.date_add("day", F.col("days"))).join(
        later, ["loan_type_id", "then"]).groupBy("loan_type_id", "days").agg(F.avg(F.col("reached") - F.col("backlog")).alias("change"))
    newest = hist.groupBy("loan_type_id").agg(F.max_by("backlog", "day").alias("last_backlog"))
    rows = steps.crossJoin(F.broadcast(newest)).join(changes, ["loan_type_id", "days"], "left")
    expected = F.col("last_backlog") + F.coalesce("change", F.lit(0.0))
    return rows.select("loan_type_id", "day", F.col("horizon").cast("int").alias("horizon"),
                       F.greatest(expected, F.lit(0.0)).cast("double").alias("forecast_backlog"), "last_backlog")
