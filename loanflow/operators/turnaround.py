"""How long decisions take, in business days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanflow import config
from loanflow.functions.timefn import month_label, weekdays_upto
from loanflow.operators.applications import application_start, decision_period
from loanflow.operators.calendar import DayCounter, holiday_dates
from loanflow.operators.queues import live_details
from loanflow.sources.schemas import K2

_SATURDAY_SUNDAY = (1, 7)


def add_business_days(df: DataFrame, start: Column, end: Column, holiday: DataFrame, out: str) -> DataFrame:
    """Add ``out``: Mondays to Fridays after ``start`` up to ``end`` that are no holidays; 0 if ``end`` isn't later.

    Weekdays are counted in closed form, so years outside any calendar table
    count alike; holidays are counted by two lookups in their running count.
    """
    days = holiday_dates(holiday).where(~F.dayofweek("day").isin(*_SATURDAY_SUNDAY)).select("day")
    counter = DayCounter(days)
    staged = counter.attach(counter.attach(df, start, "_from"), end, "_to")
    passed = weekdays_upto(end) - weekdays_upto(start) - (F.col("_to") - F.col("_from"))
    return staged.withColumn(out, F.when(end > start, passed).otherwise(F.lit(0)).cast("int")).drop("_from", "_to")


def exact_ranks(df: DataFrame, group: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """``details`` rows per group and, for each percentage, the smallest value that so many of them don't exceed.

    Rows are counted per distinct value first, so only those counts are ordered.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*group).orderBy(value))
    counts = counts.withColumns({"_upto": upto, "_all": F.sum("_n").over(Window.partitionBy(*group))})
    return counts.groupBy(*group).agg(F.sum("_n").cast("bigint").alias("details"), *[
        F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * p, F.col(value))).alias(name) for name, p in percents.items()])


def decision_turnaround(app_detail: DataFrame, app_dates: DataFrame, app_status: DataFrame, code_list: DataFrame,
                        holiday: DataFrame) -> DataFrame:
    """Business days from a detail's earliest start to its earliest decision, per decision month and loan type.

    Columns ``decision_month, loan_type_id, details, median_days, p90_days``.
    A detail with rows of both loan types counts in both; one without a start
    or a decision time is left out.
    """
    started = application_start(app_detail, app_dates).groupBy(*K2).agg(F.min("start_ts").alias("started"))
    decided = decision_period(app_status, code_list).groupBy(*K2).agg(F.min("adjusted_ts").alias("decided"))
    types = live_details(app_detail).where(F.col("loan_type_id").isin(config.CONSUMER, config.SMALL_BUSINESS)).select(
        *K2, "loan_type_id").distinct()
    spans = started.join(decided, list(K2)).where(F.col("started").isNotNull() & F.col("decided").isNotNull())
    timed = add_business_days(spans, F.col("started").cast("date"), F.col("decided").cast("date"), holiday, "days")
    rows = timed.join(types, list(K2)).select(month_label(F.col("decided")).alias("decision_month"), "loan_type_id", "days")
    return exact_ranks(rows, ["decision_month", "loan_type_id"], "days", {"median_days": 50, "p90_days": 90})
