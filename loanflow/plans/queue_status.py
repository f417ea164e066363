"""Queue status report: one row describing the monitored work queues.

How many consumer (DLC) and small-business (SBLC) applications wait in the
monitored queues, how old the oldest is in business days, and how many
arrived on the previous business day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow import config, session
from loanflow.config import QueueStatusConfig
from loanflow.functions.timefn import DAY_SECONDS, ROUNDING_OFFSET, date_lit, ts_lit
from loanflow.operators import calendar as cal
from loanflow.operators.backlog import non_business_upto, window_year
from loanflow.operators.intake import intake_counts
from loanflow.operators.queues import live_details, queue_names, queue_snapshot
from loanflow.sources.schemas import K2

REPORT_COLUMNS = (
    "date", "dlc_re_secured", "dlc_quick_loans_cc", "dlc_total_apps", "dlc_oldest_app", "dlc_oldest_in_queue",
    "sblc_re_secured", "sblc_non_re", "sblc_total_apps", "sblc_oldest_app", "sblc_oldest_in_queue",
    "dlc_total_apps_previous_day", "sblc_total_apps_previous_day", "previous_business_day",
)


def previous_business_day_of(spark: SparkSession, holiday: DataFrame, as_of: _dt.datetime,
                             cfg: QueueStatusConfig = QueueStatusConfig()) -> _dt.date | None:
    """The previous business day of the clock as a Python date (one tiny aggregate)."""
    return cal.CalendarFacts(spark, holiday, as_of, cfg.lookback_months, cfg.years).previous_business_day


def queue_status_report(spark: SparkSession, queue_history: DataFrame, code_list: DataFrame, app_detail: DataFrame,
                        app_dates: DataFrame, app_status: DataFrame, holiday: DataFrame,
                        as_of: _dt.datetime = config.DEFAULT_AS_OF,
                        cfg: QueueStatusConfig = QueueStatusConfig()) -> DataFrame:
    """The one-row report (columns ``REPORT_COLUMNS``), always exactly one row.

    The snapshot rows and the previous-day intake counts (one row per loan
    type) are tagged and unioned so that a single global aggregate computes
    every column: each partition pre-aggregates and only one row per partition
    reaches the final step.
    """
    facts = cal.CalendarFacts(spark, holiday, as_of, cfg.lookback_months, cfg.years)
    prev_day = facts.previous_business_day
    snapshot = queue_snapshot(spark, queue_history, code_list, app_detail, holiday, as_of, cfg.queues,
                              cfg.lookback_months, cfg.years, facts)
    snap = snapshot.select(F.lit(True).alias("in_queue"), "loan_type_id", "product_id", "entry_day", "age",
                           F.lit(1).cast("bigint").alias("n"))
    if prev_day is None:
        intake = snap.where(F.lit(False))
    else:
        intake = intake_counts(app_detail, app_dates, app_status, code_list, prev_day, cfg.excluded_decisions).select(
            F.lit(False).alias("in_queue"), "loan_type_id",
            F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast(T.DateType()).alias("entry_day"),
            F.lit(None).cast("int").alias("age"), F.col("intake").alias("n"),
        )
    rows = snap.unionByName(intake)
    q, i = F.col("in_queue"), ~F.col("in_queue")
    aggs = []
    for t, label, other in ((config.CONSUMER, "dlc", "quick_loans_cc"), (config.SMALL_BUSINESS, "sblc", "non_re")):
        is_t = F.col("loan_type_id") == t
        secured = F.col("product_id").isin(*cfg.re_secured[t])
        aggs += [
            F.count_if(q & is_t & secured).alias(f"{label}_re_secured"),
            F.count_if(q & is_t & F.col("product_id").isNotNull() & ~secured).alias(f"{label}_{other}"),
            F.count_if(q & is_t).alias(f"{label}_total_apps"),
            F.min(F.when(q & is_t, F.col("entry_day"))).alias(f"{label}_oldest_app"),
            F.max(F.when(q & is_t, F.col("age"))).cast("int").alias(f"{label}_oldest_in_queue"),
        ]
    # Intake rows arrive counted per loan type, so the previous-day columns add up their counts.
    aggs += [
        F.coalesce(F.sum(F.when(i & (F.col("loan_type_id") == t), F.col("n"))), F.lit(0)).cast("bigint").alias(name)
        for t, name in ((config.CONSUMER, "dlc_total_apps_previous_day"),
                        (config.SMALL_BUSINESS, "sblc_total_apps_previous_day"))
    ]
    shown = as_of + _dt.timedelta(hours=cfg.display_offset_hours)
    prev_text = prev_day.isoformat() if prev_day is not None else None
    return rows.agg(*aggs).select(
        ts_lit(shown).alias("date"), *[c for c in REPORT_COLUMNS[1:-1]],
        F.lit(prev_text).cast("string").alias("previous_business_day"),
    )


def tables_for(extracts) -> dict:
    """The six extracts the report reads, from an ``Extracts`` accessor."""
    return {n: extracts.table(n) for n in ("queue_history", "code_list", "app_detail", "app_dates", "app_status", "holiday")}


def write_report(report: DataFrame, output_path: str) -> DataFrame:
    """Store a report as a parquet table at a new path and return the stored rows."""
    report.write.mode("errorifexists").parquet(output_path)
    # The schema is known, so the read-back needs no footer inference.
    return report.sparkSession.read.schema(report.schema).parquet(output_path)


def entries_by_day(t: dict, clock: _dt.time, cfg: QueueStatusConfig) -> DataFrame:
    """What the status report counts, per loan type and day of entry: ``rows``, ``secured`` and ``other``.

    Ages at the clock time of any day need no more of the time of entry than
    whether it is ``later`` than the clock, and by how much whole days are
    rounded up if the entry is past (``up``) or still to come (``up_to_come``).
    """
    current = t["queue_history"].where((F.col("is_current") == 1) & F.col("queue_id").isin(*cfg.queues)).select(*K2, "queue_id", "entered_ts")
    details = live_details(t["app_detail"]).select(*K2, "loan_type_id", "product_id")
    rows = current.join(queue_names(t["code_list"]), "queue_id").join(details, list(K2)).where(F.col("loan_type_id").isin(*cfg.re_secured))
    secured = F.lit(False)
    for loan_type, products in cfg.re_secured.items():
        secured = F.when(F.col("loan_type_id") == loan_type, F.col("product_id").isin(*products)).otherwise(secured)
    seconds = F.hour("entered_ts") * 3600 + F.minute("entered_ts") * 60 + F.second("entered_ts")
    at = clock.hour * 3600 + clock.minute * 60 + clock.second
    up = lambda s: F.floor((s + ROUNDING_OFFSET) / DAY_SECONDS)
    return rows.groupBy("loan_type_id", F.unix_date(F.col("entered_ts").cast("date")).alias("entry_day"), (seconds > at).alias("later"),
                        up(at - seconds).alias("up"), up(seconds - at).alias("up_to_come")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(secured).alias("secured"), F.count_if(~secured).alias("other"))


def daily_status(spark: SparkSession, t: dict, days: list[_dt.date], clock: _dt.time, cfg: QueueStatusConfig) -> DataFrame:
    """``report_day`` and the report's columns for the clock time of each of ``days``, from one pass over the extracts.

    Visits and intake are first counted per day, so the report days meet tables
    whose size is bounded by the calendar.
    """
    session.ensure_checkpoint_dir(spark)
    entries = entries_by_day(t, clock, cfg).checkpoint()
    wanted = spark.createDataFrame([(d,) for d in days], "report_day date").select(
        "report_day", F.unix_date("report_day").alias("day"), window_year(F.col("report_day"), cfg.lookback_months).alias("window_year"))
    windows = wanted.select("window_year").distinct()
    start = F.unix_date(F.make_date(window_year(date_lit(min(days)), cfg.lookback_months), F.lit(1), F.lit(1)))
    bounds = entries.agg(F.date_from_unix_date(F.least(F.min("entry_day"), start) - 1).alias("from_day"), date_lit(max(days)).alias("to_day"))
    nb = non_business_upto(windows, bounds, t["holiday"], cfg.years)

    before = Window.partitionBy("window_year").orderBy("day")
    date = F.date_from_unix_date("day")
    is_open = (F.col("nb") == F.lag("nb").over(before)) & F.year(date).between(F.col("window_year"), F.col("window_year") + (cfg.years - 1))
    calendar = nb.withColumn("open_day", F.when(is_open, date)).withColumn(
        "previous", F.max("open_day").over(before.rowsBetween(Window.unboundedPreceding, -1)))
    wanted = wanted.join(calendar.drop("open_day"), ["window_year", "day"]).withColumnRenamed("nb", "nb_day")

    seen = nb.select("window_year", (F.col("day") + 1).alias("entry_day"), F.col("nb").alias("nb_before"))
    rows = wanted.join(entries.crossJoin(F.broadcast(windows)).join(seen, ["window_year", "entry_day"], "left"), "window_year", "left")
    apart = F.col("day") - F.col("entry_day")
    to_come = (apart < 0) | ((apart == 0) & F.col("later"))
    closed = F.when(apart < 0, F.lit(0)).otherwise(F.col("nb_day") - F.col("nb_before"))
    rows = rows.withColumn("age", F.when(to_come, apart - F.col("up_to_come")).otherwise(apart + F.col("up")) - closed)

    intake = intake_counts(t["app_detail"], t["app_dates"], t["app_status"], t["code_list"], None, cfg.excluded_decisions)
    intake = intake.groupBy(F.col("day").alias("previous")).pivot("loan_type_id", [config.CONSUMER, config.SMALL_BUSINESS]).agg(F.sum("intake"))
    columns = []
    for loan_type, label, other in ((config.CONSUMER, "dlc", "quick_loans_cc"), (config.SMALL_BUSINESS, "sblc", "non_re")):
        own = lambda name, t=loan_type: F.when(F.col("loan_type_id") == t, F.col(name))
        count = lambda name: F.coalesce(F.sum(own(name)), F.lit(0)).cast("bigint")
        columns += [count("secured").alias(f"{label}_re_secured"), count("other").alias(f"{label}_{other}"), count("rows").alias(f"{label}_total_apps"),
                    F.date_from_unix_date(F.min(own("entry_day"))).alias(f"{label}_oldest_app"), F.max(own("age")).cast("int").alias(f"{label}_oldest_in_queue")]
    shown = F.make_dt_interval(F.lit(0), F.lit(clock.hour + cfg.display_offset_hours), F.lit(clock.minute), F.lit(clock.second + clock.microsecond / 1e6))
    arrived = lambda loan_type: F.coalesce(F.col(str(loan_type)), F.lit(0)).cast("bigint")
    return rows.groupBy("report_day", "previous").agg(*columns).join(intake, "previous", "left").withColumns({
        "date": F.col("report_day").cast("timestamp_ntz") + shown, "dlc_total_apps_previous_day": arrived(config.CONSUMER),
        "sblc_total_apps_previous_day": arrived(config.SMALL_BUSINESS), "previous_business_day": F.col("previous").cast("string"),
    }).select("report_day", *REPORT_COLUMNS)


DAYS_AT_ONCE = 92


def queue_status_history(spark: SparkSession, extracts, history_path: str, first: _dt.date, last: _dt.date,
                         clock: _dt.time = _dt.time(14, 0, 0),
                         cfg: QueueStatusConfig = QueueStatusConfig(), resume: bool = False) -> DataFrame:
    """Queue status report for every day of ``[first, last]``, kept in a table partitioned by day.

    Each day's row goes to its own ``report_day`` partition with dynamic
    partition overwrite, so re-running a day replaces only that day and days
    outside the range are untouched.  A quarter is computed and stored at a time;
    ``resume`` continues a stopped run: days of the range that are already
    present are kept as they are, so it is for the same clock, settings and
    extracts only.  Returns the history rows of the range.
    """
    done: set[_dt.date] = set()
    if resume:
        try:
            existing = spark.read.parquet(history_path).select("report_day").where(
                F.col("report_day").between(date_lit(first), date_lit(last))).distinct()
            done = {r["report_day"] for r in existing.collect()}
        except Exception as exc:  # no history table yet
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
    days = [d for i in range((last - first).days + 1) if (d := first + _dt.timedelta(days=i)) not in done]
    for i in range(0, len(days), DAYS_AT_ONCE):
        rows = daily_status(spark, tables_for(extracts), days[i : i + DAYS_AT_ONCE], clock, cfg)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_day").parquet(history_path)
    hist = spark.read.parquet(history_path)
    return hist.where(F.col("report_day").between(date_lit(first), date_lit(last))).select("report_day", *REPORT_COLUMNS)
