"""Job entry points: each reads the extracts under a base folder and returns a DataFrame.

Every function takes ``(spark, base)`` plus keyword parameters with the
business defaults, reads the extracts it needs with their declared schemas and
returns the result lazily unless the job's purpose is to store something, in
which case it writes first and returns the stored rows.  Output folders
default to a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow import config, session
from loanflow.config import OwnershipReviewConfig, QueueStatusConfig
from loanflow.operators import applications as apps
from loanflow.operators import audits as aud
from loanflow.operators import backlog as bl
from loanflow.operators import calendar as cal
from loanflow.operators import intake as itk
from loanflow.operators import paths as pth
from loanflow.operators import queues as qs
from loanflow.operators import sketches as sk
from loanflow.plans import ownership_review as orv
from loanflow.plans import queue_status as qsr
from loanflow.sources.extracts import Extracts
from loanflow.sources.schemas import K2

AS_OF = config.DEFAULT_AS_OF


def _x(spark: SparkSession, base: str) -> Extracts:
    session.configure(spark)
    return Extracts(spark, base)


# --- calendar -----------------------------------------------------------------------------------------------

def holiday_dates(spark: SparkSession, base: str) -> DataFrame:
    return cal.holiday_dates(_x(spark, base).holiday)


def non_business_dates(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return cal.non_business_dates(spark, _x(spark, base).holiday, as_of)


def previous_business_day(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return cal.previous_business_day(spark, _x(spark, base).holiday, as_of)


def business_calendar(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return cal.business_calendar(spark, _x(spark, base).holiday, as_of)


def business_calendar_table(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF,
                            output_path: str | None = None) -> DataFrame:
    """Build the calendar of the window and store it as a table."""
    path = output_path or session.run_dir(spark, "business_calendar")
    return qsr.write_report(cal.business_calendar(spark, _x(spark, base).holiday, as_of), path)


def elapsed_days(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return qs.elapsed_days_of_entries(_x(spark, base).queue_history, as_of)


def non_business_day_count(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    x = _x(spark, base)
    rows = x.queue_history.select("entry_id", "entered_ts")
    return cal.non_business_day_count(spark, rows, "entered_ts", x.holiday, as_of)


def business_day_age(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    x = _x(spark, base)
    return qs.business_day_age(spark, x.queue_history, x.holiday, as_of)


def business_days_between(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    x = _x(spark, base)
    details = qs.live_details(x.app_detail).select(*K2, "creation_ts")
    rows = details.join(x.app_dates.select("app_id", "entry_completed_ts"), "app_id")
    out = cal.business_days_between(spark, rows, "creation_ts", "entry_completed_ts", x.holiday, as_of)
    return out.select(*K2, "creation_ts", "entry_completed_ts", "days")


# --- queues -------------------------------------------------------------------------------------------------

def _snapshot(spark, x, as_of, queues=config.MONITORED_QUEUES):
    return qs.queue_snapshot(spark, x.queue_history, x.code_list, x.app_detail, x.holiday, as_of, queues)


def queue_snapshot(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF,
                   queues=config.MONITORED_QUEUES) -> DataFrame:
    return _snapshot(spark, _x(spark, base), as_of, queues)


def queue_volume(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return qs.queue_volume(_snapshot(spark, _x(spark, base), as_of))


def queue_volume_by_queue(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return qs.queue_volume_by_queue(_snapshot(spark, _x(spark, base), as_of))


def aged_backlog_list(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF, limit_days: int = 10) -> DataFrame:
    return qs.aged_backlog(_snapshot(spark, _x(spark, base), as_of), limit_days)


def oldest_per_queue_top_k(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF, k: int = 5) -> DataFrame:
    return qs.oldest_per_queue(_snapshot(spark, _x(spark, base), as_of), k)


def current_queue(spark: SparkSession, base: str) -> DataFrame:
    x = _x(spark, base)
    return qs.current_queue(x.queue_history, x.code_list)


def queue_visit_count(spark: SparkSession, base: str, queues=(config.REVIEW_QUEUE,)) -> DataFrame:
    x = _x(spark, base)
    return qs.queue_visit_count(x.app_detail, x.queue_history, x.code_list, queues)


def queue_dwell_times(spark: SparkSession, base: str) -> DataFrame:
    return qs.queue_dwell_times(_x(spark, base).queue_history)


def queue_transition_counts(spark: SparkSession, base: str) -> DataFrame:
    return qs.queue_transition_counts(_x(spark, base).queue_history)


def queue_revisit_loops(spark: SparkSession, base: str) -> DataFrame:
    return qs.queue_revisit_loops(_x(spark, base).queue_history)


def frequent_queue_paths(spark: SparkSession, base: str, min_percent: float = 20) -> DataFrame:
    """Successions of queues that many details go through, detours and returns included."""
    return pth.frequent_queue_paths(_x(spark, base).queue_history, min_percent)


def multiple_current_queue_audit(spark: SparkSession, base: str) -> DataFrame:
    return qs.multiple_current_queue_audit(_x(spark, base).queue_history)


def queue_exit_times(spark: SparkSession, base: str) -> DataFrame:
    """Stay of every visit with a recorded exit, also when no other queue followed."""
    x = _x(spark, base)
    return bl.queue_exit_times(x.queue_history, x.queue_exit)


def queue_backlog_history(spark: SparkSession, base: str, first: _dt.date = _dt.date(2016, 1, 1), last: _dt.date = AS_OF.date(),
                          clock: _dt.time = _dt.time(14, 0, 0)) -> DataFrame:
    """What waited in the monitored queues on every day of a range, from entry and exit times."""
    x = _x(spark, base)
    return bl.queue_backlog_history(spark, x.queue_history, x.queue_exit, x.code_list, x.app_detail, x.holiday, first, last, clock)


def queue_status_reconciliation(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Visits that explain why the status report and the real backlog differ."""
    x = _x(spark, base)
    return bl.queue_status_reconciliation(x.queue_history, x.queue_exit, x.code_list, x.app_detail, as_of)


def queue_survival_curve(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Share of visits still in each queue after so many days."""
    from loanflow.operators.survival import queue_survival_curve as curve

    x = _x(spark, base)
    return curve(x.queue_history, x.queue_exit, as_of)


# --- intake -------------------------------------------------------------------------------------------------

def previous_day_intake(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF,
                        day: _dt.date | None = None) -> DataFrame:
    x = _x(spark, base)
    if day is None:
        day = qsr.previous_business_day_of(spark, x.holiday, as_of)
    return itk.previous_day_intake(x.app_detail, x.app_dates, x.app_status, x.code_list, day)


def daily_intake_series(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Intake of every business day of the window before the as_of day, for both loan types (0 when none)."""
    x = _x(spark, base)
    days = cal.business_calendar(spark, x.holiday, as_of).where(
        F.col("is_business") & (F.col("day") < F.lit(as_of.date()))
    ).select("day")
    types = F.array(F.lit(config.CONSUMER).cast("bigint"), F.lit(config.SMALL_BUSINESS).cast("bigint"))
    grid = days.select("day", F.explode(types).alias("loan_type_id"))
    counts = itk.daily_intake(x.app_detail, x.app_dates, x.app_status, x.code_list)
    return grid.join(counts, ["day", "loan_type_id"], "left").select(
        "day", "loan_type_id", F.coalesce("intake", F.lit(0)).cast("bigint").alias("intake")
    )


# --- applications -------------------------------------------------------------------------------------------

def application_start(spark: SparkSession, base: str) -> DataFrame:
    x = _x(spark, base)
    return apps.application_start(x.app_detail, x.app_dates)


def decision_statuses(spark: SparkSession, base: str) -> DataFrame:
    x = _x(spark, base)
    return apps.decision_statuses(x.app_status, x.code_list)


def workflow_statuses(spark: SparkSession, base: str) -> DataFrame:
    x = _x(spark, base)
    return apps.workflow_statuses(x.app_status, x.code_list)


def decision_period(spark: SparkSession, base: str) -> DataFrame:
    x = _x(spark, base)
    return apps.decision_period(x.app_status, x.code_list)


def decision_month_counts(spark: SparkSession, base: str) -> DataFrame:
    x = _x(spark, base)
    d = apps.decision_period(x.app_status, x.code_list).where(F.col("month_label").isNotNull())
    per_detail = d.groupBy("month_label", "name", *K2).agg(F.count(F.lit(1)).alias("n"))
    return per_detail.groupBy("month_label", "name").agg(
        F.sum("n").cast("bigint").alias("decisions"), F.count(F.lit(1)).cast("bigint").alias("details")
    )


def product_label(spark: SparkSession, base: str) -> DataFrame:
    x = _x(spark, base)
    return apps.product_label(x.app_detail, x.app_dates, x.code_list, x.custom_field)


def servicing_officer(spark: SparkSession, base: str) -> DataFrame:
    return apps.servicing_officer(_x(spark, base).app_party)


def latest_amendment(spark: SparkSession, base: str) -> DataFrame:
    return apps.latest_amendment(_x(spark, base).document_request)


def custom_field_columns(spark: SparkSession, base: str) -> DataFrame:
    x = _x(spark, base)
    return apps.custom_field_columns(x.app_detail, x.custom_field)


def requested_total(spark: SparkSession, base: str) -> DataFrame:
    return apps.requested_total(_x(spark, base).requested_amount)


def applicant_company(spark: SparkSession, base: str) -> DataFrame:
    x = _x(spark, base)
    return apps.applicant_company(x.app_party, x.code_list, x.company)


def source_district(spark: SparkSession, base: str) -> DataFrame:
    x = _x(spark, base)
    return apps.source_district(x.app_dates, x.code_list)


def stipulation_status(spark: SparkSession, base: str) -> DataFrame:
    x = _x(spark, base)
    return apps.stipulation_status(x.app_detail, x.stipulation, x.code_list)


def review_population(spark: SparkSession, base: str, cfg: OwnershipReviewConfig = OwnershipReviewConfig()) -> DataFrame:
    x = _x(spark, base)
    return apps.review_population(x.app_detail, x.app_dates, x.queue_history, x.code_list, x.requested_amount,
                                  cfg.since, cfg.review_queue, cfg.min_amount, cfg.loan_type)


def company_version_asof(spark: SparkSession, base: str) -> DataFrame:
    x = _x(spark, base)
    return apps.company_version_asof(x.app_detail, x.app_dates, x.app_party, x.company)


def application_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Every dated event of each application, in order."""
    from loanflow.operators import timeline

    return timeline.application_timeline(_tables(_x(spark, base), timeline.TABLES))


def decision_turnaround(spark: SparkSession, base: str) -> DataFrame:
    """Business days from start to first decision, per decision month and loan type."""
    from loanflow.operators.turnaround import decision_turnaround as turnaround

    x = _x(spark, base)
    return turnaround(x.app_detail, x.app_dates, x.app_status, x.code_list, x.holiday)


def company_version_periods(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which a company's name and ownership type stayed the same."""
    from loanflow.operators.versions import company_version_periods as periods

    return periods(_x(spark, base).company)


def application_cube(spark: SparkSession, base: str) -> DataFrame:
    """Details and requested amounts by loan type, product, district and decision, with every subtotal."""
    from loanflow.operators.cube import application_cube as cube

    x = _x(spark, base)
    return cube(x.app_detail, x.app_dates, x.code_list, x.custom_field, x.app_status, x.requested_amount)


def amount_band_summary(spark: SparkSession, base: str) -> DataFrame:
    """Requested totals of live details by size band and loan type."""
    x = _x(spark, base)
    details = qs.live_details(x.app_detail).select(*K2, "loan_type_id").distinct()
    totals = apps.requested_total(x.requested_amount).where(F.col("save_point_id") == config.LIVE_SAVE_POINT).select(
        *K2, "amount"
    )
    a = F.col("amount")
    band = (F.when(a.isNull(), F.lit("none")).when(a <= 25000, F.lit("<=25k")).when(a <= 100000, F.lit("25k-100k"))
            .when(a <= 500000, F.lit("100k-500k")).otherwise(F.lit(">500k")))
    rows = details.join(totals, list(K2), "left").select("loan_type_id", band.alias("band"), "amount")
    return rows.groupBy("loan_type_id", "band").agg(
        F.count(F.lit(1)).cast("bigint").alias("details"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total"),
    )


def officer_workload(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Per servicing officer: live details, how many sit in monitored queues now, and the oldest age."""
    x = _x(spark, base)
    officers = apps.servicing_officer(x.app_party)
    names = officers.groupBy("party_id").agg(F.min("officer_name").alias("officer_name"))
    details = officers.select("party_id", *K2).distinct()
    snap = _snapshot(spark, x, as_of).groupBy(*K2).agg(F.max("age").alias("max_age"))
    rows = details.join(snap.withColumn("_in", F.lit(1)), list(K2), "left")
    per = rows.groupBy("party_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("details"),
        F.count("_in").cast("bigint").alias("in_queue"),
        F.max("max_age").cast("int").alias("max_age"),
    )
    return per.join(names, "party_id").select("party_id", "officer_name", "details", "in_queue", "max_age")


# --- reports ------------------------------------------------------------------------------------------------

def queue_status_report(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF,
                        cfg: QueueStatusConfig = QueueStatusConfig(), output_path: str | None = None) -> DataFrame:
    """Compute the one-row queue status report and store it as a table."""
    t = qsr.tables_for(_x(spark, base))
    report = qsr.queue_status_report(spark, t["queue_history"], t["code_list"], t["app_detail"], t["app_dates"],
                                     t["app_status"], t["holiday"], as_of, cfg)
    return qsr.write_report(report, output_path or session.run_dir(spark, "queue_status_report"))


def ownership_review_report(spark: SparkSession, base: str, cfg: OwnershipReviewConfig = OwnershipReviewConfig(),
                            output_path: str | None = None) -> DataFrame:
    """Compute the review list, store it as a table and return it sorted by servicing officer."""
    x = _x(spark, base)
    report = orv.ownership_review_report({n: x.table(n) for n in orv.TABLES}, cfg)
    return orv.sorted_review(qsr.write_report(report, output_path or session.run_dir(spark, "ownership_review_report")))


def ownership_review_publish(spark: SparkSession, base: str, run_date: _dt.date | None = None,
                             output_path: str | None = None,
                             cfg: OwnershipReviewConfig = OwnershipReviewConfig()) -> DataFrame:
    """Publish the review list under a ``run_date`` partition, replacing only that run's snapshot."""
    x = _x(spark, base)
    path = output_path or session.run_dir(spark, "ownership_review_published")
    return orv.publish_review(spark, {n: x.table(n) for n in orv.TABLES}, path, run_date or AS_OF.date(), cfg)


def review_list_changes(spark: SparkSession, base: str, old_date: _dt.date | None = None,
                        new_date: _dt.date | None = None) -> DataFrame:
    """Details added, removed or changed between two published review lists (default: the two latest)."""
    from loanflow.operators.changes import review_list_changes as changes

    return changes(_x(spark, base).published_review, old_date, new_date)


def ownership_follow_up(spark: SparkSession, base: str, cfg: OwnershipReviewConfig = OwnershipReviewConfig()) -> DataFrame:
    """Reviewed details that still lack something, with the officers to ask."""
    from loanflow.plans import follow_up

    return follow_up.ownership_follow_up(_tables(_x(spark, base), follow_up.TABLES), cfg)


def daily_report_run(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF, output_path: str | None = None) -> DataFrame:
    """Store the day's queue status and review list, and return what changed since the list published before."""
    from loanflow.plans import follow_up

    tables = _tables(_x(spark, base), (*orv.TABLES, "holiday", "published_review"))
    return follow_up.daily_report_run(spark, tables, output_path or session.run_dir(spark, "daily_report_run"), as_of)


def queue_status_history(spark: SparkSession, base: str, first: _dt.date | None = None, last: _dt.date | None = None,
                         clock: _dt.time = _dt.time(14, 0, 0), history_path: str | None = None, resume: bool = False) -> DataFrame:
    """Daily queue status rows for ``[first, last]`` in a resumable history table (default: the week to the as_of day)."""
    last = last or AS_OF.date()
    first = first or last - _dt.timedelta(days=6)
    path = history_path or session.run_dir(spark, "queue_status_history")
    return qsr.queue_status_history(spark, _x(spark, base), path, first, last, clock, resume=resume)


def note_history(spark: SparkSession, base: str, offset: int = 0, count: int = 1) -> DataFrame:
    """Notes per application counted from the newest (default: the newest one)."""
    return apps.note_history(spark.read.parquet(f"{base}/app_note.parquet"), offset, count)


def latest_note(spark: SparkSession, base: str) -> DataFrame:
    """Newest note per application."""
    return apps.latest_note(spark.read.parquet(f"{base}/app_note.parquet"))


# --- audits -------------------------------------------------------------------------------------------------

def _tables(x: Extracts, names) -> dict:
    return {n: x.table(n) for n in names}


def duplicate_row_audit(spark: SparkSession, base: str) -> DataFrame:
    return aud.duplicate_row_audit(_tables(_x(spark, base), aud.DUPLICATE_AUDIT_TABLES))


def orphan_code_audit(spark: SparkSession, base: str) -> DataFrame:
    names = {t for t, _, _ in aud.CODE_CHECKS} | {"code_list"}
    return aud.orphan_code_audit(_tables(_x(spark, base), names))


def custom_field_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return aud.custom_field_conflicts(_x(spark, base).custom_field)


def date_anomaly_audit(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return aud.date_anomaly_audit(_tables(_x(spark, base), ("app_detail", "app_dates", "queue_history",
                                                            "document_request")), as_of)


def field_fill_rates(spark: SparkSession, base: str) -> DataFrame:
    x = _x(spark, base)
    return aud.field_fill_rates(x.app_detail, x.custom_field)


def holiday_resolution_audit(spark: SparkSession, base: str) -> DataFrame:
    return aud.holiday_resolution_audit(_x(spark, base).holiday)


# --- sketches and percentiles -------------------------------------------------------------------------------

def approx_distinct_details_per_queue(spark: SparkSession, base: str) -> DataFrame:
    return sk.approx_distinct_details_per_queue(_x(spark, base).queue_history)


def approx_age_quantiles(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    snap = _snapshot(spark, _x(spark, base), as_of)
    return sk.approx_quantiles(snap, ["loan_type_id"], "age", {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95})


def approx_top_custom_values(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    top = sk.top_values(_x(spark, base).custom_field, "field_id", "field_value", k)
    return top.select("field_id", "field_value", F.col("n").alias("count_estimate"))


def queue_reach_sketches(spark: SparkSession, base: str, days: int = 30, output_path: str | None = None) -> DataFrame:
    """Estimated distinct details that reached each queue in the days up to each date, from stored daily summaries."""
    from loanflow.operators.reach import queue_reach_sketches as reach

    return reach(spark, _x(spark, base).queue_history, output_path or session.run_dir(spark, "queue_reach"), days)


def median_dwell_by_queue(spark: SparkSession, base: str) -> DataFrame:
    dwell = qs.queue_dwell_times(_x(spark, base).queue_history)
    out = sk.exact_percentiles(dwell, ["queue_id"], "dwell_seconds", {"median_seconds": 0.5, "p90_seconds": 0.9})
    return out.select("queue_id", "visits", "median_seconds", "p90_seconds")


# --- graphs -------------------------------------------------------------------------------------------------

def related_application_groups(spark: SparkSession, base: str) -> DataFrame:
    from loanflow.operators.graph import related_application_groups as groups

    return groups(_x(spark, base).app_party)


def related_borrower_exposure(spark: SparkSession, base: str, min_amount: str = config.REVIEW_MIN_AMOUNT) -> DataFrame:
    """Total small-business amounts per group of linked applications."""
    from loanflow.operators.graph import related_borrower_exposure as exposure

    x = _x(spark, base)
    return exposure(x.app_party, x.app_detail, x.requested_amount, min_amount)


# --- loading ------------------------------------------------------------------------------------------------

def load_loan_extracts(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """Validate every extract and write clean tables and a quarantine table under ``output_path``."""
    from loanflow.sources.loader import load_loan_extracts as load

    session.configure(spark)
    return load(spark, base, output_path or session.run_dir(spark, "loaded_extracts"))


# --- streams ------------------------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str, checkpoint_dir: str | None, output_dir: str | None):
    root = session.run_dir(spark, name)
    return checkpoint_dir or f"{root}/checkpoint", output_dir or f"{root}/state"


def queue_volume_stream(spark: SparkSession, base: str, checkpoint_dir: str | None = None,
                        output_dir: str | None = None) -> DataFrame:
    from loanflow.sources.extracts import stream_extract
    from loanflow.streaming import views

    _x(spark, base)
    ck, out = _stream_dirs(spark, "queue_volume_stream", checkpoint_dir, output_dir)
    return views.queue_volume_stream(spark, stream_extract(spark, base, "queue_history"), ck, out)


def queue_history_stream_current(spark: SparkSession, base: str, checkpoint_dir: str | None = None,
                                 output_dir: str | None = None) -> DataFrame:
    from loanflow.sources.extracts import stream_extract
    from loanflow.streaming import views

    x = _x(spark, base)
    ck, out = _stream_dirs(spark, "queue_history_stream_current", checkpoint_dir, output_dir)
    return views.queue_history_stream_current(spark, stream_extract(spark, base, "queue_history"), x.code_list, ck, out)


def review_queue_alert_stream(spark: SparkSession, base: str, checkpoint_dir: str | None = None,
                              output_dir: str | None = None) -> DataFrame:
    from loanflow.sources.extracts import stream_extract
    from loanflow.streaming import views

    x = _x(spark, base)
    ck, out = _stream_dirs(spark, "review_queue_alert_stream", checkpoint_dir, output_dir)
    return views.review_queue_alert_stream(spark, stream_extract(spark, base, "queue_history"), x.app_detail, ck, out)


def daily_intake_stream(spark: SparkSession, base: str, checkpoint_dir: str | None = None,
                        output_dir: str | None = None) -> DataFrame:
    from loanflow.sources.extracts import stream_extract
    from loanflow.streaming import views

    x = _x(spark, base)
    ck, out = _stream_dirs(spark, "daily_intake_stream", checkpoint_dir, output_dir)
    return views.daily_intake_stream(spark, stream_extract(spark, base, "app_dates"), x.app_detail, x.app_status,
                                     x.code_list, ck, out)


def queue_stay_stream(spark: SparkSession, base: str, checkpoint_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Finished stays per queue and exit day, from the streams of visits and exits."""
    from loanflow.sources.extracts import stream_extract
    from loanflow.streaming import views

    _x(spark, base)
    ck, out = _stream_dirs(spark, "queue_stay_stream", checkpoint_dir, output_dir)
    return views.queue_stay_stream(spark, stream_extract(spark, base, "queue_history"), stream_extract(spark, base, "queue_exit"), ck, out)


# --- models and forecasts -----------------------------------------------------------------------------------

def decision_outcome_model(spark: SparkSession, base: str) -> DataFrame:
    from loanflow.operators.model import decision_outcome_model as fit_and_score

    x = _x(spark, base)
    return fit_and_score(x.app_detail, x.app_status, x.code_list, x.requested_amount, x.custom_field, x.queue_history)


def queue_wait_forecast(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF, history_days: int = 90,
                        horizon: int = 10) -> DataFrame:
    from loanflow.operators.forecast import queue_wait_forecast as forecast

    x = _x(spark, base)
    return forecast(spark, x.queue_history, x.app_detail, x.holiday, as_of, history_days, horizon)


def similar_company_names(spark: SparkSession, base: str) -> DataFrame:
    from loanflow.operators.names import similar_company_names as similar

    return similar(_x(spark, base).company)
