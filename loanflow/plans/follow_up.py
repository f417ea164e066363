"""What the ownership review still waits for, and the daily run that publishes it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow import config
from loanflow.config import OwnershipReviewConfig, QueueStatusConfig
from loanflow.functions.timefn import date_lit
from loanflow.operators import applications as apps
from loanflow.operators.changes import list_changes
from loanflow.operators.queues import live_details
from loanflow.plans import ownership_review as orv
from loanflow.plans import queue_status as qsr
from loanflow.sources.schemas import K2

TABLES = ("app_detail", "app_dates", "queue_history", "code_list", "requested_amount", "custom_field", "document_request",
          "stipulation", "app_party")


def ownership_follow_up(t: dict, cfg: OwnershipReviewConfig = OwnershipReviewConfig()) -> DataFrame:
    """One row per reviewed detail that lacks its form answer, its amendment or a stipulation.

    Columns ``K2, started, form_missing, amendment_open, stipulation_open,
    servicing_officers``.  A blank answer is none.  An amendment is open when it
    was asked for and never completed.  The officers' distinct names are sorted.
    """
    reviewed = apps.review_population(t["app_detail"], t["app_dates"], t["queue_history"], t["code_list"], t["requested_amount"],
                                      cfg.since, cfg.review_queue, cfg.min_amount, cfg.loan_type).groupBy(*K2).agg(F.min("start_ts").alias("started"))
    answered = t["custom_field"].where((F.col("field_id") == config.FIELD_BENEFICIAL_OWNERSHIP) & (F.trim("field_value") != "")).select(
        *K2, F.lit(False).alias("form_missing")).distinct()
    amendments = live_details(t["document_request"]).where(F.col("document_id") == config.AMENDMENT_DOCUMENT).groupBy(*K2).agg(
        F.max("completed_ts").isNull().alias("amendment_open"))
    stipulations = live_details(apps.open_stipulations(t["stipulation"], t["code_list"])).select(*K2, F.lit(True).alias("stipulation_open"))
    officers = apps.servicing_officer(t["app_party"]).groupBy(*K2).agg(F.sort_array(F.collect_set("officer_name")).alias("servicing_officers"))
    k = list(K2)
    rows = reviewed.join(answered, k, "left").join(amendments, k, "left").join(stipulations, k, "left").select(
        *K2, "started", F.coalesce("form_missing", F.lit(True)).alias("form_missing"),
        F.coalesce("amendment_open", F.lit(False)).alias("amendment_open"), F.coalesce("stipulation_open", F.lit(False)).alias("stipulation_open"))
    return rows.where("form_missing or amendment_open or stipulation_open").join(officers, k, "left").withColumn(
        "servicing_officers", F.coalesce("servicing_officers", F.array().cast("array<string>")))


def daily_report_run(spark: SparkSession, t: dict, output_path: str, as_of: _dt.datetime,
                     status_cfg: QueueStatusConfig = QueueStatusConfig(),
                     review_cfg: OwnershipReviewConfig = OwnershipReviewConfig()) -> DataFrame:
    """Store the day's queue status and review list, and return what changed since the list published before.

    The status row goes to ``queue_status/report_day=<day>`` and the list to
    ``ownership_review/run_date=<day>`` under ``output_path``.  A second run of a
    day replaces these two folders and nothing else, and compares with the same
    earlier list.  Columns are those of ``list_changes``.
    """
    day, root = as_of.date(), output_path.rstrip("/")
    status = qsr.queue_status_report(spark, t["queue_history"], t["code_list"], t["app_detail"], t["app_dates"], t["app_status"],
                                     t["holiday"], as_of, status_cfg)
    status.write.mode("overwrite").parquet(f"{root}/queue_status/report_day={day.isoformat()}")
    new = orv.publish_review(spark, t, f"{root}/ownership_review", day, review_cfg)
    published = t["published_review"]
    before = published.where(F.col("run_date") < date_lit(day)).agg(F.max("run_date")).first()[0]
    return list_changes(published.where(F.col("run_date") == date_lit(before)), new, list(orv.REPORT_COLUMNS))
