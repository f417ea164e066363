"""Beneficial-ownership review list.

Small-business applications started since a date that visited the review
queue or ask for more than a threshold, with their company, staff, status and
ownership details.  Rows are never de-duplicated: every repeated match of an
enrichment multiplies the rows, as the review team expects.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow import config
from loanflow.config import OwnershipReviewConfig
from loanflow.functions.timefn import date_lit, ts_lit
from loanflow.operators import applications as apps
from loanflow.operators.queues import current_queue, live_details, visits_to
from loanflow.sources.extracts import codes
from loanflow.sources.schemas import K2

REPORT_COLUMNS = (
    "app_id", "app_detail_id", "app_date", "trade_name", "company_ownership_type_name", "amendment_completed_date",
    "decision_status_date", "decision_status_name", "product_short_name", "amount_requested", "paynet",
    "servicing_officer", "processor_name", "beneficial_ownership_form_question", "current_queue", "district",
    "stips54_103", "bdo", "loan_officer", "work_flow_status_name", "account_number",
)

TABLES = ("app_detail", "app_dates", "queue_history", "code_list", "requested_amount", "app_status",
          "document_request", "custom_field", "app_party", "company", "stipulation")


def started_details(app_detail: DataFrame, app_dates: DataFrame, cfg: OwnershipReviewConfig) -> DataFrame:
    """``K2, app_date, copies`` for each distinct start of the live details of the reviewed loan type.

    The list pairs each detail row with every start of its detail, and each of
    those again with every combination of the detail's m live rows and its
    application's n dates rows.  The copies are counted here instead of made.
    """
    reviewed = live_details(app_detail).where(F.col("loan_type_id") == cfg.loan_type).select(*K2).distinct()
    starts = apps.start_rows(app_detail.join(reviewed, list(K2), "left_semi"), app_dates)
    each = starts.groupBy(*K2, "start_ts").agg(F.count(F.lit(1)).alias("_rows"))
    totals = each.groupBy(*K2).agg(F.sum("_rows").alias("_all"))
    return each.where(F.col("start_ts") >= ts_lit(cfg.since)).join(totals, list(K2)).select(
        *K2, F.col("start_ts").alias("app_date"), (F.col("_rows") * F.col("_all")).alias("copies"))


def ownership_review_report(t: dict, cfg: OwnershipReviewConfig = OwnershipReviewConfig()) -> DataFrame:
    """The review list over the extracts in ``t`` (a name -> DataFrame mapping), in no order.

    The population is filtered first; every enrichment is then a join on the
    detail keys (K2; the live save point is fixed), so consecutive joins share
    one hash partitioning of the population, and the two application-level
    lookups come last.  Equal copies of a row are made after all joins.
    """
    k = list(K2)
    base = live_details(t["app_detail"]).where(F.col("loan_type_id") == cfg.loan_type).select(*K2, "product_id", "account_number")
    visits = visits_to(t["queue_history"], t["code_list"], (cfg.review_queue,))
    totals = live_details(apps.requested_total(t["requested_amount"])).select(*K2, F.col("amount").alias("amount_requested"))
    wanted = F.col("visits").isNotNull() | (F.col("amount_requested") > F.lit(cfg.min_amount).cast("decimal(28,2)"))
    pop = base.join(visits, k, "left").join(totals, k, "left").where(wanted).drop("visits")
    pop = pop.join(started_details(t["app_detail"], t["app_dates"], cfg), k)

    products = codes(t["code_list"], "product").select(F.col("code_id").alias("product_id"), F.col("name").alias("short_name"))
    repayment = apps.field_values(t["custom_field"], config.FIELDS_HELOC_REPAYMENT, "repayment")
    label = apps.heloc_label(F.col("short_name"), F.col("repayment"), F.col("app_date"))
    decisions = apps.decision_statuses(t["app_status"], t["code_list"]).select(
        *K2, F.col("last_update_ts").alias("decision_status_date"), F.col("name").alias("decision_status_name")
    )
    workflow = apps.workflow_statuses(t["app_status"], t["code_list"]).select(
        *K2, F.col("name").alias("work_flow_status_name")
    )
    amendment = apps.latest_amendment(t["document_request"]).select(
        *K2, F.col("completed_ts").alias("amendment_completed_date")
    )
    officer = apps.servicing_officer(t["app_party"]).select(*K2, F.col("officer_name").alias("servicing_officer"))
    queue = current_queue(t["queue_history"], t["code_list"]).select(*K2, F.col("queue_name").alias("current_queue"))
    stips = live_details(apps.open_stipulations(t["stipulation"], t["code_list"])).select(*K2, "open_count")
    fields = (("paynet", (config.FIELD_PAYNET,)), ("processor_name", (config.FIELD_PROCESSOR,)),
              ("beneficial_ownership_form_question", (config.FIELD_BENEFICIAL_OWNERSHIP,)),
              ("bdo", (config.FIELD_BDO,)), ("loan_officer", (config.FIELD_LOAN_OFFICER,)))
    company = apps.applicant_company(t["app_party"], t["code_list"], t["company"]).select(
        "app_id", "trade_name", F.col("ownership_type_name").alias("company_ownership_type_name")
    )
    district = apps.source_district(t["app_dates"], t["code_list"]).select("app_id", "district")

    rows = (pop.join(decisions, k)
            .join(repayment, k, "left")
            .join(products, "product_id", "left")
            .join(workflow, k, "left")
            .join(amendment, k, "left")
            .join(officer, k, "left")
            .join(queue, k, "left")
            .join(stips, k, "left"))
    rows = apps.attach_fields(rows, t["custom_field"], fields)
    rows = rows.join(company, "app_id", "left").join(district, "app_id", "left")
    rows = rows.withColumns({"product_short_name": label, "stips54_103": apps.stipulation_label(F.col("open_count"))})
    return rows.select(*REPORT_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).drop("_copy")


def sorted_review(report: DataFrame) -> DataFrame:
    """The list in its display order: by servicing officer, NULL first.

    The keys that follow only split the many rows of one officer, or of none, over tasks.
    """
    return report.orderBy(F.col("servicing_officer").asc_nulls_first(), *K2)


def publish_review(spark: SparkSession, t: dict, output_path: str, run_date: _dt.date,
                   cfg: OwnershipReviewConfig = OwnershipReviewConfig()) -> DataFrame:
    """Write the list under ``run_date=<day>`` of ``output_path``, replacing only that partition.

    The partition's own folder is overwritten, so an empty list replaces an
    earlier one too and other run dates stay.  Returns the rows as written.
    """
    rows = ownership_review_report(t, cfg).select(*REPORT_COLUMNS)
    folder = f"{output_path.rstrip('/')}/run_date={run_date.isoformat()}"
    rows.write.mode("overwrite").parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder)
    return written.select(date_lit(run_date).alias("run_date"), *REPORT_COLUMNS)
