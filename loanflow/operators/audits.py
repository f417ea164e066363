"""Data-quality audits of the extracts.

Each audit is a grouped aggregate that is partially aggregated before any
shuffle, so a group of many repeated rows collapses on the map side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.timefn import ts_lit
from loanflow.functions.timefn import parts_to_date
from loanflow.operators.calendar import resolved_holiday_day
from loanflow.operators.queues import live_details
from loanflow.sources.extracts import codes
from loanflow.sources.schemas import K2

# Extracts checked for exact repeats, in report order.
DUPLICATE_AUDIT_TABLES = ("app_detail", "app_dates", "queue_history", "app_status", "custom_field",
                          "requested_amount", "document_request", "app_party", "stipulation", "holiday")

# (extract, column, code set) pairs checked against the code list.
CODE_CHECKS = (
    ("queue_history", "queue_id", "queue"),
    ("app_status", "status_id", "status"),
    ("stipulation", "status_id", "status"),
    ("app_detail", "product_id", "product"),
    ("app_party", "party_type_id", "party_type"),
    ("company", "ownership_type_id", "ownership_type"),
    ("app_dates", "source_channel_id", "channel"),
)


def duplicate_counts(name: str, df: DataFrame) -> DataFrame:
    """One row ``table_name, rows, distinct_rows, extra_copies`` for one frame (NULLs compare equal)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"))


def duplicate_row_audit(tables: dict) -> DataFrame:
    """Exact repeats of every audited extract, one row per table."""
    parts = [duplicate_counts(n, tables[n]) for n in DUPLICATE_AUDIT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_code_audit(tables: dict) -> DataFrame:
    """Non-NULL codes used in the extracts that their code set lacks: ``source_column, code, rows``.

    Codes are counted first (one row per distinct code leaves each partition)
    and only the counts meet the small code set.
    """
    parts = []
    for table, column, code_set in CODE_CHECKS:
        used = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("code")).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows")
        )
        known = codes(tables["code_list"], code_set).select(F.col("code_id").alias("code"))
        parts.append(used.join(known, "code", "left_anti").select(
            F.lit(f"{table}.{column}").alias("source_column"), "code", "rows"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def custom_field_conflicts(custom_field: DataFrame) -> DataFrame:
    """(detail, field) groups holding two or more distinct non-NULL values (exact comparison)."""
    grouped = custom_field.groupBy(*K2, "field_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("value_rows"),
        F.count_distinct("field_value").cast("bigint").alias("distinct_values"),
        F.count_distinct(F.lower(F.trim(F.col("field_value")))).cast("bigint").alias("trimmed_lower_values"),
    )
    return grouped.where(F.col("distinct_values") >= 2)


def date_anomaly_audit(tables: dict, as_of: _dt.datetime) -> DataFrame:
    """Counts of impossible or suspicious time orderings, one row per check (repeats counted)."""
    live = live_details(tables["app_detail"])
    dates = tables["app_dates"]
    qh = tables["queue_history"]
    docs = tables["document_request"]
    created = live.select("app_id", "app_detail_id", "creation_ts").where(F.col("creation_ts").isNotNull())

    completed_early = dates.select("app_id", "entry_completed_ts").join(created.select("app_id", "creation_ts"), "app_id") \
        .where(F.col("entry_completed_ts") < F.col("creation_ts"))
    entered_early = qh.select(*K2, "entered_ts").join(created, list(K2)).where(F.col("entered_ts") < F.col("creation_ts"))
    checks = [
        ("completed_before_created", completed_early),
        ("received_after_completed", dates.where(F.col("received_ts") > F.col("entry_completed_ts"))),
        ("queue_entry_before_creation", entered_early),
        ("queue_entry_after_as_of", qh.where(F.col("entered_ts") > ts_lit(as_of))),
        ("document_completed_before_created", docs.where(F.col("completed_ts") < F.col("creation_ts"))),
    ]
    out = None
    for name, df in checks:
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("check_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def field_fill_rates(app_detail: DataFrame, custom_field: DataFrame) -> DataFrame:
    """Share of live details with a non-empty value, per custom field present in the extract."""
    details = live_details(app_detail).select(*K2).distinct()
    filled = custom_field.where(F.col("field_value").isNotNull() & (F.trim(F.col("field_value")) != F.lit(""))) \
        .select(*K2, "field_id").distinct().join(details, list(K2), "left_semi") \
        .groupBy("field_id").agg(F.count(F.lit(1)).alias("_f"))
    per_field = custom_field.select("field_id").distinct().join(filled, "field_id", "left").select(
        "field_id", F.coalesce(F.col("_f"), F.lit(0)).cast("bigint").alias("filled_details")
    )
    # The denominator is one number: an uncorrelated scalar subquery, computed once and inlined.
    total = details.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    rate = F.when(total > 0, F.col("filled_details") / total).cast("double")
    return per_field.select("field_id", "filled_details", rate.alias("fill_rate"))


def holiday_resolution_audit(holiday: DataFrame) -> DataFrame:
    """Active holiday rows that do not resolve, whose parts name another date than the begin time, or on a weekend.

    Columns ``holiday_name, problem, day``; a row appears once per problem it has.
    """
    active = holiday.where(F.col("is_active") == 1)
    parts_day = parts_to_date(F.col("year_num"), F.col("month_num"), F.col("day_num"))
    staged = active.select("holiday_name", resolved_holiday_day().alias("day"),
                           F.col("begin_ts").cast("date").alias("_begin"), parts_day.alias("_parts"))
    problems = F.array(
        F.when(F.col("day").isNull(), F.lit("unresolved")),
        F.when(F.col("_begin").isNotNull() & F.col("_parts").isNotNull() & (F.col("_parts") != F.col("_begin")),
               F.lit("parts_disagree")),
        F.when(F.dayofweek("day").isin(1, 7), F.lit("on_weekend")),
    )
    return staged.select("holiday_name", "day", F.explode(problems).alias("problem")).where(
        F.col("problem").isNotNull()
    ).select("holiday_name", "problem", "day")
