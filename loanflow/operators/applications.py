"""Application-level operators used by the ownership review and its audits.

Each operator returns a keyed frame that callers attach with a join.  None of
them removes repeated rows: repeated statuses, fields, officers or companies
multiply the rows of whatever they are joined to, as the reports require.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow import config
from loanflow.functions.timefn import epoch_seconds, month_label, ts_lit
from loanflow.operators.queues import live_details, queue_visit_count
from loanflow.operators.sequence import running_max_within
from loanflow.sources.extracts import codes
from loanflow.sources.schemas import K2, K3


def start_rows(app_detail: DataFrame, app_dates: DataFrame, carry=()) -> DataFrame:
    """Live detail rows left-joined to their application's dates, with the derived ``start_ts``.

    ``s`` is the entry completion time, else the received time; the start is
    ``s`` when it is set and not before creation, otherwise the creation time
    (so a NULL creation time gives a NULL start).  Repeated dates rows
    multiply; ``carry`` names detail columns to keep.
    """
    details = live_details(app_detail).select(*K3, "creation_ts", *[c for c in carry if c != "creation_ts"])
    dates = app_dates.select("app_id", "entry_completed_ts", "received_ts")
    joined = details.join(dates, "app_id", "left")
    s = F.coalesce(F.col("entry_completed_ts"), F.col("received_ts"))
    start = F.when(s.isNotNull() & (s >= F.col("creation_ts")), s).otherwise(F.col("creation_ts"))
    return joined.select(*K3, *carry, start.alias("start_ts"))


def application_start(app_detail: DataFrame, app_dates: DataFrame) -> DataFrame:
    """Derived start of every live detail row: ``K3, start_ts`` (repeats multiply)."""
    return start_rows(app_detail, app_dates)


def status_rows(app_status: DataFrame, code_list: DataFrame, type_id: int) -> DataFrame:
    """Every live status row whose code has ``type_id``: ``K3, status_id, name, last_update_ts``."""
    kinds = codes(code_list, "status").where(F.col("type_id") == type_id).select(
        F.col("code_id").alias("status_id"), "name"
    )
    live = app_status.where(F.col("save_point_id") == config.LIVE_SAVE_POINT)
    return live.join(kinds, "status_id").select(*K3, "status_id", "name", "last_update_ts")


def decision_statuses(app_status: DataFrame, code_list: DataFrame) -> DataFrame:
    return status_rows(app_status, code_list, config.DECISION_STATUS_TYPE)


def workflow_statuses(app_status: DataFrame, code_list: DataFrame) -> DataFrame:
    return status_rows(app_status, code_list, config.WORKFLOW_STATUS_TYPE)


def decision_period(app_status: DataFrame, code_list: DataFrame) -> DataFrame:
    """Reporting month of each decision; applicant rejections move back 45 days."""
    d = decision_statuses(app_status, code_list)
    backdated = F.col("name").isin(*config.BACKDATED_DECISIONS)
    adjusted = F.when(backdated, F.timestamp_add("DAY", F.lit(-config.BACKDATE_DAYS), F.col("last_update_ts"))) \
        .otherwise(F.col("last_update_ts"))
    return d.select(*K2, "status_id", "name", adjusted.alias("adjusted_ts")).withColumn(
        "month_label", month_label(F.col("adjusted_ts"))
    )


def heloc_label(short_name, repayment, start_ts):
    """Display product name; lock-option HELOCs are split by repayment type (first rule wins)."""
    lock = short_name.isin(*config.LOCK_OPTION_HELOC_NAMES)
    return (
        F.when(lock & (repayment == F.lit("Interest Only")), F.lit("Int Only HELOC"))
        .when(lock & repayment.isNull() & (start_ts > ts_lit(config.HELOC_CUTOVER)), F.lit("Int Only HELOC"))
        .when(lock & (repayment == F.lit("Principal and Interest")), F.lit("P & I HELOC"))
        .when(lock, F.lit("Lock Option HELOC"))
        .otherwise(short_name)
    )


def field_values(custom_field: DataFrame, field_ids, name: str) -> DataFrame:
    """``K2, <name>`` for custom field rows of the given ids; repeats and NULL values kept."""
    return custom_field.where(F.col("field_id").isin(*field_ids)).select(*K2, F.col("field_value").alias(name))


def product_label(app_detail: DataFrame, app_dates: DataFrame, code_list: DataFrame,
                  custom_field: DataFrame) -> DataFrame:
    """Display product per application-start row: ``K2, short_name, repayment, start_ts, label``."""
    products = codes(code_list, "product").select(F.col("code_id").alias("product_id"), F.col("name").alias("short_name"))
    started = start_rows(app_detail, app_dates, carry=("product_id",))
    named = started.join(products, "product_id", "left")
    repayment = field_values(custom_field, config.FIELDS_HELOC_REPAYMENT, "repayment")
    joined = named.join(repayment, list(K2), "left")
    return joined.select(*K2, "short_name", "repayment", "start_ts",
                         heloc_label(F.col("short_name"), F.col("repayment"), F.col("start_ts")).alias("label"))


def servicing_officer(app_party: DataFrame) -> DataFrame:
    """Servicing officers of live details: ``K2, party_id, officer_name`` (NULL if a name part is NULL)."""
    officers = app_party.where(
        (F.col("party_type_id") == config.SERVICING_OFFICER_PARTY_TYPE)
        & (F.col("save_point_id") == config.LIVE_SAVE_POINT)
    )
    return officers.select(*K2, "party_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("officer_name"))


def latest_amendment(document_request: DataFrame) -> DataFrame:
    """Latest completed amendment per live detail, ties and repeats kept.

    The maximum is a grouped aggregate (partially aggregated before the
    shuffle) joined back on the keys and the time, so no group is sorted whole.
    """
    done = document_request.where(
        (F.col("document_id") == config.AMENDMENT_DOCUMENT)
        & (F.col("save_point_id") == config.LIVE_SAVE_POINT)
        & F.col("completed_ts").isNotNull()
    ).select(*K2, "document_request_id", "completed_ts")
    latest = done.groupBy(*K2).agg(F.max("completed_ts").alias("completed_ts"))
    return done.join(latest, [*K2, "completed_ts"]).select(*K2, "document_request_id", "completed_ts")


# Named custom fields widened by the review list, in output order.
REVIEW_FIELDS = (
    ("processor", (config.FIELD_PROCESSOR,)),
    ("beneficial_ownership", (config.FIELD_BENEFICIAL_OWNERSHIP,)),
    ("paynet", (config.FIELD_PAYNET,)),
    ("bdo", (config.FIELD_BDO,)),
    ("loan_officer", (config.FIELD_LOAN_OFFICER,)),
)


def attach_fields(base: DataFrame, custom_field: DataFrame, fields=REVIEW_FIELDS) -> DataFrame:
    """Left-join one column per named field to ``base`` on the detail keys.

    Every stored value of a field is its own match, so the output is the cross
    product of the per-field matches of each row (no value is dropped, and no
    group is collected into one row).
    """
    out = base
    for name, ids in fields:
        out = out.join(field_values(custom_field, ids, name), list(K2), "left")
    return out


def custom_field_columns(app_detail: DataFrame, custom_field: DataFrame, fields=REVIEW_FIELDS) -> DataFrame:
    """One base row per distinct detail, widened by the named custom fields."""
    base = app_detail.select(*K2).distinct()
    return attach_fields(base, custom_field, fields).select(*K2, *[n for n, _ in fields])


def requested_total(requested_amount: DataFrame) -> DataFrame:
    """Sum of requested amounts per detail version, NULL amounts as 0: ``K3, amount decimal(28,2)``."""
    return requested_amount.groupBy(*K3).agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0).cast(T.DecimalType(18, 2)))).cast(T.DecimalType(28, 2)).alias("amount")
    )


def applicant_company(app_party: DataFrame, code_list: DataFrame, company: DataFrame) -> DataFrame:
    """Applicant company at the exact version the application names: ``app_id, party_id, trade_name, ownership_type_name``."""
    applicant_types = codes(code_list, "party_type").where(F.col("is_applicant") == 1).select(
        F.col("code_id").alias("party_type_id")
    )
    parties = app_party.where(F.col("party_type_id") == config.APPLICANT_PARTY_TYPE).join(
        applicant_types, "party_type_id", "left_semi"
    ).select("app_id", "party_id", F.col("company_begin_ts").alias("begin_ts"))
    versions = company.select("party_id", "begin_ts", "trade_name", "ownership_type_id")
    matched = parties.join(versions, ["party_id", "begin_ts"])
    kinds = codes(code_list, "ownership_type").select(
        F.col("code_id").alias("ownership_type_id"), F.col("name").alias("ownership_type_name")
    )
    return matched.join(kinds, "ownership_type_id", "left").select("app_id", "party_id", "trade_name", "ownership_type_name")


def source_district(app_dates: DataFrame, code_list: DataFrame) -> DataFrame:
    """District of each dated application's source channel: ``app_id, source_channel_id, district``."""
    channels = codes(code_list, "channel").select(F.col("code_id").alias("source_channel_id"), F.col("name").alias("district"))
    return app_dates.where(F.col("source_channel_id").isNotNull()).select("app_id", "source_channel_id").join(
        channels, "source_channel_id", "left"
    ).select("app_id", "source_channel_id", "district")


def open_stipulations(stipulation: DataFrame, code_list: DataFrame) -> DataFrame:
    """``K3, open_count`` of the detail versions that have an open reviewed stipulation."""
    open_codes = codes(code_list, "status").where(F.col("name") == F.lit(config.OPEN_STIPULATION_STATUS)).select(
        F.col("code_id").alias("status_id")
    )
    return stipulation.where(F.col("stipulation_id").isin(*config.REVIEWED_STIPULATIONS)).join(
        open_codes, "status_id", "left_semi"
    ).groupBy(*K3).agg(F.count(F.lit(1)).alias("open_count"))


def stipulation_label(open_count):
    """``Open`` when any reviewed stipulation is open, otherwise ``Satisfied``, also without stipulations."""
    return F.when(open_count > 0, F.lit("Open")).otherwise(F.lit("Satisfied"))


def stipulation_status(app_detail: DataFrame, stipulation: DataFrame, code_list: DataFrame) -> DataFrame:
    """Per distinct detail version: open reviewed stipulations and the ``Open``/``Satisfied`` label."""
    base = app_detail.select(*K3).distinct()
    n = F.coalesce(F.col("open_count"), F.lit(0)).cast("bigint")
    return base.join(open_stipulations(stipulation, code_list), list(K3), "left").select(
        *K3, n.alias("open_count"), stipulation_label(n).alias("label"))


def review_population(app_detail: DataFrame, app_dates: DataFrame, queue_history: DataFrame, code_list: DataFrame,
                      requested_amount: DataFrame, since: _dt.datetime = config.REVIEW_SINCE,
                      queue: int = config.REVIEW_QUEUE, min_amount: str = config.REVIEW_MIN_AMOUNT,
                      loan_type: int = config.SMALL_BUSINESS) -> DataFrame:
    """Live small-business start rows since ``since`` that visited the review queue or ask over ``min_amount``.

    Columns ``K2, start_ts, visits, amount, account_number``; one row per
    application-start row that qualifies (repeats multiply).
    """
    scoped = app_detail.where(F.col("loan_type_id") == loan_type)
    started = start_rows(scoped, app_dates, carry=("account_number",)).where(F.col("start_ts") >= ts_lit(since))
    visits = queue_visit_count(app_detail, queue_history, code_list, (queue,))
    totals = requested_total(requested_amount)
    joined = started.join(visits, list(K2), "left").join(totals, list(K3), "left")
    limit = F.lit(min_amount).cast(T.DecimalType(28, 2))
    keep = (F.coalesce(F.col("visits"), F.lit(0)) > 0) | (F.col("amount") > limit)
    return joined.where(keep).select(
        *K2, "start_ts", F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"), "amount", "account_number"
    )


def note_history(notes: DataFrame, offset: int = 0, count: int = 1) -> DataFrame:
    """``count`` notes per application after the ``offset`` newest ones, with their ``position`` from 1.

    Notes without a time come last; equal times are ordered by text, largest
    first, NULL last.  The rank filter runs as a group limit before the shuffle,
    so an application with many notes sends few rows from each partition.
    """
    w = Window.partitionBy("app_id").orderBy(F.col("last_update_ts").desc_nulls_last(), F.col("note_entry").desc_nulls_last())
    ranked = notes.withColumn("position", F.row_number().over(w)).where(F.col("position") <= offset + count)
    return ranked.where(F.col("position") > offset).select(
        "app_id", F.col("position").cast("bigint").alias("position"), "last_update_ts", "note_entry")


def latest_note(notes: DataFrame) -> DataFrame:
    """Newest note per application, exactly one row each."""
    return note_history(notes).drop("position")


def company_version_asof(app_detail: DataFrame, app_dates: DataFrame, app_party: DataFrame,
                         company: DataFrame) -> DataFrame:
    """Company version in force at each application's start, next to the version the application names.

    The as-of search runs once per distinct (party, start time): company
    versions and start times of a party are merged into one time-ordered
    stream, and a running maximum of the versions seen so far answers every
    start time at once, so no start time is paired with every version of its
    party.  The answers are joined back, so repeated start rows and parties do
    not repeat the search.
    """
    start = application_start(app_detail, app_dates).where(F.col("start_ts").isNotNull()).select(*K2, "start_ts")
    parties = app_party.where(F.col("party_type_id") == config.APPLICANT_PARTY_TYPE).select(
        "app_id", "party_id", F.col("company_begin_ts").alias("named_begin_ts")
    )
    pairs = start.join(parties, "app_id")
    probes = pairs.select("party_id", F.col("start_ts").alias("t"), F.lit(1).alias("kind"),
                          F.lit(None).cast("struct<v_begin:timestamp_ntz,v_name:string>").alias("v")).distinct()
    # A version that begins at a start time is in force at it, so versions sort before starts at equal times.
    versions = company.where(F.col("begin_ts").isNotNull()).select(
        "party_id", F.col("begin_ts").alias("t"), F.lit(0).alias("kind"),
        F.struct(F.col("begin_ts").alias("v_begin"), F.col("trade_name").alias("v_name")).alias("v"),
    ).distinct()
    day = F.floor(epoch_seconds(F.col("t")) / F.lit(86_400))
    merged = running_max_within(probes.unionByName(versions), ["party_id"], ["t", "kind"], day, "v", "in_force")
    found = merged.where(F.col("kind") == 1).select("party_id", F.col("t").alias("start_ts"), "in_force")
    out = pairs.join(found, ["party_id", "start_ts"], "left")
    same = F.coalesce(F.col("in_force.v_begin") == F.col("named_begin_ts"), F.lit(False))
    return out.select(
        *K2, "party_id", "start_ts", "named_begin_ts",
        F.col("in_force.v_begin").alias("asof_begin_ts"), F.col("in_force.v_name").alias("asof_trade_name"),
        same.alias("is_same"),
    )
