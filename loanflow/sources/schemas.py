"""Declared schemas of the raw extracts.

Keys are ``app_id`` (application), ``app_detail_id`` (detail of an application)
and ``save_point_id`` (version of a detail; 0 is the live one).  No key is
declared unique, so every operator keeps repeated rows unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "app_detail": _schema(
        ("app_id", _L), ("app_detail_id", _L), ("save_point_id", _L), ("loan_type_id", _L),
        ("product_id", _L), ("creation_ts", _TS), ("account_number", _S),
    ),
    "app_dates": _schema(
        ("app_id", _L), ("entry_completed_ts", _TS), ("received_ts", _TS), ("source_channel_id", _L),
    ),
    "queue_history": _schema(
        ("app_id", _L), ("app_detail_id", _L), ("entry_id", _L), ("queue_id", _L),
        ("is_current", _L), ("entered_ts", _TS),
    ),
    "code_list": _schema(
        ("code_set", _S), ("code_id", _L), ("type_id", _L), ("name", _S), ("is_applicant", _L),
    ),
    "holiday": _schema(
        ("holiday_name", _S), ("begin_ts", _TS), ("year_num", _L), ("month_num", _L),
        ("day_num", _L), ("is_active", _L),
    ),
    "app_status": _schema(
        ("app_id", _L), ("app_detail_id", _L), ("save_point_id", _L), ("status_id", _L),
        ("last_update_ts", _TS),
    ),
    "custom_field": _schema(
        ("app_id", _L), ("app_detail_id", _L), ("field_id", _L), ("field_value", _S),
    ),
    "requested_amount": _schema(
        ("app_id", _L), ("app_detail_id", _L), ("save_point_id", _L), ("amount", T.DecimalType(18, 2)),
    ),
    "document_request": _schema(
        ("app_id", _L), ("app_detail_id", _L), ("save_point_id", _L), ("document_request_id", _L),
        ("document_id", _L), ("creation_ts", _TS), ("completed_ts", _TS),
    ),
    "app_party": _schema(
        ("app_id", _L), ("app_detail_id", _L), ("save_point_id", _L), ("party_id", _L),
        ("party_type_id", _L), ("first_name", _S), ("last_name", _S), ("company_begin_ts", _TS),
    ),
    "company": _schema(
        ("party_id", _L), ("begin_ts", _TS), ("trade_name", _S), ("ownership_type_id", _L),
    ),
    "stipulation": _schema(
        ("app_id", _L), ("app_detail_id", _L), ("save_point_id", _L), ("stipulation_id", _L),
        ("status_id", _L),
    ),
    "queue_exit": _schema(("entry_id", _L), ("exited_ts", _TS)),
    "app_note": _schema(("app_id", _L), ("last_update_ts", _TS), ("note_entry", _S)),
    "published_review": _schema(
        ("run_date", T.DateType()), ("app_id", _L), ("app_detail_id", _L), ("app_date", _TS), ("trade_name", _S),
        ("company_ownership_type_name", _S), ("amendment_completed_date", _TS), ("decision_status_date", _TS),
        ("decision_status_name", _S), ("product_short_name", _S), ("amount_requested", T.DecimalType(28, 2)),
        ("paynet", _S), ("servicing_officer", _S), ("processor_name", _S), ("beneficial_ownership_form_question", _S),
        ("current_queue", _S), ("district", _S), ("stips54_103", _S), ("bdo", _S), ("loan_officer", _S),
        ("work_flow_status_name", _S), ("account_number", _S),
    ),
}

# Extracts that the validated load covers.
LOAN_TABLES: tuple[str, ...] = (
    "app_detail", "app_dates", "queue_history", "code_list", "holiday", "app_status", "custom_field",
    "requested_amount", "document_request", "app_party", "company", "stipulation",
)

# Columns the jobs filter the large extracts on.  The loader sorts each written
# file by them (a local sort, no shuffle), so the parquet row-group statistics
# let a pushed filter such as ``queue_id IN (...)`` or ``field_id = -38`` skip
# most of the file.
CLUSTER_COLUMNS: dict[str, tuple[str, ...]] = {
    "queue_history": ("queue_id", "is_current"),
    "custom_field": ("field_id",),
    "app_detail": ("save_point_id", "loan_type_id"),
    "app_status": ("save_point_id", "status_id"),
    "document_request": ("document_id", "save_point_id"),
    "app_party": ("party_type_id",),
    "stipulation": ("stipulation_id",),
}

# Columns each extract promises to fill; a NULL there marks a broken row.
FILLED_COLUMNS: dict[str, tuple[str, ...]] = {
    "app_detail": ("app_id", "app_detail_id", "save_point_id"),
    "app_dates": ("app_id",),
    "queue_history": ("app_id", "app_detail_id", "entry_id", "queue_id"),
    "code_list": ("code_set", "code_id"),
    "holiday": ("holiday_name",),
    "app_status": ("app_id", "app_detail_id", "save_point_id"),
    "custom_field": ("app_id", "app_detail_id", "field_id"),
    "requested_amount": ("app_id", "app_detail_id", "save_point_id"),
    "document_request": (
        "app_id", "app_detail_id", "save_point_id", "document_request_id", "document_id", "creation_ts",
    ),
    "app_party": ("app_id", "party_id", "party_type_id"),
    "company": ("party_id", "begin_ts"),
    "stipulation": ("app_id", "app_detail_id", "save_point_id", "stipulation_id"),
}

K1 = ("app_id",)
K2 = ("app_id", "app_detail_id")
K3 = ("app_id", "app_detail_id", "save_point_id")
