"""Everything that happened to an application, as one dated trail."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.operators.queues import live_details, queue_names
from loanflow.operators.sequence import distinct_in_buckets, large_keys, rank_within, time_bucket
from loanflow.sources.extracts import codes


def _events(rows: DataFrame, ts: str, kind: str, label: Column | None = None, detail: bool = True) -> DataFrame:
    return rows.where(F.col(ts).isNotNull()).select(
        "app_id", (F.col("app_detail_id") if detail else F.lit(None).cast("bigint")).alias("app_detail_id"),
        F.col(ts).alias("event_ts"), F.lit(kind).alias("event_type"),
        (F.lit(None) if label is None else label).cast("string").alias("label"),
        time_bucket(F.col(ts)).alias("day"))


def application_events(t: dict) -> DataFrame:
    """Distinct dated events of the extracts in ``t``: ``app_id, app_detail_id, event_ts, event_type, label, day``.

    Versioned extracts give their live rows only.  Events without a time are
    left out; events of a whole application have no detail.  Only applications
    with very many rows have a ``day``.  The events of an application and day
    lie in one partition, so repeats are found and positions given there.
    """
    applications = reduce(DataFrame.unionByName, [rows.select("app_id") for rows in t.values() if "app_id" in rows.columns])
    large = F.broadcast(large_keys(applications, ["app_id"]))
    t = {name: rows.join(large, "app_id", "left") if "app_id" in rows.columns else rows for name, rows in t.items()}
    statuses = codes(t["code_list"], "status").select(F.col("code_id").alias("status_id"), "name")
    queues = queue_names(t["code_list"])
    visits = t["queue_history"].join(queues, "queue_id", "left")
    exits = t["queue_exit"].where(F.col("exited_ts").isNotNull())
    left = t["queue_history"].join(exits, "entry_id").join(queues, "queue_id", "left")
    requests = live_details(t["document_request"])
    document = F.col("document_id")
    parts = [
        _events(live_details(t["app_detail"]), "creation_ts", "created"),
        _events(t["app_dates"], "received_ts", "received", detail=False),
        _events(t["app_dates"], "entry_completed_ts", "entry_completed", detail=False),
        _events(visits, "entered_ts", "queue_entered", F.col("queue_name")),
        _events(left, "exited_ts", "queue_left", F.col("queue_name")),
        _events(live_details(t["app_status"]).join(statuses, "status_id", "left"), "last_update_ts", "status", F.col("name")),
        _events(requests, "creation_ts", "document_requested", document),
        _events(requests, "completed_ts", "document_completed", document),
        _events(t["app_note"], "last_update_ts", "note", F.col("note_entry"), detail=False),
    ]
    return distinct_in_buckets(reduce(DataFrame.unionByName, parts), ["app_id"], "day", ["event_ts"])


TABLES = ("app_detail", "app_dates", "queue_history", "queue_exit", "app_status", "document_request", "app_note", "code_list")


def application_timeline(t: dict) -> DataFrame:
    """The events with their ``position`` in the application's trail; events at one time share a position.

    In an application with very many events, positions are found day by day and
    added up over days, so that it is spread over many tasks.
    """
    return rank_within(application_events(t), ["app_id"], "event_ts", F.col("day"), "position").select(
        "app_id", "app_detail_id", "event_ts", "event_type", "label", "position")
