"""The validated loader quarantines broken rows and writes clean tables the jobs can read."""

import datetime as dt
import glob
import json
import os
import tempfile

import pyarrow.parquet as pq

from loanflow import jobs
from loanflow.sources.loader import load_loan_extracts
from tests.builders import write_tables
from tests.conftest import data_dir


def test_bad_rows_go_to_quarantine(spark, scratch):
    base = write_tables(spark, {
        "holiday": [("New Year", None, 2018, 1, 1, 1), (None, None, 2018, 7, 4, 1)],
        "app_dates": [(1, dt.datetime(2018, 1, 1), None, 1), (1, dt.datetime(2018, 1, 1), None, 1)],
    })
    # This extract stores app_id as text; one value is not a number (made up for the test).
    os.rename(f"{base}/app_dates.parquet", f"{tempfile.mkdtemp()}/unused")
    spark.createDataFrame([("7", None, None, 1), ("x7", None, None, 2)],
                          "app_id string, entry_completed_ts timestamp_ntz, received_ts timestamp_ntz, "
                          "source_channel_id bigint").write.parquet(f"{base}/app_dates.parquet")
    stats = {r.table_name: r for r in load_loan_extracts(spark, base, f"{scratch}/out").collect()}
    assert (stats["holiday"].rows_read, stats["holiday"].rows_written, stats["holiday"].rows_quarantined) == (2, 1, 1)
    assert (stats["app_dates"].rows_read, stats["app_dates"].rows_written, stats["app_dates"].rows_quarantined) == (2, 1, 1)
    clean = spark.read.parquet(f"{scratch}/out/clean/app_dates.parquet").collect()
    assert [r.app_id for r in clean] == [7]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect())
    assert reasons == ["null:holiday_name", "type:app_id"]


def test_clean_tables_serve_the_reports(spark, scratch):
    base = data_dir("sf0.001")
    stats = load_loan_extracts(spark, base, f"{scratch}/out").collect()
    assert all(r.rows_quarantined == 0 for r in stats)
    raw = jobs.queue_status_report(spark, base, output_path=f"{scratch}/raw").collect()
    clean = jobs.queue_status_report(spark, f"{scratch}/out/clean", output_path=f"{scratch}/clean").collect()
    assert raw == clean
    # Each written file of a clustered extract is sorted by its filter columns.
    parts = glob.glob(f"{scratch}/out/clean/custom_field.parquet/*.parquet")
    assert parts
    for part in parts:
        ids = pq.read_table(part, columns=["field_id"]).column("field_id").to_pylist()
        assert ids == sorted(ids)


def test_values_that_a_cast_would_change_are_quarantined(spark, scratch):
    base = f"{scratch}/raw"
    # Keys and amounts stored with other types; some don't fit the declared ones (made up for the test).
    rows = [(1.0, "10.12"), (8.9, "10.12"), (2.0, "10.129"), (3.0, "abc"), (4.0, None)]
    spark.createDataFrame(rows, "app_id double, amount string").selectExpr(
        "app_id", "1L app_detail_id", "0L save_point_id", "amount amount").write.parquet(f"{base}/requested_amount.parquet")
    stats = load_loan_extracts(spark, base, f"{scratch}/out", tables=["requested_amount"]).collect()
    assert [tuple(r) for r in stats] == [("requested_amount", 5, 2, 3)]
    kept = [json.loads(r.row) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()]
    assert sorted((r["app_id"], r["amount"]) for r in kept) == [(2.0, "10.129"), (3.0, "abc"), (8.9, "10.12")]
