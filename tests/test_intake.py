"""Intake counts every (detail row, dates row, decision row) match, from per-key counts."""

import datetime as dt

from loanflow import jobs
from tests.builders import CODES, HOLIDAYS, write_tables

D = dt.datetime
DAY = dt.date(2018, 8, 31)  # previous business day of the default clock (Labor Day and a weekend before it)


def _tables():
    at = D(2018, 8, 31, 10, 30)
    return {
        "holiday": HOLIDAYS,
        "code_list": list(CODES),
        # App 1: three copies of one live consumer detail; app 2: small business, one detail in two versions.
        "app_detail": [(1, 11, 0, 1, 3, D(2018, 8, 1), "A")] * 3
        + [(2, 21, 0, 2, 112, D(2018, 8, 1), "B"), (2, 21, 1, 2, 112, D(2018, 8, 1), "B"),
           (3, 31, 0, 1, 3, D(2018, 8, 1), "C"), (4, 41, 0, 2, 3, D(2018, 8, 1), "D")],
        # App 1 completed twice that day; app 3 on another day; app 4 is only cancelled.
        "app_dates": [(1, at, None, 1), (1, at, None, 1), (2, at, None, 1), (3, D(2018, 8, 30, 9), None, 1),
                      (4, at, None, 1)],
        # App 1: two approvals; app 2: one decline on the live version, one on the old version (ignored).
        "app_status": [(1, 11, 0, 1, at), (1, 11, 0, 1, at), (2, 21, 0, 2, at), (2, 21, 1, 2, at),
                       (3, 31, 0, 1, at), (4, 41, 0, 3, at), (1, 11, 0, 11, at)],
    }


def test_repeats_multiply_on_every_side(spark, scratch):
    base = write_tables(spark, _tables())
    rows = {r.loan_type_id: r.intake for r in jobs.previous_day_intake(spark, base).collect()}
    # App 1: 2 dates rows x 3 detail rows x 2 decision rows; app 2: 1 x 1 x 1; app 4 is cancelled.
    assert rows == {1: 12, 2: 1}
    series = {(r.day, r.loan_type_id): r.intake for r in jobs.daily_intake_series(spark, base).collect()}
    assert series[(DAY, 1)] == 12 and series[(DAY, 2)] == 1
    assert series[(dt.date(2018, 8, 30), 1)] == 1 and series[(dt.date(2018, 8, 30), 2)] == 0
    report = jobs.queue_status_report(spark, base, output_path=f"{scratch}/report").collect()[0]
    assert (report.dlc_total_apps_previous_day, report.sblc_total_apps_previous_day) == (12, 1)
    assert report.previous_business_day == DAY.isoformat()
