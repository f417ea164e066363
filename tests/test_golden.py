"""Hand-worked cases of the business calendar and the queue status report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanflow import jobs
from tests.builders import CODES, HOLIDAYS, T0, write_tables

D = dt.datetime

AGE_CASES = [
    # entered_ts, as_of, elapsed days, non-business days, age
    (D(2018, 9, 4, 2, 0, 48), T0, 0, 0, 0),
    (D(2018, 9, 4, 2, 0, 47), T0, 1, 0, 1),
    (D(2018, 8, 31, 9), T0, 4, 3, 1),
    (D(2018, 9, 1, 23), T0, 3, 3, 0),
    (D(2018, 8, 24, 14), T0, 11, 5, 6),
    (D(2018, 9, 1, 10), D(2018, 9, 2, 11), 1, 2, -1),
    (D(2018, 9, 6, 14), T0, -2, 0, -2),
    (D(2017, 12, 22, 14), T0, 256, 73, 183),
    (None, T0, None, 0, None),
]


@pytest.fixture(scope="module")
def calendar_base(spark):
    return write_tables(spark, {
        "holiday": HOLIDAYS,
        "queue_history": [(1, 1, i, -3, 1, ts) for i, (ts, *_rest) in enumerate(AGE_CASES)],
    })


@pytest.mark.parametrize("case", range(len(AGE_CASES)))
def test_business_day_age(spark, calendar_base, case):
    entered, as_of, elapsed, nbd, age = AGE_CASES[case]
    e = jobs.elapsed_days(spark, calendar_base, as_of).where(F.col("entry_id") == case).first()
    n = jobs.non_business_day_count(spark, calendar_base, as_of).where(F.col("entry_id") == case).first()
    a = jobs.business_day_age(spark, calendar_base, as_of).where(F.col("entry_id") == case).first()
    assert (None if e.elapsed_days is None else int(e.elapsed_days)) == elapsed
    assert n.nbd_count == nbd
    assert a.age == age


@pytest.mark.parametrize("as_of_day, offset, previous", [
    (dt.date(2018, 9, 5), 1, dt.date(2018, 9, 4)),
    (dt.date(2018, 8, 27), 3, dt.date(2018, 8, 24)),
    (dt.date(2018, 9, 4), 4, dt.date(2018, 8, 31)),
    (dt.date(2018, 9, 1), 1, dt.date(2018, 8, 31)),
    (dt.date(2018, 9, 2), 2, dt.date(2018, 8, 31)),
])
def test_previous_business_day(spark, calendar_base, as_of_day, offset, previous):
    row = jobs.previous_business_day(spark, calendar_base, D.combine(as_of_day, dt.time(14))).first()
    assert (row.previous_day, row.offset_days) == (previous, offset)


def test_holiday_resolution(spark, calendar_base):
    days = sorted((r.day for r in jobs.holiday_dates(spark, calendar_base).collect()), key=lambda d: (d is not None, d))
    assert days == [None, dt.date(2017, 12, 25), dt.date(2018, 7, 4), dt.date(2018, 9, 1), dt.date(2018, 9, 3)]
    nbd = [r.day for r in jobs.non_business_dates(spark, calendar_base).collect()]
    assert nbd.count(dt.date(2018, 9, 1)) == 1 and nbd.count(None) == 1


def _report_case(spark, empty=False):
    # Six applications, each with detail 1 and save point 0 (the worked report example).
    apps = [
        (1, 1, 138, -3, 1, D(2018, 8, 31, 9), D(2018, 8, 31, 8), 1),
        (2, 1, 3, -4, 1, D(2018, 8, 24, 14), D(2018, 8, 24, 8), 1),
        (3, 1, None, -10, 1, D(2018, 9, 4, 2, 0, 48), D(2018, 8, 31, 8), 4),
        (4, 2, 112, -31, 1, D(2018, 9, 1, 23), D(2018, 8, 31, 8), 2),
        (5, 2, 3, -228, 1, D(2018, 8, 31, 9), D(2018, 8, 31, 8), 1),
        (6, 2, 3, -14, 0, D(2018, 8, 31, 9), D(2018, 8, 31, 8), None),
    ]
    if empty:
        return write_tables(spark, {"holiday": HOLIDAYS, "code_list": CODES})
    return write_tables(spark, {
        "holiday": HOLIDAYS,
        "code_list": CODES,
        "app_detail": [(a, 1, 0, t, p, D(2018, 8, 1), "AC1") for a, t, p, *_ in apps],
        "queue_history": [(a, 1, a * 10, q, cur, ts) for a, _t, _p, q, cur, ts, _c, _s in apps],
        "app_dates": [(a, c, None, 1) for a, *_x, c, _s in apps],
        "app_status": [(a, 1, 0, s, D(2018, 9, 1)) for a, *_x, s in apps if s is not None],
    })


def test_queue_status_report(spark, scratch):
    base = _report_case(spark)
    r = jobs.queue_status_report(spark, base, output_path=f"{scratch}/r").collect()
    assert len(r) == 1
    r = r[0]
    assert r.date == D(2018, 9, 4, 10) and r.previous_business_day == "2018-08-31"
    assert (r.dlc_re_secured, r.dlc_quick_loans_cc, r.dlc_total_apps) == (1, 1, 3)
    assert (r.dlc_oldest_app, r.dlc_oldest_in_queue) == (dt.date(2018, 8, 24), 6)
    assert (r.sblc_re_secured, r.sblc_non_re, r.sblc_total_apps) == (1, 0, 1)
    assert (r.sblc_oldest_app, r.sblc_oldest_in_queue) == (dt.date(2018, 9, 1), 0)
    assert (r.dlc_total_apps_previous_day, r.sblc_total_apps_previous_day) == (1, 2)


def test_queue_status_report_on_empty_extracts(spark, scratch):
    r = jobs.queue_status_report(spark, _report_case(spark, empty=True), output_path=f"{scratch}/r").collect()
    assert len(r) == 1
    r = r[0]
    assert [r.dlc_re_secured, r.dlc_quick_loans_cc, r.dlc_total_apps, r.sblc_re_secured, r.sblc_non_re,
            r.sblc_total_apps, r.dlc_total_apps_previous_day, r.sblc_total_apps_previous_day] == [0] * 8
    assert [r.dlc_oldest_app, r.dlc_oldest_in_queue, r.sblc_oldest_app, r.sblc_oldest_in_queue] == [None] * 4
