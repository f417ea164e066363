"""Hand-worked cases of the ownership review list: one base detail, each case changing one thing."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from loanflow import jobs
from tests.builders import CODES, HOLIDAYS, write_tables

D = dt.datetime


def base_tables():
    return {
        "holiday": HOLIDAYS,
        "code_list": list(CODES),
        "app_detail": [(1, 1, 0, 2, 3, D(2018, 5, 1), "0001")],
        "app_dates": [(1, D(2018, 5, 2), None, 1)],
        "app_status": [(1, 1, 0, 1, D(2018, 6, 1))],
        "requested_amount": [(1, 1, 0, Decimal("150000.00"))],
    }


def run(spark, scratch, change=None):
    t = base_tables()
    if change:
        change(t)
    base = write_tables(spark, t)
    return jobs.ownership_review_report(spark, base, output_path=f"{scratch}/out").collect()


def amounts(*values):
    return lambda t: t.__setitem__("requested_amount", [(1, 1, 0, v) for v in values])


def test_base_case(spark, scratch):
    rows = run(spark, scratch)
    assert len(rows) == 1
    assert rows[0].app_date == D(2018, 5, 2) and rows[0].stips54_103 == "Satisfied"
    assert rows[0].amount_requested == Decimal("150000.00") and rows[0].decision_status_name == "Approved"


@pytest.mark.parametrize("change, count, amount", [
    (amounts(Decimal("100000.00")), 0, None),
    (amounts(Decimal("60000.00"), Decimal("40000.01"), None), 1, Decimal("100000.01")),
])
def test_amount_threshold(spark, scratch, change, count, amount):
    rows = run(spark, scratch, change)
    assert len(rows) == count
    if count:
        assert rows[0].amount_requested == amount


def test_review_queue_visits_without_amounts(spark, scratch):
    def change(t):
        t["requested_amount"] = []
        t["queue_history"] = [(1, 1, 7, -228, 0, D(2018, 5, 3)), (1, 1, 8, -228, 0, D(2018, 5, 4))]
    rows = run(spark, scratch, change)
    assert len(rows) == 1 and rows[0].amount_requested is None


def test_unknown_review_queue_does_not_count(spark, scratch):
    def change(t):
        t["requested_amount"] = []
        t["queue_history"] = [(1, 1, 7, -228, 0, D(2018, 5, 3))]
        t["code_list"] = [c for c in CODES if not (c[0] == "queue" and c[1] == -228)]
    assert run(spark, scratch, change) == []


def test_no_decision_drops_the_detail(spark, scratch):
    assert run(spark, scratch, lambda t: t.__setitem__("app_status", [])) == []


def test_start_from_received_time(spark, scratch):
    def change(t):
        t["app_detail"] = [(1, 1, 0, 2, 3, D(2018, 3, 1), "0001")]
        t["app_dates"] = [(1, None, D(2018, 4, 1), 1)]
    rows = run(spark, scratch, change)
    assert [r.app_date for r in rows] == [D(2018, 4, 1)]


def test_repeated_dates_rows_multiply(spark, scratch):
    # The row pairs with 2 starts, each twice again; without a channel the district adds no further copies.
    rows = run(spark, scratch, lambda t: t.__setitem__("app_dates", [(1, D(2018, 5, 2), None, None)] * 2))
    assert len(rows) == 4
    with_channel = run(spark, scratch + "/b", lambda t: t.__setitem__("app_dates", [(1, D(2018, 5, 2), None, 1)] * 2))
    assert len(with_channel) == 8


def test_repeated_detail_rows_multiply_three_times(spark, scratch):
    # 2 detail rows and 3 dates rows: 2 rows x (2 * 3) starts x (2 * 3) copies = 2^3 * 3^2.
    def change(t):
        t["app_detail"] = [(1, 1, 0, 2, 3, D(2018, 5, 1), "0001"), (1, 1, 0, 2, 112, D(2018, 5, 1), "0002")]
        t["app_dates"] = [(1, D(2018, 5, 2), None, None)] * 3
    rows = run(spark, scratch, change)
    assert Counter((r.product_short_name, r.account_number) for r in rows) == {("Auto Loan", "0001"): 36, ("SB RE Term", "0002"): 36}


def test_other_loan_types_count_as_starts_only(spark, scratch):
    # The consumer row adds a start and doubles the copies, but gives no row of its own.
    def change(t):
        t["app_detail"] = [(1, 1, 0, 2, 3, D(2018, 5, 1), "0001"), (1, 1, 0, 1, 112, D(2018, 6, 1), "0002")]
    rows = run(spark, scratch, change)
    assert Counter((r.app_date, r.account_number) for r in rows) == {(D(2018, 5, 2), "0001"): 2, (D(2018, 6, 1), "0001"): 2}


def test_starts_before_the_date_are_left_out(spark, scratch):
    def change(t):
        t["app_detail"] = [(1, 1, 0, 2, 3, D(2018, 1, 1), "0001")]
        t["app_dates"] = [(1, D(2018, 3, 31, 23, 59, 59), None, None), (1, D(2018, 4, 1), None, None)]
    assert [r.app_date for r in run(spark, scratch, change)] == [D(2018, 4, 1)] * 2


def test_sorted_by_officer_with_missing_names_first(spark, scratch):
    def change(t):
        t["app_party"] = [(1, 1, 0, i, 20, "Made", name, None) for i, name in enumerate(["Up", None, "Aside", "Over", None])]
    names = [r.servicing_officer for r in run(spark, scratch, change)]
    assert names == [None, None, "Made Aside", "Made Over", "Made Up"]


def test_repeated_fields_multiply(spark, scratch):
    def change(t):
        t["custom_field"] = [(1, 1, -38, "P1"), (1, 1, -38, "P2"), (1, 1, -11, "B1"), (1, 1, -11, "B2"),
                             (1, 1, -11, "B3")]
    assert len(run(spark, scratch, change)) == 6


def test_latest_amendment_keeps_ties(spark, scratch):
    def change(t):
        t["document_request"] = [(1, 1, 0, 1, -79, D(2018, 5, 1), D(2018, 6, 1)),
                                 (1, 1, 0, 2, -79, D(2018, 5, 1), D(2018, 6, 5)),
                                 (1, 1, 0, 3, -79, D(2018, 5, 1), D(2018, 6, 5))]
    rows = run(spark, scratch, change)
    assert [r.amendment_completed_date for r in rows] == [D(2018, 6, 5)] * 2


def test_officer_with_missing_last_name(spark, scratch):
    rows = run(spark, scratch, lambda t: t.__setitem__("app_party", [(1, 1, 0, 50, 20, "Ann", None, None)]))
    assert len(rows) == 1 and rows[0].servicing_officer is None


@pytest.mark.parametrize("stips, label", [([(54, 21)], "Open"), ([(7, 21), (103, 22)], "Satisfied")])
def test_stipulations(spark, scratch, stips, label):
    rows = run(spark, scratch, lambda t: t.__setitem__("stipulation", [(1, 1, 0, s, st) for s, st in stips]))
    assert rows[0].stips54_103 == label


def test_company_version_named_by_the_application(spark, scratch):
    def change(t):
        t["app_party"] = [(1, None, None, 77, 1, None, None, D(2017, 1, 1))]
        t["company"] = [(77, D(2017, 1, 1), "Old Name", 3), (77, D(2018, 1, 1), "New Name", 3)]
    rows = run(spark, scratch, change)
    assert [(r.trade_name, r.company_ownership_type_name) for r in rows] == [("Old Name", "LLC")]


@pytest.mark.parametrize("repayment, label", [
    ("Interest Only", "Int Only HELOC"), (None, "Int Only HELOC"), ("Principal and Interest", "P & I HELOC"),
    ("Other", "Lock Option HELOC"),
])
def test_product_label(spark, scratch, repayment, label):
    def change(t):
        t["app_detail"] = [(1, 1, 0, 2, 141, D(2018, 5, 1), "0001")]
        if repayment is not None:
            t["custom_field"] = [(1, 1, -977, repayment)]
    assert [r.product_short_name for r in run(spark, scratch, change)] == [label]


def test_product_label_cutover_boundary(spark):
    def tables(start):
        t = base_tables()
        t["app_detail"] = [(1, 1, 0, 2, 141, start, "0001")]
        t["app_dates"] = []
        return write_tables(spark, t)
    at = jobs.product_label(spark, tables(D(2017, 8, 23))).first()
    after = jobs.product_label(spark, tables(D(2017, 8, 23, 0, 0, 1))).first()
    assert (at.label, after.label) == ("Lock Option HELOC", "Int Only HELOC")
