"""Backlog history, exit times, timelines, turnaround, list changes and exposure on small built tables."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanflow import jobs
from loanflow.operators import backlog, sequence
from loanflow.operators.changes import list_changes
from loanflow.operators.graph import related_borrower_exposure
from loanflow.operators.turnaround import add_business_days
from loanflow.sources.schemas import SCHEMAS
from tests.builders import CODES, HOLIDAYS, write_tables
from tests.conftest import data_dir

D = dt.datetime
DAY = dt.timedelta(days=1)


def test_blocks_cover_each_span_exactly(spark):
    rng = random.Random(3)
    spans = [(a, a + rng.randrange(64)) for a in (rng.randrange(-50, 20_000) for _ in range(300))]
    df = spark.createDataFrame(spans, "lo long, hi long").select("lo", "hi", backlog._blocks(F.col("lo"), F.col("hi"), 7).alias("b"))
    for r in df.collect():
        days = [d for b in r.b for d in range(b.block << b.level, (b.block + 1) << b.level)]
        assert sorted(days) == list(range(r.lo, r.hi + 1)) and len(r.b) <= 14


def test_widening_the_range_keeps_a_day(spark):
    base = data_dir("odd")
    narrow = jobs.queue_backlog_history(spark, base, dt.date(2018, 2, 20), dt.date(2018, 3, 5)).collect()
    wide = jobs.queue_backlog_history(spark, base, dt.date(2017, 1, 1)).collect()
    assert len(narrow) == 28 and set(narrow) <= set(wide)


def test_backlog_of_empty_tables_has_every_day(spark):
    rows = jobs.queue_backlog_history(spark, write_tables(spark, {}), dt.date(2018, 9, 1), dt.date(2018, 9, 4)).collect()
    assert sorted((r.day.day, r.loan_type_id, r.waiting, r.max_age) for r in rows) == [(d, k, 0, None) for d in (1, 2, 3, 4) for k in (1, 2)]


def test_exit_times(spark):
    visits = [(1, 1, 10, -3, 1, D(2018, 1, 1)), (1, 1, 10, -3, 1, D(2018, 1, 1)), (1, 1, 11, -4, 0, D(2018, 1, 2)),
              (1, 1, 12, -4, 0, None), (1, 2, 13, -4, 0, D(2018, 1, 2))]
    exits = [(10, D(2018, 1, 1, 0, 0, 1, 999_999)), (11, D(2018, 1, 1)), (12, D(2018, 1, 1)), (13, None), (99, D(2018, 1, 1))]
    rows = jobs.queue_exit_times(spark, write_tables(spark, {"queue_history": visits, "queue_exit": exits + exits[:1]})).collect()
    assert sorted((r.entry_id, r.stay_seconds, r.has_next_entry) for r in rows) == [(10, 1, True), (11, None, False)]


@pytest.mark.parametrize("large", [0, 10_000])
def test_equal_times_share_a_position_across_buckets(spark, monkeypatch, large):
    monkeypatch.setattr(sequence, "LARGE_KEY_ROWS", large)
    notes = [(7, D(2018, 1, 1) + i // 3 * DAY / 2, f"made up {i}") for i in range(60)]
    rows = jobs.application_timeline(spark, write_tables(spark, {"app_note": notes + notes[:5]})).collect()
    assert sorted((r.event_ts, r.position) for r in rows) == [(ts, 1 + i // 3 * 3) for i, (_, ts, _) in enumerate(notes)]


@pytest.mark.parametrize("large", [0, 3, 10_000])
def test_timeline_of_odd_rows(spark, monkeypatch, large):
    monkeypatch.setattr(sequence, "LARGE_KEY_ROWS", large)
    notes = [(1, D(2018, 1, 3), None), (1, D(2018, 1, 3), None), (1, D(2018, 1, 3), ""), (1, None, "made up"), (None, D(2018, 1, 3), "made up")]
    visits = [(1, 5, 10, -3, 1, D(2018, 1, 2)), (1, 5, 10, -3, 1, D(2018, 1, 2)), (1, 5, 11, -999, 0, D(2018, 1, 4)), (2, None, 12, None, 0, D(2018, 1, 2))]
    exits = [(10, D(2018, 1, 4)), (10, D(2018, 1, 4)), (12, None), (99, D(2018, 1, 1))]
    base = write_tables(spark, {"app_note": notes, "queue_history": visits, "queue_exit": exits, "code_list": CODES})
    rows = [tuple(r) for r in jobs.application_timeline(spark, base).collect()]
    assert sorted(rows, key=str) == sorted([
        (1, 5, D(2018, 1, 2), "queue_entered", "Underwriting", 1), (1, None, D(2018, 1, 3), "note", None, 2), (1, None, D(2018, 1, 3), "note", "", 2),
        (1, 5, D(2018, 1, 4), "queue_left", "Underwriting", 4), (1, 5, D(2018, 1, 4), "queue_entered", None, 4),
        (2, None, D(2018, 1, 2), "queue_entered", None, 1)], key=str)


def test_timeline_moves_events_only_to_their_application_and_day(spark):
    plan = jobs.application_timeline(spark, write_tables(spark, {}))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "event_type" in line]


def test_business_days_equal_counting_them(spark):
    rng = random.Random(5)
    day = lambda: dt.date(rng.choice([1960, 1999, 2017, 2018, 2031]), rng.randrange(1, 13), rng.randrange(1, 29))
    spans = [(day(), day()) for _ in range(150)] + [(dt.date(2018, 9, 2), dt.date(2018, 9, 3 + i)) for i in range(9)]
    holiday = spark.createDataFrame(HOLIDAYS, SCHEMAS["holiday"])
    closed = {dt.date(2018, 9, 3), dt.date(2018, 7, 4), dt.date(2017, 12, 25)}
    for r in add_business_days(spark.createDataFrame(spans, "a date, b date"), F.col("a"), F.col("b"), holiday, "days").collect():
        between = (r.a + i * DAY for i in range(1, (r.b - r.a).days + 1))
        assert r.days == sum(d.weekday() < 5 and d not in closed for d in between), r


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_swapped_lists_swap_added_and_removed(spark, dataset):
    days = dt.date(2018, 8, 2), dt.date(2018, 9, 4)
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    there = jobs.review_list_changes(spark, data_dir(dataset), *days).collect()
    back = jobs.review_list_changes(spark, data_dir(dataset), *reversed(days)).collect()
    assert there and {(*r[:2], other[r[2]], r[4], r[3], r[5]) for r in there} == {tuple(r) for r in back}


def test_list_changes_pair_copies(spark):
    frame = lambda rows: spark.createDataFrame(rows, "app_id long, app_detail_id long, a string, b string")
    old = frame([(1, 1, "x", None), (1, 1, "x", None), (2, 1, "x", "y"), (3, 1, "x", "y"), (3, 1, "z", "w"), (4, 1, "a", "b"), (5, 1, None, "b")])
    new = frame([(1, 1, "x", None), (3, 1, "x", "w"), (3, 1, "z", "y"), (4, 1, "a", "b"), (5, 1, "", "b "), (6, 1, "q", "q")])
    got = {r.app_id: tuple(r)[2:] for r in list_changes(old, new, old.columns).collect()}
    assert got == {1: ("changed", 0, 1, ""), 2: ("removed", 0, 1, None), 3: ("changed", 2, 2, ""),
                   5: ("changed", 1, 1, "a,b"), 6: ("added", 1, 0, None)}


def test_one_published_list_is_all_added(spark):
    row = (dt.date(2018, 9, 4), 1, 2) + (None,) * 19
    rows = jobs.review_list_changes(spark, write_tables(spark, {"published_review": [row, row]})).collect()
    assert [tuple(r) for r in rows] == [(1, 2, "added", 2, 0, None)]


def test_exposure_equals_plain_sums(spark):
    base = data_dir("odd")
    group = {r.app_id: r.group_id for r in jobs.related_application_groups(spark, base).collect()}
    table = lambda name: spark.read.schema(SCHEMAS[name]).parquet(f"{base}/{name}.parquet").collect()
    amount = defaultdict(Decimal)
    for r in table("requested_amount"):
        if r.save_point_id == 0:
            amount[r.app_id, r.app_detail_id] += r.amount or 0
    want = defaultdict(list)
    for key in {(r.app_id, r.app_detail_id) for r in table("app_detail") if r.save_point_id == 0 and r.loan_type_id == 2}:
        if key[0] in group:
            want[group[key[0]]].append((key[0], amount[key]))
    rows = jobs.related_borrower_exposure(spark, base).collect()
    assert {tuple(r) for r in rows} == {
        (g, len({a for a, _ in d}), len(d), sum(x for _, x in d), max(x for _, x in d), sum(x for _, x in d) > 100_000 >= max(x for _, x in d))
        for g, d in want.items()}
    assert any(r.only_together for r in rows)


def test_exposure_ignores_repeated_rows_and_takes_its_own_detail_limit(spark):
    party = [(a, None, None, 5, 1, None, None, None) for a in (1, 2, 2)] + [(a, 1, 0, 9, 20, None, None, None) for a in (2, 3)]
    detail = [(a, 1, 0, 2, None, None, None) for a in (1, 1, 2, 3)]
    asked = [(a, 1, 0, Decimal("60000.00")) for a in (1, 2, 3)]
    frames = [spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in (("app_party", party), ("app_detail", detail), ("requested_amount", asked))]
    marks = lambda **limits: {r.group_id: (r.details, r.only_together) for r in related_borrower_exposure(*frames, **limits).collect()}
    assert marks() == {1: (2, True), 3: (1, False)}
    assert marks(detail_limit="50000") == {1: (2, False), 3: (1, False)}


def test_reconciliation_explains_the_whole_difference(spark):
    base = data_dir("odd")
    rows = jobs.queue_status_reconciliation(spark, base).groupBy("loan_type_id").agg(F.sum(F.col("waiting") - F.col("counted"))).collect()
    report = jobs.queue_status_report(spark, base).first()
    waiting = {r.loan_type_id: r.waiting for r in jobs.queue_backlog_history(spark, base, dt.date(2018, 9, 4)).collect()}
    assert dict(map(tuple, rows)) == {1: waiting[1] - report.dlc_total_apps, 2: waiting[2] - report.sblc_total_apps}


def test_periods_of_a_party_with_many_versions(spark):
    rng = random.Random(6)
    rows = [(1, D(2001, 1, 1) + i * 5 * DAY, rng.choice([None, "Made Up Inc", "made up inc"]), rng.choice([None, 3])) for i in range(900)]
    want, since = [], None
    for _, ts, name, kind in rows:
        if want and want[-1][1:3] == [name, kind]:
            want[-1][4] += 1
            continue
        since = since if want and want[-1][2] == kind else ts
        want.append([ts, name, kind, since, 1])
    got = jobs.company_version_periods(spark, write_tables(spark, {"company": rows})).orderBy("valid_from").collect()
    assert [[r.valid_from, r.trade_name, r.ownership_type_id, r.ownership_since, r.versions] for r in got] == want
    assert [r.valid_to for r in got] == [r.valid_from for r in got[1:]] + [None]


@pytest.mark.parametrize("days", [1, 7, 30])
def test_reach_is_close_to_exact_counts(spark, scratch, days):
    from loanflow.operators import reach

    base = data_dir("odd")
    visits = [r for r in spark.read.schema(SCHEMAS["queue_history"]).parquet(f"{base}/queue_history.parquet").collect() if r.entered_ts]
    at = defaultdict(list)
    for r in visits:
        at[r.queue_id, r.entered_ts.date()].append((r.app_id, r.app_detail_id))
    got = jobs.queue_reach_sketches(spark, base, days, f"{scratch}/reach").collect()
    assert {(r.queue_id, r.day) for r in got} == set(at)
    for r in got:
        span = [x for i in range(days) for x in at.get((r.queue_id, r.day - i * DAY), ())]
        assert r.visits == len(span) and abs(r.details_estimate - len(set(span))) <= max(1, 0.05 * len(set(span)))
    first, last = dt.date(2017, 3, 1), dt.date(2018, 2, 11)
    for r in reach.reach_between(spark.read.parquet(f"{scratch}/reach"), first, last).collect():
        span = {x for (queue, day), found in at.items() if queue == r.queue_id and first <= day <= last for x in found}
        assert abs(r.details_estimate - len(span)) <= max(2, 0.08 * len(span))


def test_daily_run_replaces_its_own_day_only(spark, scratch):
    base = data_dir("odd")
    run = lambda day: {tuple(r) for r in jobs.daily_report_run(spark, base, D(2018, 8, day, 14), f"{scratch}/run").collect()}
    stored = lambda: sorted((str(r.run_date), r.n) for r in spark.read.parquet(f"{scratch}/run/ownership_review").groupBy("run_date").agg(F.count("*").alias("n")).collect())
    first = run(2)
    run(3)
    before = stored()
    assert run(2) == first and first and stored() == before and len(before) == 2
    assert spark.read.parquet(f"{scratch}/run/queue_status").count() == 2
    # Everything of the list published before is gone or changed, as its values are made up.
    published = spark.read.parquet(f"{base}/published_review.parquet").where("run_date = date'2018-07-02'")
    assert {r[:2] for r in first if r[2] != "added"} == {tuple(r) for r in published.select("app_id", "app_detail_id").distinct().collect()}


def test_forecast_is_close_on_days_it_has_not_seen(spark):
    from loanflow.operators.forecast import backlog_history
    from loanflow.sources.extracts import Extracts

    base = data_dir("sf0.01")
    x = Extracts(spark, base)
    real = {(r.loan_type_id, r.day): r.backlog for r in backlog_history(x.queue_history, x.app_detail, dt.date(2018, 5, 1), dt.date(2018, 8, 31)).collect()}
    for day in (D(2018, 5, 15, 14), D(2018, 8, 15, 14)):
        rows = jobs.queue_wait_forecast(spark, base, day).collect()
        off = [abs(r.forecast_backlog - real[r.loan_type_id, r.day]) / real[r.loan_type_id, r.day] for r in rows]
        assert len(rows) == 20 and sum(off) / len(off) < 0.05
