"""Jobs that keep their results in tables: the dated review snapshot and the daily status history."""

import datetime as dt
import glob
import os

from loanflow import jobs
from loanflow.config import OwnershipReviewConfig
from loanflow.operators.applications import note_history
from tests.compare import bag
from tests.conftest import data_dir


def _files(folder):
    return sorted(os.path.basename(p) for p in glob.glob(f"{folder}/*.parquet"))


def test_publish_replaces_only_its_run_date(spark, scratch):
    base = data_dir("odd")
    out = f"{scratch}/published"
    want = bag(tuple(r) for r in jobs.ownership_review_report(spark, base, output_path=f"{scratch}/report").collect())
    first = jobs.ownership_review_publish(spark, base, run_date=dt.date(2018, 9, 3), output_path=out)
    assert first.columns[0] == "run_date" and first.columns[1:] == jobs.ownership_review_report(
        spark, base, output_path=f"{scratch}/report2").columns
    # Each result is read before the next run replaces the files it lists.
    published = [first.collect()]
    jobs.ownership_review_publish(spark, base, run_date=dt.date(2018, 9, 4), output_path=out).collect()
    published.append(jobs.ownership_review_publish(spark, base, run_date=dt.date(2018, 9, 3), output_path=out).collect())
    for rows in published:
        assert {r.run_date for r in rows} == {dt.date(2018, 9, 3)}
        assert bag(tuple(r)[1:] for r in rows) == want
    stored = spark.read.parquet(out)
    counts = {r.run_date: r["count"] for r in stored.groupBy("run_date").count().collect()}
    assert counts == {dt.date(2018, 9, 3): sum(want.values()), dt.date(2018, 9, 4): sum(want.values())}


def test_publishing_an_empty_list_replaces_the_day(spark, scratch):
    base, out, day = data_dir("sf0.001"), f"{scratch}/published", dt.date(2018, 9, 3)
    nothing = OwnershipReviewConfig(since=dt.datetime(2100, 1, 1))
    assert jobs.ownership_review_publish(spark, base, run_date=day, output_path=out, cfg=nothing).count() == 0
    assert jobs.ownership_review_publish(spark, base, run_date=day, output_path=out).count() > 0
    assert jobs.ownership_review_publish(spark, base, run_date=day, output_path=out, cfg=nothing).count() == 0


def test_notes_counted_from_the_newest(spark):
    t = dt.datetime(2018, 1, 1)
    notes = spark.createDataFrame([(1, t, "a"), (1, t, "b"), (1, None, "c"), (1, t, None), (2, None, None)],
                                  "app_id bigint, last_update_ts timestamp_ntz, note_entry string")
    assert sorted(map(tuple, note_history(notes).collect())) == [(1, 1, t, "b"), (2, 1, None, None)]
    assert [r.note_entry for r in note_history(notes, 1, 5).orderBy("position").collect()] == ["a", None, "c"]


def test_history_rows_equal_daily_reports_and_resume(spark, scratch):
    base = data_dir("sf0.001")
    path = f"{scratch}/history"
    d1, d2, d3 = dt.date(2018, 9, 1), dt.date(2018, 9, 2), dt.date(2018, 9, 3)
    jobs.queue_status_history(spark, base, first=d1, last=d2, history_path=path)
    kept = _files(f"{path}/report_day={d1.isoformat()}")
    rows = jobs.queue_status_history(spark, base, first=d1, last=d3, history_path=path, resume=True).collect()
    # The finished day was skipped on resume: its stored file is the one written first.
    assert _files(f"{path}/report_day={d1.isoformat()}") == kept
    assert sorted(r.report_day for r in rows) == [d1, d2, d3]
    for r in rows:
        as_of = dt.datetime.combine(r.report_day, dt.time(14, 0))
        report = jobs.queue_status_report(spark, base, as_of=as_of, output_path=f"{scratch}/day-{r.report_day}")
        assert tuple(r)[1:] == tuple(report.collect()[0])
    # Without resume the day is computed anew, here with another clock.
    morning = jobs.queue_status_history(spark, base, first=d1, last=d1, clock=dt.time(9, 0), history_path=path).collect()
    report = jobs.queue_status_report(spark, base, as_of=dt.datetime.combine(d1, dt.time(9, 0)), output_path=f"{scratch}/morning")
    assert [tuple(r)[1:] for r in morning] == [tuple(r) for r in report.collect()]
    # Asking for one day returns that day only; the other days stay stored.
    one = jobs.queue_status_history(spark, base, first=d2, last=d2, history_path=path).collect()
    assert [r.report_day for r in one] == [d2]
    assert spark.read.parquet(path).count() == 3


def test_history_follows_the_calendar_window_and_odd_entries(spark, scratch):
    """Days around the change of window, early and late clocks, and entries in the future, against single reports."""
    base = data_dir("odd")
    for i, (day, clock) in enumerate([(dt.date(2018, 2, 27), dt.time(14)), (dt.date(2018, 8, 31), dt.time(1, 30)), (dt.date(2019, 2, 28), dt.time(23, 59, 59))]):
        rows = jobs.queue_status_history(spark, base, day, day + dt.timedelta(days=2), clock, f"{scratch}/history{i}").collect()
        assert len(rows) == 3
        for r in rows:
            report = jobs.queue_status_report(spark, base, dt.datetime.combine(r.report_day, clock), output_path=f"{scratch}/{i}-{r.report_day}")
            assert tuple(r)[1:] == tuple(report.first())
