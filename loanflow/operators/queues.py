"""Work-queue operators: snapshots, volumes, visits, dwell times and moves."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow import config
from loanflow.functions.timefn import elapsed_days, ts_lit
from loanflow.operators import calendar as cal
from loanflow.operators.sequence import distinct_in_buckets, large_keys, sequence_within, time_bucket
from loanflow.sources.extracts import codes
from loanflow.sources.schemas import K2


def queue_names(code_list: DataFrame) -> DataFrame:
    """``queue_id, queue_name`` of the queue code set."""
    return codes(code_list, "queue").select(F.col("code_id").alias("queue_id"), F.col("name").alias("queue_name"))


def live_details(app_detail: DataFrame) -> DataFrame:
    """Detail rows at the live save point."""
    return app_detail.where(F.col("save_point_id") == config.LIVE_SAVE_POINT)


def elapsed_days_of_entries(queue_history: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """``entry_id, entered_ts, elapsed_days`` for every queue visit, repeats kept."""
    return queue_history.select("entry_id", "entered_ts", elapsed_days(F.col("entered_ts"), as_of).alias("elapsed_days"))


def with_business_age(spark: SparkSession, df: DataFrame, holiday: DataFrame, as_of: _dt.datetime,
                      lookback_months: int = config.CALENDAR_LOOKBACK_MONTHS,
                      years: int = config.CALENDAR_YEARS, facts: cal.CalendarFacts | None = None) -> DataFrame:
    """Add ``elapsed_days``, ``nbd_count`` and ``age`` (elapsed minus non-business days) from ``entered_ts``."""
    staged = df.withColumn("elapsed_days", elapsed_days(F.col("entered_ts"), as_of))
    staged = cal.non_business_day_count(spark, staged, "entered_ts", holiday, as_of, "nbd_count",
                                        lookback_months, years, facts)
    return staged.withColumn("age", (F.col("elapsed_days").cast("int") - F.col("nbd_count")).cast("int"))


def business_day_age(spark: SparkSession, queue_history: DataFrame, holiday: DataFrame,
                     as_of: _dt.datetime) -> DataFrame:
    """``entry_id, entered_ts, age`` for every queue visit; may be negative, NULL for NULL times."""
    staged = with_business_age(spark, queue_history.select("entry_id", "entered_ts"), holiday, as_of)
    return staged.select("entry_id", "entered_ts", "age")


def queue_snapshot(spark: SparkSession, queue_history: DataFrame, code_list: DataFrame, app_detail: DataFrame,
                   holiday: DataFrame, as_of: _dt.datetime, queues=config.MONITORED_QUEUES,
                   lookback_months: int = config.CALENDAR_LOOKBACK_MONTHS,
                   years: int = config.CALENDAR_YEARS, facts: cal.CalendarFacts | None = None) -> DataFrame:
    """Current visits of the given queues joined to their live detail, with ages.

    One row per (current visit, live detail row) match; repeats on either side
    multiply.  The calendar window does not filter rows.
    """
    current = queue_history.where((F.col("is_current") == 1) & F.col("queue_id").isin(*queues)).select(
        *K2, "entry_id", "queue_id", "entered_ts"
    )
    named = current.join(queue_names(code_list), "queue_id")
    details = live_details(app_detail).select(*K2, "loan_type_id", "product_id")
    rows = named.join(details, list(K2))
    staged = with_business_age(spark, rows, holiday, as_of, lookback_months, years, facts)
    return staged.select(
        *K2, "entry_id", "queue_id", "queue_name", "loan_type_id", "product_id", "entered_ts",
        F.col("entered_ts").cast(T.DateType()).alias("entry_day"), "elapsed_days", "age",
    )


def _segment_aggregates(loan_type: int, re_secured, prefix: str):
    """Conditional aggregates of one loan type over snapshot rows."""
    is_type = F.col("loan_type_id") == loan_type
    secured = F.col("product_id").isin(*re_secured)
    other = F.col("product_id").isNotNull() & ~secured
    return [
        F.count_if(is_type & secured).alias(f"{prefix}re_secured"),
        F.count_if(is_type & other).alias(f"{prefix}other"),
        F.count_if(is_type).alias(f"{prefix}total"),
        F.min(F.when(is_type, F.col("entry_day"))).alias(f"{prefix}oldest_entry_day"),
        F.max(F.when(is_type, F.col("age"))).alias(f"{prefix}max_age"),
    ]


def volume_aggregates(re_secured=None) -> list:
    """Aggregates giving consumer (``t1_``) and small-business (``t2_``) volumes in one pass."""
    re_secured = re_secured or config.RE_SECURED_PRODUCTS
    return (_segment_aggregates(config.CONSUMER, re_secured[config.CONSUMER], "t1_")
            + _segment_aggregates(config.SMALL_BUSINESS, re_secured[config.SMALL_BUSINESS], "t2_"))


def queue_volume(snapshot: DataFrame, re_secured=None) -> DataFrame:
    """One row per loan type 1 and 2 (always both): counts, oldest entry day and largest age.

    A single global aggregate computes both segments (partial aggregation on
    every partition, one final row), which is then unpivoted.
    """
    row = snapshot.agg(*volume_aggregates(re_secured))
    parts = []
    for t in (config.CONSUMER, config.SMALL_BUSINESS):
        p = f"t{t}_"
        parts.append(F.struct(
            F.lit(t).cast("bigint").alias("loan_type_id"),
            F.col(p + "re_secured").alias("re_secured"), F.col(p + "other").alias("other"),
            F.col(p + "total").alias("total"), F.col(p + "oldest_entry_day").alias("oldest_entry_day"),
            F.col(p + "max_age").alias("max_age"),
        ))
    return row.select(F.explode(F.array(*parts)).alias("v")).select("v.*")


def queue_volume_by_queue(snapshot: DataFrame) -> DataFrame:
    """Per (queue, loan type) with rows: count, oldest entry day, largest and mean age."""
    return snapshot.groupBy("queue_id", "loan_type_id").agg(
        F.first("queue_name", ignorenulls=True).alias("queue_name"),
        F.count(F.lit(1)).alias("apps"),
        F.min("entry_day").alias("oldest_entry_day"),
        F.max("age").alias("max_age"),
        F.avg("age").cast("double").alias("avg_age"),
    ).select("queue_id", "queue_name", "loan_type_id", "apps", "oldest_entry_day", "max_age", "avg_age")


def aged_backlog(snapshot: DataFrame, limit_days: int = 10) -> DataFrame:
    """Snapshot rows older than ``limit_days`` business days, oldest first."""
    return snapshot.where(F.col("age") > limit_days).select(
        *K2, "entry_id", "queue_name", "loan_type_id", "entered_ts", "age"
    ).orderBy(F.col("age").desc(), F.col("entered_ts").asc(), F.col("entry_id").asc())


def oldest_per_queue(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` oldest distinct current entries of each queue, ranked from 1.

    The rank filter becomes a per-partition group limit before the shuffle,
    so a busy queue sends at most ``k`` rows per partition to its task.
    """
    rows = snapshot.select(*K2, "entry_id", "queue_id", "entered_ts", "age").distinct().where(
        F.col("entered_ts").isNotNull()
    )
    w = Window.partitionBy("queue_id").orderBy(F.col("entered_ts").asc(), F.col("entry_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("queue_id", F.col("rank").cast("int").alias("rank"), "entry_id", *K2, "entered_ts", "age")


def current_queue(queue_history: DataFrame, code_list: DataFrame) -> DataFrame:
    """All current visits whose queue is known, with the queue name; repeats kept."""
    current = queue_history.where(F.col("is_current") == 1).select(*K2, "queue_id")
    return current.join(queue_names(code_list), "queue_id").select(*K2, "queue_id", "queue_name")


def visits_to(queue_history: DataFrame, code_list: DataFrame, queues) -> DataFrame:
    """``K2, visits`` of the details that ever entered one of the given queues, if the code list knows it."""
    known = queue_names(code_list).where(F.col("queue_id").isin(*queues)).select("queue_id")
    return (queue_history.where(F.col("queue_id").isin(*queues)).join(known, "queue_id", "left_semi")
            .groupBy(*K2).agg(F.count(F.lit(1)).alias("visits")))


def queue_visit_count(app_detail: DataFrame, queue_history: DataFrame, code_list: DataFrame,
                      queues=(config.REVIEW_QUEUE,)) -> DataFrame:
    """Visits (past or present) of each distinct detail to known queues of the list; 0 when none."""
    visits = visits_to(queue_history, code_list, queues)
    base = app_detail.select(*K2).distinct()
    return base.join(visits, list(K2), "left").select(*K2, F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"))


def visit_sequence(queue_history: DataFrame, with_next: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct visits with a time, numbered per detail by (entered_ts, entry_id).

    Adds ``seq`` and, with ``with_next``, ``next`` (struct of the following
    visit's ``entered_ts, entry_id``).  A detail with very many visits is split
    by day of entry and so spread over many tasks.
    """
    keys, order = list(K2), ["entered_ts", "entry_id"]
    timed = queue_history.where(F.col("entered_ts").isNotNull()).join(F.broadcast(large_keys(queue_history, keys)), keys, "left")
    days = timed.select(*queue_history.columns, time_bucket(F.col("entered_ts")).alias("day"))
    visits = distinct_in_buckets(days, keys, "day", order)
    return sequence_within(visits, keys, order, F.col("day"), with_next=with_next, carry=carry, whole_keys=True).drop("day")


def queue_dwell_times(queue_history: DataFrame) -> DataFrame:
    """Each distinct timed visit with the next entry time of its detail and the seconds between."""
    seq = visit_sequence(queue_history)
    nxt = F.col("next.entered_ts")
    return seq.select(
        *K2, "entry_id", "queue_id", "entered_ts", nxt.alias("next_entered_ts"),
        F.timestamp_diff("SECOND", F.col("entered_ts"), nxt).cast("bigint").alias("dwell_seconds"),
    )


def _consecutive_pairs(queue_history: DataFrame) -> DataFrame:
    """Consecutive visit pairs per detail: ``K2, from_queue_id, to_queue_id``."""
    seq = visit_sequence(queue_history, carry=("queue_id",))
    return seq.where(F.col("next").isNotNull()).select(
        *K2, F.col("queue_id").alias("from_queue_id"), F.col("next.queue_id").alias("to_queue_id")
    )


def queue_transition_counts(queue_history: DataFrame) -> DataFrame:
    """Moves between consecutive visits of a detail, per (from, to) queue pair."""
    pairs = _consecutive_pairs(queue_history)
    per_detail = pairs.groupBy("from_queue_id", "to_queue_id", *K2).agg(F.count(F.lit(1)).alias("n"))
    return per_detail.groupBy("from_queue_id", "to_queue_id").agg(
        F.sum("n").cast("bigint").alias("transitions"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_details"),
    )


def queue_revisit_loops(queue_history: DataFrame) -> DataFrame:
    """Details that came back to a queue they had left.

    A revisit is a visit to a queue seen earlier in the detail's sequence but
    not in the visit just before.  ``max_loop`` is the largest number of visits
    strictly between a revisit and the latest earlier visit to that queue.
    """
    seq = visit_sequence(queue_history, with_next=False).select(*K2, "queue_id", "seq")
    # Previous visit to the same queue, bucketed by position so a hot (detail, queue) is split too.
    same = sequence_within(seq, [*K2, "queue_id"], ["seq"], F.floor(F.col("seq") / F.lit(4096)), with_next=True,
                           prefix="q")
    # "qnext" links each visit to the next visit of the same queue; flip it to look backwards.
    links = same.where(F.col("qnext").isNotNull()).select(
        *K2, F.col("qnext.seq").alias("seq"), F.col("seq").alias("prev_same")
    )
    revisits = links.where(F.col("prev_same") < F.col("seq") - 1)
    return revisits.groupBy(*K2).agg(
        F.count(F.lit(1)).cast("bigint").alias("revisits"),
        F.max(F.col("seq") - F.col("prev_same") - 1).cast("bigint").alias("max_loop"),
    )


def multiple_current_queue_audit(queue_history: DataFrame) -> DataFrame:
    """Details with two or more distinct current visit rows, and their sorted queue ids."""
    current = queue_history.where(F.col("is_current") == 1).distinct()
    return current.groupBy(*K2).agg(
        F.count(F.lit(1)).cast("bigint").alias("current_visits"),
        # Distinct queue ids per detail are bounded by the size of the queue code set.
        F.sort_array(F.collect_set("queue_id")).alias("queue_ids"),
    ).where(F.col("current_visits") >= 2)
