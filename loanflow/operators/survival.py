"""How long visits stay in their queue, with those that still wait counted as long as they have waited."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.functions.timefn import ts_lit
from loanflow.operators.backlog import visits_with_exit


def queue_survival_curve(queue_history: DataFrame, queue_exit: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The Kaplan-Meier estimate of the share of visits still in each queue after so many complete days.

    Columns ``queue_id, days, at_risk, ended, share_waiting``, for the lengths at
    which a visit ended.  Visits that still wait at the clock time count as at
    risk up to their length so far.  Left out are visits without exit that are
    not flagged current, those that enter later and exits before the entry.
    Visits are counted per queue and length first, so only these counts are ordered.
    """
    now, entered, exited = ts_lit(as_of), F.col("entered_ts"), F.col("exited_ts")
    visits = visits_with_exit(queue_history, queue_exit).where(entered <= now)
    ended = F.coalesce(exited <= now, F.lit(False))
    kept = visits.where(F.when(exited.isNull(), F.col("is_current") == 1).otherwise(exited >= entered))
    days = F.floor(F.timestamp_diff("SECOND", entered, F.least(exited, now)) / F.lit(86_400)).cast("int")
    counts = kept.select("queue_id", days.alias("days"), ended.alias("over")).groupBy("queue_id", "days").agg(
        F.count(F.lit(1)).alias("all"), F.count_if("over").alias("ended"))
    order = Window.partitionBy("queue_id").orderBy("days")
    longer = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    staged = counts.select("queue_id", "days", F.sum("all").over(longer).cast("bigint").alias("at_risk"), F.col("ended").cast("bigint").alias("ended"))
    left = F.col("at_risk") - F.col("ended")
    # The product of the shares is taken through logarithms; once a queue is empty it stays 0.
    logs = F.sum(F.when(left > 0, F.ln(left / F.col("at_risk"))).otherwise(F.lit(0.0))).over(order)
    empty = F.max(left == 0).over(order)
    return staged.where("ended > 0").select("queue_id", "days", "at_risk", "ended", F.when(empty, F.lit(0.0)).otherwise(F.exp(logs)).alias("share_waiting"))
