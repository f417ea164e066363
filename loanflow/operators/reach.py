"""How many different details reached each queue in any span of days, from small stored summaries.

A summary holds one distinct-count sketch per queue and day.  Sketches of equal
details merge without counting them twice, so spans may overlap: the sketch of
the last ``2n`` days of a day is that of its last ``n`` and that of the ``n``
before, and any span is covered by two such sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanflow.sources.schemas import K2

SKETCH_BITS = 12  # 2^12 registers: estimates are off by about 1.6 %


def queue_day_summaries(queue_history: DataFrame) -> DataFrame:
    """``queue_id, day, visits, details``: exact number of visits, and a sketch of their details."""
    entered = queue_history.where(F.col("entered_ts").isNotNull())
    return entered.groupBy("queue_id", F.col("entered_ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"), F.hll_sketch_agg(F.xxhash64(*K2), F.lit(SKETCH_BITS)).alias("details"))


def reach_between(summaries: DataFrame, first, last) -> DataFrame:
    """``queue_id, visits, details_estimate`` of the days ``first`` to ``last``, from the stored summaries alone."""
    inside = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return inside.groupBy("queue_id").agg(
        F.sum("visits").alias("visits"), F.hll_sketch_estimate(F.hll_union_agg("details")).alias("details_estimate"))


def _with_earlier(sketches: DataFrame, days: int) -> DataFrame:
    """Each day's sketch merged with the one of ``days`` days before; days that only the latter reaches are added."""
    return sketches.select("queue_id", F.explode(F.array(F.col("day"), F.date_add("day", days))).alias("day"), "details").groupBy(
        "queue_id", "day").agg(F.hll_union_agg("details").alias("details"))


def queue_reach(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Visits and estimated distinct details of each queue in the ``days`` days up to each day on which it was entered."""
    sketches, covered = summaries.select("queue_id", "day", "details"), 1
    while covered < days:
        step = min(covered, days - covered)
        sketches, covered = _with_earlier(sketches, step), covered + step
    span = Window.partitionBy("queue_id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    visits = summaries.select("queue_id", "day", F.sum("visits").over(span).alias("visits"))
    return visits.join(sketches, ["queue_id", "day"]).select(
        "queue_id", "day", "visits", F.hll_sketch_estimate("details").alias("details_estimate"))


def queue_reach_sketches(spark: SparkSession, queue_history: DataFrame, path: str, days: int = 30) -> DataFrame:
    """Store the summaries at a new ``path`` and return ``queue_reach`` as read from them."""
    summaries = queue_day_summaries(queue_history)
    summaries.write.parquet(path)
    return queue_reach(spark.read.schema(summaries.schema).parquet(path), days)
