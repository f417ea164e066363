"""Approximate summaries, and an exact percentile that never gathers a whole group.

Spark's sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna
style summary behind ``percentile_approx``) merge partial states, so a hot
group costs one small state per partition.  ``exact_percentiles`` finds the
values at the needed ranks by refining a histogram, so it also handles a group
holding a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanflow.sources.schemas import K2

# Relative standard deviation of the distinct-count sketch (about 1 %).
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Each histogram bin of exact_percentiles spans at most 2**-_MANTISSA_BITS of its values' magnitude.
_MANTISSA_BITS = 11


def approx_distinct_details_per_queue(queue_history: DataFrame) -> DataFrame:
    """Per queue: exact visit rows and an estimate of the distinct details that visited it."""
    return queue_history.groupBy("queue_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"),
        F.approx_count_distinct(F.xxhash64(*K2), DISTINCT_RSD).cast("bigint").alias("details_estimate"),
    )


def approx_quantiles(df: DataFrame, group: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Approximate percentiles of ``value`` per group plus the exact row count (NULL values left out)."""
    rows = df.where(F.col(value).isNotNull())
    names = list(probs)
    q = F.percentile_approx(value, [probs[n] for n in names], QUANTILE_ACCURACY)
    agg = rows.groupBy(*group).agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q"))
    return agg.select(*group, "rows", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def top_values(df: DataFrame, group: str, value: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values per group with their counts (ties broken by value).

    Counts are exact.  The rank filter is planned as a per-partition group
    limit before the shuffle, so each partition sends at most ``k`` candidates
    per group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(value).asc())
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def _magnitude_bin(v: Column) -> Column:
    """A bin of a bigint that is non-decreasing in ``v``; a bin holds at most ``2**(e-11)`` integers."""
    a = F.abs(v).cast("double")
    e = F.when(a < 1, F.lit(0)).otherwise(F.floor(F.log2(a)).cast("bigint") + 1)
    shift = F.greatest(e - F.lit(_MANTISSA_BITS), F.lit(0))
    mantissa = F.floor(a / F.pow(F.lit(2.0), shift)).cast("bigint")
    magnitude = e * F.lit(1 << 20) + mantissa
    return F.when(v < 0, -magnitude).otherwise(magnitude)


def exact_percentiles(df: DataFrame, group: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact percentiles with linear interpolation between closest ranks, per group.

    For ``n`` sorted values ``v[0..n-1]`` and probability ``p`` the answer is
    ``v[f] + (h - f) * (v[f+1] - v[f])`` with ``h = (n - 1) p`` and
    ``f = floor(h)``.  Equal values are counted first.  Their counts are added
    up per magnitude bin (a bounded number of bins per group), running counts
    over the bins locate the bins that hold the needed ranks, and the counts in
    those bins give the ranked values.  ``value`` must be integral.  The groups
    must be a fixed list, such as the queues, as their few bins are broadcast.
    Rows without a group are left out.  Adds ``visits`` (the number of non-NULL
    values) to the output.
    """
    rows = df.select(*group, F.col(value).cast("bigint").alias("_v"))
    counts = rows.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_k")).withColumn("_bin", _magnitude_bin(F.col("_v")))
    # The join below leaves out NULLs anyway; without them from the start, both uses of the counts share one shuffle.
    for name in (*group, "_v", "_bin"):
        counts = counts.where(F.col(name).isNotNull())
    names = list(probs)

    hist = counts.groupBy(*group, "_bin").agg(F.sum("_k").alias("_c"))
    per_group = Window.partitionBy(*group)
    upto = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(*group, "_bin", "_c",
                       F.coalesce(F.sum("_c").over(upto), F.lit(0)).alias("_before"),
                       F.sum("_c").over(per_group).alias("_n"))
    # Target ranks (0-based) per probability: floor(h) and floor(h) + 1 (capped at n - 1).
    targets = []
    for n in names:
        h = (F.col("_n") - 1) * F.lit(probs[n])
        lo = F.floor(h).cast("bigint")
        targets += [(n, "lo", lo), (n, "hi", F.least(lo + 1, F.col("_n") - 1))]
    wanted = hist.select(*group, "_bin", "_before", "_c", "_n", F.explode(F.array(*[
        F.struct(F.lit(n).alias("p"), F.lit(side).alias("side"), r.alias("rank")) for n, side, r in targets
    ])).alias("t")).where((F.col("t.rank") >= F.col("_before")) & (F.col("t.rank") < F.col("_before") + F.col("_c")))

    bins = wanted.select(*group, "_bin", "_before").distinct()
    values = counts.join(F.broadcast(bins), [*group, "_bin"])
    inside = Window.partitionBy(*group, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    values = values.select(*group, "_bin", "_v",
                           (F.col("_before") + F.coalesce(F.sum("_k").over(inside), F.lit(0))).alias("_from"),
                           "_k")
    hits = wanted.select(*group, "_bin", "_n", "t.*").join(values, [*group, "_bin"]).where(
        (F.col("rank") >= F.col("_from")) & (F.col("rank") < F.col("_from") + F.col("_k"))
    )
    picked = hits.groupBy(*group, "_n").pivot("p", names).agg(
        F.max(F.when(F.col("side") == "lo", F.col("_v"))).alias("lo"),
        F.max(F.when(F.col("side") == "hi", F.col("_v"))).alias("hi"),
    )
    out = [*group, F.col("_n").cast("bigint").alias("visits")]
    for n in names:
        h = (F.col("_n") - 1) * F.lit(probs[n])
        frac = h - F.floor(h)
        lo, hi = F.col(f"{n}_lo").cast("double"), F.col(f"{n}_hi").cast("double")
        out.append((lo + frac * (hi - lo)).alias(n))
    return picked.select(*out)
