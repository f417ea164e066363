"""Ordering rows within a group without sending a hot group to one task.

A window ``partitionBy(key).orderBy(t)`` puts every row of a key in one task.
One application can hold a large share of all queue visits, so the helpers
here split each key into buckets of its ordering value, number and link rows
inside each (key, bucket), and then stitch the buckets together from one
summary row per (key, bucket).  The per-key step sees only bucket summaries,
so its size is the number of buckets of a key, not the number of rows.

Few keys are that large.  ``large_keys`` finds them, so that a caller can give
all others no bucket; they are ordered whole and need no stitching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanflow.functions.timefn import DAY_SECONDS, epoch_seconds

# A task orders this many rows of one key in passing.
LARGE_KEY_ROWS = 10_000
# So many keys at most are split, which keeps their list small at any data size.
MOST_LARGE_KEYS = 10_000


def large_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, bucket_seconds``: the keys with very many rows and the width of their buckets, a short list to broadcast.

    If there are more than ``MOST_LARGE_KEYS``, the largest are taken; each of
    the others then holds less than one part in so many of all rows.
    """
    counts = rows.groupBy(*keys).count().where(F.col("count") > LARGE_KEY_ROWS)
    # Ordered by the keys too, so that every evaluation takes the same ones.
    return counts.orderBy(F.desc("count"), *keys).limit(MOST_LARGE_KEYS).select(
        *keys, F.lit(DAY_SECONDS).alias("bucket_seconds"))


def time_bucket(ts: Column) -> Column:
    """The bucket of a time in rows joined to ``large_keys``; NULL if their key isn't split."""
    return F.floor(epoch_seconds(ts) / F.col("bucket_seconds"))


def distinct_in_buckets(rows: DataFrame, keys: list[str], bucket: str, order: list[str]) -> DataFrame:
    """``rows`` with exact repeats once, each (key, bucket) in one partition and sorted by ``order``.

    Windows over the same keys, bucket and order then need no shuffle or sort
    of their own.  Repeats must have the same key and bucket.
    """
    first = [*keys, bucket, *order]
    same = Window.partitionBy(*first, *[c for c in rows.columns if c not in first]).orderBy(*order)
    dealt = rows.repartition(*keys, bucket)
    return dealt.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") == 1).drop("_copy")


def sequence_within(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    with_next: bool = True,
    prefix: str = "",
    carry: tuple[str, ...] = (),
    whole_keys: bool = False,
) -> DataFrame:
    """Number rows per ``keys`` in ``order`` and optionally link each to the next row.

    ``bucket`` must be non-decreasing in ``order`` (e.g. the day of the
    ordering time) and non-NULL; with ``whole_keys`` it is NULL for all rows of
    a key that isn't split.  Rows without a key are left out.  Adds
    ``{prefix}seq`` (1-based position within the key) and, with ``with_next``,
    ``{prefix}next`` = struct of the ``order`` and ``carry`` columns of the
    following row (NULL for the last row).  Rows are expected to be distinct in
    ``keys + order``.
    """
    b = f"{prefix}_bucket"
    data = df.dropna(subset=keys).withColumn(b, bucket) if whole_keys else df.withColumn(b, bucket)
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    ordered = F.struct(*[F.col(c) for c in (*order, *carry)])
    data = data.withColumn(f"{prefix}_rn", F.row_number().over(inner))
    if with_next:
        data = data.withColumn(f"{prefix}_lead", F.lead(ordered).over(inner))

    split = data.where(F.col(b).isNotNull()) if whole_keys else data
    summary = split.groupBy(*keys, b).agg(
        F.count(F.lit(1)).alias(f"{prefix}_n"),
        F.min(ordered).alias(f"{prefix}_first"),
    )
    across = Window.partitionBy(*keys).orderBy(b)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, b,
        F.coalesce(F.sum(f"{prefix}_n").over(before), F.lit(0)).alias(f"{prefix}_offset"),
        *([F.lead(f"{prefix}_first").over(across).alias(f"{prefix}_next_first")] if with_next else []),
    )
    joined = data.join(summary, [*keys, b], "left" if whole_keys else "inner")
    offset = F.coalesce(f"{prefix}_offset", F.lit(0))
    out = joined.withColumn(f"{prefix}seq", (offset + F.col(f"{prefix}_rn")).cast("bigint"))
    drop = [b, f"{prefix}_rn", f"{prefix}_offset"]
    if with_next:
        out = out.withColumn(f"{prefix}next", F.coalesce(F.col(f"{prefix}_lead"), F.col(f"{prefix}_next_first")))
        drop += [f"{prefix}_lead", f"{prefix}_next_first"]
    return out.drop(*drop)


def running_max_within(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = maximum of ``value`` over the rows of the key up to and including each row.

    Rows are ordered by ``order``; ``bucket`` must be non-decreasing in it and
    non-NULL.  The maximum is taken inside each (key, bucket) with a running
    window, and the maximum of all earlier buckets of the key comes from one
    summary row per (key, bucket), so no task sees more than one bucket of a
    hot key.  NULL values are skipped; ``out`` is NULL while none was seen.
    """
    b = "_rm_bucket"
    data = df.withColumn(b, bucket)
    inside = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.withColumn("_rm_inside", F.max(value).over(inside))
    summary = data.groupBy(*keys, b).agg(F.max(value).alias("_rm_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, b, F.max("_rm_bucket_max").over(earlier).alias("_rm_before"))
    joined = data.join(summary, [*keys, b], "inner")
    return joined.withColumn(out, F.greatest("_rm_inside", "_rm_before")).drop(b, "_rm_inside", "_rm_before")


def rank_within(df: DataFrame, keys: list[str], order: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out`` = 1 + number of rows of the key with a smaller ``order`` value, so equal values share a rank.

    ``bucket`` must be non-decreasing in ``order``, and equal order values must
    fall in one bucket; it is NULL for all rows of a key that isn't split.
    Rows are ranked inside each (key, bucket); the rows of earlier buckets come
    from one count per bucket.  Rows without a key are left out.
    """
    b = "_rank_bucket"
    data = df.dropna(subset=keys).withColumn(b, bucket)
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    counts = data.where(F.col(b).isNotNull()).groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_rank_rows")).select(
        *keys, b, F.sum("_rank_rows").over(earlier).alias("_rank_before"))
    data = data.withColumn("_rank_inside", F.rank().over(Window.partitionBy(*keys, b).orderBy(order)))
    joined = data.join(counts, [*keys, b], "left")
    return joined.withColumn(out, (F.col("_rank_inside") + F.coalesce("_rank_before", F.lit(0))).cast("bigint")).drop(
        b, "_rank_inside", "_rank_before")
