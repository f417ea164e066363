"""A corpus mix in which every source has its target share of words.

Targets follow source weights.  No document is used more than ``MAX_COPIES``
times, so a source's target stops at that many times its size and the excess
goes to the others by weight.  Within a source long documents are used more often
than short ones, by ``document_weight``.  Each document first gets the whole
copies that its expected number makes certain.  The rest is a Pareto order
sample: documents are ranked by their random odds divided by the odds of their
inclusion, and the lowest ranks are taken until the missing words are reached.

Ranks are summed in slices of the rank's range, so no task orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanflow import session

WEIGHTS = (5, 2, 1)  # of the sources in code point order, repeating; null is the last source
SHARE = 1.5  # words of the mix by words of the corpus; at most MAX_COPIES
MAX_COPIES = 2
SLICES = 4096
SEED = 20
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source, source_size, target`` in words, from ``source, size`` of the documents."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)).alias("weight"))
    # Sources reach their limit in the order of limit / weight.  ``level`` is the target of weight 1 if exactly
    # the sources before this one are at their limit; the first level that its source can hold is the right one.
    room = F.col("source_size") * MAX_COPIES
    by_room = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    left = F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(
        F.sum(room).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = left / F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("place", F.row_number().over(by_room)).withColumn("level", level)
    holds = F.when(F.col("level") * F.col("weight") <= room * (1 + 1e-12), F.struct("place", "level"))
    right = F.coalesce(F.min(holds).over(Window.partitionBy())["level"], F.lit(float("inf")))
    return sources.select("source", "source_size", F.least(room.cast("double"), right * F.col("weight")).alias("target"))


def document_weight(size_class: Column) -> Column:
    """Weight of documents of about ``2^size_class`` words: long texts are worth repeating before short ones."""
    return size_class + 4


def expected_copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``of, size_class, expected, missing``: how often the documents of a source and size class are used on average.

    That number grows with ``document_weight`` up to ``MAX_COPIES``, so that the
    words of a source add up to its target; ``missing`` are the source's words
    beyond the certain whole copies.
    """
    classes = sizes.groupBy("source", "size_class").agg(F.sum("size").alias("words")).join(targets, F.col("source").eqNullSafe(F.col("of")))
    weight = document_weight(F.col("size_class"))
    # The heaviest classes reach the limit first.  ``rate`` is the right one if exactly the classes before are at their limit.
    heaviest = Window.partitionBy("of").orderBy(F.col("size_class").desc())
    left = F.col("target") - F.coalesce(F.sum(F.col("words") * MAX_COPIES).over(heaviest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * weight).over(heaviest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    classes = classes.withColumn("rate", F.coalesce(left / F.nullif(rest, F.lit(0)), F.lit(0.0)))
    holds = F.when(F.col("rate") * weight <= MAX_COPIES * (1 + 1e-12), F.struct(-F.col("size_class"), "rate"))
    rate = F.coalesce(F.min(holds).over(Window.partitionBy("of"))["rate"], F.lit(float(MAX_COPIES)))
    classes = classes.withColumn("expected", F.greatest(F.lit(0.0), F.least(F.lit(float(MAX_COPIES)), rate * weight)))
    part = (F.col("expected") - F.floor(F.col("expected") + 1e-12)) * F.col("words")
    return classes.select("of", "size_class", "source_size", "target", "expected", F.sum(part).over(Window.partitionBy("of")).alias("missing"))


def mix_copies(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """``doc_id, source, size, source_size, target, expected, copies, taken`` for every row of ``docs``.

    ``size`` is the number of words of ``text`` (null: 0), ``taken`` is size times
    copies, and ``expected`` is the mean of ``copies`` over all seeds.  The words
    taken from a source miss its target by less than one document.  The same
    rows and seed give the same mix.  Repeated rows are separate documents that
    may get different copies; null doc_ids are allowed.
    """
    folder = session.run_dir(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    docs.select("doc_id", "source", size.alias("size"), chance.alias("chance")).withColumn(
        "size_class", F.floor(F.log2(F.col("size") + 1)).cast("int")).write.parquet(f"{folder}/sizes")
    sizes = docs.sparkSession.read.parquet(f"{folder}/sizes")

    targets = source_targets(sizes, weights, share).select(F.col("source").alias("of"), "source_size", "target")
    of_class = expected_copies(sizes, targets).withColumnRenamed("size_class", "of_class")
    docs = sizes.join(of_class, F.col("source").eqNullSafe(F.col("of")) & (F.col("size_class") == F.col("of_class"))).drop("of", "of_class", "size_class")
    docs = docs.withColumn("whole", F.floor(F.col("expected") + 1e-12))
    included = F.col("expected") - F.col("whole")
    odds = lambda p: p / (1 - p)
    docs = docs.withColumn("rank", F.when(included > 1e-9, odds(F.col("chance")) / odds(included)))
    # Slices of the rank hold about as many documents each if it is compared with the source's mean odds.
    usual = F.greatest(F.least(F.col("missing") / F.greatest("source_size", F.lit(1)), F.lit(0.999)), F.lit(1e-6))
    near = F.col("rank") * odds(usual)
    docs = docs.withColumn("slice", F.coalesce(F.floor(near / (1 + near) * SLICES), F.lit(SLICES)))

    words = F.when(F.col("rank").isNotNull(), F.col("size")).otherwise(0)
    slices = docs.groupBy("source", "slice").agg(F.sum(words).alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("of"), F.col("slice").alias("part"),
                           F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    # Documents that are not up for a draw need no order.
    spread = F.when(F.col("rank").isNull(), F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))).otherwise(0)
    docs = docs.join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part"))).withColumn("spread", spread)
    inside = Window.partitionBy("source", "slice", "spread").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    drawn = (F.col("rank").isNotNull() & (ahead + F.col("size") / 2 < F.col("missing"))).cast("bigint")
    return docs.withColumn("copies", F.col("whole") + drawn).select(
        "doc_id", "source", "size", "source_size", "target", "expected", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_copies`` takes them, with all columns; rows without doc_id stay once."""
    copies = mix_copies(docs).where("doc_id is not null").groupBy("doc_id").agg(F.max("copies").alias("mix_copies"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    times = F.when(F.col("doc_id").isNull(), 1).otherwise(F.col("mix_copies")).cast("int")
    return docs.join(copies, "doc_id", "left").withColumn("mix_copy", F.explode(F.array_repeat(F.lit(1), times))).select(*columns)
