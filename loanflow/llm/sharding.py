"""Shards of near equal size that keep documents with similar metadata together.

Language, source and size are each quantised to ``LEVELS`` steps.  A Hilbert
curve runs through all cells of that cube, so documents near each other on the
curve are near in every dimension.  Cutting the curve into runs of equal bytes
gives files whose ranges of language, source and size are narrow, which lets a
reader skip files by any of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanflow.llm.ordering import in_order, scratch

SHARDS = 16
BITS = 5
LEVELS = 1 << BITS


def hilbert_index(cell: list[Column], bits: int = BITS) -> list[tuple[str, Column]]:
    """Steps that compute the place of ``cell`` on the Hilbert curve, as columns to add one after the other.

    The last one is ``curve``.  Each coordinate has ``bits`` bits.  From the top
    bit down, the cell is turned so that the curve enters and leaves each
    sub-cube at the right corner; the Gray code of what remains is its place.
    """
    names = [f"axis{i}" for i in range(len(cell))]
    steps = [(n, c.cast("int")) for n, c in zip(names, cell)]
    first = F.col(names[0])
    for bit in range(bits - 1, 0, -1):
        low = F.lit((1 << bit) - 1)
        for name in names:
            own, high = F.col(name), F.col(name).bitwiseAND(1 << bit) != 0
            swap = first.bitwiseXOR(own).bitwiseAND(low)
            if name != names[0]:
                steps.append(("swap", F.when(high, F.lit(0)).otherwise(swap)))
                steps.append((names[0], F.when(high, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(F.col("swap")))))
                steps.append((name, own.bitwiseXOR(F.col("swap"))))
            else:
                steps.append((name, F.when(high, first.bitwiseXOR(low)).otherwise(first)))
    for before, name in zip(names, names[1:]):
        steps.append((name, F.col(name).bitwiseXOR(F.col(before))))
    turn = F.lit(0)
    for bit in range(bits - 1, 0, -1):
        turn = turn.bitwiseXOR(F.when(F.col(names[-1]).bitwiseAND(1 << bit) != 0, F.lit((1 << bit) - 1)).otherwise(F.lit(0)))
    steps.append(("turn", turn))
    curve = F.lit(0).cast("bigint")
    for bit in range(bits - 1, -1, -1):
        for name in names:
            curve = curve * 2 + F.shiftright(F.col(name).bitwiseXOR(F.col("turn")), bit).bitwiseAND(1)
    return [*steps, ("curve", curve)]


def on_curve(rows: DataFrame, cell: list[Column]) -> DataFrame:
    """``rows`` with the column ``curve``, the place of ``cell`` on the Hilbert curve."""
    columns = rows.columns
    for name, step in hilbert_index(cell):
        rows = rows.withColumn(name, step)
    return rows.select(*columns, "curve")


def _levels(rows: DataFrame, name: str) -> DataFrame:
    """``name`` and its level: values in their order, dealt evenly over the levels; null is the first."""
    by_value = Window.orderBy(F.col(name).asc_nulls_first())
    values = rows.select(name).distinct()
    return values.select(F.col(name).alias(f"{name}_value"),
                         F.floor((F.row_number().over(by_value) - 1) * LEVELS / F.count(F.lit(1)).over(Window.partitionBy())).alias(f"{name}_level"))


def size_level(size: Column, longest: int) -> Column:
    """Level of a size from 1 to ``longest``, in equal steps of its logarithm."""
    return F.floor(F.log2(size) * (LEVELS / math.log2(longest + 1)))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs``.

    ``size`` is the number of UTF-8 bytes of ``text`` and one more.  The law is
    ``bytes``: a shard's total differs from the mean by less than one document.
    Equal texts with equal metadata lie side by side, so that at most a cut
    parts them.  ``slot`` counts a shard's documents from 0 along the curve.
    Null texts have size 1 and the checksum of an empty text; null languages,
    sources and doc_ids come first.  Repeated rows get a slot each.
    ``grown_shard`` is null under this law.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    rows = docs.select("doc_id", "lang", "source", size.alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
                       F.xxhash64("text").alias("text_hash"))
    folder = scratch(docs, "sharding")
    rows.write.parquet(f"{folder}/sizes")
    rows = docs.sparkSession.read.schema(rows.schema).parquet(f"{folder}/sizes")
    for name in ("lang", "source"):
        rows = rows.join(_levels(rows, name), F.col(name).eqNullSafe(F.col(f"{name}_value")))
    by_size = size_level(F.col("size"), rows.agg(F.max("size")).first()[0] or 1)
    rows = on_curve(rows, [F.col("lang_level"), F.col("source_level"), by_size])
    rows = rows.select("doc_id", "size", "text_crc32", "text_hash", "curve", F.rand(1).alias("tie"))
    rows = in_order(rows, ["curve", "text_hash", "doc_id", "tie"], {"place": F.lit(1), "start": F.col("size")}, f"{folder}/ordered")
    total = rows.groupBy().agg(F.sum("size").alias("total"))
    rows = rows.crossJoin(F.broadcast(total)).withColumn("shard", F.floor(F.col("start") * shards / F.col("total")).cast("int"))
    first = rows.groupBy("shard").agg(F.min("place").alias("first"))
    return rows.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("place") - F.col("first")).cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
