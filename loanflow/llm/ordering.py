"""Places in one global order, found without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanflow import session


def in_ranges(rows: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """``rows`` dealt into consecutive ranges of the order of ``keys``, with the number of the range in ``range``.

    They are written to ``folder``, so that a task that is run again finds the same ranges.
    """
    spark = rows.sparkSession
    rows.repartitionByRange(*keys).withColumn("range", F.spark_partition_id()).write.parquet(folder)
    return spark.read.schema(rows.withColumn("range", F.lit(0)).schema).parquet(folder)


def in_order(rows: DataFrame, keys: list[str], sums: dict[str, Column], folder: str) -> DataFrame:
    """``rows`` with, for each name in ``sums``, the sum of its expression over all rows before this one.

    The order is that of ``keys``, which should identify a row.  The rows are
    dealt into ranges of the order; each range adds up its own rows, and only
    one row for each range is summed over ranges.  The column
    ``range`` has the number of the row's range.
    """
    rows = in_ranges(rows, keys, folder)
    totals = rows.groupBy("range").agg(*[F.sum(x).alias(f"{name}_range") for name, x in sums.items()])
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("range", *[F.coalesce(F.sum(f"{name}_range").over(earlier), F.lit(0)).alias(f"{name}_range") for name in sums])
    inside = Window.partitionBy("range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({name: F.coalesce(F.sum(x).over(inside), F.lit(0)) for name, x in sums.items()}).join(totals, "range")
    return rows.withColumns({name: F.col(name) + F.col(f"{name}_range") for name in sums}).drop(*[f"{name}_range" for name in sums])


def scratch(rows: DataFrame, name: str) -> str:
    """A new folder for one run, shared by all executors."""
    return session.run_dir(rows.sparkSession, name)
