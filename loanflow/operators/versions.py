"""Company history as periods of validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.functions.timefn import epoch_seconds
from loanflow.operators.sequence import running_max_within, sequence_within

_SECONDS_PER_BUCKET = 30 * 86_400


def _month(ts: Column) -> Column:
    return F.floor(epoch_seconds(ts) / F.lit(_SECONDS_PER_BUCKET))


def _marked_starts(rows: DataFrame, order: str, value: Column) -> DataFrame:
    """``rows`` with ``starts``: whether ``value`` differs from that of the party's row before, by ``order``."""
    valued = rows.withColumn("_value", value)
    linked = sequence_within(valued, ["party_id"], [order], _month(F.col(order)), carry=("_value",))
    # Each row tells the next one whether it repeats; the first row of a party is told by none.
    repeated = linked.where(F.col("next").isNotNull() & F.col("next._value").eqNullSafe(F.col("_value"))).select(
        "party_id", F.col(f"next.{order}").alias(order), F.lit(True).alias("_repeats"))
    return rows.join(repeated, ["party_id", order], "left").withColumn("starts", F.col("_repeats").isNull()).drop("_repeats")


def company_version_periods(company: DataFrame) -> DataFrame:
    """One row per period in which a company's name and ownership type stayed the same.

    Columns ``party_id, valid_from, valid_to, trade_name, ownership_type_id,
    ownership_since, versions``.  Values are compared exactly and NULL equals
    NULL.  ``valid_to`` is the start of the next period, NULL for the last one;
    ``ownership_since`` is the start of the unbroken run of periods with the same
    ownership type.  Every step works on months of a party's history, so a party
    with very many versions is spread over many tasks.
    """
    versions = company.select("party_id", "begin_ts", "trade_name", "ownership_type_id").distinct()
    # The start of the period that a version belongs to is the latest start so far.
    marked = _marked_starts(versions, "begin_ts", F.struct("trade_name", "ownership_type_id"))
    marked = marked.withColumn("_start", F.when(F.col("starts"), F.col("begin_ts")))
    placed = running_max_within(marked, ["party_id"], ["begin_ts"], _month(F.col("begin_ts")), "_start", "valid_from")
    sizes = placed.groupBy("party_id", "valid_from").agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
    periods = marked.where("starts").select("party_id", F.col("begin_ts").alias("valid_from"), "trade_name", "ownership_type_id").join(
        sizes, ["party_id", "valid_from"])

    owned = _marked_starts(periods, "valid_from", F.struct("ownership_type_id"))
    owned = owned.withColumn("_start", F.when(F.col("starts"), F.col("valid_from")))
    owned = running_max_within(owned, ["party_id"], ["valid_from"], _month(F.col("valid_from")), "_start", "ownership_since")
    linked = sequence_within(owned, ["party_id"], ["valid_from"], _month(F.col("valid_from")))
    return linked.select("party_id", "valid_from", F.col("next.valid_from").alias("valid_to"), "trade_name", "ownership_type_id",
                         "ownership_since", "versions")
