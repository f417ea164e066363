"""Applications and amounts over every subset of four dimensions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.operators import applications as apps
from loanflow.operators.queues import live_details
from loanflow.sources.schemas import K2

DIMENSIONS = ("loan_type_id", "product", "district", "decision")


def application_cube(app_detail: DataFrame, app_dates: DataFrame, code_list: DataFrame, custom_field: DataFrame,
                     app_status: DataFrame, requested_amount: DataFrame) -> DataFrame:
    """Distinct live details and their requested amounts for each combination of values of each subset of ``DIMENSIONS``.

    ``grouped_by`` names the subset; the columns outside it are NULL.  A detail
    with several values of a dimension counts under each of them but once in a
    total, so it is first reduced to one row per subset and combination.
    """
    k = list(K2)
    details = live_details(app_detail).select(*K2, "loan_type_id").distinct()
    products = apps.product_label(app_detail, app_dates, code_list, custom_field).select(*K2, F.col("label").alias("product")).distinct()
    districts = apps.source_district(app_dates, code_list).select("app_id", "district").distinct()
    decisions = apps.decision_statuses(app_status, code_list).select(*K2, F.col("name").alias("decision")).distinct()
    totals = live_details(apps.requested_total(requested_amount)).select(*K2, "amount")
    rows = details.join(products, k, "left").join(decisions, k, "left").join(totals, k, "left").join(districts, "app_id", "left")

    subsets = [s for n in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, n)]
    inside = F.array_compact(F.array(*[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]))
    once = rows.groupingSets([[*k, *s] for s in subsets], *k, *DIMENSIONS).agg(
        F.array_join(inside, ",").alias("grouped_by"), F.first("amount").alias("amount"))
    return once.groupBy("grouped_by", *DIMENSIONS).agg(
        F.count(F.lit(1)).cast("bigint").alias("details"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"))
