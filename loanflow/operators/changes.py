"""What changed between two lists of details, row by row.

Lists are compared as bags: equal rows are counted per list and paired one to
one, so a repeated row that lost a copy is a change.  All steps are grouped
counts, which are added up before they are shuffled, so a detail with very many
rows is never gathered.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.timefn import date_lit
from loanflow.sources.schemas import K2


def list_changes(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Details whose rows differ between two lists: ``K2, change, rows_added, rows_removed, changed_columns``.

    Rows are compared exactly on ``columns``; NULL equals NULL.  ``change`` is
    ``added`` or ``removed`` for a detail that only one list has, otherwise
    ``changed``.  ``changed_columns`` then names, in the order of ``columns``,
    those whose distinct values differ between the lists; it is empty when only
    the combinations or the numbers of copies differ.  Swapping the lists swaps
    added and removed.
    """
    both = old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    rows = both.groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    surplus = F.col("_new") - F.col("_old")
    details = rows.groupBy(*K2).agg(
        F.sum(F.greatest(surplus, F.lit(0))).cast("bigint").alias("rows_added"),
        F.sum(F.greatest(-surplus, F.lit(0))).cast("bigint").alias("rows_removed"),
        F.max("_old").alias("_old"), F.max("_new").alias("_new"),
    ).where(F.col("rows_added") + F.col("rows_removed") > 0)
    change = F.when(F.col("_old") == 0, "added").when(F.col("_new") == 0, "removed").otherwise("changed")
    details = details.withColumn("change", change)

    # A value that only one of the lists has for a detail marks its column.
    others = [c for c in columns if c not in K2]
    values = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("string").alias("value")) for i, c in enumerate(others)])
    changed = details.where(F.col("change") == "changed").select(*K2)
    marks = rows.join(changed, list(K2), "left_semi").select(*K2, "_old", "_new", F.explode(values).alias("v")).groupBy(
        *K2, "v").agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")).where((F.col("_old") == 0) | (F.col("_new") == 0))
    names = F.array(*[F.lit(c) for c in others])
    marked = marks.groupBy(*K2).agg(F.array_join(F.transform(
        F.array_sort(F.collect_set("v.column")), lambda i: F.element_at(names, i + 1)), ",").alias("_columns"))
    text = F.when(F.col("change") == "changed", F.coalesce("_columns", F.lit("")))
    return details.join(marked, list(K2), "left").select(*K2, "change", "rows_added", "rows_removed", text.alias("changed_columns"))


def review_list_changes(published: DataFrame, old_date: _dt.date | None = None, new_date: _dt.date | None = None) -> DataFrame:
    """``list_changes`` between the review lists published on two dates.

    Without dates these are the two latest ones; a list that was never
    published is empty.
    """
    if new_date is None:
        new_date = published.agg(F.max("run_date")).first()[0]
    if old_date is None:
        old_date = published.where(F.col("run_date") < date_lit(new_date)).agg(F.max("run_date")).first()[0]
    rows = lambda day: published.where(F.col("run_date") == date_lit(day))
    return list_changes(rows(old_date), rows(new_date), [c for c in published.columns if c != "run_date"])
