"""Validated load of the raw extracts into clean tables plus one quarantine table.

Each extract is read with its declared schema.  When a file stores a column
with another physical type, that column is read as stored and converted with
``try_cast``; a value that does not convert, or only to a different value (8.9
to the key 8), marks its row as bad.  A NULL in a
column the extract promises to fill also marks the row bad.  Good rows are
written unchanged (repeats included) to ``<out>/clean/<table>.parquet``, the
layout every job reads, so ``<out>/clean`` can be handed to the jobs as their
base folder; bad rows go to ``<out>/quarantine`` with the table name, the
first failed check and the row as it was stored, as JSON.  Large extracts are sorted within each
written file by the columns the jobs filter on (``CLUSTER_COLUMNS``), so the
filters the jobs push into their scans skip row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from loanflow.sources.extracts import extract_path
from loanflow.sources.schemas import CLUSTER_COLUMNS, FILLED_COLUMNS, LOAN_TABLES, SCHEMAS


def altered(raw: Column, typed: Column, stored: DataType, declared: DataType) -> Column:
    """Whether a value was lost or changed when it was converted from its stored to its declared type."""
    if not isinstance(stored, StringType):
        same = typed.try_cast(stored).eqNullSafe(raw)
    elif isinstance(declared, NumericType):
        same = typed.try_cast("decimal(38,18)").eqNullSafe(raw.try_cast("decimal(38,18)"))
    else:
        same = F.lit(True)
    return raw.isNotNull() & (typed.isNull() | ~same)


def typed_with_checks(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, Column, Column]:
    """The extract in its declared schema, its first failed check (NULL when fine) and the stored row as JSON."""
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    if all(stored.get(f.name) == f.dataType for f in declared.fields):
        df = spark.read.schema(declared).parquet(path)
        raw_cols = {f.name: F.col(f.name) for f in declared.fields}
        typed = df
    else:
        df = spark.read.parquet(path)
        raw_cols = {f.name: (F.col(f.name) if f.name in stored else F.lit(None).cast("string")) for f in declared.fields}
        typed = df.select(*[raw_cols[f.name].try_cast(f.dataType).alias(f.name) for f in declared.fields],
                          *[F.col(c).alias(f"_raw_{c}") for c in stored if c in raw_cols])
        raw_cols = {c: F.col(f"_raw_{c}") if c in stored else F.lit(None).cast("string") for c in raw_cols}
    reason = F.lit(None).cast("string")
    checks = []
    for f in declared.fields:
        if stored.get(f.name, f.dataType) != f.dataType:
            checks.append((altered(raw_cols[f.name], F.col(f.name), stored[f.name], f.dataType), f"type:{f.name}"))
    for c in FILLED_COLUMNS[name]:
        checks.append((F.col(c).isNull(), f"null:{c}"))
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return typed, reason, F.to_json(F.struct(*[raw.alias(c) for c, raw in raw_cols.items()]))


def load_loan_extracts(spark: SparkSession, base: str, out: str, tables=LOAN_TABLES) -> DataFrame:
    """Load, validate and store every extract; returns ``table_name, rows_read, rows_written, rows_quarantined``."""
    stats = []
    for name in tables:
        typed, reason, stored_row = typed_with_checks(spark, extract_path(base, name), name)
        checked = typed.withColumn("_reason", reason)
        columns = [f.name for f in SCHEMAS[name].fields]
        clean_path = extract_path(f"{out}/clean", name)
        clean = checked.where(F.col("_reason").isNull()).select(*columns)
        if name in CLUSTER_COLUMNS:
            clean = clean.sortWithinPartitions(*CLUSTER_COLUMNS[name])
        clean.write.mode("errorifexists").parquet(clean_path)
        bad = checked.where(F.col("_reason").isNotNull()).select(
            F.lit(name.lower()).alias("table_name"), F.col("_reason").alias("reason"),
            stored_row.alias("row"),
        )
        bad.write.mode("append").partitionBy("table_name").parquet(f"{out}/quarantine")
        stats.append((name.lower(), extract_path(base, name), clean_path))
    quarantine = spark.read.schema("reason string, row string, table_name string").parquet(f"{out}/quarantine")
    bad_counts = quarantine.groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("rows_quarantined"))
    parts = None
    for name, source, path in stats:
        rows = spark.read.parquet(source).select(F.lit(0).alias("written")).unionAll(
            spark.read.parquet(path).select(F.lit(1).alias("written")))
        part = rows.agg(F.count_if(F.col("written") == 0).alias("rows_read"), F.count_if(F.col("written") == 1).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_read", "rows_written"
        )
        parts = part if parts is None else parts.unionByName(part)
    joined = parts.join(bad_counts, "table_name", "left")
    q = F.coalesce(F.col("rows_quarantined"), F.lit(0)).cast("bigint")
    return joined.select("table_name", "rows_read", "rows_written", q.alias("rows_quarantined"))
