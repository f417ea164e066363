"""Small extract folders built by the tests, in the declared schemas."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loanflow.sources.schemas import SCHEMAS

T0 = dt.datetime(2018, 9, 4, 14, 0, 0)

# Codes used by the built cases: queues, statuses, products, party types, ownership types, channels.
CODES = [
    ("queue", -3, None, "Underwriting", None), ("queue", -4, None, "Credit Review", None),
    ("queue", -10, None, "Pending Docs", None), ("queue", -31, None, "Loan Officer Review", None),
    ("queue", -14, None, "Processing", None), ("queue", -228, None, "Beneficial Ownership Review", None),
    ("status", 1, 2, "Approved", None), ("status", 2, 2, "Declined", None), ("status", 3, 2, "Cancelled", None),
    ("status", 4, 2, "Withdrawn", None), ("status", 11, 1, "In Review", None), ("status", 21, 3, "Open", None),
    ("status", 22, 3, "Satisfied", None),
    ("product", 3, None, "Auto Loan", None), ("product", 112, None, "SB RE Term", None),
    ("product", 138, None, "Home Equity LOC", None), ("product", 141, None, "Lock Option HELOC 17", None),
    ("party_type", 1, None, "Primary Applicant", 1), ("party_type", 20, None, "Servicing Officer", 0),
    ("ownership_type", 3, None, "LLC", None), ("channel", 1, None, "Coastal", None),
]

# The holiday rows of the worked examples: 2018-09-03 from a begin time, 2018-07-04, 2018-09-01 (a Saturday),
# 2017-12-25, one row that resolves to NULL and an inactive 2018-08-31.
HOLIDAYS = [
    ("Labor Day", dt.datetime(2018, 9, 3, 22, 0), None, None, None, 1),
    ("Independence Day", None, 2018, 7, 4, 1),
    ("Weekend Holiday", None, 2018, 9, 1, 1),
    ("Christmas Day", None, 2017, 12, 25, 1),
    ("Founders Day", None, None, 1, 1, 1),
    ("Branch Closure", None, 2018, 8, 31, 0),
]


def write_tables(spark, tables: dict[str, list[tuple]], base: str | None = None) -> str:
    """Write each listed table (missing ones empty) as ``<base>/<name>.parquet``; returns the folder."""
    base = base or tempfile.mkdtemp(prefix="loanflow-cases-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        kinds = to_arrow_schema(schema)
        columns = [pa.array([r[i] for r in rows], field.type) for i, field in enumerate(kinds)]
        pq.write_table(pa.Table.from_arrays(columns, schema=kinds), os.path.join(base, f"{name}.parquet"))
    return base
