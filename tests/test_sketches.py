"""Approximate summaries stay within their stated error of exact answers."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from loanflow import jobs
from tests.conftest import data_dir


def test_distinct_details_estimate(spark):
    base = data_dir("sf0.01")
    got = {r.queue_id: r for r in jobs.approx_distinct_details_per_queue(spark, base).collect()}
    qh = spark.read.parquet(f"{base}/queue_history.parquet")
    exact = qh.groupBy("queue_id").agg(F.count(F.lit(1)).alias("v"), F.count_distinct("app_id", "app_detail_id").alias("d"))
    for r in exact.collect():
        assert got[r.queue_id].visits == r.v
        assert abs(got[r.queue_id].details_estimate - r.d) <= 0.05 * r.d


def test_age_quantiles_rank_error(spark):
    base = data_dir("sf0.01")
    ages = defaultdict(list)
    for r in jobs.queue_snapshot(spark, base).where("age IS NOT NULL").collect():
        ages[r.loan_type_id].append(r.age)
    for r in jobs.approx_age_quantiles(spark, base).collect():
        values = sorted(ages[r.loan_type_id])
        n = len(values)
        assert r.rows == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.95, r.q95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_custom_values(spark):
    base = data_dir("odd")
    rows = spark.read.parquet(f"{base}/custom_field.parquet").collect()
    per_field = defaultdict(Counter)
    for r in rows:
        if r.field_value is not None:
            per_field[r.field_id][r.field_value] += 1
    got = defaultdict(dict)
    for r in jobs.approx_top_custom_values(spark, base, k=10).collect():
        got[r.field_id][r.field_value] = r.count_estimate
    for field, counts in per_field.items():
        total = sum(1 for r in rows if r.field_id == field)
        top = counts.most_common(10)
        kth = top[-1][1]
        for value, n in top:
            if n > 0.01 * total and n > kth:
                assert value in got[field]
        for value, est in got[field].items():
            assert abs(est - counts[value]) <= 0.01 * total
