"""Bucketed ordering and exact percentiles, checked against plain Python on random rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from loanflow.operators import sequence
from loanflow.operators.queues import visit_sequence
from loanflow.operators.sequence import sequence_within
from loanflow.operators.sketches import exact_percentiles
from loanflow.sources.schemas import SCHEMAS


def test_sequence_numbers_and_links_across_buckets(spark):
    rng = random.Random(3)
    # Key 1 is hot and spread over many small buckets; key 2 has one row; key 3 shares times with key 1.
    rows = [(1, t, rng.randrange(5)) for t in rng.sample(range(1000), 300)]
    rows += [(2, 17, 0)] + [(3, t, 9) for t in rng.sample(range(1000), 40)]
    df = spark.createDataFrame(rows, "k int, t int, q int")
    got = sequence_within(df, ["k"], ["t"], F.floor(F.col("t") / 7), with_next=True, carry=("q",)).collect()
    for k in (1, 2, 3):
        ordered = sorted((t, q) for kk, t, q in rows if kk == k)
        mine = sorted((r for r in got if r.k == k), key=lambda r: r.seq)
        assert [r.seq for r in mine] == list(range(1, len(ordered) + 1))
        assert [r.t for r in mine] == [t for t, _ in ordered]
        for i, r in enumerate(mine):
            nxt = ordered[i + 1] if i + 1 < len(ordered) else None
            assert (None if r.next is None else (r.next.t, r.next.q)) == nxt


@pytest.mark.parametrize("large", [0, 30, 10_000])
def test_visits_are_numbered_alike_however_large_a_detail_is(spark, monkeypatch, large):
    monkeypatch.setattr(sequence, "LARGE_KEY_ROWS", large)
    rng = random.Random(7)
    at = lambda: dt.datetime(2018, 1, 1) + dt.timedelta(hours=rng.randrange(400))
    rows = [(1, 1, i, rng.randrange(5), 0, at()) for i in range(80)] + [(1, 2, 100 + i, None, None, at()) for i in range(9)]
    odd = [(1, 2, 200, 3, 0, None), (1, None, 201, 3, 0, at()), (None, 1, 202, 3, 0, at())]
    got = visit_sequence(spark.createDataFrame(rows + rows[::7] + odd, SCHEMAS["queue_history"])).collect()
    want = []
    for detail in (1, 2):
        visits = sorted((r for r in rows if r[1] == detail), key=lambda r: (r[5], r[2]))
        want += [(*r, i, n and (n[5], n[2])) for i, (r, n) in enumerate(zip(visits, [*visits[1:], None]), 1)]
    assert sorted((tuple(r) for r in got), key=lambda r: r[2]) == sorted(want, key=lambda r: r[2])


def test_visits_move_only_to_their_detail_and_day(spark):
    plan = visit_sequence(spark.createDataFrame([], SCHEMAS["queue_history"]).repartition(2))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "entered_ts" in line]


def _interpolated(values, p):
    v = sorted(values)
    h = (len(v) - 1) * p
    f = math.floor(h)
    hi = v[min(f + 1, len(v) - 1)]
    return v[f] + (h - f) * (hi - v[f])


def test_exact_percentiles_match_sorting(spark):
    rng = random.Random(5)
    # Group 1 is hot with wide, repeated and negative values; group 2 has a single value; NULLs are skipped, also as a group.
    rows = [(1, rng.choice([rng.randrange(-50, 50), rng.randrange(10 ** 7), 4096, 4096])) for _ in range(3000)]
    rows += [(2, 42), (2, None), (3, None), (None, 7), (None, None)] + [(4, rng.randrange(100_000)) for _ in range(25)]
    df = spark.createDataFrame(rows, "g int, v long")
    probs = {"p10": 0.1, "median": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    assert set(got) == {1, 2, 4}
    for g, r in got.items():
        values = [v for gg, v in rows if gg == g and v is not None]
        assert r.visits == len(values)
        for name, p in probs.items():
            assert abs(getattr(r, name) - _interpolated(values, p)) < 1e-6


def test_percentiles_read_their_rows_once(spark):
    df = spark.range(3000).selectExpr("id % 3 g", "id v").repartition(3)
    got = exact_percentiles(df, ["g"], "v", {"median": 0.5})
    assert sorted(map(tuple, got.collect())) == [(0, 1000, 1498.5), (1, 1000, 1499.5), (2, 1000, 1500.5)]
    plan = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Range (") == 1
