"""Company version in force at an application's start, checked against a brute-force search."""

import datetime as dt
import random

from pyspark.sql import functions as F

from loanflow import jobs
from loanflow.operators.sequence import running_max_within
from tests.builders import CODES, HOLIDAYS, write_tables

D = dt.datetime


def brute_force(starts, party_rows, versions):
    """Expected rows: every (start row, applicant party) pair with the latest version at or before the start."""
    out = []
    for app_id, detail_id, start in starts:
        for p_app, party_id, named in party_rows:
            if p_app != app_id:
                continue
            seen = [(b, n) for p, b, n in versions if p == party_id and b <= start]
            best = max(seen) if seen else (None, None)
            out.append((app_id, detail_id, party_id, start, named, best[0], best[1],
                        best[0] is not None and named is not None and best[0] == named))
    return sorted(out, key=str)


def test_version_in_force_matches_brute_force(spark):
    rng = random.Random(7)
    day0 = D(2018, 1, 1, 9, 0)
    # Party 7 is hot: most applications name it; its versions begin on several days, one exactly at a start.
    versions = [(7, day0 + dt.timedelta(days=d, hours=h), f"Hot Name {d}-{h}") for d, h in
                [(0, 0), (0, 5), (3, 1), (3, 2), (10, 0), (40, 7)]]
    versions += [(8, D(2019, 6, 1), "Late Only"), (9, day0, "Quiet Co")]
    details, dates, party_rows, starts = [], [], [], []
    for app_id in range(1, 61):
        start = day0 + dt.timedelta(days=rng.randrange(-2, 45), hours=rng.randrange(0, 10))
        if app_id == 6:
            start = day0 + dt.timedelta(days=3, hours=1)  # equal to a version's begin time
        details.append((app_id, app_id * 10, 0, 2, 3, start - dt.timedelta(days=1), f"{app_id:04d}"))
        dates.append((app_id, start, None, 1))
        starts.append((app_id, app_id * 10, start))
        party = 7 if app_id % 5 else (8 if app_id % 10 else 9)
        named = versions[app_id % 6][1] if party == 7 else None
        party_rows.append((app_id, party, named))
    # A repeated applicant row multiplies its pairs; a staff party is not an applicant.
    party_rows.append(party_rows[0])
    app_party = [(a, a * 10, 0, p, 1, None, None, n) for a, p, n in party_rows]
    app_party.append((1, 10, 0, 99, 20, "Pat", "Lee", None))
    base = write_tables(spark, {
        "holiday": HOLIDAYS, "code_list": list(CODES), "app_detail": details, "app_dates": dates,
        "app_party": app_party, "company": [(p, b, n, 3) for p, b, n in versions],
    })
    got = sorted((tuple(r) for r in jobs.company_version_asof(spark, base).collect()), key=str)
    assert got == brute_force(starts, party_rows, versions)
    assert any(r[0] == 6 and r[5] == day0 + dt.timedelta(days=3, hours=1) for r in got)


def test_running_max_spans_buckets(spark):
    rng = random.Random(11)
    rows = [(k, t, rng.choice([None, rng.randrange(100)])) for k in (1, 2) for t in rng.sample(range(500), 200)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = running_max_within(df, ["k"], ["t"], F.floor(F.col("t") / 37), "v", "m").collect()
    for r in got:
        prior = [v for k, t, v in rows if k == r.k and t <= r.t and v is not None]
        assert r.m == (max(prior) if prior else None)
