"""Model, forecast and name-similarity jobs checked against held-out data, exact cases and brute force."""

import datetime as dt
import re
from collections import Counter

from loanflow import jobs
from loanflow.operators.names import LEGAL_SUFFIXES, similar_company_names
from tests.builders import CODES, HOLIDAYS, write_tables
from tests.conftest import data_dir

D = dt.datetime


def test_decision_model_beats_or_matches_majority_on_heldout(spark):
    rows = jobs.decision_outcome_model(spark, data_dir("sf0.01")).collect()
    held = [r for r in rows if r.split == "heldout"]
    train = [r for r in rows if r.split == "train"]
    assert held and train and len(held) < len(train)
    majority = max(Counter(r.label for r in train).items(), key=lambda kv: kv[1])[0]
    baseline = sum(r.label == majority for r in held) / len(held)
    accuracy = sum(r.label == r.prediction for r in held) / len(held)
    assert accuracy >= baseline - 0.02
    assert all(0.0 <= r.p_approval <= 1.0 for r in rows)


def test_forecast_follows_a_linear_backlog(spark):
    # One consumer detail enters a monitored queue each day and stays (current), so the backlog grows by one a day.
    start = dt.date(2018, 6, 7)
    visits, details = [], []
    for i in range(90):
        day = start + dt.timedelta(days=i)
        details.append((i, 1, 0, 1, 3, D(2018, 5, 1), "A"))
        visits.append((i, 1, i, -3, 1, D.combine(day, dt.time(9))))
    base = write_tables(spark, {"holiday": HOLIDAYS, "code_list": CODES, "app_detail": details, "queue_history": visits})
    rows = jobs.queue_wait_forecast(spark, base, D(2018, 9, 4, 14), history_days=90, horizon=3).collect()
    consumer = sorted((r for r in rows if r.loan_type_id == 1), key=lambda r: r.horizon)
    assert [r.day for r in consumer] == [dt.date(2018, 9, 5), dt.date(2018, 9, 6), dt.date(2018, 9, 7)]
    assert consumer[0].last_backlog == 90
    for r in consumer:
        assert abs(r.forecast_backlog - (90 + (r.day - dt.date(2018, 9, 4)).days)) < 1e-6
    assert all(r.forecast_backlog == 0 for r in rows if r.loan_type_id == 2)


def _key(name):
    words = [w for w in re.sub(r"[^a-z0-9]+", " ", name.lower()).split() if w not in LEGAL_SUFFIXES]
    return " ".join(words)


def _soundex(word):
    codes = {**dict.fromkeys("bfpv", "1"), **dict.fromkeys("cgjkqsxz", "2"), **dict.fromkeys("dt", "3"),
             "l": "4", **dict.fromkeys("mn", "5"), "r": "6"}
    word = word.lower()
    if not word or not word[0].isalpha():
        return word.upper() if word else word
    out, last = word[0].upper(), codes.get(word[0], "")
    for ch in word[1:]:
        code = codes.get(ch, "")
        if code and code != last:
            out += code
        if ch not in "hw":
            last = code
    return (out + "000")[:4]


def test_name_clusters_match_pairwise_rules(spark):
    base = data_dir("odd")
    names = sorted({r.trade_name for r in spark.read.parquet(f"{base}/company.parquet").collect() if r.trade_name})
    names = [n for n in names if _key(n)]
    keys = {n: (_key(n), " ".join(_soundex(w) for w in _key(n).split(" "))) for n in names}
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if keys[a][0] == keys[b][0] or keys[a][1] == keys[b][1]:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    clusters = Counter(find(n) for n in names)
    want = {n: (find(n), clusters[find(n)]) for n in names if clusters[find(n)] >= 2}
    got = {r.trade_name: (r.cluster_id, r.cluster_names) for r in jobs.similar_company_names(spark, base).collect()}
    assert got == want


def test_names_of_any_script_and_of_legal_words_are_compared(spark):
    # Company names made up for the test.
    groups = [["ООО Ромашка", "ооо «ромашка»"], ["東京商事", " 東京商事 Ltd."], ["The Company", "the company."], ["***", " *** "]]
    names = [n for g in groups for n in g] + ["Лютик", "大阪商事", "  ", None]
    got = similar_company_names(spark.createDataFrame(list(enumerate(names)), "party_id bigint, trade_name string")).collect()
    assert {r.trade_name: r.cluster_id for r in got} == {n: min(g) for g in groups for n in g}
