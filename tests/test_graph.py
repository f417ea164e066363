"""Application groups equal a union-find over shared non-staff parties."""

from collections import defaultdict

from loanflow import jobs
from loanflow.operators import graph
from tests.builders import write_tables
from tests.conftest import data_dir


def brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for app, _party, _type in rows:
        parent.setdefault(app, app)
    by_party = defaultdict(list)
    for app, party, ptype in rows:
        if ptype not in (20, 21):
            by_party[party].append(app)
    for apps in by_party.values():
        for a in apps[1:]:
            ra, rb = find(a), find(apps[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for app in parent:
        groups[find(app)].append(app)
    return {a: (min(g), len(g)) for g in groups.values() for a in g}


def check(spark, base):
    rows = [(r.app_id, r.party_id, r.party_type_id) for r in
            spark.read.parquet(f"{base}/app_party.parquet").select("app_id", "party_id", "party_type_id").collect()]
    got = {r.app_id: (r.group_id, r.group_size) for r in jobs.related_application_groups(spark, base).collect()}
    assert got == brute_force(rows)


def test_groups_on_odd_extracts(spark):
    check(spark, data_dir("odd"))


def test_chain_and_staff_links(spark):
    # A chain 5-4-3-2 through applicant parties, plus a staff party that must not link 1 and 5.
    rows = [(5, None, None, 100, 1, None, None, None), (4, None, None, 100, 2, None, None, None),
            (4, None, None, 101, 3, None, None, None), (3, None, None, 101, 1, None, None, None),
            (3, None, None, 102, 1, None, None, None), (2, None, None, 102, 2, None, None, None),
            (1, 1, 0, 900, 20, "A", "B", None), (5, 1, 0, 900, 20, "A", "B", None), (9, None, None, 103, 1, None, None, None)]
    base = write_tables(spark, {"app_party": rows})
    got = {r.app_id: (r.group_id, r.group_size) for r in jobs.related_application_groups(spark, base).collect()}
    assert got == {1: (1, 1), 2: (2, 4), 3: (2, 4), 4: (2, 4), 5: (2, 4), 9: (9, 1)}


def test_long_chain_is_one_group(spark):
    links = [(1, 1001), *((i, i - 1) for i in range(1001, 2, -1))]
    edges = spark.createDataFrame(links, "src bigint, dst bigint")
    got = graph.connected_components(spark.range(1, 1003).withColumnRenamed("id", "node"), edges).collect()
    assert {r.node: r.label for r in got} == {1002: 1002, **dict.fromkeys(range(1, 1002), 1)}
