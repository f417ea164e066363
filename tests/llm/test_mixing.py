"""Targets and expected copies against plain Python, and draws over many seeds, on documents made up for the tests."""

import math
from collections import defaultdict

import pytest

from loanflow.llm import mixing

SCHEMA = "doc_id bigint, source string, text string, size string"


def shared_out(total, limits, weights):
    """``total`` by weight, none above its limit and the excess shared again."""
    got, open_still = dict.fromkeys(limits, 0.0), set(limits)
    while open_still:
        level = (total - sum(got[k] for k in limits if k not in open_still)) / sum(weights[k] for k in open_still)
        full = {k for k in open_still if level * weights[k] > limits[k]}
        for k in full or open_still:
            got[k] = limits[k] if full else level * weights[k]
        open_still = open_still - full if full else set()
    return got


@pytest.fixture(scope="module")
def rows():
    names = ["a", "a", "a", "b", "c", None]
    return [(i, names[i % 6], "w " * (i * 37 % 101 * (1 + i % 6)), None) for i in range(900)]


def test_targets_and_expected_copies(spark, rows):
    got = mixing.mix_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes, classes = defaultdict(int), defaultdict(int)
    for _, source, text, _ in rows:
        n = text.count("w")
        sizes[source] += n
        classes[source, int(math.log2(n + 1))] += n
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    target = shared_out(1.5 * sum(sizes.values()), {s: 2 * n for s, n in sizes.items()}, weight)
    for s in names:
        own = {k: n for (of, k), n in classes.items() if of == s and n}
        words = shared_out(target[s], {k: 2 * n for k, n in own.items()}, {k: n * (k + 4) for k, n in own.items()})
        mine = [r for r in got if r.source == s]
        for r in mine:
            assert r.target == pytest.approx(target[s]) and r.copies in (math.floor(r.expected + 1e-9), math.ceil(r.expected - 1e-9))
            if r.size:
                assert r.expected == pytest.approx(words[int(math.log2(r.size + 1))] / own[int(math.log2(r.size + 1))])
        assert abs(sum(r.taken for r in mine) - target[s]) <= max(r.size for r in mine)


def test_documents_are_drawn_as_often_as_expected(spark, rows):
    docs = spark.createDataFrame([r for r in rows if r[1] == "a"], SCHEMA).coalesce(1).cache()
    total, expected, seeds = defaultdict(int), {}, 25
    for seed in range(seeds):
        for r in mixing.mix_copies(docs, share=0.6, seed=seed).collect():
            total[r.size // 25] += r.copies
            expected[r.doc_id] = r.size // 25, r.expected
    for group in total:
        want = seeds * sum(e for g, e in expected.values() if g == group)
        assert abs(total[group] - want) < 5 * math.sqrt(want) + 2
    assert max(e for _, e in expected.values()) > 1.5 * min(e for _, e in expected.values())


def test_odd_rows(spark):
    odd = spark.createDataFrame([(None, None, None, None), (1, "a", "", None), (1, "a", "", None), (2, "b", "x" * 10, None)], SCHEMA)
    got = mixing.mix_copies(odd).collect()
    assert len(got) == 4 and all(0 <= r.copies <= 2 for r in got) and mixing.mix_copies(odd.limit(0)).count() == 0
