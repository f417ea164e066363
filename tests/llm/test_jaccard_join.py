"""Near-duplicate groups equal those of comparing every pair of documents."""

import random
import re
import tracemalloc

import numpy as np
import pytest

from loanflow.llm import jaccard_join

SCHEMA = "doc_id bigint, text string, region string"


def brute_force(rows):
    sets = {}
    for doc, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {d: low if x == high else x for d, x in label.items()}
    return sorted((d, len(sets[d]), label[d]) for d in sets)


def made_up_documents(seed):
    """Random words: families of edited copies, a line that most texts share, and odd texts."""
    rng = random.Random(seed)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    line, rows = words(30), []
    for family in range(12):
        base = words(rng.choice((8, 40, 120, 400))) + (line if family % 3 else [])
        for _ in range(rng.choice((1, 3, 12))):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "one", "ONE", "one two three four", "One two\nthree four", "ÄB c d e f", "äB c d e f", rows[0]]
    rng.shuffle(rows)
    return [(i * 7 - 20, text, None) for i, text in enumerate(rows)]


@pytest.mark.parametrize("region_shingles", [1_000_000, 6_000])
def test_groups_equal_all_pairs(spark, monkeypatch, region_shingles):
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", region_shingles)
    rows = made_up_documents(region_shingles)
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.near_duplicates(empty).count() == 0
    rows = [(5, "a b c d e f", "x"), (5, "a b c d e f", "x"), (None, "a b c d e f", "y"), (None, "g", "y"), (7, "", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, jaccard_join.near_duplicates(docs).collect()), key=key) == sorted(
        [(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 1, None), (7, 0, 7)], key=key)
    assert sorted((r.doc_id or -1, r.region or "") for r in jaccard_join.one_of_each_group(docs).collect()) == [
        (-1, "y"), (-1, "y"), (5, "x"), (7, "")]


def test_driver_holds_few_bytes_for_each_bin(spark):
    docs = spark.createDataFrame([(i, f"the same five words here {i}", None) for i in range(200)], SCHEMA)
    tracemalloc.start()
    classes = jaccard_join.common_bins(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (classes > 0).sum() == 1 and len(classes) == 1 << jaccard_join.BIN_BITS
    assert peak < 5 * len(classes)


def test_marks_of_members_reach_the_driver_packed(spark):
    ids = [0, 63, 64, -1, 5 + (1 << jaccard_join.BIN_BITS)]
    words = jaccard_join._marked_places(spark.createDataFrame([(i,) for i in ids * 2], "doc_id bigint"))
    bits = np.unpackbits(words.view(np.uint8), bitorder="little")
    assert np.flatnonzero(bits).tolist() == [0, 5, 63, 64, (1 << jaccard_join.BIN_BITS) - 1]
    assert words.nbytes == (1 << jaccard_join.BIN_BITS) // 8
