"""Frequent successions of queues against a plain search on small built histories."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from loanflow.operators import sequence
from loanflow.operators.paths import count_containing, frequent_queue_paths
from loanflow.sources.schemas import SCHEMAS

START = dt.datetime(2018, 1, 1)


def history(spark, sequences):
    rows = [(app, 1, 1000 * app + i, queue, 0, START + dt.timedelta(hours=i)) for app, s in enumerate(sequences) for i, queue in enumerate(s)]
    names = ["app_id", "app_detail_id", "entry_id", "queue_id", "is_current", "entered_ts"]
    schema = SCHEMAS["queue_history"]
    assert set(schema.names) == set(names)
    return spark.createDataFrame([tuple(r[names.index(n)] for n in schema.names) for r in rows], schema)


def plain_search(sequences, percent):
    sequences, found = [s for s in sequences if s], {}

    def grow(path, ends):
        follow = defaultdict(dict)
        for i, end in ends.items():
            for place in range(len(sequences[i]) - 1, end - 1, -1):
                follow[sequences[i][place]][i] = place + 1
        for queue, places in follow.items():
            if 100 * len(places) >= percent * len(sequences):
                found[*path, queue] = len(places)
                grow((*path, queue), places)

    grow((), dict.fromkeys(range(len(sequences)), 0))
    return {p: n for p, n in found.items() if len(p) > 1}


@pytest.mark.parametrize("block_size, large", [(3, 0), (1000, 0), (3, 10_000), (1000, 20)])
def test_paths_equal_a_plain_search(spark, monkeypatch, block_size, large):
    monkeypatch.setattr(sequence, "LARGE_KEY_ROWS", large)
    rng = random.Random(4)
    sequences = [[-rng.randint(1, 5) for _ in range(rng.randrange(9))] for _ in range(40)] + [[-rng.randint(1, 5) for _ in range(60)]]
    visits = history(spark, sequences)
    got = frequent_queue_paths(visits.union(visits.limit(20)), 8, block_size).collect()
    want = plain_search(sequences, 8)
    assert Counter(map(len, want))[3] and {tuple(r.path): r.details for r in got} == want and len(got) == len(want)


def test_no_visits_give_no_paths(spark):
    assert frequent_queue_paths(history(spark, [])).count() == 0
    with pytest.raises(ValueError):
        frequent_queue_paths(history(spark, []), 0)


def test_histories_are_counted_in_place():
    histories = [[-1, -2, -1], [-2, -1], [-1], [-2, -2, -1, -1]]
    paths = [(-2, -2), (-2, -1), (-1, -2), (-1, -1)]
    assert count_containing(pa.array(histories), paths).tolist() == [1, 3, 1, 2]
    assert count_containing(pa.array(histories), [(-2, -2, -1), (-2, -1, -1), (-1, -2, -1)]).tolist() == [1, 1, 1]
