"""The prefix tree against one built turn by turn in plain Python, on conversations made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from loanflow.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, Key string"


def plain_tree(convs):
    """``convs`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for node, ids in members.items():
        under = [n for n in members if n[: len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in under)]
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                 sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def ordered(rows):
    convs = defaultdict(list)
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs[c].append((role or "", text or ""))
    return convs


def made_up(n, seed):
    rng = random.Random(seed)
    texts = ["hi", "é" * 5, "", None, "long " * 30]
    return [(c, t if t or c % 7 else None, rng.choice(["user", "user", None]), rng.choice(texts), None, None)
            for c in range(n) for t in range(rng.choice([1, 2, 2, 3, 8]))]


@pytest.mark.parametrize("block_turns", [1, 40, trie.BLOCK_TURNS])
def test_tree_equals_a_plain_one_for_any_block_size(spark, block_turns):
    rows = made_up(160, 1)
    got = trie.prefix_trie(trie.conversation_turns(spark.createDataFrame(rows, SCHEMA).repartition(5)), block_turns).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_tree(ordered(rows))


def test_many_copies_over_several_chunks(spark):
    ids = [*range(0, 60_000, 40), 17, 20_001]
    rows = [(c, 0, "user", "same", None, None) for c in ids] + [(17, 1, "bot", "more", None, None)]
    got = trie.prefix_trie(trie.conversation_turns(spark.createDataFrame(rows, SCHEMA)), 3).collect()
    assert {tuple(r) for r in got} == plain_tree(ordered(rows))


def test_shared_openings(spark):
    rows = made_up(230, 2)
    rows = [r for r in rows if r[0] != 100]
    own = ordered(rows)
    want = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        want[c] = own.get(c - c % 100, [])[:h] + turns[h:]
    got = trie.prefix_trie(trie.with_shared_openings(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {tuple(r) for r in got} == plain_tree(want)


def test_empty_tables_and_missing_ids_give_nothing(spark):
    for rows in ([], [(None, 1, "user", "x", None, None)]):
        assert trie.prefix_trie(trie.with_shared_openings(spark.createDataFrame(rows, SCHEMA))).count() == 0
