"""Resampling against plain Python, on documents made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from loanflow.llm.importance import bucket_counts, resample, word_spans

SCHEMA = "doc_id bigint, text string, score string, Rank string"


def plain(docs, target, percent, longest):
    def runs(text):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = Counter(b for _, x in docs for b in runs(x)[1]), Counter(b for x in target for b in runs(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = []
    for i, x in docs:
        words, found = runs(x)
        weight, h = sum(map(gain, found)), int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)))
    long = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(long[: len(long) * percent // 100])}
    return {(*r[:4], rank.get(r[0])) for r in rows}


@pytest.mark.parametrize("percent, longest", [(10, 1), (50, 3)])
def test_equals_plain_python(spark, percent, longest):
    rng = random.Random(8)
    words = ["One", "two", "ÄÖ", "日本", "x1", "a-b", "_", "don't", "\x00", "😀z"]
    docs = [(i, " ,\n"[i % 3].join(rng.choice(words) for _ in range(rng.randrange(60)))) for i in range(400)] + [(400, None), (401, ""), (402, "Two " * 300_000)]
    target = ["two ÄÖ 日本 two", None, "x1 x1"]
    rows = spark.createDataFrame([(i, x, "s", "r") for i, x in docs], SCHEMA).repartition(7)
    got = resample(rows, spark.createDataFrame([(x, 1) for x in target], "text string, doc_id int"), percent, longest=longest).collect()
    assert len(got) == len(docs) and {tuple(r) for r in got} == plain(docs, target, percent, longest)


def test_runs_are_found_at_every_word():
    n, counts = bucket_counts("A b  c, b c".encode(), word_spans(2, 2))
    assert n == 5 and counts == Counter(zlib.crc32(x) % 10000 for x in (b"a b", b"b c", b"c b", b"b c"))


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).count() == 0
    rows = spark.createDataFrame([(1, "word " * 20, None, None)] * 4 + [(None, "word " * 20, None, None)], SCHEMA)
    got = resample(rows, none, 80).collect()
    assert sorted(r.rank or 0 for r in got) == [0, 1, 2, 3, 4] and len({r.weight for r in got}) == 1
