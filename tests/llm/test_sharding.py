"""Hilbert curve steps, and shards of equal bytes with gapless slots."""

from itertools import product

from pyspark.sql import functions as F

from loanflow.llm import sharding

SCHEMA = "doc_id bigint, text string, lang string, source string, shard string"


def test_curve_visits_every_cell_in_single_steps(spark):
    cells = spark.createDataFrame(list(product(range(32), range(32), range(32))), "x int, y int, z int").repartition(4)
    rows = sharding.on_curve(cells, [F.col("x"), F.col("y"), F.col("z")]).orderBy("curve").collect()
    assert [r.curve for r in rows] == list(range(32**3))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) + abs(a.z - b.z) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_have_equal_bytes(spark):
    rows = [(i, "é" * (i * 37 % 90), "en" if i % 3 else None, f"s{i % 7}", "x") for i in range(900)]
    rows += [(1000, None, None, None, None), (1001, "", "", "", ""), (1001, "", "", "", ""), (None, "a" * 5000, "de", "s1", None)]
    got = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(r.size for r in got) == sorted(len((t or "").encode()) + 1 for _, t, *_ in rows)
    mean = sum(r.size for r in got) / sharding.SHARDS
    for shard in range(sharding.SHARDS):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - mean) <= 5001


def test_empty_table(spark):
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_have_levels_of_their_own(spark):
    sizes = [1, 2, 40_000, 400_000, 4_000_000]
    rows = spark.createDataFrame([(x,) for x in sizes], "size bigint").select(sharding.size_level(F.col("size"), max(sizes)).alias("level"))
    levels = [r.level for r in rows.collect()]
    assert levels == sorted(set(levels)) and levels[0] == 0 and levels[-1] == sharding.LEVELS - 1
