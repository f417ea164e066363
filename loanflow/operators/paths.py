"""Successions of queues that many details go through, with any other visits in between.

Paths grow by one queue at a time.  A path can only be frequent if it is still frequent
without its first queue and without its last, so each round counts just those paths.  A
detail contains a path if each queue has a visit after the earliest place where the
queues before it were found.

Histories are stored in blocks of limited length.  Those that fit into one block are
searched in place, for all paths of a round together.  The blocks of longer ones also
know where each queue comes next in later blocks, so a match finds all its continuations
in one row, however long the detail's history is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow import session
from loanflow.operators.queues import visit_sequence
from loanflow.sources.schemas import K2

PATH = "array<bigint>"


def _blocks(visits: DataFrame, size: int) -> DataFrame:
    """``K2, block, visited``: the queues of up to ``size`` visits in order."""
    return visits.groupBy(*K2, F.expr(f"(seq - 1) div {size}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("seq", "queue_id")))["queue_id"].alias("visited"))


def _with_later(blocks: DataFrame, queues: list[int], size: int) -> DataFrame:
    """Add ``later``: the first place of each of the queues after the block."""
    firsts = blocks.select(*K2, "block", F.posexplode("visited").alias("place", "queue_id")).groupBy(*K2, "block", "queue_id").agg(
        F.min(F.col("block") * size + F.col("place") + 1).alias("seq"))
    grid = blocks.select(*K2, "block", F.explode(F.array(*map(F.lit, queues)).cast(PATH)).alias("queue_id"))
    after = Window.partitionBy(*K2, "queue_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    later = grid.join(firsts, [*K2, "block", "queue_id"], "left").withColumn("seq", F.min("seq").over(after)).where(
        "seq is not null").groupBy(*K2, "block").agg(F.collect_list(F.struct("queue_id", "seq")).alias("later"))
    return blocks.join(later, [*K2, "block"], "left")


def _extended(matches: DataFrame, blocks: DataFrame, size: int) -> DataFrame:
    """Every match with each queue that follows it, at that queue's next place."""
    here = matches.withColumn("block", F.expr(f"greatest(seq - 1, 0) div {size}")).join(blocks, [*K2, "block"])
    rest = here.withColumn("rest", F.slice("visited", (F.col("seq") - F.col("block") * size + 1).cast("int"), F.lit(size)))
    near = F.transform(F.array_distinct("rest"), lambda q: F.struct(
        q.alias("queue_id"), (F.col("seq") + F.array_position("rest", q)).alias("seq")))
    far = F.filter(F.coalesce("later", F.array().cast("array<struct<queue_id:bigint,seq:bigint>>")),
                   lambda x: ~F.array_contains("rest", x["queue_id"]))
    return rest.select(*K2, "path", F.explode(F.concat(near, far)).alias("next")).select(
        *K2, F.concat("path", F.array("next.queue_id")).alias("path"), F.col("next.seq").alias("seq"))


def count_containing(visited: pa.ListArray, paths: list[tuple[int, ...]]) -> np.ndarray:
    """How many histories contain each path; paths are sorted, so that neighbours share the search for their beginning."""
    queues, ends = visited.flatten().to_numpy(), np.cumsum(visited.value_lengths().to_numpy().astype(np.int64))
    n, following = len(queues), {}
    for queue in {q for path in paths for q in path}:  # the queue's first place from each place on
        places = np.where(queues == queue, np.arange(n), n)
        following[queue] = np.append(np.minimum.accumulate(places[::-1])[::-1], n)
    found, before = np.zeros(len(paths), np.int64), ()
    reached = [np.append(0, ends[:-1])]  # where the search goes on after each queue; the history's end if it wasn't found
    for i, path in enumerate(paths):
        same = next((k for k, (a, b) in enumerate(zip(before, path)) if a != b), len(before))
        del reached[same + 1 :]
        for queue in path[same:]:
            place = following[queue][reached[-1]]
            reached.append(np.minimum(place + 1, ends))
        found[i], before = np.count_nonzero(place < ends), path
    return found


def _counter(paths: list[tuple[int, ...]]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(paths), np.int64)
        for batch in batches:
            if batch.num_rows:
                found += count_containing(batch["visited"], paths)
        yield pa.record_batch({"path": pa.array(paths, pa.list_(pa.int64())), "details": pa.array(found)})

    return count


def frequent_queue_paths(queue_history: DataFrame, min_percent: float = 20, block_size: int = 1000) -> DataFrame:
    """``path, details``: queue successions of two or more that at least ``min_percent`` of the details contain.

    Each distinct timed visit counts; a detail with none takes no part.  A queue may stand in a path several times,
    each time for another visit.  ``min_percent`` must be above 0, as everything is frequent otherwise.
    """
    if min_percent <= 0:
        raise ValueError("min_percent must be above 0")
    spark = queue_history.sparkSession
    session.ensure_checkpoint_dir(spark)
    session.limit_arrow_batches(spark)
    blocks = _blocks(visit_sequence(queue_history, with_next=False), block_size).checkpoint()
    least = blocks.where("block = 0").count() * min_percent
    whole = (F.col("block") == 0) & (F.size("visited") < block_size)  # nothing can follow a block that isn't full
    short, long = blocks.where(whole).select("visited"), blocks.where(~whole)
    reached = short.select(F.explode(F.array_distinct("visited")).alias("queue_id")).unionByName(
        long.select(*K2, F.explode("visited").alias("queue_id")).distinct().select("queue_id"))
    # Queue codes are a fixed list, and how many paths are frequent depends on the share asked for, not on the number of details.
    queues = [r.queue_id for r in reached.groupBy("queue_id").count().where(F.col("count") * 100 >= least).collect()]

    matches = None
    if queues and not long.isEmpty():
        long = _with_later(long, queues, block_size).checkpoint()
        start = long.where("block = 0").select(*K2, F.array().cast(PATH).alias("path"), F.lit(0).cast("bigint").alias("seq"))
        matches = _extended(start, long, block_size)
    found, frequent = [], {(q,) for q in queues}
    while paths := sorted((*p, q) for p in frequent for q in queues if (*p[1:], q) in frequent):
        counts = short.mapInArrow(_counter(paths), f"path {PATH}, details bigint")
        if matches is not None:
            wanted = spark.createDataFrame([(list(p),) for p in paths], f"path {PATH}")
            matches = _extended(matches, long, block_size).join(wanted, "path", "left_semi").checkpoint()
            counts = counts.unionByName(matches.groupBy("path").agg(F.count(F.lit(1)).alias("details")))
        rows = counts.groupBy("path").agg(F.sum("details").alias("details")).where(F.col("details") * 100 >= least).collect()
        found += rows
        frequent = {tuple(r.path) for r in rows}
    return spark.createDataFrame(found, f"path {PATH}, details bigint")
