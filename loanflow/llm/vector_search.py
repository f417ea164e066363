"""Exact nearest vectors by integer inner product, one component at a time.

Vectors are held as postings: for each component, the vectors in which it isn't
0 and their weights.  A query adds its weight times the postings of each of its
components to a dense array of scores, one for each vector of the block.  The
best of every block are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.llm.arrow import list_column

SCALE = 256
QUERY_ROWS = 1024
SCORED_AT_ONCE = 64


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch: the ids, each vector's length and all weights."""
    for batch in batches:
        if batch.num_rows:
            values = batch["weights"]
            yield pa.record_batch({"ids": list_column([batch["vec_id"].to_numpy()], pa.int64()),
                                   "sizes": list_column([values.value_lengths().to_numpy().astype(np.int64)], pa.int64()),
                                   "weights": list_column([values.flatten().to_numpy()], pa.int64())})


def _matrix(sizes: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = weights
    return out


def best_of_block(query_ids, queries, ids, vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's ``k`` best vectors but itself, smaller ids first among equals."""
    order = np.argsort(ids, kind="stable")
    ids, found = ids[order], []
    postings = [(rows := np.flatnonzero(column), column[rows]) for column in vectors[order].T]
    for a in range(0, len(queries), SCORED_AT_ONCE):
        part, own = queries[a : a + SCORED_AT_ONCE], query_ids[a : a + SCORED_AT_ONCE]
        scores = np.zeros((len(part), len(ids)), np.int64)
        for weights, (rows, values) in zip(part.T, postings):
            for q in np.flatnonzero(weights):
                if len(rows) == len(ids):
                    scores[q] += weights[q] * values
                else:
                    scores[q, rows] += weights[q] * values
        for name, row in zip(own, scores):
            others = np.flatnonzero(ids != name)
            row = row[others]
            if len(row) > k:
                limit = np.partition(row, len(row) - k)[len(row) - k]
                above = np.flatnonzero(row > limit)
                pick = np.concatenate([above, np.flatnonzero(row == limit)[: k - len(above)]])
            else:
                pick = np.arange(len(row))
            found.append((np.full(len(pick), name), ids[others[pick]], row[pick]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors for each row that ``is_query`` marks.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components x count as
    floor(256 x).  Equal scores go to the smaller vec_id.  Rows take no part if
    vec_id or the vector is null or a component is null or not finite.  Vectors of
    different lengths are compared as if zeros followed the shorter one.
    Repeated rows can each be found.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite))
    rows = usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), is_query.alias("query"),
                         F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("bigint")).alias("weights"))
    pack = lambda df: df.select("vec_id", "weights").mapInArrow(_pack, "ids array<bigint>, sizes array<bigint>, weights array<bigint>")
    queries = rows.where("query").dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    asked = pack(queries.repartition(blocks)).select(*[F.col(c).alias(f"query_{c}") for c in ("ids", "sizes", "weights")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                q_ids, q_sizes, q_weights, ids, sizes, weights = (
                    batch[c][i].values.to_numpy() for c in ("query_ids", "query_sizes", "query_weights", "ids", "sizes", "weights"))
                width = int(max(q_sizes.max(), sizes.max()))
                q, v, s = best_of_block(q_ids, _matrix(q_sizes, q_weights, width), ids, _matrix(sizes, weights, width), k)
                yield pa.record_batch({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.int64())})

    # Blocks of the stated queries meet blocks of vectors, not rows each other.
    found = pack(rows).crossJoin(asked).mapInArrow(score, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
