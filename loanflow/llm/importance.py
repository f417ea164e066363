"""Choosing documents that are distributed like a target collection.

Runs of words are counted in hash buckets, over all documents and over all
target texts.  A bucket that is more usual in the target has a positive gain; a
document's weight is the sum of the gains of its runs.  Adding random noise of
the Gumbel distribution to the weights and taking the highest scores draws
documents without replacement, with odds that grow with the exponential of
their weight.

Runs are found by one overlapping scan: separators are first collapsed to
single spaces, so that a run of words is a span of the text, bounded by spaces.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.arrow import list_column
from loanflow.llm.ordering import in_order, scratch

BUCKETS = 10_000
SEED = "2024"

# Words are made of digits, a-z and everything beyond ASCII; A-Z become a-z and all other bytes a space.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def word_spans(shortest: int, longest: int) -> list[regex.Pattern]:
    """Patterns of runs of ``shortest`` to ``longest`` words in text whose words are separated by single spaces."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % (n - 1)) for n in range(shortest, longest + 1)]


def bucket_counts(text: bytes | None, spans: list[regex.Pattern], buckets: int = BUCKETS) -> tuple[int, Counter]:
    """Number of words of a UTF-8 text, and how often its runs fall into each bucket; null is an empty text."""
    words = b" ".join((text or b"").translate(_TO_WORDS).split())
    runs = Counter(m[0] for pattern in spans for m in pattern.finditer(words, overlapped=True))
    counts = Counter()
    for run, n in runs.items():
        counts[zlib.crc32(run) % buckets] += n
    return words.count(b" ") + bool(words), counts


def _features(batches: Iterator[pa.RecordBatch], shortest: int, longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    spans = word_spans(shortest, longest)
    for batch in batches:
        found = [bucket_counts(text.as_py(), spans, buckets) for text in batch["text"].cast(pa.binary())]
        sides = [list_column([np.fromiter(side(c), np.int32, len(c)) for _, c in found], pa.int32()) for side in (Counter.keys, Counter.values)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([n for n, _ in found], pa.int64()), *sides], ["doc_id", "n_words", "buckets", "counts"])


def _totals(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """One row with a partition's sums for each bucket that occurs."""
    total = np.zeros(buckets)
    for batch in batches:
        total += np.bincount(batch["buckets"].flatten().to_numpy(), batch["counts"].flatten().to_numpy(), buckets)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen].astype(np.int64))], ["bucket", "n"])


def corpus_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Runs per bucket over all rows; at most ``buckets`` rows reach the driver."""
    parts = features.select("buckets", "counts").mapInArrow(lambda it: _totals(it, buckets), "bucket int, n long")
    out = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, both with one run more in every bucket."""
    s_all, t_all, k = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + k) / ((s + 1) * (t_all + k)))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _scores(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = batch["counts"].flatten().to_numpy().astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(batch["counts"]).to_numpy())])
        both = np.stack([counts, counts * gains[batch["buckets"].flatten().to_numpy()]], 1)
        sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(both, 0)])[ends]
        n_features, weight = (sums[1:] - sums[:-1]).T
        noise = np.array([math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))) for h in batch["h"].to_pylist()], np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["n_words"], pa.array(n_features), pa.array(weight), pa.array(weight + noise)],
            ["doc_id", "n_words", "n_features", "weight", "score"])


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, shortest: int = 1, longest: int = 1, min_words: int = 20,
             buckets: int = BUCKETS, seed: str = SEED) -> DataFrame:
    """Every document's weight and score, and the ``rank`` of those drawn: ``percent`` of the documents with ``min_words`` words.

    Columns ``doc_id, n_features, weight, score, rank``; the rank starts at 1
    with the highest score, equal scores ordered by doc_id, and is null for
    documents that are not drawn.  Null, empty and wordless texts have no runs
    and weight 0.  A null doc_id counts as an empty one for the noise and comes
    first among equal scores.  Repeated rows count and rank as often as they
    occur.  Without target texts or documents the counts are 0 and nothing else changes.
    """
    folder, spark = scratch(docs, "importance"), docs.sparkSession
    kinds = "doc_id {}, n_words long, buckets array<int>, counts array<int>"
    features = lambda rows, kind: rows.mapInArrow(lambda it: _features(it, shortest, longest, buckets), kinds.format(kind))
    found = features(docs.select("doc_id", "text"), docs.schema["doc_id"].dataType.simpleString())
    found.write.parquet(f"{folder}/features")
    found = spark.read.schema(found.schema).parquet(f"{folder}/features")
    wanted = features(target.select(F.lit(0).alias("doc_id"), "text"), "int")
    gains = bucket_gains(corpus_counts(found, buckets), corpus_counts(wanted, buckets))

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    scored = found.withColumn("h", noise.cast("bigint")).mapInArrow(
        lambda it: _scores(it, gains), f"doc_id {found.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long, score long")
    # Documents with too few words come last and take no place.
    placed = scored.select("*", (F.col("n_words") < min_words).alias("short"), (-F.col("score")).alias("last"))
    ordered = in_order(placed, ["short", "last", "doc_id"], {"before": F.lit(1)}, f"{folder}/scored")
    drawn = found.where(F.col("n_words") >= min_words).count() * percent // 100
    rank = (F.col("before") + 1).cast("bigint")
    return ordered.select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
