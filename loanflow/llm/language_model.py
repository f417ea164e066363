"""How usual each document's word pairs are in the rest of the corpus.

Stupid backoff: a word after another scores the share of the pair among the
first word's occurrences; if no other document has the pair, 0.4 times the
word's share of the corpus.

Texts are stored in chunks of many documents.  Each chunk sends its distinct
pairs and words, with their counts, to the parts of a count table, which are
ranges of their hashes.  The parts add up the counts and return the totals to the
chunks, where every document's pairs are scored and summed.  However often a pair
occurs, a chunk sends it once, so no part is larger than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow import session
from loanflow.llm.arrow import list_column
from loanflow.llm.shingles import mix, text_chunks, word_hashes

BACKOFF = 0.4
CHUNK_WORDS = 1_000_000  # a longer document has a chunk of its own
PART_PAIRS = 1_000_000  # pairs of the corpus for each part of the count table

CHUNK = "chunk bigint, pairs bigint, doc_ids array<bigint>, sizes array<bigint>, vocabulary binary, words binary"


def _pack(numbers: np.ndarray) -> bytes:
    """Compress numbers: first all lowest bytes, then all second ones and so on, as the high bytes are mostly 0."""
    width = numbers.itemsize * (numbers.shape[1] if numbers.ndim == 2 else 1)
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, width).T.tobytes(), 1)


def _unpack(data: bytes, kind: type, columns: int = 1) -> np.ndarray:
    """The numbers that ``_pack`` compressed, as rows if they had several columns."""
    numbers = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize * columns, -1).T.copy().view(kind)
    return numbers if columns > 1 else numbers.ravel()


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and each value's place among them; several times faster than numpy's own."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    places = np.empty(len(values), np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as places of their words in the chunk's vocabulary."""
    task, made = TaskContext.get().partitionId(), 0
    ids, sizes, words, held = [], [], [], 0

    def close() -> pa.RecordBatch:
        vocabulary, places = _distinct(np.concatenate(words))
        usual = np.argsort(-np.bincount(places, minlength=len(vocabulary)))  # frequent words get small numbers
        number = np.empty(len(usual), np.uint32)
        number[usual] = np.arange(len(usual))
        count = np.concatenate(sizes)
        return pa.record_batch({
            "chunk": pa.array([(task << 32) + made]), "pairs": pa.array([int(np.maximum(count - 1, 0).sum())]),
            "doc_ids": pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())), "sizes": list_column([count], pa.int64()),
            "vocabulary": pa.array([vocabulary[usual].tobytes()]), "words": pa.array([_pack(number[places])])})

    for batch in batches:
        for row, data, offsets in text_chunks(batch["text"]):
            found, first = word_hashes(data, offsets)
            if held and held + len(found) > CHUNK_WORDS:
                yield close()
                ids, sizes, words, held, made = [], [], [], 0, made + 1
            ids.append(batch["doc_id"].slice(row, len(first) - 1))
            sizes.append(np.diff(first).astype(np.int64))
            words.append(found)
            held += len(found)
    if ids:
        yield close()


class Grams:
    """A chunk's word pairs, and what it asks of the count table: its distinct pairs and its words.

    ``counts`` has a pair's number and 0, or how often a word is the first and the second of a pair.
    """

    def __init__(self, sizes: np.ndarray, vocabulary: bytes, words: bytes):
        known, places = np.frombuffer(vocabulary, np.uint64), _unpack(words, np.uint32)
        text = np.repeat(np.arange(len(sizes)), sizes)
        inside = text[1:] == text[:-1]
        self.text, self.first, self.second = text[1:][inside], places[:-1][inside], places[1:][inside]
        pairs, self.pair = _distinct(mix(mix(known)[self.first] + known[self.second]))
        self.distinct = len(pairs)
        hashes = np.concatenate([pairs, mix(known + np.uint64(1))])
        counts = np.zeros((len(hashes), 2), np.int64)
        counts[: len(pairs), 0] = np.bincount(self.pair, minlength=len(pairs))
        counts[len(pairs) :, 0] = np.bincount(self.first, minlength=len(known))
        counts[len(pairs) :, 1] = np.bincount(self.second, minlength=len(known))
        self.order = np.argsort(hashes)
        self.hashes, self.counts = hashes[self.order], counts[self.order]

    def scores(self, totals: np.ndarray, corpus_pairs: int) -> np.ndarray:
        """Every pair's score, from the totals of ``counts``."""
        total = np.empty_like(totals)
        total[self.order] = totals
        pair, word = total[: self.distinct, 0], total[self.distinct :]
        _, place = _distinct(self.text * self.distinct + self.pair)
        others = pair[self.pair] - np.bincount(place)[place]
        return np.where(others > 0, others / word[self.first, 0], BACKOFF * word[self.second, 1] / corpus_pairs)


def _grams(table: pa.Table | pa.RecordBatch, row: int) -> Grams:
    return Grams(table["sizes"][row].values.to_numpy(), table["vocabulary"][row].as_py(), table["words"][row].as_py())


def _totals(table: pa.Table) -> pa.Table:
    """Add up the counts of one part of the count table and answer every chunk in the order of its hashes."""
    hashes = [np.cumsum(_unpack(x, np.uint64), dtype=np.uint64) for x in table["hashes"].to_pylist()]
    counts = np.concatenate([_unpack(x, np.int64, 2) for x in table["counts"].to_pylist()])
    _, place = _distinct(np.concatenate(hashes))
    total = np.column_stack([np.bincount(place, x) for x in counts.T]).astype(np.int64)  # sums are exact up to 2^53
    answers = np.split(total[place], np.cumsum([len(x) for x in hashes])[:-1])
    return pa.table({"chunk": table["chunk"], "part": table["part"], "totals": pa.array([_pack(x) for x in answers], pa.binary())})


def backoff_scores(docs: DataFrame) -> DataFrame:
    """``doc_id, pairs, score`` for every row of ``docs``: word pairs and the mean logarithm of their scores.

    The document's own pairs don't count as known.  Texts of fewer than two words,
    null ones included, have no pairs and a null score.  Every row is a document of
    its own, also rows without doc_id or with the same one.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = session.run_dir(spark, "language_model")
    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _chunks, CHUNK).write.parquet(f"{folder}/chunks")
    chunks = spark.read.schema(CHUNK).parquet(f"{folder}/chunks")
    corpus_pairs = chunks.agg(F.sum("pairs")).first()[0] or 0
    parts = corpus_pairs // PART_PAIRS + 1
    starts = np.array([(i << 64) // parts for i in range(parts)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                grams = _grams(batch, row)
                cuts = np.append(np.searchsorted(grams.hashes, starts), len(grams.hashes))
                some = np.flatnonzero(np.diff(cuts))
                spans = [slice(cuts[i], cuts[i + 1]) for i in some]
                yield pa.record_batch({
                    "chunk": pa.array([batch["chunk"][row].as_py()] * len(some), pa.int64()), "part": pa.array(some, pa.int64()),
                    "hashes": pa.array([_pack(np.diff(grams.hashes[s], prepend=np.uint64(0))) for s in spans], pa.binary()),
                    "counts": pa.array([_pack(grams.counts[s]) for s in spans], pa.binary())})

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        sizes, grams = chunk["sizes"][0].values.to_numpy(), _grams(chunk, 0)
        parts_in_order = answers.sort_by("part")["totals"].to_pylist()
        totals = np.concatenate([np.zeros((0, 2), np.int64), *(_unpack(x, np.int64, 2) for x in parts_in_order)])
        sums = np.bincount(grams.text, np.log(grams.scores(totals, corpus_pairs)), len(sizes))
        pairs = np.maximum(sizes - 1, 0)
        return pa.table({"doc_id": chunk["doc_ids"][0].values, "pairs": pairs, "score": pa.array(sums / np.maximum(pairs, 1), mask=pairs == 0)})

    asked = chunks.mapInArrow(ask, "chunk bigint, part bigint, hashes binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_totals, "chunk bigint, part bigint, totals binary")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, "doc_id bigint, pairs bigint, score double")
