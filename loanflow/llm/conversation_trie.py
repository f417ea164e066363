"""Shared beginnings of conversations, as the nodes of a prefix tree.

Every turn is named by a digest, so a conversation is a string of digests and
sorting these strings puts conversations with a common beginning side by side.
The lengths of the beginnings that neighbours share (LCPs) then hold the whole
tree: a conversation starts with the first ``d`` turns of another one exactly if
no LCP between them is below ``d``.  Over the LCPs of a block of sorted
conversations a sparse table gives the minimum of any stretch at once; each
beginning finds the first and the last conversation that has it by two binary
searches of its own in that table.

Blocks are of bounded size.  A beginning that runs over the edge of a block is
found in each block with that block's share of its figures, all of them sums or
minima, and only such beginnings are grouped over blocks.  Equal conversations
are one row of the sort, and their number counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.llm.ordering import in_ranges, scratch

DIGEST_BYTES = 16
BLOCK_TURNS = 1 << 18  # turns of the conversations that one sparse table covers, one conversation at least
PARTS = 32
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def conversation_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` with the turns in order, each as its digest (``key``) and the code points of its text (``size``).

    Turns are ordered by ``turn``, null first; equal ones by role,
    start of the text and digest, so that the order never changes.  Repeated rows are repeated turns.  Null roles and texts are empty.  Rows
    without conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The length in front keeps a role and a text from running into each other.
    key = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"), F.struct("turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"), key.alias("key"), F.char_length(text).alias("size")).alias("t"))
    return rows.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list("t")), lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size"))).alias("turns"))


def with_shared_openings(turns: DataFrame, every: int = 100, longest: int = 5) -> DataFrame:
    """``conversation_turns`` whose first turns are those of another conversation.

    Conversation ``c`` takes the first ``h`` turns of conversation ``c - c % every``
    (fewer or none if it has no more) and goes on with its own turns after its
    first ``h``, where ``h`` is the CRC-32 of its decimal id modulo ``longest + 1``.
    """
    rows = conversation_turns(turns)
    opener = F.col("conv_id") - F.pmod("conv_id", F.lit(every))
    openings = rows.where(F.pmod("conv_id", F.lit(every)) == 0).select(
        F.col("conv_id").alias("opener"), F.slice("turns", 1, longest).alias("opening"))
    h = (F.crc32(F.col("conv_id").cast("string")) % (longest + 1)).cast("int")
    own = F.slice("turns", h + 1, F.greatest(F.size("turns"), F.lit(1)))
    first = F.coalesce(F.slice("opening", F.lit(1), h), F.slice("turns", 1, 0))
    return rows.withColumn("opener", opener).join(openings, "opener", "left").select("conv_id", F.concat(first, own).alias("turns"))


# --- one block of sorted conversations -----------------------------------------------------------------------

def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """Number of turns that two conversations have in common from the start; -1 if there is no such neighbour."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // DIGEST_BYTES
    if a[: n * DIGEST_BYTES] == b[: n * DIGEST_BYTES]:
        return n
    differ = np.frombuffer(a, np.uint8, n * DIGEST_BYTES) != np.frombuffer(b, np.uint8, n * DIGEST_BYTES)
    return int(differ.argmax()) // DIGEST_BYTES


def minimum_table(values: np.ndarray) -> list[np.ndarray]:
    """Level ``k`` holds the minimum of every stretch of ``2^k`` values."""
    table = [values]
    while len(table[-1]) > 1 << (len(table) - 1):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def extents(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share ``depth`` turns with row ``at``, each by its own binary search.

    ``table`` is the minimum table of the LCPs, whose entry ``i`` lies between rows ``i`` and ``i + 1``.
    """
    left, right = at.copy(), at.copy()
    for k in range(len(table) - 1, -1, -1):
        level, step = table[k], 1 << k
        if len(level):
            fits = left >= step
            left -= step * (fits & (level[np.where(fits, left - step, 0)] >= depth))
            fits = right < len(level)
            right += step * (fits & (level[np.where(fits, right, 0)] >= depth))
    return left, right


NODE = ("path binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved long, texts long, ends string, open boolean, parent_open boolean")


def block_nodes(keys: list[bytes], sizes: list[np.ndarray], first_ids: np.ndarray, copies: np.ndarray, ends: list[str],
                before: int, after: int) -> pa.RecordBatch:
    """The beginnings of a block of sorted distinct conversations, with this block's share of their figures.

    ``before`` and ``after`` are the turns shared with the conversations next to
    the block (-1 without one).  A beginning that a neighbour shares is ``open``.
    """
    m = len(keys)
    lengths = np.array([len(k) // DIGEST_BYTES for k in keys], np.int64)
    lcp = np.array([shared_turns(a, b) for a, b in zip(keys[:-1], keys[1:])], np.int64)
    table = minimum_table(lcp)
    shared = np.concatenate([[-1], lcp])
    # Each conversation has as candidates its beginnings from the one that it shares with the row before up to itself.
    low = np.maximum(shared, 0)
    n = lengths - low + 1
    row = np.repeat(np.arange(m), n)
    start = np.cumsum(n) - n
    depth = np.arange(len(row)) - start[row] + low[row]
    left, right = extents(table, row, depth)
    # A beginning is listed by its first row only; the others point to it.  In this order all that begins with it follows it.
    new = left == row
    place = np.cumsum(new) - 1
    node = place[start[left] + depth - low[left]]
    up = np.concatenate([[0], node[:-1]])[new]
    row, depth, left, right = row[new], depth[new], left[new], right[new]
    last = (place[start + n - 1])[right]
    up[depth == 0] = -1

    total = np.concatenate([[0], np.cumsum(copies)])
    n_convs = total[right + 1] - total[left]
    smallest = minimum_table(first_ids)
    span = np.frexp((right - left + 1).astype(float))[1] - 1
    conv_id = np.empty(len(row), np.int64)
    for k in np.unique(span):
        at = span == k
        conv_id[at] = np.minimum(smallest[k][left[at]], smallest[k][right[at] - (1 << k) + 1])

    flat = np.concatenate([np.zeros(1, np.int64), *[np.concatenate([[0], s]) for s in sizes]])[1:]
    size = flat[(np.cumsum(lengths + 1) - lengths - 1)[row] + depth]
    known = (left == 0) & (depth <= before)  # begins before this block and is counted there
    is_open = known | ((right == m - 1) & (depth <= after))
    whole = depth == lengths[row]
    following = np.concatenate([lcp, [after]])
    leaf = whole & (following[row] < lengths[row])

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[last + 1] - sums[np.arange(len(row))]

    children = np.bincount(up[~known & (depth > 0)], minlength=len(row))
    path = lambda i: hashlib.md5(keys[row[i]][: depth[i] * DIGEST_BYTES]).digest() if i >= 0 and is_open[i] else None
    return pa.RecordBatch.from_arrays([
        pa.array([path(i) for i in range(len(row))], pa.binary()), pa.array([path(i) for i in up.tolist()], pa.binary()),
        pa.array(depth), pa.array(conv_id), pa.array(conv_id[up], mask=up < 0), pa.array(n_convs), pa.array(children), pa.array(below(leaf)),
        pa.array(below(n_convs * size)), pa.array(below(np.where(known, 0, size))),
        pa.array([ends[r] if w else None for r, w in zip(row.tolist(), whole.tolist())], pa.string()),
        pa.array(is_open), pa.array((up >= 0) & is_open[up]),
    ], [f.split()[0] for f in NODE.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of the blocks of whole ranges; a range's first and last row hold the conversation next to it, or null."""
    before, rows, turns, current = None, [], 0, None

    def nodes(after: bytes | None) -> pa.RecordBatch:
        keys, sizes, ids, copies, ends = zip(*rows)
        return block_nodes(list(keys), list(sizes), np.array(ids, np.int64), np.array(copies, np.int64), list(ends),
                           shared_turns(before, keys[0]), shared_turns(keys[-1], after))

    for batch in batches:
        for r in batch.to_pylist():
            if r["range"] != current:
                before, rows, turns, current = None, [], 0, r["range"]
            if r["side"] < 0:
                before = r["key"]
                continue
            if rows and (r["side"] > 0 or turns >= block_turns):
                yield nodes(r["key"])
                before, rows, turns = rows[-1][0], [], 0
            if r["side"] == 0:
                rows.append((r["key"], np.array(r["sizes"], np.int64), r["first_id"], r["copies"], r["ends"]))
                turns += len(r["sizes"]) + 1


# --- all conversations ---------------------------------------------------------------------------------------

def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each key over its texts, which come in order."""
    current, digest = None, None
    row = lambda: pa.RecordBatch.from_pydict({"id": pa.array([current], pa.binary()), "ends": [digest.hexdigest()]})
    for batch in batches:
        for key, text in zip(batch["id"].to_pylist(), batch["ids"].to_pylist()):
            if digest is None or key != current:
                if digest is not None:
                    yield row()
                current, digest = key, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
    if digest is not None:
        yield row()


# Conversation ids of one group are joined to texts of at most so many before they meet.
_IDS_TOGETHER = 1 << 14


def _end_digests(conversations: DataFrame) -> DataFrame:
    """``id, ends``: for each distinct conversation the digest of the ids that have exactly its turns, in order."""
    chunks = conversations.groupBy("id", F.floor(F.col("conv_id") / _IDS_TOGETHER).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = chunks.repartition("id").sortWithinPartitions("id", "chunk")
    return ordered.mapInArrow(_digests, "id binary, ends string")


def _with_neighbours(ranges: DataFrame) -> DataFrame:
    """Adds to each range the last conversation before it (``side`` -1) and the first after it (1); null at the ends."""
    edges = ranges.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    order = Window.orderBy("range")
    edges = edges.select("range", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    beside = edges.select("range", F.explode(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("before").alias("key")),
        F.struct(F.lit(1).alias("side"), F.col("after").alias("key")))).alias("b")).select("range", "b.*")
    return ranges.withColumn("side", F.lit(0)).unionByName(beside, allowMissingColumns=True)


def prefix_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations (``conv_id, turns`` as in ``conversation_turns``), the empty one included.

    Columns: ``conv_id``, the smallest that begins so, and ``depth``, the number
    of turns, name a beginning; ``parent_conv_id`` with the depth before names
    the one it extends (null for the empty one); ``n_convs`` conversations begin
    so, ``n_children`` beginnings extend it by a turn, and ``n_leaves`` that
    begin so are extended by none.  ``saved_tokens`` adds up, over all that
    begin so, the code points of the last text for each conversation but one.
    ``ends_sha256`` is the digest of the decimal ids, ascending and joined by
    commas, of the conversations that end there.  Without conversations there
    are no rows.  One conversation has to fit into memory, as digests.
    """
    folder, spark = scratch(conversations, "conversation_trie"), conversations.sparkSession
    key = F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), ""))
    rows = conversations.select("conv_id", key.alias("key"), F.transform("turns", lambda t: t["size"]).alias("sizes")).withColumn("id", F.unhex(F.md5("key")))
    rows.write.parquet(f"{folder}/conversations")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/conversations")
    distinct = rows.groupBy("id", "key").agg(F.min("conv_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("sizes").alias("sizes"))
    distinct = distinct.join(_end_digests(rows.select("id", "conv_id")), "id").drop("id")
    ranges = _with_neighbours(in_ranges(distinct, ["key"], f"{folder}/sorted"))

    nodes = ranges.repartition("range").sortWithinPartitions("range", "side", "key").mapInArrow(lambda it: _blocks(it, block_turns), NODE)
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema(nodes.schema).parquet(f"{folder}/nodes")
    figures = ("n_convs", "n_children", "n_leaves", "saved", "texts")
    joined = nodes.where("open").groupBy("path").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in figures], F.max("ends").alias("ends"))
    # A beginning may be extended by a large share of all others, which meet its copies in several parts.
    copies = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    parents = joined.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"), copies.alias("part"))
    inside = nodes.where(~F.col("open"))
    columns = ("parent", "depth", "conv_id", *figures, "ends")
    beside = inside.where("parent_open").select(*columns).unionByName(joined.select(*columns)).withColumn(
        "part", F.pmod("conv_id", F.lit(PARTS))).join(parents, ["parent", "part"], "left")
    return inside.where(~F.col("parent_open")).unionByName(beside, allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("saved") - F.col("texts")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(NO_MEMBERS)).alias("ends_sha256"))
