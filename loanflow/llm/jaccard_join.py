"""Near-duplicate documents: an exact similarity join in the metric space of shingle sets.

The Jaccard distance (one minus intersection over union) is a metric, so pivots
can divide the documents into regions that are joined on their own:

1. Each document offers the rarest part of its shingle set.  Two sets that are
   similar enough always share several of those shingles, and a document that
   shares too few with the rest of the corpus is left out for good.
2. The documents that hold one such shingle choose a common pivot document.  A
   document belongs to the region of every pivot chosen this way, so each linked
   pair meets in at least one region.
3. A region is joined exactly: all members are measured against a pivot; those
   within the limit are linked to it and so to each other.  By the triangle
   inequality only members in a window of distances around the rest can still
   have other links.  They and the rest form a smaller region, joined the same way.

Regions with many members take the steps of 3 as Spark joins, in which no task
holds a whole region; the others are joined inside a task.  The links of all
regions then go through connected components.

How rare a shingle is comes from counts of all documents' shingles in a fixed
number of bins.  They only choose an order, so the result doesn't depend on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow import session
from loanflow.llm.arrow import list_column, runs
from loanflow.llm.shingles import mix, shingle_sets
from loanflow.operators.graph import component_stars

SIMILAR_PERCENT = 80
REGION_SHINGLES = 1_000_000  # a region with more shingles is split before a task joins it
BIN_BITS = 22
BLOCK_BITS = 16  # bins sent in one row
SLACK = 1e-9  # for rounding, when distances are compared


def _bins(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def _count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BIN_BITS, np.int32)
    for batch in batches:
        for shingles in shingle_sets(batch["text"]):
            bins = _bins(shingles)  # in order, as the shingles are
            first = np.flatnonzero(np.diff(bins, prepend=-1))
            counts[bins[first]] += np.diff(first, append=len(bins)).astype(np.int32)
    blocks = np.minimum(counts, 255).astype(np.uint8).reshape(-1, 1 << BLOCK_BITS)
    yield pa.record_batch({"block": pa.array(range(len(blocks)), pa.int32()),
                           "counts": pa.array([x.tobytes() for x in blocks], pa.binary())})


def _classify_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
            total[block] = total.get(block, 0) + np.frombuffer(counts.as_buffer(), np.uint8).astype(np.int64)
    for block, counts in total.items():
        usual = np.median(counts)  # much the same in every block, as hashes spread evenly
        classes = np.where(counts > usual + 6 * np.sqrt(usual + 1), np.minimum(255, 4 * np.log2(counts + 1)), 0).astype(np.uint8)
        yield pa.record_batch({"block": pa.array([block], pa.int32()), "classes": pa.array([classes.tobytes()], pa.binary())})


def common_bins(docs: DataFrame) -> np.ndarray:
    """For each bin of shingle hashes 0, or a class from 1 to 255 that grows with its count if that stands out.

    Tasks add up and classify the counts; one byte for each bin reaches the driver.
    """
    blocks = docs.select("text").mapInArrow(_count_bins, "block int, counts binary").repartition("block")
    classes = np.zeros((1 << (BIN_BITS - BLOCK_BITS), 1 << BLOCK_BITS), np.uint8)
    for block, found in blocks.mapInArrow(_classify_blocks, "block int, classes binary").collect():
        classes[block] = np.frombuffer(found, np.uint8)
    return classes.ravel()


def _set_id(shingles: np.ndarray) -> int:
    return int((mix(shingles + np.uint64(len(shingles))).sum() if len(shingles) else np.uint64(0)).astype(np.int64))


def _name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        named = [(_set_id(s), len(s)) for s in shingle_sets(batch["text"])]
        yield pa.record_batch({"doc_id": batch["doc_id"], "set_id": pa.array([x for x, _ in named], pa.int64()),
                               "n_shingles": pa.array([n for _, n in named], pa.int64())})


def _rare_shingles(classes):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies in this partition offer their shingles once
        for batch in batches:
            names, rare = [], []
            for s in shingle_sets(batch["text"]):
                name, n = _set_id(s), len(s)
                if n and name not in seen:
                    seen.add(name)
                    rank = classes.value[_bins(s)]
                    s = s[np.argsort(rank, kind="stable")] if rank.any() else s
                    rare.append(s[: n // 5 + n // 10 + 1])
                    names.append(name)
            if names:
                yield pa.record_batch({"set_id": pa.array(np.repeat(names, [len(x) for x in rare]), pa.int64()),
                                       "shingle": pa.array(np.concatenate(rare).view(np.int64))})

    return read


def _marked_places(members: DataFrame) -> np.ndarray:
    """A bit for each remainder of a doc_id, set if a member has it; 64 in a number."""
    place = F.pmod("doc_id", F.lit(1 << BIN_BITS))
    rows = members.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(63).cast("int"))).alias("bits")).toArrow()
    words = np.zeros(1 << (BIN_BITS - 6), np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return words


def _set_reader(wanted):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["doc_id"].fill_null(-1).to_numpy(zero_copy_only=False) % (1 << BIN_BITS)
            batch = batch.filter(pa.array((wanted.value[places >> 6] >> (places & 63)) & 1 == 1))
            if batch.num_rows:
                yield pa.record_batch({"doc_id": batch["doc_id"],
                                       "shingles": list_column(list(shingle_sets(batch["text"])), pa.int64())})

    return read


def region_links(docs: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The groups of one region, as pairs of a document and others of its group.

    ``shingles`` holds the members' sets one after the other.  Two members are
    joined by the pairs returned exactly if a path of links inside the region
    joins them; there are fewer pairs than members.
    """
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = np.add.reduceat(counts[codes] > 1, np.cumsum(sizes) - sizes, dtype=np.int64)
    keep = 100 * shared >= SIMILAR_PERCENT * sizes
    group = docs.copy()  # smallest document known to be in the same group
    while keep.sum() > 1:
        codes, group, sizes = codes[np.repeat(keep, sizes)], group[keep], sizes[keep]
        if (group == group[0]).all():
            return
        pivot = np.zeros(len(counts), bool)
        pivot[codes[: sizes[0]]] = True
        common = np.add.reduceat(pivot[codes], np.cumsum(sizes) - sizes, dtype=np.int64)
        union = sizes + sizes[0] - common
        near = 100 * common >= SIMILAR_PERCENT * union
        met = np.unique(group[near])
        if len(met) > 1:
            yield int(met[0]), met[1:]
            group[np.isin(group, met)] = met[0]
        if near.all():
            return
        distance = 1 - common / union
        keep = distance >= distance[~near].min() - (1 - SIMILAR_PERCENT / 100) - SLACK
        keep[0] = False


def _join_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for region in runs(batches, "region"):
        region = region.combine_chunks()
        sets = region["shingles"].combine_chunks()
        found = list(region_links(region["doc_id"].to_numpy(), sets.value_lengths().to_numpy().astype(np.int64),
                                  sets.flatten().to_numpy()))
        if found:
            yield pa.record_batch({"src": pa.array(np.concatenate([x for _, x in found]), pa.int64()),
                                   "dst": pa.array(np.repeat([p for p, _ in found], [len(x) for _, x in found]), pa.int64())})


def _candidates(rare: DataFrame, named: DataFrame) -> DataFrame:
    """``region, doc_id, n_shingles``: one document per distinct set, in every region where it may have links.

    A set of n shingles lacks at most n / 5 of those of a similar set, so of its
    n / 5 + n / 10 + 1 rarest it shares at least 8 % of n, rounded down, and one more.
    """
    holders = Window.partitionBy("shingle")
    shared = rare.select("set_id", F.min("set_id").over(holders).alias("pivot"), F.max("set_id").over(holders).alias("other"))
    shared = shared.where("pivot < other").groupBy("set_id").agg(
        F.count(F.lit(1)).alias("shared"), F.collect_set("pivot").alias("pivots"))
    first = named.where("n_shingles > 0 and doc_id is not null").groupBy("set_id", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"))
    return shared.join(first, "set_id").where("shared > floor(n_shingles * 2 / 25)").select(
        F.explode("pivots").alias("region"), "doc_id", "n_shingles")


def _split_large(members: DataFrame, sets: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Measure large regions against pivots until every region fits a task; also the links found on the way."""
    links = []
    while True:
        sizes = members.groupBy("region").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("total"))
        large = sizes.where((F.col("docs") > 1) & (F.col("total") > REGION_SHINGLES)).select("region")
        if large.isEmpty():
            return members.join(sizes.where("docs > 1").select("region"), "region"), links
        inside = members.join(large, "region")
        pivots = inside.groupBy("region").agg(F.min_by("doc_id", F.struct(F.xxhash64("doc_id"), "doc_id")).alias("pivot"))
        of_pivot = pivots.join(sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("pivot_shingles")), "pivot")
        common = F.size(F.array_intersect("shingles", "pivot_shingles"))
        union = F.col("n_shingles") + F.size("pivot_shingles") - common
        measured = inside.join(sets, "doc_id").join(of_pivot, "region").select(
            "region", "doc_id", "n_shingles", "pivot", (1 - common / union).alias("distance"),
            (100 * common >= SIMILAR_PERCENT * union).alias("near")).checkpoint()
        links.append(measured.where("near and doc_id <> pivot").select(F.col("doc_id").alias("src"), F.col("pivot").alias("dst")))
        edge = measured.where("not near").groupBy("region").agg(F.min("distance").alias("edge"))
        open_still = measured.join(edge, "region").where(
            F.col("distance") >= F.col("edge") - (1 - SIMILAR_PERCENT / 100) - SLACK).select("region", "doc_id", "n_shingles")
        members = members.join(large, "region", "left_anti").unionByName(open_still).checkpoint()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id`` bigint, ``text`` string).

    Documents are linked when their shingle sets (``loanflow.llm.shingles``)
    have a Jaccard similarity of at least 0.8; ``component_id`` is the smallest
    doc_id reachable over links, the document itself included.  Texts that are
    null, empty or only white space have no shingles and no links.  Repeated
    rows are copies of each other.  A row without doc_id gets the component of
    an equal set that has one, else null.  Other columns are ignored.
    """
    spark = docs.sparkSession
    session.ensure_checkpoint_dir(spark)
    session.limit_arrow_batches(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    folder = session.run_dir(spark, "near_duplicates")
    classes = spark.sparkContext.broadcast(common_bins(docs))
    docs.mapInArrow(_name_sets, "doc_id bigint, set_id bigint, n_shingles bigint").write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")

    rare = docs.select("text").mapInArrow(_rare_shingles(classes), "set_id bigint, shingle bigint")
    members = _candidates(rare, named).checkpoint()
    wanted = spark.sparkContext.broadcast(_marked_places(members))
    docs.mapInArrow(_set_reader(wanted), "doc_id bigint, shingles array<bigint>").write.parquet(
        f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    members, links = _split_large(members, sets)
    inside = members.join(sets, "doc_id").select("region", "doc_id", "shingles").repartition("region")
    found = inside.sortWithinPartitions("region").mapInArrow(_join_regions, "src bigint, dst bigint")
    for more in links:
        found = found.unionByName(more)
    stars = component_stars(found)
    first = named.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    groups = first.join(stars, "node", "left").select("set_id", F.coalesce("label", "node").alias("component_id"))
    return named.withColumn("set_id", F.when(F.col("n_shingles") > 0, F.col("set_id"))).join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their near-duplicate group, with all columns.

    Documents without words stay.  Of rows repeated with the same doc_id one stays.
    """
    kept = near_duplicates(docs).where("n_shingles = 0 or doc_id = component_id or doc_id is null").select("doc_id").distinct()
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(kept, "doc_id", "left_semi").select(*docs.columns)
    return named.unionByName(docs.where("doc_id is null"))
