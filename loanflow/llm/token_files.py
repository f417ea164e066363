"""Token ids in compressed files, and back.

Every text is encoded once, into a table of plain ids.  They are then written with
a canonical Huffman code made from their counts in all documents; no code is longer
than ``MAX_BITS``.  The files hold blocks of whole documents in order of doc_id.  A
block can be read on its own: it lists its documents and the bit at which every
``STRIDE``-th id begins, so that a reader decodes all stretches between them side by
side, with one table lookup for each id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanflow import session
from loanflow.llm.arrow import list_column

END_ID = 1  # closes every document
MAX_BITS = 20
STRIDE = 512
BLOCK_IDS = 1_000_000
CODES_AT_ONCE = 1 << 15  # packed in arrays that fit a processor's cache
KNOWN_WORDS = 500_000  # encoded words that a Python process remembers
TEXT_AT_ONCE = 8 << 20  # bytes of text whose words are looked up together
WORDS_AT_ONCE = 1000
SIGN = "~"
# A word of Latin letters and digits, and the punctuation behind it.  Tokens never span both.
LATIN = r"^(?P<word>[0-9A-Za-zÀ-ÖØ-öø-ɏ]+)(?P<behind>[!-/:-@\[-`{-~]*)$"


class Words:
    """Encodes texts word by word, remembering some words.

    The tokenizer must drop white space, ignore case and part words from punctuation.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encode, self.known = partial(Tokenizer.from_str(definition).encode_batch_fast, add_special_tokens=False), {}
        (self.sign,) = self.encode([SIGN])[0].ids

    def learn(self, words) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))  # frequent words are met early
        new = set(words).difference(self.known)
        # One call takes many words, with a sign between them that is a token of its own there; words with that sign go apart.
        plain = [w for w in new if SIGN not in w]
        for a in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[a : a + WORDS_AT_ONCE]
            ids = np.array(self.encode([f" {SIGN} ".join([*part, ""])])[0].ids, np.uint32)
            data, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self.sign)).tolist()
            for word, begin, end in zip(part, [0, *(e + 4 for e in ends[:-1])], ends, strict=True):
                self.known[word] = data[begin:end]
        apart = list(new.difference(plain))
        for word, found in zip(apart, self.encode(apart)):
            self.known[word] = np.array(found.ids, np.uint32).tobytes()

    def encode_texts(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text and ``END_ID``, as 32-bit numbers.  Equal words of all texts are looked up once."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        latin, behind = pc.extract_regex(words.dictionary, LATIN).flatten()
        pieces = pa.concat_arrays([pc.coalesce(pc.ascii_lower(latin), words.dictionary), pc.coalesce(behind, "")]).dictionary_encode()
        names = pieces.dictionary.to_pylist()
        self.learn(names)
        ids = pa.array([self.known[n] for n in names], pa.large_binary()).take(pieces.indices)
        ids = pc.binary_join_element_wise(ids[: len(words.dictionary)], ids[len(words.dictionary) :], pa.scalar(b"", pa.large_binary()))
        ids = pa.concat_arrays([ids, pa.array([np.uint32(END_ID).tobytes()], pa.large_binary())])
        ends = split.offsets.to_numpy()[1:]
        found = ids.take(pa.array(np.insert(words.indices.to_numpy(), ends, len(ids) - 1)))
        _, places, data = found.buffers()
        cuts = np.frombuffer(places, np.int64)[[0, *(ends + np.arange(1, len(ends) + 1))]].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def known_words(definition: str) -> Words:
    """The words that this Python process has encoded; its later tasks use them too."""
    return Words(definition)


def split(text: str) -> list[str]:
    """Words of one text for ``Words.learn``."""
    return text.replace("\n", " ").split(" ")


ENCODED = "part int, block int, doc_ids array<bigint>, sizes array<bigint>, ids binary, counts binary"


def encode_blocks(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Blocks of whole documents, in order of doc_id, with their ids as 32-bit numbers and each id's count as 64-bit ones."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, names, parts, held, block = known_words(definition.value), [], [], 0, 0
        part = TaskContext.get().partitionId()

        def close():
            ids = b"".join(parts)
            counts = np.bincount(np.frombuffer(ids, np.uint32)).astype(np.int64).tobytes()
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()), "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "sizes": list_column([np.array([len(p) // 4 for p in parts])], pa.int64()), "ids": pa.array([ids], pa.binary()),
                "counts": pa.array([counts], pa.binary())})

        for batch in batches:
            step = max(1, batch.num_rows * TEXT_AT_ONCE // max(1, batch["text"].nbytes))
            for a in range(0, batch.num_rows, step):
                found = words.encode_texts(batch["text"].slice(a, step).fill_null(""))
                for name, ids in zip(batch["doc_id"].slice(a, step).to_pylist(), found):
                    names.append(name)
                    parts.append(ids)
                    held += len(parts[-1]) // 4
                    if held >= BLOCK_IDS:
                        yield close()
                        names, parts, held, block = [], [], 0, block + 1
        if names:
            yield close()

    return docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, ENCODED)


def count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in all blocks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for data in batch["counts"]:
                few, many = sorted([totals, np.frombuffer(data.as_buffer(), np.int64)], key=len)
                totals = many.copy()
                totals[: len(few)] += few
        seen = np.flatnonzero(totals)
        yield pa.record_batch({"id": pa.array(seen, pa.int64()), "times": pa.array(totals[seen], pa.int64())})

    rows = encoded.select("counts").mapInArrow(count, "id bigint, times bigint").groupBy("id").agg(F.sum("times").alias("times")).toArrow()
    totals = np.zeros(max([END_ID, *rows["id"].to_pylist()]) + 1, np.int64)  # a row for each id of the vocabulary at most
    totals[rows["id"].to_numpy()] = rows["times"].to_numpy()
    return totals


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Bits for each id in the shortest code of at most ``most`` bits (package-merge); 0 for ids that don't occur."""
    used = np.flatnonzero(counts)
    order = used[np.argsort(counts[used], kind="stable")]
    leaves, lengths = counts[order], np.zeros(len(order), np.int64)
    if len(order) == 1:
        lengths[0] = 1
    else:
        merged, levels = leaves, [np.ones(len(leaves), bool)]
        for _ in range(most - 1):
            both = np.concatenate([leaves, merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)])
            place = np.argsort(both, kind="stable")
            merged = both[place]
            levels.append(place < len(leaves))
        take = 2 * len(leaves) - 2
        for is_leaf in reversed(levels):
            own = int(is_leaf[:take].sum())
            lengths[:own] += 1
            take = 2 * (take - own)
    out = np.zeros(len(counts), np.int64)
    out[order] = lengths
    return out


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each id's code, and for every ``MAX_BITS`` bits the id that they begin with and its length."""
    ids = np.flatnonzero(lengths)
    ids = ids[np.argsort(lengths[ids], kind="stable")]
    spans = 1 << (MAX_BITS - lengths[ids])
    codes = np.zeros(len(lengths), np.int64)
    codes[ids] = (np.cumsum(spans) - spans) >> (MAX_BITS - lengths[ids])
    table = np.zeros(1 << MAX_BITS, np.uint32)
    table[: spans.sum()] = np.repeat(ids, spans)
    return codes, table, lengths[table].astype(np.uint8)


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes one after the other, and the bit at which every ``STRIDE``-th begins."""
    bits = lengths[ids]
    ends = np.cumsum(bits)
    start = ends - bits
    words = np.zeros(int(ends[-1] >> 5) + 3)
    for a in range(0, len(ids), CODES_AT_ONCE):
        at, size = start[a : a + CODES_AT_ONCE], bits[a : a + CODES_AT_ONCE]
        first = int(at[0] >> 5)
        word, shifted = (at >> 5) - first, codes[ids[a : a + CODES_AT_ONCE]].astype(np.uint64) << (64 - (at & 31) - size).astype(np.uint64)
        n = int(word[-1]) + 2
        # Codes fill different bits of a word, so sums put them together; they are exact in doubles.
        words[first : first + n] += np.bincount(word, shifted >> np.uint64(32), n) + np.bincount(word + 1, shifted & np.uint64(0xFFFFFFFF), n)
    return words.astype("<u4").tobytes(), start[::STRIDE]


def unpack(data: bytes, starts: np.ndarray, count: int, table: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ``count`` ids that ``pack`` wrote."""
    words, at = np.frombuffer(data, "<u4").astype(np.uint64), starts.copy()
    pairs = words[:-1] << np.uint64(32) | words[1:]
    out = np.zeros((STRIDE, len(starts)), np.uint32)
    last = len(pairs) - 1
    for i in range(STRIDE):
        window = pairs[np.minimum(at >> 5, last)] << (at & 31).astype(np.uint64) >> np.uint64(64 - MAX_BITS)
        out[i] = table[window]
        at += sizes[window]
    return out.T.ravel()[:count]


BLOCK = "part int, block int, doc_ids array<bigint>, sizes array<bigint>, starts array<bigint>, bits binary"


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> None:
    """Write the ids of all documents (``doc_id``, ``text``) to ``folder``: plain as ``ids``, the code as ``code``, coded as ``blocks``."""
    spark = docs.sparkSession
    encode_blocks(docs, tokenizer_path).write.option("compression", "zstd").parquet(f"{folder}/ids")
    encoded = spark.read.schema(ENCODED).parquet(f"{folder}/ids")
    lengths = code_lengths(count_ids(encoded))
    spark.createDataFrame(pa.table({"id": np.arange(len(lengths)), "bits": lengths})).coalesce(1).write.parquet(f"{folder}/code")
    code = spark.sparkContext.broadcast((canonical_codes(lengths)[0], lengths))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bits, starts = pack(np.frombuffer(batch["ids"][row].as_buffer(), np.uint32), *code.value)
                kept = {name: batch[name].slice(row, 1) for name in ("part", "block", "doc_ids", "sizes")}
                yield pa.record_batch(kept | {"starts": list_column([starts], pa.int64()), "bits": pa.array([bits], pa.binary())})

    encoded.drop("counts").mapInArrow(write, BLOCK).write.parquet(f"{folder}/blocks")


def read_token_files(spark, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files of ``folder``."""
    rows = spark.read.parquet(f"{folder}/code").orderBy("id").toArrow()
    code = spark.sparkContext.broadcast(canonical_codes(rows["bits"].to_numpy())[1:])
    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = batch["sizes"][i].values.to_numpy()
                ends = np.cumsum(sizes)
                ids = unpack(batch["bits"][i].as_py(), batch["starts"][i].values.to_numpy(), int(ends[-1]), *code.value)
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - sizes, ends)]
                n = len(sizes)
                yield pa.record_batch({
                    "part": pa.array([batch["part"][i].as_py()] * n, pa.int32()), "block": pa.array([batch["block"][i].as_py()] * n, pa.int32()),
                    "doc_id": batch["doc_ids"][i].values, "inside": pa.array(ends - sizes), "n_tokens": pa.array(sizes), "ids_crc32": pa.array(sums, pa.int64())})

    docs = blocks.mapInArrow(read, "part int, block int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint")
    earlier = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    total = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x)
    before = blocks.select("part", "block", total.alias("ids")).select("part", "block", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return docs.join(before, ["part", "block"]).select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write all documents to token files in a new shared folder and read them back.

    A null text is empty and has the closing id only.  Rows without doc_id come
    first; repeated rows are all stored, side by side.  Other columns are ignored.
    """
    folder = session.run_dir(docs.sparkSession, "token_files")
    write_token_files(docs, tokenizer_path, folder)
    return read_token_files(docs.sparkSession, folder)
