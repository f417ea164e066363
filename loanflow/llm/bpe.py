"""Byte-pair encoding of texts and its inverse, as relational steps inside each task.

A split pattern cuts a text into pieces that are encoded on their own.  A task
encodes each distinct piece once, in DuckDB: one row per token and position,
at first a token per byte.  A recursive query joins neighbouring tokens with the
merge table and contracts each piece's leftmost pair of lowest rank, until no
pair of any piece can merge.  Long pieces contract all places of that pair in a
round, as far as that can't change what merges next.  Decoding takes the ids
alone: it joins them with their bytes and puts these together in order of position.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.arrow import list_column

# How the texts behind the rank files were cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_AT_ONCE = 50_000
KNOWN_PIECES = 600_000  # encoded pieces that a Python process remembers
CHUNK_CHARS = 2_000_000
LONG_PIECE = 200  # bytes; from here on a round for each merge costs more than searching all places

# A token row knows its right neighbour.  Each round finds every piece's lowest rank and leftmost place among the
# pairs that can merge; that token takes in its neighbour and the token before it learns of the change.
ENCODE = """
WITH RECURSIVE step AS (
    SELECT 0 AS round, piece, place, token, next_place, next_token FROM bytes
    UNION ALL
    SELECT s.round + 1, s.piece, s.place,
           CASE WHEN s.place = p.place THEN p.merged ELSE s.token END,
           CASE WHEN s.place = p.place THEN p.after_place ELSE s.next_place END,
           CASE WHEN s.place = p.place THEN p.after_token WHEN s.next_place = p.place THEN p.merged ELSE s.next_token END
    FROM step s JOIN (
        SELECT b.piece, b.pair % 4294967296 AS place, (b.pair // 4294967296)::INT AS merged, n.place AS gone,
               n.next_place AS after_place, n.next_token AS after_token
        FROM (
            SELECT piece, min(merged * 4294967296 + place) AS pair, arg_min(next_place, merged * 4294967296 + place) AS gone
            FROM step JOIN merges ON first = token AND second = next_token GROUP BY piece
        ) b JOIN step n ON n.place = b.gone
    ) p ON p.piece = s.piece AND s.place <> p.gone
)
SELECT piece, list(token ORDER BY place) AS ids
FROM step JOIN (SELECT piece, max(round) AS round FROM step GROUP BY piece) USING (piece, round)
GROUP BY piece
"""

# Encodes one long piece, cut where two bytes meet that no token holds side by side, so no merge can join the parts.
# Keeps one row per byte: its token, or null once the token before took it in.  Of overlapping places of the lowest pair
# every second one merges.  A merge after which a still lower pair stands there is the last of its round.
ENCODE_LONG = """
WITH RECURSIVE step USING KEY (place) AS (
    SELECT place, piece, token FROM bytes
    UNION ALL
    SELECT place, piece, CASE WHEN merges THEN lowest WHEN lag(merges) OVER line THEN NULL ELSE token END
    FROM (
        SELECT c.*, taken AND place <= coalesce(min(place) FILTER (
                   least(l.merged, r.merged, d.merged) < lowest) OVER (PARTITION BY piece), place) AS merges
        FROM (
            SELECT *, pair IS NOT DISTINCT FROM lowest AND (number - coalesce(max(number) FILTER (
                       pair IS DISTINCT FROM lowest) OVER line, 0)) % 2 = 1 AS taken
            FROM (
                SELECT b.*, m.merged AS pair, min(m.merged) OVER (PARTITION BY piece) AS lowest
                FROM (
                    SELECT *, lag(token) OVER line AS before, lead(token) OVER line AS following, lead(token, 2) OVER line AS after,
                           row_number() OVER line AS number
                    FROM step WHERE token IS NOT NULL WINDOW line AS (PARTITION BY piece ORDER BY place)
                ) b LEFT JOIN merges m ON m.first = token AND m.second = following
            )
            WHERE lowest IS NOT NULL WINDOW line AS (PARTITION BY piece ORDER BY place)
        ) c
        LEFT JOIN merges l ON taken AND l.first = before AND l.second = lowest
        LEFT JOIN merges r ON taken AND r.first = lowest AND r.second = after
        LEFT JOIN merges d ON taken AND d.first = lowest AND d.second = lowest
    )
    WINDOW line AS (PARTITION BY piece ORDER BY place)
)
SELECT list(token ORDER BY place) AS ids FROM step WHERE token IS NOT NULL
"""

DECODE = """
SELECT text, array_to_string(list(bytes ORDER BY place), '') FROM ids JOIN vocabulary USING (token) GROUP BY text
"""


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the content of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every way to put a token together from two others: ``first, second, merged``; ids are ranks."""
    rows = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    return pa.table(dict(zip(("first", "second", "merged"), np.array(rows, np.int64).reshape(-1, 3).T.copy())))


class Encoder:
    """Encodes distinct pieces, remembering some of them, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table):
        self.ranks, self.known = ranks, {}
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        # Bytes stand in the database as the characters of the same numbers.
        vocabulary = pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": [t.decode("latin-1") for t in ranks]})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")
        self.neighbours = np.zeros((256, 256), bool)  # pairs of bytes that stand side by side in a token
        for token in ranks:
            codes = np.frombuffer(token, np.uint8)
            self.neighbours[codes[:-1], codes[1:]] = True
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def learn(self, pieces: list[str]) -> None:
        """Add ``ids, ids as text`` of new pieces to ``known``."""
        texts = [p.encode() for p in pieces]
        for i, t in enumerate(texts):
            if t in self.ranks:  # a piece that is a token isn't put together from its parts
                self.remember(pieces[i], [self.ranks[t]])
        left = [i for i, t in enumerate(texts) if t not in self.ranks]
        short = [i for i in left if len(texts[i]) < LONG_PIECE]
        for i in set(left).difference(short):
            self.remember(pieces[i], self.encode_long(texts[i]))
        for a in range(0, len(short), PIECES_AT_ONCE):
            part = short[a : a + PIECES_AT_ONCE]
            sizes = [len(texts[i]) for i in part]
            tokens = self.byte_ids[np.frombuffer(b"".join(texts[i] for i in part), np.uint8)]
            places = np.arange(len(tokens), dtype=np.int64)
            last = np.isin(places, np.cumsum(sizes) - 1)
            self.db.register("bytes", pa.table({
                "piece": np.repeat(np.array(part, np.int32), sizes), "place": places, "token": tokens,
                "next_place": pa.array(places + 1, mask=last), "next_token": pa.array(np.roll(tokens, -1), mask=last)}))
            for i, ids in self.db.execute(ENCODE).fetchall():
                self.remember(pieces[i], ids)
            self.db.unregister("bytes")

    def remember(self, piece: str, ids: list[int]) -> None:
        self.known[piece] = (ids, ",".join(map(str, ids)))

    def encode_long(self, text: bytes) -> list[int]:
        """The ids of one piece of any length."""
        codes = np.frombuffer(text, np.uint8)
        parts = np.cumsum(np.concatenate([[False], ~self.neighbours[codes[:-1], codes[1:]]]))
        self.db.register("bytes", pa.table({"piece": parts, "place": np.arange(len(codes)), "token": self.byte_ids[codes]}))
        [(ids,)] = self.db.execute(ENCODE_LONG).fetchall()
        self.db.unregister("bytes")
        return ids

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str]]:
        """The ids of every text, and the same as decimals joined by commas."""
        cut = regex.compile(SPLIT_PATTERN)
        a = 0
        while a < len(texts):
            b, chars = a, 0
            while b < len(texts) and (b == a or chars + len(texts[b]) <= CHUNK_CHARS):
                chars += len(texts[b])
                b += 1
            pieces = [cut.findall(t) for t in texts[a:b]]
            if len(self.known) > KNOWN_PIECES:
                self.known.clear()
            self.learn(list(set(chain.from_iterable(pieces)).difference(self.known)))
            for own in pieces:
                found = [self.known[p] for p in own]
                yield np.fromiter(chain.from_iterable(ids for ids, _ in found), np.int32), ",".join(text for _, text in found)
            a = b

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        """The bytes that the ids of every text stand for."""
        sizes = [len(ids) for ids in texts]
        tokens = np.concatenate([np.zeros(0, np.int32), *texts])
        self.db.register("ids", pa.table({
            "text": np.repeat(np.arange(len(texts)), sizes), "place": np.arange(len(tokens)), "token": tokens}))
        found = dict(self.db.execute(DECODE).fetchall())
        self.db.unregister("ids")
        return [found.get(i, "").encode("latin-1") for i in range(len(texts))]


@lru_cache(maxsize=1)
def known_pieces(content: bytes) -> Encoder:
    """The encoder of this Python process for a rank file; its later tasks use what it remembers."""
    ranks = parse_ranks(content)
    return Encoder(ranks, merge_table(ranks))


def encode_documents(docs: DataFrame, ranks_path: str, with_ids: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row's whole ``text``, and ``ids`` if asked for.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256`` of
    the bytes that the ids decode to, both in lower-case hexadecimal.  A null text
    is an empty one, without tokens.  Repeated rows give repeated results; other
    columns are ignored.  The rank file is read where the session runs and sent
    to the tasks.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = known_pieces(shared.value)
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                part = batch.slice(a, 1000)
                ids, texts = zip(*encoder.encode(part["text"].fill_null("").to_pylist()))
                columns = {"doc_id": part["doc_id"], "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                           "ids_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in texts]),
                           "decoded_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in encoder.decode(ids)])}
                yield pa.record_batch(columns | ({"ids": list_column(ids, pa.int32())} if with_ids else {}))

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def default_ranks() -> str:
    """The many-language rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
