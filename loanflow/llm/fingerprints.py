"""Winnowed fingerprints of documents, and how far they survive an edit.

Every run of ``GRAM_WORDS`` words gets a hash.  Of each window of ``WINDOW``
such hashes the smallest is selected, the last one of equals, with its position.
Two texts that share a passage of ``GRAM_WORDS + WINDOW - 1`` words therefore
always share a selected hash, and its positions say where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.llm.ordering import in_order, scratch

GRAM_WORDS = 3
WINDOW = 12
POSITION = 1 << 30  # more words than a text can have; a selected value is hash * POSITION + POSITION - 1 - position


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def selected(text: Column) -> Column:
    """The selected hashes of a text with their positions, in order of position; none if it has no words.

    Shorter texts than a run have one hash, of all their words.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    numbers = F.transform(words, lambda w: F.xxhash64(w))

    def grams(h: Column) -> Column:
        last = F.greatest(F.size(h) - GRAM_WORDS, F.lit(0))
        runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftrightunsigned(
            F.xxhash64(*[F.get(h, i + k) for k in range(GRAM_WORDS)]), 31) * POSITION + (POSITION - 1 - F.pmod(i, F.lit(POSITION))))
        return F.when(F.size(h) > 0, runs).otherwise(F.array().cast("array<bigint>"))

    def minima(g: Column) -> Column:
        last = F.greatest(F.size(g) - WINDOW, F.lit(0))
        lowest = F.transform(F.sequence(F.lit(0), last), lambda i: F.array_min(F.slice(g, i + 1, WINDOW)))
        return F.when(F.size(g) > 0, F.array_distinct(lowest)).otherwise(g)

    return _once(_once(numbers, grams), minima)


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two fingerprints' hashes, wherever they stand: 0 to 1; two empty ones are alike."""
    hashes = lambda x: F.transform(x, lambda v: F.shiftright(v, 30))
    union = F.size(F.array_union(hashes(a), hashes(b)))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(hashes(a), hashes(b))) / F.greatest(union, F.lit(1)))


def written(fingerprint: Column) -> Column:
    """Hash and position of every selected run as text."""
    return F.array_join(F.transform(fingerprint, lambda v: F.concat(
        F.hex(F.shiftright(v, 30)), F.lit("@"), (POSITION - 1 - F.pmod(v, F.lit(POSITION))).cast("string"))), " ")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of edited copies of them.

    In the edited text the last third of the characters, rounded down, gives way
    to the first as many of the next document in descending order of doc_id; the
    first document follows the last.  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``.  Null texts are
    empty.  Of rows with the same doc_id one is used; rows without doc_id have
    no place in the order and are left out.  Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    folder = scratch(docs, "fingerprints")
    sizes = docs.select("doc_id", F.char_length("text").cast("bigint").alias("n_chars"))
    places = in_order(sizes, ["doc_id"], {"place": F.lit(1)}, f"{folder}/order").select("doc_id", "n_chars", "place")
    count = places.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if count.ids < count.rows:
        docs = docs.dropDuplicates(["doc_id"])
        places = in_order(docs.select("doc_id", F.char_length("text").cast("bigint").alias("n_chars")), ["doc_id"],
                          {"place": F.lit(1)}, f"{folder}/order_of_ids").select("doc_id", "n_chars", "place")
    # The next document in descending order has the place before; it lends its start to ``taker``.
    lender = F.pmod(F.col("place") - 1, F.lit(max(1, count.ids)))
    takers = places.select(lender.alias("place"), F.col("doc_id").alias("taker"), F.floor(F.col("n_chars") / 3).cast("int").alias("wanted"))
    takers = places.join(takers, "place").select("doc_id", "n_chars", "taker", "wanted")
    texts = docs.withColumn("marks", selected(F.col("text"))).join(takers, "doc_id")
    lent = texts.select(F.col("taker").alias("doc_id"), F.substring("text", F.lit(1), F.col("wanted")).alias("start"),
                        F.col("marks").alias("next_marks"))
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - F.floor(F.col("n_chars") / 3)).cast("int"))
    edited = texts.join(lent, "doc_id").select("doc_id", "n_chars", "marks", "next_marks", F.concat(kept, "start").alias("edited"))
    edited = edited.select("doc_id", "n_chars", "marks", "next_marks", F.sha2("edited", 256).alias("edited_sha256"),
                           F.explode(F.array(selected(F.col("edited")))).alias("edited_marks"))
    return edited.select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("marks")).alias("fingerprint"),
        written(F.col("edited_marks")).alias("edited_fingerprint"), likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))
