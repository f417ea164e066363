"""Deletion of line runs that repeat an earlier passage of the corpus.

A window starts at every line and takes lines until it holds ``MIN_RUN_WORDS``
words; another ends at every line and takes lines backwards until it holds as
many.  The line with the smallest hash in the window, the last one of equals,
is its fingerprint.  Two passages that share a run of at least that many words
share all windows inside the run, and so their fingerprints: nothing of that
length is missed.  Windows whose fingerprint occurs nowhere else are dropped;
the rest are joined with the first place of the same lines.  Every line of a
repeated run lies in a window that starts at it or in the one that ends with the
run, so matches extend in both directions to the whole run, short last lines
included.  The run's first occurrence, by doc_id and line, stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MIN_RUN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def repeated_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``doc_key, doc_id, first_line, last_line`` (from 0) of windows that repeat an earlier one.

    ``docs`` has ``doc_key`` (equal for repeated rows only), ``doc_id`` and ``text``.
    """
    line = lambda x: F.struct(F.xxhash64(F.trim(x)).alias("hash"), F.regexp_count(x, F.lit(WORD)).cast("bigint").alias("words"))
    lines = docs.select("doc_key", "doc_id", F.posexplode(F.transform(F.split("text", "\n"), line)).alias("line", "of"))
    lines = lines.select("doc_key", "doc_id", "line", "of.*").where("words > 0").distinct()
    upto = Window.partitionBy("doc_key").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("end", F.sum("words").over(upto)).withColumn("start", F.col("end") - F.col("words"))

    def window(over: WindowSpec) -> Column:
        return F.struct(
            F.min("line").over(over).alias("line"), F.max("line").over(over).alias("last_line"), F.sum("words").over(over).alias("total"),
            F.min(F.struct("hash", (-F.col("line")).alias("back"))).over(over).alias("least"),
            F.xxhash64(F.collect_list("hash").over(over)).alias("content"))

    ahead = Window.partitionBy("doc_key").orderBy("start").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("doc_key").orderBy("end").rangeBetween(1 - min_words, 0)
    both = lines.select("doc_key", "doc_id", "words", window(ahead).alias("ahead"), window(behind).alias("behind"))
    # A window that falls short without its last line is also the one that starts at its first line.
    windows = both.select("doc_key", "doc_id", F.explode(F.array_compact(F.array(
        F.when(F.col("ahead.total") >= min_words, F.col("ahead")),
        F.when(F.col("behind.total") - F.col("words") >= min_words, F.col("behind"))))).alias("of")).select(
        "doc_key", "of.*", F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key", "of.line").alias("place"))
    marks = windows.select(F.col("least.hash").alias("mark"), "content", "doc_key", "line", "last_line", "place",
                           F.struct("doc_key", "least.back").alias("at"))
    known = marks.groupBy("mark").agg(F.min("at").alias("one"), F.max("at").alias("two")).where("one < two").select("mark")
    found = marks.join(known, "mark").select("content", "doc_key", "line", "last_line", "place")
    first = found.groupBy("content").agg(F.min("place").alias("first"))
    return found.join(first, "content").where("place > first").select(
        "doc_key", F.col("place.doc_id").alias("doc_id"), F.col("line").alias("first_line"), "last_line")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` with later repeated runs cut from ``text``; adds ``removed_lines`` int.

    Lines match when equal but for spaces around them.  Blank lines inside a
    deleted run go with it.  Null and empty texts stay as they are; a text that
    is wholly a repeat becomes empty.  Repeated rows are treated alike, and rows
    without doc_id count as the last ones.  A column ``removed_lines`` of the
    input is replaced.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    row = F.struct(*columns)
    keyed = docs.select(row.alias("row"), F.xxhash64("doc_id", "text").alias("doc_key"))
    cut = repeated_runs(keyed.select("doc_key", "row.doc_id", "row.text"), min_words)
    cut = cut.select("doc_key", F.explode(F.sequence("first_line", "last_line")).alias("line")).groupBy("doc_key").agg(
        F.collect_set("line").alias("cut"))
    joined = keyed.join(cut, "doc_key", "left")
    # The array around the split text makes Spark split it once, not once for each line that stays.
    lines = F.array(F.split("row.text", "\n"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(F.split("row.text", "\n")) - 1), "cut")
    text = F.transform(lines, lambda x: F.array_join(F.transform(stay, lambda i: F.get(x, i)), "\n"))[0]
    return joined.select(
        *[(F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(text) if c == "text" else F.col(f"row.`{c}`")).alias(c)
          for c in columns],
        F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut")).alias("removed_lines"))
