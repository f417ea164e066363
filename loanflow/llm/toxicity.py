"""Toxicity scores from gradient-boosted trees over a few dense features.

The features of a text are its rates of insults, of insults near a second-person
word and of insults spelt with digits or signs, its share of capitals, and its
punctuation.  Insults are those of a fixed list and, counted apart, words that
are much more frequent in toxic than in other labelled documents, whatever their
language.  One half of the labelled documents gives these words, a third fits the
trees, and isotonic regression on the rest turns their output into a probability.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow import session
from loanflow.llm.toxic_features import FEATURES, feature_rows, word_rows

TRAINING_ROWS = 20_000  # labelled documents used at most, drawn by a hash of doc_id
LEAST_DOCUMENTS = 2  # toxic documents that have a learned word
LEAST_RATIO = 8  # of a learned word's share of the toxic documents to its share of the others


def learned_insults(texts: DataFrame, labelled: DataFrame) -> np.ndarray:
    """Hashes of the words that mark toxic documents; ``labelled`` has few distinct ``doc_id, label`` of ``texts``."""
    total = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    share = lambda n, label: (n + 0.5) / (total.get(label, 0) + 1)
    words = texts.join(F.broadcast(labelled), "doc_id").select("doc_id", "label", "text").mapInArrow(
        word_rows, "doc_id bigint, label double, word bigint").distinct()
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    marks = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (share(F.col("toxic"), 1.0) >= LEAST_RATIO * share(F.col("other"), 0.0)))
    # These are words of the few labelled documents only.
    return np.array(sorted(r.word for r in marks.select("word").collect()), np.int64).view(np.uint64)


def held_out() -> F.Column:
    """Whether a document is kept from all learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values don't count).
    Documents whose ``held_out`` is true teach nothing.  ``score`` is the
    probability of label 1 and ``predicted`` is 1 from 0.5 on.  Null and empty texts
    are scored as texts without words.  If the usable labels are all alike or
    missing, every score is their mean, or 0.  Repeated rows get equal scores.
    """
    spark = docs.sparkSession
    session.ensure_checkpoint_dir(spark)
    session.limit_arrow_batches(spark)
    folder = session.run_dir(spark, "toxicity")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = F.xxhash64("doc_id")
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    part = F.pmod(order, F.lit(6))  # 0 to 2 give words, 3 and 4 fit the trees, 5 calibrates

    def labelled(rows: DataFrame) -> DataFrame:
        return rows.where(~held_out()).join(known, "doc_id").orderBy(order, "doc_id").limit(training_rows)

    labelled(texts.select("doc_id")).where(part < 3).distinct().write.parquet(f"{folder}/word_sample")
    learned = learned_insults(texts, spark.read.parquet(f"{folder}/word_sample"))
    texts.mapInArrow(partial(feature_rows, learned=learned), "doc_id bigint, " + ", ".join(f"{name} double" for name in FEATURES)).write.parquet(
        f"{folder}/features")
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spark.read.parquet(f"{folder}/features"))

    labelled(features.select("doc_id", "features")).where(part >= 3).write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")
    of_trees = part < 5
    groups = {(r.trees, r.label) for r in sample.select(of_trees.alias("trees"), "label").distinct().collect()}
    if len(groups) < 4:
        mean = sample.agg(F.mean("label")).first()[0] or 0.0
        scored = features.withColumn("score", F.lit(mean))
    else:
        trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=1).fit(sample.where(of_trees))
        raw = lambda rows: trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
        steps = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(raw(sample.where(~of_trees)).select("raw", "label"))
        scored = steps.transform(raw(features).select("doc_id", "raw"))
    score = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't predicted toxic, with all columns; rows without doc_id stay."""
    toxic = score_documents(docs, labels).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)
