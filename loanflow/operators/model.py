"""Predicting whether a live detail's decision is an approval.

Features come from the detail (loan type, product), its requested total and
its queue and custom-field activity, each built with a grouped aggregate and
a join on the detail keys.  A deterministic hash of the keys splits details
into training and held-out parts, so reruns and recomputed partitions give
the same split.  Spark ML fits a logistic regression on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow import config, session
from loanflow.operators.applications import decision_statuses, requested_total
from loanflow.operators.queues import live_details
from loanflow.sources.schemas import K2

APPROVAL = "Approved"
HELDOUT_BUCKETS = 2  # of 10 hash buckets


def latest_decision_labels(app_status: DataFrame, code_list: DataFrame) -> DataFrame:
    """``K2, label``: 1.0 when the detail's latest decision (time, then status id) is an approval."""
    d = decision_statuses(app_status, code_list)
    latest = d.groupBy(*K2).agg(F.max_by(F.col("name"), F.struct(F.col("last_update_ts"), F.col("status_id"))).alias("n"))
    return latest.select(*K2, (F.col("n") == F.lit(APPROVAL)).cast("double").alias("label"))


def detail_features(app_detail: DataFrame, requested_amount: DataFrame, custom_field: DataFrame,
                    queue_history: DataFrame) -> DataFrame:
    """One row per distinct live detail with numeric and categorical features."""
    details = live_details(app_detail).groupBy(*K2).agg(
        F.first("loan_type_id", ignorenulls=True).alias("loan_type_id"),
        F.first("product_id", ignorenulls=True).alias("product_id"),
    )
    amounts = requested_total(requested_amount).where(F.col("save_point_id") == config.LIVE_SAVE_POINT).groupBy(*K2) \
        .agg(F.sum("amount").alias("amount"))
    fields = custom_field.groupBy(*K2).agg(F.count(F.lit(1)).alias("field_rows"))
    visits = queue_history.groupBy(*K2).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("queue_id").alias("queues"),
        F.max((F.col("is_current") == 1).cast("int")).alias("has_current"),
    )
    rows = details.join(amounts, list(K2), "left").join(fields, list(K2), "left").join(visits, list(K2), "left")
    return rows.select(
        *K2,
        F.coalesce(F.col("loan_type_id"), F.lit(-1)).cast("string").alias("loan_type"),
        F.coalesce(F.col("product_id"), F.lit(-1)).cast("string").alias("product"),
        F.log1p(F.coalesce(F.col("amount"), F.lit(0)).cast("double")).alias("log_amount"),
        F.col("amount").isNull().cast("double").alias("no_amount"),
        F.coalesce("field_rows", F.lit(0)).cast("double").alias("field_rows"),
        F.log1p(F.coalesce("visits", F.lit(0)).cast("double")).alias("log_visits"),
        F.coalesce("queues", F.lit(0)).cast("double").alias("queues"),
        F.coalesce("has_current", F.lit(0)).cast("double").alias("has_current"),
    )


def decision_outcome_model(app_detail: DataFrame, app_status: DataFrame, code_list: DataFrame,
                           requested_amount: DataFrame, custom_field: DataFrame, queue_history: DataFrame) -> DataFrame:
    """Fit on the training split and score every decided live detail.

    Columns ``app_id, app_detail_id, split ('train'|'heldout'), label,
    prediction, p_approval``.
    """
    data = detail_features(app_detail, requested_amount, custom_field, queue_history).join(
        latest_decision_labels(app_status, code_list), list(K2)
    )
    bucket = F.pmod(F.xxhash64(*K2), F.lit(10))
    data = data.withColumn("split", F.when(bucket < HELDOUT_BUCKETS, F.lit("heldout")).otherwise(F.lit("train")))
    # Training makes many passes; store the assembled features once in the shared checkpoint folder.
    session.ensure_checkpoint_dir(data.sparkSession)
    data = data.checkpoint()
    stages = [
        StringIndexer(inputCols=["loan_type", "product"], outputCols=["loan_type_ix", "product_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["loan_type_ix", "product_ix"], outputCols=["loan_type_vec", "product_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["loan_type_vec", "product_vec", "log_amount", "no_amount", "field_rows",
                                   "log_visits", "queues", "has_current"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(*K2, "split", "label", "prediction",
                         vector_to_array("probability")[1].alias("p_approval"))
