"""Near-duplicate company trade names.

Two distinct trade names are near duplicates when they agree after
normalisation (case, surrounding and repeated spaces, punctuation and legal
suffixes removed) or sound alike word by word (Soundex of every normalised
word).  Both rules link each name to the smallest name sharing its key, and
connected components merge the links, so a large key group costs one edge per
name rather than all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.operators.graph import connected_components

# Legal-form words dropped before comparing names.
LEGAL_SUFFIXES = ("llc", "inc", "co", "corp", "corporation", "company", "ltd", "the")


def name_key(name: Column) -> Column:
    """Lower case, punctuation to spaces, legal-form words dropped, single spaces.

    Letters and digits of every script stay.  A name of legal-form words only
    keeps them, and one of signs only is its own key.
    """
    spaced = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{N}]+", " "))
    kept = F.array_join(F.filter(F.split(spaced, " "), lambda w: ~w.isin(*LEGAL_SUFFIXES)), " ")
    return F.when(kept != "", kept).when(spaced != "", spaced).otherwise(F.trim(F.lower(name)))


def sound_key(key: Column) -> Column:
    """Soundex of every word of a normalised key."""
    return F.array_join(F.transform(F.split(key, " "), lambda w: F.soundex(w)), " ")


def similar_company_names(company: DataFrame) -> DataFrame:
    """Names in clusters of two or more distinct near-duplicate trade names.

    Columns ``trade_name, name_key, cluster_id`` (smallest name of the
    cluster), ``cluster_names`` (distinct names in it) and ``parties``
    (distinct companies using exactly this name).
    """
    names = company.where(F.col("trade_name").isNotNull()).groupBy("trade_name").agg(
        F.count_distinct("party_id").cast("bigint").alias("parties")
    ).withColumn("name_key", name_key(F.col("trade_name"))).where(F.col("name_key") != F.lit(""))
    names = names.withColumn("sound_key", sound_key(F.col("name_key")))
    edges = None
    for key in ("name_key", "sound_key"):
        hub = names.groupBy(key).agg(F.min("trade_name").alias("hub"))
        star = names.join(hub, key).where(F.col("trade_name") != F.col("hub")).select(
            F.col("trade_name").alias("src"), F.col("hub").alias("dst"))
        both = star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        edges = both if edges is None else edges.unionByName(both)
    labels = connected_components(names.select(F.col("trade_name").alias("node")), edges.distinct())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_names"))
    out = names.join(labels.withColumnRenamed("node", "trade_name"), "trade_name").join(sizes, "label")
    return out.where(F.col("cluster_names") >= 2).select(
        "trade_name", "name_key", F.col("label").alias("cluster_id"), "cluster_names", "parties"
    )
