"""Connected groups of a graph, and the applications that share parties.

Applications and parties form a bipartite graph.  Instead of linking every
pair of applications of a party (quadratic for a party on many applications),
each application is linked to the smallest application of each of its parties,
which keeps the same components with one edge per (application, party).

Components are found by alternating two rewrites of the edge list.  The large
star links every larger neighbour of a node to the smallest node around it; the
small star does the same with the smaller neighbours.  Both keep the components,
never add edges, and shorten chains geometrically, so the number of rounds grows
with the logarithm of the longest chain.  Minima are partially aggregated and
joined back, so a node with very many neighbours is not gathered in one task.
These joins sort and merge, as broadcasts of every round would pile up in the driver.
Every round is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow import config, session
from loanflow.operators.applications import requested_total
from loanflow.operators.queues import live_details
from loanflow.sources.schemas import K2


def party_star_edges(app_party: DataFrame, excluded_types=config.STAFF_PARTY_TYPES) -> DataFrame:
    """Edges ``src, dst`` linking each app to the smallest app of every shared non-staff party."""
    links = app_party.where(~F.col("party_type_id").isin(*excluded_types)).select("app_id", "party_id").distinct()
    hub = links.groupBy("party_id").agg(F.min("app_id").alias("hub"))
    return links.join(hub, "party_id").where(F.col("app_id") != F.col("hub")).select(
        F.col("app_id").alias("src"), F.col("hub").alias("dst")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("low", "src"))
    return both.where(F.col("dst") > F.col("src")).join(low.hint("merge"), "src").select(
        F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(low.hint("merge"), "src").where(F.col("dst") != F.col("low")).select(
        F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(low.withColumnRenamed("low", "dst")).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``edges`` (``src, dst``) but the smallest of its component, its label."""
    session.ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == state:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("label"))
        state, edges = now, _small_star(_large_star(edges)).checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, label`` where label is the smallest node of the node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src, dst`` in either or both directions.
    """
    return nodes.select("node").distinct().join(component_stars(edges), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))


def related_application_groups(app_party: DataFrame) -> DataFrame:
    """Per application of ``app_party``: the smallest app id of its group and the group size."""
    nodes = app_party.select(F.col("app_id").alias("node")).where(F.col("node").isNotNull())
    labels = connected_components(nodes, party_star_edges(app_party))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("app_id"), F.col("label").alias("group_id"),
                                              "group_size")


def related_borrower_exposure(app_party: DataFrame, app_detail: DataFrame, requested_amount: DataFrame,
                              min_amount: str = config.REVIEW_MIN_AMOUNT, detail_limit: str | None = None) -> DataFrame:
    """Small-business amounts asked for by each group of linked applications.

    Columns ``group_id, applications, details, total_amount, largest_amount,
    only_together``.  Only live small-business details count, each once;
    ``only_together`` marks a group whose total passes ``min_amount`` while none
    of its details passes ``detail_limit`` (the same limit unless given).
    Groups without such a detail have no row.
    """
    details = live_details(app_detail).where(F.col("loan_type_id") == config.SMALL_BUSINESS).select(*K2).distinct()
    totals = live_details(requested_total(requested_amount)).select(*K2, "amount")
    groups = related_application_groups(app_party).select("app_id", "group_id")
    amounts = details.join(totals, list(K2), "left").withColumn("amount", F.coalesce("amount", F.lit(0)).cast("decimal(28,2)"))
    # Adding up per application first keeps the count of applications an ordinary sum.
    per_application = amounts.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("details"), F.sum("amount").alias("total"), F.max("amount").alias("largest"))
    limit = lambda text: F.lit(text).cast("decimal(28,2)")
    return per_application.join(groups, "app_id").groupBy("group_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("applications"), F.sum("details").cast("bigint").alias("details"),
        F.sum("total").cast("decimal(38,2)").alias("total_amount"), F.max("largest").cast("decimal(28,2)").alias("largest_amount"),
    ).withColumn("only_together", (F.col("total_amount") > limit(min_amount)) & (F.col("largest_amount") <= limit(detail_limit or min_amount)))
