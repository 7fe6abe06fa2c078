"""Graph analysis of customers linked by shared accounts or shared merchants."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.operators.components import connected_components
from promolens.operators.joins import flag_exists, lookup
from promolens.plans.purchases import merchant_visits
from promolens.session import run_concurrently, write_through

# Number of PageRank iterations planned as one query before the lineage is truncated. Iterations
# within a query reuse two shuffles of the edges, by customer and by merchant.
_CHECKPOINT_INTERVAL = 10


def find_linked_groups(
    customers: DataFrame, accounts: DataFrame, cards: DataFrame, audience: DataFrame
) -> DataFrame:
    """Group customers into connected components, linking each cardholder to the account's owner.

    ``group_reached`` indicates whether any group member is in the given campaign's ``audience``.
    """
    known_ids = customers.select("customer_id")
    owners = lookup(accounts, known_ids, "customer_id").selectExpr(
        "account_id", "customer_id AS owner_id"
    )
    edges = lookup(
        lookup(cards, owners, "account_id").filter("customer_id <> owner_id"),
        known_ids,
        "customer_id",
    )
    components = connected_components(
        edges, "customer_id", "owner_id"
    ).withColumnRenamed("node", "customer_id")
    members = flag_exists(
        known_ids.join(components, "customer_id", "left"),
        audience,
        "customer_id",
        "is_reached",
    )
    members = write_through(
        members.withColumn("group_id", F.coalesce("component", "customer_id")), "groups"
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.bool_or("is_reached").alias("group_reached")
    )
    enriched = lookup(members, group_stats, "group_id")
    return enriched.select(
        "customer_id", "group_id", "group_size", "is_reached", "group_reached"
    )


def lookalike_scores(
    mart: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    transactions: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Run personalised PageRank on the bipartite customer-merchant graph, seeded with one campaign's converters.

    Each iteration propagates scores from customers to merchants and back, weighted by purchase
    count. Customer pairs are never generated, so the row count for a high-degree merchant such as
    a national chain is linear rather than quadratic in its number of buyers.
    """
    spark = mart.sparkSession
    inputs = [
        merchant_visits(transactions, customers, merchants),
        mart.select("customer_id", "is_converted"),
    ]
    visits, outcomes = run_concurrently(
        spark, [partial(write_through, df, "walk") for df in inputs]
    )
    customer_nodes, merchant_nodes = run_concurrently(
        spark,
        [partial(_build_nodes, visits, kind) for kind in ("customer", "merchant")],
    )
    customer_nodes = customer_nodes.join(outcomes, "customer_id", "left").selectExpr(
        "*",
        "is_converted IS TRUE AS is_source",
        "is_converted IS NOT NULL AS is_reached",
    )
    edges = lookup(
        lookup(visits, merchant_nodes, "merchant_id"), customer_nodes, "customer_id"
    ).selectExpr(
        "customer",
        "merchant",
        "is_source",
        "visits / customer_visits AS outward",
        "visits / merchant_visits AS inward",
    )
    edges = write_through(edges, "walk")

    seed_score = F.when(
        F.col("is_source"), 1 / max(customer_nodes.filter("is_source").count(), 1)
    ).otherwise(0.0)
    merchant_score_expr = F.expr("sum(score * outward) AS received")
    customer_score_expr = (
        damping * F.expr("sum(received * inward)") + (1 - damping) * seed_score
    ).alias("score")
    scores = customer_nodes.select("customer", seed_score.alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = write_through(scores, "walk")
        merchant_scores = (
            lookup(edges, scores, "customer")
            .groupBy("merchant")
            .agg(merchant_score_expr)
        )
        contributions = lookup(edges, merchant_scores, "merchant")
        scores = (
            contributions.groupBy("customer", "is_source")
            .agg(customer_score_expr)
            .drop("is_source")
        )
    return lookup(customer_nodes, scores, "customer").select(
        "customer_id", "is_source", "is_reached", "score"
    )


def _build_nodes(visits: DataFrame, kind: str) -> DataFrame:
    """Build customer or merchant nodes with total visits and a numeric id, which joins far faster than a string id.

    The generated ids are non-deterministic, so they are materialised before use.
    """
    totals = visits.groupBy(f"{kind}_id").agg(F.sum("visits").alias(f"{kind}_visits"))
    return write_through(
        totals.withColumn(kind, F.monotonically_increasing_id()), "walk"
    )
