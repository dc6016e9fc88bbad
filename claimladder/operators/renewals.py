"""Group a holder's policies into renewal chains, linking them where one starts on the day another expires.

A *junction* is a date on which some of a holder's policies expire and others start; it links all of them.
Chains are therefore the connected components of a graph whose nodes are junctions and whose edges are
policy terms. This avoids a pairwise self-join of policies and bounds each node's degree by the number of
days in the date range, regardless of how many policies a holder has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimladder.functions import coalesce_zero, sum_columns
from claimladder.functions.keys import all_not_null
from claimladder.operators.joins import preaggregated_join, lookup_join, union_by_name
from claimladder.sources.scratch import materialized

_HOLDER_KEY = "policy_holder_id"
_TERM_KEYS = [_HOLDER_KEY, "inception_date", "expiration_date"]


def renewal_chains(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each policy with its renewal chain and the count of the chain's claims that occurred before inception."""
    chains = materialized(_assign_chain_ids(policies))
    accidents = claims.selectExpr(
        "policy_number", "accident_date AS day", "1 AS n_claims"
    )
    accidents = preaggregated_join(
        accidents,
        chains.select("policy_number", "chain_id"),
        "policy_number",
        ["n_claims"],
    )
    inceptions = chains.selectExpr(
        "chain_id", "inception_date AS day", "true AS begins"
    )
    prior_days_window = (
        Window.partitionBy("chain_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = (
        union_by_name([accidents, inceptions])
        .filter(all_not_null("day"))
        .groupBy("chain_id", "day")
        .agg(F.max("begins").alias("begins"), *sum_columns("n_claims"))
        .withColumn("prior_claims", F.sum("n_claims").over(prior_days_window))
        .filter("begins")
        .selectExpr("chain_id", "day AS inception_date", "prior_claims")
    )
    return lookup_join(
        chains, history, ["chain_id", "inception_date"], spread_by=["policy_number"]
    ).select(
        "policy_number",
        "chain_id",
        "n_policies",
        "chain_start",
        coalesce_zero("prior_claims").alias("prior_claims"),
    )


def _assign_chain_ids(policies: DataFrame) -> DataFrame:
    terms = materialized(_linked_terms(policies))
    roots = _connected_components(
        terms.filter("earlier < later").select(_HOLDER_KEY, "earlier", "later")
    )
    term_roots = terms.join(
        roots.selectExpr(_HOLDER_KEY, "later AS earlier", "earlier AS root"),
        [_HOLDER_KEY, "earlier"],
        "left",
    )
    term_roots = materialized(
        term_roots.withColumn("root", F.coalesce("root", "earlier"))
    )
    chains = term_roots.groupBy(_HOLDER_KEY, "root").agg(
        F.min("first_policy").alias("chain_id"),
        F.min("inception_date").alias("chain_start"),
        *sum_columns("n_policies")
    )
    term_chains = lookup_join(
        term_roots.select(*_TERM_KEYS, "root"),
        chains,
        [_HOLDER_KEY, "root"],
        spread_by=_TERM_KEYS,
    )
    return lookup_join(
        policies, term_chains, _TERM_KEYS, spread_by=["policy_number"]
    ).select(
        "policy_number",
        "inception_date",
        F.coalesce("chain_id", "policy_number").alias("chain_id"),
        F.coalesce("n_policies", F.lit(1)).alias("n_policies"),
        F.coalesce("chain_start", "inception_date").alias("chain_start"),
    )


def _linked_terms(policies: DataFrame) -> DataFrame:
    """Return distinct terms that start or end at a junction, with their `earlier` and `later` junctions (possibly equal)."""
    day_window = Window.partitionBy(_HOLDER_KEY, "day")
    is_inception = F.col("day") == F.col("inception_date")
    return (
        policies.filter(
            all_not_null(_HOLDER_KEY)
            & (F.col("expiration_date") > F.col("inception_date"))
        )
        .groupBy(*_TERM_KEYS)
        .agg(
            F.min("policy_number").alias("first_policy"),
            F.count("*").alias("n_policies"),
        )
        .withColumn("day", F.explode(F.array("inception_date", "expiration_date")))
        .withColumn(
            "is_junction",
            F.min(is_inception).over(day_window)
            != F.max(is_inception).over(day_window),
        )
        .filter("is_junction")
        .groupBy(*_TERM_KEYS, "first_policy", "n_policies")
        .agg(F.min("day").alias("earlier"), F.max("day").alias("later"))
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    """Reduce each connected component to a star graph, with its root (the earliest junction) in `earlier`.

    Alternates the large-star and small-star steps of Kiveris et al. (2014); the iteration count grows with the
    logarithm of the chain length. Components that have converged to a star are excluded from later iterations.
    """
    converged = []
    while True:
        updated_edges = materialized(_large_star(edges))
        converged.append(updated_edges.filter("is_star"))
        edges = updated_edges.filter("NOT is_star")
        if edges.isEmpty():
            return union_by_name(converged).drop("is_star")
        edges = _small_star(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's later neighbours to the earliest node among itself and its neighbours."""
    node_window = Window.partitionBy(_HOLDER_KEY, "centre")
    is_later_leaf = (F.col("degree") == 1) & (F.col("later") > F.col("centre"))
    return (
        edges.selectExpr(
            _HOLDER_KEY, "stack(2, earlier, later, later, earlier) AS (centre, later)"
        )
        .distinct()
        .withColumn(
            "degree", F.count("*").over(Window.partitionBy(_HOLDER_KEY, "later"))
        )
        .withColumns(
            {
                "earlier": F.least("centre", F.min("later").over(node_window)),
                "is_star": F.min(is_later_leaf).over(node_window),
            }
        )
        .filter("later > centre")
        .select(_HOLDER_KEY, "earlier", "later", "is_star")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its earlier neighbours to the earliest of them."""
    return (
        edges.groupBy(_HOLDER_KEY, "later")
        .agg(
            F.min("earlier").alias("earliest"),
            F.collect_set("earlier").alias("neighbours"),
        )
        .selectExpr(
            _HOLDER_KEY,
            "earliest AS earlier",
            "explode(array_append(neighbours, later)) AS later",
        )
        .filter("later > earlier")
    )
