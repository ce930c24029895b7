"""Cluster prices into tiers with one-dimensional k-means (Lloyd, 1982)."""

import math
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from specworth.distributed.quantiles import values_at_ranks
from specworth.distributed.workspace import materialize

Centroids = dict[int, Fraction]


def _init_centroids(price_counts: DataFrame, num_tiers: int) -> Centroids:
    """Initialise the centroids to the median prices of ``num_tiers`` equal-frequency bins."""
    ranks = {
        f"tier_{tier}": f"(row_count * {2 * tier - 1} - 1) div {2 * num_tiers} + 1"
        for tier in range(1, num_tiers + 1)
    }
    medians = values_at_ranks(
        price_counts, ["market"], "price", ranks, weight="copies"
    ).first()
    return {
        tier: Fraction(medians[name] if medians else 0)
        for tier, name in enumerate(ranks, 1)
    }


def _assign_tier(centroids: Centroids) -> Column:
    """Assign each price to the tier with the nearest centroid, choosing the lower tier on ties.

    Centroids are exact fractions, so each tier's integer upper bound has no rounding error.
    """
    tier_by_centroid = {
        centroid: tier for tier, centroid in sorted(centroids.items(), reverse=True)
    }
    sorted_centroids = sorted(tier_by_centroid.items())
    when_clauses = []
    for (centroid, tier), (next_centroid, next_tier) in pairwise(sorted_centroids):
        midpoint = (centroid + next_centroid) / 2
        upper_bound = (
            math.floor(midpoint) if tier < next_tier else math.ceil(midpoint) - 1
        )
        when_clauses.append(f"WHEN price <= {upper_bound} THEN {tier}")
    return expr(
        f"CASE {' '.join(when_clauses)} WHEN true THEN {sorted_centroids[-1][1]} END"
    )


def _aggregate_tiers(price_counts: DataFrame, centroids: Centroids) -> DataFrame:
    return price_counts.groupBy(_assign_tier(centroids).alias("tier")).agg(
        expr("sum(price * copies)").alias("price_total"),
        F.sum("copies").alias("row_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("total_sales").alias("total_sales"),
    )


def price_tiers(
    sales: DataFrame, num_tiers: int = 5, max_iterations: int = 20
) -> DataFrame:
    """Cluster rows with a positive price into tiers, each with its price range and units sold.

    The sales data is scanned once. Each iteration aggregates the counts of distinct prices and
    collects one row per tier to the driver. Empty tiers are omitted.
    """
    price_counts = materialize(
        sales.filter("price > 0")
        .groupBy(lit("all").alias("market"), "price")
        .agg(count("*").alias("copies"), F.sum("sales").alias("total_sales"))
    )
    centroids = _init_centroids(price_counts, num_tiers)
    for _ in range(max_iterations - 1):
        totals = _aggregate_tiers(price_counts, centroids).collect()
        new_centroids = centroids | {
            row.tier: Fraction(row.price_total, row.row_count) for row in totals
        }
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return _aggregate_tiers(price_counts, centroids).selectExpr(
        "tier",
        "price_total / row_count AS centre",
        "row_count",
        "min_price",
        "max_price",
        "total_sales",
    )
