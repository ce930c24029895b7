"""Calibrate the fixed-share cost model against observed prices."""

from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from specworth.distributed.joins import maybe_broadcast, fits_broadcast, null_safe_join
from specworth.distributed.workspace import materialize, scratch_table
from specworth.operators.components import (
    build_component_lookups,
    estimated_cost,
    mean_price,
    option_totals,
    join_component_lookups,
)
from specworth.schema import COMPONENTS, OVERHEAD
from specworth.shares import DEFAULT_SHARES, Shares


def _filter_complete_rows(sales: DataFrame) -> DataFrame:
    return sales.filter("price > 0").select(*COMPONENTS, "price").dropna()


def _get_overall_metric(options: DataFrame, metric: str) -> float:
    """Return ``metric`` from the overhead row, which covers all sales, or 0 if there are none."""
    row = options.filter(col("component") == OVERHEAD).first()
    return row[metric] if row else 0.0


def learned_component_shares(sales: DataFrame) -> DataFrame:
    """Fit the eight shares by least squares, as fractions that sum to 1.

    Centering every mean price on the overall mean eliminates the overhead term and leaves ordinary
    least squares in seven unknowns. Spark computes the 8 x 8 Gram matrix. Shares may be negative;
    if the solution is not unique, the minimum-norm one is returned.
    """
    valid_sales = _filter_complete_rows(sales)
    options = materialize(option_totals(valid_sales).withColumn("mean", mean_price()))
    overall_mean = _get_overall_metric(options, "mean")
    terms = [*(f"{component}_mean" for component in COMPONENTS), "price"]
    centered = join_component_lookups(
        valid_sales, build_component_lookups(options), "mean"
    ).selectExpr(*(f"{term} - {overall_mean}D AS {term}" for term in terms))
    product_sums = centered.selectExpr(
        *(
            f"coalesce(sum({a} * {b}), 0)"
            for a, b in combinations_with_replacement(terms, 2)
        )
    ).first()

    gram_matrix = np.zeros((len(terms), len(terms)))
    gram_matrix[np.triu_indices(len(terms))] = list(product_sums)
    gram_matrix += np.triu(gram_matrix, 1).T
    shares = np.linalg.lstsq(gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=1e-12)[
        0
    ].tolist()
    table = pa.table(
        {"component": [*COMPONENTS, OVERHEAD], "share": [*shares, 1 - sum(shares)]}
    )
    return sales.sparkSession.createDataFrame(table)


def _count_cooccurrences(valid_sales: DataFrame, options: DataFrame) -> DataFrame:
    """Count the ``shared_rows`` of each ``option`` and each ``partner`` from another component."""
    option_columns = [f"{component}_option" for component in COMPONENTS]
    pairs = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(option_columns, 2)
    )
    encoded = join_component_lookups(
        valid_sales, build_component_lookups(options), "option"
    )
    config_counts = encoded.groupBy(*option_columns).count()
    counts_by_pair = config_counts.selectExpr(
        f"inline(array({pairs}))", "count"
    ).groupBy("a", "b")
    return counts_by_pair.agg(F.sum("count").alias("shared_rows")).selectExpr(
        "stack(2, a, b, b, a) AS (option, partner)", "shared_rows"
    )


def _compute_backfitting_stats(
    valid_sales: DataFrame, options: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Compute the sufficient statistics for backfitting.

    For each ``option``, these are ``headroom`` (its mean price minus the overhead) and, for each
    ``partner``, the ``fraction`` of the option's rows that also contain that partner.
    """
    cooccurrences = _count_cooccurrences(valid_sales, options)
    return null_safe_join(
        cooccurrences, maybe_broadcast(can_broadcast, options), ["option"]
    ).selectExpr(
        "component",
        "option",
        f"price_total / row_count - {_get_overall_metric(options, 'start_cost')}D AS headroom",
        "partner",
        "shared_rows / row_count AS fraction",
    )


def _refit_component(
    costs: DataFrame, stats: DataFrame, component: str, can_broadcast: bool
) -> DataFrame:
    """Refit the option costs of one component and return the costs of all options."""
    partner_costs = maybe_broadcast(
        can_broadcast, costs.selectExpr("option AS partner", "cost")
    )
    component_stats = null_safe_join(
        stats.filter(f"component = '{component}'"), partner_costs, ["partner"]
    )
    unchanged_costs = costs.filter(f"component <> '{component}'")
    return (
        component_stats.selectExpr(
            "component", "option", "headroom", "fraction * cost AS taken"
        )
        .unionByName(
            unchanged_costs.selectExpr(
                "component", "option", "cost AS headroom", "0D AS taken"
            )
        )
        .groupBy("component", "option")
        .agg(expr("first(headroom) - sum(taken) AS cost"))
    )


def refitted_component_costs(
    sales: DataFrame, shares: Shares = DEFAULT_SHARES, sweeps: int = 5
) -> DataFrame:
    """Refine the fixed-share costs by backfitting, returning ``start_cost`` and ``refitted_cost``.

    Each sweep updates the components in turn, setting each value's cost to the mean partial residual
    of its rows: price minus the overhead and the other six costs. That mean can be computed from
    co-occurrence counts, so the sales table is scanned twice regardless of the number of sweeps.
    """
    valid_sales = _filter_complete_rows(sales)
    options = materialize(
        option_totals(valid_sales)
        .withColumn("start_cost", estimated_cost(shares))
        .withColumn("option", monotonically_increasing_id())
    )
    can_broadcast = fits_broadcast(options)
    stats = scratch_table(
        _compute_backfitting_stats(
            valid_sales, options, can_broadcast
        ).sortWithinPartitions("component")
    )
    costs = options.selectExpr("component", "option", "start_cost AS cost")
    for component in COMPONENTS * sweeps:
        costs = materialize(_refit_component(costs, stats, component, can_broadcast))
    refitted = null_safe_join(options, costs, ["component", "option"]).filter(
        f"component <> '{OVERHEAD}'"
    )
    return refitted.selectExpr(
        "component", "value", "start_cost", "cost AS refitted_cost"
    )
