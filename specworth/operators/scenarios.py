"""Sensitivity analysis of price estimates under different component shares."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from specworth.distributed.joins import null_safe_join
from specworth.distributed.workspace import materialize
from specworth.operators.components import (
    build_component_lookups,
    mean_price,
    option_totals,
    join_component_lookups,
)
from specworth.schema import COMPONENTS, OVERHEAD
from specworth.shares import DEFAULT_SHARES, Shares

_ITEMS = (*COMPONENTS, OVERHEAD)
_PERCENTAGES = [f"{component}_pct" for component in COMPONENTS]

# Scenarios are entered manually, so they almost always fit in a single pass over the requests.
SCENARIOS_PER_PASS = 128


def validate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Add a ``valid`` flag and, for valid scenarios, ``overhead_pct``.

    A scenario is valid if its shares are all non-null, non-negative and sum to at most 100.
    """
    total_sql = " + ".join(f"bigint({name})" for name in _PERCENTAGES)
    return scenarios.selectExpr(
        "*",
        f"coalesce(least({', '.join(_PERCENTAGES)}) >= 0 AND {total_sql} <= 100, false) AS valid",
        f"IF(valid, int(100 - ({total_sql})), NULL) AS overhead_pct",
    )


def _iter_share_batches(scenarios: DataFrame) -> Iterator[list[Shares]]:
    """Yield the distinct valid share sets in batches small enough to inline in a query."""
    rows = scenarios.filter("valid").select(*_PERCENTAGES).distinct().toLocalIterator()
    while share_batch := [Shares(*row) for row in islice(rows, SCENARIOS_PER_PASS)]:
        yield share_batch


def _get_priceable_configs(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each priceable requested configuration with its eight mean prices and its count."""
    means = materialize(option_totals(sales).withColumn("mean", mean_price()))
    overall_mean = means.filter(col("component") == OVERHEAD).select("mean").scalar()
    configs = requests.groupBy(*COMPONENTS).agg(count("*").alias("requests"))
    matched_configs = join_component_lookups(
        configs, build_component_lookups(means), "mean"
    ).dropna()
    return matched_configs.drop(*COMPONENTS).withColumn(
        f"{OVERHEAD}_mean", overall_mean
    )


def _to_struct_sql(shares: Shares) -> str:
    return f"struct({', '.join(f'{getattr(shares, item)} AS {item}_pct' for item in _ITEMS)})"


def _evaluate_scenarios(
    configs: DataFrame, share_batch: list[Shares], baseline: Shares, tolerance: float
) -> DataFrame:
    scenario_sql = " + ".join(f"{item}_mean * {item}_pct / 100" for item in _ITEMS)
    baseline_sql = " + ".join(
        f"{item}_mean * {getattr(baseline, item)} / 100" for item in _ITEMS
    )
    estimates = configs.selectExpr(
        "*",
        f"{baseline_sql} AS usual",
        f"inline(array({', '.join(map(_to_struct_sql, share_batch))}))",
    ).selectExpr("*", f"{scenario_sql} AS estimate")
    exceeds_tolerance = expr("abs(estimate - usual)") > tolerance * F.abs("usual")
    return estimates.groupBy(*_PERCENTAGES).agg(
        F.sum("requests").alias("priced_requests"),
        F.min("estimate").alias("min_estimate"),
        expr("sum(estimate * requests) / sum(requests) AS mean_estimate"),
        F.max("estimate").alias("max_estimate"),
        F.sum(when(exceeds_tolerance, col("requests"))).alias("moved_requests"),
    )


def share_scenario_estimates(
    scenarios: DataFrame,
    requests: DataFrame,
    sales: DataFrame,
    baseline: Shares = DEFAULT_SHARES,
    tolerance: float = 0.05,
) -> DataFrame:
    """Reprice all requests under each scenario's ``<component>_pct`` shares.

    ``moved_requests`` counts the estimates whose relative difference from the ``baseline``
    estimate exceeds ``tolerance``. Invalid scenarios are returned with null metrics.
    """
    validated = validate_scenarios(scenarios)
    configs = _get_priceable_configs(requests, sales)
    share_batches = list(_iter_share_batches(validated)) or [[baseline]]
    metrics = reduce(
        DataFrame.unionByName,
        (
            _evaluate_scenarios(configs, batch, baseline, tolerance)
            for batch in share_batches
        ),
    )
    return null_safe_join(validated, metrics, _PERCENTAGES, "left").selectExpr(
        "scenario",
        "valid",
        "overhead_pct",
        "IF(valid, coalesce(priced_requests, 0), NULL) AS priced_requests",
        "min_estimate",
        "mean_estimate",
        "max_estimate",
        "IF(valid, coalesce(moved_requests, 0), NULL) AS moved_requests",
    )
