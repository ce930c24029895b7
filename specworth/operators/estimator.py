"""Price estimation for DataFrames of requested configurations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nvl2

from specworth.distributed.workspace import materialize
from specworth.operators.components import (
    Lookups,
    build_component_lookups,
    estimated_cost,
    option_totals,
    join_component_lookups,
)
from specworth.schema import OPTION_COLUMNS, COMPONENTS, OVERHEAD
from specworth.shares import DEFAULT_SHARES, Shares

COST_TABLE_SCHEMA = "component string, value string, row_count bigint, price_total bigint, est_cost double"

_COST_COLUMNS = [f"{component}_est_cost" for component in COMPONENTS]
_COMPONENT_ITEMS = [
    f"'{name}', {name}, {cost}" for name, cost in zip(COMPONENTS, _COST_COLUMNS)
]


def build_cost_table(sales: DataFrame, shares: Shares = DEFAULT_SHARES) -> DataFrame:
    """Build the cost table: one row per option, per company overhead and for the overall overhead."""
    return option_totals(sales, items=OPTION_COLUMNS).withColumn(
        "est_cost", estimated_cost(shares)
    )


def total_cost() -> Column:
    """Sum the seven cost columns and the overhead added by ``CostModel.with_costs``."""
    return expr(" + ".join([*_COST_COLUMNS, OVERHEAD]))


@dataclass(frozen=True)
class CostModel:
    """Option costs and overheads, computed once and reused across estimates.

    A component's cost lookup is broadcast if it is under the size limit, so pricing needs no
    shuffle. Larger lookups fall back to a shuffle join, with the same results.
    """

    costs: Lookups
    overhead: float | None

    @classmethod
    def fit(cls, sales: DataFrame, shares: Shares = DEFAULT_SHARES) -> CostModel:
        """Fit the model in one pass over the sales."""
        return cls.from_table(materialize(build_cost_table(sales, shares)))

    @classmethod
    def from_table(cls, cost_table: DataFrame) -> CostModel:
        """Create a model from the materialized output of ``build_cost_table``."""
        costs = cost_table.select("component", "value", "est_cost")
        overhead_row = costs.filter(col("component") == OVERHEAD).first()
        return cls(
            build_component_lookups(costs, OPTION_COLUMNS),
            overhead_row.est_cost if overhead_row else None,
        )

    def with_costs(self, configs: DataFrame, by_brand: bool = False) -> DataFrame:
        """Add ``<component>_est_cost`` (null for values without a cost) and ``overhead``.

        With ``by_brand``, rows with a ``company`` get that company's overhead, or null if unknown.
        """
        lookups = {
            item: self.costs[item]
            for item in (OPTION_COLUMNS if by_brand else COMPONENTS)
        }
        joined = join_component_lookups(configs, lookups, "est_cost")
        overhead = lit(self.overhead).cast("double")
        if by_brand:
            overhead = nvl2("company", "company_est_cost", overhead)
        return joined.withColumn(OVERHEAD, overhead).drop("company_est_cost")


def estimate_prices(configs: DataFrame, model: CostModel) -> DataFrame:
    """Add ``est_price``, the sum of a row's seven component costs and the overhead.

    Combinations that were never sold are priced too. Rows with a missing or unknown value are kept
    with a null price. ``configs`` may be a streaming DataFrame.
    """
    priced = model.with_costs(configs).withColumn("est_price", total_cost())
    return priced.drop(*_COST_COLUMNS, OVERHEAD)


def estimate_prices_by_brand(configs: DataFrame, model: CostModel) -> DataFrame:
    """Add the preferred company's ``overhead`` and the ``est_price`` based on it.

    The overhead represents brand value, so it is the only cost the preference affects. Rows
    without a company use the overall overhead; a company with no priced sales gets a null estimate.
    """
    priced = model.with_costs(configs, by_brand=True).withColumn(
        "est_price", total_cost()
    )
    return priced.drop(*_COST_COLUMNS)


def _stack_items(items: list[str]) -> str:
    return f"stack({len(items)}, {', '.join(items)}) AS (item, value, cost)"


def itemised_quotes(
    requests: DataFrame, model: CostModel, by_brand: bool = False
) -> DataFrame:
    """Return eight line items per request (components and overhead), each with the total price."""
    items = [*_COMPONENT_ITEMS, f"'{OVERHEAD}', string(NULL), {OVERHEAD}"]
    priced = model.with_costs(requests, by_brand).withColumn("est_price", total_cost())
    return priced.selectExpr("request_id", _stack_items(items), "est_price")


def unknown_options(requests: DataFrame, model: CostModel) -> DataFrame:
    """Return the requested values that have no cost, with the number of requests each affects.

    ``sole_cause`` counts the requests in which that value is the only one without a cost.
    """
    unknown_count = expr(" + ".join(f"int({cost} IS NULL)" for cost in _COST_COLUMNS))
    unpriced = (
        model.with_costs(requests)
        .withColumn("unknowns", unknown_count)
        .filter("unknowns > 0")
    )
    return (
        unpriced.selectExpr("requested_at", "unknowns", _stack_items(_COMPONENT_ITEMS))
        .filter("cost IS NULL")
        .groupBy(col("item").alias("component"), "value")
        .agg(
            count("*").alias("requests"),
            expr("count_if(unknowns = 1) AS sole_cause"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
