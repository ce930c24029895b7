"""Compare actual and estimated prices: backtest errors, brand premiums and best-value models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr

from specworth.distributed.joins import broadcast_if_small, null_safe_join
from specworth.distributed.quantiles import exact_median
from specworth.distributed.ranking import top_n_per_group
from specworth.distributed.workspace import materialize
from specworth.functions.measures import safe_divide
from specworth.operators.components import (
    build_component_lookups,
    estimated_cost,
    option_totals,
    join_component_lookups,
)
from specworth.operators.estimator import CostModel, estimate_prices, total_cost
from specworth.schema import COMPONENTS, OVERHEAD
from specworth.shares import DEFAULT_SHARES, Shares


def _fit_prior_year_costs(sales: DataFrame, shares: Shares) -> DataFrame:
    """Fit every year's option costs in one pass, using an expanding window of prior years."""
    prior_years = Window.partitionBy("component", "value").orderBy("year")
    prior_years = prior_years.rowsBetween(Window.unboundedPreceding, -1)
    prior_totals = option_totals(sales, ["year"]).withColumns(
        {name: F.sum(name).over(prior_years) for name in ("row_count", "price_total")}
    )
    return prior_totals.filter("row_count > 0").select(
        "component", "value", "year", estimated_cost(shares).alias("est_cost")
    )


def estimator_backtest(sales: DataFrame, shares: Shares = DEFAULT_SHARES) -> DataFrame:
    """Compute each year's mean absolute and relative error, fitting only on prior years."""
    valid_sales = sales.filter("year IS NOT NULL AND price > 0")
    costs = materialize(_fit_prior_year_costs(valid_sales, shares))
    overheads = costs.filter(col("component") == OVERHEAD).select(
        "year", col("est_cost").alias(OVERHEAD)
    )
    test_sales = null_safe_join(valid_sales, broadcast_if_small(overheads), ["year"])
    return (
        join_component_lookups(
            test_sales, build_component_lookups(costs), "est_cost", ["year"]
        )
        .withColumn("error", F.abs(total_cost() - col("price")))
        .groupBy("year")
        .agg(
            count("*").alias("row_count"),
            count("error").alias("estimated_rows"),
            avg("error").alias("mean_abs_error"),
            expr("avg(error / price) AS mean_rel_error"),
        )
    )


def brand_premium(sales: DataFrame, shares: Shares = DEFAULT_SHARES) -> DataFrame:
    """Compute each company's ratio of mean price to mean estimate for the same laptops."""
    valid_sales = sales.dropna(subset=["price", *COMPONENTS])
    return (
        estimate_prices(valid_sales, CostModel.fit(sales, shares))
        .groupBy("company")
        .agg(
            count("*").alias("rated_rows"),
            avg("price").alias("mean_price"),
            avg("est_price").alias("mean_estimate"),
        )
        .withColumn("premium_ratio", safe_divide("mean_price", "mean_estimate"))
    )


def best_value_models(
    sales: DataFrame,
    shares: Shares = DEFAULT_SHARES,
    top_n: int = 10,
    min_rows: int = 5,
) -> DataFrame:
    """Return each year's ``top_n`` models by median ratio of estimated to actual price.

    Using the median and requiring ``min_rows`` rows per model guards against mistyped prices.
    """
    group_keys = ["year", "company", "type_name"]
    valid_sales = sales.filter("price > 0").dropna(subset=[*group_keys, *COMPONENTS])
    ratios = estimate_prices(valid_sales, CostModel.fit(sales, shares)).selectExpr(
        *group_keys, "est_price / price AS row_ratio"
    )
    median_ratios = exact_median(
        ratios, group_keys, "row_ratio", "value_ratio", min_rows
    )
    top_models = top_n_per_group(
        median_ratios, top_n, [desc("value_ratio"), "company", "type_name"], ["year"]
    )
    return top_models.selectExpr(
        "year",
        "position",
        "company",
        "type_name",
        "row_count AS rated_rows",
        "value_ratio",
    )
