"""Summary reports: the company scorecard and the sales rollup."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, try_divide

from specworth.distributed.joins import null_safe_join
from specworth.distributed.quantiles import histogram, histogram_median
from specworth.distributed.ranking import top_n_per_group
from specworth.functions.measures import revenue, percent_of
from specworth.operators.revenue import latest_year_aggregates
from specworth.operators.sales import model_totals
from specworth.shares import DEFAULT_SHARES, Shares

ROLLUP_LEVELS = {
    "company_model_year": ("company", "type_name", "year"),
    "company_model": ("company", "type_name"),
    "company_year": ("company", "year"),
    "company": ("company",),
    "year": ("year",),
    "total": (),
}


def aggregate_grouping_sets(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` over several named grouping sets at once.

    Keys outside a grouping set are null; the ``level`` column distinguishes them from actual nulls.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))
    when_clauses = (
        f"WHEN {' AND '.join(f'grouping({key}) = {int(key not in level_keys)}' for key in keys)} "
        f"THEN '{name}'"
        for name, level_keys in levels.items()
    )
    level = expr(f"CASE {' '.join(when_clauses)} END AS level")
    totals = df.groupingSets(
        [list(level_keys) for level_keys in levels.values()], *keys
    ).agg(level, *aggregates)
    return totals.select(
        "level", *(column for column in totals.columns if column != "level")
    )


def _base_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        F.sum("sales").alias("total_sales"),
        F.sum(revenue()).alias("revenue"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def _rollup_aggregates(revenue_alias: str) -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.sum("total_sales").alias("total_sales"),
        F.sum("revenue").alias(revenue_alias),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def sales_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate row count, units sold, revenue and price range at each of the ``ROLLUP_LEVELS``.

    Subtotals are rolled up from the finest grain, so each sales row is processed only once.
    """
    base_totals = sales.groupBy("company", "type_name", "year").agg(*_base_aggregates())
    return aggregate_grouping_sets(
        base_totals, ROLLUP_LEVELS, *_rollup_aggregates("revenue")
    )


def company_scorecard(sales: DataFrame, shares: Shares = DEFAULT_SHARES) -> DataFrame:
    """Summarize each company's units sold, revenue, prices, overhead and best-selling model."""
    yearly = sales.groupBy("company", "year").agg(
        *_base_aggregates(),
        count("price").alias("prices"),
        F.sum("price").alias("price_total"),
    )
    mean_price = try_divide(F.sum("price_total"), F.sum("prices"))
    scorecard = yearly.groupBy("company").agg(
        *_rollup_aggregates("total_revenue"),
        percent_of(mean_price, shares.overhead).alias("overhead"),
        *latest_year_aggregates(),
    )
    sales_histograms = histogram(sales, ["company"], "sales").groupBy("company")
    medians = sales_histograms.agg(histogram_median("sales").alias("median_sales"))
    models = model_totals(sales).dropna(subset=["type_name", "total_sales"])
    top_models = top_n_per_group(
        models, 1, [desc("total_sales"), "type_name"], ["company"]
    )
    for metrics in (
        medians,
        top_models.selectExpr("company", "type_name AS top_model"),
    ):
        scorecard = null_safe_join(scorecard, metrics, ["company"], "left")
    return scorecard.select(
        "company",
        "row_count",
        "total_sales",
        "total_revenue",
        "median_sales",
        "min_price",
        "max_price",
        "overhead",
        "top_model",
        "latest_year",
        "latest_revenue",
    )
