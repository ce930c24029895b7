"""Revenue (price times units sold) aggregated by company and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    first,
    max_by,
    stddev_pop,
    try_divide,
    var_pop,
)

from specworth.distributed.joins import null_safe_join, materialize_lookup
from specworth.distributed.ranking import with_rank
from specworth.distributed.workspace import materialize
from specworth.functions.measures import safe_divide, revenue


def revenue_moments(sales: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of per-row revenue for each company."""
    return sales.groupBy("company").agg(
        avg(revenue()).alias("mean_revenue"),
        stddev_pop(revenue()).alias("stddev_revenue"),
    )


def yearly_revenue(sales: DataFrame) -> DataFrame:
    """Compute the exact total ``revenue`` for each company and year."""
    return sales.groupBy("company", "year").agg(F.sum(revenue()).alias("revenue"))


def yearly_moments(sales: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute ``yearly_revenue`` along with the count and variance of per-row revenue."""
    return sales.groupBy("company", "year").agg(
        F.sum(revenue()).alias("revenue"),
        count(revenue()).alias("revenue_rows"),
        var_pop(revenue()).alias("revenue_variance"),
        *extra_aggregates,
    )


def merge_moments(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the ``yearly_moments`` of two sets of sales into the moments of their union."""
    row_count = "nullif(sum(revenue_rows), 0)"
    mean = "try_divide(revenue, revenue_rows)"
    ss_within = "sum(revenue_rows * revenue_variance)"
    ss_between = f"pow(max({mean}) - min({mean}), 2) * min(revenue_rows) * max(revenue_rows) / {row_count}"
    grouped = left.unionByName(right).groupBy("company", "year")
    return grouped.agg(
        F.sum("revenue").alias("revenue"),
        F.sum("revenue_rows").alias("revenue_rows"),
        expr(f"({ss_within} + {ss_between}) / {row_count} AS revenue_variance"),
    )


def with_pooled_moments(yearly: DataFrame, earlier_only: bool = False) -> DataFrame:
    """Extend ``yearly_moments`` with moments pooled over all of a company's years, or earlier ones.

    Adds ``pooled_rows``, ``mean_revenue`` and ``stddev_revenue``. Squares are centered on the first
    year's mean to limit floating-point cancellation when they are shifted to the pooled mean.
    """
    year_window = Window.partitionBy("company").orderBy("year")
    all_years = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frame = (
        year_window.rowsBetween(Window.unboundedPreceding, -1)
        if earlier_only
        else all_years
    )

    def pooled_mean(total_expr: str) -> Column:
        return try_divide(
            F.sum(expr(total_expr)).over(frame), F.sum("revenue_rows").over(frame)
        )

    year_mean = "try_divide(revenue, revenue_rows)"
    sum_of_squares = f"revenue_rows * (revenue_variance + pow({year_mean} - anchor, 2))"
    pooled_columns = {
        "pooled_rows": F.sum("revenue_rows").over(frame),
        "mean_revenue": pooled_mean("double(revenue)"),
        "square": pooled_mean(sum_of_squares),
    }
    return (
        yearly.withColumn(
            "anchor", first(expr(year_mean), ignorenulls=True).over(all_years)
        )
        .withColumns(pooled_columns)
        .withColumn(
            "stddev_revenue", expr("sqrt(abs(square - pow(mean_revenue - anchor, 2)))")
        )
        .drop("anchor", "square")
    )


def latest_year_aggregates() -> list[Column]:
    """Return aggregates that select the latest year and its revenue, given one row per year."""
    return [
        F.max("year").alias("latest_year"),
        max_by("revenue", "year").alias("latest_revenue"),
    ]


def latest_revenue(sales: DataFrame) -> DataFrame:
    """Return each company's latest year and its revenue, with no fallback to an earlier year."""
    return yearly_revenue(sales).groupBy("company").agg(*latest_year_aggregates())


def company_outlook(yearly: DataFrame) -> DataFrame:
    """Derive both ``revenue_moments`` and ``latest_revenue`` from ``yearly_moments`` rows."""
    moments = (first(name).alias(name) for name in ("mean_revenue", "stddev_revenue"))
    return (
        with_pooled_moments(yearly)
        .groupBy("company")
        .agg(*latest_year_aggregates(), *moments)
    )


def revenue_growth_and_share(sales: DataFrame) -> DataFrame:
    """Compute yearly revenue with market share, rank within the year and year-over-year growth."""
    yearly = materialize(
        yearly_revenue(sales.dropna(subset=["year", "price", "sales"]))
    )
    previous_year_window = (
        Window.partitionBy("company")
        .orderBy(col("year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    with_previous = yearly.withColumn(
        "previous_revenue", F.max("revenue").over(previous_year_window)
    )
    market_totals = yearly.groupBy("year").agg(
        expr("double(sum(CAST(revenue AS DECIMAL(19, 0)))) AS market_revenue")
    )
    ranked = with_rank(with_previous, "revenue", ["year"], "year_rank")
    return null_safe_join(ranked, materialize_lookup(market_totals), ["year"]).select(
        "company",
        "year",
        "revenue",
        safe_divide("revenue", "market_revenue").alias("market_share"),
        "year_rank",
        "previous_revenue",
        safe_divide("revenue", "previous_revenue").alias("growth_factor"),
    )
