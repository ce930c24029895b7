"""Sales volume and price aggregations by company, model and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from specworth.distributed.joins import null_safe_join
from specworth.distributed.quantiles import exact_median, histogram, histogram_median
from specworth.distributed.ranking import with_row_number
from specworth.functions.measures import power_sums, stddev_from_sums, truncated_mean


def model_totals(sales: DataFrame) -> DataFrame:
    """Aggregate ``total_sales`` by company and model. Also supports streaming DataFrames."""
    return sales.groupBy("company", "type_name").agg(
        F.sum("sales").alias("total_sales")
    )


def model_sales(sales: DataFrame) -> DataFrame:
    """Assign each model a ``position`` by units sold, descending, breaking ties by name."""
    order_by = [
        desc("total_sales"),
        asc_nulls_last("company"),
        asc_nulls_last("type_name"),
    ]
    return with_row_number(model_totals(sales), order_by)


def filter_top_models(totals: DataFrame, k: int) -> DataFrame:
    """Rank ``model_totals`` rows within each company and keep those with ``model_rank <= k``."""
    rank = F.rank().over(Window.partitionBy("company").orderBy(desc("total_sales")))
    ranked = totals.dropna(subset="total_sales").withColumn("model_rank", rank)
    return ranked.filter(col("model_rank") <= k)


def top_model_per_company(sales: DataFrame, k: int = 1) -> DataFrame:
    """Return each company's ``k`` best-selling models, including ties."""
    return filter_top_models(model_totals(sales), k).drop("model_rank")


def _select_stats(company_aggs: DataFrame, measure: str) -> DataFrame:
    return company_aggs.select(
        "company",
        truncated_mean("value_total", "value_count").alias(f"mean_{measure}"),
        col("median").alias(f"median_{measure}"),
        stddev_from_sums().alias(f"stddev_{measure}"),
    )


def sales_stats(sales: DataFrame) -> DataFrame:
    """Compute the truncated mean, exact median and population stddev of units sold per company."""
    grouped_histogram = histogram(sales, ["company"], "sales").groupBy("company")
    company_aggs = grouped_histogram.agg(
        *power_sums("sales", "copies"), histogram_median("sales").alias("median")
    )
    return _select_stats(company_aggs, "sales")


def price_stats(sales: DataFrame) -> DataFrame:
    """Compute the ``sales_stats`` metrics for price, whose cardinality rules out a histogram."""
    sums = sales.groupBy("company").agg(*power_sums("price", "int(price IS NOT NULL)"))
    medians = exact_median(sales, ["company"], "price", "median")
    return _select_stats(null_safe_join(sums, medians, ["company"], "left"), "price")


def avg_price_by_resolution(sales: DataFrame) -> DataFrame:
    """Compute the truncated mean of the full laptop price by company and screen resolution."""
    return sales.groupBy("company", "screen_resolution").agg(
        truncated_mean("sum(price)", "count(price)").alias("avg_price")
    )


def price_range_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``max_price`` and ``min_price``."""
    return [F.max("price").alias("max_price"), F.min("price").alias("min_price")]


def yearly_price_range(sales: DataFrame) -> DataFrame:
    """Return the maximum and minimum price by company and year, unsorted."""
    return sales.groupBy("company", "year").agg(*price_range_aggregates())


def price_range_by_year(sales: DataFrame) -> DataFrame:
    """Return ``yearly_price_range`` sorted by company and then year, both descending."""
    return yearly_price_range(sales).orderBy(desc("company"), desc("year"))


def price_elasticity(sales: DataFrame, min_rows: int = 30) -> DataFrame:
    """Estimate the price elasticity of demand for each company.

    ``elasticity`` is the least-squares slope of ln(sales) on ln(price). A company needs at least
    ``min_rows`` rows with positive price and sales, and more than one distinct price among them.
    """
    regression_cols = (ln("sales"), ln("price"))
    fits = (
        sales.filter("company IS NOT NULL AND price > 0 AND sales > 0")
        .groupBy("company")
        .agg(
            count("*").alias("row_count"),
            regr_slope(*regression_cols).alias("elasticity"),
            regr_intercept(*regression_cols).alias("intercept"),
            when(expr("min(sales) < max(sales)"), regr_r2(*regression_cols)).alias(
                "r_squared"
            ),
            expr("min(price) < max(price)").alias("prices_differ"),
        )
    )
    return (
        fits.filter(col("row_count") >= min_rows)
        .filter("prices_differ")
        .drop("prices_differ")
    )
