"""Approximate queries backed by sketches."""

from pyspark.sql import DataFrame, SparkSession

from specworth.operators import sketches
from specworth.operators.estimator import CostModel
from specworth.plans.sql_parts import CONFIG_COLUMNS_SQL, CONFIG_IS_COMPLETE
from specworth.sources.tables import read_requests, read_sales


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per company."""
    return sketches.approx_price_quantiles(read_sales(spark, data_dir))


def approx_distinct_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct configurations by company and year."""
    return sketches.approx_distinct_configs(read_sales(spark, data_dir))


APPROX_TOP_CONFIGS_SQL = f"""
SELECT {CONFIG_COLUMNS_SQL}, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM laptop_sales WHERE {CONFIG_IS_COMPLETE} GROUP BY {CONFIG_COLUMNS_SQL}
QUALIFY 2000 * approx_rows >= total_rows
"""


def approx_top_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent configurations with approximate row counts."""
    return sketches.approx_top_configs(read_sales(spark, data_dir))


def approx_quote_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price estimate's approximate percentile rank among market prices."""
    sales = read_sales(spark, data_dir)
    requests = read_requests(spark, data_dir)
    quotes = sketches.approx_quote_percentile(requests, sales, CostModel.fit(sales))
    return quotes.select("request_id", "est_price", "market_fraction")
