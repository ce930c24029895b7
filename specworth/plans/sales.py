"""Queries for units sold and prices."""

from pyspark.sql import DataFrame, SparkSession

from specworth.operators import matched_prices, overview, sales
from specworth.plans.revenue import LATEST_REVENUE_SQL
from specworth.plans.sql_parts import CONFIG_COLUMNS_SQL, CONFIG_IS_COMPLETE
from specworth.sources.tables import read_sales

MODEL_SALES_SQL = """
SELECT company, type_name, sum(sales)::BIGINT AS total_sales,
       row_number() OVER (ORDER BY total_sales DESC, company, type_name) AS position
FROM laptop_sales GROUP BY company, type_name
"""


def model_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models by units sold."""
    return sales.model_sales(read_sales(spark, data_dir))


TOP_MODEL_PER_COMPANY_SQL = """
SELECT company, type_name, sum(sales)::BIGINT AS total_sales
FROM laptop_sales GROUP BY company, type_name
QUALIFY total_sales = max(total_sales) OVER (PARTITION BY company)
"""


def top_model_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's best-selling model, including ties."""
    return sales.top_model_per_company(read_sales(spark, data_dir))


_STATS_SQL = """
SELECT company, (sum({0}) // count({0}))::BIGINT AS mean_{0},
       median({0})::DOUBLE AS median_{0}, stddev_pop({0}) AS stddev_{0}
FROM laptop_sales GROUP BY company
"""
SALES_STATS_SQL = _STATS_SQL.format("sales")
PRICE_STATS_SQL = _STATS_SQL.format("price")


def sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and standard deviation of units sold per company."""
    return sales.sales_stats(read_sales(spark, data_dir))


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and standard deviation of prices per company."""
    return sales.price_stats(read_sales(spark, data_dir))


AVG_PRICE_BY_RESOLUTION_SQL = """
SELECT company, screen_resolution, (sum(price) // count(price))::BIGINT AS avg_price
FROM laptop_sales GROUP BY ALL
"""


def avg_price_by_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price by company and screen resolution."""
    return sales.avg_price_by_resolution(read_sales(spark, data_dir))


PRICE_RANGE_BY_YEAR_SQL = """
SELECT company, year, max(price) AS max_price, min(price) AS min_price
FROM laptop_sales GROUP BY ALL ORDER BY company DESC, year DESC
"""


def price_range_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum price by company and year."""
    return sales.price_range_by_year(read_sales(spark, data_dir))


COMPANY_SCORECARD_SQL = f"""
WITH figures AS (
    SELECT company, count(*) AS row_count, sum(sales)::BIGINT AS total_sales,
           sum(price * sales)::BIGINT AS total_revenue, median(sales)::DOUBLE AS median_sales,
           min(price) AS min_price, max(price) AS max_price, 0.15 * avg(price) AS overhead
    FROM laptop_sales GROUP BY company
), best AS (
    SELECT company, arg_min(type_name, position) AS top_model FROM ({MODEL_SALES_SQL})
    WHERE type_name IS NOT NULL AND total_sales IS NOT NULL GROUP BY company
)
SELECT figures.*, top_model, latest_year, latest_revenue
FROM figures
LEFT JOIN best ON figures.company IS NOT DISTINCT FROM best.company
JOIN ({LATEST_REVENUE_SQL}) AS latest ON figures.company IS NOT DISTINCT FROM latest.company
"""


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of key metrics per company."""
    return overview.company_scorecard(read_sales(spark, data_dir))


SALES_ROLLUP_SQL = """
SELECT CASE grouping(company, type_name, year)
           WHEN 0 THEN 'company_model_year' WHEN 1 THEN 'company_model' WHEN 2 THEN 'company_year'
           WHEN 3 THEN 'company' WHEN 6 THEN 'year' ELSE 'total' END AS level,
       company, type_name, year, count(*) AS row_count, sum(sales)::BIGINT AS total_sales,
       sum(price * sales)::BIGINT AS revenue, min(price) AS min_price, max(price) AS max_price
FROM laptop_sales
GROUP BY GROUPING SETS (ROLLUP (company, type_name, year), (company, year), (year))
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by company, model and year, with subtotals for drill-down."""
    return overview.sales_rollup(read_sales(spark, data_dir))


LIKE_FOR_LIKE_PRICE_INDEX_SQL = f"""
WITH products AS (
    SELECT company, type_name, {CONFIG_COLUMNS_SQL}, year, avg(price) AS price
    FROM laptop_sales WHERE price > 0 AND {CONFIG_IS_COMPLETE} GROUP BY ALL
)
SELECT company, later.year, count(*) AS matched_products,
       geomean(later.price / earlier.price) AS price_ratio
FROM products AS later JOIN products AS earlier USING (company, type_name, {CONFIG_COLUMNS_SQL})
WHERE later.year = earlier.year + 1 GROUP BY company, later.year
"""


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's year-over-year price change for identical products."""
    return matched_prices.like_for_like_price_index(read_sales(spark, data_dir))


PRICE_ELASTICITY_SQL = """
SELECT company, count(*) AS row_count, regr_slope(ln(sales), ln(price)) AS elasticity,
       regr_intercept(ln(sales), ln(price)) AS intercept,
       CASE WHEN count(DISTINCT sales) > 1 THEN corr(ln(sales), ln(price)) ** 2 END AS r_squared
FROM laptop_sales WHERE company IS NOT NULL AND price > 0 AND sales > 0
GROUP BY company HAVING count(*) >= 30 AND count(DISTINCT price) > 1
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each company."""
    return sales.price_elasticity(read_sales(spark, data_dir))
