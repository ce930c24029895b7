"""Queries for revenue, revenue forecasts and the investment ranking."""

from pyspark.sql import DataFrame, SparkSession

from specworth.operators import forecasts, investment, revenue
from specworth.plans.sql_parts import normal_draw_sql
from specworth.sources.tables import read_sales

REVENUE_MOMENTS_SQL = """
SELECT company, avg(price * sales) AS mean_revenue, stddev_pop(price * sales) AS stddev_revenue
FROM laptop_sales GROUP BY company
"""


def revenue_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of row-level revenue per company."""
    return revenue.revenue_moments(read_sales(spark, data_dir))


YEARLY_REVENUE_SQL = """
SELECT company, year, sum(price * sales)::BIGINT AS revenue FROM laptop_sales GROUP BY ALL
"""


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by company and year."""
    return revenue.yearly_revenue(read_sales(spark, data_dir))


LATEST_REVENUE_SQL = f"""
SELECT company, year AS latest_year, CASE WHEN year IS NOT NULL THEN revenue END AS latest_revenue
FROM ({YEARLY_REVENUE_SQL}) QUALIFY row_number() OVER (PARTITION BY company ORDER BY year DESC) = 1
"""


def latest_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's revenue for its latest year with data."""
    return revenue.latest_revenue(read_sales(spark, data_dir))


REVENUE_GROWTH_AND_SHARE_SQL = f"""
WITH yearly AS (
    SELECT *, sum(revenue) OVER (PARTITION BY year) AS market,
           rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS year_rank
    FROM ({YEARLY_REVENUE_SQL}) WHERE year IS NOT NULL AND revenue IS NOT NULL
)
SELECT this.company, this.year, this.revenue,
       CASE WHEN this.market > 0 THEN this.revenue / this.market END AS market_share,
       this.year_rank, earlier.revenue AS previous_revenue,
       CASE WHEN earlier.revenue > 0 THEN this.revenue / earlier.revenue END AS growth_factor
FROM yearly AS this LEFT JOIN yearly AS earlier
    ON this.company IS NOT DISTINCT FROM earlier.company AND this.year = earlier.year + 1
"""


def revenue_growth_and_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue with market share, rank and year-over-year growth."""
    return revenue.revenue_growth_and_share(read_sales(spark, data_dir))


NEXT_REVENUE_SQL = f"""
SELECT company, {normal_draw_sql("'42:'")} AS z, mean_revenue + 0.5 * z AS est_revenue
FROM ({REVENUE_MOMENTS_SQL})
"""


def next_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for the report, using one random draw shared by all companies."""
    return forecasts.forecast_next_revenue(read_sales(spark, data_dir))


NEXT_REVENUE_GAUSSIAN_SQL = f"""
SELECT company, {normal_draw_sql("'42:' || company")} AS z,
       mean_revenue + stddev_revenue * z AS est_revenue
FROM ({REVENUE_MOMENTS_SQL})
"""


def next_revenue_gaussian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue by sampling a Gaussian with each company's mean and standard deviation."""
    return forecasts.next_revenue_gaussian(read_sales(spark, data_dir))


FORECAST_BACKTEST_SQL = """
WITH usable AS (
    SELECT company, year, price * sales AS revenue FROM laptop_sales WHERE revenue IS NOT NULL
), forecasts AS (
    SELECT tested.company, tested.year, count(*) AS history_rows,
           avg(revenue) AS forecast_mean, stddev_pop(revenue) AS forecast_stddev
    FROM (SELECT DISTINCT company, year FROM usable) AS tested
    JOIN usable ON usable.company = tested.company AND usable.year < tested.year
    GROUP BY ALL
)
SELECT forecasts.*, count(*) AS actual_rows, avg(revenue) AS actual_mean,
       count(*) FILTER (abs(revenue - forecast_mean) <= 1.96 * forecast_stddev) AS covered_rows
FROM forecasts JOIN usable USING (company, year) GROUP BY ALL
"""


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast against each historical year."""
    return forecasts.forecast_backtest(read_sales(spark, data_dir))


REVENUE_TREND_FORECAST_SQL = f"""
SELECT company, count(*)::INT AS years, regr_slope(revenue, year) AS slope,
       max(year) + 1 AS next_year,
       regr_intercept(revenue, year) + slope * next_year AS forecast_revenue
FROM ({YEARLY_REVENUE_SQL})
WHERE company IS NOT NULL AND year IS NOT NULL AND revenue IS NOT NULL
GROUP BY company HAVING count(*) >= 2
"""


def revenue_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's revenue from each company's linear trend."""
    return forecasts.revenue_trend_forecast(read_sales(spark, data_dir))


def clipped_revenue_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue moments after iteratively removing outliers."""
    return forecasts.clipped_revenue_moments(read_sales(spark, data_dir))


INVESTMENT_RANKING_SQL = f"""
SELECT company, est_revenue, latest_revenue, est_revenue - latest_revenue AS est_profit,
       row_number() OVER (ORDER BY est_profit DESC, company) AS position
FROM ({NEXT_REVENUE_GAUSSIAN_SQL}) JOIN ({LATEST_REVENUE_SQL}) USING (company)
WHERE latest_revenue IS NOT NULL
"""


def investment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by estimated profit."""
    return investment.investment_ranking(read_sales(spark, data_dir))


INVESTMENT_RANKING_TEXT_ORDER_SQL = f"""
SELECT company, est_profit, position AS numeric_position,
       row_number() OVER (
           ORDER BY if(est_profit < 0, '-', '') || abs(est_profit)::VARCHAR::DECIMAL(38, 2) DESC,
                    company
       ) AS text_position
FROM ({INVESTMENT_RANKING_SQL})
"""


def investment_ranking_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the numeric ranking with the lexicographic ranking used in legacy reports."""
    return investment.investment_ranking_text_order(read_sales(spark, data_dir))


BEST_INVESTMENT_SQL = f"""
SELECT company, est_profit FROM ({INVESTMENT_RANKING_SQL}) WHERE position = 1
"""


def best_investment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company with the highest estimated profit."""
    return investment.best_investment(read_sales(spark, data_dir))


INVESTMENT_PICK_STABILITY_SQL = f"""
WITH trials AS (
    SELECT *, unnest(generate_series(1, 1000)) AS seed
    FROM ({REVENUE_MOMENTS_SQL}) JOIN ({LATEST_REVENUE_SQL}) USING (company)
    WHERE latest_revenue IS NOT NULL
), placed AS (
    SELECT *, {normal_draw_sql("seed || ':' || company")} AS z,
           row_number() OVER (
               PARTITION BY seed
               ORDER BY mean_revenue + stddev_revenue * z - latest_revenue DESC, company
           ) AS position
    FROM trials
)
SELECT company, count(*) FILTER (position = 1) AS wins, count(*) FILTER (position <= 10) AS top_ten,
       any_value(mean_revenue - latest_revenue) AS expected_profit
FROM placed GROUP BY company
"""


def investment_pick_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each company ranks first across 1,000 random seeds."""
    return investment.investment_pick_stability(read_sales(spark, data_dir))
