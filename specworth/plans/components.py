"""Queries for laptop component costs, revenue and price premiums."""

from pyspark.sql import DataFrame, SparkSession

from specworth.operators import bundles, components, matched_prices
from specworth.plans.sql_parts import (
    CONFIG_COLUMNS_SQL,
    CONFIG_IS_COMPLETE,
    UNPIVOT_COMPONENTS_SQL,
)
from specworth.schema import COMPONENTS
from specworth.sources.tables import read_sales

COMPONENT_ALLOCATION_SQL = f"""
SELECT company, type_name, weight, price, year, sales, component, value,
       (share * price)::DOUBLE AS cost
FROM laptop_sales, {UNPIVOT_COMPONENTS_SQL}
"""


def component_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each row's price across its seven components."""
    return components.component_allocation(read_sales(spark, data_dir))


COMPONENT_COSTS_SQL = f"""
SELECT component, value, avg(share * price) AS est_cost
FROM laptop_sales, {UNPIVOT_COMPONENTS_SQL} GROUP BY ALL
"""


def component_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of each component value."""
    return components.component_costs(read_sales(spark, data_dir))


OVERHEAD_COST_SQL = "SELECT 0.15 * avg(price) AS overhead FROM laptop_sales"


def overhead_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean overhead (non-component) cost per laptop."""
    return components.overhead_cost(read_sales(spark, data_dir))


OS_REVENUE_SQL = """
SELECT op_sys, sum(sales)::BIGINT AS total_sales, 0.05 * avg(price) AS unit_cost,
       total_sales * unit_cost AS est_revenue
FROM laptop_sales GROUP BY op_sys
"""


def os_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate provider revenue for each operating system."""
    return components.os_revenue(read_sales(spark, data_dir))


COMPONENT_OPTIONS_SQL = f"""
SELECT component, value, row_number() OVER (PARTITION BY component ORDER BY value DESC) AS position
FROM ({COMPONENT_COSTS_SQL}) WHERE value IS NOT NULL AND est_cost IS NOT NULL
"""


def component_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available options for each component."""
    return components.component_options(read_sales(spark, data_dir))


COMPONENT_COST_TREND_SQL = f"""
WITH costs AS (
    SELECT component, value, year, count(*) AS row_count, avg(share * price) AS est_cost
    FROM laptop_sales, {UNPIVOT_COMPONENTS_SQL}
    WHERE price IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT this.*, earlier.year AS previous_year,
       CASE WHEN earlier.est_cost > 0 THEN this.est_cost / earlier.est_cost END AS cost_ratio
FROM costs AS this ASOF LEFT JOIN costs AS earlier
    ON this.component = earlier.component AND this.value = earlier.value
    AND this.year > earlier.year
"""


def component_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly cost trend of each component value."""
    return components.component_cost_trend(read_sales(spark, data_dir))


COMPONENT_PROVIDER_REVENUE_SQL = f"""
SELECT component, value, sum(sales)::BIGINT AS total_sales,
       sum(sales) * avg(share * price) AS est_revenue,
       sum(share * price * sales)::DOUBLE AS weighted_revenue
FROM laptop_sales, {UNPIVOT_COMPONENTS_SQL} WHERE price IS NOT NULL AND sales IS NOT NULL GROUP BY ALL
"""


def component_provider_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate provider revenue per component value from both mean and sales-weighted costs."""
    return components.component_provider_revenue(read_sales(spark, data_dir))


_PREMIUMS_OF_ONE_COMPONENT = """
SELECT '{0}' AS component, a.{0} AS value_a, b.{0} AS value_b, count(*) AS contexts,
       avg(a.price) AS mean_price_a, avg(b.price) AS mean_price_b
FROM offers AS a JOIN offers AS b USING (company, type_name, year, {1})
WHERE a.{0} < b.{0} GROUP BY ALL
"""
UPGRADE_PREMIUMS_SQL = f"""
WITH offers AS (
    SELECT company, type_name, year, {CONFIG_COLUMNS_SQL}, avg(price) AS price
    FROM laptop_sales WHERE price > 0 AND {CONFIG_IS_COMPLETE} GROUP BY ALL
)
""" + "UNION ALL".join(
    _PREMIUMS_OF_ONE_COMPONENT.format(
        name, ", ".join(c for c in COMPONENTS if c != name)
    )
    for name in COMPONENTS
)


def upgrade_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual prices of laptops that differ in exactly one component."""
    return matched_prices.upgrade_premiums(read_sales(spark, data_dir))


_PREMIUMS_OVER_USUAL_OF_ONE_COMPONENT = """
SELECT '{0}' AS component, usual_value, {0} AS value, count(*) AS contexts,
       avg(usual_price) AS mean_usual_price, avg(price) AS mean_price,
       avg(price - usual_price) AS premium
FROM (
    SELECT *, first({0}) OVER context AS usual_value, first(price) OVER context AS usual_price
    FROM offers
    WINDOW context AS (PARTITION BY company, type_name, year, {1} ORDER BY copies DESC, {0})
)
WHERE {0} <> usual_value GROUP BY ALL
"""
PREMIUMS_OVER_USUAL_SQL = f"""
WITH offers AS (
    SELECT company, type_name, year, {CONFIG_COLUMNS_SQL}, avg(price) AS price, count(*) AS copies
    FROM laptop_sales
    WHERE price > 0 AND company || type_name || year IS NOT NULL AND {CONFIG_IS_COMPLETE}
    GROUP BY ALL
)
""" + "UNION ALL".join(
    _PREMIUMS_OVER_USUAL_OF_ONE_COMPONENT.format(
        name, ", ".join(c for c in COMPONENTS if c != name)
    )
    for name in COMPONENTS
)


def premiums_over_usual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each option's premium over the most common one in otherwise identical laptops."""
    return matched_prices.premiums_over_usual(read_sales(spark, data_dir))


COMPONENT_BUNDLES_SQL = f"""
SELECT {CONFIG_COLUMNS_SQL}, (7 - bit_count(grouping({CONFIG_COLUMNS_SQL})))::INT AS size, count(*) AS row_count,
       sum(sales)::BIGINT AS total_sales, avg(price) AS mean_price
FROM laptop_sales GROUP BY CUBE ({CONFIG_COLUMNS_SQL})
HAVING size >= 2 AND size = list_count([{CONFIG_COLUMNS_SQL}])
    AND 200 * count(*) >= (SELECT count(*) FROM laptop_sales)
"""


def component_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of component values."""
    return bundles.component_bundles(read_sales(spark, data_dir))
