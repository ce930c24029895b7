"""Queries that combine all analyses for reporting and publishing."""

from pyspark.sql import DataFrame, SparkSession

from specworth.distributed.workspace import new_scratch_path
from specworth.jobs.publish import publish_analyses
from specworth.operators import report
from specworth.plans.components import (
    COMPONENT_COSTS_SQL,
    OS_REVENUE_SQL,
    OVERHEAD_COST_SQL,
)
from specworth.plans.revenue import (
    BEST_INVESTMENT_SQL,
    INVESTMENT_RANKING_SQL,
    NEXT_REVENUE_SQL,
)
from specworth.plans.sales import (
    AVG_PRICE_BY_RESOLUTION_SQL,
    MODEL_SALES_SQL,
    PRICE_RANGE_BY_YEAR_SQL,
    SALES_STATS_SQL,
)
from specworth.schema import COMPONENTS
from specworth.sources.tables import read_sales

# Selects every report line column except the formatted text.
REPORT_FIGURES_SQL = f"""
SELECT 1 AS section_no, row_number() OVER (ORDER BY company DESC) AS line_no, company AS name,
       NULL::VARCHAR AS detail, est_revenue AS figure1, NULL::DOUBLE AS figure2,
       NULL::DOUBLE AS figure3
FROM ({NEXT_REVENUE_SQL})
UNION ALL
SELECT 1 + list_position({list(COMPONENTS)}, component),
       row_number() OVER (PARTITION BY component ORDER BY value), value, NULL, est_cost, NULL, NULL
FROM ({COMPONENT_COSTS_SQL})
UNION ALL
SELECT 9, 1, NULL, NULL, overhead, NULL, NULL FROM ({OVERHEAD_COST_SQL})
UNION ALL
SELECT 10, position, company, NULL, est_profit, NULL, NULL FROM ({INVESTMENT_RANKING_SQL})
UNION ALL
SELECT 11, 1, company, NULL, est_profit, NULL, NULL FROM ({BEST_INVESTMENT_SQL})
UNION ALL
SELECT 12, position, company, type_name, total_sales, NULL, NULL FROM ({MODEL_SALES_SQL})
UNION ALL
SELECT 13, row_number() OVER (ORDER BY company), company, NULL, mean_sales, median_sales,
       stddev_sales
FROM ({SALES_STATS_SQL})
UNION ALL
SELECT 14, row_number() OVER (ORDER BY company, screen_resolution), company, screen_resolution,
       avg_price, NULL, NULL
FROM ({AVG_PRICE_BY_RESOLUTION_SQL})
UNION ALL
SELECT 15, row_number() OVER (ORDER BY company DESC, year DESC), company, year::VARCHAR, max_price,
       min_price, NULL
FROM ({PRICE_RANGE_BY_YEAR_SQL})
UNION ALL
SELECT 16, row_number() OVER (ORDER BY op_sys), op_sys, NULL, est_revenue, NULL, NULL
FROM ({OS_REVENUE_SQL})
"""


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data lines of the sales history report."""
    return report.report_lines(read_sales(spark, data_dir))


PUBLISH_ANALYSIS_TABLES_SQL = "UNION ALL".join(
    f"""
    SELECT '{name}' AS analysis, count(*) AS row_count, sum({control_col})::DOUBLE AS control_total
    FROM ({query})
    """
    for name, control_col, query in (
        ("next_revenue", "est_revenue", NEXT_REVENUE_SQL),
        ("component_costs", "est_cost", COMPONENT_COSTS_SQL),
        ("overhead_cost", "overhead", OVERHEAD_COST_SQL),
        ("investment_ranking", "est_profit", INVESTMENT_RANKING_SQL),
        ("best_investment", "est_profit", BEST_INVESTMENT_SQL),
        ("model_sales", "total_sales", MODEL_SALES_SQL),
        ("sales_stats", "median_sales", SALES_STATS_SQL),
        ("avg_price_by_resolution", "avg_price", AVG_PRICE_BY_RESOLUTION_SQL),
        ("price_range_by_year", "max_price", PRICE_RANGE_BY_YEAR_SQL),
        ("os_revenue", "est_revenue", OS_REVENUE_SQL),
    )
)


def publish_analysis_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's analyses as tables and return their manifest."""
    return publish_analyses(
        read_sales(spark, data_dir), new_scratch_path(spark, "analyses")
    )
