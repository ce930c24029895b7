"""Data quality queries run on the sales history before analysis."""

from pyspark.sql import DataFrame, SparkSession

from specworth.operators import aliases, cleaning, quality, specifications
from specworth.schema import NUMERIC_COLUMN_TYPES, SALES_COLUMNS
from specworth.sources.tables import read_sales

_TEXT_CHECKS = """count(*) FILTER ({0} SIMILAR TO ' *') AS blank_count,
    max(length({0}))::INT AS max_length"""
_NUMBER_CHECKS = """min({0})::BIGINT AS min_number, max({0})::BIGINT AS max_number,
    count(*) FILTER ({0} <= 0) AS non_positive_count"""
SALES_COLUMN_PROFILE_SQL = "UNION ALL BY NAME".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           {(_NUMBER_CHECKS if name in NUMERIC_COLUMN_TYPES else _TEXT_CHECKS).format(name)}
    FROM laptop_sales
    """ for name in SALES_COLUMNS)


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column for null, blank, overlong and out-of-range values."""
    return quality.sales_column_profile(read_sales(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find component values that have multiple spellings."""
    return quality.spelling_variants(read_sales(spark, data_dir))


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company name aliases by canonical brand."""
    return aliases.company_alias_groups(read_sales(spark, data_dir))


def cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales history with misspelt company names and component values corrected."""
    return cleaning.cleaned_sales(read_sales(spark, data_dir))


def numeric_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales history with specifications parsed into numbers in standard units."""
    return specifications.numeric_specs(read_sales(spark, data_dir))


REPEATED_ROW_IMPACT_SQL = """
WITH both_ways AS (
    SELECT *, false AS once FROM laptop_sales UNION ALL SELECT DISTINCT *, true FROM laptop_sales
)
SELECT company, count(*) FILTER (NOT once) AS row_count, count(*) FILTER (once) AS distinct_rows,
       (sum(sales) FILTER (NOT once))::BIGINT AS total_sales,
       (sum(sales) FILTER (once))::BIGINT AS total_sales_once,
       (sum(price * sales) FILTER (NOT once))::BIGINT AS revenue,
       (sum(price * sales) FILTER (once))::BIGINT AS revenue_once
FROM both_ways GROUP BY company HAVING row_count > distinct_rows
"""


def repeated_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows inflate each company's totals."""
    return quality.repeated_row_impact(read_sales(spark, data_dir))


PRICE_OUTLIERS_SQL = """
SELECT laptop_sales.*, median_price, if(price > median_price, 'high', 'low') AS direction
FROM laptop_sales JOIN (
    SELECT company, type_name, year, median(price)::DOUBLE AS median_price FROM laptop_sales
    GROUP BY company, type_name, year HAVING count(price) >= 5 AND median_price > 0
) USING (company, type_name, year)
WHERE price > 3 * median_price OR 3 * price < median_price
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with outlier prices, which are likely data entry errors."""
    return quality.price_outliers(read_sales(spark, data_dir))
