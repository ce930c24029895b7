"""Data quality checks for the sales table: missing values, misspellings, duplicates and outliers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, when

from specworth.distributed.joins import null_safe_join, materialize_lookup
from specworth.distributed.quantiles import exact_median
from specworth.distributed.workspace import materialize
from specworth.functions.fingerprints import fingerprint
from specworth.functions.measures import revenue
from specworth.functions.text import normalize_component_value, weighted_mode
from specworth.operators.components import unpivot_components
from specworth.schema import NUMERIC_COLUMN_TYPES, SALES_COLUMNS, TEXT_COLUMNS


def _unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its ``column_name`` and a ``text`` or ``number`` value."""
    stack_args = [
        *(f"'{name}', {name}, bigint(NULL)" for name in TEXT_COLUMNS),
        *(f"'{name}', string(NULL), bigint({name})" for name in NUMERIC_COLUMN_TYPES),
    ]
    stacked = df.selectExpr(f"stack({len(stack_args)}, {', '.join(stack_args)})")
    return stacked.toDF("column_name", "text", "number")


def sales_column_profile(sales: DataFrame) -> DataFrame:
    """Profile each column for null, distinct, blank, overlong and non-positive values in one pass."""
    value_counts = (
        _unpivot_columns(sales).groupBy("column_name", "text", "number").count()
    )
    # Add a zero-count row for every column so that an empty table still produces a profile.
    zero_counts = sales.sparkSession.createDataFrame(
        pa.table({"column_name": SALES_COLUMNS, "count": [0] * len(SALES_COLUMNS)})
    )
    is_text = col("column_name").isin(*TEXT_COLUMNS)
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(IF(text IS NULL AND number IS NULL, count, 0))").alias(
                "null_count"
            ),
            expr("count(text) + count(number)").alias("distinct_count"),
            when(is_text, expr("sum(IF(trim(text) = '', count, 0))")).alias(
                "blank_count"
            ),
            F.max(length("text")).alias("max_length"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            when(~is_text, expr("sum(IF(number <= 0, count, 0))")).alias(
                "non_positive_count"
            ),
        )
    )


def spelling_variants(sales: DataFrame) -> DataFrame:
    """Find component values that differ only in spelling, each with its most common spelling.

    These variants split what should be one cost into several. Only distinct values are normalized,
    so the Python UDF never runs on the raw sales rows.
    """
    by_value = unpivot_components(sales, []).dropna().groupBy("component", "value")
    spellings = materialize(
        by_value.agg(count("*").alias("row_count")).withColumn(
            "folded", normalize_component_value(col("value"))
        )
    )
    groups = spellings.groupBy("component", "folded").agg(
        count("*").alias("spellings"),
        weighted_mode("value").alias("usual_value"),
    )
    return null_safe_join(
        spellings, groups.filter("spellings > 1"), ["component", "folded"]
    ).select("component", "value", "row_count", "usual_value")


def repeated_row_impact(sales: DataFrame) -> DataFrame:
    """Compare units and revenue before and after deduplication for companies with duplicate rows."""
    fingerprinted = sales.selectExpr(
        "company", "price", "sales", *fingerprint(SALES_COLUMNS)
    )
    deduplicated = fingerprinted.groupBy(*fingerprinted.columns).agg(
        count("*").alias("copies")
    )
    company_totals = deduplicated.groupBy("company").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        expr("sum(sales * copies)").alias("total_sales"),
        F.sum("sales").alias("total_sales_once"),
        F.sum(revenue() * col("copies")).alias("revenue"),
        F.sum(revenue()).alias("revenue_once"),
    )
    return company_totals.filter("row_count > distinct_rows")


def price_outliers(
    sales: DataFrame, factor: float = 3.0, min_rows: int = 5
) -> DataFrame:
    """Return rows priced more than ``factor`` times above or below their model's yearly median.

    A model is checked only in years with at least ``min_rows`` prices and a positive median.
    """
    keys = ["company", "type_name", "year"]
    valid_sales = sales.dropna(subset=[*keys, "price"])
    medians = exact_median(valid_sales, keys, "price", "median_price", min_rows)
    positive_medians = medians.filter("median_price > 0")
    price = col("price").cast("double")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        null_safe_join(
            valid_sales, materialize_lookup(positive_medians.drop("row_count")), keys
        )
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )
