"""Text formatting and normalization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    format_string,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    replace,
    trim,
    when,
)
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def compatibility_form(text: pd.Series) -> pd.Series:
    """Apply Unicode NFKC normalization, for which Spark has no built-in function."""
    return text.str.normalize("NFKC")


def format_amount(amount: Column) -> Column:
    """Format an amount to two decimals, rounding half away from zero; no grouping or exponent."""
    return when(amount.isNotNull(), format_string("%.2f", amount))


def normalize_component_value(value: Column) -> Column:
    """NFKC-normalize and lowercase a component value, removing spaces and one trailing ``.0``."""
    normalized = replace(lower(compatibility_form(value)), lit(" "))
    return regexp_replace(normalized, r"\.0\z", "")


def normalize_company_name(name: Column) -> Column:
    """Trim and lowercase a company name."""
    return lower(trim(name))


def weighted_mode(text: str) -> Column:
    """Aggregate to the ``text`` value with the highest ``row_count``; ties go to the smallest."""
    return expr(f"min_by({text}, struct(-row_count, {text}))")
