"""Fix the issues found by the data quality checks by standardizing company names and values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from specworth.distributed.joins import null_safe_join, materialize_lookup
from specworth.distributed.workspace import materialize
from specworth.functions.text import normalize_component_value
from specworth.operators.aliases import company_alias_groups
from specworth.operators.components import (
    unpivot_components,
    build_component_lookups,
    estimated_cost,
    option_totals,
    join_component_lookups,
)
from specworth.operators.estimator import CostModel, estimate_prices
from specworth.operators.quality import spelling_variants
from specworth.schema import COMPONENTS
from specworth.shares import DEFAULT_SHARES, Shares


def cleaned_sales(sales: DataFrame) -> DataFrame:
    """Return all sales rows with company names and component values in their canonical spelling.

    Each company name is replaced by its ``main_company`` from ``company_alias_groups``, so a typo
    maps to the closest brand, while real brands that differ by one letter are not merged.
    """
    aliases = company_alias_groups(sales).filter("company <> main_company")
    brand_lookup = materialize_lookup(
        aliases.selectExpr("company", "main_company AS brand")
    )
    variants = materialize(spelling_variants(sales).filter("value <> usual_value"))
    with_spellings = join_component_lookups(
        sales, build_component_lookups(variants), "usual_value"
    )
    with_brands = null_safe_join(with_spellings, brand_lookup, ["company"], "left")
    corrections = {
        "company": "brand",
        **{name: f"{name}_usual_value" for name in COMPONENTS},
    }
    corrected = {
        name: coalesce(correction, name) for name, correction in corrections.items()
    }
    return with_brands.withColumns(corrected).select(*sales.columns)


def estimate_prices_normalized(
    configs: DataFrame, sales: DataFrame, shares: Shares = DEFAULT_SHARES
) -> DataFrame:
    """Run ``estimate_prices`` with one cost shared by all spelling variants of a value.

    A request for ``8 gb`` then gets the cost computed from all ``8GB`` laptops, instead of a cost
    based on the few rows with the same typo, or no cost at all.
    """
    requested_values = unpivot_components(configs, []).dropna().distinct()
    spellings = materialize(
        option_totals(sales)
        .unionByName(requested_values, allowMissingColumns=True)
        .withColumn("folded", normalize_component_value(col("value")))
    )
    keys = ["component", "folded"]
    pooled_totals = spellings.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.sum("price_total").alias("price_total")
    )
    totals = null_safe_join(
        spellings.select(*keys, "value").distinct(), pooled_totals, keys
    )
    cost_table = materialize(totals.withColumn("est_cost", estimated_cost(shares)))
    return estimate_prices(configs, CostModel.from_table(cost_table))
