"""Parse numeric laptop specs and find the cheapest laptop that satisfies each request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from specworth.distributed.joins import null_safe_join, materialize_lookup
from specworth.distributed.quantiles import exact_median
from specworth.distributed.ranking import with_row_number
from specworth.distributed.workspace import materialize
from specworth.functions.specs import SPEC_EXPRESSIONS, INTEGER_SPEC_COLUMNS
from specworth.functions.text import compatibility_form
from specworth.operators.components import (
    unpivot_components,
    build_component_lookups,
    join_component_lookups,
)
from specworth.schema import COMPONENTS

_PRODUCT = ("company", "type_name", *COMPONENTS)
_MIN_SPEC_COLUMNS = ("inches", "screen_resolution", "cpu", "ram", "memory")


def numeric_specs(
    df: DataFrame, text_cols: Sequence[str] = tuple(SPEC_EXPRESSIONS)
) -> DataFrame:
    """Add numeric specs parsed from ``text_cols``: inches, pixels, GHz, gigabytes and kilograms.

    Capacities are summed (1 TB = 1000 GB), and ``ssd_gb`` is the solid-state part of the storage.
    A spec is null if its source string is null or unparseable. Each distinct string is parsed once.
    """
    when_clauses = (
        f"WHEN '{name}' THEN array({', '.join(SPEC_EXPRESSIONS[name].values())})"
        for name in text_cols
    )
    parsed_specs = materialize(
        unpivot_components(df, [], text_cols)
        .distinct()
        .withColumn("text", lower(compatibility_form("value")))
        .selectExpr(
            "component",
            "value",
            f"CASE component {' '.join(when_clauses)} END AS figures",
        )
    )
    spec_exprs = (
        f"{'int' if spec in INTEGER_SPEC_COLUMNS else 'double'}({name}_figures[{index}]) AS {spec}"
        for name in text_cols
        for index, spec in enumerate(SPEC_EXPRESSIONS[name])
    )
    joined = join_component_lookups(
        df, build_component_lookups(parsed_specs, text_cols), "figures"
    )
    return joined.selectExpr(*df.columns, *spec_exprs)


def get_current_offers(sales: DataFrame, year: int, min_price: int = 5000) -> DataFrame:
    """Return each fully specified laptop sold in ``year`` with its median price.

    Prices below ``min_price`` are excluded as data entry errors.
    """
    on_sale = sales.filter((col("year") == year) & (col("price") >= min_price))
    medians = exact_median(
        on_sale.dropna(subset=_PRODUCT), _PRODUCT, "price", "offer_price"
    )
    return medians.drop("row_count")


def cheapest_suitable_laptop(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the cheapest offer meeting each request's minimum screen, CPU, RAM and storage specs.

    The preferred company, if set, must also match. A null or unparseable request spec imposes no
    constraint, and an unparseable offer spec fails any constraint on it. Ties are broken by the
    offer's product columns, which are null in the result if no offer matches.

    To avoid a cross join of requests and offers, components are processed one at a time: each
    offer's specs are replaced by the requested thresholds they meet, and the result is
    deduplicated, keeping the cheapest offer. The cost therefore scales with the number of
    distinct thresholds rather than the number of laptops.
    """
    spec_cols = [spec for name in _MIN_SPEC_COLUMNS for spec in SPEC_EXPRESSIONS[name]]
    requirement_cols = ["company", *spec_cols]
    request_specs = numeric_specs(requests, _MIN_SPEC_COLUMNS).select(
        "request_id", *requirement_cols
    )
    requirements = materialize(request_specs.select(*requirement_cols).distinct())
    ranked = with_row_number(offers, ["offer_price", *_PRODUCT])

    def keep_cheapest(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy(*requirement_cols).agg(
            F.min("position").alias("position")
        )

    company_or_wildcard = "explode(array(company, NULL)) AS company"
    best_offers = keep_cheapest(
        numeric_specs(ranked, _MIN_SPEC_COLUMNS).selectExpr(
            company_or_wildcard, *spec_cols, "position"
        )
    )
    join_keys = ["company"]
    for name in _MIN_SPEC_COLUMNS:
        min_to_spec = {f"wanted_{spec}": spec for spec in SPEC_EXPRESSIONS[name]}
        thresholds = requirements.selectExpr(
            *join_keys,
            *(f"{spec} AS {min_col}" for min_col, spec in min_to_spec.items()),
        )
        meets_thresholds = " AND ".join(
            f"({min_col} IS NULL OR {spec} >= {min_col})"
            for min_col, spec in min_to_spec.items()
        )
        eligible = null_safe_join(
            best_offers, materialize_lookup(thresholds.distinct()), join_keys
        ).filter(meets_thresholds)
        best_offers = keep_cheapest(
            eligible.drop(*min_to_spec.values()).withColumnsRenamed(min_to_spec)
        )
        join_keys += min_to_spec.values()
    matches = null_safe_join(
        best_offers, ranked.withColumnRenamed("company", "maker"), ["position"]
    )
    return null_safe_join(
        request_specs, materialize_lookup(matches), requirement_cols, "left"
    ).selectExpr("request_id", "maker AS company", *_PRODUCT[1:], "offer_price")
