"""Frequent itemset mining for bundles of component values that are often sold together.

Uses a level-wise Apriori search (Agrawal and Srikant, 1994): a bundle is counted only if the subset
without its first value is frequent. Each row has one value per component, so at most ``one_in``
bundles over the same components can reach the minimum support of ``1 / one_in``. This bounds the
size of every table broadcast here, regardless of input size.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, row_number

from specworth.distributed.workspace import materialize
from specworth.operators.components import (
    unpivot_components,
    build_component_lookups,
    join_component_lookups,
)
from specworth.schema import COMPONENTS

# Frequent values are encoded from 1; this code marks a component that is not part of the bundle.
_WILDCARD_CODE = 0
_TOTAL_COLUMNS = ("row_count", "total_sales", "prices", "price_total")


def _encode_frequent_values(sales: DataFrame, min_support: int) -> DataFrame:
    """Assign an integer ``code`` to each value that occurs in at least ``min_support`` rows."""
    counts = (
        unpivot_components(sales, []).dropna().groupBy("component", "value").count()
    )
    code = row_number().over(Window.partitionBy("component").orderBy("value"))
    frequent_values = counts.filter(col("count") >= min_support)
    return materialize(frequent_values.select("component", "value", code.alias("code")))


def _build_baskets(sales: DataFrame, codes: DataFrame) -> DataFrame:
    """Aggregate sales by code combination. Rare values become wildcards, which merges many rows."""
    encoded = join_component_lookups(
        sales, build_component_lookups(codes), "code"
    ).selectExpr(
        *(f"coalesce({name}_code, {_WILDCARD_CODE}) AS {name}" for name in COMPONENTS),
        "price",
        "sales",
    )
    return materialize(
        encoded.groupBy(*COMPONENTS).agg(
            count("*").alias("row_count"),
            F.sum("sales").alias("total_sales"),
            count("price").alias("prices"),
            F.sum("price").alias("price_total"),
        )
    )


def _mask_codes(mask: str) -> list[str]:
    """Return SQL for a row's seven codes, with wildcards for components outside the bitmask."""
    return [
        f"IF(getbit({mask}, {n}) = 1, {name}, {_WILDCARD_CODE})"
        for n, name in enumerate(COMPONENTS)
    ]


def _filter_by_frequent_subset(
    candidates: DataFrame, mask: str, frequent_bundles: DataFrame
) -> DataFrame:
    """Keep the candidates whose subset selected by ``mask`` is in ``frequent_bundles``."""
    subsets = frequent_bundles.selectExpr(
        *(f"{name} AS part_{name}" for name in COMPONENTS)
    )
    join_condition = " AND ".join(
        f"{code} = {column}" for code, column in zip(_mask_codes(mask), subsets.columns)
    )
    return candidates.join(broadcast(subsets), expr(join_condition), "left_semi")


def _find_frequent_bundles(
    baskets: DataFrame, size: int, previous_level: DataFrame | None, min_support: int
) -> DataFrame:
    """Find the frequent bundles of ``size`` values, pruning with those of ``size - 1`` if given.

    A basket is counted once for each component subset (a bit ``mask``) in which it has no wildcards.
    """
    bits = [1 << bit for bit in range(len(COMPONENTS))]
    masks = ", ".join(str(sum(subset)) for subset in combinations(bits, size))
    present_mask = " + ".join(
        f"IF({name} = {_WILDCARD_CODE}, 0, {bit})"
        for name, bit in zip(COMPONENTS, bits)
    )
    candidates = baskets.selectExpr(
        "*", f"{present_mask} AS held", f"explode(array({masks})) AS mask"
    )
    candidates = candidates.filter("mask & held = mask")
    if previous_level is not None:
        mask_without_first = "mask & (mask - 1)"
        candidates = _filter_by_frequent_subset(
            candidates, mask_without_first, previous_level
        )
    bundles = candidates.selectExpr(*_mask_codes("mask"), *_TOTAL_COLUMNS).toDF(
        *COMPONENTS, *_TOTAL_COLUMNS
    )
    totals = bundles.groupBy(*COMPONENTS).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    return materialize(
        totals.filter(col("row_count") >= min_support).withColumn("size", lit(size))
    )


def component_bundles(sales: DataFrame, one_in: int = 200) -> DataFrame:
    """Return bundles of two to seven values that occur in at least ``1 / one_in`` of the rows.

    Components outside the bundle are null, and ``size`` is the number of non-null components.
    """
    min_support = -(-sales.count() // one_in)
    codes = _encode_frequent_values(sales, min_support)
    baskets = _build_baskets(sales, codes)
    levels = [_find_frequent_bundles(baskets, 2, None, min_support)]
    for size in range(3, len(COMPONENTS) + 1):
        # A frequent bundle requires ``size`` frequent subsets at the previous level.
        if levels[-1].count() < size:
            break
        levels.append(_find_frequent_bundles(baskets, size, levels[-1], min_support))

    decode_lookups = build_component_lookups(
        codes.selectExpr("component", "code AS value", "value AS text")
    )
    return join_component_lookups(
        reduce(DataFrame.unionByName, levels), decode_lookups, "text"
    ).selectExpr(
        *(f"{name}_text AS {name}" for name in COMPONENTS),
        "size",
        "row_count",
        "total_sales",
        "try_divide(price_total, prices) AS mean_price",
    )
