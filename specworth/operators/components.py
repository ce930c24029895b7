"""Component cost estimates, assuming each component is a fixed share of the laptop's price.

Mean prices in this module are averaged over sales rows and are not weighted by units sold.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lag, lit, try_divide

from specworth.distributed.joins import (
    maybe_broadcast,
    null_safe_join,
    within_broadcast_limit,
)
from specworth.distributed.ranking import with_row_number
from specworth.functions.measures import safe_divide, revenue, percent_of
from specworth.schema import COMPONENTS, OVERHEAD
from specworth.shares import DEFAULT_SHARES, Shares

Lookups = Mapping[str, DataFrame]


def unpivot_components(
    df: DataFrame, id_columns: Sequence[str], items: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Unpivot each row into one (``component``, ``value``) row per component, in a single pass."""
    return df.unpivot(list(id_columns), list(items), "component", "value")


def build_component_lookups(
    table: DataFrame, items: Sequence[str] = COMPONENTS
) -> Lookups:
    """Split a materialized table into one lookup per ``component``, broadcasting the small ones.

    A single high-cardinality component therefore causes one shuffle instead of seven.
    """
    can_broadcast = dict(
        table.groupBy("component").agg(within_broadcast_limit(table)).collect()
    )
    return {
        item: maybe_broadcast(
            can_broadcast.get(item, True), table.filter(f"component = '{item}'")
        )
        for item in items
    }


def join_component_lookups(
    df: DataFrame, lookups: Lookups, lookup_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join each component's lookup, adding the columns ``<component>_<lookup_column>``.

    Each lookup must be unique on ``value`` and ``keys``. Unmatched values get null.
    """
    for component, lookup in lookups.items():
        columns = [
            *keys,
            f"value AS {component}",
            f"{lookup_column} AS {component}_{lookup_column}",
        ]
        df = null_safe_join(df, lookup.selectExpr(*columns), [*keys, component], "left")
    return df


def price_totals(
    sales: DataFrame, keys: Sequence[str] = (), items: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Aggregate ``row_count`` and ``price_total`` over priced rows for each value of ``items``.

    The ``overhead`` item has a null value and covers all rows. Totals are additive across batches.
    """
    with_overhead = sales.withColumn(OVERHEAD, lit(None).cast("string"))
    return (
        unpivot_components(with_overhead, [*keys, "price"], items)
        .groupBy("component", "value", *keys)
        .agg(count("price").alias("row_count"), F.sum("price").alias("price_total"))
    )


def option_totals(
    sales: DataFrame, keys: Sequence[str] = (), items: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Return ``price_totals`` for the overhead and every selectable (non-null, priced) value."""
    totals = price_totals(sales.filter("price IS NOT NULL"), keys, (*items, OVERHEAD))
    return totals.filter(f"value IS NOT NULL OR component = '{OVERHEAD}'")


def mean_price() -> Column:
    """Return the mean price expression for a ``price_totals`` row."""
    return try_divide("price_total", "row_count")


def estimated_cost(shares: Shares = DEFAULT_SHARES) -> Column:
    """Return the estimated cost expression for a ``price_totals`` row."""
    return percent_of(mean_price(), shares.percent())


def component_allocation(
    sales: DataFrame, shares: Shares = DEFAULT_SHARES
) -> DataFrame:
    """Allocate each row's price across seven rows of ``component``, ``value`` and ``cost``."""
    id_columns = [column for column in sales.columns if column not in COMPONENTS]
    cost = percent_of(col("price"), shares.percent())
    return unpivot_components(sales, id_columns).withColumn("cost", cost)


def component_costs(sales: DataFrame, shares: Shares = DEFAULT_SHARES) -> DataFrame:
    """Compute each component value's ``est_cost``: its share of the mean price of laptops with it."""
    cost = estimated_cost(shares).alias("est_cost")
    return price_totals(sales).select("component", "value", cost)


def overhead_cost(
    sales: DataFrame, shares: Shares = DEFAULT_SHARES, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the overhead (brand value, design, build quality), overall or grouped by ``by``."""
    return sales.groupBy(*by).agg(
        percent_of(avg("price"), shares.overhead).alias(OVERHEAD)
    )


def component_options(sales: DataFrame) -> DataFrame:
    """List the values that can be priced, with their ``position`` in descending string order."""
    options = (
        unpivot_components(sales.filter("price IS NOT NULL"), []).dropna().distinct()
    )
    return with_row_number(options, [desc("value")], ["component"])


def os_revenue_from_totals(
    totals: DataFrame, shares: Shares = DEFAULT_SHARES
) -> DataFrame:
    """Replace ``row_count`` and ``price_total`` with ``unit_cost`` and ``est_revenue``."""
    return (
        totals.withColumn("unit_cost", percent_of(mean_price(), shares.op_sys))
        .withColumn("est_revenue", expr("total_sales * unit_cost"))
        .drop("row_count", "price_total")
    )


def os_revenue(sales: DataFrame, shares: Shares = DEFAULT_SHARES) -> DataFrame:
    """Estimate each operating system provider's revenue as units sold times mean unit cost."""
    totals = sales.groupBy("op_sys").agg(
        F.sum("sales").alias("total_sales"),
        count("price").alias("row_count"),
        F.sum("price").alias("price_total"),
    )
    return os_revenue_from_totals(totals, shares)


def component_provider_revenue(
    sales: DataFrame, shares: Shares = DEFAULT_SHARES
) -> DataFrame:
    """Compute the ``os_revenue`` estimate and the share of actual revenue for every component."""
    unpivoted = unpivot_components(
        sales.dropna(subset=["price", "sales"]), ["price", "sales"]
    )
    return unpivoted.groupBy("component", "value").agg(
        F.sum("sales").alias("total_sales"),
        (F.sum("sales") * percent_of(avg("price"), shares.percent())).alias(
            "est_revenue"
        ),
        percent_of(F.sum(revenue().cast("double")), shares.percent()).alias(
            "weighted_revenue"
        ),
    )


def component_cost_trend(
    sales: DataFrame, shares: Shares = DEFAULT_SHARES
) -> DataFrame:
    """Compute each value's yearly cost and its ratio to the cost in the previous year with data."""
    totals = price_totals(sales.dropna(subset=["price", "year"]), ["year"]).dropna(
        subset="value"
    )
    year_window = Window.partitionBy("component", "value").orderBy("year")
    return (
        totals.withColumn("est_cost", estimated_cost(shares))
        .withColumn("previous_year", lag("year").over(year_window))
        .withColumn("previous_cost", lag("est_cost").over(year_window))
        .withColumn("cost_ratio", safe_divide("est_cost", "previous_cost"))
        .drop("price_total", "previous_cost")
    )
