"""Price differences between laptops that differ only in year or in one component."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, ceil, col, count, exp, expr, lag, ln

from specworth.distributed.joins import null_safe_join
from specworth.distributed.workspace import materialize
from specworth.functions.fingerprints import FINGERPRINT_COLUMNS, fingerprint
from specworth.operators.contexts import CONTEXT_COLUMNS, explode_contexts
from specworth.schema import COMPONENTS

_PRODUCT = ("company", "type_name", *COMPONENTS)

# Contexts with more values than this are split into tiles to spread the self-join across tasks.
VALUES_PER_TILE = 256


def _filter_complete_rows(sales: DataFrame) -> DataFrame:
    return sales.filter("price > 0").dropna(subset=[*_PRODUCT, "year"])


def like_for_like_price_index(sales: DataFrame) -> DataFrame:
    """Compute each company's year-over-year price change on products sold in both years.

    ``price_ratio`` is the geometric mean of this year's price divided by last year's, so changes
    in the company's product mix do not affect it.
    """
    prices = (
        _filter_complete_rows(sales)
        .selectExpr(*fingerprint(_PRODUCT), "company", "year", "price")
        .groupBy(*FINGERPRINT_COLUMNS, "company", "year")
        .agg(avg("price").alias("price"))
    )
    year_window = Window.partitionBy(*FINGERPRINT_COLUMNS).orderBy("year")
    price_changes = prices.select(
        "company",
        "year",
        lag("year").over(year_window).alias("previous_year"),
        ln(col("price") / lag("price").over(year_window)).alias("log_ratio"),
    )
    return (
        price_changes.filter("previous_year + 1 = year")
        .groupBy("company", "year")
        .agg(
            count("*").alias("matched_products"),
            exp(avg("log_ratio")).alias("price_ratio"),
        )
    )


def _get_comparable_prices(sales: DataFrame) -> DataFrame:
    """Return each value's mean ``price`` in every context with multiple values (``choices`` > 1).

    A context consists of the company, model, year and the other six components.
    """
    by_product = _filter_complete_rows(sales).groupBy(*_PRODUCT, "year")
    prices = materialize(
        by_product.agg(avg("price").alias("price"), count("*").alias("copies"))
    )
    context_prices = explode_contexts(
        prices, ["price", "copies"], fixed=["company", "type_name", "year"]
    )
    counts = context_prices.groupBy(*CONTEXT_COLUMNS).agg(count("*").alias("choices"))
    return materialize(
        null_safe_join(context_prices, counts.filter("choices > 1"), CONTEXT_COLUMNS)
    )


def premiums_over_usual(sales: DataFrame) -> DataFrame:
    """Compute the premium of each ``value`` over the ``usual_value`` in otherwise identical laptops.

    The usual value is the most frequent one in its context, with ties broken by sort order. Other
    values are compared only with this baseline, so the work is linear in the number of values. The
    prices and their difference, ``premium``, are averaged over the ``contexts`` containing both.
    """
    prices = _get_comparable_prices(sales)
    baseline = expr("min(struct(-copies, value, price)) AS usual")
    with_baseline = null_safe_join(
        prices, prices.groupBy(*CONTEXT_COLUMNS).agg(baseline), CONTEXT_COLUMNS
    )
    return (
        with_baseline.filter("value <> usual.value")
        .groupBy("component", col("usual.value").alias("usual_value"), "value")
        .agg(
            count("*").alias("contexts"),
            avg("usual.price").alias("mean_usual_price"),
            avg("price").alias("mean_price"),
            expr("avg(price - usual.price) AS premium"),
        )
    )


def upgrade_premiums(sales: DataFrame) -> DataFrame:
    """Compare prices for each pair of component values in otherwise identical laptops.

    The premium for a pair is the difference between its mean prices over the contexts containing
    both values, which ``contexts`` counts. The output is quadratic in the number of values per
    context; use ``premiums_over_usual`` when cardinality is high.

    Sales rows are aggregated to one price per context and value before the self-join, so raw rows
    are never paired and every pair of values contributes to the result.
    """
    num_tiles = ceil(col("choices") / VALUES_PER_TILE)
    prices = _get_comparable_prices(sales).withColumn("tiles", num_tiles)
    left = prices.selectExpr(
        *CONTEXT_COLUMNS,
        "explode(sequence(0, tiles - 1)) AS tile",
        "component",
        "value AS value_a",
        "price AS price_a",
    )
    right = prices.selectExpr(
        *CONTEXT_COLUMNS,
        "pmod(xxhash64(value), tiles) AS tile",
        "value AS value_b",
        "price AS price_b",
    )
    return (
        left.join(right.hint("merge"), [*CONTEXT_COLUMNS, "tile"])
        .filter("value_a < value_b")
        .groupBy("component", "value_a", "value_b")
        .agg(
            count("*").alias("contexts"),
            avg("price_a").alias("mean_price_a"),
            avg("price_b").alias("mean_price_b"),
        )
    )
