"""Approximate aggregations using fixed-size sketches, for when exact ones shuffle too much data."""

import math
from bisect import bisect_right

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from specworth.distributed.workspace import materialize
from specworth.operators.estimator import CostModel, estimate_prices
from specworth.operators.overview import aggregate_grouping_sets
from specworth.schema import COMPONENTS

_COMPANY_LEVELS = {"company_year": ("company", "year"), "company": ("company",)}
_MARKET_LEVELS = {**_COMPANY_LEVELS, "year": ("year",), "total": ()}

# Per-partition sketches are pre-merged into this many groups so no single task merges them all.
_MERGE_GROUPS = 256


def approx_price_quantiles(sales: DataFrame, sketch_size: int = 1000) -> DataFrame:
    """Estimate each company's 10th, 50th and 90th price percentiles, per year and overall.

    One KLL sketch (Karnin, Lang and Liberty, 2016) is built per company and year, then merged per
    company. Each result is an observed price, with a rank error of about 0.1% at the default size.
    """
    sketches = (
        sales.filter("price IS NOT NULL")
        .groupBy("company", "year")
        .agg(kll_sketch_agg_bigint("price", sketch_size).alias("sketch"))
    )
    merged_sketch = kll_merge_agg_bigint("sketch", sketch_size).alias("sketch")
    percentiles = {
        f"p{percent}": kll_sketch_get_quantile_bigint("sketch", lit(percent / 100))
        for percent in (10, 50, 90)
    }
    return (
        aggregate_grouping_sets(sketches, _COMPANY_LEVELS, merged_sketch)
        .withColumns({"row_count": kll_sketch_get_n_bigint("sketch"), **percentiles})
        .drop("sketch")
    )


def approx_distinct_configs(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct configurations on sale, per company, per year and overall.

    One HyperLogLog sketch of ``2**precision`` registers is built per company and year and merged
    for the other grouping sets. The default precision has a standard error of 0.8%.
    """
    sketches = (
        sales.dropna(subset=list(COMPONENTS))
        .groupBy("company", "year")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*COMPONENTS), precision).alias("sketch"),
        )
    )
    return aggregate_grouping_sets(
        sketches,
        _MARKET_LEVELS,
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_configs"),
    )


def approx_top_configs(sales: DataFrame, inverse_support: int = 2000) -> DataFrame:
    """Return configurations found in at least ``1 / inverse_support`` of fully specified rows.

    A frequent-items sketch selects at most ``2 * inverse_support`` candidates. Its error is below
    half the threshold, so no frequent configuration is missed. Only the candidates are then
    counted, which makes ``approx_rows`` exact without shuffling the rare configurations.
    """
    configs = (
        sales.select(*COMPONENTS).dropna().withColumn("key", xxhash64(*COMPONENTS))
    )
    max_tracked = 8 * inverse_support
    partial_sketches = configs.groupBy(
        pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    ).agg(
        expr(f"approx_top_k_accumulate(key, {max_tracked}) AS sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant because approx_top_k_combine fails on an empty partition.
    merged_sketch = materialize(
        partial_sketches.groupBy(lit(True)).agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    candidates = merged_sketch.selectExpr(
        f"explode(approx_top_k_estimate(sketch, {2 * inverse_support}).item) AS key",
        "total_rows",
    )
    return (
        configs.join(broadcast(candidates), "key")
        .groupBy(*COMPONENTS)
        .agg(count("*").alias("approx_rows"), F.max("total_rows").alias("total_rows"))
        .filter(col("approx_rows") * inverse_support >= col("total_rows"))
    )


def approx_quote_percentile(
    requests: DataFrame, sales: DataFrame, model: CostModel, num_quantiles: int = 400
) -> DataFrame:
    """Add ``est_price`` and ``market_fraction``, the fraction of sales rows priced at or below it.

    Market prices are summarised as ``num_quantiles`` evenly spaced quantiles, and each estimate is
    bucketed by binary search. The fraction's error is at most ``1.5 / num_quantiles``.
    """
    probabilities = [i / num_quantiles for i in range(1, num_quantiles + 1)]
    quantiles = sales.approxQuantile("price", probabilities, 1 / (4 * num_quantiles))
    # Always split at 0 because Bucketizer requires two buckets even when there are no prices.
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    cdf_sql = ", ".join(
        f"{bisect_right(quantiles, split) / num_quantiles}D" for split in splits
    )
    bucketizer = Bucketizer(
        splits=splits, inputCol="est_price", outputCol="step", handleInvalid="keep"
    )
    fraction = expr(f"IF(est_price IS NULL, NULL, array({cdf_sql})[int(step)])")
    bucketed = bucketizer.transform(estimate_prices(requests, model))
    return bucketed.withColumn("market_fraction", fraction).drop("step")
