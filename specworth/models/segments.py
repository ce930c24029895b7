"""Market segmentation: cluster laptops by specification and price."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    expr,
    lit,
    log2,
    nullif,
    rint,
)

from specworth.distributed.joins import null_safe_join
from specworth.distributed.workspace import materialize
from specworth.functions.draws import DEFAULT_SEED
from specworth.functions.measures import safe_divide, revenue
from specworth.operators.specifications import numeric_specs

# Clustering features, price first, with the number of grid steps per doubling of each.
_STEPS_PER_DOUBLING = {
    "price": 4,
    "inches": 8,
    "megapixels": 1,
    "cpu_ghz": 4,
    "ram_gb": 1,
    "storage_gb": 1,
    "weight_kg": 2,
}

# Clip z-scores so that an outlier, such as a mistyped price, doesn't get its own segment.
_MAX_Z_SCORE = 3
_POINT_PARTITIONS = 8


def _snap_to_log_grid(feature: str, value_sql: str) -> Column:
    steps = _STEPS_PER_DOUBLING[feature]
    finite_value = nullif(expr(value_sql), lit(math.inf))
    return (rint(log2(finite_value) * steps) / steps).alias(feature)


def _aggregate_grid_cells(sales: DataFrame) -> DataFrame:
    """Aggregate sales by company and logarithmic grid cell."""
    feature_exprs = {
        "inches": "screen_inches",
        "megapixels": "width_px / 1e6 * height_px",
    }
    binned = numeric_specs(sales).select(
        "company",
        "sales",
        revenue().alias("revenue"),
        *(
            _snap_to_log_grid(name, feature_exprs.get(name, name))
            for name in _STEPS_PER_DOUBLING
        ),
    )
    return binned.groupBy("company", *_STEPS_PER_DOUBLING).agg(
        count("*").alias("row_count"),
        F.sum("sales").alias("total_sales"),
        F.sum("revenue").alias("revenue"),
    )


def _weighted_mean(value: str) -> str:
    return f"sum(({value}) * row_count) / sum(IF(({value}) IS NULL, NULL, row_count))"


def _standardise_features(cells: DataFrame) -> Column:
    """Return a cell's features as an array of clipped z-scores, imputing nulls with the mean."""
    moments = cells.selectExpr(
        *(
            f"array({_weighted_mean(name)}, {_weighted_mean(f'{name} * {name}')}) AS {name}"
            for name in _STEPS_PER_DOUBLING
        )
    ).first()
    z_scores = []
    for name, (mean, mean_square) in moments.asDict().items():
        variance = 0.0 if mean is None else max(mean_square - mean**2, 0.0)
        z_score = f"coalesce(try_divide({name} - {mean or 0.0}D, sqrt({variance}D)), 0)"
        z_scores.append(f"greatest(least({z_score}, {_MAX_Z_SCORE}), -{_MAX_Z_SCORE})")
    return expr(f"array({', '.join(z_scores)})")


def _with_segment(cells: DataFrame, segments: int, seed: int) -> DataFrame:
    scaled_cells = cells.withColumn("scores", _standardise_features(cells))
    points = scaled_cells.groupBy("scores").agg(F.sum("row_count").alias("row_count"))
    segments = min(segments, points.count())
    if segments < 2:
        return cells.withColumn("segment", lit(1))

    features = array_to_vector(col("scores")).alias("features")
    # K-means initialization depends on row order, so partition and sort deterministically.
    sorted_points = points.repartition(
        _POINT_PARTITIONS, "scores"
    ).sortWithinPartitions("scores")
    k_means = KMeans(k=segments, seed=seed, weightCol="row_count", tol=0.01)
    model = k_means.fit(materialize(sorted_points.select(features, "row_count")))
    centroids_by_price = sorted(
        (centroid.tolist(), n) for n, centroid in enumerate(model.clusterCenters())
    )
    segment = array_position(
        lit([n for _, n in centroids_by_price]), col("prediction")
    ).cast("int")
    return model.transform(scaled_cells.select("*", features)).withColumn(
        "segment", segment
    )


def cluster_laptop_segments(
    sales: DataFrame, segments: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster all sales rows with k-means and return totals per segment and company.

    Segments are numbered by ascending price. ``unit_share`` is the company's share of the segment's
    units, and the ``typical_`` columns hold the geometric means of the segment's features.
    Rows are pre-aggregated into grid cells, whose count levels off as the data grows, so the
    k-means iterations never scan the sales table.
    """
    cells = _with_segment(materialize(_aggregate_grid_cells(sales)), segments, seed)
    total_columns = ("row_count", "total_sales", "revenue")
    company_totals = cells.groupBy("segment", "company").agg(
        *(F.sum(n).alias(n) for n in total_columns)
    )
    geometric_means = [
        expr(f"pow(2, {_weighted_mean(name)}) AS typical_{name}")
        for name in _STEPS_PER_DOUBLING
    ]
    profiles = cells.groupBy("segment").agg(
        F.sum("total_sales").alias("segment_sales"), *geometric_means
    )
    # Safe to broadcast: there is one profile per segment, regardless of input size.
    return null_safe_join(company_totals, broadcast(profiles), ["segment"]).select(
        *company_totals.columns,
        safe_divide("total_sales", "segment_sales").alias("unit_share"),
        *(f"typical_{name}" for name in _STEPS_PER_DOUBLING),
    )
