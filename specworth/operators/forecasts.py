"""Company revenue forecasts and backtests of their accuracy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    regr_slope,
)

from specworth.distributed.joins import (
    maybe_broadcast,
    fits_broadcast,
    null_safe_join,
    materialize_lookup,
)
from specworth.distributed.workspace import cached, materialize
from specworth.functions.draws import DEFAULT_SEED, normal_draw
from specworth.functions.measures import (
    POWER_SUM_COLUMNS,
    power_sums,
    power_terms,
    max_deviation,
    revenue,
    stddev_from_sums,
)
from specworth.operators.revenue import (
    revenue_moments,
    with_pooled_moments,
    yearly_moments,
    yearly_revenue,
)

# Rupees added to the baseline forecast per unit of the shared random draw.
SHARED_DRAW_SCALE = 0.5


def _resolve_draw(seed: Column | int, key: Column, z: float | None) -> Column:
    return normal_draw(seed, key) if z is None else lit(float(z))


def with_shared_forecast(
    moments: DataFrame, seed: int = DEFAULT_SEED, z: float | None = None
) -> DataFrame:
    """Add ``est_revenue`` and one random draw ``z``, shared by all companies, to revenue moments."""
    with_draw = moments.withColumn("z", _resolve_draw(seed, lit(""), z))
    return with_draw.withColumn(
        "est_revenue", col("mean_revenue") + SHARED_DRAW_SCALE * col("z")
    )


def forecast_next_revenue(
    sales: DataFrame, seed: int = DEFAULT_SEED, z: float | None = None
) -> DataFrame:
    """Forecast the revenue of each company's next sale as its mean plus half a shared random draw.

    ``z`` overrides the draw; pass 0 to get the expected value.
    """
    forecasts = with_shared_forecast(revenue_moments(sales), seed, z)
    return forecasts.select("company", "z", "est_revenue")


def with_gaussian_forecast(
    moments: DataFrame, seed: Column | int = DEFAULT_SEED, z: float | None = None
) -> DataFrame:
    """Add a per-company random draw ``z`` and the resulting ``est_revenue`` to revenue moments."""
    with_draw = moments.withColumn("z", _resolve_draw(seed, col("company"), z))
    return with_draw.withColumn(
        "est_revenue", expr("mean_revenue + stddev_revenue * z")
    )


def next_revenue_gaussian(
    sales: DataFrame, seed: int = DEFAULT_SEED, z: float | None = None
) -> DataFrame:
    """Forecast the revenue of each company's next sale as ``mean + stddev * z``.

    The random draw ``z`` is keyed by company, so rows with a null company get no forecast.
    """
    forecasts = with_gaussian_forecast(revenue_moments(sales), seed, z)
    return forecasts.select("company", "z", "est_revenue")


def forecast_backtest(sales: DataFrame, num_stddevs: float = 1.96) -> DataFrame:
    """Forecast each company's year from its earlier years and compare with the actuals.

    ``covered_rows`` counts the year's rows within ``num_stddevs`` standard deviations of the
    forecast; the default would cover 95% of normally distributed revenues.
    """
    valid_sales = sales.dropna(subset=["company", "year", "price", "sales"])
    history = with_pooled_moments(yearly_moments(valid_sales), earlier_only=True)
    forecasts = history.filter("pooled_rows > 0").selectExpr(
        "company",
        "year",
        "pooled_rows AS history_rows",
        "mean_revenue AS forecast_mean",
        "stddev_revenue AS forecast_stddev",
    )
    actuals = valid_sales.select("company", "year", revenue().alias("revenue"))
    abs_error = expr("abs(revenue - forecast_mean)")
    is_covered = abs_error <= max_deviation(
        "forecast_mean", "forecast_stddev", num_stddevs
    )
    return (
        null_safe_join(actuals, materialize_lookup(forecasts), ["company", "year"])
        .groupBy(*forecasts.columns)
        .agg(
            count("*").alias("actual_rows"),
            avg("revenue").alias("actual_mean"),
            count_if(is_covered).alias("covered_rows"),
        )
    )


def revenue_trend_forecast(sales: DataFrame) -> DataFrame:
    """Forecast each company's next year by linear regression on its yearly revenue.

    Years without rows are treated as missing, not zero. A company needs at least two years of data.
    """
    yearly = yearly_revenue(sales.dropna(subset=["company", "year", "price", "sales"]))
    slope = regr_slope("revenue", "year")
    next_year = F.max("year") + 1
    trends = yearly.groupBy("company").agg(
        count("*").cast("int").alias("years"),
        slope.alias("slope"),
        next_year.alias("next_year"),
        (avg("revenue") + slope * (next_year - avg("year"))).alias("forecast_revenue"),
    )
    return trends.filter("years >= 2")


def _with_clipped_moments(state: DataFrame) -> DataFrame:
    mean = expr("try_divide(double(value_total), value_count)")
    return state.withColumns(
        {"mean_revenue": mean, "stddev_revenue": stddev_from_sums()}
    )


def _clip_once(
    counts: DataFrame, state: DataFrame, num_stddevs: float, can_broadcast: bool
) -> DataFrame:
    """Tighten each company's bounds and subtract the newly excluded rows from its power sums."""
    mean = col("mean_revenue")
    threshold = max_deviation("mean_revenue", "stddev_revenue", num_stddevs)
    with_new_bounds = (
        _with_clipped_moments(state)
        .withColumn("new_low", greatest("low", mean - threshold))
        .withColumn("new_high", least("high", mean + threshold))
    )
    bounds = with_new_bounds.select("company", "low", "high", "new_low", "new_high")
    outliers = null_safe_join(
        counts, maybe_broadcast(can_broadcast, bounds), ["company"]
    ).filter(
        "revenue BETWEEN low AND high AND revenue NOT BETWEEN new_low AND new_high"
    )
    terms = power_terms("revenue", "-copies")
    retractions = outliers.selectExpr("company", *terms.values()).toDF(
        "company", *terms
    )
    return (
        with_new_bounds.unionByName(retractions, allowMissingColumns=True)
        .groupBy("company")
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in POWER_SUM_COLUMNS),
            expr("max(all_rows) AS all_rows"),
            # Only retractions have a negative count, so this increments when rows were dropped.
            expr("max(rounds) + int(min(value_count) < 0) AS rounds"),
            expr("max(new_low) AS low"),
            expr("max(new_high) AS high"),
        )
    )


def clipped_revenue_moments(
    sales: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute sigma-clipped revenue moments that are robust to bulk orders and mistyped prices.

    Each iteration drops rows more than ``num_stddevs`` standard deviations from their company's
    mean and recomputes the moments, up to ``max_iterations`` times. ``rounds`` counts the
    iterations that dropped rows. The retained revenues always form a single interval, so the only
    state per company is its bounds and power sums.
    """
    revenues = sales.select("company", revenue().alias("revenue")).dropna(
        subset="revenue"
    )
    with cached(
        revenues.groupBy("company", "revenue").agg(count("*").alias("copies"))
    ) as counts:
        state = materialize(
            counts.groupBy("company").agg(
                *power_sums("revenue", "copies"),
                expr("sum(copies) AS all_rows"),
                expr("0 AS rounds"),
                expr("double(min(revenue)) AS low"),
                expr("double(max(revenue)) AS high"),
            )
        )
        can_broadcast = fits_broadcast(state)
        for iteration in range(1, max_iterations + 1):
            state = materialize(_clip_once(counts, state, num_stddevs, can_broadcast))
            if state.filter(col("rounds") == iteration).isEmpty():
                break
    return _with_clipped_moments(state).selectExpr(
        "company",
        "value_count AS kept_rows",
        "all_rows - value_count AS dropped_rows",
        "rounds",
        "mean_revenue",
        "stddev_revenue",
    )
