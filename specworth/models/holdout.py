"""Price and units-sold models, evaluated on a holdout year."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, log1p, sqrt

from specworth.distributed.workspace import materialize
from specworth.models.regression import BagOfWordsRegression
from specworth.schema import COMPONENTS

logger = logging.getLogger(__name__)

_FEATURE_COLUMNS = ("company", "type_name", *COMPONENTS)

PRICE_MODEL = BagOfWordsRegression(
    "ln(price)", "exp", "predicted_price", _FEATURE_COLUMNS
)
UNITS_MODEL = BagOfWordsRegression(
    "log1p(sales)", "expm1", "predicted_sales", (*_FEATURE_COLUMNS, "band")
)

# The units model encodes price as two extra tokens: a narrow band (18% wide), and a wide band
# (100% wide) as a fallback for narrow bands with few rows.
_PRICE_BANDS_SQL = "concat('narrow', floor(6 * ln(price)), ' wide', floor(log2(price)))"

_MEDIAN_RANK_ERROR = 0.0001

Metric = Callable[[DataFrame, Column], float | None]


class HoldoutResult(NamedTuple):
    """Predictions on the holdout set, with the model and baseline errors."""

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def _train_test_split(rows: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (before ``year``) and a test set (in ``year``)."""
    return rows.filter(col("year") < year), rows.filter(col("year") == year)


def _approx_median(rows: DataFrame, value: Column) -> float | None:
    quantiles = rows.select(value.alias("value")).approxQuantile(
        "value", [0.5], _MEDIAN_RANK_ERROR
    )
    return quantiles[0] if quantiles else None


def _median_relative_error(rows: DataFrame, predicted: Column) -> float | None:
    return _approx_median(rows, F.abs(predicted - col("price")) / col("price"))


def _root_mean_square_log_error(rows: DataFrame, predicted: Column) -> float | None:
    return rows.agg(sqrt(avg((log1p(predicted) - log1p("sales")) ** 2))).first()[0]


def _evaluate_predictions(
    predictions: DataFrame, output_col: str, baseline: float, metric: Metric
) -> HoldoutResult:
    """Compute and log the model and baseline errors, and store them as ``output_col`` metadata."""
    predictions = materialize(predictions)
    error = metric(predictions, col(output_col))
    baseline_error = metric(predictions, lit(baseline))
    logger.info(
        "holdout error of %s: %s, of the baseline: %s",
        output_col,
        error,
        baseline_error,
    )
    metadata = {"holdout_error": error, "baseline_error": baseline_error}
    return HoldoutResult(
        predictions.withMetadata(output_col, metadata), error, baseline_error
    )


def evaluate_price_model(sales: DataFrame, year: int) -> HoldoutResult:
    """Train on the years before ``year`` and add ``predicted_price`` to that year's rows.

    The metric is median relative error. The baseline always predicts the median training price.
    """
    train_df, test_df = _train_test_split(sales.filter("price > 0"), year)
    predictions = PRICE_MODEL.predict(PRICE_MODEL.fit(train_df), test_df)
    baseline = _approx_median(train_df, col("price"))
    return _evaluate_predictions(
        predictions, PRICE_MODEL.output, baseline, _median_relative_error
    )


def evaluate_units_model(sales: DataFrame, year: int) -> HoldoutResult:
    """Train on the years before ``year`` and add ``predicted_sales`` to that year's rows.

    The metric is the RMSE of ln(1 + units), so that bulk orders don't dominate it.
    The baseline always predicts the training mean on that scale.
    """
    valid_sales = sales.filter("price > 0 AND sales >= 0").withColumn(
        "band", expr(_PRICE_BANDS_SQL)
    )
    train_df, test_df = _train_test_split(valid_sales, year)
    predictions = UNITS_MODEL.predict(UNITS_MODEL.fit(train_df), test_df).drop("band")
    baseline = train_df.selectExpr("expm1(avg(log1p(sales)))").first()[0]
    return _evaluate_predictions(
        predictions, UNITS_MODEL.output, baseline, _root_mean_square_log_error
    )
