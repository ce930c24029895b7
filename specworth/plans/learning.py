"""Queries that train models on the sales history."""

from pyspark.sql import DataFrame, SparkSession

from specworth.distributed.workspace import new_scratch_path
from specworth.models import holdout, segments
from specworth.models.quotes import LearnedQuoteModel
from specworth.operators import calibration, tiers
from specworth.sources.tables import read_requests, read_sales

# Last complete year in the sales history, held out for model evaluation.
HOLDOUT_YEAR = 2025


def refitted_component_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return component costs after five backfitting iterations."""
    return calibration.refitted_component_costs(read_sales(spark, data_dir))


def learned_component_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the component shares that give the estimator the best fit to actual prices."""
    return calibration.learned_component_shares(read_sales(spark, data_dir))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sales rows into five price tiers."""
    return tiers.price_tiers(read_sales(spark, data_dir))


def price_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model and return its predictions for the holdout year."""
    result = holdout.evaluate_price_model(read_sales(spark, data_dir), HOLDOUT_YEAR)
    return result.predictions.drop("year", "sales")


def units_sold_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a units-sold model and return its predictions for the holdout year."""
    return holdout.evaluate_units_model(
        read_sales(spark, data_dir), HOLDOUT_YEAR
    ).predictions


def learned_price_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and persist a price model, then predict a price for each request."""
    model = LearnedQuoteModel(spark, new_scratch_path(spark, "quote-model"))
    model.train(read_sales(spark, data_dir))
    return model.quote(read_requests(spark, data_dir)).select(
        "request_id", "predicted_price"
    )


def laptop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster laptops into six segments and return units and revenue by segment and company."""
    return segments.cluster_laptop_segments(read_sales(spark, data_dir))
