"""A persisted, versioned price model that can quote any request."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from specworth.models.regression import BagOfWordsRegression
from specworth.schema import COMPONENTS
from specworth.sources.store import CommitLog

QUOTE_MODEL = BagOfWordsRegression(
    "ln(price)", "exp", "predicted_price", ("company", *COMPONENTS)
)


class LearnedQuoteModel:
    """Predicts prices from brand and configuration, even with missing or unseen values."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = CommitLog(spark, path)

    def train(self, sales: DataFrame) -> None:
        """Train on all rows with a positive price and save the model as a new version."""
        self.versions.commit(QUOTE_MODEL.fit(sales.filter("price > 0")).save)

    def quote(self, requests: DataFrame) -> DataFrame:
        """Add ``predicted_price`` using the latest model version."""
        model = PipelineModel.load(self.versions.folder(self.versions.latest_number()))
        return QUOTE_MODEL.predict(model, requests)
