"""Streaming jobs that price and count configuration requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from specworth.operators.components import unpivot_components
from specworth.operators.estimator import CostModel, estimate_prices
from specworth.sources.keyed_table import KeyedTable
from specworth.streaming.job import StreamingJob, TableJob

_SECONDS_PER_DAY = 86_400


class QuoteStream(StreamingJob):
    """Appends every request, with its ``est_price`` under a fixed model, to a Parquet table."""

    def __init__(self, spark: SparkSession, path: str, model: CostModel) -> None:
        super().__init__(spark, path)
        self.model = model
        self.quotes_path = f"{path}/priced"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        quotes = estimate_prices(stream, self.model)
        return quotes.writeStream.format("parquet").option("path", self.quotes_path)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.quotes_path)


class OptionDemand(TableJob):
    """Counts total and branded requests per component value and UTC day.

    Late requests always count toward their event date, so daily counts are never final. They are
    kept in the output table rather than in streaming state, which would grow without bound.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = "day date, component string, value string, requests bigint, with_brand bigint"
        self.output = KeyedTable(
            spark, f"{path}/demand", schema, ["day", "component", "value"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        epoch_days = floor(unix_seconds("requested_at") / _SECONDS_PER_DAY).cast("int")
        dated_requests = stream.dropna(subset="requested_at").withColumns(
            {
                "day": date_from_unix_date(epoch_days),
                "branded": col("company").isNotNull(),
            }
        )
        return unpivot_components(dated_requests, ["day", "branded"]).dropna(
            subset="value"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(*self.output.keys).agg(
            count("*").alias("requests"), count_if("branded").alias("with_brand")
        )
        self.output.add(counts, batch_id)
