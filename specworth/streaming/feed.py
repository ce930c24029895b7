"""Streaming jobs over the change feed of reported, corrected and withdrawn sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from specworth.distributed.ranking import with_preceding_min_max
from specworth.distributed.workspace import materialize
from specworth.jobs.records import RecordTable
from specworth.operators.components import os_revenue_from_totals
from specworth.operators.feed import filter_not_withdrawn, to_signed_deltas
from specworth.operators.sales import price_range_aggregates
from specworth.shares import DEFAULT_SHARES, Shares
from specworth.sources.keyed_table import KeyedTable
from specworth.sources.store import AppendTable, OutOfOrderError
from specworth.streaming.job import TableJob


class CorrectedOsRevenue(TableJob):
    """Maintains revenue per operating system over the current records.

    Each batch retracts the values of superseded record versions and adds those of the new
    versions, so the totals never need a full recompute.
    """

    def __init__(
        self, spark: SparkSession, path: str, shares: Shares = DEFAULT_SHARES
    ) -> None:
        super().__init__(spark, path)
        self.shares = shares
        self.records = RecordTable(spark, path)
        schema = (
            "op_sys string, records bigint, rows_with_sales bigint, total_sales bigint, "
            "row_count bigint, price_total bigint"
        )
        self.output = KeyedTable(spark, f"{path}/totals", schema, ["op_sys"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        signed_deltas = to_signed_deltas(self.records.merge(batch_df, batch_id))
        os_deltas = signed_deltas.groupBy("op_sys").agg(
            expr("sum(sign) AS records"),
            expr("sum(IF(sales IS NULL, 0, sign)) AS rows_with_sales"),
            expr("sum(sign * sales) AS total_sales"),
            expr("sum(IF(price IS NULL, 0, sign)) AS row_count"),
            expr("sum(sign * price) AS price_total"),
        )
        self.output.add(os_deltas, batch_id)

    def result(self) -> DataFrame:
        totals = (
            self.output.read()
            .filter("records > 0")
            .withColumn(
                "total_sales", expr("IF(rows_with_sales > 0, total_sales, NULL)")
            )
            .drop("rows_with_sales")
        )
        return os_revenue_from_totals(totals, self.shares)


class PriceRecordAlerts(TableJob):
    """Emits an alert when a reported price is a new high or low for its company and year.

    Corrections and redelivered messages are treated like any other, and alerts are never retracted.
    Batches must therefore arrive in ``message_id`` order. The job fails with ``OutOfOrderError`` if
    a message's ID is not greater than the last one stored for its company and year.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        range_schema = "company string, year int, max_price bigint, min_price bigint, last_id bigint"
        self.ranges = KeyedTable(
            spark, f"{path}/ranges", range_schema, ["company", "year"]
        )
        alert_schema = (
            "message_id bigint, company string, year int, price bigint, "
            "previous_max bigint, previous_min bigint, direction string"
        )
        self.output = AppendTable(spark, f"{path}/alerts", alert_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_not_withdrawn(stream)
            .select("message_id", "company", "year", "price")
            .dropna()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self.ranges.keys
        id_aggs = F.min("message_id").alias("first_id"), F.max("message_id").alias(
            "last_id"
        )
        incoming = materialize(
            batch_df.groupBy(*keys).agg(*price_range_aggregates(), *id_aggs)
        )
        existing = materialize(self.ranges.read(before=batch_id, matching=incoming))
        grouped = incoming.unionByName(existing, allowMissingColumns=True).groupBy(
            *keys
        )
        ranges = grouped.agg(
            expr("max(max_price) AS max_price"),
            expr("min(min_price) AS min_price"),
            expr("max(last_id) AS last_id"),
            expr("min(first_id) AS first_id"),
            expr("max(last_id) FILTER (WHERE first_id IS NULL) AS stored_id"),
        )
        for late in ranges.filter("first_id <= stored_id").take(1):
            raise OutOfOrderError(
                f"message {late.first_id} came after message {late.stored_id}"
            )
        self.ranges.upsert(ranges.drop("first_id", "stored_id"), batch_id)

        # The stored min and max prices have a null message_id, so they sort before all batch rows.
        prices = batch_df.unionByName(
            _unpivot_price_ranges(existing), allowMissingColumns=True
        )
        direction = expr(
            "CASE WHEN price > previous_max THEN 'high' WHEN price < previous_min THEN 'low' END"
        )
        alerts = (
            with_preceding_min_max(prices, "price", "message_id", keys)
            .withColumn("direction", direction)
            .dropna(subset=["message_id", "direction"])
        )
        self.output.append(alerts, batch_id)


def _unpivot_price_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.selectExpr(
        "company", "year", "explode(array(max_price, min_price)) AS price"
    )
