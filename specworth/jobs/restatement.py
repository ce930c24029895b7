"""Persisted table of yearly revenue, restated as new and late-arriving sales are reported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from specworth.functions.measures import revenue
from specworth.jobs.records import RecordTable
from specworth.operators.feed import to_signed_deltas
from specworth.operators.revenue import yearly_revenue
from specworth.sources.keyed_table import KeyedTable

_KEY_COLUMNS = ["company", "year"]
_SCHEMA = "company string, year int, revenue bigint, history_revenue bigint, added_rows bigint"


class YearlyRevenueTable:
    """Revenue per company and year, with the historical baseline tracked separately."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, _SCHEMA, _KEY_COLUMNS)
        self.records = RecordTable(spark, f"{path}/feed")

    def create(self, history: DataFrame) -> None:
        """Initialize the table from the sales history. Does nothing if already initialized."""
        totals = yearly_revenue(history.dropna(subset=["price", "sales"]))
        baseline = totals.selectExpr(
            "*", "revenue AS history_revenue", "0L AS added_rows"
        )
        self.table.upsert(baseline, 0)

    def restate(self, messages: DataFrame) -> None:
        """Upsert the revenue of each company and year affected by new feed ``messages``.

        Replayed messages have no effect. A correction or withdrawal retracts the contribution of
        the record's previous version, regardless of which call applied it.
        """
        for batch_id, changes in self.records.catch_up(
            messages, self.table.latest_number()
        ):
            grouped = (
                to_signed_deltas(changes)
                .dropna(subset=["price", "sales"])
                .groupBy(*_KEY_COLUMNS)
            )
            deltas = grouped.agg(
                F.sum(col("sign") * revenue()).alias("revenue"),
                expr("bigint(NULL) AS history_revenue"),
                F.sum("sign").alias("added_rows"),
            )
            totals = self.table.totals_after(deltas, batch_id + 1)
            restated_revenue = expr("IF(added_rows = 0, history_revenue, revenue)")
            self.table.upsert(
                totals.withColumn("revenue", restated_revenue), batch_id + 1
            )

    def read(self) -> DataFrame:
        """Return the current ``revenue`` per ``company`` and ``year``."""
        return (
            self.table.read().select(*_KEY_COLUMNS, "revenue").dropna(subset="revenue")
        )

    def restatements(self) -> DataFrame:
        """Return the old and new revenue of each company and year that includes feed records."""
        restated = self.table.read().filter("added_rows > 0")
        return restated.selectExpr(
            *_KEY_COLUMNS,
            "added_rows",
            "history_revenue AS old_revenue",
            "revenue AS new_revenue",
            "IF(history_revenue IS NULL, 'insert', 'update') AS action",
        )
