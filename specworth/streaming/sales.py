"""Streaming jobs that incrementally update results from incoming sales.

Late sales are always counted, so totals can never be evicted. They are therefore kept in tables
rather than in streaming state, and each batch reads and writes only the totals it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from specworth.distributed.joins import null_safe_join
from specworth.distributed.workspace import materialize
from specworth.functions.draws import DEFAULT_SEED
from specworth.jobs.ingest import SalesLoads
from specworth.operators.components import estimated_cost, option_totals
from specworth.operators.estimator import COST_TABLE_SCHEMA
from specworth.operators.investment import estimated_profits, rank_by_profit
from specworth.operators.revenue import merge_moments, yearly_moments
from specworth.operators.sales import filter_top_models, model_totals
from specworth.shares import DEFAULT_SHARES, Shares
from specworth.sources.keyed_table import KeyedTable
from specworth.sources.store import SnapshotTable
from specworth.streaming.job import StreamingJob, TableJob


class ExportLoader(StreamingJob):
    """Appends valid rows from incoming CSV exports, read by ``stream_lines``, to a typed table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.loads = SalesLoads(spark, f"{path}/sales")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.loads.load)

    def result(self) -> DataFrame:
        return self.loads.read().rows

    def quarantine(self) -> DataFrame:
        """Return the malformed lines seen so far, with their source file and rejection reason."""
        return self.loads.read().quarantine


class LiveCostModel(TableJob):
    """Maintains costs and overhead for ``CostModel.from_table``, upserting only changed rows."""

    def __init__(
        self, spark: SparkSession, path: str, shares: Shares = DEFAULT_SHARES
    ) -> None:
        super().__init__(spark, path)
        self.shares = shares
        self.output = KeyedTable(
            spark, f"{path}/costs", COST_TABLE_SCHEMA, ["value", "component"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        totals = self.output.totals_after(option_totals(batch_df), batch_id)
        self.output.upsert(
            totals.withColumn("est_cost", estimated_cost(self.shares)), batch_id
        )

    def result(self) -> DataFrame:
        return self.output.read().drop("price_total")


class Leaderboard(TableJob):
    """Maintains each company's top ``k`` models by sales, including ties.

    Product returns can push a top model below one that is absent from the batch, so each company
    in the batch is re-ranked from all its totals. Other companies are unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = 3) -> None:
        super().__init__(spark, path)
        self.k = k
        keys = ["company", "type_name"]
        schema = "company string, type_name string, total_sales bigint"
        self.totals = KeyedTable(spark, f"{path}/totals", schema, keys)
        self.output = KeyedTable(
            spark, f"{path}/leaderboard", f"{schema}, model_rank int", keys
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.add(model_totals(batch_df), batch_id)
        companies = self.totals.written_by(batch_id).select("company")
        top_k = filter_top_models(
            self.totals.read(batch_id + 1, matching=companies), self.k
        )
        previous = self.output.read(batch_id, matching=companies).dropna(
            subset="model_rank"
        )
        dropped = null_safe_join(
            previous.select(*self.output.keys), top_k, self.output.keys, "anti"
        )
        self.output.upsert(
            top_k.unionByName(dropped, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        return self.output.read().dropna(subset="model_rank")


class LiveInvestmentRanking(TableJob):
    """Maintains forecasts and the investment ranking; sales years may arrive out of order.

    Each batch recomputes forecasts only for its companies. Ranking then reads one row per company.
    """

    def __init__(
        self, spark: SparkSession, path: str, seed: int = DEFAULT_SEED
    ) -> None:
        super().__init__(spark, path)
        self.seed = seed
        moment_schema = "company string, year int, revenue bigint, revenue_rows bigint, revenue_variance double"
        profit_schema = (
            "company string, latest_year int, latest_revenue bigint, "
            "est_revenue double, est_profit double"
        )
        self.years = KeyedTable(
            spark, f"{path}/years", moment_schema, ["company", "year"]
        )
        self.profits = KeyedTable(spark, f"{path}/profits", profit_schema, ["company"])
        self.output = SnapshotTable(
            spark, f"{path}/ranking", f"{profit_schema}, position bigint"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(yearly_moments(batch_df))
        existing = self.years.read(batch_id, matching=incoming)
        self.years.upsert(merge_moments(incoming, existing), batch_id)

        companies = incoming.select("company")
        profits = estimated_profits(
            self.years.read(batch_id + 1, matching=companies), self.seed
        )
        # A company that no longer qualifies for the ranking keeps a row with null metrics.
        self.profits.upsert(
            null_safe_join(companies.distinct(), profits, ["company"], "left"), batch_id
        )
        self.output.replace(
            rank_by_profit(self.profits.read(batch_id + 1).dropna()), batch_id
        )
