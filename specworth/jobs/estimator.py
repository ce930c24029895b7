"""Fit, persist, refresh and apply the component cost model."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, try_divide

from specworth.distributed.ranking import with_row_number
from specworth.functions.measures import percent_of
from specworth.jobs.ingest import ingest_csv
from specworth.jobs.records import RecordTable
from specworth.operators.components import estimated_cost, option_totals
from specworth.operators.estimator import COST_TABLE_SCHEMA, CostModel, estimate_prices
from specworth.operators.feed import to_signed_deltas
from specworth.schema import OPTION_COLUMNS
from specworth.shares import DEFAULT_SHARES, Shares
from specworth.sources.store import SnapshotTable

_FIT_METADATA_FILE = "_fit.json"
_TOTAL_COLUMNS = ("row_count", "price_total", "history_rows", "history_total")


class StoredCostModel:
    """Costs and overheads persisted in a directory, along with the shares used to fit them.

    Each cost is stored with its underlying totals and the portion of those totals that came from
    the sales history, so a refresh does not need to reread the history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{COST_TABLE_SCHEMA}, history_rows bigint, history_total bigint"
        self.table = SnapshotTable(spark, path, schema)

    def fit(self, sales: DataFrame, shares: Shares = DEFAULT_SHARES) -> None:
        """Fit on the historical ``sales``, replacing the current model and all its refreshes."""
        totals = option_totals(sales, items=OPTION_COLUMNS).selectExpr(
            "*", "row_count AS history_rows", "price_total AS history_total"
        )
        self._store(
            totals, {"shares": asdict(shares), "commit": self.table.next_number()}
        )

    def refresh(self, messages: DataFrame) -> None:
        """Incrementally update the model from new feed ``messages``.

        Replayed messages have no effect. A correction or withdrawal retracts the contribution of
        the record's previous version, regardless of which refresh applied it.
        """
        metadata = self._fit()
        records = RecordTable(
            self.table.spark, f"{self.table.path}/feed-{metadata['commit']}"
        )
        for _, changes in records.catch_up(
            messages, self.table.latest_number() - metadata["commit"]
        ):
            deltas = option_totals(
                to_signed_deltas(changes), ["sign"], OPTION_COLUMNS
            ).withColumns(
                {name: col("sign") * col(name) for name in ("row_count", "price_total")}
            )
            combined = self.table.read().unionByName(deltas, allowMissingColumns=True)
            sums = (
                expr(f"coalesce(sum({name}), 0) AS {name}") for name in _TOTAL_COLUMNS
            )
            self._store(
                combined.groupBy("component", "value")
                .agg(*sums)
                .filter("row_count > 0"),
                metadata,
            )

    def shares(self) -> Shares:
        """Return the shares used to fit the model."""
        return Shares(**self._fit()["shares"])

    def load(self) -> CostModel:
        """Load the model for pricing. It must already be fitted."""
        return CostModel.from_table(self._costs())

    def choices(self) -> DataFrame:
        """Return each valid ``value`` per ``field``, with its count of priced rows."""
        non_null_costs = self._costs().dropna(subset="value")
        return non_null_costs.selectExpr("component AS field", "value", "row_count")

    def options(self) -> DataFrame:
        """Return each field's choices, with their ``position`` in descending lexical order."""
        return with_row_number(self.choices(), [desc("value")], ["field"])

    def changes(self) -> DataFrame:
        """Return each originally fitted cost, its current value and the rows added since."""
        historical_mean = try_divide("history_total", "history_rows")
        costs = self.table.read().filter("component <> 'company'")
        return costs.select(
            "component",
            "value",
            percent_of(historical_mean, self.shares().percent()).alias("old_cost"),
            col("est_cost").alias("new_cost"),
            expr("row_count - history_rows").alias("added_rows"),
        )

    def _costs(self) -> DataFrame:
        return self.table.scan([self.table.latest_number()], COST_TABLE_SCHEMA)

    def _fit(self) -> dict:
        """Read the metadata of the last full fit: its ``shares`` and ``commit`` number."""
        snapshot_dir = self.table.folder(self.table.latest_number())
        return json.loads(
            self.table.files.read_text(f"{snapshot_dir}/{_FIT_METADATA_FILE}")
        )

    def _store(self, totals: DataFrame, metadata: dict) -> None:
        def write(staging_dir: str) -> None:
            cost = estimated_cost(Shares(**metadata["shares"]))
            totals.withColumn("est_cost", cost).write.parquet(staging_dir)
            self.table.files.write_text(
                f"{staging_dir}/{_FIT_METADATA_FILE}", json.dumps(metadata)
            )

        self.table.commit(write)


def run_price_estimator(
    spark: SparkSession,
    sales_path: str | None,
    configs_path: str,
    output_path: str,
    shares: Shares = DEFAULT_SHARES,
    strict: bool = False,
) -> DataFrame:
    """Fit on the CSV exports at ``sales_path`` and price the Parquet table at ``configs_path``.

    Writes ``sales`` (typed rows and quarantine), ``model`` and ``quotes`` under ``output_path``
    and returns the quotes. If ``sales_path`` is None, the model from a previous run is reused.
    With ``strict``, a malformed line fails the job instead of being quarantined.
    """
    model = StoredCostModel(spark, f"{output_path}/model")
    if sales_path is not None:
        model.fit(
            ingest_csv(spark, sales_path, f"{output_path}/sales", strict).rows, shares
        )
    quotes = SnapshotTable(spark, f"{output_path}/quotes")
    quotes.replace(estimate_prices(spark.read.parquet(configs_path), model.load()))
    return quotes.read()
