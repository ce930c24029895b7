"""Publish the report's analyses as typed tables for downstream jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, try_divide

from specworth.distributed.workspace import materialize
from specworth.functions.draws import DEFAULT_SEED
from specworth.functions.measures import percent_of
from specworth.operators.components import component_costs, os_revenue
from specworth.operators.forecasts import with_shared_forecast
from specworth.operators.investment import (
    estimated_profits,
    most_profitable,
    rank_by_profit,
)
from specworth.operators.revenue import company_outlook, yearly_moments
from specworth.operators.sales import (
    avg_price_by_resolution,
    model_sales,
    price_range_aggregates,
    sales_stats,
)
from specworth.shares import DEFAULT_SHARES, Shares
from specworth.sources.store import CommitLog, OutOfOrderError, SnapshotTable

MANIFEST_SCHEMA = "analysis string, row_count bigint, control_total double"

# The final stages of an analysis are too small to saturate a cluster, so run several concurrently.
_MAX_CONCURRENT_TABLES = 4


class Analysis(NamedTuple):
    """A function that computes a table from sales, and the column summed as its control total.

    If ``totals`` is set, ``compute`` receives that pre-aggregation instead of the raw sales. Each
    pre-aggregation is computed once and shared by all analyses that use it.
    """

    compute: Callable[[DataFrame], DataFrame]
    control_column: str
    totals: Callable[[DataFrame], DataFrame] | None = None


def _aggregate_yearly_totals(sales: DataFrame) -> DataFrame:
    price_aggs = count("price").alias("prices"), F.sum("price").alias("price_total")
    return yearly_moments(sales, *price_range_aggregates(), *price_aggs)


def build_report_analyses(
    seed: int = DEFAULT_SEED, shares: Shares = DEFAULT_SHARES
) -> dict[str, Analysis]:
    """Return the report's analyses by table name. Five of them share one scan of the sales."""

    def forecast_revenue(yearly: DataFrame) -> DataFrame:
        forecast = with_shared_forecast(company_outlook(yearly), seed)
        return forecast.select("company", "z", "est_revenue")

    def compute_overhead(yearly: DataFrame) -> DataFrame:
        mean_price = try_divide(F.sum("price_total"), F.sum("prices"))
        return yearly.agg(percent_of(mean_price, shares.overhead).alias("overhead"))

    def rank_investments(yearly: DataFrame) -> DataFrame:
        ranked = rank_by_profit(estimated_profits(yearly, seed))
        return ranked.select(
            "company", "est_revenue", "latest_revenue", "est_profit", "position"
        )

    def get_best_investment(yearly: DataFrame) -> DataFrame:
        return most_profitable(estimated_profits(yearly, seed))

    def get_price_ranges(yearly: DataFrame) -> DataFrame:
        ranges = yearly.select("company", "year", "max_price", "min_price")
        return ranges.orderBy(desc("company"), desc("year"))

    return {
        "next_revenue": Analysis(
            forecast_revenue, "est_revenue", _aggregate_yearly_totals
        ),
        "component_costs": Analysis(
            partial(component_costs, shares=shares), "est_cost"
        ),
        "overhead_cost": Analysis(
            compute_overhead, "overhead", _aggregate_yearly_totals
        ),
        "investment_ranking": Analysis(
            rank_investments, "est_profit", _aggregate_yearly_totals
        ),
        "best_investment": Analysis(
            get_best_investment, "est_profit", _aggregate_yearly_totals
        ),
        "model_sales": Analysis(model_sales, "total_sales"),
        "sales_stats": Analysis(sales_stats, "median_sales"),
        "avg_price_by_resolution": Analysis(avg_price_by_resolution, "avg_price"),
        "price_range_by_year": Analysis(
            get_price_ranges, "max_price", _aggregate_yearly_totals
        ),
        "os_revenue": Analysis(partial(os_revenue, shares=shares), "est_revenue"),
    }


def _register_run(run_log: CommitLog, manifest: SnapshotTable, run: int | None) -> int:
    """Register the run before any table is written, so a later call can resume it if it fails."""
    default_run = max(run_log.next_number() - 1, manifest.next_number())
    if run is not None and run < run_log.next_number() - 1:
        raise OutOfOrderError(f"run {run} is older than run {run_log.latest_number()}")
    run_number = default_run if run is None else run
    return run_log.commit(
        lambda staging_dir: run_log.files.write_text(f"{staging_dir}/opened", ""),
        run_number,
    )


def publish_analyses(
    sales: DataFrame,
    path: str,
    analyses: dict[str, Analysis] | None = None,
    run: int | None = None,
) -> DataFrame:
    """Write each analysis to a ``SnapshotTable`` at ``<path>/<name>`` and return the manifest.

    The manifest is written last and lists each table's row count and control total, read back from
    storage. A run without a manifest is incomplete, and the next call computes only its missing
    tables. If the sales have changed in the meantime, pass a higher ``run`` to start a new run.
    """
    spark = sales.sparkSession
    analyses = analyses or build_report_analyses()
    manifest = SnapshotTable(spark, f"{path}/manifest", MANIFEST_SCHEMA)
    run = _register_run(CommitLog(spark, f"{path}/runs"), manifest, run)
    tables = {name: SnapshotTable(spark, f"{path}/{name}") for name in analyses}
    missing_tables = {name for name, table in tables.items() if not table.has(run)}
    required_aggs = {analyses[name].totals for name in missing_tables}
    inputs = {
        agg_fn: materialize(agg_fn(sales)) if agg_fn else sales
        for agg_fn in required_aggs
    }

    @inheritable_thread_target(spark)
    def publish_table(name: str, analysis: Analysis) -> DataFrame:
        if name in missing_tables:
            tables[name].replace(analysis.compute(inputs[analysis.totals]), run)
        return spark.read.parquet(tables[name].folder(run)).agg(
            lit(name).alias("analysis"),
            count("*").alias("row_count"),
            F.sum(analysis.control_column).cast("double").alias("control_total"),
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        entries = list(pool.map(publish_table, analyses.keys(), analyses.values()))
    manifest.replace(reduce(DataFrame.unionByName, entries), run)
    return manifest.read()
