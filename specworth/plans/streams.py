"""Queries that replay a full table through a streaming job and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from specworth.distributed.workspace import new_scratch_path
from specworth.jobs.estimator import StoredCostModel
from specworth.plans.estimates import ESTIMATE_PRICES_SQL
from specworth.plans.exports import GOOD_ROWS_SQL
from specworth.plans.feed import FEED_UPSERT_SQL
from specworth.plans.revenue import INVESTMENT_RANKING_SQL, LATEST_REVENUE_SQL
from specworth.plans.sql_parts import UNPIVOT_COMPONENTS_SQL
from specworth.schema import COMPONENTS, FEED_SCHEMA, REQUEST_SCHEMA, build_sales_schema
from specworth.sources.archive import with_archived_file_id
from specworth.sources.tables import (
    read_archived_lines,
    read_feed,
    read_sales,
    table_path,
)
from specworth.streaming.feed import CorrectedOsRevenue, PriceRecordAlerts
from specworth.streaming.replay import (
    split_ordered_batches,
    replay_batches,
    replay_exports,
    replay_table,
)
from specworth.streaming.requests import OptionDemand, QuoteStream
from specworth.streaming.sales import (
    ExportLoader,
    Leaderboard,
    LiveCostModel,
    LiveInvestmentRanking,
)

STREAM_CSV_INGEST_SQL = GOOD_ROWS_SQL


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV exports from a watched directory and return the typed table."""
    job = ExportLoader(spark, new_scratch_path(spark, "export-loader"))
    return with_archived_file_id(
        replay_exports(job, read_archived_lines(spark, data_dir))
    )


STREAM_ESTIMATE_PRICES_SQL = f"""
SELECT request_id, requested_at, est_price FROM ({ESTIMATE_PRICES_SQL})
"""


def stream_estimate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a cost model, then use it to price requests as they arrive."""
    path = new_scratch_path(spark, "quote-stream")
    model = StoredCostModel(spark, f"{path}/model")
    model.fit(read_sales(spark, data_dir))
    job = QuoteStream(spark, path, model.load())
    quotes = replay_table(job, table_path(data_dir, "laptop_configs"), REQUEST_SCHEMA)
    return quotes.select("request_id", "requested_at", "est_price")


STREAM_OPTION_DEMAND_SQL = f"""
SELECT make_timestamp(epoch_us(requested_at))::DATE AS day, component, value,
       count(*) AS requests, count(company) AS with_brand
FROM laptop_configs, {UNPIVOT_COMPONENTS_SQL} WHERE requested_at IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
"""


def stream_option_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily demand per option, including late-arriving requests."""
    job = OptionDemand(spark, new_scratch_path(spark, "option-demand"))
    return replay_table(job, table_path(data_dir, "laptop_configs"), REQUEST_SCHEMA)


STREAM_TOP_MODELS_SQL = """
SELECT company, type_name, sum(sales)::BIGINT AS total_sales,
       rank() OVER (PARTITION BY company ORDER BY sum(sales) DESC)::INT AS model_rank
FROM laptop_sales WHERE sales IS NOT NULL GROUP BY company, type_name QUALIFY model_rank <= 3
"""


def stream_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each company's top three models by units sold."""
    job = Leaderboard(spark, new_scratch_path(spark, "leaderboard"))
    schema = build_sales_schema("company", "type_name", "sales")
    return replay_table(job, table_path(data_dir, "laptop_sales"), schema)


STREAM_COMPONENT_COSTS_SQL = f"""
SELECT component, value, count(*) AS row_count, avg(share * price) AS est_cost
FROM laptop_sales, {UNPIVOT_COMPONENTS_SQL} WHERE price IS NOT NULL AND value IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'overhead', NULL, count(price), 0.15 * avg(price) FROM laptop_sales HAVING count(price) > 0
"""


def stream_component_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the cost model."""
    job = LiveCostModel(spark, new_scratch_path(spark, "live-costs"))
    schema = build_sales_schema(*COMPONENTS, "price")
    return replay_table(job, table_path(data_dir, "laptop_sales"), schema)


STREAM_INVESTMENT_RANKING_SQL = f"""
SELECT company, latest_year, latest_revenue, est_revenue, est_profit, position
FROM ({INVESTMENT_RANKING_SQL}) JOIN ({LATEST_REVENUE_SQL}) USING (company, latest_revenue)
"""


def stream_investment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the investment ranking."""
    job = LiveInvestmentRanking(spark, new_scratch_path(spark, "live-ranking"))
    schema = build_sales_schema("company", "price", "year", "sales")
    return replay_table(job, table_path(data_dir, "laptop_sales"), schema)


STREAM_CORRECTED_OS_REVENUE_SQL = f"""
SELECT op_sys, count(*) AS records, sum(sales)::BIGINT AS total_sales,
       0.05 * avg(price) AS unit_cost, total_sales * unit_cost AS est_revenue
FROM ({FEED_UPSERT_SQL}) GROUP BY op_sys
"""


def stream_corrected_os_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute operating system revenue, net of corrections and withdrawals."""
    job = CorrectedOsRevenue(spark, new_scratch_path(spark, "os-revenue"))
    return replay_table(job, table_path(data_dir, "laptop_feed"), FEED_SCHEMA)


STREAM_PRICE_RECORDS_SQL = """
SELECT message_id, company, year, price, max(price) OVER earlier AS previous_max,
       min(price) OVER earlier AS previous_min, if(price > previous_max, 'high', 'low') AS direction
FROM laptop_feed
WHERE withdrawn IS NOT TRUE AND company IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
WINDOW earlier AS (
    PARTITION BY company, year ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY price NOT BETWEEN previous_min AND previous_max
"""


def stream_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return all alerts for new price highs and lows."""
    job = PriceRecordAlerts(spark, new_scratch_path(spark, "price-records"))
    feed = read_feed(spark, data_dir).select(
        "message_id", "withdrawn", "company", "year", "price"
    )
    return replay_batches(job, split_ordered_batches(feed, "message_id"))
