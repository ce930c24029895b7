"""Queries that merge the sales change feed into persisted tables."""

from pyspark.sql import DataFrame, SparkSession

from specworth.distributed.workspace import new_scratch_path
from specworth.jobs.estimator import StoredCostModel
from specworth.jobs.records import RecordTable
from specworth.jobs.restatement import YearlyRevenueTable
from specworth.plans.sql_parts import UNPIVOT_COMPONENTS_SQL, SALES_COLUMNS_SQL
from specworth.sources.tables import read_feed, read_sales
from specworth.streaming.replay import split_ordered_batches

FEED_UPSERT_SQL = f"""
SELECT record_id, message_id, reported_at, {SALES_COLUMNS_SQL} FROM laptop_feed
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY reported_at DESC, message_id DESC) = 1
    AND withdrawn IS NOT TRUE
"""


def feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed batches into an empty table in arrival order and return the final snapshot."""
    table = RecordTable(spark, new_scratch_path(spark, "records"))
    for batch_id, batch in enumerate(
        split_ordered_batches(read_feed(spark, data_dir), "received_at")
    ):
        table.merge(batch, batch_id)
    return table.current()


_HISTORY_AND_RECORDS_SQL = f"""
SELECT *, false AS added FROM laptop_sales
UNION ALL SELECT {SALES_COLUMNS_SQL}, true FROM ({FEED_UPSERT_SQL})
"""
COST_MODEL_REFRESH_SQL = f"""
WITH priced AS (FROM ({_HISTORY_AND_RECORDS_SQL}) WHERE price IS NOT NULL), costs AS (
    SELECT component, value, share * price AS cost, added FROM priced, {UNPIVOT_COMPONENTS_SQL}
    WHERE value IS NOT NULL
    UNION ALL SELECT 'overhead', NULL, 0.15 * price, added FROM priced
)
SELECT component, value, avg(cost) FILTER (NOT added) AS old_cost, avg(cost) AS new_cost,
       count(*) FILTER (added) AS added_rows
FROM costs GROUP BY ALL
"""


def cost_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the cost model, refresh it from the feed and return the old and new costs."""
    model = StoredCostModel(spark, new_scratch_path(spark, "cost-model"))
    model.fit(read_sales(spark, data_dir))
    model.refresh(read_feed(spark, data_dir))
    return model.changes()


YEARLY_REVENUE_RESTATEMENT_SQL = f"""
SELECT company, year, count(*) FILTER (added) AS added_rows,
       (sum(price * sales) FILTER (NOT added))::BIGINT AS old_revenue,
       sum(price * sales)::BIGINT AS new_revenue,
       if(old_revenue IS NULL, 'insert', 'update') AS action
FROM ({_HISTORY_AND_RECORDS_SQL}) WHERE price IS NOT NULL AND sales IS NOT NULL
GROUP BY company, year HAVING added_rows > 0
"""


def yearly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist yearly revenue, restate it from the feed and return the years that changed."""
    table = YearlyRevenueTable(spark, new_scratch_path(spark, "yearly-revenue"))
    table.create(read_sales(spark, data_dir))
    table.restate(read_feed(spark, data_dir))
    return table.restatements()
