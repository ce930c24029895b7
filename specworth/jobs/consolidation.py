"""Consolidate the sales history, CSV exports and feed into one table, reconciling row counts."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from specworth.functions.measures import revenue
from specworth.operators.feed import get_latest_versions
from specworth.schema import FEED_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from specworth.sources.csv_exports import parse_exports
from specworth.sources.store import CommitLog
from specworth.sources.text_lines import read_lines

ROW_SCHEMA = f"{SALES_SCHEMA}, source string"
QUARANTINE_SCHEMA = "source string, reason string, origin string, content string"
RECONCILIATION_SCHEMA = "source string, outcome string, year int, row_count bigint, total_sales bigint, revenue bigint"

_union = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


class ConsolidatedSales(CommitLog):
    """Consolidated sales, quarantine and reconciliation tables, replaced atomically per load."""

    def load(
        self, history_df: DataFrame, lines_df: DataFrame, feed_df: DataFrame
    ) -> None:
        """Load all history rows, the valid lines of complete exports and the current feed records.

        Rows are not cleaned or deduplicated. Malformed lines and messages without a ``record_id``
        are quarantined. The previous version stays visible until all three sources are committed.
        """
        classified_df = _union(
            [
                _normalize_history(history_df),
                _normalize_exports(lines_df),
                _normalize_feed(feed_df),
            ]
        )
        input_counts_df = _union(
            [_count_source_rows(lines_df, "csv"), _count_source_rows(feed_df, "feed")]
        )

        def write_tables(staging_dir: str) -> None:
            # Partitioning by outcome sorts each task's rows. A history split decompresses to many
            # times its size and would spill, so write it directly to its single outcome partition.
            non_history_df = classified_df.filter("source <> 'history'")
            non_history_df.write.partitionBy("outcome").parquet(f"{staging_dir}/rows")
            history_rows_df = classified_df.filter("source = 'history'").drop("outcome")
            history_rows_df.write.mode("append").parquet(
                f"{staging_dir}/rows/outcome=loaded"
            )
            written_df = self.spark.read.schema(classified_df.schema).parquet(
                f"{staging_dir}/rows"
            )
            _reconcile_sources(written_df, input_counts_df).write.parquet(
                f"{staging_dir}/accounts"
            )

        self.commit(write_tables)

    def rows(self) -> DataFrame:
        """Return the 13 sales columns and the ``source`` of every loaded row."""
        return self.scan([self.latest_number()], ROW_SCHEMA, "rows/outcome=loaded")

    def quarantine(self) -> DataFrame:
        """Return quarantined rows with their ``reason``, file or message ID, and ``content``."""
        return self.scan(
            [self.latest_number()], QUARANTINE_SCHEMA, "rows/outcome=quarantined"
        )

    def accounts(self) -> DataFrame:
        """Return row counts by ``source`` and ``outcome``, with yearly totals for loaded rows."""
        return self.scan([self.latest_number()], RECONCILIATION_SCHEMA, "accounts")


def consolidate_sales(
    spark: SparkSession,
    history_path: str,
    exports_path: str,
    feed_path: str,
    output_path: str,
) -> DataFrame:
    """Overwrite the ``ConsolidatedSales`` at ``output_path`` and return the reconciliation."""
    table = ConsolidatedSales(spark, output_path)
    table.load(
        spark.read.schema(SALES_SCHEMA).parquet(history_path),
        read_lines(spark, exports_path),
        spark.read.schema(FEED_SCHEMA).parquet(feed_path),
    )
    return table.accounts()


def _normalize_history(history_df: DataFrame) -> DataFrame:
    return history_df.selectExpr(
        *SALES_COLUMNS, "'history' AS source", "'loaded' AS outcome"
    )


def _normalize_exports(lines_df: DataFrame) -> DataFrame:
    return parse_exports(lines_df).selectExpr(
        *SALES_COLUMNS,
        "'csv' AS source",
        "IF(error IS NULL, 'loaded', 'quarantined') AS outcome",
        "error AS reason",
        "IF(error IS NULL, NULL, file) AS origin",
        "raw_line AS content",
    )


def _normalize_feed(feed_df: DataFrame) -> DataFrame:
    latest_df = get_latest_versions(feed_df).selectExpr(
        *SALES_COLUMNS, "IF(withdrawn, 'withdrawn', 'loaded') AS outcome"
    )
    missing_id_df = feed_df.filter("record_id IS NULL").selectExpr(
        "'quarantined' AS outcome",
        "'record_id' AS reason",
        "string(message_id) AS origin",
        "to_json(struct(*)) AS content",
    )
    return _union([latest_df, missing_id_df]).withColumn("source", lit("feed"))


def _count_source_rows(df: DataFrame, source: str) -> DataFrame:
    return df.agg(lit(source).alias("source"), count("*").alias("row_count"))


def _reconcile_sources(written_df: DataFrame, input_counts_df: DataFrame) -> DataFrame:
    """Reconcile written rows against the input row counts of each source.

    Input rows that were not written are CSV headers, blank lines or superseded feed messages.
    """
    is_loaded = col("outcome") == "loaded"
    totals_df = written_df.groupBy(
        "source", "outcome", when(is_loaded, col("year")).alias("year")
    ).agg(
        count("*").alias("row_count"),
        F.sum(when(is_loaded, col("sales"))).alias("total_sales"),
        F.sum(when(is_loaded, revenue())).alias("revenue"),
    )
    deltas_by_source = input_counts_df.union(
        written_df.selectExpr("source", "-1")
    ).groupBy("source")
    dropped_counts_df = deltas_by_source.agg(
        expr("IF(source = 'csv', 'skipped', 'superseded') AS outcome"),
        F.sum("row_count").alias("row_count"),
    )
    return _union([totals_df, dropped_counts_df.filter("row_count > 0")])
