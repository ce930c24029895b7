"""Readers for the five input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from specworth.schema import (
    FEED_SCHEMA,
    LINE_SCHEMA,
    REQUEST_SCHEMA,
    SALES_SCHEMA,
    SCENARIO_SCHEMA,
)

SCHEMAS = {
    "laptop_sales": SALES_SCHEMA,
    "laptop_configs": REQUEST_SCHEMA,
    "laptop_feed": FEED_SCHEMA,
    "laptop_csv_lines": LINE_SCHEMA,
    "share_scenarios": SCENARIO_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales history: each row has a laptop's specs, price and units sold in one year."""
    return _read(spark, data_dir, "laptop_sales")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the laptop configurations submitted for pricing."""
    return _read(spark, data_dir, "laptop_configs")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed that reports, corrects or withdraws sales not yet in the history."""
    return _read(spark, data_dir, "laptop_feed")


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports, one row per line."""
    return _read(spark, data_dir, "laptop_csv_lines")


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the proposed scenarios for allocating the price across components."""
    return _read(spark, data_dir, "share_scenarios")


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path``, including subdirectories, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path, recursiveFileLookup=True)
