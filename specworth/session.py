"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Fail the job on overflow instead of silently wrapping around.
    "spark.sql.ansi.enabled": "true",
    # Let adaptive query execution (AQE) split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints; streaming jobs create them in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The report alone generates twice as many classes as the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "specworth") -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONF``; the deployment sets master, memory and partitions."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
