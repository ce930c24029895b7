"""Replay stored data through a streaming job in multiple batches, for backfills or testing.

An interrupted replay resumes when it is called again with the same input.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64

from specworth.sources.archive import restore_exports
from specworth.sources.store import CommitLog
from specworth.sources.tables import read_parquet_stream
from specworth.sources.text_lines import stream_lines
from specworth.streaming.job import StreamingJob

DEFAULT_BATCHES = 3


def _get_inbox(job: StreamingJob) -> CommitLog:
    return CommitLog(job.spark, f"{job.path}/inbox")


def _files_per_batch(df: DataFrame, num_batches: int) -> int:
    return max(1, len(df.inputFiles()) // num_batches)


def replay_table(
    job: StreamingJob, path: str, schema: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream the ``schema`` columns of a Parquet table through a job, and return its result.

    Files are read in place, unless the table has fewer than ``num_batches`` files. In that case
    it is first copied into smaller files.
    """
    df = job.spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < num_batches:
        inbox = _get_inbox(job)
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        )
        inbox.commit(writer.parquet, 0)
        df = inbox.scan([0], schema)
        path = inbox.folder(0)
    reader = job.spark.readStream.option(
        "maxFilesPerTrigger", _files_per_batch(df, num_batches)
    )
    job.start(reader.schema(schema).parquet(path)).awaitTermination()
    return job.result()


def replay_exports(
    job: StreamingJob, lines: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Restore archived lines as CSV files, stream them through a job, and return its result.

    An export may span several part files, which are committed together and read in one batch.
    """
    inbox = _get_inbox(job)
    for batch_id in range(num_batches):
        batch_df = lines.filter(pmod(xxhash64("file_id"), lit(num_batches)) == batch_id)
        inbox.commit(partial(restore_exports, batch_df), batch_id)
        job.start(stream_lines(job.spark, inbox.path)).awaitTermination()
    return job.result()


def split_ordered_batches(
    df: DataFrame, column: str, num_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split all rows into batches of roughly equal size by consecutive ranges of ``column``."""
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = df.agg(percentile_approx(column, percentiles, 1000)).first()[0] or []
    key, batches = col(column), []
    for upper_bound in upper_bounds[:-1]:
        batches.append(df.filter(key.isNull() | (key <= upper_bound)))
        df = df.filter(key > upper_bound)
    return [*batches, df]


def replay_batches(job: StreamingJob, batches: Sequence[DataFrame]) -> DataFrame:
    """Replay batches in order, waiting for the job to finish each one, and return its result."""
    inbox = _get_inbox(job)
    for batch_id, batch_df in enumerate(batches):
        inbox.commit(batch_df.write.parquet, batch_id)
        job.start(
            read_parquet_stream(job.spark, inbox.path, batch_df.schema)
        ).awaitTermination()
    return job.result()
