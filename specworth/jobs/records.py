"""Persisted table of current sales records, updated incrementally from the feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from specworth.distributed.workspace import materialize
from specworth.operators.feed import (
    RECORD_SCHEMA,
    get_latest_versions,
    get_newer_versions,
    filter_not_withdrawn,
)
from specworth.schema import FEED_SCHEMA
from specworth.sources.keyed_table import KeyedTable
from specworth.sources.store import AppendTable


class RecordTable:
    """The latest version of every record received from the feed.

    A withdrawal is stored as a tombstone that is hidden from readers. Without the tombstone, a
    late-arriving older version would reinsert the deleted record.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = KeyedTable(
            spark, f"{path}/records", RECORD_SCHEMA, ["record_id"]
        )
        self.unidentified = AppendTable(spark, f"{path}/quarantine", FEED_SCHEMA)

    def merge(self, messages: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Apply a batch of messages as inserts, updates and deletes, and return the changes.

        The changes have the output schema of ``get_newer_versions``. They are computed against the
        table state before ``batch_id``, so retrying a batch after a failure returns the same
        changes and writes only what is missing.
        """
        self.unidentified.append(messages.filter("record_id IS NULL"), batch_id)
        if batch_id is None:
            batch_id = self.versions.next_number()
        incoming = materialize(get_latest_versions(messages))
        existing = self.versions.read(before=batch_id, matching=incoming)
        changes = materialize(get_newer_versions(incoming, existing))
        self.versions.upsert(changes.drop("replaces"), batch_id)
        return changes

    def catch_up(
        self, messages: DataFrame, num_applied: int
    ) -> Iterator[tuple[int, DataFrame]]:
        """Merge ``messages`` for a downstream consumer that has applied ``num_applied`` batches.

        Yields the ID and changes of each batch the consumer has not applied: first any that were
        merged just before a failure, then the new batch.
        """
        next_batch_id = self.versions.next_number()
        for batch_id in range(num_applied, next_batch_id):
            upserted = self.versions.written_by(batch_id)
            yield batch_id, get_newer_versions(
                upserted, self.versions.read(batch_id, matching=upserted)
            )
        yield next_batch_id, self.merge(messages)

    def current(self) -> DataFrame:
        """Return the active records, each with the ``message_id`` and timestamp of its version."""
        return filter_not_withdrawn(self.versions.read())

    def quarantine(self) -> DataFrame:
        """Return the deduplicated messages that have a null ``record_id``."""
        return self.unidentified.read().distinct()
