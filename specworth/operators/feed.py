"""The sales change feed, in which each message inserts, updates or withdraws one record.

For each record, the message with the latest ``reported_at`` wins. Null timestamps sort as oldest,
and ties are broken by the highest ``message_id``. Arrival order does not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, struct

from specworth.distributed.joins import null_safe_join
from specworth.distributed.ranking import top_n_per_group
from specworth.schema import SALES_COLUMNS, SALES_SCHEMA

RECORD_COLUMNS = ("record_id", "message_id", "reported_at", "withdrawn", *SALES_COLUMNS)
RECORD_SCHEMA = f"record_id bigint, message_id bigint, reported_at timestamp, withdrawn boolean, {SALES_SCHEMA}"


def _recency_key(prefix: str = "") -> Column:
    return struct(f"{prefix}reported_at", f"{prefix}message_id")


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Deduplicate to the latest message for each record, including withdrawals."""
    valid_messages = messages.filter("record_id IS NOT NULL").select(*RECORD_COLUMNS)
    latest_first = [desc_nulls_last("reported_at"), desc("message_id")]
    return top_n_per_group(valid_messages, 1, latest_first, ["record_id"]).drop(
        "position"
    )


def filter_not_withdrawn(versions: DataFrame) -> DataFrame:
    """Filter out withdrawn versions and drop the ``withdrawn`` flag."""
    return versions.filter("withdrawn IS NOT TRUE").drop("withdrawn")


def get_current_records(messages: DataFrame) -> DataFrame:
    """Return the current sales records after applying all ``messages``."""
    return filter_not_withdrawn(get_latest_versions(messages))


def get_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` versions that are new or more recent than the ``existing`` ones.

    Both inputs must have one row per record. ``replaces`` holds the superseded version, or null
    for a new record.
    """
    previous = existing.select("record_id", struct(*RECORD_COLUMNS).alias("replaces"))
    return null_safe_join(incoming, previous, ["record_id"], "left").filter(
        col("replaces").isNull() | (_recency_key() > _recency_key("replaces."))
    )


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Convert ``get_newer_versions`` output to sales rows to add (``sign`` 1) or retract (-1)."""
    deltas = changes.selectExpr(
        f"stack(2, struct({', '.join(RECORD_COLUMNS)}), 1, replaces, -1) AS (version, sign)"
    )
    return filter_not_withdrawn(
        deltas.filter("version IS NOT NULL").select("version.*", "sign")
    )
