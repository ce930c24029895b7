"""Helpers for joining a large, possibly skewed table to per-key aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, expr

from specworth.distributed.workspace import materialize

# Maximum measured table size to broadcast, in bytes. It can be well above Spark's auto-broadcast
# threshold, which has to allow for inaccurate size estimates.
BROADCAST_BYTES_CONF = "spark.specworth.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Per-field overhead in a broadcast row, excluding string data: slot, padding and null flag.
_BYTES_PER_FIELD = 16

# Give a hot key more salts than it needs partitions, because some hash to the same partition.
_SALTS_PER_PARTITION = 8


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    ``right_df`` is broadcast only if it has a broadcast hint, never based on Spark's size
    estimate, which ignores decompression and exploded rows. Otherwise both sides are shuffled, and
    adaptive query execution splits a skewed key across tasks. This works even directly after a
    ``groupBy`` on the same columns, because null-safe join keys always get their own shuffle.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    joined_df = left_df.hint("merge").join(
        right_df.withColumnsRenamed(right_keys), expr(condition), how
    )
    return joined_df.drop(*right_keys.values())


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left ``null_safe_join`` of two large tables, salting the hot keys.

    A key is hot if it would fill more than one shuffle partition. Its rows in ``left_df`` are
    salted by a hash of ``id_col``, and only its rows in ``right_df`` are replicated for each salt.
    There are fewer hot keys than partitions, which bounds the size of the broadcast key list.
    """
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = left_df.count() // num_partitions + 1
    hot_counts_df = (
        left_df.groupBy(*keys).count().filter(col("count") > rows_per_partition)
    )
    num_salts = ceil(_SALTS_PER_PARTITION * col("count") / rows_per_partition)
    hot_keys_df = broadcast(hot_counts_df.select(*keys, num_salts.alias("_salts")))

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        annotated_df = null_safe_join(df, hot_keys_df, keys, "left").fillna(1, "_salts")
        return annotated_df.withColumn("_salt", expr(salt_expr)).drop("_salts")

    salted_df = with_salt(left_df, f"pmod(xxhash64({id_col}), _salts)")
    replicated_df = with_salt(right_df, "explode(sequence(0, _salts - 1))")
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def within_broadcast_limit(df: DataFrame) -> Column:
    """Return an aggregate that checks if rows of strings and numbers fit the broadcast limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    string_sizes = (
        f"nvl(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = " + ".join([f"{_BYTES_PER_FIELD * len(df.columns)}L", *string_sizes])
    return expr(f"nvl(sum({row_bytes}), 0) <= {max_bytes}")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's measured size is within the broadcast limit."""
    return df.agg(within_broadcast_limit(df)).first()[0]


def maybe_broadcast(is_small: bool, df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``is_small``; otherwise joins will shuffle it."""
    return broadcast(df) if is_small else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized DataFrame and add a broadcast hint if it is small enough."""
    return maybe_broadcast(fits_broadcast(df), df)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small enough."""
    return broadcast_if_small(materialize(df))
