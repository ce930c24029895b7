"""Scalable row numbers, ranks, running totals and running min/max.

A window function sends an entire group to one task. These helpers range-partition and sort the rows
instead, so each partition needs only an aggregate of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, greatest, least

from specworth.distributed.joins import null_safe_join, materialize_lookup
from specworth.distributed.workspace import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` and add ``_slice`` (partition ID) and ``_row`` (index within the partition).

    The result is materialized because a sort resamples its partition boundaries on every run.
    """
    return materialize(
        df.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS _slice", f"{_ROW_IN_PARTITION} AS _row"
        )
    )


def _with_global_offsets(sorted_df: DataFrame) -> DataFrame:
    """Add ``_start``, the row number of each partition's first row, preserving row order."""
    row_counts = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    return sorted_df.withColumn(
        "_start", expr(f"array({', '.join(map(str, offsets))})[_slice]")
    )


def _with_group_offsets(sorted_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``_start``, the offset that converts ``_row`` to a row number within the group.

    The sorted rows are not shuffled again unless there are too many groups to broadcast.
    """
    slice_keys = [*group_cols, "_slice"]
    running_count = F.sum(count("*")).over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets_df = sorted_df.groupBy(*slice_keys).agg(
        (running_count - F.max("_row")).alias("_start")
    )
    return null_safe_join(sorted_df, materialize_lookup(offsets_df), slice_keys)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number, ordered by ``order_by`` within each ``group_cols`` group."""
    sorted_df = _sort_into_partitions(df, [*group_cols, *order_by])
    offset_df = (
        _with_group_offsets(sorted_df, group_cols)
        if group_cols
        else _with_global_offsets(sorted_df)
    )
    return offset_df.select(*df.columns, expr("_start + _row").alias(output_col))


def with_rank(
    df: DataFrame, value_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the rank by descending ``value_col`` within each group, with gaps after ties."""
    # Sorting by all the other columns too lets a long run of ties span several partitions.
    tiebreak_cols = [
        column for column in df.columns if column not in (value_col, *group_cols)
    ]
    numbered_df = with_row_number(
        df, [desc(value_col), *tiebreak_cols], group_cols, "_position"
    )
    ranks_df = numbered_df.groupBy(*group_cols, value_col).agg(
        F.min("_position").alias(output_col)
    )
    return null_safe_join(numbered_df, ranks_df, [*group_cols, value_col]).drop(
        "_position"
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str],
    agg_funcs: Sequence[str],
) -> DataFrame:
    """Add two partial aggregates of ``value_col`` over a group's preceding rows per SQL function.

    ``_carried_<func>`` covers the preceding partitions and ``_local_<func>`` the current one.
    """
    sorted_df = _sort_into_partitions(df, [*group_cols, *order_by])
    slice_keys = [*group_cols, "_slice"]
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    carry_window = preceding_frame.partitionBy(*group_cols).orderBy("_slice")
    local_window = preceding_frame.partitionBy(*slice_keys).orderBy("_row")
    carry_df = sorted_df.groupBy(*slice_keys).agg(
        *(
            expr(f"{func}({func}({value_col}))")
            .over(carry_window)
            .alias(f"_carried_{func}")
            for func in agg_funcs
        )
    )
    # Only a partition's first group can start in an earlier one: at most one row per partition.
    boundary_df = broadcast(carry_df.filter(f"_carried_{agg_funcs[0]} IS NOT NULL"))
    return null_safe_join(sorted_df, boundary_df, slice_keys, "left").withColumns(
        {
            f"_local_{func}": expr(f"{func}({value_col})").over(local_window)
            for func in agg_funcs
        }
    )


def with_preceding_min_max(
    df: DataFrame, value_col: str, order_by: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous_max`` and ``previous_min`` of ``value_col`` over a group's preceding rows."""
    return _aggregate_preceding_rows(
        df, value_col, [order_by], group_cols, ["max", "min"]
    ).select(
        *df.columns,
        greatest("_carried_max", "_local_max").alias("previous_max"),
        least("_carried_min", "_local_min").alias("previous_min"),
    )


def with_preceding_sum(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous_total``, the sum of ``value_col`` over a group's preceding rows, or 0."""
    return _aggregate_preceding_rows(
        df, value_col, order_by, group_cols, ["sum"]
    ).select(
        *df.columns, expr("nvl(_carried_sum, 0) + nvl(_local_sum, 0) AS previous_total")
    )


def top_n_per_group(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group with their row numbers.

    Spark also applies the limit map-side, so each task shuffles at most ``n`` rows per group
    regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)
