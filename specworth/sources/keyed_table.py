"""A table with one row per key, where upsert cost scales with the affected data, not table size."""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    desc,
    expr,
    from_json,
    lit,
    sort_array,
)

from specworth.distributed.joins import (
    maybe_broadcast,
    null_safe_join,
    within_broadcast_limit,
)
from specworth.distributed.ranking import top_n_per_group
from specworth.distributed.workspace import materialize
from specworth.sources.store import CommitLog

_INDEX_FILE = "_ranges.json"


class _FileRange(NamedTuple):
    """Min, max and null statistics for the first key column of one Parquet file."""

    commit: int
    name: str
    low: Any
    high: Any
    has_null: bool


class KeyedTable(CommitLog):
    """A merge-on-read table whose commits write only changed rows, range-partitioned by key.

    Each commit also indexes the active files and their key ranges, so lookups skip files that
    cannot match. When an upsert overlaps files from at least ``FOLDED_FROM`` commits, it compacts
    just those files into the new commit. Ranges cover only the first key column, so that column
    should be the most selective.
    """

    FOLDED_FROM = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.keys = list(keys)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding commit ``before``.

        ``matching`` is a materialized DataFrame with the first key column and, optionally, other
        key columns. If given, only rows that match it on those columns are returned.
        """
        ranges, lookup_keys = (
            self._ranges(self.next_number() if before is None else before),
            None,
        )
        if ranges and matching is not None:
            lookup_keys = matching.select(
                *(key for key in self.keys if key in matching.columns)
            )
            ranges, lookup_keys = _prune_ranges(ranges, lookup_keys)
        versions = self._versions(ranges)
        if lookup_keys is not None:
            versions = null_safe_join(
                versions, lookup_keys, lookup_keys.columns, "semi"
            )
        needs_dedup = len({file_range.commit for file_range in ranges}) > 1
        return (self._newest(versions) if needs_dedup else versions).drop("_commit")

    def written_by(self, commit_id: int) -> DataFrame:
        """Return the rows upserted by the given commit."""
        versions = self.scan([commit_id], f"{self.schema}, _commit bigint")
        return versions.filter(col("_commit") == commit_id).drop("_commit")

    def upsert(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Upsert ``df`` into the table by key. Keys in ``df`` must be unique."""
        commit_id = self.next_number() if commit_id is None else commit_id

        def write_commit(staging_path: str) -> None:
            versions = materialize(
                df.withColumn("_commit", lit(commit_id).cast("bigint"))
            )
            ranges = self._ranges(commit_id)
            if to_compact := self._worth_folding(ranges, versions):
                versions = self._newest(
                    versions.unionByName(self._versions(to_compact))
                )
            versions.orderBy(*self.keys).write.parquet(staging_path)
            index = [
                *set(ranges).difference(to_compact),
                *self._ranges_of(staging_path, commit_id),
            ]
            self.files.write_text(
                f"{staging_path}/{_INDEX_FILE}", json.dumps(index, default=str)
            )

        self.commit(write_commit, commit_id)

    def totals_after(self, deltas: DataFrame, commit_id: int) -> DataFrame:
        """Return ``deltas`` summed with their keys' stored totals from before ``commit_id``."""
        deltas = materialize(deltas)
        previous_totals = self.read(before=commit_id, matching=deltas).select(
            *deltas.columns
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in deltas.columns if name not in self.keys
        )
        return deltas.union(previous_totals).groupBy(*self.keys).agg(*sum_exprs)

    def add(self, deltas: DataFrame, commit_id: int) -> None:
        """Increment each key's stored totals by the non-key columns of ``deltas``."""
        self.upsert(self.totals_after(deltas, commit_id), commit_id)

    def _ranges(self, before: int) -> list[_FileRange]:
        candidate_ids = [before - 1] if self.has(before - 1) else self.numbers()
        last_id = max(
            (commit_id for commit_id in candidate_ids if commit_id < before),
            default=None,
        )
        if last_id is None:
            return []
        index_json = self.files.read_text(f"{self.folder(last_id)}/{_INDEX_FILE}")
        return [_FileRange(*fields) for fields in json.loads(index_json)]

    def _ranges_of(self, path: str, commit_id: int) -> list[_FileRange]:
        key = col(self.keys[0])
        by_file = (
            self.spark.read.schema(self.schema)
            .parquet(path)
            .groupBy("_metadata.file_name")
        )
        file_stats = by_file.agg(F.min(key), F.max(key), bool_or(key.isNull()))
        return [_FileRange(commit_id, *row) for row in file_stats.collect()]

    def _worth_folding(
        self, ranges: list[_FileRange], df: DataFrame
    ) -> list[_FileRange]:
        def apply_threshold(files: list[_FileRange]) -> list[_FileRange]:
            return (
                files
                if len({file.commit for file in files}) >= self.FOLDED_FROM
                else []
            )

        return apply_threshold(ranges) and apply_threshold(
            _prune_ranges(ranges, df.select(self.keys[0]))[0]
        )

    def _versions(self, ranges: Sequence[_FileRange]) -> DataFrame:
        paths = [
            f"{self.folder(file_range.commit)}/{file_range.name}"
            for file_range in ranges
        ]
        return self._parquet(paths, f"{self.schema}, _commit bigint")

    def _newest(self, versions: DataFrame) -> DataFrame:
        return top_n_per_group(versions, 1, [desc("_commit")], self.keys, "_age").drop(
            "_age"
        )


def _prune_ranges(
    ranges: Sequence[_FileRange], keys: DataFrame
) -> tuple[list[_FileRange], DataFrame]:
    """Return the ranges that overlap ``keys``, and ``keys`` with a broadcast hint if small enough.

    Each key is assigned a bucket by binary search: odd buckets are the range bounds, even buckets
    are the intervals between them, and -1 is for null. Only the distinct buckets, a few per file,
    are collected to the driver.
    """
    key, key_type = keys.dtypes[0]
    bounds = sorted(
        {bound for r in ranges for bound in (r.low, r.high) if bound is not None}
    )
    steps = ", ".join(
        str(2**power) for power in range(len(bounds).bit_length(), -1, -1)
    )
    bucket_expr = f"""aggregate(
        array({steps}), 0,
        (below, step) -> IF(get(_ends, below + step - 1) < {key}, below + step, below),
        below -> IF({key} IS NULL, -1, 2 * below + int(get(_ends, below) <=> {key})))"""
    with_bounds = keys.withColumn(
        "_ends", from_json(lit(json.dumps(bounds)), f"array<{key_type}>")
    )
    buckets_agg = sort_array(collect_set(expr(bucket_expr)))
    buckets, can_broadcast = with_bounds.agg(
        buckets_agg, within_broadcast_limit(keys)
    ).first()

    def overlaps_keys(file_range: _FileRange) -> bool:
        if file_range.has_null and buckets[:1] == [-1]:
            return True
        if file_range.low is None:
            return False
        first, last = (
            2 * bisect_left(bounds, b) + 1 for b in (file_range.low, file_range.high)
        )
        return bisect_left(buckets, first) < bisect_right(buckets, last)

    return list(filter(overlaps_keys, ranges)), maybe_broadcast(can_broadcast, keys)
