"""Parquet tables with idempotent commits that are safe to retry after an interruption.

A table is a directory of numbered commits. Each commit is written to a hidden staging path and
renamed on completion, so readers never see a partial commit, and existing commits are never
rewritten. Nothing is overwritten or deleted: readers of older commits are unaffected, and retention
is left to the directory's owner. A table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from specworth.sources.files import Files

_PREFIX = "commit-"


class OutOfOrderError(ValueError):
    """Raised when a commit or input arrives out of order."""


class CommitLog:
    """A directory of commits with increasing integer IDs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.files = Files(spark, path)

    def numbers(self) -> list[int]:
        """Return the IDs of completed commits in ascending order."""
        names = self.files.names(self.path)
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )

    def next_number(self) -> int:
        """Return the next commit ID."""
        return max(self.numbers(), default=-1) + 1

    def latest_number(self) -> int:
        """Return the latest commit ID, or raise ``FileNotFoundError`` if there are no commits."""
        commit_ids = self.numbers()
        if not commit_ids:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return commit_ids[-1]

    def folder(self, commit_id: int) -> str:
        """Return a commit's directory path."""
        return f"{self.path}/{_PREFIX}{commit_id:08d}"

    def has(self, commit_id: int) -> bool:
        """Return whether a completed commit with this ID exists."""
        return self.files.exists(self.folder(commit_id))

    def commit(
        self, write_fn: Callable[[str], None], commit_id: int | None = None
    ) -> int:
        """Call ``write_fn`` on a staging path and publish it as ``commit_id`` (default: next ID).

        This is a no-op if the commit exists, and nothing is published if ``write_fn`` raises. A new
        ID lower than the latest is rejected, because no reader would ever see that commit.
        """
        next_id = self.next_number()
        commit_id = next_id if commit_id is None else commit_id
        if not self.has(commit_id):
            if commit_id < next_id:
                raise OutOfOrderError(
                    f"{self.path} is past commit {commit_id}, at {next_id - 1}"
                )
            with self.files.draft(self.folder(commit_id)) as staging_path:
                write_fn(staging_path)
                self.files.publish(staging_path, self.folder(commit_id))
        return commit_id

    def scan(
        self, commit_ids: Sequence[int], schema: str, subdir: str = ""
    ) -> DataFrame:
        """Read the given commits, optionally restricted to ``subdir`` within each."""
        paths = (f"{self.folder(commit_id)}/{subdir}" for commit_id in commit_ids)
        return self._parquet(
            [path for path in paths if self.files.exists(path)], schema
        )

    def _parquet(self, paths: Sequence[str], schema: str) -> DataFrame:
        if not paths:
            empty_expr = f"inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))"
            return self.spark.sql(f"SELECT {empty_expr} LIMIT 0")
        return self.spark.read.schema(schema).parquet(*paths)


class SnapshotTable(CommitLog):
    """A table where each commit is a full snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def replace(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self.commit(df.write.parquet, commit_id)

    def read(self) -> DataFrame:
        """Read the latest snapshot. With a declared schema, a table with no commits is empty."""
        if self.schema:
            return self.scan(self.numbers()[-1:], self.schema)
        return self.spark.read.parquet(self.folder(self.latest_number()))


class AppendTable(CommitLog):
    """An append-only table where each commit adds rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def append(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        self.commit(df.write.parquet, commit_id)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.scan(self.numbers(), self.schema)
