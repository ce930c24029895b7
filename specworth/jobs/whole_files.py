"""Load each CSV export atomically and record the validation results in a manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from specworth.distributed.joins import broadcast_if_small, null_safe_join
from specworth.distributed.ranking import top_n_per_group
from specworth.distributed.workspace import materialize, temporary_tables
from specworth.schema import SALES_COLUMNS, SALES_SCHEMA
from specworth.sources.csv_exports import parse_sales_lines, strip_header
from specworth.sources.store import CommitLog

_FILE_VALIDATION_FIELDS = (
    "data_lines bigint, bad_lines bigint, first_bad_line bigint, accepted boolean"
)


def _validate_files(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count data lines and malformed lines per file, including header-only files."""
    counts = parsed.groupBy("file_id").agg(
        count("*").alias("data_lines"),
        count("error").alias("bad_lines"),
        expr("min(IF(error IS NULL, NULL, line_no))").alias("first_bad_line"),
    )
    return (
        null_safe_join(lines.select("file_id").distinct(), counts, ["file_id"], "left")
        .fillna(0, ["data_lines", "bad_lines"])
        .withColumn("accepted", col("bad_lines") == 0)
    )


def _get_accepted_files(validation_results: DataFrame) -> DataFrame:
    return broadcast_if_small(validation_results.filter("accepted").select("file_id"))


class AtomicFileLoader(CommitLog):
    """A typed sales table that loads a file only if it has no malformed lines.

    ``id_type`` is the data type of ``file_id``: ``string`` for the paths returned by
    ``read_numbered_lines``, ``bigint`` for the archive.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "string") -> None:
        super().__init__(spark, path)
        self._row_schema = f"file_id {id_type}, {SALES_SCHEMA}"
        self._verdict_schema = f"file_id {id_type}, {_FILE_VALIDATION_FIELDS}, load int"

    def load(self, lines: DataFrame) -> None:
        """Validate the numbered lines of files not yet accepted, and load the files that pass.

        Rows and validation results are committed atomically, so no file is loaded twice. Rejected
        files are revalidated on every call in case they have been redelivered.
        """
        commit_number = self.next_number()
        if commit_number > 0:
            lines = null_safe_join(
                lines, _get_accepted_files(self._all_verdicts()), ["file_id"], "anti"
            )
        with temporary_tables(self.spark) as write_temp_table:
            parsed = write_temp_table(
                parse_sales_lines(strip_header(lines)).drop("raw_line")
            )
            self._commit_news(parsed, _validate_files(lines, parsed), commit_number)

    def _commit_news(
        self, parsed: DataFrame, results: DataFrame, commit_number: int
    ) -> None:
        new_results = materialize(
            null_safe_join(results, self.manifest(), results.columns, "anti")
        )

        def write(staging_dir: str) -> None:
            accepted = null_safe_join(
                parsed, _get_accepted_files(new_results), ["file_id"], "semi"
            )
            accepted.select("file_id", *SALES_COLUMNS).write.parquet(
                f"{staging_dir}/rows"
            )
            new_results.withColumn("load", lit(commit_number)).write.parquet(
                f"{staging_dir}/manifest"
            )

        if not new_results.isEmpty():
            self.commit(write, commit_number)

    def rows(self) -> DataFrame:
        """Return the sales rows of all accepted files."""
        return self.scan(self.numbers(), self._row_schema, "rows")

    def manifest(self) -> DataFrame:
        """Return the latest validation result for each file."""
        latest = top_n_per_group(self._all_verdicts(), 1, [desc("load")], ["file_id"])
        return latest.drop("load", "position")

    def audit(self) -> DataFrame:
        """Return the manifest with the row count and unit sales actually loaded for each file."""
        by_file = self.rows().groupBy("file_id")
        totals = by_file.agg(
            count("*").alias("loaded_rows"), F.sum("sales").alias("loaded_sales")
        )
        audited = null_safe_join(self.manifest(), totals, ["file_id"], "left")
        return audited.fillna(0, ["loaded_rows", "loaded_sales"])

    def _all_verdicts(self) -> DataFrame:
        return self.scan(self.numbers(), self._verdict_schema, "manifest")
