"""Helpers for keying documents and joining results to them while preserving their other columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from specworth.distributed.joins import null_safe_join

# Composite key that identifies a document even with null or duplicate ids. Both are non-null.
DOC_KEY_COLUMNS = ("doc_key", "text_key")

_NULL_ID_SENTINEL = 2**63 - 1


def key_columns() -> list[Column]:
    """Derive ``DOC_KEY_COLUMNS`` from ``doc_id`` and ``text``. Keys sort by id, nulls last."""
    return [
        expr(f"nvl(bigint(doc_id), {_NULL_ID_SENTINEL}) AS doc_key"),
        expr("xxhash64(text) AS text_key"),
    ]


def doc_id_from_key(doc_key: str) -> str:
    """Return SQL that converts a ``doc_key`` back to its ``doc_id``."""
    return f"IF({doc_key} = {_NULL_ID_SENTINEL}, NULL, {doc_key})"


def select_keyed_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS``, ``text`` (empty if null) and any ``extra_columns``."""
    return docs.select(*key_columns(), expr("nvl(text, '') AS text"), *extra_columns)


def alias_passthrough_columns(df: DataFrame, *used_columns: str) -> DataFrame:
    """Give all but ``used_columns`` placeholder names to avoid clashes with working columns."""
    names = (name.lower() for name in df.columns)
    return df.toDF(
        *(
            name if name in used_columns else f"_other_{i}"
            for i, name in enumerate(names)
        )
    )


def restore_columns(
    processed: DataFrame, original: DataFrame, result_columns: Sequence[str]
) -> DataFrame:
    """Undo ``alias_passthrough_columns``, restoring the column names and order of ``original``.

    Each of ``result_columns`` replaces the original column of the same name, or is appended.
    """
    original_columns = [name.lower() for name in original.columns]

    def resolve_column(index: int, name: str) -> str:
        alias = f"_other_{index}"
        return (
            alias if alias in processed.columns and name not in result_columns else name
        )

    new_columns = [name for name in result_columns if name not in original_columns]
    selected = processed.select(
        *(resolve_column(index, name) for index, name in enumerate(original_columns)),
        *new_columns,
    )
    return selected.toDF(*original.columns, *new_columns)


def join_findings(
    docs: DataFrame, findings: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Alias the documents' passthrough columns and left join ``findings`` to them.

    ``findings`` must be unique on ``DOC_KEY_COLUMNS`` plus ``extra_join_keys``.
    """
    keyed = alias_passthrough_columns(docs, "doc_id", "text", *extra_join_keys).select(
        "*", *key_columns()
    )
    return null_safe_join(keyed, findings, [*DOC_KEY_COLUMNS, *extra_join_keys], "left")
