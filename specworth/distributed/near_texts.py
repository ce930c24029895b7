"""Fuzzy string join by edit distance, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, levenshtein

from specworth.distributed.joins import null_safe_join


def fuzzy_join(
    query_df: DataFrame, reference_df: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return distinct row pairs with equal ``keys`` and an edit distance of at most ``max_edits``.

    Compares ``asked`` in ``query_df`` with ``known`` in ``reference_df`` and adds the Levenshtein
    distance as ``edits``. Each reference string is split into ``max_edits + 1`` segments. Any match
    must contain one of them unchanged and near its original offset, so candidate pairs are found
    by joining on segment hashes.
    """
    num_segments = max_edits + 1
    start = f"part * size div {num_segments}"
    end = f"(part + 1) * size div {num_segments}"
    explode_segments = f"explode(sequence(0, {max_edits})) AS part"
    explode_offsets = f"explode(sequence({-max_edits}, {max_edits}))"

    def hash_segment(text_col: str, shift: str) -> str:
        segment = (
            f"substr({text_col}, int({start} + {shift} + 1), int({end} - {start}))"
        )
        return f"xxhash64(size, part, {segment}) AS piece"

    index_df = reference_df.selectExpr("*", "length(known) AS size", explode_segments)
    probes_df = (
        query_df.selectExpr("*", f"{explode_offsets} AS longer")
        .selectExpr("*", "length(asked) + longer AS size", explode_segments)
        .selectExpr("*", f"{explode_offsets} AS shift")
        .filter(
            f"size >= 0 AND {start} + shift >= 0 AND {end} + shift <= length(asked)"
        )
    )
    candidates_df = null_safe_join(
        probes_df.selectExpr(*query_df.columns, hash_segment("asked", "shift")),
        index_df.selectExpr(*reference_df.columns, hash_segment("known", "0")),
        [*keys, "piece"],
    )
    scored_df = candidates_df.drop("piece").withColumn(
        "edits", levenshtein("asked", "known")
    )
    return scored_df.filter(col("edits") <= max_edits).distinct()
