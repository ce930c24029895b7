"""Edit-distance verification of candidate line pairs, without comparing every pair.

A cluster of near duplicates has far more pairs than lines, so each line is first compared with a
single pivot line. By the triangle inequality, the distance between two lines is at most the sum of
their distances to the pivot, which confirms most pairs. Other pairs are pruned if one line lacks
too many substrings of the other. The remaining pairs are compared directly, so the result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from specworth.distributed.joins import broadcast_if_small, null_safe_join
from specworth.distributed.workspace import Materializer
from specworth.llm.edit_distance import edit_slack, may_be_within_edits, within_edits
from specworth.llm.expressions import let, with_columns_evaluated_once

# Minimum number of pairs a line must appear in to justify the extra comparison with a pivot.
_CENTRED_FROM = 4

# Below this edit threshold, lines are so short that plain Levenshtein beats any fast path.
_SHORT_CUTS_FROM = 20

# Minimum edit threshold at which a word-by-word comparison is faster than a direct one.
_BY_WORDS_FROM = 128


def verify_pairs(pairs: DataFrame, lines: DataFrame, store: Materializer) -> DataFrame:
    """Return the ids ``a`` and ``b`` of the pairs that are within the edit threshold of ``a``.

    ``pairs`` holds distinct ``a_id`` and ``b_id`` pairs with their ``shared`` segment count.
    ``lines`` holds each ``id`` with its ``line`` and ``edits``. Both must be materialized.
    """
    pivots = broadcast_if_small(store(_assign_pivots(pairs)))
    candidate_lines = store(
        null_safe_join(lines.select("id", "line", "edits"), pivots, ["id"])
    )
    distances = broadcast_if_small(store(_with_pivot_distances(candidate_lines)))
    proven_expr = "nvl(a_centre = b_centre AND a_distance + b_distance <= a_edits, false) AS proven"
    flagged_pairs = _join_pair_lines(pairs, distances, "edits", "centre", "distance")
    flagged_pairs = store(flagged_pairs.selectExpr(*pairs.columns, proven_expr))
    verified_pairs = _filter_by_edit_distance(
        flagged_pairs.filter("NOT proven"), candidate_lines
    )
    return (
        flagged_pairs.filter("proven")
        .union(verified_pairs)
        .selectExpr("a_id AS a", "b_id AS b")
    )


def _assign_pivots(pairs: DataFrame) -> DataFrame:
    """Return each paired ``id`` with its pivot (``centre``), or null if it has too few pairs.

    The pivot is whichever of the line and its neighbours shares the most segments with other lines.
    """
    edges = pairs.selectExpr(
        "stack(2, a_id, b_id, b_id, a_id) AS (id, centre)", "shared"
    )
    weights = edges.groupBy("centre").agg(F.sum("shared").alias("weight"))
    pivot_candidates = null_safe_join(edges.drop("shared"), weights, ["centre"])
    pivot_candidates = pivot_candidates.unionByName(
        weights.withColumn("id", col("centre"))
    )
    pivot_expr = f"IF(count_if(centre <> id) >= {_CENTRED_FROM}, max_by(centre, weight), NULL) AS centre"
    return pivot_candidates.groupBy("id").agg(expr(pivot_expr))


def _with_pivot_distances(candidate_lines: DataFrame) -> DataFrame:
    """Return each line with an upper bound on the ``distance`` to its pivot, or null if unknown."""
    pivots = candidate_lines.selectExpr("id AS centre", "line AS centre_line")
    slack = edit_slack("line", "centre_line", "edits")
    distance_bound = let("unused", slack, "IF(unused < 0, NULL, edits - unused)")
    with_pivot = _repartition_for_comparison(
        null_safe_join(candidate_lines.filter("centre IS NOT NULL"), pivots, ["centre"])
    )
    without_pivot = candidate_lines.filter("centre IS NULL").selectExpr(
        "id", "edits", "centre", "NULL AS distance"
    )
    return with_pivot.selectExpr(
        "id", "edits", "centre", f"{distance_bound} AS distance"
    ).union(without_pivot)


def _filter_by_edit_distance(pairs: DataFrame, candidate_lines: DataFrame) -> DataFrame:
    """Return the pairs whose texts are within the edit threshold.

    A line's segment count is roughly its edit threshold. Sharing most segments suggests that two
    lines are similar, but it also happens for dissimilar lines that both repeat the same word.
    """
    comparison_cols = ("a_line", "b_line", "a_edits")
    likely_similar = f"a_edits >= {_BY_WORDS_FROM} AND 4 * shared > 3 * a_edits"
    is_match = f"""IF(a_edits < {_SHORT_CUTS_FROM},
        levenshtein(a_line, b_line, a_edits) >= 0,
        {may_be_within_edits(*comparison_cols)} AND {within_edits(*comparison_cols, likely_similar)})"""
    pairs_with_text = _repartition_for_comparison(
        _join_pair_lines(pairs, candidate_lines, "line", "edits")
    )
    return (
        with_columns_evaluated_once(pairs_with_text, near=is_match)
        .filter("near")
        .select(*pairs.columns)
    )


def _join_pair_lines(pairs: DataFrame, lines: DataFrame, *columns: str) -> DataFrame:
    for side in "ab":
        prefixed_lines = lines.selectExpr(
            *(f"{name} AS {side}_{name}" for name in ("id", *columns))
        )
        pairs = null_safe_join(pairs, prefixed_lines, [f"{side}_id"])
    return pairs


def _repartition_for_comparison(df: DataFrame) -> DataFrame:
    """Fix the partition count so AQE cannot coalesce small but CPU-heavy comparison partitions."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
