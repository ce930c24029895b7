"""Skew handling for the edit-distance join: split hot segment keys into subsegment keys.

Lines generated from one template can share a whole segment and still be far apart, so comparing
every pair would be quadratic. By the pigeonhole principle, ``k`` edits leave at least one of any
``k + 1`` disjoint substrings of a line intact, not just one of its segments. Within a hot key, each
line is therefore indexed by its rarest subsegments, which fall where it differs from the template,
and probes with all of its subsegments. No pair within the edit threshold is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from specworth.distributed.joins import broadcast_if_small, null_safe_join
from specworth.distributed.workspace import Materializer

# Long subsegments are more selective, but only short ones fit several times into a short variable
# part of a template.
_PIECES_PER_SEGMENT = (2, 4, 8)


def refine_hot_keys(
    entries: DataFrame, max_edits: int, materialize: Materializer
) -> DataFrame:
    """Replace index entries with more selective ones, never increasing the number of candidates.

    Each entry is a ``node`` that probes a ``key`` and, if ``is_segment``, is also indexed by it. It
    carries its ``line``, the line's ``length`` and the allowed number of ``edits``. The result has
    ``node``, ``key`` and ``is_segment``, plus per-key ``segments`` and ``probes`` counts.
    """
    spans = materialize(entries.groupBy("key").agg(expr("bigint(max(length)) AS span")))
    lines = null_safe_join(
        entries, broadcast_if_small(spans), ["key"]
    ).withColumnRenamed("key", "crowd")
    # Each line explodes into hundreds of subsegments, so AQE must not coalesce these partitions.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    subsegments = _split_into_subsegments(
        lines.repartition(num_partitions, "node"), max_edits
    )
    indexed = materialize(_select_rarest_subsegments(subsegments).filter("probes > 1"))
    key_counts = broadcast_if_small(
        materialize(indexed.groupBy("key", "probes").count())
    )
    refined_entries = indexed.selectExpr(
        "node", "key", "true AS is_segment"
    ).unionByName(subsegments.selectExpr("node", "key", "false AS is_segment"))
    return (
        null_safe_join(refined_entries, key_counts, ["key"])
        .groupBy("node", "key", col("count").alias("segments"), "probes")
        .agg(F.max("is_segment").alias("is_segment"))
    )


def _split_into_subsegments(lines: DataFrame, max_edits: int) -> DataFrame:
    """Split all lines of a hot key (``crowd``) at the same offsets, at several granularities.

    The offsets divide ``span``, the length of the key's longest line, into ``parts`` subsegments.
    A line probes with every subsegment at every shift. It can be indexed by the unshifted
    subsegments that it fully contains, and requires ``needed`` of them. ``parts = 0`` yields a
    single subsegment equivalent to the original hot key.
    """
    part_counts = ", ".join(
        str(count * (max_edits + 1)) for count in (0, *_PIECES_PER_SEGMENT)
    )
    shifts = f"IF(parts = 0, array(0), sequence(-{max_edits}, {max_edits}))"
    return (
        lines.selectExpr("*", f"explode(array({part_counts})) AS parts")
        .selectExpr("*", "explode(sequence(0, greatest(parts - 1, 0))) AS n")
        .selectExpr(
            "*",
            "IF(parts = 0, 0, n * span div parts) AS start",
            "IF(parts = 0, 0, (n + 1) * span div parts) AS end",
        )
        .selectExpr("*", f"explode({shifts}) AS shift")
        .filter("start + shift >= 0 AND end + shift <= length")
        .selectExpr(
            "node",
            "crowd",
            "parts",
            "IF(parts = 0, 1, edits + 1) AS needed",
            "xxhash64(crowd, parts, n, substr(line, start + shift + 1, end - start)) AS key",
            "is_segment AND shift = 0 AS is_segment",
        )
    )


def _select_rarest_subsegments(subsegments: DataFrame) -> DataFrame:
    """For each line and hot key, select the same-granularity subsegments with fewest ``probes``."""
    probe_counts = subsegments.groupBy("key").agg(F.count("*").alias("probes"))
    cost = "aggregate(rarest.probes, 0L, (total, probes) -> total + probes)"
    return (
        null_safe_join(subsegments.filter("is_segment"), probe_counts, ["key"])
        .repartition("node", "crowd")
        .groupBy("node", "crowd", "parts", "needed")
        .agg(expr("sort_array(collect_list(struct(probes, key))) AS ranked"))
        .filter("size(ranked) >= needed")
        .withColumn("rarest", expr("slice(ranked, 1, needed)"))
        .groupBy("node", "crowd")
        .agg(expr(f"min(struct({cost} AS cost, rarest)) AS best"))
        .select("node", inline("best.rarest"))
    )
