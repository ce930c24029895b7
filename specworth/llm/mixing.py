"""Weighted source mixing using capped water-filling.

A word budget is allocated to sources in proportion to their weights. A source that would exceed its
epoch limit is capped, and the excess is redistributed to the other sources by weight until no
source exceeds its cap.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, when, xxhash64

from specworth.distributed.joins import broadcast_if_small, null_safe_join
from specworth.distributed.ranking import with_preceding_sum
from specworth.distributed.workspace import materialize, temporary_tables
from specworth.llm.documents import (
    DOC_KEY_COLUMNS,
    join_findings,
    select_keyed_texts,
    restore_columns,
)
from specworth.llm.expressions import split_words


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    ``weights`` maps each ``source`` to a ``weight``; null is treated as a regular source. Multiple
    weights for a source are summed, and sources without a positive weight are excluded. ``budget``
    is the target word count and defaults to the corpus total. If it exceeds what the caps allow,
    every weighted source is sampled up to its cap.

    Every document in a source is included once per full epoch of the source's target. The remainder
    is filled by sampling documents in a seeded random order, so each source is within half a
    document of its target. Duplicate rows are sampled as a unit. Adds ``size`` (in words), the
    source's ``source_size`` and ``target``, ``taken`` (words sampled) and ``repetitions``.
    """
    df = join_findings(
        docs, _build_sampling_plan(docs, weights, budget, max_epochs, seed), "source"
    )
    return restore_columns(
        df, docs, ["size", "source_size", "target", "taken", "repetitions"]
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 42,
) -> DataFrame:
    """Return each row unchanged, repeated the number of times computed by ``plan_mix``."""
    df = join_findings(
        docs, _build_sampling_plan(docs, weights, budget, max_epochs, seed), "source"
    )
    return restore_columns(
        df.selectExpr("*", "explode(array_repeat(0, int(repetitions)))"), docs, []
    )


def compute_source_targets(
    sources: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and a non-negative ``weight``.

    Each iteration raises the words per unit of weight to absorb the newly capped sources' excess.
    """
    if max_epochs <= 0 or (budget or 0) < 0:
        raise ValueError("max_epochs must be positive and the budget not negative")
    sources = materialize(sources)
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * words_per_weight < cap)
        total_words, capped_words, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(when((weight > 0) & ~is_uncapped, cap).otherwise(0.0)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if uncapped_count in (0, prev_uncapped_count):
            break
        target_words = total_words if budget is None else budget
        words_per_weight = max(
            words_per_weight, (target_words - capped_words) / uncapped_weight
        )
        prev_uncapped_count = uncapped_count
    return sources.withColumn("target", least(cap, weight * words_per_weight))


def _build_sampling_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    doc_sizes = select_keyed_texts(docs, "source").selectExpr(
        *DOC_KEY_COLUMNS, "source", f"bigint(size({split_words('text')})) AS size"
    )
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    source_weights = valid_weights.groupBy("source").agg(
        expr("double(sum(weight)) AS weight")
    )
    with temporary_tables(docs.sparkSession) as store:
        sampling_units = store(
            doc_sizes.groupBy(*DOC_KEY_COLUMNS, "source", "size").agg(
                F.sum("size").alias("words")
            )
        )
        source_sizes = sampling_units.groupBy("source").agg(
            F.sum("words").alias("source_size")
        )
        sources = null_safe_join(
            source_sizes, source_weights, ["source"], "left"
        ).fillna(0.0, "weight")
        targets = broadcast_if_small(
            compute_source_targets(sources, budget, max_epochs)
        )
        random_order = [xxhash64(lit(seed), *DOC_KEY_COLUMNS), *DOC_KEY_COLUMNS]
        running_totals = with_preceding_sum(
            sampling_units, "words", random_order, ["source"]
        )
    full_epochs = "nvl(floor(try_divide(target, source_size)), 0)"
    in_partial_epoch = (
        f"previous_total + words / 2 < target - {full_epochs} * source_size"
    )
    return (
        null_safe_join(running_totals, targets, ["source"])
        .withColumn("repetitions", expr(f"{full_epochs} + int({in_partial_epoch})"))
        .withColumn("taken", expr("size * repetitions"))
        .drop("words", "previous_total", "weight")
    )
