"""Detect benchmark contamination in documents using only built-in Spark functions.

Each item is indexed by enough of its rarest shingles that a passage containing none of them cannot
reach the threshold (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Every document shingle
is looked up in that index, and all item-sized passages around a match are scored exactly against
the item. An item is therefore found wherever it reaches the threshold, however it was edited.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode_outer,
    expr,
    inline,
    size,
    struct,
)

from specworth.distributed.joins import (
    broadcast_if_small,
    null_safe_join,
    materialize_lookup,
)
from specworth.distributed.workspace import (
    scratch_table,
    short_lived_shuffles,
    temporary_tables,
)
from specworth.llm.documents import (
    DOC_KEY_COLUMNS,
    join_findings,
    select_keyed_texts,
    restore_columns,
)
from specworth.llm.expressions import word_shingles, with_columns_evaluated_once

_WORDS_SQL = r"regexp_extract_all(lower(nvl(text, '')), r'[\p{L}\p{N}\p{M}]+', 0)"

# Similarity scores are rounded, so the index also covers passages this far below the threshold.
_ROUNDING_TOLERANCE = 1e-9


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and their max ``similarity`` (or 0).

    ``benchmark`` has ``item_id`` and ``text`` columns. Case and punctuation are ignored. Similarity
    is the fraction of an item's shingles contained in one item-sized passage, IDF-weighted so that
    wording common to many items counts for less. An item matches when this reaches ``threshold``.
    A passage may extend by an eighth of the item's length at each end to allow for inserted words.

    Items that are null or shorter than a shingle never match. Items with duplicate ids are matched
    separately. An item with a null id still flags a document but is omitted from ``item_ids``.
    """
    joined = join_findings(
        docs, _find_contamination(docs, benchmark, threshold, shingle_words)
    )
    result_columns = {
        "contaminated": expr("similarity IS NOT NULL"),
        "item_ids": expr("nvl(item_ids, array())"),
        "similarity": expr("nvl(similarity, 0D)"),
    }
    return restore_columns(
        joined.withColumns(result_columns), docs, list(result_columns)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    findings = _find_contamination(docs, benchmark, threshold, shingle_words).drop(
        "item_ids"
    )
    joined = join_findings(docs, broadcast_if_small(findings))
    return restore_columns(joined.filter("similarity IS NULL"), docs, [])


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not (0 < threshold <= 1 and shingle_words >= 2):
        raise ValueError("expected 0 < threshold <= 1 and shingle_words >= 2")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    with short_lived_shuffles(spark), temporary_tables(spark) as materialize:
        items = materialize(
            _compute_weighted_shingles(
                materialize(_deduplicate_benchmark(benchmark, shingle_words)),
                shingle_words,
            )
        )
        candidates = materialize(
            _find_candidate_blocks(
                texts, _build_prefix_index(items, threshold), shingle_words
            )
        )
        scored = _score_regions(
            _extract_regions(texts, candidates), items, shingle_words
        )
        matches = scored.filter(col("share") >= threshold)
        item_matches = matches.select(
            *DOC_KEY_COLUMNS, "share", explode_outer("ids").alias("item_id")
        )
        return scratch_table(
            item_matches.groupBy(*DOC_KEY_COLUMNS).agg(
                expr("sort_array(collect_set(item_id)) AS item_ids"),
                expr("max(share) AS similarity"),
            )
        )


def _deduplicate_benchmark(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return one ``item`` per distinct word sequence, with its ``ids`` and passage ``span``."""
    span = "int(size(words) + 2 * (size(words) div 8))"
    return (
        with_columns_evaluated_once(
            benchmark.select("item_id", "text"), words=_WORDS_SQL
        )
        .filter(size("words") >= shingle_words)
        .groupBy("words")
        .agg(collect_set("item_id").alias("ids"))
        .selectExpr("*", "xxhash64(words) AS item", f"{span} AS span")
    )


def _compute_weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's distinct ``shingles``, weighted by IDF across items, rarest first."""
    distinct_shingles = f"array_distinct({word_shingles('words', shingle_words)})"
    shingles = items.selectExpr(
        "item", "ids", "span", f"explode({distinct_shingles}) AS shingle"
    )
    weights = shingles.groupBy("shingle").agg(
        expr(f"ln(1 + {items.count()} / count(*)) weight")
    )
    weighted = null_safe_join(shingles, weights, ["shingle"]).groupBy(
        "item", "ids", "span"
    )
    return weighted.agg(
        expr("sort_array(collect_list(struct(weight, shingle)), false) shingles")
    )


def _build_prefix_index(items: DataFrame, threshold: float) -> DataFrame:
    """Index by ``key`` each shingle that, with all more common ones, reaches the threshold."""
    by_item = "PARTITION BY item"
    suffix_weight_ratio = f"sum(one.weight) OVER ({by_item} ORDER BY n DESC) / sum(one.weight) OVER ({by_item})"
    return (
        items.selectExpr("item", "span", "posexplode(shingles) AS (n, one)")
        .withColumn("rest", expr(suffix_weight_ratio))
        .filter(col("rest") >= threshold - _ROUNDING_TOLERANCE)
        .selectExpr("item", "span", "xxhash64(one.shingle) AS key")
    )


def _find_candidate_blocks(
    texts: DataFrame, index: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each ``block`` of ``span`` words in which an indexed shingle of an ``item`` starts."""
    shingle_hashes = word_shingles("words", shingle_words, "xxhash64")
    probes = with_columns_evaluated_once(texts, words=_WORDS_SQL).selectExpr(
        *DOC_KEY_COLUMNS, f"posexplode({shingle_hashes}) AS (at, key)"
    )
    matches = probes.hint("merge").join(materialize_lookup(index), "key")
    return matches.selectExpr(
        *DOC_KEY_COLUMNS, "item", "span", "at div span AS block"
    ).distinct()


def _extract_regions(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the ``region`` of words covering every passage that overlaps a candidate block."""
    region_bounds = struct(
        "item",
        expr("int(greatest(block - 1, 0) * span) AS first"),
        expr("int((block + 2) * span) AS end"),
    )
    bounds_by_doc = candidates.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list(region_bounds).alias("places")
    )
    candidate_texts = null_safe_join(
        texts,
        broadcast_if_small(candidates.select(*DOC_KEY_COLUMNS)),
        DOC_KEY_COLUMNS,
        "left_semi",
    )
    return (
        with_columns_evaluated_once(
            null_safe_join(candidate_texts, bounds_by_doc, DOC_KEY_COLUMNS),
            words=_WORDS_SQL,
        )
        .select(*DOC_KEY_COLUMNS, "words", inline("places"))
        .selectExpr(
            *DOC_KEY_COLUMNS, "item", "slice(words, first + 1, end - first) AS region"
        )
    )


def _score_regions(
    regions: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Add ``share``, the largest fraction of the item's weight in any one passage of the region.

    Only passages that start at one of the item's shingles are scored, since sliding a passage
    forward to its first matching shingle never loses a match.
    """
    total_weight = "aggregate(shingles.weight, 0D, (total, weight) -> total + weight)"
    matched_ranks = f"array_distinct(array_remove(slice(ranks, at + 1, span - {shingle_words - 1}), 0))"
    passage_weight = (
        f"aggregate({matched_ranks}, 0D, (total, n) -> total + shingles[n - 1].weight)"
    )
    max_weight = (
        f"array_max(transform(ranks, (rank, at) -> IF(rank > 0, {passage_weight}, 0D)))"
    )
    return with_columns_evaluated_once(
        null_safe_join(regions, items, ["item"]),
        wanted="shingles.shingle",
        present=word_shingles("region", shingle_words),
        ranks="transform(present, one -> int(array_position(wanted, one)))",
        share=f"round({max_weight} / {total_weight}, 12)",
    )
