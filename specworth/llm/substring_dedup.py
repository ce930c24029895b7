"""Exact substring deduplication across documents, using prefix-partitioned suffix trees.

A corpus-wide suffix tree does not fit on one machine, but it can be partitioned by prefix into
independent subtrees (Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction
for Very Long Strings", 2011). Internal nodes are repeats; extending them left makes them maximal.

1. Each window selects an anchor (a minimizer) among its first words based only on content, so
   identical windows select the same one. Only suffixes at anchors are needed, about one in 18.
2. Suffixes are counted by prefix. A prefix that occurs in only one document cannot produce a
   duplicate, so the words of its suffixes are never shuffled.
3. The remaining suffixes are shuffled to their prefix's subtree, where the words are compared.
4. A prefix with too many suffixes for one subtree is salted into several parts, which resolves
   exact copies. Unresolved suffixes are repartitioned by a longer prefix: with the default window,
   prefixes are 15, 45 and finally all 50 words long.
"""

from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    expr,
    inline,
    struct,
)

from specworth.distributed.joins import null_safe_join
from specworth.distributed.workspace import (
    scratch_table,
    short_lived_shuffles,
    temporary_tables,
)
from specworth.llm.batches import texts_to_buffers
from specworth.llm.documents import (
    DOC_KEY_COLUMNS,
    join_findings,
    select_keyed_texts,
    restore_columns,
)
from specworth.llm.expressions import with_columns_evaluated_once, split_words
from specworth.llm.suffix_trees import (
    ANCHOR_SCHEMA,
    LEAF_SCHEMA,
    find_anchors,
    search_subtrees,
    find_word_bounds,
)

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "removed_spans": _SPANS_TYPE}
)
_REMOVAL_RESULT_SCHEMA = (
    "text string, n_words long, removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, subtree_suffixes: int = 512
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller ID.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats within the same document or ID are ignored. ``text`` is replaced by
    the remaining text with its whitespace preserved, and is never null. Adds ``n_words`` (before
    removal), ``n_removed`` and ``removed_spans`` (zero-based word offsets with exclusive ``end``).

    ``subtree_suffixes`` is the size threshold for splitting a subtree and never affects the result.
    """
    if window < 1 or subtree_suffixes < 1:
        raise ValueError("window and subtree_suffixes must be positive")
    removal_result = arrow_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA)(
        expr("nvl(text, '')"), "spans"
    )
    df = join_findings(
        docs, _find_repeated_spans(select_keyed_texts(docs), window, subtree_suffixes)
    )
    df = df.withColumn("cut", removal_result).drop("text").select("*", "cut.*")
    n_removed = expr(
        "aggregate(removed_spans, 0L, (words, span) -> words + span.end - span.start)"
    )
    output_cols = ["text", "n_words", "n_removed", "removed_spans"]
    return restore_columns(df.withColumn("n_removed", n_removed), docs, output_cols)


def _find_repeated_spans(
    texts: DataFrame, window: int, subtree_suffixes: int
) -> DataFrame:
    """Return each document's sorted, possibly overlapping ``spans`` duplicated from earlier ones."""
    spark = texts.sparkSession
    # Each longer prefix reduces the number of windows per suffix by a factor of ``fanout``.
    fanout = max(1, isqrt(3 * window // 4))
    with short_lived_shuffles(spark), temporary_tables(spark) as store:
        anchor_fn = partial(find_anchors, window=window, reach=fanout * fanout)
        anchors = store(texts.mapInArrow(anchor_fn, ANCHOR_SCHEMA))
        suffixes = _with_document_words(
            _filter_shared_prefixes(anchors, subtree_suffixes), texts
        )
        leaves = [store(_search_suffix_trees(suffixes, window))]
        if _filter_unresolved(leaves[-1]).count():
            reanchored = _reanchor_with_longer_prefixes(
                leaves[-1], window, reach=fanout
            )
            leaves.append(
                store(
                    _search_suffix_trees(
                        _filter_shared_prefixes(reanchored, subtree_suffixes), window
                    )
                )
            )
            full_windows = _reanchor_with_longer_prefixes(leaves[-1], window, reach=1)
            leaves.append(_find_duplicate_windows(full_windows, window))
        repeats = (
            df.select(*DOC_KEY_COLUMNS, "first_repeat", "last_repeat").dropna()
            for df in leaves
        )
        span = f"struct(first_repeat AS start, last_repeat + {window} AS end)"
        repeats_by_doc = reduce(DataFrame.union, repeats).groupBy(*DOC_KEY_COLUMNS)
        return scratch_table(
            repeats_by_doc.agg(expr(f"sort_array(collect_list({span})) AS spans"))
        )


def _filter_shared_prefixes(suffixes: DataFrame, subtree_suffixes: int) -> DataFrame:
    """Keep suffixes whose prefix occurs in multiple documents; add its salt count as ``parts``."""
    prefixes = suffixes.groupBy("prefix").agg(
        expr(f"ceil(count(*) / {subtree_suffixes}) AS parts"),
        expr("min(doc_key) < max(doc_key) AS shared"),
    )
    return null_safe_join(
        suffixes, prefixes.filter("shared").drop("shared"), ["prefix"]
    )


def _with_document_words(anchors: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each anchor to its document's ``words``; ``skipped`` is its first window's offset."""
    anchor = struct("start", "windows", "lead", "prefix", "parts")
    anchors_by_doc = (
        anchors.repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set(anchor).alias("anchors"))
    )
    documents = (
        texts.hint("merge")
        .join(anchors_by_doc, list(DOC_KEY_COLUMNS))
        .dropDuplicates(list(DOC_KEY_COLUMNS))
    )
    tokenized = with_columns_evaluated_once(documents, words=split_words("text"))
    return tokenized.select(*DOC_KEY_COLUMNS, "words", inline("anchors")).withColumn(
        "skipped", col("start")
    )


def _slice_window_words(window: int) -> str:
    return f"concat_ws(' ', slice(words, skipped + 1, windows + {window - 1})) AS words"


def _search_suffix_trees(suffixes: DataFrame, window: int) -> DataFrame:
    salted = suffixes.selectExpr(
        *DOC_KEY_COLUMNS,
        "start",
        "windows",
        "lead",
        _slice_window_words(window),
        "parts > 1 AS crowded",
        "xxhash64(prefix, pmod(xxhash64(doc_key, text_key, start), parts)) AS subtree",
    )
    subtrees = salted.repartition("subtree").sortWithinPartitions("subtree")
    return subtrees.mapInArrow(partial(search_subtrees, window=window), LEAF_SCHEMA)


def _filter_unresolved(leaves: DataFrame) -> DataFrame:
    return leaves.filter("words IS NOT NULL")


def _reanchor_with_longer_prefixes(
    leaves: DataFrame, window: int, reach: int
) -> DataFrame:
    """Reassign the windows of unresolved suffixes to anchors within their first ``reach`` words.

    New anchors are a multiple of ``reach`` words before the old anchor, so identical windows still
    get the same one.
    """
    steps_back = (
        f"sequence(int((lead - windows + 1) div {reach}), int(lead div {reach}))"
    )
    reanchored = (
        with_columns_evaluated_once(
            _filter_unresolved(leaves), words="split(words, ' ')"
        )
        .withColumn("steps_back", explode(expr(steps_back)))
        .withColumn("anchor", expr(f"lead - steps_back * {reach}"))
        .withColumn("skipped", expr(f"greatest(anchor - {reach - 1}, 0)"))
    )
    return reanchored.selectExpr(
        *DOC_KEY_COLUMNS,
        "words",
        "skipped",
        "start + skipped AS start",
        "least(anchor + 1, windows) - skipped AS windows",
        "anchor - skipped AS lead",
        f"xxhash64(slice(words, anchor + 1, {window - reach + 1})) AS prefix",
    )


def _find_duplicate_windows(suffixes: DataFrame, window: int) -> DataFrame:
    """Find windows seen in an earlier document; a full-window prefix needs only a group-by."""
    leaves = suffixes.selectExpr(*DOC_KEY_COLUMNS, "start", _slice_window_words(window))
    earliest_docs = leaves.groupBy("words").agg(F.min("doc_key").alias("earliest"))
    duplicates = null_safe_join(leaves, earliest_docs, ["words"]).filter(
        "doc_key > earliest"
    )
    return duplicates.selectExpr(
        *DOC_KEY_COLUMNS, "start AS first_repeat", "start AS last_repeat"
    )


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span and its trailing whitespace from the corresponding text."""
    data, offsets = texts_to_buffers(texts)
    results = []
    for start, end, doc_spans in zip(offsets, offsets[1:], spans.to_pylist()):
        text, merged_spans = data[start:end], _merge_spans(doc_spans or [])
        word_starts = np.append(find_word_bounds(text, offsets[:1])[0], len(text))
        bounds = [
            0,
            *(
                word_starts[span[key]]
                for span in merged_spans
                for key in ("start", "end")
            ),
            None,
        ]
        remaining_text = b"".join(
            text[left:right] for left, right in zip(bounds[::2], bounds[1::2])
        )
        results.append((remaining_text, len(word_starts) - 1, merged_spans))
    return pa.array(results, _REMOVAL_RESULT_TYPE)
