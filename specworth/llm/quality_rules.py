"""Quality filtering that rejects texts that are outliers for their language and source.

Each text is summarized by a few counts, which are transformed into an approximately normal feature
vector. A text is rejected if its vector is too far from a robust estimate for its group. Uses only
built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specworth.distributed.workspace import scratch_table
from specworth.llm.documents import (
    DOC_KEY_COLUMNS,
    join_findings,
    select_keyed_texts,
    restore_columns,
)
from specworth.llm.expressions import let, with_columns_evaluated_once, split_words
from specworth.llm.robust_distance import RobustDistance, chi_square_quantile

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature's SQL expression and its standard deviation floor, for groups with very low variance.
_FEATURES = {
    "word_length": ("ln(try_divide(word_chars, n_words))", 0.04),
    "symbols": ("sqrt(try_divide(n_symbols, word_chars))", 0.04),
    "capitals": ("sqrt(try_divide(n_capitals, word_chars))", 0.06),
    "non_letters": ("sqrt(try_divide(n_non_letters, word_chars))", 0.06),
    "repeated_lines": ("sqrt(try_divide(n_dup_lines, n_lines))", 0.16),
    "repeated_words": ("sqrt(try_divide(n_repeat_words, n_words))", 0.16),
}
FEATURE_STDDEV_FLOORS = {name: floor for name, (_, floor) in _FEATURES.items()}


def apply_quality_rules(
    docs: DataFrame,
    group_columns: Sequence[str] = ("lang", "source"),
    min_words: int = 20,
    max_repeated_percent: int = 30,
    confidence: float = 0.9999,
    estimator: RobustDistance = RobustDistance(FEATURE_STDDEV_FLOORS),
) -> DataFrame:
    """Add each text's counts, its ``base_failed`` and ``kept`` flags, and its robust ``distance``.

    Words are split on ASCII whitespace. The counts are ``n_words``; ``word_chars``, the code points
    in those words; ``n_symbols``, the occurrences of any of ``#*$%&|<>``; ``n_dup_lines``, the
    non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by a
    repeated 8-gram.

    ``base_failed`` flags texts with fewer than ``min_words`` words or more than
    ``max_repeated_percent`` repeated words. These are always rejected and are excluded from the
    estimates. Other texts are kept unless their distance exceeds the ``confidence`` quantile
    expected under a normal distribution. The distance is null for texts without words, and when the
    corpus is too small for an estimate, in which case only the base rules apply.
    """
    fails_base_rules = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeated_percent} * n_words"
    counts_df = scratch_table(
        _compute_text_counts(
            select_keyed_texts(docs, *group_columns), group_columns
        ).distinct()
    )
    feature_exprs = (f"{expr} AS {name}" for name, (expr, _) in _FEATURES.items())
    features_df = counts_df.selectExpr(
        *DOC_KEY_COLUMNS,
        *group_columns,
        *COUNT_COLUMNS,
        f"{fails_base_rules} AS base_failed",
        *feature_exprs,
    )
    distances_df = estimator.measure(
        features_df, group_columns, fitted_on="NOT base_failed"
    )
    max_distance = chi_square_quantile(confidence, len(estimator.floors)) ** 0.5
    passes_rules = F.expr(f"NOT base_failed AND nvl(distance, 0D) <= {max_distance}D")
    df = join_findings(
        docs, distances_df.withColumn("kept", passes_rules), *group_columns
    )
    return restore_columns(
        df, docs, [*COUNT_COLUMNS, "base_failed", "kept", "distance"]
    )


def _compute_text_counts(texts: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    ngram_hash = (
        "xxhash64(pair, get(pairs, at + 2), get(pairs, at + 4), get(pairs, at + 6))"
    )
    bigram_hashes = "transform(words, (word, at) -> xxhash64(word, get(words, at + 1)))"
    ngram_hashes = let(
        "pairs", bigram_hashes, f"transform(pairs, (pair, at) -> {ngram_hash})"
    )
    tokenized_df = with_columns_evaluated_once(
        texts,
        words=split_words("text"),
        windows=f"slice({ngram_hashes}, 1, greatest(size(words) - 7, 0))",
        lines=r"filter(split(text, '\n'), line -> line RLIKE r'\S')",
        # Strip lowercase ASCII letters and spaces: they are most of a text, and the regex counts ignore them.
        unusual="regexp_replace(text, '[a-z ]+', '')",
        repeats="size(array_distinct(windows)) < size(windows)",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(unusual, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF(repeats, {_count_repeated_words()}, 0)",
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(unusual, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(unusual, r'[^\p{L}\p{M}\s]')",
    }
    aliased_exprs = (f"bigint({expr}) AS {name}" for name, expr in count_exprs.items())
    return tokenized_df.selectExpr(*DOC_KEY_COLUMNS, *group_columns, *aliased_exprs)


def _count_repeated_words() -> str:
    """Return SQL for the number of words covered by repeated 8-grams.

    Sorting the 8-gram hashes in ``windows`` makes duplicates adjacent.
    """
    sorted_ngrams = "sort_array(transform(windows, (hash, at) -> struct(hash, at)))"
    is_duplicate = (
        "one.hash = get(ordered, n - 1).hash OR one.hash = get(ordered, n + 1).hash"
    )
    start_positions = let(
        "ordered",
        sorted_ngrams,
        f"sort_array(filter(ordered, (one, n) -> {is_duplicate}).at)",
    )
    covered_lengths = "transform(starts, (at, n) -> least(8, get(starts, n + 1) - at))"
    return let(
        "starts",
        start_positions,
        f"aggregate({covered_lengths}, 0, (total, more) -> total + more)",
    )
