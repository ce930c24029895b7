"""Detect licence notices with an exact set-similarity join, using only built-in Spark functions.

Each text block is joined to the templates for which it meets a containment threshold. The filters
follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008): with the words
on both sides sorted by ascending corpus frequency, a matching pair must share a word in its prefix.
Ordinary prose therefore produces no candidates, and no match is missed.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    concat,
    explode,
    expr,
    from_json,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from specworth.distributed.joins import null_safe_join
from specworth.distributed.workspace import scratch_table
from specworth.llm.documents import (
    DOC_KEY_COLUMNS,
    join_findings,
    select_keyed_texts,
    restore_columns,
)
from specworth.llm.expressions import ascii_lower, with_columns_evaluated_once
from specworth.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES

# A block ends at an empty line, or where a line ends a sentence, so wrapped lines stay together.
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"

Template = tuple[str, frozenset[str]]


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Label each document with the licences whose names or notices it contains.

    Words are runs of ASCII letters (case-insensitive), digits and non-ASCII characters. Adds:

    - ``n_words``: the word count.
    - ``n_base``: the number of ``phrases`` matches. ``first_word`` and ``last_word`` are their min
      and max start positions (zero-based, or null), and ``base_labels`` are their labels.
    - ``notices``: each ``block`` (zero-based) that contains at least ``threshold`` of the distinct
      words of one of the ``templates``, with that template's ``label`` and ``containment``.
    - ``labels``: the distinct, sorted labels of the phrases and notices. If one template covers all
      of another's matched words in a block and matches better, only the better one adds a label.
    - ``score``: 1 if a phrase matches, otherwise the highest notice containment, otherwise 0.
    """
    template_sets = [
        (label, frozenset(_tokenize(text)))
        for label in templates
        for text in templates[label]
    ]
    has_empty_pattern = not all(words for _, words in template_sets) or not all(
        map(_tokenize, phrases)
    )
    if not (0 < threshold <= 1 and template_sets and phrases) or has_empty_pattern:
        raise ValueError(
            "expected 0 < threshold <= 1, and templates and phrases that have words"
        )
    vocabulary = sorted(frozenset().union(*(words for _, words in template_sets)))
    scanned = scratch_table(_scan_texts(select_keyed_texts(docs), vocabulary, phrases))
    blocks = scanned.select(
        *DOC_KEY_COLUMNS, posexplode("blocks").alias("block", "words")
    )
    notices = _aggregate_by_document(
        _match_templates(
            blocks,
            template_sets,
            _sort_vocabulary_by_frequency(blocks, vocabulary),
            threshold,
        )
    )
    findings = null_safe_join(
        scanned.drop("blocks").distinct(), notices, DOC_KEY_COLUMNS, "left"
    )
    result_columns = {
        "n_words": "n_words",
        "n_base": "bigint(size(places))",
        "first_word": "bigint(array_min(places.start))",
        "last_word": "bigint(array_max(places.start))",
        "base_labels": "sort_array(array_distinct(places.label))",
        "labels": "sort_array(array_union(places.label, nvl(labels, array())))",
        "score": "IF(size(places) > 0, 1D, nvl(array_max(notices.containment), 0D))",
        "notices": "nvl(notices, array())",
    }
    joined = join_findings(docs, findings)
    joined = joined.withColumns(
        {name: expr(sql) for name, sql in result_columns.items()}
    )
    return restore_columns(joined, docs, list(result_columns))


def _tokenize(text: str) -> list[str]:
    return [
        word.decode()
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    ]


def _to_sql_array(words: Sequence[str]) -> str:
    """Format words as comma-separated SQL literals. Words never contain quotes or backslashes."""
    return ", ".join(f"'{word}'" for word in words)


def _scan_texts(
    texts: DataFrame, vocabulary: Sequence[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract each text's word count, phrase matches and per-block template words in one pass."""
    words = r"regexp_extract_all(block, r'[a-z0-9\P{ASCII}]+', 0)"
    first_words = _to_sql_array(sorted({_tokenize(phrase)[0] for phrase in phrases}))
    tokenized = with_columns_evaluated_once(
        texts,
        blocks=f"transform(split({ascii_lower('text')}, r'{_BLOCK_END_PATTERN}'), block -> {words})",
        words="flatten(blocks)",
        starts=f"array_remove(transform(words, (word, at) -> IF(word IN ({first_words}), at, -1)), -1)",
    )
    template_words = (
        f"array_distinct(filter(block, word -> word IN ({_to_sql_array(vocabulary)})))"
    )
    return tokenized.select(
        *DOC_KEY_COLUMNS,
        expr("bigint(size(words)) AS n_words"),
        concat(
            *(
                _find_phrase_positions(phrase, label)
                for phrase, label in phrases.items()
            )
        ).alias("places"),
        expr(f"transform(blocks, block -> {template_words}) AS blocks"),
    )


def _find_phrase_positions(phrase: str, label: str) -> Column:
    conditions = (
        f"get(words, at + {offset}) = '{word}'"
        for offset, word in enumerate(_tokenize(phrase))
    )
    starts = expr(f"filter(starts, at -> {' AND '.join(conditions)})")
    return transform(
        starts, lambda pos: struct(pos.alias("start"), lit(label).alias("label"))
    )


def _sort_vocabulary_by_frequency(
    blocks: DataFrame, vocabulary: Sequence[str]
) -> list[str]:
    """Sort the template words by the number of corpus blocks containing them, descending."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: -counts.get(word, 0))


def _min_overlap(words: frozenset[str], threshold: float) -> int:
    return max(1, math.ceil(round(threshold * len(words), 9)))


def _build_prefix_index(
    spark: SparkSession,
    template_sets: Sequence[Template],
    sorted_vocabulary: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Index each template by its rarest tokens, one more than a matching block may be missing."""
    token_ids = {word: token_id for token_id, word in enumerate(sorted_vocabulary, 1)}
    rows = [
        {
            "label": label,
            "needed": _min_overlap(words, threshold),
            "template": sorted(map(token_ids.get, words), reverse=True),
        }
        for label, words in template_sets
    ]
    schema = "array<struct<label: string, needed: int, template: array<int>>>"
    templates = spark.range(1).select(inline(from_json(lit(json.dumps(rows)), schema)))
    return templates.selectExpr(
        "*",
        "posexplode(slice(template, 1, size(template) - needed + 1)) AS (place, token)",
    )


def _match_templates(
    blocks: DataFrame,
    template_sets: Sequence[Template],
    sorted_vocabulary: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return one row per matching block and template, with their shared tokens in ``common``.

    A token is a word's position in ``sorted_vocabulary``, so the rarest word has the highest id.
    """
    min_overlap = min(_min_overlap(words, threshold) for _, words in template_sets)
    token_ids = f"transform(words, word -> int(array_position(array({_to_sql_array(sorted_vocabulary)}), word)))"
    probes = with_columns_evaluated_once(
        blocks.filter(size("words") >= min_overlap),
        tokens=f"sort_array({token_ids}, false)",
    ).selectExpr(
        "*",
        f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap - 1})) AS (at, token)",
    )
    # Safe to broadcast: the index size depends on the caller's templates, not on the corpus.
    index = broadcast(
        _build_prefix_index(
            blocks.sparkSession, template_sets, sorted_vocabulary, threshold
        )
    )
    length_filter = "size(tokens) >= needed"
    positional_filter = "least(size(tokens) - at, size(template) - place) >= needed"
    candidates = (
        probes.join(index, "token").filter(length_filter).filter(positional_filter)
    )
    overlaps = with_columns_evaluated_once(
        candidates, common="array_intersect(template, tokens)"
    )
    return overlaps.filter(
        "size(common) >= needed AND token = array_max(common)"
    ).selectExpr(
        *DOC_KEY_COLUMNS,
        "block",
        "label",
        "common",
        "size(common) / size(template) AS containment",
    )


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    is_subsumed = """exists(found, other ->
        size(array_except(one.common, other.common)) = 0
        AND (size(other.common) > size(one.common) OR other.containment > one.containment))"""
    notice = "struct(block, one.label, one.containment)"
    block_matches = matches.groupBy(*DOC_KEY_COLUMNS, "block").agg(
        expr("collect_set(struct(label, common, containment)) AS found")
    )
    return block_matches.groupBy(*DOC_KEY_COLUMNS).agg(
        expr(
            f"flatten(collect_set(filter(found, one -> NOT {is_subsumed}).label)) labels"
        ),
        expr(
            f"sort_array(flatten(collect_list(transform(found, one -> {notice})))) notices"
        ),
    )
