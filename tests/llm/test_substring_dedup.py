"""Tests for substring deduplication against an in-memory index of all word n-grams."""

import random

import duckdb
import pytest

from specworth.llm import queries
from specworth.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_rows_equal
from tests.llm import corpus


def expected_removed_positions(rows, window):
    first_seen = {}
    doc_words = [corpus.split_words(row[1]) for row in rows]
    doc_ngrams = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in doc_words
    ]
    for row, ngrams in zip(rows, doc_ngrams):
        for ngram in ngrams:
            first_seen[ngram] = min(
                first_seen.get(ngram, float("inf")), corpus.id_order(row[0])
            )
    for row, ngrams in zip(rows, doc_ngrams):
        starts = (
            pos
            for pos, ngram in enumerate(ngrams)
            if first_seen[ngram] < corpus.id_order(row[0])
        )
        yield {pos for start in starts for pos in range(start, start + window)}


@pytest.mark.parametrize("window, subtree_suffixes", [(50, 2), (7, 512), (1, 3)])
def test_removes_exactly_the_ngrams_seen_in_earlier_documents(
    spark, window, subtree_suffixes
):
    rng = random.Random(window)
    passage = corpus.random_words(rng, 3 * window)
    fragments = [
        passage[: window - 1],
        passage[:window],
        passage[1 : window + 1],
        passage,
        passage,
    ]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            corpus.random_words(rng, rng.randrange(60))
            + rng.choice(fragments) * rng.randint(1, 2)
            + corpus.random_words(rng, rng.randrange(60))
        )
        for _ in range(80)
    ]
    texts += [" ".join(rng.choices("ab", [12, 1], k=150)) for _ in range(15)]
    rows = corpus.make_documents(texts) + corpus.make_edge_case_documents()

    result = remove_repeated_passages(
        corpus.make_documents_df(spark, rows), window, subtree_suffixes
    )

    actual_rows = corpus.collect_in_input_order(result, rows)
    for row, actual, removed in zip(
        rows, actual_rows, expected_removed_positions(rows, window)
    ):
        words = corpus.split_words(row[1])
        assert (actual.n_words, actual.n_removed) == (len(words), len(removed))
        assert [pos for span in actual.removed_spans for pos in range(*span)] == sorted(
            removed
        )
        assert corpus.split_words(actual.text) == [
            w for n, w in enumerate(words) if n not in removed
        ]
        assert removed or actual.text == (row[1] or "")
    assert sum(0 < actual.n_removed < actual.n_words for actual in actual_rows) > 20


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert any(row[2] for row in expected)
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)
