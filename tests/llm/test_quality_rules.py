"""Tests for text counts against a Python reference, and robust distances with injected outliers."""

import random
from collections import Counter

import numpy as np
import pytest

from specworth.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from specworth.llm.robust_distance import RobustDistance, chi_square_quantile
from tests.llm import corpus


def expected_counts(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(8))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 1) == pytest.approx(5.0239, abs=1e-4)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)


def test_robust_distance_resists_outlier_masking(spark):
    rng = np.random.default_rng(8)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0.2], [0, 0.2, 2]])
    inliers = rng.multivariate_normal([0, 0, 0], covariance, 1600)
    points = np.vstack([inliers, rng.normal([2, -2, 0], 0.5, (400, 3))])

    def mahalanobis(sample):
        centred = points - sample.mean(axis=0)
        return np.sqrt(
            (centred @ np.linalg.inv(np.cov(sample.T)) * centred).sum(axis=1)
        )

    rows = [("a", n, *point) for n, point in enumerate(points.tolist())]
    rows += [(None, n, *point) for n, point in enumerate((3 * points + 50).tolist())]
    rows += [("a", 2000, 9.0, 9.0, 9.0)] * 3000 + [("a", 2001, None, 0.0, 0.0)]
    points_df = spark.createDataFrame(
        rows, "kind string, n int, u double, v double, w double"
    )

    distances_df = RobustDistance(dict.fromkeys("uvw", 0.01)).measure(
        points_df, ["kind"]
    )

    actual = {(row.kind, row.n): row.distance for row in distances_df.collect()}
    assert np.median(mahalanobis(points)[1600:]) < 3
    for kind in ("a", None):
        assert [actual[kind, n] for n in range(2000)] == pytest.approx(
            mahalanobis(inliers), 0.1, 0.05
        )
    assert actual["a", 2000] > 8 and actual["a", 2001] is None


def test_quality_rules_use_text_counts_and_per_group_outliers(spark):
    rng = random.Random(9)

    def random_text(separator=" ", num_words=150):
        return separator.join(corpus.random_words(rng, num_words))

    ngram = random_text(num_words=8)
    cases = [
        (random_text(" | "), "web", False),
        (random_text(" | "), "tables", True),
        (random_text().upper(), "web", False),
        (random_text(), "rare", True),
        (random_text().upper(), "rare", False),
        (random_text(num_words=19), "web", False),
        (f"{ngram}\n\n{random_text()}\n\n{ngram}\n{ngram}x", "web", True),
    ]
    rows = [(n, text, "en", source) for n, (text, source, _) in enumerate(cases)]
    rows += [
        (n, random_text(num_words=n % 200 + 60).capitalize(), "en", "web")
        for n in range(100, 700)
    ]
    rows += [
        (n, random_text(" | ", n % 200 + 30), "en", "tables") for n in range(700, 1000)
    ]
    edge_case_start = len(rows)
    rows += corpus.make_edge_case_documents()

    results = corpus.collect_in_input_order(
        apply_quality_rules(corpus.make_documents_df(spark, rows)), rows
    )

    assert [actual.kept for actual in results[: len(cases)]] == [
        expected for *_, expected in cases
    ]
    assert all(actual.kept for actual in results[len(cases) : edge_case_start])
    for row, actual in zip(rows, results):
        assert tuple(actual[name] for name in COUNT_COLUMNS) == expected_counts(row[1])
        assert actual.base_failed == (
            actual.n_words < 20 or 100 * actual.n_repeat_words > 30 * actual.n_words
        )
        assert actual.kept is False or not actual.base_failed
