"""Tests for water-filling against hand-computed targets, and source mixing against its plan."""

import random
from collections import Counter

import pytest

from specworth.llm.mixing import mix_sources, plan_mix, compute_source_targets
from specworth.llm.queries import assign_cyclic_weights
from tests.llm import corpus


@pytest.mark.parametrize(
    "budget, expected",
    [
        (None, [30, 300, 335, 335, 0, 0]),
        (80, [20, 20, 20, 20, 0, 0]),
        (10_000, [30, 300, 1200, 1200, 0, 0]),
    ],
)
def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(
    spark, budget, expected
):
    rows = list(
        zip("abcdef", [10, 100, 400, 400, 0, 90], [1.0, 1.0, 1.0, 1.0, 5.0, 0.0])
    )
    sources = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    results = sorted(compute_source_targets(sources, budget, max_epochs=3).collect())
    assert [row.target for row in results] == pytest.approx(expected)


def test_each_source_is_within_half_a_document_of_target(spark, as_if_large):
    rng = random.Random(10)
    sources = rng.choices(["web", "Z", "é", None, "books"], [60, 2, 10, 20, 8], k=600)
    rows = [
        (n, "w " * rng.randrange(300), "en", source) for n, source in enumerate(sources)
    ]
    rows += corpus.make_edge_case_documents()
    docs = corpus.make_documents_df(spark, rows)
    weights = assign_cyclic_weights(docs)
    assert dict(weights.collect()) == {
        "": 1,
        "Z": 2,
        "books": 3,
        "web": 1,
        "é": 2,
        None: 3,
    }

    plan_rows = corpus.collect_in_input_order(plan_mix(docs, weights), rows)

    assert [row.size for row in plan_rows] == [
        len(corpus.split_words(row[1])) for row in rows
    ]
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan_rows))
    assert targets[None] == pytest.approx(3 * targets["web"])
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert (
            source_rows[0].source_size
            == sum(row.size for row in source_rows)
            >= target / 3
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            abs(row.repetitions - target / row.source_size) < 1 for row in source_rows
        )

    repetitions = Counter(
        doc.row for doc in mix_sources(docs.repartition(7), weights).collect()
    )
    assert repetitions == Counter({doc.row: doc.repetitions for doc in plan_rows})
