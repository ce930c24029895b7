"""Tests for the compression-based quality classifier on held-out labels."""

import random
from statistics import mean

from specworth.llm import queries
from specworth.llm.quality_classifier import score_quality, train_quality_model
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, larger_data_dir):
    labels = queries.read_table(spark, larger_data_dir, "labels")
    scores = queries.quality_scores(spark, larger_data_dir)
    rows = scores.filter("held_out").join(labels, "doc_id").collect()
    assert mean(row.predicted for row in rows if row.quality == 1) >= 0.95
    assert mean(row.predicted for row in rows if row.quality == 0) <= 0.15
    assert mean((row.score - row.quality) ** 2 for row in rows) <= 0.05


def test_scores_depend_only_on_full_text(spark):
    rng = random.Random(6)

    def random_text(is_clean, num_words=120):
        # The low-quality texts are deliberately corrupted.
        return (" " if is_clean else "!!! $$ ").join(
            corpus.random_words(rng, num_words)
        )

    text_with_noisy_suffix = f"{random_text(True, 1000)} {random_text(False, 20_000)}"
    rows = corpus.make_documents(
        [*(random_text(n % 2) for n in range(200)), text_with_noisy_suffix]
    )
    rows += corpus.make_edge_case_documents()
    labels = [(n, n % 2) for n in range(120)]
    labels += [
        (1, 1),
        (None, 1),
        (130, None),
        (131, 7),
        (9000, 1),
        (9001, 0),
        (77777, 0),
    ]
    docs = corpus.make_documents_df(spark, rows)
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)

    model = train_quality_model(docs, labels_df, sample_rows=50, sample_bytes=30_000)
    results = corpus.collect_in_input_order(score_quality(docs, model), rows)

    assert [row.predicted for row in results[120:201]] == [
        n % 2 for n in range(120, 201)
    ]
    assert all(0 <= row.score <= 1 for row in results)
    assert len({(row.text or "", row.score) for row in results}) == len(
        {r[1] or "" for r in rows}
    )
    assert model == train_quality_model(docs.repartition(5), labels_df, 50, 30_000)


def test_scores_with_one_example_per_class_or_single_class(spark):
    docs = corpus.make_documents_df(spark, corpus.make_documents(["a", "b"]))
    for labels, expected in [([(0, 0), (1, 1)], 0.5), ([(0, 1), (1, 1)], 0.75)]:
        model = train_quality_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
        assert model.scores([b"", b"any text"]).round(6).tolist() == [expected] * 2
