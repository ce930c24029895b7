"""End-to-end test that runs each pipeline stage on the output of the previous stage."""

import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import corpus


def test_pipeline_applies_every_stage_and_handles_edge_cases(spark, tmp_path):
    rng = random.Random(13)

    def random_text(separator=" ", num_words=200):
        return separator.join(corpus.random_words(rng, num_words))

    benchmark_text = random_text(num_words=30)
    clean = [
        (n, random_text(), "en", ("web", "web", "web", "books", None)[n % 5])
        for n in range(100)
    ]
    # The low-quality documents are deliberately corrupted.
    low_quality = corpus.make_documents(
        (random_text("!!! $$ ") for _ in range(40)), first_id=100
    )
    duplicates = corpus.make_documents(
        [clean[0][1], clean[1][1].replace("k", "K")], first_id=200
    )
    contaminated = corpus.make_documents(
        [f"{random_text()} {benchmark_text} {random_text()}"], first_id=300
    )
    rows = (
        clean
        + low_quality
        + duplicates
        + contaminated
        + corpus.make_edge_case_documents()
    )
    labels = {
        "doc_id": range(40, 130),
        "quality": [int(n < 100) for n in range(40, 130)],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    docs = corpus.make_documents_df(spark, rows)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())

    *filtered, mixed, tokenized = results
    for result, expected in zip(
        filtered, (clean + duplicates + contaminated, clean + contaminated, clean)
    ):
        actual_ids = sorted(doc.doc_id for doc in result if doc.doc_id in range(1000))
        assert actual_ids == [row[0] for row in expected]
    for result in (*filtered, mixed):
        assert all(
            tuple(doc) == (*rows[doc.row], doc.row, *corpus.CONFLICTING_COLUMNS)
            for doc in result
        )
    repetitions = Counter(doc.row for doc in mixed)
    assert repetitions.keys() < {doc.row for doc in filtered[-1]}
    assert 1 < max(repetitions.values()) <= 3

    tokenized.sort(key=lambda doc: doc.start)
    ids = sorted((doc.doc_id for doc in mixed), key=corpus.id_order)
    assert [doc.doc_id for doc in tokenized] == ids
    assert [doc.start for doc in tokenized] == [
        0,
        *accumulate(doc.n_tokens for doc in tokenized[:-1]),
    ]
