"""Tests that every operator returns an empty result for empty input."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from specworth.llm import queries
from tests.side_by_side import run_selected

JOBS = {
    job.__name__: job
    for job in (
        corpus_pipeline.run,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.license_labels,
        queries.repeated_lines,
        queries.quality_scores,
        queries.near_copy_groups,
        queries.quality_verdicts,
        queries.source_mix,
        queries.token_index,
    )
}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "benchmark"):
        empty_table = pq.read_schema(f"{data_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, corpus_dir / f"{name}.parquet")
    return run_selected(
        request, lambda name: JOBS[name](spark, str(corpus_dir)).collect()
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_corpus_returns_no_rows(outcomes, name):
    assert outcomes[name].result() == []
