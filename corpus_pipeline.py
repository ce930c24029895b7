"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the session, the previous stage's output, and the data directory that contains the
``labels`` and ``benchmark`` tables. All but the last stage return document rows unmodified, with
their input schema. Nulls, duplicate rows and empty tables are handled as documented by the stage's
operator in ``specworth.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from specworth.distributed.workspace import temporary_tables
from specworth.llm.decontamination import drop_contaminated
from specworth.llm.mixing import mix_sources
from specworth.llm.quality_classifier import drop_low_quality
from specworth.llm.queries import (
    fit_quality_model,
    read_table,
    assign_cyclic_weights,
    write_and_index_tokens,
)
from specworth.llm.simhash_dedup import drop_near_copies


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier rejects."""
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir), threshold=0.7)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_copies(docs, shingle_words=3, radius=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights."""
    return mix_sources(docs, assign_cyclic_weights(docs), max_epochs=3)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token files and return an index of the documents decoded from them."""
    return write_and_index_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, output_stage = (stage for _, stage in STAGES)
    with temporary_tables(spark) as write_temp_table:
        for stage in filter_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return output_stage(spark, docs, sf_dir)
