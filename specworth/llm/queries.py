"""Corpus operators configured with production settings, run on the tables in a data directory.

The directory contains ``documents``, ``labels`` and ``benchmark``, each as ``<name>.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from specworth.distributed.ranking import with_row_number
from specworth.distributed.workspace import new_scratch_path
from specworth.llm.decontamination import flag_contamination
from specworth.llm.licenses import scan_licenses
from specworth.llm.line_dedup import remove_repeated_lines
from specworth.llm.mixing import plan_mix
from specworth.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from specworth.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from specworth.llm.simhash_dedup import group_near_copies
from specworth.llm.substring_dedup import remove_repeated_passages
from specworth.llm.token_files import read_tokens, write_tokens
from specworth.sources.tables import table_path

# Selects the 25% of documents whose labels are held out to evaluate the quality model.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"

TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the given documents, excluding held-out labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(f"NOT ({HOLDOUT_PREDICATE})"))


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, 2, ... to the sources in code point order, nulls last."""
    ranked_sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    return ranked_sources.selectExpr("source", "(position - 1) % 3 + 1 AS weight")


def write_and_index_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as token files, then read them back and return a document index.

    ``path`` defaults to a new shared scratch directory and is returned in ``token_folder``.
    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    path = path or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_tokens(docs, path, tokenizer_path, end_id=0)
    return read_tokens(spark, path, with_ids=False).withColumn(
        "token_folder", lit(path)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in 50-word passages duplicated from earlier documents, and hash the rest."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    normalized_text = r"trim(regexp_replace(text, r'\s(?:\s+|(?<! ))', ' '))"
    digest_expr = f"sha2({normalized_text}, 256) AS kept_sha256"
    return deduped.selectExpr("doc_id", "n_words", "n_removed", digest_expr)


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc_id, place, true AS repeated FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), kept AS (
    SELECT doc_id, place, word FROM places LEFT JOIN repeats USING (doc_id, place)
    QUALIFY count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) = 0
), rests AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (doc_id)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, similarity and matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.selectExpr(
        "doc_id", "contaminated", "similarity", "array_join(item_ids, ',') AS items"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, by name or by notice text."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    label_exprs = (
        f"array_join({name}, ',') AS {name}" for name in ("base_labels", "labels")
    )
    match_columns = ("n_base", "first_word", "last_word")
    return scanned.selectExpr(
        "doc_id", "n_words", *match_columns, *label_exprs, "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed.

    ``line_classes`` lists the removed lines as ``<line>=<kept document>:<kept line>``.
    """
    deduped = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    entry_expr = (
        "concat(one.line_no, '=', concat_ws(':', one.kept_doc_id, one.kept_line_no))"
    )
    classes_expr = f"array_join(transform(removed_lines, one -> {entry_expr}), ',') AS line_classes"
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_removed", "n_links", classes_expr, "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, prediction and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality_model(docs, data_dir), threshold=0.7)
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate cluster."""
    grouped = group_near_copies(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    hex_fingerprint = "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint"
    return grouped.selectExpr("doc_id", hex_fingerprint, "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it is an inlier for its language and source."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix of at most three epochs."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs), max_epochs=3)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "repetitions"
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's position, length and checksum."""
    return write_and_index_tokens(read_table(spark, data_dir, "documents")).drop(
        "token_folder"
    )
