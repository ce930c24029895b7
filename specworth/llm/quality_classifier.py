"""Compression-based text quality classifier using two Zstandard dictionaries.

One dictionary is trained on good texts and the other on bad texts. A text's compression gain is the
number of bytes the good dictionary saves over the bad one, per byte of text. Platt scaling, fitted
on held-out texts, converts the gain into the probability that the text is good.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, lit, xxhash64

from specworth.distributed.joins import null_safe_join
from specworth.distributed.workspace import temporary_tables
from specworth.llm.documents import alias_passthrough_columns, restore_columns

# Compress texts in short blocks. In a long block, back-references to the text itself would soon
# outweigh the dictionary, and the compression gain would shrink with length.
_BLOCK_BYTES = 768
_COMPRESSION_LEVEL = 3
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and the logistic coefficients that map a gain to a score."""

    bad_dictionary: bytes
    good_dictionary: bytes
    slope: float
    intercept: float

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is good. An empty text has a gain of 0."""
        gains = _compute_compression_gains(
            texts, self.bad_dictionary, self.good_dictionary
        )
        return _sigmoid(self.slope * gains + self.intercept)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 1500,
    sample_bytes: int = 8 * 2**20,
    dictionary_bytes: int = 110 * 2**10,
    seed: int = 42,
) -> QualityModel:
    """Train a model on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Each class contributes a seeded sample of distinct, untruncated texts, limited to
    ``sample_rows`` texts and ``sample_bytes`` in total. Null or other labels, null ids and empty
    texts are ignored, and an id with both labels is used in both classes. If either class is empty,
    every score is the smoothed fraction of good texts, which is 0.5 when both are empty.
    """
    bad_texts, good_texts = _sample_training_texts(
        docs, labels, sample_rows, sample_bytes, seed
    )
    if not (bad_texts and good_texts):
        return QualityModel(
            b"", b"", 0.0, float(np.log((len(good_texts) + 1) / (len(bad_texts) + 1)))
        )
    held_out_gains: tuple[list[float], list[float]] = ([], [])
    for fold in range(_CALIBRATION_FOLDS):
        training_texts = (
            _exclude_fold(texts, fold) for texts in (bad_texts, good_texts)
        )
        dictionaries = _train_dictionaries(*training_texts, dictionary_bytes)
        for gains, texts in zip(held_out_gains, (bad_texts, good_texts)):
            gains.extend(
                _compute_compression_gains(
                    texts[fold::_CALIBRATION_FOLDS], *dictionaries
                )
            )
    return QualityModel(
        *_train_dictionaries(bad_texts, good_texts, dictionary_bytes),
        *_fit_platt_scaling(*held_out_gains),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add each full text's ``score``, and ``predicted``: 1 if at least ``threshold``, else 0."""
    return restore_columns(
        _score_documents(docs, model, threshold), docs, ["score", "predicted"]
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return restore_columns(
        _score_documents(docs, model, threshold).filter("predicted = 1"), docs, []
    )


def _score_documents(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text.as_py() for text in texts))

    scored_docs = alias_passthrough_columns(docs, "text").withColumn(
        "score", score(expr("binary(nvl(text, ''))"))
    )
    return scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> tuple[list[bytes], list[bytes]]:
    """Return the bad and good training texts. Ids are sampled before any text is read."""

    def limit_per_class(df: DataFrame) -> DataFrame:
        bad_df, good_df = (
            df.filter(f"quality = {label}").orderBy("draw").limit(max_rows)
            for label in (0, 1)
        )
        return bad_df.union(good_df)

    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    matched_labels = null_safe_join(
        valid_labels, docs.select("doc_id"), ["doc_id"], "left_semi"
    ).distinct()
    with temporary_tables(docs.sparkSession) as store:
        hashed_labels = store(
            matched_labels.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        )
        sampled_ids = broadcast(limit_per_class(hashed_labels))
        labelled_docs = (
            docs.select("doc_id", "text")
            .filter("text <> ''")
            .join(sampled_ids, "doc_id")
        )
        sample_key = f"xxhash64({seed}, quality, text) AS draw"
        sample = store(
            labelled_docs.selectExpr(
                sample_key, "int(quality)", "binary(text)"
            ).distinct()
        )
        text_sizes = limit_per_class(
            sample.select("draw", "quality", F.length("text"))
        ).collect()
        remaining_bytes = [max_bytes, max_bytes]
        selected_keys = []
        for sample_key, quality, length in sorted(text_sizes):
            if length <= remaining_bytes[quality]:
                remaining_bytes[quality] -= length
                selected_keys.append(f"{sample_key}L")
        selected_rows = sorted(
            sample.filter(
                f"array_contains(array({', '.join(selected_keys)}), draw)"
            ).collect()
        )
    bad_texts, good_texts = (
        [bytes(row.text) for row in selected_rows if row.quality == label]
        for label in (0, 1)
    )
    return bad_texts, good_texts


def _exclude_fold(texts: Sequence[bytes], fold: int) -> list[bytes]:
    return [text for i, text in enumerate(texts) if i % _CALIBRATION_FOLDS != fold]


def _split_into_blocks(text: bytes) -> list[bytes]:
    num_blocks = len(text) // _BLOCK_BYTES + 1
    return [
        text[start:end]
        for start, end in pairwise(
            len(text) * i // num_blocks for i in range(num_blocks + 1)
        )
    ]


def _train_dictionaries(
    bad_texts: Sequence[bytes], good_texts: Sequence[bytes], max_bytes: int
) -> tuple[bytes, bytes]:
    """Train one dictionary per class, capping both at the total size of the smaller class."""
    max_bytes = min(
        max_bytes, *(sum(map(len, texts)) for texts in (bad_texts, good_texts))
    )

    def train(texts: Sequence[bytes]) -> bytes:
        blocks = [block for text in texts for block in _split_into_blocks(text)]
        try:
            return zstandard.train_dictionary(
                max_bytes, blocks, k=200, d=8, level=_COMPRESSION_LEVEL
            ).as_bytes()
        except zstandard.ZstdError:
            # Too little data to train on, so fall back to using the raw text as the dictionary.
            return b"".join(texts)[:max_bytes]

    return train(bad_texts), train(good_texts)


def _compute_compression_gains(
    texts: Iterable[bytes], bad_dictionary: bytes, good_dictionary: bytes
) -> np.ndarray:
    bad_compressor, good_compressor = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in (bad_dictionary, good_dictionary)
    )

    def count_bytes_saved(block: bytes) -> int:
        return len(bad_compressor.compress(block)) - len(
            good_compressor.compress(block)
        )

    return np.array(
        [
            sum(map(count_bytes_saved, _split_into_blocks(text))) / max(len(text), 1)
            for text in texts
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_platt_scaling(
    bad_gains: Sequence[float], good_gains: Sequence[float]
) -> tuple[float, float]:
    """Fit the slope and intercept of Platt scaling (1999) by Newton's method with step halving.

    Targets are smoothed away from 0 and 1, so the slope stays finite when the classes are separable.
    """
    class_counts = [len(bad_gains), len(good_gains)]
    targets = np.repeat(
        [1 / (len(bad_gains) + 2), (len(good_gains) + 1) / (len(good_gains) + 2)],
        class_counts,
    )
    features = np.column_stack([[*bad_gains, *good_gains], np.ones(sum(class_counts))])

    def log_loss(coefficients: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ coefficients)
            - targets * (features @ coefficients)
        )

    coefficients = np.zeros(2)
    for _ in range(50):
        scores = _sigmoid(features @ coefficients)
        hessian = (features.T * scores * (1 - scores)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - scores))
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(8)), key=log_loss
        )
        if np.abs(step).max() < 1e-6:
            break
    return float(coefficients[0]), float(coefficients[1])
