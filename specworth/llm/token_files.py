"""Write a corpus as entropy-coded token ids and read it back in parallel.

A token directory contains two Parquet tables, so it works on any Spark-supported file system and a
failed task leaves no partial output:

``blocks/shard=<n>``
    Consecutive whole documents, about a million ids per row. ``first_token`` is the block's global
    token offset, and ``doc_ids`` and ``lengths`` index its documents. ``checkpoint`` holds the rANS
    lane states and ``stream`` the encoded words, both little-endian, so each block can be decoded
    independently. ``checksum`` is a CRC-32 of these fields, and ``ids_crc32`` of the decoded ids.
``frequencies``
    The frequency table shared by all blocks: each ``token``, its ``occurrences`` in the corpus and
    its scaled ``frequency``. It is written last and serves as the completion marker.
"""

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from specworth.distributed.workspace import short_lived_shuffles, temporary_tables
from specworth.llm.batches import chunk_ranges, split_batches
from specworth.llm.documents import DOC_KEY_COLUMNS, doc_id_from_key, select_keyed_texts
from specworth.llm.rans import RansCoder
from specworth.llm.tokenization import TextEncoder

_INT64_LIST = pa.list_(pa.int64())
_INDEX_FIELDS = {
    "shard": pa.int32(),
    "first_token": pa.int64(),
    "n_tokens": pa.int64(),
    "doc_ids": _INT64_LIST,
    "lengths": _INT64_LIST,
}
_ENCODED_FIELDS = {"checkpoint": pa.binary(), "stream": pa.binary()}
_RAW_BLOCK_SCHEMA = pa.schema(
    _INDEX_FIELDS
    | {"ids": pa.binary(), "tokens": _INT64_LIST, "occurrences": _INT64_LIST}
)
_BLOCK_SCHEMA = pa.schema(
    _INDEX_FIELDS | _ENCODED_FIELDS | {"checksum": pa.int64(), "ids_crc32": pa.int64()}
)
_FREQUENCY_SCHEMA = "token long, occurrences long, frequency long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

_SLICE_BYTES = 10 * 2**20

# Each block is a large row, so row groups must be flushed after only a few rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    block_tokens: int = 2**20,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids to a new token directory.

    Rows are sorted by ``doc_id`` ascending, nulls last, and duplicates are kept. A null or empty
    text produces only ``end_id``. ``tokenizer_file`` is read on the driver.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = spark.sparkContext.broadcast(
        SimpleNamespace(definition=definition, encoder=None)
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so stop the tokenizer from starting a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state = broadcast_state.value
        state.encoder = state.encoder or TextEncoder(state.definition)
        return _build_raw_blocks(batches, state.encoder, end_id, block_tokens)

    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(*DOC_KEY_COLUMNS)
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
    )
    texts = sorted_docs.selectExpr(
        "spark_partition_id() shard", f"{doc_id_from_key('doc_key')} doc_id", "text"
    )
    with short_lived_shuffles(spark), temporary_tables(spark) as write_temp_table:
        raw_blocks = texts.mapInArrow(tokenize, from_arrow_schema(_RAW_BLOCK_SCHEMA))
        raw_blocks = write_temp_table(raw_blocks, **_SMALL_ROW_GROUP_OPTIONS)
        counts_by_token = raw_blocks.selectExpr(
            "inline(arrays_zip(tokens, occurrences))"
        ).groupBy("tokens")
        occurrences = _collect_token_array(counts_by_token.sum("occurrences"))
        coder = RansCoder.from_counts(occurrences)
        shard_sizes = dict(
            sorted(raw_blocks.groupBy("shard").sum("n_tokens").collect())
        )
        shard_offsets = dict(
            zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
        )
        blocks = raw_blocks.drop("tokens", "occurrences").mapInArrow(
            lambda batches: _encode_blocks(batches, coder, shard_offsets),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
        writer = blocks.sortWithinPartitions("shard", "first_token").write.partitionBy(
            "shard"
        )
        writer.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(f"{path}/blocks")
    tokens = np.flatnonzero(occurrences)
    columns = [tokens, occurrences[tokens], coder.frequencies[tokens].astype(np.int64)]
    frequencies = spark.createDataFrame(
        pa.table(columns, ["token", "occurrences", "frequency"])
    )
    frequencies.coalesce(1).write.parquet(f"{path}/frequencies")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a token directory, failing if any block is corrupt or missing.

    Returns one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens``,
    ``ids_crc32`` (over the ids as little-endian 32-bit integers) and, if ``with_ids``, ``ids``.
    """
    frequencies = spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{path}/frequencies")
    blocks = spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{path}/blocks"
    )
    signed_counts = frequencies.select("occurrences").union(
        blocks.selectExpr("-n_tokens")
    )
    if count_diff := signed_counts.agg(F.sum("occurrences")).first()[0]:
        raise ValueError(
            f"{path} is damaged: its blocks differ from its table by {count_diff} ids"
        )
    coder = RansCoder(_collect_token_array(frequencies.select("token", "frequency")))
    return blocks.mapInArrow(
        lambda batches: (
            _decode_documents(block, coder, with_ids) for block in _iter_rows(batches)
        ),
        _DOCUMENT_SCHEMA + (", ids array<int>" if with_ids else ""),
    )


def _collect_token_array(token_values: DataFrame) -> np.ndarray:
    """Collect (token, value) rows, bounded by the vocabulary size, into a token-indexed array."""
    tokens, values = (column.to_numpy() for column in token_values.toArrow().columns)
    array = np.zeros(tokens.max(initial=0) + 1, np.int64)
    array[tokens] = values
    return array


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _build_raw_blocks(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the uncompressed blocks of one shard, each with its per-token counts."""
    position = 0
    for batch in split_batches(batches, _SLICE_BYTES):
        all_ids, offsets = encoder.encode(batch["text"])
        for start, end in chunk_ranges(offsets, block_tokens):
            bounds = offsets[start : end + 1]
            ids = np.insert(
                all_ids[bounds[0] : bounds[-1]], bounds[1:] - bounds[0], end_id
            )
            counts = np.bincount(ids)
            block = {
                "shard": batch["shard"][0].as_py(),
                "first_token": position,
                "n_tokens": len(ids),
                "doc_ids": batch["doc_id"][start:end].to_pylist(),
                "lengths": np.diff(bounds) + 1,
                "ids": ids.astype("<u2" if len(counts) <= 2**16 else "<u4").tobytes(),
                "tokens": np.flatnonzero(counts),
                "occurrences": counts[counts > 0],
            }
            position += len(ids)
            yield pa.RecordBatch.from_pylist([block], _RAW_BLOCK_SCHEMA)


def _compute_checksum(block: dict) -> int:
    index = json.dumps(
        [block["first_token"], block["doc_ids"], block["lengths"]]
    ).encode()
    return zlib.crc32(block["stream"], zlib.crc32(index + block["checkpoint"]))


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], coder: RansCoder, shard_offsets: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        ids = np.frombuffer(block["ids"], f"<u{len(block['ids']) // block['n_tokens']}")
        block["first_token"] += shard_offsets[block["shard"]]
        block["checkpoint"], block["stream"] = coder.encode(ids)
        block["checksum"], block["ids_crc32"] = _compute_checksum(block), zlib.crc32(
            ids.astype("<u4")
        )
        yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)


def _decode_documents(block: dict, coder: RansCoder, with_ids: bool) -> pa.RecordBatch:
    corruption_error = ValueError(
        f"the block at token {block['first_token']} is damaged"
    )
    if _compute_checksum(block) != block["checksum"]:
        raise corruption_error
    ids = coder.decode(block["checkpoint"], block["stream"], block["n_tokens"])
    if zlib.crc32(ids) != block["ids_crc32"]:
        raise corruption_error
    bounds = np.cumsum([0, *block["lengths"]])
    columns = {
        "doc_id": pa.array(block["doc_ids"], pa.int64()),
        "start": block["first_token"] + bounds[:-1],
        "n_tokens": block["lengths"],
        "ids_crc32": [
            zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])
        ],
    }
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(
            bounds.astype(np.int32), ids.astype(np.int32)
        )
    return pa.record_batch(columns)
