"""Tests for token IDs against the reference tokenizer, and lossless rANS and file round trips."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from specworth.llm.rans import RansCoder
from specworth.llm.token_files import read_tokens, write_tokens
from specworth.llm.tokenization import TextEncoder
from tests.llm import corpus
from tests.settings import LARGE_DATA_CONF, changed_settings


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 70_000), min_size=1), st.integers(0, 3000))
def test_rans_round_trips_arbitrary_ids(vocabulary, count):
    ids = np.random.default_rng(count).choice(vocabulary, count)
    coder = RansCoder.from_counts(np.bincount(vocabulary) * 10**13)
    assert coder.decode(*coder.encode(ids), count).tolist() == ids.tolist()


def test_rans_encoded_size_is_close_to_entropy():
    ids = np.random.default_rng(0).zipf(1.2, 300_000) % 50_000
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        sum(map(len, RansCoder.from_counts(counts).encode(ids))) < 1.02 * entropy_bytes
    )


@pytest.mark.parametrize(
    "name, memo_bytes",
    [
        *(("byte_bpe_50k.json", size) for size in (0, 1000, 2**20)),
        ("word_bpe_49k.json", 2**20),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(name, memo_bytes):
    rng = random.Random(11)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [*"   \n\n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u3000\x00aZ7.'<é«中"]
    fragments += ["'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)]
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text(), memo_bytes)
    for batch in ([""], texts[:2000], texts[1000:], texts[::-1], [""], [" "]):
        ids, offsets = encoder.encode(pa.array(["skipped", *batch])[1:])
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rng = random.Random(12)
    texts = (" ".join(corpus.random_words(rng, rng.randrange(200))) for _ in range(120))
    rows = corpus.make_edge_case_documents() + corpus.make_documents(texts)[::-1]
    path = str(tmp_path_factory.mktemp("tokens") / "corpus")
    with changed_settings(spark, LARGE_DATA_CONF):
        write_tokens(
            corpus.make_documents_df(spark, rows),
            path,
            get_tokenizer_path(),
            block_tokens=2000,
        )
    return rows, path


def test_token_files_contain_all_rows_ordered_by_id(spark, written):
    rows, path = written
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    start = 0
    expected = []
    for doc_id, text, *_ in sorted(rows, key=corpus.document_key):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        start += len(ids)
    assert len(list(Path(path, "blocks").glob("shard=*"))) > 1
    assert (
        sorted(read_tokens(spark, path).collect(), key=lambda row: row.start)
        == expected
    )


def test_detects_corrupt_or_missing_block(spark, written, tmp_path):
    blocks_df, frequencies_df = (
        spark.read.parquet(f"{written[1]}/{n}") for n in ("blocks", "frequencies")
    )

    def write_and_read_copy(name, modified_blocks_df):
        modified_blocks_df.write.parquet(f"{tmp_path}/{name}/blocks")
        frequencies_df.write.parquet(f"{tmp_path}/{name}/frequencies")
        return read_tokens(spark, f"{tmp_path}/{name}").collect()

    # Both copies are deliberately corrupted.
    with pytest.raises(PythonException, match="is damaged"):
        write_and_read_copy(
            "altered",
            blocks_df.withColumn("stream", expr("overlay(stream, X'0102', 9)")),
        )
    with pytest.raises(ValueError, match="is damaged"):
        write_and_read_copy("short", blocks_df.filter("first_token > 0"))
