"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from specworth.llm.batches import buffers_to_texts, texts_to_buffers

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_WORDS_PER_CHUNK = 128
_TEXTS_PER_CALL = 64


class TextEncoder:
    """Batch ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges across the last whitespace before a word. For such
    tokenizers, texts are split there and each distinct word is encoded once, which is several times
    faster and avoids running out of memory on very long texts. Other tokenizers encode whole texts.

    Words and their ids are cached across calls until the cache reaches ``memo_bytes``. Common
    words are cached early, so later calls mostly encode rare ones.
    """

    def __init__(self, definition: str, memo_bytes: int = 32 * 2**20) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(definition)
        self._by_word = _can_split_at_whitespace(config)
        if not self._by_word:
            return
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        vocabulary = config["model"]["vocab"] | added_tokens
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        ] = False
        self._memo_bytes = memo_bytes
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and the offsets: each text's start, then the final end."""
        if not self._by_word:
            return self._encode_whole(texts)
        data, offsets = texts_to_buffers(texts)
        is_boundary = self._word_starts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = buffers_to_texts(data, boundaries).dictionary_encode()
        encoded = self._recall_or_encode(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces and line feeds that precede a word in the same text."""
        mask = np.zeros(len(data) + 1, bool)
        mask[:-2] = ((data == ord(" ")) | (data == ord("\n")))[:-1] & self._opens_word[
            data[1:]
        ]
        mask[offsets - 1] = False
        return mask

    def _recall_or_encode(self, words: pa.Array) -> pa.LargeListArray:
        """Return the ids of the distinct ``words``, tokenizing only the cache misses."""
        # Probe the input with the cached words so the hash table is only as large as the input.
        match_indices = pc.index_in(self._known_words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if self._known_words.nbytes + self._known_ids.nbytes < self._memo_bytes:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in concatenated chunks, then split the ids by word using token byte lengths."""
        data, offsets = texts_to_buffers(words)
        is_chunk_start = ~self._word_starts(data, offsets)[offsets]
        is_chunk_start[::_WORDS_PER_CHUNK] = True
        ids, _ = self._encode_whole(buffers_to_texts(data, offsets[is_chunk_start]))
        token_byte_offsets = np.cumulative_sum(
            self._token_bytes[ids], include_initial=True
        )
        if token_byte_offsets[-1] != len(data):
            raise ValueError("the byte-level tokenizer has no token for some bytes")
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_byte_offsets, offsets), ids
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays, lengths = [np.empty(0, np.uint32)], [0]
        for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            id_arrays.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            lengths.extend(map(len, ids))
        return np.concatenate(id_arrays), np.cumsum(lengths)


def _can_split_at_whitespace(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_are_simple = all(
        not (token["lstrip"] or token["rstrip"])
        and [token["content"]] == token["content"].split()
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and added_tokens_are_simple
    )
