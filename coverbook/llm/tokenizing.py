"""Exact BPE encoding that deduplicates pre-tokens before calling the tokenizer library.

A BPE tokenizer splits text into pre-tokens and encodes each independently. This module splits at
the boundaries detectable from the bytes alone and caches the encoded pieces in the Python worker.
A piece containing further boundaries is still encoded correctly, as the library splits it again.
"""

import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from coverbook.llm.arrays import to_binary_array, iter_bounded_slices, to_utf8_buffers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

BATCH_BYTES = 4 * 2**20
CACHE_BYTES = 8 * 2**20
_BYTES_PER_CALL = 2**12

# The last two UTF-8 bytes of every non-ASCII character that is or was classified as whitespace.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace() or character == "\u180e"
]

_PROBE_TEXT = "It's  a test,\n\n of 1234 cuts:\tdon't.\nÉté\u00a0 a_b x2 (end) "


def _pack_byte_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint16) << 8 | second


def _boundaries(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table marking the byte pairs that span a pre-token boundary.

    Boundaries fall where whitespace begins or ASCII letters end, but never inside a special token.
    """
    byte_values = np.arange(256)
    is_letter = np.isin(byte_values, list(string.ascii_letters.encode()))
    is_space = np.isin(byte_values, list(string.whitespace.encode()))
    is_boundary = np.outer(byte_values > 0x20, is_space) | np.outer(
        is_letter, ~is_letter & (byte_values < 0x80)
    )
    for token in tokenizer.get_added_tokens_decoder().values():
        content = np.frombuffer(token.content.encode(), np.uint8)
        is_boundary[content[:-1], content[1:]] = False
    return is_boundary.ravel()


class CachingEncoder:
    """Tokenizer wrapper with an LRU cache of token IDs for up to ``CACHE_BYTES`` of pre-tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._boundaries = _boundaries(self._tokenizer)
        self._cached = pa.array([], pa.large_binary())
        self._cached_ids = pa.array([], pa.large_list(pa.uint32()))
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            raise ValueError(
                "The tokenizer does not encode words independently of each other."
            )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and the offsets delimiting each text."""
        data, text_offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._boundaries[_pack_byte_pairs(data[:-1], data[1:])]
        suffix_starts = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80))
        suffixes = _pack_byte_pairs(data[suffix_starts], data[suffix_starts + 1])
        is_boundary[suffix_starts[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)] + 2] = (
            False
        )
        is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, split_offsets), np.searchsorted(
            split_offsets, text_offsets
        )

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        dict_encoded = pre_tokens.dictionary_encode()
        return (
            self._ids_of(dict_encoded.dictionary)
            .value_lengths()
            .to_numpy()[dict_encoded.indices.to_numpy()]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the offsets delimiting each text."""
        pre_tokens, text_offsets = self.pre_tokens(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        """Return token IDs for distinct pre-tokens and cache them as most recently used."""
        input_indices = pc.index_in(self._cached, value_set=distinct)
        hits = input_indices.drop_null().to_numpy()
        is_unused = input_indices.is_null()
        misses = np.delete(np.arange(len(distinct)), hits)
        id_chunks = [
            self._cached_ids.filter(input_indices.is_valid()),
            *self._fresh(distinct.take(misses)),
        ]
        take_indices = np.empty(len(distinct), np.int64)
        take_indices[np.concatenate([hits, misses])] = np.arange(len(distinct))
        ids = pa.concat_arrays(id_chunks).take(take_indices)

        cache_keys = pa.concat_arrays([distinct, self._cached.filter(is_unused)])
        num_retained = (
            np.searchsorted(to_utf8_buffers(cache_keys)[1], CACHE_BYTES, "right") - 1
        )
        self._cached = cache_keys[:num_retained]
        self._cached_ids = pa.concat_arrays([ids, self._cached_ids.filter(is_unused)])[
            :num_retained
        ]
        return ids

    def _fresh(self, pre_tokens: pa.Array) -> list[pa.Array]:
        raw = pre_tokens.to_numpy(zero_copy_only=False)
        encoded = []
        for batch_slice in iter_bounded_slices(
            to_utf8_buffers(pre_tokens)[1], _BYTES_PER_CALL
        ):
            words = [word.decode(errors="replace") for word in raw[batch_slice]]
            tokens = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(tokens.word_ids, np.arange(len(words) + 1))
            encoded.append(
                pa.LargeListArray.from_arrays(
                    offsets, pa.array(tokens.ids, pa.uint32())
                )
            )
        return encoded


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> CachingEncoder:
    """Return the per-process encoder for a tokenizer. Its cache is reused across tasks."""
    return CachingEncoder(definition)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition so executors do not need access to the path."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
