"""Task-local tokenization of texts into token ids, stored as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import codecs
import re
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from areascore.llm.text import decode_texts

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_CHUNKS = 500_000
# Matches a Latin or Cyrillic word, which the pre-tokenizer regex does not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")
# Byte-level models map printable bytes to their Latin-1 characters and all other bytes to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_ALPHANUMERIC = _build_byte_mask(string.ascii_letters + string.digits)
_IS_WHITESPACE = _build_byte_mask(" \n")
_IS_DELIMITER = _build_byte_mask(" \n.,")


class CachingEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that caches token ids to avoid re-encoding repeated words.

    A byte-level tokenizer never merges across pre-tokenizer boundaries, so texts are split at a subset of those
    boundaries and each chunk's token ids are cached. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_at_word_boundaries(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without special tokens, and the token count per text."""
        if not self._by_words or len(self._chunks) > _MAX_CACHED_CHUNKS:
            self._forget()
        data, text_offsets = _get_data_and_offsets(
            texts.cast(pa.large_binary()).fill_null(b"")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_words:
            is_boundary[_find_word_boundaries(data, starts_text=is_boundary)] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays(
            [self._chunks, to_binary_array(data, chunk_offsets)]
        ).dictionary_encode()
        self._chunks = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(self._chunks[num_cached:])]
        )
        ids, id_offsets = _get_data_and_offsets(
            self._ids.take(dict_encoded.indices[num_cached:])
        )
        return (
            ids.view(ID_TYPE),
            np.diff(id_offsets[np.searchsorted(chunk_offsets, text_offsets)])
            // ID_TYPE.itemsize,
        )

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        ids = array("I")
        offsets = [0]
        tokenize_word = self._tokenizer.model.tokenize
        for chunk in decode_texts(chunks):
            if self._by_words and _PLAIN_WORD.fullmatch(chunk):
                byte_level_word, _ = codecs.charmap_decode(
                    chunk.encode(), "strict", _BYTE_TO_UNICODE
                )
                ids.extend([token.id for token in tokenize_word(byte_level_word)])
            else:
                ids.extend(self._tokenizer.encode(chunk, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, ID_TYPE), np.array(offsets))

    def _forget(self) -> None:
        self._chunks = self._ids = pa.array([], pa.large_binary())


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over ``values``, with one element per pair of consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_word_boundaries(data: np.ndarray, starts_text: np.ndarray) -> np.ndarray:
    """Return the offsets of delimiters after an ASCII alphanumeric, and of whitespace before one in the same text."""
    positions = np.flatnonzero(_IS_DELIMITER[data[1:-1]]) + 1
    leads_word = (
        _IS_WHITESPACE[data[positions]]
        & _IS_ALPHANUMERIC[data[positions + 1]]
        & ~starts_text[positions + 1]
    )
    return positions[_IS_ALPHANUMERIC[data[positions - 1]] | leads_word]


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel):
        return False
    boundary_conflicts = (
        token.lstrip
        or token.rstrip
        or token.content[0].isalnum()
        or _IS_DELIMITER[list(token.content.encode())].any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(boundary_conflicts)
    )
