"""Task-local text processing that represents an Arrow batch as flat arrays of characters and word hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Character classes. Order matters: ``kinds >= DIGIT`` selects word characters and ``kinds >= LOWER`` selects letters.
SPACE, SYMBOL, DIGIT, MARK, LOWER, UPPER = range(6)

_HASH_BASE = 0x9E3779B97F4A7C15
_ASCII_SIZE = 128


@dataclass(frozen=True)
class WordBatch:
    """Words in text order, stored as arrays of start offsets, case-insensitive hashes and parent text indices."""

    starts: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class CharacterBatch:
    """Concatenated texts, stored as lowercased code points, character classes and separator offsets.

    Each text has a newline separator before and after it.
    """

    codes: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> CharacterBatch:
        """Build a batch from an Arrow array of texts, treating nulls as empty strings."""
        strings = decode_texts(texts)
        codes = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        alphabet = [
            *range(_ASCII_SIZE),
            *pc.unique(pa.array(codes[codes >= _ASCII_SIZE])).to_pylist(),
        ]
        lowercase = np.zeros(max(alphabet) + 1, np.uint64)
        kinds = np.zeros(max(alphabet) + 1, np.uint8)
        lowercase[alphabet] = [ord(chr(code).lower()[0]) for code in alphabet]
        kinds[alphabet] = [_classify_character(chr(code)) for code in alphabet]
        return cls(
            lowercase.take(codes),
            kinds.take(codes),
            np.cumsum([0, *(len(string) + 1 for string in strings)]),
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    def words(
        self, is_word_char: np.ndarray, stem_length: int | None = None
    ) -> WordBatch:
        """Tokenize contiguous runs of ``is_word_char`` into words, optionally truncated to ``stem_length``."""
        transitions = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        before, last = transitions[::2], transitions[1::2]
        if stem_length is not None:
            last = np.minimum(last, before + stem_length)
        size = len(self.codes)
        # A word's polynomial hash is a difference of prefix sums, rescaled to be position-independent.
        powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), size))
        sums = np.cumsum(self.codes * powers)
        hashes = (
            (sums[last] - sums[before])
            * powers[size - 1 - before]
            * np.uint64(pow(_HASH_BASE, -size, 1 << 64))
        )
        return WordBatch(
            before + 1,
            mix64(hashes),
            counts_to_parent_indices(np.diff(np.searchsorted(before, self.bounds))),
        )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and invalid UTF-8 to the replacement character."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [(text or b"").decode(errors="replace") for text in encoded]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts)])


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of every ``width``-word n-gram that lies within a single text."""
    num_windows = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:num_windows].copy()
    for offset in range(1, width):
        ngram_hashes *= np.uint64(_HASH_BASE)
        ngram_hashes += hashes[offset : offset + num_windows]
    starts = np.flatnonzero(
        text_indices[:num_windows] == text_indices[width - 1 : width - 1 + num_windows]
    )
    return starts, mix64(ngram_hashes[starts])


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = 1 << 18, max_rows: int = 1024
) -> Iterator[slice]:
    """Yield slices of whole texts, so that peak memory scales with the longest text rather than the batch size."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop
    # Python workers are reused across tasks and would otherwise retain Arrow's peak memory allocation.
    pa.default_memory_pool().release_unused()


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    **slice_limits: int,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice at a time.

    ``func`` must return one result per text. ``slice_limits`` are passed to ``iter_batch_slices``.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts, **slice_limits)
            ]
        )

    return arrow_udf(apply, result_type)(text.cast("string"))


def _classify_character(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isspace():
        return SPACE
    if character.isnumeric():
        return DIGIT
    return MARK if unicodedata.category(character).startswith("M") else SYMBOL
