"""Task-local extraction of normalized text windows, with numbers, names and units replaced by typed placeholders."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from areascore.llm import slot_words
from areascore.llm.text import (
    DIGIT,
    UPPER,
    CharacterBatch,
    WordBatch,
    mix64,
    counts_to_offsets,
    iter_batch_slices,
    hash_ngrams,
)

WINDOW_SCHEMA = (
    "key long, verbatim boolean, place long, width long, words long, slots array<long>"
)
# Sentinels in ``slots``: NO_SLOT marks a literal word and FREE_SLOT a number or unit. Any other value is a name hash.
NO_SLOT, FREE_SLOT = 0, 1

_LITERAL, _NUMBER, _NAME, _UNIT = range(4)
_SLOT_TYPE_BY_WORD = (
    dict.fromkeys(slot_words.SENTENCE_STARTERS, _LITERAL)
    | dict.fromkeys(slot_words.NUMBER_WORDS, _NUMBER)
    | dict.fromkeys(slot_words.UNIT_WORDS, _UNIT)
)


def text_windows(
    batches: Iterator[pa.RecordBatch],
    widths: Sequence[int],
    is_wanted: Callable[[np.ndarray], np.ndarray],
    is_known: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Explode each row's ``text`` into the sliding windows whose keys pass ``is_wanted``.

    Output rows contain the other input columns plus the ``WINDOW_SCHEMA`` columns. Each window has two variants. The
    template variant hashes placeholders and describes each word in ``slots``. The verbatim variant hashes the original
    words, ignoring case.

    Names cannot be detected by capitalization in an all-lowercase line. If ``is_known`` is provided, a literal word in
    such a line is treated as a name unless ``is_known`` accepts its unigram key. This is safe because an unknown word
    could not match any literal.
    """
    lexicon_hashes = pa.array(
        _tokenize(CharacterBatch.of(pa.array(list(_SLOT_TYPE_BY_WORD)))).hashes
    )
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], max_bytes=1 << 19):
            characters = CharacterBatch.of(batch["text"][batch_slice])
            words = _tokenize(characters)
            types = _infer_slot_types(characters, words, lexicon_hashes)
            if is_known:
                name_candidates = np.flatnonzero(
                    (types == _LITERAL) & _in_lower_case_lines(characters, words)
                )
                types[
                    name_candidates[~is_known(mix64(words.hashes[name_candidates]))]
                ] = _NAME
            is_slot = types != _LITERAL
            word_counts = np.bincount(words.owners)
            variants = {
                False: np.where(is_slot, types, words.hashes),
                True: ~words.hashes,
            }
            for width in widths:
                for verbatim, tokens in variants.items():
                    starts, keys = hash_ngrams(tokens, words.owners, width)
                    selected = np.flatnonzero(is_wanted(keys))
                    starts, row_indices = (
                        starts[selected],
                        words.owners[starts[selected]],
                    )
                    slot_count = 0 if verbatim else width
                    indices = (starts[:, None] + np.arange(slot_count)).ravel()
                    values = np.where(
                        types[indices] == _NAME, words.hashes[indices], is_slot[indices]
                    ).view(np.int64)
                    source_rows = (
                        batch[batch_slice].drop_columns("text").take(row_indices)
                    )
                    yield pa.record_batch(
                        dict(zip(source_rows.schema.names, source_rows.columns))
                        | {
                            "key": keys[selected].view(np.int64),
                            "verbatim": np.full(len(selected), verbatim),
                            "place": starts
                            - counts_to_offsets(word_counts)[row_indices],
                            "width": np.full(len(selected), width),
                            "words": word_counts[row_indices],
                            "slots": pa.ListArray.from_arrays(
                                np.arange(len(selected) + 1) * slot_count, values
                            ),
                        }
                    )


def _tokenize(characters: CharacterBatch) -> WordBatch:
    """Split text into alphanumeric tokens. A period or comma between digits is part of the number."""
    is_word_char = characters.kinds >= DIGIT
    is_digit = characters.kinds == DIGIT
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    is_word_char[between_digits] |= np.isin(
        characters.codes[between_digits], [ord("."), ord(",")]
    )
    return characters.words(is_word_char)


def _in_lower_case_lines(characters: CharacterBatch, words: WordBatch) -> np.ndarray:
    newlines = np.flatnonzero(characters.codes == ord("\n"))
    line_ids = np.searchsorted(newlines, words.starts)
    return (
        np.bincount(
            line_ids[characters.kinds[words.starts] == UPPER], minlength=len(newlines)
        )[line_ids]
        == 0
    )


def _infer_slot_types(
    characters: CharacterBatch, words: WordBatch, lexicon_hashes: pa.Array
) -> np.ndarray:
    first_char_kinds = characters.kinds[words.starts]
    types = np.select(
        [first_char_kinds == DIGIT, first_char_kinds == UPPER],
        [_NUMBER, _NAME],
        _LITERAL,
    )
    indices = (
        pc.index_in(pa.array(words.hashes), lexicon_hashes).fill_null(-1).to_numpy()
    )
    return np.where(
        indices >= 0, np.array(list(_SLOT_TYPE_BY_WORD.values()))[indices], types
    ).astype(np.uint64)
