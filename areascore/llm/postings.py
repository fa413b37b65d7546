"""Compute term frequencies for an inverted index.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lower-cased, so terms can be
sliced directly from the UTF-8 bytes and do not depend on the Unicode version.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from areascore.distributed.summaries import materialize_summary
from areascore.llm.text import (
    counts_to_offsets,
    counts_to_parent_indices,
    iter_batch_slices,
)

# Byte translation table that maps delimiters to a space and lower-cases everything else.
_CASE_FOLD_TABLE = b"".join(
    bytes([code]).lower() if code > 127 or bytes([code]).isalnum() else b" "
    for code in range(256)
)


def term_counts(
    texts: DataFrame, id_column: str, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Return one row per text and distinct ``term``, with its frequency ``tf`` and the text's ``length`` in terms.

    Each text with at least one term also gets a sentinel row with a null term, for counting texts and summing their
    lengths. If ``vocabulary`` is small enough to send to every task, out-of-vocabulary terms are filtered out early.
    This is only an optimisation, so callers must still join against the vocabulary.
    """
    vocab_terms = None
    if (
        vocabulary is not None
        and (vocab_df := materialize_summary(vocabulary)).isLocal()
    ):
        vocab_terms = vocab_df.toArrow()["term"].combine_chunks()
    postings = texts.select(
        col(id_column).cast("bigint").alias("id"), col("text").cast("string")
    ).mapInArrow(
        partial(_count_terms, wanted=vocab_terms),
        "id long, length long, term binary, tf long",
    )
    return postings.withColumnRenamed("id", id_column)


def _count_terms(
    batches: Iterator[pa.RecordBatch], wanted: pa.Array | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], max_bytes=1 << 20):
            terms, lengths = _tokenize(batch["text"][batch_slice])
            doc_indices = counts_to_parent_indices(lengths)
            vocabulary = pc.unique(terms) if wanted is None else wanted
            term_ids = (
                pc.index_in(terms, vocabulary).fill_null(len(vocabulary)).to_numpy()
            )
            # Reserve id len(vocabulary) for the null term: out-of-vocabulary terms and one sentinel per non-empty text.
            num_term_ids = len(vocabulary) + 1
            keys = np.concatenate(
                [
                    doc_indices * num_term_ids + term_ids,
                    np.flatnonzero(lengths) * num_term_ids + len(vocabulary),
                ]
            )
            keys, counts = np.unique(keys, return_counts=True)
            doc_indices, term_ids = np.divmod(keys, num_term_ids)
            is_null = term_ids == len(vocabulary)
            yield pa.record_batch(
                {
                    "id": batch["id"][batch_slice].take(doc_indices),
                    "length": lengths[doc_indices],
                    "term": vocabulary.take(pa.array(term_ids, mask=is_null)),
                    "tf": pa.array(counts, mask=is_null),
                }
            )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms in order, and the term count of each text. Null texts are treated as empty."""
    encoded = [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]
    normalised = b" ".join([b"", *encoded, b""]).translate(_CASE_FOLD_TABLE)
    is_term_byte = np.frombuffer(normalised, np.uint8) != ord(" ")
    term_boundaries = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1])
    starts = term_boundaries[::2]
    ends = term_boundaries[1::2]
    buffers = [
        None,
        *map(
            pa.py_buffer,
            (
                counts_to_offsets(ends - starts).astype(np.int32),
                normalised.translate(None, b" "),
            ),
        ),
    ]
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers), np.diff(
        np.searchsorted(starts, text_offsets)
    )
