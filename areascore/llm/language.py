"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random bipolar vector. A trigram vector binds its letter vectors, each permuted by its
position. A text or language vector is the bundle (sum) of its trigram vectors. Trigrams are weighted by the square root
of their count, so that a few frequent words or a heavily duplicated document do not dominate the direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from areascore.distributed.summaries import collect_bounded
from areascore.llm.tables import small_batches
from areascore.llm.text import (
    LOWER,
    MARK,
    CharacterBatch,
    map_texts,
    mix64,
    counts_to_parent_indices,
    iter_batch_slices,
)

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_TRIGRAMS_PER_BATCH = 2048
_SLICE_LIMITS = {"max_bytes": 1 << 19, "max_rows": 512}
# Quantize prototype weights to multiples of 1 / _WEIGHT_STEPS so that sums do not depend on the order of addition.
_WEIGHT_STEPS = 16


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained languages in alphabetical order, with an L2-normalized prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: Column, min_z_score: float = 3.0) -> Column:
        """Classify each text as a whole and return a struct of ``lang_pred``, ``score`` and ``accepted``.

        ``score`` is the cosine similarity to the nearest prototype, clipped to [0, 1]; ties go to the first language. A
        text is accepted if its score is at least ``min_z_score`` standard deviations above that of unrelated vectors,
        which rejects scripts not seen in training. A text that is null or has no letters is ``und``, scores 0 and is
        not accepted. If no languages were trained, all texts are ``und`` and those containing a letter are accepted.
        """
        classify = partial(
            self._judge, min_score=min_z_score / self.prototypes.shape[1] ** 0.5
        )
        return map_texts(
            text,
            classify,
            "lang_pred string, score double, accepted boolean",
            **_SLICE_LIMITS,
        )

    def _judge(self, texts: pa.Array, min_score: float) -> pa.Array:
        trigrams, counts = _extract_trigrams(texts)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        accepted = counts > 0
        if self.languages and len(trigrams):
            vectors = _encode_texts(trigrams, counts, self.prototypes.shape[1])
            similarities = _l2_normalize(vectors) @ self.prototypes.T
            predictions[accepted] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ][accepted]
            scores = similarities.max(axis=1).clip(0, 1).round(9)
            accepted &= scores >= min_score
        return pa.StructArray.from_arrays(
            [predictions, scores, accepted], ["lang_pred", "score", "accepted"]
        )


def train_language_profiles(
    labelled_docs: DataFrame, dimensions: int = 2048
) -> LanguageProfiles:
    """Train one prototype per ``lang`` from every ``text`` with that label. Rows with a null in either are skipped.

    Rows are not deduplicated, other columns are ignored, and empty input returns profiles with no languages.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 192")
    trigram_counts = (
        labelled_docs.select(col("lang").cast("string"), col("text").cast("string"))
        .dropna()
        .mapInArrow(_count_trigrams, "lang string, trigram long, times long")
        .groupBy("lang", "trigram")
        .agg(F.sum("times").alias("times"))
    )
    prototypes = (
        trigram_counts.mapInArrow(
            partial(_bundle_languages, dimensions=dimensions),
            "lang string, axis long, total double",
        )
        .groupBy("lang", "axis")
        .agg(F.sum("total").alias("total"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("axis", "total")))["total"])
    )
    with small_batches(labelled_docs.sparkSession):
        vectors_by_lang = dict(sorted(collect_bounded(prototypes, "languages")))
    return LanguageProfiles(
        tuple(vectors_by_lang),
        _l2_normalize(np.array(list(vectors_by_lang.values())).reshape(-1, dimensions)),
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed int64 trigram centred on each letter (0 marks a word boundary), and the count per text."""
    characters = CharacterBatch.of(texts)
    codes = characters.codes * (characters.kinds >= MARK)
    is_letter = characters.kinds >= LOWER
    packed = codes[:-2] << _CODE_POINT_BITS
    packed |= codes[1:-1]
    packed <<= _CODE_POINT_BITS
    packed |= codes[2:]
    return packed[is_letter[1:-1]].view(np.int64), characters.count(is_letter)


def _bundle_trigrams(
    frequencies: np.ndarray, trigrams: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return a weighted sum of trigram vectors per row of ``frequencies``. Signs are bit-packed, so binding is XOR."""
    lanes = np.arange(1, dimensions // 64 + 1, dtype=np.uint64) << _CODE_POINT_BITS
    trigram_bits = np.zeros((len(trigrams), len(lanes)), np.uint64)
    for position in range(3):
        letters = trigrams.view(np.uint64) >> (position * _CODE_POINT_BITS) & (
            (1 << _CODE_POINT_BITS) - 1
        )
        alphabet, letter_indices = np.unique(letters, return_inverse=True)
        trigram_bits ^= np.roll(
            mix64(mix64(alphabet[:, None] | lanes)), position, axis=1
        )[letter_indices]
    signs = 1 - 2 * np.unpackbits(trigram_bits.view(np.uint8), axis=1).view(np.int8)
    return np.rint(_WEIGHT_STEPS * np.sqrt(frequencies)) @ signs.astype(
        frequencies.dtype
    )


def _encode_texts(
    trigrams: np.ndarray, counts: np.ndarray, dimensions: int
) -> np.ndarray:
    encoded = pa.array(trigrams).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    trigram_ids = encoded.indices.to_numpy()
    text_indices = counts_to_parent_indices(counts)
    vectors = np.zeros((len(counts), dimensions))
    for start in range(0, len(vocabulary), _TRIGRAMS_PER_BATCH):
        block = vocabulary[start : start + _TRIGRAMS_PER_BATCH]
        flat_indices = (text_indices * len(block) + (trigram_ids - start))[
            (trigram_ids >= start) & (trigram_ids < start + len(block))
        ]
        frequencies = np.bincount(
            flat_indices, minlength=len(counts) * len(block)
        ).reshape(len(counts), -1)
        vectors += _bundle_trigrams(frequencies.astype(np.float32), block, dimensions)
    return vectors


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, rows in _group_by_language(batches):
        for batch_slice in iter_batch_slices(rows["text"], **_SLICE_LIMITS):
            trigrams, frequencies = pc.value_counts(
                pa.array(_extract_trigrams(rows["text"][batch_slice])[0])
            ).flatten()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(frequencies)),
                    "trigram": trigrams,
                    "times": frequencies,
                }
            )


def _bundle_languages(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for language, rows in _group_by_language(batches):
        for start in range(0, len(rows), _TRIGRAMS_PER_BATCH):
            block = rows.slice(start, _TRIGRAMS_PER_BATCH)
            partial_sum = _bundle_trigrams(
                block["times"].to_numpy().astype(float),
                block["trigram"].to_numpy(),
                dimensions,
            )
            yield pa.record_batch(
                {
                    "lang": [language] * dimensions,
                    "axis": np.arange(dimensions),
                    "total": partial_sum,
                }
            )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-30)
