"""Embedding vectors as columns, and as matrices inside one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    forall,
    format_string,
    lit,
    raise_error,
    transform,
    when,
)

from areascore.llm.text import counts_to_offsets, counts_to_parent_indices

_INT64_LIMIT = 2.0**63


def is_finite(embedding: Column) -> Column:
    """Tell whether a vector is there and all its components are finite numbers; false, never null, if not."""
    return coalesce(
        forall(embedding, lambda component: F.abs(component) < float("inf")), lit(False)
    )


def quantize(embedding: Column, scale: int) -> Column:
    """Give ``floor(scale * x)`` for each component of a finite vector, and fail where that does not fit 64 bits."""

    def level(component: Column) -> Column:
        scaled = component.cast("double") * scale
        overflow = raise_error(
            format_string(
                "The component %s overflows 64 bits when it is quantised", component
            )
        )
        return when(
            (scaled < -_INT64_LIMIT) | (scaled >= _INT64_LIMIT), overflow
        ).otherwise(floor(scaled))

    return transform(embedding, level)


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lay vectors out as rows of ``width`` components, filled up with zeros or cut off."""
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return components.reshape(len(vectors), width)
    owners = counts_to_parent_indices(lengths)
    places = np.arange(len(owners)) - counts_to_offsets(lengths)[owners]
    matrix = np.zeros((len(vectors), width), components.dtype)
    fits = places < width
    matrix[owners[fits], places[fits]] = components[fits]
    return matrix


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Turn the rows of a matrix into a column of vectors."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale rows that are not zero to length 1, in double precision."""
    scaled = rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which changes no cosine, so that its squares neither overflow nor vanish."""
    doubles = matrix.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])
