"""PCA whitening: transforms embeddings so that their leading components are uncorrelated and have unit variance.

Vectors are quantized to integers, and Spark sums their scatter matrix in exact arithmetic. The model is therefore
bit-for-bit reproducible regardless of row order, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size

from areascore.llm.spectrum import characteristic_polynomial, null_space, positive_roots
from areascore.llm.vectors import to_matrix, to_vectors, quantize, is_finite

# A sum of _ROWS_PER_SLICE products of two limbs stays below 2 ** 53, so float64 matrix multiplication is exact.
_LIMB_BITS = 20
_ROWS_PER_SLICE = 1 << 13
_INT64_LIMIT = 1 << 63


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` vectors with per-dimension ``sums``.

    ``components`` holds one unit eigenvector of the covariance matrix per row, ``variances`` the eigenvalues in
    descending order, and ``explained`` their explained variance ratios.
    """

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, which holds ``floor(scale * x)`` for each component of ``embedding``.

    A row is dropped if its vector is null or has a null or non-finite component. Duplicate rows and null ids are
    preserved, and other columns are ignored. A component that overflows int64 raises an error.
    """
    embedding = col("embedding")
    return embeddings.filter(is_finite(embedding)).select(
        "vec_id", quantize(embedding, scale).alias("vector")
    )


def fit_whitening(vectors: DataFrame, components: int) -> WhiteningModel:
    """Fit up to ``components`` principal components on the integer ``vector`` column. Scans the input twice.

    Uses the population covariance. Deduplicate the vectors first to keep frequent duplicates from biasing it. Shorter
    vectors are zero-padded. Zero-variance directions cannot be whitened and are dropped, so fewer than two vectors
    yield no components. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    moments = _compute_exact_moments(vectors)
    count, sums = moments[0, 0], moments[0, 1:]
    # This is the covariance scaled by count ** 2, which makes every entry an integer.
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)

    roots, eigenvectors = [], np.zeros((0, len(sums)))
    for root, multiplicity in positive_roots(
        characteristic_polynomial(vectors.sparkSession, scatter)
    ):
        if not (num_to_add := min(multiplicity, components - len(roots))):
            break
        roots += [root] * num_to_add
        eigenvectors = np.vstack([eigenvectors, null_space(scatter, root, num_to_add)])
    variances, explained = (
        np.array([root / divisor for root in roots], float)
        for divisor in (count**2, scatter.trace())
    )
    return WhiteningModel(count, tuple(sums), eigenvectors, variances, explained)


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add or replace the ``whitened`` and ``deviation`` columns, preserving all other columns.

    ``deviation`` is an exact outlier score: the squared distance from the mean multiplied by ``model.count ** 2``.
    It is null on int64 overflow. Empty input returns no rows.
    """

    def project(column: pa.Array) -> pa.Array:
        return _project_vectors(column, model)

    projection = arrow_udf(project, "whitened array<double>, deviation long")("vector")
    return vectors.withColumns(
        {"whitened": projection["whitened"], "deviation": projection["deviation"]}
    )


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
    width = len(model.components)
    if not width:
        return 0.0
    whitened = whiten(vectors.select("vector"), model).select("whitened")
    partial_sums = whitened.mapInArrow(
        partial(_compute_gram_partials, width=width), "cell long, total double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    moments = (
        cells["total"].to_numpy().reshape(width + 1, width + 1)
        / cells["total"][0].as_py()
    )
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(width)).max())


def _compute_exact_moments(vectors: DataFrame) -> np.ndarray:
    """Sum the outer products of the vectors, each with a 1 prepended so that row 0 holds their count and sums."""
    width = vectors.agg(F.max(size("vector"))).first()[0] or 1
    multiply_limbs = partial(_compute_limb_products, width=width)
    partial_sums = vectors.select("vector").mapInArrow(
        multiply_limbs, "cell long, shift long, part long"
    )
    totals = partial_sums.groupBy("cell", "shift").agg(
        F.sum(col("part").cast("decimal(38, 0)"))
    )
    moments = np.zeros((width + 1, width + 1), object)
    for cell, shift, total in totals.collect():
        moments.flat[cell] += int(total) << shift
    return moments + np.triu(moments, 1).T


def _compute_limb_products(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    cells = np.flatnonzero(np.triu(np.ones((width + 1, width + 1))))
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            limbs = _split_into_limbs(
                _to_augmented_matrix(
                    batch["vector"].slice(start, _ROWS_PER_SLICE), width
                )
            )
            for (i, left), (j, right) in product(enumerate(limbs), repeat=2):
                shift = np.full(len(cells), (i + j) * _LIMB_BITS)
                partial_sum = (left.T @ right).ravel()[cells]
                yield pa.record_batch(
                    {
                        "cell": cells,
                        "shift": shift,
                        "part": partial_sum.astype(np.int64),
                    }
                )


def _split_into_limbs(matrix: np.ndarray) -> list[np.ndarray]:
    """Split integers into limbs of ``_LIMB_BITS`` bits, least significant first. Typical embeddings need only one."""
    limbs, base = [], 1 << _LIMB_BITS
    while matrix.min() <= -base or matrix.max() >= base:
        matrix, remainder = np.divmod(matrix, base)
        limbs.append(remainder)
    return [limb.astype(np.float64) for limb in (*limbs, matrix)]


def _compute_gram_partials(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = _to_augmented_matrix(batch["whitened"], width)
        yield pa.record_batch(
            {"cell": np.arange((width + 1) ** 2), "total": (matrix.T @ matrix).ravel()}
        )


def _to_augmented_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return np.insert(to_matrix(vectors, width), 0, 1, axis=1)


def _project_vectors(vectors: pa.Array, model: WhiteningModel) -> pa.Array:
    matrix = to_matrix(vectors, len(model.sums))
    max_magnitude = model.count * max(int(matrix.max()), -int(matrix.min())) + max(
        map(abs, model.sums)
    )
    int_dtype = np.int64 if max_magnitude < _INT64_LIMIT else object
    centred = model.count * matrix.astype(int_dtype) - np.array(model.sums, int_dtype)
    centred_float = centred.astype(np.float64)
    whitened = (
        centred_float @ model.components.T / (model.count * np.sqrt(model.variances))
    )

    # Sums near the int64 limit are checked exactly: below twice the limit, an overflow wraps to a negative value.
    may_fit_int64 = np.square(centred_float).sum(axis=1) < 1.5 * _INT64_LIMIT
    deviations = np.square(
        np.where(may_fit_int64[:, None], centred, 0).astype(np.int64)
    ).sum(axis=1)
    masked_deviations = pa.array(deviations, mask=~may_fit_int64 | (deviations < 0))
    return pa.StructArray.from_arrays(
        [to_vectors(whitened), masked_deviations], ["whitened", "deviation"]
    )
