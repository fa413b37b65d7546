"""Leading eigenvalues and eigenvectors of an integer scatter matrix, computed from its exact characteristic polynomial.

The polynomial is computed modulo many primes in parallel on the cluster and reconstructed with the Chinese remainder
theorem (Cohen, 1993, algorithm 2.2.9). Roots are isolated in integer arithmetic, so the rank and the eigenvalue
multiplicities are exact. The cost depends on the number of dimensions, and only logarithmically on the row count.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from areascore.distributed.summaries import create_local_df
from areascore.distributed.tasks import default_num_partitions

# The product of two residues below this limit fits in a signed 64-bit integer.
_PRIME_LIMIT = 1 << 31
_BITS_PER_PRIME = 30
_PRIMES_PER_TASK = 16
_ROOT_PRECISION_BITS = 160
_INVERSE_ITERATIONS = 3


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Return the coefficients of ``det(t * I - scatter)``, highest degree first.

    ``scatter`` must be a positive semi-definite integer matrix.
    """
    # Each coefficient is a sum of principal minors, and each minor is bounded by the product of its diagonal entries.
    bound = math.prod(1 + int(entry) for entry in scatter.diagonal())
    primes = [
        {"prime": prime}
        for prime in islice(
            _generate_primes(), (2 * bound).bit_length() // _BITS_PER_PRIME + 1
        )
    ]
    num_partitions = min(
        default_num_partitions(spark), math.ceil(len(primes) / _PRIMES_PER_TASK)
    )
    primes_df = create_local_df(spark, primes, "prime long").repartition(num_partitions)
    residue_df = primes_df.mapInArrow(
        partial(_modular_polynomials, matrix=scatter),
        "prime long, residues array<long>",
    )

    coefficients, modulus = np.zeros(len(scatter) + 1, object), 1
    for prime, residues in residue_df.collect():
        coefficients += modulus * (
            (np.array(residues, object) - coefficients)
            * pow(modulus, -1, prime)
            % prime
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def positive_roots(polynomial: Sequence[int]) -> Iterator[tuple[Fraction, int]]:
    """Yield the positive roots and their multiplicities in descending order, accurate to about 48 digits.

    The polynomial must be monic with real, non-negative roots, so that Descartes' rule of signs gives the exact number
    of roots above a point. Bisection uses this count until a root is isolated, then only the polynomial's sign.
    """
    # Each entry is a half-open interval (low, high] followed by the number of roots above each endpoint.
    stack = [
        (
            Fraction(0),
            Fraction(1 - sum(polynomial[1:2])),
            _count_sign_changes(polynomial),
            0,
        )
    ]
    while stack:
        low, high, num_above_low, num_above_high = stack.pop()
        if num_above_low == num_above_high:
            continue
        mid = (low + high) / 2
        if (high - low) * 2**_ROOT_PRECISION_BITS <= low:
            yield mid, num_above_low - num_above_high
            continue
        shifted_coefficients = _taylor_coefficients(polynomial, mid)
        if num_above_low - num_above_high == 1:
            num_above_mid = num_above_high + (
                next(shifted_coefficients) * (-1) ** num_above_high < 0
            )
        else:
            num_above_mid = _count_sign_changes(list(shifted_coefficients))
        stack += [
            (low, mid, num_above_low, num_above_mid),
            (mid, high, num_above_mid, num_above_high),
        ]


def null_space(
    matrix: np.ndarray, eigenvalue: Fraction, num_vectors: int
) -> np.ndarray:
    """Return ``num_vectors`` orthonormal row vectors in the null space of ``matrix - eigenvalue * I``.

    Each vector's largest-magnitude entry is positive. Inverse iteration uses more digits of precision than the matrix
    entries have, so small eigenvalues are not lost to rounding error from much larger ones.
    """
    precision = math.ceil(
        (int(matrix.trace()).bit_length() + 2 * _ROOT_PRECISION_BITS) * math.log10(2)
    )
    to_decimal = np.frompyfunc(decimal.Decimal, 1, 1)
    with decimal.localcontext(prec=precision):
        # The eigenvalue may be exact, so perturb the shift slightly to keep the system nonsingular.
        shift = eigenvalue * (1 + Fraction(4, 2**_ROOT_PRECISION_BITS))
        shifted = to_decimal(matrix)
        shifted[np.diag_indices(len(matrix))] -= (
            decimal.Decimal(shift.numerator) / shift.denominator
        )
        factors, permutation = _lu_factorise(shifted)
        basis: list[np.ndarray] = []
        for vector in to_decimal(
            np.random.default_rng(0).normal(size=(num_vectors, len(matrix)))
        ):
            for _ in range(_INVERSE_ITERATIONS):
                vector = _lu_solve(factors, vector[permutation])
                for basis_vector in basis:
                    vector -= basis_vector * (basis_vector @ vector)
                vector /= (vector @ vector).sqrt()
            basis.append(vector if max(vector, key=abs) > 0 else -vector)
    return np.array(basis, float)


def _generate_primes() -> Iterator[int]:
    divisors = np.arange(3, math.isqrt(_PRIME_LIMIT) + 1, 2)
    return (
        candidate
        for candidate in range(_PRIME_LIMIT - 1, 0, -2)
        if (candidate % divisors).all()
    )


def _modular_polynomials(
    batches: Iterator[pa.RecordBatch], matrix: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for prime in batch["prime"].to_pylist():
            hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
            yield pa.record_batch(
                {
                    "prime": [prime],
                    "residues": [_hessenberg_polynomial(hessenberg, prime)],
                }
            )


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Zero the entries below the subdiagonal by similarity transforms, which preserve the characteristic polynomial."""
    for row in range(1, len(matrix) - 1):
        pivot = row + matrix[row:, row - 1].argmax()
        if not matrix[pivot, row - 1]:
            continue
        matrix[[row, pivot]] = matrix[[pivot, row]]
        matrix[:, [row, pivot]] = matrix[:, [pivot, row]]
        multipliers = (
            matrix[row + 1 :, row - 1]
            * pow(int(matrix[row, row - 1]), -1, prime)
            % prime
        )
        matrix[row + 1 :] = (
            matrix[row + 1 :] - np.outer(multipliers, matrix[row])
        ) % prime
        matrix[:, row] = (
            matrix[:, row] + (matrix[:, row + 1 :] * multipliers % prime).sum(axis=1)
        ) % prime
    return matrix


def _hessenberg_polynomial(matrix: np.ndarray, prime: int) -> list[int]:
    """Compute the characteristic polynomial of a Hessenberg matrix modulo ``prime``.

    Expanding each leading principal submatrix along its last column gives its polynomial in terms of the smaller ones.
    """
    polynomials = np.zeros((len(matrix) + 1, len(matrix) + 1), np.int64)
    polynomials[0, 0] = 1
    subdiagonal_products = np.ones(0, np.int64)
    for k in range(len(matrix)):
        subdiagonal_products = np.append(
            subdiagonal_products * matrix[k, k - 1] % prime, 1
        )
        weights = matrix[: k + 1, k] * subdiagonal_products % prime
        lower_order_terms = (weights[:, None] * polynomials[: k + 1] % prime).sum(
            axis=0
        )
        polynomials[k + 1] = (np.roll(polynomials[k], 1) - lower_order_terms) % prime
    return polynomials[-1, ::-1].tolist()


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield the polynomial's Taylor coefficients at ``point``, lowest order first, each scaled by a positive factor."""
    quotient = [
        coefficient * point.denominator**power
        for power, coefficient in enumerate(polynomial)
    ]
    while quotient:
        for i in range(1, len(quotient)):
            quotient[i] += quotient[i - 1] * point.numerator
        yield quotient.pop()


def _count_sign_changes(coefficients: Sequence[int]) -> int:
    return sum(
        left != right
        for left, right in pairwise(value > 0 for value in coefficients if value)
    )


def _lu_factorise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute an in-place LU decomposition with partial pivoting and return the factors and the row permutation."""
    permutation = np.arange(len(matrix))
    for i in range(len(matrix)):
        pivot = i + np.abs(matrix[i:, i]).argmax()
        matrix[[i, pivot]], permutation[[i, pivot]] = (
            matrix[[pivot, i]],
            permutation[[pivot, i]],
        )
        matrix[i + 1 :, i] /= matrix[i, i]
        matrix[i + 1 :, i + 1 :] -= np.outer(matrix[i + 1 :, i], matrix[i, i + 1 :])
    return matrix, permutation


def _lu_solve(factors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for i in range(len(vector)):
        vector[i + 1 :] -= factors[i + 1 :, i] * vector[i]
    for i in reversed(range(len(vector))):
        vector[i] /= factors[i, i]
        vector[:i] -= factors[:i, i] * vector[i]
    return vector
