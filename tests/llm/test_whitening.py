"""Tests for whitening and exact eigenvalue computation against reference implementations. All vectors are synthetic."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areascore.llm import queries
from areascore.llm.spectrum import characteristic_polynomial, positive_roots
from areascore.llm.whitening import (
    fit_whitening,
    identity_error,
    quantize_embeddings,
    whiten,
)
from tests.building import collect_as_dict, table
from tests.llm.samples import collect_sorted_tuples, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def compute_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Return the characteristic polynomial's coefficients, using the Faddeev-LeVerrier algorithm in integer arithmetic."""
    coefficients = [1]
    aux_matrix = np.zeros_like(matrix)
    for power in range(1, len(matrix) + 1):
        aux_matrix = matrix @ aux_matrix + coefficients[-1] * matrix
        coefficients.append(-aux_matrix.trace() // power)
    return coefficients


@pytest.mark.parametrize(
    ("rows", "size", "density"),
    [(30, 12, 1), (3, 9, 1), (9, 9, 0.15), (2, 1, 1), (4, 4, 0)],
)
def test_polynomial_is_exact_for_dense_singular_and_sparse_matrices(
    spark, rows, size, density
):
    rng = np.random.default_rng(size)
    points = (
        rng.integers(-(10**15), 10**15, (rows, size))
        * (rng.random((rows, size)) < density)
    ).astype(object)

    assert characteristic_polynomial(
        spark, points.T @ points
    ) == compute_characteristic_polynomial(points.T @ points)


@given(
    st.lists(
        st.sampled_from([0, 1, 2, 3, 8, 10**30, 10**30 + 1]) | st.integers(0, 10**9),
        max_size=8,
    )
)
@settings(deadline=None, max_examples=40)
def test_roots_are_isolated_with_their_multiplicities(roots):
    polynomial = [1]
    for root in roots:
        polynomial = [
            high - root * low for high, low in zip([*polynomial, 0], [0, *polynomial])
        ]
    actual = list(positive_roots(polynomial))
    expected = sorted(set(roots) - {0}, reverse=True)

    assert [multiplicity for _, multiplicity in actual] == [
        roots.count(root) for root in expected
    ]
    assert all(
        abs(estimate - root) <= Fraction(root, 10**47)
        for (estimate, _), root in zip(actual, expected)
    )


def test_query_matches_numpy_eigendecomposition(spark, small_dir):
    embeddings = collect_as_dict(
        queries.read_table(spark, small_dir, "embeddings"), "vec_id", "embedding"
    )
    quantized = np.floor(
        256 * np.array([embeddings[vec_id] for vec_id in sorted(embeddings)])
    ).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (quantized - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    )[:, :-5:-1]

    result_pdf = (
        queries.embedding_whitening(spark, small_dir)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    whitened = result_pdf["whitened"].to_numpy().reshape(-1, 4)
    assert result_pdf["component"].tolist() == [1, 2, 3, 4] * len(quantized)
    assert np.allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, rtol=0, atol=1e-9
    )
    assert np.allclose(
        result_pdf["explained"],
        np.tile(variances[:-5:-1] / variances.sum(), len(quantized)),
        rtol=1e-12,
    )
    assert (
        result_pdf["deviation"][::4].tolist()
        == np.square(len(distinct) * quantized - distinct.sum(0)).sum(1).tolist()
    )
    assert (
        set(result_pdf["n"]) == {len(distinct)}
        and result_pdf["identity_error"].max() < 1e-12
    )


def test_repeated_eigenvalues_get_orthonormal_basis_and_zero_variance_components_are_dropped(
    spark,
):
    corners = [[x, y, z, 7, 0] for x in (-3, 3) for y in (-3, 3) for z in (-3, 3)]
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(corners))
    model = fit_whitening(vectors_df, components=4)

    assert model.variances.tolist() == [9, 9, 9] and model.explained == pytest.approx(
        [1 / 3] * 3
    )
    assert identity_error(vectors_df, model) < 1e-14
    assert len(fit_whitening(vectors_df, components=2).components) == 2


def test_fit_is_stable_with_large_mean_and_variance_and_independent_of_partitioning(
    spark,
):
    rng = np.random.default_rng(1)
    small_values = rng.integers(-9, 10, (40, 2)).tolist()
    rows = [[2**62 + x, y, sign * 10**17] for x, y in small_values for sign in (-1, 1)]
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(rows))
    model = fit_whitening(vectors_df, 3)
    repartitioned_model = fit_whitening(vectors_df.repartition(7), 3)

    assert model.variances == pytest.approx(
        [1e34, *np.linalg.eigvalsh(np.cov(np.transpose(small_values), bias=True))[::-1]]
    )
    assert identity_error(vectors_df, model) < 1e-12
    assert np.array_equal(
        model.components, repartitioned_model.components
    ) and np.array_equal(model.variances, repartitioned_model.variances)
    assert set(
        collect_as_dict(whiten(vectors_df, model), "vec_id", "deviation").values()
    ) == {None}


def test_deviation_is_exact_up_to_int64_limit_and_null_on_overflow(spark):
    model = fit_whitening(table(spark, VECTORS_SCHEMA, [(0, [0])]), 1)
    max_safe_value = math.isqrt(2**63)
    result_df = whiten(
        table(
            spark,
            f"{VECTORS_SCHEMA}, deviation string",
            [(1, [max_safe_value], "own"), (2, [-max_safe_value - 1], "own")],
        ),
        model,
    )

    assert collect_as_dict(result_df, "vec_id", ("deviation", "whitened")) == {
        1: (max_safe_value**2, []),
        2: (None, []),
    }
    assert result_df.columns == ["vec_id", "vector", "deviation", "whitened"]


def test_handles_invalid_duplicate_and_overflowing_embeddings(spark, tmp_path):
    invalid_embeddings = [None, [1.0, None], [math.nan], [math.inf, 1.0]]
    rows = [
        (1, [1.0, -0.0]),
        (1, [1.0, 0.0]),
        (None, [1.001, 0.001]),
        (2, []),
        *enumerate(invalid_embeddings, start=10),
    ]
    with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = queries.embedding_whitening(spark, str(tmp_path))

    assert collect_sorted_tuples(result_df, "vec_id", "whitened") == [
        (1, 1),
        (1, 1),
        (2, -1),
        (None, 1),
    ]
    assert set(
        collect_sorted_tuples(
            result_df, "component", "n", "deviation", "explained", "identity_error"
        )
    ) == {(1, 2, 256**2, 1, 0)}
    with pytest.raises(Exception, match="overflows 64 bits"):
        quantize_embeddings(table(spark, EMBEDDINGS_SCHEMA, [(1, [1e17])])).collect()


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]])
def test_empty_or_zero_variance_input_yields_no_components(spark, tmp_path, rows):
    table(spark, EMBEDDINGS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )

    assert queries.embedding_whitening(spark, str(tmp_path)).collect() == []
