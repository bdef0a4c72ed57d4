import math

import numpy as np
import pytest

from tests.llm.support import get_physical_plan, with_conflicting_columns, write_table
from tests.support.tables import make_df, records
from waferlens.llm import queries
from waferlens.llm.corpus import SCHEMAS
from waferlens.llm.lanczos import leading_singular_vectors
from waferlens.llm.whitening import (
    fit_whitening,
    load_whitening,
    save_whitening,
    whiten,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
CLUSTERED_SINGULAR_VALUES = np.linspace(1.1, 0.9, 50).tolist()


def make_matrix_with_singular_values(values, n_rows=300):
    rng = np.random.default_rng(len(values))
    left, right = (
        np.linalg.qr(rng.standard_normal((size, len(values))))[0]
        for size in (n_rows, len(values))
    )
    return left * values @ right.T


def make_blockwise_row_sum(matrix, passes):
    def sum_rows(block_fn, length):
        passes.append(length)
        return sum(map(block_fn, np.array_split(matrix, 7)))

    return sum_rows


@pytest.mark.parametrize(
    "values",
    [
        CLUSTERED_SINGULAR_VALUES,
        [*CLUSTERED_SINGULAR_VALUES, 0, 0],
        [3, 3, 3, 2, 2, *CLUSTERED_SINGULAR_VALUES],
        [1] * 20,
        [1, 1e-3, 1e-6, 1e-8, 1e-9],
        [5, 4, 0, 0, 0],
        [0] * 3,
    ],
    ids=[
        "crowded",
        "with a null space",
        "repeated",
        "all equal",
        "graded",
        "low rank",
        "zero",
    ],
)
def test_bidiagonalization_matches_dense_svd(values):
    matrix = make_matrix_with_singular_values(values)
    singular_values, vectors = leading_singular_vectors(
        make_blockwise_row_sum(matrix, []),
        len(values),
        4,
        np.vdot(matrix, matrix),
        1e-11,
    )
    assert singular_values == pytest.approx(
        [value for value in values[:4] if value], rel=1e-7, abs=0
    )
    np.testing.assert_allclose(
        vectors @ vectors.T, np.eye(len(singular_values)), atol=1e-13
    )
    np.testing.assert_allclose(
        matrix.T @ (matrix @ vectors.T), vectors.T * singular_values**2, atol=1e-12
    )


def test_well_separated_spectrum_converges_in_few_passes():
    matrix = make_matrix_with_singular_values(1 / np.arange(1, 251))
    passes = []
    singular_values, _ = leading_singular_vectors(
        make_blockwise_row_sum(matrix, passes), 250, 4, np.vdot(matrix, matrix), 1e-11
    )
    assert (
        singular_values == pytest.approx([1, 1 / 2, 1 / 3, 1 / 4], rel=1e-12)
        and len(passes) < 25
    )


def test_whitened_sample_vectors_match_covariance_eigendecomposition(spark, sample_dir):
    quantized = {
        row.vec_id: tuple(math.floor(256 * x) for x in row.embedding)
        for row in records(sample_dir, "embeddings")
    }
    distinct_vectors = np.array(sorted(set(quantized.values())))
    all_vectors = np.array([quantized[vec_id] for vec_id in sorted(quantized)])
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    expected = (
        (all_vectors - distinct_vectors.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(variances[:-5:-1])
    )

    result = queries.whitened_vectors(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    rows = sorted(result.collect())
    deviations = (
        (len(distinct_vectors) * all_vectors - distinct_vectors.sum(axis=0)) ** 2
    ).sum(axis=1)
    expected_int_values = [
        (vec_id, component, len(distinct_vectors), deviation)
        for vec_id, deviation in zip(sorted(quantized), deviations)
        for component in (1, 2, 3, 4)
    ]
    assert [row[:4] for row in rows] == expected_int_values
    whitened = np.reshape([row.whitened for row in rows], (-1, 4))
    np.testing.assert_allclose(
        whitened, expected * np.sign((whitened * expected).sum(axis=0)), atol=1e-10
    )
    assert [row.explained for row in rows[:4]] == pytest.approx(
        variances[:-5:-1] / variances.sum(), rel=1e-12
    )
    assert (
        len({row.identity_error for row in rows}) == 1
        and rows[0].identity_error < 1e-12
    )


def test_handles_edge_case_rows_with_large_mean_offset(spark):
    vectors = (
        np.random.default_rng(0).standard_normal((40, 3)) * [3, 2, 1] + [1e9, 0, 0]
    ).tolist()
    vectors[0].pop()
    invalid_vectors = [None, [1.0, None, 1.0], [math.nan] * 3, [1.0, math.inf]]
    rows = [*enumerate(vectors + invalid_vectors), *[(None, vectors[1])] * 100]
    df = with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA)).selectExpr(
        "*", "'own' AS whitened"
    )
    model = fit_whitening(df.repartition(5), components=9)
    whitened_df = whiten(df, model)
    actual = [row.whitened for row in whitened_df.collect()]
    assert model.count == 40 and actual[40:] == [None] * 4 + [actual[1]] * 100
    np.testing.assert_allclose(
        np.cov(np.transpose(actual[:40]), bias=True), np.eye(3), atol=1e-9
    )
    assert whitened_df.columns == df.columns and "Exchange" not in get_physical_plan(
        whitened_df
    )


@pytest.mark.parametrize(
    "vectors",
    [[], [[], None], [[0.1, 0.2]] * 3],
    ids=["no rows", "no entries", "one vector"],
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    df = make_df(
        spark,
        [(n, vector, None) for n, vector in enumerate(vectors)],
        SCHEMAS["embeddings"],
    )
    assert (
        queries.whitened_vectors(
            spark, write_table(df, tmp_path, "embeddings")
        ).collect()
        == []
    )


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    df = make_df(
        spark, [(n, [n * 2.0**40], 0) for n in (-1, 0, 1)], SCHEMAS["embeddings"]
    )
    rows = sorted(
        queries.whitened_vectors(
            spark, write_table(df, tmp_path, "embeddings")
        ).collect()
    )
    assert [row.deviation for row in rows] == [None, 0, None]
    assert [row.whitened for row in rows] == pytest.approx([-(1.5**0.5), 0, 1.5**0.5])


@pytest.mark.parametrize(
    "vectors, number",
    [
        ([[0.1, 2.0], [1e-7, 0.3], [5.0]], "double"),
        ([[2**62, 1], [2**62 + 2**40 + 1, 5]], "bigint"),
        ([], "double"),
    ],
    ids=["fractions", "sums beyond 64 bits", "no rows"],
)
def test_model_round_trips_through_save_and_load(spark, tmp_path, vectors, number):
    df = make_df(
        spark, list(enumerate(vectors)), f"vec_id bigint, embedding array<{number}>"
    )
    with pytest.raises(FileNotFoundError):
        load_whitening(spark, str(tmp_path))
    model = fit_whitening(df, components=2)
    save_whitening(spark, model, str(tmp_path))
    loaded_model = load_whitening(spark, str(tmp_path))
    np.testing.assert_equal(vars(loaded_model), vars(model))
    assert whiten(df, loaded_model).collect() == whiten(df, model).collect()
