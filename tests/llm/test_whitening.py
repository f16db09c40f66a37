"""Test filtered subspace iteration and whitening against a dense eigendecomposition."""

import math

import numpy as np
import pytest

from darkhours.llm import queries
from darkhours.llm.grid import scaled_squared_deviation
from darkhours.llm.subspace_iteration import leading_eigenpairs
from darkhours.llm.vector_blocks import iter_matrices, to_vector_blocks
from darkhours.llm.whitening import fit_whitening, whiten
from tests.llm.corpus import table, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"

SPECTRA = {
    "flat": np.linspace(1.2, 1, 200),
    "steep": 0.3 ** np.arange(200),
    "spiked": np.r_[1e7, 1e4, np.linspace(2, 1, 198)],
    "plateau": np.r_[np.ones(90), np.linspace(0.9, 0, 110)],
    "low rank": np.r_[3.0, 2, 1, np.zeros(197)],
    "equal": np.ones(200),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_on_difficult_spectra(name):
    spectrum = SPECTRA[name]
    eigenvectors = np.linalg.qr(np.random.default_rng(1).standard_normal((200, 200))).Q
    covariance = eigenvectors * spectrum @ eigenvectors.T
    result = leading_eigenpairs(lambda block: covariance @ block, 200, 16)
    tol = 1e-12 * spectrum[0]
    assert result.values == pytest.approx(spectrum[:16], abs=tol)
    assert covariance @ result.vectors == pytest.approx(
        result.vectors * result.values, abs=tol
    )
    assert result.vectors.T @ result.vectors == pytest.approx(np.eye(16), abs=1e-12)
    assert result.passes < 100


def test_flat_spectrum_converges_without_widening_block():
    widths = []

    def multiply_by_covariance(block):
        widths.append(block.shape[1])
        return SPECTRA["flat"][:, None] * block

    leading_eigenpairs(multiply_by_covariance, 200, 16)
    # Unfiltered subspace iteration would take over a thousand passes here.
    assert max(widths) == 41 and len(widths) < 70


def test_query_matches_dense_decomposition_with_edge_case_rows(spark, tmp_path):
    rng = np.random.default_rng(12)
    vectors = (rng.standard_normal((300, 60)) * np.linspace(0.3, 0.1, 60)).tolist()
    valid_rows = [
        *enumerate(vectors),
        (None, vectors[0]),
        *((n, vectors[1]) for n in range(300, 450)),
    ]
    corrupt_vectors = [
        [*vectors[2][1:], bad_value] for bad_value in (None, math.nan, math.inf, -1e300)
    ]
    invalid_rows = [
        (-n, vector) for n, vector in enumerate([None, [], [1.0], *corrupt_vectors], 1)
    ]
    df = with_conflicting_columns(
        table(spark, valid_rows + invalid_rows, SCHEMA),
        "point",
        "whitened",
        "deviation",
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")

    points = {
        n: np.floor(64 * np.array(vector)).astype(int) + 10**6
        for n, vector in valid_rows
    }
    distinct = np.unique(list(points.values()), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums) / n
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(60)]
    )

    actual = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(actual) == 16 * len(valid_rows)
    assert {row[:2] for row in actual} == {
        (n, component) for n in points for component in range(1, 17)
    }
    for row in actual:
        scaled = n * points[row.vec_id] - sums
        eigenvalue = eigenvalues[-row.component]
        assert (row.n, row.deviation) == (300, np.square(scaled).sum())
        expected = scaled / n @ eigenvectors[:, -row.component] / math.sqrt(eigenvalue)
        assert abs(row.whitened - expected) < 1e-9
        assert abs(row.explained - eigenvalue / eigenvalues.sum()) < 1e-13
        assert row.identity_error < 1e-12


@pytest.mark.parametrize(
    "entry_bytes, draw",
    [
        (1, lambda rng, shape: rng.integers(-128, 128, shape) + 1e6),
        (2, lambda rng, shape: rng.integers(0, 257, shape) - 0.5),
        (4, lambda rng, shape: rng.standard_normal(shape, np.float32)),
        (8, lambda rng, shape: rng.standard_normal(shape) * 1e60),
    ],
)
def test_blocks_use_compact_dtype_and_round_trip_losslessly(spark, entry_bytes, draw):
    matrix = draw(np.random.default_rng(3), (1100, 64))
    vectors_df = table(spark, enumerate(matrix.tolist()), SCHEMA).coalesce(1)
    blocks = to_vector_blocks(
        vectors_df.sortWithinPartitions("vec_id"), "embedding", 1e70
    ).toArrow()
    assert sum(map(len, blocks["offsets"].to_pylist())) == entry_bytes * matrix.size
    assert np.array_equal(
        np.concatenate(list(iter_matrices(blocks.to_batches()))), matrix
    )


def test_deviation_is_exact_within_int64_and_null_on_overflow(spark):
    max_safe_value = math.isqrt(2**63 - 1)
    rows = [
        (n, [x])
        for n, x in enumerate([0, max_safe_value, max_safe_value + 1, 2**32, -(2**61)])
    ]
    points_df = table(spark, rows, "vec_id bigint, point array<bigint>")
    deviation = scaled_squared_deviation(
        points_df.filter("vec_id = 0"), "point", n=1, dimensions=1
    )
    actual = [
        value for _, value in sorted(points_df.select("vec_id", deviation).collect())
    ]
    assert actual == [0, max_safe_value**2, None, None, None]


def test_drops_zero_variance_components(spark):
    collinear_rows = [(n, [1e9 + n, 1e9 - n, 5.0]) for n in (0, 1, 1, 2)]
    vectors_df = with_conflicting_columns(
        table(spark, [*collinear_rows, (7, None), (8, [1.0])], SCHEMA), "whitened"
    )
    model = fit_whitening(vectors_df)
    assert (model.n, model.explained.tolist()) == (4, [pytest.approx(1)])
    actual = {row.vec_id: row.whitened for row in whiten(vectors_df, model).collect()}
    assert [abs(actual[n][0]) for n in range(3)] == pytest.approx(
        [2**0.5, 0, 2**0.5], abs=1e-12
    )
    assert actual[7] is None and actual[8] is None


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]]
)
def test_query_returns_no_rows_with_fewer_than_two_distinct_vectors(
    spark, tmp_path, rows
):
    table(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
