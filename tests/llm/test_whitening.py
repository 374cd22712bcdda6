from __future__ import annotations

import numpy as np
import pytest

from tablecraft.llm import whitening

ROWS = "vec_id BIGINT, embedding ARRAY<DOUBLE>, x STRING, n STRING"


def plain(vectors: np.ndarray, components: int):
    """Eigenvalues, their vectors and the whitened rows from the whole covariance matrix."""
    centred = vectors - vectors.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(vectors))
    values, turn = values[::-1][:components], turn[:, ::-1][:, :components]
    return values, turn, centred @ turn / np.sqrt(values)


def test_whitened_rows_match_the_whole_covariance(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((400, 60)) * np.linspace(3, 1, 60) @ rng.standard_normal((60, 60)) + 5
    rows = [(i, v.tolist(), "x", "n") for i, v in enumerate(data)]
    odd = [(1000, None, "x", "n"), (1001, [1.0, None], "x", "n"), (1002, [float("nan")] * 60, "x", "n"), (1003, [float("inf")] * 60, "x", "n"), (1004, [], "x", "n"), (1005, [1e300] * 60, "x", "n"), (1006, [3.0, 1.0], "x", "n")]
    found = whitening.whiten(spark.createDataFrame(rows + odd, ROWS), components=8).toPandas()
    x = np.floor(64 * data) + 1_000_000
    values, _, expected = plain(x, 8)
    assert len(found) == 400 * 8 and set(found["vec_id"]) == set(range(400)) and set(found["n"]) == {400}
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((table * expected).sum(axis=0))
    assert np.abs(table * signs - expected).max() < 1e-8
    assert found["identity_error"].max() < 1e-9
    explained = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(explained, values / (x - x.mean(axis=0)).var(axis=0).sum(), rtol=1e-9)
    whole = x.astype(int)
    deviation = ((400 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert (found.groupby("vec_id")["deviation"].first().to_numpy() == deviation).all()


@pytest.mark.parametrize("shape", ["flat", "steep", "equal", "low rank", "clusters"])
def test_eigenpairs_of_hard_spectra(shape):
    rng = np.random.default_rng(4)
    values = {
        "flat": np.linspace(1.1, 1, 200), "steep": 10.0 ** -np.arange(200), "equal": np.ones(200),
        "low rank": np.r_[np.ones(5), np.zeros(195)], "clusters": np.repeat([3.0, 2.0], 100),
    }[shape]
    turn = np.linalg.qr(rng.standard_normal((200, 200)))[0]
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, 200, 10)
    assert np.allclose(found, values[:10], atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(10)).max() < 1e-12


def test_deviations_beyond_64_bits_are_missing():
    centre = whitening.Centre(3, (6, 3_000_000_000_000))
    assert centre.deviations(np.array([[2, 1_000_000_000_000], [3, 1_000_000_000_000], [2, 0]])) == [0, 9, None]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "x", "n")], [(1, [1.0, 2.0], "x", "n")] * 3, [(1, None, "x", "n")]])
def test_nothing_to_whiten(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, ROWS))
    assert found.count() == 0 and found.columns == [f.split()[0] for f in whitening.WHITENED.split(", ")]
