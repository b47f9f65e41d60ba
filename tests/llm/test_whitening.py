"""Components and whitened vectors against a direct computation in numpy."""

import numpy as np
import pytest

from postlens.llm.queries import whitened_embeddings
from postlens.llm.whitening import fit_whitening, identity_error, spectral_components, whiten


@pytest.mark.parametrize("spectrum", [[3, 3, 3, 1, 1], [5], [0, 0, 0], [1, 1e-9, 1e-12, 0], range(40)])
def test_components_are_eigenvectors(spectrum):
    basis = np.linalg.qr(np.random.default_rng(4).standard_normal((len(spectrum),) * 2))[0]
    matrix = basis * np.array(spectrum, float) @ basis.T
    found = spectral_components((matrix + matrix.T) / 2)
    inner = found.T @ matrix @ found
    assert np.allclose(found.T @ found, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(inner, np.diag(np.diag(inner)), atol=1e-13 * max(1, max(spectrum)))
    assert np.allclose(sorted(np.diag(inner)), sorted(spectrum), atol=1e-13 * max(1, max(spectrum)))


def test_whitened_rows(spark, tmp_path):
    draw = np.random.default_rng(5)
    data = draw.standard_normal((300, 6)) * [9, 5, 3, 2, 1, 0] + 2
    rows = [(k, v.tolist(), "mine") for k, v in enumerate(data)]
    odd = [(7, rows[7][1], "again"), (None, rows[8][1], None), (900, None, ""), (901, [], ""),
           (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (903, [float("nan")] * 6, ""), (904, [float("inf")] * 6, "")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string")
    model = fit_whitening(frame, 4)
    got = whiten(frame, model).collect()
    x = np.floor(64 * np.array([r[1] for r in rows + odd[:2]])).astype(int) + 1_000_000
    far = len(x) * x - x.sum(axis=0)
    assert len(got) == len(x) and identity_error(frame, model) < 1e-10
    by_id = {r.vec_id: r for r in got}
    assert [int(by_id[k].deviation) for k in range(300)] == (far ** 2).sum(axis=1)[:300].tolist()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (far / len(x) @ axes[:, ::-1][:, :4] / values[::-1][:4] ** 0.5)[:300]
    found = np.array([by_id[k].whitened for k in range(300)])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-8)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert fit_whitening(frame, 32).axes.shape == (6, 5), "a direction without variance gives no component"

    frame.select("vec_id", "embedding").write.parquet(f"{tmp_path}/embeddings.parquet")
    digest = whitened_embeddings(spark, str(tmp_path)).where("vec_id = 3").orderBy("component").collect()
    assert [r.component for r in digest] == [1, 2, 3, 4, 5] and digest[0].n == len(x)
    assert digest[0].deviation == (far[3] ** 2).sum()


def test_no_usable_vectors(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<float>")
    assert fit_whitening(rows) is None
    rows.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
    uneven = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    with pytest.raises(ValueError, match="different lengths"):
        fit_whitening(uneven)
