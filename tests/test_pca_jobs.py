"""PCA jobs agree with a brute-force NumPy decomposition of the clean rows."""

import numpy as np
import pytest

from lensfold.jobs import pca as jobs
from lensfold.jobs.features import CLEAN_FEATURES_SQL
from lensfold.operators.linalg import sum_partials
from lensfold.operators.pca import pca_fit, sign_axes
from tests.compare import duckdb_frame


@pytest.fixture(scope="module")
def exact(sf):
    clean = duckdb_frame(sf, CLEAN_FEATURES_SQL)
    x = np.stack([np.asarray(v, dtype=np.float64) for v in clean["features"]])
    cov = np.cov(x, rowvar=False)
    w, v = np.linalg.eigh(cov)
    w, v = w[::-1], sign_axes(v[:, ::-1])
    live = int((w > w[0] * 1e-10).sum())
    return {"paths": list(clean["path"]), "x": x, "w": w, "v": v, "live": live, "total": np.trace(cov)}


def test_variance_shares(spark, sf, exact):
    got = jobs.pca_variance_shares(spark, sf).orderBy("component").toPandas()
    assert len(got) == 1280
    np.testing.assert_allclose(got["ratio"].to_numpy(), exact["w"] / exact["total"], rtol=1e-6, atol=1e-12)
    assert (np.diff(got["ratio"].to_numpy()) <= 1e-15).all()


def test_loadings(spark, sf, exact):
    got = jobs.pca_loadings(spark, sf).where("component <= 20").toPandas()
    live = min(20, exact["live"])
    for c in range(1, live + 1):
        rows = got[got.component == c].sort_values("position")
        np.testing.assert_allclose(rows["loading"].to_numpy(), exact["v"][:, c - 1], rtol=1e-6, atol=1e-9)


def test_cumulative_and_kept(spark, sf, exact):
    curve = jobs.cumulative_variance_curve(spark, sf).orderBy("component").toPandas()
    ref = np.cumsum(exact["w"]) / exact["total"]
    np.testing.assert_allclose(curve["cumulative"].to_numpy(), ref, rtol=1e-6)
    assert abs(curve["cumulative"].iloc[-1] - 1) < 1e-9
    kept = {r["components"]: r["share"] for r in jobs.variance_kept(spark, sf).collect()}
    assert kept[50] == pytest.approx(ref[49], rel=1e-6) and kept[200] == pytest.approx(ref[199], rel=1e-6)
    need = {r["threshold"]: r["components"] for r in jobs.components_for_variance(spark, sf).collect()}
    for t, k in need.items():
        assert k == int(np.argmax(ref >= t - 1e-9)) + 1


def test_scores_and_reduce(spark, sf, exact):
    got = jobs.reduce_features(spark, sf).toPandas().set_index("path")
    live = min(200, exact["live"])
    for i, p in enumerate(exact["paths"]):
        ref = exact["x"][i] @ exact["v"][:, :200]
        norm = np.linalg.norm(exact["x"][i])
        np.testing.assert_allclose(np.asarray(got.loc[p, "pca200"])[:live], ref[:live], rtol=1e-6, atol=1e-9 * norm)
        np.testing.assert_array_equal(np.asarray(got.loc[p, "vector_features"]), exact["x"][i])
    long = jobs.pca_scores(spark, sf).where("component <= 3").toPandas()
    first = long[long.component == 1].set_index("path")["score"]
    np.testing.assert_allclose(first.loc[exact["paths"]].to_numpy(), exact["x"] @ exact["v"][:, 0], rtol=1e-6)


def test_route_a_matches_route_b(spark, sf, exact):
    got = jobs.reduce_wide_table(spark, sf).toPandas().set_index("path")
    live = min(50, exact["live"])
    for i, p in enumerate(exact["paths"]):
        ref = exact["x"][i] @ exact["v"][:, :50]
        norm = np.linalg.norm(exact["x"][i])
        np.testing.assert_allclose(np.asarray(got.loc[p, "features"])[:live], ref[:live], rtol=1e-6, atol=1e-9 * norm)


def test_reconstruction_error(spark, sf, exact):
    got = jobs.pca_reconstruction_error(spark, sf).toPandas().set_index("path")
    c = exact["x"] - exact["x"].mean(axis=0)
    v = exact["v"][:, :200]
    r = c - c @ v @ v.T
    err = (r * r).sum(axis=1)
    sq = (c * c).sum(axis=1)
    np.testing.assert_allclose(got.loc[exact["paths"], "error"].to_numpy(), err, rtol=1e-6, atol=1e-9 * sq.max())


def test_fit_rejects_bad_input(spark):
    one = spark.createDataFrame([([1.0, 2.0],)], "features array<double>")
    with pytest.raises(ValueError):
        pca_fit(one)
    ragged = spark.createDataFrame([([1.0, 2.0],), ([1.0],), ([3.0, 1.0],)], "features array<double>")
    with pytest.raises(ValueError):
        pca_fit(ragged)
    nan = spark.createDataFrame([([1.0, float("nan")],), ([1.0, 2.0],)], "features array<double>")
    with pytest.raises(ValueError):
        pca_fit(nan)


def test_pca_by_hand(spark):
    # Four rows whose axes are the identity: scores equal the inputs.
    df = spark.createDataFrame([([12.0, 5.0],), ([8.0, 5.0],), ([10.0, 6.0],), ([10.0, 4.0],)], "features array<double>")
    fit = pca_fit(df)
    np.testing.assert_allclose(fit.axes, np.eye(2), atol=1e-12)
    np.testing.assert_allclose(fit.ratios(), [0.8, 0.2], rtol=1e-12)


def test_assembled_vectors(spark, sf):
    from tests.compare import assert_same

    assert_same(jobs.assembled_vectors(spark, sf), duckdb_frame(sf, jobs.ASSEMBLED_VECTORS_SQL), key=["path"], rel=0, abs_=0)


def test_approx_pca(spark, sf, exact):
    got = jobs.approx_pca(spark, sf).orderBy("component").toPandas()
    assert list(got["component"]) == list(range(1, 21))
    w = exact["w"]
    np.testing.assert_allclose(got["ratio"].to_numpy(), w[:20] / exact["total"], atol=1e-3)
    for c in range(20):
        a = np.asarray(got["loadings"].iloc[c])
        assert abs(np.linalg.norm(a) - 1) < 1e-6
        gap = min(abs(w[c] - w[c - 1]) / w[c] if c else 1, abs(w[c] - w[c + 1]) / w[c])
        if gap >= 0.05:
            assert abs(a @ exact["v"][:, c]) >= 0.99


def test_iterative_top_components(spark, sf, exact):
    got = jobs.iterative_top_components(spark, sf).orderBy("component").toPandas()
    w, v = exact["w"], exact["v"]
    assert len(got) == 8 and got["passes"].nunique() == 1 and got["passes"].iloc[0] <= 500
    np.testing.assert_allclose(got["eigenvalue"].to_numpy(), w[:8], rtol=1e-6)
    for c in range(8):
        gap = min(abs(w[c] - w[c - 1]) / w[c] if c else 1, abs(w[c] - w[c + 1]) / w[c])
        if gap >= 0.01:
            np.testing.assert_allclose(np.asarray(got["loadings"].iloc[c]), v[:, c], atol=1e-4)


def test_score_with_saved_pca(spark, sf):
    import datetime as dt

    cut = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
    rows = duckdb_frame(
        sf,
        "SELECT path, features, extracted_at FROM image_features WHERE features IS NOT NULL AND len(features) = 1280 "
        "AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0 "
        "AND extracted_at < TIMESTAMPTZ '2025-08-01 00:00:00+00'",
    )
    rows = rows.sort_values("extracted_at").drop_duplicates("path", keep="last")
    x = np.stack([np.asarray(v, dtype=np.float64) for v in rows["features"]])
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    w, v = w[::-1], sign_axes(v[:, ::-1])
    live = int((w > w[0] * 1e-10).sum())
    got = jobs.score_with_saved_pca(spark, sf).toPandas()
    clean = duckdb_frame(sf, CLEAN_FEATURES_SQL).set_index("path")
    assert len(got) == len(clean) and cut
    for p, s in zip(got["path"], got["scores"]):
        f = np.asarray(clean.loc[p, "features"], dtype=np.float64)
        np.testing.assert_allclose(np.asarray(s)[: min(live, 200)], (f @ v[:, :200])[: min(live, 200)], rtol=1e-6, atol=1e-9 * np.linalg.norm(f))


def test_export_reduced_csv(spark, sf, exact):
    got = jobs.export_reduced_csv(spark, sf).toPandas().set_index("path")
    assert list(got.columns[:2]) == ["label", "pc0"] and got.shape[1] == 1 + 200
    live = min(200, exact["live"])
    for i, p in enumerate(exact["paths"]):
        ref = exact["x"][i] @ exact["v"][:, :200]
        row = got.loc[p, [f"pc{j}" for j in range(live)]].to_numpy(dtype=float)
        np.testing.assert_allclose(row, ref[:live], rtol=1e-6, atol=1e-9 * np.linalg.norm(exact["x"][i]))


def test_matrix_sum_never_gathers_many_parts(spark):
    # 40 partitions with at most 3 parts per group take four rounds; a larger group would raise.
    rows = spark.range(0, 200, numPartitions=40).selectExpr("array(double(id), double(id % 7)) AS x")
    x = np.array([[i, i % 7] for i in range(200)], dtype=float)

    def partial(batches):
        stacked = [np.stack(pdf["x"].to_numpy()) for pdf in batches if len(pdf)]
        return sum(part.T @ part for part in stacked) if stacked else None

    np.testing.assert_allclose(sum_partials(rows, partial, (2, 2), symmetric=True, fan_in=3), x.T @ x)
