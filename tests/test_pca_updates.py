"""Principal axes that follow the extraction runs, and the number of components to keep."""

import numpy as np
from pyspark.sql import functions as F

from lensfold.jobs import pca
from lensfold.jobs.features import CLEAN_FEATURES_SQL
from lensfold.operators.pca import pca_fit
from lensfold.operators.pca_updates import PCAState, chance_eigenvalues
from tests.compare import duckdb_frame


def table(spark, x):
    return spark.createDataFrame([(row.tolist(),) for row in x], "features array<double>")


def test_added_and_removed_rows(spark, scratch_dir):
    rng = np.random.default_rng(2)
    x = rng.normal(50, 1, (300, 6)) * [1, 2, 3, 5, 8, 13]
    PCAState.of(table(spark, x[:200])).save(spark, f"{scratch_dir}/state")
    state = PCAState.load(spark, f"{scratch_dir}/state").updated(table(spark, x[200:]), table(spark, x[:50]))
    want, got = pca_fit(table(spark, x[50:])), state.fit()
    assert state.rows == 250
    np.testing.assert_allclose(got.eigenvalues, want.eigenvalues, rtol=1e-9)
    np.testing.assert_allclose(got.axes, want.axes, atol=1e-9)
    np.testing.assert_allclose(got.mean, want.mean, rtol=1e-12)


def test_axes_after_each_run(spark, sf, scratch_dir):
    got = pca.update_saved_pca(spark, sf, scratch_dir).toPandas()
    again = pca.update_saved_pca(spark, sf, scratch_dir).toPandas()
    assert got.drop(columns="loadings").equals(again.drop(columns="loadings"))
    days = sorted(got["run"].unique())
    assert len(days) == 3
    for day in days:
        clean = duckdb_frame(sf, CLEAN_FEATURES_SQL.replace("image_features", f"(SELECT * FROM image_features WHERE extracted_at::DATE <= DATE '{day}')"))
        x = np.stack([np.asarray(v, dtype=np.float64) for v in clean["features"]])
        values, axes = np.linalg.eigh(np.cov(x, rowvar=False))
        values, axes = values[::-1], axes[:, ::-1]
        own = got[got["run"] == day].sort_values("component")
        assert set(own["images"]) == {len(x)} and len(own) == min(200, len(x) - 1)
        np.testing.assert_allclose(own["eigenvalue"], values[: len(own)], atol=1e-9 * values[0])
        np.testing.assert_allclose(own["ratio"], values[: len(own)] / values.sum(), atol=1e-9)
        first = own["loadings"].iloc[0]
        assert max(first, key=abs) > 0
        np.testing.assert_allclose(np.abs(first), np.abs(axes[:, 0]), atol=1e-6)


def test_chance_level_equals_shuffled_columns():
    rng = np.random.default_rng(4)
    for rows, width in ((400, 60), (40, 60)):
        x = rng.exponential(1, (rows, width)) * np.linspace(1, 3, width)
        shuffled = [np.linalg.eigvalsh(np.cov(rng.permuted(x, axis=0), rowvar=False))[::-1] for _ in range(200)]
        want = np.mean(shuffled, axis=0)
        got = chance_eigenvalues(x.var(axis=0, ddof=1), rows, draws=200)
        np.testing.assert_allclose(got, want, rtol=0.05, atol=0.001 * want[0])


def test_number_of_components(spark, sf, monkeypatch):
    """Made-up features with four directions of variance beyond the noise."""
    rng = np.random.default_rng(6)
    x = rng.normal(0, 1, (500, 30)) + rng.normal(0, 3, (500, 4)) @ np.linalg.qr(rng.normal(size=(30, 4)))[0].T
    monkeypatch.setattr(pca, "_clean", lambda *_: table(spark, x))
    got = pca.choose_components(spark, sf).orderBy("component").toPandas()
    assert got["keep"].tolist() == [True] * 4 + [False] * 26
    assert got["noise"].is_monotonic_decreasing
    np.testing.assert_allclose(got["eigenvalue"], np.linalg.eigvalsh(np.cov(x, rowvar=False))[::-1])


def test_score_quartiles(spark, sf):
    clean = duckdb_frame(sf, CLEAN_FEATURES_SQL)
    x = np.stack([np.asarray(v, dtype=np.float64) for v in clean["features"]])
    fit = pca_fit(table(spark, x))
    got = pca.approx_score_quantiles(spark, sf).orderBy("component").toPandas()
    assert len(got) == 10
    for component, scores in enumerate((x @ fit.axes[:, :10]).T):
        want = np.quantile(scores, [0.25, 0.5, 0.75], method="inverted_cdf")
        np.testing.assert_allclose(got.loc[component, ["q25", "q50", "q75"]].astype(float), want, rtol=1e-6, atol=1e-9)


def test_reduced_scores_join_every_stored_row(spark, sf):
    stored = spark.read.parquet(f"{sf}/image_features.parquet")
    reduced = {r["path"]: r["pca200"] for r in pca.reduce_features(spark, sf).select("path", "pca200").collect()}
    got = pca.attach_reduced_features(spark, sf)
    assert got.drop("pca200").exceptAll(stored).isEmpty()
    assert got.count() == stored.where(F.col("path").isin(list(reduced))).count() > len(reduced)
    for row in got.select("path", "pca200").collect():
        np.testing.assert_allclose(row["pca200"], reduced[row["path"]])
