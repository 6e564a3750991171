"""Jobs across extraction runs, uploads and layers, against direct computation."""

import io
import zipfile

import numpy as np
import pytest

from lensfold.functions.images import decode_image, resize_rgb
from lensfold.jobs import archives, images, pca
from lensfold.jobs.features import CLEAN_FEATURES_SQL
from lensfold.jobs.files import IMAGE_FILES_SQL
from lensfold.operators.inference import LayeredNetwork
from lensfold.sources.archives import extract_members, unpack_into
from tests.compare import duckdb_frame


def matrix(column):
    return np.stack([np.asarray(v, dtype=np.float64) for v in column])


def test_inner_layer(spark, sf):
    files = duckdb_frame(sf, IMAGE_FILES_SQL).set_index("path")
    layers = spark.read.parquet(f"{sf}/network_layers.parquet").orderBy("layer_id").collect()
    got = images.embed_inner_layer(spark, sf).toPandas().set_index("path")
    for path in sorted(got.index)[:10]:
        px = resize_rgb(decode_image(files.loc[path, "content"]), 32, 32) / 127.5 - 1
        geometry = spark.read.parquet(f"{sf}/models.parquet").where("model_id = 2").head()
        side = 32 // geometry["grid"]
        cells = px.reshape(geometry["grid"], side, geometry["grid"], side, 3).mean(axis=(1, 3)).reshape(-1, 3)
        x = (cells if geometry["layout"] == "NHWC" else cells.T).ravel()
        for layer in layers[:2]:
            x = np.maximum(np.reshape(layer["weights"], (-1, len(x))) @ x + layer["bias"], 0)
        np.testing.assert_allclose(got.loc[path, "features"], x, rtol=1e-3, atol=1e-3)
    scores = LayeredNetwork(geometry, layers, "classes").predict_pixels(np.zeros((2, 32, 32, 3), dtype=np.uint8))
    np.testing.assert_allclose(scores.sum(axis=1), 1, rtol=1e-5)
    with pytest.raises(ValueError, match="no layer"):
        LayeredNetwork(geometry, layers, "absent")


def test_reduced_table_is_sound(spark, sf):
    got = pca.check_reduced_table(spark, sf).toPandas().set_index("path")
    clean = duckdb_frame(sf, CLEAN_FEATURES_SQL).set_index("path")
    assert set(got.index) == set(clean.index)
    assert got[["features_width", "vector_width", "pca_width"]].drop_duplicates().values.tolist() == [[1280, 1280, 200]]
    assert all(got.loc[p, "last_value"] == clean.loc[p, "features"][-1] for p in got.index)


def test_training_set_without_leaks(spark, sf):
    got = pca.leak_free_training_set(spark, sf).toPandas().set_index("path").sort_index()
    want = duckdb_frame(
        sf,
        f"SELECT c.path, features, left(sha256(content), 1) IN ('0', '1', '2') AS test FROM ({CLEAN_FEATURES_SQL}) c "
        "JOIN image_files i ON i.path = c.path WHERE label IS NOT NULL",
    ).set_index("path").sort_index()
    assert list(got.index) == list(want.index)
    assert ((got["split"] == "test") == want["test"]).all()
    x = matrix(want["features"])
    values, axes = np.linalg.eigh(np.cov(x[~want["test"].to_numpy(dtype=bool)], rowvar=False))
    values, axes = values[::-1], axes[:, ::-1]
    live = min(200, int((values > 1e-9 * values[0]).sum()))
    scores = matrix(got["scores"])
    assert scores.shape[1] == live
    np.testing.assert_allclose(np.abs(scores), np.abs(x @ axes[:, :live]), rtol=1e-6, atol=1e-8 * np.linalg.norm(x, axis=1).max())


def test_drift_of_saved_axes(spark, sf):
    rows = duckdb_frame(
        sf,
        "SELECT extracted_at::TIMESTAMP::DATE AS run, path, arg_max(features, extracted_at) AS features FROM image_features "
        "WHERE len(features) = 1280 AND len(list_filter(features, lambda x: NOT isfinite(x))) = 0 GROUP BY ALL",
    )
    saved = pca.fit_first_runs(spark, sf)
    axes = saved.axes[:, : saved.live_axes(200)]
    got = {r["run"]: r for r in pca.saved_pca_drift(spark, sf).collect()}
    runs = {run.date() if hasattr(run, "date") else run: matrix(part["features"]) for run, part in rows.groupby("run")}
    assert set(got) == set(runs)
    for run, x in runs.items():
        centred = x - x.mean(axis=0)
        total = (centred**2).sum()
        best = (np.linalg.svd(centred, compute_uv=False)[: axes.shape[1]] ** 2).sum() / total
        assert got[run]["images"] == len(x)
        assert got[run]["kept"] == pytest.approx(((centred @ axes) ** 2).sum() / total, rel=1e-6)
        assert got[run]["best"] == pytest.approx(best, rel=1e-6)
        assert got[run]["kept"] <= got[run]["best"] <= 1


def test_unpack_into_folder_made_up(spark):
    def archive(members):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as z:
            for name, content in members:
                z.writestr(name, content)
        return buffer.getvalue()

    columns = "path string, modificationTime long, length long, content binary"
    uploads = spark.createDataFrame(
        [
            ("a.zip", 5, 0, archive([("P/1.jpg", b"a1"), ("P/2.jpg", b"a2"), ("P/", b"")])),
            ("b.zip", 5, 0, archive([("P/2.jpg", b"b2")])),
            ("c.zip", 1, 0, archive([("P/2.jpg", b"c2"), ("P/3.jpg", b"c3")])),
        ],
        columns,
    )
    files = spark.createDataFrame([("file:/r/P/1.jpg", 9, 3, b"old"), ("file:/r/P/0.jpg", 9, 4, b"kept")], columns)
    got = unpack_into(files, uploads, extract_members(uploads), "file:/r")
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        [
            ("file:/r/P/0.jpg", None, 4, b"kept"),
            ("file:/r/P/1.jpg", "a.zip", 2, b"a1"),
            ("file:/r/P/2.jpg", "b.zip", 2, b"b2"),
            ("file:/r/P/3.jpg", "c.zip", 2, b"c3"),
        ],
        key=lambda r: r,
    )


def test_unpacked_folder_has_one_row_per_path(spark, sf):
    got = archives.unpack_into_folder(spark, sf).select("path", "archive", "length", "content").toPandas()
    assert got["path"].is_unique
    assert (got["content"].map(len) == got["length"]).all()
    before = duckdb_frame(sf, "SELECT path FROM image_files")
    assert set(before["path"]) <= set(got["path"]) and got["archive"].notna().any()
