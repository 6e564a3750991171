"""Image jobs against slow, direct re-computations of the same definitions."""

import math
import struct
import zlib

import numpy as np
import pandas as pd
import pytest

from lensfold.functions import images
from lensfold.functions.images import DecodeError, decode_image, decode_png, resize_rgb
from lensfold.jobs import images as jobs
from lensfold.operators.inference import PooledLinearNetwork, embed_images
from tests.compare import duckdb_frame
from lensfold.jobs.files import IMAGE_FILES_SQL


def naive_cubic(x, a=-0.5):
    x = abs(x)
    if x < 1:
        return (a + 2) * x**3 - (a + 3) * x**2 + 1
    if x < 2:
        return a * x**3 - 5 * a * x**2 + 8 * a * x - 4 * a
    return 0.0


def naive_pass(line, out_size):
    """One resampling pass over a 1-D list of values, pixel by pixel."""
    n = len(line)
    scale = n / out_size
    fs = max(scale, 1.0)
    res = []
    for o in range(out_size):
        center = (o + 0.5) * scale
        lo = max(int(center - 2 * fs + 0.5), 0)
        hi = min(int(center + 2 * fs + 0.5), n)
        ws = [naive_cubic((i - center + 0.5) / fs) for i in range(lo, hi)]
        tot = sum(ws)
        v = sum(w / tot * line[i] for w, i in zip(ws, range(lo, hi)))
        res.append(min(255, max(0, math.floor(v + 0.5))))
    return res


def naive_resize(px, h, w):
    H, W, _ = px.shape
    tmp = np.zeros((H, w, 3))
    for y in range(H):
        for c in range(3):
            tmp[y, :, c] = naive_pass(list(px[y, :, c].astype(float)), w) if W != w else px[y, :, c]
    out = np.zeros((h, w, 3))
    for x in range(w):
        for c in range(3):
            out[:, x, c] = naive_pass(list(tmp[:, x, c]), h) if H != h else tmp[:, x, c]
    return out.astype(np.uint8)


@pytest.fixture(scope="module")
def sample_images(sf):
    rows = duckdb_frame(sf, f"SELECT path, content FROM ({IMAGE_FILES_SQL}) ORDER BY path")
    good = []
    for path, content in zip(rows["path"], rows["content"]):
        try:
            good.append((path, decode_image(bytes(content))))
        except DecodeError:
            pass
    return good


def test_resize_matches_naive(sample_images):
    for _, px in sample_images[:4]:
        for h, w in [(32, 32), (7, 5), (px.shape[0] * 2, px.shape[1] + 3)]:
            assert np.abs(resize_rgb(px, h, w).astype(int) - naive_resize(px, h, w).astype(int)).max() <= 1


def test_embed_images_matches_formula(spark, sf, sample_images):
    models = duckdb_frame(sf, "SELECT * FROM models WHERE model_id = 2")
    m = models.iloc[0]
    wts = np.asarray(m["weights"], dtype=np.float64).reshape(int(m["output_width"]), -1)
    got = jobs.embed_images(spark, sf).toPandas().set_index("path")
    assert len(got) == len(sample_images)
    for path, px in sample_images[:12]:
        t = naive_resize(px, 32, 32).astype(np.float64) / 127.5 - 1.0
        pooled = [t[gy * 8 : gy * 8 + 8, gx * 8 : gx * 8 + 8, c].mean() for gy in range(4) for gx in range(4) for c in range(3)]
        ref = np.maximum(np.asarray(m["bias"]) + wts @ np.asarray(pooled), 0)
        np.testing.assert_allclose(np.asarray(got.loc[path, "embedding"]), ref, rtol=1e-3, atol=1e-4)


def test_decode_images_rows(spark, sf, sample_images):
    got = jobs.decode_images(spark, sf).toPandas().set_index("path")
    files = duckdb_frame(sf, f"SELECT path FROM ({IMAGE_FILES_SQL})")
    assert len(got) == len(files)
    for path, px in sample_images[:10]:
        row = got.loc[path]
        assert (row["height"], row["width"], row["channels"]) == (px.shape[0], px.shape[1], 3)
        assert bytes(row["data"]) == px.tobytes()
    bad = got[got["height"].isna()]
    assert bad["data"].isna().all() and bad["error"].notna().all()
    assert len(bad) == len(files) - len(sample_images)


def test_pixel_channel_means(spark, sf, sample_images):
    got = {r["label"]: r for r in jobs.pixel_channel_means(spark, sf).collect()}
    sums = {}
    for path, px in sample_images:
        label = path.split("/")[-2]
        s = sums.setdefault(label, [0, 0, np.zeros(3)])
        s[0] += 1
        s[1] += px.shape[0] * px.shape[1]
        s[2] += px.reshape(-1, 3).sum(axis=0)
    assert set(got) == set(sums)
    for label, (n, pixels, rgb) in sums.items():
        r = got[label]
        assert (r["images"], r["pixels"]) == (n, pixels)
        np.testing.assert_allclose([r["mean_r"], r["mean_g"], r["mean_b"]], rgb / pixels, rtol=1e-12)


def _png(rows, width, height, ctype=2, depth=8):
    def chunk(k, b):
        return struct.pack(">I", len(b)) + k + b + struct.pack(">I", zlib.crc32(k + b) & 0xFFFFFFFF)

    raw = b"".join(b"\x00" + r for r in rows)
    return (
        b"\x89PNG\r\n\x1a\n"
        + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, ctype, 0, 0, 0))
        + chunk(b"IDAT", zlib.compress(raw))
        + chunk(b"IEND", b"")
    )


def test_decoder_edge_cases():
    good = _png([bytes([1, 2, 3, 4, 5, 6])], 2, 1)
    assert decode_png(good).tolist() == [[[1, 2, 3], [4, 5, 6]]]
    with pytest.raises(DecodeError):
        decode_image(good[:-12])  # cut before the end chunk
    with pytest.raises(DecodeError):
        decode_image(b"")
    with pytest.raises(DecodeError):
        decode_image(b"plain text saved with an image name")
    gray16 = _png([bytes([0x12, 0x34, 0xAB, 0xCD])], 2, 1, ctype=0, depth=16)
    assert decode_png(gray16).tolist() == [[[0x12] * 3, [0xAB] * 3]]


def test_pixel_path_equals_scaled_path(spark, sf, sample_images):
    from lensfold.functions.images import normalize
    from lensfold.operators.inference import load_network

    for model_id, size in [(1, 224), (2, 32), (3, 8)]:
        net = load_network(spark, f"{sf}/models.parquet", model_id)
        batch = np.stack([resize_rgb(px, size, size) for _, px in sample_images[:9]])
        scaled = np.stack([normalize(b, net.scale, net.offset) for b in batch])
        if net.layout == "NCHW":
            scaled = scaled.transpose(0, 3, 1, 2)
        np.testing.assert_allclose(net.predict_pixels(batch), net.predict(scaled), rtol=1e-5, atol=1e-6)


def test_few_images_are_in_memory_at_once():
    """Made-up encoded images: a batch of them leaves the Python worker in small portions of pixels."""
    png = images.PIXELS_SIGNATURE + struct.pack(">II", 1, 1) + b"\x01\x02\x03"
    batch = pd.Series([png] * 100)
    sizes = [len(part) for part in images._decode_resize_udf.func(iter([(batch, pd.Series([224] * 100), pd.Series([224] * 100))]))]
    assert sum(sizes) == 100 and max(sizes) <= images.IMAGES_AT_ONCE
    pixels = pd.Series([bytes(range(48))] * 100)
    sizes = [len(part) for part in images._normalize_udf.func(iter([(pixels, pd.Series([127.5] * 100), pd.Series([-1.0] * 100))]))]
    assert sum(sizes) == 100 and max(sizes) <= images.IMAGES_AT_ONCE


def test_images_are_processed_once_when_bad_ones_are_left_out(spark):
    """Made-up contents: a filter on the error must not repeat the decoding, resizing or inference."""
    files = spark.createDataFrame([("a", b"not an image")], "path string, content binary")
    net = PooledLinearNetwork("tiny", 4, 4, "NHWC", 1.0, 0.0, 1, [1.0, 1.0, 1.0], [0.0])
    resized = files.select("path", images.decode_resized("content", 4, 4).alias("found")).where("found.error IS NULL").select("found.data")
    embedded = embed_images(files, net, output="found").where("found.error IS NULL").select("found.features")
    for df in (resized, embedded):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1 and df.count() == 0
