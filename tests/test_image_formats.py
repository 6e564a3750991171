"""PNG and JPEG files against the JVM's decoder, and folders that mix them."""

import os
import struct
import zlib

import numpy as np
import pytest

from lensfold.functions.images import PNG_PASSES, PNG_SIGNATURE, MissingDecoder, decode_image, decode_png, jpeg_problem
from lensfold.functions import images
from lensfold.sources.images import read_images


def chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def filtered(px, kinds):
    """Rows of 8-bit pixels, each coded with the filter type given for it."""
    h, w, c = px.shape
    wide = np.zeros((h + 1, w + 1, c), dtype=int)
    wide[1:, 1:] = px
    out = b""
    for y in range(h):
        kind = kinds[y % len(kinds)]
        row = [kind]
        for x in range(w):
            for ch in range(c):
                left, up, corner = (int(v) for v in (wide[y + 1, x, ch], wide[y, x + 1, ch], wide[y, x, ch]))
                estimate = left + up - corner
                nearest = min((left, up, corner), key=lambda v: abs(estimate - v))
                row.append((int(px[y, x, ch]) - [0, left, up, (left + up) // 2, nearest][kind]) % 256)
        out += bytes(row)
    return out


def png(px, kinds=(0,), interlaced=False):
    h, w, c = px.shape
    parts = [px[y::dy, x::dx] for x, y, dx, dy in PNG_PASSES] if interlaced else [px]
    raw = b"".join(filtered(p, kinds) for p in parts if p.size)
    header = struct.pack(">IIBBBBB", w, h, 8, {1: 0, 3: 2, 4: 6}[c], 0, 0, int(interlaced))
    return PNG_SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def jpeg(spark, path, color, size=16):
    jvm = spark.sparkContext._jvm
    picture = jvm.java.awt.image.BufferedImage(size, size, jvm.java.awt.image.BufferedImage.TYPE_INT_RGB)
    for y in range(size):
        for x in range(size):
            picture.setRGB(x, y, color)
    assert jvm.javax.imageio.ImageIO.write(picture, "jpg", jvm.java.io.File(path))
    with open(path, "rb") as fh:
        return fh.read()


def test_png_filters_match_the_jvm_decoder(spark, scratch_dir):
    rng = np.random.default_rng(5)
    cases = {}
    for channels in (1, 3, 4):
        for kinds in [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)]:
            for interlaced in (False, True):
                name = f"{channels}-{len(cases)}.png"
                px = rng.integers(0, 256, (9, 13, channels))
                cases[name] = png(px, kinds, interlaced)
                with open(os.path.join(scratch_dir, name), "wb") as fh:
                    fh.write(cases[name])
                want = np.repeat(px, 3, axis=2) if channels == 1 else px[:, :, :3]
                np.testing.assert_array_equal(decode_png(cases[name]), want)
    rows = read_images(spark, scratch_dir, "*.png").collect()
    assert len(rows) == len(cases)
    for row in rows:
        assert bytes(row["data"]) == decode_png(cases[os.path.basename(row["path"])]).tobytes(), row["path"]


def test_jpeg_must_have_its_end(spark, scratch_dir, monkeypatch):
    data = jpeg(spark, os.path.join(scratch_dir, "a.jpg"), 0x336699)
    assert jpeg_problem(data) is None
    assert jpeg_problem(data + b"padding") is None
    for cut in (3, 10, len(data) // 2, len(data) - 1):
        assert "end marker" in jpeg_problem(data[:cut])
    assert jpeg_problem(b"\xff\xd8\xff\xd9") == "JPEG without image data"
    # A sound file must not count as a bad one because a decoder is missing.
    monkeypatch.setattr(images, "_PIL", None)
    with pytest.raises(MissingDecoder):
        decode_image(data)
