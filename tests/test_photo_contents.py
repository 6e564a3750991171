"""JPEG contents of tables, archives of any size, and features kept by content."""

import datetime as dt
import hashlib
import io
import os
import random
import struct
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from lensfold.functions.images import JPEG_SIGNATURE, decode_image, normalize, resize_rgb
from lensfold.jobs import files, images
from lensfold.operators.inference import PooledLinearNetwork, load_network
from lensfold.sources.archives import extract_members
from lensfold.sources.images import read_images
from lensfold.sources.jpegs import decodable
from lensfold.sources.zip_source import read_zip


@pytest.fixture(scope="module")
def photo_folder(sf, tmp_path_factory):
    """The input tables with camera photos, nearly all JPEGs, in the place of the landing folder."""
    folder = tmp_path_factory.mktemp("photos")
    for name in os.listdir(sf):
        source = "photo_files.parquet" if name == "image_files.parquet" else name
        os.symlink(f"{sf}/{source}", folder / name)
    return str(folder)


def listed(spark, folder):
    rows = spark.read.parquet(f"{folder}/image_files.parquet").collect()
    return {r["path"]: bytes(r["content"]) for r in rows if r["length"] and (n := r["path"].split("/")[-1]).endswith(".jpg") and n[0] not in "_."}


def complete(content):
    return content.startswith(b"\x89PNG") or content.startswith(JPEG_SIGNATURE) and content.rstrip(b"\0").endswith(b"\xff\xd9")


def test_jpeg_contents_decode_like_files(spark, photo_folder, scratch_dir):
    contents = listed(spark, photo_folder)
    names = {}
    for n, (path, content) in enumerate(contents.items()):
        if content.startswith(JPEG_SIGNATURE):
            names[f"{n}.jpg"] = path
            with open(f"{scratch_dir}/{n}.jpg", "wb") as file:
                file.write(content)
    want = {names[r["path"].split("/")[-1]]: r for r in read_images(spark, scratch_dir).collect()}
    got = {r["path"]: r for r in images.decode_images(spark, photo_folder).collect()}
    assert set(got) == set(contents) and len(want) > 50
    for path, row in got.items():
        assert (row["error"] is None) == complete(contents[path])
        assert row["label"] == path.split("/")[-2]
        if row["error"] is None:
            expected = bytes(want[path]["data"]) if path in want else decode_image(contents[path]).tobytes()
            assert bytes(row["data"]) == expected and len(expected) == row["height"] * row["width"] * 3


def test_other_columns_stay_with_their_photo(spark, photo_folder):
    table = spark.read.parquet(f"{photo_folder}/image_files.parquet")
    rows = table.select(F.lit(None).cast("string").alias("none"), "modificationTime", "length", F.col("path").alias("row number"), "content")
    twice = rows.unionByName(rows)
    assert decodable(twice).drop("content").exceptAll(twice.drop("content")).isEmpty()
    assert decodable(twice).count() == twice.count()


def test_jobs_on_jpeg_contents(spark, photo_folder):
    contents = listed(spark, photo_folder)
    decoded = {r["path"]: np.frombuffer(r["data"], np.uint8).reshape(r["height"], r["width"], 3) for r in images.decode_images(spark, photo_folder).collect() if r["data"]}
    net = load_network(spark, f"{photo_folder}/models.parquet", 2)
    for row in images.embed_images(spark, photo_folder).collect():
        x = normalize(resize_rgb(decoded[row["path"]], net.input_height, net.input_width))
        np.testing.assert_allclose(row["embedding"], net.predict(x[None])[0], rtol=1e-4, atol=1e-4)
    resized = {r["path"]: bytes(r["data"]) for r in images.resize_images(spark, photo_folder, 32, 24).collect()}
    assert resized == {path: resize_rgb(px, 32, 24).tobytes() for path, px in decoded.items()}
    sizes = {}
    for path in contents:
        sizes.setdefault(path.split("/")[-2], []).append(decoded[path].shape if path in decoded else None)
    for row in images.image_dimensions(spark, photo_folder).collect():
        own = [s for s in sizes[row["label"]] if s]
        assert (row["files"], row["decoded"]) == (len(sizes[row["label"]]), len(own))
        if own:
            assert (row["min_height"], row["max_width"]) == (min(s[0] for s in own), max(s[1] for s in own))
            assert row["mean_height"] == pytest.approx(np.mean([s[0] for s in own]))
    bad = {r["path"] for r in files.validate_image_files(spark, photo_folder).where("reason = 'undecodable'").collect()}
    assert bad == set(contents) - set(decoded)


def test_normalized_pixels(spark, sf):
    contents = listed(spark, sf)
    rows = images.normalize_pixels(spark, sf).limit(20).collect()  # one tensor has 150,528 values
    for row in rows:
        want = normalize(resize_rgb(decode_image(contents[row["path"]]), 224, 224))
        np.testing.assert_array_equal(np.asarray(row["tensor"], np.float32), want.ravel())
    assert len(rows) == 20


def test_one_archive_is_read_by_several_tasks(spark, scratch_dir):
    """An archive that starts beyond 2 GiB, with damaged members, one of them stored twice."""
    random.seed(1)
    path, small = f"{scratch_dir}/all photos.zip", io.BytesIO()
    with zipfile.ZipFile(small, "w") as archive:
        archive.writestr("folder/", b"")
        for n in range(1000):
            archive.writestr(f"Red Pear {n % 7}/x{n}.jpg", random.randbytes(2000), (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)[n % 2])
        with pytest.warns(UserWarning):
            archive.writestr("Red Pear 0/x0.jpg", b"later")
        archive.writestr("notes.txt", b"no photo")
    body = bytearray(small.getvalue())
    for member in ("Red Pear 2/x2.jpg", "Red Pear 3/x3.jpg"):  # one stored, one deflated
        at = body.find(member.encode()) + len(member)
        body[at + 100 : at + 110] = bytes(10)
    with open(path, "wb") as file:
        file.truncate(2_200_000_000)
        file.seek(2_200_000_000)
        file.write(body)
    members = read_zip(spark, path, bytes_per_task=500_000)
    assert members.select(F.spark_partition_id()).distinct().count() >= 4
    got = {r["member"]: (r["length"], r["content"], r["problem"] is None) for r in members.collect()}
    whole = spark.createDataFrame([(path, bytes(body))], "path string, content binary")
    want = {r["member"]: (r["length"], r["content"], r["problem"] is None) for r in extract_members(whole).collect()}
    assert got == want and len(got) == 1001 and [v[2] for v in got.values()].count(False) == 2
    assert got["Red Pear 0/x0.jpg"][1] == b"later"
    assert read_zip(spark, path, "*.txt").count() == 1


def test_folder_of_archives(spark, scratch_dir):
    with zipfile.ZipFile(f"{scratch_dir}/a.zip", "w") as archive:
        archive.writestr("x/1.jpg", b"1")
    with open(f"{scratch_dir}/b.zip", "wb") as file:
        file.write(b"no archive")
    rows = {r["archive"].split("/")[-1]: r for r in read_zip(spark, scratch_dir).collect()}
    assert rows["a.zip"]["content"] == b"1" and rows["a.zip"]["problem"] is None
    assert rows["b.zip"]["member"] is None and "not a readable ZIP" in rows["b.zip"]["problem"]


class CountingNetwork(PooledLinearNetwork):
    """Writes down how many images it is applied to."""

    def __init__(self, log):
        super().__init__("counting", 4, 4, "NHWC", 1.0, 0.0, 1, np.eye(3).ravel(), np.zeros(3))
        self.log = log

    def _linear(self, x):
        with open(self.log, "a") as file:
            file.write("x" * len(x))
        return super()._linear(x)


def jpeg_size(content):
    """Height and width from the frame header."""
    at = 2
    while content[at + 1] not in (0xC0, 0xC1, 0xC2):
        at += 2 + struct.unpack(">H", content[at + 2 : at + 4])[0]
    return struct.unpack(">HH", content[at + 5 : at + 9])
