"""Recursive scans of a real folder tree with awkward names."""

import contextlib
import io
import os

from lensfold.sources.files import list_files, scan_binary_files


def make_tree(root):
    # Made-up files: odd extensions, hidden names, an empty file, a nested
    # folder and folder names with spaces and URL-special characters.
    files = {
        "Red Pear/a.jpg": b"aaa",
        "Red Pear/deep/b.jpg": b"bb",
        "p+q%/c.jpg": b"c",
        "k=v/d.jpg": b"dddd",
        "Red Pear/A.JPG": b"x",
        "Red Pear/a.jpeg": b"x",
        "Red Pear/_a.jpg": b"x",
        "Red Pear/.a.jpg": b"x",
        "Red Pear/empty.jpg": b"",
        "Red Pear/notes.txt": b"item 1",
        "root.jpg": b"r",
    }
    for rel, data in files.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(data)


def test_scan_binary_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "Test")
    make_tree(root)
    rows = {r["path"].split("/Test/")[1]: r for r in scan_binary_files(spark, root).collect()}
    assert set(rows) == {"Red Pear/a.jpg", "Red Pear/deep/b.jpg", "p+q%/c.jpg", "k=v/d.jpg", "root.jpg"}
    assert rows["Red Pear/deep/b.jpg"]["label"] == "deep"
    assert rows["root.jpg"]["label"] == "Test"
    assert rows["p+q%/c.jpg"]["label"] == "p+q%"
    assert rows["k=v/d.jpg"]["label"] == "k=v"
    assert bytes(rows["Red Pear/a.jpg"]["content"]) == b"aaa"


def test_list_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "Test")
    make_tree(root)
    listed = list_files(spark, root)
    names = {r["name"] for r in listed.collect()}
    assert {"notes.txt", "A.JPG", "a.jpeg", "a.jpg", "b.jpg"} <= names
    assert not {"_a.jpg", ".a.jpg", "empty.jpg"} & names
    assert "content" not in listed.columns
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        listed.explain()
    read_schema = [line for line in buf.getvalue().splitlines() if "ReadSchema" in line]
    assert read_schema and all("content" not in line.split("ReadSchema")[1] for line in read_schema)


def test_tasks_list_the_same_files_as_a_scan(spark, scratch_dir):
    root = os.path.join(scratch_dir, "Test")
    make_tree(root)
    # Made-up places that scans pass over or enter in spite of their names.
    for place in ("_tmp/e.jpg", ".cache/f.jpg", "_k=v/g.jpg", "Red Pear/h.jpg._COPYING_"):
        os.makedirs(os.path.dirname(f"{root}/{place}"), exist_ok=True)
        with open(f"{root}/{place}", "wb") as fh:
            fh.write(b"x")
    for options in ({}, {"below": True}, {"glob": "*.jpg"}):
        scanned = sorted(map(tuple, list_files(spark, root, **options).collect()))
        by_tasks = list_files(spark, root, by_tasks=True, **options)
        assert sorted(map(tuple, by_tasks.collect())) == scanned and scanned
        # The names are rows of stored tables, not files known to the driver.
        assert not by_tasks.inputFiles()
    assert [r["name"] for r in list_files(spark, root, recursive=False, by_tasks=True).collect()] == ["root.jpg"]


def _png(pixels):
    import struct
    import zlib

    h, w, _ = pixels.shape

    def chunk(k, b):
        return struct.pack(">I", len(b)) + k + b + struct.pack(">I", zlib.crc32(k + b) & 0xFFFFFFFF)

    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(h))
    return (
        b"\x89PNG\r\n\x1a\n"
        + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
        + chunk(b"IDAT", zlib.compress(raw))
        + chunk(b"IEND", b"")
    )


def test_read_images_with_the_jvm_decoder(spark, scratch_dir):
    import numpy as np

    from lensfold.sources.images import read_images

    # Made-up pixels in three colour types, plus text saved as an image.
    root = os.path.join(scratch_dir, "Test")
    folder = os.path.join(root, "Red Pear+x")
    os.makedirs(folder)
    rgb = np.array([[[10, 20, 30], [40, 50, 60]]], np.uint8)
    gray = np.array([[7, 9]], np.uint8)
    rgba = np.array([[[1, 2, 3, 4], [5, 6, 7, 8]]], np.uint8)
    for name, px, ctype in [("rgb.jpg", rgb, 2), ("gray.jpg", gray[:, :, None], 0), ("rgba.jpg", rgba, 6)]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(_png_typed(px, ctype))
    with open(os.path.join(folder, "bad.jpg"), "wb") as fh:
        fh.write(b"nope")
    got = {r["path"]: r for r in read_images(spark, root).collect()}
    scanned = {r["path"] for r in scan_binary_files(spark, root).collect()}
    assert set(got) == scanned
    by_name = {p.rsplit("/", 1)[1]: r for p, r in got.items()}
    assert bytes(by_name["rgb.jpg"]["data"]) == rgb.tobytes()
    assert bytes(by_name["gray.jpg"]["data"]) == bytes([7, 7, 7, 9, 9, 9])
    assert bytes(by_name["rgba.jpg"]["data"]) == bytes([1, 2, 3, 5, 6, 7])
    assert by_name["rgb.jpg"]["label"] == "Red Pear+x"
    assert by_name["bad.jpg"]["data"] is None and by_name["bad.jpg"]["error"]


def _png_typed(pixels, ctype):
    import struct
    import zlib

    h, w = pixels.shape[:2]

    def chunk(k, b):
        return struct.pack(">I", len(b)) + k + b + struct.pack(">I", zlib.crc32(k + b) & 0xFFFFFFFF)

    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(h))
    return (
        b"\x89PNG\r\n\x1a\n"
        + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0))
        + chunk(b"IDAT", zlib.compress(raw))
        + chunk(b"IEND", b"")
    )
