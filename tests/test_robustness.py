"""Malformed inputs end up as reported rows, and values survive storage."""

import os
import struct
import zlib

import pytest

from lensfold.functions.images import PNG_SIGNATURE, DecodeError, decode_image
from lensfold.functions.vectors import widen_array
from lensfold.sources.storage import read_csv, write_csv


def chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


@pytest.mark.parametrize(
    "header",
    [
        b"short",
        struct.pack(">IIBBBBB", 2, 2, 3, 2, 0, 0, 0),  # no such bit depth
        struct.pack(">IIBBBBB", 2, 2, 0, 0, 0, 0, 0),
        struct.pack(">IIBBBBB", 2, 2, 8, 9, 0, 0, 0),  # no such colour type
    ],
)
def test_malformed_png_is_a_decode_error(header):
    # Made-up files with deliberately wrong header fields.
    data = PNG_SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(bytes(64))) + chunk(b"IEND", b"")
    with pytest.raises(DecodeError):
        decode_image(data)


def test_csv_keeps_outer_spaces(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t.csv")
    write_csv(spark.createDataFrame([(" Red Pear ", 1.5)], "label string, x double"), target)
    assert [tuple(r) for r in read_csv(spark, target, schema="label string, x double").collect()] == [(" Red Pear ", 1.5)]


def test_widening_refuses_longer_arrays(spark):
    rows = spark.createDataFrame([([1.0, 2.0],), ([1.0],), (None,)], "features array<float>")
    assert [tuple(r) for r in widen_array(rows, "features", width=2).collect()] == [(1.0, 2.0), (1.0, None), (None, None)]
    with pytest.raises(Exception, match="more than 1 values"):
        widen_array(rows, "features", width=1).collect()
