"""Pixel functions: decoding, bicubic resizing and scaling of images.

These are the per-image helpers that Arrow-batched pandas UDFs run on the
executors.  PNG files are decoded with ``zlib`` and NumPy; JPEGs are decoded by the
JVM before (see ``lensfold.sources.jpegs``), or here where Pillow is installed.
Decoded images are always 8-bit RGB: gray is repeated to three channels and
alpha is dropped.

Resizing is separable cubic convolution (Keys, 1981) with ``a = -0.5`` and
half-pixel centres: the kernel is widened by the shrink factor when
shrinking, weights are renormalised at the edges, the horizontal pass runs
first, and each pass is rounded and clipped to 0-255.
"""

from __future__ import annotations

import functools
import io
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

try:
    from PIL import Image as _PIL
except ImportError:
    _PIL = None

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"
# Starts contents that Spark's image source has decoded; height, width and RGB bytes follow.
PIXELS_SIGNATURE = b"\x00decoded pixels\n"

# Channels per pixel and allowed bit depths for each PNG colour type.
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
PNG_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# The seven passes of an interlaced PNG: first column and row, column and row step.
PNG_PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]
# A JPEG marker other than a stuffed byte or a restart marker inside image data.
JPEG_MARKER = re.compile(rb"\xff+([^\x00\xff\xd0-\xd7])")


class DecodeError(ValueError):
    """Raised when bytes are not a complete image."""


class MissingDecoder(RuntimeError):
    """Raised when no decoder for a sound image is installed."""


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray:
    """Undo the row filters of one PNG image: ``rows`` start with their filter
    type, ``bpp`` is the number of bytes per pixel.

    A pixel needs its left, upper and upper left neighbours, so all pixels on a
    diagonal from lower left to upper right are restored together.
    """
    kinds, data = rows[:, 0], rows[:, 1:]
    if kinds.max() > 4:
        raise DecodeError(f"unknown PNG filter type {kinds.max()}")
    if not kinds.any():
        return data
    height, width = data.shape[0], data.shape[1] // bpp
    coded = data.reshape(height, width, bpp).astype(np.int16)
    done = np.zeros((height + 1, width + 1, bpp), dtype=np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, corner = done[y + 1, x], done[y, x + 1], done[y, x]
        to_left, to_up, to_corner = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        nearest = np.where(
            (to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner)
        )
        predicted = np.choose(kinds[y][:, None], [np.zeros_like(left), left, up, (left + up) >> 1, nearest])
        done[y + 1, x + 1] = (coded[y, x] + predicted) & 0xFF
    return done[1:, 1:].reshape(data.shape).astype(np.uint8)


def _samples(raw: bytes, start: int, height: int, width: int, channels: int, depth: int):
    """The samples of one stored image and where the next one starts."""
    stride = (width * channels * depth + 7) // 8
    end = start + height * (stride + 1)
    if len(raw) < end:
        raise DecodeError("truncated PNG data")
    stored = np.frombuffer(raw[start:end], dtype=np.uint8).reshape(height, stride + 1)
    rows = _unfilter(stored, max(1, channels * depth // 8))
    if depth >= 8:
        # Of 16-bit samples, the high byte counts.
        return rows[:, :: depth // 8].reshape(height, width, channels), end
    bits = np.unpackbits(rows, axis=1)[:, : width * depth].reshape(height, width, depth)
    return (bits @ (1 << np.arange(depth - 1, -1, -1)))[:, :, None].astype(np.uint8), end


def decode_png(data: bytes) -> np.ndarray:
    """Decode a complete PNG to an ``(height, width, 3)`` uint8 RGB array."""
    if not data.startswith(PNG_SIGNATURE):
        raise DecodeError("not a PNG file")
    pos, header, palette, idat, ended = 8, None, None, [], False
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos : pos + 8])
        body = data[pos + 8 : pos + 8 + length]
        crc = data[pos + 8 + length : pos + 12 + length]
        if len(body) < length or len(crc) < 4:
            raise DecodeError("truncated PNG chunk")
        if zlib.crc32(kind + body) & 0xFFFFFFFF != struct.unpack(">I", crc)[0]:
            raise DecodeError(f"corrupt PNG chunk {kind!r}")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos += 12 + length
    if header is None:
        raise DecodeError("PNG without header")
    if not ended:
        raise DecodeError("truncated PNG: no end chunk")
    width, height, depth, ctype, _comp, _filt, interlace = header
    if width == 0 or height == 0 or ctype not in PNG_DEPTHS or interlace > 1:
        raise DecodeError("invalid PNG header")
    if depth not in PNG_DEPTHS[ctype]:
        raise DecodeError("invalid PNG bit depth")
    channels = PNG_CHANNELS[ctype]
    stream = zlib.decompressobj()
    try:
        raw = stream.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError(f"corrupt PNG data: {exc}") from None
    if not stream.eof:
        raise DecodeError("truncated PNG data")
    if interlace:
        # A huge size in the header must not reserve memory that the data does not fill.
        if len(raw) * 8 < width * height * channels * depth:
            raise DecodeError("truncated PNG data")
        samples, start = np.empty((height, width, channels), dtype=np.uint8), 0
        for x, y, step_x, step_y in PNG_PASSES:
            part = samples[y::step_y, x::step_x]
            if part.size:
                part[:], start = _samples(raw, start, part.shape[0], part.shape[1], channels, depth)
    else:
        samples, _ = _samples(raw, 0, height, width, channels, depth)
    if ctype == 3:
        if palette is None:
            raise DecodeError("palette PNG without palette")
        if samples.max() >= len(palette):
            raise DecodeError("palette index out of range")
        return palette[samples[:, :, 0]]
    if depth < 8:
        samples = samples * np.uint8(255 // ((1 << depth) - 1))
    if channels <= 2:
        return np.repeat(samples[:, :, :1], 3, axis=2)
    return np.ascontiguousarray(samples[:, :, :3])


def jpeg_problem(data: bytes) -> str | None:
    """Null when a JPEG holds image data and its end marker, else what is missing.

    Decoders fill a file that was cut off with gray and report no error, so
    the markers are followed from segment to segment.
    """
    pos, has_image = 2, False
    while marker := JPEG_MARKER.search(data, pos):
        kind, pos = marker[1][0], marker.end()
        if kind == 0xD9:
            return None if has_image else "JPEG without image data"
        has_image |= kind == 0xDA
        pos += int.from_bytes(data[pos : pos + 2], "big")
    return "truncated JPEG: no end marker"


def decode_image(data: bytes) -> np.ndarray:
    """Decode PNG or JPEG bytes to ``(height, width, 3)`` uint8 RGB.

    A complete JPEG without Pillow raises :class:`MissingDecoder`, which stops
    the job: the file is sound, so it must not be reported as a bad one.
    """
    if data is None or len(data) == 0:
        raise DecodeError("empty content")
    data = bytes(data)
    if data.startswith(PIXELS_SIGNATURE):
        start = len(PIXELS_SIGNATURE)
        height, width = struct.unpack_from(">II", data, start)
        if not height:
            raise DecodeError("undecodable image")
        return np.frombuffer(data, np.uint8, offset=start + 8).reshape(height, width, 3)
    if data.startswith(PNG_SIGNATURE):
        try:
            return decode_png(data)
        except (ArithmeticError, LookupError, ValueError, struct.error) as exc:
            raise exc if isinstance(exc, DecodeError) else DecodeError(f"malformed PNG: {exc}") from None
    if not data.startswith(JPEG_SIGNATURE):
        raise DecodeError("not a PNG or JPEG image")
    if problem := jpeg_problem(data):
        raise DecodeError(problem)
    if _PIL is None:
        raise MissingDecoder(
            "JPEG contents need Pillow on the executors, or pass the table "
            "through lensfold.sources.jpegs.decodable first"
        )
    try:
        with _PIL.open(io.BytesIO(data)) as im:
            return np.asarray(im.convert("RGB"), dtype=np.uint8)
    except Exception as exc:
        raise DecodeError(f"undecodable image: {exc}") from None


def _cubic(x: np.ndarray, a: float = -0.5) -> np.ndarray:
    x = np.abs(x)
    return np.where(
        x < 1.0,
        ((a + 2.0) * x - (a + 3.0)) * x * x + 1.0,
        np.where(x < 2.0, (((x - 5.0) * x + 8.0) * x - 4.0) * a, 0.0),
    )


@functools.lru_cache(maxsize=256)
def cubic_weights(in_size: int, out_size: int) -> np.ndarray:
    """``(out_size, in_size)`` matrix of one separable bicubic pass: the kernel
    at the distance of every input pixel's centre from every output pixel's."""
    step = in_size / out_size
    distance = (np.arange(in_size) + 0.5) - (np.arange(out_size)[:, None] + 0.5) * step
    weights = _cubic(distance / max(step, 1.0))
    return weights / weights.sum(axis=1, keepdims=True)


def _round8(v: np.ndarray) -> np.ndarray:
    """Round half up and clip to 0-255, in place."""
    v += 0.5
    np.floor(v, out=v)
    return np.clip(v, 0, 255, out=v)


def resize_rgb(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    """Stretch an ``(h, w, 3)`` uint8 image to ``(height, width, 3)`` uint8.

    Each pass is one matrix product with a precomputed weight matrix.
    """
    h, w, c = pixels.shape
    out = pixels.astype(np.float64)
    if w != width:
        cols = out.transpose(1, 0, 2).reshape(w, -1)
        out = _round8(cubic_weights(w, width) @ cols).reshape(width, h, c).transpose(1, 0, 2)
    if h != height:
        rows = np.ascontiguousarray(out).reshape(h, -1)
        out = _round8(cubic_weights(h, height) @ rows).reshape(height, out.shape[1], c)
    return out.astype(np.uint8)


def normalize(pixels: np.ndarray, scale: float = 127.5, offset: float = -1.0) -> np.ndarray:
    """Pixel bytes to float32 ``value / scale + offset``."""
    return (pixels.astype(np.float32) / np.float32(scale) + np.float32(offset)).astype(np.float32)


# -- Spark columns --------------------------------------------------------------

#: Images whose pixels a UDF holds at once.
IMAGES_AT_ONCE = 16


def portions(batches, size: int):
    """Arrow batches of one or more columns in portions of ``size`` rows, so that what a
    task holds does not grow with its batches."""
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for start in range(0, len(columns[0]), size):
            yield tuple(column.iloc[start : start + size] for column in columns)


def _pixel_udf(returns):
    """A vectorized UDF that works through each Arrow batch a few images at a time.

    A batch is bounded by the size of what goes in.  Pixels take a hundred times the room of
    the encoded image, so they leave the Python worker in small portions.
    """

    def wrap(function):
        def run(batches):
            for columns in portions(batches, IMAGES_AT_ONCE):
                yield function(*columns)

        kind = pd.DataFrame if isinstance(returns, StructType) else pd.Series
        run.__annotations__ = {"batches": Iterator[tuple[pd.Series, ...]], "return": Iterator[kind]}
        return F.pandas_udf(run, returns)

    return wrap


DECODED_TYPE = StructType(
    [
        StructField("height", IntegerType()),
        StructField("width", IntegerType()),
        StructField("channels", IntegerType()),
        StructField("data", BinaryType()),
        StructField("error", StringType()),
    ]
)


def _try_decode(content):
    try:
        return decode_image(content), None
    except DecodeError as exc:
        return None, str(exc)


@_pixel_udf(DECODED_TYPE)
def _decode_udf(content: pd.Series) -> pd.DataFrame:
    h, w, c, data, err = [], [], [], [], []
    for blob in content:
        px, problem = _try_decode(blob)
        if px is None:
            h.append(None), w.append(None), c.append(None), data.append(None), err.append(problem)
        else:
            h.append(px.shape[0]), w.append(px.shape[1]), c.append(3), data.append(px.tobytes()), err.append(None)
    return pd.DataFrame(
        {
            "height": pd.array(h, dtype="Int32"),
            "width": pd.array(w, dtype="Int32"),
            "channels": pd.array(c, dtype="Int32"),
            "data": data,
            "error": err,
        }
    )


def decode(content) -> Column:
    """Struct of ``height, width, channels, data, error`` for encoded bytes.

    ``data`` is ``height * width * 3`` RGB bytes, rows top down; a file that
    does not decode gives null pixels and the problem in ``error``.
    """
    return _decode_udf(content if isinstance(content, Column) else F.col(content))


SIZE_TYPE = StructType(
    [StructField("height", IntegerType()), StructField("width", IntegerType()), StructField("error", StringType())]
)


@F.pandas_udf(SIZE_TYPE)
def _size_udf(content: pd.Series) -> pd.DataFrame:
    found = [_try_decode(blob) for blob in content]
    sizes = [(None, None, problem) if px is None else (*px.shape[:2], None) for px, problem in found]
    return pd.DataFrame(sizes, columns=["height", "width", "error"]).astype({"height": "Int32", "width": "Int32"})


def image_size(content) -> Column:
    """Struct of ``height, width, error`` for encoded bytes; the pixels stay in the Python worker."""
    return _size_udf(content if isinstance(content, Column) else F.col(content))


@F.pandas_udf(StringType())
def _status_udf(content: pd.Series) -> pd.Series:
    return pd.Series([_try_decode(b)[1] for b in content], dtype=object)


def decode_status(content) -> Column:
    """Null when the bytes decode as a complete image, else the problem."""
    return _status_udf(content if isinstance(content, Column) else F.col(content))


@F.pandas_udf(StringType())
def _jpeg_status_udf(content: pd.Series) -> pd.Series:
    return pd.Series([None if b is None else jpeg_problem(bytes(b)) for b in content], dtype=object)


def jpeg_status(content) -> Column:
    """Null for a complete JPEG, else what it lacks; nothing is decoded."""
    return _jpeg_status_udf(content if isinstance(content, Column) else F.col(content))


def rgb_pixels(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Pixels of Spark's image source, which are gray, BGR or BGRA, as RGB."""
    pixels = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    return np.repeat(pixels, 3, axis=2) if channels == 1 else pixels[:, :, 2::-1]


@_pixel_udf(BinaryType())
def _pixel_content_udf(data: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
    out = []
    for blob, h, w, c in zip(data, height, width, channels):
        found = h is not None and h > 0
        body = rgb_pixels(blob, h, w, c).tobytes() if found else b""
        out.append(PIXELS_SIGNATURE + struct.pack(">II", *((h, w) if found else (0, 0))) + body)
    return pd.Series(out, dtype=object)


def pixel_content(data, height, width, channels) -> Column:
    """What Spark's image source returns, in a form that the functions for encoded bytes take."""
    return _pixel_content_udf(*[x if isinstance(x, Column) else F.col(x) for x in (data, height, width, channels)])


IMAGE_STATS_TYPE = StructType(
    [
        StructField("height", IntegerType()),
        StructField("width", IntegerType()),
        StructField("sum_r", LongType()),
        StructField("sum_g", LongType()),
        StructField("sum_b", LongType()),
    ]
)


@F.pandas_udf(IMAGE_STATS_TYPE)
def _stats_udf(content: pd.Series) -> pd.DataFrame:
    rows = []
    for blob in content:
        px, _ = _try_decode(blob)
        if px is None:
            rows.append((None, None, None, None, None))
        else:
            sums = px.reshape(-1, 3).sum(axis=0, dtype=np.int64)
            rows.append((px.shape[0], px.shape[1], int(sums[0]), int(sums[1]), int(sums[2])))
    cols = list(zip(*rows)) if rows else [[]] * 5
    return pd.DataFrame(
        {
            "height": pd.array(cols[0], dtype="Int32"),
            "width": pd.array(cols[1], dtype="Int32"),
            "sum_r": pd.array(cols[2], dtype="Int64"),
            "sum_g": pd.array(cols[3], dtype="Int64"),
            "sum_b": pd.array(cols[4], dtype="Int64"),
        }
    )


def image_stats(content) -> Column:
    """Struct of ``height, width`` and per-channel pixel sums; nulls when the
    bytes do not decode.  Only these numbers leave the Python worker."""
    return _stats_udf(content if isinstance(content, Column) else F.col(content))


@_pixel_udf(BinaryType())
def _resize_udf(data: pd.Series, height: pd.Series, width: pd.Series, to_h: pd.Series, to_w: pd.Series) -> pd.Series:
    out = []
    for blob, h, w, th, tw in zip(data, height, width, to_h, to_w):
        if blob is None:
            out.append(None)
            continue
        px = np.frombuffer(blob, dtype=np.uint8).reshape(int(h), int(w), 3)
        out.append(resize_rgb(px, int(th), int(tw)).tobytes())
    return pd.Series(out, dtype=object)


def resize(data, height, width, to_height: int = 224, to_width: int = 224) -> Column:
    """RGB bytes of an ``height x width`` image stretched to the target size."""
    c = [x if isinstance(x, Column) else F.col(x) for x in (data, height, width)]
    return _resize_udf(c[0], c[1], c[2], F.lit(to_height), F.lit(to_width))


@_pixel_udf(ArrayType(FloatType()))
def _normalize_udf(data: pd.Series, scale: pd.Series, offset: pd.Series) -> pd.Series:
    out = []
    for blob, s, o in zip(data, scale, offset):
        out.append(None if blob is None else normalize(np.frombuffer(blob, dtype=np.uint8), s, o))
    return pd.Series(out, dtype=object)


def normalize_pixels(data, scale: float = 127.5, offset: float = -1.0) -> Column:
    """RGB bytes to float32 ``value / scale + offset`` in height, width,
    channel order."""
    d = data if isinstance(data, Column) else F.col(data)
    return _normalize_udf(d, F.lit(float(scale)), F.lit(float(offset)))


RESIZED_TYPE = StructType([StructField("data", BinaryType()), StructField("error", StringType())])


@_pixel_udf(RESIZED_TYPE)
def _decode_resize_udf(content: pd.Series, to_h: pd.Series, to_w: pd.Series) -> pd.DataFrame:
    data, errors = [], []
    for blob, th, tw in zip(content, to_h, to_w):
        px, problem = _try_decode(blob)
        if px is None:
            data.append(None), errors.append(problem)
        else:
            data.append(resize_rgb(px, int(th), int(tw)).tobytes()), errors.append(None)
    return pd.DataFrame({"data": data, "error": errors})


def decode_resized(content, height: int = 224, width: int = 224) -> Column:
    """Struct of ``data`` (RGB bytes stretched to ``height x width``) and
    ``error``, decoding and resizing in one pass over the encoded bytes."""
    c = content if isinstance(content, Column) else F.col(content)
    # Marked so, it runs once: Spark would repeat the whole work for a filter on ``error``.
    return _decode_resize_udf.asNondeterministic()(c, F.lit(height), F.lit(width))
