"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Each bit position of a fingerprint gets a non-zero vector of ``radius + 1``
bits.  For each non-zero vector v there is one table, whose mask keeps the
positions with an odd inner product with v.  The vectors of up to ``radius``
positions always leave some v orthogonal to all of them, so two fingerprints
that differ in at most ``radius`` bits agree under some mask: no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.llm.components import connected_components
from lensfold.session import stable

BITS = 64
SEED = 42
#: Fingerprints compared with each other at once; fuller buckets are split by further masks.
BUCKET_SIZE = 64
#: Bits set in each byte value, as a table of 256 rows of 8 bits.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
#: Shingles hashed at once, which bounds the memory a very long text takes.
SHINGLES_AT_ONCE = 1_000_000


def simhash(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are split at ASCII white space after lower-casing A-Z.  A bit is set
    if more than half of the shingles' XXH64 hashes have it set.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:count].tolist()
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros((8, 8), np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE], stops[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], ">u8")
        octets = hashes.view(np.uint8).reshape(-1, 8)
        if len(octets) < 2000:
            votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64).reshape(8, 8)
        else:
            votes += np.stack([np.bincount(octets[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    return int.from_bytes(np.packbits(votes.ravel() * 2 > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` of every whole text, the fingerprint as a signed long."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([simhash(text, shingle) for text in batch["text"].tolist()], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": found.view(np.int64)})

    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInPandas(compute, "doc_id long, fingerprint long")


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over ``positions`` such that any ``radius`` of them lie outside some mask."""
    tables = 2 ** (radius + 1) - 1
    vector = {p: 1 + k % tables for k, p in enumerate(positions)}
    return [sum(1 << p for p in positions if (vector[p] & v).bit_count() % 2) for v in range(1, tables + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _links_within(radius: int):
    @F.pandas_udf("array<struct<a: long, b: long>>")
    def spanning(members: pd.Series) -> pd.Series:
        """Links that connect what is connected in a bucket, at most one fewer than its members."""
        out = []
        for bucket in members:
            values = np.array(bucket, np.int64).view(np.uint64)
            near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
            found, unseen = [], set(range(len(values)))
            while unseen:
                stack = [unseen.pop()]
                while stack:
                    at = stack.pop()
                    new = [k for k in np.flatnonzero(near[at]).tolist() if k in unseen]
                    unseen.difference_update(new)
                    stack += new
                    found += [{"a": int(bucket[at]), "b": int(bucket[k])} for k in new]
            out.append(found)
        return pd.Series(out)

    return spanning


def near_fingerprints(distinct: DataFrame, radius: int = 2, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``radius`` bits.

    A bucket that holds more than ``bucket_size`` fingerprints is never compared
    as a whole: its members differ only in the bits that its mask left out, and
    further covering masks over those bits split it.  When few bits are left, a
    bucket cannot hold more than their combinations.
    """
    if bucket_size < 2 ** (radius + 1):
        raise ValueError(f"bucket_size must be at least {2 ** (radius + 1)} for radius {radius}")
    spark = distinct.sparkSession
    links = None
    level = [(0, 0)]  # the number of each table and the bits that it compares
    rows = stable(distinct.select("fingerprint", F.lit(0).alias("table")))
    while True:
        finer = []
        for parent, fixed in level:
            free = [p for p in range(BITS) if not fixed >> p & 1]
            finer += [(parent, len(finer) + k, fixed | mask) for k, mask in enumerate(covering_masks(free, radius))]
        masks = spark.createDataFrame([(p, n, _signed(m)) for p, n, m in finer], "parent int, number int, mask long")
        keyed = rows.join(F.broadcast(masks), F.col("table") == F.col("parent")).select(
            "fingerprint", F.col("number").alias("table"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")
        )
        sizes = stable(keyed.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1"))
        small = sizes.where(F.col("size") <= bucket_size)
        buckets = keyed.join(small, ["table", "key"]).groupBy("table", "key").agg(F.collect_list("fingerprint").alias("members"))
        found = buckets.select(F.inline(_links_within(radius)("members")))
        links = found if links is None else links.unionByName(found)
        large = sizes.where(F.col("size") > bucket_size)
        if large.isEmpty():
            return links
        rows = stable(keyed.join(large, ["table", "key"]).select("fingerprint", "table"))
        level = [(n, m) for _, n, m in finer]


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts without
    words (null, empty or blank) have fingerprint 0 and are linked like any
    other.  Repeated rows are returned as often as they occur.  Rows without a
    ``doc_id`` take part in links; a component of only such rows has a null id.
    """
    printed = stable(fingerprints(docs, shingle))
    distinct = stable(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    grouped = connected_components(near_fingerprints(distinct, radius))
    named = distinct.join(grouped, distinct["fingerprint"] == grouped["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.join(lowest, "component").select("fingerprint", "component_id")
    return printed.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
