"""Removal of passages that other documents hold as well.

Texts are cut into chunks where a gear rolling hash of the last 16 bytes is the smallest
within a window.  The cuts depend on nothing but the bytes around them, so a passage
has the same chunks wherever it stands, whatever was inserted before it, and every window holds one.
Chunks are compared by digest, and neighbouring repeated chunks form passages.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType
from pyspark.sql.window import Window

from lensfold.llm.tables import saved

#: One random 16-bit number per byte value.
GEAR = np.random.default_rng(7).integers(0, 1 << 16, 256, np.uint16)
#: Bytes that the rolling hash looks back on, the last one included.
MEMORY = 16
#: Bytes handled at once, which bounds the memory a very long text takes.
BYTES_AT_ONCE = 1_000_000


def chunk_ends(text: bytes, window: int) -> np.ndarray:
    """Ends of the chunks of ``text``, at most ``window`` bytes apart and never inside a character."""
    found = [np.array([len(text)])]
    for at in range(0, len(text), BYTES_AT_ONCE):
        begin = max(0, at - MEMORY + 1)
        part = np.frombuffer(text[begin : at + BYTES_AT_ONCE + window], np.uint8)
        rolling = GEAR[part]
        for step in (1, 2, 4, 8):  # now the last 2, 4, 8 and 16 bytes; older ones have left the 16 bits
            shifted = rolling[:-step] << np.uint16(step)
            rolling[step:] += shifted
        # Of equal hashes in a window, the last one counts.
        order = (rolling[:-1].astype(np.int64) << 32) - np.arange(len(part) - 1)
        order[(part[1:] & 0xC0) == 0x80] = 1 << 62
        lowest, width = order[at - begin :], 1
        if len(lowest) < window:
            break
        while width < window:
            step = min(width, window - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        found.append(begin + 1 + (-lowest & 0xFFFFFFFF))
    return np.unique(np.concatenate(found))


def chunks(docs: DataFrame, window: int = 40) -> DataFrame:
    """``doc_id, start, length, digest`` of every chunk of every whole text, in bytes of UTF-8.

    Chunks overlap: one that ends within ``window`` bytes takes in what follows, up to that length.  So no
    short chunk, such as a single common word, counts as repeated on its own.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            ids, starts, lengths, digests = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                octets = text.encode()
                ends = chunk_ends(octets, window)
                begins = np.concatenate(([0], ends[:-1]))
                ends = np.minimum(np.maximum(ends, begins + window), len(octets))
                following = np.frombuffer(octets + b" ", np.uint8)
                for _ in range(3):  # back to the last whole character
                    ends = ends - ((following[ends] & 0xC0) == 0x80)
                ids.append(np.full(len(ends), doc_id, np.int64))
                starts.append(begins)
                lengths.append(ends - begins)
                digests += [digest(octets[i:j]) for i, j in zip(begins.tolist(), ends.tolist())]
            if ids:
                columns = {"doc_id": np.concatenate(ids), "start": np.concatenate(starts), "length": np.concatenate(lengths)}
                yield pd.DataFrame(columns | {"digest": np.array(digests, np.uint64).view(np.int64)})

    source = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text != ''")
    return source.mapInPandas(cut, "doc_id long, start int, length int, digest long")


def repeated_passages(docs: DataFrame, min_bytes: int = 96) -> DataFrame:
    """Passages of at least ``min_bytes`` that a document with a smaller ``doc_id`` holds too.

    Returns ``doc_id, start, length, first_doc_id``: where the passage lies in
    the text's UTF-8 bytes, and the document that is the first to hold most of its chunks.
    Repetition within one document is left alone, so the first
    document keeps its copy.  Every shared passage of ``min_bytes`` (32 or more) has a whole chunk in it and is found.
    Long ones can fall short of the true ones by less than a chunk at each end; where that could
    decide about ``min_bytes``, the bytes themselves are compared.  Null and empty texts have no passages; rows without a
    ``doc_id`` are not searched; repeated rows with one identifier report each passage once.
    """
    if min_bytes < 2 * MEMORY:
        raise ValueError(f"passages need at least {2 * MEMORY} bytes")
    # A passage's first bytes aside, it then has room for a window, which holds a cut, and for the chunk from there.
    pieces = chunks(docs, (min_bytes - MEMORY) // 2)
    holders = pieces.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc_id"), F.min_by("start", "doc_id").alias("first_start"), F.max("doc_id").alias("last_doc_id")
    )
    shared = saved(holders.where("first_doc_id < last_doc_id").drop("last_doc_id"), "shared-chunks")
    copies = pieces.join(shared, "digest").where("doc_id > first_doc_id").drop("digest")

    passages = _joined(
        copies,
        F.mode("first_doc_id", True).alias("first_doc_id"),
        F.max(F.struct("first_doc_id", (-F.col("start")).alias("rank"), "start", "length", "first_start")).alias("latest"),
    )
    passages = saved(passages, "passages")
    long = passages.where(F.col("length") >= min_bytes).select("doc_id", "start", "length", "first_doc_id")
    found = long.unionByName(_measured(docs, passages.where(F.col("length") < min_bytes), min_bytes))
    return _joined(found, F.max_by("first_doc_id", "length").alias("first_doc_id"))


def _joined(spans: DataFrame, *others: Column) -> DataFrame:
    """Spans of a document that touch or overlap as one, with aggregates of their ``others``."""
    in_order = Window.partitionBy("doc_id").orderBy("start")
    before = F.max(F.col("start") + F.col("length")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce(F.col("start") > before, F.lit(True))
    runs = spans.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(in_order))
    length = F.max(F.col("start") + F.col("length")) - F.min("start")
    return runs.groupBy("doc_id", "run").agg(F.min("start").alias("start"), length.alias("length"), *others).drop("run")


SPAN_TYPE = StructType().add("start", IntegerType()).add("length", IntegerType())


def common_span(own: bytes, start: int, stop: int, other: bytes) -> tuple[int, int]:
    """Start and length of the longest stretch around ``own[start:stop]`` that ``other`` holds, in whole characters."""
    best, at = (start, 0), other.find(own[start:stop])
    while at >= 0:  # more than once where a phrase repeats
        before = len(os.path.commonprefix([own[:start][::-1], other[:at][::-1]]))
        shared = own[start - before : start] + os.path.commonprefix([own[start:], other[at:]])
        whole = shared.decode("utf-8", "ignore").encode()
        best = max(best, (start - before + shared.find(whole), len(whole)), key=lambda span: span[1])
        at = other.find(own[start:stop], at + 1)
    return best


def _measured(docs: DataFrame, passages: DataFrame, min_bytes: int) -> DataFrame:
    """Those of ``passages`` that reach ``min_bytes`` when their bytes are compared with the first document's."""

    @F.pandas_udf("array<binary>")
    def surroundings(texts: pd.Series, places: pd.Series) -> pd.Series:
        found = []
        for text, own in zip(texts, places):
            octets = text.encode()
            found.append([octets[max(0, at - 2 * min_bytes) : at + 2 * min_bytes] for at in own])
        return pd.Series(found, dtype="object")

    @F.pandas_udf(SPAN_TYPE)
    def measure(own: pd.Series, at: pd.Series, size: pd.Series, other: pd.Series) -> pd.DataFrame:
        spans = []
        for text, place, n, first in zip(own, at, size, other):
            before = min(place, 2 * min_bytes)
            start, length = common_span(text, before, before + n, first)
            spans.append((place - before + start, length))
        return pd.DataFrame(spans, columns=["start", "length"], dtype="int32")

    pairs = passages.select(
        "doc_id",
        F.col("latest.start").alias("at"),
        F.col("latest.length").alias("size"),
        "latest.first_doc_id",
        F.col("latest.first_start").alias("first_at"),
    )
    places = pairs.select("doc_id", "at").unionByName(pairs.select(F.col("first_doc_id").alias("doc_id"), F.col("first_at").alias("at")))
    # A document has no more places than chunks.
    places = saved(places.groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("places")), "places")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text != ''").join(places, "doc_id")
    around = texts.select("doc_id", F.explode(F.arrays_zip(F.col("places").alias("at"), surroundings("text", "places").alias("bytes"))).alias("part"))
    around = saved(around.select("doc_id", "part.at", "part.bytes").distinct(), "surroundings")
    first = around.select(F.col("doc_id").alias("first_doc_id"), F.col("at").alias("first_at"), F.col("bytes").alias("first_bytes"))
    compared = pairs.join(around, ["doc_id", "at"]).join(first, ["first_doc_id", "first_at"])
    spans = compared.select("doc_id", "first_doc_id", measure("bytes", "at", "size", "first_bytes").alias("span"))
    return spans.where(F.col("span.length") >= min_bytes).select("doc_id", "span.start", "span.length", "first_doc_id").distinct()


def drop_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with ``passages`` cut out of ``text``; other columns and null texts stay as they are."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans):
            if text is not None and own is not None:
                octets, at, kept = text.encode(), 0, []
                for span in sorted(own, key=lambda s: s["start"]):
                    kept.append(octets[at : span["start"]])
                    at = max(at, span["start"] + span["length"])
                text = b"".join([*kept, octets[at:]]).decode()
            out.append(text)
        return pd.Series(out, dtype="object")

    spans = passages.groupBy(F.col("doc_id").alias("passage_doc_id")).agg(
        F.collect_list(F.struct("start", "length")).alias("passage_spans")
    )
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    joined = whole.join(spans, F.col("doc.doc_id") == F.col("passage_doc_id"), "left")
    new_text = cut(F.col("doc.text"), F.col("passage_spans"))
    return joined.select(*[new_text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
