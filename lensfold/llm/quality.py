"""Quality filter by the perplexity of an n-gram language model.

The model is an interpolated modified Kneser-Ney model over runs of ``ORDER``
bytes, trained on trusted text.  Its counts are tables that grow with the corpus.  Each
order is joined with its contexts and with the next shorter order, which gives
every run in the corpus its probability.  Documents are scored by joining
their runs with that table: runs that fill most of the corpus through a broadcast of
fixed size, all others through a shuffle.  Documents stay if their perplexity
lies between two quantiles of the trusted documents of their language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lensfold.llm.tables import broadcast_if_small, saved

ORDER = 5
#: At most this many of the most frequent runs (8 MB) are broadcast; the others are joined by a shuffle.
COMMON_RUNS = 500_000
#: Up to this many trusted identifiers (about 40 MB) are broadcast; more are joined by a shuffle.
MAX_BROADCAST_IDS = 2_000_000
#: Bytes handled at once, which bounds the memory a very long text takes.
BYTES_AT_ONCE = 1_000_000


def runs(text: str) -> Iterator[np.ndarray]:
    """The ``ORDER`` bytes up to each byte of ``text`` as one number, long texts in parts.

    Zero bytes stand before the text.
    """
    octets = np.frombuffer(bytes(ORDER - 1) + text.encode(), np.uint8)
    for at in range(0, len(octets) - ORDER + 1, BYTES_AT_ONCE):
        part = octets[at : at + BYTES_AT_ONCE + ORDER - 1].astype(np.int64)
        packed = part[: len(part) - ORDER + 1].copy()
        for k in range(1, ORDER):
            packed <<= 8
            packed |= part[k : len(packed) + k]
        yield packed


def _gathered(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """``parts`` joined into arrays of about ``BYTES_AT_ONCE`` numbers."""
    waiting, size = [], 0
    for part in parts:
        waiting.append(part)
        size += len(part)
        if size >= BYTES_AT_ONCE:
            yield np.concatenate(waiting)
            waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


def count_runs(texts: DataFrame) -> DataFrame:
    """``run, seen, n``: how often each run occurs in all texts, and in those to learn from.

    ``texts`` has columns ``text`` and ``learn``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for learn, own in batch.groupby("learn")["text"]:
                for part in _gathered(chain.from_iterable(map(runs, own))):
                    run, seen = np.unique(part, return_counts=True)
                    yield pd.DataFrame({"run": run, "seen": seen, "n": seen * int(learn)})

    counts = texts.where("text != ''").select("text", "learn").mapInPandas(count, "run long, seen long, n long")
    return counts.groupBy("run").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n"))


def _discount(counts: DataFrame) -> Column:
    """The modified Kneser-Ney discount of a count ``n``, from how many counts are 1, 2, 3 and 4."""
    found = dict(counts.where("n BETWEEN 1 AND 4").groupBy("n").count().collect())
    n1, n2, n3, n4 = (found.get(k, 0) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    steps = [k - (k + 1) * y * after / own if own else k * 0.5 for k, own, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    one, two, more = (min(max(step, 0.05 * k), 0.95 * k) for k, step in zip((1, 2, 3), steps))
    return F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def train(counts: DataFrame) -> DataFrame:
    """``run, seen, log``: the log probability of the last byte of each run after the others.

    ``counts`` comes from ``count_runs``.  Runs that were not learned get their
    probability from shorter ones.  No group of these joins and windows holds more than 256 rows.
    """
    counts = saved(counts, "run-counts")
    orders = [counts]
    for size in range(ORDER - 1, 0, -1):
        # Shorter runs count by how many different bytes come before them.
        end = F.col("run").bitwiseAND(F.lit((1 << 8 * size) - 1))
        shorter = orders[-1].groupBy(end.alias("run")).agg(F.count_if(F.col("n") > 0).alias("n"))
        orders.append(saved(shorter, "run-counts"))

    known = None
    for size, order in enumerate(reversed(orders), start=1):
        context = Window.partitionBy(F.shiftright("run", 8))
        discount, total = _discount(order), F.sum("n").over(context)
        shares = order.select(
            "*",
            F.coalesce(F.try_divide(F.col("n") - discount, total), F.lit(0.0)).alias("share"),
            F.coalesce(F.try_divide(F.sum(discount).over(context), total), F.lit(1.0)).alias("free"),
        )
        if known is None:
            joined = shares.withColumn("lower", F.lit(1 / 256))
        else:
            end = F.col("run").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1))
            joined = shares.withColumn("end", end).join(known.select(F.col("run").alias("end"), F.col("p").alias("lower")), "end")
        known = joined.withColumn("p", F.col("share") + F.col("free") * F.col("lower"))
    return saved(known.select("run", "seen", F.log("p").alias("log")), "run-probabilities")


def _common(model: DataFrame, most: int) -> DataFrame:
    """The most frequent runs of ``model``, at most ``most``."""
    level = F.floor(F.log2("seen") * 16)
    sizes = sorted(model.groupBy(level.alias("level")).count().collect(), reverse=True)
    lowest, total = float("inf"), 0
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        lowest = row["level"]
    return model.where(level >= lowest)


def perplexities(docs: DataFrame, model: DataFrame, common_runs: int = COMMON_RUNS) -> DataFrame:
    """``docs`` with ``perplexity`` per byte in place of ``text``; null for a null or empty text.

    ``model`` must hold every run of ``docs``, as it does when they were counted for it.
    """
    common = _common(model, common_runs).select("run", "log").toArrow().sort_by("run")
    # The first entry equals no run, so there is always one to compare with.
    table = np.append(-1, common["run"].to_numpy()), np.append(0.0, common["log"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("struct<log: double, rare: array<long>, times: array<long>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        known, logs = shared.value
        rows = []
        for text in texts:
            total, rare, times = 0.0, [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for part in runs(text or ""):
                run, n = np.unique(part, return_counts=True)
                at = np.searchsorted(known, run, "right") - 1
                found = known[at] == run
                total += float(n[found] @ logs[at[found]])
                rare.append(run[~found])
                times.append(n[~found])
            rows.append((total, np.concatenate(rare), np.concatenate(times)))
        return pd.DataFrame(rows, columns=["log", "rare", "times"])

    others = [c for c in docs.columns if c not in ("text", "perplexity")]
    scored = docs.select(
        F.struct(*others).alias("doc"), F.octet_length("text").alias("size"), score("text").alias("found"), F.monotonically_increasing_id().alias("place")
    )
    scored = saved(scored, "scored-runs")
    rare = scored.select("place", F.inline(F.arrays_zip("found.rare", "found.times"))).toDF("place", "run", "times")
    rest = rare.join(model, "run").groupBy("place").agg(F.sum(F.col("times") * F.col("log")).alias("rest"))
    total = F.col("found.log") + F.coalesce("rest", F.lit(0.0))
    perplexity = F.when(F.col("size") > 0, F.exp(-total / F.col("size")))
    narrow = scored.select("place", "doc", "size", F.struct("found.log").alias("found"))
    return narrow.join(rest, "place", "left").select(*[F.col("doc")[c].alias(c) for c in others], perplexity.alias("perplexity"))


def rate_quality(docs: DataFrame, trusted_ids: DataFrame, low: float = 0.001, high: float = 0.99) -> DataFrame:
    """One row per document: ``doc_id, lang, trusted, perplexity, kept``.

    ``trusted_ids`` names the trusted documents in a column ``doc_id``.  The model
    learns from half of them.  A document stays if its perplexity lies between
    the ``low`` quantile of the trusted documents of its language and the ``high``
    quantile of those that the model did not learn from (of all, where there are none).
    A language without trusted text, or a null one, takes the quantiles of all.
    Null and empty texts have no perplexity and do not stay.  With no text to learn
    from, nothing is judged and every other text stays.
    """
    ids = trusted_ids.select(F.col("doc_id").alias("trusted_id")).distinct().withColumn("trusted", F.lit(True))
    ids = broadcast_if_small(ids, MAX_BROADCAST_IDS)
    marked = docs.select("doc_id", "lang", "text").join(ids, F.col("doc_id") == F.col("trusted_id"), "left")
    marked = marked.select("doc_id", "lang", "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    learn = F.col("trusted") & (F.crc32(F.col("doc_id").cast("string")) % 2 != 0)
    marked = marked.withColumn("learn", F.coalesce(learn, F.lit(False)))
    rated = saved(perplexities(marked, train(count_runs(marked))), "perplexity")

    def quantile(value: Column, share: float) -> Column:
        return F.percentile_approx(value, share, 100_000)

    unseen = F.when(~F.col("learn"), F.col("perplexity"))
    bounds = [
        quantile(F.col("perplexity"), low).alias("least"),
        F.coalesce(quantile(unseen, high), quantile(F.col("perplexity"), high)).alias("most"),
    ]
    judged = rated.where("trusted AND perplexity IS NOT NULL")
    by_language = broadcast_if_small(judged.groupBy(F.col("lang").alias("language")).agg(*bounds), MAX_BROADCAST_IDS)
    overall = judged.agg(*bounds).first()
    least, most = (0.0, float("inf")) if overall["least"] is None else overall
    kept = F.col("perplexity").between(F.coalesce("least", F.lit(least)), F.coalesce("most", F.lit(most)))
    joined = rated.join(by_language, F.col("lang") == F.col("language"), "left")
    return joined.select("doc_id", "lang", "trusted", "perplexity", F.coalesce(kept, F.lit(False)).alias("kept"))
