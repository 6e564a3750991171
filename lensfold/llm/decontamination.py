"""Search for benchmark items inside training documents.

Documents are compared with each item in windows of the item's own size.  The most
similar window lines up with the item at a shared word shingle or lies between
two that do, so only those get a SimHash.  An index over blocks of the items' fingerprints finds
every window within the Hamming radius, and the similarity of the
shingles, weighted by how often they occur, decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lensfold.llm.tables import broadcast_if_small, let, saved

BITS, BLOCKS = 64, 8
BLOCK_BITS = BITS // BLOCKS
#: Up to this many rows (about 40 MB) are broadcast; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def shingle_hashes(text: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words in order.

    Words are lower-cased and split at anything but letters and digits.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - (size - 1))
        hashed = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, size)))
        return F.when(F.size(words) >= size, hashed).otherwise(F.array().cast("array<long>"))

    return let(words, hashes)


def simhash_of(rows: DataFrame, *group: str) -> DataFrame:
    """One ``fingerprint`` per group: the bits set in over half of the column ``hash``."""
    votes = [F.sum(F.shiftright("hash", bit).bitwiseAND(F.lit(1))).alias(f"bit{bit}") for bit in range(BITS)]
    counted = rows.groupBy(*group).agg(F.count("*").alias("n"), *votes)
    place = [1 << bit if bit < 63 else -(1 << 63) for bit in range(BITS)]
    bits = [F.when(F.col(f"bit{bit}") * 2 > F.col("n"), F.lit(place[bit]).cast("long")).otherwise(F.lit(0).cast("long")) for bit in range(BITS)]
    return counted.select(*group, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def _blocks(fingerprint: str) -> Column:
    mask = F.lit((1 << BLOCK_BITS) - 1)
    return F.array(*[F.shiftrightunsigned(fingerprint, BLOCK_BITS * k).bitwiseAND(mask) for k in range(BLOCKS)])


def block_index(items: DataFrame, radius: int) -> DataFrame:
    """``item, item_fingerprint, block, value``: every value that a block may have.

    Of fingerprints at most ``radius`` bits apart, some block is at most
    ``radius // BLOCKS`` bits apart, so looking up each block loses none.
    """
    near = [d for d in range(1 << BLOCK_BITS) if d.bit_count() <= radius // BLOCKS]
    blocks = items.select("item", F.col("fingerprint").alias("item_fingerprint"), F.posexplode(_blocks("fingerprint")).alias("block", "own"))
    change = F.explode(F.array(*map(F.lit, near))).alias("change")
    return blocks.select("*", change).select("item", "item_fingerprint", "block", F.col("own").bitwiseXOR(F.col("change")).alias("value"))


def _with_starts_between(pairs: DataFrame, similarity: float) -> Column:
    """``begins`` of each row in order, and the starts between neighbours that may be more similar than both.

    Words put into or taken out of a copy shift its parts against each other, and the best window
    can lie between them.  A window needs ``similarity * size`` shared shingles.  Between two
    neighbours it has at most ``2 * size`` less their distance, so wider gaps hold none.
    """
    enough = pairs["n_shared"] >= similarity * pairs["size"]
    widest = (2 - similarity) * pairs["size"]

    def filled(begins: Column) -> Column:
        def up_to_next(begin: Column, at: Column) -> Column:
            after = F.get(begins, at + 1)
            return F.sequence(begin, F.when(enough & (after - begin <= widest), after - 1).otherwise(begin))

        return F.flatten(F.transform(begins, up_to_next))

    return let(F.sort_array(pairs["begins"]), filled)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8, radius: int = 23
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, first_word, n_words, distance, similarity``.

    One row per document and item, for the most similar window.  ``docs`` has
    ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are
    ignored.  At a similarity of 0.8 about 10 of 64 fingerprint bits differ, give or take
    3, so the default ``radius`` leaves room for over four deviations.  Null and
    empty texts match nothing, nor do items of fewer than ``shingle`` words.
    Repeated rows and items change nothing.  Texts that share an ``item_id``, or have none, are
    searched one by one and reported in one row, for the best of them.  Documents without an
    identifier are left out.
    """
    texts_of_items = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.collect_set(F.struct("item_id")).alias("ids"))
    items = saved(texts_of_items.select(F.monotonically_increasing_id().alias("item"), "text", "ids"), "items")
    known = items.select("item", shingle_hashes(F.col("text"), shingle).alias("hashes"))
    known = saved(known.select("item", F.size("hashes").alias("size"), F.posexplode("hashes").alias("place", "hash")), "item-shingles")

    # Where each item would have to begin for one of its shingles to lie where the document has it.
    texts = docs.where("doc_id IS NOT NULL")
    hashed = texts.select("doc_id", F.posexplode(shingle_hashes(F.col("text"), shingle)).alias("at", "hash"))
    lookup = broadcast_if_small(known, MAX_BROADCAST_ROWS)
    begin = F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("begin")
    places = hashed.join(lookup, "hash").select("doc_id", "item", "size", "at", begin)
    pairs = places.groupBy("doc_id", "item", "size").agg(F.collect_set("begin").alias("begins"), F.size(F.collect_set("at")).alias("n_shared"))
    begins = F.explode(_with_starts_between(pairs, similarity)).alias("begin")
    lined_up = pairs.select("doc_id", "item", begins, "size")
    wanted = saved(lined_up.groupBy("doc_id").agg(F.collect_list(F.struct("item", "begin", "size")).alias("wanted")), "item-windows")

    # The shingles of those windows.
    found = texts.select("doc_id", "text").join(wanted.withColumnRenamed("doc_id", "wanted_id"), F.col("doc_id") == F.col("wanted_id"))

    def cut(hashes: Column) -> Column:
        return F.transform(
            "wanted",
            lambda w: F.struct(
                w["item"].alias("item"), w["begin"].alias("begin"), F.slice(hashes, w["begin"] + 1, w["size"]).alias("hashes")
            ),
        )

    windows = found.select("doc_id", F.inline(let(shingle_hashes(F.col("text"), shingle), cut))).distinct()
    key = ["doc_id", "item", "begin"]
    shingles = saved(windows.select(*key, F.explode("hashes").alias("hash")), "window-shingles")

    # Windows within the radius of their item.
    index = block_index(simhash_of(known, "item"), radius)
    blocks = simhash_of(shingles, *key).select(*key, "fingerprint", F.posexplode(_blocks("fingerprint")).alias("block", "value"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))).alias("distance")
    near = blocks.join(index, ["item", "block", "value"]).select(*key, distance).where(F.col("distance") <= radius).distinct()

    # Their exact similarity: shared over joint shingle occurrences.
    in_window = shingles.groupBy(*key, "hash").agg(F.count("*").alias("here"))
    in_item = known.groupBy("item", "hash").agg(F.count("*").alias("there"))
    shared = in_window.join(in_item, ["item", "hash"]).groupBy(*key).agg(F.sum(F.least("here", "there")).alias("shared"))
    lengths = shingles.groupBy(*key).agg(F.count("*").alias("n_here"))
    item_lengths = known.groupBy("item").agg(F.count("*").alias("n_there"))
    alike = near.join(shared, key).join(lengths, key).join(item_lengths, "item")
    alike = alike.withColumn("similarity", F.col("shared") / (F.col("n_here") + F.col("n_there") - F.col("shared")))
    best = F.max(F.struct("similarity", (-F.col("distance")).alias("closeness"), (-F.col("begin")).alias("early"), "n_here")).alias("best")
    return (
        alike.where(F.col("similarity") >= similarity)
        .join(items.select("item", F.inline("ids")), "item")
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select(
            "doc_id",
            "item_id",
            (-F.col("best.early")).alias("first_word"),
            (F.col("best.n_here") + (shingle - 1)).alias("n_words"),
            (-F.col("best.closeness")).alias("distance"),
            F.col("best.similarity").alias("similarity"),
        )
    )
