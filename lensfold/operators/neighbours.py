"""Cosine similarity search over feature vectors.

Vectors travel as they are stored and are scaled to unit length where they are
compared; a similarity is then a dot product.  For the exact jobs, rows are packed
into stored blocks of bounded size, and each unordered pair of blocks is compared with
one matrix product.  Tasks read the blocks from storage, so no row is copied or shuffled
for its partners.  A task compares many blocks, and only each row's best ``k`` partners among
all of them (or the pairs above a threshold) leave it.

The approximate search compares only rows that share a cell of an index.
Cells are split level by level until each is small: every cell that is too
large gets its own centres from a small sample of its rows, and each row moves
to the cells of its nearest centres.  Centres travel to the rows of their own
cell only, and just the sizes of the cells are broadcast.
"""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType
from pyspark.sql.window import Window

from lensfold.session import stable

PAIR_SCHEMA = "path string, neighbour string, similarity double"
# Decimals to which similarities are compared when ranking neighbours.
TIE_DECIMALS = 12
# The squares of smaller values vanish, and with them the length of a vector.
LEAST_LENGTH = 1e-150
# Most cells that one cell is split into per level, and how many rows of a cell
# the centres of each of them are learned from.
FANOUT = 256
SAMPLE_PER_CENTRE = 32
# Rows compared with a block at once, and most blocks in one partition.
QUERIES_AT_ONCE = 2048
BLOCKS_PER_PART = 16


def _pairs_frame(paths, neighbours, sims) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "path": pd.Series(paths, dtype=object),
            "neighbour": pd.Series(neighbours, dtype=object),
            "similarity": pd.Series(sims, dtype=np.float64),
        }
    )


def unit_vectors(df: DataFrame, column: str = "features", path: str = "path") -> DataFrame:
    """``(path, u)``: the vectors that have a direction; all-zero rows are dropped.

    They keep their stored type, half as large as doubles for features, and
    :func:`_directions` scales them where they are compared.
    """
    has_length = F.greatest(F.array_max(column), -F.array_min(column)) > LEAST_LENGTH
    return df.select(F.col(path).alias("path"), F.col(column).alias("u")).where(has_length)


def _directions(vectors) -> np.ndarray:
    """Vectors as the rows of a matrix of doubles, each of unit length."""
    x = np.stack(vectors).astype(np.float64)
    x /= np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
    return x


def _best(sims: np.ndarray, names: np.ndarray, k: int):
    """Per row: indexes of the ``k`` largest similarities, ties by name."""
    out = []
    for row in sims:
        if k >= len(row):
            cand = np.arange(len(row))
        else:
            kth = np.partition(row, len(row) - k)[len(row) - k]
            cand = np.nonzero(row >= kth - 10.0 ** -TIE_DECIMALS)[0]
        cand = cand[np.isfinite(row[cand])]
        order = np.lexsort((names[cand], -np.round(row[cand], TIE_DECIMALS)))
        out.append(cand[order][:k])
    return out


def _best_pairs(sims: np.ndarray, queries: np.ndarray, names: np.ndarray, k: int) -> pd.DataFrame:
    best = _best(sims, names, k)
    i = np.repeat(np.arange(len(best)), [len(b) for b in best])
    j = np.concatenate(best).astype(int)
    return _pairs_frame(queries[i], names[j], sims[i, j])


def _keep_best(values: np.ndarray, partners: np.ndarray, sims: np.ndarray, names: np.ndarray) -> None:
    """Let the columns of ``sims``, called ``names``, compete with the partners that each row has so far.

    ``values`` and ``partners`` hold a row's best similarities and their names, best first, and are changed in place.
    """
    k = values.shape[1]
    least = values[:, -1].copy()
    many = (sims > least[:, None]).sum(axis=1) > k
    if many.any():
        least[many] = np.partition(sims[many], -k, axis=1)[:, -k]
    i, j = np.nonzero((sims >= least[:, None] - 10.0**-TIE_DECIMALS) & np.isfinite(sims))
    rows = np.unique(i)
    row = np.concatenate([np.repeat(rows, k), i])
    value = np.concatenate([values[rows].ravel(), sims[i, j]])
    partner = np.concatenate([partners[rows].ravel(), names[j]])
    order = np.lexsort((partner, -np.round(value, TIE_DECIMALS), row))
    first = order[np.searchsorted(row[order], rows)[:, None] + np.arange(k)]
    values[rows], partners[rows] = value[first], partner[first]


def _compared(a, na, b, nb, k: int | None, threshold: float | None):
    """Partners among the rows ``a`` named ``na`` and ``b`` named ``nb``, in frames of
    pairs; ``b`` is None to compare ``a`` with itself."""
    alone = b is None
    b, nb = (a, na) if alone else (b, nb)
    for start in range(0, len(a), QUERIES_AT_ONCE):
        names = na[start : start + QUERIES_AT_ONCE]
        sims = a[start : start + QUERIES_AT_ONCE] @ b.T
        if alone:
            sims[names[:, None] == nb[None, :]] = -np.inf
        if threshold is not None:
            ii, jj = np.nonzero(sims >= threshold)
            if alone:
                once = names[ii] < nb[jj]
                ii, jj = ii[once], jj[once]
            yield _pairs_frame(names[ii], nb[jj], sims[ii, jj])
            continue
        yield _best_pairs(sims, names, nb, k)
        if not alone:
            yield _best_pairs(sims.T, nb, names, k)


def _pair_job(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(pdf["lo"].iloc[0]), int(pdf["hi"].iloc[0])
        left = pdf[pdf["blk"] == lo]
        right = pdf[pdf["blk"] == hi]
        if len(left) == 0 or len(right) == 0:
            return _pairs_frame([], [], [])
        b = None if lo == hi else _directions(right["u"].to_numpy())
        found = _compared(_directions(left["u"].to_numpy()), left["path"].to_numpy(), b, right["path"].to_numpy(), k, None)
        return pd.concat(found, ignore_index=True)

    return run


def _block_pairs(rows: DataFrame, k: int) -> DataFrame:
    """Candidate pairs from rows ``(path, u, grp, blk, nblk)``; blocks pair
    only within the same ``grp``."""
    partner = F.explode(F.sequence(F.lit(0), F.col("nblk") - 1)).alias("other")
    spread = rows.select("*", partner).select(
        "grp",
        F.least("blk", "other").alias("lo"),
        F.greatest("blk", "other").alias("hi"),
        "blk",
        "path",
        "u",
    )
    return spread.groupBy("grp", "lo", "hi").applyInPandas(_pair_job(k), PAIR_SCHEMA)


def _packed(rows: DataFrame, block_rows: int) -> DataFrame:
    """Rows in stored, compressed blocks ``(blk, names, keys, size, x)`` of at most ``block_rows`` rows.

    They are packed where they lie, so this adds no shuffle and the blocks are the only copy of the
    vectors.  ``keys`` has a digest of each vector: equal ones are copies, and a vector without a
    direction has none.  A column ``at`` of whole numbers is kept as ``times``.
    """
    timed = "at" in rows.columns

    def pack(batches):
        part, blk, names, vectors, times = TaskContext.get().partitionId(), 0, [], [], []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                names.extend(batch["path"])
                vectors.extend(batch["u"])
                times.extend(batch["at"] if timed else [])
            while len(names) >= block_rows or (batch is None and names):
                # Adding 0 makes negative zeros positive, so that they count as equal.
                x = np.stack(vectors[:block_rows]) + 0
                keys = [hashlib.blake2b(v, digest_size=16).digest() if np.abs(v).max() > LEAST_LENGTH else None for v in x]
                body = pa.compress(x.tobytes(), "zstd", asbytes=True)
                block = {"blk": [(blk << 32) + part], "names": [names[:block_rows]], "keys": [keys], "size": [x.nbytes], "x": [body]}
                yield pd.DataFrame(block | ({"times": [times[:block_rows]]} if timed else {}))
                names, vectors, times, blk = names[block_rows:], vectors[block_rows:], times[block_rows:], blk + 1

    schema = "blk long, names array<string>, keys array<binary>, size long, x binary" + ", times array<long>" * timed
    return stable(rows.select("path", "u", *["at"] * timed).mapInPandas(pack, schema))


def _dealt(blocks: DataFrame) -> DataFrame:
    """Blocks in enough partitions to keep all cores busy with pairs of them, and in more only
    when a partition would hold over ``BLOCKS_PER_PART`` blocks."""
    cores, count, parts = blocks.sparkSession.sparkContext.defaultParallelism, blocks.count(), blocks.rdd.getNumPartitions()
    wanted = max(math.ceil(math.sqrt(4 * cores)), math.ceil(count / BLOCKS_PER_PART))
    if parts < min(count, wanted):
        return blocks.repartition(wanted)
    return blocks.coalesce(wanted) if parts > 2 * wanted else blocks


def _all_pairs(blocks: DataFrame, kind, k: int | None = None, threshold: float | None = None) -> DataFrame:
    """The best ``k`` partners of each row in every block, or all pairs above ``threshold``.

    ``kind`` is the type of the vectors' elements.  Where blocks have a column ``kept``, only the rows at those places take part.
    """
    kind = np.float32 if kind == FloatType() else np.float64
    kept = F.col("kept") if "kept" in blocks.columns else F.lit(None).cast("array<int>")
    blocks = _dealt(blocks).select("blk", "names", "size", "x", kept.alias("kept"))
    others = blocks.select([F.col(name).alias(f"other_{name}") for name in blocks.columns])
    # Of the two orders in which a pair of blocks meets, one counts.  It is the same for all blocks of two partitions, so
    # that these meet in one task, and alternates between partitions, so that every partition has its share.
    part, other_part = (F.col(name).bitwiseAND(F.lit(2**32 - 1)) for name in ("blk", "other_blk"))
    once = F.when(part == other_part, F.col("blk") <= F.col("other_blk")).otherwise((part < other_part) == ((part + other_part) % 2 == 1))

    def unpack(names, size, body, kept):
        names = np.asarray(names, dtype=object)
        x = np.frombuffer(pa.decompress(body, size, "zstd"), dtype=kind).reshape(len(names), -1)
        return (names, _directions(x)) if kept is None else (names[kept], _directions(x[kept]))

    def compare(batches):
        last, best = None, {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.blk != last:
                    last, (na, a) = row.blk, unpack(row.names, row.size, row.x, row.kept)
                nb, b = (na, None) if row.blk == row.other_blk else unpack(row.other_names, row.other_size, row.other_x, row.other_kept)
                if threshold is not None:
                    yield from _compared(a, na, b, nb, k, threshold)
                    continue
                for key, names in ((row.blk, na), (row.other_blk, nb)):
                    if key not in best:
                        best[key] = names, np.full((len(names), k), -np.inf), np.full((len(names), k), "", dtype=object)
                (_, values, partners), (_, other_values, other_partners) = best[row.blk], best[row.other_blk]
                for start in range(0, len(a), QUERIES_AT_ONCE):
                    part = slice(start, start + QUERIES_AT_ONCE)
                    sims = a[part] @ (a if b is None else b).T
                    if b is None:
                        sims[na[part, None] == na[None, :]] = -np.inf
                    else:
                        _keep_best(other_values, other_partners, sims.T, na[part])
                    _keep_best(values[part], partners[part], sims, nb)
        for names, values, partners in best.values():
            found = np.isfinite(values)
            yield _pairs_frame(names[np.nonzero(found)[0]], partners[found], values[found])

    return blocks.join(others.hint("shuffle_replicate_nl"), once).mapInPandas(compare, PAIR_SCHEMA)


def _top(pairs: DataFrame, k: int) -> DataFrame:
    # Similarities equal to 12 decimals are ties, broken by neighbour path,
    # so rounding noise in the last bits never reorders tied neighbours.
    tied = F.round(F.col("similarity"), TIE_DECIMALS)
    rank = F.row_number().over(Window.partitionBy("path").orderBy(tied.desc(), F.col("neighbour")))
    return (
        pairs.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("path", F.col("rank").cast("int").alias("rank"), "neighbour", "similarity")
    )


def _blocks(units: DataFrame, block_rows: int) -> int:
    return max(1, math.ceil(units.count() / block_rows))


def _hash_blocks(units: DataFrame, block_rows: int) -> DataFrame:
    nblk = _blocks(units, block_rows)
    return units.select(
        "path",
        "u",
        F.lit(0).alias("grp"),
        F.pmod(F.xxhash64("path"), F.lit(nblk)).cast("int").alias("blk"),
        F.lit(nblk).alias("nblk"),
    )


def _only(blocks: DataFrame, rows: DataFrame) -> DataFrame:
    """``blocks`` with the ``place`` of each of ``rows`` in its block ``blk``, as ``kept``.

    The vectors stay where they are: only the places travel, four bytes for each row.
    """
    kept = stable(rows.groupBy("blk").agg(F.sort_array(F.collect_list("place")).alias("kept")))
    return blocks.join(F.broadcast(kept), "blk")


def nearest_neighbours(units: DataFrame, k: int = 5, block_rows: int = 2048) -> DataFrame:
    """Exact ``k`` most similar other rows per row: ``(path, rank, neighbour,
    similarity)``, ties broken by neighbour path.  Identical vectors are
    searched once (:func:`_collapsed`).

    With a column ``at``, a path may have several rows, of which the one with the greatest ``at`` counts; rows
    without a time do not.  The vectors are not shuffled to find it.
    """
    blocks, kind = _packed(units, block_rows), units.schema["u"].dataType.elementType
    fields = {"names": "path", "keys": "vk"} | ({"times": "at"} if "at" in units.columns else {})
    rows = blocks.select("blk", F.posexplode(F.arrays_zip(*fields)).alias("place", "row"))
    rows = rows.select("blk", "place", *[F.col(f"row.{field}").alias(name) for field, name in fields.items()])
    if "at" in fields.values():
        order = F.when(F.col("at").isNotNull(), F.struct("at", "blk", "place"))
        rows = rows.groupBy("path").agg(F.max_by(F.struct("blk", "place", "vk"), order).alias("row")).select("path", "row.*")
    keyed = stable(rows.where(F.col("vk").isNotNull()))

    def search(reps):
        searched = keyed if reps is None else keyed.join(reps, "path", "left_semi")
        return _top(_all_pairs(_only(blocks, searched), kind, k), k)

    return _collapsed(keyed, k, search)


def similar_pairs(units: DataFrame, threshold: float, block_rows: int = 2048) -> DataFrame:
    """Every unordered pair with similarity at least ``threshold``:
    ``(path_a, path_b, similarity)`` with ``path_a < path_b``."""
    pairs = _all_pairs(_packed(units, block_rows), units.schema["u"].dataType.elementType, threshold=threshold)
    return pairs.select(
        F.least("path", "neighbour").alias("path_a"),
        F.greatest("path", "neighbour").alias("path_b"),
        "similarity",
    )


def _learn_centres(pdf: pd.DataFrame) -> pd.DataFrame:
    """Grouped-map job: the centres of one cell by k-means over its sampled rows."""
    x = _directions(pdf.sort_values("path")["u"].to_numpy())
    k = min(len(x), int(pdf["parts"].iloc[0]))
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)]
    for _ in range(10):
        nearest = ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)
        filled, nearest = np.unique(nearest, return_inverse=True)
        member = np.zeros((len(filled), len(x)))
        member[nearest, np.arange(len(x))] = 1
        centres = (member @ x) / member.sum(axis=1, keepdims=True)
    return pd.DataFrame({"grp": pdf["grp"].iloc[0], "centre": list(centres)})


def _file_rows(probes: int):
    """Cogrouped job: rows of a cell and its centres to each row's nearest centres."""

    def file(rows: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
        if len(rows) == 0 or len(centres) == 0:
            return rows[["path", "u", "grp"]].assign(part=0)
        c = np.stack(centres["centre"].to_numpy())
        distance = (c**2).sum(axis=1) - 2 * _directions(rows["u"].to_numpy()) @ c.T
        nearest = np.argsort(distance, axis=1, kind="stable")[:, :probes]
        filed = rows.loc[rows.index.repeat(nearest.shape[1]), ["path", "u", "grp"]]
        # A centre is known by its own values: the order of the group may vary.
        names = pd.util.hash_array(np.array([v.tobytes() for v in c], dtype=object)).astype(np.int64)
        return filed.assign(part=names[nearest.ravel()])

    return file


def _split_cells(rows: DataFrame, block_rows: int, cell_rows: int, probes: int) -> DataFrame:
    """Split cells of rows ``(path, u, grp, m)``, ``m`` being the size of the cell.

    Rows meet the centres of their cell in blocks of ``block_rows``, keyed by one
    hash, so that a cell holding most rows is spread over many tasks.
    """
    parts = F.least(F.lit(FANOUT), F.greatest(F.lit(4 * probes), F.ceil(4 * F.col("m") / cell_rows))).cast("int")
    share = (F.xxhash64("path", "grp") / F.lit(2.0**64) + 0.5) * F.col("m")
    sample = rows.withColumn("parts", parts).where(share < F.col("parts") * SAMPLE_PER_CENTRE)
    centres = stable(sample.groupBy("grp").applyInPandas(_learn_centres, "grp long, centre array<double>"))
    blocks = F.ceil(F.col("m") / block_rows).cast("int")
    slot = F.xxhash64("grp", "blk").alias("slot")
    spread = rows.withColumn("blk", F.pmod(F.xxhash64("path"), blocks).cast("int")).select("path", "u", "grp", slot)
    last = rows.groupBy("grp").agg((F.max(blocks) - 1).alias("last"))
    cells = last.select("grp", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("blk"))
    placed = centres.join(cells, "grp").select("centre", slot)
    filed = spread.groupBy("slot").cogroup(placed.groupBy("slot")).applyInPandas(
        _file_rows(probes), f"path string, u {dict(rows.dtypes)['u']}, grp long, part long"
    )
    return filed.select("path", "u", F.xxhash64("grp", "part").alias("grp"))


def _indexed(units: DataFrame, block_rows: int, cell_rows: int, probes: int) -> DataFrame:
    """Rows filed in cells: ``(path, u, grp, m)``.

    Levels are added until no cell holds more than ``cell_rows`` rows, or until
    the largest no longer shrinks; what is left is compared in blocks.
    """
    rows, largest = units.select("path", "u", F.lit(0).cast("long").alias("grp")), math.inf
    while True:
        sizes = stable(rows.groupBy("grp").agg(F.count(F.lit(1)).alias("m")))
        sized = rows.join(F.broadcast(sizes), "grp")
        biggest = sizes.agg(F.max("m")).head()[0] or 0
        if biggest <= cell_rows or biggest > 0.8 * largest:
            return sized
        largest = biggest
        split = _split_cells(sized.where(F.col("m") > cell_rows), block_rows, cell_rows, probes)
        rows = stable(sized.where(F.col("m") <= cell_rows).select("path", "u", "grp").unionByName(split))
        # Rows near a border are in several cells already; one more copy per level is enough.
        probes = min(probes, 2)


def _approx_core(units: DataFrame, k: int, probes: int, block_rows: int, cell_rows: int) -> DataFrame:
    """Each row's ``k`` most similar rows among those that share a cell with it.

    Rows whose cells hold too few others are compared with all rows instead, so
    every row has ``k`` neighbours if the table has that many.  Similarities are
    exact dot products.
    """
    sized = _indexed(units, block_rows, cell_rows, probes)
    # A cell is compared in one piece, which copies none of its rows, unless it could not be split far enough.
    blocks = F.greatest(F.lit(1), F.ceil(F.col("m") / max(block_rows, cell_rows))).cast("int")
    blocked = sized.withColumn("nblk", blocks).withColumn("blk", F.pmod(F.xxhash64("path"), F.col("nblk")).cast("int"))
    found = stable(_top(_block_pairs(blocked, k).dropDuplicates(["path", "neighbour"]), k))
    full = found.where(F.col("rank") == k).select("path")
    short = stable(units.join(full, "path", "left_anti"))
    if units.limit(k + 1).count() <= k or short.isEmpty():
        return found
    return found.join(full, "path", "left_semi").unionByName(_top(_against_all(short, units, k, block_rows), k))


def _against_all(queries: DataFrame, units: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The best ``k`` partners of each query row in every block of all rows."""
    data, asked = _hash_blocks(units, block_rows), _hash_blocks(queries, block_rows)
    rows = data.select("path", "u", "blk", F.explode(F.sequence(F.lit(0), F.lit(_blocks(queries, block_rows) - 1))).alias("ask"))
    asked = asked.select("path", "u", F.explode(F.sequence(F.lit(0), F.lit(_blocks(units, block_rows) - 1))).alias("blk"), F.col("blk").alias("ask"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return _pairs_frame([], [], [])
        sims = _directions(left["u"].to_numpy()) @ _directions(right["u"].to_numpy()).T
        names, others = left["path"].to_numpy(), right["path"].to_numpy()
        sims[names[:, None] == others[None, :]] = -np.inf
        return _best_pairs(sims, names, others, k)

    return asked.groupBy("blk", "ask").cogroup(rows.groupBy("blk", "ask")).applyInPandas(compare, PAIR_SCHEMA)


def _smallest_paths(keyed: DataFrame, count: int, salts: int = 64) -> DataFrame:
    """``(vk, path)``: the ``count`` smallest paths of every copy group.

    Two rounds of ranking: first within (group, salt) slices, then among the
    survivors, so a group holding a large share of the rows is never sorted
    in one task.
    """
    salted = keyed.select("vk", "path", F.pmod(F.xxhash64("path"), F.lit(salts)).alias("salt"))
    first = Window.partitionBy("vk", "salt").orderBy("path")
    few = salted.withColumn("r", F.row_number().over(first)).where(F.col("r") <= count).drop("r", "salt")
    second = Window.partitionBy("vk").orderBy("path")
    return few.withColumn("r", F.row_number().over(second)).where(F.col("r") <= count).drop("r")


def _collapsed(keyed: DataFrame, k: int, search) -> DataFrame:
    """Run ``search(paths)`` on one representative per distinct vector and
    expand the answer to every row.

    ``keyed`` has each row's ``path`` and ``vk``, which copies share.  Without copies, ``paths`` is
    None: all rows are searched.

    A row's answer is assembled from its own copies (similarity 1) and the
    copies of the representatives found, ties broken by path; only the
    ``k + 1`` smallest paths of each copy group are ever needed.  When the
    search is exact, so is the result: a group left out has its smallest
    path ranked after ``k`` candidates already present.
    """
    reps = stable(keyed.groupBy("vk").agg(F.min("path").alias("path")))
    if reps.count() == keyed.count():
        return search(None)
    found = search(reps.select("path"))
    rep_key = reps.select(F.col("path").alias("rep"), "vk")
    smallest = _smallest_paths(keyed, k + 1)
    linked = (
        found.select(F.col("path").alias("rep"), F.col("neighbour").alias("nrep"), "similarity")
        .join(rep_key, "rep")
        .join(rep_key.select(F.col("rep").alias("nrep"), F.col("vk").alias("nvk")), "nrep")
        .select("vk", "nvk", "similarity")
    )
    others = linked.join(smallest.select(F.col("vk").alias("nvk"), F.col("path").alias("neighbour")), "nvk").select(
        "vk", "neighbour", "similarity"
    )
    copies = smallest.select("vk", F.col("path").alias("neighbour"), F.lit(1.0).alias("similarity"))
    # Copies have similarity 1; any other neighbour has its representative's
    # exact cosine, since the vectors are identical.
    rows = keyed.select("path", "vk")
    candidates = rows.join(others.unionByName(copies), "vk").where(F.col("path") != F.col("neighbour"))
    return _top(candidates.select("path", "neighbour", "similarity"), k)


def approx_nearest_neighbours(
    units: DataFrame, k: int = 5, probes: int = 3, block_rows: int = 2048, cell_rows: int = 8192
) -> DataFrame:
    """Approximate ``k`` most similar rows through an index of cells.

    Identical vectors are collapsed first (:func:`_collapsed`), so a group
    of copies, however large, is one row in the index.  Each row is filed under
    its ``probes`` nearest centres; cells of up to ``cell_rows`` rows are not
    split further, so a table that small is searched exactly.
    """

    def search(reps):
        rows = units if reps is None else stable(units.join(reps, "path", "left_semi"))
        return _approx_core(rows, k, probes, block_rows, cell_rows)

    # 96-bit key of the vector's exact values: two independent hashes.
    keyed = units.select("path", F.struct(F.xxhash64("u").alias("a"), F.hash("u").alias("b")).alias("vk"))
    return _collapsed(keyed, k, search)
