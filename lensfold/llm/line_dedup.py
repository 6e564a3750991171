"""Removal of lines that many documents share.

Every line is reduced to a key (ASCII white space stripped at both ends, A-Z
lower-cased) and hashed.  Keys found in enough documents lose their lines
everywhere but in the document with the smallest identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lensfold.llm.tables import ASCII_SPACES, let, lower_ascii, saved


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, min_docs: int = 2
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text_col``, and ``n_lines`` and ``n_dropped`` added.

    Keys shorter than ``min_chars`` code points always stay.  A null or empty
    text is one empty line and comes back empty.  Repeated rows with one
    identifier count as one document.  Rows without an identifier count as one
    document too, which never keeps a line that another document holds.
    Columns already called ``n_lines`` or ``n_dropped`` are replaced; all others stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The text's hash tells apart rows that share an identifier.
    row = [F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash")]
    key = lower_ascii(F.btrim(F.col("line"), F.lit(ASCII_SPACES)))
    lines = docs.select(*row, F.posexplode(F.split(text, "\n")).alias("place", "line"))
    keyed = lines.select("id", "text_hash", "place", key.alias("key")).where(F.char_length("key") >= min_chars)
    hashed = saved(keyed.select("id", "text_hash", "place", F.unhex(F.md5("key")).alias("key_hash")), "line-hashes")

    holders = hashed.groupBy("key_hash", "id").agg(F.lit(1).alias("one"))
    repeated = holders.groupBy("key_hash").agg(F.count("*").alias("n_docs"), F.min("id").alias("keeper"))
    # Saved, so that the join below has shuffles of its own and Spark can split those of a very common line.
    repeated = saved(repeated.where(F.col("n_docs") >= min_docs), "repeated-lines")
    losing = hashed.join(repeated, "key_hash").where(~F.col("id").eqNullSafe(F.col("keeper")))
    losing = saved(losing.groupBy("id", "text_hash").agg(F.collect_set("place").alias("dropped")), "dropped-lines")

    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    source = docs.select(F.struct(*others).alias("doc"), *row)
    same = source["id"].eqNullSafe(losing["id"]) & (source["text_hash"] == losing["text_hash"])
    joined = source.join(losing.hint("shuffle_hash"), same, "left").select("doc", "dropped")

    whole = F.coalesce(F.col("doc")[text_col], F.lit(""))
    n_lines = F.char_length(whole) - F.char_length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1

    def remaining(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(places, lambda place: F.get(lines, place)), "\n")

    new_text = F.when(F.col("dropped").isNull(), whole).otherwise(let(F.split(whole, "\n"), remaining))
    return joined.select(
        *[new_text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in others],
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
