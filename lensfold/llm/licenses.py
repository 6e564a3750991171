"""Licence lookup by the digest of a text's canonical form.

A text is reduced until copies of one licence look the same: copyright statements
go, case, punctuation and spacing are evened out, and equivalent
spellings become one.  The digest of the entire result is then joined with the digests
of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lensfold.llm.tables import broadcast_if_small

# Spellings that mean the same in a licence -> the one used here.
SPELLINGS = {
    " licence": " license",
    " sub license": " sublicense",
    " sub licence": " sublicense",
    " non infringement": " noninfringement",
    " non commercial": " noncommercial",
    " merchantibility": " merchantability",
    " copyright owner": " copyright holder",
    " v ": " version ",
    " https ": " http ",
    " all rights reserved ": " ",
}
# Words that follow "copyright" or "(c)" where a licence speaks of copyright, which can be at the start of a line.
TERMS = (
    r"and|or|on|if|in|is|are|to|then|also|more|like|those|under|you|including|resulting|the\W+software|certain|holders?|owners?|ownership"
    "|notices?|laws?|licen[sc]es?|permissions?|treaty|line|disclaimer|interests?|doctrines?|patent|statements?"
)
# A statement ends with its line, or before a sentence or the first words of a licence.
NEXT = (
    r"(?-i:(?<=\p{L}{3}\.\s{1,2})\p{Lu}\p{Ll}+\s\p{Ll})|all rights reserved|spdx-license|redistribution and use|everyone is permitted"
    r"|permission (?:is hereby|to use)|(?:licen[sc]ed|released|distributed|available) under|this \w+ is "
)
COPYRIGHT_STATEMENT = rf"(?im)^[^\p{{L}}\n]*(?:copyright\b|\(c\)|©)(?![^\p{{L}}\p{{N}}]*(?:{TERMS})\b).*?(?={NEXT}|$)"
#: Up to this many known licences (about 100 MB) are broadcast; more are joined by a shuffle.
MAX_BROADCAST_LICENSES = 1_000_000


def canonical(text: Column) -> Column:
    """``text`` in the form in which licences are compared; null counts as empty."""
    kept = F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_STATEMENT, " ")
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(kept), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.trim(plain)


def _digest(text: Column) -> Column:
    # Never null, so the join needs no filter that would compute it a second time.
    return F.coalesce(F.sha2(canonical(text), 256), F.lit("")).alias("license_digest")


def match_licenses(texts: DataFrame, known: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows of ``texts`` whose entire text is a known licence, with ``license_id``.

    ``known`` has columns ``license_id`` and ``text``.  A text that stands
    for several licences gives a row for each.  Texts with no letter or digit,
    null and empty ones included, match nothing.  Repeated rows are all returned; a
    column ``license_id`` of ``texts`` is replaced.
    """
    digests = known.where(canonical(F.col("text")) != "").select("license_id", _digest(F.col("text"))).distinct()
    rest = [c for c in texts.columns if c != "license_id"]
    marked = texts.select(F.struct(*rest).alias("row"), _digest(F.col(text_col)))
    joined = marked.join(broadcast_if_small(digests, MAX_BROADCAST_LICENSES), "license_digest")
    return joined.select(*[F.col("row")[c].alias(c) for c in rest], "license_id")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences that documents consist of or state on a line of their own.

    Returns ``doc_id, line, license_id``, where ``line`` counts from 0 and is null
    where the whole document is the licence.
    """
    whole = docs.select("doc_id", F.lit(None).cast("int").alias("line"), "text")
    lines = docs.where(F.contains("text", F.lit("\n"))).select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return match_licenses(whole.unionByName(lines), known).select("doc_id", "line", "license_id")
