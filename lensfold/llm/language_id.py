"""Language identification by error-correcting output codes.

Each language has a codeword of bits.  For each bit there is one binary
classifier over hashed n-grams of four bytes: its weights are the log-ratios
between the languages with that bit set and those without.  A text gets the
language whose codeword has the smallest loss, where each bit counts by how
reliably it tells that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: N-grams are hashed into this many buckets.
BUCKETS = 1 << 15
#: Characters handled at once, which bounds the memory a very long text takes.
CHARS_AT_ONCE = 1_000_000
UNDETERMINED = "und"
#: Every ASCII character but a-z becomes a space.
LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the n-grams of four bytes in ``text``, long texts in parts."""
    for at in range(0, len(text), CHARS_AT_ONCE):
        part = text[at : at + CHARS_AT_ONCE].lower().encode().translate(LETTERS_ONLY)
        octets = np.frombuffer(b"  " + part + b"  ", np.uint8).astype(np.uint32)
        grams = octets[:-3] | octets[1:-2] << 8 | octets[2:-1] << 16 | octets[3:] << 24
        yield (grams * np.uint32(2654435761)) >> np.uint32(32 - 15)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to six languages use every way to split them in two.  More use the most
    widely spaced of a number of random codes of about 10 bits per doubling.
    """
    if languages <= 6:
        splits = range(1, 2 ** (languages - 1))
        return np.array([[1 if s >> k & 1 else -1 for s in splits] for k in range(languages)], np.int64)
    rng, best, apart = np.random.default_rng(0), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, int(10 * np.ceil(np.log2(languages)))))
        code = code[:, abs(code.sum(axis=0)) < languages]
        distance = (code.shape[1] - code @ code.T) // 2 + np.eye(languages, dtype=int) * code.shape[1]
        if distance.min() > apart:
            best, apart = code, distance.min()
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # buckets x bits
    reliability: np.ndarray  # languages x bits, each row adds up to 1

    def identify(self, text: str | None, ambiguous_below: float) -> tuple[str, float, bool]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        total, count = np.zeros(self.weights.shape[1]), 0
        for buckets in ngram_buckets(text):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            count += len(buckets)
        loss = (self.reliability * np.exp(-self.code * np.clip(total / count, -20, 20))).sum(axis=1)
        first, second = np.argsort(loss, kind="stable")[:2]
        score = float((loss[second] - loss[first]) / (loss[second] + loss[first]))
        return self.languages[first], score, score < ambiguous_below


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all whole texts of ``docs`` that have a language.

    Tasks count n-grams per language and Spark adds the counts up; the driver
    gets one row per language, each with at most ``BUCKETS`` counts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for buckets in ngram_buckets(text):
                    own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    own += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": own[seen]})

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = labelled.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.groupBy("lang").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts")).collect()
    rows.sort(key=lambda row: row["lang"])
    seen = np.full((len(rows), BUCKETS), 0.5)
    for own, row in zip(seen, rows):
        own[row["buckets"]] += row["counts"]
    share = seen / seen.sum(axis=1, keepdims=True)
    if len(rows) < 2:
        nothing = np.zeros((len(rows), 0))
        return LanguageModel([row["lang"] for row in rows], nothing, np.zeros((BUCKETS, 0)), nothing)
    code = codewords(len(rows))
    inside, outside = (code > 0).astype(float), (code < 0).astype(float)
    weights = np.log(share.T @ (inside / inside.sum(axis=0))) - np.log(share.T @ (outside / outside.sum(axis=0)))
    margin = np.maximum(share @ weights * code, 1e-9)  # what a text of each language gets on average
    weights /= margin.mean(axis=0)
    margin /= margin.mean(axis=0)
    return LanguageModel(
        [row["lang"] for row in rows], code, weights.astype(np.float32), margin / margin.sum(axis=1, keepdims=True)
    )


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", ambiguous_below: float = 0.05) -> Column:
    """Column ``struct<lang: string, score: double, ambiguous: boolean>`` for the whole text.

    ``score`` is 0 where two languages fit equally well and 1 where only one
    fits; below ``ambiguous_below`` the text is flagged.  A null text, or one
    without any letter, is ``und`` with score 0.  Equal losses go to the
    language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang: string, score: double, ambiguous: boolean>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.identify(text, ambiguous_below) for text in texts]
        return pd.DataFrame(found, columns=["lang", "score", "ambiguous"])

    return identify(F.col(text))
