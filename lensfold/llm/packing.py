"""Packing of tokenised documents into training sequences by minimum bin slack.

Only the number of pieces of each length matters for the plan, and there are at
most ``capacity`` lengths, however many documents there are.  For each sequence
a subset-sum over the available lengths, kept as one bitset per length, finds
the fullest feasible combination.  That combination is used as often as the
counts allow and then removed.  Spark tokenises, counts, and hands every
piece its place in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.llm.tables import number_rows
from lensfold.session import stable

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: Words whose ids a Python worker remembers before it starts afresh (about 200 MB).
MAX_KNOWN_WORDS = 800_000


class Encoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    With a tokenizer that treats white space as a border, a text's ids are those of
    its words in order, so each distinct word is tokenised only once.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.by_word = self._ids("a b") == self._ids("a") + self._ids("b")
        self.ignores_case = self._ids("A") == self._ids("a")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._ids(text)
        octets = text.encode()
        if self.ignores_case and b"<|" not in octets:  # names of special tokens keep their case
            octets = octets.lower()
        words = octets.split()  # at ASCII white space only
        ids = list(map(self.known.get, words))
        if None in ids:
            new = {word for word, found in zip(words, ids) if found is None}
            if len(self.known) > MAX_KNOWN_WORDS:
                self.known.clear()
                new = set(words)
            self._learn(new)
            ids = [self.known[word] if found is None else found for word, found in zip(words, ids)]
        return b"".join(ids)

    def _learn(self, new: set[bytes]) -> None:
        # Punctuation after a plain word is a token run of its own.
        parts = {word: (stem, word[len(stem) :]) for word in new if (stem := word.rstrip(b".,;:!?")) != word and stem.decode().isalnum()}
        missing = [word for word in new.difference(parts).union(*parts.values()) if word not in self.known]
        plain, others = [], []
        for word in missing:
            (plain if word.decode().isalpha() else others).append(word)
        joint = self.tokenizer.encode_batch_fast([b" ".join(plain).decode()], add_special_tokens=False)[0].ids
        ends = (np.flatnonzero(self.ends_word[np.array(joint, int)]) + 1).tolist()
        if len(ends) == len(plain):  # one word each, so they can be told apart in the joint result
            ids, at = np.array(joint, "<u4").tobytes(), [0, *(end * 4 for end in ends)]
            self.known.update((word, ids[i:j]) for word, i, j in zip(plain, at, at[1:]))
        else:
            others = missing
        for word, found in zip(others, self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        for word, (stem, mark) in parts.items():
            self.known[word] = self.known[stem] + self.known[mark]


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> Encoder:
    """The encoder of this Python worker, which keeps its known words from task to task."""
    return Encoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity`` into pieces.

    Returns ``doc_id, piece, start, length, ids_crc32``; the checksum covers the
    piece's ids, so a writer that tokenises again can confirm them.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(counts: Counter, capacity: int) -> list[int]:
    """The fullest feasible combination of available lengths that holds the longest one.

    The longest piece has to go somewhere, and starting from it leaves the
    short, flexible pieces for later.  For the same reason the others are tried
    from long to short, and shorter ones join in only where they fill more.
    """
    longest = max(counts)
    room = capacity - longest
    reach, steps = 1, []  # bit n of reach: some combination is n tokens long
    for length in sorted((n for n in counts if n <= room), reverse=True):
        steps.append((length, reach))
        left = min(counts[length] - (length == longest), room // length)
        copies = 1
        while left > 0:  # copies in powers of two reach every number up to the limit
            take = min(copies, left)
            reach |= reach << (take * length)
            left -= take
            copies *= 2
        reach &= (1 << (room + 1)) - 1
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    chosen = [longest]
    for length, before in reversed(steps):
        used = next(k for k in range(total // length + 1) if before >> (total - k * length) & 1)
        chosen += [length] * used
        total -= used * length
    return chosen


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go: ``length, first, uses, sequence, offset``.

    The pieces of a length are numbered from 0.  Those from ``first`` on fill
    sequences from number ``sequence`` on, ``uses`` of them in each, side by side from
    ``offset``.  The number of rows depends on the number of lengths, not of pieces.
    """
    left = Counter({int(k): int(v) for k, v in counts.items() if v > 0})
    taken: Counter = Counter()
    rows, sequence = [], 0
    while left:
        uses = Counter(fullest(left, capacity))
        times = min(left[n] // k for n, k in uses.items())
        offset = 0
        for length, k in uses.items():
            rows.append((length, taken[length], k, sequence, offset))
            offset += k * length
            taken[length] += k * times
            left[length] -= k * times
            if not left[length]:
                del left[length]
        sequence += times
    plan = pd.DataFrame(rows, columns=["length", "first", "uses", "sequence", "offset"], dtype="int64")
    return plan.sort_values(["length", "first"], ignore_index=True)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document of ``docs`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  A null or empty text is one piece holding only the
    end-of-document id.  Repeated rows are packed as often as they occur, a null
    ``doc_id`` is carried along, and other columns are ignored.
    """
    pieces = stable(token_pieces(docs, tokenizer_file, capacity))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity)
    starts = plan["length"].to_numpy() * (1 << 48) + plan["first"].to_numpy()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row = np.searchsorted(starts, batch["length"].to_numpy() * (1 << 48) + batch["number"].to_numpy(), "right") - 1
            step = plan.iloc[row].reset_index(drop=True)
            turn, side = np.divmod(batch.pop("number").to_numpy() - step["first"], step["uses"])
            yield batch.assign(
                doc_id=batch["doc_id"].astype("Int64"),
                sequence_id=step["sequence"] + turn,
                offset=step["offset"] + side * batch["length"],
            )

    numbered = number_rows(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number", buckets=64)
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number")
    return numbered.mapInPandas(place, columns + ", sequence_id long, offset long")
