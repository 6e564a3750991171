"""Byte-pair encoding and decoding of whole texts.

Merging pairs step by step repeats the same work for every word.  Here each
worker puts its distinct words into a trie and walks it depth first.  The ids
of any prefix end in exactly one token, and cutting that token off leaves the ids of a
shorter prefix, which the walk has already passed.  So a prefix that many words
share is encoded once, and no pair is ever merged.
"""

from __future__ import annotations

import gc
import json
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text into words before they encode it.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of ASCII characters only, where it is three times as fast.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
#: Bytes of text, or ids, handled at once, which bounds the size of the trie.
AT_ONCE = 500_000
#: Words whose ids a Python worker remembers before it starts afresh (about 80 MB).
MAX_KNOWN_WORDS = 500_000
#: Pairs of tokens whose border a Python worker remembers (about 60 MB).
MAX_KNOWN_PAIRS = 500_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, and the other bytes, in order, for those from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


def split_words(text: str) -> list[str]:
    return (ASCII_WORDS if text.isascii() else WORDS).findall(text)


class Borders(dict):
    """Whether two tokens stay apart when they stand side by side, worked out when first asked."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) > MAX_KNOWN_PAIRS:
            self.clear()
        self[pair] = apart = self.vocabulary.merge_across(*pair) is None
        return apart


class Vocabulary:
    """A byte-level BPE vocabulary.  Tokens are numbered by when their merge applies, single bytes first."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        model, split = content["model"], content["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or content["normalizer"]:
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE vocabulary")
        letters = byte_letters()
        names = [*letters, *("".join(pair) for pair in model["merges"])]
        number = {name: n for n, name in enumerate(names)}
        if len(number) < len(names):
            raise ValueError(f"{tokenizer_file} forms a token by more than one merge")
        self.parts = {256 + n: (number[left], number[right]) for n, (left, right) in enumerate(model["merges"])}
        self.merges = {pair: token for token, pair in self.parts.items()}
        self.octets = [bytes(map(letters.get, name)) for name in names]
        self.ids = [np.array([model["vocab"][name]], "<u4").tobytes() for name in names]
        self.special = {token["content"]: np.array([token["id"]], "<u4").tobytes() for token in content["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_names = regex.compile(f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})")
        self.by_id = {model["vocab"][name]: octets for name, octets in zip(names, self.octets)}
        self.by_id |= {token["id"]: token["content"].encode() for token in content["added_tokens"]}
        self.first_forms: dict[int, list[int]] = {}
        self.last_forms: dict[int, list[int]] = {}
        # Tokens that merging their own bytes would not give never occur.
        self.tokens = {self.octets[n]: n for n in range(256)} | {
            self.octets[token]: token for token, pair in self.parts.items() if self.merge_across(*pair) == token
        }
        self.apart = Borders(self)
        self.known: dict[str, bytes] = {}

    def _forms(self, token: int, side: int, found: dict[int, list[int]]) -> list[int]:
        """What stands at one border of ``token`` while it is being merged, from a single byte up."""
        if token not in found:
            below = self._forms(self.parts[token][side], side, found) if token in self.parts else []
            found[token] = [*below, token]
        return found[token]

    def merge_across(self, left: int, right: int) -> int | None:
        """The first merge that would cross the border between two neighbouring tokens, if any would."""
        ends, starts = self._forms(left, 1, self.last_forms), self._forms(right, 0, self.first_forms)
        i = j = 0
        while True:
            next_end = ends[i + 1] if i + 1 < len(ends) else math.inf
            next_start = starts[j + 1] if j + 1 < len(starts) else math.inf
            merge = self.merges.get((ends[i], starts[j]), math.inf)
            # Of equal merges that overlap, the one further left comes first.
            if merge < next_end and merge <= next_start and merge < math.inf:
                return merge
            if next_end == next_start == math.inf:
                return None
            if next_end <= next_start:
                i += 1
            else:
                j += 1

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words, as little-endian unsigned 32-bit bytes."""
        trie: dict = {}
        single = [bytes([byte]) for byte in range(256)]
        for word in words:
            node = trie
            for byte in map(single.__getitem__, word.encode()):
                below = node.get(byte)
                if below is None:
                    below = node[byte] = {}
                node = below
            node["word"] = word

        found, tokens, apart = {}, self.tokens, self.apart
        last, ids = [-1], [b""]  # of every prefix on the way to the current node: its last token and its ids
        waiting = [(b"", trie)]
        while waiting:
            path, node = waiting.pop()
            depth = len(path)
            if depth:
                del last[depth:], ids[depth:]
                for start in range(depth - 1, -1, -1):
                    token = tokens.get(path[start:])
                    if token is not None and (not start or apart[last[start], token]):
                        break
                last.append(token)
                ids.append(ids[start] + self.ids[token])
            for key, below in node.items():
                if key == "word":
                    found[below] = ids[depth]
                else:
                    waiting.append((path + key, below))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts.  Names of special tokens in a text count as these tokens."""
        words = [self._split(text) for text in texts]
        distinct = set().union(*[part for own in words for part in own[::2]])
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > MAX_KNOWN_WORDS:
            self.known.clear()
            new = distinct
        self.known |= self.encode_words(new)
        known = self.known.__getitem__
        return [
            b"".join([b"".join(map(known, part)) if n % 2 == 0 else self.special[part] for n, part in enumerate(own)])
            for own in words
        ]

    def _split(self, text: str) -> list[list[str] | str]:
        """Lists of words, with the special tokens between them."""
        if not any(name in text for name in self.special):
            return [split_words(text)]
        return [split_words(part) if n % 2 == 0 else part for n, part in enumerate(self.special_names.split(text))]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.by_id.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary(tokenizer_file: str) -> Vocabulary:
    """The vocabulary of this Python worker, which keeps its known words from task to task."""
    return Vocabulary(tokenizer_file)


@contextmanager
def uncollected() -> Iterator[None]:
    """Pause the search for reference cycles, which a large trie without any would slow down by a quarter."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def portions(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in batches whose ``sizes`` add up to about ``AT_ONCE``."""
    group = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // AT_ONCE
    starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids``.

    ``tokenizer_file`` is a byte-level BPE vocabulary in the JSON form of the tokenizers library, at a path
    that every executor can open.  A null text has no ids, like an empty one.  Repeated rows and rows
    without a ``doc_id`` are encoded like any other, and other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer_file)
        for batch in batches:
            for part in portions(batch, pc.binary_length(batch["text"])):
                with uncollected():
                    found = words.encode(part["text"].to_pylist())
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded``, as ``encode_texts`` returns it, with the text of its ids as column ``text``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer_file)
        for batch in batches:
            for part in portions(batch, pc.list_value_length(batch["ids"])):
                ends = np.cumsum(pc.list_value_length(part["ids"]).fill_null(0).to_numpy()).tolist()
                ids = part["ids"].flatten().to_numpy().tolist()
                texts = [words.decode(ids[start:stop]) for start, stop in zip([0, *ends], ends)]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
