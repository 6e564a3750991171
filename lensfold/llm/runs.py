"""Runs of words that repeat with a period, such as a phrase said over and over.

Every run contains a root that is a Lyndon word in the order of the words or in the
reverse order.  So the longest Lyndon words that start at each position give
all candidates, and a run is found by extending a candidate in both directions as far
as the text agrees with itself one period away.  Two suffix trees, of the text and of its reversal,
answer how far that is: the depth of the lowest common ancestor of two leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Follows the last word in a suffix tree; no word has this number.
END = -1


class SuffixTree:
    """Suffix tree of numbered words, built in one pass by Ukkonen's algorithm."""

    def __init__(self, words: list[int]):
        text = [*words, END]
        self.length = len(text)
        first, stop, link, below = [0], [0], [0], [{}]  # of each node: its edge's words, suffix link, children
        node = edge = matched = pending = 0
        for at, word in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not matched:
                    edge = at
                child = below[node].get(text[edge])
                if child is not None:
                    size = stop[child] - first[child]
                    if matched >= size:
                        node, edge, matched = child, edge + size, matched - size
                        continue
                    if text[first[child] + matched] == word:
                        matched += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    # The edge parts here: a new node takes its upper half and a leaf for the new word.
                    middle = len(first)
                    below[node][text[edge]] = middle
                    first += first[child], at
                    stop += first[child] + matched, self.length
                    link += 0, 0
                    first[child] += matched
                    below += {text[first[child]]: child, word: middle + 1}, None
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                else:
                    below[node][text[edge]] = len(first)
                    first.append(at)
                    stop.append(self.length)
                    link.append(0)
                    below.append(None)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                pending -= 1
                if node:
                    node = link[node]
                elif matched:
                    matched -= 1
                    edge = at - pending + 1
        self.first, self.stop, self.below = first, stop, below

    def tour(self, end_last: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of their leaves, and the depth at which the way turns from the leaf before to each.

        Children are visited in the order of their words, with the end of the text first or last.
        """
        first, stop, below, length = self.first, self.stop, self.below, self.length
        suffixes, turns = [], []
        waiting = [(0, 0, 0)]
        while waiting:
            node, depth, turn = waiting.pop()
            depth += stop[node] - first[node]
            children = below[node]
            if children is None:
                suffixes.append(length - depth)
                turns.append(turn)
                continue
            order = sorted(children)
            if end_last and order[0] == END:
                order.append(order.pop(0))
            waiting += [(children[word], depth, depth) for word in order[:0:-1]]
            waiting.append((children[order[0]], depth, turn))
        return np.array(suffixes), np.array(turns)


class CommonPrefixes:
    """How many words two suffixes share, each in constant time.

    On the tour of the tree's leaves, the lowest common ancestor of two leaves is the highest
    node at which the way turns between them.  Minima over stretches of 1, 2, 4 ... turns are kept.
    """

    def __init__(self, tree: SuffixTree):
        suffixes, turns = tree.tour()
        self.rank = np.argsort(suffixes)
        self.minima = [turns.astype(np.int32)]
        while 2 ** len(self.minima) <= len(turns):
            half = 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def of(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Common prefix lengths of the suffixes at ``one`` and at ``other``, which must differ."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.zeros(len(a), np.int64)
        for n in np.unique(level):
            own = level == n
            out[own] = np.minimum(self.minima[n][low[own]], self.minima[n][high[own] - 2**n])
        return out


def next_smaller(rank: list[int]) -> np.ndarray:
    """For each position the next one with a smaller rank, or the length if there is none.

    With the ranks of suffixes, that is where the longest Lyndon word from there ends.
    """
    out, open_ = [len(rank)] * len(rank), []
    for at, own in enumerate(rank):
        while open_ and rank[open_[-1]] > own:
            out[open_.pop()] = at
        open_.append(at)
    return np.array(out, np.int64)


def runs_of(words: list[int], min_length: int, min_exponent: int) -> np.ndarray:
    """All runs of ``words`` as rows ``start, length, period``, by start, then period."""
    n = len(words)
    tree = SuffixTree(words)
    shared = CommonPrefixes(tree)
    # In the reverse order of words, a text that ends is still smaller than one that goes on.
    reverse_rank = n - np.argsort(tree.tour(end_last=True)[0])
    del tree
    stop = np.concatenate([next_smaller(shared.rank[:n].tolist()), next_smaller(reverse_rank[:n].tolist())])
    start = np.tile(np.arange(n), 2)[stop < n]
    stop = stop[stop < n]
    ahead = shared.of(start, stop)
    del shared
    behind = np.zeros(len(start), np.int64)
    inner = start > 0
    # The word before position i is word n - i of the reversal.
    behind[inner] = CommonPrefixes(SuffixTree(words[::-1])).of(n - start[inner], n - stop[inner])
    period, begin = stop - start, start - behind
    found = np.stack([begin, stop + ahead - begin, period], axis=1)
    found = found[found[:, 1] >= np.maximum(min_length, min_exponent * period)]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repetitive_parts(words: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int]]:
    """Stretches of ``words`` outside which no run can lie, each with the words next to its runs.

    After its first period, every word of a run also stands one period earlier.  So a
    run shows as a stretch of words that were all seen at most a period ago, and that stretch is at least
    ``min_exponent - 1`` periods long.  Other stretches are dropped until none is left to drop.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    since = np.full(n, n)
    since[order[1:][same]] = np.diff(order)[same]
    near = since < n
    while True:
        edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
        begins, ends = edges[::2], edges[1::2]
        longest = (ends - begins) // (min_exponent - 1)  # the longest period that fits
        longest[ends - begins + longest < min_length] = 0
        limit = np.zeros(n, np.int64)
        limit[near] = np.repeat(longest, ends - begins)
        kept = near & (since <= limit)
        if (kept == near).all():
            break
        near = kept
    parts: list[tuple[int, int]] = []
    for begin, end, period in zip(begins.tolist(), ends.tolist(), longest.tolist()):
        begin, end = max(0, begin - period - 1), min(n, end + 1)
        if parts and begin <= parts[-1][1]:
            begin = parts.pop()[0]
        parts.append((begin, end))
    return parts


def text_runs(words: list[bytes], min_length: int, min_exponent: int) -> np.ndarray:
    """All runs of a text's words as rows ``start, length, period``, by start, then period."""
    numbers: dict[bytes, int] = {}
    numbered = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    found = [np.empty((0, 3), np.int64)]
    if len(numbers) < len(words):
        for begin, end in repetitive_parts(numbered, min_length, min_exponent):
            found.append(runs_of(numbered[begin:end].tolist(), min_length, min_exponent) + [begin, 0, 0])
    return np.concatenate(found)


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """``words`` joined by spaces, each run cut down to its first period."""
    if len(runs):
        start, length, period = runs.T
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        words = [word for word, covered in zip(words, np.cumsum(change).tolist()) if not covered]
    return b" ".join(words)


def find_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Every document with its runs and with its text after each run is cut down to one period.

    Words are what ASCII white space separates.  A run is a stretch of at least ``min_length`` words
    and ``min_exponent`` (2 or more) periods that no neighbouring word extends.

    Returns ``doc_id, runs, collapsed``, with ``runs`` as ``start, length, period`` in words,
    by start, then period.  A null or empty text has no runs and collapses to an empty one.
    Repeated rows and rows without a ``doc_id`` are searched like any other, and other columns are ignored.
    """
    if min_exponent < 2:
        raise ValueError("a run has at least two periods")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"].tolist():
                words = text.encode().split()  # at ASCII white space only
                found = text_runs(words, min_length, min_exponent)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found.tolist()])
                texts.append(collapsed(words, found).decode())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "runs": runs, "collapsed": texts})

    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInPandas(search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
