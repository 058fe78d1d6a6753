"""Stretches of a text that repeat one group of words over and over.

A run is a stretch of words with a smallest period q that holds several periods and that no
neighbouring word extends.  Every run shows itself at a Lyndon root: the longest Lyndon word
that begins at some position, under the order of the words or its reverse.  Each root is
extended to both sides by longest common extensions.  Those come from two suffix trees, of
the words and of the words read backwards, as lowest common ancestors of two leaves: minima
over ranges of an Euler tour.

Trees are only built where a run can be.  All short word windows inside a run recur in it, so
texts without a long enough stretch of recurring windows need none.  Memory grows with the
longest single text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clinarc.llm.wordhash import mix, windows

LEAST_WORDS = 24
LEAST_PERIODS = 3

RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


class SuffixTree:
    """Suffix tree of a sequence of numbers from 0 up, grown symbol by symbol (Ukkonen)."""

    def __init__(self, symbols: list[int]):
        end = len(symbols) + 1
        text = [*symbols, -1]
        # Each node's edge holds text[first:stop]; leaves know where their suffix begins.  Node 0
        # is the root: as ``fresh`` it stands for "no new node", and its own link stays 0.
        first, stop, link, suffix = [0], [0], [0], [-1]
        branches: list[dict[int, int] | None] = [{}]
        node = edge = depth = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            fresh = 0
            while waiting:
                if not depth:
                    edge = at
                below = branches[node].get(text[edge])
                if below is not None:
                    span = stop[below] - first[below]
                    if depth >= span:
                        node, depth, edge = below, depth - span, edge + span
                        continue
                    middle = first[below] + depth
                    if text[middle] == symbol:
                        link[fresh] = node
                        depth += 1
                        break
                    inner = len(first)
                    first += [first[below], at]
                    stop += [middle, end]
                    link += [0, 0]
                    suffix += [-1, at - waiting + 1]
                    branches += [{text[middle]: below, symbol: inner + 1}, None]
                    first[below] = middle
                    branches[node][text[edge]] = inner
                    link[fresh] = fresh = inner
                else:
                    branches[node][symbol] = len(first)
                    first.append(at)
                    stop.append(end)
                    link.append(0)
                    suffix.append(at - waiting + 1)
                    branches.append(None)
                    link[fresh] = node
                    fresh = 0
                link[0] = 0
                waiting -= 1
                if node:
                    node = link[node]
                elif depth:
                    depth -= 1
                    edge = at - waiting + 1
            link[0] = 0
        self.size, self.first, self.suffix = end, first, suffix
        self.spans = [b - a for a, b in zip(first, stop)]
        self.sorted = [list(map(b.__getitem__, sorted(b))) if b else None for b in branches]
        self._tour()

    def _tour(self) -> None:
        """Depths along an Euler tour, and each suffix's place in it."""
        seat, depths = [0] * self.size, []
        spans, branches, suffix = self.spans, self.sorted, self.suffix
        open_nodes = [(0, iter(branches[0]))]
        depths.append(0)
        while open_nodes:
            depth, below = open_nodes[-1]
            for node in below:
                if branches[node] is None:
                    seat[suffix[node]] = len(depths)
                    depths += (depth + spans[node], depth)
                else:
                    depths.append(depth + spans[node])
                    open_nodes.append((depth + spans[node], iter(branches[node])))
                    break
            else:
                open_nodes.pop()
                if open_nodes:
                    depths.append(open_nodes[-1][0])
        self.depths, self.seat = np.array(depths, np.int32), np.array(seat, np.int64)

    def ranks(self, shorter_first: bool) -> np.ndarray:
        """Rank of every suffix; one that begins another comes before or after it."""
        if shorter_first:
            order = np.argsort(self.seat)
        else:
            order, waiting = [], [0]
            while waiting:
                node = waiting.pop()
                below = self.sorted[node]
                if below is None:
                    order.append(self.suffix[node])
                elif self.first[below[0]] == self.size - 1:
                    waiting.append(below[0])
                    waiting += reversed(below[1:])
                else:
                    waiting += reversed(below)
        ranks = np.empty(self.size, np.int64)
        ranks[order] = np.arange(self.size)
        return ranks

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the longest common beginning of different suffixes, for many pairs at once."""
        a, b = self.seat[one], self.seat[other]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        out, least = np.zeros(len(low), np.int64), self.depths
        # Level k holds minima over 2**k steps; two of them cover any range of that size class.
        for k in range(int(level.max(initial=-1)) + 1):
            own = np.flatnonzero(level == k)
            out[own] = np.minimum(least[low[own]], least[high[own] + 1 - (1 << k)])
            least = np.minimum(least[: -(1 << k)], least[1 << k :]) if len(least) > 1 << k else least
        return out


def _next_smaller(ranks: list[int]) -> list[int]:
    """For each position the next one of smaller rank."""
    after = [0] * len(ranks)
    for at in range(len(ranks) - 2, -1, -1):
        seen = at + 1
        while ranks[seen] > ranks[at]:
            seen = after[seen]
        after[at] = seen
    return after


def find_runs(symbols: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period."""
    count = len(symbols)
    if count < max(2, least_words):
        return np.zeros((0, 3), np.int64)
    listed = symbols.tolist()
    ahead, behind = SuffixTree(listed), SuffixTree(listed[::-1])
    first = np.tile(np.arange(count), 2)
    # Reversing the order of the words turns "next smaller" into "next greater"; the end of the
    # text is smaller than every word under both orders.
    greater = count - ahead.ranks(shorter_first=False)
    after = np.array(_next_smaller(ahead.ranks(shorter_first=True).tolist())[:-1] + _next_smaller(greater.tolist())[:-1])
    period = after - first
    right = ahead.common(first, after)
    left = behind.common(count - first, count - after)
    length = left + period + right
    keep = length >= np.maximum(least_words, least_periods * period)
    found = np.unique(np.column_stack([(first - left)[keep], period[keep], length[keep]]), axis=0)
    return found[:, [0, 2, 1]]


def _stretches(symbols: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int]]:
    """Parts of a text that hold all its runs: stretches of word windows found more than once.

    In a run of L words and period q, a window of k words recurs q words before or after it
    if 2 * q <= L - k + 1.
    """
    width = min(size + 1 - 2 * (size // least_periods) for size in range(least_words, least_words + least_periods))
    found = windows(mix(symbols.astype(np.uint64) + np.uint64(1)), width)
    if not len(found):
        return []
    order = np.argsort(found, kind="stable")
    same = found[order[1:]] == found[order[:-1]]
    again = np.zeros(len(found) + 2, np.int8)
    again[1 + order[1:][same]] = 1
    again[1 + order[:-1][same]] = 1
    edges = np.flatnonzero(np.diff(again))
    return [(a, b + width - 1) for a, b in edges.reshape(-1, 2).tolist() if b + width - 1 - a >= least_words]


def text_runs(words: list[bytes], least_words: int, least_periods: int) -> tuple[np.ndarray, list[bytes]]:
    """Runs of a text, and its words without the repeats: each run keeps its first period."""
    numbers: dict[bytes, int] = {}
    symbols = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    parts = [
        find_runs(symbols[a:b], least_words, least_periods) + [a, 0, 0] for a, b in _stretches(symbols, least_words, least_periods)
    ]
    if not any(map(len, parts)):
        return np.zeros((0, 3), np.int64), words
    runs = np.concatenate(parts)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return runs, [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def periodic_runs(text: Column | str, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> Column:
    """A struct of the text's runs and of the text without their repeats.

    ``runs`` lists start (word number from 0), length and period in words, by start, then
    period.  Runs have at least ``least_words`` words and ``least_periods`` periods.
    ``collapsed`` holds the words that no run contains after its first period, joined by one
    space.  Words are separated by ASCII blanks and compared exactly.  Null, empty and blank
    texts have no runs and an empty ``collapsed``.
    """
    if least_periods < 2 or least_words < 2:
        raise ValueError("a run has at least two words and two periods")

    @F.arrow_udf(RESULT)
    def find(texts: pa.Array) -> pa.Array:
        ends, tables, collapsed = [0], [np.zeros((0, 3), np.int64)], []
        for value in texts.cast(pa.large_binary()):
            runs, kept = text_runs((value.as_py() or b"").split(), least_words, least_periods)
            ends.append(ends[-1] + len(runs))
            tables.append(runs)
            collapsed.append(b" ".join(kept))
        columns = [pa.array(column) for column in np.concatenate(tables).T]
        runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_RUN)))
        return pa.StructArray.from_arrays([runs, pa.array(collapsed, pa.binary()).cast(pa.string())], names=["runs", "collapsed"])

    return find(text)
