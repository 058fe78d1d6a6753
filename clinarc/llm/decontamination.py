"""Find documents that contain benchmark passages, in any order, by greedy string tiling.

Word windows shared by a document and a benchmark item seed the search.  Tiles are then
laid greedily: the longest match between words not yet covered on either side is marked,
again and again, until none of the minimum length is left.  Matches of a length are found by
the fingerprints of all windows of that length, so memory follows the length of the text and
not the number of matches.  An item leaks into a document when the tiles cover enough of the
item, so passages whose parts were moved are found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from clinarc.llm.wordhash import PUNCTUATION, hash_words, mix, text_blocks, windows

#: Words in the shortest tile; a shorter item is found where all its words stand together.
LEAST_MATCH = 5
#: Share of an item's words that tiles must cover.
LEAST_COVERAGE = 0.6
#: Benchmark text broadcast at a time; a larger benchmark is searched in several passes.
BLOCK_BYTES = 64 << 20

RESULT = "document long, item string, covered int, item_words int, tiles array<struct<document_word:int,item_word:int,words:int>>"


class _Runs:
    """Fingerprints of the word runs of any length in one text, by doubling."""

    def __init__(self, words: np.ndarray):
        self.levels = [words]

    def of(self, length: int) -> np.ndarray:
        """Fingerprint of each run of ``length`` words, made of two overlapping shorter ones."""
        level = length.bit_length() - 1
        while len(self.levels) <= level:
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(mix(last[:-half] * _PAIR + last[half:]) if len(last) > half else last[:0])
        parts, apart = self.levels[level], length - (1 << level)
        return parts[: len(parts) - apart] * _PAIR + parts[apart:] if len(parts) > apart else parts[:0]


_PAIR = np.uint64(0x9FB21C651E98DF25)
#: Stand for covered words; one for each side, so that they never match.
_COVERED = (np.uint64(1), np.uint64(2))


def _in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def greedy_tiles(document: np.ndarray, item: np.ndarray, least: int = LEAST_MATCH) -> list[tuple[int, int, int]]:
    """Lay non-overlapping tiles over the matches of two word sequences, longest first.

    Returns (document position, item position, words); among equally long matches the
    earliest in the item comes first, then the earliest in the document.
    """
    document, item = document.copy(), item.copy()
    tiles, most = [], min(len(document), len(item))
    while most >= least:
        ours, theirs = _Runs(document), _Runs(item)
        shared = lambda length: _in(ours.of(length), np.sort(theirs.of(length))).any()
        low, high = least - 1, most
        # A match of some length holds matches of every shorter one.
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if shared(middle) else (low, middle - 1)
        if low < least:
            break
        most = low
        wanted, runs = theirs.of(most), ours.of(most)
        at = int(np.flatnonzero(_in(wanted, np.unique(runs[_in(runs, np.sort(wanted))])))[0])
        where = int(np.argmax(runs == wanted[at]))
        tiles.append((where, at, most))
        document[where : where + most], item[at : at + most] = _COVERED
    return tiles


class _Items:
    """Benchmark items of one block with their windows sorted for look-ups.

    Items shorter than a tile have one window, all their words.
    """

    def __init__(self, names: list[str], texts: list[str], least: int):
        self.names, self.least, self.words = names, least, []
        for _, data, bounds in text_blocks(pa.array(texts, pa.large_string())):
            words, starts = hash_words(data, PUNCTUATION, bounds[:-1])
            self.words += np.split(words, np.searchsorted(starts, bounds[1:-1]))
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width in {min(least, len(words)) for words in self.words} - {0}:
            own = {i: windows(words, width) for i, words in enumerate(self.words) if min(least, len(words)) == width}
            seeds, owners = np.concatenate(list(own.values())), np.repeat(list(own), [len(found) for found in own.values()])
            order = np.argsort(seeds, kind="stable")
            self.seeds[width] = seeds[order], owners[order]

    def near(self, words: np.ndarray) -> np.ndarray:
        """Positions at which a window of some item begins."""
        hits = [np.flatnonzero(_in(windows(words, width), seeds)) for width, (seeds, _) in self.seeds.items()]
        return np.unique(np.concatenate([*hits, np.zeros(0, int)]))

    def leaks(self, words: np.ndarray, coverage: float) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Items covered by a text, with their tiles."""
        for width, (seeds, owners) in self.seeds.items():
            own = windows(words, width)
            found = np.unique(own[_in(own, seeds)])
            low, high = np.searchsorted(seeds, found, "left"), np.searchsorted(seeds, found, "right")
            for item in np.unique(np.concatenate([*(owners[a:b] for a, b in zip(low, high, strict=True)), np.zeros(0, int)])).astype(int):
                wanted = windows(self.words[item], width)
                # Shared windows cover at most this many of the item's words; most chance hits end here.
                if _covered(_in(wanted, found), width).sum() < coverage * len(self.words[item]):
                    continue
                # Only stretches of shared windows can hold tiles; a gap keeps them apart.
                inside = _covered(_in(own, np.sort(wanted)), width)
                kept = np.flatnonzero(inside | np.append(False, inside[:-1]))
                stretches = np.where(inside[kept], words[kept], _COVERED[0])
                tiles = [(int(kept[at]), start, length) for at, start, length in greedy_tiles(stretches, self.words[item], width)]
                if sum(length for _, _, length in tiles) >= coverage * len(self.words[item]):
                    yield int(item), tiles


def _covered(begins: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window of ``width`` words that begins where ``begins`` is true."""
    covered = np.append(begins, np.zeros(width - 1, bool))
    for step in range(1, width):
        covered[step : step + len(begins)] |= begins
    return covered


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list[str], list[str]]]:
    """Names and texts of the items, about ``block_bytes`` at a time; one block at least."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    rows: list[Row] = []
    size = 0
    for row in items.orderBy("item_id", "text").toLocalIterator():
        if size > block_bytes:
            yield [r["item_id"] for r in rows], [r["text"] for r in rows]
            rows, size = [], 0
        rows.append(row)
        size += len(row["text"])
    yield [r["item_id"] for r in rows], [r["text"] for r in rows]


def _leaking_texts(text: pa.Array, known: _Items, coverage: float) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """(row, item, tiles) for every leak into a column of texts."""
    for row, data, bounds in text_blocks(text):
        words, starts = hash_words(data, PUNCTUATION, bounds[:-1])
        cuts = np.searchsorted(starts, bounds)
        # One look-up for the whole block finds the few texts that share a window.
        for i in np.unique(np.searchsorted(cuts, known.near(words), "right") - 1).tolist():
            for item, tiles in known.leaks(words[cuts[i] : cuts[i + 1]], coverage):
                yield row + i, item, tiles


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least: int = LEAST_MATCH, coverage: float = LEAST_COVERAGE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document and benchmark item (doc_id, text / item_id, text) that leaks into it.

    Returns doc_id, item_id (text), coverage (share of the item's words under tiles) and
    tiles.  Null or empty documents and items match nothing; items with fewer than ``least``
    words leak where all their words stand together.  Repeated documents are reported once
    each.  Documents are never shuffled: the benchmark is broadcast in blocks of
    ``block_bytes``, and the driver holds one block at a time.
    """
    slim = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for block in _item_blocks(benchmark, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = _Items(*shared.value, least)
            for batch in batches:
                out: dict[str, list] = {name: [] for name in _ARROW.names}
                for row, item, tiles in _leaking_texts(batch.column(1), known, coverage):
                    out["document"].append(batch.column(0)[row].as_py())
                    out["item"].append(known.names[item])
                    out["covered"].append(sum(n for _, _, n in tiles))
                    out["item_words"].append(len(known.words[item]))
                    out["tiles"].append([{"document_word": d, "item_word": p, "words": n} for d, p, n in tiles])
                yield pa.RecordBatch.from_pydict(out, schema=_ARROW)

        part = slim.mapInArrow(search, RESULT)
        found = part if found is None else found.unionByName(part)
    return found.select(
        F.col("document").alias("doc_id"), F.col("item").alias("item_id"), (F.col("covered") / F.col("item_words")).alias("coverage"), "tiles"
    )


_ARROW = pa.schema([
    ("document", pa.int64()), ("item", pa.string()), ("covered", pa.int32()), ("item_words", pa.int32()),
    ("tiles", pa.list_(pa.struct([("document_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())]))),
])


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, least: int = LEAST_MATCH, coverage: float = LEAST_COVERAGE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay.

    Each row is judged by its own text, so documents without an id or with a repeated one
    are treated like all others.
    """
    for block in _item_blocks(benchmark, block_bytes):
        docs = docs.where(~_leaks(docs.sparkSession.sparkContext.broadcast(block), least, coverage))
    return docs


def _leaks(shared, least: int, coverage: float) -> Column:
    """Whether a document's text holds an item of a broadcast block."""
    built: list[_Items] = []

    @F.arrow_udf(BooleanType())
    def leaks(text: pa.Array) -> pa.Array:
        if not built:
            built.append(_Items(*shared.value, least))
        out = np.zeros(len(text), bool)
        out[[row for row, _, _ in _leaking_texts(text, built[0], coverage)]] = True
        return pa.array(out)

    return leaks("text")
