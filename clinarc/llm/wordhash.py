"""Vectorised 64-bit fingerprints of words and word windows in Arrow text columns.

Texts are read straight from the column's UTF-8 buffer, a few megabytes at a time, so a
batch of very long documents needs no more memory than one document does.  Words are the
runs of bytes outside a separator set; ASCII letters are lower-cased unless told otherwise.  Fingerprints depend
on the bytes alone: every process and every run computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text fingerprinted at a time; a longer document is one block of its own.
BLOCK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW = np.uint64(0xD6E8FEB86659FD93)

#: Separators of plain words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

#: Separators of words made of letters, digits and non-ASCII characters.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Separator of lines.
LINE_FEED = np.zeros(256, bool)
LINE_FEED[0x0A] = True

_EXACT = np.arange(1, 257, dtype=np.uint64)
_LOWER = _EXACT.copy()
_LOWER[0x41:0x5B] += np.uint64(32)

_powers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * _WINDOW
    values = values ^ (values >> np.uint64(29))
    values = values * _MULTIPLIER
    return values ^ (values >> np.uint64(32))


def _power_table(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        steps = np.full(max(64, 2 * length), _MULTIPLIER)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def hash_words(
    data: np.ndarray, separators: np.ndarray, breaks: np.ndarray, lower: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and start offsets of the words in ``data``; no word spans a break."""
    inside = ~separators[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    breaks = breaks[breaks < len(data)]
    opens[breaks] = inside[breaks]
    at = np.flatnonzero(inside)
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    first = np.flatnonzero(opens[at])
    lengths = np.diff(np.append(first, len(at)))
    offset = np.arange(len(at)) - np.repeat(first, lengths)
    terms = (_LOWER if lower else _EXACT)[data[at]] * _power_table(int(lengths.max()))[offset]
    return mix(np.add.reduceat(terms, first)), starts


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row boundaries) for runs of rows of about BLOCK_BYTES."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def document_words(column: pa.Array, separators: np.ndarray = BLANKS) -> Iterator[np.ndarray]:
    """Yield each row's word fingerprints in order; null and wordless texts give none."""
    for _, data, bounds in text_blocks(column):
        words, starts = hash_words(data, separators, bounds[:-1])
        cuts = np.searchsorted(starts, bounds)
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield words[begin:end]


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of every run of ``width`` consecutive words."""
    count = len(words) - width + 1
    if count <= 0:
        return words[:0]
    total = words[:count].copy()
    for step in range(1, width):
        total = total * _WINDOW + words[step : step + count]
    return mix(total)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct word windows; a shorter text is one window of all its words."""
    return np.unique(windows(words, min(width, len(words)))) if len(words) else words


def count_words(column: pa.Array, separators: np.ndarray = BLANKS) -> np.ndarray:
    """Number of words of each text; 0 for null."""
    counts = np.zeros(len(column), np.int64)
    for row, data, bounds in text_blocks(column):
        opens = ~separators[data]
        inside = opens.copy()
        opens[1:] &= ~inside[:-1]
        starts = bounds[:-1][bounds[:-1] < len(data)]
        opens[starts] = inside[starts]
        seen = np.append(0, np.cumsum(opens))
        counts[row : row + len(bounds) - 1] = seen[bounds[1:]] - seen[bounds[:-1]]
    return counts
