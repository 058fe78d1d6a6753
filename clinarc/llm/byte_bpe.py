"""Exact byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a byte string has one BPE encoding, and each encoding is that of a shorter
prefix plus one last token.  Storing this last token for every prefix gives the encoding in
time proportional to the length, however long the string is.  It also makes changes cheap:
bytes added at the end only need their own entries, and after an edit the entries are the
old ones again as soon as a token's length of them has come out unchanged.

A token may follow another one if merging their joined bytes gives just these two back.
Texts are first cut by a split pattern, and every match is encoded on its own.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabularies in common use.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a text that are split at a time.
WINDOW = 1 << 18

#: Entries of each table of results that a process remembers, and bytes of the longest match in them.
REMEMBERED = 1 << 17
SHORT = 64


class Vocabulary:
    """Tokens and merge order of a rank file with lines of base64 bytes and a number."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        if not all(bytes([byte]) in self.ids for byte in range(256)):
            raise ValueError("the rank file must hold every single byte as a token")
        self.longest = max(map(len, self.ids))
        self.pattern = regex.compile(pattern)
        self.may_follow = lru_cache(REMEMBERED)(self._may_follow)
        self.matches, self.prefixes = _Matches(self), _ShortPrefixes(self)

    def merge(self, data: bytes) -> list[int]:
        """Encoding by its definition: join the pair of lowest rank, leftmost first, until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, len(self.ids) + (1 << 32)) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least not in self.tokens:
                break
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[part] for part in parts]

    def _may_follow(self, left: int | None, right: int) -> bool:
        if left is None:
            return self.merge(self.tokens[right]) == [right]
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def split(self, text: str) -> Iterator[list[str]]:
        """All matches of the split pattern in order, some thousands at a time.

        Only the last match of a window may change with the characters after it, so the next
        window begins there.
        """
        at, size = 0, WINDOW
        while at + size < len(text):
            found = self.pattern.findall(text, at, at + size)
            if len(found) < 2:
                size *= 2
                continue
            found.pop()
            yield found
            at, size = at + sum(map(len, found)), WINDOW
        yield self.pattern.findall(text, at)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        return np.frombuffer(b"".join(chain.from_iterable(map(self.matches.__getitem__, found) for found in self.split(text))), np.int32)

    def extend(self, text: str, ids: np.ndarray, more: str) -> np.ndarray:
        """Token ids of ``text + more`` from those of ``text``: only its last match is encoded again."""
        last = [found[-1:] for found in self.split(text)][-1]
        last = last[0] if last else ""
        size, keep = len(last.encode()), len(ids)
        while size > 0:
            keep -= 1
            size -= len(self.tokens[int(ids[keep])])
        return np.concatenate([ids[:keep], self.encode(last + more)])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class _Matches(dict):
    """Tokens of the split pattern's matches as the bytes of 32-bit numbers; short ones are remembered."""

    def __init__(self, words: Vocabulary):
        self.words = words

    def __missing__(self, match: str) -> bytes:
        data = match.encode()
        # A match that is a token itself is that token, even if merging would not give it.
        whole = self.words.ids.get(data)
        if whole is not None:
            tokens = [whole]
        elif len(data) > SHORT:
            return np.array(PrefixTokens(self.words, data).encoding(), np.int32).tobytes()
        else:
            tokens = self.words.prefixes.encoding(data)
        tokens = array("i", tokens).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[match] = tokens
        return tokens


class _ShortPrefixes(dict):
    """Last token of every prefix met in short matches: words that begin alike share them."""

    def __init__(self, words: Vocabulary):
        self.words = words
        self[b""] = None

    def __missing__(self, prefix: bytes) -> int:
        ids, may_follow = self.words.ids, self.words.may_follow
        for at in range(len(prefix)):
            token = ids.get(prefix[at:])
            if token is not None and may_follow(self[prefix[:at]], token):
                self[prefix] = token
                return token
        raise ValueError(f"no token ends {prefix!r}")

    def encoding(self, data: bytes) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
            self[b""] = None
        out, tokens = [], self.words.tokens
        while data:
            out.append(self[data])
            data = data[: -len(tokens[out[-1]])]
        return out[::-1]


class PrefixTokens:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int | None] = [None]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; no earlier entry changes."""
        self.data += more
        self._fill(len(self.last), [])

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in the place of bytes ``start`` to ``end``; the number of entries computed again."""
        rest = self.last[end + 1 :]
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start + 1 :]
        return self._fill(start + 1, rest)

    def _fill(self, begin: int, old: list[int | None]) -> int:
        """Compute the entries from ``begin`` on; ``old`` are earlier ones of the last prefixes."""
        data, last = self.data, self.last
        ids, may_follow, longest = self.vocabulary.ids, self.vocabulary.may_follow, self.vocabulary.longest
        shift, same, at = len(data) + 1 - len(old), 0, 0
        for end in range(begin, len(data) + 1):
            # The last token often begins where that of the prefix before began.
            token = ids.get(data[at:end])
            if token is None or not may_follow(last[at], token):
                for at in range(end - longest if end > longest else 0, end):
                    token = ids.get(data[at:end])
                    if token is not None and may_follow(last[at], token):
                        break
            last.append(token)
            if old and end >= shift:
                # An entry depends on the bytes and entries of one token's length before it.
                same = same + 1 if token == old[end - shift] else 0
                if same > longest:
                    last += old[end + 1 - shift :]
                    return end + 1 - begin
        return len(data) + 1 - begin

    def encoding(self) -> list[int]:
        """Tokens of the whole string, read from its end."""
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at])
            at -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


@lru_cache(2)
def vocabulary(rank_file: bytes, pattern: str = PATTERN) -> Vocabulary:
    """The vocabulary of a rank file, read once by each process."""
    return Vocabulary(rank_file, pattern)


def token_ids(text: Column | str, rank_file: bytes, pattern: str = PATTERN) -> Column:
    """Token ids (array<int>) of whole texts, without special tokens; null texts count as empty.

    ``rank_file`` holds the contents of the vocabulary's rank file.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        words = vocabulary(rank_file, pattern)
        found = [words.encode(value.as_py() or "") for value in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*found, np.zeros(0, np.int32)]))

    return encode(text)


def extended_ids(text: Column | str, ids: Column | str, more: Column | str, rank_file: bytes, pattern: str = PATTERN) -> Column:
    """Token ids of texts that grew by ``more``, from the ids they had; nulls count as empty."""

    @F.arrow_udf("array<int>")
    def extend(texts: pa.Array, known: pa.Array, added: pa.Array) -> pa.Array:
        words = vocabulary(rank_file, pattern)
        rows = zip(texts, known, added, strict=True)
        return pa.array(
            [words.extend(a.as_py() or "", np.array(b.as_py() or [], np.int32), c.as_py() or "") for a, b, c in rows], pa.list_(pa.int32())
        )

    return extend(text, ids, more)


def decoded_bytes(ids: Column | str, rank_file: bytes) -> Column:
    """Bytes that token ids stand for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        words = vocabulary(rank_file)
        return pa.array([words.decode(row.values.to_numpy()) if row.is_valid else b"" for row in column], pa.binary())

    return decode(ids)
