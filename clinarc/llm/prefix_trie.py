"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

Every distinct sequence of first turns is a node.  Conversations become sequences of turn
ids, equal ones are counted once, and the distinct ones are sorted over the whole cluster.
Each shard of neighbours in this order is packed into a double-array trie: the child of a
node by turn t lies at BASE[node] + t, and CHECK names its parent.  As the shards follow one
order, only the nodes on the path to a shard's first and last sequence can also lie in
another shard; their figures are sums, which one grouping adds up.

Memory grows with the longest single conversation, not with how often a beginning occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinarc.operators.expand import salted_join
from clinarc.session import checkpoint_root, work_dir

#: Turns of distinct conversations that are packed into one trie.
SHARD_TURNS = 200_000

#: Free slots tried for a node with several children before its children go behind all others.
TRIES = 64

_NONE = np.iinfo(np.int64).max
_NODES = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")]
    + [("members", pa.string()), ("node", pa.binary()), ("parent", pa.binary())]
)
_NODE_COLUMNS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
    "members string, node binary, parent binary"
)


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per conv_id with its turns in order, each as an id of role and text and its length.

    Turns follow their number, null first; equal numbers follow role and the beginning of the
    text.  Null roles and texts count as empty.  Rows without a conv_id are one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.struct("turn", role.alias("role"), F.left(text, F.lit(32)).alias("begin"), F.substring(named, 1, 16).alias("id"), F.char_length(text).alias("chars")).alias("_turn"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    return ordered.select("conv_id", F.transform("_turns", lambda t: F.struct(t["id"].alias("id"), t["chars"].alias("chars"))).alias("turns"))


class DoubleArray:
    """Trie over rows of symbols (numbers from 0 up) in an order that keeps equal beginnings together."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.symbols, self.starts, self.lengths = symbols, starts, lengths
        size = len(symbols) + int(symbols.max(initial=0)) + 2
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1)
        self.check[0] = 0
        self._free = self._top = 1
        at = np.zeros(len(starts), np.int64)
        for rows, turn in self._levels():
            parents = at[rows]
            first = _changes(parents, turn)
            self._place(parents[first], turn[first])
            at[rows] = self.base[parents] + turn

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth the rows that reach it, and their symbols there."""
        rows, depth = np.flatnonzero(self.lengths > 0), 0
        while len(rows):
            yield rows, self.symbols[self.starts[rows] + depth]
            depth += 1
            rows = rows[self.lengths[rows] > depth]

    def _place(self, parents: np.ndarray, children: np.ndarray) -> None:
        """Find a base for every parent so that all of its children fall on free slots."""
        edges = np.append(_changes(parents), len(parents))
        widths = np.diff(edges)
        for i in np.flatnonzero(widths > 1).tolist():
            own = children[edges[i] : edges[i + 1]]
            least, span = int(own.min()), int(np.ptp(own)) + 1
            self._grow(self._top + span)
            for slot in [*self._open(TRIES), self._top]:
                slots = slot + own - least
                self._grow(slot + span)
                if (self.check[slots] < 0).all():
                    break
            self._take(parents[edges[i]], slots, slot - least)
        alone = edges[:-1][widths == 1]
        slots = self._open(len(alone))
        self._take(parents[alone], slots, slots - children[alone])

    def _open(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        self._grow(self._top + count)
        while self.check[self._free] >= 0:
            self._free += 1
        size = max(64, 2 * count)
        while True:
            found = np.flatnonzero(self.check[self._free : self._free + size] < 0)[:count]
            if len(found) == count:
                return found + self._free
            size *= 2

    def _take(self, parents: np.ndarray, slots: np.ndarray, base: np.ndarray) -> None:
        self.base[parents] = base
        self.check[slots] = parents
        self._top = max(self._top, int(slots.max(initial=0)) + 1)

    def _grow(self, size: int) -> None:
        if size >= len(self.check):
            more = size + len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 1 the rows that reach it, and their nodes."""
        at = np.zeros(len(self.starts), np.int64)
        for rows, turn in self._levels():
            at[rows] = self.base[at[rows]] + turn
            yield rows, at[rows]

    def path(self, row: int) -> list[int]:
        """Nodes from the root to the end of a row."""
        nodes = [0]
        for symbol in self.symbols[self.starts[row] :][: self.lengths[row]].tolist():
            nodes.append(int(self.base[nodes[-1]]) + symbol)
        return nodes


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _dense(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number the distinct turns by depth of first use: siblings get numbers close to each other."""
    depth = np.arange(len(ids)) - np.repeat(starts, lengths)
    _, first, number = np.unique(ids[np.argsort(depth, kind="stable")], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    out = np.empty(len(ids), np.int64)
    out[np.argsort(depth, kind="stable")] = rank[number]
    return out


def shard_nodes(shard: pa.Table, seen: int, shared: int) -> pa.RecordBatch:
    """All nodes of neighbouring distinct sequences, with sums over the shard.

    ``seen`` is the depth to which the sequence before the shard begins like its first one (-1
    if there is none), ``shared`` the same of its last one and the sequence after it.  Nodes
    that another shard may hold too have a ``node`` key.
    """
    shard = shard.combine_chunks()
    turns = shard["turns"].combine_chunks()
    lengths = turns.value_lengths().to_numpy().astype(np.int64)
    starts, flat = np.cumsum(lengths) - lengths, turns.flatten()
    ids = np.frombuffer(b"".join(flat.field("id").to_pylist()), "S16") if len(flat) else np.zeros(0, "S16")
    chars = flat.field("chars").to_numpy(zero_copy_only=False).astype(np.int64)
    copies, lowest = shard["n"].to_numpy(), shard["low"].fill_null(_NONE).to_numpy()
    trie = DoubleArray(_dense(ids, starts, lengths), starts, lengths)

    count = len(trie.check)
    convs, low, depth, length = (np.zeros(count, np.int64) for _ in range(4))
    children, leaves, saved, fresh = (np.zeros(count, np.int64) for _ in range(4))
    convs[0], low[0] = copies.sum(), lowest.min()
    levels, members = [np.zeros(1, np.int64)], {}
    ends = np.zeros(len(starts), np.int64)
    for rows, nodes in trie.walk():
        first = _changes(nodes)
        own = nodes[first]
        convs[own], low[own] = np.add.reduceat(copies[rows], first), np.minimum.reduceat(lowest[rows], first)
        depth[own], length[own] = len(levels), chars[starts[rows[first]] + len(levels) - 1]
        ends[rows] = nodes
        levels.append(own)
    members = dict(zip(ends.tolist(), shard["members"].to_pylist(), strict=True))

    start, stop = trie.path(0), trie.path(len(starts) - 1)
    every = np.concatenate(levels)
    fresh[every] = 1
    fresh[start[: seen + 1]] = 0
    np.add.at(children, trie.check[every[1:]], fresh[every[1:]])
    inner = np.zeros(count, bool)
    inner[trie.check[every[1:]]] = True
    # The next shard continues the last sequence: its end has children there.
    inner[stop[-1]] |= shared == len(stop) - 1
    leaves[every] = ~inner[every]
    saved[every] = (convs[every] - fresh[every]) * length[every]
    for own in reversed(levels[1:]):
        np.add.at(leaves, trie.check[own], leaves[own])
        np.add.at(saved, trie.check[own], saved[own])

    keys: dict[int, bytes] = {}
    for row, path, last in ((0, start, seen), (len(starts) - 1, stop, shared)):
        name = hashlib.sha256()
        for level, node in enumerate(path[: max(0, last) + 1]):
            if level:
                name.update(ids[starts[row] + level - 1].ljust(16, b"\0"))
            keys[node] = name.digest()[:16]
    parents = trie.check[every]
    known = lambda values: pa.array(values, mask=values == _NONE)
    columns = [known(low[every]), pa.array(depth[every]), known(np.where(every == 0, _NONE, low[parents]))]
    columns += [pa.array(values[every]) for values in (convs, children, leaves, saved)]
    columns += [pa.array(map(members.get, every.tolist()), pa.string()), pa.array(map(keys.get, every.tolist()), pa.binary())]
    columns.append(pa.array([keys.get(p) if at else None for at, p in zip(every.tolist(), parents.tolist(), strict=True)], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, schema=_NODES)


def _common(one: list, other: list) -> int:
    return next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def _trie_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted partition into shards and emit their nodes."""
    shard, size, seen, last = [], 0, None, -1
    for batch in batches:
        if not batch.num_rows:
            continue
        if seen is None:
            seen, last = batch["seen"][0].as_py(), batch["shared"][0].as_py()
        if size >= SHARD_TURNS:
            shared = _common(shard[-1]["turns"][-1].as_py(), batch["turns"][0].as_py())
            yield shard_nodes(pa.Table.from_batches(shard), seen, shared)
            shard, size, seen = [], 0, shared
        shard.append(batch)
        size += len(batch["turns"].flatten())
    if shard:
        yield shard_nodes(pa.Table.from_batches(shard), seen, last)


def member_digests(members: DataFrame) -> DataFrame:
    """For every ``sequence`` the SHA-256 of its conv_ids: decimal, ascending, joined by commas.

    The ids of a very common sequence are sorted and written out by many tasks; the last step
    reads such a sequence as a stream of long pieces.  Null ids are left out.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, ids = batch["sequence"].to_numpy(zero_copy_only=False), batch["conv_id"]
            edges = np.append(_changes(names), len(names)).tolist()
            texts = ids.cast(pa.string()).to_pylist()
            pieces = [",".join(texts[a:b]) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["sequence"].take(pa.array(edges[:-1])), ids.take(pa.array(edges[:-1])), pa.array(pieces, pa.string())], names=["sequence", "first", "ids"]
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hasher = None
        for batch in batches:
            done = []
            for own, ids in zip(batch["sequence"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if own == name:
                    hasher.update(b"," + ids.encode())
                    continue
                if hasher:
                    done.append((name, hasher.hexdigest()))
                name, hasher = own, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([{"sequence": a, "members": b} for a, b in done], schema=found)
        if hasher:
            yield pa.RecordBatch.from_pylist([{"sequence": name, "members": hasher.hexdigest()}], schema=found)

    found = pa.schema([("sequence", pa.binary()), ("members", pa.string())])
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = members.where("conv_id IS NOT NULL").select("sequence", "conv_id")
    rows = rows.repartitionByRange(parts, "sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
    pieces = rows.mapInArrow(join, "sequence binary, first long, ids string")
    return pieces.repartition(parts, "sequence").sortWithinPartitions("sequence", "first").mapInArrow(digest, "sequence binary, members string")


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """One row per distinct beginning of the ``turns`` of conversations (see :func:`turn_sequences`).

    conv_id (smallest member) and depth name the node, parent_conv_id and depth - 1 its parent;
    n_convs members begin with it, n_children nodes continue it, n_leaves nodes at or below it
    have no continuation.  saved_chars adds up, at and below it, the characters of the last turn
    for every member but one: what need not be processed again.  members is the digest of the
    conversations that end here (:func:`member_digests`), null if none does.  A conversation
    without turns is a member of the root, the node of depth 0.  No conversations, no nodes.
    """
    spark = sequences.sparkSession
    folder = work_dir(spark, "prefix-trie")
    name = F.unhex(F.sha2(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""), 256))
    sequences.select("conv_id", "turns", F.substring(name, 1, 16).alias("sequence")).write.parquet(f"{folder}/sequences")
    named = spark.read.parquet(f"{folder}/sequences")
    distinct = named.groupBy("sequence").agg(F.count("*").alias("n"), F.min("conv_id").alias("low"), F.any_value("turns").alias("turns"))
    distinct = distinct.join(member_digests(named), "sequence", "left").drop("sequence")

    # Sorted over all partitions; the checkpoint fixes which sequences border on each other.
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = distinct.repartitionByRange(parts, "turns").sortWithinPartitions("turns")
    ranged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row per partition: small enough for one window and a broadcast.
    order = Window.orderBy("_part")
    borders = ranged.groupBy("_part").agg(F.min("turns").alias("first"), F.max("turns").alias("last")).withColumn("before", F.lag("last").over(order))
    alike = "coalesce(nullif(array_position(zip_with(before, first, (a, b) -> a <=> b), false), 0) - 1, size(first))"
    borders = borders.select("_part", F.expr(f"CASE WHEN before IS NULL THEN -1 ELSE {alike} END").alias("seen"))
    borders = borders.withColumn("shared", F.coalesce(F.lead("seen").over(order), F.lit(-1)))
    ranged.join(F.broadcast(borders), "_part").select("turns", "n", "low", "members", "seen", "shared").mapInArrow(
        _trie_shards, _NODE_COLUMNS
    ).write.parquet(f"{folder}/nodes")

    nodes = spark.read.parquet(f"{folder}/nodes")
    merged = nodes.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")],
        F.max("members").alias("members"), F.max("parent").alias("parent"),
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "members"]
    own = nodes.where("node IS NULL")
    below = own.where("parent IS NOT NULL").drop("parent_conv_id", "node").unionByName(merged.drop("node"))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return own.where("parent IS NULL").select(*columns).unionByName(salted_join(below, above, "parent", "left").select(*columns))
