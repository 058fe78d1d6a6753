"""Group documents whose word n-gram sets have a high Jaccard similarity.

Every set is hashed into groups, and its group counts are a point of a count-vector R-tree:
the summed minima of two points, or of a point and the corner of a tree node, bound the
overlap from above, and only pairs above the needed overlap are compared exactly.

One tree over a whole corpus would not scale, so sets first meet in neighbourhoods.  The
set's hash range is cut into bands; two sets above the threshold leave some band alike, with
a chance of missing all of them below one in a billion.  Small sets would leave bands empty,
and an empty band is no meeting place.  They meet by single n-grams instead: each set shows
its smallest ones, as many as are sure to include one of any partner's.  Of the sets that
share a band or a shown n-gram only those within the bound of their count vectors stay
together.  Sets joined this way, directly or in a chain, form a neighbourhood, and each
neighbourhood gets its own tree, in blocks if large.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.llm.components import connected_components
from clinarc.llm.wordhash import document_words, mix, shingle_set
from clinarc.session import work_dir

#: Slots whose smallest members make a band alike, and the accepted chance of missing a pair.
BAND_SLOTS = 4
MISS_CHANCE = 1e-9

#: Groups of the count vectors and entries of a tree node.
GROUPS = 32
NODE_ENTRIES = 16

#: Sets with one key that a task holds at once; the sets of a commoner key all stay together.
KEY_SETS = 20_000

#: n-grams of the sets that one task compares; larger neighbourhoods are cut into blocks.
BLOCK_SHINGLES = 1_000_000

_SIGNATURE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.binary()), ("bands", pa.list_(pa.int64())), ("point", pa.binary())])


@cache
def band_count(level: int, percent: int) -> int:
    """Bands for pairs whose larger set has a size of ``level`` bits; 0 if its bands would be too empty."""
    share = percent / 100
    enough = math.ceil(math.log(MISS_CHANCE) / math.log1p(-(share**BAND_SLOTS)))
    # Differing n-grams touch at most as many bands; all shared ones fall into those with a
    # chance of (differing / bands) ** shared, which is highest at one end of the size class.
    sparse = max(
        2 * size * (1 - share) / (1 + share) * MISS_CHANCE ** (-1 / (share * size)) for size in (1 << level >> 1, 1 << level)
    )
    bands = min(enough, math.ceil(sparse))
    return bands if 2 * bands < 1 << level else 0


def band_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set; different sets at least ``percent`` similar share one."""
    count = len(shingles)
    keys, single = [], False
    # The larger set of a pair sets the bands; it may be some size classes above this one.
    for level in range(count.bit_length(), (count * 100 // percent).bit_length() + 1) if count else ():
        if 2 * (100 - percent) * ((1 << level) - 1) < 100 + percent:
            continue
        bands = band_count(level, percent)
        if not bands:
            single = True
            continue
        slots = bands * BAND_SLOTS
        slot = ((shingles >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
        least = np.zeros(slots, np.uint64)
        least[slot[first].astype(int)] = shingles[first]
        filled = least.reshape(-1, BAND_SLOTS).any(axis=1)
        key = np.zeros(len(filled), np.uint64)
        for column in least.reshape(-1, BAND_SLOTS).T:
            key = mix(key + column)
        keys.append(mix(key + (np.arange(len(filled), dtype=np.uint64) << np.uint64(8)) + np.uint64(level))[filled])
    if single:
        # Partners share at least percent * count / 100 n-grams, so the smallest shared one is among these.
        keys.append(shingles[: count - -(-percent * count // 100) + 1])
    return np.concatenate([*keys, np.zeros(0, np.uint64)])


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that identify a set."""
    other = mix(shingles + np.uint64(0x5851F42D4C957F2D))
    return np.array([shingles.sum(dtype=np.uint64), other.sum(dtype=np.uint64)], np.uint64).tobytes()


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """Number of n-grams in each of GROUPS hash groups."""
    return np.bincount(((shingles >> np.uint64(7)) % np.uint64(GROUPS)).astype(int), minlength=GROUPS).astype(np.int32)


class CountTree:
    """R-tree over count vectors, from which found sets are taken out.

    Sets of like size and main group are neighbours; every node knows the largest count of
    each group and the smallest set below it.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.percent = percent
        self.order = np.lexsort((sizes, points.argmax(axis=1), np.frexp(sizes.astype(float))[1]))
        points, sizes = points[self.order], sizes[self.order]
        self.levels = [(points, sizes, np.ones(len(sizes), int))]
        while len(sizes) > NODE_ENTRIES:
            edges = np.arange(0, len(sizes), NODE_ENTRIES)
            points, sizes = np.maximum.reduceat(points, edges), np.minimum.reduceat(sizes, edges)
            self.levels.append((points, sizes, np.add.reduceat(self.levels[-1][2], edges)))

    def near(self, at: int) -> np.ndarray:
        """The remaining sets that may be similar to set ``at``; both are places in ``order``."""
        point, size = self.levels[0][0][at], self.levels[0][1][at]
        found = np.arange(len(self.levels[-1][1]))
        for points, sizes, left in reversed(self.levels):
            found = found[found < len(sizes)]
            found = found[left[found] > 0]
            # Overlap needed with a set of size n: percent / (100 + percent) * (own size + n).
            bound = np.minimum(points[found], point).sum(axis=1)
            found = found[(100 + self.percent) * bound >= self.percent * (size + sizes[found])]
            if points is not self.levels[0][0]:
                found = (found[:, None] * NODE_ENTRIES + np.arange(NODE_ENTRIES)).ravel()
        return found

    def remove(self, places: np.ndarray) -> None:
        for _, _, left in self.levels:
            np.subtract.at(left, places, 1)
            places = places // NODE_ENTRIES

    def components(self, similar: Callable[[int, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
        """The first member of each set's component; ``similar`` picks the true links among near sets."""
        root = np.full(len(self.order), -1)
        for seed in range(len(root)):
            if root[seed] >= 0:
                continue
            root[seed] = seed
            self.remove(np.array([seed]))
            queue = [seed]
            while queue:
                at = queue.pop()
                linked = self.near(at)
                if similar is not None and len(linked):
                    linked = similar(at, linked)
                if len(linked):
                    root[linked] = seed
                    self.remove(linked)
                    queue.extend(linked.tolist())
        out = np.empty(len(root), int)
        out[self.order] = self.order[root]
        return out


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The number of one member of each set's component under similarity links."""
    tree = CountTree(np.array([count_vector(s) for s in sets]), np.array([len(s) for s in sets]), percent)
    sets = [sets[i] for i in tree.order]
    sizes = tree.levels[0][1]
    universe, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes))
    mark = np.zeros(len(universe), bool)

    def similar(at: int, near: np.ndarray) -> np.ndarray:
        own = ids[starts[at] : starts[at + 1]]
        mark[own] = True
        length = sizes[near]
        before = np.append(0, np.cumsum(length)[:-1])
        flat = np.repeat(starts[near] - before, length) + np.arange(length.sum())
        overlap = np.add.reduceat(mark[ids[flat]].astype(np.int64), before)
        mark[own] = False
        return near[100 * overlap >= percent * (sizes[at] + length - overlap)]

    return tree.components(similar)


def _meetings(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Edges between the sets of each key that are within the bound, enough to hold them together.

    Rows (band, node, n, point) arrive sorted by band.
    """
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def edges(table: pa.Table) -> pa.RecordBatch:
        bands, nodes, sizes = table["band"].to_numpy(), table["node"].combine_chunks(), table["n"].to_numpy()
        points = np.frombuffer(b"".join(table["point"].to_pylist()), np.int32).reshape(-1, GROUPS)
        cuts = np.append(np.flatnonzero(np.append(True, bands[1:] != bands[:-1])), len(bands))
        pairs = cuts[:-1][np.diff(cuts) == 2]
        bound = np.minimum(points[pairs], points[pairs + 1]).sum(axis=1)
        pairs = pairs[(100 + percent) * bound >= percent * (sizes[pairs] + sizes[pairs + 1])]
        left, right = [pairs], [pairs + 1]
        for i in np.flatnonzero(np.diff(cuts) > 2).tolist():
            own = slice(cuts[i], cuts[i + 1])
            root = CountTree(points[own], sizes[own], percent).components()
            away = np.flatnonzero(root != np.arange(len(root)))
            left.append(cuts[i] + away)
            right.append(cuts[i] + root[away])
        return pa.RecordBatch.from_arrays([nodes.take(pa.array(np.concatenate(side))) for side in (left, right)], schema=schema)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            bands = table["band"].to_numpy()
            # The last key of a batch may go on in the next one.
            cut = int(np.searchsorted(bands, bands[-1])) if len(bands) else 0
            if cut:
                yield edges(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None and len(rest):
            yield edges(rest)

    return meet


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Two documents are linked when their sets of ``width``-word runs are at least ``percent``
    per cent similar (Jaccard, compared in whole numbers); component_id is the smallest
    doc_id reachable over links, the document's own included.  Words are separated by ASCII
    blanks, A-Z lower-cased; a text with fewer words is one run of all its words.  Null and
    wordless texts have an empty set and no links.  Repeated rows and ids are handled row by row;
    a null doc_id never becomes a component_id unless all ids of a component are null.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), set_digest(s), band_keys(s, percent).view(np.int64), count_vector(s).tobytes()) for s in (shingle_set(w, width) for w in document_words(batch.column(1)))]
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, f.type) for x, f in zip(columns, list(_SIGNATURE)[1:], strict=True))], schema=_SIGNATURE)

    folder = work_dir(spark, "jaccard-join")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    columns = "doc_id long, n_shingles long, node binary, bands array<long>, point binary"
    signed = written("signatures", texts.mapInArrow(sign, columns))

    # Equal sets are one node from here on, named by the smallest doc_id that holds it.
    nodes = written("nodes", signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.max("n_shingles").alias("n"),
        F.first("bands").alias("bands"), F.first("point").alias("point"),
    ))
    bands = nodes.select("node", F.explode("bands").alias("band"))
    met = bands.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("size")).where("size > 1")
    met = written("meetings", bands.join(met, "band"))
    common = met.where(F.col("size") > KEY_SETS).select(F.col("node").alias("a"), "b")
    rare = met.where(F.col("size") <= KEY_SETS).select("node", "band").join(nodes.select("node", "n", "point"), "node")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rare = rare.select("band", "node", "n", "point").repartition(parts, "band").sortWithinPartitions("band")
    near = connected_components(rare.mapInArrow(_meetings(percent), "a binary, b binary").unionByName(common))

    # Texts of the neighbourhoods, each node's once, dealt to every pair of its blocks.
    members = near.join(nodes.select("node", "first_id", "n"), "node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "root").withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) AS int)"))
    dealt = (
        texts.join(members, texts["doc_id"].eqNullSafe(members["first_id"]))
        .select("root", "node", "text", "block", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "text")
    )

    def link(table: pa.Table) -> pa.Table:
        found: dict[bytes, np.ndarray] = {}
        wanted = iter(table["node"].to_pylist())
        for chunk in table["text"].chunks:
            for words in document_words(chunk):
                # An id may stand for several texts; only the one that made the node counts.
                node, own = next(wanted), shingle_set(words, width)
                if set_digest(own) == node:
                    found[node] = own
        names = sorted(found)
        roots = linked_groups([found[name] for name in names], percent) if names else []
        return pa.table({"a": pa.array(names, pa.binary()), "b": pa.array([names[r] for r in roots], pa.binary())})

    links = dealt.groupBy("root", "low", "high").applyInArrow(link, "a binary, b binary").where("a <> b")
    joined = connected_components(links).join(nodes.select("node", "first_id"), "node")
    least = joined.groupBy("root").agg(F.min("first_id").alias("least"))
    classes = (
        nodes.join(joined.join(least, "root").select("node", "least"), "node", "left")
        .where("copies > 1 OR least IS NOT NULL")
        .select("node", F.coalesce("least", "first_id").alias("least"))
    )
    return signed.join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("least", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest doc_id.

    Columns stay.  Rows that share an id are one document and only one of them stays, unless
    the id is null: such rows are kept, as nothing tells them apart.
    """
    found = similar_documents(docs, **options)
    surplus = found.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    kept = docs.join(surplus, "doc_id", "left_anti")
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)
