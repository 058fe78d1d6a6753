"""Mix document sources to target weights, repeating small sources as little as possible.

A document may belong to several sources.  Documents are totalled by the set of sources
they belong to; a min-cost flow then routes each set's words to the sources' quotas, with
every further repetition of a set dearer than the one before.  Last, documents are chosen
in a seeded order until their set's share is filled.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clinarc.llm.seeded_order import with_running_total
from clinarc.llm.wordhash import count_words

#: Times a document may be taken at most.
MAX_REPEATS = 3

#: Weights of the sources in code point order, repeating; null comes last.
DEFAULT_WEIGHTS = (5, 2, 1)


@F.arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Number of blank-separated words of each text; 0 for null."""
    return pa.array(count_words(text))


def targets_by_weight(
    sizes: dict[str | None, int], weights: Sequence[float] = DEFAULT_WEIGHTS, repeats: int = MAX_REPEATS
) -> dict[str | None, float]:
    """Share the total size by weight; none gets more than ``repeats`` times its own size.

    What a capped source cannot take is shared again by weight among the others.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target: dict[str | None, float] = {}
    rest, free = float(sum(sizes.values())), names
    while free:
        unit = rest / sum(weight[name] for name in free)
        full = [name for name in free if weight[name] * unit > repeats * sizes[name]]
        if not full:
            return target | {name: weight[name] * unit for name in free}
        for name in full:
            target[name] = float(repeats * sizes[name])
            rest -= target[name]
        free = [name for name in free if name not in target]
    return target


def route_words(
    supplies: dict[tuple, int], quotas: dict[str | None, int], repeats: int = MAX_REPEATS
) -> dict[tuple, int]:
    """Words to take from each set of sources so that the quotas fill at least cost.

    ``supplies`` maps a set of sources (a tuple) to its words.  The k-th repetition of a set
    costs k a word, so repetitions are spread before any set is repeated again.
    """
    taken = dict.fromkeys(supplies, 0)
    members = defaultdict(list)
    for group in supplies:
        for name in group:
            members[name].append(group)
    routed: dict[tuple, dict] = {group: defaultdict(int) for group in supplies}
    left = dict(quotas)
    for layer in range(1, repeats + 1):
        # All paths that open this layer cost the same, and paths through sets opened
        # earlier only re-route words at no cost: fill each layer before the next.
        for start in supplies:
            while (room := layer * supplies[start] - taken[start]) > 0:
                came: dict = {("set", start): None}
                queue, end = deque([("set", start)]), None
                while queue and end is None:
                    kind, at = queue.popleft()
                    if kind == "set":
                        steps = [("source", name) for name in at]
                    elif left[at] > 0:
                        end = (kind, at)
                        break
                    else:
                        steps = [("set", group) for group in members[at] if routed[group][at] > 0]
                    for step in steps:
                        if step not in came:
                            came[step] = (kind, at)
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                back = [(path[i + 1][1], path[i][1]) for i in range(1, len(path) - 1, 2)]
                amount = min([room, left[end[1]], *(routed[group][name] for group, name in back)])
                for i in range(0, len(path), 2):
                    routed[path[i][1]][path[i + 1][1]] += amount
                for group, name in back:
                    routed[group][name] -= amount
                taken[start] += amount
                left[end[1]] -= amount
    return taken


def mix_sources(
    docs: DataFrame,
    sources: str = "source",
    size: str = "size",
    key: str = "doc_id",
    targets: Callable[[dict[str | None, int]], dict[str | None, float]] = targets_by_weight,
    repeats: int = MAX_REPEATS,
    seed: int = 29,
) -> DataFrame:
    """Add copies (times the mix takes the document), source_size and target.

    ``sources`` is a text column or an array of texts; ``size`` must not be null.  With
    several sources, source_size and target are sums over the document's sources.  A null
    source (or a null or empty array) is a source of its own.  Each set of sources is filled
    to within half of the document at its border.  Only one total per distinct set of
    sources reaches the driver: their number is that of a mixture's recipe, not of its
    documents.  An empty table gives an empty result.
    """
    listed = dict(docs.dtypes)[sources].startswith("array")
    names = F.array_sort(F.array_distinct(F.col(sources))) if listed else F.array(F.col(sources))
    docs = docs.drop("copies", "source_size", "target").withColumn("_names", names)
    docs = docs.withColumn("_set", F.coalesce(F.to_json("_names", {"ignoreNullFields": "false"}), F.lit("[]")))
    totals = docs.groupBy("_set").agg(F.first("_names").alias("names"), F.sum(size).alias("words")).collect()
    supplies: dict[tuple, int] = defaultdict(int)
    sizes: dict[str | None, int] = defaultdict(int)
    group_of = {row["_set"]: tuple(row["names"] or [None]) for row in totals}
    for row in totals:
        supplies[group_of[row["_set"]]] += row["words"]
        for name in group_of[row["_set"]]:
            sizes[name] += row["words"]
    wanted = targets(dict(sizes))
    taken = route_words(dict(supplies), {name: round(wanted[name]) for name in sizes}, repeats)
    shares = []
    for text, group in group_of.items():
        full, part = divmod(taken[group], supplies[group]) if supplies[group] else (1, 0)
        shares.append((text, json_key(group), full, part, sum(sizes[n] for n in group), math.fsum(wanted[n] for n in group)))
    schema = "_text string, _group string, _full long, _part long, source_size long, target double"
    table = docs.sparkSession.createDataFrame(shares, schema)
    placed = docs.join(F.broadcast(table) if len(shares) <= 100_000 else table, F.col("_set") == F.col("_text"))
    placed = with_running_total(placed, "_group", [key, size], size, seed)
    extra = (F.col("_part") > 0) & (2 * F.col("_before") + F.col(size) <= 2 * F.col("_part"))
    return placed.withColumn("copies", (F.col("_full") + extra.cast("long")).cast("int")).drop(
        "_names", "_set", "_text", "_group", "_full", "_part", "_order", "_before", "_total"
    )


def json_key(group: tuple) -> str:
    """One text for each set of sources."""
    return repr(group)


def take_mix(docs: DataFrame, sources: str = "source", key: str = "doc_id", **options) -> DataFrame:
    """The mixture itself: each document as often as the mix takes it, columns unchanged."""
    # Whole rows travel as one value, so no column of theirs can clash with the mixture's.
    rows = docs.select(F.struct("*").alias("row"), F.col(sources).alias("source"), F.col(key).alias("doc_id"), word_count("text").alias("size"))
    mixed = mix_sources(rows, **options).where("copies > 0")
    return mixed.select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")
