"""Document quality by co-training two separate views of a page.

One classifier reads the text itself, as hashed byte trigrams and the share of repeated
passages; the other reads the page's metadata
only: language, source and declared length.  In each round both score all
unlabelled documents, and either one labels those it is surest of for the other.  Their
calibrated scores are combined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField, StructType

from clinarc.llm.labelled_sample import labelled_sample
from clinarc.llm.wordhash import BLANKS, hash_words, mix, text_blocks, windows
from clinarc.session import work_dir

#: Labelled documents used for training at most.
LABELLED_DOCS = 4_000
#: Documents that a classifier labels for the other one in a round at most.
HANDED_OVER = 500
#: A classifier hands over only documents whose class it gives at least this probability.
SUREST = 0.95
ROUNDS = 3

TRIGRAM_BITS = 14
#: The feature after the last trigram: the share of repeated passages, weighed against theirs.
REPEATS = 1 << TRIGRAM_BITS
REPEATS_WEIGHT = 0.3
CATEGORY_SLOTS = 64
#: A document is rejected when its combined quality score is below this.
LEAST_SCORE = 0.5

METADATA = ("lang", "source", "n_chars")
WEIGHTS = "content array<double>, content_bias double, metadata array<double>, metadata_bias double, combination array<double>"


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _trigrams(data: np.ndarray) -> np.ndarray:
    code = data[:-2].astype(np.uint32) | data[1:-1].astype(np.uint32) << np.uint32(8) | data[2:].astype(np.uint32) << np.uint32(16)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIGRAM_BITS)


def _repeated(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of each text's five-word windows that occur more than once in it."""
    words, starts = hash_words(data, BLANKS, bounds[:-1])
    seeds = windows(words, 5)
    texts = np.searchsorted(bounds, starts, "right")[: len(seeds)]
    inside = np.searchsorted(bounds, starts, "right")[4:] == texts
    seeds, texts = seeds[inside], texts[inside]
    if not len(seeds):
        return np.zeros(len(bounds) - 1)
    seeds = seeds ^ mix(texts.astype(np.uint64))
    order = np.argsort(seeds)
    same = np.append(False, np.diff(seeds[order]) == 0)
    same[:-1] |= same[1:]
    count = len(bounds)
    return (np.bincount(texts[order[same]], minlength=count) / np.maximum(1, np.bincount(texts, minlength=count)))[1:count]


def content_sums(text: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Mean trigram weight of each text plus the weight of its repeats; 0 for texts under three bytes."""
    out = np.zeros(len(text))
    for row, data, bounds in text_blocks(text):
        if len(data) < 3:
            continue
        seen = np.append(0, np.cumsum(weights[_trigrams(data)]))
        last = np.maximum(bounds[1:] - 2, bounds[:-1])
        sums = seen[np.minimum(last, len(seen) - 1)] - seen[np.minimum(bounds[:-1], len(seen) - 1)]
        repeats = weights[REPEATS] * REPEATS_WEIGHT * _repeated(data, bounds)
        out[row : row + len(last)] = sums / np.maximum(1, last - bounds[:-1]) + repeats
    return out


@F.arrow_udf(StructType([StructField("grams", ArrayType(IntegerType())), StructField("shares", ArrayType(FloatType()))]))
def trigram_shares(text: pa.Array) -> pa.Array:
    """The distinct hashed trigrams of each whole text and their shares in per cent.

    The share of repeats comes last.  However long a text is, it has at most 16,385 features.
    """
    grams, shares, ends = [], [], [0]
    for _, data, bounds in text_blocks(text):
        for begin, end, repeats in zip(bounds[:-1], bounds[1:], _repeated(data, bounds), strict=True):
            counts = np.bincount(_trigrams(data[begin:end])) if end - begin >= 3 else np.zeros(0, int)
            found = np.flatnonzero(counts)
            grams.append(np.append(found, REPEATS).astype(np.int32))
            shares.append((100 * np.append(counts[found] / max(1, counts.sum()), REPEATS_WEIGHT * repeats)).astype(np.float32))
            ends.append(ends[-1] + len(found) + 1)
    ends = pa.array(ends, pa.int32())
    columns = [(grams, np.int32), (shares, np.float32)]
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*c, np.zeros(0, kind)]))) for c, kind in columns]
    return pa.StructArray.from_arrays(lists, names=["grams", "shares"])


def _slots(values: list, salt: int) -> np.ndarray:
    """Hashed slot of each category; null is a category of its own."""
    table = {v: sum(b * 31 ** (i % 8) for i, b in enumerate(f"{salt}={v}".encode())) % CATEGORY_SLOTS for v in set(values)}
    return np.array([table[v] for v in values], int)


def metadata_features(langs: list, sources: list, declared: np.ndarray) -> np.ndarray:
    """Hashed language and source, and the declared length on a log scale and in steps of e."""
    length = np.log1p(np.maximum(declared.astype(float), 0))
    features = np.zeros((len(length), 2 * CATEGORY_SLOTS + 17))
    at = np.arange(len(length))
    features[at, _slots(langs, 1)] = 0.3
    features[at, CATEGORY_SLOTS + _slots(sources, 2)] = 0.3
    features[at, 2 * CATEGORY_SLOTS + np.minimum(length, 15).astype(int)] = 0.3
    features[:, -1] = length / 10
    return features


@dataclass
class QualityModel:
    """Linear weights of both views and the combination of their scores."""

    content: np.ndarray
    content_bias: float
    metadata: np.ndarray
    metadata_bias: float
    combination: np.ndarray  # bias, weight of the content view, weight of the metadata view

    def combine(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        views = np.clip(np.column_stack([np.ones(len(content)), content, metadata]), -8, 8)
        return _sigmoid(views @ self.combination)


def _fit(score, back, size: int, labels: np.ndarray, weight: np.ndarray, steps: int, rate: float, decay: float) -> tuple[np.ndarray, float]:
    """Logistic regression by full adaptive gradient steps over any feature layout."""
    w, bias, seen = np.zeros(size), 0.0, np.full(size + 1, 1e-8)
    for _ in range(steps):
        error = (_sigmoid(score(w) + bias) - labels) * weight / max(1e-9, weight.sum())
        gradient = np.append(back(error) + decay * w, error.sum())
        seen = 0.9 * seen + 0.1 * gradient**2
        step = rate * gradient / np.sqrt(seen + 1e-12)
        w -= step[:-1]
        bias -= float(step[-1])
        rate *= 0.98
    return w, bias


def fit_views(rows: pa.Table) -> QualityModel:
    """Fit both views and their combination.

    ``rows`` has the trigram shares and metadata of each document, the label that each view
    learns from (content_label and metadata_label: 1 good, 0 bad, null none) and ``held``,
    the label of documents that calibrate the combination instead (else null).
    """
    count, size = len(rows), REPEATS + 1
    rows = rows.combine_chunks()
    label = lambda name: rows[name].cast(pa.float64()).fill_null(-1.0).to_numpy()
    lists = {name: rows[name].chunk(0) if count else pa.array([], pa.list_(pa.float32())) for name in ("grams", "shares")}
    owners = np.repeat(np.arange(count), lists["grams"].value_lengths().to_numpy(zero_copy_only=False).astype(int))
    grams = lists["grams"].flatten().to_numpy(zero_copy_only=False).astype(np.int32)
    shares = lists["shares"].flatten().to_numpy(zero_copy_only=False)
    metadata = metadata_features(rows["lang"].to_pylist(), rows["source"].to_pylist(), rows["n_chars"].fill_null(0).to_numpy())
    layouts = {
        "content": (
            lambda w: np.bincount(owners, shares * w.astype(np.float32)[grams], count),
            lambda error: np.bincount(grams, shares * error.astype(np.float32)[owners], size),
            size, 60, 0.05, 1e-5,
        ),
        "metadata": (lambda w: metadata @ w, lambda error: metadata.T @ error, metadata.shape[1], 250, 0.1, 1e-4),
    }
    fitted, raw = {}, {}
    for view, (score, back, width, steps, rate, decay) in layouts.items():
        own = label(f"{view}_label")
        use = own >= 0
        good = float((own[use] == 1).mean()) if use.any() else 1.0
        weight = np.where(use, np.where(own == 1, 1.0, np.clip(good / max(1e-9, 1 - good), 1, 3)), 0.0)
        fitted[view] = _fit(score, back, width, own.clip(0), weight, steps, rate, decay)
        raw[view] = score(fitted[view][0]) + fitted[view][1]
    held = label("held")
    stacked = np.clip(np.column_stack([np.ones(count), raw["content"], raw["metadata"]]), -8, 8)
    even = np.array([0.0, 0.5, 0.5])
    combine = lambda: _fit(lambda w: stacked @ (w + even), lambda error: stacked.T @ error, 3, held.clip(0), (held >= 0).astype(float), 200, 0.05, 1e-3)[0]
    combination = combine()
    # A view that would count against its own verdict has learnt nothing and is left out.
    against = np.append(False, (combination + even)[1:] < 0)
    if against.any():
        stacked[:, against], even[against] = 0, 0
        combination = combine()
    return QualityModel(fitted["content"][0] * 100, fitted["content"][1], *fitted["metadata"], combination + even)


def _fit_task(rows: pa.Table) -> pa.Table:
    order = ("doc_id", "content_label", "metadata_label", "held", "n_chars", "lang", "source")
    return pa.Table.from_pylist([vars(fit_views(rows.sort_by([(name, "ascending") for name in order])))])


def train_quality(
    docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_DOCS, handed_over: int = HANDED_OVER, rounds: int = ROUNDS
) -> QualityModel:
    """Co-train on at most ``labelled`` documents with a label and on all documents without.

    Every round scores all unlabelled documents; each view then labels up to ``handed_over``
    of them for the other view, bad ones in their share among the labels.  A fifth of the
    labelled documents takes no part and calibrates the combination of the two scores.  One
    task fits the models to trigram shares, whose size has a bound, so no text leaves its
    task and the driver sees the weights only.  Labels that are null or name no document
    are ignored, and so are documents without an id.  Without any document to learn from,
    every document gets the same score.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", "lang", "source", F.col("n_chars").cast("long").alias("n_chars")).where("doc_id IS NOT NULL")
    training = f"{work_dir(spark, 'quality')}/training"
    held = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(5)) == 0
    learnt = F.when(~held, F.col("label"))
    sample = labelled_sample(docs, labels, "quality", labelled)
    sample = sample.withColumns({"content_label": learnt, "metadata_label": learnt, "held": F.when(held, F.col("label"))})
    _described(sample).write.parquet(f"{training}/round=0")
    known = labels.where("quality IS NOT NULL").select("doc_id")
    bad_share = labels.agg(F.avg((F.col("quality") == 0).cast("double"))).first()[0] or 0.0

    for turn in range(1, rounds + 1):
        rows = spark.read.parquet(training).drop("round")
        fitted = rows.groupBy().applyInArrow(_fit_task, WEIGHTS).toArrow()
        if not len(fitted):
            return fit_views(rows.limit(0).toArrow())
        model = QualityModel(*(np.array(column[0].as_py()) for column in fitted.columns))
        if turn == rounds:
            return model
        scores = f"{training}-scores-{turn}"
        # Scores are written for all documents before the labelled ones are left out, so that
        # only ids and scores are shuffled and never texts.
        docs.select("doc_id", view_scores(model).alias("views")).select("doc_id", "views.content", "views.metadata").write.parquet(f"{scores}-all")
        # Of copies with equal scores one is enough, so a large group cannot fill the choice.
        (
            spark.read.parquet(f"{scores}-all").join(known, "doc_id", "left_anti")
            .groupBy("content", "metadata").agg(F.min("doc_id").alias("doc_id"))
            .write.parquet(scores)
        )
        chosen = _surest(spark.read.parquet(scores), rows, round(handed_over * bad_share), handed_over)
        _described(docs.join(F.broadcast(chosen), "doc_id")).write.parquet(f"{training}/round={turn}")


def _described(rows: DataFrame) -> DataFrame:
    """What the models learn from; of rows that share an id, one."""
    labels = ["content_label", "metadata_label", "held"]
    rows = rows.select("doc_id", F.xxhash64("text").alias("order"), trigram_shares("text").alias("found"), *METADATA, *labels)
    one = rows.groupBy("doc_id").agg(F.min_by(F.struct("found", *METADATA, *labels), "order").alias("row"))
    return one.select("doc_id", "row.found.grams", "row.found.shares", *(f"row.{name}" for name in (*METADATA, *labels)))


def _surest(scores: DataFrame, rows: DataFrame, bad: int, handed_over: int) -> DataFrame:
    """For each view the documents that the other one is surest of and it has no label for yet."""
    found = None
    for view, other in (("content", "metadata"), ("metadata", "content")):
        free = scores.join(F.broadcast(rows.where(f"{other}_label IS NOT NULL").select("doc_id")), "doc_id", "left_anti")
        for label, surety, count in ((0, 1 - F.col(view), bad), (1, F.col(view), handed_over - bad)):
            best = free.where(surety >= SUREST).orderBy(surety.desc(), F.xxhash64("doc_id"), "doc_id").limit(count)
            part = best.select("doc_id", *(F.lit(label if name == other else None).cast("int").alias(f"{name}_label") for name in ("content", "metadata")))
            found = part if found is None else found.unionByName(part)
    merged = found.groupBy("doc_id").agg(F.max("content_label").alias("content_label"), F.max("metadata_label").alias("metadata_label"))
    return merged.withColumn("held", F.lit(None).cast("int"))


def view_scores(model: QualityModel) -> Column:
    """content, metadata and quality (0 to 1, higher is better) of a document's columns.

    None is ever null: null texts count as empty, null languages and sources are categories
    of their own and a null n_chars counts as 0.
    """

    @F.arrow_udf(StructType([StructField(name, DoubleType()) for name in ("content", "metadata", "quality")]))
    def score(text: pa.Array, lang: pa.Array, source: pa.Array, declared: pa.Array) -> pa.Array:
        features = metadata_features(lang.to_pylist(), source.to_pylist(), declared.fill_null(0).to_numpy(zero_copy_only=False))
        content = content_sums(text, model.content) + model.content_bias
        metadata = features @ model.metadata + model.metadata_bias
        columns = [_sigmoid(content), _sigmoid(metadata), model.combine(content, metadata)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["content", "metadata", "quality"])

    return score("text", "lang", "source", F.col("n_chars").cast("long"))


def score_quality(docs: DataFrame, model: QualityModel, least: float = LEAST_SCORE) -> DataFrame:
    """Add quality (0 to 1, higher is better), kept (quality at least ``least``) and views.

    ``views`` holds the scores of both views.  Columns that already have one of these names
    are replaced; all others stay.
    """
    scored = docs.drop("quality", "kept", "views").withColumn("views", view_scores(model))
    return scored.withColumns({"quality": F.col("views.quality"), "kept": F.col("views.quality") >= least})


def keep_good(docs: DataFrame, model: QualityModel, least: float = LEAST_SCORE) -> DataFrame:
    """The documents with a quality of at least ``least``; all columns stay as they are."""
    return docs.where(view_scores(model)["quality"] >= least)
