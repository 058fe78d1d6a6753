"""Toxicity classifier: a small convolutional network over hashed word embeddings.

Filters one to three words wide slide over a text, each keeps its strongest response, and a
logistic output turns the responses into a score.  One task trains the network in numpy on
the word buckets of a bounded sample, so no text reaches the driver.  For scoring, every filter tap is multiplied with every embedding once, so
a text costs a few table look-ups per word, and whole texts of any length are read.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from clinarc.llm.labelled_sample import labelled_sample
from clinarc.llm.wordhash import PUNCTUATION, document_words, hash_words, text_blocks

#: Labelled documents used for training at most, and how many of them may be toxic: toxic
#: documents are rare, and rarer still in each language.
TRAINING_DOCS = 8_000
TOXIC_DOCS = 3_000
#: Bits of a word's fingerprint that name its embedding.
WORD_BITS = 22
#: A word needs this many training documents to get an embedding; all others count as zero.
LEAST_DOCS = 4
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6


@dataclass
class ToxicityModel:
    """Trained taps and the thresholds of each language."""

    buckets: np.ndarray  # sorted word buckets with an embedding
    taps: list[list[np.ndarray]]  # per width and position: responses of each word, row 0 unknown
    bias: list[np.ndarray]
    output: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=dict)
    table: np.ndarray | None = None

    def scores(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic; text i has the words bounds[i] to bounds[i + 1]."""
        count = len(bounds) - 1
        best = np.zeros((count, len(WIDTHS), FILTERS), np.float32)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            ids = self.lookup()[words >> np.uint64(64 - WORD_BITS)]
            for w, width in enumerate(WIDTHS):
                response = np.full((len(ids), FILTERS), self.bias[w])
                for k in range(width):
                    response[: len(ids) - k] += self.taps[w][k][ids[k:]]
                # Windows that run past the end of their text respond with nothing.
                for k in range(1, width):
                    response[bounds[1:][filled] - k] = 0
                best[filled, w] = np.maximum(np.maximum.reduceat(response, bounds[:-1][filled]), 0)
        raw = best.reshape(count, len(self.output)) @ self.output + self.intercept
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * raw.astype(float) + self.shift, -30, 30)))

    def lookup(self) -> np.ndarray:
        """Embedding row of every word bucket, built once in each process."""
        if self.table is None:
            self.table = np.zeros(1 << WORD_BITS, np.int32)
            self.table[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return self.table

    def __getstate__(self) -> dict:
        return self.__dict__ | {"table": None}


def _rows(buckets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Embedding row of each word; 0 for words without one."""
    if not len(buckets):
        return np.zeros(len(words), np.int64)
    named = (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    at = np.minimum(np.searchsorted(buckets, named), len(buckets) - 1)
    return np.where(buckets[at] == named, at + 1, 0)


def train_network(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 12, rate: float = 0.15, seed: int = 3) -> ToxicityModel:
    """Train on word fingerprints and 0/1 labels by adaptive gradient steps, text by text."""
    random = np.random.default_rng(seed)
    named = [np.unique(words >> np.uint64(64 - WORD_BITS)) for words in texts]
    found, docs = np.unique(np.concatenate([*named, np.zeros(0, np.uint64)]), return_counts=True)
    buckets = found[docs >= LEAST_DOCS].astype(np.int64)
    embedding = random.normal(0, 0.1, (len(buckets) + 1, DIMENSIONS)).astype(np.float32)
    embedding[0] = 0
    weights = [random.normal(0, 0.3, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    bias = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
    output = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32) * np.where(np.arange(len(WIDTHS) * FILTERS) % 2, -1, 1)
    share = float(np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99))
    intercept = float(np.log(share / (1 - share)))
    seen = [np.full_like(x, 1e-2) for x in (embedding, *weights, *bias, output)]
    seen_intercept = 1e-2
    ids = [_rows(buckets, words) for words in texts]

    def step(values: np.ndarray, total: np.ndarray, gradient: np.ndarray, at=...) -> None:
        total[at] += gradient**2
        values[at] -= rate * gradient / np.sqrt(total[at])

    for epoch in range(epochs):
        for doc in random.permutation(len(texts)):
            pooled, where = np.zeros((len(WIDTHS), FILTERS), np.float32), []
            known = embedding[ids[doc]]
            for w, width in enumerate(WIDTHS):
                count = len(known) - width + 1
                if count <= 0:
                    where.append(None)
                    continue
                response = sum(known[k : k + count] @ weights[w][k] for k in range(width)) + bias[w]
                top = response.argmax(axis=0)
                pooled[w] = np.maximum(response[top, np.arange(FILTERS)], 0)
                where.append(top)
            flat = pooled.ravel()
            error = 1 / (1 + np.exp(-np.clip(flat @ output + intercept, -30, 30))) - labels[doc]
            if abs(error) < 1e-3:
                continue
            back = (error * output).reshape(pooled.shape) * (pooled > 0)
            step(output, seen[-1], (error * flat + 1e-4 * output).astype(np.float32))
            seen_intercept += error**2
            intercept -= rate * error / np.sqrt(seen_intercept)
            for w, width in enumerate(WIDTHS):
                if where[w] is None or not back[w].any():
                    continue
                for k in range(width):
                    rows = ids[doc][where[w] + k]
                    gradient = (weights[w][k] * back[w]).T
                    step(weights[w][k], seen[1 + w][k], (embedding[rows] * back[w][:, None]).T)
                    for row, g in zip(rows, gradient, strict=True):
                        if row and g.any():
                            step(embedding, seen[0], g, row)
                step(bias[w], seen[1 + len(WIDTHS) + w], back[w])
    taps = [[embedding @ weights[w][k] for k in range(width)] for w, width in enumerate(WIDTHS)]
    return ToxicityModel(buckets, taps, bias, output, intercept)


def calibrate(
    model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray, langs: list[str | None], toxic_weight: float = 1.0
) -> None:
    """Fit score slope and shift, and for each language the threshold with the best F1.

    ``toxic_weight`` is the weight of a toxic document against another one.
    """
    bounds = np.cumsum([0, *map(len, texts)])
    first = model.scores(np.concatenate([*texts, np.zeros(0, np.uint64)]), bounds)
    raw = np.log(first / (1 - first))
    slope, shift = 1.0, 0.0
    weight = np.where(labels == 1, toxic_weight, 1.0)
    weight = weight / max(1e-9, weight.sum())
    for _ in range(300):
        p = 1 / (1 + np.exp(-np.clip(slope * raw + shift, -30, 30)))
        slope -= 0.05 * float(((p - labels) * raw) @ weight + 0.01 * (slope - 1))
        shift -= 0.5 * float((p - labels) @ weight)
    model.slope, model.shift = slope, shift
    score = 1 / (1 + np.exp(-np.clip(slope * raw + shift, -30, 30)))
    for lang in {None, *langs}:
        own = np.array([lang is None or x == lang for x in langs], bool)
        model.thresholds[lang] = _threshold(score[own], labels[own])


def _threshold(score: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the best F1, nearest to one half."""
    cuts = np.linspace(0.1, 0.9, 17)
    f1 = [2 * ((score >= c) & (labels == 1)).sum() / max(1, (score >= c).sum() + (labels == 1).sum()) for c in cuts]
    return float(min((-f, abs(c - 0.5), c) for f, c in zip(f1, cuts, strict=True))[2])


@F.arrow_udf(ArrayType(IntegerType()))
def word_buckets(text: pa.Array) -> pa.Array:
    """The embedding bucket of every word of each whole text; null has no words."""
    found = [(words >> np.uint64(64 - WORD_BITS)).astype(np.int32) for words in document_words(text, PUNCTUATION)]
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))


def fit_sample(rows: pa.Table, toxic_odds: float) -> ToxicityModel:
    """Train on rows of words (buckets), label and lang; every fifth row calibrates the scores.

    ``toxic_odds`` is the number of toxic documents for each other one among all labels.
    """
    texts = [np.asarray(words.values, np.uint64) << np.uint64(64 - WORD_BITS) for words in rows["words"]]
    target = np.array(rows["label"].to_pylist(), float)
    langs = rows["lang"].to_pylist()
    held = np.arange(len(texts)) % 5 == 0
    model = train_network([t for t, h in zip(texts, held, strict=True) if not h], target[~held])
    sampled = max(1.0, target.sum()) / max(1.0, (1 - target).sum())
    calibrate(
        model, [t for t, h in zip(texts, held, strict=True) if h], target[held],
        [x for x, h in zip(langs, held, strict=True) if h], toxic_odds / sampled,
    )
    return model


def train_toxicity(
    docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS, toxic_limit: int = TOXIC_DOCS
) -> ToxicityModel:
    """Train on at most ``limit`` labelled documents, ``toxic_limit`` of them toxic.

    A fifth of them calibrates the scores, weighted to the share of toxic documents among all
    labels.  Labels that are null or name no document are ignored.  Without any document to
    learn from, every document gets the same score.
    """
    docs = docs.select("doc_id", "text", "lang")
    toxic = labelled_sample(docs, labels.where("toxic = 1"), "toxic", toxic_limit)
    clean = labelled_sample(docs, labels.where("toxic = 0"), "toxic", limit - toxic_limit)
    rows = toxic.unionByName(clean).select("doc_id", "label", "lang", F.xxhash64("text").alias("order"), word_buckets("text").alias("words"))
    counts = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    toxic_odds = max(1, counts.get(1, 0)) / max(1, counts.get(0, 0))

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([(name, "ascending") for name in ("doc_id", "label", "order")])
        return pa.table({"model": [pickle.dumps(fit_sample(sample, toxic_odds))]})

    fitted = rows.groupBy().applyInArrow(fit, "model binary").collect()
    return pickle.loads(fitted[0]["model"]) if fitted else fit_sample(rows.limit(0).toArrow(), toxic_odds)


def toxicity_score(model: ToxicityModel) -> callable:
    """A column function giving the score of each whole text; null counts as empty."""

    @F.arrow_udf(DoubleType())
    def score(text: pa.Array) -> pa.Array:
        out = np.zeros(len(text))
        for row, data, bounds in text_blocks(text):
            words, starts = hash_words(data, PUNCTUATION, bounds[:-1])
            out[row : row + len(bounds) - 1] = model.scores(words, np.searchsorted(starts, bounds))
        return pa.array(out)

    return score


def language_threshold(model: ToxicityModel, lang: Column) -> Column:
    """The calibrated threshold of a language; of all languages together for unknown ones."""
    cut = F.lit(model.thresholds[None])
    for name, value in sorted((k, v) for k, v in model.thresholds.items() if k is not None):
        cut = F.when(lang == name, F.lit(value)).otherwise(cut)
    return cut


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score (0 to 1) and toxic (score at or above the language's threshold).

    Only the text decides the score.  Null and empty texts get the score of a text without
    known words.  Columns already named score or toxic are replaced.
    """
    scored = docs.drop("score", "toxic").withColumn("score", toxicity_score(model)("text"))
    return scored.withColumn("toxic", F.col("score") >= language_threshold(model, F.col("lang")))
