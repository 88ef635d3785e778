"""Judge the quality of texts by learned vectors of their words and character n-grams.

A document is the average of the vectors of its hashed features: its words, its
pairs of neighbouring words and its character n-grams (of bytes, in UTF-8). A
word that repeats the one before it, and the pair they make, count as one common
feature each, so that stuttering text is recognised whatever it repeats. A softmax
layer turns the average into the probability of good quality. Vectors and layer
are learned together by stochastic gradient descent from labelled documents.

Learning uses a bounded sample, the same whatever the size of the corpus:
:data:`TRAINING_TEXTS` labelled documents at most, half of each label, none over
:data:`TRAINING_CHARACTERS`. Every text is then scored whole. Missing and empty
texts have no features and get the share of good labels as their score. Without
labels of both kinds nothing can be learned: then every score is that share, or
1 where there are no labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .tables import read, sample_of
from .words import SPACED, byte_ngrams, find_words, text_column, text_slices

TRAINING_TEXTS = 4000
TRAINING_CHARACTERS = 20_000

BITS = 18
NGRAM = 4
DIMENSIONS = 8
EPOCHS = 8
LEARNING_RATE = 0.5
# Text scored at a time: a byte has several features, which take about 80 times its size.
SCORED_BYTES = 1 << 18
# Scores of at least this count as good.
GOOD_FROM = 0.3


@dataclass
class QualityModel:
    """Log-odds of good quality: the average over a text's features plus a constant, or ``prior`` without any."""

    feature: np.ndarray
    constant: float
    prior: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        features, first = text_features(data, offsets)
        total = np.concatenate([[0.0], np.cumsum(self.feature[features], dtype=np.float64)])
        count = np.diff(first)
        average = np.diff(total[first]) / np.maximum(count, 1)
        logit = np.where(count > 0, average + self.constant, self.prior)
        return 1 / (1 + np.exp(-np.clip(logit, -700, 700)))


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of consecutive texts, and where those of each text begin."""
    words = find_words(data, offsets, SPACED)
    repeats = np.zeros(len(words.hash), bool)
    repeats[1:] = words.hash[1:] == words.hash[:-1]
    repeats[words.first[:-1][np.diff(words.first) > 0]] = False
    shift = np.uint64(64 - BITS)
    word = np.where(repeats, 0, (words.hash >> shift).astype(np.int64))
    previous = np.concatenate([[np.uint64(0)], words.hash[:-1]]).astype(np.uint64)[:len(words.hash)]
    previous[words.first[:-1][np.diff(words.first) > 0]] = 0
    pair = (words.hash * np.uint64(3) + previous) * np.uint64(0x9E3779B97F4A7C15) >> shift
    pair = np.where(repeats, 1, pair.astype(np.int64))
    ngrams = byte_ngrams(data, offsets, NGRAM, BITS)
    # One list per text: its n-grams, then its words, then its pairs.
    length, n_words = np.diff(offsets), np.diff(words.first)
    first = np.concatenate([[0], np.cumsum(length + 2 * n_words)])
    features = np.empty(first[-1], np.int64)
    features[np.arange(len(data)) + np.repeat(2 * words.first[:-1], length)] = ngrams
    at = np.arange(len(word)) + np.repeat(offsets[1:] + words.first[:-1], n_words)
    features[at] = word
    features[at + np.repeat(n_words, n_words)] = pair
    return features, first


def train_quality(texts: list[str], labels: list[int], share_good: float, seed: int = 1) -> QualityModel:
    """Learn from labelled texts; ``share_good`` is the share of good ones in the corpus."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (1 << BITS, DIMENSIONS))
    layer = random.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    examples = []
    for (_, _, data, offsets), label in ((x, y) for t, y in zip(texts, labels) for x in text_slices(pa.array([t]))):
        features, counts = np.unique(text_features(data, offsets)[0], return_counts=True)
        if len(features):
            examples.append((features, counts / counts.sum(), label))
    steps = EPOCHS * len(examples)
    for epoch in range(EPOCHS):
        for done, k in enumerate(random.permutation(len(examples)), epoch * len(examples)):
            features, share, label = examples[k]
            rate = LEARNING_RATE * (1 - done / steps)
            average = share @ vectors[features]
            odds = np.exp((logits := average @ layer + bias) - logits.max())
            error = odds / odds.sum()
            error[label] -= 1
            change = layer @ error
            layer -= rate * np.outer(average, error)
            bias -= rate * error
            # Vectors of rare features would hardly move at their share of a text; the square root evens that out.
            vectors[features] -= rate * np.sqrt(share)[:, None] * change
    difference = layer[:, 1] - layer[:, 0]
    # Examples hold as many good texts as bad ones; the corpus does not.
    prior = np.log(share_good / (1 - share_good))
    return QualityModel((vectors @ difference).astype(np.float32), float(bias[1] - bias[0] + prior), float(prior))


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> QualityModel:
    """Learn from ``labels`` (``key``, ``label`` 0 or 1) of documents in ``docs`` (``key``, text)."""
    known = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    count = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    total = sum(count.values())
    if len(count) < 2:
        share = float(np.clip(count.get(1, 0) / total if total else 1, 1e-9, 1 - 1e-9))
        odds = float(np.log(share / (1 - share)))
        return QualityModel(np.zeros(1 << BITS, np.float32), odds, odds)
    # A few more than needed, since some texts are too long or missing.
    halves = [sample_of(known.filter(F.col(label) == x), TRAINING_TEXTS * 3 // 5, key) for x in (0, 1)]
    chosen = F.broadcast(halves[0].union(halves[1]))  # about TRAINING_TEXTS
    rows = (
        docs.filter(F.length("text") <= TRAINING_CHARACTERS).join(chosen, key)
        .select(F.col(label).alias("label"), "text", F.xxhash64(key).alias("order")).collect()
    )
    rows.sort(key=lambda r: (r.order, r.text))
    used = [r for x in (0, 1) for r in [r for r in rows if r.label == x][:TRAINING_TEXTS // 2]]
    return train_quality([r.text for r in used], [r.label for r in used], count[1] / total)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs``, with or without their texts, and ``score``: the probability that a text is of good quality.

    ``text`` may be a field of a struct column (``struct.field``), which is then kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = text_slices(text_column(batch, text), SCORED_BYTES)
            scores = [shared.value.scores(data, offsets) for _, _, data, offsets in slices]
            yield pa.record_batch([*(batch[n] for n in names), pa.array(np.concatenate([np.zeros(0), *scores]))], [*names, "score"])

    docs = docs.drop("score")
    kept = docs if keep_text else docs.drop(text)
    names = kept.columns
    return docs.mapInArrow(score, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def held_out(key: str = "doc_id") -> F.Column:
    """One document in five, by the checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of those not held out."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    labels = read(spark, folder, "labels", "doc_id", "quality").filter(~held_out())
    model = learn_quality(docs, labels)
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return score_quality(rows, model, keep_text=False).select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
