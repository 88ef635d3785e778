"""Draw the documents of a corpus that look most like a target collection.

Documents and target texts are reduced to hashed n-gram counts. The gain of a
bucket is the log of how much more of the target's n-grams than of the corpus's
fall into it, so a document's weight, the sum over its n-grams, is the log of its
likelihood under the target against that under the corpus. Adding Gumbel noise to
the weights and keeping the highest scores draws documents without replacement,
each with a chance in proportion to its importance; the noise comes from the id, so
a draw can be repeated.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowered.
A null or empty text has no n-grams and weight 0, and too few words to be drawn.
Repeated texts are documents of their own. Without target texts every bucket gains
by how rare it is. A null id counts as an empty one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .numbering import number_in_order
from .tables import read, stored
from .words import ALPHANUMERIC, Words, find_words, text_slices

BUCKETS = 10_000
# n-grams of 1 to this many words.
NGRAM_WORDS = 1
# Shorter documents are never drawn.
DRAWN_FROM_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

# The multipliers of xxHash64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261,
))
# Longer strings go to the library one by one.
_SHORT = 32


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Spans:
    """Byte strings that lie in one buffer, hashed and compared many at a time."""

    def __init__(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        self.start, self.size = start, size
        self.bytes = np.concatenate([data, np.zeros(8, np.uint8)])
        # The eight bytes from every place on, as one number.
        self._eight = np.ndarray(len(data) + 1, "<u8", self.bytes, strides=(1,))

    def text(self, k: int) -> memoryview:
        return memoryview(self.bytes)[self.start[k]:self.start[k] + self.size[k]]

    def hashes(self) -> np.ndarray:
        """xxHash64 of every string, with seed 0."""
        value = _P5 + self.size.astype(np.uint64)
        at, left = self.start.copy(), np.where(self.size < _SHORT, self.size, 0)
        while len(k := np.flatnonzero(left >= 8)):
            value[k] = _turn(value[k] ^ _turn(self._eight[at[k]] * _P2, 31) * _P1, 27) * _P1 + _P4
            at[k] += 8
            left[k] -= 8
        k = np.flatnonzero(left >= 4)
        value[k] = _turn(value[k] ^ (self._eight[at[k]] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
        at[k] += 4
        left[k] -= 4
        while len(k := np.flatnonzero(left)):
            value[k] = _turn(value[k] ^ self.bytes[at[k]].astype(np.uint64) * _P5, 11) * _P1
            at[k] += 1
            left[k] -= 1
        value = (value ^ (value >> np.uint64(33))) * _P2
        value = (value ^ (value >> np.uint64(29))) * _P3
        value ^= value >> np.uint64(32)
        for k in np.flatnonzero(self.size >= _SHORT):
            value[k] = xxhash.xxh64_intdigest(self.text(k))
        return value

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether string ``a[i]`` has the bytes of string ``b[i]``."""
        same = self.size[a] == self.size[b]
        for done in range(0, _SHORT, 8):
            k = np.flatnonzero(same & (self.size[a] > done))
            other = self._eight[self.start[a[k]] + done] ^ self._eight[self.start[b[k]] + done]
            beyond = np.maximum(0, 8 - (self.size[a[k]] - done)).astype(np.uint64) * np.uint64(8)
            same[k] = other << beyond == 0
        for k in np.flatnonzero(same & (self.size[a] > _SHORT) & (a != b)):
            same[k] = self.text(a[k]) == self.text(b[k])
        return same


class NgramTable:
    """The distinct n-grams of a batch in an open-addressed hash table.

    ``slot`` is the slot of every occurrence. Of a slot, ``bucket`` is the hashed
    feature and ``count`` the number of its occurrences, 0 where it is free. A key
    that meets another n-gram's slot moves on to the next one; equal hashes are
    told apart by their bytes.
    """

    def __init__(self, ngrams: Spans, buckets: int) -> None:
        size = 1 << max(4, (2 * len(ngrams.start)).bit_length())  # at most half full
        key = ngrams.hashes()
        self.slot = (key & np.uint64(size - 1)).astype(np.int64)
        owner = np.full(size, -1)
        waiting = np.arange(len(key))
        while len(waiting):
            at = self.slot[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]  # of several that meet at a free slot, one stays the owner
            other = owner[at]
            settled = key[other] == key[waiting]
            settled[settled] = ngrams.equal(other[settled], waiting[settled])
            waiting = waiting[~settled]
            self.slot[waiting] = (self.slot[waiting] + 1) & (size - 1)
        self.count = np.bincount(self.slot, minlength=size)
        self.bucket = np.zeros(size, np.int64)
        for k in np.flatnonzero(owner >= 0):
            self.bucket[k] = zlib.crc32(ngrams.text(owner[k])) % buckets


def ngrams(words: Words, longest: int) -> tuple[Spans, np.ndarray]:
    """All runs of 1 to ``longest`` words of each text, joined by single spaces, and the text of each."""
    size = words.end - words.start
    begin = np.cumsum(size + 1) - size - 1
    joined = np.full(int(size.sum()) + len(size), 32, np.uint8)
    within = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    joined[np.repeat(begin, size) + within] = words.data[np.repeat(words.start, size) + within]
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    starts, sizes, texts = [], [], []
    for n in range(longest):
        first = np.flatnonzero(np.arange(len(size)) + n < words.first[text + 1])
        starts.append(begin[first])
        sizes.append(begin[first + n] + size[first + n] - begin[first])
        texts.append(text[first])
    return Spans(joined, np.concatenate(starts), np.concatenate(sizes)), np.concatenate(texts)


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = NGRAM_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. Tasks add up their own; one row a bucket comes back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                table = NgramTable(ngrams(find_words(data, offsets, ALPHANUMERIC), longest)[0], buckets)
                np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
    found = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of each bucket's share of the target over its share of the corpus, add-one smoothed, in whole thousandths."""
    size, corpus_size, target_size = len(corpus), int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([
        math.floor(1000 * math.log((int(target[k]) + 1) * corpus_size / ((int(corpus[k]) + 1) * target_size))) for k in range(size)
    ], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text", longest: int = NGRAM_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight`` in place of their texts and of earlier columns of these names."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    added = ("n_words", "n_features", "weight")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [n for n in batch.schema.names if n != "_text"]
            for row, end, data, offsets in text_slices(batch["_text"]):
                words = find_words(data, offsets, ALPHANUMERIC)
                found, text_of = ngrams(words, longest)
                table = NgramTable(found, len(shared.value))
                weight = np.zeros(end - row, np.int64)
                np.add.at(weight, text_of, shared.value[table.bucket][table.slot])
                values = np.diff(words.first), np.bincount(text_of, minlength=end - row), weight
                part = batch.slice(row, end - row)
                yield pa.record_batch([*(part[n] for n in kept), *(pa.array(x, pa.int64()) for x in values)], [*kept, *added])

    kept = docs.drop(text, *added)
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(", ".join(f"{x} long" for x in added)).fields])
    return docs.select(*kept.columns, F.col(text).alias("_text")).mapInArrow(add_up, schema)


def noise(key: str, seed: int) -> F.Column:
    """Gumbel noise in whole thousandths, from the SHA-256 of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = DRAWN_FROM_WORDS,
    longest: int = NGRAM_WORDS, buckets: int = BUCKETS, seed: int = SEED, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Every document's ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents of at least ``min_words`` words are drawn and
    ranked 1, 2, 3 ... by score, equal scores by ``key``; the others have no rank.
    """
    docs = docs.select(key, text)
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    scored = weigh(docs, gains, text, longest).withColumn("score", F.col("weight") + noise(key, seed))
    scored = stored(scored, "scores")
    long_enough = F.col("n_words") >= min_words
    drawn = scored.filter(long_enough).count() * percent // 100
    order = (~long_enough, F.col("score").desc(), F.col(key), F.col("weight"), F.col("n_features"))
    placed = number_in_order(scored, "_place", *order)
    return placed.withColumn("rank", F.when(F.col("_place") < drawn, F.col("_place") + 1)).drop("_place")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark texts, and draw a tenth of the documents."""
    found = resample(read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "benchmark", "text"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
