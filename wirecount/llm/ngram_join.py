"""Link documents whose sets of word n-grams are nearly equal, by Jaccard similarity.

N-grams have one global order, from rare to frequent. Where two sets are similar
enough, their rarest few n-grams have one in common, so only documents that meet
there are compared (the prefix filter; :func:`rare_count` says how many are
enough). To compare them, the sets that meet a document are kept in a trie, frequent
n-grams first, and the document's own set is walked through it: sets that begin
alike share the count of common n-grams, and a branch is left as soon as the
n-grams that remain cannot make up for those missed.

Groups of many near copies never become all their pairs. Equal sets count once. In
each meeting every document is first compared with two of them only; what is then
linked, directly or not, needs no further comparison, and the rest is compared with
all it meets.

Words are what ASCII white space separates, with A-Z lowered; a text of fewer words
than an n-gram has is one shorter n-gram. Texts without words, and missing ones,
have an empty set and link with nothing. Rows that share an id are linked if any of
their texts are; rows without id link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from .components import components
from .tables import read, stored
from .words import SPACED, find_words, mix, shingles, text_slices

# How often n-grams occur is counted in this many hashed buckets: a fixed size for any corpus.
FREQUENCY_BITS = 20
_BLOCK = 4096

# N-grams that one trie holds.
TRIE_GRAMS = 1 << 15


def rare_count(n, percent: int):
    """How many of its rarest n-grams a set of ``n`` must show to meet every set at least ``percent`` similar."""
    return n - (percent * n + 99) // 100 + 1


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text."""
    for row, end, data, offsets in text_slices(texts):
        hashes, first = shingles(find_words(data, offsets, SPACED), n)
        for k in range(end - row):
            yield np.unique(hashes[first[k]:first[k + 1]])


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << FREQUENCY_BITS) - 1)).astype(np.int64)


def frequency_levels(docs: DataFrame, n: int) -> np.ndarray:
    """For each bucket of n-grams, how frequent they are: twice the logarithm of their count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for hashes in _sets(batch["text"], n):
                np.add.at(total, _bucket(hashes), 1)
        yield from _count_rows({k: total[k * _BLOCK:(k + 1) * _BLOCK] for k in range(len(total) // _BLOCK)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
        yield from _count_rows(sums)

    schema = "block int, counts binary"
    counts = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    total = np.zeros(1 << FREQUENCY_BITS, np.int64)
    for row in counts.collect():  # as many rows as there are blocks
        total[row.block * _BLOCK:(row.block + 1) * _BLOCK] = np.frombuffer(row.counts, np.int64)
    return np.minimum(63, 2 * np.log2(total + 1)).astype(np.uint8)


def _count_rows(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    counts = pa.array([x.tobytes() for x in blocks.values()], pa.binary())
    yield pa.record_batch([pa.array(list(blocks), pa.int32()), counts], ["block", "counts"])


def _ordered(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """N-grams in their global order, as numbers: the frequency in the top bits, then the hash."""
    return np.sort(levels[_bucket(hashes)].astype(np.uint64) << np.uint64(58) | hashes >> np.uint64(6))


def _sketch(grams: np.ndarray) -> bytes:
    """How many n-grams fall to each of n/8 to n/4 buckets; see :func:`_may_link`."""
    size = 1 << max(4, math.ceil(math.log2(max(1, len(grams) / 8))))
    counts = np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _may_link(a: bytes, b: bytes, size_a: int, size_b: int, percent: int) -> bool:
    """False if the sketches alone prove two sets too different: they differ by no more than the sets do."""
    x, y = (np.frombuffer(s, np.uint8).astype(np.int64) for s in (a, b))
    if len(x) != len(y):
        # A full bucket may stand for more than it says, so it cannot be added to another.
        if max(x.max(), y.max()) == 255:
            return True
        x, y = (s.reshape(-1, min(len(x), len(y))).sum(0) for s in (x, y))
    return np.abs(x - y).sum() * (100 + percent) <= (100 - percent) * (size_a + size_b)


def describe_sets(docs: DataFrame, levels: Broadcast, n: int, percent: int) -> DataFrame:
    """For each document: ``id``, ``n_shingles``, a 128-bit checksum of its set, its rarest n-grams and a sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, check_a, check_b, rare, sketch = [], [], [], [], []
            for hashes in _sets(batch["text"], n):
                grams = _ordered(hashes, levels.value)
                size.append(len(grams))
                check_a.append(mix(hashes).sum(dtype=np.uint64).astype(np.int64))
                check_b.append(mix(~hashes).sum(dtype=np.uint64).astype(np.int64))
                rare.append(grams[:rare_count(len(grams), percent) if len(grams) else 0].astype(np.int64))
                sketch.append(_sketch(grams))
            columns = {
                "id": batch["id"],
                "n_shingles": pa.array(size, pa.int64()),
                "check_a": pa.array(check_a, pa.int64()),
                "check_b": pa.array(check_b, pa.int64()),
                "rare": pa.array(rare, pa.list_(pa.int64())),
                "sketch": pa.array(sketch, pa.binary()),
            }
            yield pa.record_batch(list(columns.values()), list(columns))

    schema = StructType.fromDDL("n_shingles long, check_a long, check_b long, rare array<long>, sketch binary")
    return docs.select("id", "text").mapInArrow(describe, StructType([docs.schema["id"], *schema.fields]))


def walk_trie(own: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """Which ``sets`` are at least ``percent`` similar to ``own``; all in ascending global order.

    The trie is the sorted list of the sets, each knowing how far it follows the one before.
    """
    missed_most = len(own) * (100 - percent) // percent
    paths = [x[::-1] for x in sets]
    common = np.zeros(1, np.int64)  # common[d]: n-grams of ``own`` among the first d of the path
    links, before, pruned = [], np.zeros(0, np.uint64), None
    for k in sorted(range(len(paths)), key=lambda k: paths[k].astype(">u8").tobytes()):
        path = paths[k]
        shortest = min(len(path), len(before))
        differs = np.flatnonzero(path[:shortest] != before[:shortest])
        shared = int(differs[0]) if len(differs) else shortest
        if pruned is not None and shared >= pruned:
            continue
        new = path[shared:]
        at = np.minimum(np.searchsorted(own, new), len(own) - 1)
        common = np.concatenate([common[:shared + 1], common[shared] + np.cumsum(own[at] == new)])
        before, pruned = path, None
        missed = np.arange(len(common)) - common
        if missed[-1] > missed_most:
            pruned = int(np.searchsorted(missed, missed_most, "right"))
        elif 100 * common[-1] >= percent * (len(own) + len(path) - common[-1]):
            links.append(k)
    return links


def verify_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, levels: Broadcast, n: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that are at least ``percent`` similar."""
    kind = docs.schema["id"].dataType
    both = StructType([StructField("a", kind), StructField("b", kind)])

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("sketch_a", "sketch_b", "n_a", "n_b")]
            keep = pa.array([_may_link(*x, percent) for x in zip(*columns)], pa.bool_())
            yield batch.filter(keep).select(["a", "b", "n_b"])

    def described(side: str) -> DataFrame:
        return sets.select(
            F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")
        )

    similar_size = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    sized = pairs.join(described("a"), "a").join(described("b"), "b").filter(similar_size)
    left = stored(sized.mapInArrow(sift, StructType([*both.fields, sized.schema["n_b"]])), "pairs")
    # Written, so that Spark knows how few they are and need not move the texts.
    needed = stored(left.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "needed")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [_ordered(x, levels.value).tobytes() for x in _sets(batch["text"], n)]
            yield pa.record_batch([batch["id"], pa.array(grams, pa.binary())], ["id", "grams"])

    grams = stored(
        docs.join(needed, "id", "left_semi").select("id", "text")
        .mapInArrow(gather, StructType([docs.schema["id"], *StructType.fromDDL("grams binary").fields])), "grams",
    )
    # A document that meets very many others walks through several tries.
    many = stored(
        left.groupBy("a").agg(F.ceil(F.sum("n_b") / TRIE_GRAMS).alias("tries")).filter("tries > 1"), "many"
    )
    dealt = left.join(many, "a", "left").select(
        "a", "b", F.pmod(F.xxhash64("b"), F.coalesce("tries", F.lit(1))).alias("trie")
    )
    columns = ["a", "trie", "b", "grams"]
    walkers = dealt.select("a", "trie").distinct().join(grams.withColumnRenamed("id", "a"), "a")
    walkers = walkers.withColumn("b", F.lit(None).cast(kind)).select(columns)
    met = dealt.join(grams.withColumnRenamed("id", "b"), "b").select(columns)

    def walk(group: pa.Table) -> pa.Table:
        other = group["b"].to_pylist()
        grams = [np.frombuffer(x, np.uint64) for x in group["grams"].to_pylist()]
        inside = [k for k, b in enumerate(other) if b is not None]
        links = {
            inside[k] for own, b in zip(grams, other) if b is None and len(own)
            for k in walk_trie(own, [grams[k] for k in inside], percent)
        }
        return group.select(["a", "b"]).take(pa.array(sorted(links), pa.int64()))

    return walkers.union(met).groupBy("a", "trie").applyInArrow(walk, both)


def ngram_classes(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: ``key``, ``n_shingles`` (its distinct n-grams) and ``component_id``.

    Two documents are linked when their common n-grams are at least ``percent`` of
    all n-grams of both. ``component_id`` is the smallest key reachable by links.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, n))
    described = stored(describe_sets(docs, levels, n, percent), "described")
    check = ["check_a", "check_b"]
    linkable = described.filter("n_shingles > 0 and id is not null")
    first = stored(linkable.groupBy(*check).agg(F.min("id").alias("first")), "first")
    sets = linkable.join(first, check).filter("id = first").drop("first", *check)

    rare = sets.select("id", F.col("n_shingles").alias("n"), F.posexplode("rare").alias("place", "gram"))
    met = rare.groupBy("gram").agg(
        F.min("id").alias("lowest"), F.max("id").alias("highest"), F.min("n").alias("smallest")
    ).filter("lowest != highest")
    # A set leaves where it shows so late that even the smallest one there would have too little in common with it.
    smallest = F.greatest("smallest", F.ceil(F.col("n") * percent / 100))
    rest = F.col("n") - F.col("place")
    meetings = stored(
        rare.join(stored(met, "met"), "gram").withColumn("rest", rest).filter(_enough(rest, F.col("n"), smallest, percent)),
        "meetings",
    )

    ends = meetings.select(F.explode(F.array("lowest", "highest")).alias("a"), F.col("id").alias("b"))
    pairs = ends.filter("a != b").distinct()
    sets = stored(sets.drop("rare").join(meetings.select("id").distinct(), "id", "left_semi"), "sets")
    links = stored(verify_pairs(pairs, sets, docs, levels, n, percent), "links")
    links = links.union(verify_pairs(_still_apart(meetings, components(links), percent), sets, docs, levels, n, percent))

    classes = components(links).withColumnRenamed("id", "first")
    named = first.join(classes, "first", "left").select(*check, F.coalesce("component", "first").alias("class"))
    linked = (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    component = F.when(linked, F.col("class")).otherwise(F.col("id")).alias("component_id")
    return described.join(stored(named, "classes"), check, "left").select(F.col("id").alias(key), "n_shingles", component)


def _enough(common, n, other, percent: int):
    """Whether sets of ``n`` and ``other`` n-grams are similar enough if they have ``common`` ones in common."""
    return common * (100 + percent) >= (n + other) * percent


def _still_apart(meetings: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs that meet at an n-gram but are not of one class yet.

    The most common class of a meeting is not paired within itself, so the pairs
    are those of its few other documents. Where two sets have their first n-gram in
    common, no more can follow than the shorter rest; pairs for which that is too
    little are left out.
    """
    classed = stored(
        meetings.join(classes, "id", "left")
        .select("gram", "id", "n", "rest", F.coalesce("component", "id").alias("class")), "classed",
    )
    main = classed.groupBy("gram").agg(
        F.mode("class").alias("main"), F.min("class").alias("low"), F.max("class").alias("high")
    ).filter("low != high").select("gram", "main")
    apart = stored(classed.join(stored(main, "main"), "gram").filter("class != main"), "apart")
    other = classed.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "rest", "class")])
    possible = _enough(F.least("rest", "other_rest"), F.col("n"), F.col("other_n"), percent)
    unpaired = F.expr("class != other_class and (other_class = main or id < other_id)")
    return (
        apart.join(other, (apart["gram"] == other["gram"]) & unpaired & possible)
        .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: word 4-grams, at least 85 percent alike."""
    return ngram_classes(read(spark, folder, "documents", "doc_id", "text"), n=4, percent=85)
