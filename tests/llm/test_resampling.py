"""Importance resampling against plain Python. Texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from wirecount.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text, longest):
    words = WORDS.findall((text or "").translate(LOWER))
    return len(words), [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def expected(docs, target, longest=1, buckets=10_000, percent=10, min_words=20):
    """doc_id: (n_words, n_features, weight, score, rank)."""
    bucket = lambda ngram: zlib.crc32(ngram.encode()) % buckets
    counts = [Counter(bucket(x) for text in texts for x in features(text, longest)[1]) for texts in (docs.values(), target)]
    s_all, t_all = (sum(c.values()) + buckets for c in counts)
    gain = lambda b: math.floor(1000 * math.log((counts[1][b] + 1) * s_all / ((counts[0][b] + 1) * t_all)))
    found = {}
    for doc, text in docs.items():
        n_words, ngrams = features(text, longest)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(x)) for x in ngrams)
        found[doc] = [n_words, len(ngrams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    drawn = sorted((d for d in found if found[d][0] >= min_words), key=lambda d: (-found[d][3], d))
    for rank, doc in enumerate(drawn[:len(drawn) * percent // 100], 1):
        found[doc][4] = rank
    return found


def by_id(rows):
    return {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in rows}


def test_hashes_and_equality_of_byte_strings():
    draw = random.Random(1)
    strings = [bytes(draw.choices(b"ab\x00\xff", k=size)) for size in range(80) for _ in range(4)] * 2
    size = np.array([len(x) for x in strings])
    spans = resampling.Spans(np.frombuffer(b"".join(strings), np.uint8), np.cumsum(size) - size, size)
    assert spans.hashes().tolist() == [xxhash.xxh64_intdigest(x) for x in strings]
    a, b = np.arange(len(strings)), np.array([draw.randrange(len(strings)) for _ in strings])
    assert spans.equal(a, b).tolist() == [x == strings[k] for x, k in zip(strings, b)]
    assert spans.equal(a, (a + len(a) // 2) % len(a)).all()


def test_equal_hashes_are_told_apart(monkeypatch):
    """With one hash for all strings, every key meets the slots of all others."""
    monkeypatch.setattr(resampling.Spans, "hashes", lambda self: np.full(len(self.start), 7, np.uint64))
    strings = [b"one", b"two", b"one", b"three", b"two", b"one"]
    size = np.array([len(x) for x in strings])
    table = resampling.NgramTable(resampling.Spans(np.frombuffer(b"".join(strings), np.uint8), np.cumsum(size) - size, size), 50)
    assert table.count[table.slot].tolist() == [3, 2, 3, 1, 2, 3]
    assert table.bucket[table.slot].tolist() == [zlib.crc32(x) % 50 for x in strings]


@pytest.mark.parametrize("longest", [1, 3])
def test_made_up_documents(spark, longest):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcABCé7", k=draw.choice([1, 2, 3, 9, 40])))
    docs = {k: draw.choice(" ,\n").join(word() for _ in range(draw.randint(0, 60))) for k in range(300)}
    docs |= {1000: None, 1001: "", 1002: "same words " * 15, 1003: "same words " * 15, 1004: "long " * 300_000}
    target = [docs[k] for k in range(0, 40, 2)] + [None, ""]
    rows = spark.createDataFrame([(x, k, 1, "x") for k, x in docs.items()], "text string, doc_id long, rank long, score string")
    found = resampling.resample(
        rows.repartition(5), spark.createDataFrame([(x,) for x in target], "text string"), longest=longest, buckets=200,
    )
    assert by_id(found.collect()) == expected(docs, target, longest, buckets=200)


def test_no_documents_and_no_target(spark):
    docs = spark.createDataFrame([("some words here", 1), (None, None)], "text string, doc_id long")
    assert resampling.resample(docs.limit(0), docs.select("text")).count() == 0
    rows = resampling.resample(docs, docs.select("text").limit(0), min_words=1, percent=100).collect()
    assert sorted((r.doc_id or 0, r.n_words, r["rank"]) for r in rows) == [(0, 0, None), (1, 3, 1)]


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in resampling.documents_like_benchmark(spark, folder).collect()}
    assert found == {doc: row[1:] for doc, row in expected(docs, target).items()}
