"""Near-duplicate classes against a comparison of all pairs."""

import random
import re

import numpy as np

from wirecount.llm import ngram_join
from wirecount.llm.components import components


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def classes_of(ids, linked):
    parent = {x: x for x in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in ids}


def by_all_pairs(rows, n, percent):
    sets = {doc: shingle_set(text, n) for doc, text in rows}
    ids = sorted(sets)
    linked = [
        (a, b) for k, a in enumerate(ids) for b in ids[:k] if sets[a] and sets[b]
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    classes = classes_of(ids, linked)
    return {doc: (len(sets[doc]), classes[doc]) for doc in ids}


def test_components_of_paths_stars_and_rings(spark):
    draw = random.Random(4)
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    names = draw.sample(range(1000), 300)
    edges = [(names[a], names[b]) for a, b in edges]
    expected = classes_of({x for e in edges for x in e}, edges)
    assert {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()} == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_copies_near_copies_and_shared_passages(spark):
    """Made-up words: chains of edited copies, exact copies, passages in many texts, short and odd texts."""
    draw = random.Random(9)
    words = lambda n: [f"w{draw.randint(0, 5000)}" for _ in range(n)]
    passage, texts = words(40), []
    for size in (12, 40, 90):
        for _ in range(5):
            text = words(size)
            for _ in range(12):  # each an edit of the one before, so that the ends of a chain differ
                texts.append(" ".join(text))
                text = list(text)
                text[draw.randrange(size)] = draw.choice(words(1))
    texts += [" ".join(passage + words(draw.randint(2, 40))) for _ in range(40)]
    texts += ["one two", "ONE\ttwo ", "one", "", None, " \n", "é É", texts[0].upper(), texts[0], "long " * 9000]
    draw.shuffle(texts)
    rows = list(enumerate(texts, 5))
    for n, percent in ((4, 85), (2, 60)):
        found = ngram_join.ngram_classes(spark.createDataFrame(rows, "doc_id long, text string"), n, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == by_all_pairs(rows, n, percent)


def test_stored_documents(spark, data_root):
    for name in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text").collect()
        found = ngram_join.document_classes(spark, f"{data_root}/{name}").collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == by_all_pairs([tuple(r) for r in docs], 4, 85)


def test_missing_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (2, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.ngram_classes(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (2, 2), (3, 3), (3, 3)]
    assert ngram_join.ngram_classes(docs.limit(0)).count() == 0


def test_trie_agrees_with_set_arithmetic():
    random_numbers = np.random.default_rng(3)
    for percent in (50, 85):
        for _ in range(60):
            sets = [np.unique(random_numbers.integers(0, 30, random_numbers.integers(1, 40))).astype(np.uint64) for _ in range(25)]
            own = set(sets[0].tolist())
            expected = [k for k, x in enumerate(sets) if 100 * len(own & set(x.tolist())) >= percent * len(own | set(x.tolist()))]
            assert sorted(ngram_join.walk_trie(sets[0], sets, percent)) == expected
