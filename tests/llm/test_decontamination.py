"""Benchmark passages in documents, against a search through every window."""

import hashlib
import pickle
import random
import re

import numpy as np
import pytest

from wirecount.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(docs, items, window):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - window + 1)) if w else ():
            windows.setdefault(tuple(w[k:k + window]), set()).add(str(item))
    sizes = {len(x) for x in windows}
    result = {}
    for doc, text in docs:
        w = words(text)
        hit, found = set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if names := windows.get(tuple(w[k:k + size])):
                    hit |= set(range(k, k + size))
                    found |= names
        result[doc] = (len(w), len(hit), sorted(found))
    return result


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 30])
def test_random_texts_of_few_words(spark, monkeypatch, block_words):
    """Few distinct words, so that items overlap, repeat and nest; also with items in many blocks."""
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    draw = random.Random(7)
    text = lambda most: " ".join(draw.choices(["a", "B", "c", "é", "42"], k=draw.randint(0, most)))
    for window in (2, 4) if block_words > 30 else (4,):
        items = [(k, text(9)) for k in range(25)] + [(25, None), (26, "?!"), (27, "a b c a b"), (28, "a b c a b")]
        items.append((29, " ".join(draw.choices("ab42", k=100))))  # longer than a small block
        docs = [(k, text(60)) for k in range(150)] + [(150, None), (151, ""), (152, "a-B, c... a?b " * 3000)]
        found = decontamination.find_contamination(
            spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window
        ).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == by_brute_force(docs, items, window)
        for r in found:
            body = (dict(docs)[r.doc_id] or "").encode()
            assert sum(len(words(body[a:b].decode())) for a, b in r.spans) == r.n_hit


def test_a_full_block_stays_small():
    """An automaton of 200,000 words, a third of them in passages that several items share."""
    draw = np.random.default_rng(5)
    shared = draw.integers(0, 2**63, 40, np.uint64)
    items = [(str(k), np.concatenate([draw.integers(0, 50_000, 80, np.uint64), shared])) for k in range(1667)]
    matcher = decontamination.Matcher(items, 13)
    assert len(pickle.dumps(matcher)) < 20_000_000
    spans, found = matcher.automaton.hits(matcher.code(items[7][1][:30]).tolist())
    assert found == {"7"} and max(end for _, end in spans) == 30
    assert len(matcher.automaton.hits(matcher.code(shared).tolist())[1]) == 1667


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/odd"
    rows = lambda name: [(r[0], r.text) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*(
        ("doc_id", "text") if name == "documents" else ("item_id", "text"))).collect()]
    expected = by_brute_force(rows("documents"), rows("benchmark"), 13)
    found = {r.doc_id: r for r in decontamination.benchmark_contamination(spark, folder).collect()}
    assert found.keys() == expected.keys() and any(r.contaminated for r in found.values())
    for doc, (n_words, n_hit, items) in expected.items():
        r = found[doc]
        assert (r.n_words, r.n_hit, r.n_items) == (n_words, n_hit, len(items))
        assert r.items_sha256 == hashlib.sha256(",".join(items).encode()).hexdigest()
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)


def test_contaminated_documents_go_and_others_stay_as_they_are(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    rows = [(1, item.upper(), "x"), (2, item + " other" * 300, None), (3, None, "y"), (None, "clean", "z"), (None, "clean", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.decontaminate(docs, items)
    assert kept.schema == docs.schema
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.filter("doc_id is null or doc_id > 1").collect()))
    assert decontamination.decontaminate(docs, items.limit(0)).count() == 5
    assert decontamination.decontaminate(docs.limit(0), items).count() == 0
