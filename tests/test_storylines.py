"""Storylines against a comparison of all pairs of rows in plain Python."""

import random
import re
from datetime import datetime, timedelta
from itertools import product

import pytest
from wirecount.plans import archive_jobs
from wirecount.sources import tables


def expected(articles, stopwords):
    rows = []
    for r in articles:
        words = frozenset(w for w in re.findall("[a-z]{4,}", (r.title or "").lower()) if w not in stopwords)
        if r.source is not None and r.ts and len(words) >= 5:
            rows.append((r.ts, words, r.title, r.source))
    rows.sort(key=lambda r: r[0])
    line = list(range(len(rows)))

    def root(k):
        while line[k] != k:
            line[k] = k = line[line[k]]
        return k

    for a, (ts, words, *_) in enumerate(rows):
        for b in range(a + 1, len(rows)):
            if rows[b][0] - ts > timedelta(hours=24):
                break
            shared = len(words & rows[b][1])
            if 10 * shared >= 6 * (len(words) + len(rows[b][1]) - shared):
                line[root(b)] = root(a)
    groups = {}
    for k, row in enumerate(rows):
        groups.setdefault(root(k), []).append(row)
    return sorted(
        (*min((r[0], r[2]) for r in g), max(r[0] for r in g), len({r[3] for r in g}), len({r[2] for r in g}), len(g))
        for g in groups.values() if len({r[3] for r in g}) > 1
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_articles(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    stopwords = {r.word for r in tables.stopwords(spark, path).collect()}
    want = expected(tables.articles(spark, path).collect(), stopwords)
    assert sorted(map(tuple, archive_jobs.storylines(spark, path).collect())) == want and want
