"""The Merkle manifest against trees built in plain Python. Rows are made up."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from wirecount.llm import manifest

SCHEMA = "text string, source string, doc_id long, lang string, n_chars int, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, fanout):
    """The top of a tree, and for each leaf what is left and right of it at every level."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run, slot = nodes[place // fanout * fanout:][:fanout], place % fanout
            beside[k].append(("".join(run[:slot]), "".join(run[slot + 1:])))
        at = [x // fanout for x in at]
        nodes = [digest(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], beside


def expected(rows, fanout):
    """doc_id: (leaf, subroot, root, path); rows are (doc_id, source, lang, n_chars, text)."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(*r) for r in groups[s]], fanout) for s in order}
    root, above = climb([trees[s][0] for s in order], fanout)
    return {
        row[0]: (leaf(*row), trees[s][0], root, path + up)
        for s, up in zip(order, above) for row, path in zip(groups[s], trees[s][1])
    }


def made_up(sizes):
    rows = [(f"Text {k} ü", source, 1000 * k + n, "x", k, "?") for n, (source, size) in enumerate(sizes.items()) for k in range(size)]
    return rows + [(None, "a", None, None, None, None), ("", None, -1, None, 0, None), ("long " * 50_000, "é", -2, "x", None, None)]


@pytest.mark.parametrize("sizes,fanout", [
    ({"a": 70, None: 1, "b": 16, "c": 17, "ab": 4}, 4), ({f"s{k}": k % 3 + 1 for k in range(40)}, 16), ({}, 2),
])
def test_made_up_rows(spark, sizes, fanout):
    rows = made_up(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = manifest.build_manifest(docs, manifest.LEAF_COLUMNS, fanout=fanout)
    got = {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(x) for x in r.path]) for r in found.collect()}
    assert got == expected([(r[2], r[1], r[3], r[4], r[0]) for r in rows], fanout)


def test_single_row_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([("t", "s", 5, None, 1, None)], SCHEMA)
    (row,) = manifest.build_manifest(docs, manifest.LEAF_COLUMNS).collect()
    assert row.leaf == row.subroot == row.root == leaf(5, "s", None, 1, "t") and row.path == []
    twice = manifest.build_manifest(docs.union(docs), manifest.LEAF_COLUMNS).collect()
    assert [r.root for r in twice] == [digest(row.leaf, row.leaf)] * 2
    assert manifest.build_manifest(docs.limit(0), manifest.LEAF_COLUMNS).count() == 0


def test_stored_documents_with_changed_texts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = expected(docs, manifest.FANOUT)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = {r.doc_id: r for r in manifest.document_manifest(spark, folder).collect()}
    assert len(rows) == len(docs)
    for doc, source, lang, n_chars, text in docs:
        own, subroot, root, path = want[doc]
        if zlib.crc32(str(doc).encode()) % 5 == 0:
            own = leaf(doc, source, lang, n_chars, text and text.translate(lower))
        for left, right in path:
            own = digest(left, own, right)
        proof = digest(*(x for pair in path for x in pair))
        assert tuple(rows[doc]) == (doc, want[doc][0], subroot, root, proof, own, own == root)
    assert {r.verified for r in rows.values()} == {True, False}
