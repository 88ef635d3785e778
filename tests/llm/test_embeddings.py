"""Links between embeddings against the cosines of all pairs."""

import numpy as np

from wirecount.llm import embeddings


def by_all_pairs(rows, cosine):
    ok = {}
    for key, vector, label in rows:
        v = None if vector is None or None in vector else np.array(vector, np.float32).astype(np.float64)
        ok[key] = v if v is not None and len(v) and np.isfinite(v).all() and v.any() and label is not None else None
    links = {key: set() for key in ok}
    for a, x, label in rows:
        for b, y, other in rows:
            if a < b and label == other and ok[a] is not None and ok[b] is not None and len(ok[a]) == len(ok[b]):
                if ok[a] @ ok[b] / (np.linalg.norm(ok[a]) * np.linalg.norm(ok[b])) >= cosine:
                    links[a].add(b)
                    links[b].add(a)
    smallest = {key: key for key in links}
    changed = True
    while changed:
        changed = False
        for a, others in links.items():
            for b in others:
                if smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    return {key: (len(links[key]), smallest[key]) for key in links}


def found(frame):
    return {r.vec_id: (r.n_links, r.component_id) for r in frame.collect()}


def test_clusters_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(embeddings, "LEAF_VECTORS", 8)
    random = np.random.default_rng(6)
    centres = random.normal(size=(12, 6))
    rows = [
        (k, (centres[k % 12] + random.normal(scale=0.25, size=6)).astype(np.float32).tolist(), k % 3 if k % 20 else None)
        for k in range(500)
    ]
    rows += [(k, rows[1][1], rows[1][2]) for k in range(500, 540)]
    nan, inf = float("nan"), float("inf")
    for k, vector in enumerate([None, [], [0.0] * 6, [1.0, None], [nan, 1.0], [inf, 1.0], [-0.0, 2.0], [0.0, 1.0], [3.0], [4.0], [-4.0]]):
        rows.append((1000 + k, vector, 1))
    random.shuffle(rows)
    frame = spark.createDataFrame([tuple(r) for r in rows], "vec_id long, embedding array<float>, label int")
    for cosine in (0.93, 0.99):
        assert found(embeddings.link_vectors(frame, cosine)) == by_all_pairs(rows, cosine)


def test_outlines_never_hide_a_link():
    """With many components, few leave the outline, yet every pair above the limit passes it."""
    random = np.random.default_rng(3)
    vectors = random.normal(size=(400, 64))
    vectors[200:] = vectors[:200] + random.normal(scale=0.4, size=(200, 64))
    directions = {64: np.linalg.eigh(np.cov(vectors.T))[1][:, ::-1][:, :embeddings.DIRECTIONS]}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    outlines = embeddings._outlines(vectors, directions)
    assert (outlines @ outlines.T >= units @ units.T - embeddings.SLACK).all()
    assert ((units @ units.T >= 0.93).sum() - 400) / 2 > 50
    assert (outlines @ outlines.T >= 0.93).mean() < 0.1


def test_noisy_copies_of_stored_embeddings(spark, data_root):
    """Every third stored vector once more with some noise, in 32 and in 64 bits."""
    stored = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    random = np.random.default_rng(4)
    rows = [tuple(r) for r in stored]
    for r in stored[::3]:
        noise = random.normal(scale=random.uniform(0.2, 0.6) / 8, size=64) * np.linalg.norm(r.embedding)
        rows.append((r.vec_id + 10**6, (np.array(r.embedding) + noise).astype(np.float32).tolist(), r.label))
    expected = by_all_pairs(rows, 0.93)
    assert sum(links > 0 for links, _ in expected.values()) > 50
    for kind in ("float", "double"):
        frame = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, label int")
        assert found(embeddings.link_vectors(frame, 0.93)) == expected


def test_stored_embeddings(spark, data_root):
    for name in ("sf0.001", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{name}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
        result = embeddings.embedding_classes(spark, f"{data_root}/{name}")
        assert found(result) == by_all_pairs(rows, 0.93)
        assert all(r.kept == (r.vec_id == r.component_id) for r in result.collect())


def test_missing_and_repeated_ids_and_no_rows(spark):
    rows = [(None, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (5, [1.0, 0.01], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    result = embeddings.link_vectors(frame, 0.93).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in result) == [(0, 0, 0), (2, 2, 2), (2, 2, 2), (5, 2, 2)]
    assert embeddings.link_vectors(frame.limit(0), 0.93).count() == 0
