"""Shards by hash tree: proportions, movement and places."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wirecount.llm import sharding


def test_places_sizes_and_movement(spark, data_root):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    places = defaultdict(list)
    rows = sharding.document_shards(spark, f"{data_root}/odd").collect()
    assert Counter(r.doc_id for r in rows) == Counter(list(docs))
    for r in rows:
        body = (docs[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(body) + 1, zlib.crc32(body), "key")
        assert r.grown_shard in (r.shard, 8)
        places[r.shard].append(r.slot)
    assert set(places) == set(range(8))
    assert all(sorted(x) == list(range(len(x))) for x in places.values())
    assert 60 < sum(r.grown_shard == 8 for r in rows) < 165  # a ninth of 1000


def test_rows_follow_weights_and_stay_outside_changed_subtrees(spark):
    tree = {
        "west": {"a": {"0": (0, 1.0), "1": (1, 3.0)}, "b": {"2": (2, 4.0)}},
        "east": {"a": {"3": (3, 8.0)}},
    }
    heavier = {**tree, "east": {"a": {"3": (3, 12.0)}}}
    keys = spark.range(20000)
    rows = keys.select(
        sharding.shard_of(F.col("id"), tree).alias("old"), sharding.shard_of(F.col("id"), heavier).alias("new")
    ).collect()
    share = Counter(r.old for r in rows)
    for shard, expected in ((0, 1250), (1, 3750), (2, 5000), (3, 10000)):
        assert abs(share[shard] - expected) < 300
    assert all(r.new == r.old or r.new == 3 for r in rows)


def test_missing_repeated_and_no_keys(spark, tmp_path):
    rows = [(None, None), (None, "a"), (5, "b"), (5, "b")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.document_shards(spark, str(tmp_path)).collect()
    assert len(found) == 4 and len({r.shard for r in found if r.doc_id is None}) == 1
    assert len({(r.shard, r.slot) for r in found}) == 4
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none/documents.parquet"))
    assert sharding.document_shards(spark, str(tmp_path / "none")).count() == 0
