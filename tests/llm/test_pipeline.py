"""The corpus pipeline on rows built to be kept or dropped at a known stage. Texts are made up."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    draw = random.Random(2)
    words = lambda n: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))
    good = {k: words(80) for k in range(60)}
    poor = {100 + k: " ".join(f"{w}!!%%" for w in words(80).split()) for k in range(60)}
    copied, leaked = words(80), words(20)
    secret = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    more = {
        200: copied, 201: copied + " end", 202: f"{leaked} {words(60)}", 203: f'{words(30)} token = "{secret}" {words(30)}', 204: None, 205: "",
    }
    rows = [(k, text, "x", None) for k, text in (good | poor | more).items()] + [(None, good[0] + words(90), None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, score string, component_id long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 100)) for k in (good | poor)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = before = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert result.columns == before.columns
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append({r.doc_id for r in docs.select("doc_id").distinct().collect()})
    assert not kept[0] & set(poor) and len(kept[0] & set(good)) >= 58
    assert kept[0] - kept[1] == {201} and kept[1] - kept[2] == {202}
    assert kept[2] == kept[3] == kept[4] >= {None, 200, 203, 204, 205}
    assert not spark.read.parquet(f"{tmp_path}/secrets").filter(f"text like '%{secret}%'").count()


def test_no_documents(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
