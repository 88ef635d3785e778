"""Turn a folder of documents into packed training sequences.

Five stages, each over all documents that the one before it kept:

1. ``quality``: documents scored as poor are dropped.
2. ``near_duplicates``: of documents whose word 5-grams are at least 80 percent
   alike, directly or through others, the one with the smallest id stays. Rows that
   share an id stay together; rows without id are kept.
3. ``decontamination``: documents with benchmark passages in at least one word in
   twenty are dropped.
4. ``secrets``: credentials are blacked out; every document stays.
5. ``packing``: token ids are packed into sequences of 2048, one row per piece.

A stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last
return the columns of ``docs``. The folder holds the labels and benchmark items.
Missing and empty texts pass every stage but ``quality``, which judges them by the
share of good labels.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirecount.llm import decontamination, ngram_join, packing, quality, secrets
from wirecount.llm.tables import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = read(spark, folder, "labels", "doc_id", "quality").filter(~quality.held_out())
    rows = docs.select(F.struct("*").alias("_row"))
    scored = quality.score_quality(rows, quality.learn_quality(docs, labels), "_row.text")
    return scored.filter(F.col("score") >= quality.GOOD_FROM).select("_row.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    classes = ngram_join.ngram_classes(docs, n=5, percent=80)
    copies = stored(classes.filter("doc_id != component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.decontaminate(docs, read(spark, folder, "benchmark", "item_id", "text"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return secrets.redact(docs, secrets.forest_of(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Workers still hold what earlier stages loaded, so this one remembers less than it could.
    return packing.pack_documents(docs, tokenizer, remembered=20 << 20)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
