"""Token counts of texts, kept in a cache of content digests.

The cache is a Parquet table of (digest, version, n_tokens): ``digest`` is the
SHA-256 of a text, ``version`` that of the tokenizer file. Texts are joined to it
by digest; only distinct texts it lacks are encoded, and their counts appended,
so a corpus that returns with a few new documents costs a few encodings. One
job at a time may append to a cache.

A null text counts as an empty one, which has no tokens. Repeated texts are
encoded once and every row gets its count.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from .tables import read
from .tokenizing import encoder

CACHE_SCHEMA = "digest binary, version string, n_tokens long"


def tokenizer_version(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """The counts a cache folder holds for one tokenizer version; none if it was never written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(cache)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], CACHE_SCHEMA).drop("version")
    return spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("version") == version).drop("version")


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` to every row of ``docs``, in place of a column of that name, encoding only texts missing from ``cache``."""
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(tokenizer).count
        for batch in batches:
            counts = [count(x.as_py()) for x in batch["content"]]
            yield pa.record_batch([batch["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    # Copies meet within tasks before the shuffle, so a text with many copies is one row per task.
    distinct = docs.select(digest.alias("digest"), content.alias("content")).dropDuplicates(["digest"])
    missing = distinct.join(cached_counts(spark, cache, version), "digest", "left_anti")
    (
        missing.mapInArrow(encode, "digest binary, n_tokens long")
        .withColumn("version", F.lit(version))
        .select("digest", "version", "n_tokens")
        .write.mode("append").parquet(cache)
    )
    # Jobs that run at the same time may both append a text that neither found.
    counts = cached_counts(spark, cache, version).dropDuplicates(["digest"]).withColumnRenamed("digest", "_digest")
    return docs.drop("n_tokens").withColumn("_key", digest).join(counts, F.col("_key") == F.col("_digest")).drop("_key", "_digest")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read(spark, folder, "documents", "doc_id", "text").withColumn("n_bytes", size)
    counted = count_tokens(docs, tokenizer, work_path(spark, "llm", "token_counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
