"""Token ids of documents on disk, readable one short document at a time.

Format, version 1. A folder holds two Parquet tables:

* ``dictionary``: one row with the zstandard dictionary shared by all documents
  and its SHA-256.
* ``segments``: rows of up to :data:`SEGMENT_BYTES` of compressed ids. ``payload``
  is the documents' frames end to end; each is compressed by itself with the
  shared dictionary, so short texts compress well and any one is read without
  its neighbours. ``keys``, ``n_tokens`` and ``ends`` (where each frame ends) are
  the index. ``file_part`` and ``start`` give the segment's place: the ids
  before it within its part, parts following one another.

Ids are little-endian unsigned integers of ``id_bytes`` bytes: two where the
vocabulary allows. Documents are in ascending key order, null keys first; rows
that share a key keep their order in the input. Spark's commit protocol writes
the files, so a lost executor leaves no half-written segment.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_path
from .tables import read, sample_of
from .tokenizing import encoder

SEGMENT_BYTES = 1 << 20
END_ID = 2

# The dictionary is trained on the openings of about this many documents, chosen by a hash of their key.
SAMPLE_TEXTS = 1000
SAMPLE_CHARACTERS = 4000
DICTIONARY_BYTES = 64 << 10


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for ``samples``; plain sample content where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def write_ids(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path``. A null text is an empty one."""
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    id_type = "<u2" if encoder(tokenizer).size <= 1 << 16 and end_id < 1 << 16 else "<u4"
    end = end_id.to_bytes(4, "little")

    def serialised(content: str) -> bytes:
        return np.frombuffer(encoder(tokenizer).ids(content) + end, "<u4").astype(id_type).tobytes()

    chosen = sample_of(texts, SAMPLE_TEXTS, "key").select(F.substring("text", 1, SAMPLE_CHARACTERS))
    dictionary = train_dictionary([serialised(r[0]) for r in chosen.collect()])
    digest = hashlib.sha256(dictionary).hexdigest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        part, start = TaskContext.get().partitionId(), 0
        width = np.dtype(id_type).itemsize
        keys, counts, frames, held = [], [], [], 0

        def segment() -> pa.RecordBatch:
            columns = {
                "file_part": pa.array([part], pa.int32()),
                "start": pa.array([start], pa.int64()),
                "dictionary_sha256": pa.array([digest]),
                "id_bytes": pa.array([width], pa.int32()),
                "keys": pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), pa.concat_arrays(keys)),
                "n_tokens": pa.array([counts], pa.list_(pa.int64())),
                "ends": pa.array([np.cumsum([len(x) for x in frames])], pa.list_(pa.int64())),
                "payload": pa.array([b"".join(frames)], pa.binary()),
            }
            return pa.record_batch(list(columns.values()), list(columns))

        for batch in batches:
            for row, content in enumerate(batch["text"]):
                ids = serialised(content.as_py())
                frames.append(compress(ids))
                counts.append(len(ids) // width)
                keys.append(batch["key"].slice(row, 1))
                held += len(frames[-1])
                if held >= SEGMENT_BYTES:
                    yield segment()
                    start += sum(counts)
                    keys, counts, frames, held = [], [], [], 0
        if counts:
            yield segment()

    kind = texts.schema["key"].dataType.simpleString()
    # The row's place in the input parts equal keys, so that no range holds more than its share.
    ordered = (
        texts.withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("key", "text")
    )
    schema = (
        "file_part int, start long, dictionary_sha256 string, id_bytes int, "
        f"keys array<{kind}>, n_tokens array<long>, ends array<long>, payload binary"
    )
    ordered.mapInArrow(write, schema).write.parquet(f"{path}/segments")
    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )


def read_ids(spark: SparkSession, path: str, key: str = "doc_id", digest_only: bool = False) -> DataFrame:
    """Read documents back: ``key``, ``start``, ``n_tokens``, ``ids_crc32`` and, unless ``digest_only``, ``ids``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the
    checksum of the ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(f"{path}/segments")
    stored_dictionary = spark.read.parquet(f"{path}/dictionary").first()  # one row, its size set at training
    dictionary, expected = bytes(stored_dictionary["content"]), stored_dictionary["sha256"]
    kind = segments.schema["keys"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for k in range(batch.num_rows):
                if batch["dictionary_sha256"][k].as_py() != expected:
                    raise ValueError("a segment was written with another dictionary")
                payload = memoryview(batch["payload"][k].as_buffer())
                counts, ends = (batch[n][k].values.to_numpy() for n in ("n_tokens", "ends"))
                crcs, ids = [], []
                for begin, end in zip([0, *ends[:-1]], ends):
                    found = np.frombuffer(decompress(payload[begin:end]), f"<u{batch['id_bytes'][k].as_py()}").astype("<u4")
                    crcs.append(zlib.crc32(found))
                    if not digest_only:
                        ids.append(found.astype(np.int32))
                columns = {
                    "file_part": pa.array(np.full(len(counts), batch["file_part"][k].as_py(), np.int32)),
                    "key": batch["keys"][k].values,
                    "start": pa.array(batch["start"][k].as_py() + np.cumsum(counts) - counts),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array(crcs, pa.int64()),
                }
                if not digest_only:
                    columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
                yield pa.record_batch(list(columns.values()), list(columns))

    schema = f"file_part int, key {kind}, start long, n_tokens long, ids_crc32 long"
    rows = segments.mapInArrow(unpack, schema if digest_only else f"{schema}, ids array<int>")
    # One row for each part of the table, which are as many as the tasks that wrote it.
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy(F.col("file_part").alias("part")).agg(F.sum(total).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    return (
        rows.join(F.broadcast(parts), F.col("file_part") == F.col("part"))
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("file_part", "part", "before").withColumnRenamed("key", key)
    )


def document_id_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of every document to a folder of id files, and list what those files hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_path(spark, "llm", "token_ids")
    write_ids(read(spark, folder, "documents", "doc_id", "text"), path, tokenizer)
    return read_ids(spark, path, digest_only=True)
