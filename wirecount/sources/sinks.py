"""Writers for landed JSONL files and result tables.

A reader never sees half a file. Tables go through Spark's commit protocol.
A landed file is written under a hidden name by the task that holds its poll and
renamed when it is complete; a task lost with its executor writes it again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.timeparts import iso_z

# Landed files are named after the poll that produced them.
FILE_NAME_PREFIX = "feed-"
FILE_NAME_SUFFIX = ".jsonl"


def poll_file_name(poll_id) -> F.Column:
    return F.concat(F.lit(FILE_NAME_PREFIX), poll_id.cast("string"), F.lit(FILE_NAME_SUFFIX))


def article_line(source, title, url, ts) -> F.Column:
    """One JSON object with keys source, title, url, ts in that order.

    Non-ASCII characters are written as themselves; ts is written as
    ``yyyy-MM-ddTHH:mm:ssZ`` (the session time zone must be UTC).
    """
    return F.to_json(F.struct(source.alias("source"), title.alias("title"), url.alias("url"), iso_z(ts).alias("ts")))


def poll_lines(articles: DataFrame) -> DataFrame:
    """The lines of each poll's landed file, numbered by source, then entry position.

    A poll holds at most (feeds x entries per feed) articles, so numbering
    within a poll is a small per-group sort.
    """
    order = Window.partitionBy("poll_id").orderBy(F.col("source").asc_nulls_first(), "pos", "payload_id")
    return articles.select(
        poll_file_name(F.col("poll_id")).alias("file_name"),
        F.row_number().over(order).cast("int").alias("line_no"),
        article_line(F.col("source"), F.col("title"), F.col("url"), F.col("ts")).alias("line"),
    )


def _object_store_settings(spark: SparkSession) -> dict[str, str]:
    """Spark's settings for ``s3a://`` folders, as the options that pyarrow knows them by."""
    names = {
        "access_key": "access.key", "secret_key": "secret.key", "session_token": "session.token",
        "endpoint_override": "endpoint", "region": "endpoint.region",
    }
    settings = spark._jsc.hadoopConfiguration()
    found = {option: settings.get(f"fs.s3a.{name}") for option, name in names.items()}
    return {option: value for option, value in found.items() if value}


def opened(folder: str, s3a: dict[str, str]) -> tuple[FileSystem, str]:
    """The file system of a folder and its path there. Without keys in ``s3a``, those of the machine's role are used."""
    scheme, _, path = folder.partition("://")
    return (S3FileSystem(**s3a), path) if scheme == "s3a" else FileSystem.from_uri(folder)


def write_landed_files(lines: DataFrame, folder: str) -> None:
    """Write ``folder/<file_name>`` for every ``file_name``, its lines in line order, as UTF-8.

    A name without lines gets no file; a name written again replaces its earlier
    file. The folder must be on storage that all executors share.
    """
    s3a = _object_store_settings(lines.sparkSession)
    files, root = opened(folder, s3a)
    files.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = opened(folder, s3a)
        name = hidden = stream = None

        def finish() -> None:
            if stream is not None:
                stream.close()
                files.move(hidden, f"{root}/{name}")

        for batch in batches:
            for file_name, line in zip(batch["file_name"].to_pylist(), batch["line"].to_pylist()):
                if file_name != name:
                    finish()
                    name, hidden = file_name, f"{root}/.{file_name}.{uuid.uuid4().hex}"
                    stream = files.open_output_stream(hidden)
                stream.write(f"{line}\n".encode())
        finish()
        yield from ()

    rows = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line")
    rows.mapInArrow(write, "done boolean").write.format("noop").mode("overwrite").save()


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all landed files of a folder: file_name, line_no, line."""
    # A landed file holds one poll, so it is read as one text.
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=f"*{FILE_NAME_SUFFIX}")
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.posexplode(lines).alias("k", "line")).select(
        "file_name", (F.col("k") + 1).alias("line_no"), "line"
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing only the partitions it contains."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a written table by its known columns, so that one without rows reads as empty."""
    return spark.read.schema(schema).parquet(path)


def stored(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return it as read back from its files."""
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path, df.schema)
