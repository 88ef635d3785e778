"""Stream readers for the article archive, the landing folder and stored fetches.

Every reader takes a fixed schema (no inference) and a folder that new files
are committed into, or a table kept as a single file.

``max_files_per_trigger`` bounds the files admitted per micro-batch. Running
counts do not depend on it; watermark-driven results do, since the watermark
advances between micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..session import SMALL_STATE_CONF, settings
from ..sources import files
from ..sources.landed import decode_lines
from ..sources.sinks import FILE_NAME_SUFFIX
from ..sources.tables import ARCHIVE_SCHEMA, PAYLOADS_SCHEMA


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader


def _table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = _reader(spark, max_files_per_trigger).schema(schema)
    if files.is_file(spark, path):  # streams read folders, so a single file is picked out of its own
        path, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path).select(*schema.fieldNames())


def article_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed archive rows (file_name, source, title, url, ts) from the Parquet file or folder at ``path``."""
    return _table_stream(spark, path, ARCHIVE_SCHEMA, max_files_per_trigger)


def landed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed article rows decoded from the JSONL files landed in ``folder``.

    Lines are read as text and decoded exactly as the landed-line backfill
    does, so a replay of the landing folder and the backfill agree row for
    row: missing fields are null, numbers keep their JSON text, a line that
    is not a JSON object gives an all-null row and empty lines give none.
    """
    lines = _reader(spark, max_files_per_trigger).option("pathGlobFilter", f"*{FILE_NAME_SUFFIX}").text(folder)
    named = lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    return decode_lines(named, keep=("file_name",))


def lay_out_by_file(articles: DataFrame, folder: str) -> str:
    """Write an archive as one stream file per landed file, for replays in more than one trigger."""
    named = articles.withColumn("landed", F.col("file_name"))  # the files keep their own column, wherever they are moved
    named.repartition("file_name").write.partitionBy("landed").parquet(folder)
    return folder


def replay_in_order(articles: DataFrame, root: str, start: Callable[[DataFrame, bool], StreamingQuery]) -> None:
    """Stream an archive with one trigger for each landed file, in the order of their names.

    For results that depend on what came before. The files are written aside and moved
    into the watched folder one by one, each when the one before it is done, so the order
    rests on nothing that the storage would have to keep, such as file times. What has been
    read is moved on, so that a trigger lists one or two files, however long the archive is.

    ``start`` starts the query on a stream, always with the same checkpoint, and is told
    whether to end with what is there. It is called a second time for the last file.
    """
    spark = articles.sparkSession
    aside, watched = lay_out_by_file(articles, f"{root}/aside"), f"{root}/archive"
    landed = files.matching(spark, f"{aside}/landed=*/*.parquet")
    arrive = lambda number: files.move(spark, landed[number], f"{watched}/{number:09d}.parquet")
    leave = lambda number: files.move(spark, f"{watched}/{number:09d}.parquet", f"{root}/read/{number:09d}.parquet")
    with settings(spark, SMALL_STATE_CONF):  # all the while, as the file source goes by the session and not by its query
        if len(landed) > 1:
            arrive(0)
            # Windows that a file closes are emitted with the next file, not in a trigger of their own.
            with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
                query = start(article_stream(spark, watched), False)
            query.processAllAvailable()
            for number in range(1, len(landed) - 1):
                leave(number - 1)
                arrive(number)
                query.processAllAvailable()
            query.stop()
        if landed:
            arrive(len(landed) - 1)
            start(article_stream(spark, watched), True).awaitTermination()


def payload_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored fetch rows from the Parquet file or folder at ``path``."""
    return _table_stream(spark, path, PAYLOADS_SCHEMA, max_files_per_trigger)
