"""Readers for the stored tables: feed registry, stopwords, fetches, landed lines, articles.

Each reader takes the folder that holds ``<name>.parquet`` and selects the
declared columns, so scans read only what the schema names and later column
pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEEDS_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("feed_url", StringType()),
])

STOPWORDS_SCHEMA = StructType([StructField("word", StringType())])

PAYLOADS_SCHEMA = StructType([
    StructField("payload_id", LongType()),
    StructField("poll_id", LongType()),
    StructField("source", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
])

LANDED_LINES_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

# The article record as landed: four fields, every one nullable, no key.
ARTICLE_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("title", StringType()),
    StructField("url", StringType()),
    StructField("ts", TimestampType()),
])

# The typed archive: the article record plus the landed file it came from.
ARCHIVE_SCHEMA = StructType([StructField("file_name", StringType()), *ARTICLE_SCHEMA.fields])

SCHEMAS = {
    "feeds": FEEDS_SCHEMA,
    "stopwords": STOPWORDS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "landed_lines": LANDED_LINES_SCHEMA,
    "articles": ARCHIVE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared columns and types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "articles")


def stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stopwords")


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payloads")


def feeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feeds")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")


# Parts that each part of a fetch table, as Spark cuts its files, is dealt to for parsing.
PARSE_PARTS = 16


def spread(payloads: DataFrame, by_time: bool = False) -> DataFrame:
    """Deal fetches to many small tasks, as their documents are costly to parse.

    Spark cuts files by their compressed bytes, and only between row groups: 128 MB
    of documents would keep one task busy for many minutes. Dealing them anew costs
    little next to parsing them. ``by_time`` gives each task fetches of neighbouring
    times, so that a table parted by day gets few files from it.
    """
    context = payloads.sparkSession.sparkContext
    wanted = max(context.defaultParallelism, PARSE_PARTS * payloads.rdd.getNumPartitions())
    return payloads.repartitionByRange(wanted, "fetched_at", "payload_id") if by_time else payloads.repartition(wanted, "payload_id")
