"""Archive jobs: landed-line backfill and validation, quality reports, stories, lag."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, archive
from ..operators.storylines import storylines as find_storylines
from ..session import configure, work_path
from ..sources import landed, sinks, tables


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.articles(spark, folder)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.landed_lines(spark, folder)


def landed_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Decode landed lines into typed article rows and write them as a table."""
    return sinks.stored(landed.decode_lines(_lines(spark, folder)), work_path(spark, "landed_archive"))


def validate_landed(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into a quarantine table (with reasons) and typed good rows, both written below ``out``.

    Each line is judged once; the reason column decides which table it
    goes to, so the two outputs partition the input exactly.
    """
    judged = sinks.stored(lines.withColumn("reason", landed.quarantine_reason(F.col("line"))), f"{out}/judged")
    bad, good = judged.where(F.col("reason").isNotNull()), judged.where(F.col("reason").isNull())
    quarantine = sinks.stored(bad.select("file_name", "line_no", "reason"), f"{out}/quarantine")
    return quarantine, sinks.stored(landed.decode_lines(good), f"{out}/articles")


def quarantine_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return validate_landed(_lines(spark, folder), work_path(spark, "quarantine_landed_lines"))[0]


def landed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return landed.landed_duplicates(_lines(spark, folder))


def archive_quality(spark: SparkSession, folder: str) -> DataFrame:
    return archive.archive_quality(_articles(spark, folder))


def compact(articles: DataFrame, out: str) -> DataFrame:
    """Write the archive partitioned by UTC day of ts, replacing rewritten days.

    Rows are brought together by day, so each task writes few day folders; adaptive
    execution splits days too large for one task. A repeated run overwrites the same
    partitions instead of adding to them. Rows with null ts go to the null-day partition.
    """
    rows = archive.with_day_column(articles).hint("rebalance", "day")
    return sinks.stored(rows, out, ["day"])


def compact_archive(spark: SparkSession, folder: str) -> DataFrame:
    compacted = compact(_articles(spark, folder), work_path(spark, "compact_archive"))
    return compacted.select("file_name", "source", "title", "url", "ts", "day")


def merge_story_files(stories_path: str | None, new_articles: DataFrame, out: str) -> str:
    """Merge ``new_articles`` into the story table at ``stories_path`` and write it to ``out``.

    The list of merged files travels with the table, so merging a file that
    is already in it changes nothing.
    """
    spark = new_articles.sparkSession
    if stories_path is None:
        stories = spark.createDataFrame([], archive.STORY_SCHEMA)
        merged_files = spark.createDataFrame([], "file_name string")
    else:
        stories = sinks.read_table(spark, f"{stories_path}/stories", archive.STORY_SCHEMA)
        merged_files = sinks.read_table(spark, f"{stories_path}/files", "file_name string")
    table, files = archive.merge_stories(stories, new_articles, merged_files)
    sinks.write_table(table, f"{out}/stories")
    sinks.write_table(files, f"{out}/files")
    return out


def story_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the archive into an empty story table."""
    merged = merge_story_files(None, _articles(spark, folder), work_path(spark, "story_sightings"))
    return sinks.read_table(spark, f"{merged}/stories", archive.STORY_SCHEMA).select(*archive.STORY_COLUMNS)


def source_story_counts(spark: SparkSession, folder: str) -> DataFrame:
    return archive.source_story_counts(_articles(spark, folder))


def story_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    articles = _articles(spark, folder)
    return archive.story_keyword_counts(articles, tables.stopwords(spark, folder))


def cross_source_stories(spark: SparkSession, folder: str) -> DataFrame:
    return archive.cross_source_stories(_articles(spark, folder))


def source_lead(spark: SparkSession, folder: str) -> DataFrame:
    return archive.source_lead(_articles(spark, folder))


def landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    return archive.landing_lag(_articles(spark, folder))


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return archive.approx_lag_quantiles(_articles(spark, folder))


def storylines(spark: SparkSession, folder: str) -> DataFrame:
    """Stories that several feeds told in their own words, with how long and how widely each was told."""
    articles, root = _articles(spark, folder), work_path(spark, "storylines")
    stored = lambda rows, name: sinks.stored(rows, f"{root}/{name}_{uuid.uuid4().hex}")
    return find_storylines(articles, tables.stopwords(spark, folder), stored)


def publishing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of each feed's articles, parted by two quiet hours."""
    return activity.publishing_sessions(_articles(spark, folder))


def reach_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Stories and landing lag of the last day, week and month, from a stored table of daily summaries."""
    summaries = sinks.stored(activity.daily_reach(_articles(spark, folder)), work_path(spark, "daily_reach"))
    return activity.reach_by_range(summaries)
