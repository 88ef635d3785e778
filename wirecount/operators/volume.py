"""Article volumes: per source, per event-time hour and per day, with rankings.

Counts are plain grouped counts, so Spark runs them as a partial aggregate in
every task before the shuffle; the busiest source costs one partial row per
task however many articles it has. Hour and day buckets are computed from
epoch microseconds and so do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import HOUR_US, hour_start, utc_day
from .keywords import top_k

HOUR = "1 hour"

def source_counts(articles: DataFrame) -> DataFrame:
    """Rows per source, null source included as its own group."""
    return articles.groupBy("source").agg(F.count(F.lit(1)).alias("count"))


def source_ranking(articles: DataFrame) -> DataFrame:
    """Sources by count descending, ties by name, null last among equal counts."""
    order = [F.col("count").desc(), F.col("source").asc_nulls_last()]
    counts = source_counts(articles)
    # The number of sources is bounded by the feed registry plus stray
    # values, so numbering them in one task is cheap.
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "source", "count")


def hourly_volume(articles: DataFrame, width: str = HOUR) -> DataFrame:
    """Rows per tumbling event-time window ``[start, end)``; empty windows have no row."""
    timed = articles.where(F.col("ts").isNotNull())
    return timed.groupBy(F.window("ts", width).alias("window")).agg(F.count(F.lit(1)).alias("count"))


def hourly_counts(articles: DataFrame) -> DataFrame:
    """Rows per UTC hour, keyed by the hour's start."""
    timed = articles.where(F.col("ts").isNotNull())
    return timed.groupBy(hour_start(F.col("ts")).alias("hour")).agg(F.count(F.lit(1)).alias("count"))


def hourly_series(articles: DataFrame) -> DataFrame:
    """Hourly counts, oldest first, with their position in the series.

    One row per hour with data: at most 8,760 rows a year, so the ordered
    numbering in one task is cheap whatever the input size.
    """
    counts = hourly_counts(articles)
    rank = F.row_number().over(Window.orderBy("hour")).cast("int")
    return counts.select(rank.alias("rank"), "hour", "count")


def busiest_hours(articles: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("count").desc(), F.col("hour").asc()]
    return top_k(hourly_counts(articles), k, order).select("rank", "hour", "count")


def hourly_series_filled(articles: DataFrame) -> DataFrame:
    """Every hour from the first to the last with rows; zero where empty.

    The grid is generated from the range's two ends, first by days, then by
    hours, so that one stray time far off makes many rows but no huge array. It is
    left-joined with the hourly counts; both sides hold one row per hour.
    """
    counts = hourly_counts(articles)
    bounds = counts.agg(F.unix_micros(F.min("hour")).alias("lo"), F.unix_micros(F.max("hour")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        "hi", F.explode(F.sequence("lo", "hi", F.lit(24 * HOUR_US))).alias("from")
    )
    hours = days.select("hi", F.explode(F.sequence("from", F.col("from") + 23 * HOUR_US, F.lit(HOUR_US))).alias("us"))
    grid = hours.where(F.col("us") <= F.col("hi")).select(F.timestamp_micros("us").alias("hour"))
    return grid.join(counts, "hour", "left").select(
        "hour", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def source_hourly_volume(articles: DataFrame) -> DataFrame:
    timed = articles.where(F.col("ts").isNotNull())
    return timed.groupBy("source", hour_start(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("count")
    )


def daily_source_volume(articles: DataFrame) -> DataFrame:
    """Rows per (UTC day, source) and the source's share of the day.

    The day total is a window over the (day, source) counts, which hold one
    row per source and day, not one per article.
    """
    timed = articles.where(F.col("ts").isNotNull())
    counts = timed.groupBy(utc_day(F.col("ts")).alias("day"), "source").agg(
        F.count(F.lit(1)).alias("count")
    )
    day_total = F.sum("count").over(Window.partitionBy("day"))
    return counts.select("day", "source", "count", (F.col("count") / day_total).cast("double").alias("share"))


def file_watermarks(articles: DataFrame, delay_us: int = 3 * HOUR_US, prefix_len: int = 10) -> DataFrame:
    """The watermark in force for each landed file when files are read one per trigger.

    Files are taken in ``file_name`` order; the watermark for a file is the
    largest non-null ts of all earlier files minus ``delay_us`` (null for
    the first file, or while no earlier file has a time).

    The running maximum is computed in two levels so no task holds every
    file: files are grouped by the first ``prefix_len`` characters of their
    name (for ``feed-<ms>.jsonl`` names, about a day of landings), a running
    maximum over the groups (one row each) gives what came before a group,
    and a window partitioned by group gives what came before a file inside
    it. Grouping by a fixed-length prefix keeps name order: a file in an
    earlier group always sorts before a file in a later one.
    """
    per_file = articles.groupBy("file_name").agg(F.max("ts").alias("file_max")).withColumn(
        "grp", F.substring("file_name", 1, prefix_len)
    )
    per_group = per_file.groupBy("grp").agg(F.max("file_max").alias("grp_max"))
    before_group = per_group.select(
        "grp",
        F.max("grp_max").over(Window.orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)).alias("before_grp"),
    )
    in_group = Window.partitionBy("grp").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    earlier_max = F.greatest(F.col("before_grp"), F.max("file_max").over(in_group))
    return per_file.join(before_group, "grp").select(
        "file_name", (F.unix_micros(earlier_max) - F.lit(delay_us)).alias("watermark_us")
    )


def late_arrivals(articles: DataFrame, delay_us: int = 3 * HOUR_US) -> DataFrame:
    """Per hourly window: rows the watermark would drop, and all timed rows.

    A timed row is late when its window's end is at or before the watermark
    in force for its file. The file watermarks meet the rows in an equi join
    on file_name; both totals are then one grouped count per hour.
    """
    marks = file_watermarks(articles, delay_us)
    timed = articles.where(F.col("ts").isNotNull()).select("file_name", "ts")
    hour = hour_start(F.col("ts"))
    window_end_us = F.unix_micros(hour) + F.lit(HOUR_US)
    flagged = timed.join(marks, "file_name").select(
        hour.alias("hour"), F.coalesce(window_end_us <= F.col("watermark_us"), F.lit(False)).alias("late")
    )
    counts = flagged.groupBy("hour").agg(
        F.count(F.when(F.col("late"), True)).alias("late"), F.count(F.lit(1)).alias("total")
    )
    return counts.where(F.col("late") > 0)
