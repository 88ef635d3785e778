"""Reports over the typed article archive: file quality, landing lag, stories.

The archive counts sightings: a headline left in a feed is landed again with
every later poll. The story reports here group identical rows to show how
much that repetition inflates counts, and the story table merges new files
into one row per story so that it can be kept current file by file.

Every report is built from grouped counts that Spark pre-aggregates in each
task before the shuffle, so a hot source or a much-repeated row costs one
partial row per task. Nothing is collected per group except the list of
distinct sources of a headline, which the feed registry bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import headline_key, strip_ws
from ..functions.timeparts import utc_day
from .keywords import keywords

ARTICLE_FIELDS = ["source", "title", "url", "ts"]

# Lags above this many seconds count as late in landing_lag: the 3-hour
# watermark of the hourly stream.
LATE_AFTER_S = 3 * 3600

FILE_MS_PATTERN = r"^feed-(\d+)\.jsonl$"


def file_time_ms(file_name: Column) -> Column:
    """Epoch milliseconds in a landed file name ``feed-<ms>.jsonl``, or null."""
    digits = F.regexp_extract(file_name, FILE_MS_PATTERN, 1)
    return F.when(digits != "", digits.cast("long"))


def _all_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def archive_quality(articles: DataFrame) -> DataFrame:
    """Per landed file: rows, unreadable rows, missing times, blank titles, exact repeats.

    Identical rows are counted once in a first aggregation over all five
    columns (nulls group together); the per-file report then sums over the
    distinct rows, so ``repeated`` is rows minus distinct rows.
    """
    distinct_rows = articles.groupBy("file_name", *ARTICLE_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    blank = F.col("title").isNotNull() & (strip_ws(F.col("title")) == "")
    return distinct_rows.groupBy("file_name").agg(
        F.sum(n).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(_all_null(ARTICLE_FIELDS), n)), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("ts").isNull(), n)), F.lit(0)).cast("long").alias("null_ts"),
        F.coalesce(F.sum(F.when(blank, n)), F.lit(0)).cast("long").alias("blank_title"),
        F.sum(n - 1).cast("long").alias("repeated"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def with_lag(articles: DataFrame) -> DataFrame:
    """Rows with source and ts, with ``lag``: file landing time minus ts, in seconds; null for other file names."""
    lag_us = file_time_ms(F.col("file_name")) * 1000 - F.unix_micros("ts")
    timed = articles.where(F.col("source").isNotNull() & F.col("ts").isNotNull())
    return timed.select("source", (lag_us / F.lit(1e6)).alias("lag"))


def _lower_median(lags: DataFrame, n: DataFrame, bucket_s: float) -> DataFrame:
    """Per source: the smallest lag with at least half of the source's rows at or below it.

    Exact, in two passes so no task sorts a whole source: counts per
    (source, ``bucket_s``-wide lag bucket) locate the bucket holding the
    median rank (a running sum over buckets, one row each), then only that
    bucket's distinct lags are ranked.
    """
    bucket = F.floor(F.col("lag") / F.lit(bucket_s))
    per_bucket = lags.groupBy("source", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("k"))
    upto = F.sum("k").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    target = (
        per_bucket.withColumn("upto", upto)
        .join(n, "source")
        .where(F.col("upto") * 2 >= F.col("n"))
        .groupBy("source", "n")
        .agg(F.min(F.struct("bucket", "upto", "k")).alias("t"))
        .select("source", "n", F.col("t.bucket").alias("bucket"), (F.col("t.upto") - F.col("t.k")).alias("before"))
    )
    in_bucket = (
        lags.withColumn("bucket", bucket)
        .join(target, ["source", "bucket"])
        .groupBy("source", "n", "before", "lag")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    running = F.col("before") + F.sum("k").over(
        Window.partitionBy("source").orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        in_bucket.withColumn("at_or_below", running)
        .where(F.col("at_or_below") * 2 >= F.col("n"))
        .groupBy("source")
        .agg(F.min("lag").alias("median_lag"))
    )


def landing_lag(articles: DataFrame, late_after_s: int = LATE_AFTER_S, bucket_s: float = 60.0) -> DataFrame:
    """Per source: landing-lag count, range, mean, exact lower median and late share.

    Count, range, mean and late share are one grouped aggregate; the median
    is found in two narrowing passes (see :func:`_lower_median`).
    """
    lags = with_lag(articles)
    stats = lags.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
        (F.count(F.when(F.col("lag") > late_after_s, True)) / F.count(F.lit(1))).alias("late_share"),
    )
    known = lags.where(F.col("lag").isNotNull())
    medians = _lower_median(known, known.groupBy("source").agg(F.count(F.lit(1)).alias("n")), bucket_s)
    return stats.join(medians, "source", "left").select(
        "source",
        "n",
        "min_lag",
        "max_lag",
        F.col("avg_lag").cast("double").alias("avg_lag"),
        "median_lag",
        F.col("late_share").cast("double").alias("late_share"),
    )


def approx_lag_quantiles(articles: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per source: p50, p90 and p99 of landing lag from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    with rank error at most ``1 / accuracy`` of the rows.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return with_lag(articles).groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "source",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def source_story_counts(articles: DataFrame) -> DataFrame:
    """Per source: sightings, distinct stories (title, url, ts) and their ratio."""
    stories = (
        articles.where(F.col("source").isNotNull())
        .groupBy(*ARTICLE_FIELDS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return stories.groupBy("source").agg(
        F.sum("n").cast("long").alias("sightings"), F.count(F.lit(1)).alias("stories")
    ).select("source", "sightings", "stories", (F.col("sightings") / F.col("stories")).cast("double").alias("ratio"))


def story_keyword_counts(articles: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Keyword counts with each distinct (source, title, url, ts) story counted once."""
    stories = articles.where(F.col("title").isNotNull()).select(*ARTICLE_FIELDS).distinct()
    return keywords(stories, stopwords, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def cross_source_stories(articles: DataFrame, min_sources: int = 2) -> DataFrame:
    """Headlines carried by at least ``min_sources`` distinct feeds.

    Headlines match case- and spacing-insensitively. Counts are taken per
    (headline, source) first, so the per-headline step sees at most one row
    per source, and its sorted source list is bounded by the number of feeds.
    """
    kept = articles.where(
        F.col("source").isNotNull() & F.col("title").isNotNull() & (strip_ws(F.col("title")) != "")
    ).select(headline_key(F.col("title")).alias("headline"), "source", "ts")
    per_source = kept.groupBy("headline", "source").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts")
    )
    return (
        per_source.groupBy("headline")
        .agg(
            F.count(F.lit(1)).alias("n_sources"),
            F.sum("n").cast("long").alias("sightings"),
            F.min("first_ts").alias("first_ts"),
            F.array_sort(F.collect_list("source")).alias("sources"),
        )
        .where(F.col("n_sources") >= min_sources)
    )


def source_lead(articles: DataFrame) -> DataFrame:
    """Per source: how often it carried a shared headline first, and by how much.

    A shared headline is one seen under at least two sources with a time
    (headlines match as in :func:`cross_source_stories`). Each source's
    first sighting of it is a min per (headline, source); the leader is the
    source with the earliest first sighting (ties by source), and its lead is
    the gap to the next source's first sighting, in seconds. Only
    aggregates and equi joins on headline are used: a headline holds at most
    one row per source at every step, so a story carried everywhere costs no
    more than the feed registry.

    Columns: source, shared (shared headlines it carried), led (those it
    carried first), led_share, avg_lead_s (mean lead when first, to the
    millisecond; null if never first).
    """
    timed = articles.where(
        F.col("source").isNotNull()
        & F.col("title").isNotNull()
        & (strip_ws(F.col("title")) != "")
        & F.col("ts").isNotNull()
    ).select(headline_key(F.col("title")).alias("headline"), "source", "ts")
    per_source = timed.groupBy("headline", "source").agg(F.min("ts").alias("first_ts"))
    heads = (
        per_source.groupBy("headline")
        .agg(F.count(F.lit(1)).alias("n_sources"), F.min(F.struct("first_ts", "source")).alias("lead"))
        .where(F.col("n_sources") >= 2)
        .select("headline", F.col("lead.source").alias("leader"), F.col("lead.first_ts").alias("lead_ts"))
    )
    runner_up = (
        per_source.join(heads, "headline")
        .where(F.col("source") != F.col("leader"))
        .groupBy("headline", "leader", "lead_ts")
        .agg(F.min("first_ts").alias("next_ts"))
    )
    gap = (F.unix_micros("next_ts") - F.unix_micros("lead_ts")) / F.lit(1e6)
    led = runner_up.groupBy(F.col("leader").alias("source")).agg(
        F.count(F.lit(1)).alias("led"), F.avg(gap).alias("avg_lead_s")
    )
    shared = per_source.join(heads.select("headline"), "headline", "left_semi").groupBy("source").agg(
        F.count(F.lit(1)).alias("shared")
    )
    n_led = F.coalesce(F.col("led"), F.lit(0)).cast("long")
    return shared.join(led, "source", "left").select(
        "source",
        "shared",
        n_led.alias("led"),
        (n_led / F.col("shared")).cast("double").alias("led_share"),
        F.round("avg_lead_s", 3).cast("double").alias("avg_lead_s"),
    )


# ---------------------------------------------------------------------------
# Story table: one row per story, merged file by file.

STORY_COLUMNS = [*ARTICLE_FIELDS, "sightings", "files", "first_file", "last_file"]
STORY_SCHEMA = (
    "source string, title string, url string, ts timestamp, sightings bigint, files bigint, "
    "first_file string, last_file string"
)


def story_rows(articles: DataFrame) -> DataFrame:
    """Rows that can form a story: source or title present."""
    return articles.where(F.col("source").isNotNull() | F.col("title").isNotNull())


def summarise_stories(articles: DataFrame) -> DataFrame:
    """One row per story of ``articles`` with sightings, distinct files, first and last file.

    Counts per (story, file) come first, so the per-story step sees one row
    per file the story was landed in.
    """
    per_file = story_rows(articles).groupBy(*ARTICLE_FIELDS, "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(*ARTICLE_FIELDS).agg(
        F.sum("n").cast("long").alias("sightings"),
        F.count(F.lit(1)).alias("files"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )


def merge_stories(stories: DataFrame, new_articles: DataFrame, merged_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge newly landed articles into a story table.

    Files already listed in ``merged_files`` are skipped, so merging a file
    twice changes nothing. The new files' stories are summarised and
    combined with the existing rows by a full outer join on the story key
    with null-safe equality; since the file sets are disjoint, sightings and
    file counts add up and the first and last files are a min and a max.

    Returns the new story table and the new list of merged files.
    """
    fresh = new_articles.join(merged_files.select("file_name").distinct(), "file_name", "left_anti")
    new_files = fresh.select("file_name").distinct()
    delta = summarise_stories(fresh).alias("d")
    old = stories.alias("o")
    on = [F.col(f"o.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ARTICLE_FIELDS]
    joined = old.join(delta, on, "full_outer")
    side = F.col("o.sightings").isNotNull()
    merged = joined.select(
        *[F.when(side, F.col(f"o.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in ARTICLE_FIELDS],
        (F.coalesce(F.col("o.sightings"), F.lit(0)) + F.coalesce(F.col("d.sightings"), F.lit(0))).cast("long").alias("sightings"),
        (F.coalesce(F.col("o.files"), F.lit(0)) + F.coalesce(F.col("d.files"), F.lit(0))).cast("long").alias("files"),
        F.least(F.col("o.first_file"), F.col("d.first_file")).alias("first_file"),
        F.greatest(F.col("o.last_file"), F.col("d.last_file")).alias("last_file"),
    )
    return merged, merged_files.select("file_name").unionByName(new_files).distinct()


def with_day_column(articles: DataFrame) -> DataFrame:
    """Archive rows with ``day``, the UTC date of ts (null for null ts)."""
    return articles.select("file_name", *ARTICLE_FIELDS, utc_day(F.col("ts")).alias("day"))
