"""Ingest jobs: stored feed fetches to entries, articles, landed files and reports.

Jobs that write put their output under a fresh folder below the session's
``spark.checkpoint.dir`` (the cluster's shared folder) and return the table
read back from there, so what the caller sees is what was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feed_history, ingest
from ..session import configure, work_path
from ..sources import sinks, tables
from ..sources.feeds import feed_entries, fetch_status, parse_fetches

ENTRY_COLUMNS = ["payload_id", "poll_id", "source", "fetched_at", "pos", "title", "link", "published", "updated"]


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.spread(tables.payloads(spark, folder))


def feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    return feed_entries(_payloads(spark, folder)).select(*ENTRY_COLUMNS)


def readable_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_status(_payloads(spark, folder)).select(
        "payload_id", "source", "malformed", "n_entries", "status"
    )


def per_feed_limit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.per_feed_limit(_payloads(spark, folder)).select("payload_id", "pos", "title", "link")


def clean_titles(spark: SparkSession, folder: str) -> DataFrame:
    entries = ingest.per_feed_limit(_payloads(spark, folder))
    return ingest.clean_titles(entries).select("payload_id", "pos", "title")


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    entries = feed_entries(_payloads(spark, folder))
    return ingest.event_time(entries).select("payload_id", "pos", "ts", "ts_text")


def article_project(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.article_project(_payloads(spark, folder))


def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    payload_articles = ingest.article_project(_payloads(spark, folder))
    return ingest.merge_feeds(payload_articles, tables.articles(spark, folder))


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    payloads = _payloads(spark, folder)
    return ingest.feed_health(tables.feeds(spark, folder), payloads)


def poll_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.poll_counts(_payloads(spark, folder))


def poll_latency(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.poll_latency(_payloads(spark, folder))


def story_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    return feed_history.story_lifetime(_payloads(spark, folder))


def headline_edits(spark: SparkSession, folder: str) -> DataFrame:
    return feed_history.headline_edits(_payloads(spark, folder))


def missed_headlines(spark: SparkSession, folder: str) -> DataFrame:
    return feed_history.missed_headlines(_payloads(spark, folder))


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    return feed_history.feed_outages(_payloads(spark, folder))


def new_items_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.new_items_per_poll(_payloads(spark, folder))


def article_jsonl_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Land every poll's articles as one JSONL file and return the lines of those files."""
    landing = work_path(spark, "landing")
    sinks.write_landed_files(sinks.poll_lines(ingest.ingest_articles(_payloads(spark, folder))), landing)
    return sinks.read_landed_files(spark, landing)


def run_ingest(payloads: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """The whole ingest job for a table of fetches, writing below ``out``.

    Each document is parsed once, into the table ``fetches``. From there come the
    ``landing`` folder with one JSONL file per poll with articles, and what is
    returned: all articles, and the fetches that gave nothing readable.
    """
    fetches = sinks.stored(parse_fetches(payloads), f"{out}/fetches")
    articles = ingest.articles_of(fetches)
    sinks.write_landed_files(sinks.poll_lines(articles), f"{out}/landing")
    unreadable = fetches.where(F.col("status") == "unreadable").select("payload_id", "poll_id", "source", "fetched_at")
    return articles, sinks.stored(unreadable, f"{out}/unreadable")


def ingest_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job over the stored fetches and return the articles it landed."""
    articles, _ = run_ingest(_payloads(spark, folder), work_path(spark, "ingest_polls"))
    return articles.select("payload_id", "poll_id", "source", "pos", "title", "url", "ts")
