"""Feed entries -> article rows, and the per-poll and per-feed ingest reports.

The ingest rules, in order: the first 20 complete entries of each document
(the cap comes *before* cleaning), titles stripped of Unicode white space,
missing or blank titles dropped, the link or ``''`` as url, and the event
time taken from the published date, else the updated date, else the fetch
time, in UTC whole seconds. Nothing deduplicates: a document fetched twice
gives its articles twice, so counts measure sightings.

All of it is a per-row projection over the fetch table, so the ingest stage
has no shuffle; only the reports aggregate, by poll or by feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_feed_date
from ..functions.text import strip_ws
from ..functions.timeparts import floor_second, iso_z
from ..sources.feeds import PER_FEED_LIMIT, explode_entries, feed_entries, fetch_status, kept_entry_counts


def per_feed_limit(payloads: DataFrame, n: int = PER_FEED_LIMIT) -> DataFrame:
    """Entries of each document up to position ``n``, blank titles included."""
    return feed_entries(payloads, limit=n)


def clean_titles(entries: DataFrame) -> DataFrame:
    """Entries with their title stripped; missing or blank titles are dropped."""
    return entries.withColumn("title", strip_ws(F.col("title"))).where(
        F.col("title").isNotNull() & (F.col("title") != "")
    )


def entry_time(published, updated, fetched_at):
    """Event time: first valid of published, updated, fetch time; UTC, whole seconds."""
    return floor_second(F.coalesce(parse_feed_date(published), parse_feed_date(updated), fetched_at))


def event_time(entries: DataFrame) -> DataFrame:
    """Entries with ``ts`` and its ISO text ``ts_text`` added."""
    ts = entry_time(F.col("published"), F.col("updated"), F.col("fetched_at"))
    return entries.withColumn("ts", ts).withColumn("ts_text", iso_z(F.col("ts")))


def ingest_articles(payloads: DataFrame, n: int = PER_FEED_LIMIT) -> DataFrame:
    """Every article the stored fetches produce under the ingest rules.

    Columns: payload_id, poll_id, source, fetched_at, pos, title, url, ts.
    ``pos`` is the entry's place among all entries of its document.
    """
    return _articles(per_feed_limit(payloads, n))


def articles_of(parsed: DataFrame) -> DataFrame:
    """The same for fetches that :func:`~wirecount.sources.feeds.parse_fetches` has taken apart."""
    return _articles(explode_entries(parsed))


def _articles(entries: DataFrame) -> DataFrame:
    return clean_titles(entries).select(
        "payload_id",
        "poll_id",
        "source",
        "fetched_at",
        "pos",
        "title",
        F.coalesce(F.col("link"), F.lit("")).alias("url"),
        entry_time(F.col("published"), F.col("updated"), F.col("fetched_at")).alias("ts"),
    )


def article_project(payloads: DataFrame, n: int = PER_FEED_LIMIT) -> DataFrame:
    """Four-field articles tagged with their fetch and position."""
    return ingest_articles(payloads, n).select("payload_id", "pos", "source", "title", "url", "ts")


def merge_feeds(payload_articles: DataFrame, archive: DataFrame) -> DataFrame:
    """All articles from fetches and from the landed archive, duplicates kept."""
    cols = ["source", "title", "url", "ts"]
    return payload_articles.select(F.lit("payload").alias("origin"), *cols).unionByName(
        archive.select(F.lit("archive").alias("origin"), *cols)
    )


def poll_counts(payloads: DataFrame, n: int = PER_FEED_LIMIT) -> DataFrame:
    """Per poll: fetches, failed fetches and articles produced (0 if none).

    Each fetch's article count is a per-row expression over its document,
    so the report is one aggregation over fetch rows, with no explode and
    no join.
    """
    n_articles, _ = kept_entry_counts(F.col("body"), n)
    return payloads.select("poll_id", "error", n_articles.alias("articles")).groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("n_feeds"),
        F.count("error").alias("n_failed"),
        F.sum("articles").cast("long").alias("n_articles"),
    )


def feed_health(feeds: DataFrame, payloads: DataFrame, n: int = PER_FEED_LIMIT) -> DataFrame:
    """Per registered feed: fetches, failures, unreadable documents, articles, last good fetch.

    Status and article counts are per-row expressions of each fetch, so the
    fetches are read and parsed once and aggregated by source; the result
    meets the feed registry (one row per feed) in a final small join.
    """
    n_articles, n_no_link = kept_entry_counts(F.col("body"), n)
    status = fetch_status(payloads.select("*", n_articles.alias("articles"), n_no_link.alias("no_link")), extra=("articles", "no_link"))
    per_source = status.groupBy("source").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("status") == "failed", True)).alias("failed"),
        F.count(F.when(F.col("status") == "unreadable", True)).alias("unreadable"),
        F.sum("articles").cast("long").alias("articles"),
        F.sum("no_link").cast("long").alias("no_link"),
        F.max(F.when(F.col("status") == "readable", F.col("fetched_at"))).alias("last_ok"),
    )
    zero = F.lit(0).cast("long")
    return feeds.join(per_source, "source", "left").select(
        "source",
        "feed_url",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("fetches", "failed", "unreadable", "articles", "no_link")],
        "last_ok",
    )


def new_items_per_poll(payloads: DataFrame, n: int = PER_FEED_LIMIT) -> DataFrame:
    """Per fetched document: articles, and how many are new to the feed.

    An item is new when its (title, url) pair appears in no article of an
    earlier poll of the same source. Each document is parsed once: its articles are
    counted per (title, url), the first poll of each pair is a window minimum over
    the fetches that list it, and both are summed per document. A pair's window
    holds one row per fetch that lists it.
    """
    item = ["source", "title", "url"]
    listed = ingest_articles(payloads, n).groupBy(*item, "payload_id", "poll_id").agg(F.count(F.lit(1)).alias("n"))
    first_poll = F.min("poll_id").over(Window.partitionBy(*item))
    return (
        listed.withColumn("new", (F.col("poll_id") == first_poll).cast("long"))
        .groupBy("payload_id", "poll_id", "source")
        .agg(F.sum("n").cast("long").alias("n_articles"), F.sum("new").cast("long").alias("n_new"))
    )


def poll_latency(payloads: DataFrame, n: int = PER_FEED_LIMIT) -> DataFrame:
    """Per feed: delay from an item's own date to the first fetch that carried it.

    Only items with a valid published or updated date count (an undated item
    takes the fetch time and has no delay to measure). An item is a
    (source, title, url) triple; its date is the earliest date it was seen
    with and its first fetch the earliest fetch time. Both are mins per item,
    a partial aggregate, then a second aggregation per source. Negative
    delays (dates after the fetch) are kept; they show clock skew in a feed.

    Columns: source, items, avg_delay_s, min_delay_s, max_delay_s.
    """
    kept = clean_titles(per_feed_limit(payloads, n))
    dated = kept.select(
        "source",
        "title",
        F.coalesce(F.col("link"), F.lit("")).alias("url"),
        "fetched_at",
        floor_second(F.coalesce(parse_feed_date(F.col("published")), parse_feed_date(F.col("updated")))).alias("ts"),
    )
    # Undated sightings are dropped after the aggregation (min skips nulls),
    # so the date parse is not repeated in a pushed-down filter.
    items = (
        dated.groupBy("source", "title", "url")
        .agg(F.min("ts").alias("ts"), F.min("fetched_at").alias("first_fetch"))
        .where(F.col("ts").isNotNull())
    )
    delay = (F.unix_micros("first_fetch") - F.unix_micros("ts")) / F.lit(1e6)
    return items.groupBy("source").agg(
        F.count(F.lit(1)).alias("items"),
        F.round(F.avg(delay), 3).cast("double").alias("avg_delay_s"),
        F.min(delay).cast("double").alias("min_delay_s"),
        F.max(delay).cast("double").alias("max_delay_s"),
    )
