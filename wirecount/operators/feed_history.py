"""What feeds listed over time: how long stories stayed, which headlines changed, what polls missed.

All entries of a document count here, also those beyond the ingest's limit: a story
is in its feed for as long as the document lists it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import utc_day
from ..sources.feeds import PER_FEED_LIMIT, feed_elements, feed_entries
from .ingest import clean_titles


def headlines(payloads: DataFrame) -> DataFrame:
    """Every titled entry of every document: payload_id, poll_id, source, fetched_at, pos, title, url ('' without link)."""
    url = F.coalesce(F.col("link"), F.lit("")).alias("url")
    return clean_titles(feed_entries(payloads)).select("payload_id", "poll_id", "source", "fetched_at", "pos", "title", url)


def story_lifetime(payloads: DataFrame) -> DataFrame:
    """Per story (source, title, url): when it was first and last seen, and in how many polls."""
    return headlines(payloads).groupBy("source", "title", "url").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.countDistinct("poll_id").alias("polls"),
    )


def headline_edits(payloads: DataFrame) -> DataFrame:
    """Links whose title differs from the one their feed last gave them.

    A link listed twice in a document has the title of its first entry there. Each
    link's history is a window of one row per document that lists it.
    """
    titled = (
        headlines(payloads).where(F.col("url") != "")
        .groupBy("payload_id", "source", "fetched_at", "url")
        .agg(F.min_by("title", "pos").alias("new_title"))
    )
    history = Window.partitionBy("source", "url").orderBy("fetched_at", "payload_id")
    return (
        titled.withColumn("old_title", F.lag("new_title").over(history))
        .where(F.col("old_title") != F.col("new_title"))
        .select("payload_id", "source", "url", "old_title", "new_title", F.col("fetched_at").alias("edited_at"))
    )


def missed_headlines(payloads: DataFrame, limit: int = PER_FEED_LIMIT) -> DataFrame:
    """Per feed: documents, distinct headlines, those never among the first ``limit``, and gaps between polls.

    A gap is a document that shares no headline with the feed's document before it:
    others may have come and gone unseen. Of the earlier documents that list any of its
    headlines, the latest tells: two documents in a row share one if it is the one before.
    All of it is derived in one pass, so each document is parsed once.
    """
    listed = headlines(payloads).groupBy("source", "title", "url", "payload_id", "fetched_at").agg(F.min("pos").alias("pos"))
    headline = Window.partitionBy("source", "title", "url")
    document = F.struct("fetched_at", "payload_id")
    seen = listed.select(
        "source", document.alias("document"), F.min("pos").over(headline).alias("pos"),
        F.lag(document).over(headline.orderBy("fetched_at", "payload_id")).alias("seen_before"),
    )
    new = F.col("seen_before").isNull()
    documents = seen.groupBy("source", "document").agg(
        F.max("seen_before").alias("seen_before"), F.count_if(new).alias("headlines"), F.count_if(new & (F.col("pos") > limit)).alias("cut")
    )
    documents = documents.withColumn("before", F.lag("document").over(Window.partitionBy("source").orderBy("document")))
    shares = F.coalesce(F.col("seen_before") == F.col("before"), F.lit(False))
    per_source = documents.groupBy("source").agg(
        F.count("document.payload_id").alias("documents"), F.sum("headlines").alias("headlines"), F.sum("cut").alias("cut"),
        F.count_if(F.col("document.payload_id").isNotNull() & F.col("before.payload_id").isNotNull() & ~shares).alias("gaps"),
    )
    found = payloads.select("source").distinct().join(per_source, "source", "left")
    return found.select("source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("documents", "headlines", "cut", "gaps")])


def feed_outages(payloads: DataFrame) -> DataFrame:
    """Stretches of fetches in which a feed gave no entry: when each began and ended, and its last error.

    Each day's fetches of a feed are first reduced to stretches of one kind. Only these
    are put in order per feed, so the busiest feed is no single task's work.
    """
    down = F.col("error").isNotNull() | (F.size(feed_elements(F.col("body"), 1)) == 0)
    fetches = payloads.select(
        "source", F.struct("fetched_at", "payload_id").alias("fetch"), "error", utc_day(F.col("fetched_at")).alias("day"),
        down.alias("down"), (F.col("error").isNotNull() | F.col("body").isNull()).alias("failed"),
    )
    of_day = Window.partitionBy("source", "day").orderBy("fetch")
    turns = fetches.withColumn("turn", F.col("down") != F.lag("down").over(of_day))
    stretches = turns.withColumn("stretch", F.count_if("turn").over(of_day)).groupBy("source", "day", "stretch", "down").agg(
        F.min("fetch").alias("first"), F.count(F.lit(1)).alias("fetches"), F.count_if("failed").alias("failed"),
        F.max(F.when(F.col("error").isNotNull(), F.struct("fetch", "error"))).alias("last"),
    )
    in_order = Window.partitionBy("source").orderBy("first")
    opens = stretches.withColumn("opens", F.col("down") & ~F.coalesce(F.lag("down").over(in_order), F.lit(False)))
    # An outage and what follows it, up to the next one.
    outages = opens.withColumn("outage", F.count_if("opens").over(in_order)).where(F.col("outage") > 0)
    return outages.groupBy("source", "outage").agg(
        F.min(F.when(F.col("down"), F.col("first"))).alias("first"),
        F.min(F.when(~F.col("down"), F.col("first"))).alias("next"),
        F.sum(F.when(F.col("down"), F.col("fetches"))).alias("fetches"), F.sum(F.when(F.col("down"), F.col("failed"))).alias("failed"),
        F.max(F.when(F.col("down"), F.col("last"))).alias("last"),
    ).select(
        "first.payload_id", "source", F.col("first.fetched_at").alias("started_at"), F.col("next.fetched_at").alias("ended_at"),
        "fetches", "failed", F.col("last.error").alias("last_error"),
    )
