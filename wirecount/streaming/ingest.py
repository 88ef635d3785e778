"""Streaming ingest: stored fetches arriving as files become articles and landed files.

Every trigger parses its fetches once and stores what it found by day of the fetch
and trigger; articles and unreadable fetches are views of that table. It then
lands the file of each poll it touched, from all that is stored of that poll. So a
poll whose fetches arrive in several triggers ends up whole, and a trigger run
again after a crash replaces its own files. The checkpoint admits each fetch once.

A stream over the landing folder reads a file when it first sees it. It should
follow only polls that are complete, as the poller writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timeparts import utc_day
from ..operators.ingest import articles_of
from ..sources import sinks
from ..sources.feeds import PARSED_SCHEMA, parse_fetches
from ..sources.tables import spread

_STORED_SCHEMA = f"{PARSED_SCHEMA}, day date, batch_id bigint"


class IngestSink:
    def __init__(self, out: str):
        self.fetches = f"{out}/fetches"
        self.landing = f"{out}/landing"

    def _stored(self, spark: SparkSession) -> DataFrame:
        return sinks.read_table(spark, self.fetches, _STORED_SCHEMA)

    def write_batch(self, payloads: DataFrame, batch_id: int) -> None:
        spark = payloads.sparkSession
        parsed = parse_fetches(spread(payloads, by_time=True))
        tagged = parsed.select("*", utc_day(F.col("fetched_at")).alias("day"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        sinks.write_table(tagged, self.fetches, ["day", "batch_id"])
        stored = self._stored(spark)
        batch = stored.where(F.col("batch_id") == batch_id)
        polls = batch.select("poll_id").distinct()
        # Only the days that hold fetches of these polls are read whole; most polls lie within one.
        days = [r.day for r in stored.join(polls, "poll_id", "left_semi").select("day").distinct().collect()]
        if not days:
            return
        touched = stored.where(F.col("day").isin(days)).join(polls, "poll_id", "left_semi")
        sinks.write_landed_files(sinks.poll_lines(articles_of(touched)), self.landing)

    def start(self, payloads: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        writer = payloads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.write_batch)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def articles(self, spark: SparkSession) -> DataFrame:
        return articles_of(self._stored(spark))

    def unreadable(self, spark: SparkSession) -> DataFrame:
        """Fetches that gave nothing readable, with their source and poll."""
        rows = self._stored(spark).where(F.col("status") == "unreadable")
        return rows.select("payload_id", "poll_id", "source", "fetched_at")
