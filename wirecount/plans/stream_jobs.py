"""Streaming jobs over a folder of stored tables, run until all that is stored is counted.

Each job streams a stored table as it lies, with its checkpoint and results in a
fresh folder below ``spark.checkpoint.dir``. Only results that depend on which files
share a trigger first lay the archive out as one file per landed file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.dashboard import panels
from ..session import SMALL_STATE_CONF, configure_streams, settings, work_path
from ..sources import sinks, tables
from ..streaming import jobs
from ..streaming.history import DailyCounts
from ..streaming.ingest import IngestSink
from ..streaming.news import NewStories, WireCopies
from ..streaming.sources import article_stream, landed_stream, lay_out_by_file, payload_stream, replay_in_order


def _start(spark: SparkSession, folder: str, name: str) -> tuple[str, DataFrame]:
    """A fresh work folder and the archive as a stream."""
    configure_streams(spark)
    return work_path(spark, name), article_stream(spark, tables.table_path(folder, "articles"))


def _fresh(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:8]}"


def _published(counts: DataFrame, root: str, name: str) -> DataFrame:
    name = _fresh(name)
    jobs.run_to_end([jobs.publish(counts, name, f"{root}/checkpoint", available_now=True)])
    return counts.sparkSession.table(name)


def stream_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    root, articles = _start(spark, folder, "stream_source_counts")
    return _published(jobs.running_source_counts(articles), root, "source_counts").select("source", "count")


def stream_rate_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Source counts over the archive replayed file by file, at most four files in a trigger."""
    root, _ = _start(spark, folder, "stream_rate_limit")
    archive = lay_out_by_file(tables.articles(spark, folder), f"{root}/archive")
    counts = jobs.running_source_counts(article_stream(spark, archive, max_files_per_trigger=4))
    with settings(spark, SMALL_STATE_CONF):
        return _published(counts, root, "source_counts").select("source", "count")


def stream_hourly_complete(spark: SparkSession, folder: str) -> DataFrame:
    root, articles = _start(spark, folder, "stream_hourly_complete")
    return _published(jobs.running_hourly_volume(articles), root, "hourly_volume").select("window", "count")


def stream_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    root, articles = _start(spark, folder, "stream_keyword_counts")
    name = _fresh("word_counts")
    counts = jobs.running_keyword_counts(articles, tables.stopwords(spark, folder))
    jobs.run_to_end([jobs.publish_table(counts, name, root, ["word"], available_now=True)])
    return spark.table(name).select("word", "count")


def _run_fanout(spark: SparkSession, stream: Callable[[], DataFrame], folder: str, root: str) -> dict[str, str]:
    """Count sources, hours and words of a stream to its end; the names they are published under."""
    names = {kind: _fresh(f"{kind}_counts") for kind in ("source", "hour", "word")}
    started = jobs.start_fanout(stream, tables.stopwords(spark, folder), names, root, available_now=True)
    jobs.run_to_end(list(started.values()))
    return names


def stream_fanout(spark: SparkSession, folder: str) -> DataFrame:
    root, articles = _start(spark, folder, "stream_fanout")
    return jobs.fanout_result(spark, _run_fanout(spark, lambda: articles, folder, root))


def live_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard panel from running counts: the archive is read by the stream only."""
    root, articles = _start(spark, folder, "live_dashboard")
    names = _run_fanout(spark, lambda: articles, folder, root)
    return panels(*[spark.table(names[kind]) for kind in ("source", "hour", "word")])


def poll_to_brief(spark: SparkSession, folder: str) -> DataFrame:
    """From fetched documents to the dashboard: land every poll, then count the landed files and rank them.

    Counting starts once the polls are landed, since a stream reads each landed file once.
    """
    root, _ = _start(spark, folder, "poll_to_brief")
    sink = IngestSink(root)
    fetches = payload_stream(spark, tables.table_path(folder, "payloads"))
    jobs.run_to_end([sink.start(fetches, f"{root}/checkpoints/ingest", available_now=True)])
    counts = jobs.CountsInOnePass(f"{root}/counts", tables.stopwords(spark, folder))
    jobs.run_to_end([counts.start(landed_stream(spark, sink.landing), f"{root}/checkpoints/counts", available_now=True)])
    return panels(*[counts.read(spark, kind) for kind in ("source", "hour", "word")])


def live_table(spark: SparkSession, folder: str) -> DataFrame:
    """Running source counts, read by name as a client would."""
    root, articles = _start(spark, folder, "live_table")
    name = _fresh("source_counts")
    jobs.run_to_end([jobs.publish(jobs.running_source_counts(articles), name, f"{root}/checkpoint", available_now=True)])
    return jobs.read_published(spark, f"SELECT source, count FROM {name}", "source string, count bigint", (name,))


def article_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    root, articles = _start(spark, folder, "article_stream_scan")
    jobs.run_to_end([jobs.append_files(articles, f"{root}/out", f"{root}/checkpoint", True)])
    return sinks.read_table(spark, f"{root}/out", articles.schema)


def stream_landed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored lines as the landed files they came from, and decode those as a stream."""
    root, _ = _start(spark, folder, "stream_landed_scan")
    sinks.write_landed_files(tables.landed_lines(spark, folder), f"{root}/landing")
    rows = landed_stream(spark, f"{root}/landing")
    jobs.run_to_end([jobs.append_files(rows, f"{root}/out", f"{root}/checkpoint", True)])
    return sinks.read_table(spark, f"{root}/out", rows.schema)


def _durable(counts: DataFrame, root: str, *keys: str) -> DataFrame:
    """Keep counts in a durable table to the end of their stream; the latest count of each key."""
    sink = jobs.DurableLatest(f"{root}/table", list(keys))
    jobs.run_to_end([sink.start(counts, f"{root}/checkpoint", available_now=True)])
    return sink.latest(counts.sparkSession, counts.schema, ["count"])


def stream_durable_sources(spark: SparkSession, folder: str) -> DataFrame:
    root, articles = _start(spark, folder, "stream_durable_sources")
    return _durable(jobs.running_source_counts(articles), root, "source").select("source", "count", "last_batch")


def stream_durable_keywords(spark: SparkSession, folder: str) -> DataFrame:
    root, articles = _start(spark, folder, "stream_durable_keywords")
    counts = jobs.running_keyword_counts(articles, tables.stopwords(spark, folder))
    return _durable(counts, root, "word").select("word", "count", "last_batch")


def stream_hourly_keywords(spark: SparkSession, folder: str) -> DataFrame:
    root, articles = _start(spark, folder, "stream_hourly_keywords")
    counts = jobs.running_hourly_keywords(articles, tables.stopwords(spark, folder))
    return _durable(counts, root, "window", "word").select(F.col("window.start").alias("hour"), "word", "count")


def stream_durable_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Closed hourly windows of the archive replayed one landed file per trigger."""
    root, _ = _start(spark, folder, "stream_durable_hourly")
    sink = jobs.DurableClosedWindows(f"{root}/table")

    def start(stream: DataFrame, available_now: bool) -> StreamingQuery:
        return sink.start(jobs.running_hourly_volume(stream), f"{root}/checkpoint", available_now)

    replay_in_order(tables.articles(spark, folder), root, start)
    return sink.read(spark)


def stream_hourly_final(spark: SparkSession, folder: str) -> DataFrame:
    """The same as windows with their start and end."""
    window = F.struct(F.col("hour").alias("start"), (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("end"))
    return stream_durable_hourly(spark, folder).select(window.alias("window"), "count")


def stream_ingest_polls(spark: SparkSession, folder: str) -> DataFrame:
    root, _ = _start(spark, folder, "stream_ingest_polls")
    sink = IngestSink(root)
    fetches = payload_stream(spark, tables.table_path(folder, "payloads"))
    jobs.run_to_end([sink.start(fetches, f"{root}/checkpoint", available_now=True)])
    return sink.articles(spark).select("payload_id", "poll_id", "source", "pos", "title", "url", "ts")


def stream_new_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Each story once, in the file that first brought it."""
    root, articles = _start(spark, folder, "stream_new_stories")
    news = NewStories(root)
    jobs.run_to_end([news.start(articles, f"{root}/checkpoint", available_now=True)])
    return news.read(spark)


def stream_wire_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines that a second feed carried within six hours of the first."""
    root, articles = _start(spark, folder, "stream_wire_copies")
    copies = WireCopies(root)
    jobs.run_to_end([copies.start(articles, f"{root}/checkpoint", available_now=True)])
    return copies.read(spark)


def dashboard_history(spark: SparkSession, folder: str) -> DataFrame:
    """Source and keyword panels at the end of each day, from counts that the stream keeps by day."""
    root, articles = _start(spark, folder, "dashboard_history")
    counts = DailyCounts(f"{root}/counts", tables.stopwords(spark, folder))
    jobs.run_to_end([counts.start(articles, f"{root}/checkpoint", available_now=True)])
    return counts.panels(spark)
