"""Stream jobs: results against SQL, file groupings, restarts, rewritten triggers, empty input."""

import json
import os
from datetime import datetime, timedelta

import pytest
from compare import diff, duck, duck_rows, spark_rows
from pyspark.sql import functions as F

from wirecount.plans import ingest_jobs, stream_jobs, stream_sql
from wirecount.session import configure_streams, work_path
from wirecount.sources import sinks, tables
from wirecount.streaming import jobs
from wirecount.streaming.ingest import IngestSink
from wirecount.streaming.sources import article_stream, landed_stream, lay_out_by_file, replay_in_order

AGAINST_SQL = {
    "stream_source_counts": (stream_jobs.stream_source_counts, stream_sql.SOURCE_COUNTS_SQL),
    "stream_rate_limit": (stream_jobs.stream_rate_limit, stream_sql.SOURCE_COUNTS_SQL),
    "live_table": (stream_jobs.live_table, stream_sql.SOURCE_COUNTS_SQL),
    "stream_hourly_complete": (stream_jobs.stream_hourly_complete, stream_sql.HOURLY_VOLUME_SQL),
    "stream_keyword_counts": (stream_jobs.stream_keyword_counts, stream_sql.WORD_COUNTS_SQL),
    "stream_hourly_keywords": (stream_jobs.stream_hourly_keywords, stream_sql.HOURLY_KEYWORD_COUNTS_SQL),
    "stream_fanout": (stream_jobs.stream_fanout, stream_sql.FANOUT_SQL),
    "article_stream_scan": (stream_jobs.article_stream_scan, stream_sql.ARTICLE_SCAN_SQL),
    "stream_durable_hourly": (stream_jobs.stream_durable_hourly, stream_sql.DURABLE_HOURLY_SQL),
    "stream_durable_sources": (lambda *a: stream_jobs.stream_durable_sources(*a).drop("last_batch"), stream_sql.SOURCE_COUNTS_SQL),
    "stream_durable_keywords": (lambda *a: stream_jobs.stream_durable_keywords(*a).drop("last_batch"), stream_sql.WORD_COUNTS_SQL),
    "live_dashboard": (lambda *a: stream_jobs.live_dashboard(*a).where("panel != 'brief'").drop("keywords", "brief"), stream_sql.PANELS_SQL),
}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", AGAINST_SQL)
def test_stream_results_match_sql(spark, folder, name):
    job, sql = AGAINST_SQL[name]
    got, want = spark_rows(job(spark, folder)), duck_rows(duck(folder), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("files", [1, 4])
def test_hourly_keywords_keep_late_rows_however_files_are_grouped(spark, folder, files):
    configure_streams(spark)
    root = work_path(spark, "late")
    articles = tables.articles(spark, folder)
    few = [r[0] for r in articles.select("file_name").distinct().orderBy("file_name").limit(12).collect()]
    part = articles.where(F.col("file_name").isin(few))
    stream = article_stream(spark, lay_out_by_file(part, f"{root}/archive"), files)
    stopwords = tables.stopwords(spark, folder)
    counts = jobs.running_hourly_keywords(stream, stopwords)
    sink = jobs.DurableLatest(f"{root}/table", ["window", "word"])
    jobs.run_to_end([sink.start(counts, f"{root}/checkpoint", available_now=True)])
    got = {(r.window.start, r.word): r["count"] for r in sink.latest(spark, counts.schema, ["count"]).collect()}
    con = duck(folder)
    names = ", ".join(f"'{x}'" for x in few)
    con.execute(f"CREATE OR REPLACE VIEW articles AS SELECT * FROM '{folder}/articles.parquet' WHERE file_name IN ({names})")
    assert got == {(h, w): n for h, w, n in con.execute(stream_sql.HOURLY_KEYWORD_COUNTS_SQL).fetchall()}


def test_restart_resumes_without_recounting(spark, folder):
    configure_streams(spark)
    root = work_path(spark, "restart")
    articles = tables.articles(spark, folder)
    half = F.xxhash64("file_name") % 2 == 0
    stopwords = tables.stopwords(spark, folder)
    names = {kind: f"restart_{kind}" for kind in ("source", "hour", "word")}
    for part in (articles.where(half), articles.where(~half)):
        part.write.mode("append").parquet(f"{root}/archive")
        started = jobs.start_fanout(lambda: article_stream(spark, f"{root}/archive"), stopwords, names, f"{root}/counts", True)
        jobs.run_to_end(list(started.values()))
    got, want = spark_rows(jobs.fanout_result(spark, names)), duck_rows(duck(folder), stream_sql.FANOUT_SQL)
    assert got == want, diff(got, want)


def test_rewritten_trigger_replaces_its_partition(spark):
    root = work_path(spark, "durable")
    sink = jobs.DurableLatest(f"{root}/table", ["source"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "source string, count bigint")
    again = spark.createDataFrame([("a", 5)], "source string, count bigint")
    for batch, number in ((first, 0), (first, 0), (again, 1), (again, 1)):
        sink.write_batch(batch, number)
    rows = {r.source: (r["count"], r.last_batch) for r in sink.latest(spark, first.schema, ["count"]).collect()}
    assert rows == {"a": (5, 1), "b": (2, 0)}


def test_unpublished_table_reads_empty(spark):
    df = jobs.read_published(spark, "SELECT source, count FROM never_published", "source string, count bigint")
    assert df.count() == 0 and df.columns == ["source", "count"]


def test_replayed_files_commit_one_state_partition_each(spark):
    configure_streams(spark)
    root, seen = work_path(spark, "replay"), []
    rows = [(f"feed-{n}.jsonl", "a", "t", "", datetime(2026, 3, 1, n)) for n in (3, 1, 2)]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")

    def start(stream, available_now):
        writer = jobs.running_source_counts(stream.withColumn("source", F.col("file_name"))).writeStream.outputMode("update")
        writer = writer.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(
            lambda batch, _: seen.append([r.source for r in batch.collect()])
        )
        return jobs._start(writer, available_now)

    replay_in_order(spark.createDataFrame(rows, tables.ARCHIVE_SCHEMA), root, start)
    assert seen == [["feed-1.jsonl"], ["feed-2.jsonl"], ["feed-3.jsonl"]]
    assert [x for x in os.listdir(f"{root}/checkpoint/state/0") if x.isdigit()] == ["0"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_replay_lists_only_what_is_new(spark):
    configure_streams(spark)
    root, listed = work_path(spark, "replay"), []
    rows = [(f"feed-{n}.jsonl", "a", "t", "", datetime(2026, 3, 1, n)) for n in range(5)]

    def start(stream, available_now):
        writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(
            lambda batch, _: listed.append((batch.count(), len([x for x in os.listdir(f"{root}/archive") if x.endswith(".parquet")])))
        )
        return jobs._start(writer, available_now)

    replay_in_order(spark.createDataFrame(rows, tables.ARCHIVE_SCHEMA), root, start)
    assert [count for count, _ in listed] == [1] * 5 and max(files for _, files in listed) <= 2


def test_closed_windows_written_again_replace_every_day(spark, tmp_path):
    sink = jobs.DurableClosedWindows(str(tmp_path / "table"))
    schema = "window struct<start: timestamp, end: timestamp>, count long"
    rows = [((datetime(2026, 3, day, 5), datetime(2026, 3, day, 6)), day) for day in (1, 2)]
    sink.write_batch(spark.createDataFrame(rows, schema), 0)
    sink.write_batch(spark.createDataFrame(rows[1:], schema), 0)
    assert [tuple(r) for r in sink.read(spark).collect()] == [(datetime(2026, 3, 2).date(), datetime(2026, 3, 2, 5), 2)]


def test_no_closed_window_gives_no_rows(spark):
    configure_streams(spark)
    root = work_path(spark, "open")
    one = spark.createDataFrame([("feed-1.jsonl", "a", "t", "", datetime(2026, 3, 1, 12))], tables.ARCHIVE_SCHEMA)
    one.write.parquet(f"{root}/archive")
    sink = jobs.DurableClosedWindows(f"{root}/table")
    windows = jobs.running_hourly_volume(article_stream(spark, f"{root}/archive"))
    before = spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple")
    jobs.run_to_end([sink.start(windows, f"{root}/checkpoint", available_now=True)])
    assert sink.read(spark).count() == 0
    assert spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple") == before


def fetch(number, source, body, minute=0):
    error = None if body is not None else "no answer"
    return number, 77, source, datetime(2026, 3, 1, 23, 59, minute), body, error


def feed(*titles):
    items = "".join(f"<item><title>{t}</title><link>http://x.example/{t}</link></item>" for t in titles)
    return f"<rss><channel>{items}</channel></rss>"


def test_poll_that_arrives_in_two_triggers_lands_whole(spark, tmp_path):
    """The first trigger has no articles at all, as when every feed is down."""
    sink = IngestSink(str(tmp_path))
    batches = [
        [fetch(1, "down", None)],
        [fetch(2, "b", feed("Zürich", "two")), fetch(3, "broken", "<html><p>error")],
        [fetch(4, "a", feed("one"), 5)],
    ]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, tables.PAYLOADS_SCHEMA)
        sink.write_batch(batch, number)
        sink.write_batch(batch, number)
    assert [x for x in os.listdir(sink.landing) if not x.startswith(".")] == ["feed-77.jsonl"]
    with open(f"{sink.landing}/feed-77.jsonl", encoding="utf-8") as file:
        lines = file.read().splitlines()
    assert [json.loads(x)["title"] for x in lines] == ["one", "Zürich", "two"] and "Zürich" in lines[1]
    assert sink.articles(spark).count() == 3
    assert [r.source for r in sink.unreadable(spark).collect()] == ["broken"]
    configure_streams(spark)
    jobs.run_to_end([jobs.append_files(landed_stream(spark, sink.landing), f"{tmp_path}/out", f"{tmp_path}/checkpoint", True)])
    assert {(r.file_name, r.title) for r in spark.read.parquet(f"{tmp_path}/out").collect()} == {
        ("feed-77.jsonl", t) for t in ("one", "two", "Zürich")
    }


def test_poll_whose_fetches_come_days_apart_lands_whole(spark, tmp_path):
    sink = IngestSink(str(tmp_path))
    for number, day in enumerate((1, 4, 9)):
        row = (number, 77, f"s{number}", datetime(2026, 3, day), feed(f"title {number}"), None)
        sink.write_batch(spark.createDataFrame([row], tables.PAYLOADS_SCHEMA), number)
    with open(f"{sink.landing}/feed-77.jsonl", encoding="utf-8") as file:
        assert [json.loads(x)["title"] for x in file] == ["title 0", "title 1", "title 2"]


def test_object_store_folders_are_understood(spark):
    settings = {"access_key": "made-up", "secret_key": "made-up", "region": "eu-west-1"}
    files, path = sinks.opened("s3a://bucket/landing", settings)
    assert (files.type_name, files.region, path) == ("s3", "eu-west-1", "bucket/landing")
    assert sinks.opened("/landing", settings)[0].type_name == "local"


def test_streaming_ingest_equals_batch_ingest(spark, folder):
    got = spark_rows(stream_jobs.stream_ingest_polls(spark, folder))
    want = spark_rows(ingest_jobs.ingest_polls(spark, folder))
    assert got == want, diff(got, want)


def test_whole_project_counts_every_ingested_article(spark, folder):
    articles = ingest_jobs.ingest_polls(spark, folder).collect()
    rows = stream_jobs.poll_to_brief(spark, folder).collect()
    counted = {r.name: r["count"] for r in rows if r.panel == "source"}
    assert counted == {s: sum(a.source == s for a in articles) for s in {a.source for a in articles}}
    assert sum(r["count"] for r in rows if r.panel == "hour") == len(articles)
    (brief,) = [r for r in rows if r.panel == "brief"]
    top = [r.name for r in sorted((r for r in rows if r.panel == "keyword"), key=lambda r: r.rank)]
    assert len(top) == 20 and brief.keywords == top[:15] and ", ".join(top[:8]) in brief.brief


def test_landed_files_hold_the_stored_lines(spark, folder):
    out = work_path(spark, "lines")
    lines = tables.landed_lines(spark, folder)
    sinks.write_landed_files(lines, out)
    assert spark_rows(sinks.read_landed_files(spark, out)) == spark_rows(lines.select("file_name", "line_no", "line"))
    scanned, decoded = stream_jobs.stream_landed_scan(spark, folder), {r.line for r in lines.collect() if r.line.strip()}
    assert scanned.count() >= len(decoded) > 100


def test_fetches_of_many_days_are_stored_in_few_files(spark, tmp_path):
    """Made-up fetches of 20 days: a task holds those of neighbouring times, not some of every day."""
    at = datetime(2026, 3, 1)
    body = "<rss><channel><item><title>Rain</title></item></channel></rss>"
    rows = [(k, k // 20, "a", at + timedelta(hours=k), body, None) for k in range(480)]
    sink = IngestSink(str(tmp_path))
    sink.write_batch(spark.createDataFrame(rows, tables.PAYLOADS_SCHEMA), 0)
    tasks = 16 * spark.sparkContext.defaultParallelism
    assert sink.articles(spark).count() == 480
    assert len(list(tmp_path.glob("fetches/*/*/*.parquet"))) <= tasks + 20


def test_landed_files_are_read_once_for_all_panels(spark, folder, monkeypatch):
    opened = []
    monkeypatch.setattr(stream_jobs, "landed_stream", lambda *a: opened.append(a) or landed_stream(*a))
    assert stream_jobs.poll_to_brief(spark, folder).count() > 0
    assert len(opened) == 1


def test_counts_of_a_trigger_written_again_count_once(spark, tmp_path):
    words = spark.createDataFrame([("with",)], "word string")
    counts = jobs.CountsInOnePass(str(tmp_path), words)
    rows = [("f", "a", "Storm with storm", "", datetime(2026, 3, 1, 5)), ("f", None, None, "", None)]
    batch = spark.createDataFrame(rows, tables.ARCHIVE_SCHEMA)
    for number in (0, 0, 1):
        counts.write_batch(batch, number)
    found = {kind: [tuple(r) for r in counts.read(spark, kind).collect()] for kind in counts.KINDS}
    assert sorted(found["source"], key=str) == [("a", 2), (None, 2)] and found["word"] == [("storm", 4)]
    assert found["hour"] == [((datetime(2026, 3, 1, 5), datetime(2026, 3, 1, 6)), 2)]
