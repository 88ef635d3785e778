"""Queries without reference SQL, checked against plain-Python versions or bounds."""

import collections
import json
import os

import pytest
from pyspark.sql import functions as F

from compare import duck
from wirecount.operators import archive, briefs, ingest, keywords
from wirecount.plans import archive_jobs, brief_jobs, ingest_jobs, keyword_jobs
from wirecount.session import work_path
from wirecount.sources import tables
from wirecount.sources.feeds import fetch_status


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_story_merge_in_parts_equals_one_pass(spark, folder):
    articles = tables.articles(spark, folder)
    files = sorted(r.file_name for r in articles.select("file_name").distinct().collect())
    cut = files[len(files) // 2]
    early, late = articles.where(F.col("file_name") < cut), articles.where(F.col("file_name") >= cut)
    a = archive_jobs.merge_story_files(None, late, work_path(spark, "stories"))
    b = archive_jobs.merge_story_files(a, early, work_path(spark, "stories"))
    c = archive_jobs.merge_story_files(b, late, work_path(spark, "stories"))
    merged = spark.read.parquet(f"{c}/stories").select(*archive.STORY_COLUMNS)
    one_pass = archive.summarise_stories(articles).select(*archive.STORY_COLUMNS)
    assert merged.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(merged).count() == 0


def test_approx_distinct_keywords_within_five_percent(spark, folder):
    arts, stop = tables.articles(spark, folder), tables.stopwords(spark, folder)
    approx = {r.day: r.distinct_words for r in keywords.approx_distinct_keywords(arts, stop).collect()}
    exact = {
        r.day: r.n
        for r in keywords.daily_word_counts(arts, stop).groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    for day, n in approx.items():
        assert abs(n - exact.get(day, 0)) <= 0.05 * exact.get(day, 0)


def test_approx_top_keywords_bounds(spark, folder):
    arts, stop = tables.articles(spark, folder), tables.stopwords(spark, folder)
    exact = {r.word: r["count"] for r in keywords.word_counts(arts, stop).collect()}
    total = sum(exact.values())
    got = {r.word: r["count"] for r in keyword_jobs.approx_top_keywords(spark, folder).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0005 * total and abs(c - exact[w]) <= 0.0005 * total for w, c in got.items())


def test_approx_lag_quantiles_rank_error(spark, folder):
    con = duck(folder)
    lags = collections.defaultdict(list)
    for source, lag in con.execute(
        r"""SELECT source, CAST(regexp_extract(file_name, '^feed-(\d+)\.jsonl$', 1) AS BIGINT) / 1000.0
                   - epoch_us(ts) / 1e6 FROM articles WHERE source IS NOT NULL AND ts IS NOT NULL"""
    ).fetchall():
        lags[source].append(float(lag))
    for r in archive_jobs.approx_lag_quantiles(spark, folder).collect():
        values = sorted(lags[r.source])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_ingest_reports_agree_with_articles(spark, folder):
    payloads = tables.payloads(spark, folder)
    arts = ingest.ingest_articles(payloads).select("payload_id", "poll_id", "source", "title", "url").collect()
    per_poll = collections.Counter(a.poll_id for a in arts)
    polls = {r.poll_id: r for r in ingest_jobs.poll_counts(spark, folder).collect()}
    assert {p: r.n_articles for p, r in polls.items() if r.n_articles} == dict(per_poll)
    assert sum(r.n_articles for r in polls.values()) == len(arts)

    statuses = fetch_status(payloads).collect()
    health = {r.source: r for r in ingest_jobs.feed_health(spark, folder).collect()}
    for source, row in health.items():
        mine = [s for s in statuses if s.source == source]
        assert row.fetches == len(mine)
        assert row.unreadable == sum(s.status == "unreadable" for s in mine)
        assert row.articles == sum(a.source == source for a in arts)
        assert row.no_link == sum(a.source == source and a.url == "" for a in arts)

    seen = {}
    for a in sorted(arts, key=lambda a: a.poll_id):
        seen.setdefault((a.source, a.title, a.url), a.poll_id)
    want = {}
    for pid in {a.payload_id for a in arts}:
        mine = [a for a in arts if a.payload_id == pid]
        pairs = {(a.source, a.title, a.url) for a in mine}
        want[pid] = (len(mine), sum(seen[p] == mine[0].poll_id for p in pairs))
    got = {r.payload_id: (r.n_articles, r.n_new) for r in ingest_jobs.new_items_per_poll(spark, folder).collect()}
    assert got == want


def test_landed_archive_fields_match_json(spark, folder):
    lines = {(r.file_name, r.line_no): r.line for r in tables.landed_lines(spark, folder).collect()}
    rows = {(r.file_name, r.line_no): r for r in archive_jobs.landed_archive(spark, folder).collect()}
    for key, line in lines.items():
        if not line.strip():
            assert key not in rows
            continue
        row = rows[key]
        try:
            obj = json.loads(line)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert (row.source, row.title, row.url, row.ts) == (None, None, None, None)
            continue

        def text(v):
            if v is None:
                return None
            return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))

        assert (row.source, row.title, row.url) == (text(obj.get("source")), text(obj.get("title")), text(obj.get("url")))


def test_brief_tables_agree_with_keyword_counts(spark, folder):
    arts, stop = tables.articles(spark, folder), tables.stopwords(spark, folder)
    counts = collections.defaultdict(dict)
    for r in briefs.source_keyword_counts(arts, stop).collect():
        counts[r.source][r.word] = r["count"]
    sources = {r.source for r in arts.select("source").distinct().collect() if r.source is not None}
    per_source = {r.source: r for r in brief_jobs.briefs_per_source(spark, folder).collect()}
    gate = {r.source: r for r in brief_jobs.brief_gate(spark, folder).collect()}
    assert set(per_source) == sources == set(gate)
    for s in sources:
        top = [w for w, _ in sorted(counts[s].items(), key=lambda kv: (-kv[1], kv[0]))][:15]
        assert per_source[s].keywords == top
        assert gate[s].n_keywords == min(len(counts[s]), 15)
        ready = len(top) >= 3
        assert per_source[s].status == ("offline" if ready else "waiting")
        assert gate[s].status == ("ready" if ready else "waiting")
        if ready:
            assert per_source[s].named == ", ".join(top[:8]) and per_source[s].named in per_source[s].brief


@pytest.mark.parametrize("first_candidates", [1, 3, 50])
def test_cooccurrence_pruning_is_exact(spark, folder, first_candidates):
    from compare import diff, duck_rows, spark_rows
    from wirecount.operators import keyword_sql

    arts, stop = tables.articles(spark, folder), tables.stopwords(spark, folder)
    got = spark_rows(keywords.keyword_cooccurrence(arts, stop, first_candidates=first_candidates))
    want = duck_rows(duck(folder), keyword_sql.KEYWORD_COOCCURRENCE_SQL)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("prefix_len", [1, 9, 40])
def test_late_arrivals_any_grouping(spark, folder, prefix_len):
    from compare import diff, duck_rows, spark_rows
    from wirecount.operators import volume, volume_sql

    got = spark_rows(volume.late_arrivals(tables.articles(spark, folder)).select("hour", "late", "total"))
    marks = volume.file_watermarks(tables.articles(spark, folder), prefix_len=prefix_len)
    plain = volume.file_watermarks(tables.articles(spark, folder), prefix_len=1000)
    assert marks.exceptAll(plain).count() == 0 and plain.exceptAll(marks).count() == 0
    want = duck_rows(duck(folder), volume_sql.LATE_ARRIVALS_SQL)
    assert got == want, diff(got, want)


def test_poll_latency_against_python(spark, folder):
    from wirecount.functions.dates import parse_feed_date
    from wirecount.functions.timeparts import floor_second

    payloads = tables.payloads(spark, folder)
    entries = ingest.clean_titles(ingest.per_feed_limit(payloads)).select(
        "source", "title", F.coalesce(F.col("link"), F.lit("")).alias("url"), "fetched_at",
        floor_second(F.coalesce(parse_feed_date(F.col("published")), parse_feed_date(F.col("updated")))).alias("ts"),
    ).collect()
    items = {}
    for e in entries:
        if e.ts is None:
            continue
        key = (e.source, e.title, e.url)
        ts, first = items.get(key, (e.ts, e.fetched_at))
        items[key] = (min(ts, e.ts), min(first, e.fetched_at))
    per_source = collections.defaultdict(list)
    for (source, _, _), (ts, first) in items.items():
        per_source[source].append((first - ts).total_seconds())
    got = {r.source: r for r in ingest_jobs.poll_latency(spark, folder).collect()}
    assert set(got) == set(per_source)
    for source, delays in per_source.items():
        r = got[source]
        assert r.items == len(delays)
        assert r.min_delay_s == pytest.approx(min(delays)) and r.max_delay_s == pytest.approx(max(delays))
        assert r.avg_delay_s == pytest.approx(sum(delays) / len(delays), abs=1e-3)


@pytest.mark.parametrize("bucket_s", [0.5, 60.0, 1e9])
def test_landing_lag_median_any_bucket(spark, folder, bucket_s):
    from compare import diff, duck_rows, spark_rows
    from wirecount.operators import archive_sql

    got = spark_rows(archive.landing_lag(tables.articles(spark, folder), bucket_s=bucket_s))
    want = duck_rows(duck(folder), archive_sql.LANDING_LAG_SQL)
    assert got == want, diff(got, want)
