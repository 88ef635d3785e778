"""Keyword headlines, phrases and bursts, feed outages and archive loads against plain-Python versions."""

import collections
import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from wirecount.operators import bursts, feed_history
from wirecount.plans import archive_jobs, archive_loads, ingest_jobs, keyword_jobs
from wirecount.session import work_path
from wirecount.sources import tables

FOLDERS = ["sf0.001", "odd"]
ARTICLE = "source string, title string, ts timestamp"


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def stopwords_of(spark, folder):
    return {r.word for r in tables.stopwords(spark, folder).collect()}


def phrases(titles, stopwords, least):
    found = collections.Counter()
    for words in {tuple(re.findall("[a-z]+", t.lower())) for t in titles if t is not None}:
        ends = [k for k, w in enumerate(words) if len(w) >= 4 and w not in stopwords]
        found.update({words[a:b + 1] for a in ends for b in ends if a < b})
    frequent = {p: n for p, n in found.items() if n >= least}
    covered = {(p[a:b], n) for p, n in frequent.items() for a in range(len(p)) for b in range(a + 2, len(p) + 1) if b - a < len(p)}
    return sorted((" ".join(p), len(p), n) for p, n in frequent.items() if (p, n) not in covered)


def periods(counts):
    """Cheapest states of every hour of every word, found over all hours."""
    all_of = collections.Counter()
    for (hour, _), n in counts.items():
        all_of[hour] += n
    hours, total, found = sorted(all_of), sum(all_of.values()), []
    for word in {w for _, w in counts}:
        p = sum(counts.get((h, word), 0) for h in hours) / total
        if p >= 0.5:
            continue
        cost = lambda h, q: -(counts.get((h, word), 0) * math.log(q) + (all_of[h] - counts.get((h, word), 0)) * math.log(1 - q))
        off, on = (0.0, 0, None), (math.inf, 0, None)
        for h in hours:
            up, stay = (off[0] + math.log(len(hours)), off[1], off[2]), on
            before_on, before_off = min(up, stay, key=lambda x: x[:2]), min(off, on, key=lambda x: x[:2])
            off = (before_off[0] + cost(h, p), before_off[1], (before_off[2], None))
            on = (before_on[0] + cost(h, 2 * p), before_on[1] + 1, (before_on[2], h))
        path, states = min(off, on, key=lambda x: x[:2])[2], []
        while path:
            path, state = path
            states.append(state)
        run = []
        for h in states[::-1] + [None]:
            if h is not None:
                run.append(h)
            elif run:
                found.append((word, run[0], run[-1], sum(counts.get((x, word), 0) for x in run), round(sum(cost(x, p) - cost(x, 2 * p) for x in run), 6)))
                run = []
    return sorted(found)


def rounded(df):
    return sorted((*r[:4], round(r[4], 6)) for r in df.collect())


def test_bursts_of_stored_keywords(spark, folder):
    counts = {(r.hour, r.word): r["count"] for r in keyword_jobs.hourly_keyword_counts(spark, folder).collect()}
    got = rounded(keyword_jobs.keyword_burst_periods(spark, folder))
    assert got == periods(counts)


def test_bursts_with_pauses(spark):
    """Made-up hours: a steady word, one with two bursts and a pause within the first, one that is most of everything."""
    rows = []
    for h in range(60):
        ts = dt.datetime(2026, 3, 1) + dt.timedelta(hours=h)
        often = 6 if h in (10, 11, 13, 14, 40, 41, 59) else 0
        rows += [("a", "mostly " * 30 + "steady " * (h % 3) + "bursting " * often + "others " * 8, ts)]
    articles = spark.createDataFrame([*rows, ("a", "untimed", None)], ARTICLE)
    stopwords = spark.createDataFrame([], "word string")
    counts = {(r.hour, r.word): r["count"] for r in bursts.hourly_keyword_counts(articles, stopwords).collect()}
    got = rounded(bursts.keyword_burst_periods(articles, stopwords))
    assert got == periods(counts) and [r[1].hour for r in got if r[0] == "bursting"][0] == 10 and len(got) >= 2
    assert bursts.keyword_burst_periods(articles.limit(0), stopwords).count() == 0


def outages(fetches):
    found, by_source = [], collections.defaultdict(list)
    for r in fetches:
        by_source[r.source].append(r)
    for source, rows in by_source.items():
        rows.sort(key=lambda r: (r.fetched_at, r.payload_id))
        run = []
        for r in [*rows, None]:
            if r is not None and (r.error is not None or not r.n):
                run.append(r)
                continue
            if run:
                errors = [x.error for x in run if x.error is not None]
                failed = sum(x.error is not None or x.no_body for x in run)
                found.append((run[0].payload_id, source, run[0].fetched_at, r and r.fetched_at, len(run), failed, errors[-1] if errors else None))
            run = []
    return sorted(found)


def test_outages_of_stored_feeds(spark, folder):
    n = ingest_jobs.feed_parse(spark, folder).groupBy("payload_id").agg(F.count(F.lit(1)).alias("n"))
    fetches = tables.payloads(spark, folder).withColumn("no_body", F.col("body").isNull()).drop("body").join(n, "payload_id", "left")
    assert sorted(map(tuple, ingest_jobs.feed_outages(spark, folder).collect())) == outages(fetches.collect())


def test_outages_over_days(spark):
    """Made-up fetches: down over midnight and for days, up again at the same instant, never up."""
    at = lambda h: dt.datetime(2026, 3, 1) + dt.timedelta(hours=h)
    page = "<rss><channel><item><title>x</title></item></channel></rss>"
    rows = [
        (1, "a", at(1), page, None), (2, "a", at(23), None, "late"), (3, "a", at(25), "<html/>", None), (4, "a", at(80), "", None), (5, "a", at(80), page, None),
        (6, "a", at(81), None, "gone"), (7, "b", at(0), None, None), (8, "b", at(50), page, "odd"), (9, "A", at(3), page, None),
    ]
    fetches = spark.createDataFrame(rows, "payload_id long, source string, fetched_at timestamp, body string, error string").withColumn("poll_id", F.lit(1))
    assert sorted(map(tuple, feed_history.feed_outages(fetches).collect())) == [
        (2, "a", at(23), at(80), 3, 1, "late"), (6, "a", at(81), None, 1, 1, "gone"), (7, "b", at(0), None, 2, 2, "odd"),
    ]


def test_archive_takes_each_file_once(spark, folder):
    lines, articles = tables.landed_lines(spark, folder), tables.articles(spark, folder)
    names = sorted({r.file_name for r in lines.select("file_name").collect() if r.file_name is not None})
    early = lines.where(F.col("file_name") <= names[len(names) // 2])
    archive = archive_loads.LoadedArchive(work_path(spark, "archive"))
    archive.start(articles)
    first = archive.load(early)
    # A load that broke off before its end leaves a folder that nobody reads.
    archive_jobs.validate_landed(lines, f"{archive.path}/loads/broken")
    second, third = archive.load(lines), archive.load(lines)
    assert {r.status for r in first.collect()} == {"loaded"} and {r.status for r in third.collect()} == {"skipped"}
    assert third.agg(F.sum("lines"), F.sum("added"), F.sum("quarantined")).first() == (lines.count(), 0, 0)
    bad = archive_jobs.quarantine_landed_lines(spark, folder)
    good = archive_jobs.landed_archive(spark, folder).join(bad, ["file_name", "line_no"], "left_anti")
    columns = tables.ARCHIVE_SCHEMA.fieldNames()
    assert spark_rows(archive.articles(spark)) == spark_rows(articles.select(columns).union(good.select(columns)))
    assert spark_rows(archive.quarantine(spark)) == spark_rows(bad)
    whole = archive_loads.archive_load(spark, folder)
    assert spark_rows(archive.ledger(spark)) == spark_rows(whole) == spark_rows(first.union(second.where("status = 'loaded'")))


def test_archived_files_are_skipped(spark, folder):
    lines, articles = tables.landed_lines(spark, folder), tables.articles(spark, folder)
    name = lines.where("file_name is not null").agg(F.min("file_name")).first()[0]
    archive = archive_loads.LoadedArchive(work_path(spark, "archive"))
    archive.start(articles.limit(5).withColumn("file_name", F.lit(name)))
    skipped = archive.load(lines).where("status = 'skipped'").collect()
    assert [r.file_name for r in skipped] == [name] and skipped[0].added == skipped[0].quarantined == 0 and skipped[0].first_ts is None
