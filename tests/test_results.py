"""Result tables that merge themselves, and the news streams built on them, against plain Python."""

import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from wirecount.plans import stream_jobs
from wirecount.session import configure_streams, work_path
from wirecount.sources import tables
from wirecount.streaming import jobs
from wirecount.streaming.news import NewStories, WireCopies
from wirecount.streaming.results import ResultTable, totals

BLANK = re.compile(r"[\s\x1c-\x1f]+")


def stored_files(path):
    return [os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if not f.startswith((".", "_"))]


def test_many_triggers_leave_a_small_table(spark, tmp_path):
    """Every trigger changes 3 of 30 keys; the table never holds much more than 30 rows and the versions kept."""
    schema = spark.createDataFrame([], "name string, count long").schema
    table, want = ResultTable(str(tmp_path), schema, totals(["name"], "count"), kept_versions=3), Counter()
    for number in range(40):
        rows = [(f"k{(number * 7 + k) % 30}", k + 1) for k in range(3)]
        earlier = table.read(spark) if number == 30 else None
        before = Counter(want)
        for _ in range(1 + (number % 9 == 0)):  # a trigger run again changes nothing
            table.add(spark.createDataFrame(rows, schema).coalesce(1), number)
        want.update(dict(rows))
        if earlier is not None:  # a reader that began before sees its own version to the end
            assert {r.name: r["count"] for r in earlier.collect()} == before
    assert {r.name: r["count"] for r in table.read(spark).collect()} == want
    assert len(stored_files(tmp_path)) < 30
    parts = table._version(spark)["parts"]
    assert sum(n for _, n in parts) <= 60 and all(a >= 2 * b for (_, a), (_, b) in zip(parts, parts[1:]))
    resumed = ResultTable(str(tmp_path), schema, totals(["name"], "count"))
    assert resumed.last_batch(spark) == 39 and resumed.read(spark).count() == 30


def test_a_cut_off_trigger_leaves_the_last_version(spark, tmp_path):
    schema = spark.createDataFrame([], "name string, count long").schema
    table = ResultTable(str(tmp_path), schema, totals(["name"], "count"))
    table.add(spark.createDataFrame([("a", 1)], schema), 0)
    table._write(spark.createDataFrame([("a", 5)], schema))  # rows without a version
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 1)]


def landed(name):
    found = re.fullmatch(r"feed-(\d+)\.jsonl", name)
    return int(found[1]) if found else None


def utc(ts):
    return ts.replace(tzinfo=timezone.utc).timestamp() * 1000 if ts else None


def headlined(rows):
    """(file, its time, source, title, url, ts) of rows with a source and a title, in order of file time."""
    found = [(r.file_name, landed(r.file_name), r.source, r.title, r.url, r.ts) for r in rows]
    return sorted(
        (r for r in found if r[1] is not None and r[2] is not None and BLANK.sub("", r[3] or "")), key=lambda r: r[1]
    )


def new_stories(rows):
    last, found = {}, {}
    for name, ms, *story, ts in headlined(rows):
        key = tuple(story)
        seen = last.get(key, (None, None))
        if seen[0] == ms:
            if seen[1]:
                found[name, *key] = min((t for t in (found[name, *key], ts) if t), default=None)
            continue
        fresh = seen[0] is None or ms - seen[0] > 7 * 86_400_000
        if fresh:
            found[name, *key] = ts
        last[key] = (ms, fresh)
    return {(*k, ts) for k, ts in found.items()}


def wire_copies(rows):
    seen = defaultdict(set)
    for _, ms, source, title, _, ts in headlined(rows):
        if ts and utc(ts) >= ms - 3 * 3_600_000:
            seen[BLANK.sub(" ", title.lower()).strip(" ")].add((ts, source))
    return {
        (headline, a[1], a[0], b[1], b[0]) for headline, x in seen.items() for a in x for b in x
        if a < b and a[1] != b[1] and b[0] - a[0] <= timedelta(hours=6)
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,expected", [
    (stream_jobs.stream_new_stories, new_stories), (stream_jobs.stream_wire_copies, wire_copies),
])
def test_stored_articles(spark, data_root, folder, job, expected):
    rows = [tuple(r) for r in job(spark, f"{data_root}/{folder}").collect()]
    want = expected(tables.articles(spark, f"{data_root}/{folder}").collect())
    assert len(rows) == len(set(rows)) and set(rows) == want and want


def test_triggers_of_any_size_find_the_same_news(spark, tmp_path):
    """Made-up rows in 12 files a day apart, given one file or four at a time, with triggers repeated after a restart."""
    configure_streams(spark)
    day = lambda n, hours=0: datetime(2026, 3, 1, 12) + timedelta(days=n, hours=hours)
    name = lambda n: f"feed-{int(utc(day(n)))}.jsonl"
    rows = [(name(n), "a", "Stays", "u", day(0)) for n in range(5)]
    rows += [(name(n), "a", "Comes back", None, day(n, -1)) for n in (0, 7, 11)] + [(name(n), "b", "Returns", "", None) for n in (1, 9)]
    rows += [(name(n), s, t, "x", day(n, -h)) for n in range(10) for s, t, h in (("a", "One  wire", 1), ("b", "ONE WIRE", 2), ("c", "one wire ", 4))]
    rows += [(name(2), "b", "Early", "x", day(4)), (name(4), "c", "early", "x", day(4)), ("other.txt", "a", "t", "u", day(1)), (name(3), None, "t", "u", day(1))]
    articles = spark.createDataFrame(rows, tables.ARCHIVE_SCHEMA).collect()
    for size in (1, 4):
        for kind, expected in ((NewStories, new_stories), (WireCopies, wire_copies)):
            root = str(tmp_path / f"{kind.__name__}{size}")
            for start in range(0, 12, size):
                names = {name(n) for n in range(start, start + size)}
                batch = spark.createDataFrame([r for r in articles if r.file_name in names], tables.ARCHIVE_SCHEMA).coalesce(1)
                for _ in range(1 + (start == 4)):
                    kind(root).write_batch(batch, start // size)
            found = [tuple(r) for r in kind(root).read(spark).collect()]
            assert sorted(found, key=repr) == sorted(expected(articles), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dashboard_history(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    articles = tables.articles(spark, path).collect()
    stop = {r.word for r in tables.stopwords(spark, path).collect()}
    date = lambda ms: datetime.fromtimestamp(ms / 1000, timezone.utc).date()
    days = sorted({date(landed(r.file_name)) for r in articles if landed(r.file_name) is not None})
    want = set()
    for day in days:
        rows = [r for r in articles if landed(r.file_name) is None or date(landed(r.file_name)) <= day]
        words = Counter(w for r in rows for w in re.findall("[a-z]{4,}", (r.title or "").lower()) if w not in stop)
        for panel, counts, top in (("source", Counter(r.source for r in rows), None), ("keyword", words, 20)):
            order = sorted(counts.items(), key=lambda x: (-x[1], x[0] is None, x[0]))[:top]
            want |= {(day, panel, rank, *x) for rank, x in enumerate(order, 1)}
    rows = [tuple(r) for r in stream_jobs.dashboard_history(spark, path).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want
